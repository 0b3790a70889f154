import datetime as dt
from cellguard.spec import REGISTRY_COLUMNS

T0 = dt.datetime(2026, 1, 1)


def rows(spark, recs):
    """recs: (row_id, batch_id, source, extracted day, loaded day, code, phone)."""
    full = []
    for rid, b, src, ex, ld, code, phone in recs:
        vals = {c: "" for c in REGISTRY_COLUMNS}
        vals.update(code=code, phone=phone)
        full.append((rid, b, src, T0 + dt.timedelta(days=ex), T0 + dt.timedelta(days=ld),
                     *[vals[c] for c in REGISTRY_COLUMNS]))
    schema = ("row_id long, batch_id long, source string, extracted_at timestamp, loaded_at timestamp, "
              + ", ".join(f"{c} string" for c in REGISTRY_COLUMNS))
    return spark.createDataFrame(full, schema)


def test_findings_per_batch_stand_beside_earlier_batches(spark):
    from cellguard.plans.profiling import batch_findings
    code = "01-00-0000-01"
    df = rows(spark, [(1, 1, "A", 0, 1, "BAD", ""), (2, 1, "A", 0, 1, "WORSE", ""), (3, 2, "A", 5, 1, code, ""),
                      (4, 3, "A", 7, 1, "BAD", ""), (5, 4, "B", 9, 1, "BAD", "")])
    got = {x["batch_id"]: (x["cases"], x["rows"], x["earlier_cases"], x["earlier_rows"])
           for x in batch_findings(df).filter("problem = 'code_format'").collect()}
    assert got == {1: (2, 2, 0, 0), 3: (1, 1, 2, 3), 4: (1, 1, 0, 0)}
