from cellguard.operators import consistency as J
from helpers import registry


def catalog(spark):
    return spark.createDataFrame(
        [("01", "PEÑA ROJA", "0101", "SAN JUAN"), ("01", "PEÑA ROJA", "0102", "EL CERRO"),
         ("02", "VILLA REAL", "0201", "SAN JUAN"), ("02", "VILLA REAL", "0202", "VILLA REAL")],
        "province_code string, province string, town_code string, town string")


def prefixes(spark):
    return spark.createDataFrame([("01", "PEÑA ROJA"), ("02", "VILLA REAL")], "prefix string, province string")


ROWS = [
    {"province": "PENA ROJA", "town": "san juan", "code": "01-00-0000-01"},   # accent-only: fine
    {"province": "PEÑA ROJA", "town": "VILLA REAL", "code": "02-00-0000-01"},  # homonym elsewhere; prefix says 02
    {"province": "NOWHERE", "town": "SAN JUAN", "code": "99-00-0000-01"},      # unknown province, prefix
    {"province": "", "town": "EL CERRO", "code": "01"},                        # blank province
    {"province": "VILLA REAL", "town": "", "code": " 01-00-0000-02"},          # blank town; prefix 01
]


def test_parent_and_child_findings(spark):
    df = registry(spark, ROWS)
    p = J.parent_outside_catalog_finding(df, catalog(spark)).collect()
    assert [(r["cases"], r["example"]) for r in p] == [(1, "NOWHERE")]
    c = J.child_outside_hierarchy_finding(df, catalog(spark)).collect()
    assert [(r["cases"], r["example"]) for r in c] == [(3, "VILLA REAL")]


def test_hierarchy_violations_need_both_present(spark):
    df = registry(spark, ROWS)
    got = sorted(r["row_id"] for r in J.hierarchy_violations(df, catalog(spark)).collect())
    assert got == [2, 3]


def test_code_prefix_mismatch(spark):
    df = registry(spark, ROWS)
    got = {r["row_id"]: r["expected_province"] for r in J.code_prefix_mismatches(df, prefixes(spark)).collect()}
    assert got == {2: "VILLA REAL", 5: "PEÑA ROJA"}


def test_consistency_report_has_one_row_per_violation(spark):
    df = registry(spark, ROWS)
    rep = J.consistency_report(df, catalog(spark), prefixes(spark)).collect()
    assert sorted((r["row_id"], r["type"]) for r in rep) == [
        (2, "code_vs_province"), (2, "town_vs_province"), (3, "town_vs_province"), (5, "code_vs_province")]


def test_catalog_coverage_keeps_zeros(spark):
    df = registry(spark, ROWS)
    got = {(r["province"], r["town"]): r["rows"] for r in J.catalog_coverage(df, catalog(spark)).collect()}
    assert got[("PEÑA ROJA", "SAN JUAN")] == 1
    assert got[("VILLA REAL", "SAN JUAN")] == 0
    assert len(got) == 4


def test_recode_to_catalog_spelling(spark):
    df = registry(spark, [{"province": "PENA ROJA"}, {"province": "Peña Roja"}, {"province": " PENA ROJA"},
                          {"province": None}, {"province": "Villa Real"}])
    got = [r["province"] for r in J.recode_to_catalog(df, catalog(spark)).orderBy("row_id").collect()]
    assert got == ["PEÑA ROJA", "PEÑA ROJA", " PENA ROJA", None, "VILLA REAL"]
