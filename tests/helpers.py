"""Small builders shared by the tests."""

from cellguard.spec import REGISTRY_COLUMNS


def registry(spark, rows):
    """A registry frame from dicts: missing columns are empty strings."""
    full = []
    for i, r in enumerate(rows):
        rec = {"row_id": r.get("row_id", i + 1)}
        for c in REGISTRY_COLUMNS:
            rec[c] = r.get(c, "")
        full.append(rec)
    schema = "row_id long, " + ", ".join(f"{c} string" for c in REGISTRY_COLUMNS)
    return spark.createDataFrame([tuple(r[k] for k in ["row_id", *REGISTRY_COLUMNS]) for r in full], schema)


def column(spark, values, name="v"):
    """A one-column frame ``row_id, <name>`` from a list of values."""
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"row_id long, {name} string")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
