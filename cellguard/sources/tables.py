"""Reading the stored input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellguard.spec import REGISTRY, TableSpec

# Tables that grow with the data, with the unique id each is spread by.
GROWING_TABLES = {"school_rows": "row_id", "extract_pages": "page_id", "csv_extracts": "file_id"}


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a scan that came back in fewer splits than there are task slots.

    A table stored as one file with one row group is read by a single task, so
    every per-row expression after it would run on one core.  A large table is
    stored in many files and splits, so the scan already has enough partitions
    and is returned unchanged: no shuffle is added at scale.  Hashing on a
    unique id (not round-robin) keeps the partitioning deterministic, so a
    retried task after a lost executor gets the same rows.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, key)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``.

    Tables that grow with the data are spread over the task slots when the
    scan alone would not use them (see :func:`spread`).
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    key = GROWING_TABLES.get(name)
    return spread(df, key) if key else df


def registry_rows(spark: SparkSession, folder: str, spec: TableSpec = REGISTRY,
                  with_load_columns: bool = False) -> DataFrame:
    """The loaded registry: ``row_id`` and the spec's text columns, in order."""
    extra = list(spec.load_columns) if with_load_columns else []
    return read_table(spark, folder, "school_rows").select(spec.row_id, *extra, *spec.columns)
