"""Writing results: Parquet by default, headed CSV on request, one folder per
partition key.  Every write replaces its target, so a rerun gives the same
files instead of appending to them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV options that keep text exactly: the double quote quotes and escapes
# itself, nothing is trimmed, an empty string is written quoted ("") so it
# stays distinct from a null, which is written as nothing.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""', "nullValue": "", "encoding": "UTF-8", "lineSep": "\n",
}
# On read, an unquoted empty field (a written null) comes back as null and a
# quoted empty field as the empty string.  ``nullValue`` must then be a text
# that no cell holds, because Spark would turn such a cell into null; a NUL
# framed marker is used.
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "", "nullValue": "\u0000null\u0000", "encoding": "UTF-8", "mode": "FAILFAST",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing what is there (Parquet by default)."""
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing what is there, and read it back."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, None if there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it
            raise
        return None


def write_csv(df: DataFrame, path: str) -> None:
    """Headed UTF-8 CSV that :func:`read_csv` reads back unchanged."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by :func:`write_csv` with a known schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def slug(c: Column) -> Column:
    """Folder-safe name: lower case, each space an underscore; accents kept."""
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def write_partitioned(df: DataFrame, path: str, by: str, fmt: str = "parquet") -> None:
    """One folder per value of ``by``; a rerun replaces only the folders it writes.

    Dynamic partition overwrite replaces each written partition as a whole
    and leaves the others, so a refreshed source never appends to its old
    files.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(by).format(fmt).save(path)
    finally:
        spark.conf.set(key, previous)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, by: str) -> DataFrame:
    """A table written by :func:`write_partitioned` with the added text column ``by``, without that column."""
    stored_schema = StructType([*schema.fields, StructField(by, StringType())])
    return spark.read.schema(stored_schema).parquet(path).select(*schema.names)


def write_json_document(df: DataFrame, path: str) -> None:
    """Write a one-row result as a single JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)
