"""Structured Streaming jobs over registry rows as they arrive.

Each job reads ``school_rows`` as a file stream, keeps its state in the
checkpoint folder (so a restart neither loses nor double-counts rows) and
writes its result through ``foreachBatch``, replacing whole outputs or
per-batch folders, so a replayed micro-batch rewrites the same files.

No watermark drops late rows: the per-source and per-day states are small
(one row per source, or per source and day), so late rows simply update
their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.functions import text as T
from cellguard.operators import cells as C
from cellguard.operators import clean as K
from cellguard.session import scratch_path
from cellguard.sources import sinks
from cellguard.sources.tables import spread
from cellguard.spec import REGISTRY

SPEC = REGISTRY
DAY_MICROS = 24 * 3600 * 1_000_000


def registry_stream(spark: SparkSession, folder: str, files_per_trigger: int = 100,
                    name: str = "school_rows") -> DataFrame:
    """The table ``<name>.parquet`` of ``folder``, a file or a folder of part files, read as a stream.

    Part files that land in the table later are picked up by later micro-batches;
    ``files_per_trigger`` bounds the work of one micro-batch.
    """
    folder = folder.rstrip("/")
    table = spark.read.parquet(f"{folder}/{name}.parquet")
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files_per_trigger)
    if any(f.endswith(f"/{name}.parquet") for f in table.inputFiles()):
        # A file stream takes a folder only, so a table in one file is picked out of its own by its full name.
        return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return stream.parquet(f"{folder}/{name}.parquet")


def run_to_end(query_builder, checkpoint: str):
    """Start a stream that processes all available input, and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_table(batch, path)
    return write


# --------------------------------------------------------------------------
# running per-source quality counts
# --------------------------------------------------------------------------

def ingest_quality(rows: DataFrame) -> DataFrame:
    """Per source: rows, rows with a missing cell, invalid phones and codes."""
    any_missing = F.lit(False)
    for c in SPEC.columns:
        any_missing = any_missing | T.is_missing(c)
    bad_phone = T.is_present("phone") & ~T.strip("phone").rlike(T.PHONE_PATTERN)
    bad_code = T.is_present("code") & ~T.strip("code").rlike(T.CODE_PATTERN)
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(any_missing).cast("long").alias("rows_with_missing"),
        F.count_if(bad_phone).cast("long").alias("bad_phones"),
        F.count_if(bad_code).cast("long").alias("bad_codes"))


def run_ingest_quality(spark: SparkSession, folder: str, out: str) -> DataFrame:
    writer = (ingest_quality(registry_stream(spark, folder)).writeStream.outputMode("complete")
              .foreachBatch(_overwrite_to(f"{out}/result")))
    run_to_end(writer, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/result")


def stream_ingest_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source quality counts kept by a stream over the arriving rows."""
    return run_ingest_quality(spark, folder, scratch_path(spark, "stream_ingest_quality"))


# --------------------------------------------------------------------------
# arrivals per day
# --------------------------------------------------------------------------

def arrivals_by_day(rows: DataFrame) -> DataFrame:
    """Per source and UTC arrival day: rows, and rows over a day after extraction."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / F.lit(DAY_MICROS)).cast("int"))
    late = (F.unix_micros("loaded_at") - F.unix_micros("extracted_at")) > F.lit(DAY_MICROS)
    return rows.groupBy("source", day.alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_if(late).cast("long").alias("late_rows"))


def run_arrivals_by_day(spark: SparkSession, folder: str, out: str) -> DataFrame:
    writer = (arrivals_by_day(registry_stream(spark, folder)).writeStream.outputMode("complete")
              .foreachBatch(_overwrite_to(f"{out}/result")))
    run_to_end(writer, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/result")


def stream_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per source and arrival day, late rows counted into their day."""
    return run_arrivals_by_day(spark, folder, scratch_path(spark, "stream_arrivals_by_day"))


# --------------------------------------------------------------------------
# continuous cleaning
# --------------------------------------------------------------------------

ROW_LOCAL_STEPS = tuple(s for s in K.STEP_ORDER if s != "unify_variants")


def _clean_batch(out: str):
    """foreachBatch writer of the streaming cleaner.

    Every step but ``unify_variants`` depends on one cell only, so a batch is
    cleaned by those steps and written to its own folder; the counts of its
    closed-category spellings (as they stand before unification) go to a
    second per-batch folder.  A replayed batch overwrites both folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        staged = K.stage(spread(batch, SPEC.row_id), SPEC, ROW_LOCAL_STEPS)
        path = f"{out}/staged/batch={batch_id}"
        sinks.write_table(K.clean_table(staged), path)
        # Count spellings from the written batch, so the steps run only once.
        written = batch.sparkSession.read.parquet(path)
        counts = C.cells(written, SPEC.categories, SPEC.row_id).select("column", "value", "n")
        sinks.write_table(counts, f"{out}/counts/batch={batch_id}")
    return write


def read_stream_clean(spark: SparkSession, out: str) -> DataFrame:
    """The clean table so far: staged rows with the current dominant spellings.

    The variant map is learned from the spelling counts of every batch
    written so far, so an earlier row's category is rewritten as soon as a
    later batch changes which spelling dominates its key.
    """
    staged = spark.read.parquet(f"{out}/staged").drop("batch")
    counts = (spark.read.parquet(f"{out}/counts").groupBy("column", "value")
              .agg(F.sum("n").alias("n")).withColumn("first_row", F.lit(0)))
    mapping = K.variant_map_from_cells(counts)
    frame, names = K.apply_variant_map(staged, mapping, SPEC.categories, row_id=SPEC.row_id)
    cols = [F.col(names[c]).alias(c) if c in names else F.col(c) for c in SPEC.clean_columns()]
    return frame.select(SPEC.row_id, *cols)


def run_stream_clean(spark: SparkSession, folder: str, out: str) -> DataFrame:
    writer = registry_stream(spark, folder).writeStream.foreachBatch(_clean_batch(out))
    run_to_end(writer, f"{out}/_checkpoint")
    return read_stream_clean(spark, out)


def stream_clean_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows cleaned as they arrive; equal to cleaning the whole table."""
    return run_stream_clean(spark, folder, scratch_path(spark, "stream_clean_registry"))



def arrivals_by_day_of(spark: SparkSession, folder: str) -> DataFrame:
    """The batch form of :func:`arrivals_by_day` over the stored rows."""
    return arrivals_by_day(spark.read.parquet(f"{folder.rstrip('/')}/school_rows.parquet"))


def ingest_quality_of(spark: SparkSession, folder: str) -> DataFrame:
    """The batch form of :func:`ingest_quality` over the stored rows."""
    return ingest_quality(spark.read.parquet(f"{folder.rstrip('/')}/school_rows.parquet"))
