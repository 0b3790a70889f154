"""Ingest jobs: extracts as CSV files and saved HTML pages become raw text rows;
the catalog is rebuilt from saved form pages; loaded rows are summarised,
partitioned by source and exported.

Values are never changed on the way in: padding, leading zeros and literal
placeholders survive, and every file is either loaded or quarantined.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cellguard.operators import clean as K
from cellguard.session import scratch_path, stored_path
from cellguard.sources import csv_text, html_pages, sinks
from cellguard.sources.tables import read_table, registry_rows
from cellguard.spec import REGISTRY

SPEC = REGISTRY
COLUMNS = list(SPEC.columns)


# --------------------------------------------------------------------------
# CSV extracts
# --------------------------------------------------------------------------

def load_csv_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every CSV extract as raw text, numbered per file."""
    return sinks.written(csv_text.load_csv_files(read_table(spark, folder, "csv_extracts"), COLUMNS),
                         scratch_path(spark, "csv-rows"))


def run_header_check(files: DataFrame, out: str) -> DataFrame:
    """Load the files whose header fits and set the others aside.

    Writes ``headers``, the verdict per file, which is returned; ``quarantine``, the files that
    do not fit, whole; and ``raw``, the rows of those that do.
    """
    verdict = sinks.written(csv_text.check_headers(files, COLUMNS), f"{out}/headers")
    fits = verdict.filter("ok").select("file_id")
    sinks.write_table(files.join(fits, "file_id", "left_anti"), f"{out}/quarantine")
    sinks.write_table(csv_text.load_csv_files(files.join(fits, "file_id", "left_semi"), COLUMNS), f"{out}/raw")
    return verdict


def validate_extract_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file: does its header name the 17 registry columns in order,
    and how many records it holds."""
    return run_header_check(read_table(spark, folder, "csv_extracts"), scratch_path(spark, "headers"))


# --------------------------------------------------------------------------
# saved HTML pages
# --------------------------------------------------------------------------

def parse_result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verbatim grid rows of every saved result page, keyed by header."""
    return html_pages.parse_result_pages(read_table(spark, folder, "extract_pages"))


def import_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped grid rows of every saved page; pages without a grid become
    error rows instead of stopping the run."""
    return html_pages.import_pages(read_table(spark, folder, "extract_pages"))


def consolidate(csv_rows: DataFrame, csv_files: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Bag union of CSV records and imported page rows, aligned by column name.

    ``format, origin, origin_id, record_no`` tell where a row is from.  Page cells are
    looked up by lower-cased header, the first one if two headers differ only in case; a
    column a source lacks is the empty string.
    """
    names = csv_files.select(F.col("file_id"), F.col("file_name").alias("origin"))
    from_csv = csv_rows.join(names, "file_id", "left").select(
        F.lit("csv").alias("format"), "origin", F.col("file_id").alias("origin_id"), "record_no", *COLUMNS)
    pages = page_rows.filter(F.col("error").isNull()).withColumn("_cells", F.map_entries("cells"))

    def cell(name: str) -> Column:
        named = F.filter("_cells", lambda e: F.lower(e["key"]) == name)
        return F.coalesce(F.get(named, F.lit(0))["value"], F.lit("")).alias(name)

    from_pages = pages.select(
        F.lit("html").alias("format"), F.col("file_name").alias("origin"), F.col("page_id").alias("origin_id"),
        F.col("row_no").alias("record_no"),
        *map(cell, COLUMNS))
    return from_csv.unionByName(from_pages)


def write_consolidated(files: DataFrame, pages: DataFrame, out: str) -> DataFrame:
    """Parse all extracts once: ``out/raw`` has their rows, which are returned, and
    ``out/errors`` a row for each page that gave none."""
    sinks.write_table(html_pages.import_pages(pages), f"{out}/_pages")
    page_rows = files.sparkSession.read.parquet(f"{out}/_pages")
    sinks.write_table(page_rows.filter("error is not null").select("page_id", "file_name", "error"), f"{out}/errors")
    sinks.write_table(consolidate(csv_text.load_csv_files(files, COLUMNS), files, page_rows), f"{out}/raw")
    return files.sparkSession.read.parquet(f"{out}/raw")


def consolidate_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV and HTML extract rows stacked into one raw table."""
    return write_consolidated(read_table(spark, folder, "csv_extracts"), read_table(spark, folder, "extract_pages"),
                              scratch_path(spark, "consolidated")).drop("format")


def run_load_and_clean(files: DataFrame, pages: DataFrame, out: str) -> DataFrame:
    """From saved files to the clean table: every extract read, stacked and cleaned.

    Writes ``raw``, ``errors``, ``clean`` and ``change_log`` under ``out``, replacing what is
    there, and returns the clean table.  Rows are known by format, file and record number.
    Spellings are learned from all rows together, whichever format they came in.
    """
    place = ("format", "origin_id", "record_no")
    rows = write_consolidated(files, pages, out).withColumn("_place", F.struct(*place))
    spec = replace(SPEC, row_id="_place", load_columns=place)
    chain = K.stored_chain(K.build_cells(rows, spec.columns, spec.row_id), spec)
    clean = K.clean_table(K.stage(rows, spec, variants=chain.variants), keep=place).drop("_place")
    sinks.write_table(clean, f"{out}/clean")
    sinks.write_table(K.chain_change_log(chain), f"{out}/change_log")
    return files.sparkSession.read.parquet(f"{out}/clean")


def load_and_clean_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """The clean registry, straight from the saved CSV files and HTML pages."""
    clean = run_load_and_clean(read_table(spark, folder, "csv_extracts"), read_table(spark, folder, "extract_pages"),
                               scratch_path(spark, "load_and_clean"))
    names = list(COLUMNS)
    names.insert(names.index("phone") + 1, "phone_2")
    return clean.select("format", "origin_id", "record_no", *names)


def import_page_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Import a folder of saved result pages: ``file_name, row_no, cells, error``.

    Only ``.xls`` files count.  A file without a grid gives an error row and no other file
    notices.  Writes ``rows``, all rows together, and ``files``, one output per file, under
    ``out``, replacing what is there.
    """
    sinks.write_table(html_pages.import_pages(html_pages.page_files(spark, folder), ["file_name"]), f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    rows.write.mode("overwrite").partitionBy("file_name").parquet(f"{out}/files")
    return rows


# --------------------------------------------------------------------------
# catalog from form pages
# --------------------------------------------------------------------------

def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Province/town pairs listed by the saved form pages."""
    return html_pages.town_catalog_from_pages(read_table(spark, folder, "option_pages"))


def stored_town_catalog(spark: SparkSession, folder: str, path: str,
                        refresh: bool = False) -> DataFrame:
    """The catalog stored at ``path``; rebuilt from the pages when absent or
    when ``refresh`` is asked."""
    known = None if refresh else sinks.stored(spark, path)
    return sinks.written(build_catalog(spark, folder), path) if known is None else known


def build_town_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The province/town catalog of the form pages; built once in a session, then reused."""
    return stored_town_catalog(spark, folder, stored_path(spark, "town-catalog", folder))


# --------------------------------------------------------------------------
# manifest, partitions, latest extracts, export
# --------------------------------------------------------------------------

def manifest(rows: DataFrame, provinces: DataFrame, generated_at=None) -> DataFrame:
    """One row: ``generated_at, sources, rows, columns, rows_per_source``.

    ``rows_per_source`` lists every province (0 when it has no rows) plus
    any other source found.  ``generated_at`` defaults to the newest arrival
    in ``rows``, so reruns over the same input agree.
    """
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    names = provinces.select(F.col("province").alias("source")).distinct()
    per = names.join(counts, "source", "full").select(
        "source", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    summary = per.agg(
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("rows_per_source"),
        F.count_if(F.col("n") > 0).cast("long").alias("sources"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"))
    if generated_at is None:
        stamp = rows.agg(F.max("loaded_at").alias("generated_at"))
        summary = summary.crossJoin(stamp)
    else:
        if isinstance(generated_at, dt.datetime) and generated_at.tzinfo is None:
            generated_at = generated_at.replace(tzinfo=dt.timezone.utc)
        summary = summary.withColumn("generated_at", F.lit(generated_at).cast("timestamp"))
    return summary.select("generated_at", "sources", "rows",
                          F.lit(len(COLUMNS)).cast("int").alias("columns"), "rows_per_source")


def extract_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of one ingest, written as one JSON document."""
    rows = read_table(spark, folder, "school_rows")
    out = manifest(rows, read_table(spark, folder, "town_catalog"))
    sinks.write_json_document(out, scratch_path(spark, "manifest"))
    return out


def write_by_source(rows: DataFrame, path: str) -> DataFrame:
    """Write rows under one folder per source slug; return rows per slug read back."""
    tagged = rows.withColumn("slug", sinks.slug(F.col("source")))
    sinks.write_partitioned(tagged, path, "slug")
    written = rows.sparkSession.read.parquet(path)
    return written.groupBy("slug").agg(F.count(F.lit(1)).cast("long").alias("rows"))


def write_source_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The registry written as one partition per source, with rows per partition."""
    return write_by_source(read_table(spark, folder, "school_rows"),
                           scratch_path(spark, "by_source"))


def latest_batches(rows: DataFrame) -> DataFrame:
    """``batch_id`` of each source's newest batch (greatest extracted_at, then id).

    Reduced from one row per batch, so the hash aggregate sees batches, not rows.
    """
    batches = rows.select("source", "batch_id", "extracted_at").distinct()
    newest = F.max(F.struct("extracted_at", "batch_id"))
    return batches.groupBy("source").agg(newest["batch_id"].alias("batch_id")).select("batch_id")


def latest_extracts(rows: DataFrame) -> DataFrame:
    """Rows of each source's newest batch, unchanged."""
    return rows.join(latest_batches(rows), "batch_id", "left_semi").select(*rows.columns)


def refresh_latest(rows: DataFrame, path: str) -> DataFrame:
    """Write each source's newest batch under its slug folder and return all that is stored.

    Each source's folder is replaced whole by dynamic partition overwrite, so
    a rerun after a stop rewrites the same files.
    """
    sinks.write_partitioned(latest_extracts(rows).withColumn("slug", sinks.slug(F.col("source"))),
                            path, "slug")
    return sinks.read_partitioned(rows.sparkSession, path, rows.schema, "slug")


def latest_source_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Only the rows of each source's most recent extraction batch."""
    return refresh_latest(read_table(spark, folder, "school_rows"), scratch_path(spark, "latest"))


TEXT_SCHEMA = StructType([StructField(SPEC.row_id, LongType(), True)]
                         + [StructField(c, StringType(), True) for c in COLUMNS])


def export_round_trip(rows: DataFrame, path: str) -> DataFrame:
    """Write ``row_id`` and the text columns as headed CSV, read them back."""
    sinks.write_csv(rows.select(SPEC.row_id, *COLUMNS), path)
    return sinks.read_csv(rows.sparkSession, path, TEXT_SCHEMA)


def export_text_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The registry written to CSV and read back unchanged; also kept as Parquet."""
    rows = registry_rows(spark, folder)
    base = scratch_path(spark, "export")
    sinks.write_table(rows, f"{base}/parquet")
    return export_round_trip(rows, f"{base}/csv")
