"""Profiling and detection jobs over the stored registry.

Each function takes the session and the folder holding the input tables and
returns a lazy DataFrame.  The detectors all work from the ``cells`` table
(one row per distinct column value), built from one scan of the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellguard.functions import text as T
from cellguard.operators import cells as C
from cellguard.operators import consistency as J
from cellguard.operators import dependencies
from cellguard.operators import detect as D
from cellguard.operators import duplicates as U
from cellguard.operators import profile as P
from cellguard.operators import spellings
from cellguard.plans.snapshots import newest_per_code
from cellguard.session import scratch_path
from cellguard.sources import sinks
from cellguard.sources.tables import read_table, registry_rows
from cellguard.spec import REGISTRY

SPEC = REGISTRY


def registry_cells(spark: SparkSession, folder: str, by=()) -> DataFrame:
    rows = registry_rows(spark, folder, with_load_columns=bool(by))
    return C.cells(rows, SPEC.columns, SPEC.row_id, by)


def _finding_for(problem: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        role = D.DETECTOR_BY_PROBLEM[problem].role
        columns = SPEC.with_role(role) if role else SPEC.columns
        flags = D.flag_cells(C.cells(registry_rows(spark, folder), columns, SPEC.row_id), SPEC, [problem])
        return D.findings(flags).select("column", "problem", "cases", "example")
    run.__name__ = problem
    run.__doc__ = f"Cases and first example of '{problem}' per registry column."
    return run


edge_whitespace_finding = _finding_for("edge_whitespace")
repeated_whitespace_finding = _finding_for("repeated_whitespace")
invisible_characters_finding = _finding_for("invisible_characters")
inconsistent_case_finding = _finding_for("inconsistent_case")
mojibake_finding = _finding_for("suspicious_characters")
edge_punctuation_finding = _finding_for("edge_punctuation")
unbalanced_delimiters_finding = _finding_for("unbalanced_delimiters")
sentinel_finding = _finding_for("sentinel")
spelling_variant_finding = _finding_for("spelling_variants")
phone_format_finding = _finding_for("phone_format")
multi_phone_finding = _finding_for("multiple_phones")
code_format_finding = _finding_for("code_format")


def district_format_finding(spark: SparkSession, folder: str) -> DataFrame:
    """Supervision districts without the two-three digit pattern: cases and first example."""
    cells = C.cells(registry_rows(spark, folder), ["district"], SPEC.row_id)
    flags = D.flag_cells(cells, SPEC, [D.pattern_detector("district_format", T.DISTRICT_PATTERN)])
    return D.findings(flags).select("column", "problem", "cases", "example")


def detect_problems(cells: DataFrame) -> DataFrame:
    return D.findings(D.flag_cells(cells, SPEC)).select("column", "problem", "cases", "example")


def detect_all_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Every detector on every column, from one pass over the distinct values."""
    return detect_problems(registry_cells(spark, folder))


def findings_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every format finding broken down by extract source."""
    cl = registry_cells(spark, folder, by=("source",))
    flags = D.flag_cells(cl, SPEC, by=("source",))
    return D.findings(flags, by=("source",)).select("source", "column", "problem", "cases")


def batch_findings(rows: DataFrame) -> DataFrame:
    """Findings per extraction batch, beside the sums over the source's earlier batches.

    Earlier sums come from windows over one row per batch (and problem), not over the registry.
    """
    by = ("batch_id", "source")
    cells = C.cells(rows, SPEC.columns, SPEC.row_id, by)
    found = D.findings(D.flag_cells(cells, SPEC, by=by), by=by)

    def earlier(total: str, *within: str):
        w = (Window.partitionBy("source", *within).orderBy(F.unix_micros("extracted_at"))
             .rangeBetween(Window.unboundedPreceding, -1))
        return F.coalesce(F.sum(total).over(w), F.lit(0))

    batches = (rows.groupBy(*by).agg(F.max("extracted_at").alias("extracted_at"), F.count(F.lit(1)).alias("rows"))
               .withColumn("earlier_rows", earlier("rows")))
    return (found.join(batches, list(by)).withColumn("earlier_cases", earlier("cases", "column", "problem"))
            .select("batch_id", "source", "extracted_at", "column", "problem", "cases", "rows",
                    "earlier_cases", "earlier_rows"))


def findings_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every format finding per extraction batch, to see a regression in one download."""
    return batch_findings(registry_rows(spark, folder, with_load_columns=True))


def suggest_encoding_repairs(cells: DataFrame) -> DataFrame:
    """``column, value, suggestion, rows`` for each value that decoding or an acute accent changes."""
    return (cells.withColumn("suggestion", T.repair_encoding("value"))
            .filter(F.col("suggestion") != F.col("value"))
            .select("column", "value", "suggestion", F.col("n").alias("rows")))


def encoding_repair_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The likely original of every value with broken encoding or grave accents, for manual review."""
    return suggest_encoding_repairs(registry_cells(spark, folder))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """How far each registry column, and the code's prefix, determines each other one.

    Counted on the newest version of each school: repeats and re-extractions of a school agree
    with each other in everything and would make any two columns look related.
    """
    columns = {c: F.col(c) for c in SPEC.columns} | {"code_prefix": F.substring(T.strip("code"), 1, 2)}
    return dependencies.column_dependencies(newest_per_code(read_table(spark, folder, "school_rows")), columns)


def offending_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each flagged value behind each finding, with its row count."""
    return D.offending_values(D.flag_cells(registry_cells(spark, folder), SPEC))


def findings_rows(spark: SparkSession, cells: DataFrame, rows: DataFrame,
                  catalog: DataFrame) -> DataFrame:
    """Detector findings plus catalog and typo findings, ranked."""
    parts = [
        detect_problems(cells),
        J.parent_outside_catalog_finding(rows, catalog, SPEC.parent, SPEC.row_id),
        J.child_outside_hierarchy_finding(rows, catalog, SPEC.parent, SPEC.child, SPEC.row_id),
        U.typo_finding(U.typo_key_pairs(rows, SPEC.block, SPEC.name, SPEC.threshold,
                                        SPEC.length_gap, SPEC.row_id), SPEC.block, SPEC.name),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return D.rank_findings(out)


def findings_table(spark: SparkSession, folder: str) -> DataFrame:
    rows = registry_rows(spark, folder)
    cl = C.cells(rows, SPEC.columns, SPEC.row_id)
    return sinks.written(findings_rows(spark, cl, rows, read_table(spark, folder, "town_catalog")),
                         scratch_path(spark, "findings"))


def priority(findings: DataFrame, specs: DataFrame) -> DataFrame:
    """Weight x cases per configured column; clean columns get zeros.

    Ranked with one ordered window over the column list (one row per column).
    """
    per_col = findings.groupBy("column").agg(F.count(F.lit(1)).alias("problems"),
                                             F.sum("cases").alias("cases"))
    s = specs.select(F.col("column_name").alias("column"), F.col("weight").cast("int").alias("weight"))
    out = s.join(per_col, "column", "left").select(
        "column", "weight",
        F.coalesce("problems", F.lit(0)).cast("long").alias("problems"),
        F.coalesce("cases", F.lit(0)).cast("long").alias("cases"))
    out = out.withColumn("score", (F.col("weight") * F.col("cases")).cast("long"))
    w = Window.orderBy(F.desc("score"), "column")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def cleaning_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns to clean first: weight times cases of all findings."""
    return priority(findings_table(spark, folder), read_table(spark, folder, "column_specs"))


def codebook_rows(findings: DataFrame, specs: DataFrame) -> DataFrame:
    items = findings.groupBy("column").agg(F.array_join(F.sort_array(F.collect_set(
        F.format_string("%s (%d)", F.col("problem"), F.col("cases")))), "; ").alias("items"))
    s = specs.select(F.col("column_name").alias("column"), "domain")
    return s.join(items, "column", "left").select(
        "column", "domain", F.coalesce("items", F.lit("none")).alias("problems"))


def codebook(spark: SparkSession, folder: str) -> DataFrame:
    """Expected domain and sorted problem list per column."""
    return codebook_rows(findings_table(spark, folder), read_table(spark, folder, "column_specs"))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return P.infer_types(registry_cells(spark, folder), spark, SPEC.columns).drop("position")


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.missing_profile(registry_cells(spark, folder), spark, SPEC.columns).drop("position")


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_counts(registry_cells(spark, folder), spark, SPEC.columns).drop("position")


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.written(P.column_summary(registry_cells(spark, folder), spark, SPEC.columns),
                         scratch_path(spark, "column-summary"))


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How often each column holds each value, written with one output per column."""
    found, path = P.value_frequencies(registry_cells(spark, folder)), scratch_path(spark, "frequencies")
    sinks.write_partitioned(found, path, "column")
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_distinct(registry_rows(spark, folder), SPEC.columns)


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    rows = registry_rows(spark, folder)
    return P.table_overview(U.duplicate_groups(rows, SPEC.columns), SPEC)


def missing_mask(spark: SparkSession, folder: str) -> DataFrame:
    """One boolean per cell: null, empty or only whitespace."""
    rows = registry_rows(spark, folder)
    return rows.select(SPEC.row_id, *[T.is_missing(c).alias(c) for c in SPEC.columns])


def sentinel_flags(spark: SparkSession, folder: str) -> DataFrame:
    """One boolean per cell: placeholder text for missing data."""
    rows = registry_rows(spark, folder)
    return rows.select(SPEC.row_id, *[T.is_sentinel(c, SPEC.sentinels).alias(c) for c in SPEC.columns])


def complete_rows_of(rows: DataFrame, columns=("province", "town", "name")) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & T.is_present(c)
    return rows.filter(cond)


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose province, town and name are all present, unchanged."""
    return complete_rows_of(registry_rows(spark, folder))


def fold_accents(spark: SparkSession, folder: str) -> DataFrame:
    rows = registry_rows(spark, folder)
    return rows.select(SPEC.row_id, *[T.fold_accents(c).alias(c) for c in ("province", "town", "name")])


def canonical_keys(spark: SparkSession, folder: str) -> DataFrame:
    rows = registry_rows(spark, folder)
    return rows.select(SPEC.row_id, *[T.canonical_key(c).alias(c) for c in SPEC.columns])


# --------------------------------------------------------------------------
# whole jobs
# --------------------------------------------------------------------------

def run_profile(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Profile the raw registry and write its reports under ``out``.

    Writes ``findings``, ``offending_values``, ``codebook`` and
    ``column_summary``; returns the cleaning priority read back from
    ``priority``.  The input is read once: its ``cells`` table is written
    first and every report is computed from that copy (the typo and catalog
    checks read the same loaded rows).
    """
    rows = registry_rows(spark, folder)
    catalog = read_table(spark, folder, "town_catalog")
    specs = read_table(spark, folder, "column_specs")
    sinks.write_table(C.cells(rows, SPEC.columns, SPEC.row_id), f"{out}/_cells")
    cl = spark.read.parquet(f"{out}/_cells")
    sinks.write_table(findings_rows(spark, cl, rows, catalog), f"{out}/findings")
    found = spark.read.parquet(f"{out}/findings")
    sinks.write_table(D.offending_values(D.flag_cells(cl, SPEC)), f"{out}/offending_values")
    sinks.write_table(codebook_rows(found, specs), f"{out}/codebook")
    sinks.write_table(P.column_summary(cl, spark, SPEC.columns), f"{out}/column_summary")
    sinks.write_table(priority(found, specs), f"{out}/priority")
    return spark.read.parquet(f"{out}/priority")


def profile_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Whole profiling job: findings, values, codebook and summary written;
    the cleaning priority returned."""
    return run_profile(spark, folder, scratch_path(spark, "profile_registry"))


def accent_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Words of names and addresses that occur with different accents, with the likely correct spelling."""
    columns = ("town", "name", "address", "supervisor", "director")
    return spellings.accent_spellings(C.cells(registry_rows(spark, folder), columns, SPEC.row_id))


def run_explore(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Overview, column summary and one frequency table per column, under ``out``.

    Frequencies are written partitioned by column, one folder per column.
    Returns the column summary read back.
    """
    rows = registry_rows(spark, folder)
    sinks.write_table(C.cells(rows, SPEC.columns, SPEC.row_id), f"{out}/_cells")
    cl = spark.read.parquet(f"{out}/_cells")
    sinks.write_table(P.table_overview(U.duplicate_groups(rows, SPEC.columns), SPEC), f"{out}/overview")
    sinks.write_table(P.column_summary(cl, spark, SPEC.columns), f"{out}/column_summary")
    sinks.write_partitioned(P.value_frequencies(cl), f"{out}/frequencies", "column")
    return spark.read.parquet(f"{out}/column_summary")


def explore_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Whole exploratory job: overview, summary and frequency tables written;
    the column summary returned."""
    return run_explore(spark, folder, scratch_path(spark, "explore_registry"))
