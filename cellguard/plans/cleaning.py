"""Cleaning jobs over the stored registry: single rules, the dry run of the
plan, the sequential cleaner and its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellguard.operators import clean as K
from cellguard.operators.cells import cells as build_cells
from cellguard.operators.cells import unpivot_cells
from cellguard.session import materialize, scratch_path
from cellguard.sources import sinks
from cellguard.sources.tables import read_table, registry_rows
from cellguard.spec import REGISTRY

SPEC = REGISTRY


def _all_columns(rule):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        rows = registry_rows(spark, folder)
        return rows.select(SPEC.row_id, *[rule(F.col(c)).alias(c) for c in SPEC.columns])
    run.__name__ = rule.__name__
    run.__doc__ = f"Apply '{rule.__name__}' to every registry column."
    return run


replace_invisibles = _all_columns(K.replace_invisibles)
normalize_whitespace = _all_columns(K.normalize_whitespace)
uppercase_cells = _all_columns(K.uppercase)
trim_edge_punctuation = _all_columns(K.trim_edge_punctuation)
unify_missing = _all_columns(K.unify_missing)


def repair_codes(spark: SparkSession, folder: str) -> DataFrame:
    rows = registry_rows(spark, folder)
    return rows.select(SPEC.row_id, *[K.repair_code(F.col(c)).alias(c) for c in SPEC.keys])


def repair_phones(spark: SparkSession, folder: str) -> DataFrame:
    rows = registry_rows(spark, folder)
    return rows.select(SPEC.row_id, *[K.repair_phone(F.col(c)).alias(c) for c in SPEC.phones])


def split_multi_phones(spark: SparkSession, folder: str) -> DataFrame:
    rows = registry_rows(spark, folder)
    cols = []
    for c in SPEC.phones:
        phone, tail = K.split_phone(F.col(c))
        cols += [phone.alias(c), tail.alias(SPEC.overflow(c))]
    return rows.select(SPEC.row_id, *cols)


def category_variant_map(spark: SparkSession, folder: str) -> DataFrame:
    """Minority spellings of each closed-category key and their replacement."""
    return K.variant_map(registry_rows(spark, folder), SPEC.categories, SPEC.row_id)


def unify_category_variants(spark: SparkSession, folder: str) -> DataFrame:
    rows = registry_rows(spark, folder)
    mapping = K.variant_map(rows, SPEC.categories, SPEC.row_id)
    frame, names = K.apply_variant_map(rows, mapping, SPEC.categories, row_id=SPEC.row_id)
    return frame.select(SPEC.row_id, *[F.col(names[c]).alias(c) for c in SPEC.categories])


def run_clean(rows: DataFrame, out: str) -> DataFrame:
    """Clean ``rows`` in sequence: ``clean``, which is returned, and ``change_log`` under ``out``."""
    chain = K.stored_chain(build_cells(rows, SPEC.columns, SPEC.row_id), SPEC)
    sinks.write_table(K.chain_change_log(chain), f"{out}/change_log")
    return sinks.written(K.clean_table(K.stage(rows, SPEC, variants=chain.variants)), f"{out}/clean")


def clean_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The whole registry cleaned in sequence; rows are never deleted."""
    return run_clean(registry_rows(spark, folder), scratch_path(spark, "clean-registry"))


def run_audit_trail(rows: DataFrame, out: str) -> DataFrame:
    """Write every change that cleaning ``rows`` makes to a cell as ``trail`` under ``out``, and return it."""
    chain = K.stored_chain(build_cells(rows, SPEC.columns, SPEC.row_id), SPEC)
    return sinks.written(K.audit_trail(rows, chain), f"{out}/trail")


def cleaning_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Each changed cell step by step, so that a clean value can be taken back to the raw one."""
    return run_audit_trail(registry_rows(spark, folder), scratch_path(spark, "audit-trail"))


def cleaning_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cells each cleaning step changed per column, counted on distinct values."""
    return K.change_log_of(registry_rows(spark, folder), SPEC)


def cleaning_rule_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule per configured column, with problem, rationale and risk,
    plus the manual-review items.  Columns come from the column specs table."""
    specs = read_table(spark, folder, "column_specs")
    catalog = K.rule_catalog(spark, SPEC)
    known = specs.select(F.col("column_name").alias("column"))
    return catalog.join(F.broadcast(known), "column", "inner")


# --------------------------------------------------------------------------
# dry run
# --------------------------------------------------------------------------

def _single_rule_frame(rows: DataFrame) -> tuple[DataFrame, list[tuple[str, str, str]]]:
    """Rows with one column per planned per-cell rule applied alone to the raw column."""
    exprs, entries = {}, []
    for c, rule in K.plan(SPEC):
        if rule == "unify_variants":
            continue
        name = f"_{c}__{rule}"
        exprs[name] = K.single_rule(rule, F.col(c), SPEC)
        entries.append((c, rule, name))
    return rows.withColumns(exprs), entries


def _changed(c: str, rule: str, name: str):
    if rule == "derive_phone_2":
        return F.col(name) != ""
    return ~F.col(c).eqNullSafe(F.col(name))


def _planned_columns() -> dict[str, list[str]]:
    """The columns of each planned per-cell rule."""
    columns: dict[str, list[str]] = {}
    for c, rule in K.plan(SPEC):
        if rule != "unify_variants":
            columns.setdefault(rule, []).append(c)
    return columns


def dry_run_counts(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Changed cells per planned (column, rule), each rule alone on the raw column.

    Every per-cell rule is a function of the value, so each is evaluated once
    per distinct ``(column, value)`` and weighted by the rows holding it; the
    variant counts are the row counts of the raw variant map.
    """
    cl = build_cells(rows, SPEC.columns, SPEC.row_id)
    value = F.col("value")
    sums = []
    for rule, columns in _planned_columns().items():
        changed = F.col("column").isin(columns) & _rule_changed(rule, value, K.single_rule(rule, value, SPEC))
        sums.append(F.sum(F.when(changed, F.col("n")).otherwise(0)).alias(rule))
    per_column = cl.groupBy("column").agg(*sums)
    rules = [c for c in per_column.columns if c != "column"]
    per_cell = per_column.unpivot(["column"], rules, "rule", "changed")
    variants = (K.variant_map_from_cells(cl.filter(F.col("column").isin(list(SPEC.categories))))
                .groupBy("column").agg(F.sum("rows").alias("changed"))
                .withColumn("rule", F.lit("unify_variants")))
    planned = spark.createDataFrame(K.plan(SPEC), "column string, rule string")
    counts = per_cell.unionByName(variants.select("column", "rule", "changed"))
    return (planned.join(counts, ["column", "rule"], "left")
            .select("column", "rule", F.coalesce("changed", F.lit(0)).cast("long").alias("changed")))


def _rule_changed(rule: str, before, after):
    if rule == "derive_phone_2":
        return after != ""
    return ~before.eqNullSafe(after)


def run_dry_run(rows: DataFrame, out: str) -> DataFrame:
    """Measure the plan without changing data.

    Writes ``plan``, every rule with its reason, risk and changed cells, followed by what is left
    to manual review, and ``evidence``, examples per rule.  Returns the measured rules.
    """
    spark = rows.sparkSession
    counts = materialize(dry_run_counts(spark, rows), "dry-run")
    measured = counts.withColumnRenamed("rule", "transformation")
    sinks.write_table(K.rule_catalog(spark, SPEC).join(measured, ["column", "transformation"], "left"), f"{out}/plan")
    sinks.write_table(evidence_rows(rows), f"{out}/evidence")
    return counts


def dry_run_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Cells each planned rule would change if applied alone to the raw column."""
    return run_dry_run(registry_rows(spark, folder), scratch_path(spark, "dry-run"))


def evidence_rows(rows: DataFrame, per_rule: int = 5) -> DataFrame:
    """The ``per_rule`` changed cells with the lowest row ids per (column, rule).

    Rules are evaluated once per distinct value.  The cells wanted hold the ``per_rule`` changed
    values that occur first, so only these are looked up in the rows.  Row-number filters become
    partial window group limits before the shuffle, so each task sends at most ``per_rule`` rows
    per (column, rule), however many cells a rule changes.
    """
    cells = unpivot_cells(rows, SPEC.columns, SPEC.row_id)
    unnumbered = F.max(F.col(SPEC.row_id).isNull()).alias("unnumbered")  # a null id comes first
    values = materialize(cells.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"), unnumbered, F.min(SPEC.row_id).alias("first_row")), "values")

    def first(df: DataFrame, *order) -> DataFrame:
        w = Window.partitionBy("column", "rule").orderBy(*order)
        return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= per_rule).drop("_rn")

    value = F.col("value")
    tried = [F.when(F.col("column").isin(columns),
                    F.struct(F.lit(rule).alias("rule"), K.single_rule(rule, value, SPEC).alias("after")))
             for rule, columns in _planned_columns().items()]
    differs = F.when(F.col("rule") == "derive_phone_2", F.col("after") != "").otherwise(~value.eqNullSafe(F.col("after")))
    changed = values.select("*", F.inline(F.array(*tried))).filter(F.col("rule").isNotNull() & differs)
    variants = (K.variant_map_from_cells(values.filter(F.col("column").isin(list(SPEC.categories))))
                .select("column", F.col("variant").alias("value"), F.lit("unify_variants").alias("rule"), F.col("dominant").alias("after")))
    changed = changed.unionByName(values.join(variants, ["column", "value"]))
    earliest = materialize(first(changed, F.desc("unnumbered"), "first_row").select("column", "value", "rule", "after"), "first-values")
    return (first(cells.join(F.broadcast(earliest), ["column", "value"]), SPEC.row_id)
            .select("column", "rule", SPEC.row_id, F.col("value").alias("before"), "after"))


def change_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five changed cells per planned rule, before and after."""
    return evidence_rows(registry_rows(spark, folder))


def sample_of(rows: DataFrame, size: int = 2000, seed: int = 17) -> DataFrame:
    """``min(size, rows)`` distinct rows, chosen by a seeded hash of the row id.

    The same seed and input give the same rows under any partitioning; the
    plan is a per-partition top-k followed by a merge of ``size`` rows.
    """
    order = F.xxhash64(F.col("row_id"), F.lit(seed))
    return rows.orderBy(order, "row_id").limit(size)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sample_of(read_table(spark, folder, "school_rows"))
