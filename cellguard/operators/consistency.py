"""Catalog and cross-column consistency checks.

All comparisons use canonical keys, so accents, case, punctuation and padding
never cause a violation; reported values are raw.  The catalog and the prefix
list are dimension tables joined with a size-checked broadcast, so the
registry side is never shuffled for these checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellguard.functions import similarity as S
from cellguard.functions import text as T
from cellguard.operators.joins import checked_broadcast


def catalog_parent_keys(catalog: DataFrame, parent: str = "province") -> DataFrame:
    return catalog.select(T.canonical_key(parent).alias("_pk")).distinct()


def catalog_pair_keys(catalog: DataFrame, parent: str = "province",
                      child: str = "town") -> DataFrame:
    return catalog.select(T.canonical_key(parent).alias("_pk"),
                          T.canonical_key(child).alias("_ck")).distinct()


def _finding(flagged: DataFrame, column: str, problem: str, value: str,
             row_id: str = "row_id") -> DataFrame:
    """One finding row (absent when nothing is flagged)."""
    return (flagged.groupBy()
            .agg(F.count(F.lit(1)).alias("cases"), F.min_by(value, row_id).alias("example"))
            .filter(F.col("cases") > 0)
            .select(F.lit(column).alias("column"), F.lit(problem).alias("problem"),
                    F.col("cases").cast("long").alias("cases"), "example"))


def parents_outside_catalog(rows: DataFrame, catalog: DataFrame, parent: str = "province",
                            row_id: str = "row_id") -> DataFrame:
    """Rows whose present parent has a key no catalog parent has."""
    keys = checked_broadcast(catalog_parent_keys(catalog, parent))
    present = rows.filter(T.is_present(parent)).select(row_id, parent,
                                                       T.canonical_key(parent).alias("_pk"))
    return present.join(keys, "_pk", "left_anti").drop("_pk")


def parent_outside_catalog_finding(rows, catalog, parent="province", row_id="row_id"):
    bad = parents_outside_catalog(rows, catalog, parent, row_id)
    return _finding(bad, parent, "outside_catalog", parent, row_id)


def children_outside_hierarchy(rows: DataFrame, catalog: DataFrame, parent: str = "province",
                               child: str = "town", row_id: str = "row_id",
                               require_parent: bool = False) -> DataFrame:
    """Rows whose (parent key, child key) is not a catalog pair.

    Only the child must be present; a null or blank parent has the empty key,
    which no catalog pair has.  With ``require_parent`` both must be present.
    """
    pairs = checked_broadcast(catalog_pair_keys(catalog, parent, child))
    cond = T.is_present(child)
    if require_parent:
        cond = cond & T.is_present(parent)
    pk = F.coalesce(T.canonical_key(parent), F.lit(""))
    present = rows.filter(cond).select(row_id, parent, child, pk.alias("_pk"),
                                       T.canonical_key(child).alias("_ck"))
    return present.join(pairs, ["_pk", "_ck"], "left_anti").drop("_pk", "_ck")


def child_outside_hierarchy_finding(rows, catalog, parent="province", child="town",
                                    row_id="row_id"):
    bad = children_outside_hierarchy(rows, catalog, parent, child, row_id)
    return _finding(bad, child, "outside_hierarchy", child, row_id)


def hierarchy_violations(rows, catalog, parent="province", child="town", row_id="row_id"):
    """Rows with parent and child both present that are not a catalog pair."""
    return children_outside_hierarchy(rows, catalog, parent, child, row_id, require_parent=True)


def code_prefix_mismatches(rows: DataFrame, prefixes: DataFrame, code: str = "code",
                           parent: str = "province", row_id: str = "row_id") -> DataFrame:
    """Rows whose code prefix names a different parent than the row states.

    Unknown prefixes, short codes and blank parents pass.
    """
    pref = checked_broadcast(prefixes.select(F.col("prefix").alias("_prefix"),
                                             F.col(parent).alias("expected_" + parent)))
    keyed = rows.filter(T.is_present(parent)).select(
        row_id, code, parent, F.substring(T.strip(code), 1, 2).alias("_prefix"))
    joined = keyed.join(pref, "_prefix", "inner")
    differ = T.canonical_key(parent) != T.canonical_key("expected_" + parent)
    return joined.filter(differ).select(row_id, code, parent, "expected_" + parent)


def consistency_report(rows, catalog, prefixes, code="code", parent="province",
                       child="town", row_id="row_id") -> DataFrame:
    """One (row_id, type, detail) per violation; a record may appear twice."""
    a = code_prefix_mismatches(rows, prefixes, code, parent, row_id).select(
        row_id, F.lit(f"{code}_vs_{parent}").alias("type"),
        F.format_string(f"{code} '%s' belongs to '%s', row states '%s'",
                        F.col(code), F.col("expected_" + parent), F.col(parent)).alias("detail"))
    b = hierarchy_violations(rows, catalog, parent, child, row_id).select(
        row_id, F.lit(f"{child}_vs_{parent}").alias("type"),
        F.format_string(f"{child} '%s' is not listed under {parent} '%s'",
                        F.col(child), F.col(parent)).alias("detail"))
    return a.unionByName(b)


def catalog_coverage(rows, catalog, parent="province", child="town") -> DataFrame:
    """Registry rows per catalog (parent, child), matched by keys; zeros kept."""
    counts = rows.groupBy(T.canonical_key(parent).alias("_pk"),
                          T.canonical_key(child).alias("_ck")).agg(F.count(F.lit(1)).alias("rows"))
    cat = catalog.select(parent, child, T.canonical_key(parent).alias("_pk"),
                         T.canonical_key(child).alias("_ck"))
    return (cat.join(counts, ["_pk", "_ck"], "left")
            .select(parent, child, F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def catalog_spelling_map(catalog: DataFrame, parent: str = "province") -> DataFrame:
    """``variant -> official``: the folded upper-case and the title-case form
    of every catalog parent; a variant claimed twice goes to the lower one."""
    p = catalog.select(parent).distinct()
    forms = p.select(F.upper(T.fold_accents(parent)).alias("variant"), F.col(parent).alias("official")) \
        .unionByName(p.select(F.initcap(parent).alias("variant"), F.col(parent).alias("official")))
    return forms.groupBy("variant").agg(F.min("official").alias("official"))


def recode_to_catalog(rows, catalog, parent="province", row_id="row_id") -> DataFrame:
    """Whole-value recoding of the parent column to the catalog's spelling."""
    m = checked_broadcast(catalog_spelling_map(catalog, parent))
    joined = rows.select(row_id, parent).join(m, F.col(parent) == F.col("variant"), "left")
    return joined.select(row_id, F.coalesce("official", parent).alias(parent))


def correction_candidates(rows: DataFrame, catalog: DataFrame, parent: str = "province", child: str = "town",
                          row_id: str = "row_id") -> DataFrame:
    """Catalog pairs that each pair outside the catalog may stand for; nothing is corrected.

    ``parent, child, kind, catalog_<parent>, catalog_<child>, score, rows``.  Kind ``same_<child>``
    lists the same child under other parents, ``similar_<child>`` the parent's children with the
    most similar name, all of them if tied; a pair with neither has one row of kind ``none``.
    Each distinct pair of keys is compared once, with the children of its own parent only.
    """
    keyed = hierarchy_violations(rows, catalog, parent, child, row_id).select(
        T.canonical_key(parent).alias("_p"), T.canonical_key(child).alias("_c"))
    missing = keyed.groupBy("_p", "_c").agg(F.count(F.lit(1)).alias("rows"))
    official = catalog.select(F.col(parent).alias("_parent"), F.col(child).alias("_child"), T.canonical_key(parent).alias("_op"),
                              T.canonical_key(child).alias("_oc")).distinct()
    same = (missing.join(official, F.col("_c") == F.col("_oc")).filter(F.col("_p") != F.col("_op"))
            .select("_p", "_c", F.lit(f"same_{child}").alias("kind"), "_parent", "_child", F.lit(100.0).alias("score")))
    total = F.length("_c") + F.length("_oc")
    best = F.max("_share").over(Window.partitionBy("_p", "_c"))
    similar = (missing.join(official, F.col("_p") == F.col("_op"))
               .withColumn("_lcs", S.lcs_udf("_c", "_oc")).filter(F.col("_lcs") > 0)
               .withColumn("_share", F.col("_lcs") / total).withColumn("_best", best).filter(F.col("_share") == F.col("_best"))
               .select("_p", "_c", F.lit(f"similar_{child}").alias("kind"), "_parent", "_child",
                       S.score(F.col("_lcs"), total).alias("score")))
    return missing.join(same.unionByName(similar), ["_p", "_c"], "left").select(
        F.col("_p").alias(parent), F.col("_c").alias(child), F.coalesce("kind", F.lit("none")).alias("kind"),
        F.col("_parent").alias(f"catalog_{parent}"), F.col("_child").alias(f"catalog_{child}"), "score", "rows")
