"""Exact and near duplicates.  Rows are reported, never removed or merged.

Exact duplicates
    Records are identical when every data column is equal, nulls equal to
    nulls.  Groups come from one partially-aggregated ``groupBy`` over the
    data columns, so a record repeated in a third of the table is counted
    map-side; members are found by a null-safe join back to the rows, where
    adaptive execution splits a hot group across tasks.

Near duplicates (the blocked fuzzy self-join)
    Two names *match* when their rows share the block values exactly (raw),
    their canonical keys differ, the key lengths differ by at most
    ``length_gap``, and ``200 * LCS >= threshold * (len_a + len_b)`` on the keys.
    The join is exact and never caps a block:

    1. rows are reduced to distinct ``(block, key)`` with a row count ``n``;
    2. a block of more than ``bucket_keys`` keys is cut into parts, by length and
       then by hash.  Parts whose lengths are within the gap meet in pairs, one
       group per pair, so memory is bounded and a block that holds a third of the
       table is spread over many tasks.  A key is sent once per part that its own
       one meets, which for most blocks is once;
    3. within a group, pairs are compared as arrays: first the letters of the keys,
       which rules out nearly all pairs and no match, then the exact LCS.

    The number of comparisons grows with the square of a block's keys: at 92 % alike,
    names made of common words share no part that is rare enough to look them up by.

    Record pairs expand key pairs back to rows (``n_a * n_b`` per key pair);
    pair counts use ``sum(n_a * n_b)`` and skip the expansion.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellguard.functions import similarity as S
from cellguard.functions import text as T
from cellguard.session import materialize

DEFAULT_BUCKET_KEYS = 65536


# --------------------------------------------------------------------------
# exact duplicates
# --------------------------------------------------------------------------

def duplicate_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct record with its ``count``."""
    return df.groupBy(*columns).count()


def surplus_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``surplus`` = rows minus distinct rows (0 for an empty table)."""
    return duplicate_groups(df, columns).agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("surplus"))


def exact_duplicate_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row of each group of two or more identical records, with ``members``."""
    groups = (duplicate_groups(df, columns).filter(F.col("count") > 1)
              .withColumnRenamed("count", "members"))
    r, g = df.alias("r"), groups.alias("g")
    cond = [F.col(f"r.`{c}`").eqNullSafe(F.col(f"g.`{c}`")) for c in columns]
    return r.join(g, cond, "inner").select("r.*", F.col("g.members").cast("long").alias("members"))


def exact_group_edges(df: DataFrame, columns: Sequence[str], row_id: str = "row_id") -> DataFrame:
    """Edges linking each member of a duplicate group to the group's least row id.

    A star per group: connectivity equals that of all pairs, with one edge per
    member instead of a quadratic number.
    """
    groups = (df.groupBy(*columns)
              .agg(F.min(row_id).alias("root"), F.count(F.lit(1)).alias("members"))
              .filter(F.col("members") > 1))
    r, g = df.alias("r"), groups.alias("g")
    cond = [F.col(f"r.`{c}`").eqNullSafe(F.col(f"g.`{c}`")) for c in columns]
    return (r.join(g, cond, "inner")
            .select(F.col(f"r.{row_id}").alias("src"), F.col("g.root").alias("dst"))
            .filter(F.col("src") != F.col("dst")))


# --------------------------------------------------------------------------
# near duplicates
# --------------------------------------------------------------------------

def keyed_rows(rows: DataFrame, block: Sequence[str], name: str,
               row_id: str = "row_id") -> DataFrame:
    """``row_id, *block, name, key``: the rows that take part, with their name key."""
    return rows.select(row_id, *block, name, T.canonical_key(name).alias("key"))


def block_keys(keyed: DataFrame, block: Sequence[str]) -> DataFrame:
    """Distinct ``(block, key)`` with the number of rows ``n``."""
    return keyed.groupBy(*block, "key").agg(F.count(F.lit(1)).alias("n"))


def key_pairs(keys: DataFrame, block: Sequence[str], threshold: float = 92,
              length_gap: int = 5, bucket_keys: int = DEFAULT_BUCKET_KEYS) -> DataFrame:
    """Matching key pairs per block: ``*block, key_a, key_b, n_a, n_b, score``.

    ``key_a < key_b`` in code-point order; ``n_a``/``n_b`` are their row counts.
    """
    # Read three times below; written once, the rows are scanned, keyed and grouped once.
    k = materialize(keys.select(*block, "key", "n", F.length("key").alias("len")), "name-keys")
    k = k.join(_meetings(k, block, length_gap, bucket_keys), [*block, "len"])
    own = F.struct("stretch", F.pmod(F.xxhash64("key"), "splits").cast("int").alias("split"))
    k = (k.withColumn("own", own).withColumn("other", F.explode("meets"))
         .select(*block, "key", "n", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                 (F.col("own") <= F.col("other")).alias("is_low")))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(list(batches)).combine_chunks()
        low = group.column("is_low").to_numpy()
        alone = group.column("low")[0] == group.column("high")[0]
        sides = [group] if alone else [group.filter(low), group.filter(~low)]
        if not all(side.num_rows for side in sides):
            return
        names = [S.NameKeys(side.column("key").to_pylist()) for side in sides]
        for i, j, lcs in S.similar_pairs(names[0], names[-1], threshold, length_gap):
            for at in range(0, len(i), 10_000):
                l, r = sides[0].take(i[at:at + 10_000]), sides[-1].take(j[at:at + 10_000])
                columns = [*[l.column(c) for c in block], l.column("key"), r.column("key"), l.column("n"), r.column("n"),
                           pa.array(lcs[at:at + 10_000], pa.int32())]
                yield from pa.table(columns, names=[*block, "key_l", "key_r", "n_l", "n_r", "lcs"]).combine_chunks().to_batches()

    shape = StructType([keys.schema[c] for c in block]).add("key_l", "string").add("key_r", "string").add(
        "n_l", "long").add("n_r", "long").add("lcs", "integer")
    found = k.groupBy(*block, "low", "high").applyInArrow(match, shape)
    swap = F.col("key_l") > F.col("key_r")
    pick = lambda c, x, y: F.when(swap, F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}"))
    return found.select(*block, pick("key", "r", "l").alias("key_a"), pick("key", "l", "r").alias("key_b"),
                        pick("n", "r", "l").alias("n_a"), pick("n", "l", "r").alias("n_b"),
                        S.score(F.col("lcs"), F.length("key_l") + F.length("key_r")).alias("score"))


def _meetings(keys: DataFrame, block: Sequence[str], length_gap: int, part_keys: int) -> DataFrame:
    """Per block and key length: the ``stretch`` of lengths it is in, its ``splits``, and the parts it ``meets``.

    A stretch holds about ``part_keys`` keys; one that a frequent length fills beyond that is
    split by hash.  Blocks of a single key are left out.
    """
    upto = Window.partitionBy(*block).orderBy("len").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lengths = (keys.groupBy(*block, "len").agg(F.count(F.lit(1)).alias("m"))
               .withColumn("stretch", F.floor((F.sum("m").over(upto) - F.col("m")) / part_keys).cast("int"))
               .withColumn("all", F.sum("m").over(Window.partitionBy(*block))).filter("all > 1"))
    stretches = (lengths.groupBy(*block, "stretch")
                 .agg(F.min("len").alias("least"), F.max("len").alias("most"), F.ceil(F.sum("m") / part_keys).cast("int").alias("splits")))
    others = stretches.select(*block, F.struct("stretch", "least", "most", "splits").alias("o"))
    near = (F.col("o.least") <= F.col("most") + length_gap) & (F.col("least") <= F.col("o.most") + length_gap)
    parts = F.transform(F.sequence(F.lit(0), F.col("o.splits") - 1),
                        lambda x: F.struct(F.col("o.stretch").alias("stretch"), x.alias("split")))
    meets = (stretches.join(others, list(block)).filter(near).groupBy(*block, "stretch", "splits")
             .agg(F.flatten(F.collect_list(parts)).alias("meets")))
    return lengths.select(*block, "len", "stretch").join(meets, [*block, "stretch"])


def record_pairs(keyed: DataFrame, pairs: DataFrame, block: Sequence[str], name: str,
                 row_id: str = "row_id", decision: str = "pending review") -> DataFrame:
    """Expand key pairs to row pairs, the lower row id as side A."""
    a = keyed.select(*block, F.col("key").alias("key_a"), F.col(row_id).alias("id_1"),
                     F.col(name).alias("name_1"))
    b = keyed.select(*block, F.col("key").alias("key_b"), F.col(row_id).alias("id_2"),
                     F.col(name).alias("name_2"))
    joined = (pairs.select(*block, "key_a", "key_b", "score")
              .join(a, [*block, "key_a"]).join(b, [*block, "key_b"]))
    first = F.col("id_1") < F.col("id_2")
    return joined.select(
        F.least("id_1", "id_2").alias(f"{row_id}_a"),
        F.greatest("id_1", "id_2").alias(f"{row_id}_b"),
        *block,
        F.when(first, F.col("name_1")).otherwise(F.col("name_2")).alias(f"{name}_a"),
        F.when(first, F.col("name_2")).otherwise(F.col("name_1")).alias(f"{name}_b"),
        "score",
        F.lit(decision).alias("decision"))


def pair_count(pairs: DataFrame) -> DataFrame:
    """One row ``pairs``: the number of record pairs, without expanding them."""
    return pairs.agg(F.coalesce(F.sum(F.col("n_a") * F.col("n_b")), F.lit(0))
                     .cast("long").alias("pairs"))


def record_rows(rows: DataFrame, block: Sequence[str], name: str) -> DataFrame:
    """Rows that take part in record matching: block values and name present."""
    cond = F.lit(True)
    for c in [*block, name]:
        cond = cond & T.is_present(c)
    return rows.filter(cond)


def typo_rows(rows: DataFrame, block: Sequence[str], name: str) -> DataFrame:
    """Rows that take part in typo matching: name present, block values not null."""
    cond = T.is_present(name)
    for c in block:
        cond = cond & F.col(c).isNotNull()
    return rows.filter(cond)


# --------------------------------------------------------------------------
# registry-level compositions
# --------------------------------------------------------------------------

def record_match(rows: DataFrame, block: Sequence[str], name: str, threshold: float = 92,
                 length_gap: int = 5, row_id: str = "row_id") -> tuple[DataFrame, DataFrame]:
    """``(keyed rows, key pairs)`` for record matching (block and name present)."""
    keyed = keyed_rows(record_rows(rows, block, name), block, name, row_id)
    return keyed, key_pairs(block_keys(keyed, block), block, threshold, length_gap)


def typo_key_pairs(rows: DataFrame, block: Sequence[str], name: str, threshold: float = 92,
                   length_gap: int = 5, row_id: str = "row_id") -> DataFrame:
    """Key pairs per block for typo detection (name present, block not null)."""
    keyed = keyed_rows(typo_rows(rows, block, name), block, name, row_id)
    return key_pairs(block_keys(keyed, block), block, threshold, length_gap)


def record_key_pairs_of_typo_pairs(typo_pairs: DataFrame, block: Sequence[str]) -> DataFrame:
    """The record-matching key pairs, taken from the typo key pairs of the same rows.

    Within a block whose values are all present, typo matching and record
    matching take part with exactly the same rows, so their key pairs are the
    same; record matching only leaves out blocks with a blank value.  One
    fuzzy join then serves both.
    """
    cond = F.lit(True)
    for c in block:
        cond = cond & T.is_present(c)
    return typo_pairs.filter(cond)


def distinct_key_pairs(pairs: DataFrame) -> DataFrame:
    """One row per key pair, however many blocks produce it."""
    return pairs.groupBy("key_a", "key_b").agg(F.max("score").alias("score"))


def typo_finding(pairs: DataFrame, block: Sequence[str], column: str = "name") -> DataFrame:
    """One finding: distinct key pairs, with the lowest (block, key_a, key_b) as example."""
    lowest = F.min(F.struct(*[F.col(b) for b in block], "key_a", "key_b"))
    return (pairs.groupBy()
            .agg(F.count_distinct("key_a", "key_b").alias("cases"), lowest.alias("_low"))
            .filter(F.col("cases") > 0)
            .select(F.lit(column).alias("column"), F.lit("possible_typo").alias("problem"),
                    F.col("cases").cast("long").alias("cases"),
                    F.concat(F.col("_low.key_a"), F.lit("  <->  "), F.col("_low.key_b")).alias("example")))


def pairs_by_block(keyed: DataFrame, pairs: DataFrame, block: Sequence[str]) -> DataFrame:
    """Record pairs and participating rows per block, for blocks with a pair."""
    p = pairs.groupBy(*block).agg(F.sum(F.col("n_a") * F.col("n_b")).cast("long").alias("pairs"))
    r = keyed.groupBy(*block).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return p.join(r, list(block)).select(*block, "pairs", "rows")


def pairs_across_groups(rows: DataFrame, block: str, group: str, name: str, threshold: float = 92,
                        length_gap: int = 5, row_id: str = "row_id", sentinels=T.DEFAULT_SENTINELS) -> DataFrame:
    """Equal or near-equal names in different groups of one block, one row per pair of
    ``(block, group, name)`` keys.

    Columns: ``block, group_a, name_a, group_b, name_b, score, rows_a, rows_b, row_id_a,
    row_id_b`` under the given column names; side a has the lower group.  Names are matched
    once per block, however many groups hold them; equal names need no matching.
    """
    taking_part = F.lit(True)
    for c in (block, group, name):
        taking_part = taking_part & T.is_present(c) & ~T.is_sentinel(c, sentinels)
    held = materialize(rows.filter(taking_part)
                       .select(row_id, *[T.canonical_key(c).alias(k) for c, k in ((block, "_b"), (group, "_g"), (name, "key"))])
                       .groupBy("_b", "_g", "key").agg(F.count(F.lit(1)).alias("n"), F.min(row_id).alias("id")), "held-names")
    names = held.groupBy("_b", "key").agg(F.sum("n").alias("n"))
    near = key_pairs(names, ["_b"], threshold, length_gap).select("_b", "key_a", "key_b", "score")

    def side(x: str) -> DataFrame:
        return held.select("_b", F.col("key").alias(f"key_{x}"), F.struct("_g", "key", "n", "id").alias(x))

    different = F.col("a._g") != F.col("b._g")
    unlike = near.join(side("a"), ["_b", "key_a"]).join(side("b"), ["_b", "key_b"]).filter(different)
    equal = (side("a").join(side("b").withColumnRenamed("key_b", "key_a"), ["_b", "key_a"])
             .filter(F.col("a._g") < F.col("b._g")).withColumn("score", F.lit(100.0)))
    both = unlike.select("_b", "a", "b", "score").unionByName(equal.select("_b", "a", "b", "score"))
    low, high = F.least("a", "b"), F.greatest("a", "b")  # by group first
    return both.select(F.col("_b").alias(block), low.alias("a"), high.alias("b"), "score").select(
        block, F.col("a._g").alias(f"{group}_a"), F.col("a.key").alias(f"{name}_a"), F.col("b._g").alias(f"{group}_b"),
        F.col("b.key").alias(f"{name}_b"), "score", F.col("a.n").alias("rows_a"), F.col("b.n").alias("rows_b"),
        F.col("a.id").alias(f"{row_id}_a"), F.col("b.id").alias(f"{row_id}_b"))
