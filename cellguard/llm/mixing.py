"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source, each source gets a target from its weight, and the
ratio of target to size is the source's repetition rate.  A document is emitted
``floor(rate)`` times, plus one more copy with probability equal to the
fraction; the draw is a hash of the document, so a rerun takes the same copies.

Everything is a DataFrame expression.  Only one row per source meets in a single
task, and the documents join those rows without a shuffle while they are few.

Odd input: a null text has size 0; null is a source of its own, ordered last; a
source without words gets target 0 and is left out of the mix; rows repeated in
full draw alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellguard.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """One row per source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order take the
    weights in turn.  ``share`` of all words is dealt out by weight; a target
    stops at ``max_repeats`` times its source, and the excess goes to the others
    by weight until none is above.  With the sources sorted by the level at
    which they fill up, the final level is the greatest of the levels reached
    when the first 0, 1, 2, ... sources are full.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_turn) - 1) % len(weights) + 1
    everything = Window.partitionBy()
    weighted = (per_source
                .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
                .withColumn("full", F.col("source_size") * float(max_repeats))
                .withColumn("budget", F.least(F.sum("source_size").over(everything) * float(share),
                                              F.sum("full").over(everything))))
    by_fill = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("full"), F.col("level") * F.col("weight")).alias("target")))


def _copies(docs: DataFrame, weights: Sequence[float], share: float, max_repeats: float, seed: int,
            id_column: str, text_column: str, source_column: str) -> DataFrame:
    """``docs`` with one added struct column ``__mix``: size, source_size, target, copies."""
    size = word_count(F.col(text_column))
    targets = materialize(source_targets(docs.select(F.col(source_column).alias("source"), size.alias("size")),
                                         weights, share, max_repeats), "source-targets")
    targets = targets.select(F.struct("*").alias("__source"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), F.lit(1 << 40)) / float(1 << 40)
    rate = F.when(F.col("__source.source_size") > 0,
                  F.col("__source.target") / F.col("__source.source_size")).otherwise(0.0)
    copies = F.floor(rate) + F.when(F.col("__mix.draw") < rate - F.floor(rate), 1).otherwise(0)
    return (docs.withColumn("__mix", F.struct(size.alias("size"), draw.alias("draw")))
            .join(targets, F.col(source_column).eqNullSafe(F.col("__source.source")), "left")
            .withColumn("__mix", F.struct(F.col("__mix.size").alias("size"), F.col("__source.source_size"),
                                          F.col("__source.target"), copies.cast("int").alias("copies")))
            .drop("__source"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_repeats: float = 2.0, seed: int = 17, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: its id, size, source_size, target of its source and number of copies."""
    needed = docs.select(*dict.fromkeys((id_column, text_column, source_column)))
    return (_copies(needed, weights, share, max_repeats, seed, id_column, text_column, source_column)
            .select(id_column, "__mix.*"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_repeats: float = 2.0, seed: int = 17, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as its copies say, with the same columns."""
    counted = _copies(docs, weights, share, max_repeats, seed, id_column, text_column, source_column)
    return (counted.filter("__mix.copies > 0")
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__mix.copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
