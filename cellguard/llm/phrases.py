"""Mine phrases whose words stand together more often than their parts explain.

The texts of each language become a weighted de Bruijn graph: a node is a sequence of
``max_words - 1`` words, an edge a sequence of ``max_words``, and its weight says how often the
edge occurs.  Words at the end of a piece of text, which no edge starts with, are kept as
shorter sequences.  Only these two are counted in the texts; every shorter count follows from
the graph, as the flow through a node: the edges that leave it and the pieces that end there.

A node through which all text runs from one edge to one other is no crossing.  Such edges are
joined to a path, so a passage that always occurs as a whole is one path, however long it is.

Tasks count their share of the texts in tables of bounded size; Spark adds these up by whole
sequence, so a frequent word or language never lands in one task.

Odd input: a null text is empty, a null language is ``und``; a text without words adds nothing;
repeated rows count as often as they occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import compress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellguard.session import materialize

PIECE_END, BLANK = r"[.,;:!?\x0A-\x0D]+", r"[^\x20\x09]+"
END = "\n"  # no word holds a line break
TABLE_ROWS = 400_000  # sequences that a task counts before it hands them on
SHARES = 32
UNKNOWN = "und"


def word_sequences(text: str, size: int) -> Iterator[str]:
    """From every word of a text, the ``size`` words that start there; line breaks follow a piece's last word.

    A-Z are lower-cased: ``lower`` of bytes leaves all other letters as they are.
    """
    ends = [END] * (size - 1)
    words = re.findall(BLANK, re.sub(PIECE_END, f" {' '.join(ends)} ", text.encode().lower().decode())) + ends
    return map(" ".join, compress(zip(*(words[i:] for i in range(size))), map(END.__ne__, words)))


def count_edges(docs: DataFrame, max_words: int = 3, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The graph's edges and piece ends: ``lang, words, n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, Counter] = {}

        def rows():
            for lang, table in tables.items():
                keys = list(table)
                for i in range(0, len(keys), 50_000):
                    part = keys[i:i + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(part)), pc.utf8_rtrim(pa.array(part, pa.string()), f" {END}"),
                         pa.array([table[k] for k in part], pa.int64())], ["lang", "words", "n"])
            tables.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                tables.setdefault(lang.as_py(), Counter()).update(word_sequences(text.as_py(), max_words))
                if sum(map(len, tables.values())) > TABLE_ROWS:
                    yield from rows()
        yield from rows()

    texts = docs.select(F.coalesce(lang_column, F.lit(UNKNOWN)).alias("lang"), F.col(text_column).alias("text"))
    return (texts.filter("text is not null").mapInArrow(count, "lang string, words string, n long")
            .groupBy("lang", "words").agg(F.sum("n").alias("n")))


def _first(words: Column, k: int) -> Column:
    return F.substring_index(words, " ", k)


def _n_words(words: Column) -> Column:
    return F.length(words) - F.length(F.replace(words, F.lit(" "))) + 1


def node_flows(edges: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Every sequence of up to ``max_words`` words that occurs often enough: ``lang, words, size, n``.

    The flow of a sequence is the sum over all edges and piece ends that start with it, taken
    from the sequences one word longer.  Of these, only the frequent ones are kept on the way.
    The flow of the sequence without words, size 0, is the number of words of the language.
    """
    flows = edges.withColumn("size", _n_words(F.col("words")))
    for size in range(max_words, 0, -1):
        same = F.struct("words", "size", "n")
        shorter = F.struct(_first(F.col("words"), size - 1).alias("words"), (F.col("size") - 1).alias("size"), "n")
        onward = (F.when(F.col("size") != size, F.array(same))
                  .when(F.col("n") >= min_count, F.array(same, shorter)).otherwise(F.array(shorter)))
        flows = (materialize(flows.select("lang", F.inline(onward)), "flows")
                 .groupBy("lang", "words", "size").agg(F.sum("n").alias("n")))
    return flows.filter((F.col("n") >= min_count) | (F.col("size") == 0))


def compact_paths(flows: DataFrame, max_words: int) -> DataFrame:
    """Edges joined where all text runs on from one to the other: ``lang, path, place, words, n``.

    ``path`` is the last edge of the path, ``place`` the distance of an edge to it.  Two edges
    are joined if both weigh as much as the node between them.  No such path is a ring, as
    text would have to enter it somewhere, and none is longer than the piece of text it is from.
    Distances double in every round, so their number grows with the logarithm of the longest path.
    """
    edges = flows.filter(F.col("size") == max_words)
    after = F.expr("substring(words, length(substring_index(words, ' ', 1)) + 2)")
    nodes = flows.filter(F.col("size") == max_words - 1).select("lang", F.col("words").alias("node"), "n")
    heads = edges.select("lang", "words", "n", after.alias("node")).join(nodes, ["lang", "node", "n"])
    tails = edges.select("lang", F.col("words").alias("next"), "n", _first(F.col("words"), max_words - 1).alias("node"))
    links = materialize(heads.join(tails, ["lang", "node", "n"]).select("lang", "words", "next", F.lit(1).alias("steps")),
                        "path-links")
    while True:
        onward = links.select("lang", F.col("words").alias("next"), F.col("next").alias("far"), F.col("steps").alias("more"))
        longer = materialize(links.join(onward, ["lang", "next"], "left").select(
            "lang", "words", F.coalesce("far", "next").alias("next"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("far").isNotNull().alias("moved")),
            "path-links")
        links = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            break
    return edges.join(links, ["lang", "words"], "left").select(
        "lang", F.coalesce("next", "words").alias("path"), F.coalesce("steps", F.lit(0)).alias("place"), "words", "n")


def passages(paths: DataFrame, min_words: int = 4) -> DataFrame:
    """The text of every path of at least ``min_words`` words: ``lang, path, passage, n_words, n``."""
    first = F.col("edges")[0]["words"]
    rest = F.transform(F.slice("edges", 2, F.greatest(F.size("edges") - 1, F.lit(0))),
                       lambda e: F.substring_index(e["words"], " ", -1))
    return (paths.groupBy("lang", "path", "n")
            .agg(F.array_sort(F.collect_list(F.struct((-F.col("place")).alias("place"), "words"))).alias("edges"))
            .select("lang", "path", F.array_join(F.concat(F.array(first), rest), " ").alias("passage"), "n")
            .withColumn("n_words", _n_words(F.col("passage"))).filter(F.col("n_words") >= min_words))


def _cuts(candidates: DataFrame, flows: DataFrame, max_words: int) -> DataFrame:
    """The lowest-scoring cut of each candidate: ``lang, words, size, n, score, l, r``."""
    part = flows.select("lang", F.col("words").alias("part"), F.col("n").alias("part_n"))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "*", F.expr("substring_index(words, ' ', k)").alias("left"), F.expr("substring_index(words, ' ', k - size)").alias("right"))
    scored = (cuts.join(part.withColumnsRenamed({"part": "left", "part_n": "l"}), ["lang", "left"])
              .join(part.withColumnsRenamed({"part": "right", "part_n": "r"}), ["lang", "right"]))
    whole = lambda c: F.col(c).cast("decimal(16,0)")
    exact = (F.lit(1_000_000).cast("decimal(7,0)") * (whole("n") * whole("n")).cast("decimal(31,0)"))
    scored = scored.withColumn("top", exact).withColumn("bottom", whole("l") * whole("r"))
    return (scored.groupBy("lang", "words", "size", "n")
            .agg(F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "words", "size", "n", "cut.score", "cut.l", "cut.r"))


def mine_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10, covered_percent: int = 50, top: int = 2000,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score, passage_words``.

    A phrase of 2 to ``max_words`` words that occurs ``a`` times, at least ``min_count``, scores
    ``floor(10^6 * a * a / (l * r))`` at its weakest cut, whose sides occur ``l`` and ``r`` times.
    It is dropped if a longer one that holds it occurs ``covered_percent`` of its times or more.
    ``n`` counts the language's words, ``passage_words`` those of the path that the phrase lies on.
    """
    edges = count_edges(docs, max_words, text_column, lang_column)
    flows = materialize(node_flows(edges, max_words, min_count), "frequent-flows")
    paths = compact_paths(flows, max_words)
    lengths = paths.join(paths.groupBy("lang", "path").agg((F.max("place") + max_words).alias("passage_words")),
                         ["lang", "path"]).select("lang", "words", "passage_words")
    candidates = flows.filter("size > 1")
    inner = candidates.filter("size > 2").select(
        "lang", "size", F.col("n").alias("cover"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("k"), "words")
    inner = inner.select("lang", "cover", F.explode(F.expr(
        "transform(sequence(k, size), e -> substring_index(substring_index(words, ' ', e), ' ', -k))")).alias("words"))
    covers = inner.groupBy("lang", "words").agg(F.max("cover").alias("cover"))
    kept = (candidates.join(covers, ["lang", "words"], "left")
            .filter(F.coalesce(F.col("cover") * 100 < F.col("n") * covered_percent, F.lit(True))).drop("cover"))
    order = (F.desc("score"), F.desc("n"), "words")
    totals = flows.filter("size = 0").select("lang", F.col("n").alias("total"))
    share = F.pmod(F.xxhash64("words"), F.lit(SHARES))  # each share's best first, so that no task sorts a whole language
    in_share = F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (_cuts(kept, flows, max_words).withColumn("rank", in_share).filter(F.col("rank") <= top)
            .withColumn("rank", rank).filter(F.col("rank") <= top)
            .join(totals, "lang").join(lengths, ["lang", "words"], "left")
            .select("lang", F.col("rank").cast("long").alias("rank"), F.col("words").alias("phrase"), F.col("n").alias("a"),
                    "l", "r", F.col("total").alias("n"), "score",
                    F.coalesce("passage_words", "size").cast("long").alias("passage_words")))
