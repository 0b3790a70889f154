"""Reject poor documents by their own shape and by lines their host repeats everywhere.

Every text is measured once: words, symbols, repeated lines and repeated
five-word windows.  Lines are normalised and hashed, and for each host the number
of different documents that hold a line is counted.  Lines above the limit are
boilerplate and are removed; a document that little is left of is rejected.

Copies of one document are not different documents.  Exact copies count once.  Edited
copies are told apart from documents that share a few notices by what they hold of
their own: three-word sequences that stand in no line found in many texts.  An edit
adds only a few of those, so all texts that hold hardly anything of their own count as
one document; the others count once per least sequence of their own.  So a text that was
copied a thousand times does not turn into boilerplate and vanish altogether, and
notices do not hide each other, however long they are.

Odd input: a null text is an empty one and fails for want of words; null is a
host of its own; rows repeated in full are judged alike; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.session import materialize

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
#: Sequences that stand for a line, and the share of a text's words that it needs of its own to count by itself:
#: copies alike to 80 % in sequences of five words differ in fewer.
LINE_MARKS, OWN_SHARE = 8, 1 / 9
_SPLITS = 16
_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "lines array<struct<line: long, words: int, marks: array<long>>>")


def line_hash(line: str) -> int:
    """Signed 64-bit hash of a line without regard to case and spacing."""
    h = xxhash.xxh64_intdigest(" ".join(line.lower().split()))
    return h - (1 << 64) if h >= 1 << 63 else h


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words, given the words' 64-bit hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out = (out ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def repeated_words(words: np.ndarray, width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur twice or more in the text."""
    windows = _window_hashes(words, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    again = np.zeros(len(windows), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(again)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def line_marks(words: np.ndarray, line_of: np.ndarray) -> dict[int, list[int]]:
    """The least hashes among the three-word sequences of each line, by the line of each word."""
    runs = _window_hashes(words, 3).astype(np.int64)
    whole = np.flatnonzero(line_of[:len(runs)] == line_of[2:]) if len(runs) else np.empty(0, dtype=np.int64)
    runs, lines = runs[whole], line_of[whole]
    order = np.lexsort((runs, lines))
    runs, lines = runs[order], lines[order]
    starts = np.flatnonzero(np.diff(lines, prepend=lines[:1] - 1))
    return {int(lines[a]): runs[a:min(a + LINE_MARKS, z)].tolist() for a, z in zip(starts, np.append(starts[1:], len(lines)))}


def measure(text: str) -> tuple:
    """The measures of one text, in the order of ``_MEASURES``."""
    words = text.encode().split()
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    keys, lengths = [line_hash(x) for x in lines], [len(x.encode().split()) for x in lines]
    sizes: dict[int, int] = {}
    for h, n in zip(keys, lengths):
        sizes[h] = sizes.get(h, 0) + n
    places = {h: i for i, h in enumerate(sizes)}
    marks = line_marks(hashes, np.repeat(np.array([places[h] for h in keys], dtype=np.int64), lengths))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(hashes),
            [{"line": h, "words": n, "marks": marks.get(i, [h])} for i, (h, n) in enumerate(sizes.items())])


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _MEASURES.split(", ", 5)]
    types = [pa.int64()] * 5 + [pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int32()), ("marks", pa.list_(pa.int64()))]))]
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            rows = [measure(x or "") for x in part.column("text").to_pylist()]
            own = [pa.array(list(v), t) for v, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), part.column("host"), *own],
                names=["doc_id", "text_key", "host", *names])


def _among(lines: DataFrame, spots: DataFrame, how: str = "left_semi") -> DataFrame:
    """The lines that are among ``spots``, or those that aren't; the holders of one line are split among tasks."""
    parts = spots.select("spot", F.explode(F.sequence(F.lit(0), F.lit(_SPLITS - 1))).alias("part"))
    return (lines.withColumn("part", F.pmod("row_key", F.lit(_SPLITS)).cast("int")).join(parts, ["spot", "part"], how)
            .drop("part"))


def _identities(lines: DataFrame, held: DataFrame, in_many: DataFrame) -> DataFrame:
    """What tells apart the texts that hold lines found in many: ``host_key, text_key, identity``.

    One row stands for all exact copies of a text on a host.
    """
    texts = materialize(held.groupBy("host_key", "text_key").agg(F.min("row_key").alias("row_key")), "texts")
    known = materialize(held.groupBy("host_key", "spot").agg(F.min("marks").alias("marks"))
                        .select("host_key", F.explode("marks").alias("mark")).distinct(), "known-marks")
    rest = _among(lines.join(texts.select("row_key"), "row_key", "left_semi"), in_many, "left_anti")
    marks = (rest.select("row_key", "host_key", "n_words", (F.col("words") / F.size("marks")).alias("weight"),
                         F.explode("marks").alias("mark"))
             .join(known, ["host_key", "mark"], "left_anti").groupBy("row_key")
             .agg(F.min("mark").alias("mark"), (F.sum("weight") >= OWN_SHARE * F.first("n_words")).alias("by_itself")))
    return (texts.join(marks, "row_key", "left")
            .select("host_key", "text_key", F.when(F.col("by_itself"), F.col("mark")).otherwise(0).alias("identity")))


def judge_documents(docs: DataFrame, max_share: float = 0.01, min_documents: int = 10, min_words: int = 10,
                    max_repeat_percent: int = 20, min_rest: float = 0.3, id_column: str = "doc_id",
                    text_column: str = "text", host_column: str = "source") -> DataFrame:
    """One row per document with its measures, verdict and boilerplate lines.

    A line is boilerplate on a host if at least ``min_documents`` different
    documents, and more than ``max_share`` of the host's, hold it.  A document
    passes if it has ``min_words`` words, at most ``max_repeat_percent`` percent
    of them in repeated windows, and without boilerplate still ``min_words``
    words and ``min_rest`` of its words.

    Columns: the id, ``text_key`` (hash of the text), the measures, ``rest_words``,
    ``boilerplate`` (hashes of lines to remove), ``base_failed`` and ``kept``.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    measured = materialize(
        docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                    F.col(host_column).cast("string").alias("host"), F.col(text_column).alias("text"))
        .mapInArrow(_measure_batches, f"doc_id {id_type}, text_key long, host string, {_MEASURES}")
        .withColumns({"row_key": F.xxhash64("host", F.lit(0), "doc_id", "text_key"), "host_key": F.xxhash64("host", F.lit(0))})
        .drop("host"), "measured")
    lines = (measured.select("row_key", "text_key", "host_key", "n_words", F.inline("lines"))
             .withColumn("spot", F.xxhash64("host_key", "line")))
    # Few lines have many holders.  Only theirs are told apart by text, which keeps the shuffles small; stored
    # tables have a known size, by which Spark can choose to broadcast them.
    often = materialize(lines.groupBy("spot").count().filter(F.col("count") >= min_documents).select("spot"), "frequent-lines")
    holders = _among(lines.select("spot", "row_key", "text_key"), often)
    in_many = materialize(holders.groupBy("spot").agg(F.count_distinct("text_key").alias("texts"))
                          .filter(F.col("texts") >= min_documents).select("spot"), "shared-lines")
    held = materialize(_among(lines, in_many), "holders")
    hosts = (measured.select("host_key", "text_key").distinct().groupBy("host_key")
             .agg(F.count("*").alias("host_documents")))
    frequent = (held.select("host_key", "text_key", "spot").distinct()
                .join(_identities(lines, held, in_many), ["host_key", "text_key"])
                .select("host_key", "spot", "identity").distinct()
                .groupBy("host_key", "spot").agg(F.count("*").alias("documents"))
                .filter(F.col("documents") >= min_documents).join(hosts, "host_key")
                .filter(F.col("documents") > max_share * F.col("host_documents")).select("spot"))
    removed = (_among(held, frequent).select("row_key", "line", "words").distinct().groupBy("row_key")
               .agg(F.sum("words").alias("removed_words"), F.collect_list("line").alias("boilerplate")))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rest = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (measured.join(removed, "row_key", "left")
            .select("doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    rest.alias("rest_words"), "boilerplate", base_failed.alias("base_failed"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rest_words") >= min_words)
                        & (F.col("rest_words") >= min_rest * F.col("n_words")))
            .withColumnRenamed("doc_id", id_column))


def _without_lines(text: pd.Series, lines: pd.Series) -> pd.Series:
    """Each text without the lines whose hashes are given."""
    def strip(t, hashes):
        if hashes is None or t is None:
            return t
        gone = set(hashes)
        return "\n".join(x for x in t.split("\n") if not x.strip(SPACES) or line_hash(x) not in gone)
    return pd.Series([strip(t, h) for t, h in zip(text, lines)], dtype=object)


def apply_quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        host_column: str = "source", **rules) -> DataFrame:
    """The documents that pass, without their boilerplate lines; columns as in ``docs``."""
    verdicts = (judge_documents(docs, id_column=id_column, text_column=text_column, host_column=host_column, **rules)
                .filter("kept").select(F.col(id_column).alias("__id"), F.col("text_key").alias("__key"),
                                       F.col("boilerplate").alias("__lines"))
                .dropDuplicates(["__id", "__key"]))
    cleaned = F.when(F.col("__lines").isNull(), F.col(text_column)).otherwise(
        F.pandas_udf(_without_lines, "string")(F.col(text_column), F.col("__lines")))
    joined = docs.join(verdicts, F.col(id_column).eqNullSafe(F.col("__id"))
                       & (F.xxhash64(text_column) == F.col("__key")))
    return joined.withColumn(text_column, cleaned).select(*[F.col(f"`{c}`") for c in docs.columns])
