"""Label the languages of a text, span by span where it mixes them.

Languages are scored per word by character trigrams learned from labelled texts.
The script of a word's letters first narrows the candidates to the languages
written in it.  A Viterbi pass over the words then picks the best sequence of
languages, where each switch costs a penalty, so a short loan word stays in its
sentence's language while a real change of language starts a new span.  The
language with most words wins; its share of the words is the score.

The model is a table of ``buckets`` log-probabilities per language.  It is
trained on a sample of labelled rows, ``train_rows`` on average; that bound is a
parameter.  All texts are scored whole.

Odd input: a null text, or one without letters, is ``und`` with score 0; without
a labelled text everything is ``und``; repeated rows are labelled alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: First code point of a block, and the script that its letters belong to.
SCRIPTS = [(0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
           (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Indic"), (0x0E00, "Thai"), (0x0E80, "Other"),
           (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
           (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Other"),
           (0xF900, "Han"), (0xFB00, "Other"), (0x20000, "Han")]
_STARTS = np.array([x for x, _ in SCRIPTS], dtype=np.uint32)
_NAMES = sorted({x for _, x in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(x) for _, x in SCRIPTS], dtype=np.uint8)
_LETTER = np.array([chr(x).isalpha() for x in range(0x30000)])
_BATCH_CHARS = 1_000_000


class Characters:
    """The characters of several texts in one array, with each letter-bearing word's place."""

    def __init__(self, texts: list[str], buckets: int):
        joined = "\n" + "\n".join(texts).lower() + "\n"
        if len(joined) != sum(map(len, texts)) + len(texts) + 1:  # a few letters grow in lower case
            joined = "\n" + "\n".join("".join(c.lower()[0] for c in x) for x in texts) + "\n"
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
        letter = _LETTER[np.minimum(code, len(_LETTER) - 1)]
        space = (code == 32) | ((code >= 9) & (code <= 13))
        text_of = np.repeat(np.arange(len(texts) + 1), [*(len(x) + 1 for x in texts), 1])
        code[space] = 32
        self.at = np.flatnonzero(letter)  # each letter stands for the trigram around it
        mixed = (code[self.at - 1].astype(np.uint64) * np.uint64(0x9E3779B1)
                 + code[self.at].astype(np.uint64) * np.uint64(0x85EBCA77C2B2AE63)
                 + code[self.at + 1].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        self.gram = ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
                     >> np.uint64(20)).astype(np.int64) % buckets
        self.script = _SCRIPT[np.searchsorted(_STARTS, code[self.at], side="right") - 1]
        word_at = np.cumsum(space)[self.at]
        self.first = np.flatnonzero(np.diff(word_at, prepend=-1))  # of each word with a letter
        # A break before a text's first character belongs to the text.
        self.text = np.minimum(text_of[np.maximum(self.at[self.first] - 1, 0)], len(texts) - 1) if len(self.at) else word_at
        begins = np.concatenate([[0], np.cumsum([len(x) + 1 for x in texts])])
        starts_word = space[:-1] & ~space[1:]
        counted = np.concatenate([[0], np.cumsum(starts_word)])
        self.word = counted[self.at[self.first]] - counted[begins[self.text]] - 1 if len(self.at) else word_at


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about ``_BATCH_CHARS`` bytes of text, a longer text alone."""
    for batch in batches:
        sizes = [len(x or "") for x in batch.column("text").to_pylist()]
        at = held = 0
        for i, n in enumerate(sizes):
            if held and held + n > _BATCH_CHARS:
                yield batch.slice(at, i - at)
                at, held = i, 0
            held += n + 1
        if held:
            yield batch.slice(at)


def viterbi(scores: np.ndarray, text: np.ndarray, n_texts: int, penalty: float) -> np.ndarray:
    """The best language of each word; ``scores`` has a row per word, in order within each text.

    All texts advance together, a word at a time, so the work is in array
    operations however short the texts are.
    """
    count = np.bincount(text, minlength=n_texts)
    first = np.concatenate([[0], np.cumsum(count)[:-1]])
    longest = np.argsort(-count, kind="stable")
    first, count = first[longest], count[longest]
    active = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), side="left")
    switched = np.zeros(scores.shape, dtype=bool)
    best = np.zeros(len(scores), dtype=np.int16)
    total = np.zeros((n_texts, scores.shape[1]), dtype=np.float32)
    for t, n in enumerate(active):
        rows, own = first[:n] + t, total[:n]
        if t:
            top = own.max(axis=1, keepdims=True) - penalty
            switched[rows] = own < top
            np.maximum(own, top, out=own)
        own += scores[rows]
        best[rows] = own.argmax(axis=1)
    path = np.empty(len(scores), dtype=np.int16)
    state = np.zeros(n_texts, dtype=np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        rows = first[:n] + t
        ends = count[:n] == t + 1
        state[:n] = np.where(ends, best[rows], state[:n])
        path[rows] = state[:n]
        if t:
            state[:n] = np.where(switched[rows, state[:n]], best[rows - 1], state[:n])
    return path


class LanguageModel:
    """Trigram log-probabilities and scripts per language."""

    def __init__(self, languages: list[str], table: np.ndarray, scripts: np.ndarray):
        self.languages, self.table, self.scripts = languages, table, scripts

    def label(self, texts: list[str | None], penalty: float) -> list[tuple[str, float, list[dict]]]:
        """For each text its language, that language's share of the words, and the spans."""
        out: list[tuple[str, float, list[dict]]] = [(UNKNOWN, 0.0, [])] * len(texts)
        chars = Characters([x or "" for x in texts], len(self.table))
        if not len(chars.at) or not self.languages:
            return out
        scores = np.add.reduceat(self.table[chars.gram], chars.first, axis=0)
        fits = self.scripts[chars.script[chars.first]]
        scores[~fits & fits.any(axis=1, keepdims=True)] -= 1000
        path = viterbi(scores, chars.text, len(texts), penalty)
        cut = np.flatnonzero(np.diff(chars.text, prepend=-1))
        for a, z in zip(cut, np.append(cut[1:], len(path))):
            own, word = path[a:z], chars.word[a:z]
            votes = np.bincount(own)
            turns = np.flatnonzero(np.diff(own, prepend=-1))
            ends = np.append(turns[1:], len(own)) - 1
            spans = [{"lang": self.languages[own[i]], "start_word": int(word[i]), "end_word": int(word[j]) + 1}
                     for i, j in zip(turns, ends)]
            top = int(votes.argmax())
            out[chars.text[a]] = (self.languages[top], float(votes[top] / len(own)), spans)
        return out


def train_language_model(labelled: DataFrame, buckets: int = 1 << 16, language_rows: int = 20_000,
                         text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Count trigrams and scripts over all labelled texts of a language, or a sample of about ``language_rows``.

    Each language has its own sample, so a rare one keeps all its texts.
    The counts are summed by Spark; what reaches the driver has at most
    ``buckets`` rows per language.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("string").alias("lang")
                           ).filter("text is not null and lang is not null")
    shares = rows.groupBy("lang").agg((language_rows / F.count("*") * (1 << 30)).alias("below"))
    sample = (rows.join(F.broadcast(shares), "lang")
              .filter(F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 30)) < F.col("below")).select("text", "lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for part in _chunks(batches):
            langs = np.array(part.column("lang").to_pylist(), dtype=object)
            texts = np.array(part.column("text").to_pylist(), dtype=object)
            for lang in set(langs):
                chars = Characters(list(texts[langs == lang]), buckets)
                n = held.setdefault(lang, np.zeros(buckets + len(_NAMES), dtype=np.int64))
                n[:buckets] += np.bincount(chars.gram, minlength=buckets)
                n[buckets:] += np.bincount(chars.script, minlength=len(_NAMES))
        for lang, n in held.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                              pa.array(n[at])], names=["lang", "bucket", "n"])

    found = (sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket")
             .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((buckets + len(_NAMES), len(languages)))
    counts[found["bucket"], found["lang"].map({x: i for i, x in enumerate(languages)})] = found["n"]
    grams, scripts = counts[:buckets] + 0.05, counts[buckets:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         scripts > 0.01 * scripts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 12.0, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document: the id, ``lang_pred``, ``score`` and ``spans`` (language, first and end word)."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.table, model.scripts))
    id_type = docs.schema[id_column].dataType.simpleString()
    span = pa.list_(pa.struct([("lang", pa.string()), ("start_word", pa.int32()), ("end_word", pa.int32())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LanguageModel(*shared.value)
        for part in _chunks(batches):
            found = own.label(part.column("text").to_pylist(), penalty)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], span)],
                names=["doc_id", "lang_pred", "score", "spans"])

    return (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(label, f"doc_id {id_type}, lang_pred string, score double, "
                               "spans array<struct<lang: string, start_word: int, end_word: int>>")
            .withColumnRenamed("doc_id", id_column))


def fold(key: Column, folds: int) -> Column:
    """The fold that a row falls into by its key: crc32 of the key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds
