"""Audit how far the sources of each language differ in the words they use.

The terms that enough documents of a language use are its vocabulary.  It is built, from the
sorted terms, into minimal acyclic transducers: automata that share the terms' beginnings and
endings and give each term its place in the sorted vocabulary.  The texts are then streamed
through them and counted anew, by source and by place in the vocabulary, so no term is carried
as text from there on, and ties between terms are broken by their place.

A transducer holds a range of the vocabulary.  Tasks get as many at a time as fit a fixed
number of bytes; a vocabulary beyond that takes further passes over the texts.

Odd input: null texts, languages and sources are empty ones; a group without terms of the
vocabulary counts 0 for each; repeated rows count as often as they occur.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellguard.session import materialize

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
TABLE_ROWS = 400_000     # terms that a task counts before it hands them on
RANGE_TERMS = 500_000    # terms of one transducer
LOAD_BYTES = 64 << 20    # bytes of transducers that a task holds at a time
BLOCK_TERMS = 2048       # terms compared at a time between all sources of a language


def build_transducer(terms: Iterable[str]) -> dict[str, np.ndarray]:
    """The minimal acyclic transducer of sorted, different terms.

    ``arcs`` are sorted numbers of state and character, with the ``target`` state of each and
    the ``skipped`` terms that come before all terms beyond it; ``final`` marks states where a
    term ends.  The last state is the start.
    """
    known: dict[tuple, int] = {}
    below: list[int] = []
    open_states: list[tuple[list, list]] = [([False], [])]
    before = ""

    def close(depth: int) -> None:
        while len(open_states) > depth:
            final, arcs = open_states.pop()
            state = known.setdefault((final[0], tuple(arcs)), len(known))
            if state == len(below):
                below.append(final[0] + sum(below[target] for _, target in arcs))
            if open_states:
                open_states[-1][1].append((before[len(open_states) - 1], state))

    for term in terms:
        shared = next((i for i, (a, b) in enumerate(zip(before, term)) if a != b), min(len(before), len(term)))
        close(shared + 1)
        open_states.extend(([False], []) for _ in term[shared:])
        open_states[-1][0][0] = True
        before = term
    close(0)
    arcs, target, skipped = [], [], []
    for state, (final, leaving) in enumerate(known):
        passed = int(final)
        for character, to in leaving:
            arcs.append(state << 21 | ord(character))
            target.append(to)
            skipped.append(passed)
            passed += below[to]
    return {"arcs": np.array(arcs, np.int64), "target": np.array(target, np.int32),
            "skipped": np.array(skipped, np.int64), "final": np.array([f for f, _ in known], np.bool_)}


def places(transducer: dict[str, np.ndarray], terms: list[str]) -> np.ndarray:
    """The place of each term among the transducer's terms, -1 for others; all terms walk at once."""
    arcs, target, skipped, final = (transducer[k] for k in ("arcs", "target", "skipped", "final"))
    lengths = np.fromiter(map(len, terms), np.int64, len(terms))
    starts = np.cumsum(lengths) - lengths
    characters = np.frombuffer("".join(terms).encode("utf-32-le"), np.uint32).astype(np.int64)
    state, place = np.full(len(terms), len(final) - 1), np.zeros(len(terms), np.int64)
    walking, step = np.flatnonzero(lengths > 0), 0
    while len(walking) and len(arcs):
        wanted = state[walking] << 21 | characters[starts[walking] + step]
        arc = np.minimum(np.searchsorted(arcs, wanted), len(arcs) - 1)
        found = arcs[arc] == wanted
        state[walking[~found]] = -1
        walking, arc, step = walking[found], arc[found], step + 1
        state[walking] = target[arc]
        place[walking] += skipped[arc]
        walking = walking[lengths[walking] > step]
    return np.where((state >= 0) & final[state], place, -1)


def _terms(text: str) -> list[str]:
    """The terms of a text, only A-Z lower-cased, as ``lower`` of bytes does."""
    return re.findall(TERM, text.encode().lower().decode())


def _tables(batches: Iterable[pa.RecordBatch], add: Callable[[Counter, str], None]) -> Iterator[dict[tuple, Counter]]:
    """Counts by all columns but the last, the text, handed on when they reach a fixed size."""
    tables: dict[tuple, Counter] = {}
    for batch in batches:
        keys = zip(*(c.to_pylist() for c in batch.columns[:-1]))
        for key, text in zip(keys, batch.columns[-1]):
            add(tables.setdefault(key, Counter()), text.as_py())
            if sum(map(len, tables.values())) > TABLE_ROWS:
                yield tables
                tables = {}
    yield tables


def frequent_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """``lang, term`` for every term that occurs in at least ``min_docs`` texts of a language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tables in _tables(batches, lambda table, text: table.update(set(_terms(text)))):
            for (lang,), table in tables.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(table), pa.string()), pa.array(list(table), pa.string()),
                     pa.array(list(table.values()), pa.int64())], ["lang", "term", "docs"])

    return (texts.select("lang", "text").mapInArrow(count, "lang string, term string, docs long")
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
            .filter(F.col("docs") >= min_docs).select("lang", "term"))


def build_vocabulary(terms: DataFrame) -> DataFrame:
    """Transducers over ranges of the sorted terms: ``lang, first, size, base, arcs, target, skipped, final``.

    ``base`` is the place of a range's first term in the language's whole vocabulary.
    """
    schema = "lang string, first string, size long, arcs binary, target binary, skipped binary, final binary"

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(lang, part):
            made = {k: v.tobytes() for k, v in build_transducer(part).items()}
            return pa.RecordBatch.from_pylist([{"lang": lang, "first": part[0], "size": len(part), **made}], pa.schema(
                [("lang", pa.string()), ("first", pa.string()), ("size", pa.int64()), *((k, pa.binary()) for k in made)]))

        lang, part = None, []
        for batch in batches:
            for of, term in zip(*(c.to_pylist() for c in batch.columns)):
                if part and (of != lang or len(part) == RANGE_TERMS):
                    yield row(lang, part)
                    part = []
                lang = of
                part.append(term)
        if part:
            yield row(lang, part)

    earlier = Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    made = materialize(terms.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
                       .mapInArrow(build, schema), "transducers")
    return made.withColumn("base", F.coalesce(F.sum("size").over(earlier), F.lit(0)))


def _loads(vocabulary: DataFrame) -> Iterator[dict[str, list[tuple]]]:
    """The transducers by language, in portions of at most ``LOAD_BYTES`` (or of one)."""
    size = sum((F.length(c) for c in ("arcs", "target", "skipped", "final")), F.lit(0)).alias("bytes")
    ranges, load, used = vocabulary.select("lang", "first", "base", size).orderBy("lang", "first").collect(), [], 0

    def fetch(wanted):
        out: dict[str, list[tuple]] = {}
        same = F.struct("lang", "first").isin([F.struct(F.lit(r.lang), F.lit(r["first"])) for r in wanted])
        for r in vocabulary.filter(same).orderBy("lang", "first").collect():
            kinds = {"arcs": np.int64, "target": np.int32, "skipped": np.int64, "final": np.bool_}
            out.setdefault(r.lang, []).append((r["first"], r.base, {k: np.frombuffer(r[k], t) for k, t in kinds.items()}))
        return out

    for r in ranges:
        if load and used + r.bytes > LOAD_BYTES:
            yield fetch(load)
            load, used = [], 0
        load.append(r)
        used += r.bytes
    if load:
        yield fetch(load)


def locate(transducers: list[tuple], terms: list[str]) -> tuple[list[str], np.ndarray]:
    """The terms, sorted, and their places in a language's vocabulary, -1 where it lacks them."""
    terms = sorted(terms)
    firsts = [first for first, _, _ in transducers]
    cuts = [bisect_left(terms, first) for first in firsts] + [len(terms)]
    out = np.full(len(terms), -1, np.int64)
    for (_, base, transducer), a, b in zip(transducers, cuts, cuts[1:]):
        found = places(transducer, terms[a:b])
        out[a:b] = np.where(found >= 0, found + base, -1)
    return terms, out


def recount(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Occurrences of the vocabulary's terms: ``lang, source, place, n``; ``texts`` has lang, source and text."""
    counted = texts.sparkSession.createDataFrame([], "lang string, source string, place long, n long")
    for load in _loads(vocabulary):
        shared = texts.sparkSession.sparkContext.broadcast(load)

        def count(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for tables in _tables(batches, lambda table, text: table.update(_terms(text))):
                for (lang, source), table in tables.items():
                    terms, place = locate(shared.value[lang], list(table))
                    known = np.flatnonzero(place >= 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(known), pa.string()), pa.array([source] * len(known), pa.string()),
                         pa.array(place[known]), pa.array([table[terms[i]] for i in known], pa.int64())],
                        ["lang", "source", "place", "n"])

        counted = counted.unionByName(texts.filter(F.col("lang").isin(list(load))).select("lang", "source", "text")
                                      .mapInArrow(count, counted.schema))
    return counted.groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def term_places(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``lang, place, term`` for every term of the vocabulary."""
    found = terms.sparkSession.createDataFrame([], "lang string, place long, term string")
    for load in _loads(vocabulary):
        shared = terms.sparkSession.sparkContext.broadcast(load)

        def find(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for tables in _tables(batches, lambda table, term: table.update((term,))):
                for (lang,), table in tables.items():
                    part, place = locate(shared.value[lang], list(table))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(part), pa.string()), pa.array(place), pa.array(part, pa.string())],
                        ["lang", "place", "term"])

        found = found.unionByName(terms.filter(F.col("lang").isin(list(load))).select("lang", "term")
                                  .mapInArrow(find, found.schema).filter("place >= 0"))
    return found


def _share(n: Column, total: Column, size: Column) -> Column:
    """Smoothed share of a term in billionths: ``1 + floor(10^9 (n + 5) / (total + 5 size))``, exact."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", whole(n + 5) * F.lit(10**9).cast("decimal(10,0)"), whole(total + size * 5)) + 1


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50, text_column: str = "text",
                  lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """How each source of a language stands to the others: ``lang, source, part, item, value, rank``.

    Part ``pair`` has the distance of every other source, the sum over the vocabulary of the
    differences between the terms' shares.  Part ``term`` has the terms that a source uses more
    than its language does, by the difference of the shares, up to rank ``top_terms``.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    texts = docs.select(empty(lang_column).alias("lang"), empty(source_column).alias("source"), empty(text_column).alias("text"))
    terms = materialize(frequent_terms(texts, min_docs), "terms")
    vocabulary = build_vocabulary(terms)
    counts = materialize(recount(texts, vocabulary), "term-counts")
    sizes = terms.groupBy("lang").agg(F.count("*").alias("size"))
    groups = materialize(texts.select("lang", "source").distinct()
                         .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                         .join(sizes, "lang", "left").fillna(0, ["total", "size"]), "source-groups")
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "place", _share(F.col("n"), F.col("total"), F.col("size")).alias("share"))
    totals = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("size").alias("size"))
    overall = counts.groupBy("lang", "place").agg(F.sum("n").alias("n")).join(totals, "lang").select(
        "lang", "place", _share(F.col("n"), F.col("total"), F.col("size")).alias("usual"))
    by_value = Window.partitionBy("lang", "source")
    more = (shares.join(overall, ["lang", "place"]).filter("share > usual")
            .select("lang", "source", "place", (F.col("share") - F.col("usual")).alias("value"))
            .withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "place")))
            .filter(F.col("rank") <= top_terms)
            .join(term_places(terms, vocabulary), ["lang", "place"])
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))
    pairs = (source_distances(shares, groups)
             .withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "item")))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank"))
    return pairs.unionByName(more)


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the distance of every two sources of a language.

    The vocabulary is compared in blocks.  A block holds at most one row per source and term,
    and one per source with the share of terms that the source lacks.
    """

    def compare(key, block):
        lacking = block[block["place"] < 0].sort_values("source")
        names, width = lacking["source"].to_numpy(), int(lacking["width"].iloc[0])
        table = np.repeat(lacking["share"].to_numpy(np.int64)[:, None], width, axis=1)
        used = block[block["place"] >= 0]
        table[pd.Index(names).get_indexer(used["source"]), used["place"].to_numpy() % BLOCK_TERMS] = used["share"]
        far = np.stack([np.abs(table - row).sum(axis=1) for row in table])
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        return pd.DataFrame({"lang": key[0], "source": names[a], "item": names[b], "value": far[a, b]})

    block = F.floor(F.col("place") / BLOCK_TERMS)
    blocks = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / BLOCK_TERMS) - 1, F.lit(0)).cast("int"))
    lacking = groups.withColumn("block", F.explode(blocks)).select(
        "lang", F.col("block").cast("long").alias("block"), "source", F.lit(-1).cast("long").alias("place"),
        F.when(F.col("size") > 0, _share(F.lit(0), F.col("total"), F.greatest("size", F.lit(1)))).otherwise(0).alias("share"),
        F.least(F.lit(BLOCK_TERMS), F.col("size") - F.col("block") * BLOCK_TERMS).cast("long").alias("width"))
    rows = shares.select("lang", block.alias("block"), "source", "place", "share", F.lit(0).cast("long").alias("width"))
    return (rows.unionByName(lacking).groupBy("lang", "block")
            .applyInPandas(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
