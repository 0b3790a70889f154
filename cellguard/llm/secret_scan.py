"""Find credentials in texts by fixed patterns and by character statistics.

Three patterns find assigned passwords and tokens, access keys and long hex
strings.  Whatever other long string of letters and digits stands in a text is
judged by two first-order Markov models of characters, one of random strings and
one of ordinary identifiers: if the log-likelihood ratio per character is above
the threshold, it is a secret too.  Short strings say less, so their threshold is
higher.  Where a pattern matches within a string, each part beside it is judged.

The models are trained from labelled samples.  By default the random strings are
digests written in hex, base 32, base 36 and base 64, and the identifiers are the
distinct words of a sample of the texts, ``train_rows`` on average, joined with
each other and with numbers as identifiers are.  Counts of character pairs are summed by Spark; the
model has a fixed size.

All of it is DataFrame expressions, and all work on a text stays in its row, so
scanning needs no shuffle.

Odd input: a null text is an empty one; ids are passed through whether null or
repeated; positions are code points, ends exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind of secret, its pattern, the group that is measured, and the least length of that group.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: What the models judge: runs of the characters that encoded secrets consist of.
CANDIDATE = r"[A-Za-z0-9+/_=-]{12,}"
#: The least length of a run and of what a pattern leaves of it, and the length from which the lower threshold holds.
SHORT, LONG = 12, 20
PIECE = 200  # matches whose positions are added up at a time
_FIRST, _LAST = 33, 126
_WIDTH = _LAST - _FIRST + 1


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """``array<struct<start, stop, kind, value>>`` of a pattern's matches that are long enough.

    A text split by the pattern has the stretches between the matches, so adding
    up both gives the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    none = F.array().cast("array<struct<start: int, stop: int, kind: string, value: string>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("out"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.length(x["all"])
        own = F.array(F.struct(begin.alias("start"), end.alias("stop"), F.lit(kind).alias("kind"), x["all"].alias("value")))
        return F.struct(end.alias("at"), F.when(F.length(x["part"]) >= least, F.concat(state["out"], own))
                        .otherwise(state["out"]).alias("out"))

    steps = F.filter(F.arrays_zip(between.alias("gap"), found.alias("all"), measured.alias("part")),
                     lambda x: x["all"].isNotNull())
    # Each step copies what was found before it, so long texts are added up in pieces first.
    part = lambda all_steps, i: F.aggregate(F.slice(all_steps, i * PIECE + 1, F.lit(PIECE)), start, step)
    parts = lambda all_steps: F.transform(F.sequence(F.lit(0), F.floor(F.size(all_steps) / PIECE).cast("int")),
                                          lambda i: part(all_steps, i))
    moved = lambda piece, at: F.transform(piece["out"], lambda x: F.struct(
        (x["start"] + at).alias("start"), (x["stop"] + at).alias("stop"), x["kind"].alias("kind"), x["value"].alias("value")))

    def joined(pieces: Column) -> Column:
        ends = F.aggregate(pieces, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x["at"])))
        return F.flatten(F.zip_with(pieces, F.slice(ends, 1, F.size(pieces)), moved))

    return _once(_once(steps, parts), joined)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _pairs(value: Column) -> Column:
    """Numbers of the character pairs of a string, for the characters that models know."""
    code = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c) - _FIRST)
    known = F.filter(code, lambda c: (c >= 0) & (c < _WIDTH))
    return F.zip_with(F.slice(known, 1, F.greatest(F.size(known) - 1, F.lit(0))),
                      F.slice(known, 2, F.greatest(F.size(known) - 1, F.lit(0))), lambda a, b: a * _WIDTH + b)


def random_strings(spark, n: int = 4000) -> DataFrame:
    """Labelled samples of random strings: digests in the usual encodings."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.base64(F.unhex(digest))
    letters = F.regexp_replace(base64, "[^A-Za-z0-9]", "")
    return (spark.range(n).select(F.explode(F.array(
        digest, F.upper(letters), F.lower(letters), letters, base64)).alias("value")).withColumn("secret", F.lit(True)))


def identifiers(docs: DataFrame, text_column: str = "text", train_rows: int = 500) -> DataFrame:
    """Labelled samples of ordinary identifiers: distinct words without digits, in the usual joined forms."""
    share = min(1.0, train_rows / max(1, docs.count()))
    words = (docs.filter(F.pmod(F.xxhash64(text_column), F.lit(1 << 30)) < int(share * (1 << 30)))
             .select(F.explode(F.regexp_extract_all(F.col(text_column), F.lit(r"\b[A-Za-z]{2,}\b"), F.lit(0))).alias("w"))
             .distinct())
    joined = F.array(F.concat("w", F.lit("_"), "w"), F.concat("w", F.initcap("w")), F.concat(F.upper("w"), F.lit("-"), F.upper("w")),
                     F.concat("w", F.lit("/"), "w"), F.concat("w", F.lit("="), F.pmod(F.hash("w"), F.lit(3000)).cast("string")))
    return words.select(F.explode(joined).alias("value")).withColumn("secret", F.lit(False))


def train_ratio(samples: DataFrame, strength: float = 5.0) -> list[float]:
    """For each pair of characters, the log ratio of its chances in secrets and in identifiers.

    ``samples`` has ``value`` and ``secret``.  The chance of a character after another
    is smoothed with its own frequency, ``strength`` counts strong.
    """
    counts = (samples.select("secret", F.explode(_pairs(F.col("value"))).alias("pair"))
              .groupBy("secret", "pair").count().collect())
    of = {(r["secret"], r["pair"]): r["count"] for r in counts}

    def chances(secret: bool) -> list[float]:
        table = [[of.get((secret, a * _WIDTH + b), 0) for b in range(_WIDTH)] for a in range(_WIDTH)]
        alone = [sum(column) + 0.5 for column in zip(*table)]
        total = sum(alone)
        return [math.log((n + strength * own / total) / (sum(row) + strength))
                for row in table for n, own in zip(row, alone)]

    return [x - y for x, y in zip(chances(True), chances(False))]


def _beside(run: Column, found: Column) -> Column:
    """The parts of a run that no span of ``found`` covers, without separators at their start."""
    cuts = F.filter(found, lambda b: (b["start"] < run["stop"]) & (run["start"] < b["stop"]))
    begins = F.concat(F.array(run["start"]), F.transform(cuts, lambda b: b["stop"]))
    ends = F.concat(F.transform(cuts, lambda b: b["start"]), F.array(run["stop"]))

    def part(begin: Column, end: Column) -> Column:
        value = F.substring(run["value"], begin - run["start"] + 1, F.greatest(end - begin, F.lit(0)))
        bare = F.regexp_replace(value, "^[+/_=-]+", "")
        return F.struct((end - F.length(bare)).alias("start"), end.alias("stop"), run["kind"].alias("kind"), bare.alias("value"))

    return F.when(F.size(cuts) == 0, F.array(run)).otherwise(
        F.filter(F.zip_with(begins, ends, part), lambda x: F.length(x["value"]) >= SHORT))


def scan_secrets(docs: DataFrame, ratio: list[float], threshold: float = 0.25, short_threshold: float = 1.0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with an added column ``secret_spans``: start, stop and kind of each secret, in text order.

    ``ratio`` comes from :func:`train_ratio`.  Spans of the models have the kind
    ``model`` and never overlap those of the patterns.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    table = F.split(F.lit(" ".join(f"{x:.3f}" for x in ratio)), " ").cast("array<double>")

    def random(value: Column) -> Column:
        pairs = _pairs(value)
        total = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.element_at(table, p + 1))
        return total > F.when(F.length(value) < LONG, short_threshold).otherwise(threshold) * F.size(pairs)

    base = F.concat(*[_spans(text, *p) for p in PATTERNS])
    order = {k: i for i, (k, *_) in enumerate(PATTERNS)}

    def place(x: Column) -> Column:
        rank = F.lit(len(order))
        for kind, i in order.items():
            rank = F.when(x["kind"] == kind, i).otherwise(rank)
        return F.struct(x["start"].alias("start"), rank.alias("rank"), x["stop"].alias("stop"), x["kind"].alias("kind"))

    # Spans inside another add nothing to what is covered; the others start and end in the same order.
    outer = F.array_sort(F.filter(F.col("__base"), lambda b: ~F.exists(F.col("__base"), lambda o: (
        o["start"] <= b["start"]) & (b["stop"] <= o["stop"]) & (b["stop"] - b["start"] < o["stop"] - o["start"]))))
    parts = F.when(F.size("__base") == 0, F.col("__candidates")).otherwise(
        F.flatten(F.transform("__candidates", lambda c: _beside(c, outer))))
    more = F.filter(parts, lambda c: random(c["value"]))
    spans = F.transform(F.array_sort(F.transform(F.concat("__base", more), place)),
                        lambda x: F.struct(x["start"].alias("start"), x["stop"].alias("stop"), x["kind"].alias("kind")))
    return (docs.withColumn("__base", base).withColumn("__candidates", _spans(text, "model", CANDIDATE, 0, 1))
            .withColumn("secret_spans", spans).drop("__base", "__candidates"))


def mask_secrets(docs: DataFrame, ratio: list[float], mask: str = "<secret>", text_column: str = "text",
                 **rules) -> DataFrame:
    """The same documents with each secret replaced by ``mask``; columns as in ``docs``."""
    found = scan_secrets(docs, ratio, text_column=text_column, **rules)
    text = F.col(text_column)
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    # A span inside one that is already masked adds nothing.
    masked = F.aggregate(F.col("secret_spans"), state, lambda s, x: F.when(x["start"] >= s["at"], F.struct(
        x["stop"].alias("at"), F.concat(s["out"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(mask))
        .alias("out"))).otherwise(F.struct(F.greatest(s["at"], x["stop"]).alias("at"), s["out"].alias("out"))),
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return (found.withColumn(text_column, F.when(F.size("secret_spans") > 0, masked).otherwise(text))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
