"""Problem detectors over the ``cells`` table.

A detector is a predicate over one value.  :func:`flag_cells` evaluates every
requested detector on each distinct (column, value) in one projection and
explodes the hits, giving a *flag table* ``[*by], column, problem, value,
shown, n, first_row``.  Findings (cases and first example per column and
problem) and offending values (rows per flagged value) are two aggregates of
that table.

Detectors and the values they flag (``present`` = neither null nor blank):

=====================  ====================================================
edge_whitespace        present, differs from itself stripped of WS
repeated_whitespace    present, a run of two or more WS between non-WS
invisible_characters   not null, holds a no-break, zero-width, tab, CR, LF
                       or byte-order character (blank cells too)
inconsistent_case      present, uppercasing changes it
suspicious_characters  present, holds a mojibake letter, U+FFFD or a control
edge_punctuation       present, not a sentinel, stripped value starts or ends
                       with a character edge trimming removes
unbalanced_delimiters  present, odd count of '"' or unequal '(' and ')'
sentinel               a placeholder text for missing data
spelling_variants      present, not the dominant spelling of its canonical key
phone_format           phone columns: stripped value is not 8 digits
multiple_phones        phone columns: stripped value has a number separator
code_format            key columns: stripped value is not dd-dd-dddd-dd
=====================  ====================================================

The last three report the stripped value (``shown``); the others the raw one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellguard.functions import text as T
from cellguard.spec import TableSpec


@dataclass(frozen=True)
class Detector:
    problem: str
    predicate: Callable[[Column, TableSpec], Column]
    role: str | None = None       # only columns of this role, or all
    stripped: bool = False        # report the stripped value
    columns: tuple[str, ...] = ()  # only these columns, or all


# Shared per-value inputs of the predicates, computed once per distinct value
# in their own projection (see flag_cells) instead of once per detector.
PRESENT, STRIPPED, SENTINEL = "_present", "_stripped", "_sentinel"


def shared_inputs(v: Column, spec: TableSpec) -> dict[str, Column]:
    return {PRESENT: T.is_present(v), STRIPPED: T.strip(v),
            SENTINEL: T.is_sentinel(v, spec.sentinels)}


def _present():
    return F.col(PRESENT)


def _stripped():
    return F.col(STRIPPED)


def _edge_ws(v, spec):
    return _present() & (v != _stripped())


def _repeated_ws(v, spec):
    return _present() & v.rlike(f"{T.NON_WS}{T.WS}{{2,}}{T.NON_WS}")


def _invisible(v, spec):
    return T.matches(v, T.INVISIBLE_CLASS)


def _case(v, spec):
    return _present() & (F.upper(v) != v)


def _mojibake(v, spec):
    letters = "".join(f"\\x{{{ord(ch):x}}}" for ch in spec.mojibake_letters)
    return _present() & v.rlike(f"[{letters}\\x{{fffd}}]|\\p{{Cc}}")


def _edge_punct(v, spec):
    edge = _stripped().rlike(rf"\A{T.LEADING_JUNK}|{T.TRAILING_JUNK}\z")
    return _present() & ~F.col(SENTINEL) & edge


def _unbalanced(v, spec):
    odd_quotes = (T.count_char(v, '"') % 2) == 1
    parens = T.count_char(v, "(") != T.count_char(v, ")")
    return _present() & (odd_quotes | parens)


def _sentinel(v, spec):
    return F.col(SENTINEL)


def _variant(v, spec):
    return _present() & (F.col("key") != "") & (v != F.col("dominant"))


def _phone_format(v, spec):
    return _present() & ~_stripped().rlike(T.PHONE_PATTERN)


def _multi_phone(v, spec):
    return _present() & _stripped().rlike(T.MULTI_PHONE_PATTERN)


def _code_format(v, spec):
    return _present() & ~_stripped().rlike(T.CODE_PATTERN)


DETECTORS: tuple[Detector, ...] = (
    Detector("edge_whitespace", _edge_ws),
    Detector("repeated_whitespace", _repeated_ws),
    Detector("invisible_characters", _invisible),
    Detector("inconsistent_case", _case),
    Detector("suspicious_characters", _mojibake),
    Detector("edge_punctuation", _edge_punct),
    Detector("unbalanced_delimiters", _unbalanced),
    Detector("sentinel", _sentinel),
    Detector("spelling_variants", _variant),
    Detector("phone_format", _phone_format, role="phone", stripped=True),
    Detector("multiple_phones", _multi_phone, role="phone", stripped=True),
    Detector("code_format", _code_format, role="key", stripped=True),
)


def character_detector(problem: str, characters: str, columns: Sequence[str] = ()) -> Detector:
    """A detector of present values that hold one of ``characters``."""
    letters = "".join(f"\\x{{{ord(ch):x}}}" for ch in characters)
    return Detector(problem, lambda v, spec: _present() & v.rlike(f"[{letters}]"), columns=tuple(columns))


def pattern_detector(problem: str, pattern: str) -> Detector:
    """A detector of present values that do not have ``pattern`` after stripping."""
    return Detector(problem, lambda v, spec: _present() & ~_stripped().rlike(pattern), stripped=True)


DETECTOR_BY_PROBLEM = {d.problem: d for d in DETECTORS}

# Problems that count as "format" problems in the quality scorecard.
FORMAT_PROBLEMS = (
    "edge_whitespace", "repeated_whitespace", "invisible_characters",
    "inconsistent_case", "edge_punctuation", "unbalanced_delimiters",
    "phone_format", "multiple_phones", "code_format",
)


def with_dominant(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``key`` and ``dominant`` (the most frequent spelling of the key).

    Ties go to the lowest value in code-point order (Spark compares strings by
    UTF-8 bytes, which is code-point order).  The window partitions by
    (column, key) over *distinct* values, so a partition holds the spellings
    of one key, however many rows hold them.  With ``by`` columns the counts
    are first summed over them, so dominance is a property of the whole
    column, and joined back.
    """
    def dominant(df):
        keyed = df.withColumn("key", T.canonical_key("value"))
        w = Window.partitionBy("column", "key")
        best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("v"))).over(w)
        return keyed.withColumn("dominant", best["v"])

    if not by:
        return dominant(cells)
    totals = cells.groupBy("column", "value").agg(F.sum("n").alias("n"))
    dom = dominant(totals).select("column", "value", "key", "dominant")
    return cells.join(dom, ["column", "value"], "left")


def flag_cells(cells: DataFrame, spec: TableSpec, problems: Sequence[str | Detector] | None = None,
               by: Sequence[str] = ()) -> DataFrame:
    """Evaluate detectors on each distinct value and explode the hits.

    ``problems`` names built-in detectors or holds a caller's own.
    """
    chosen = [p if isinstance(p, Detector) else DETECTOR_BY_PROBLEM[p] for p in problems or DETECTORS]
    if any(d.problem == "spelling_variants" for d in chosen):
        cells = with_dominant(cells, by)
    v = F.col("value")
    hits = []
    for d in chosen:
        cond = d.predicate(v, spec)
        if d.columns:
            cond = F.col("column").isin(list(d.columns)) & cond
        if d.role is not None:
            targets = spec.with_role(d.role)
            if not targets:
                continue
            cond = F.col("column").isin(list(targets)) & cond
        hits.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(d.problem)))
    stripped = [d.problem for d in chosen if d.stripped]
    inputs = cells.select(*by, "column", "value", "n", "first_row", *[
        e.alias(name) for name, e in shared_inputs(v, spec).items()],
        *[c for c in ("key", "dominant") if c in cells.columns])
    flagged = inputs.select(*by, "column", "value", "n", "first_row", STRIPPED,
                            F.explode(F.array_compact(F.array(*hits))).alias("problem"))
    shown = F.when(F.col("problem").isin(stripped), F.col(STRIPPED)).otherwise(F.col("value"))
    return flagged.withColumn("shown", shown).drop(STRIPPED)


def findings(flags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cases and first example per (column, problem); zero-case pairs are absent."""
    return flags.groupBy(*by, "column", "problem").agg(
        F.sum("n").alias("cases"),
        F.min_by("shown", "first_row").alias("example"),
    )


def offending_values(flags: DataFrame) -> DataFrame:
    """Rows per flagged value (stripped values regrouped after stripping)."""
    return (flags.groupBy("column", "problem", F.col("shown").alias("value"))
            .agg(F.sum("n").alias("rows")))


def rank_findings(df: DataFrame) -> DataFrame:
    """Rank 1.. by cases descending, then column, then problem.

    The findings table has at most one row per (column, problem), so a single
    ordered window over it is bounded by the number of detectors times columns.
    """
    w = Window.orderBy(F.desc("cases"), "column", "problem")
    return df.withColumn("rank", F.row_number().over(w))
