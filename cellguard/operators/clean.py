"""Cleaning: column operators, rule plans by role, and the sequential cleaner.

Guarantees: no row is deleted; a repair that does not validate keeps the
original; spelling is unified only in closed categories; every change is
counted per column and rule.

Per-cell operators (``Column -> Column``):

replace_invisibles      each no-break, zero-width, tab, CR, LF or byte-order
                        character becomes one space (length kept)
normalize_whitespace    WS runs become one space; the ends are stripped
uppercase               full Unicode uppercase; accents stay
trim_edge_punctuation   strip; drop a leading run of stray punctuation and a
                        trailing run of ``. , ; : -``; strip again (one pass)
unify_missing           blank cells and sentinels become null
repair_code             the stripped code, if it has the key pattern
repair_phone            the digits, if exactly eight remain
split_phones            the stripped head of a multi-number cell, if valid;
                        the tail goes to the overflow column

``unify_variants`` is the one table-level rule: it rewrites each minority
spelling to the dominant spelling of its canonical key, with the map learned
from the values as they stand when the rule runs.

A caller's own rules (:class:`Rule` with ``apply`` and ``columns``) run as the last
steps.  They are counted in the change log like all others, and wherever a function
takes ``extra`` it takes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cellguard.functions import text as T
from cellguard.operators.cells import cells as build_cells
from cellguard.operators.cells import unpivot_cells
from cellguard.operators.detect import with_dominant
from cellguard.session import materialize
from cellguard.spec import TableSpec

# Variant maps up to this many rows are broadcast to every task; larger maps
# are applied with one shuffle join on the unpivoted categories.
MAX_BROADCAST_MAP_ROWS = 1_000_000


# --------------------------------------------------------------------------
# per-cell operators
# --------------------------------------------------------------------------

def replace_invisibles(c: Column) -> Column:
    return F.translate(c, T.INVISIBLE_CHARS, " " * len(T.INVISIBLE_CHARS))


def normalize_whitespace(c: Column) -> Column:
    return T.collapse_whitespace(c)


def uppercase(c: Column) -> Column:
    return F.upper(c)


def trim_edge_punctuation(c: Column) -> Column:
    s = T.strip(c)
    s = F.regexp_replace(s, rf"\A{T.LEADING_JUNK}+", "")
    s = F.regexp_replace(s, rf"{T.TRAILING_JUNK}+\z", "")
    return T.strip(s)


def unify_missing(c: Column, sentinels: Sequence[str] = T.DEFAULT_SENTINELS) -> Column:
    return F.when(T.is_present(c) & ~T.is_sentinel(c, sentinels), c)


def repair_code(c: Column) -> Column:
    s = T.strip(c)
    return F.when(s.rlike(T.CODE_PATTERN), s).otherwise(c)


def repair_phone(c: Column) -> Column:
    digits = F.regexp_replace(c, rf"[^{T.DIGIT}]", "")
    return F.when(F.length(digits) == 8, digits).otherwise(c)


def split_phone(c: Column) -> tuple[Column, Column]:
    """``(phone, overflow)`` for one split at the first number separator."""
    parts = F.split(c, T.PHONE_SPLIT_PATTERN, 2)
    head = T.strip(F.get(parts, 0))
    tail = F.coalesce(T.strip(F.get(parts, 1)), F.lit(""))
    phone = F.when(head.rlike(T.PHONE_PATTERN), head).otherwise(c)
    return phone, tail


# --------------------------------------------------------------------------
# rules and plans
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class Rule:
    """A cleaning rule.  The planned ones have their code in this module; a caller's own
    rule brings ``apply``, a function of the cell's value, and the ``columns`` it cleans.
    """
    name: str
    problem: str
    rationale: str
    risk: str
    apply: Callable[[Column], Column] | None = None
    columns: tuple[str, ...] = ()


RULES = {r.name: r for r in (
    Rule("replace_invisibles", "invisible_characters",
         "Invisible characters split one value into several that look alike.",
         "None known; each character becomes exactly one space."),
    Rule("normalize_whitespace", "edge_or_repeated_whitespace",
         "Padding and doubled spaces make equal values compare unequal.",
         "Spacing that carried meaning (aligned text) is lost."),
    Rule("uppercase", "inconsistent_case",
         "The registry stores upper case; mixed case splits categories and names.",
         "Intentional lower case (acronyms, particles) is uppercased."),
    Rule("trim_edge_punctuation", "edge_punctuation",
         "Stray leading symbols and trailing dots or hyphens are typing noise.",
         "A trailing dot of an abbreviation is removed; one pass only."),
    Rule("unify_missing", "missing_values",
         "Blanks and placeholder texts all mean no data; one null counts them once.",
         "A real value equal to a placeholder (such as 0 or X) becomes null."),
    Rule("unify_variants", "spelling_variants",
         "Minority spellings of one canonical key are the same category.",
         "The most frequent spelling may itself be the wrong one."),
    Rule("repair_code", "code_format",
         "A valid code wrapped in padding is the code.",
         "None: codes that do not validate are left unchanged."),
    Rule("split_phones", "multiple_phones",
         "A cell with two numbers keeps the first; the rest is not lost.",
         "The second number is not validated."),
    Rule("repair_phone", "phone_format",
         "Separators inside an eight-digit phone are formatting.",
         "None: cells that do not yield eight digits are left unchanged."),
    Rule("derive_phone_2", "multiple_phones",
         "The overflow of a multi-number phone cell is kept in its own column.",
         "The overflow is copied as written, unvalidated."),
)}

STEP_ORDER = (
    "replace_invisibles", "normalize_whitespace", "uppercase", "trim_edge_punctuation",
    "unify_missing", "unify_variants", "repair_code", "split_phones", "repair_phone",
)

_FORM = ("replace_invisibles", "normalize_whitespace")
PLAN_BY_ROLE = {
    "category": (*_FORM, "uppercase", "trim_edge_punctuation", "unify_missing", "unify_variants"),
    "text": (*_FORM, "uppercase", "trim_edge_punctuation", "unify_missing"),
    "key": (*_FORM, "unify_missing", "repair_code"),
    "phone": (*_FORM, "unify_missing", "split_phones", "repair_phone", "derive_phone_2"),
    "identifier": (*_FORM, "unify_missing"),
}

# Findings that no rule acts on: column kind, finding, what the engine can tell, what it can't.
MANUAL_REVIEW = (
    ("parent", "outside_catalog",
     "The value is missing from the catalog's first level.",
     "The catalog has no entry that says which value was meant."),
    ("child", "outside_hierarchy",
     "The catalog does not list this pair of values.",
     "Either value of the pair may be the wrong one."),
    ("name", "possible_typo",
     "The keys of two names in one block pass the similarity threshold.",
     "The score does not tell a misspelling from a second school."),
)


def plan(spec: TableSpec, extra: Sequence[Rule] = ()) -> list[tuple[str, str]]:
    """``(column, rule)`` for every planned rule, in column order then step order; then a caller's own."""
    for rule in extra:
        unknown = [c for c in rule.columns if c not in spec.columns]
        if rule.apply is None or unknown or rule.name in RULES:
            raise ValueError(f"rule {rule.name!r} needs a new name, a function and columns of the table, not {unknown}")
    if len({rule.name for rule in extra}) < len(extra):
        raise ValueError("rules need different names")
    return [(c, r) for c in spec.columns for r in PLAN_BY_ROLE[spec.roles[c]]] + \
        [(c, rule.name) for rule in extra for c in rule.columns]


def single_rule(rule: str, c: Column, spec: TableSpec) -> Column:
    """A per-cell rule applied alone (``unify_variants`` needs a map; see below)."""
    if rule == "replace_invisibles":
        return replace_invisibles(c)
    if rule == "normalize_whitespace":
        return normalize_whitespace(c)
    if rule == "uppercase":
        return uppercase(c)
    if rule == "trim_edge_punctuation":
        return trim_edge_punctuation(c)
    if rule == "unify_missing":
        return unify_missing(c, spec.sentinels)
    if rule == "repair_code":
        return repair_code(c)
    if rule == "repair_phone":
        return repair_phone(c)
    if rule == "split_phones":
        return split_phone(c)[0]
    if rule == "derive_phone_2":
        return split_phone(c)[1]
    raise ValueError(f"not a per-cell rule: {rule}")


# --------------------------------------------------------------------------
# spelling variants
# --------------------------------------------------------------------------

def variant_map(df: DataFrame, columns: Sequence[str], row_id: str = "row_id") -> DataFrame:
    """``column, variant, dominant, rows`` for every minority spelling.

    Null cells and values with an empty canonical key are skipped.
    """
    return variant_map_from_cells(build_cells(df, columns, row_id))


def variant_map_from_cells(cl: DataFrame) -> DataFrame:
    """The variant map from a ``cells`` table (``column, value, n``)."""
    # Null values (null key) and the empty key get no replacement.  The test
    # is made on the window's output on purpose: a filter on ``value`` or
    # ``key`` alone would be pushed below the window into whatever computed
    # the values, and when that is a chain of cleaning steps the pushed
    # predicate inlines the whole chain once per reference.
    dom = with_dominant(cl)
    replacement = F.when(F.col("key") != "", F.col("dominant"))
    return (dom.withColumn("_replacement", replacement)
            .filter(F.col("value") != F.col("_replacement"))
            .select("column", F.col("value").alias("variant"), F.col("_replacement").alias("dominant"),
                    F.col("n").cast("long").alias("rows")))


def apply_variant_map(df: DataFrame, mapping: DataFrame, columns: Sequence[str],
                      source: dict[str, str] | None = None, row_id: str = "row_id",
                      max_broadcast_rows: int = MAX_BROADCAST_MAP_ROWS) -> tuple[DataFrame, dict]:
    """Rewrite variants to their dominant spelling; other cells pass unchanged.

    ``source`` names the frame column holding each logical column's current
    value (default: the column itself).  Returns the frame with one new
    column per logical column and the mapping ``logical -> new column name``.

    The map is checkpointed and counted first.  Up to ``max_broadcast_rows``
    it is broadcast and joined once per column (no shuffle of the table);
    beyond that the categories are unpivoted, joined once on
    ``(column, value)`` and pivoted back by ``row_id``.
    """
    source = source or {c: c for c in columns}
    mapping = materialize(mapping.select("column", "variant", "dominant"))
    size = mapping.count()
    out_names = {c: f"_{c}__unify_variants" for c in columns}
    if size <= max_broadcast_rows:
        frame = df
        for c in columns:
            m = F.broadcast(mapping.filter(F.col("column") == c)
                            .select(F.col("variant").alias(f"_v_{c}"), F.col("dominant").alias(f"_d_{c}")))
            frame = frame.join(m, F.col(source[c]) == F.col(f"_v_{c}"), "left")
            frame = (frame.withColumn(out_names[c], F.coalesce(F.col(f"_d_{c}"), F.col(source[c])))
                     .drop(f"_v_{c}", f"_d_{c}"))
        return frame, out_names
    long = df.select(row_id, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(source[c]).alias("value")) for c in columns
    ])).alias("cell")).select(row_id, "cell.column", "cell.value")
    joined = long.join(mapping, (long["column"] == mapping["column"]) & (long["value"] == mapping["variant"]), "left")
    mapped = joined.select(row_id, long["column"].alias("column"),
                           F.coalesce(mapping["dominant"], long["value"]).alias("value"))
    wide = mapped.groupBy(row_id).pivot("column", list(columns)).agg(F.first("value"))
    wide = wide.select(row_id, *[F.col(c).alias(out_names[c]) for c in columns])
    return df.join(wide, row_id, "left"), out_names


# --------------------------------------------------------------------------
# the cleaning sequence over distinct values
# --------------------------------------------------------------------------
#
# Every per-cell rule is a function of one cell's value, and unify_variants is
# a function of the value after unify_missing once its map is learned.  So the
# whole sequence is a function of (column, raw value): it can be run once per
# distinct value of the ``cells`` table and weighted by the number of rows
# holding that value.  Counting changes and learning the variant map this way
# costs one partially-aggregated pass over the table, and the regex chain runs
# once per distinct value instead of once per cell.

@dataclass
class ValueChain:
    """A ``cells`` frame (``column, value, n``) with one column per step.

    ``after[step]`` holds each value after that step and ``before[step]`` the
    value the step started from; a step leaves the columns it does not target
    unchanged.  ``tail`` holds the overflow of the phone split, ``final`` the value after
    all steps, ``variants`` the spelling map that was learned on the way.
    """
    frame: DataFrame
    before: dict[str, str]
    after: dict[str, str]
    tail: str | None
    spec: TableSpec
    final: str = "value"
    variants: DataFrame | None = None
    extra: Sequence[Rule] = ()


def _targets(spec: TableSpec, step: str) -> list[str]:
    return [c for c in spec.columns if step in PLAN_BY_ROLE[spec.roles[c]]]


def _learn_variants(frame: DataFrame, value: str, targets: Sequence[str]) -> DataFrame:
    """The variant map learned from ``value`` of the target columns (nulls skipped)."""
    learn = (frame.filter(F.col("column").isin(list(targets)))
             .groupBy("column", F.col(value).alias("value")).agg(F.sum("n").alias("n")))
    return variant_map_from_cells(learn)


def value_chain(cl: DataFrame, spec: TableSpec, until: str | None = None,
                max_broadcast_rows: int = MAX_BROADCAST_MAP_ROWS,
                steps: Sequence[str] = STEP_ORDER, extra: Sequence[Rule] = ()) -> ValueChain:
    """Run the cleaning sequence on each distinct ``(column, value)`` of ``cl``.

    ``until`` stops after that step; steps not in ``steps`` are skipped.  The
    variant map is learned from the values as they stand before
    unify_variants, weighted by their row counts, exactly as the row-wise
    cleaner learns it.
    """
    plan(spec, extra)
    frame = cl.select("column", "value", "n")
    prev, before, after, tail, variants = "value", {}, {}, None, None
    for step in STEP_ORDER:
        targets = _targets(spec, step) if step in steps else []
        if targets:
            name = f"_after_{step}"
            in_targets = F.col("column").isin(targets)
            if step == "unify_variants":
                variants = checked_map(_learn_variants(frame, prev, targets), max_broadcast_rows)
                m = variants.select(F.col("column").alias("_m_column"), F.col("variant").alias("_m_variant"),
                                   F.col("dominant").alias("_m_dominant"))
                frame = (frame.join(m, (F.col("column") == F.col("_m_column"))
                                    & (F.col(prev) == F.col("_m_variant")), "left")
                         .withColumn(name, F.coalesce(F.col("_m_dominant"), F.col(prev)))
                         .drop("_m_column", "_m_variant", "_m_dominant"))
            elif step == "split_phones":
                phone, rest = split_phone(F.col(prev))
                tail = "_after_derive_phone_2"
                frame = frame.withColumns({name: F.when(in_targets, phone).otherwise(F.col(prev)),
                                           tail: F.when(in_targets, rest)})
            else:
                rule = single_rule(step, F.col(prev), spec)
                frame = frame.withColumn(name, F.when(in_targets, rule).otherwise(F.col(prev)))
            before[step], after[step], prev = prev, name, name
        if step == until:
            break
    for rule in extra:
        name = f"_after_{rule.name}"
        frame = frame.withColumn(name, F.when(F.col("column").isin(list(rule.columns)), rule.apply(F.col(prev)))
                                 .otherwise(F.col(prev)))
        before[rule.name], after[rule.name], prev = prev, name, name
    return ValueChain(frame, before, after, tail, spec, prev, variants, extra)


def checked_map(mapping: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_MAP_ROWS) -> DataFrame:
    """A variant map, checkpointed, and hinted for broadcast only when its row
    count is within ``max_broadcast_rows``; beyond that joins shuffle it."""
    mapping = materialize(mapping.select("column", "variant", "dominant"))
    return F.broadcast(mapping) if mapping.count() <= max_broadcast_rows else mapping


def learned_variant_map(df: DataFrame, spec: TableSpec, steps: Sequence[str] = STEP_ORDER) -> DataFrame:
    """``column, variant, dominant, rows``: the map unify_variants learns when
    cleaning ``df`` with ``steps`` in sequence (from the values as they stand
    after the steps before it)."""
    targets = _targets(spec, "unify_variants")
    earlier = [s for s in STEP_ORDER[:STEP_ORDER.index("unify_variants")] if s in steps]
    chain = value_chain(build_cells(df, targets, spec.row_id), spec, steps=earlier)
    value = chain.after[earlier[-1]] if earlier and earlier[-1] in chain.after else "value"
    return _learn_variants(chain.frame, value, targets)


def chain_change_log(chain: ValueChain) -> DataFrame:
    """Rows changed per planned (column, rule) in sequence, zero counts left out.

    Each step is compared with its own input; a distinct value counts for the
    ``n`` rows holding it.
    """
    spec = chain.spec
    sums = []
    for step in chain.after:
        changed = ~F.col(chain.before[step]).eqNullSafe(F.col(chain.after[step]))
        sums.append(F.sum(F.when(changed, F.col("n")).otherwise(0)).alias(step))
    if chain.tail:
        sums.append(F.sum(F.when(F.col(chain.tail) != "", F.col("n")).otherwise(0)).alias("derive_phone_2"))
    per_column = chain.frame.groupBy("column").agg(*sums)
    steps = [c for c in per_column.columns if c != "column"]
    long = per_column.unpivot(["column"], steps, "transformation", "cases")
    planned = chain.frame.sparkSession.createDataFrame(plan(spec, chain.extra), "column string, transformation string")
    counts = (long.join(F.broadcast(planned), ["column", "transformation"], "inner")
              .filter(F.col("cases") > 0))
    return change_log_from_long(counts, chain.extra)


def change_log_of(df: DataFrame, spec: TableSpec, extra: Sequence[Rule] = ()) -> DataFrame:
    """The change log of cleaning ``df`` in sequence, counted on distinct values."""
    return chain_change_log(value_chain(build_cells(df, spec.columns, spec.row_id), spec, extra=extra))


def stored_chain(cl: DataFrame, spec: TableSpec, extra: Sequence[Rule] = ()) -> ValueChain:
    """The whole sequence run once on each distinct value and written, for jobs that need several
    of its results: the change log, the spelling map and the cleaned values."""
    chain = value_chain(cl, spec, extra=extra)
    return replace(chain, frame=materialize(chain.frame, "value-chain"))


def cleaned_cells(chain: ValueChain) -> DataFrame:
    """The ``cells`` table of the cleaned columns, from the chain of the raw one.

    Overflow columns are left out.  ``first_row`` is null: the chain knows values, not rows.
    """
    return (chain.frame.groupBy("column", F.col(chain.final).alias("value")).agg(F.sum("n").alias("n"))
            .withColumn("first_row", F.lit(None).cast("long")))


def overflow_cells(chain: ValueChain) -> DataFrame:
    """The ``cells`` table of the overflow columns."""
    name = F.concat("column", F.lit(chain.spec.overflow_suffix)).alias("column")
    return (chain.frame.filter(F.col("column").isin(list(chain.spec.phones)))
            .groupBy(name, F.col(chain.tail).alias("value")).agg(F.sum("n").alias("n"))
            .withColumn("first_row", F.lit(None).cast("long")))


def audit_trail(rows: DataFrame, chain: ValueChain) -> DataFrame:
    """Every change of every cell: ``row_id, column, step, transformation, before, after``.

    ``chain`` is that of the cells of ``rows``.  Changes are worked out once per distinct value
    and then handed to the rows that hold it.  An overflow number is a change of the overflow column.
    """
    spec = chain.spec
    steps = [*STEP_ORDER, "derive_phone_2", *[r.name for r in chain.extra]]

    def entry(name: str, column: Column, before: Column, after: Column) -> Column:
        return F.struct(column.alias("column"), F.lit(steps.index(name) + 1).alias("step"), F.lit(name).alias("transformation"),
                        before.alias("before"), after.alias("after"))

    entries = [F.when(~F.col(chain.before[s]).eqNullSafe(F.col(chain.after[s])),
                      entry(s, F.col("column"), F.col(chain.before[s]), F.col(chain.after[s]))) for s in chain.after]
    if chain.tail:
        overflow = F.concat("column", F.lit(spec.overflow_suffix))
        entries.append(F.when(F.col(chain.tail) != "", entry("derive_phone_2", overflow, F.lit(None).cast("string"),
                                                              F.col(chain.tail))))
    changes = (chain.frame.select(F.col("column").alias("_column"), "value", F.array_compact(F.array(*entries)).alias("changes"))
               .filter(F.size("changes") > 0))
    held = unpivot_cells(rows, spec.columns, spec.row_id)
    return (held.join(changes, (F.col("column") == F.col("_column")) & held["value"].eqNullSafe(changes["value"]))
            .select(spec.row_id, F.inline("changes")))


# --------------------------------------------------------------------------
# the sequential cleaner
# --------------------------------------------------------------------------

@dataclass
class Staged:
    """A frame holding every intermediate value of the cleaning sequence."""
    frame: DataFrame
    # (column, step) -> frame column with the value after that step
    after: dict[tuple[str, str], str]
    # (column, step) -> frame column with the value before that step
    before: dict[tuple[str, str], str]
    final: dict[str, str]
    spec: TableSpec
    extra: Sequence[Rule] = ()


def stage(df: DataFrame, spec: TableSpec, steps: Sequence[str] = STEP_ORDER, extra: Sequence[Rule] = (),
          variants: DataFrame | None = None) -> Staged:
    """Apply every planned rule in step order, each on the previous output, then a caller's own.

    ``steps`` may leave some steps out (the streaming cleaner defers
    ``unify_variants`` until the whole table's spellings are known).  ``variants`` is
    the spelling map, if it has been learned already (see :class:`ValueChain`).
    """
    plan(spec, extra)
    current = {c: c for c in spec.columns}
    after, before = {}, {}
    frame = df.select(spec.row_id, *[c for c in spec.load_columns if c in df.columns], *spec.columns)
    for step in [s for s in STEP_ORDER if s in steps]:
        targets = [c for c in spec.columns if step in PLAN_BY_ROLE[spec.roles[c]]]
        if not targets:
            continue
        if step == "unify_variants":
            mapping = learned_variant_map(df, spec, steps) if variants is None else variants
            frame, names = apply_variant_map(frame, mapping, targets, current, spec.row_id)
        else:
            names, exprs = {}, {}
            for c in targets:
                names[c] = f"_{c}__{step}"
                if step == "split_phones":
                    phone, tail = split_phone(F.col(current[c]))
                    exprs[names[c]] = phone
                    exprs[f"_{c}__derive_phone_2"] = tail
                    before[(c, "derive_phone_2")] = current[c]
                    after[(c, "derive_phone_2")] = f"_{c}__derive_phone_2"
                else:
                    exprs[names[c]] = single_rule(step, F.col(current[c]), spec)
            frame = frame.withColumns(exprs)
        for c in targets:
            before[(c, step)] = current[c]
            after[(c, step)] = names[c]
            current[c] = names[c]
    for rule in extra:
        names = {c: f"_{c}__{rule.name}" for c in rule.columns}
        frame = frame.withColumns({names[c]: rule.apply(F.col(current[c])) for c in rule.columns})
        for c in rule.columns:
            before[(c, rule.name)], after[(c, rule.name)], current[c] = current[c], names[c], names[c]
    final = dict(current)
    for c in spec.phones:
        final[spec.overflow(c)] = after.get((c, "derive_phone_2"))
    return Staged(frame, after, before, final, spec, extra)


def clean_table(staged: Staged, keep: Sequence[str] = ()) -> DataFrame:
    """``row_id``, the load columns to ``keep``, the cleaned columns, then the overflow phone columns."""
    spec = staged.spec
    cols = [F.col(c) for c in (spec.row_id, *keep)]
    for c in spec.clean_columns():
        src = staged.final.get(c)
        cols.append((F.col(src) if src else F.lit("")).alias(c))
    return staged.frame.select(*cols)


def changed_cells(staged: Staged) -> list[tuple[str, Column]]:
    """``(column|rule, changed?)`` per planned (column, rule) of the sequence."""
    out = []
    for c, rule in plan(staged.spec, staged.extra):
        if (c, rule) not in staged.after:
            continue
        a = F.col(staged.after[(c, rule)])
        if rule == "derive_phone_2":
            changed = a != ""
        else:
            changed = ~F.col(staged.before[(c, rule)]).eqNullSafe(a)
        out.append((f"{c}|{rule}", changed))
    return out


def change_count_exprs(staged: Staged) -> list[Column]:
    """One counting aggregate per planned (column, rule), named ``column|rule``."""
    return [F.count_if(changed).alias(name) for name, changed in changed_cells(staged)]


def change_log_from_counts(counts: DataFrame, spark, extra: Sequence[Rule] = ()) -> DataFrame:
    """Turn the one-row wide count table into log rows, leaving out zeros."""
    names = counts.columns
    long = counts.unpivot([], names, "entry", "cases").filter(F.col("cases") > 0)
    parts = F.split("entry", r"\|")
    long = long.select(F.get(parts, 0).alias("column"), F.get(parts, 1).alias("transformation"),
                       F.col("cases"))
    return change_log_from_long(long, extra)


def change_log_from_long(counts: DataFrame, extra: Sequence[Rule] = ()) -> DataFrame:
    """Log rows from ``column, transformation, cases``, with each rule's problem
    and rationale."""
    spark = counts.sparkSession
    meta = spark.createDataFrame(
        [(r.name, r.problem, r.rationale) for r in (*RULES.values(), *extra)],
        "transformation string, problem string, rationale string")
    return (counts.withColumn("cases", F.col("cases").cast("long"))
            .join(F.broadcast(meta), "transformation", "left")
            .select("column", "problem", "transformation", "cases", "rationale"))


@dataclass
class Observed:
    """A staged frame that counts its changes while some action consumes it."""
    staged: Staged
    observation: Observation
    names: list[str]

    def counts(self) -> DataFrame:
        """The one-row wide count table; call after the action has run."""
        values = self.observation.get
        spark = self.staged.frame.sparkSession
        schema = ", ".join(f"`{n}` long" for n in self.names)
        return spark.createDataFrame([tuple(int(values[n]) for n in self.names)], schema)


def observed_change_counts(staged: Staged) -> Observed:
    """Attach the change counts to the staged frame as observed metrics.

    The counts are gathered by the same pass that writes the clean table, so
    the cleaning sequence does not run a second time just to be counted.
    """
    entries = changed_cells(staged)
    obs = Observation("cleaning_changes")
    frame = staged.frame.observe(obs, *[F.count_if(ch).alias(n) for n, ch in entries])
    staged_observed = Staged(frame, staged.after, staged.before, staged.final, staged.spec, staged.extra)
    return Observed(staged_observed, obs, [n for n, _ in entries])


def change_log(staged: Staged) -> DataFrame:
    """Cells changed per (column, rule) against the previous step's output."""
    counts = staged.frame.agg(*change_count_exprs(staged))
    return change_log_from_counts(counts, staged.frame.sparkSession, staged.extra)


def rule_catalog(spark, spec: TableSpec) -> DataFrame:
    """Every planned rule per column with problem, rationale and risk, then the
    manual-review items (rules with no automatic transformation)."""
    rows = []
    for c, r in plan(spec):
        rule = RULES[r]
        rows.append((c, rule.problem, r, rule.rationale, rule.risk, "automatic"))
    names = {"parent": spec.parent, "child": spec.child, "name": spec.name}
    for role, problem, why, risk in MANUAL_REVIEW:
        rows.append((names[role], problem, None, why, risk, "manual review"))
    return spark.createDataFrame(
        rows, "column string, problem string, transformation string, rationale string, "
              "risk string, kind string")
