"""DuckDB SQL stating what some registry queries return.

Each constant is an independent statement of a query's result over the
stored tables (registered as views under their table names); the test suite
runs it next to the Spark job and compares the two.  Regexes use RE2 syntax;
rounding is done in integer arithmetic, half up, as the Spark jobs do.
"""

from cellguard.spec import REGISTRY_COLUMNS

# The whitespace class and the "blank" test shared by the statements below.
_WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
_COLS = ", ".join(REGISTRY_COLUMNS)
_CELL_LIST = ", ".join(f"{{'column': '{c}', 'value': {c}}}" for c in REGISTRY_COLUMNS)
_LONG_CTE = (f"WITH long AS (SELECT row_id, unnest([{_CELL_LIST}], recursive := true) "
             f"FROM school_rows)")
_MISSING = f"(value IS NULL OR regexp_matches(value, '\\A{_WS}*\\z'))"
_STRIP = f"regexp_replace(value, '\\A{_WS}+|{_WS}+\\z', '', 'g')"

MISSING_PROFILE_SQL = f"""
{_LONG_CTE}
SELECT "column",
       CAST(count_if(NOT {_MISSING}) AS BIGINT) AS present,
       CAST(count_if({_MISSING}) AS BIGINT) AS missing,
       CAST((count_if({_MISSING}) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS missing_pct
FROM long
GROUP BY "column"
"""

DISTINCT_COUNTS_SQL = f"""
{_LONG_CTE}
SELECT "column", CAST(count(DISTINCT CASE WHEN NOT {_MISSING} THEN value END) AS BIGINT) AS distinct_values
FROM long
GROUP BY "column"
"""

EDGE_WHITESPACE_FINDING_SQL = f"""
{_LONG_CTE}
SELECT "column", 'edge_whitespace' AS problem, CAST(count(*) AS BIGINT) AS cases,
       arg_min(value, row_id) AS example
FROM long
WHERE NOT {_MISSING} AND value <> {_STRIP}
GROUP BY "column"
"""

PHONE_FORMAT_FINDING_SQL = f"""
WITH p AS (SELECT row_id, phone AS value FROM school_rows)
SELECT 'phone' AS "column", 'phone_format' AS problem, CAST(count(*) AS BIGINT) AS cases,
       arg_min({_STRIP}, row_id) AS example
FROM p
WHERE NOT {_MISSING} AND NOT regexp_matches({_STRIP}, '\\A\\p{{Nd}}{{8}}\\z')
HAVING count(*) > 0
"""

CODE_FORMAT_FINDING_SQL = f"""
WITH p AS (SELECT row_id, code AS value FROM school_rows)
SELECT 'code' AS "column", 'code_format' AS problem, CAST(count(*) AS BIGINT) AS cases,
       arg_min({_STRIP}, row_id) AS example
FROM p
WHERE NOT {_MISSING}
  AND NOT regexp_matches({_STRIP}, '\\A\\p{{Nd}}{{2}}-\\p{{Nd}}{{2}}-\\p{{Nd}}{{4}}-\\p{{Nd}}{{2}}\\z')
HAVING count(*) > 0
"""

SURPLUS_DUPLICATE_COUNT_SQL = f"""
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus
FROM (SELECT count(*) AS n FROM school_rows GROUP BY {_COLS})
"""

EXACT_DUPLICATE_MEMBERS_SQL = f"""
SELECT row_id, {_COLS}, CAST(members AS BIGINT) AS members
FROM (SELECT row_id, {_COLS}, count(*) OVER (PARTITION BY {_COLS}) AS members FROM school_rows)
WHERE members > 1
"""

LATEST_SOURCE_EXTRACTS_SQL = """
WITH b AS (SELECT DISTINCT source, batch_id, extracted_at FROM school_rows),
     latest AS (SELECT source, arg_max(batch_id, (extracted_at, batch_id)) AS batch_id FROM b GROUP BY source)
SELECT s.* FROM school_rows s JOIN latest USING (batch_id)
"""

CURRENT_SCHOOL_SNAPSHOT_SQL = f"""
WITH k AS (
  SELECT *, regexp_replace(code, '\\A{_WS}+|{_WS}+\\z', '', 'g') AS k FROM school_rows
  WHERE regexp_matches(regexp_replace(code, '\\A{_WS}+|{_WS}+\\z', '', 'g'),
                       '\\A\\p{{Nd}}{{2}}-\\p{{Nd}}{{2}}-\\p{{Nd}}{{4}}-\\p{{Nd}}{{2}}\\z'))
SELECT * EXCLUDE (k, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY extracted_at DESC, loaded_at DESC, row_id DESC) AS rn
  FROM k) WHERE rn = 1
"""

LATE_ROWS_BY_BATCH_SQL = """
WITH b AS (
  SELECT batch_id, source, extracted_at, min(loaded_at) AS first_arrival, count(*) AS rows
  FROM school_rows GROUP BY batch_id, source, extracted_at),
t AS (
  SELECT b.batch_id, min(o.first_arrival) AS newer_arrival
  FROM b LEFT JOIN b o ON o.source = b.source AND o.extracted_at > b.extracted_at
  GROUP BY b.batch_id)
SELECT b.batch_id, b.source, b.extracted_at, CAST(b.rows AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM school_rows s
             WHERE s.batch_id = b.batch_id AND t.newer_arrival IS NOT NULL
               AND s.loaded_at > t.newer_arrival) AS BIGINT) AS late_rows
FROM b JOIN t USING (batch_id)
"""

STREAM_ARRIVALS_BY_DAY_SQL = """
SELECT source, CAST(to_timestamp(epoch_us(loaded_at) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(epoch_us(loaded_at) - epoch_us(extracted_at) > 86400000000) AS BIGINT) AS late_rows
FROM school_rows GROUP BY ALL
"""


def _missing_of(c: str) -> str:
    """The missing test of one column: null, or only whitespace (the empty string too)."""
    return f"({c} IS NULL OR regexp_matches({c}, '\\A{_WS}*\\z'))"


def _strip_of(c: str) -> str:
    return f"regexp_replace({c}, '\\A{_WS}+|{_WS}+\\z', '', 'g')"


# One boolean per registry column: is the cell missing?
MISSING_MASK_SQL = f"""
SELECT row_id, {", ".join(f"{_missing_of(c)} AS {c}" for c in REGISTRY_COLUMNS)}
FROM school_rows
"""

# Registry rows whose province, town and name are all present.
COMPLETE_ROWS_SQL = f"""
SELECT row_id, {_COLS} FROM school_rows
WHERE {" AND ".join(f"NOT {_missing_of(c)}" for c in ("province", "town", "name"))}
"""

# Size of the registry: rows, columns, names, and rows beyond the first of
# each group of identical records (nulls equal to nulls).
TABLE_OVERVIEW_SQL = f"""
SELECT CAST((SELECT count(*) FROM school_rows) AS BIGINT) AS rows,
       CAST({len(REGISTRY_COLUMNS)} AS INTEGER) AS columns,
       [{", ".join(f"'{c}'" for c in REGISTRY_COLUMNS)}] AS column_names,
       CAST((SELECT coalesce(sum(n - 1), 0)
             FROM (SELECT count(*) AS n FROM school_rows GROUP BY {_COLS})) AS BIGINT) AS surplus_duplicates
"""

# Per source: rows, rows with a missing cell, present phones that are not
# eight digits and present codes that are not dd-dd-dddd-dd, after stripping.
STREAM_INGEST_QUALITY_SQL = f"""
SELECT source, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if({" OR ".join(_missing_of(c) for c in REGISTRY_COLUMNS)}) AS BIGINT) AS rows_with_missing,
       CAST(count_if(NOT {_missing_of("phone")}
                     AND NOT regexp_matches({_strip_of("phone")}, '\\A\\p{{Nd}}{{8}}\\z')) AS BIGINT) AS bad_phones,
       CAST(count_if(NOT {_missing_of("code")}
                     AND NOT regexp_matches({_strip_of("code")},
                                            '\\A\\p{{Nd}}{{2}}-\\p{{Nd}}{{2}}-\\p{{Nd}}{{4}}-\\p{{Nd}}{{2}}\\z'))
            AS BIGINT) AS bad_codes
FROM school_rows
GROUP BY source
"""

_NON_WS = r"[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
_PRESENT = f"NOT {_MISSING}"


def _per_column_finding(problem: str, flagged: str) -> str:
    """Cases and the raw value at the lowest row id, per column, of flagged cells."""
    return f"""
{_LONG_CTE}
SELECT "column", '{problem}' AS problem, CAST(count(*) AS BIGINT) AS cases,
       arg_min(value, row_id) AS example
FROM long
WHERE {flagged}
GROUP BY "column"
"""


# Two or more whitespace characters between non-whitespace ones.
REPEATED_WHITESPACE_FINDING_SQL = _per_column_finding(
    "repeated_whitespace", f"{_PRESENT} AND regexp_matches(value, '{_NON_WS}{_WS}{{2,}}{_NON_WS}')")

# No-break, tab, CR, LF, zero-width space, zero-width (non-)joiner or byte-order
# mark anywhere in a non-null cell, blank cells included.
INVISIBLE_CHARACTERS_FINDING_SQL = _per_column_finding(
    "invisible_characters",
    "value IS NOT NULL AND regexp_matches(value, '[\\x{a0}\\t\\r\\n\\x{200b}\\x{200c}\\x{200d}\\x{feff}]')")

# Present cells that uppercasing would change.
INCONSISTENT_CASE_FINDING_SQL = _per_column_finding("inconsistent_case", f"{_PRESENT} AND upper(value) <> value")

# Broken-encoding letters (À Â Ã È Ë Ì Ï Ò Ù), the replacement character, or a
# control character.
MOJIBAKE_FINDING_SQL = _per_column_finding(
    "suspicious_characters", f"{_PRESENT} AND regexp_matches(value, '[ÀÂÃÈËÌÏÒÙ\\x{{fffd}}]|\\p{{Cc}}')")

# An odd number of double quotes, or unequal counts of ( and ).
UNBALANCED_DELIMITERS_FINDING_SQL = _per_column_finding(
    "unbalanced_delimiters",
    f"""{_PRESENT} AND ((strlen(value) - strlen(replace(value, '"', ''))) % 2 = 1
        OR strlen(value) - strlen(replace(value, '(', '')) <> strlen(value) - strlen(replace(value, ')', '')))""")

# Placeholder texts for missing data: the stripped, uppercased value is a
# listed placeholder or holds no letter and no number.
_SENTINELS = ("-", "?", "0", "X", "XX", "XXX", "NA", "N/A", "N.A.", "S/N",
              "NONE", "NULL", "NINGUNO", "NO APLICA", "NO TIENE", "SIN DATO", "SIN DATOS")
SENTINEL_FINDING_SQL = _per_column_finding(
    "sentinel",
    f"""{_PRESENT} AND (upper({_STRIP}) IN ({", ".join(f"'{s}'" for s in _SENTINELS)})
        OR NOT regexp_matches(upper({_STRIP}), '[\\p{{L}}\\p{{N}}]'))""")

# Phone cells holding more than one number, shown stripped.
MULTI_PHONE_FINDING_SQL = f"""
WITH p AS (SELECT row_id, phone AS value FROM school_rows)
SELECT 'phone' AS "column", 'multiple_phones' AS problem, CAST(count(*) AS BIGINT) AS cases,
       arg_min({_STRIP}, row_id) AS example
FROM p
WHERE {_PRESENT} AND regexp_matches({_STRIP}, '[,/;]|{_WS}-{_WS}|\\p{{Nd}}-\\p{{Nd}}')
HAVING count(*) > 0
"""

# Frequency of every value per column, null and blank cells pooled under one
# label, with the share of all rows (half up, two decimals) and a rank by rows
# descending then value.
VALUE_FREQUENCIES_SQL = f"""
{_LONG_CTE},
f AS (
  SELECT "column", CASE WHEN {_MISSING} THEN '<<FALTANTE>>' ELSE value END AS value, count(*) AS rows
  FROM long GROUP BY ALL),
t AS (SELECT "column", sum(rows) AS total FROM f GROUP BY "column")
SELECT "column", value, CAST(rows AS BIGINT) AS rows,
       CAST((rows * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS pct,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM f JOIN t USING ("column")
"""

# The kind of values a column stores as text, judged on stripped present values.
INFER_COLUMN_TYPES_SQL = f"""
{_LONG_CTE},
s AS (SELECT "column", CASE WHEN {_MISSING} THEN NULL ELSE {_STRIP} END AS v FROM long)
SELECT "column",
       CASE WHEN count(v) = 0 THEN 'empty'
            WHEN bool_and(regexp_matches(v, '\\A-?\\p{{Nd}}+\\z')) THEN 'integer_text'
            WHEN bool_and(regexp_matches(v, '\\A-?\\p{{Nd}}+([.,]\\p{{Nd}}+)?\\z')) THEN 'numeric_text'
            WHEN count(DISTINCT v) <= 20 THEN 'categorical'
            ELSE 'text' END AS inferred_type
FROM s GROUP BY "column"
"""

# Rows per source folder name: lower case, spaces to underscores.
WRITE_SOURCE_PARTITIONS_SQL = """
SELECT replace(lower(source), ' ', '_') AS slug, CAST(count(*) AS BIGINT) AS rows
FROM school_rows GROUP BY ALL
"""


def _sentinel_of(c: str) -> str:
    s = f"upper({_strip_of(c)})"
    listed = ", ".join(f"'{x}'" for x in _SENTINELS)
    return f"(NOT {_missing_of(c)} AND ({s} IN ({listed}) OR NOT regexp_matches({s}, '[\\p{{L}}\\p{{N}}]')))"


def _per_cell(expr_of) -> str:
    return f"SELECT row_id, {', '.join(f'{expr_of(c)} AS {c}' for c in REGISTRY_COLUMNS)} FROM school_rows"


# Per cell: is it a placeholder text for missing data?
SENTINEL_FLAGS_SQL = _per_cell(_sentinel_of)

# Per cell: whitespace runs collapsed to one space, ends stripped.
NORMALIZE_WHITESPACE_SQL = _per_cell(lambda c: _strip_of(f"regexp_replace({c}, '{_WS}+', ' ', 'g')"))

# Per cell: each no-break, tab, CR, LF, zero-width or byte-order character
# becomes one space.
REPLACE_INVISIBLES_SQL = _per_cell(
    lambda c: f"translate({c}, chr(160) || chr(9) || chr(13) || chr(10) || chr(8203) || chr(8204) "
              f"|| chr(8205) || chr(65279), '        ')")

# Per cell: blank cells and placeholder texts become null.
UNIFY_MISSING_SQL = _per_cell(lambda c: f"CASE WHEN NOT {_missing_of(c)} AND NOT {_sentinel_of(c)} THEN {c} END")

# School codes: the stripped code when it has the dd-dd-dddd-dd pattern, else as stored.
REPAIR_CODES_SQL = f"""
SELECT row_id, CASE WHEN regexp_matches({_strip_of("code")},
                                        '\\A\\p{{Nd}}{{2}}-\\p{{Nd}}{{2}}-\\p{{Nd}}{{4}}-\\p{{Nd}}{{2}}\\z')
                    THEN {_strip_of("code")} ELSE code END AS code
FROM school_rows
"""

# Phones: the digits when exactly eight remain, else as stored.
REPAIR_PHONES_SQL = """
SELECT row_id, CASE WHEN length(regexp_replace(phone, '[^\\p{Nd}]', '', 'g')) = 8
                    THEN regexp_replace(phone, '[^\\p{Nd}]', '', 'g') ELSE phone END AS phone
FROM school_rows
"""
