"""Column expressions for messy text: whitespace, presence, folding, keys.

Every function here maps a ``Column`` to a ``Column`` built only from Spark's
JVM-side string functions, so the expressions stay inside whole-stage codegen
and run once per cell (or once per distinct value when applied to the
``cells`` table of :mod:`cellguard.operators.cells`).

Regex vocabulary (Java regex syntax, chosen so the same classes mean the same
thing in Python's ``re`` and in RE2):

* ``WS`` - the whitespace class: tab to CR, U+001C-U+001F, U+0085 and every
  Unicode separator (``\\p{Z}``, which includes U+00A0).  A zero-width space
  (U+200B) is *not* whitespace.  Spark's ``trim`` only removes U+0020, so we
  never use it.
* ``WORD`` - letters, numbers and underscore.
* decimal digits are written ``\\p{Nd}``.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of ``WS`` (see above).
_WS_CHARS = "".join(ch for ch in map(chr, range(0x10000))
                    if ch in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"
                    or unicodedata.category(ch) in ("Zs", "Zl", "Zp"))

# Character-class bodies, so they can be combined inside other classes.
WS_BODY = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
WORD_BODY = r"\p{L}\p{N}_"

WS = f"[{WS_BODY}]"
NON_WS = f"[^{WS_BODY}]"
DIGIT = r"\p{Nd}"

# The characters that ``replace_invisibles`` turns into spaces and that the
# invisible-character detector looks for: no-break space, tab, CR, LF,
# zero-width space, zero-width non-joiner, zero-width joiner, byte-order mark.
INVISIBLE_CHARS = "\u00a0\t\r\n\u200b\u200c\u200d\ufeff"
INVISIBLE_CLASS = r"[\x{a0}\t\r\n\x{200b}\x{200c}\x{200d}\x{feff}]"

# Texts that mean "no data" in the registry, compared after stripping and
# uppercasing (the default sentinel list).
DEFAULT_SENTINELS = (
    "-", "?", "0", "X", "XX", "XXX", "NA", "N/A", "N.A.", "S/N",
    "NONE", "NULL", "NINGUNO", "NO APLICA", "NO TIENE", "SIN DATO", "SIN DATOS",
)

# Capital letters with grave accent or circumflex/tilde that appear in
# Spanish text only through broken encodings (default mojibake letters).
DEFAULT_MOJIBAKE_LETTERS = "ÀÂÃÈËÌÏÒÙ"

CODE_PATTERN = rf"\A{DIGIT}{{2}}-{DIGIT}{{2}}-{DIGIT}{{4}}-{DIGIT}{{2}}\z"
DISTRICT_PATTERN = rf"\A{DIGIT}{{2}}-{DIGIT}{{3}}\z"
PHONE_PATTERN = rf"\A{DIGIT}{{8}}\z"
# Separators between two numbers in one phone cell: comma, slash, semicolon,
# a hyphen with one whitespace character on each side, or a hyphen between
# two digits.
MULTI_PHONE_PATTERN = rf"[,/;]|{WS}-{WS}|{DIGIT}-{DIGIT}"
# The same separators as a split pattern (only the hyphen is consumed when it
# sits between digits).
PHONE_SPLIT_PATTERN = rf"[,/;]|{WS}-{WS}|(?<={DIGIT})-(?={DIGIT})"

# Leading characters that edge trimming removes: anything but a word
# character, whitespace or an opening mark (" ' ( ¿ ¡).
LEADING_JUNK = f"[^{WORD_BODY}{WS_BODY}\"'(¿¡]"
# Trailing characters that edge trimming removes.
TRAILING_JUNK = r"[.,;:\-]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing ``WS`` (not Spark's space-only ``trim``)."""
    return F.trim(col(c), F.lit(_WS_CHARS))


def is_blank(c: str | Column) -> Column:
    """True for a non-null value made only of ``WS`` (the empty string too)."""
    return col(c).rlike(rf"\A{WS}*\z")


def is_missing(c: str | Column) -> Column:
    """Null or blank; never null itself."""
    c = col(c)
    return F.coalesce(c.isNull() | is_blank(c), F.lit(True))


def is_present(c: str | Column) -> Column:
    """Neither null nor blank; never null itself."""
    return ~is_missing(c)


def collapse_whitespace(c: str | Column) -> Column:
    """Each ``WS`` run becomes one space, then the ends are stripped."""
    return F.trim(F.regexp_replace(col(c), f"{WS}+", " "))


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str, dict[str, str]]:
    """Accent folding of single characters, generated from ``unicodedata``.

    The first two texts are a translate table: characters whose canonical decomposition (NFD)
    without nonspacing marks is one other character, then the nonspacing marks, which are
    deleted.  The third part holds the few that keep several letters.  Hangul syllables, which
    do so too, follow a rule (see :func:`_split_hangul`).
    """
    src, dst, delete, several = [], [], [], {}
    for ch in map(chr, (*range(0x80, 0xAC00), *range(0xD7A4, 0xD800), *range(0xE000, 0x110000))):
        if unicodedata.category(ch) == "Mn":
            delete.append(ch)
            continue
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if unicodedata.category(x) != "Mn")
        if len(base) > 1:
            several[ch] = base
        elif base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src) + "".join(delete), "".join(dst), several


def _split_hangul(c: Column) -> Column:
    """Hangul syllables as their letters: a lead, a vowel and perhaps a tail.

    The Unicode standard numbers the 11,172 syllables in that order, with 21
    vowels and 28 tails (the first is none).
    """
    def letters(x: Column) -> Column:
        n = F.ascii(x) - 0xAC00
        pick = lambda first, count, at: F.substring(F.lit("".join(map(chr, range(first, first + count)))), at + 1, F.lit(1))
        tail = F.when(n % 28 > 0, pick(0x11A8, 27, n % 28 - 1)).otherwise("")
        return F.concat(pick(0x1100, 19, F.floor(n / 588).cast("int")), pick(0x1161, 21, F.floor(n % 588 / 28).cast("int")), tail)

    split = F.transform(F.split(c, ""), lambda x: F.when(x.between("\uac00", "\ud7a3"), letters(x)).otherwise(x))
    return F.when(c.rlike("[\uac00-\ud7a3]"), F.array_join(split, "")).otherwise(c)


def fold_accents(c: str | Column) -> Column:
    """Unicode NFD, then drop nonspacing marks: 'Ñ' -> 'N', 'Á' -> 'A'.

    Case, punctuation and spacing are kept; null stays null.
    """
    src, dst, several = _fold_table()
    c = _split_hangul(col(c))
    letters = F.create_map(*[F.lit(x) for pair in several.items() for x in pair])
    split = F.array_join(F.transform(F.split(c, ""), lambda x: F.coalesce(F.try_element_at(letters, x), x)), "")
    # Trying each of these characters on each letter is slow, so their range is tried first.
    special = f"[[{min(several)}-{max(several)}]&&[{''.join(several)}]]"
    return F.translate(F.when(c.rlike(special), split).otherwise(c), src, dst)


# UTF-8 read as windows-1252: a lead character stands for the lead byte, and the character
# after it for one of the bytes 80 to BF, in this order.  Undefined bytes stand for themselves.
_CONTINUED = "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(0x80, 0xC0))
_LEADS = "ÂÃ"
GRAVE, ACUTE = "ÀÈÌÒÙ", "ÁÉÍÓÚ"


def repair_encoding(c: str | Column) -> Column:
    """The likely original of a text whose UTF-8 bytes were read as windows-1252.

    Each pair of characters that stands for one is decoded, once, from left to right; then
    grave capitals become acute ones.  ``PEÃ‘A`` gives ``PEÑA``; other texts pass unchanged.
    """
    c = col(c)
    pair = f"[{_LEADS}][{_CONTINUED}]"
    latin = F.lit("".join(map(chr, range(0x80, 0x100))))
    at = lambda t: F.call_function("locate", F.substring(t, 2, 1), F.lit(_CONTINUED)) + F.when(t.startswith(_LEADS[1]), 64).otherwise(0)
    decoded = F.transform(F.regexp_extract_all(c, F.lit(f"(?s){pair}|."), F.lit(0)),
                          lambda t: F.when(F.length(t) == 2, F.substring(latin, at(t), F.lit(1))).otherwise(t))
    return F.translate(F.when(c.rlike(pair), F.array_join(decoded, "")).otherwise(c), GRAVE, ACUTE)


def canonical_key(c: str | Column) -> Column:
    """Comparison key: fold, uppercase, punctuation to spaces, collapse, strip.

    Every run of characters other than letters, numbers and underscores becomes
    a space.  Null gives null; a blank value gives ''.
    """
    return F.trim(F.regexp_replace(F.upper(fold_accents(c)), f"[^{WORD_BODY}]+", " "))


def is_sentinel(c: str | Column, sentinels=DEFAULT_SENTINELS) -> Column:
    """Placeholder text meaning "no data"; never null.

    A non-blank value whose stripped, uppercased form is in ``sentinels`` or
    holds no letter and no number.
    """
    c = col(c)
    s = F.upper(strip(c))
    hit = s.isin(list(sentinels)) | ~s.rlike(r"[\p{L}\p{N}]")
    return F.coalesce(is_present(c) & hit, F.lit(False))


def matches(c: str | Column, pattern: str) -> Column:
    """Regex search that treats null as no match."""
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def count_char(c: str | Column, ch: str) -> Column:
    c = col(c)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


# Python-side counterpart, for parsers that run inside tasks.
def strip_py(s: str) -> str:
    """Python ``str`` version of :func:`strip`: remove leading and trailing WS."""
    return s.strip(_WS_CHARS)
