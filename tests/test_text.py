import unicodedata

from pyspark.sql import functions as F

from cellguard.functions import text as T
from helpers import column


def values(spark, vals, expr):
    df = column(spark, vals)
    return [r[0] for r in df.orderBy("row_id").select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_whitespace_but_not_zero_width(spark):
    got = values(spark, ["  a ", " b\t", "​c", None, "\x1cd\x85"], T.strip)
    assert got == ["a", "b", "​c", None, "d"]


def test_missing_and_present(spark):
    vals = [None, "", "  ", " ", "​", "N/A", "x"]
    assert values(spark, vals, T.is_missing) == [True, True, True, True, False, False, False]
    assert values(spark, vals, T.is_present) == [False, False, False, False, True, True, True]


def test_fold_accents_keeps_letters_and_case(spark):
    got = values(spark, ["Ñandú", "ÁÉÍÓÚ ü", "plain", None, "ç-Ç"], T.fold_accents)
    assert got == ["Nandu", "AEIOU u", "plain", None, "c-C"]
    # folding twice equals folding once
    twice = values(spark, ["Ñandú"], lambda c: T.fold_accents(T.fold_accents(c)))
    assert twice == ["Nandu"]


def test_canonical_key_examples(spark):
    got = values(spark, [" Año  nuevo.", "A-B", "x_y", None, "   ", "Ünïcödé Cáse"], T.canonical_key)
    assert got == ["ANO NUEVO", "A B", "X_Y", None, "", "UNICODE CASE"]
    again = values(spark, ["ANO NUEVO"], T.canonical_key)
    assert again == ["ANO NUEVO"]


def test_sentinels(spark):
    vals = ["N/A", " sin dato ", "---", "0", "x", "...", "", None, "NA1", "N.A.", "  "]
    got = values(spark, vals, T.is_sentinel)
    assert got == [True, True, True, True, True, True, False, False, False, True, False]


def test_strip_py_matches_column_strip(spark):
    samples = ["  a ", " b\t", "​c", "　d ", "e"]
    assert [T.strip_py(s) for s in samples] == values(spark, samples, T.strip)


def test_hangul_syllables_fold_to_their_letters(spark):
    import unicodedata
    words = ["한국 학교", "가", "힣", "É 값"]
    df = spark.createDataFrame([(w,) for w in words], "v string")
    want = ["".join(x for x in unicodedata.normalize("NFD", w) if unicodedata.category(x) != "Mn") for w in words]
    assert [r[0] for r in df.select(T.fold_accents("v")).collect()] == want


def test_folding_equals_nfd_for_all_of_unicode(spark):
    points = [(i,) for i in (*range(1, 0xD800), *range(0xE000, 0x110000)) if unicodedata.category(chr(i)) != "Cn"]
    texts = ["".join(chr(i) for i, in points[k:k + 500]) for k in range(0, len(points), 500)]
    got = column(spark, texts).orderBy("row_id").select(T.fold_accents("v")).collect()
    for text, (folded,) in zip(texts, got):
        assert folded == "".join(c for x in text for c in unicodedata.normalize("NFD", x) if unicodedata.category(c) != "Mn")


def test_ordinary_letters_are_not_compared_with_each_special_one(spark):
    plan = column(spark, ["PEÑA"]).select(T.fold_accents("v"))._jdf.queryExecution().analyzed().toString()
    assert "[[\u09cb-\U0001d1c0]&&[" in plan
