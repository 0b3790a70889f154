from pyspark.sql import functions as F

from cellguard.operators import cells as C
from cellguard.operators import detect as D
from cellguard.spec import REGISTRY
from helpers import registry


def findings_of(spark, rows, problems=None):
    df = registry(spark, rows)
    flags = D.flag_cells(C.cells(df, REGISTRY.columns), REGISTRY, problems)
    return {(r["column"], r["problem"]): (r["cases"], r["example"]) for r in D.findings(flags).collect()}


def test_each_detector_fires_and_spares_its_control(spark):
    rows = [
        {"name": " PADDED", "address": "CLEAN"},                 # edge whitespace
        {"name": "TWO  SPACES", "address": "CLEAN"},              # repeated whitespace
        {"name": "NBSP IN", "address": " "},            # invisible, blank too
        {"name": "lower", "address": "CLEAN"},                    # case
        {"name": "MOJIBAKE Ã", "address": "CLEAN"},               # suspicious
        {"name": "-DASH", "address": "CLEAN"},                    # edge punctuation
        {"name": 'QUOTE "OPEN', "address": "CLEAN"},              # unbalanced
        {"name": "N/A", "address": "CLEAN"},                      # sentinel
        {"phone": "1234-5678", "code": "01-02-0003-04"},          # phone format and multi phone
        {"phone": "12345678", "code": " 1-02-0003-04"},           # code format
    ]
    got = findings_of(spark, rows)
    assert got[("name", "edge_whitespace")] == (1, " PADDED")
    assert got[("name", "repeated_whitespace")] == (1, "TWO  SPACES")
    assert got[("name", "invisible_characters")][0] == 1
    assert got[("address", "invisible_characters")] == (1, " ")
    assert got[("name", "inconsistent_case")] == (1, "lower")
    assert got[("name", "suspicious_characters")] == (1, "MOJIBAKE Ã")
    assert got[("name", "edge_punctuation")] == (1, "-DASH")
    assert got[("name", "unbalanced_delimiters")] == (1, 'QUOTE "OPEN')
    assert got[("name", "sentinel")] == (1, "N/A")
    assert got[("phone", "phone_format")] == (1, "1234-5678")
    assert got[("phone", "multiple_phones")] == (1, "1234-5678")
    assert got[("code", "code_format")] == (1, "1-02-0003-04")
    # controls: a clean address column raises nothing but its invisible blank
    assert {p for (c, p) in got if c == "address"} == {"invisible_characters"}
    # empty cells are never flagged by the present-only detectors
    assert ("district", "edge_whitespace") not in got
    # the sentinel is not also an edge-punctuation case
    assert got[("name", "edge_punctuation")][0] == 1


def test_edge_punctuation_keeps_opening_marks(spark):
    rows = [{"name": '"QUOTED"'}, {"name": "(PAREN)"}, {"name": "¿QUE?"}, {"name": "END."}]
    got = findings_of(spark, rows, ["edge_punctuation"])
    assert got == {("name", "edge_punctuation"): (1, "END.")}


def test_parentheses_order_is_ignored(spark):
    got = findings_of(spark, [{"name": ")("}, {"name": "(("}], ["unbalanced_delimiters"])
    assert got == {("name", "unbalanced_delimiters"): (1, "((")}


def test_spelling_variants_count_minority_rows(spark):
    rows = [{"level": "MEDIO"}] * 3 + [{"level": "medio"}] + [{"level": "Básico"}, {"level": "BASICO"}]
    got = findings_of(spark, rows, ["spelling_variants"])
    # 3:1 gives one case; the 1:1 tie keeps the lower code point ('BASICO')
    assert got[("level", "spelling_variants")][0] == 2


def test_stripped_values_are_regrouped(spark):
    df = registry(spark, [{"phone": " 123 "}, {"phone": "123"}, {"phone": "123\t"}])
    flags = D.flag_cells(C.cells(df, REGISTRY.columns), REGISTRY, ["phone_format"])
    vals = D.offending_values(flags).collect()
    assert [(r["value"], r["rows"]) for r in vals] == [("123", 3)]


def test_findings_by_group_sum_to_totals(spark):
    df = registry(spark, [{"name": " A"}, {"name": " B"}, {"name": "C "}]).withColumn(
        "source", F.when(F.col("row_id") == 1, "X").otherwise("Y"))
    cl = C.cells(df, REGISTRY.columns, by=("source",))
    by = D.findings(D.flag_cells(cl, REGISTRY, ["edge_whitespace"], by=("source",)), by=("source",))
    assert sorted((r["source"], r["cases"]) for r in by.collect()) == [("X", 1), ("Y", 2)]


def test_callers_add_their_own_detector(spark):
    from cellguard.functions import text as T
    df = registry(spark, [{"district": d} for d in ["01-002", " 01-002 ", "1-002", "N/A", "", None, "01-002\u200b"]])
    own = D.pattern_detector("district_format", T.DISTRICT_PATTERN)
    flags = D.flag_cells(C.cells(df, ["district"]), REGISTRY, [own])
    assert [tuple(r) for r in D.findings(flags).collect()] == [("district", "district_format", 3, "1-002")]
