from pyspark.sql import functions as F

from cellguard.operators import clean as K
from cellguard.spec import REGISTRY
from helpers import column, registry


def apply(spark, vals, fn):
    df = column(spark, vals)
    return [r[0] for r in df.orderBy("row_id").select(fn(F.col("v"))).collect()]


def test_replace_invisibles_keeps_length_and_is_idempotent(spark):
    vals = ["A B", "a\tb\r\nc", "​x‌y‍z﻿", None]
    once = apply(spark, vals, K.replace_invisibles)
    assert once == ["A B", "a b  c", " x y z ", None]
    assert apply(spark, once, K.replace_invisibles) == once


def test_normalize_whitespace(spark):
    vals = ["  a   b ", "\t", " c", "​d", None]
    once = apply(spark, vals, K.normalize_whitespace)
    assert once == ["a b", "", "c", "​d", None]
    assert apply(spark, once, K.normalize_whitespace) == once


def test_uppercase_full_mapping(spark):
    assert apply(spark, ["año", "straße", None], K.uppercase) == ["AÑO", "STRASSE", None]


def test_trim_edge_punctuation_one_pass(spark):
    vals = ["A. -", "01-", "COLEGIO -", "3A. CALLE.", '"QUOTED"', "(X)", "--HI", "¿QUE?", None]
    got = apply(spark, vals, K.trim_edge_punctuation)
    assert got == ["A.", "01", "COLEGIO", "3A. CALLE", '"QUOTED"', "(X)", "HI", "¿QUE?", None]


def test_unify_missing_is_idempotent(spark):
    vals = ["  ", "N/A", " sin datos", "---", "KEEP ", "", None, "0"]
    once = apply(spark, vals, K.unify_missing)
    assert once == [None, None, None, None, "KEEP ", None, None, None]
    assert apply(spark, once, K.unify_missing) == once


def test_repairs_only_when_they_validate(spark):
    assert apply(spark, [" 01-23-4567-89 ", "0123456789", None], K.repair_code) == \
        ["01-23-4567-89", "0123456789", None]
    assert apply(spark, ["1234-5678", "1234567", "ABC12345", "2233 4455", "12345678, 87654321", None],
                 K.repair_phone) == ["12345678", "1234567", "ABC12345", "22334455", "12345678, 87654321", None]


def test_split_phones(spark):
    df = column(spark, ["12345678, 87654321", "1234-5678", "1234567", None, "11112222 - 33334444",
                        "11112222/3"])
    phone, tail = K.split_phone(F.col("v"))
    got = [(r[0], r[1]) for r in df.orderBy("row_id").select(phone, tail).collect()]
    assert got == [("12345678", "87654321"), ("1234-5678", "5678"), ("1234567", ""), (None, ""),
                   ("11112222", "33334444"), ("11112222", "3")]


def test_variant_map_and_unification(spark):
    rows = [{"province": "PEÑA ROJA"}] * 3 + [{"province": "PENA ROJA"}, {"province": "peña roja "},
                                             {"province": None}]
    df = registry(spark, rows)
    m = K.variant_map(df, ["province"]).collect()
    assert {(r["variant"], r["dominant"], r["rows"]) for r in m} == {
        ("PENA ROJA", "PEÑA ROJA", 1), ("peña roja ", "PEÑA ROJA", 1)}
    frame, names = K.apply_variant_map(df, K.variant_map(df, ["province"]), ["province"])
    got = sorted((r[0] or "") for r in frame.select(names["province"]).collect())
    assert got == ["", "PEÑA ROJA", "PEÑA ROJA", "PEÑA ROJA", "PEÑA ROJA", "PEÑA ROJA"]


def test_shuffle_join_path_matches_broadcast_path(spark):
    rows = [{"level": v} for v in ["A", "A", "a", "B", "b", "b", None]]
    df = registry(spark, rows)
    m = K.variant_map(df, ["level"])
    small, n1 = K.apply_variant_map(df, m, ["level"])
    big, n2 = K.apply_variant_map(df, m, ["level"], max_broadcast_rows=0)
    a = sorted((r[0], r[1]) for r in small.select("row_id", n1["level"]).collect())
    b = sorted((r[0], r[1]) for r in big.select("row_id", n2["level"]).collect())
    assert a == b


def test_clean_keeps_rows_and_logs_changes(spark):
    rows = [
        {"province": " peña roja", "town": "X", "name": "escuela  uno.", "phone": "1234-5678",
         "code": " 01-23-4567-89 ", "district": " 01-001"},
        {"province": "PEÑA ROJA", "town": "X", "name": "N/A", "phone": "11112222, 33334444",
         "code": "BAD"},
        {"province": "PEÑA ROJA", "town": "X", "name": "ESCUELA DOS", "phone": None, "code": None},
    ]
    df = registry(spark, rows)
    staged = K.stage(df, REGISTRY)
    clean = K.clean_table(staged)
    out = {r["row_id"]: r for r in clean.collect()}
    assert len(out) == 3
    assert clean.columns[-1] == "phone_2"
    assert out[1]["province"] == "PEÑA ROJA" and out[1]["name"] == "ESCUELA UNO"
    assert out[1]["phone"] == "12345678" and out[1]["phone_2"] == "5678"
    assert out[1]["code"] == "01-23-4567-89" and out[1]["district"] == "01-001"
    assert out[2]["name"] is None and out[2]["phone"] == "11112222" and out[2]["phone_2"] == "33334444"
    assert out[2]["code"] == "BAD"
    assert out[3]["phone"] is None and out[3]["phone_2"] == ""
    log = {(r["column"], r["transformation"]): r["cases"] for r in K.change_log(staged).collect()}
    assert log[("province", "uppercase")] == 1
    assert log[("name", "unify_missing")] == 1
    assert log[("phone", "derive_phone_2")] == 2
    # padding is gone after normalize_whitespace, so repair_code changes nothing
    assert log[("code", "normalize_whitespace")] == 1
    assert ("code", "repair_code") not in log
    assert all(v > 0 for v in log.values())


def test_observed_counts_equal_aggregated_counts(spark, out_dir):
    rows = [{"name": " a", "phone": "1234-5678"}, {"name": "B", "phone": "x"}, {"name": "b.", "phone": ""}]
    df = registry(spark, rows)
    staged = K.stage(df, REGISTRY)
    expected = {(r["column"], r["transformation"], r["cases"]) for r in K.change_log(staged).collect()}
    observed = K.observed_change_counts(staged)
    K.clean_table(observed.staged).write.mode("overwrite").parquet(out_dir + "/clean")
    got = {(r["column"], r["transformation"], r["cases"])
           for r in K.change_log_from_counts(observed.counts(), spark).collect()}
    assert got == expected


def test_rule_catalog_lists_plan_and_manual_items(spark):
    cat = K.rule_catalog(spark, REGISTRY)
    assert cat.count() == len(K.plan(REGISTRY)) + len(K.MANUAL_REVIEW)
    assert cat.filter(F.col("kind") == "manual review").count() == 3


def test_change_log_on_distinct_values_equals_row_by_row(spark):
    # repeated rows, nulls, blanks, variants that only meet after earlier steps
    rows = [
        {"province": " peña roja", "town": "x", "name": "escuela  uno.", "phone": "1234-5678"},
        {"province": " peña roja", "town": "x", "name": "escuela  uno.", "phone": "1234-5678"},
        {"province": "PENA ROJA", "town": "X ", "name": "N/A", "phone": "11112222, 33334444"},
        {"province": "PEÑA ROJA", "town": None, "name": "   ", "phone": None, "code": " 01-23-4567-89 "},
        {"province": "Peña Roja.", "town": "", "name": None, "phone": "", "level": "0"},
    ]
    df = registry(spark, rows)
    by_row = {(r["column"], r["transformation"], r["cases"]) for r in K.change_log(K.stage(df, REGISTRY)).collect()}
    by_value = {(r["column"], r["transformation"], r["cases"]) for r in K.change_log_of(df, REGISTRY).collect()}
    assert by_value == by_row
    assert ("province", "unify_variants", 1) in by_value


def test_learned_variant_map_matches_map_of_cleaned_values(spark):
    rows = [{"town": t} for t in ["Villa  Sol", "VILLA SOL", "villa sol", "VILLA SOL", "Villa-Sol", None, " "]]
    df = registry(spark, rows)
    staged = K.stage(df, REGISTRY, steps=K.STEP_ORDER[:5])
    snapshot = staged.frame.select("row_id", *[F.col(staged.final[c]).alias(c) for c in REGISTRY.categories])
    expected = {tuple(r) for r in K.variant_map(snapshot, REGISTRY.categories).collect()}
    got = {tuple(r) for r in K.learned_variant_map(df, REGISTRY).collect()}
    assert got == expected
    assert ("town", "VILLA-SOL", "VILLA SOL", 1) in got


def test_dry_run_on_distinct_values_equals_row_by_row(spark):
    from cellguard.plans import cleaning as plans
    rows = [
        {"province": " peña roja", "name": "escuela  uno.", "phone": "1234-5678", "code": " 01-23-4567-89 "},
        {"province": " peña roja", "name": "escuela  uno.", "phone": "1234-5678", "code": "BAD"},
        {"province": "PENA ROJA", "name": "N/A", "phone": "11112222 / 33334444", "district": " 01-001"},
        {"province": None, "name": "​", "phone": None, "level": "0"},
    ]
    df = registry(spark, rows)
    got = {(r["column"], r["rule"]): r["changed"] for r in plans.dry_run_counts(spark, df).collect()}
    frame, entries = plans._single_rule_frame(df)
    wide = frame.agg(*[F.count_if(plans._changed(c, r, n)).alias(f"{c}|{r}") for c, r, n in entries]).first()
    for c, r, _ in entries:
        assert got[(c, r)] == wide[f"{c}|{r}"], (c, r)
    assert len(got) == len(K.plan(REGISTRY))
    assert got[("province", "unify_variants")] == 1


def test_variant_map_follows_the_chosen_steps(spark):
    # without the uppercase step, case variants stay distinct spellings
    rows = [{"town": t} for t in ["Villa Sol", "VILLA SOL", "VILLA SOL", " villa sol"]]
    df = registry(spark, rows)
    steps = [s for s in K.STEP_ORDER if s != "uppercase"]
    clean = {r["row_id"]: r["town"] for r in K.clean_table(K.stage(df, REGISTRY, steps)).collect()}
    assert set(clean.values()) == {"VILLA SOL"}
    learned = {(r["variant"], r["rows"]) for r in K.learned_variant_map(df, REGISTRY, steps).collect()}
    assert learned == {("Villa Sol", 1), ("villa sol", 1)}


def test_evidence_on_distinct_values_equals_row_by_row(spark):
    from cellguard.plans import cleaning as plans
    names = ["escuela  uno.", "ESCUELA DOS", " escuela tres", "escuela  uno.", None, "N/A", "escuela cuatro", "escuela  uno.", "Ésta"]
    rows = [{"name": names[i % 9], "town": ["Villa Sol", "VILLA SOL", "VILLA SOL"][i % 3], "phone": ["1234-5678", "1111-2222 / 3333"][i % 2]}
            for i in range(30)]
    df = registry(spark, rows)
    evidence = plans.evidence_rows(df)
    assert "regexp_replace" not in evidence._jdf.queryExecution().optimizedPlan().toString()  # no rule runs once per row
    got = {}
    for r in sorted(evidence.collect(), key=lambda r: r["row_id"]):
        got.setdefault((r["column"], r["rule"]), []).append((r["row_id"], r["before"], r["after"]))
    frame, entries = plans._single_rule_frame(df)
    for c, rule, n in entries:
        want = frame.filter(plans._changed(c, rule, n)).orderBy("row_id").limit(5).select("row_id", c, n).collect()
        assert got.pop((c, rule), []) == [tuple(r) for r in want], (c, rule)
    assert got == {("town", "unify_variants"): [(r["row_id"], "Villa Sol", "VILLA SOL") for r in
                                                df.filter("town = 'Villa Sol'").orderBy("row_id").limit(5).collect()]}
