import itertools

from pyspark.sql import functions as F

from cellguard.functions.similarity import lcs_length, lcs_udf
from cellguard.operators import duplicates as U
from cellguard.spec import REGISTRY
from helpers import registry


def brute_lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, bj in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ch == bj else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def key(s):
    import re
    import unicodedata
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if unicodedata.category(ch) != "Mn").upper()
    s = re.sub(r"[^\w\s]", " ", s)
    return " ".join(s.split())


def brute_pairs(rows, threshold=92, gap=5):
    out = {}
    for a, b in itertools.combinations(rows, 2):
        if (a["province"], a["town"]) != (b["province"], b["town"]):
            continue
        ka, kb = key(a["name"]), key(b["name"])
        if ka == kb or abs(len(ka) - len(kb)) > gap:
            continue
        lcs = brute_lcs(ka, kb)
        if 200 * lcs >= threshold * (len(ka) + len(kb)):
            lo, hi = sorted([a["row_id"], b["row_id"]])
            out[(lo, hi)] = round(200 * lcs / (len(ka) + len(kb)) + 1e-9, 2)
    return out


NAMES = [
    "ESCUELA OFICIAL RURAL MIXTA", "ESCUELA OFICIAL RURAL MIXTO", "ESCUELA OFICAL RURAL MIXTA",
    "COLEGIO SAN JOSE", "COLEGIO SAN JOSÉ", "colegio san jose.", "INSTITUTO NORMAL",
    "INSTITUTO NORMAL MIXTO", "INSTITUTO NORMAL MIXTO CENTRAL", "LICEO", "LICEO A",
    # the pair below scores exactly 92 (23 common of 50 characters)
    "ABCDEFGHIJKLMNOPQRSTUVWXY", "ABCDEFGHIJKLMNOPQRSTUVWZZ",
]


def sample_rows():
    rows, rid = [], 1
    for block in [("P1", "T1"), ("P1", "T2"), ("P2", "T1")]:
        for n in NAMES:
            rows.append({"row_id": rid, "province": block[0], "town": block[1], "name": n})
            rid += 1
    # an exact repeat and odd rows that do not take part
    rows.append({"row_id": rid, "province": "P1", "town": "T1", "name": NAMES[0]})
    rows.append({"row_id": rid + 1, "province": "P1", "town": "T1", "name": "   "})
    rows.append({"row_id": rid + 2, "province": "", "town": "T1", "name": NAMES[1]})
    return rows


def test_lcs_matches_dynamic_programming():
    words = ["", "A", "ABC", "AXBXC", "ESCUELA", "ESCEULA", "ÁRBOL", "ARBOL", "ZZZZZZZZZZ"]
    for a in words:
        for b in words:
            assert lcs_length(a, b) == brute_lcs(a, b)


def test_exact_92_is_a_match():
    a, b = "ABCDEFGHIJKLMNOPQRSTUVWXY", "ABCDEFGHIJKLMNOPQRSTUVWZZ"
    assert 200 * brute_lcs(a, b) == 92 * (len(a) + len(b))


def test_fuzzy_record_pairs_equal_brute_force(spark):
    rows = sample_rows()
    df = registry(spark, rows)
    keyed, pairs = U.record_match(df, REGISTRY.block, REGISTRY.name)
    got = {(r["row_id_a"], r["row_id_b"]): r["score"]
           for r in U.record_pairs(keyed, pairs, REGISTRY.block, REGISTRY.name).collect()}
    present = [r for r in rows if r["name"].strip() and r["province"] and r["town"]]
    assert got == brute_pairs(present)
    assert any(v == 92.0 for v in got.values())
    count = U.pair_count(pairs).collect()[0]["pairs"]
    assert count == len(got)


def test_hot_block_split_gives_the_same_pairs(spark):
    df = registry(spark, sample_rows())
    keyed = U.keyed_rows(U.record_rows(df, REGISTRY.block, REGISTRY.name), REGISTRY.block, REGISTRY.name)
    keys = U.block_keys(keyed, REGISTRY.block)
    whole = {tuple(r) for r in U.key_pairs(keys, REGISTRY.block).collect()}
    split = {tuple(r) for r in U.key_pairs(keys, REGISTRY.block, bucket_keys=2).collect()}
    assert whole == split and whole


def test_pairs_of_long_and_foreign_names_equal_brute_force_in_any_split(spark):
    base = ["LICEO " + "SANTA ROSA DE LIMA " * n + tail for n in (1, 3, 4, 7) for tail in ("NORTE", "NORTES", "NOTRE", "SUR 12", "SUR 13")]
    names = [*base, "COLEGIO ŁÓDŹ ŁASKA ŁOMŻA 1", "COLEGIO ŁÓDŹ ŁASKA LOMŻA 1", "COLEGIO AÓDŹ ŁASKA ŁOMŻA 1", "УЧИЛИЩЕ НОМЕР ОДИН",
             "УЧИЛИЩЕ НОМЕР ОДИНН", "º", "1"]
    rows = [{"row_id": i, "province": "P", "town": "T", "name": n} for i, n in enumerate(names, 1)]
    keyed = U.keyed_rows(U.record_rows(registry(spark, rows), REGISTRY.block, REGISTRY.name), REGISTRY.block, REGISTRY.name)
    keys = U.block_keys(keyed, REGISTRY.block)
    expected = brute_pairs(rows)
    assert len(expected) > 20
    for part in (1, 4, 65536):
        pairs = U.key_pairs(keys, REGISTRY.block, bucket_keys=part)
        got = U.record_pairs(keyed, pairs, REGISTRY.block, REGISTRY.name).collect()
        assert sorted((r["row_id_a"], r["row_id_b"], r["score"]) for r in got) == sorted((*k, v) for k, v in expected.items())


def test_names_match_after_the_lcs_of_columns_was_used(spark):
    assert spark.createDataFrame([("ABC", "AXC")], "a string, b string").select(lcs_udf("a", "b")).collect()[0][0] == 2
    df = registry(spark, [{"province": "P", "town": "T", "name": n} for n in ("ESCUELA LOS PINOS", "ESCUELA LOS PINOSS")])
    assert U.typo_key_pairs(df, REGISTRY.block, REGISTRY.name).count() == 1


def test_keys_of_a_large_block_are_sent_once(spark):
    keys = spark.range(10_000).selectExpr("'P' AS province", "'T' AS town", "cast(id AS string) AS key", "1L AS n", "20 + id % 30 AS len")
    meetings = U._meetings(keys, REGISTRY.block, 5, U.DEFAULT_BUCKET_KEYS).collect()
    assert [len(r["meets"]) for r in meetings] == [1] * 30


def test_typo_pairs_are_distinct_across_blocks(spark):
    df = registry(spark, sample_rows())
    pairs = U.typo_key_pairs(df, REGISTRY.block, REGISTRY.name)
    distinct = U.distinct_key_pairs(pairs)
    assert distinct.count() == distinct.select("key_a", "key_b").distinct().count()
    assert distinct.filter(F.col("key_a") >= F.col("key_b")).count() == 0
    finding = U.typo_finding(pairs, REGISTRY.block).collect()[0]
    assert finding["cases"] == distinct.count()
    assert "  <->  " in finding["example"]


def test_exact_duplicates_treat_nulls_as_equal(spark):
    df = registry(spark, [{"name": "A", "phone": None}, {"name": "A", "phone": None},
                          {"name": "A", "phone": ""}, {"name": "B"}])
    members = U.exact_duplicate_members(df, REGISTRY.columns).collect()
    assert sorted((r["row_id"], r["members"]) for r in members) == [(1, 2), (2, 2)]
    assert U.surplus_count(df, REGISTRY.columns).collect()[0]["surplus"] == 1
    empty = df.limit(0)
    assert U.surplus_count(empty, REGISTRY.columns).collect()[0]["surplus"] == 0


def test_connected_components_match_union_find(spark):
    from cellguard.operators.graph import connected_components
    edges = [(1, 2), (2, 3), (4, 5), (6, 7), (7, 8), (8, 6), (10, 9), (11, 3)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for e in edges for n in e}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == expected


def test_record_key_pairs_from_typo_pairs_equal_direct_record_matching(spark):
    rows = [
        {"province": "NORTE", "town": "SOL", "name": "ESCUELA LOS PINOS"},
        {"province": "NORTE", "town": "SOL", "name": "ESCUELA LOS PINOS."},
        {"province": "NORTE", "town": "SOL", "name": "ESCUELA LOS PINSO"},
        {"province": "NORTE", "town": "SOL", "name": "escuela los pinos"},
        {"province": "", "town": "SOL", "name": "ESCUELA LOS PINOS"},
        {"province": "", "town": "SOL", "name": "ESCUELA LOS PINSO"},
        {"province": "NORTE", "town": " ", "name": "COLEGIO MAYOR"},
        {"province": "NORTE", "town": " ", "name": "COLEGIO MAYORR"},
        {"province": None, "town": "SOL", "name": "ESCUELA LOS PINOS"},
    ]
    df = registry(spark, rows)
    _, direct = U.record_match(df, REGISTRY.block, REGISTRY.name)
    typo = U.typo_key_pairs(df, REGISTRY.block, REGISTRY.name)
    derived = U.record_key_pairs_of_typo_pairs(typo, REGISTRY.block)
    cols = ["province", "town", "key_a", "key_b", "n_a", "n_b", "score"]
    assert sorted(map(tuple, direct.select(cols).collect())) == sorted(map(tuple, derived.select(cols).collect()))
    assert direct.count() > 0 and typo.count() > direct.count()
