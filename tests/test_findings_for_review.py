"""Candidates, suggestions and measures for manual review, with results worked out by hand.

All values, broken encodings included, are made up for the tests.
"""

import itertools
import unicodedata

import pytest

from cellguard.functions import text as T
from cellguard.operators import consistency as J
from cellguard.operators import duplicates as U
from helpers import column, registry
from test_duplicates import brute_lcs


def test_names_across_towns_equal_brute_force(spark):
    names = ["ESCUELA LOS PINOS", "Escuela los Pinós", "ESCUELA LOS PINSO", "ESCUELA LOS PINOS NORTE", "COLEGIO MAYOR", "N/A", "",
             "ABCDEFGHIJKLMNOPQRSTUVWXY", "ABCDEFGHIJKLMNOPQRSTUVWZZ", None]
    places = [("P1", "T1"), ("p1", "T2"), ("P1", "T3 "), ("P2", "T1"), ("P1", None), ("X", "T1")]
    rows = [{"province": p, "town": t, "name": n} for (p, t), n in itertools.product(places, names)] * 2
    got = {tuple(r) for r in U.pairs_across_groups(registry(spark, rows), "province", "town", "name").collect()}
    key = lambda s: "".join(c for c in unicodedata.normalize("NFD", s.strip()) if unicodedata.category(c) != "Mn").upper()
    groups = {}
    for i, r in enumerate(rows, 1):
        if all(v and v not in ("N/A", "X") for v in r.values()):
            groups.setdefault(tuple(key(r[c]) for c in ("province", "town", "name")), []).append(i)
    want = set()
    for (a, m), (b, n) in itertools.product(groups.items(), repeat=2):
        lcs, total = brute_lcs(a[2], b[2]), len(a[2]) + len(b[2])
        if a[0] == b[0] and a[1] < b[1] and abs(len(a[2]) - len(b[2])) <= 5 and 200 * lcs >= 92 * total:
            want.add((a[0], a[1], a[2], b[1], b[2], int(20000 * lcs / total + 0.5) / 100, len(m), len(n), min(m), min(n)))
    assert got == want and {r[5] for r in got} >= {92.0, 100.0}


def test_candidates_for_pairs_outside_the_catalog(spark):
    catalog = spark.createDataFrame([("Norte", "San Juan"), ("Norte", "San Luis"), ("Norte", "El Mirto"), ("Sur", "La Paz"),
                                     ("Este", "La Paz"), ("Este", "La Paz")], "province string, town string")
    rows = registry(spark, [{"province": p, "town": t} for p, t in [
        ("NORTE", "LA PAZ"), ("norte", "La Paz"), ("NORTE", "SAN JUIS"), ("SUR", "QQQ"), ("OESTE", "LA PAZ"), ("OESTE", "EL"),
        ("NORTE", "SAN JUAN"), ("", "LA PAZ")]])
    got = sorted(tuple(r) for r in J.correction_candidates(rows, catalog).collect() if r["town"] != "LA PAZ" or r["kind"] == "same_town")
    assert got == [
        ("NORTE", "LA PAZ", "same_town", "Este", "La Paz", 100.0, 2),
        ("NORTE", "LA PAZ", "same_town", "Sur", "La Paz", 100.0, 2),
        ("NORTE", "SAN JUIS", "similar_town", "Norte", "San Luis", 87.5, 1),
        ("OESTE", "EL", "none", None, None, None, 1),
        ("OESTE", "LA PAZ", "same_town", "Este", "La Paz", 100.0, 1),
        ("OESTE", "LA PAZ", "same_town", "Sur", "La Paz", 100.0, 1),
        ("SUR", "QQQ", "none", None, None, None, 1)]


@pytest.mark.parametrize("original", ["PEÑA", "¿SÍ?", "ÁÉÍÓÚ Ü ñ", "".join(map(chr, range(0x80, 0x100)))])
def test_text_read_with_the_wrong_encoding_is_decoded(spark, original):
    broken = "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in original.encode())
    assert column(spark, [broken]).select(T.repair_encoding("v")).first()[0] == original.translate(str.maketrans(T.GRAVE, T.ACUTE))


def test_each_repair_runs_once(spark):
    values = ["HÈCTOR", "JOSÉ", "PEÃ‘A", "Ã", "ÃÃ‘", "ÃƒÂ‘", "Â A", "\U00010400Ã‘\n", None]
    got = [r[0] for r in column(spark, values).orderBy("row_id").select(T.repair_encoding("v")).collect()]
    assert got == ["HÉCTOR", "JOSÉ", "PEÑA", "Ã", "ÃÑ", "Ã\x91", "Â A", "\U00010400Ñ\n", None]
