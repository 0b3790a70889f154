"""Source audits against plain counts; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cellguard.llm import source_divergence as sd


def test_transducer_numbers_its_terms_and_shares_endings():
    r = random.Random(1)
    terms = sorted({"".join(r.choices("abé\U00010400", k=r.randint(1, 6))) for _ in range(900)} | {"walking", "talking"})
    made = sd.build_transducer(terms)
    others = ["", "zz", "ab" * 50, "walkin", "walkings"]
    assert list(sd.places(made, terms + others)) == list(range(len(terms))) + [-1] * 5
    assert len(sd.build_transducer(["talking", "walking"])["final"]) == 8
    assert list(sd.places(sd.build_transducer([]), ["a", ""])) == [-1, -1]


def brute_force(rows, min_docs, top):
    docs, groups = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        docs[lang or ""].update(set(found))
        groups[lang or "", source or ""].update(found)
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        mine = {s: c for (x, s), c in groups.items() if x == lang}
        whole = sum(mine.values(), Counter())

        def share(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q = share(whole)
        for s, c in mine.items():
            p = share(c)
            pairs = [(-sum(abs(p[t] - o[t]) for t in kept), x) for x, o in ((x, share(y)) for x, y in mine.items()) if x != s]
            terms = [(q[t] - p[t], t) for t in kept if c[t] and p[t] > q[t]]
            for part, items in (("pair", pairs), ("term", sorted(terms, key=lambda i: (i[0], i[1].encode()))[:top])):
                out += [(lang, s, part, item, -v, k) for k, (v, item) in
                        enumerate(sorted(items, key=lambda i: (i[0], i[1].encode())), 1)]
    return sorted(out)


@pytest.mark.parametrize("small_parts", [False, True])
def test_equals_plain_counts(spark, monkeypatch, small_parts):
    if small_parts:
        for name, value in {"TABLE_ROWS": 20, "RANGE_TERMS": 7, "LOAD_BYTES": 900, "BLOCK_TERMS": 4}.items():
            monkeypatch.setattr(sd, name, value)
    r = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ("Ab", "é", "z", "Ａ", "\U00010400") for b in ("x", "Ö", "yy", "", "k")]
    rows = [(r.choice(["en", "fr"]), f"s{r.randrange(5)}", ", ".join(r.choices(vocabulary, range(1, 26), k=r.randint(0, 12))))
            for _ in range(260)]
    rows += [("en", "empty", None), ("de", "s1", "few words"), ("de", None, "1 2 3"), (None, None, "x"), *rows[:5]]
    docs = spark.createDataFrame([(*x, "y") for x in rows], "lang string, source string, text string, term string")
    assert sorted(tuple(x) for x in sd.audit_sources(docs, 8, 6).collect()) == brute_force(rows, 8, 6)
    assert sd.audit_sources(docs.limit(0)).count() == 0
