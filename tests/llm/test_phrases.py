"""Phrases against counts taken from every text; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from cellguard.llm import phrases


def brute_force(rows, longest=3, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(w)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        cand = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in cand.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in cand.items()):
                continue
            s, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-s, -a, " ".join(p), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, l, r) in enumerate(sorted(scored, key=lambda x: (*x[:2], x[2].encode()))[:top], 1):
            out.append((lang, rank, p, -a, l, r, totals[lang], -s))
    return sorted(out)


def test_equals_counts_taken_from_every_text(spark):
    r = random.Random(4)
    vocabulary = ["a", "É", "Bc", "d", "Ü-x", "\U00010400", "Ａ", "g"]
    rows = [(r.choice(["en", "fr", None]), "".join(r.choice(vocabulary) + r.choice([" ", " ", "  ", "\t", ", ", ".\n", " \xa0"])
             for _ in range(r.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("de", " . "), ("en", "fixed notice that is always the same " * 3)] + rows[:5]
    rows += [("en", "fixed notice that is always the same")] * 12 + [("fr", "long " * 3000)]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "lang string, text string, n int")
    got = phrases.mine_phrases(docs).collect()
    assert sorted(tuple(x)[:8] for x in got) == brute_force(rows)
    four = phrases.mine_phrases(docs, max_words=4, min_count=7, top=50).collect()
    assert sorted(tuple(x)[:8] for x in four) == brute_force(rows, 4, 7, 50)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_a_passage_that_occurs_as_a_whole_is_one_path(spark):
    notice = " ".join(f"n{i}" for i in range(40))
    rows = [(f"{'x' if i % 2 else 'y'} {notice} {'z' if i % 3 else 'u'}",) for i in range(12)]
    docs = spark.createDataFrame(rows, "text string").selectExpr("text", "'en' lang")
    flows = phrases.node_flows(phrases.count_edges(docs), 3, 10)
    found = phrases.passages(phrases.compact_paths(flows, 3)).collect()
    assert [(x.passage, x.n_words, x.n) for x in found] == [(notice, 40, 12)]
