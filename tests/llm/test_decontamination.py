"""Passages of test items in documents, against a search of every window in every text.

All texts are made up for the tests.
"""

import random
import re

from cellguard.llm.decontamination import contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, window=10):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(window, len(v))
            windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if v else set()
            for s in range(len(w) - n + 1):
                if n and tuple(w[s:s + n]) in windows:
                    hit |= set(range(s, s + n))
                    found.add(str(item_id))
        out.append((doc_id, len(w), len(hit), tuple(sorted(found))))
    return sorted(out, key=str)


def test_equals_a_search_of_every_window(spark):
    r = random.Random(3)
    few, many = [f"w{i}" for i in range(4)], [f"É{i}x" for i in range(300)]
    items = [(i, " ".join(r.choices(few + many, k=r.randint(1, 40)))) for i in range(30)]
    items += [(90, " ".join(few * 6)), (91, None), (92, "?!"), (3, items[3][1]), (93, "W1 w1 w1")]
    docs = []
    for i in range(120):
        text = r.choices(few + many, k=r.randint(0, 80))
        if i % 3 == 0:
            v = (items[r.randrange(30)][1]).split()
            a = r.randrange(len(v))
            text[len(text) // 2:len(text) // 2] = v[a:a + r.randint(5, 30)]
        docs.append((i, r.choice([" ", ", ", "\n"]).join(text).upper().replace("É", "É")))
    docs += [(200, None), (201, ""), (202, " ".join(few * 4000)), docs[0], (None, items[0][1])]
    got = contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted([(x.id, x.n_words, x.n_hit, tuple(x["items"])) for x in got], key=str) == brute_force(docs, items)


def test_edited_copies_are_near_matches(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    docs = [(1, item), (2, item.replace("zeta", "other")), (3, "alpha beta gamma"), (4, "kappa beta mu delta")]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item string")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    got = {x.id: (x["items"], x.near_items) for x in contamination(frame, items).collect()}
    assert got == {1: (["a"], []), 2: ([], ["a"]), 3: ([], []), 4: ([], [])}
    assert sorted(x.doc_id for x in drop_contaminated(frame, items).collect()) == [2, 3, 4]
    assert contamination(frame.limit(0), items).count() == 0
    assert {x.n_hit for x in contamination(frame, items.limit(0)).collect()} == {0}
