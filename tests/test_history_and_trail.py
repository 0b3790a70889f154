"""Versions of schools over time, the trail of changed cells, and accents of words.

All registry values here are made up for the tests.
"""

import collections

from cellguard.operators import cells as C
from cellguard.operators import clean as K
from cellguard.operators.spellings import accent_spellings
from cellguard.plans import cleaning
from cellguard.sources.tables import registry_rows
from cellguard.spec import REGISTRY
from test_snapshots import rows


def test_trail_leads_from_raw_to_clean_and_adds_up_to_the_change_log(spark, small, out_dir):
    raw = registry_rows(spark, small)
    trail = cleaning.run_audit_trail(raw, out_dir).collect()
    clean = {r["row_id"]: r for r in K.clean_table(K.stage(raw, REGISTRY)).collect()}
    start = {r["row_id"]: r for r in raw.collect()}
    by_cell = collections.defaultdict(list)
    for r in sorted(trail, key=lambda r: r["step"]):
        by_cell[r["row_id"], r["column"]].append(r)
    for (row, column), steps in by_cell.items():
        assert steps[-1]["after"] == clean[row][column]
        if column != "phone_2":
            assert steps[0]["before"] == start[row][column]
            assert all(a["after"] == b["before"] for a, b in zip(steps, steps[1:]))
    unchanged = [(i, c) for i, r in start.items() for c in REGISTRY.columns if (i, c) not in by_cell and r[c] != clean[i][c]]
    assert not unchanged
    log = {(r["column"], r["transformation"]): r["cases"] for r in K.change_log_of(raw, REGISTRY).collect()}
    own = lambda r: "phone" if r["column"] == "phone_2" and ("phone", r["transformation"]) in log else r["column"]
    assert collections.Counter((own(r), r["transformation"]) for r in trail) == log


def test_accents_of_words(spark):
    texts = ["José Peña", "JOSE, jose", "JOSE", "PENA", "MÁS MAS", "MÀS", "PAPÁ", "PÁPA", "SOLO", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "row_id long, name string")
    got = {r["spelling"]: (r["word"], r["cells"], r["suggestion"]) for r in accent_spellings(C.cells(df, ["name"])).collect()}
    assert got == {"JOSÉ": ("JOSE", 1, "JOSÉ"), "JOSE": ("JOSE", 2, "JOSÉ"), "PEÑA": ("PENA", 1, "PEÑA"),
                   "PENA": ("PENA", 1, "PEÑA"), "MÁS": ("MAS", 1, "MÁS"), "MAS": ("MAS", 1, "MÁS"),
                   "PAPÁ": ("PAPA", 1, None), "PÁPA": ("PAPA", 1, None)}
