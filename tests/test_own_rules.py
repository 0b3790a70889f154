"""A caller's own detectors and cleaning rules; all rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cellguard.operators import clean as K
from cellguard.spec import REGISTRY
from helpers import registry


def test_rules_run_last_and_in_order(spark):
    rows = registry(spark, [{"name": " san josè.", "area": "RURAL"}, {"name": "N/A"}, {"name": None}])
    rules = [K.Rule("shorten", "long", "", "", lambda c: F.replace(c, F.lit("SAN "), F.lit("S. ")), ("name",)),
             K.Rule("mark", "mark", "", "", lambda c: F.concat(c, F.lit("!")), ("name", "area"))]
    staged = K.stage(rows, REGISTRY, extra=rules)
    assert [r["name"] for r in K.clean_table(staged).orderBy("row_id").collect()] == ["S. JOSÈ!", None, None]
    log = lambda df: {(r["column"], r["transformation"]): r["cases"] for r in df.collect()}
    assert log(K.change_log(staged)) == log(K.change_log_of(rows, REGISTRY, rules))
    assert log(K.change_log(staged))["name", "mark"] == 1


@pytest.mark.parametrize("rule", [K.Rule("uppercase", "", "", "", F.upper, ("name",)), K.Rule("own", "", "", "", F.upper, ("nome",)),
                                  K.Rule("own", "", "", "", None, ("name",))])
def test_unusable_rules_are_refused(rule):
    with pytest.raises(ValueError):
        K.plan(REGISTRY, [rule])
