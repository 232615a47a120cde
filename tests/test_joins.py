"""Tests that lookup joins stay correct when the lookup table is too large to broadcast."""

import pytest

from stockwright.operators.joins import BROADCAST_BYTES_CONF, join_lookup
from tests.builders import values


@pytest.fixture(autouse=True)
def nothing_fits(configure):
    configure(
        {BROADCAST_BYTES_CONF: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_lookup_matches_plain_join(spark, how):
    # Skew the data: a third of the fact rows share one join key, and another third have a null in theirs.
    code_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS code"
    facts_df = spark.range(3000).selectExpr("id", code_expr, "'x' AS kind")
    lookup_df = spark.range(0, 4000, 2).selectExpr(
        "id AS code", "'x' AS kind", "-id AS label"
    )
    join_keys = ["code", "kind"]
    assert values(join_lookup(facts_df, lookup_df, join_keys, how)) == values(
        facts_df.join(lookup_df, join_keys, how)
    )
