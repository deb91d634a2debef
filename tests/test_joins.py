"""Test that broadcast and salted lookup joins return the same rows as a plain join."""

import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_tuples
from voltspan.operators import joins


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_lookup_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(0, 6_000, 1, 4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 500) AS key"
    )
    lookup_df = session.range(400).selectExpr("id DIV 2 AS key", "id AS fact")
    joined_df = joins.lookup_join(
        skewed_df, lookup_df, "key", ["id"], "left"
    ).withColumn("task", F.spark_partition_id())
    assert to_sorted_tuples(joined_df, "id", "fact") == to_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left"), "id", "fact"
    )
    assert len({row.task for row in joined_df.collect() if row.key == 0}) > 2
