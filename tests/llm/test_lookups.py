from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from formcast.llm import frames
from tests.llm.corpus import get_final_plan


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame (one third hot key, one third null key) and a lookup table missing one rare key."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(0, 900, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key", "id"
    )
    lookup_df = (
        df.filter("key != '1'")
        .groupBy("key")
        .agg(count("*").alias("uses"), F.max("id").alias("last"))
    )
    return df, frames.stored(lookup_df, "lookup")


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 100, 0], ids=["all", "the dominant key", "none"]
)
def test_lookup_matches_left_join_for_any_broadcast_limit(
    skewed, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df, lookup_df = skewed
    joined_df = frames.join_lookup(df, lookup_df, "key", lit(8))
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df.drop("uses"), "key", "left").collect()
    )
    assert ("hashpartitioning" in get_final_plan(joined_df)) == (
        broadcast_bytes < 1 << 20
    )


def test_hot_and_null_keys_stay_evenly_partitioned_without_aqe(skewed, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 100)
    joined_rows = (
        frames.join_lookup(*skewed, "key", lit(8))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert max(Counter((row.key, row.task) for row in joined_rows).values()) == 50
