import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import least, lit

from formcast.llm import frames, parcels
from formcast.llm.batches import rebatch_by_group
from formcast.llm.components import connected_components
from formcast.llm.tiles import build_covering_tiles, find_candidate_buckets
from formcast.llm.words import TokenizedTexts
from formcast.session import create_small_dataframe
from tests.llm.corpus import get_final_plan, compute_component_labels, split_words


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab\x00é \t\n\x0b\x1c\xa0", max_size=40), max_size=8)
)
def test_word_ids_and_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    for values in (tokenized.ids().tolist(), tokenized.hashes().tolist()):
        assert (
            len(set(zip(expected, values, strict=True)))
            == len(set(expected))
            == len(set(values))
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9), max_size=40).map(sorted),
    st.integers(1, 7),
    st.integers(1, 5),
)
def test_groups_are_never_split_across_batches(keys, batch_size, min_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key", min_rows)
    ]
    assert sum(keys_per_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
    assert min_rows > 1 or len(keys_per_batch) == len(set(keys))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**63), 2**63 - 1), st.floats(width=32, allow_nan=False)
        )
    )
)
def test_column_serialization_round_trips(records):
    keys = np.array([key for key, _ in records], np.int64)
    values = np.array([x for _, x in records], np.float32)
    assert [
        column.tolist()
        for column in parcels.deserialize_columns(
            parcels.serialize_columns(keys, values)
        )
    ] == [keys.tolist(), values.tolist()]


def test_connected_components_handles_long_chain_large_star_and_cycles(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 5,
        }
    )
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(300, 599)),
        (600, 600),
        (601, 602),
        (602, 601),
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "node long, root long")
    ).collect()
    assert sorted(actual) == [
        (node, root)
        for node, root in enumerate(compute_component_labels(603, edges))
        if node != root
    ]


def test_tiles_cover_each_cross_component_pair_once_and_skip_connected_pairs(spark):
    members_df = spark.range(400).selectExpr(
        "id AS node", "0 AS band", "7L AS bucket", "1 AS weight"
    )
    labelled_df = find_candidate_buckets(members_df).withColumn(
        "label", least("node", lit(20))
    )
    pair_counts = Counter()
    for _, tile in build_covering_tiles(labelled_df, 10).toPandas().groupby("tile"):
        assert len(tile) < 45
        left, right = tile.node[tile.side <= 0], tile.node[tile.side >= 0]
        pair_counts.update(
            {
                (min(src, dst), max(src, dst))
                for src in left
                for dst in right
                if src != dst
            }
        )
    assert pair_counts == Counter(
        (src, dst) for src in range(20) for dst in range(src + 1, 400)
    )


def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1000)
    for num_rows, expect_broadcast in [(10, True), (100, False)]:
        joined_df = spark.range(500).join(
            frames.broadcast_if_small(spark.range(num_rows), lit(8)), "id"
        )
        assert ("Broadcast" in get_final_plan(joined_df)) == expect_broadcast


def test_distinct_values_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3"):
        frames.distinct_values(spark.range(4), "id", 3)
