import pytest
from pyspark.sql.functions import desc

from formcast.operators.keyed import (
    KeyFilter,
    first_per_key,
    last_per_key,
    split_by_key_validity,
    top_per_key,
)
from formcast.session import create_small_dataframe
from tests.builders import collect_sorted_rows


@pytest.fixture
def versions(spark):
    rows = [
        ("a", 2, None),
        ("a", 1, "first"),
        ("a", None, "unordered"),
        ("b", 7, "only"),
    ]
    return create_small_dataframe(spark, rows, "id string, seq int, note string")


def test_first_and_last_per_key_select_whole_rows_without_filling_nulls(versions):
    assert collect_sorted_rows(last_per_key(versions, ["id"], ["seq"])) == [
        ("a", 2, None),
        ("b", 7, "only"),
    ]
    assert collect_sorted_rows(first_per_key(versions, ["id"], ["seq"])) == [
        ("a", None, "unordered"),
        ("b", 7, "only"),
    ]


def test_top_per_key_assigns_consecutive_ranks(versions):
    top_df = top_per_key(versions, ["id"], [desc("seq")], 2, "place")
    assert collect_sorted_rows(top_df, "id", "place", "seq") == [
        ("a", 1, 2),
        ("a", 2, 1),
        ("b", 1, 7),
    ]


def test_key_validation_deduplicates_rows_and_rejects_all_conflicting_rows(spark):
    rows = [
        (1, "Ann"),
        (1, "Ann"),
        (2, None),
        (2, None),
        (3, "Bo"),
        (3, "bo"),
        (4, None),
        (4, ""),
        (None, "Cy"),
    ]
    valid_df, rejected_df = split_by_key_validity(
        create_small_dataframe(spark, rows, "id bigint, name string"), "id"
    )
    assert collect_sorted_rows(valid_df) == [(1, "Ann"), (2, None)]
    assert collect_sorted_rows(rejected_df, "id", "reason") == [
        (None, "null_key"),
        *[(key, "conflicting") for key in (3, 3, 4, 4)],
    ]


def test_key_filter_broadcasts_only_within_size_limit(spark):
    table_df = spark.range(100)
    batch_df = create_small_dataframe(spark, [[10], [10], [13], [None]], "id bigint")
    assert collect_sorted_rows(KeyFilter(batch_df, "id").narrow(table_df)) == [
        (10,),
        (13,),
    ]
    assert collect_sorted_rows(
        KeyFilter(batch_df, "id", max_bytes=10).narrow(table_df)
    ) == [(10,), (11,), (12,), (13,)]
    assert (
        collect_sorted_rows(
            KeyFilter(batch_df.filter("id IS NULL"), "id").narrow(table_df)
        )
        == []
    )


def test_key_filter_estimates_size_from_distinct_keys(spark):
    batch_df = spark.range(10_000).selectExpr("id % 50 * 2 AS id")
    assert (
        KeyFilter(batch_df, "id", max_bytes=3000).narrow(spark.range(200)).count() == 50
    )
    assert (
        KeyFilter(batch_df, "id", max_bytes=0).matching(spark.range(200)).count() == 50
    )
