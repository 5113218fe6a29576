"""Test the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from formcast.operators.audits import find_orphan_rows
from formcast.operators.boxscores import validate_lines
from formcast.operators.features import (
    game_log,
    build_labelled_features,
    get_latest_lines,
    build_player_timeline,
    build_pregame_features,
)
from formcast.operators.keyed import prepare_lookup_join
from formcast.operators.rankings import with_player_names
from formcast.operators.snapshots import get_snapshot
from formcast.operators.timeline import MIN_SEGMENT_ROWS_SETTING
from formcast.queries import audits, features, scoring
from formcast.queries.sandbox import Sandbox
from formcast.schemas import FEATURES, GAMES, PLAYERS, STATS, WAREHOUSE_TABLES
from formcast.sources.table import create_empty_dataframe
from tests.builders import date_at_offset, make_keyed_row, write_table

STATS_ROW_COUNT = 300_000


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    hashed_df = df.select(
        spark_partition_id().alias("task"), F.hash(*df.columns).alias("content")
    )
    partition_sizes = [
        row[1]
        for row in hashed_df.groupBy("task").agg(count("*"), F.max("content")).collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lopsided(spark, configure):
    """Return skewed stats and their games, with Spark configured to treat them as large tables.

    One player has a third of the rows, all on the same date.
    """
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            MIN_SEGMENT_ROWS_SETTING: 1000,
        }
    )
    ids_df = spark.range(STATS_ROW_COUNT, numPartitions=16)
    stats = ids_df.selectExpr(
        "string(id) AS game_id",
        "if(id % 3 = 0, 0, id % 9973) AS player_id",
        "1 AS team_id",
        "1D AS minutes",
        "id AS points",
    )
    games = ids_df.selectExpr(
        "string(id) AS game_id",
        "date_add(DATE '2025-01-01', int(id % 3)) AS game_date",
        "1 AS home_team_id",
        "2 AS away_team_id",
    )
    return stats, games


def test_skewed_player_history_is_split_across_partitions(lopsided):
    assert (
        get_max_partition_fraction(
            build_pregame_features(build_player_timeline(*lopsided))
        )
        < 0.08
    )


def test_skewed_join_is_split_even_against_an_aggregate(lopsided):
    stats, _ = lopsided
    players = stats.groupBy("player_id").agg(F.min("game_id").alias("player_name"))
    assert (
        get_max_partition_fraction(
            with_player_names(stats, prepare_lookup_join(players))
        )
        < 0.08
    )


def test_roster_checks_use_skew_join_under_default_settings(spark, lopsided, configure):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": False})
    stats, games = lopsided
    players = spark.range(9973).toDF("player_id")
    payload_expr = (
        "to_json(array(struct(game_id AS gameId, player_id AS personId))) AS payload"
    )
    records = stats.selectExpr(
        "points AS seq", "DATE '2025-01-01' AS feed_date", "game_id", payload_expr
    )
    tables = {
        spec: create_empty_dataframe(spark, spec) for spec in WAREHOUSE_TABLES
    } | {STATS: stats, PLAYERS: players}
    for df in (
        validate_lines(records, games, players).filter("record_fault IS NOT NULL"),
        find_orphan_rows(tables).filter("child_column = 'player_id'"),
    ):
        assert "(skew=true) [player_id" in get_final_plan(df)


def test_long_histories_are_segmented_without_rescanning_stats(
    spark, small_data, configure
):
    configure(
        {MIN_SEGMENT_ROWS_SETTING: 64, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    sandbox = Sandbox(spark, small_data)
    plan = get_final_plan(
        build_labelled_features(
            build_player_timeline(sandbox.read(STATS), sandbox.read(GAMES))
        )
    )
    assert "_segment" in plan
    assert (plan.count("FileScan"), plan.count("Join"), plan.count("Exchange")) == (
        2,
        1,
        3,
    )


def test_latest_lines_apply_window_limit_before_shuffle(lopsided):
    assert ", 10, Partial" in get_final_plan(
        get_latest_lines(game_log(*lopsided)).groupBy().count()
    )


def test_features_use_single_window_and_no_python_udfs(spark, small_data):
    sandbox = Sandbox(spark, small_data)
    plan = get_final_plan(
        build_pregame_features(
            build_player_timeline(sandbox.read(STATS), sandbox.read(GAMES))
        )
    )
    assert (
        plan.count("Window ["),
        plan.count("Exchange hashpartitioning"),
        plan.count("Python"),
    ) == (1, 1, 0)


def test_latest_features_use_partial_aggregation_before_shuffle(spark, small_data):
    assert "partial_max_by" in get_final_plan(
        features.latest_features(spark, small_data)
    )


@pytest.mark.parametrize("query", [audits.stat_corrections, audits.unknown_players])
def test_payload_is_parsed_once(spark, small_data, query):
    assert (
        query(spark, small_data)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("from_json")
        == 1
    )


@pytest.mark.parametrize("query", [scoring.score_upcoming_games])
def test_scoring_evaluates_python_udf_once(spark, small_data, query):
    assert get_final_plan(query(spark, small_data)).count("ArrowEvalPython") == 1


def test_snapshot_read_uses_partition_pruning(warehouse):
    write_table(
        warehouse, FEATURES, [make_keyed_row(0, "001", 1), make_keyed_row(1, "001", 1)]
    )
    partition_filters = get_final_plan(
        get_snapshot(warehouse.read(FEATURES), date_at_offset(1))
    ).partition("PartitionFilters: [")[2]
    assert str(date_at_offset(1)) in partition_filters.partition("]")[0]
