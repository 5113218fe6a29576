"""Check that tables with many rows are not broadcast, even when their files fit Spark's broadcast threshold."""

import pytest

from formcast.operators import keyed
from formcast.operators.boxscores import validate_lines
from formcast.operators.features import game_log
from formcast.operators.incremental import (
    RECENT_LINES,
    get_current_features,
    build_recent_history,
)
from formcast.operators.keyed import KeyFilter
from formcast.operators.snapshots import with_game_date
from formcast.queries.ingest import _lines_with_games
from formcast.schemas import BOXSCORE_FEED, GAMES, PLAYERS, STATS
from formcast.session import materialize
from formcast.sources.table import Table
from tests.builders import (
    make_boxscore_record,
    date_at_offset,
    create_table_df,
    make_game_row,
    make_boxscore_line,
    collect_sorted_rows,
    make_stats_row,
)
from tests.test_plans import get_final_plan

LARGE_ROW_COUNT = 250_000


@pytest.fixture
def games(spark, warehouse):
    games_df = (
        create_table_df(spark, GAMES, [{"game_date": date_at_offset(0)}])
        .drop("game_id")
        .crossJoin(spark.range(LARGE_ROW_COUNT))
    )
    return (
        warehouse.table(GAMES).replace(games_df.withColumnRenamed("id", "game_id")).rows
    )


@pytest.mark.parametrize("dating", [game_log, with_game_date])
def test_game_date_join_does_not_broadcast_large_games_table(spark, games, dating):
    lines_df = spark.range(4 * LARGE_ROW_COUNT).selectExpr(
        "string(id) AS game_id", "1 AS team_id", "1D AS minutes"
    )
    count_df = dating(lines_df, games).selectExpr("count(game_date)")
    assert "Broadcast" not in get_final_plan(count_df)
    assert collect_sorted_rows(count_df) == [(LARGE_ROW_COUNT,)]


def test_key_filter_does_not_broadcast_large_key_set(games):
    count_df = (
        KeyFilter(games.filter("game_id != '7'"), "game_id")
        .matching(games)
        .selectExpr("count(*)")
    )
    assert "Broadcast" not in get_final_plan(count_df)
    assert collect_sorted_rows(count_df) == [(LARGE_ROW_COUNT - 1,)]


def test_insert_new_does_not_broadcast_existing_keys(spark, warehouse, monkeypatch):
    stats_table = warehouse.table(STATS)
    original_write = Table._write
    plans = []
    stats_table.append(create_table_df(spark, STATS, [make_stats_row("a", 1)]))
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df: plans.append(get_final_plan(df)) or original_write(table, df),
    )
    inserted = stats_table.insert_new(
        create_table_df(spark, STATS, [make_stats_row("a", 1), make_stats_row("b", 1)])
    )
    assert "Broadcast" not in plans[0]
    assert collect_sorted_rows(inserted.rows, "game_id") == [("b",)]


def test_line_validation_does_not_broadcast_large_games_or_players_tables(
    spark, warehouse, games
):
    players = warehouse.table(PLAYERS).replace(
        spark.range(LARGE_ROW_COUNT).selectExpr("id AS player_id", "'' AS player_name")
    )
    records_df = create_table_df(
        spark,
        BOXSCORE_FEED,
        [
            make_boxscore_record(1, "7", [make_boxscore_line("7", 3)]),
            make_boxscore_record(2, "8", [make_boxscore_line("8", LARGE_ROW_COUNT)]),
        ],
    )
    validated_df = validate_lines(records_df, games, players.rows)
    assert "Broadcast" not in get_final_plan(validated_df)
    assert collect_sorted_rows(validated_df, "seq", "record_fault") == [
        (1, None),
        (2, "unknown_player"),
    ]


def test_lines_with_games_does_not_broadcast_large_games_table(spark, warehouse, games):
    warehouse.table(STATS).append(
        create_table_df(
            spark, STATS, [make_stats_row("7", 1), make_stats_row("unknown", 1)]
        )
    )
    joined_df = _lines_with_games(warehouse)
    assert "Broadcast" not in get_final_plan(joined_df)
    assert collect_sorted_rows(joined_df, "game_id", "game_date") == [
        ("7", date_at_offset(0)),
        ("unknown", None),
    ]


def test_feature_lookup_does_not_broadcast_benched_players_above_key_limit(
    spark, monkeypatch
):
    game_numbers = range(3 + RECENT_LINES)
    lines_df = create_table_df(
        spark,
        STATS,
        [
            make_stats_row(str(number), 1, minutes=30.0 if number < 3 else None)
            for number in game_numbers
        ],
    )
    game_log_df = materialize(
        game_log(
            lines_df,
            create_table_df(
                spark,
                GAMES,
                [make_game_row(str(number), number) for number in game_numbers],
            ),
        ),
        "log",
    )
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    features_df = get_current_features(
        materialize(build_recent_history(game_log_df), "recent"), game_log_df
    )
    semi_joins = [
        plan_line
        for plan_line in get_final_plan(features_df).splitlines()
        if "LeftSemi" in plan_line
    ]
    assert semi_joins and not any("Broadcast" in plan_line for plan_line in semi_joins)
    assert collect_sorted_rows(features_df, "player_id", "game_id") == [(1, "12")]
