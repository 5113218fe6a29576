"""Test that queries on the latest-features view prune unused columns and avoid sort-merge joins on large tables."""

import re

from formcast.operators.snapshots import expand_to_snapshots, latest_per_player
from formcast.plans.dashboard import query_warehouse
from formcast.queries.reports import _LATEST_FORECASTS_SQL
from formcast.schemas import FEATURES, GAMES, PREDICTIONS, STATS
from formcast.sources.warehouse import Warehouse
from tests.builders import (
    make_model_inputs,
    date_at_offset,
    create_table_df,
    make_game_row,
    make_keyed_row,
    collect_sorted_rows,
    make_stats_row,
    write_table,
)
from tests.test_plans import get_final_plan


def test_latest_view_prunes_unused_columns(warehouse, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    write_table(warehouse, GAMES, [make_game_row("a", 1), make_game_row("b", 0)])
    write_table(
        warehouse,
        FEATURES,
        [
            make_keyed_row(2, "a", 1, **make_model_inputs(3)),
            make_keyed_row(2, "b", 1, **make_model_inputs(4)),
        ],
    )
    result_df = query_warehouse(
        warehouse, "SELECT player_id, rest_days FROM v_player_features_latest"
    )
    assert "rolling_pts_5" not in get_final_plan(result_df)
    assert collect_sorted_rows(result_df) == [(1, 3)]


def test_all_columns_come_from_latest_row_regardless_of_partitioning(spark):
    games = create_table_df(
        spark,
        GAMES,
        [make_game_row("a", 1), make_game_row("b", 1), make_game_row("c", 0)],
    )
    latest_rows = [
        make_keyed_row(2, "b", 1, rest_days=1),
        make_keyed_row(1, "unknown", 2, home_flag=0),
    ]
    older_keys = [(2, "a", 1), (2, "c", 1), (2, "unknown", 1), (1, "b", 1), (0, "a", 2)]
    features = create_table_df(
        spark,
        FEATURES,
        latest_rows
        + [make_keyed_row(*key, **make_model_inputs(9)) for key in older_keys],
    )
    for num_partitions in (1, 5):
        result_df = latest_per_player(features.repartition(num_partitions), games)
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            create_table_df(spark, FEATURES, latest_rows)
        )


def test_latest_forecasts_avoid_sort_merge_join_on_stats_and_predictions(
    warehouse, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    write_table(warehouse, GAMES, [make_game_row("a", 0), make_game_row("b", 1)])
    write_table(
        warehouse,
        STATS,
        [make_stats_row("a", 1, points=5), make_stats_row("b", 1, points=7)],
    )
    write_table(
        warehouse,
        FEATURES,
        [
            make_keyed_row(2, "a", 1),
            make_keyed_row(2, "b", 1),
            make_keyed_row(2, "a", 2),
        ],
    )
    write_table(
        warehouse,
        PREDICTIONS,
        [make_keyed_row(1, "b", 1, mu_pts=8.0), make_keyed_row(2, "b", 1, mu_pts=9.0)],
    )
    result_df = query_warehouse(warehouse, _LATEST_FORECASTS_SQL)
    assert not re.search(
        r"SortMergeJoin \[[^\]]*game_id[^\]]*player_id", get_final_plan(result_df)
    )
    assert collect_sorted_rows(
        result_df, "player_id", "game_id", "points", "mu_pts"
    ) == [(1, "b", 7, 9.0), (2, "a", None, None)]


def test_adopted_table_is_read_without_file_name_filter_after_upsert(spark, tmp_path):
    existing_rows = [
        make_keyed_row(0, "a", 1, mu_pts=1.0),
        make_keyed_row(0, "a", 2, mu_pts=2.0),
        make_keyed_row(1, "a", 1, mu_pts=3.0),
    ]
    create_table_df(spark, PREDICTIONS, existing_rows).coalesce(1).write.parquet(
        str(tmp_path / "outside")
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.table(PREDICTIONS).create(adopt=str(tmp_path / "outside"))
    warehouse.create_tables()
    warehouse.table(PREDICTIONS).upsert(
        create_table_df(spark, PREDICTIONS, [make_keyed_row(0, "a", 1, mu_pts=9.0)])
    )
    result_df = query_warehouse(warehouse, "SELECT mu_pts FROM predictions_daily")
    assert "substring_index" not in get_final_plan(result_df)
    assert collect_sorted_rows(result_df) == [(2.0,), (3.0,), (9.0,)]


def test_single_snapshot_does_not_explode_dates(spark):
    snapshot_df = expand_to_snapshots(
        create_table_df(
            spark,
            GAMES,
            [make_game_row("a", 0), make_game_row("b", 1), make_game_row("c", 2)],
        ),
        date_at_offset(1),
        date_at_offset(1),
    )
    assert "Generate" not in get_final_plan(snapshot_df)
    assert collect_sorted_rows(snapshot_df, "game_id", "as_of_date") == [
        ("a", date_at_offset(1)),
        ("b", date_at_offset(1)),
    ]
