"""Test that key filtering avoids a full shuffle of a large table even when a batch has too many keys to broadcast."""

import pytest
from pyspark.sql.functions import col

from formcast.operators import bloom, keyed
from formcast.operators.keyed import KeyFilter
from formcast.plans.daily import daily_run
from formcast.schemas import (
    BOXSCORE_FEED,
    FEATURES,
    GAMES,
    PREDICTIONS,
    SCOREBOARD_FEED,
    STATS,
)
from formcast.sources import table as tables
from formcast.sources.warehouse import Warehouse
from tests.builders import (
    NOON_TIMESTAMP,
    VERSION,
    make_boxscore_record,
    date_at_offset,
    write_players,
    make_game_row,
    make_scoreboard_record,
    write_landing_records,
    make_boxscore_line,
    collect_sorted_rows,
    make_stats_row,
    write_table,
)
from tests.builders import make_keyed_row as snapshot_row

LARGE_ROW_COUNT = 250_000


@pytest.mark.parametrize(
    ("batch_type", "table_type"), [("string", "string"), ("int", "bigint")]
)
def test_large_sparse_key_filter_keeps_all_matches_with_few_false_positives(
    spark, batch_type, table_type
):
    batch_df = spark.range(0, 8 * LARGE_ROW_COUNT, 8).selectExpr(
        f"{batch_type}(id) AS key"
    )
    table_df = spark.range(8 * LARGE_ROW_COUNT).selectExpr(
        "id", f"{table_type}(nullif(id, 1)) AS key"
    )
    filtered_df = KeyFilter(batch_df, "key").narrow(table_df)
    match_count, false_positive_count = filtered_df.selectExpr(
        "count_if(id % 8 = 0)", "count_if(id % 8 > 0)"
    ).first()
    assert match_count == LARGE_ROW_COUNT
    assert false_positive_count < 0.02 * 7 * LARGE_ROW_COUNT


def test_size_capped_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 512)
    keys_df = spark.range(-500, 500)
    might_contain = bloom.build_bloom_filter(keys_df, 1000)(col("id"))
    assert keys_df.filter(might_contain).count() == 1000
    assert 50 < spark.range(1000, 2000).filter(might_contain).count() < 300


def test_daily_run_output_is_unchanged_above_broadcast_key_limit(
    spark, landing, models, tmp_path, monkeypatch
):
    existing_game_ids = [str(i) for i in range(0, 240, 2)]
    feed_game_ids = [str(i) for i in range(0, 240, 3)]
    write_landing_records(
        landing,
        SCOREBOARD_FEED,
        [make_scoreboard_record(int(game_id), game_id) for game_id in feed_game_ids],
    )
    write_landing_records(
        landing,
        BOXSCORE_FEED,
        [
            make_boxscore_record(
                seq, str(seq), [make_boxscore_line(str(seq), 1, seq % 7)]
            )
            for seq in range(240)
        ],
    )

    def run_and_collect_tables(warehouse_name):
        warehouse = Warehouse(spark, str(tmp_path / warehouse_name))
        write_players(warehouse, 1)
        write_table(
            warehouse,
            GAMES,
            [make_game_row(game_id, 0) for game_id in existing_game_ids],
        )
        write_table(
            warehouse,
            STATS,
            [make_stats_row(game_id, 1) for game_id in existing_game_ids],
        )
        for spec in (FEATURES, PREDICTIONS):
            write_table(
                warehouse,
                spec,
                [
                    snapshot_row(1, game_id, player_id)
                    for game_id in existing_game_ids
                    for player_id in (1, 2)
                ],
            )
        report = daily_run(
            landing, warehouse, models, VERSION, date_at_offset(1), NOON_TIMESTAMP
        )
        return report, [
            collect_sorted_rows(warehouse.read(spec))
            for spec in (GAMES, STATS, FEATURES, PREDICTIONS)
        ]

    expected = run_and_collect_tables("few")
    for module in (keyed, tables):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", 40)
    assert run_and_collect_tables("many") == expected
