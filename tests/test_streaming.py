import math
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from formcast.operators.features import game_log
from formcast.operators.incremental import get_surrounding_history
from formcast.operators.timeline import MIN_SEGMENT_ROWS_SETTING
from formcast.queries.recovery import FailingWarehouse, InjectedFailure
from formcast.schemas import (
    BOXSCORE_FEED,
    FEATURES,
    GAMES,
    LINE_KEY,
    PREDICTIONS,
    REJECTED_BOXSCORES,
    SCOREBOARD_FEED,
    STATS,
    TableSpec,
)
from formcast.sources import table as tables
from formcast.sources.landing import Landing
from formcast.streaming.features import (
    CURRENT_FORM,
    LIVE_FEATURES,
    stream_features,
    stream_player_form,
)
from formcast.streaming.forecasts import CURRENT_FORECASTS, stream_forecasts
from formcast.streaming.ingest import (
    FEED_HEALTH,
    PENDING_BOXSCORES,
    LINE_ORIGINS,
    get_pending_boxscores,
    stream_boxscores,
    stream_feed_health,
    stream_games,
)
from formcast.streaming.predictions import (
    LIVE_LEADERBOARD,
    SETTLED_PREDICTIONS,
    stream_leaderboard,
    stream_scoring,
    stream_settlements,
)
from formcast.streaming.runner import Runner
from formcast.streaming.state import LiveTable
from tests import brute_force
from tests.brute_force import assert_matches
from tests.builders import (
    NAN,
    VERSION,
    make_boxscore_record,
    make_model_inputs,
    date_at_offset,
    write_players,
    create_table_df,
    make_game_row,
    make_scoreboard_record,
    make_keyed_row,
    write_landing_records,
    generate_league_data,
    make_boxscore_line,
    collect_sorted_rows,
    make_stats_row,
    write_table,
)


class CrashBeforeCommitRunner(Runner):
    """Dies after a batch has done all of its work but before the checkpoint knows."""

    def start(self, sources, handle):
        def handle_then_fail(batch):
            handle(batch)
            raise InjectedFailure("stopped before the checkpoint")

        return super().start(sources, handle_then_fail)


@pytest.fixture
def runner(landing, tmp_path, configure):
    configure({MIN_SEGMENT_ROWS_SETTING: 1})
    return Runner(landing, str(tmp_path / "checkpoint"))


def run(start_stream, runner, *args):
    start_stream(runner, *args).awaitTermination()


def run_with_replay(start_stream, runner, *args):
    """Process the landed data twice by failing just before the checkpoint commit and then restarting."""
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        run(
            start_stream,
            CrashBeforeCommitRunner(runner.landing, runner.checkpoint),
            *args,
        )
    run(start_stream, runner, *args)


@pytest.mark.parametrize("folders", [None, "feed_date"])
def test_stream_started_on_empty_folder_ingests_new_files(
    spark, landing, warehouse, tmp_path, folders
):
    def land_and_process(*scoreboard_records):
        feed_df = create_table_df(spark, SCOREBOARD_FEED, scoreboard_records).coalesce(
            1
        )
        feed_df.write.save(
            landing.folder(SCOREBOARD_FEED), "json", "append", partitionBy=folders
        )
        query.processAllAvailable()

    runner = Runner(
        Landing(spark, landing.root, max_batch_bytes=1),
        str(tmp_path / "checkpoint"),
        "0 seconds",
    )
    query = stream_games(runner, warehouse)
    try:
        land_and_process(make_scoreboard_record(1, "001", 0))
        assert collect_sorted_rows(warehouse.read(GAMES), "game_id") == [("001",)]
        land_and_process(
            make_scoreboard_record(2, "001", 5),
            make_scoreboard_record(3, "002", 1),
            make_scoreboard_record(1, "001", 0),
        )
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(GAMES), "game_id", "game_date") == [
        ("001", date_at_offset(0)),
        ("002", date_at_offset(1)),
    ]


@pytest.mark.parametrize(
    "failing", [LINE_ORIGINS, STATS, PENDING_BOXSCORES], ids=lambda spec: spec.name
)
def test_pending_boxscore_is_applied_in_sequence_order_when_its_game_arrives(
    runner, landing, warehouse, failing
):
    write_players(warehouse, 1, 2)
    write_table(warehouse, GAMES, [make_game_row("known", 0)])
    write_table(warehouse, STATS, [make_stats_row("known", 2, points=50)])
    earlier_record = make_boxscore_record(
        1,
        "late",
        [
            make_boxscore_line("late", 1, 1),
            make_boxscore_line("known", 1, 2),
            make_boxscore_line("known", 2, 3),
        ],
    )
    later_record = make_boxscore_record(2, "known", [make_boxscore_line("known", 1, 4)])
    write_landing_records(
        landing,
        BOXSCORE_FEED,
        [
            earlier_record,
            later_record,
            make_boxscore_record(3, "never", [make_boxscore_line("never", 1)]),
        ],
    )
    write_landing_records(
        landing,
        BOXSCORE_FEED,
        [make_boxscore_record(4, "late", [make_boxscore_line("late", 99)])],
    )

    def read_points():
        return collect_sorted_rows(warehouse.read(STATS), *LINE_KEY, "points")

    run(stream_boxscores, runner, warehouse)
    assert read_points() == [("known", 1, 4), ("known", 2, 50)]
    assert collect_sorted_rows(get_pending_boxscores(warehouse), "seq") == [
        (1,),
        (3,),
        (4,),
    ]

    write_landing_records(landing, SCOREBOARD_FEED, [make_scoreboard_record(1, "late")])
    write_landing_records(landing, BOXSCORE_FEED, [later_record])
    with pytest.raises(StreamingQueryException, match=failing.name):
        run(stream_boxscores, runner, FailingWarehouse(warehouse, failing))
    run_with_replay(stream_boxscores, runner, warehouse)
    assert read_points() == [("known", 1, 2), ("known", 2, 50), ("late", 1, 1)]
    assert collect_sorted_rows(
        get_pending_boxscores(warehouse), "seq", "awaited_game_id"
    ) == [(3, "never")]
    assert collect_sorted_rows(warehouse.read(PENDING_BOXSCORES), "seq") == [(3,)]
    assert collect_sorted_rows(warehouse.read(REJECTED_BOXSCORES), "seq", "reason") == [
        (4, "unknown_player")
    ]


def test_feed_health_counts_deduplicated_fetches_by_utc_hour(
    runner, landing, warehouse, configure
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    end_of_utc_day = {"fetched_ts": datetime(2025, 11, 2, 23, 59, 59, 999_999, UTC)}
    valid_record = make_boxscore_record(
        1,
        "001",
        [make_boxscore_line("001", 1), make_boxscore_line("001", 1)],
        **end_of_utc_day,
    )
    write_landing_records(
        landing,
        BOXSCORE_FEED,
        [
            valid_record,
            valid_record,
            make_boxscore_record(2, "001", None, **end_of_utc_day),
        ],
    )
    run(stream_feed_health, runner, warehouse)
    write_landing_records(
        landing,
        BOXSCORE_FEED,
        [
            valid_record,
            make_boxscore_record(3, "001", "", **end_of_utc_day),
            make_boxscore_record(0, "001", "[]"),
        ],
    )
    run_with_replay(stream_feed_health, runner, warehouse)
    assert collect_sorted_rows(LiveTable(warehouse, FEED_HEALTH).read()) == [
        (date(2025, 10, 1), 0, 1, 0, 0, 1, 0, 0),
        (date(2025, 11, 2), 23, 3, 1, 1, 0, 1, 2),
    ]


def land_overlapping_batches(landing, warehouse):
    """Land generated stat lines in two overlapping batches, yielding the games and cumulative lines after each."""
    games, lines = generate_league_data(seed=5)
    write_table(warehouse, GAMES, games)
    for start, end in [(0, len(lines) - 25), (len(lines) - 90, len(lines))]:
        write_landing_records(landing, STATS, lines[start:end])
        yield games, lines[:end]


def test_player_form_matches_reference_after_each_batch(runner, landing, warehouse):
    for games, lines in land_overlapping_batches(landing, warehouse):
        run_with_replay(stream_player_form, runner, warehouse)
        expected = [
            brute_force.compute_rolling_features(history)
            | {"player_id": player_id, "line_count": len(history)}
            | {
                "last_game_id": history[-1]["game_id"],
                "last_game_date": history[-1]["game_date"],
            }
            for player_id, history in brute_force.build_player_histories(
                games, lines
            ).items()
        ]
        assert_matches(
            LiveTable(warehouse, CURRENT_FORM).read().drop("recent_lines"),
            expected,
            ["player_id"],
        )


def test_features_match_reference_after_each_batch(runner, landing, warehouse):
    for games, lines in land_overlapping_batches(landing, warehouse):
        run_with_replay(stream_features, runner, warehouse)
        assert_matches(
            LiveTable(warehouse, LIVE_FEATURES).read(),
            brute_force.compute_features(games, lines),
            LINE_KEY,
        )


def test_surrounding_history_includes_only_nearby_lines_of_same_player(spark):
    games_df = create_table_df(
        spark, GAMES, [make_game_row(f"{i:03d}", i // 2) for i in range(120)]
    )
    game_log_df = game_log(
        create_table_df(
            spark,
            STATS,
            [
                make_stats_row(f"{i:03d}", player_id)
                for i in range(120)
                for player_id in (1, 2, 3)
            ],
        ),
        games_df,
    )
    new_lines_df = game_log_df.filter(
        "game_id = '119' AND player_id = 1 OR game_id = '030' AND player_id = 2"
    )
    expected = [(1, f"{i:03d}") for i in range(108, 120)] + [
        (2, f"{i:03d}") for i in range(20, 42)
    ]
    assert (
        collect_sorted_rows(
            get_surrounding_history(game_log_df, new_lines_df), "player_id", "game_id"
        )
        == expected
    )


def test_late_line_deletes_feature_row_left_with_insufficient_history(
    runner, landing, warehouse
):
    write_table(
        warehouse, GAMES, [make_game_row(f"{day:02d}", day) for day in range(12)]
    )
    lines = [
        make_stats_row(f"{day:02d}", 1, points=day if day < 2 else None)
        for day in range(12)
    ]
    for batch, last_game_id in [
        (lines[:5] + lines[6:], "11"),
        (lines[4:6], "10"),
        ([make_stats_row("unknown", 1)], "10"),
    ]:
        write_landing_records(landing, STATS, batch)
        run(stream_features, runner, warehouse)
        stored_rows = collect_sorted_rows(
            LiveTable(warehouse, LIVE_FEATURES).read(), "game_id"
        )
        assert (len(stored_rows), stored_rows[-1]) == (9, (last_game_id,))


def test_forecasts_update_on_new_lines_and_late_arriving_games(
    runner, landing, warehouse, models
):
    write_players(warehouse, 1, 2, 3)
    games = [make_game_row(f"{day:02d}", day) for day in range(26)]
    lines = [
        make_stats_row(f"{day:02d}", player_id, points=day * player_id % 31)
        for day in range(24)
        for player_id in (1, 2, 3)
    ]
    lines.append(make_stats_row("24", 2))
    write_table(warehouse, GAMES, games[:24])
    write_table(warehouse, STATS, lines)

    def assert_forecasts_match_reference(games, lines):
        latest_by_player = {
            row["player_id"]: row for row in brute_force.compute_features(games, lines)
        }
        for row in latest_by_player.values():
            row["mu_pts"], log_var = brute_force.distribution(
                models.load(VERSION).to_record(), row
            )
            row["sigma_pts"] = math.exp(log_var / 2)
        forecasts_df = (
            LiveTable(warehouse, CURRENT_FORECASTS)
            .read()
            .select(*LINE_KEY, "mu_pts", "sigma_pts")
        )
        assert_matches(forecasts_df, latest_by_player.values(), ["player_id"])

    run(stream_forecasts, runner, warehouse, models, VERSION)
    assert_forecasts_match_reference(games[:24], lines)
    write_landing_records(
        landing,
        SCOREBOARD_FEED,
        [make_scoreboard_record(1, "24", 24), make_scoreboard_record(2, "25", 25)],
    )
    write_landing_records(
        landing,
        BOXSCORE_FEED,
        [make_boxscore_record(1, "25", [make_boxscore_line("25", 1)])],
    )
    with pytest.raises(StreamingQueryException, match=CURRENT_FORECASTS.name):
        run(
            stream_forecasts,
            runner,
            FailingWarehouse(warehouse, CURRENT_FORECASTS),
            models,
            VERSION,
        )
    run(stream_forecasts, runner, warehouse, models, VERSION)
    assert_forecasts_match_reference(games, [*lines, make_stats_row("25", 1)])


def test_stream_scoring_preserves_as_of_date_of_each_feature_row(
    runner, landing, warehouse, models
):
    write_table(
        warehouse,
        PREDICTIONS,
        [
            make_keyed_row(0, "001", player_id, model_version="old")
            for player_id in (1, 2)
        ],
    )
    start_ts = datetime.now(UTC).replace(tzinfo=None)
    write_landing_records(
        landing,
        FEATURES,
        [make_keyed_row(day, "001", 1, **make_model_inputs()) for day in (5, 0, 0)],
    )
    run_with_replay(stream_scoring, runner, warehouse, models, VERSION)
    stored_rows = collect_sorted_rows(
        warehouse.read(PREDICTIONS),
        "player_id",
        "as_of_date",
        "model_version",
        "created_ts",
    )
    assert [row[:3] for row in stored_rows] == [
        (1, date_at_offset(0), VERSION),
        (1, date_at_offset(5), VERSION),
        (2, date_at_offset(0), "old"),
    ]
    assert stored_rows[0][3] >= start_ts


def test_late_prediction_updates_leaderboard_for_its_as_of_date(
    runner, landing, warehouse
):
    write_players(warehouse, 1)
    for batch in [
        [(0, 1, 5.0), (0, 3, 4.0), (0, 4, NAN), (1, 1, 1.0)],
        [(0, 2, 5.0), (1, 2, None)],
    ]:
        write_landing_records(
            landing,
            PREDICTIONS,
            [
                make_keyed_row(day, "001", player_id, conf20=score)
                for day, player_id, score in batch
            ],
        )
        run_with_replay(stream_leaderboard, runner, warehouse, 2)
    leaderboard = collect_sorted_rows(
        warehouse.read(LIVE_LEADERBOARD),
        "as_of_date",
        "board_rank",
        "player_id",
        "player_name",
    )
    assert leaderboard == [
        (date_at_offset(0), 1, 1, "Player 1"),
        (date_at_offset(0), 2, 2, None),
        (date_at_offset(1), 1, 1, "Player 1"),
    ]


def test_rescoring_leader_promotes_row_from_outside_top_n(runner, landing, warehouse):
    def make_prediction(player_id, conf20, hour):
        return make_keyed_row(
            0, "001", player_id, conf20=conf20, created_ts=datetime(2025, 10, 1, hour)
        )

    for batch, expected_leaders in [
        (
            [
                make_prediction(1, 9.0, 5),
                make_prediction(2, 8.0, 5),
                make_prediction(3, 7.0, 5),
                make_prediction(4, 1.0, 5),
            ],
            [1, 2],
        ),
        ([make_prediction(1, 0.0, 7), make_prediction(1, 9.5, 6)], [2, 3]),
        ([make_prediction(4, 99.0, 4), make_prediction(1, 9.0, 5)], [2, 3]),
    ]:
        write_landing_records(landing, PREDICTIONS, batch)
        run(stream_leaderboard, runner, warehouse, 2)
        assert collect_sorted_rows(
            warehouse.read(LIVE_LEADERBOARD), "board_rank", "player_id"
        ) == list(enumerate(expected_leaders, 1))


def test_late_line_updates_or_retracts_settlement(runner, landing, warehouse):
    write_table(
        warehouse,
        GAMES,
        [make_game_row(game_id, day) for day, game_id in enumerate("abcd")],
    )

    def read_settlements():
        return collect_sorted_rows(
            LiveTable(warehouse, SETTLED_PREDICTIONS).read(),
            "player_id",
            "outcome_game_id",
            "hit20",
        )

    write_landing_records(
        landing,
        PREDICTIONS,
        [make_keyed_row(0, "a", player_id) for player_id in (1, 2)],
    )
    write_landing_records(
        landing,
        STATS,
        [
            make_stats_row(game_id, player_id, points=20)
            for game_id in "ad"
            for player_id in (1, 2, 3)
        ],
    )
    run(stream_settlements, runner, warehouse)
    assert read_settlements() == [(1, "d", True), (2, "d", True)]
    write_landing_records(
        landing,
        STATS,
        [make_stats_row("b", 1, points=19), make_stats_row("c", 2, points=None)],
    )
    run_with_replay(stream_settlements, runner, warehouse)
    assert read_settlements() == [(1, "b", False)]
    write_landing_records(
        landing,
        PREDICTIONS,
        [make_keyed_row(0, "a", 3), make_keyed_row(0, "unknown", 3)],
    )
    run(stream_settlements, runner, warehouse)
    assert read_settlements() == [(1, "b", False), (3, "d", True)]


def test_changelog_compaction_preserves_current_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 2)
    spec = TableSpec("counters", {"id": "int", "value": "int"}, key=("id",))
    table = LiveTable(warehouse, spec)
    for batch_id, changes in enumerate(
        [[(1, 1), (2, 1), (3, 1)], [(1, None), (2, None)], [(3, 2)], [(2, 9)], [(4, 1)]]
    ):
        table.apply(
            create_table_df(spark, spec, changes),
            f"batch {batch_id}",
            keep="value IS NOT NULL",
        )
    assert collect_sorted_rows(table.read()) == [(2, 9), (3, 2), (4, 1)]
    assert table.has_applied("batch 4")
    assert len(warehouse.table(spec).version().folders) == 2
