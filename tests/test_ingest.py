from pathlib import Path

import pytest

from formcast.plans.ingest import backfill, ingest_recent, load_boxscores, load_games
from formcast.plans.rosters import PLAYER_DEPENDENTS, refresh_rosters, replace_players
from formcast.queries.recovery import FailingWarehouse, InjectedFailure
from formcast.schemas import (
    BOXSCORE_FEED,
    GAMES,
    PLAYER_FEED,
    PLAYERS,
    REJECTED_BOXSCORES,
    REJECTED_HEADERS,
    REJECTED_LINES,
    REJECTED_PLAYERS,
    SCOREBOARD_FEED,
    STATS,
    TEAM_FEED,
    TEAMS,
)
from formcast.sources.table import TableNotFound
from formcast.sources.warehouse import Warehouse
from tests.builders import (
    make_boxscore_record,
    date_at_offset,
    write_players,
    create_table_df,
    make_game_row,
    make_scoreboard_record,
    make_keyed_row,
    write_landing_records,
    make_boxscore_line,
    collect_sorted_rows,
    make_stats_row,
    write_table,
)

EXPECTED_POINTS = [("new", 1, 11), ("new", 2, 14), ("old", 1, 50), ("old", 2, 2)]


def read_stored_points(warehouse):
    return collect_sorted_rows(warehouse.read(STATS), "game_id", "player_id", "points")


@pytest.fixture
def week(landing, warehouse):
    """Seed the warehouse with one game and write feeds for days 1 to 7, plus one game before and one after that range."""
    write_players(warehouse, 1, 2)
    write_table(warehouse, GAMES, [make_game_row("old", 1)])
    write_table(warehouse, STATS, [make_stats_row("old", 1, points=50)])
    day_by_game_id = {"before": 0, "old": 1, "spoilt": 3, "new": 7, "after": 8, None: 4}
    write_landing_records(
        landing,
        SCOREBOARD_FEED,
        [
            make_scoreboard_record(seq, *game)
            for seq, game in enumerate(day_by_game_id.items())
        ],
    )
    first_record = make_boxscore_record(
        20,
        "new",
        [make_boxscore_line("new", 1, 11), make_boxscore_line("new", 1, 12)],
        on=30,
    )
    records = [
        make_boxscore_record(
            21,
            "new",
            [make_boxscore_line("new", 1, 13), make_boxscore_line("new", 2, 14)],
        ),
        first_record,
        first_record,
        make_boxscore_record(
            22,
            "old",
            [make_boxscore_line("old", 1, 1), make_boxscore_line("old", 2, 2)],
        ),
        make_boxscore_record(
            23,
            "spoilt",
            [make_boxscore_line("spoilt", 1), make_boxscore_line("spoilt", 99)],
        ),
        make_boxscore_record(24, "spoilt", None),
        make_boxscore_record(25, "before", [make_boxscore_line("before", 1)]),
        make_boxscore_record(26, "after", [make_boxscore_line("after", 1)]),
    ]
    write_landing_records(landing, BOXSCORE_FEED, records)


@pytest.mark.usefixtures("week")
def test_ingest_keeps_first_write_and_is_idempotent(landing, warehouse):
    for games_inserted, lines_inserted in [(2, 3), (0, 0)]:
        report = ingest_recent(landing, warehouse, date_at_offset(8))
        assert (report.games, report.lines) == (
            (4, games_inserted, 1),
            (8, lines_inserted, 2),
        )
        assert collect_sorted_rows(warehouse.read(GAMES), "game_id") == [
            ("new",),
            ("old",),
            ("spoilt",),
        ]
        assert read_stored_points(warehouse) == EXPECTED_POINTS
        assert collect_sorted_rows(
            warehouse.read(REJECTED_HEADERS), "seq", "reason"
        ) == [(5, "null_key")]
        rejected = collect_sorted_rows(
            warehouse.read(REJECTED_BOXSCORES), "seq", "reason"
        )
        assert rejected == [(23, "unknown_player"), (24, "fetch_failed")]


@pytest.mark.usefixtures("week")
@pytest.mark.parametrize(
    "failing", [GAMES, STATS, REJECTED_BOXSCORES], ids=lambda spec: spec.name
)
def test_failed_backfill_completes_on_rerun(landing, warehouse, failing):
    with pytest.raises(InjectedFailure):
        backfill(
            landing,
            FailingWarehouse(warehouse, failing),
            date_at_offset(1),
            date_at_offset(7),
        )
    assert read_stored_points(warehouse) in ([("old", 1, 50)], EXPECTED_POINTS)
    backfill(landing, warehouse, date_at_offset(1), date_at_offset(7))
    assert read_stored_points(warehouse) == EXPECTED_POINTS
    assert warehouse.read(REJECTED_BOXSCORES).count() == 2


@pytest.mark.usefixtures("week")
def test_dates_without_games_write_nothing(landing, warehouse):
    versions_before = [warehouse.table(spec).version() for spec in (GAMES, STATS)]
    report = backfill(landing, warehouse, date_at_offset(50), date_at_offset(60))
    assert report.games == report.lines == (0, 0, 0)
    assert [
        warehouse.table(spec).version() for spec in (GAMES, STATS)
    ] == versions_before


@pytest.mark.usefixtures("week")
def test_backfill_into_missing_warehouse_fails_without_writing(
    spark, landing, tmp_path
):
    with pytest.raises(TableNotFound):
        backfill(
            landing,
            Warehouse(spark, str(tmp_path / "mistyped")),
            date_at_offset(1),
            date_at_offset(7),
        )
    assert not (tmp_path / "mistyped").exists()


def test_load_games_uses_earliest_valid_header(spark, warehouse):
    headers = [
        make_scoreboard_record(3, "001", 2, game_status_text="Final"),
        make_scoreboard_record(1, "001", game_date_est="TBD"),
        make_scoreboard_record(
            2, "001", 1, game_status_text=" 7:30 pm ", home_team_id=None
        ),
        make_scoreboard_record(4, "001 ", 5),
    ]
    assert load_games(warehouse, create_table_df(spark, SCOREBOARD_FEED, headers)) == (
        4,
        2,
        1,
    )
    assert collect_sorted_rows(warehouse.read(GAMES)) == [
        ("001", date_at_offset(1), None, None, 2, " 7:30 pm "),
        ("001 ", date_at_offset(5), None, 1, 2, None),
    ]


def test_lenient_load_rejects_only_invalid_lines(spark, warehouse):
    write_players(warehouse, 1)
    write_table(warehouse, GAMES, [make_game_row("001", 0)])
    feed = [
        make_boxscore_record(
            1,
            "001",
            [
                make_boxscore_line("001", 99),
                make_boxscore_line("001", 1),
                make_boxscore_line("1", 1),
            ],
        ),
        make_boxscore_record(2, "001", "[]"),
    ]
    counts = load_boxscores(
        warehouse, create_table_df(spark, BOXSCORE_FEED, feed), lenient=True
    )
    assert counts == (3, 1, 2)
    assert read_stored_points(warehouse) == [("001", 1, 10)]
    assert collect_sorted_rows(warehouse.read(REJECTED_LINES), "line_no", "reason") == [
        (1, "unknown_player"),
        (3, "unknown_game"),
    ]
    assert collect_sorted_rows(warehouse.read(REJECTED_BOXSCORES), "seq", "reason") == [
        (2, "empty")
    ]


def test_landing_zone_reads_date_partitioned_feed(spark, landing):
    headers = create_table_df(
        spark,
        SCOREBOARD_FEED,
        [
            make_scoreboard_record(1, "001", 0),
            make_scoreboard_record(2, "002", 1, game_status_text=""),
        ],
    )
    headers.write.partitionBy("feed_date").json(landing.folder(SCOREBOARD_FEED))
    assert collect_sorted_rows(landing.read(SCOREBOARD_FEED)) == collect_sorted_rows(
        headers
    )


def test_refresh_replaces_rosters_and_preserves_history(landing, warehouse):
    write_players(warehouse, 1, 7)
    write_table(warehouse, STATS, [make_stats_row("001", 7)])
    write_landing_records(
        landing,
        TEAM_FEED,
        [{"id": 5, "abbreviation": "", "city": city} for city in ("North", "South")],
    )
    players = [(1, ' "Zip",\né '), (2, None), (3, "Bo"), (3, "Bo "), (None, None)]
    write_landing_records(
        landing,
        PLAYER_FEED,
        [{"id": player_id, "full_name": name} for player_id, name in players],
    )
    assert refresh_rosters(landing, warehouse) == (1, 0, 2, 3)
    assert collect_sorted_rows(warehouse.read(TEAMS)) == [(5, "", None)]
    assert collect_sorted_rows(warehouse.read(PLAYERS)) == players[:2]
    assert collect_sorted_rows(warehouse.read(REJECTED_PLAYERS), "reason") == [
        ("conflicting",),
        ("conflicting",),
        ("null_key",),
    ]
    assert warehouse.read(STATS).count() == 1


def test_malformed_roster_file_leaves_both_tables_unchanged(landing, warehouse):
    write_players(warehouse, 7)
    write_landing_records(landing, TEAM_FEED, [{"id": 5}])
    write_landing_records(landing, PLAYER_FEED, [{"id": 1}])
    # Simulate a file truncated in transfer.
    Path(landing.folder(PLAYER_FEED), "more.json").write_text(
        '{"id": 2}\n{"id": 3, "full_na'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        refresh_rosters(landing, warehouse)
    assert (
        collect_sorted_rows(warehouse.read(TEAMS)),
        collect_sorted_rows(warehouse.read(PLAYERS), "player_id"),
    ) == ([], [(7,)])


@pytest.mark.parametrize(
    ("policy", "left"), [("keep", [(1,), (2,)]), ("orphans", [(1,)]), ("truncate", [])]
)
def test_cascade_policies(spark, warehouse, policy, left):
    for spec in PLAYER_DEPENDENTS:
        write_table(
            warehouse, spec, [make_keyed_row(0, "001", 1), make_keyed_row(1, "001", 2)]
        )
    replace_players(warehouse, create_table_df(spark, PLAYERS, [(1, "Ann")]), policy)
    assert [
        collect_sorted_rows(warehouse.read(spec), "player_id")
        for spec in PLAYER_DEPENDENTS
    ] == [left] * 3
