import pytest

from formcast.operators.features import (
    HAS_HISTORY,
    attach_labels,
    game_log,
    build_player_timeline,
    build_pregame_features,
)
from formcast.operators.feeds import get_scheduled_games
from formcast.operators.form import build_upcoming_features
from formcast.operators.incremental import get_current_features, build_recent_history
from formcast.operators.snapshots import latest_per_player, snapshot_changes
from formcast.operators.timeline import MIN_SEGMENT_ROWS_SETTING
from formcast.schemas import (
    FEATURES,
    GAMES,
    INPUTS,
    LINE_KEY,
    SCOREBOARD_FEED,
    STATS,
)
from tests import brute_force
from tests.brute_force import assert_matches, mean
from tests.builders import (
    NAN,
    date_at_offset,
    create_table_df,
    make_game_row,
    make_scoreboard_record,
    make_keyed_row,
    generate_league_data,
    collect_sorted_rows,
    make_stats_row,
    write_table,
)


@pytest.fixture(autouse=True)
def short_segments(configure):
    configure({MIN_SEGMENT_ROWS_SETTING: 1})


@pytest.fixture
def season(warehouse):
    games, stats = generate_league_data(seed=3)
    write_table(warehouse, GAMES, games)
    write_table(warehouse, STATS, stats)
    return games, stats


def build_timeline(spark, games, stats):
    return build_player_timeline(
        create_table_df(spark, STATS, stats), create_table_df(spark, GAMES, games)
    )


def test_features_match_hand_computed_values(spark):
    history = [
        (0, 10, 30.0),
        (2, 20, 32.5),
        (3, 0, NAN),
        (6, 30, 36.0),
        (8, 25, 34.0),
        (10, 15, 28.0),
        (12, 22, 31.0),
    ]
    games = [make_game_row(str(99 - day), day) for day, _, _ in history]
    stats = [
        make_stats_row(str(99 - day), 1, points, minutes)
        for day, points, minutes in history
    ]
    rows = [
        row[1:]
        for row in collect_sorted_rows(
            build_pregame_features(build_timeline(spark, games, stats)),
            "game_date",
            *INPUTS,
        )
    ]
    assert rows[0] == (1, *[None] * 9)
    assert rows[1] == (1, 2, 10, 10, None, 30, 30, None, 10, 30)
    assert rows[3] == pytest.approx((1, 3, 10, 10, 10, 31.25, 31.25, 1.767767, 0, None))
    assert rows[6] == pytest.approx(
        (1, 2, 18, 16.666667, 10.801234, 32.625, 32.1, 3.170173, 15, 28)
    )


@pytest.mark.parametrize("seed", range(3))
def test_features_match_brute_force_across_segment_boundaries(spark, seed):
    games, stats = generate_league_data(seed)
    timeline = build_timeline(spark, games, stats)
    assert len(timeline.cuts) >= 3
    features = build_pregame_features(timeline).filter(HAS_HISTORY)
    assert_matches(features, brute_force.compute_features(games, stats), LINE_KEY)


def test_stat_correction_affects_only_next_ten_games(spark):
    games = [make_game_row(f"{day:02d}", day) for day in range(50)]
    stats = [make_stats_row(f"{day:02d}", 1, points=day) for day in range(50)]
    corrected = [
        *stats[:25],
        make_stats_row("25", 1, points=99, minutes=1.0),
        *stats[26:],
    ]
    before, after = (
        collect_sorted_rows(
            build_pregame_features(build_timeline(spark, games, rows)),
            "game_id",
            *INPUTS,
        )
        for rows in (stats, corrected)
    )
    assert [i for i in range(50) if before[i] != after[i]] == list(range(26, 36))


def test_current_features_look_back_past_absences_of_any_length(spark):
    games = [make_game_row(f"{day:02d}", day) for day in range(70)]
    stats = [
        make_stats_row(
            f"{day:02d}",
            100 * games_played + games_missed,
            points=day if day < games_played else None,
        )
        for games_played in (1, 2, 3, 9, 30)
        for games_missed in (0, 9, 10, 11, 17, 18, 19, 20, 21, 40)
        for day in range(games_played + games_missed)
    ]
    game_log_df = game_log(
        create_table_df(spark, STATS, stats), create_table_df(spark, GAMES, games)
    )
    expected_by_player = {
        row["player_id"]: row for row in brute_force.compute_features(games, stats)
    }
    current_df = get_current_features(build_recent_history(game_log_df), game_log_df)
    assert current_df.count() == len({row["player_id"] for row in stats})
    assert_matches(
        current_df.filter("game_id IS NOT NULL"),
        expected_by_player.values(),
        ["player_id"],
    )


def test_labels_do_not_skip_rows_with_null_points(spark):
    games = [make_game_row("a", 0), make_game_row("b", 1), make_game_row("c", 2)]
    timeline = build_timeline(
        spark,
        games,
        [
            make_stats_row("a", 1, 5),
            make_stats_row("b", 1, None),
            make_stats_row("c", 1, 7),
        ],
    )
    features = create_table_df(
        spark,
        FEATURES,
        [make_keyed_row(9, game_id, 1) for game_id in ("a", "c", "unplayed")],
    )
    assert collect_sorted_rows(
        attach_labels(features, timeline),
        "game_id",
        "horizon",
        "next_points",
        "next_game_date",
    ) == [
        ("a", 0, 5.0, date_at_offset(0)),
        ("a", 1, None, date_at_offset(1)),
        ("c", 0, 7.0, date_at_offset(2)),
        ("c", 1, None, None),
        ("unplayed", 0, None, None),
        ("unplayed", 1, None, None),
    ]


def test_upcoming_features_include_each_teams_recent_players(spark):
    scoreboard_records = [
        make_scoreboard_record(1, "next", 40, home_team_id=9),
        make_scoreboard_record(2, "next", 40),
        make_scoreboard_record(3, "other day", 41),
    ]
    schedule = get_scheduled_games(
        create_table_df(spark, SCOREBOARD_FEED, scoreboard_records), date_at_offset(40)
    )
    games = create_table_df(
        spark,
        GAMES,
        [
            make_game_row("stale", 9),
            make_game_row("recent", 10),
            make_game_row("today", 40),
        ],
    )
    stats = [
        make_stats_row("stale", 1),
        *[
            make_stats_row("stale", 2, team_id=1),
            make_stats_row("recent", 2, team_id=2),
            make_stats_row("today", 2, team_id=1),
        ],
        *[
            make_stats_row("recent", 3, team_id=1),
            make_stats_row("recent", 4, team_id=9),
        ],
        *[
            make_stats_row("stale", 5, team_id=1),
            make_stats_row("recent", 5, team_id=None),
        ],
    ]
    upcoming_df = build_upcoming_features(
        schedule, create_table_df(spark, STATS, stats), games, date_at_offset(40)
    )
    assert collect_sorted_rows(
        upcoming_df, *LINE_KEY, "next_home_flag", "next_rest_days"
    ) == [("next", 2, 0, 30), ("next", 3, 1, 30)]
    assert collect_sorted_rows(
        upcoming_df, "player_id", "last_game_id", "rest_days"
    ) == [(2, "recent", 1), (3, "recent", None)]


def test_latest_per_player_orders_by_snapshot_then_game_date_then_id(spark):
    games = create_table_df(
        spark,
        GAMES,
        [make_game_row("1", 5), make_game_row("2", 5), make_game_row("3", 4)],
    )
    rows = [make_keyed_row(9, game_id, 1) for game_id in "1239"] + [
        make_keyed_row(8, "1", 2),
        make_keyed_row(9, "9", 2),
        make_keyed_row(0, "3", 3),
    ]
    latest_df = latest_per_player(create_table_df(spark, FEATURES, rows), games)
    assert collect_sorted_rows(latest_df, "player_id", "game_id") == [
        (1, "2"),
        (2, "9"),
        (3, "3"),
    ]


def test_diff_snapshots_distinguishes_null_from_nan_but_not_signed_zeros(spark):
    rows = [
        *[
            make_keyed_row(0, "same", 1, pts_std_10=NAN, min_std_10=0.0),
            make_keyed_row(1, "same", 1, pts_std_10=NAN, min_std_10=-0.0),
        ],
        *[
            make_keyed_row(0, "moved", 1, home_flag=0),
            make_keyed_row(1, "moved", 1, home_flag=1, pts_std_10=NAN),
        ],
        *[
            make_keyed_row(0, "gone", 1),
            make_keyed_row(1, "fresh", 1),
            make_keyed_row(2, "later", 1),
        ],
    ]
    assert collect_sorted_rows(
        snapshot_changes(
            create_table_df(spark, FEATURES, rows), date_at_offset(0), date_at_offset(1)
        )
    ) == [
        ("fresh", 1, "added", None),
        ("gone", 1, "removed", None),
        ("moved", 1, "changed", "home_flag,pts_std_10"),
    ]
