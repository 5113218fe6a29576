"""Test audits and reports on small synthetic datasets against values computed by hand or in plain Python."""

import math
import statistics
from itertools import groupby, pairwise
from statistics import NormalDist

import pyarrow.parquet as pq
import pytest

from formcast.model import bundle
from formcast.model.bundle import DEFAULT_VERSION
from formcast.plans.audits import audit_boxscores, audit_foreign_keys
from formcast.queries import audits, features, reports, scoring
from formcast.queries.sandbox import RUN_DATE, Sandbox
from formcast.schemas import (
    BOXSCORE_FEED,
    BUNDLES,
    EXAMPLES,
    FEATURES,
    GAMES,
    INPUTS,
    ORPHAN_ROWS,
    PLAYER_FEED,
    PLAYERS,
    PREDICTIONS,
    SCOREBOARD_FEED,
    STATS,
    TEAM_FEED,
    TEAMS,
    UNLOADABLE_BOXSCORES,
    WAREHOUSE_TABLES,
)
from tests import brute_force
from tests.brute_force import nll
from tests.builders import (
    INF,
    NAN,
    make_boxscore_record,
    make_model_inputs,
    date_at_offset,
    examples,
    create_table_df,
    make_game_row,
    make_scoreboard_record,
    make_keyed_row,
    generate_league_data,
    make_boxscore_line,
    make_random_bundle,
    collect_sorted_rows,
    make_stats_row,
)

RUN_DATE_OFFSET = (RUN_DATE - date_at_offset(0)).days
MODEL_RECORD = make_random_bundle(DEFAULT_VERSION, names=INPUTS[::-1]).to_record()


@pytest.fixture
def folder_of(spark, tmp_path):
    """Return a function that writes the given tables to a folder as Parquet, with all other tables empty."""

    def write_tables(rows_by_table):
        for spec in (
            *WAREHOUSE_TABLES,
            TEAM_FEED,
            PLAYER_FEED,
            SCOREBOARD_FEED,
            BOXSCORE_FEED,
            EXAMPLES,
            BUNDLES,
        ):
            pq.write_table(
                create_table_df(spark, spec, rows_by_table.get(spec, [])).toArrow(),
                tmp_path / f"{spec.name}.parquet",
            )
        return str(tmp_path)

    return write_tables


def approx_rows(rows, tolerance=1e-9):
    return [
        tuple(
            pytest.approx(value, abs=tolerance) if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    ]


def chance(threshold, mu, sigma):
    return 1 - NormalDist(mu, sigma).cdf(threshold - 0.5)


def test_foreign_key_audit_reports_null_keys_and_orphan_rows(spark, folder_of):
    lines = [
        make_stats_row("1", 1),
        make_stats_row("01", 1),
        make_stats_row("01", 2, team_id=None),
        make_stats_row("1 ", 2, team_id=7),
    ]
    data_dir = folder_of(
        {
            TEAMS: [(1, "A", "A")],
            PLAYERS: [(1, "P")],
            GAMES: [make_game_row("1", 0, 1, None)],
            STATS: lines,
        }
    )
    summary = collect_sorted_rows(audits.check_references(spark, data_dir))
    assert len(summary) == 10
    assert [row for row in summary if any(row[3:])] == [
        ("games", "away_team_id", "teams", 1, 1, 0, 0),
        ("games", "home_team_id", "teams", 1, 0, 0, 0),
        ("player_game_stats", "game_id", "games", 4, 0, 3, 2),
        ("player_game_stats", "player_id", "players", 4, 0, 2, 1),
        ("player_game_stats", "team_id", "teams", 4, 1, 1, 1),
    ]
    warehouse = Sandbox(spark, data_dir).warehouse(*WAREHOUSE_TABLES)
    audit_foreign_keys(warehouse)
    assert [
        value
        for (value,) in collect_sorted_rows(
            warehouse.read(ORPHAN_ROWS), "missing_value"
        )
    ] == ["01", "01", "1 ", "2", "2", "7"]


def test_feed_key_audit_reports_null_duplicate_and_conflicting_keys(spark, folder_of):
    teams = [{"id": 1, "city": "here"}, {"id": 1, "city": "there"}, {"id": 2}, {}, {}]
    players = [{"id": 5, "full_name": name} for name in ("Bo", "Bo", None)]
    scoreboard_records = [
        make_scoreboard_record(1, "g"),
        make_scoreboard_record(2, "g", game_date_est="2025-02-30"),
        make_scoreboard_record(3, None, game_date_est=None),
    ]
    assert collect_sorted_rows(
        audits.check_feed_keys(
            spark,
            folder_of(
                {
                    TEAM_FEED: teams,
                    PLAYER_FEED: players,
                    SCOREBOARD_FEED: scoreboard_records,
                }
            ),
        )
    ) == [
        ("player_feed", "conflicting", "5", 3),
        ("scoreboard_feed", "conflicting", "g", 2),
        ("scoreboard_feed", "missing_date", "g", 1),
        ("scoreboard_feed", "null_key", "", 1),
        ("team_feed", "null_key", "", 2),
        ("team_feed", "repeated", "1", 2),
    ]


def test_feed_audits_report_dry_run_load_results(spark, folder_of):
    unknown_player_record = make_boxscore_record(
        3,
        "a",
        [
            make_boxscore_line("a", 1),
            make_boxscore_line("a", 9),
            make_boxscore_line("a", 9),
        ],
        on=2,
    )
    boxscore_records = [
        make_boxscore_record(
            1,
            "a",
            [
                make_boxscore_line("a", 1),
                make_boxscore_line("a", 2),
                make_boxscore_line("a", 2),
            ],
        ),
        make_boxscore_record(2, "a", "[]"),
        *[unknown_player_record] * 2,
        make_boxscore_record(
            4,
            "b",
            [
                make_boxscore_line("b", 9),
                make_boxscore_line("x", 8),
                make_boxscore_line("b", None),
                make_boxscore_line("b", 1),
            ],
            on=5,
        ),
        make_boxscore_record(5, "c", None),
    ]
    scoreboard_records = [
        make_scoreboard_record(1, "a"),
        make_scoreboard_record(2, "a"),
        make_scoreboard_record(3, "b"),
        make_scoreboard_record(4, "a", 1),
        make_scoreboard_record(5, "d", 2),
        make_scoreboard_record(6, None, 3),
    ]
    existing_tables = {
        GAMES: [make_game_row("a", 0), make_game_row("d", 0)],
        PLAYERS: [(1, "P"), (2, "Q")],
        STATS: [make_stats_row("a", 1), make_stats_row("b", 2)],
    }
    data_dir = folder_of(
        {
            **existing_tables,
            BOXSCORE_FEED: boxscore_records,
            SCOREBOARD_FEED: scoreboard_records,
            PLAYER_FEED: [{"id": 9}] * 2,
        }
    )

    assert collect_sorted_rows(audits.quarantine_boxscores(spark, data_dir)) == [
        (2, "a", "empty", 0, 0, True),
        (3, "a", "unknown_player", 3, 2, True),
        (4, "b", "null_key", 4, 3, False),
        (5, "c", "fetch_failed", 0, 0, False),
    ]
    assert collect_sorted_rows(audits.unknown_players(spark, data_dir)) == [
        (8, 1, 1, 1, date_at_offset(5), date_at_offset(5), False),
        (9, 3, 2, 2, date_at_offset(2), date_at_offset(5), True),
    ]
    assert collect_sorted_rows(audits.load_counts(spark, data_dir)) == [
        ("a", 3, 6, 3, 1, 2),
        ("b", 1, 4, 4, 0, 0),
        ("c", 1, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(audits.ingest_calendar(spark, data_dir)) == [
        (date_at_offset(0), 2, 1, 1, True),
        (date_at_offset(1), 1, 1, 1, False),
        (date_at_offset(2), 1, 1, 0, True),
        *((date_at_offset(day), 0, 0, 0, False) for day in range(3, 91)),
    ]
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES, PLAYERS)
    audit_boxscores(
        warehouse, sandbox.read(BOXSCORE_FEED), sandbox.read(SCOREBOARD_FEED)
    )
    expected_payloads = {
        record["seq"]: record["payload"] for record in boxscore_records[1:]
    }
    assert (
        dict(
            collect_sorted_rows(warehouse.read(UNLOADABLE_BOXSCORES), "seq", "payload")
        )
        == expected_payloads
    )


def test_stat_corrections_ignore_minutes_changes_within_tolerance(spark, folder_of):
    stored_lines = [
        *(make_stats_row("a", player_id) for player_id in range(1, 6)),
        make_stats_row("a", 6, minutes=NAN),
        make_stats_row("a", 7, minutes=INF),
    ]
    latest_lines = [
        *[
            make_boxscore_line("a", 1, 10, 30.0009),
            make_boxscore_line("a", 2, 10, "30.0011"),
            make_boxscore_line("a", 3, None),
        ],
        *[
            make_boxscore_line("a", 4),
            make_boxscore_line("a", 4, 99),
            make_boxscore_line("a", 6, 10, "DNP"),
            make_boxscore_line("a", 7),
            make_boxscore_line("a", 8),
        ],
    ]
    boxscore_records = [
        make_boxscore_record(2, "a", latest_lines),
        make_boxscore_record(
            1, "a", [make_boxscore_line("a", 1, 99), make_boxscore_line("a", 5, 11)]
        ),
        make_boxscore_record(2, "a", latest_lines),
    ]
    assert collect_sorted_rows(
        audits.stat_corrections(
            spark, folder_of({STATS: stored_lines, BOXSCORE_FEED: boxscore_records})
        )
    ) == [
        ("a", 2, 2, 10, 10, 30.0, 30.0011),
        ("a", 3, 2, 10, None, 30.0, 30.0),
        ("a", 5, 1, 10, 11, 30.0, 30.0),
        ("a", 7, 2, 10, 10, None, 30.0),
    ]


def test_minutes_formats_are_counted_separately(spark, folder_of):
    raw_minutes = [
        34.5,
        12,
        "34:30",
        "5:07",
        "DNP",
        {"m": 34, "s": 30},
        [34],
        True,
        None,
    ]
    record = make_boxscore_record(
        1,
        "a",
        [
            *(make_boxscore_line("a", 1, 10, minutes) for minutes in raw_minutes),
            {"points": 0},
        ],
    )
    formats_df = audits.minutes_formats(
        spark, folder_of({BOXSCORE_FEED: [record, record]})
    )
    assert [row[:5] for row in collect_sorted_rows(formats_df)] == [
        ("absent", None, 1, 1, 0),
        ("array", None, 1, 1, 1),
        ("boolean", None, 1, 1, 1),
        ("null", None, 1, 1, 1),
        ("number", None, 2, 0, 0),
        ("object", None, 1, 1, 1),
        ("string", "9:9", 2, 0, 0),
        ("string", "DNP", 1, 1, 1),
    ]


def test_scoring_coverage_and_feature_drift_per_snapshot(spark, folder_of):
    feature_values = [2.0, 4.0, 9.0, NAN, None]
    feature_rows = [
        make_keyed_row(0, "a", player_id, **make_model_inputs(rolling_pts_5=value))
        for player_id, value in enumerate(feature_values)
    ]
    predictions = [
        make_keyed_row(0, "a", player_id, mu_pts=mu)
        for player_id, mu in [(0, 1.0), (1, NAN), (3, None), (9, 1.0)]
    ]
    data_dir = folder_of(
        {
            FEATURES: [*feature_rows, make_keyed_row(1, "a", 1)],
            PREDICTIONS: predictions,
            BUNDLES: [MODEL_RECORD],
        }
    )
    assert collect_sorted_rows(audits.scoring_coverage(spark, data_dir)) == [
        (date_at_offset(0), 5, 4, 2, 1, 1),
        (date_at_offset(1), 1, 0, 1, 0, 0),
    ]

    mean, scale = (
        MODEL_RECORD[name][MODEL_RECORD["feature_names"].index("rolling_pts_5")]
        for name in ("scaler_mean", "scaler_scale")
    )
    stddev = math.sqrt((9 + 1 + 16) / 3)
    assert collect_sorted_rows(
        features.feature_drift(spark, data_dir)
        .filter("feature = 'rolling_pts_5'")
        .drop("feature")
    ) == approx_rows(
        [
            (date_at_offset(0), 5, 2, 5.0, stddev, (5 - mean) / scale, stddev / scale),
            (date_at_offset(1), 1, 1, None, None, None, None),
        ]
    )


def test_game_log_and_baseline_forecast_order_by_date_then_game_id(spark, folder_of):
    games = [
        make_game_row("z", 0),
        make_game_row("b", 4),
        make_game_row("a", 4),
        make_game_row("c", 6),
        make_game_row("today", RUN_DATE_OFFSET),
    ]
    lines = [
        make_stats_row("z", 1, 10),
        make_stats_row("a", 1, 20),
        make_stats_row("b", 1, 30),
        make_stats_row("c", 1, None),
        make_stats_row("today", 1, 99),
        make_stats_row("lost", 1),
    ]
    lines += [
        make_stats_row("z", 2, 20),
        make_stats_row("a", 2, 20),
        make_stats_row("z", 3, 20),
        make_stats_row("a", 3, None),
    ]
    data_dir = folder_of({GAMES: games, STATS: lines, PLAYERS: [(1, " One ")]})
    prev_game_dates = dict(
        collect_sorted_rows(
            features.game_log(spark, data_dir).filter("player_id = 1"),
            "game_id",
            "prev_game_date",
        )
    )
    assert prev_game_dates == {
        "z": None,
        "a": date_at_offset(0),
        "b": date_at_offset(4),
        "c": date_at_offset(4),
        "today": date_at_offset(6),
    }

    def compute_expected_forecast(mu, sigma):
        probabilities = [chance(threshold, mu, sigma) for threshold in (15, 20, 25, 30)]
        return (
            mu,
            sigma,
            *probabilities,
            *(670 * probability / sigma for probability in probabilities[1:]),
        )

    expected = [
        (1, " One ", date_at_offset(6), *compute_expected_forecast(20.0, 10.0)),
        (2, None, date_at_offset(4), *compute_expected_forecast(20.0, 1.0)),
    ]
    assert collect_sorted_rows(
        scoring.baseline_forecast(spark, data_dir)
    ) == approx_rows(expected, 1e-6)


def test_threshold_scoring_clamps_sigma_and_ignores_stored_scores(spark, folder_of):
    distribution_params = [(19.5, 0.1), (10.0, 40.0), (NAN, 5.0), (10.0, INF)]
    predictions = [
        make_keyed_row(
            RUN_DATE_OFFSET, "a", player_id, mu_pts=mu, sigma_pts=sigma, p20=0.9
        )
        for player_id, (mu, sigma) in enumerate(distribution_params)
    ]
    scores_df = scoring.threshold_ladder(
        spark, folder_of({PREDICTIONS: [*predictions, make_keyed_row(0, "a", 0)]})
    )
    thresholds = range(5, 45, 5)
    expected = [
        (
            player_id,
            threshold,
            chance(threshold, mu, sigma),
            670 * chance(threshold, mu, sigma) / sigma,
        )
        for player_id, mu, sigma in [(0, 19.5, 1), (1, 10, 25)]
        for threshold in thresholds
    ]
    expected += [
        (player_id, threshold, None, None)
        for player_id in (2, 3)
        for threshold in thresholds
    ]
    assert collect_sorted_rows(scores_df.drop("as_of_date", "game_id")) == approx_rows(
        expected, 1e-6
    )


def test_top_picks_and_per_game_selections_break_ties(spark, folder_of):
    def make_prediction(game_id, player_id, conf20, p20=None, sigma=None):
        return make_keyed_row(
            0, game_id, player_id, conf20=conf20, p20=p20, sigma_pts=sigma
        )

    predictions = [
        make_prediction("new", 1, 5.0, 0.5, 6.0),
        make_prediction("old", 1, 99.0),
        make_prediction("unknown", 1, 99.0),
    ]
    predictions += [
        make_prediction("new", 2, NAN, 0.5, 4.0),
        make_prediction("old", 2, 99.0),
        make_prediction("unknown", 3, 7.0),
    ]
    predictions += [
        make_prediction("new", player_id, 5.0, *rest)
        for player_id, *rest in [
            (4, 0.5, 4.0),
            (5, 0.1, 3.0),
            (6, 0.2, 3.0),
            (7, 0.9, NAN),
        ]
    ]
    predictions += [
        make_prediction("old", player_id, 1.0) for player_id in range(10, 40)
    ]
    data_dir = folder_of(
        {
            PREDICTIONS: predictions,
            GAMES: [make_game_row("old", 0), make_game_row("new", 1)],
        }
    )
    assert collect_sorted_rows(
        reports.top_picks(spark, data_dir), "threshold", "pick_rank", "player_id"
    ) == [
        (20, rank, player_id)
        for rank, player_id in enumerate([3, 1, 4, 5, 6, 7, *range(10, 29)], start=1)
    ]
    assert collect_sorted_rows(reports.likeliest_and_safest(spark, data_dir)) == [
        (date_at_offset(0), "new", 5, 2, 0.5, 4.0, 6, 0.2, 3.0)
    ]


def test_backtests_evaluate_predictions_against_next_game(spark, folder_of):
    lines = [
        *(make_stats_row("first", player_id, 0) for player_id in (1, 2, 3, 4)),
        make_stats_row("next", 1, 20),
        make_stats_row("next", 2, 10),
    ]
    lines += [
        make_stats_row("next", 3, None),
        make_stats_row("next", 5, 30),
        make_stats_row("unknown", 4, 30),
    ]
    predictions = [
        make_keyed_row(0, "first", player_id, mu_pts=17.0, sigma_pts=2.0, p20=1.0)
        for player_id in (1, 3, 4, 5)
    ]
    predictions += [
        make_keyed_row(
            0,
            "first",
            2,
            mu_pts=14.0,
            sigma_pts=2.5,
            p20=0.9,
            p25=0.0,
            p30=1.5,
            p15=NAN,
        )
    ]
    predictions += [
        make_keyed_row(1, "first", 1, mu_pts=17.0, sigma_pts=0.0, model_version="flat")
    ]
    data_dir = folder_of(
        {
            GAMES: [make_game_row("first", 0), make_game_row("next", 1)],
            STATS: lines,
            PREDICTIONS: predictions,
        }
    )

    expected_nll = (nll(20, 17, math.log(4)) + nll(10, 14, math.log(6.25))) / 2
    assert collect_sorted_rows(
        reports.backtest_predictions(spark, data_dir)
    ) == approx_rows(
        [
            (date_at_offset(0), None, 5, 2, 3.5, expected_nll, 15.5, 15.0, 2.25),
            (date_at_offset(1), "flat", 1, 0, *[None] * 5),
        ]
    )
    assert collect_sorted_rows(
        reports.threshold_calibration(spark, data_dir)
    ) == approx_rows(
        [(None, 20, 9, 2, 0.95, 0.5, 0.81 / 2), (None, 25, 0, 1, 0.0, 0.0, 0.0)]
    )
    assert collect_sorted_rows(
        reports.sigma_calibration(spark, data_dir)
    ) == approx_rows([(None, 2, 2, 2.25, math.sqrt(12.5), (2.25 + 2.56) / 2)])


def test_simulated_daily_picks_have_no_lookahead_bias(spark, folder_of):
    games, lines = generate_league_data(seed=3)
    features_by_key = {
        (row["game_id"], row["player_id"]): row
        for row in brute_force.compute_features(games, lines)
    }
    candidates = []
    for player_id, history in brute_force.build_player_histories(games, lines).items():
        for previous_line, current_line in pairwise(history):
            prior_features = features_by_key.get((previous_line["game_id"], player_id))
            if (
                previous_line["game_date"] < current_line["game_date"]
                and prior_features
                and None not in map(prior_features.get, INPUTS)
            ):
                mu, log_var = brute_force.distribution(MODEL_RECORD, prior_features)
                sigma = min(math.exp(log_var / 2), 25)
                candidates.append(
                    (
                        current_line["game_date"],
                        -round(670 * chance(20, mu, sigma) / sigma, 6),
                        player_id,
                        current_line["points"],
                    )
                )

    def compute_hit_rate(end_date):
        return brute_force.mean(
            points >= 20
            for game_date, *_, points in candidates
            if game_date <= end_date and points is not None
        )

    expected = [
        (pick_date, rank, player_id, compute_hit_rate(pick_date))
        for pick_date, daily_candidates in groupby(
            sorted(candidates), key=lambda candidate: candidate[0]
        )
        for rank, (_, _, player_id, _) in enumerate(daily_candidates, start=1)
    ]
    picks_df = reports.simulate_daily_picks(
        spark, folder_of({GAMES: games, STATS: lines, BUNDLES: [MODEL_RECORD]})
    )
    assert collect_sorted_rows(
        picks_df.filter("threshold = 20"),
        "pick_date",
        "pick_rank",
        "player_id",
        "hit_rate_to_date",
    ) == approx_rows(expected)
