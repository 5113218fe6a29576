"""Row-by-row reference implementations of the jobs in plain Python."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest


def mean(values):
    non_null = [value for value in values if value is not None]
    return statistics.fmean(non_null) if non_null else None


def sample_stdev(values):
    non_null = [value for value in values if value is not None]
    return statistics.stdev(non_null) if len(non_null) > 1 else None


def build_player_histories(games, stat_lines):
    """Inner-join stat lines to games and return each player's history in chronological order."""
    games_by_id = {game["game_id"]: game for game in games}
    lines_by_player = defaultdict(list)
    for line in stat_lines:
        if line["game_id"] in games_by_id:
            minutes = (
                line["minutes"]
                if line["minutes"] is not None and math.isfinite(line["minutes"])
                else None
            )
            lines_by_player[line["player_id"]].append(
                games_by_id[line["game_id"]] | line | {"minutes": minutes}
            )
    return {
        player_id: sorted(
            history, key=lambda line: (line["game_date"], line["game_id"])
        )
        for player_id, history in lines_by_player.items()
    }


def compute_rolling_features(prior_lines):
    points = [line["points"] for line in prior_lines]
    minutes = [line["minutes"] for line in prior_lines]
    return {
        "rolling_pts_5": mean(points[-5:]),
        "rolling_pts_10": mean(points[-10:]),
        "pts_std_10": sample_stdev(points[-10:]),
        "rolling_min_5": mean(minutes[-5:]),
        "rolling_min_10": mean(minutes[-10:]),
        "min_std_10": sample_stdev(minutes[-10:]),
        "last_game_pts": points[-1],
        "last_game_min": minutes[-1],
    }


def compute_features(games, stat_lines):
    """Return the feature rows whose required features are non-null, in game order for each player."""
    rows = []
    for history in build_player_histories(games, stat_lines).values():
        for index, line in enumerate(history[1:], start=1):
            is_home = (
                line["team_id"] is not None and line["team_id"] == line["home_team_id"]
            )
            row = line | compute_rolling_features(history[:index])
            row["home_flag"] = int(is_home)
            row["opponent_team_id"] = (
                line["away_team_id"] if is_home else line["home_team_id"]
            )
            row["rest_days"] = (
                line["game_date"] - history[index - 1]["game_date"]
            ).days
            if None not in (
                row["rolling_pts_10"],
                row["pts_std_10"],
                row["rolling_min_10"],
            ):
                rows.append(row)
    return rows


def distribution(bundle, row):
    """Return the mean and log-variance that a ``model_bundles`` record predicts for one row."""
    inputs = np.array([row[name] for name in bundle["feature_names"]])
    activations = (inputs - bundle["scaler_mean"]) / bundle["scaler_scale"]
    for layer in "123":
        activations = np.maximum(
            0, activations @ np.array(bundle["w" + layer]) + bundle["b" + layer]
        )
    log_var = activations @ bundle["w_log_var"] + bundle["b_log_var"]
    return activations @ bundle["w_mu"] + bundle["b_mu"], min(max(log_var, 0), 6.44)


def nll(label, mu, log_var):
    return 0.5 * (log_var + (label - mu) ** 2 / (math.exp(log_var) + 1e-6))


def approx_if_float(value, tolerance=1e-9):
    return (
        pytest.approx(value, rel=tolerance, abs=1e-9)
        if isinstance(value, float)
        else value
    )


def assert_matches(actual_df, expected_rows, key_columns):
    """Assert that each row equals the expected dict with the same key, across all of the DataFrame's columns."""
    actual_rows = [row.asDict() for row in actual_df.collect()]
    expected_by_key = {
        tuple(row[name] for name in key_columns): row for row in expected_rows
    }
    assert expected_by_key
    assert sorted(
        tuple(row[name] for name in key_columns) for row in actual_rows
    ) == sorted(expected_by_key)
    for row in actual_rows:
        expected_row = expected_by_key[tuple(row[name] for name in key_columns)]
        assert row == {name: approx_if_float(expected_row[name]) for name in row}
