"""Helpers for building small synthetic test datasets."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta

import numpy as np

from formcast.model.bundle import ModelBundle
from formcast.model.examples import Scaler
from formcast.model.network import Network
from formcast.schemas import INPUTS, PLAYERS
from formcast.session import create_small_dataframe

NAN, INF = float("nan"), float("inf")
VERSION = "test_model"
NOON_TIMESTAMP = datetime(2025, 11, 1, 12)


def date_at_offset(offset):
    return date(2025, 10, 1) + timedelta(days=offset)


def create_table_df(spark, spec, rows):
    """Create a DataFrame with the table's schema from tuples or dicts. Columns missing from a dict are null."""
    row_values = [
        [row.get(name) for name in spec.columns] if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_dataframe(spark, row_values, spec.ddl)


def write_table(warehouse, spec, rows):
    warehouse.table(spec).replace(
        create_table_df(warehouse.spark, spec, rows).coalesce(2)
    )


def write_players(warehouse, *player_ids):
    write_table(
        warehouse,
        PLAYERS,
        [(player_id, f"Player {player_id}") for player_id in player_ids],
    )


def write_landing_records(landing, spec, rows):
    landing.deliver(spec, create_table_df(landing.spark, spec, rows).coalesce(1))


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_fetch_metadata(seq, game_id, on):
    return {
        "seq": seq,
        "fetched_ts": datetime(2025, 10, 1, tzinfo=UTC),
        "feed_date": date_at_offset(on),
        "game_id": game_id,
    }


def make_scoreboard_record(seq, game_id, on=0, **fields):
    defaults = {
        "game_date_est": f"{date_at_offset(on)}T00:00:00",
        "home_team_id": 1,
        "visitor_team_id": 2,
    }
    return make_fetch_metadata(seq, game_id, on) | defaults | fields


def make_boxscore_line(game_id, player_id, points=10, minutes="30:00"):
    return {
        "gameId": game_id,
        "personId": player_id,
        "teamId": 1,
        "points": points,
        "minutes": minutes,
    }


def make_boxscore_record(seq, game_id, lines, on=0, **fields):
    """Build a box-score record from a list of stat lines or a raw payload."""
    return (
        make_fetch_metadata(seq, game_id, on)
        | {"payload": json.dumps(lines) if isinstance(lines, list) else lines}
        | fields
    )


def make_game_row(game_id, on, home=1, away=2):
    return {
        "game_id": game_id,
        "game_date": date_at_offset(on),
        "home_team_id": home,
        "away_team_id": away,
    }


def make_stats_row(game_id, player_id, points=10, minutes=30.0, team_id=1):
    return {
        "game_id": game_id,
        "player_id": player_id,
        "team_id": team_id,
        "minutes": minutes,
        "points": points,
    }


def make_keyed_row(on, game_id, player_id, **values):
    """Build a row for the feature or prediction table."""
    return {
        "as_of_date": date_at_offset(on),
        "game_id": game_id,
        "player_id": player_id,
        **values,
    }


def make_model_inputs(value=1, **overrides):
    return dict.fromkeys(INPUTS, value) | overrides


def generate_league_data(seed, num_games=120, num_players=6, num_days=40):
    """Generate games and stat lines with edge cases: shared dates, ids out of date order, gaps, NaN and unknown games.

    Player 0 has a stat line in every game.
    """
    rng = random.Random(seed)
    game_ids = [f"{number:04d}" for number in rng.sample(range(10_000), num_games)]
    games = [
        make_game_row(
            id, rng.randrange(num_days), rng.choice([1, 2, None]), rng.choice([3, None])
        )
        for id in game_ids
    ]
    lines = [
        make_stats_row(
            game_id,
            player_id,
            points=rng.choice(
                [None, 0, rng.randrange(40), rng.randrange(40), rng.randrange(40)]
            ),
            minutes=rng.choice(
                [None, NAN, INF, 0.0, *(rng.randrange(400) / 8 for _ in range(6))]
            ),
            team_id=rng.choice([1, 2, 3, None]),
        )
        for game_id in [*game_ids, "unknown"]
        for player_id in range(num_players)
        if player_id == 0 or rng.random() < 0.4 / player_id**1.5
    ]
    rng.shuffle(lines)
    return games, lines


def make_random_bundle(version, seed=1, names=INPUTS):
    rng = np.random.default_rng(seed)
    scaler = Scaler(
        tuple(names), rng.uniform(0, 20, len(names)), rng.uniform(5, 10, len(names))
    )
    return ModelBundle(version, scaler, Network.untrained(len(names), 18.0, 6.0, seed))


def examples(count, seed=0, num_days=50):
    """Generate labelled examples where one input determines the label's mean and another its standard deviation."""
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        inputs = {name: rng.uniform(0, 30) for name in INPUTS} | {
            "home_flag": index % 2,
            "rest_days": index % 5,
        }
        label = rng.gauss(inputs["rolling_pts_10"], 1.5 + inputs["pts_std_10"] / 6)
        rows.append(
            {
                "example_id": index,
                **inputs,
                "next_points": label,
                "next_game_date": date_at_offset(index % num_days),
            }
        )
    return rows
