"""Player form: current and point-in-time rolling statistics over recent games.

Only ten stat lines per player and date are needed. The rest are filtered out before the shuffle, so a long
history costs no more to shuffle than a short one.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    greatest,
    lead,
    lit,
    stddev_samp,
)

from formcast.operators.features import (
    GAME_ORDER,
    HISTORY_LINES,
    ROLLING_INPUTS,
    game_log,
    get_latest_lines,
    trailing_inputs,
    with_home_flag_and_opponent,
)
from formcast.schemas import FORM, INPUTS

FORM_WINDOW_SIZES = (3, 5, 10)
ACTIVE_DAYS = 30


def get_game_log_before(
    stats: DataFrame, games: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the game log for games strictly before ``as_of_date``."""
    return game_log(stats, games, through=as_of_date - timedelta(days=1))


def compute_current_form(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each player's latest stat line and the rolling features for their next game.

    ``extra_aggs`` are evaluated over the player's last ten stat lines, where the latest has ``recency`` 1.
    """
    rolling_aggs = [
        expr(
            f"{agg_func}({source_col}) FILTER (WHERE recency <= {window_size}) AS {name}"
        )
        for name, (agg_func, source_col, window_size) in ROLLING_INPUTS.items()
    ]
    last_game_aggs = [
        expr("min_by(game_id, recency) AS last_game_id"),
        expr("max(game_date) AS last_game_date"),
        expr("double(min_by(points, recency)) AS last_game_pts"),
        expr("min_by(minutes, recency) AS last_game_min"),
    ]
    return (
        get_latest_lines(log)
        .groupBy("player_id")
        .agg(*last_game_aggs, *rolling_aggs, *extra_aggs)
    )


def compute_form_by_date(
    stats: DataFrame, games: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each player's form for every date from ``start`` through ``end``, using only earlier games.

    Form changes only after a player's game dates. It is computed once per game date and forward-filled until
    the next, which avoids a range join of every date to every earlier stat line.
    """
    valid_from = (
        greatest(date_add("game_date", 1), lit(start)) if start < end else lit(start)
    )
    recent_lines = get_latest_lines(
        get_game_log_before(stats, games, end).withColumn("valid_from", valid_from),
        "valid_from",
    )

    window = Window.partitionBy("player_id").orderBy(*GAME_ORDER)
    games_played = expr("count_if(minutes > 0)").over(
        window.rowsBetween(1 - HISTORY_LINES, 0)
    )
    columns = {
        "games_played_last_10": games_played.cast("int"),
        "valid_to": coalesce(lead("game_date").over(window), lit(end)),
    }
    for window_size in FORM_WINDOW_SIZES:
        frame = window.rowsBetween(1 - window_size, 0)
        columns[f"pts_mean_{window_size}"] = avg("points").over(frame)
        columns[f"pts_std_{window_size}"] = stddev_samp("points").over(frame)
        columns[f"min_mean_{window_size}"] = avg("minutes").over(frame)

    return (
        recent_lines.withColumns(columns)
        .filter("recency = 1 AND valid_from <= valid_to")
        .withColumn("feature_date", expr("explode(sequence(valid_from, valid_to))"))
        .withColumn("days_since_last_game", datediff("feature_date", "game_date"))
        .select(*FORM.columns)
    )


def build_upcoming_features(
    schedule: DataFrame,
    stats: DataFrame,
    games: DataFrame,
    game_date: date,
    active_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """Return one row per game scheduled on ``game_date`` and active player who last played for either team.

    The model forecasts the game after the one its features describe, so the features come from the player's
    latest game, ``last_game_id``. ``next_home_flag`` and ``next_rest_days`` describe the scheduled game.
    """
    recent_lines = get_latest_lines(
        get_game_log_before(stats, games, game_date), count=HISTORY_LINES + 1
    )
    features = recent_lines.withColumns(
        trailing_inputs(Window.partitionBy("player_id").orderBy(*GAME_ORDER))
    )
    rest_days = datediff(lit(game_date), "game_date")
    active_players = features.filter(
        (col("recency") == 1) & (rest_days <= active_days)
    ).select(
        "player_id",
        "team_id",
        col("game_id").alias("last_game_id"),
        rest_days.alias("next_rest_days"),
        *INPUTS,
    )
    team_games = schedule.withColumn(
        "team_id", expr("explode(array_distinct(array(home_team_id, away_team_id)))")
    )
    return active_players.join(
        with_home_flag_and_opponent(team_games).selectExpr(
            "game_id", "team_id", "home_flag AS next_home_flag"
        ),
        "team_id",
    )
