"""Queries that generate forecasts from stored features, from raw feeds, and for upcoming games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.model.bundle import DEFAULT_VERSION
from formcast.operators import forecasts
from formcast.operators.feeds import get_scheduled_games
from formcast.operators.form import build_upcoming_features
from formcast.operators.rankings import LEADERBOARD, with_player_names
from formcast.operators.snapshots import get_snapshot
from formcast.plans import daily, scoring
from formcast.queries import sql_parts as sql
from formcast.queries.sandbox import (
    RUN_DATE,
    RUN_TIME,
    SEASON_TO_DATE,
    Sandbox,
    round_for_display,
)
from formcast.schemas import (
    BOXSCORE_FEED,
    FEATURES,
    FORECAST,
    GAMES,
    LINE_KEY,
    PLAYER_FEED,
    PLAYERS,
    PREDICTIONS,
    SCOREBOARD_FEED,
    STATS,
    TEAM_FEED,
)
from formcast.session import new_scratch_path
from formcast.sources.csv_export import read_csv

CANDIDATE_VERSION = "v2_candidate"
LADDER = (5, 10, 15, 20, 25, 30, 35, 40)


def score_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score today's feature snapshot with the production model, and return the full predictions table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(FEATURES, PREDICTIONS)
    scoring.score_snapshot(
        warehouse, sandbox.models(DEFAULT_VERSION), DEFAULT_VERSION, RUN_DATE, RUN_TIME
    )
    return round_for_display(warehouse.read(PREDICTIONS))


SCORE_SNAPSHOT_SQL = f"""
WITH {sql.stored_forecast_cte(f"(FROM player_features_daily WHERE as_of_date = {sql.TODAY})")}
SELECT {sql.ROUNDED_PREDICTION} FROM predictions
"""


def score_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest feature row per player, and return the full predictions table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES, FEATURES, PREDICTIONS)
    scoring.score_latest(
        warehouse, sandbox.models(DEFAULT_VERSION), DEFAULT_VERSION, RUN_TIME
    )
    return round_for_display(warehouse.read(PREDICTIONS))


SCORE_LATEST_SQL = f"""
WITH {sql.LATEST_FEATURES}, {sql.stored_forecast_cte("latest")} SELECT {sql.ROUNDED_PREDICTION} FROM predictions
"""


def score_latest_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest feature row per game and player, and return the full predictions table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(FEATURES, PREDICTIONS)
    scoring.score_latest(
        warehouse,
        sandbox.models(DEFAULT_VERSION),
        DEFAULT_VERSION,
        RUN_TIME,
        per_game=True,
    )
    return round_for_display(warehouse.read(PREDICTIONS))


SCORE_LATEST_PER_GAME_SQL = f"""
WITH newest AS (FROM player_features_daily QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY game_id, player_id)),
{sql.stored_forecast_cte("newest")}
SELECT {sql.ROUNDED_PREDICTION} FROM predictions
"""


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored snapshot with the candidate model, and return the full predictions table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(FEATURES, PREDICTIONS)
    scoring.rescore_history(
        warehouse, sandbox.models(CANDIDATE_VERSION), CANDIDATE_VERSION, RUN_TIME
    )
    return round_for_display(warehouse.read(PREDICTIONS))


RESCORE_HISTORY_SQL = f"""
WITH {sql.stored_forecast_cte("player_features_daily", "v2_candidate")} SELECT {sql.ROUNDED_PREDICTION} FROM predictions
"""


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the last week, rebuild the features and score them, and return today's predictions."""
    sandbox = Sandbox(spark, data_dir)
    landing = sandbox.landing(SCOREBOARD_FEED, BOXSCORE_FEED)
    warehouse = sandbox.warehouse(GAMES, PLAYERS, STATS, FEATURES, PREDICTIONS)
    daily.daily_run(
        landing,
        warehouse,
        sandbox.models(DEFAULT_VERSION),
        DEFAULT_VERSION,
        RUN_DATE,
        RUN_TIME,
    )
    return round_for_display(get_snapshot(warehouse.read(PREDICTIONS), RUN_DATE))


DAILY_RUN_SQL = f"WITH {sql.DAILY_RUN} SELECT {sql.ROUNDED_PREDICTION} FROM predictions WHERE as_of_date = {sql.TODAY}"


def cold_start_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty warehouse from the four feeds, and return its first leaderboard export."""
    sandbox = Sandbox(spark, data_dir)
    landing = sandbox.landing(TEAM_FEED, PLAYER_FEED, SCOREBOARD_FEED, BOXSCORE_FEED)
    models = sandbox.models(DEFAULT_VERSION)
    export_path = new_scratch_path(spark, "export")
    daily.cold_start(
        landing,
        sandbox.warehouse(),
        models,
        DEFAULT_VERSION,
        SEASON_TO_DATE,
        RUN_DATE,
        RUN_TIME,
        export_path,
    )
    return round_for_display(read_csv(spark, export_path, LEADERBOARD))


COLD_START_LOAD_SQL = f"""
WITH {sql.ROSTER}, {sql.HEADERS}, {sql.LINES},
no_games AS (FROM games LIMIT 0), no_stats AS (FROM player_game_stats LIMIT 0),
{sql.loaded_tables_cte("season", sql.SEASON_SO_FAR, "no_games", "no_stats", "roster")},
{sql.loaded_tables_cte("recent", sql.LAST_WEEK, "season_games", "season_stats", "roster")},
{sql.game_log_cte(f"game_date <= {sql.TODAY}", "recent_stats", "recent_games")}, {sql.PREGAME}, {sql.forecast("features")}
SELECT as_of_date, game_id, player_id, player_name, {sql.ROUNDED_FORECAST}, model_version
FROM scored LEFT JOIN roster USING (player_id)
"""


def score_upcoming_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast today's scheduled games for each team's current players, before any box score exists."""
    sandbox = Sandbox(spark, data_dir)
    schedule = get_scheduled_games(sandbox.read(SCOREBOARD_FEED), RUN_DATE)
    features = build_upcoming_features(
        schedule, sandbox.read(STATS), sandbox.read(GAMES), RUN_DATE
    )
    forecast = sandbox.bundle(DEFAULT_VERSION).forecast(features)
    schedule_exprs = ["next_home_flag AS home_flag", "next_rest_days AS rest_days"]
    return round_for_display(
        forecast.selectExpr(
            *LINE_KEY, "team_id", *schedule_exprs, "last_game_id", *FORECAST
        )
    )


SCORE_UPCOMING_GAMES_SQL = f"""
WITH {sql.game_log_cte(f"game_date < {sql.TODAY}")}, {sql.PREGAME},
schedule AS (
    FROM scoreboard_feed WHERE feed_date = {sql.TODAY} AND game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY seq DESC) = 1
),
active AS (FROM pregame WHERE recency = 1 AND {sql.TODAY} - game_date <= 30), {sql.forecast("active")}
SELECT schedule.game_id, player_id, team_id, CASE WHEN team_id = schedule.home_team_id THEN 1 ELSE 0 END AS home_flag,
       ({sql.TODAY} - game_date)::INT AS rest_days, scored.game_id AS last_game_id, {sql.ROUNDED_FORECAST}
FROM schedule JOIN scored ON team_id IN (schedule.home_team_id, visitor_team_id)
"""


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline probabilities and confidence scores from each player's last ten stat lines, without a model."""
    sandbox = Sandbox(spark, data_dir)
    forecast = forecasts.build_baseline_forecast(
        sandbox.read(STATS), sandbox.read(GAMES), RUN_DATE
    )
    return round_for_display(with_player_names(forecast, sandbox.read(PLAYERS)))


BASELINE_FORECAST_SQL = f"""
WITH {sql.game_log_cte(f"game_date < {sql.TODAY}")}, {sql.CURRENT_FORM},
steady AS (
    SELECT *, rolling_pts_10 AS mu_pts, least(greatest(pts_std_10, 1), 25) AS sigma_pts
    FROM form WHERE pts_std_10 IS NOT NULL
), {sql.scored_cte("FROM steady")}
SELECT player_id, player_name, last_game_date, {sql.ROUNDED_FORECAST} FROM scored LEFT JOIN players USING (player_id)
"""


def threshold_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute probabilities and confidence scores from today's stored predictions in 5-point steps up to 40."""
    predictions = get_snapshot(Sandbox(spark, data_dir).read(PREDICTIONS), RUN_DATE)
    return round_for_display(
        forecasts.threshold_ladder(predictions, LADDER), ["probability", "confidence"]
    )


_BOUNDED_SIGMA = (
    "CASE WHEN isfinite(sigma_pts) THEN least(greatest(sigma_pts, 1), 25) END"
)

THRESHOLD_LADDER_SQL = f"""
WITH rungs AS (
    SELECT *, unnest([5, 10, 15, 20, 25, 30, 35, 40]) AS threshold, {_BOUNDED_SIGMA} AS sigma
    FROM predictions_daily WHERE as_of_date = {sql.TODAY}
)
SELECT as_of_date, game_id, player_id, threshold, round(chance, 6) AS probability,
       round(100 * chance * 6.7 / sigma, 6) AS confidence
FROM (SELECT *, {sql.chance("threshold", sigma="sigma")} AS chance FROM rungs)
"""


def backfill_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the confidence scores of all stored predictions, and return the table."""
    warehouse = Sandbox(spark, data_dir).warehouse(PREDICTIONS)
    scoring.backfill_confidence(warehouse)
    return warehouse.read(PREDICTIONS)


BACKFILL_CONFIDENCE_SQL = f"""
SELECT * REPLACE (
    CASE WHEN isfinite(p20) THEN 100 * p20 * 6.7 / {_BOUNDED_SIGMA} END AS conf20,
    CASE WHEN isfinite(p25) THEN 100 * p25 * 6.7 / {_BOUNDED_SIGMA} END AS conf25,
    CASE WHEN isfinite(p30) THEN 100 * p30 * 6.7 / {_BOUNDED_SIGMA} END AS conf30)
FROM predictions_daily
"""
