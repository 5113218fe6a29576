"""Streaming queries. Each replays full tables in several batches, restarting from its checkpoint between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.model.bundle import DEFAULT_VERSION
from formcast.queries import sql_parts as sql
from formcast.queries.sandbox import RUN_DATE, Sandbox, round_for_display
from formcast.schemas import (
    BOXSCORE_FEED,
    FEATURES,
    GAMES,
    PLAYERS,
    PREDICTIONS,
    SCOREBOARD_FEED,
    STATS,
)
from formcast.streaming import features, forecasts, ingest, predictions
from formcast.streaming.state import LiveTable

_WHOLE_FEEDS_LOADED = f"""
{sql.HEADERS}, {sql.LINES}, {sql.loaded_games_cte("loaded_games")}, {sql.validated_lines_cte("checked", "loaded_games")},
{sql.inserted_lines_cte("loaded_stats", "checked", "record_fault IS NULL")}"""


def stream_ingest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scoreboard feed into the games table, and return the table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES)
    sandbox.replay([SCOREBOARD_FEED], ingest.stream_games, warehouse)
    return warehouse.read(GAMES)


STREAM_INGEST_GAMES_SQL = (
    f"WITH {sql.HEADERS}, {sql.loaded_games_cte('loaded_games')} FROM loaded_games"
)


def stream_ingest_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both game feeds, buffering box scores until their headers arrive, and return the stats table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES, PLAYERS, STATS)
    sandbox.replay(ingest.GAME_FEEDS, ingest.stream_boxscores, warehouse)
    return warehouse.read(STATS)


STREAM_INGEST_BOXSCORES_SQL = f"WITH {_WHOLE_FEEDS_LOADED} FROM loaded_stats"


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the box-score feed, and return the hourly counts of failed, malformed, empty and readable fetches."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse()
    sandbox.replay([BOXSCORE_FEED], ingest.stream_feed_health, warehouse)
    return LiveTable(warehouse, ingest.FEED_HEALTH).read()


STREAM_FEED_HEALTH_SQL = f"""
WITH {sql.LINES},
fetches AS (SELECT *, make_timestamp(epoch_us(fetched_ts)) AS in_utc FROM records)
SELECT in_utc::DATE AS fetch_date, hour(in_utc)::INT AS fetch_hour, count(DISTINCT seq) AS record_count,
       count(*) FILTER (payload_fault = 'fetch_failed') AS failed,
       count(*) FILTER (payload_fault = 'malformed') AS malformed,
       count(*) FILTER (payload_fault = 'empty') AS no_lines,
       count(*) FILTER (line_no = 1) AS readable, count(line_no) AS line_count
FROM fetches LEFT JOIN lines USING (seq) GROUP BY ALL
"""


def stream_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stat lines out of order, and return every player's current form."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES)
    sandbox.replay([STATS], features.stream_player_form, warehouse)
    return LiveTable(warehouse, features.CURRENT_FORM).read().drop("recent_lines")


STREAM_PLAYER_FORM_SQL = f"WITH {sql.game_log_cte()}, {sql.CURRENT_FORM} FROM form"


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stat lines out of order, and return the final feature rows after all input is processed."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES)
    sandbox.replay([STATS], features.stream_features, warehouse)
    return LiveTable(warehouse, features.LIVE_FEATURES).read()


STREAM_FEATURES_SQL = f"""
WITH {sql.game_log_cte()}, {sql.PREGAME} SELECT game_id, player_id, opponent_team_id, {sql.INPUTS} FROM features
"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the streamed feature rows with the production model, and return the full prediction table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(PREDICTIONS)
    sandbox.replay(
        [FEATURES],
        predictions.stream_scoring,
        warehouse,
        sandbox.models(DEFAULT_VERSION),
        DEFAULT_VERSION,
    )
    return round_for_display(warehouse.read(PREDICTIONS))


UNSTAMPED_STREAM_SCORES_SQL = f"""
WITH {sql.stored_forecast_cte("player_features_daily")}
SELECT as_of_date, game_id, player_id, {sql.ROUNDED_FORECAST}, model_version FROM predictions
"""


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the predictions, and return each day's top 100 by 20-point confidence score."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(PLAYERS)
    sandbox.replay([PREDICTIONS], predictions.stream_leaderboard, warehouse)
    return warehouse.read(predictions.LIVE_LEADERBOARD)


STREAM_LEADERBOARD_SQL = """
SELECT as_of_date,
       (row_number() OVER (PARTITION BY as_of_date ORDER BY conf20 DESC, game_id, player_id))::INT AS board_rank,
       game_id, player_id, player_name, conf20, p20, mu_pts, sigma_pts
FROM predictions_daily LEFT JOIN players USING (player_id) WHERE isfinite(conf20) QUALIFY board_rank <= 100
"""


def stream_feeds_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both game feeds through the end-to-end pipeline, and return each player's current forecast."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES, PLAYERS, STATS)
    models = sandbox.models(DEFAULT_VERSION)
    sandbox.replay(
        ingest.GAME_FEEDS,
        forecasts.stream_forecasts,
        warehouse,
        models,
        DEFAULT_VERSION,
        RUN_DATE,
    )
    return round_for_display(LiveTable(warehouse, forecasts.CURRENT_FORECASTS).read())


STREAM_FEEDS_TO_FORECASTS_SQL = f"""
WITH {_WHOLE_FEEDS_LOADED}, {sql.game_log_cte(f"game_date <= {sql.TODAY}", "loaded_stats", "loaded_games")}, {sql.PREGAME},
latest AS (FROM features QUALIFY recency = min(recency) OVER (PARTITION BY player_id)), {sql.forecast("latest")}
SELECT player_id, game_id, {sql.ROUNDED_FORECAST} FROM scored
"""


def stream_settle_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both predictions and stat lines, and return each prediction joined to its actual outcome."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES)
    sandbox.replay([PREDICTIONS, STATS], predictions.stream_settlements, warehouse)
    return LiveTable(warehouse, predictions.SETTLED_PREDICTIONS).read()


STREAM_SETTLE_PREDICTIONS_SQL = f"""
WITH {sql.OUTCOMES}
SELECT as_of_date, game_id, player_id, outcome_game_id, outcome_points, mu_pts, p20,
       outcome_points >= 20 AS hit20, outcome_points >= 25 AS hit25, outcome_points >= 30 AS hit30
FROM outcomes WHERE outcome_points IS NOT NULL
"""
