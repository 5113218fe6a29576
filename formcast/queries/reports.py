"""Queries that rank stored predictions, export them for the dashboard, and backtest them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.model.bundle import DEFAULT_VERSION
from formcast.operators import backtests, profiles, rankings
from formcast.operators.features import build_lookahead_timeline
from formcast.operators.forecasts import CONFIDENCE_THRESHOLDS
from formcast.operators.snapshots import get_snapshot
from formcast.plans import dashboard
from formcast.plans.dashboard import PICKS_PER_DAY
from formcast.plans.exchange import export_leaderboard
from formcast.plans.features import build_features
from formcast.plans.scoring import replay_picks, score_snapshot
from formcast.queries import sql_parts as sql
from formcast.queries.sandbox import RUN_DATE, RUN_TIME, Sandbox, round_for_display
from formcast.schemas import (
    GAMES,
    LINE_KEY,
    PLAYERS,
    PREDICTIONS,
    STATS,
    WAREHOUSE_TABLES,
)
from formcast.session import new_scratch_path
from formcast.sources.csv_export import read_numbered_csv

# Standard deviation cutoffs, in points, on either side of the typical sigma of 6.7.
RISK_CUTOFFS = (5.0, 8.0)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's predictions with player names, sorted by descending 20-point confidence."""
    sandbox = Sandbox(spark, data_dir)
    leaderboard_df = rankings.build_leaderboard(
        sandbox.read(PREDICTIONS), sandbox.read(PLAYERS), RUN_DATE
    )
    return leaderboard_df.orderBy(*rankings.confidence_sort_order())


_ORDER_BY_CONFIDENCE = "ORDER BY CASE WHEN NOT isnan(conf20) THEN conf20 END DESC NULLS LAST, game_id, player_id"

LEADERBOARD_SQL = f"""
SELECT as_of_date, game_id, player_id, player_name, mu_pts, sigma_pts, p15, p20, p25, p30, conf20, conf25, conf30,
       model_version
FROM predictions_daily LEFT JOIN players USING (player_id) WHERE as_of_date = {sql.TODAY} {_ORDER_BY_CONFIDENCE}
"""


def export_leaderboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export today's leaderboard to CSV, and read it back with row numbers."""
    export_path = new_scratch_path(spark, "export")
    export_leaderboard(
        Sandbox(spark, data_dir).warehouse(PLAYERS, PREDICTIONS), RUN_DATE, export_path
    )
    return read_numbered_csv(spark, export_path, rankings.LEADERBOARD)


EXPORT_LEADERBOARD_CSV_SQL = f"SELECT row_number() OVER ({_ORDER_BY_CONFIDENCE}) AS row_no, * FROM ({LEADERBOARD_SQL})"


def top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 25 players by confidence at the 20, 25 and 30 point thresholds."""
    sandbox = Sandbox(spark, data_dir)
    return rankings.select_top_picks(
        sandbox.read(PREDICTIONS),
        sandbox.read(GAMES),
        sandbox.read(PLAYERS),
        PICKS_PER_DAY,
    )


TOP_PICKS_SQL = """
WITH latest AS (
    FROM predictions_daily LEFT JOIN games USING (game_id)
    QUALIFY row_number() OVER (PARTITION BY as_of_date, player_id ORDER BY game_date DESC NULLS LAST, game_id DESC) = 1
),
candidates AS (
    SELECT *, unnest([20, 25, 30]) AS threshold, unnest([conf20, conf25, conf30]) AS confidence,
           unnest([p20, p25, p30]) AS probability
    FROM latest
)
SELECT as_of_date, threshold,
       (row_number() OVER (PARTITION BY as_of_date, threshold ORDER BY confidence DESC, player_id))::INT AS pick_rank,
       player_id, player_name, game_id, confidence, probability, mu_pts, sigma_pts
FROM candidates LEFT JOIN players USING (player_id) WHERE isfinite(confidence) QUALIFY pick_rank <= 25
"""


def likeliest_and_safest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player most likely to reach 20 points and the player with the lowest sigma, per day and game."""
    return rankings.select_likeliest_and_safest(
        Sandbox(spark, data_dir).read(PREDICTIONS)
    )


LIKELIEST_AND_SAFEST_SQL = """
SELECT as_of_date, game_id, count(*) AS player_count,
       first(player_id ORDER BY p20 DESC, sigma_pts, player_id) AS likeliest_player_id,
       max(p20) AS likeliest_p20, first(sigma_pts ORDER BY p20 DESC, sigma_pts) AS likeliest_sigma,
       first(player_id ORDER BY sigma_pts, p20 DESC, player_id) AS safest_player_id,
       first(p20 ORDER BY sigma_pts, p20 DESC) AS safest_p20, min(sigma_pts) AS safest_sigma
FROM predictions_daily WHERE isfinite(p20) AND isfinite(sigma_pts) GROUP BY as_of_date, game_id
"""


def risk_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify today's predictions as lock, warning or avoid based on their standard deviation."""
    sandbox = Sandbox(spark, data_dir)
    return rankings.risk_classes(
        get_snapshot(sandbox.read(PREDICTIONS), RUN_DATE),
        sandbox.read(PLAYERS),
        *RISK_CUTOFFS,
    )


RISK_CLASSES_SQL = f"""
SELECT as_of_date, game_id, player_id, player_name, sigma_pts, conf20, 5e0 AS low_cut, 8e0 AS high_cut,
       CASE WHEN isfinite(sigma_pts) THEN
           CASE WHEN sigma_pts <= low_cut THEN 'lock' WHEN sigma_pts <= high_cut THEN 'warning' ELSE 'avoid' END
       END AS risk_class
FROM predictions_daily LEFT JOIN players USING (player_id) WHERE as_of_date = {sql.TODAY}
"""


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export yesterday's risk classes, top picks and per-game choices, and join them into one row per prediction."""
    export = dashboard.DashboardExport(
        spark, new_scratch_path(spark, "dashboard"), RUN_DATE - timedelta(days=1)
    )
    export.write(
        Sandbox(spark, data_dir).warehouse(GAMES, PLAYERS, PREDICTIONS), *RISK_CUTOFFS
    )
    rank_exprs = {
        f"pick_rank{points}": f"min(pick_rank) FILTER (WHERE threshold = {points})"
        for points in CONFIDENCE_THRESHOLDS
    }
    picks = export.read(dashboard.TOP_PICKS).groupBy(*LINE_KEY)
    picks = picks.agg(*(F.expr(expr).alias(name) for name, expr in rank_exprs.items()))
    choices = export.read(dashboard.GAME_CHOICES).drop("as_of_date")
    joined = (
        export.read(dashboard.RISK_CLASSES)
        .join(picks, list(LINE_KEY), "left")
        .join(choices, "game_id", "left")
    )
    flag_exprs = [
        f"player_id <=> {pick_type}_player_id AS is_{pick_type}"
        for pick_type in ("likeliest", "safest")
    ]
    return joined.selectExpr(*dashboard.RISK_CLASSES.columns, *rank_exprs, *flag_exprs)


EXPORT_DASHBOARD_SQL = f"""
WITH picks AS (
    SELECT as_of_date, game_id, player_id, min(pick_rank) FILTER (threshold = 20) AS pick_rank20,
           min(pick_rank) FILTER (threshold = 25) AS pick_rank25, min(pick_rank) FILTER (threshold = 30) AS pick_rank30
    FROM ({TOP_PICKS_SQL}) GROUP BY ALL
)
SELECT classes.*, pick_rank20, pick_rank25, pick_rank30,
       player_id IS NOT DISTINCT FROM likeliest_player_id AS is_likeliest,
       player_id IS NOT DISTINCT FROM safest_player_id AS is_safest
FROM ({RISK_CLASSES_SQL.replace(sql.TODAY, f"{sql.TODAY} - 1")}) classes
LEFT JOIN picks USING (as_of_date, game_id, player_id)
LEFT JOIN ({LIKELIEST_AND_SAFEST_SQL}) choices USING (as_of_date, game_id)
"""

# SHUFFLE_HASH builds on the one-row-per-player side, avoiding a sort-merge join that would sort the large tables.
_LATEST_FORECASTS_SQL = """
WITH played AS (
    SELECT /*+ SHUFFLE_HASH(latest) */ latest.*, points, team_id
    FROM v_player_features_latest latest
    LEFT JOIN player_game_stats line ON line.game_id = latest.game_id AND line.player_id = latest.player_id
),
scored_latest AS (
    SELECT /*+ SHUFFLE_HASH(played) */ played.*, mu_pts, sigma_pts, conf20, model_version
    FROM played
    LEFT JOIN predictions_daily forecast ON forecast.game_id = played.game_id
         AND forecast.player_id = played.player_id AND forecast.as_of_date = played.as_of_date
)
SELECT latest.player_id, latest.as_of_date, latest.game_id, rolling_pts_10, player_name, game_date, points,
       own.team_name, opponent.team_name AS opponent_name, mu_pts, sigma_pts, conf20, model_version
FROM scored_latest latest
LEFT JOIN players ON players.player_id = latest.player_id
LEFT JOIN games ON games.game_id = latest.game_id
LEFT JOIN teams own ON own.team_id = latest.team_id
LEFT JOIN teams opponent ON opponent.team_id = latest.opponent_team_id
"""


def query_warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and score today's features, then query each player's latest features and forecast with Spark SQL."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(*WAREHOUSE_TABLES)
    build_features(warehouse, RUN_DATE)
    score_snapshot(
        warehouse, sandbox.models(DEFAULT_VERSION), DEFAULT_VERSION, RUN_DATE, RUN_TIME
    )
    return round_for_display(
        dashboard.query_warehouse(warehouse, _LATEST_FORECASTS_SQL), ["conf20"]
    )


QUERY_WAREHOUSE_SQL_SQL = f"""
WITH {sql.stored_features_cte()}, {sql.stored_forecast_cte(f"(FROM snapshots WHERE as_of_date = {sql.TODAY})")},
{sql.LATEST_FEATURES.replace("player_features_daily", "snapshots")}, v_player_features_latest AS (FROM latest)
SELECT * REPLACE (round(conf20, 6) AS conf20) FROM ({_LATEST_FORECASTS_SQL.replace("predictions_daily", "predictions")})
"""


def simulate_daily_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each saved model's picks for every past date, with the cumulative hit rate."""
    sandbox = Sandbox(spark, data_dir)
    return replay_picks(
        sandbox.warehouse(GAMES, STATS), *sandbox.all_models(), RUN_DATE, PICKS_PER_DAY
    )


SIMULATE_DAILY_PICKS_SQL = f"""
WITH {sql.game_log_cte(f"game_date <= {sql.TODAY}")}, {sql.PREGAME},
candidates AS (
    SELECT previous.* REPLACE (line.game_id AS game_id), line.game_date AS pick_date, line.points AS outcome_points
    FROM log line JOIN pregame previous ON previous.player_id = line.player_id AND previous.recency = line.recency + 1
    WHERE previous.game_date < line.game_date
), {sql.network("candidates", version=None)},
{sql.scored_cte("SELECT *, mu AS mu_pts, least(sigma, 25) AS sigma_pts FROM predicted WHERE complete")},
picks AS (
    SELECT model_version, pick_date, threshold,
           (row_number() OVER (PARTITION BY model_version, pick_date, threshold
                               ORDER BY round(score, 6) DESC, player_id))::INT AS pick_rank,
           player_id, game_id, round(chance, 6) AS probability, round(score, 6) AS confidence,
           outcome_points, outcome_points >= threshold AS hit
    FROM (SELECT *, unnest([20, 25, 30]) AS threshold, unnest([p20, p25, p30]) AS chance,
                 unnest([conf20, conf25, conf30]) AS score FROM scored)
    QUALIFY pick_rank <= 25
)
SELECT *, avg(hit::INT) OVER (PARTITION BY model_version, threshold ORDER BY pick_date) AS hit_rate_to_date FROM picks
"""


def approx_sigma_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the range, median and 10th/90th percentiles of predicted sigma per run date using quantile sketches."""
    return profiles.compute_sigma_quantiles(Sandbox(spark, data_dir).read(PREDICTIONS))


def _predictions_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    predictions = sandbox.read(PREDICTIONS)
    return backtests.with_outcomes(
        predictions,
        build_lookahead_timeline(predictions, sandbox.read(STATS), sandbox.read(GAMES)),
    )


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error, loss and bias of the stored predictions per run date and model."""
    return backtests.compute_accuracy_by_run(
        _predictions_with_outcomes(spark, data_dir)
    )


BACKTEST_PREDICTIONS_SQL = f"""
WITH {sql.OUTCOMES},
counted AS (SELECT as_of_date, model_version, count(*) AS prediction_count FROM outcomes GROUP BY ALL),
measured AS (
    SELECT as_of_date, model_version, count(*) AS judged_count, avg(abs(outcome_points - mu_pts)) AS mae,
           avg(0.5 * (ln(sigma_pts ^ 2) + (outcome_points - mu_pts) ^ 2 / (sigma_pts ^ 2 + 1e-6))) AS mean_nll,
           avg(mu_pts) AS mean_mu, avg(outcome_points) AS mean_outcome, avg(sigma_pts) AS mean_sigma
    FROM outcomes WHERE outcome_points IS NOT NULL AND isfinite(mu_pts) AND isfinite(sigma_pts) AND sigma_pts > 0
    GROUP BY ALL
)
SELECT c.*, coalesce(judged_count, 0) AS judged_count, mae, mean_nll, mean_mu, mean_outcome, mean_sigma
FROM counted c
LEFT JOIN measured m ON m.as_of_date = c.as_of_date AND m.model_version IS NOT DISTINCT FROM c.model_version
"""


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored probabilities with observed hit rates at each threshold."""
    return backtests.compute_threshold_calibration(
        _predictions_with_outcomes(spark, data_dir)
    )


THRESHOLD_CALIBRATION_SQL = f"""
WITH {sql.OUTCOMES},
stated AS (SELECT *, unnest([15, 20, 25, 30]) AS threshold, unnest([p15, p20, p25, p30]) AS p FROM outcomes)
SELECT model_version, threshold, least(floor(10 * p), 9)::INT AS bin, count(*) AS row_count,
       avg(p) AS mean_probability, avg((outcome_points >= threshold)::INT) AS hit_rate,
       avg((p - (outcome_points >= threshold)::INT) ^ 2) AS brier
FROM stated WHERE outcome_points IS NOT NULL AND isfinite(p) AND p BETWEEN 0 AND 1 GROUP BY ALL
"""


def sigma_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored standard deviations with observed errors to help choose risk cutoffs."""
    return backtests.compute_sigma_calibration(
        _predictions_with_outcomes(spark, data_dir)
    )


SIGMA_CALIBRATION_SQL = f"""
WITH {sql.OUTCOMES}
SELECT model_version, floor(sigma_pts)::INT AS sigma_band, count(*) AS row_count, avg(sigma_pts) AS mean_sigma,
       sqrt(avg((outcome_points - mu_pts) ^ 2)) AS rmse,
       avg(((outcome_points - mu_pts) / sigma_pts) ^ 2) AS mean_z_squared
FROM outcomes
WHERE outcome_points IS NOT NULL AND isfinite(mu_pts) AND isfinite(sigma_pts) AND sigma_pts BETWEEN 1 AND 25
GROUP BY ALL
"""
