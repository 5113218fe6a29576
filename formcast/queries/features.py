"""Queries that derive features, player form and labels from stat lines, and maintain feature snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formcast.model.bundle import DEFAULT_VERSION
from formcast.operators import features, profiles, snapshots
from formcast.plans import features as jobs
from formcast.queries import sql_parts as sql
from formcast.queries.sandbox import RUN_DATE, SEASON_TO_DATE, Sandbox
from formcast.schemas import (
    BOXSCORE_FEED,
    FEATURES,
    FORM,
    GAMES,
    PLAYERS,
    SCOREBOARD_FEED,
    STATS,
    TRAINING_SET,
)

MISSED_RUNS = (date(2025, 12, 30), date(2026, 1, 1))

_PREGAME_TODAY = f"{sql.game_log_cte(f'game_date <= {sql.TODAY}')}, {sql.PREGAME}"


def game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stat lines for known games with the date, both teams, home/away side and player's previous game date."""
    sandbox = Sandbox(spark, data_dir)
    return features.with_previous_date(
        features.build_player_timeline(sandbox.read(STATS), sandbox.read(GAMES))
    )


GAME_LOG_SQL = f"""
WITH {sql.game_log_cte()}
SELECT * EXCLUDE (recency), lag(game_date) OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS prev_game_date
FROM log
"""


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build today's snapshot from all history, and return the whole feature table."""
    warehouse = Sandbox(spark, data_dir).warehouse(GAMES, STATS, FEATURES)
    jobs.build_features(warehouse, RUN_DATE)
    return warehouse.read(FEATURES)


BUILD_FEATURES_SQL = f"WITH {sql.stored_features_cte()} FROM snapshots"


def catch_up_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the snapshots for three missed run dates."""
    warehouse = Sandbox(spark, data_dir).warehouse(GAMES, STATS, FEATURES)
    jobs.build_snapshots(warehouse, *MISSED_RUNS)
    return warehouse.read(FEATURES).filter(col("as_of_date").between(*MISSED_RUNS))


CATCH_UP_SNAPSHOTS_SQL = f"""
WITH {sql.game_log_cte()}, {sql.PREGAME},
missed AS (SELECT DATE '2025-12-30' + day::INT AS run_date FROM range(3) days(day)),
repeated AS (SELECT * REPLACE (run_date AS as_of_date) FROM features JOIN missed ON game_date <= run_date),
{sql.upsert_cte("snapshots", "player_features_daily", f"SELECT {sql.FEATURE_COLUMNS} FROM repeated")}
FROM snapshots WHERE as_of_date IN (FROM missed)
"""


def refresh_changed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily ingest, then recompute and return the feature rows affected by new stat lines."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES, PLAYERS, STATS, FEATURES)
    return jobs.ingest_and_refresh_features(
        sandbox.landing(SCOREBOARD_FEED, BOXSCORE_FEED), warehouse, RUN_DATE
    )


REFRESH_CHANGED_FEATURES_SQL = f"""
WITH {sql.HEADERS}, {sql.LINES}, {sql.loaded_tables_cte("recent", sql.LAST_WEEK)},
{sql.game_log_cte(f"game_date <= {sql.TODAY}", "recent_stats", "recent_games")}, {sql.PREGAME},
arrived AS (SELECT player_id, recency AS new_recency FROM log ANTI JOIN player_game_stats USING (game_id, player_id))
SELECT {sql.FEATURE_COLUMNS}, bool_or(new_recency = recency) AS is_new
FROM features JOIN arrived USING (player_id) WHERE new_recency BETWEEN recency AND recency + 10 GROUP BY ALL
"""


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feature table to the latest row per game and player, and return it."""
    warehouse = Sandbox(spark, data_dir).warehouse(FEATURES)
    jobs.compact_snapshots(warehouse)
    return warehouse.read(FEATURES)


COMPACT_SNAPSHOTS_SQL = """
FROM player_features_daily QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY game_id, player_id)
"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in the keys and required rolling features for all stat lines through today."""
    sandbox = Sandbox(spark, data_dir)
    timeline = features.build_player_timeline(
        sandbox.read(STATS), sandbox.read(GAMES), through=RUN_DATE
    )
    return features.profile_nulls(features.build_pregame_features(timeline))


MISSING_PROFILE_SQL = f"WITH {_PREGAME_TODAY}" + "UNION ALL".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS missing_count,
       avg(({name} IS NULL)::INT) AS missing_fraction
FROM pregame
"""
    for name in (
        "game_id",
        "player_id",
        "rolling_pts_10",
        "pts_std_10",
        "rolling_min_10",
    )
)


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored feature row for each player."""
    sandbox = Sandbox(spark, data_dir)
    return snapshots.latest_per_player(sandbox.read(FEATURES), sandbox.read(GAMES))


LATEST_FEATURES_SQL = f"WITH {sql.LATEST_FEATURES} FROM latest"


def _form_sql(start_date: str, days: int) -> str:
    aggregates = ",".join(
        f"""
       avg(points) FILTER (place <= {window_size}) AS pts_mean_{window_size},
       stddev_samp(points) FILTER (place <= {window_size}) AS pts_std_{window_size},
       avg(minutes) FILTER (place <= {window_size}) AS min_mean_{window_size}"""
        for window_size in (3, 5, 10)
    )
    return f"""
WITH {sql.game_log_cte()},
calendar AS (SELECT {start_date} + day::INT AS feature_date FROM range({days}) days(day)),
seen AS (
    SELECT *, row_number() OVER (PARTITION BY feature_date, player_id ORDER BY recency) AS place
    FROM calendar JOIN log ON game_date < feature_date
)
SELECT feature_date, player_id, {aggregates},
       (count(*) FILTER (place <= 10 AND minutes > 0))::INT AS games_played_last_10,
       (feature_date - max(game_date))::INT AS days_since_last_game
FROM seen GROUP BY feature_date, player_id
"""


def player_form_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each player's form over their last 3, 5 and 10 stat lines before today."""
    warehouse = Sandbox(spark, data_dir).warehouse(GAMES, STATS)
    jobs.build_form(warehouse, RUN_DATE, RUN_DATE)
    return warehouse.read(FORM)


PLAYER_FORM_DAILY_SQL = _form_sql(sql.TODAY, days=1)


def player_form_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each player's point-in-time form for every day of the season to date."""
    warehouse = Sandbox(spark, data_dir).warehouse(GAMES, STATS)
    jobs.build_form(warehouse, *SEASON_TO_DATE)
    return warehouse.read(FORM)


PLAYER_FORM_HISTORY_SQL = _form_sql("DATE '2025-10-01'", days=91)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label today's feature rows with points at two horizons: the same game and the player's next game."""
    sandbox = Sandbox(spark, data_dir)
    snapshot = snapshots.get_snapshot(sandbox.read(FEATURES), RUN_DATE)
    return features.attach_labels(
        snapshot,
        features.build_lookahead_timeline(
            snapshot, sandbox.read(STATS), sandbox.read(GAMES)
        ),
    )


TRAINING_LABELS_SQL = f"""
WITH {sql.game_log_cte()},
wanted AS (
    SELECT as_of_date, game_id, player_id, unnest([0, 1]) AS horizon, {sql.INPUTS}
    FROM player_features_daily WHERE as_of_date = {sql.TODAY}
)
SELECT wanted.*, labelled.points::DOUBLE AS next_points, labelled.game_date AS next_game_date
FROM wanted LEFT JOIN log own ON own.game_id = wanted.game_id AND own.player_id = wanted.player_id
LEFT JOIN log labelled ON labelled.player_id = own.player_id AND labelled.recency = own.recency - horizon
"""


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the labelled examples through today, excluding those with missing features or labels."""
    warehouse = Sandbox(spark, data_dir).warehouse(GAMES, STATS)
    jobs.build_training_set(warehouse, RUN_DATE)
    return warehouse.read(TRAINING_SET)


BUILD_TRAINING_SET_SQL = f"""
WITH {_PREGAME_TODAY}
SELECT {sql.FEATURE_COLUMNS}, next_points, next_game_date FROM pregame
WHERE list_count([{sql.INPUTS}, next_points]) = 11
"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows added, removed or changed between yesterday's snapshot and today's."""
    return snapshots.snapshot_changes(
        Sandbox(spark, data_dir).read(FEATURES), RUN_DATE - timedelta(days=1), RUN_DATE
    )


SNAPSHOT_CHANGES_SQL = f"""
SELECT game_id, player_id,
       CASE WHEN a.as_of_date IS NULL THEN 'added' WHEN b.as_of_date IS NULL THEN 'removed' ELSE 'changed'
       END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           {", ".join(f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END" for name in FEATURES.values)})
       END AS changed_columns
FROM (FROM player_features_daily WHERE as_of_date = {sql.TODAY} - 1) a
FULL JOIN (FROM player_features_daily WHERE as_of_date = {sql.TODAY}) b USING (game_id, player_id)
WHERE change_type != 'changed' OR changed_columns != ''
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each snapshot's feature drift against the production model's scaler statistics."""
    sandbox = Sandbox(spark, data_dir)
    return profiles.feature_drift(
        sandbox.read(FEATURES), sandbox.bundle(DEFAULT_VERSION).scaler.by_name()
    )


FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT as_of_date, unnest({sql.INPUT_NAMES}) AS feature,
           unnest([CASE WHEN isfinite(x) THEN x END FOR x IN [{sql.INPUTS}]]) AS x
    FROM player_features_daily
),
expected AS (
    SELECT unnest(feature_names) AS feature, unnest(scaler_mean) AS centre, unnest(scaler_scale) AS scale
    FROM model_bundles WHERE model_version = 'v1_hetero_nll'
)
SELECT as_of_date, feature, count(*) AS row_count, count(*) - count(x) AS missing_count,
       avg(x) AS mean_value, stddev_pop(x) AS std_value,
       (mean_value - centre) / scale AS mean_shift, std_value / scale AS spread_ratio
FROM cells JOIN expected USING (feature) GROUP BY as_of_date, feature, centre, scale
"""
