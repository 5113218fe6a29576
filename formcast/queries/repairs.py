"""Queries that apply stat corrections and reprocess quarantined box scores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from formcast.functions.numeric import finite_or_null
from formcast.model.bundle import DEFAULT_VERSION
from formcast.operators.snapshots import get_snapshot
from formcast.plans import ingest, repairs, rosters
from formcast.queries import sql_parts as sql
from formcast.queries.audits import STAT_CORRECTIONS_SQL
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
    GAME_FEEDS,
    GAMES,
    INPUTS,
    LINE_KEY,
    PLAYER_FEED,
    PLAYERS,
    PREDICTIONS,
    STATS,
    TEAM_FEED,
    TEAMS,
)


def apply_stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's corrections, and return the affected stat lines with today's stored features and predictions."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES, STATS, FEATURES, PREDICTIONS)
    models = sandbox.models(DEFAULT_VERSION)
    boxscores = sandbox.read(BOXSCORE_FEED)
    affected = repairs.apply_corrections(
        boxscores, warehouse, models, DEFAULT_VERSION, RUN_DATE, RUN_TIME
    )
    snapshots = [
        get_snapshot(warehouse.read(spec), RUN_DATE) for spec in (FEATURES, PREDICTIONS)
    ]
    for df in (warehouse.read(STATS), *snapshots):
        affected = affected.join(df, list(LINE_KEY), "left")
    stat_columns = [
        *LINE_KEY,
        "is_corrected",
        "points",
        finite_or_null("minutes").alias("minutes"),
    ]
    return round_for_display(
        affected.select(*stat_columns, *INPUTS, "mu_pts", "sigma_pts", "conf20"),
        ["conf20"],
    )


APPLY_STAT_CORRECTIONS_SQL = f"""
WITH corrected AS (
    SELECT game_id, player_id, team_id, seq IS NOT NULL AS is_corrected,
           CASE WHEN seq IS NULL THEN s.points ELSE feed_points END AS points,
           CASE WHEN seq IS NOT NULL THEN feed_minutes WHEN isfinite(s.minutes) THEN s.minutes END AS minutes
    FROM player_game_stats s LEFT JOIN ({STAT_CORRECTIONS_SQL}) USING (game_id, player_id)
), {sql.game_log_cte(f"game_date <= {sql.TODAY}", "corrected")}, {sql.PREGAME},
affected AS (
    SELECT game_id, player_id FROM corrected WHERE is_corrected
    UNION
    SELECT game_id, player_id FROM log JOIN corrected USING (game_id, player_id)
    QUALIFY bool_or(is_corrected) OVER (PARTITION BY player_id ORDER BY game_date, game_id ROWS 10 PRECEDING)
),
restated AS (FROM features SEMI JOIN affected USING (game_id, player_id)), {sql.forecast("restated")}
SELECT game_id, player_id, is_corrected, corrected.points, corrected.minutes, {sql.INPUTS},
       mu_pts, sigma_pts, round(conf20, 6) AS conf20
FROM affected JOIN corrected USING (game_id, player_id) LEFT JOIN scored USING (game_id, player_id)
"""


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the season through yesterday, refresh rosters, and return the results of retrying the quarantine."""
    sandbox = Sandbox(spark, data_dir)
    landing = sandbox.landing(TEAM_FEED, PLAYER_FEED, *GAME_FEEDS)
    warehouse = sandbox.warehouse(TEAMS, PLAYERS, GAMES, STATS)
    ingest.backfill(landing, warehouse, SEASON_TO_DATE[0], RUN_DATE - timedelta(days=1))
    rosters.refresh_rosters(landing, warehouse)
    return repairs.retry_quarantine(warehouse)


_THROUGH_YESTERDAY = "feed_date BETWEEN DATE '2025-10-01' AND DATE '2026-01-02'"
_LINE_ERRORS_SQL = "['null_key', 'unknown_game', 'unknown_player']"

REPLAY_QUARANTINE_SQL = f"""
WITH {sql.HEADERS}, {sql.LINES}, {sql.ROSTER}, {sql.loaded_tables_cte("season", _THROUGH_YESTERDAY)},
{sql.validated_lines_cte("rechecked", "season_games", "roster")},
retried AS (
    SELECT seq, records.game_id, coalesce(payload_fault, {_LINE_ERRORS_SQL}[min(season_lines.fault)]) AS first_reason,
           coalesce(payload_fault, {_LINE_ERRORS_SQL}[min(rechecked.fault)]) AS current_reason
    FROM records LEFT JOIN season_lines USING (seq) LEFT JOIN rechecked USING (seq, line_no)
    WHERE records.game_id IN (SELECT game_id FROM usable_headers WHERE {_THROUGH_YESTERDAY})
    GROUP BY seq, records.game_id, payload_fault HAVING first_reason IS NOT NULL
),
inserted AS (
    SELECT seq, line_no, points, minutes FROM rechecked ANTI JOIN season_stats USING (game_id, player_id)
    WHERE seq IN (SELECT seq FROM retried WHERE current_reason IS NULL)
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY seq, line_no) = 1
)
SELECT retried.*, count(line_no) AS inserted_lines, coalesce(sum(points), 0)::BIGINT AS inserted_points,
       coalesce(sum(minutes), 0) AS inserted_minutes
FROM retried LEFT JOIN inserted USING (seq) GROUP BY ALL
"""
