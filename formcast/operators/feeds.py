"""Conform roster and scoreboard feeds to the warehouse schema, and compute date ranges for loads."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from formcast.functions.parsing import parse_leading_date
from formcast.operators.keyed import prepare_lookup_join, last_per_key

LOOKBACK_DAYS = 7


def dates_between(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive, or an empty list if ``end`` precedes ``start``."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def build_date_spine(
    spark: SparkSession, start: date, end: date, date_col: str
) -> DataFrame:
    """Return the dates from ``start`` to ``end`` inclusive as a DataFrame with the single column ``date_col``."""
    offsets = spark.range(max(0, (end - start).days + 1), numPartitions=1)
    return offsets.select(date_add(lit(start), col("id").cast("int")).alias(date_col))


def get_lookback_range(run_date: date, days: int = LOOKBACK_DAYS) -> tuple[date, date]:
    """Return the inclusive bounds of the lookback window. ``run_date`` is excluded as its games are not over yet."""
    return run_date - timedelta(days=days), run_date - timedelta(days=1)


def conform_teams(team_feed: DataFrame) -> DataFrame:
    return team_feed.selectExpr(
        "id AS team_id", "abbreviation AS team_abbr", "full_name AS team_name"
    )


def conform_players(player_feed: DataFrame) -> DataFrame:
    return player_feed.selectExpr("id AS player_id", "full_name AS player_name")


def conform_headers(scoreboard: DataFrame) -> DataFrame:
    """Map scoreboard records to the ``games`` schema, with source metadata and a rejection ``reason`` if invalid."""
    return scoreboard.withColumn(
        "game_date", parse_leading_date("game_date_est")
    ).selectExpr(
        "seq",
        "feed_date",
        "game_date_est",
        "game_id",
        "game_date",
        "CAST(NULL AS STRING) AS season",
        "home_team_id",
        "visitor_team_id AS away_team_id",
        "game_status_text AS status",
        "CASE WHEN game_id IS NULL THEN 'null_key' WHEN game_date IS NULL THEN 'missing_date' END AS reason",
    )


def get_scoreboard_game_ids(scoreboard: DataFrame) -> DataFrame:
    """Return the ``game_id`` of every valid header, including duplicates."""
    return conform_headers(scoreboard).filter("reason IS NULL").select("game_id")


def get_known_game_ids(games: DataFrame, scoreboard: DataFrame) -> DataFrame:
    """Return the distinct game ids across ``games`` and all valid scoreboard records."""
    return prepare_lookup_join(
        games.select("game_id")
        .unionByName(get_scoreboard_game_ids(scoreboard))
        .distinct()
    )


def get_scheduled_games(scoreboard: DataFrame, feed_date: date) -> DataFrame:
    """Return the games listed for ``feed_date``, taking the teams from each game's latest record."""
    headers = conform_headers(scoreboard.filter(col("feed_date") == feed_date)).filter(
        "game_id IS NOT NULL"
    )
    return last_per_key(
        headers.select("game_id", "home_team_id", "away_team_id", "seq"),
        ["game_id"],
        ["seq"],
    )
