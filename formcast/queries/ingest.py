"""Queries for warehouse initialization and feed ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.operators.feeds import conform_players
from formcast.operators.keyed import (
    prepare_dimension_join,
    split_by_key_validity,
    union_all,
)
from formcast.plans import ingest, rosters
from formcast.queries import sql_parts as sql
from formcast.queries.sandbox import RUN_DATE, SEASON_TO_DATE, Sandbox
from formcast.schemas import (
    BOXSCORE_FEED,
    GAMES,
    PLAYER_FEED,
    PLAYERS,
    SCOREBOARD_FEED,
    STATS,
    TEAM_FEED,
    TEAMS,
)
from formcast.session import materialize
from formcast.sources.warehouse import Warehouse


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a partial warehouse's missing tables twice to exercise idempotency, and describe all six tables."""
    warehouse = Sandbox(spark, data_dir).warehouse(TEAMS, PLAYERS, GAMES, STATS)
    warehouse.create_tables()
    warehouse.create_tables()
    return warehouse.describe()


CREATE_TABLES_SQL = f"""
SELECT 'teams' AS table_name, 'team_id,team_abbr,team_name' AS column_names, count(*) AS row_count FROM teams
UNION ALL SELECT 'players', 'player_id,player_name', count(*) FROM players
UNION ALL SELECT 'games', 'game_id,game_date,season,home_team_id,away_team_id,status', count(*) FROM games
UNION ALL SELECT 'player_game_stats', 'game_id,player_id,team_id,minutes,points', count(*) FROM player_game_stats
UNION ALL SELECT 'player_features_daily', replace('{sql.FEATURE_COLUMNS}', ' ', ''), 0
UNION ALL SELECT 'predictions_daily',
    'as_of_date,game_id,player_id,mu_pts,sigma_pts,p15,p20,p25,p30,conf20,conf25,conf30,model_version,created_ts', 0
"""


def refresh_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload teams and players from the landed roster feeds, and return the union of both tables."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(TEAMS, PLAYERS)
    rosters.refresh_rosters(sandbox.landing(TEAM_FEED, PLAYER_FEED), warehouse)
    teams = warehouse.read(TEAMS).selectExpr(
        "'team'", "team_id", "team_abbr", "team_name"
    )
    players = warehouse.read(PLAYERS).selectExpr(
        "'player'", "player_id", "NULL", "player_name"
    )
    return teams.union(players).toDF("entity", "id", "abbreviation", "full_name")


REFRESH_ROSTERS_SQL = f"""
WITH {sql.ROSTER}
SELECT 'team' AS entity, * FROM (SELECT DISTINCT id, abbreviation, full_name FROM team_feed WHERE id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY id) = 1
UNION ALL SELECT 'player', player_id, NULL, player_name FROM roster
"""


def rejected_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player feed rows that a roster refresh rejects for null keys or conflicting names."""
    _, rejected = split_by_key_validity(
        conform_players(Sandbox(spark, data_dir).read(PLAYER_FEED)), "player_id"
    )
    return rejected


REJECTED_PLAYERS_SQL = f"""
WITH {sql.ROSTER}
SELECT DISTINCT id AS player_id, full_name AS player_name, if(id IS NULL, 'null_key', 'conflicting') AS reason
FROM player_feed ANTI JOIN roster ON id = roster.player_id
"""


def cascade_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the players table under each cascade policy, and return per-table row counts before and after."""
    sandbox = Sandbox(spark, data_dir)
    tables = (PLAYERS, GAMES, *rosters.PLAYER_DEPENDENTS)
    valid_players, _ = split_by_key_validity(
        conform_players(sandbox.read(PLAYER_FEED)), "player_id"
    )
    roster = materialize(valid_players, "roster")
    before = sandbox.warehouse(*tables).describe(tables)
    after = []
    for policy in rosters.Cascade:
        warehouse = sandbox.warehouse(*tables)
        rosters.replace_players(warehouse, roster, policy)
        after.append(
            warehouse.describe(tables).selectExpr(
                f"'{policy}' AS policy", "table_name", "row_count"
            )
        )
    counts = union_all(after).join(
        before.withColumnRenamed("row_count", "rows_before"), "table_name"
    )
    return counts.selectExpr(
        "policy", "table_name", "rows_before", "row_count AS rows_after"
    )


CASCADE_REFRESH_SQL = f"""
WITH {sql.ROSTER},
policies AS (SELECT unnest(['keep', 'orphans', 'truncate']) AS policy),
dependents AS (
    SELECT 'player_game_stats' AS table_name, count(*) AS stored, count(roster.player_id) AS listed
    FROM player_game_stats LEFT JOIN roster USING (player_id)
    UNION ALL SELECT 'player_features_daily', count(*), count(roster.player_id)
    FROM player_features_daily LEFT JOIN roster USING (player_id)
    UNION ALL SELECT 'predictions_daily', count(*), count(roster.player_id)
    FROM predictions_daily LEFT JOIN roster USING (player_id)
)
SELECT policy, table_name, stored AS rows_before,
       CASE policy WHEN 'keep' THEN stored WHEN 'orphans' THEN listed ELSE 0 END AS rows_after
FROM policies, dependents
UNION ALL SELECT policy, 'players', (SELECT count(*) FROM players), (SELECT count(*) FROM roster) FROM policies
UNION ALL SELECT policy, 'games', (SELECT count(*) FROM games), (SELECT count(*) FROM games) FROM policies
"""


def _lines_with_games(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(STATS).join(
        prepare_dimension_join(warehouse.read(GAMES)).drop("season"), "game_id", "left"
    )


def _lines_with_games_sql(scoreboard_filter: str) -> str:
    return f"""
WITH {sql.HEADERS}, {sql.LINES}, {sql.loaded_tables_cte("loaded", scoreboard_filter)}
SELECT * EXCLUDE (season) FROM loaded_stats LEFT JOIN loaded_games USING (game_id)
"""


def backfill_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the season to date from the landed feeds, and return all stat lines joined to their games."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES, PLAYERS, STATS)
    ingest.backfill(
        sandbox.landing(SCOREBOARD_FEED, BOXSCORE_FEED), warehouse, *SEASON_TO_DATE
    )
    return _lines_with_games(warehouse)


BACKFILL_GAMES_SQL = _lines_with_games_sql(sql.SEASON_SO_FAR)


def ingest_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed feeds for the week before the run date, and return all stat lines joined to their games."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES, PLAYERS, STATS)
    ingest.ingest_recent(
        sandbox.landing(SCOREBOARD_FEED, BOXSCORE_FEED), warehouse, RUN_DATE
    )
    return _lines_with_games(warehouse)


INGEST_RECENT_SQL = _lines_with_games_sql(sql.LAST_WEEK)


def parse_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all box scores into typed stat lines without validation, logging the count of malformed payloads."""
    lines, _ = ingest.parse_feed(Sandbox(spark, data_dir).read(BOXSCORE_FEED))
    return lines


PARSE_BOXSCORES_SQL = f"WITH {sql.LINES} SELECT seq, line_no, game_id, player_id, team_id, minutes, points FROM lines"


def insert_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new games from the full scoreboard feed, and return the games table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES)
    ingest.load_games(warehouse, sandbox.read(SCOREBOARD_FEED))
    return warehouse.read(GAMES)


INSERT_NEW_GAMES_SQL = (
    f"WITH {sql.HEADERS}, {sql.loaded_games_cte('loaded')} FROM loaded"
)


def insert_new_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full box-score feed in lenient mode, rejecting only invalid lines, and return the stats table."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES, PLAYERS, STATS)
    ingest.load_boxscores(warehouse, sandbox.read(BOXSCORE_FEED), lenient=True)
    return warehouse.read(STATS)


INSERT_NEW_STATS_SQL = f"""
WITH {sql.LINES}, {sql.validated_lines_cte("checked", "games")}, {sql.inserted_lines_cte("loaded", "checked", "fault IS NULL")}
FROM loaded
"""
