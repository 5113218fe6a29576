"""Data quality reports for the feeds and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import audits
from formcast.operators.boxscores import (
    parse_distinct_lines,
    parse_lines,
    validate_lines,
)
from formcast.operators.feeds import get_known_game_ids
from formcast.plans.audits import audit_boxscores, audit_foreign_keys
from formcast.queries import sql_parts as sql
from formcast.queries.sandbox import SEASON_TO_DATE, Sandbox
from formcast.schemas import (
    BOXSCORE_FEED,
    FEATURES,
    FOREIGN_KEYS,
    GAMES,
    PLAYER_FEED,
    PLAYERS,
    PREDICTIONS,
    SCOREBOARD_FEED,
    STATS,
    TEAM_FEED,
    WAREHOUSE_TABLES,
)
from formcast.session import materialize

_VALIDATED_LINES_CTES = f"{sql.HEADERS}, {sql.LINES}, {sql.loaded_games_cte('known')}, {sql.validated_lines_cte('checked', 'known')}"


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reference an unknown game, player or team, per warehouse foreign key."""
    return audit_foreign_keys(Sandbox(spark, data_dir).warehouse(*WAREHOUSE_TABLES))


CHECK_REFERENCES_SQL = "UNION ALL".join(f"""
SELECT '{fk.child.name}' AS child_table, '{fk.column}' AS child_column, '{fk.parent.name}' AS parent_table,
       count(*) AS row_count, count(*) - count(named) AS null_count,
       count(named) FILTER (known IS NULL) AS orphan_rows, count(DISTINCT named) FILTER (known IS NULL) AS orphan_keys
FROM (SELECT {fk.column} AS named FROM {fk.child.name})
LEFT JOIN (SELECT {fk.parent.key[0]} AS known FROM {fk.parent.name}) ON named = known
""" for fk in FOREIGN_KEYS)


def check_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and conflicting keys and missing dates in the roster and scoreboard feeds."""
    sandbox = Sandbox(spark, data_dir)
    return audits.find_feed_key_violations(
        sandbox.read(TEAM_FEED),
        sandbox.read(PLAYER_FEED),
        sandbox.read(SCOREBOARD_FEED),
    )


CHECK_FEED_KEYS_SQL = f"""
WITH {sql.HEADERS},
keyed AS (
    SELECT 'team_feed' AS feed, id::VARCHAR AS key_value, [abbreviation, full_name] AS loaded FROM team_feed
    UNION ALL SELECT 'player_feed', id::VARCHAR, [full_name] FROM player_feed
    UNION ALL SELECT 'scoreboard_feed', game_id,
        [game_date_est, home_team_id::VARCHAR, visitor_team_id::VARCHAR, game_status_text] FROM scoreboard_feed
)
SELECT feed, 'null_key' AS problem, '' AS key_value, count(*) AS row_count
FROM keyed WHERE keyed.key_value IS NULL GROUP BY feed
UNION ALL SELECT feed, if(count(DISTINCT loaded) = 1, 'repeated', 'conflicting'), key_value, count(*)
FROM keyed WHERE key_value IS NOT NULL GROUP BY feed, key_value HAVING count(*) > 1
UNION ALL SELECT 'scoreboard_feed', 'missing_date', game_id, count(*)
FROM headers WHERE game_id IS NOT NULL AND game_date IS NULL GROUP BY game_id
"""


def quarantine_boxscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unloadable box-score records, their rejection reason, and whether the game has another valid record."""
    sandbox = Sandbox(spark, data_dir)
    warehouse = sandbox.warehouse(GAMES, PLAYERS)
    unloadable = audit_boxscores(
        warehouse, sandbox.read(BOXSCORE_FEED), sandbox.read(SCOREBOARD_FEED)
    )
    return unloadable.drop("feed_date", "payload")


QUARANTINE_BOXSCORES_SQL = f"""
WITH {_VALIDATED_LINES_CTES},
verdicts AS (
    SELECT seq, records.game_id,
           coalesce(payload_fault, ['null_key', 'unknown_game', 'unknown_player'][min(fault)]) AS reason,
           count(line_no)::INT AS line_count, count(fault)::INT AS bad_lines
    FROM records LEFT JOIN checked USING (seq) GROUP BY seq, records.game_id, payload_fault
)
SELECT *, bool_or(reason IS NULL) OVER (PARTITION BY game_id) AS recovered FROM verdicts QUALIFY reason IS NOT NULL
"""


def unknown_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unknown players that block box scores from loading, and whether each is in the roster feed."""
    sandbox = Sandbox(spark, data_dir)
    lines = parse_distinct_lines(sandbox.read(BOXSCORE_FEED))
    return audits.find_unknown_players(
        lines, sandbox.read(PLAYERS), sandbox.read(PLAYER_FEED)
    )


UNKNOWN_PLAYERS_SQL = f"""
WITH {sql.LINES}
SELECT player_id, count(*) AS line_count, count(DISTINCT seq) AS record_count,
       count(DISTINCT record_game_id) AS game_count,
       min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date,
       player_id IN (SELECT id FROM player_feed WHERE id IS NOT NULL) AS in_roster_feed
FROM lines ANTI JOIN players USING (player_id) WHERE player_id IS NOT NULL GROUP BY player_id
"""


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stat lines per game that a full feed load would attempt, reject, insert and ignore."""
    sandbox = Sandbox(spark, data_dir)
    known_game_ids = get_known_game_ids(
        sandbox.read(GAMES), sandbox.read(SCOREBOARD_FEED)
    )
    validated = validate_lines(
        sandbox.read(BOXSCORE_FEED), known_game_ids, sandbox.read(PLAYERS)
    ).distinct()
    return audits.compute_load_counts(
        materialize(validated, "screened-lines"), sandbox.read(STATS)
    )


LOAD_COUNTS_SQL = f"""
WITH {_VALIDATED_LINES_CTES},
winners AS (
    SELECT seq, line_no, true AS won FROM checked ANTI JOIN player_game_stats USING (game_id, player_id)
    WHERE record_fault IS NULL QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY seq, line_no) = 1
)
SELECT records.game_id, count(DISTINCT seq) AS record_count, count(line_no) AS attempted,
       count(record_fault) AS rejected, count(won) AS inserted,
       count(line_no) FILTER (record_fault IS NULL AND won IS NULL) AS ignored
FROM records LEFT JOIN checked USING (seq) LEFT JOIN winners USING (seq, line_no) GROUP BY records.game_id
"""


def ingest_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed and loaded games for each day of the season to date, and flag the days that need a reload."""
    sandbox = Sandbox(spark, data_dir)
    scoreboard = sandbox.read(SCOREBOARD_FEED)
    games = sandbox.read(GAMES)
    stats = sandbox.read(STATS)
    return audits.build_ingest_calendar(scoreboard, games, stats, *SEASON_TO_DATE)


INGEST_CALENDAR_SQL = """
WITH calendar AS (SELECT DATE '2025-10-01' + day::INT AS feed_date FROM range(91) days(day))
SELECT feed_date, count(DISTINCT f.game_id) AS games_listed, count(DISTINCT g.game_id) AS games_stored,
       count(DISTINCT s.game_id) AS games_with_lines, games_with_lines < games_listed AS needs_reload
FROM calendar LEFT JOIN scoreboard_feed f USING (feed_date)
LEFT JOIN games g ON g.game_id = f.game_id LEFT JOIN player_game_stats s ON s.game_id = g.game_id
GROUP BY feed_date
"""


def stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored stat lines whose points or minutes differ from the latest box score."""
    sandbox = Sandbox(spark, data_dir)
    return audits.find_stat_corrections(
        parse_lines(sandbox.read(BOXSCORE_FEED)), sandbox.read(STATS)
    )


STAT_CORRECTIONS_SQL = f"""
WITH {sql.LINES},
newest AS (FROM lines QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY seq DESC, line_no) = 1)
SELECT game_id, player_id, seq, s.points AS stored_points, newest.points AS feed_points,
       CASE WHEN isfinite(s.minutes) THEN s.minutes END AS stored_minutes, newest.minutes AS feed_minutes
FROM newest JOIN player_game_stats s USING (game_id, player_id)
WHERE stored_points IS DISTINCT FROM feed_points
   OR coalesce(abs(stored_minutes - feed_minutes) > 0.001, stored_minutes IS DISTINCT FROM feed_minutes)
"""


def minutes_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the minutes formats in the box-score feed, counting the unparseable values for each."""
    return audits.profile_minutes_formats(
        parse_distinct_lines(Sandbox(spark, data_dir).read(BOXSCORE_FEED))
    )


MINUTES_FORMATS_SQL = f"""
WITH {sql.LINES}
SELECT minutes_type AS json_type, regexp_replace(minutes_text, '[0-9]+', '9', 'g') AS shape, count(*) AS line_count,
       count(*) - count(minutes) AS unreadable,
       count(*) FILTER (minutes IS NULL AND points > 0) AS unreadable_with_points,
       min(feed_date) AS first_feed_date, max(feed_date) AS last_feed_date
FROM lines GROUP BY minutes_type, shape
"""


def scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature rows without a valid prediction and predictions without features, per run date."""
    sandbox = Sandbox(spark, data_dir)
    return audits.compute_scoring_coverage(
        sandbox.read(FEATURES), sandbox.read(PREDICTIONS)
    )


SCORING_COVERAGE_SQL = f"""
SELECT as_of_date, count(f.game_id) AS feature_rows, count(p.game_id) AS prediction_rows,
       count(*) - prediction_rows AS never_scored,
       count(p.game_id) FILTER (len([x FOR x IN [{sql.INPUTS}] IF isfinite(x)]) = 10
                                AND isfinite(mu_pts) IS NOT TRUE) AS blank_but_scorable,
       count(*) - feature_rows AS without_features
FROM player_features_daily f FULL JOIN predictions_daily p USING (as_of_date, game_id, player_id) GROUP BY as_of_date
"""
