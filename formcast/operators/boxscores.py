"""Parse raw box-score records into typed player stat lines and validate them for loading.

A record is one fetch of one game. Its payload should be a JSON array with an object for each player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    min_by,
)

from formcast.functions.numeric import finite_or_null
from formcast.functions.parsing import (
    parse_duration_minutes,
    json_integer,
    json_text,
    json_type,
)
from formcast.operators.keyed import prepare_dimension_join, first_per_key
from formcast.schemas import LINE_KEY, STATS

RECORD_COLUMNS = ("seq", "feed_date", "game_id", "payload")

# An estimate based on two full rosters. Only used to size partitions before any payload has been parsed.
LINES_PER_GAME = 30

# Payload-level and line-level error codes. A record is rejected with the first one that applies.
PAYLOAD_ERRORS = ("fetch_failed", "malformed", "empty")
LINE_ERRORS = ("null_key", "unknown_game", "unknown_player")

# Fields are read as variants, which preserve their JSON type, so a type mismatch affects only that field.
_LINE_SCHEMA = "struct<gameId: variant, personId: variant, teamId: variant, minutes: variant, points: variant>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def deduplicate_records(feed_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by ``seq``. Partial aggregation drops duplicates before the shuffle."""
    return feed_df.select(*RECORD_COLUMNS).dropDuplicates(["seq"])


def parse_payloads(records_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with a ``lines`` array and ``payload_fault``, which is null if there are lines to load."""
    # ``from_json`` accepts a single object as an array and ignores text after the closing bracket. To require
    # exactly one array, wrap the payload in an outer array and append its hash as a sentinel it cannot forge.
    wrapped_json = expr(
        """concat('[', payload, ',[{"personId":', xxhash64(payload), '}]]')"""
    )
    parsed_json = from_json(
        wrapped_json, f"array<array<{_LINE_SCHEMA}>>", _STRICT_JSON_OPTIONS
    )
    has_valid_sentinel = "size(framed) = 2 AND try_cast(get(framed[1], 0).personId AS BIGINT) <=> xxhash64(payload)"
    lines_sql = f"if({has_valid_sentinel} AND forall(framed[0], x -> x IS NOT NULL), framed[0], NULL)"
    payload_error_sql = """
        CASE WHEN payload IS NULL THEN 'fetch_failed'
             WHEN lines IS NULL THEN 'malformed'
             WHEN size(lines) = 0 THEN 'empty' END
    """
    return (
        records_df.withColumn("framed", parsed_json)
        .withColumn("lines", expr(lines_sql))
        .withColumn("payload_fault", expr(payload_error_sql))
        .drop("framed", "payload")
    )


def explode_lines_with_errors(records_df: DataFrame) -> DataFrame:
    """Return one row per stat line. A record with no lines yields one row with ``payload_fault`` and a null ``line_no``."""
    exploded_df = parse_payloads(records_df).selectExpr(
        "seq",
        "feed_date",
        "game_id AS record_game_id",
        "payload_fault",
        "posexplode_outer(lines) AS (place, line)",
    )
    typed_df = exploded_df.withColumns(
        {
            "line_no": expr("place + 1"),
            "game_id": json_text("line.gameId"),
            "player_id": json_integer("line.personId", "bigint"),
            "team_id": json_integer("line.teamId", "bigint"),
            # A JSON number casts to a decimal string, so numbers and strings share the same parsing logic.
            "minutes": expr("try_cast(line.minutes AS STRING)"),
            "minutes_type": json_type("line.minutes"),
            "minutes_text": json_text("line.minutes"),
            "points": json_integer("line.points", "int"),
        }
    ).drop("place", "line")
    return typed_df.withColumn("minutes", parse_duration_minutes("minutes")).withColumn(
        "minutes", finite_or_null("minutes")
    )


def parse_lines(records_df: DataFrame) -> DataFrame:
    """Return typed stat lines, each with its position in the payload and the JSON type and raw text of its minutes."""
    return (
        explode_lines_with_errors(records_df)
        .filter("line_no IS NOT NULL")
        .drop("payload_fault")
    )


def parse_distinct_lines(feed_df: DataFrame) -> DataFrame:
    """Run ``parse_lines`` and deduplicate redelivered records. Parsing first avoids shuffling the payloads."""
    return parse_lines(feed_df).dropDuplicates(["seq", "line_no"])


def validate_lines(
    records_df: DataFrame, games_df: DataFrame, players_df: DataFrame
) -> DataFrame:
    """Parse deduplicated records and validate every stat line against the known games and players.

    ``line_fault`` holds the line-level error, and ``record_fault`` the reason the whole record is rejected.
    A record without lines appears once, with a null ``line_no``. Each window partition covers a single payload,
    and AQE handles skewed game or player keys in either join.
    """
    line_error_sql = """
        CASE WHEN line_no IS NULL THEN NULL
             WHEN game_id IS NULL OR player_id IS NULL THEN 'null_key'
             WHEN game_known IS NULL THEN 'unknown_game'
             WHEN player_known IS NULL THEN 'unknown_player' END
    """
    precedence = array_position(lit(list(LINE_ERRORS)), col("line_fault"))
    first_error = min_by("line_fault", precedence).over(Window.partitionBy("seq"))
    return (
        explode_lines_with_errors(records_df)
        .join(
            prepare_dimension_join(games_df).selectExpr(
                "game_id", "true AS game_known"
            ),
            "game_id",
            "left",
        )
        .join(
            prepare_dimension_join(players_df).selectExpr(
                "player_id", "true AS player_known"
            ),
            "player_id",
            "left",
        )
        .withColumn("line_fault", expr(line_error_sql))
        .withColumn("record_fault", coalesce("payload_fault", first_error))
        .drop(
            "game_known",
            "player_known",
            "payload_fault",
            "minutes_type",
            "minutes_text",
        )
    )


def get_earliest_lines(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the earliest stat line for each game and player, ordered by ``seq`` and then ``line_no``."""
    return first_per_key(
        lines_df.select(*STATS.columns, "seq", "line_no", *passthrough_cols),
        LINE_KEY,
        ["seq", "line_no"],
    )


def summarize_record_validation(validated_df: DataFrame) -> DataFrame:
    """Return one row per record with its rejection ``reason`` (null if valid), line counts and one unknown game ID, if any."""
    return validated_df.groupBy(
        "seq", "record_game_id", col("record_fault").alias("reason")
    ).agg(
        expr("int(count(line_no)) AS line_count"),
        expr("int(count(line_fault)) AS bad_lines"),
        expr(
            "min(game_id) FILTER (WHERE line_fault = 'unknown_game') AS awaited_game_id"
        ),
    )


def get_rejected_records(records_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, each with its payload and validation summary."""
    return records_df.join(
        summarize_record_validation(validated_df.filter("record_fault IS NOT NULL")),
        "seq",
    ).drop("record_game_id")
