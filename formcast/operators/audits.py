"""Data quality reports for the feeds and the warehouse, and dry-run reports for loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, regexp_replace

from formcast.functions.numeric import all_finite, finite_or_null
from formcast.functions.parsing import parse_leading_date
from formcast.operators.boxscores import get_earliest_lines, get_rejected_records
from formcast.operators.feeds import build_date_spine
from formcast.operators.keyed import (
    prepare_lookup_join,
    last_per_key,
    summarize_keys,
    union_all,
)
from formcast.schemas import (
    FOREIGN_KEYS,
    INPUTS,
    LINE_KEY,
    PLAYER_FEED,
    SCOREBOARD_FEED,
    SNAPSHOT_KEY,
    TEAM_FEED,
    ForeignKey,
    TableSpec,
)

# Minutes values within this tolerance are treated as equal, to allow for rounding differences.
MINUTES_TOLERANCE = 0.001


def _find_key_violations(
    df: DataFrame,
    feed: TableSpec,
    key: str,
    value_cols: Sequence[str],
    is_undated: Column,
) -> DataFrame:
    key_summary_df = summarize_keys(
        df, key, value_cols, count_if(is_undated).alias("undated")
    )
    key_violation_sql = f"""
        CASE WHEN {key} IS NULL THEN 'null_key' WHEN NOT agree THEN 'conflicting' WHEN row_count > 1 THEN 'repeated' END
    """
    date_violation_sql = (
        f"CASE WHEN {key} IS NOT NULL AND undated > 0 THEN 'missing_date' END"
    )
    violations_df = key_summary_df.selectExpr(
        f"'{feed.name}' AS feed",
        f"coalesce(string({key}), '') AS key_value",
        f"stack(2, {key_violation_sql}, row_count, {date_violation_sql}, undated) AS (problem, row_count)",
    )
    return violations_df.filter("problem IS NOT NULL").select(
        "feed", "problem", "key_value", "row_count"
    )


def find_feed_key_violations(
    team_feed_df: DataFrame, player_feed_df: DataFrame, scoreboard_df: DataFrame
) -> DataFrame:
    """Find null, duplicate and conflicting keys in the feeds, and games without a valid date."""
    game_cols = ["game_date_est", "home_team_id", "visitor_team_id", "game_status_text"]
    return union_all(
        [
            _find_key_violations(
                team_feed_df, TEAM_FEED, "id", ["abbreviation", "full_name"], lit(False)
            ),
            _find_key_violations(
                player_feed_df, PLAYER_FEED, "id", ["full_name"], lit(False)
            ),
            _find_key_violations(
                scoreboard_df,
                SCOREBOARD_FEED,
                "game_id",
                game_cols,
                parse_leading_date("game_date_est").isNull(),
            ),
        ]
    )


def find_unloadable_records(
    records_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    """Return rejected records, flagged as ``recovered`` if another fetch of the same game passes validation."""
    loadable_df = validated_df.filter("record_fault IS NULL").selectExpr(
        "record_game_id AS game_id", "true AS recovered"
    )
    rejected_df = get_rejected_records(records_df, validated_df)
    return rejected_df.join(
        prepare_lookup_join(loadable_df.distinct()), "game_id", "left"
    ).fillna({"recovered": False})


def find_unknown_players(
    lines_df: DataFrame, players_df: DataFrame, player_feed_df: DataFrame
) -> DataFrame:
    """Find players who have stat lines but are missing from the players table, and flag those in the roster feed."""
    unknown_players_df = (
        lines_df.filter("player_id IS NOT NULL")
        .join(players_df, "player_id", "left_anti")
        # Reusing the join's partitioning for the aggregation would prevent AQE from splitting a skewed player_id.
        .repartition("player_id", "seq")
        .groupBy("player_id", "seq", "record_game_id", "feed_date")
        .agg(expr("count(*) AS lines"))
        .groupBy("player_id")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("count(*) AS record_count"),
            expr("count(DISTINCT record_game_id) AS game_count"),
            expr("min(feed_date) AS first_feed_date"),
            expr("max(feed_date) AS last_feed_date"),
        )
    )
    feed_players_df = player_feed_df.selectExpr(
        "id AS player_id", "true AS in_roster_feed"
    ).distinct()
    return unknown_players_df.join(feed_players_df, "player_id", "left").fillna(
        {"in_roster_feed": False}
    )


def compute_load_counts(validated_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Count the stat lines a strict load would attempt, reject, insert and ignore for each fetched game."""
    totals_df = validated_df.groupBy("record_game_id").agg(
        expr("count_if(coalesce(line_no, 1) = 1) AS record_count"),
        expr("count(line_no) AS attempted"),
        expr("count(line_no) FILTER (WHERE record_fault IS NOT NULL) AS rejected"),
    )
    insert_counts_df = (
        get_earliest_lines(
            validated_df.filter("record_fault IS NULL"), "record_game_id"
        )
        .join(stats_df, list(LINE_KEY), "left_anti")
        .groupBy("record_game_id")
        .agg(expr("count(*) AS inserted"))
    )
    return (
        totals_df.join(insert_counts_df, "record_game_id", "left")
        .fillna({"inserted": 0})
        .withColumn("ignored", expr("attempted - rejected - inserted"))
        .withColumnRenamed("record_game_id", "game_id")
    )


def build_ingest_calendar(
    scoreboard_df: DataFrame,
    games_df: DataFrame,
    stats_df: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Count the games listed, stored and with stat lines for each date in the range, and flag dates to reload."""
    in_range = col("feed_date").between(start, end) & col("game_id").isNotNull()
    listed_games_df = (
        scoreboard_df.filter(in_range).select("feed_date", "game_id").distinct()
    )
    daily_counts_df = (
        listed_games_df.join(
            games_df.selectExpr("game_id", "true AS is_stored"), "game_id", "left"
        )
        .join(
            stats_df.selectExpr("game_id", "true AS has_lines").distinct(),
            "game_id",
            "left",
        )
        .groupBy("feed_date")
        .agg(
            expr("count(*) AS games_listed"),
            expr("count_if(is_stored) AS games_stored"),
            expr("count_if(is_stored AND has_lines) AS games_with_lines"),
        )
    )
    calendar_df = build_date_spine(
        scoreboard_df.sparkSession, start, end, "feed_date"
    ).join(daily_counts_df, "feed_date", "left")
    return calendar_df.fillna(0).withColumn(
        "needs_reload", expr("games_with_lines < games_listed")
    )


def find_stat_corrections(lines_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Find stored stat lines that differ from the latest fetch. Loads are first-write-wins and never apply corrections."""
    fetched_df = lines_df.selectExpr(
        *LINE_KEY,
        "seq",
        "-line_no AS precedence",
        "points AS feed_points",
        "minutes AS feed_minutes",
    )
    stored_df = stats_df.select(
        *LINE_KEY,
        col("points").alias("stored_points"),
        finite_or_null("minutes").alias("stored_minutes"),
    )
    has_changed = f"""
        stored_points IS DISTINCT FROM feed_points
        OR (stored_minutes IS NULL) != (feed_minutes IS NULL)
        OR abs(stored_minutes - feed_minutes) > {MINUTES_TOLERANCE}D
    """
    return (
        last_per_key(fetched_df, LINE_KEY, ["seq", "precedence"])
        .join(stored_df, list(LINE_KEY))
        .filter(has_changed)
        .select(
            *LINE_KEY,
            "seq",
            "stored_points",
            "feed_points",
            "stored_minutes",
            "feed_minutes",
        )
    )


def profile_minutes_formats(lines_df: DataFrame) -> DataFrame:
    """Profile the formats of the feed's minutes field and count the unparseable values in each.

    Unparseable minutes silently load as null, so this report is where format drift shows up. Stat lines are grouped
    by the JSON type of their minutes, and strings also by ``shape``: the text with each run of digits replaced by 9.
    """
    format_pattern = regexp_replace("minutes_text", "[0-9]+", "9").alias("shape")
    return lines_df.groupBy(col("minutes_type").alias("json_type"), format_pattern).agg(
        expr("count(*) AS line_count"),
        expr("count_if(minutes IS NULL) AS unreadable"),
        expr("count_if(minutes IS NULL AND points > 0) AS unreadable_with_points"),
        expr("min(feed_date) AS first_feed_date"),
        expr("max(feed_date) AS last_feed_date"),
    )


def compute_scoring_coverage(
    features_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Reconcile features with predictions per run date to identify dates that need rescoring."""
    inputs_df = features_df.select(
        *SNAPSHOT_KEY, coalesce(all_finite(INPUTS), lit(False)).alias("scorable")
    )
    outputs_df = predictions_df.select(
        *SNAPSHOT_KEY, finite_or_null("mu_pts").isNotNull().alias("scored")
    )
    grouped_by_date = inputs_df.join(outputs_df, list(SNAPSHOT_KEY), "full").groupBy(
        "as_of_date"
    )
    return grouped_by_date.agg(
        expr("count(scorable) AS feature_rows"),
        expr("count(scored) AS prediction_rows"),
        expr("count_if(scored IS NULL) AS never_scored"),
        expr("count_if(scorable AND NOT scored) AS blank_but_scorable"),
        expr("count_if(scorable IS NULL) AS without_features"),
    )


def _foreign_key_label_exprs(fk: ForeignKey) -> list[str]:
    return [
        f"'{fk.child.name}' AS child_table",
        f"'{fk.column}' AS child_column",
        f"'{fk.parent.name}' AS parent_table",
    ]


def find_orphan_rows(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the key (as JSON) and unmatched value of each row that references an unknown game, player or team."""

    def find_fk_violations(fk: ForeignKey) -> DataFrame:
        parent_keys_df = tables[fk.parent].selectExpr(
            f"{fk.parent.key[0]} AS {fk.column}"
        )
        return (
            tables[fk.child]
            .filter(f"{fk.column} IS NOT NULL")
            .join(parent_keys_df, fk.column, "left_anti")
            .selectExpr(
                *_foreign_key_label_exprs(fk),
                f"to_json(struct({', '.join(fk.child.key)})) AS row_key",
                f"string({fk.column}) AS missing_value",
            )
        )

    return union_all(find_fk_violations(fk) for fk in FOREIGN_KEYS)


def summarize_orphans(
    tables: Mapping[TableSpec, DataFrame], orphans_df: DataFrame
) -> DataFrame:
    """Count rows, nulls, orphan rows and distinct orphan keys for every foreign key, even those without violations."""

    def count_rows_and_nulls(child: TableSpec) -> DataFrame:
        counts_sql = ", ".join(
            f"struct({', '.join(_foreign_key_label_exprs(fk))}, count(*) AS row_count, count_if({fk.column} IS NULL) AS null_count)"
            for fk in FOREIGN_KEYS
            if fk.child is child
        )
        return (
            tables[child]
            .selectExpr(f"array({counts_sql}) AS links")
            .selectExpr("inline(links)")
        )

    join_keys = ["child_table", "child_column"]
    orphan_counts_df = orphans_df.groupBy(*join_keys).agg(
        expr("count(*) AS orphan_rows"),
        expr("count(DISTINCT missing_value) AS orphan_keys"),
    )
    child_tables = dict.fromkeys(fk.child for fk in FOREIGN_KEYS)
    return (
        union_all(count_rows_and_nulls(child) for child in child_tables)
        .join(orphan_counts_df, join_keys, "left")
        .fillna(0)
    )
