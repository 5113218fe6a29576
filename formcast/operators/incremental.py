"""Compute features incrementally from minimal history: rows affected by new stat lines, and each player's latest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, first, struct, when

from formcast.operators.features import (
    GAME_ORDER,
    HAS_HISTORY,
    HISTORY_LINES,
    get_latest_lines,
    build_pregame_features,
    timeline_from_log,
    trailing_inputs,
)
from formcast.operators.keyed import (
    MAX_BROADCAST_KEYS,
    KeyFilter,
    prepare_dimension_join,
    prepare_lookup_join,
    last_per_key,
    top_per_key,
)
from formcast.schemas import INPUT_TYPES, TableSpec

RECENT_LINES = 2 * HISTORY_LINES

_GAME_TYPES = {"game_id": "string", "game_date": "date"}
_FEATURE_ROW = TableSpec("feature_row", {**_GAME_TYPES, **INPUT_TYPES})
RECENT_LINE = TableSpec(
    "recent_line",
    {**_GAME_TYPES, "home_flag": "int", "minutes": "double", "points": "int"},
)
RECENT_HISTORY = TableSpec(
    "recent_history",
    {
        "player_id": "bigint",
        "lines": f"array<struct<{RECENT_LINE.ddl}>>",
        "latest": f"struct<{_FEATURE_ROW.ddl}>",
    },
    key=("player_id",),
)


def get_surrounding_history(log: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Filter the game log to the rows that ``new_lines`` can affect or depend on.

    For each player in ``new_lines``, keep the rows from the first new date to the last, plus ten on either side.
    If there are too many players to broadcast, this requires shuffling the log. In that case, trimming is skipped
    when the new stat lines are dense enough for their windows to cover the whole log anyway.
    """
    dated_lines = new_lines.filter("game_date IS NOT NULL")
    date_ranges = dated_lines.groupBy("player_id").agg(
        F.min("game_date").alias("first"), F.max("game_date").alias("last")
    )
    player_filter = KeyFilter(dated_lines, "player_id")
    filtered_log = player_filter.narrow(log)
    exceeds_broadcast_limit = player_filter.count > MAX_BROADCAST_KEYS
    if (
        exceeds_broadcast_limit
        and dated_lines.count() * HISTORY_LINES >= filtered_log.count()
    ):
        return filtered_log.filter("game_date IS NOT NULL").select(*log.columns)
    # Without a join hint, Spark would broadcast a highly compressed log of a million rows.
    player_log = filtered_log.join(
        prepare_lookup_join(date_ranges).hint(
            "shuffle_hash" if exceeds_broadcast_limit else "broadcast"
        ),
        "player_id",
    )
    tagged_log = player_log.withColumn(
        "side", expr("int(game_date > last) - int(game_date < first)")
    )
    nearest_first = [when(col("side") < 0, struct(*GAME_ORDER)).desc(), *GAME_ORDER]
    context_lines = top_per_key(
        tagged_log.filter("side != 0"),
        ["player_id", "side"],
        nearest_first,
        HISTORY_LINES,
        "distance",
    )
    return (
        tagged_log.filter("side = 0")
        .select(*log.columns)
        .union(context_lines.select(*log.columns))
    )


def compute_affected_features(log: DataFrame) -> DataFrame:
    """Compute features for rows that are flagged ``is_new`` or have a flagged row among the preceding ten."""

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return trailing_inputs(window) | {
            "affected": F.max("is_new").over(window.rowsBetween(-HISTORY_LINES, 0))
        }

    return (
        timeline_from_log(log)
        .with_window(build_columns, before=HISTORY_LINES)
        .filter("affected")
        .drop("affected")
    )


def build_recent_history(log: DataFrame) -> DataFrame:
    """Return each player's last twenty ``lines`` and the ``latest`` feature row computable from them alone, if any."""
    window = Window.partitionBy("player_id").orderBy(*GAME_ORDER)
    recent_lines = get_latest_lines(log, count=RECENT_LINES)
    features = recent_lines.withColumns(
        trailing_inputs(window) | {"lines_kept": first("recency").over(window)}
    )
    has_complete_lookback = (
        f"(lines_kept < {RECENT_LINES} OR recency + {HISTORY_LINES} <= {RECENT_LINES})"
    )
    feature_row = f"struct({', '.join(_FEATURE_ROW.columns)})"
    return features.groupBy("player_id").agg(
        collect_list(struct(*RECENT_LINE.columns)).alias("lines"),
        expr(
            f"min_by({feature_row}, recency) FILTER (WHERE {has_complete_lookback} AND {HAS_HISTORY}) AS latest"
        ),
    )


def get_current_features(recent_history: DataFrame, log: DataFrame) -> DataFrame:
    """Return the latest feature row for each player in the stored ``recent_history``, or nulls if they have none.

    Falls back to the full ``log`` only for players who missed so many games that their latest feature row
    cannot be computed from the recent history.
    """
    needs_full_history = f"latest IS NULL AND size(lines) = {RECENT_LINES}"
    resolved = recent_history.filter(f"NOT ({needs_full_history})").select(
        "player_id", "latest.*"
    )
    unresolved = recent_history.filter(needs_full_history).select("player_id")
    player_filter = KeyFilter(unresolved, "player_id")
    if player_filter.is_empty:
        return resolved
    player_log = player_filter.narrow(log).join(
        prepare_dimension_join(prepare_lookup_join(unresolved), player_filter.count),
        "player_id",
        "left_semi",
    )
    features = (
        build_pregame_features(timeline_from_log(player_log))
        .filter(HAS_HISTORY)
        .select(*resolved.columns)
    )
    return resolved.unionByName(
        unresolved.join(
            last_per_key(features, ["player_id"], GAME_ORDER), "player_id", "left"
        )
    )
