"""Read and compare the daily snapshots of the feature and prediction tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from formcast.operators.features import GAME_ORDER
from formcast.operators.keyed import prepare_dimension_join, last_per_key
from formcast.schemas import FEATURES, LINE_KEY


def get_snapshot(table: DataFrame, as_of_date: date) -> DataFrame:
    """Return the rows for one run date. On a warehouse table, this reads only that date's partition."""
    return table.filter(col("as_of_date") == as_of_date)


def expand_to_snapshots(features: DataFrame, start: date, end: date) -> DataFrame:
    """Repeat each feature row for every run date from ``start`` through ``end`` that is on or after its game date."""
    first_snapshot_date = greatest("game_date", lit(start))
    if start == end:
        return features.filter(first_snapshot_date <= end).withColumn(
            "as_of_date", lit(end)
        )
    return features.withColumn(
        "as_of_date",
        explode(
            when(first_snapshot_date <= end, sequence(first_snapshot_date, lit(end)))
        ),
    )


def with_game_date(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Add each row's ``game_date``, or null if the game is not in ``games``."""
    return rows.join(
        prepare_dimension_join(games.select("game_id", "game_date")), "game_id", "left"
    )


def latest_per_player(features: DataFrame, games: DataFrame) -> DataFrame:
    """Return each player's row for the latest game in their latest snapshot. Unknown games sort as oldest.

    Each column is aggregated separately from the same row, so column pruning avoids reading or shuffling
    unused columns.
    """
    sort_key = struct("as_of_date", *GAME_ORDER)
    value_aggs = [
        max_by(name, sort_key).alias(name)
        for name in features.columns
        if name not in FEATURES.key
    ]
    latest = (
        with_game_date(features, games)
        .groupBy("player_id")
        .agg(F.max(sort_key).alias("place"), *value_aggs)
    )
    return latest.select("*", "place.as_of_date", "place.game_id").select(
        *features.columns
    )


def latest_per_line(features: DataFrame) -> DataFrame:
    """Deduplicate by game and player, keeping the row with the latest ``as_of_date``."""
    return last_per_key(features, LINE_KEY, ["as_of_date"]).select(*features.columns)


def snapshot_changes(features: DataFrame, old_date: date, new_date: date) -> DataFrame:
    """Return the keys added, removed or changed between two snapshots, with the names of the changed columns."""
    value_struct = struct(*FEATURES.values)
    old = get_snapshot(features, old_date).select(*LINE_KEY, value_struct.alias("old"))
    new = get_snapshot(features, new_date).select(*LINE_KEY, value_struct.alias("new"))
    changed_cols_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in FEATURES.values
    )
    diff = old.join(new, list(LINE_KEY), "full").selectExpr(
        *LINE_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_cols_sql})) AS changed_columns",
    )
    return diff.filter("changed_columns IS DISTINCT FROM ''")
