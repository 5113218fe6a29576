"""Incremental updates of player form and features from stat lines that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, struct
from pyspark.sql.streaming import StreamingQuery

from formcast.operators.features import (
    GAME_ORDER,
    HAS_HISTORY,
    ROLLING_INPUTS,
    game_log,
)
from formcast.operators.form import compute_current_form
from formcast.operators.incremental import (
    RECENT_LINE,
    compute_affected_features,
    get_surrounding_history,
)
from formcast.operators.keyed import KeyFilter
from formcast.schemas import (
    GAMES,
    INPUT_TYPES,
    LINE_KEY,
    LINE_KEY_TYPES,
    STATS,
    TableSpec,
    double_columns,
)
from formcast.session import cached, size_tasks_for_rows
from formcast.sources.warehouse import Warehouse
from formcast.streaming.runner import MicroBatch, Runner
from formcast.streaming.state import DeduplicationStore, LiveTable

CURRENT_FORM = TableSpec(
    "current_form",
    {
        "player_id": "bigint",
        "line_count": "bigint",
        "last_game_id": "string",
        "last_game_date": "date",
        **double_columns("last_game_pts", "last_game_min", *ROLLING_INPUTS),
        "recent_lines": f"array<struct<{RECENT_LINE.ddl}>>",
    },
    key=("player_id",),
)
FORM_LINES = TableSpec(
    "form_lines",
    {"player_id": "bigint", **RECENT_LINE.types},
    key=LINE_KEY,
    sorted_by=GAME_ORDER,
)
FEATURE_LINES = TableSpec(
    "feature_lines",
    {"player_id": "bigint", **RECENT_LINE.types, "opponent_team_id": "bigint"},
    key=LINE_KEY,
    sorted_by=("player_id", *GAME_ORDER),
)
LIVE_FEATURES = TableSpec(
    "live_features",
    {**LINE_KEY_TYPES, "opponent_team_id": "bigint", **INPUT_TYPES},
    key=LINE_KEY,
)


def stream_player_form(runner: Runner, warehouse: Warehouse) -> StreamingQuery:
    """Incrementally update each player's form, ignoring duplicate stat lines.

    Each player's row stores their last ten lines, which is enough to merge in a new or late-arriving line.
    Deduplication only scans the batch's game dates, so the cost of a batch does not grow with the length of a
    player's history.
    """
    dedup_store = DeduplicationStore(warehouse, FORM_LINES)
    form_table = LiveTable(warehouse, CURRENT_FORM).create()

    def merge_batch(batch: MicroBatch) -> None:
        if form_table.has_applied(batch.label):
            return
        new_df = (
            _ingest_batch(batch, warehouse, dedup_store).filter("is_new").drop("is_new")
        )
        with (
            cached(
                new_df.groupBy("player_id").agg(count("*").alias("new_lines"))
            ) as players_df,
            cached(
                players_df.join(
                    form_table.read(KeyFilter(players_df, "player_id")),
                    "player_id",
                    "left",
                )
            ) as state_df,
        ):
            counts_df = state_df.selectExpr(
                "player_id", "new_lines + coalesce(line_count, 0) AS line_count"
            )
            lines_df = new_df.unionByName(
                state_df.selectExpr("player_id", "inline(recent_lines)")
            )
            recent_lines = collect_list(struct(*RECENT_LINE.columns)).alias(
                "recent_lines"
            )
            form_table.apply(
                compute_current_form(lines_df, recent_lines).join(
                    counts_df, "player_id"
                ),
                batch.label,
            )

    return runner.start([STATS], merge_batch)


def stream_features(runner: Runner, warehouse: Warehouse) -> StreamingQuery:
    """Maintain a feature row per stat line. A late line updates, inserts or deletes the rows of the next ten lines."""
    dedup_store = DeduplicationStore(warehouse, FEATURE_LINES)
    features_table = LiveTable(warehouse, LIVE_FEATURES).create()

    def update_features(batch: MicroBatch) -> None:
        with size_tasks_for_rows(batch.tagged.sparkSession, batch.tagged.count()):
            game_log_df = _ingest_batch(batch, warehouse, dedup_store)
        with (
            size_tasks_for_rows(game_log_df.sparkSession, game_log_df.count()),
            cached(
                get_surrounding_history(game_log_df, game_log_df.filter("is_new"))
            ) as history_df,
        ):
            features_table.apply(
                compute_affected_features(history_df), batch.label, keep=HAS_HISTORY
            )

    return runner.start([STATS], update_features)


def _ingest_batch(
    batch: MicroBatch, warehouse: Warehouse, dedup_store: DeduplicationStore
) -> DataFrame:
    """Add the batch's stat lines to the store. Game dates never change, so deduplication only checks its dates."""
    stats_df = batch.rows(STATS)
    with cached(
        KeyFilter(stats_df, "game_id").narrow(warehouse.read(GAMES))
    ) as games_df:
        return dedup_store.add(
            game_log(stats_df, games_df), batch.label, KeyFilter(games_df, "game_date")
        )
