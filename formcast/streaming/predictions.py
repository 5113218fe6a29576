"""Streaming jobs that score, rank and settle predictions as their inputs arrive."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from formcast.model.bundle import ModelStore
from formcast.operators.backtests import outcome_columns
from formcast.operators.features import GAME_ORDER, game_log, timeline_from_log
from formcast.operators.forecasts import CONFIDENCE_THRESHOLDS
from formcast.operators.incremental import get_surrounding_history
from formcast.operators.keyed import KeyFilter, last_per_key
from formcast.operators.rankings import get_top_by_confidence, with_player_names
from formcast.operators.snapshots import with_game_date
from formcast.plans.scoring import score_rows
from formcast.schemas import (
    FEATURES,
    GAMES,
    LINE_KEY,
    LINE_KEY_TYPES,
    PLAYERS,
    PREDICTIONS,
    SNAPSHOT_KEY,
    SNAPSHOT_KEY_TYPES,
    STATS,
    TableSpec,
    double_columns,
)
from formcast.session import cached
from formcast.sources.warehouse import Warehouse
from formcast.streaming.runner import MicroBatch, Runner
from formcast.streaming.state import DeduplicationStore, LiveTable

LEADERBOARD_SIZE = 100
_LEADERBOARD_VALUE_COLUMNS = ("conf20", "p20", "mu_pts", "sigma_pts")
_HIT_EXPRS = {
    f"hit{points}": f"outcome_points >= {points}" for points in CONFIDENCE_THRESHOLDS
}

LIVE_LEADERBOARD = TableSpec(
    "live_leaderboard",
    {
        "as_of_date": "date",
        "board_rank": "int",
        **LINE_KEY_TYPES,
        "player_name": "string",
        **double_columns(*_LEADERBOARD_VALUE_COLUMNS),
    },
    key=("as_of_date", "board_rank"),
)
LEADERBOARD_CANDIDATES = TableSpec(
    "leaderboard_contenders",
    {
        **SNAPSHOT_KEY_TYPES,
        "created_ts": "timestamp_ntz",
        **double_columns(*_LEADERBOARD_VALUE_COLUMNS),
    },
    not_null=SNAPSHOT_KEY,
    partition="as_of_date",
    sorted_by=SNAPSHOT_KEY,
)
RESULT_LINES = TableSpec(
    "result_lines",
    {**LINE_KEY_TYPES, "game_date": "date", "points": "int"},
    key=LINE_KEY,
    sorted_by=("player_id", *GAME_ORDER),
)
TRACKED_PREDICTIONS = TableSpec(
    "tracked_predictions",
    {**SNAPSHOT_KEY_TYPES, "game_date": "date", **double_columns("mu_pts", "p20")},
    key=SNAPSHOT_KEY,
    sorted_by=LINE_KEY,
)
SETTLED_PREDICTIONS = TableSpec(
    "settled_predictions",
    {
        **SNAPSHOT_KEY_TYPES,
        "outcome_game_id": "string",
        "outcome_points": "int",
        **double_columns("mu_pts", "p20"),
        **dict.fromkeys(_HIT_EXPRS, "boolean"),
    },
    key=SNAPSHOT_KEY,
)


def stream_scoring(
    runner: Runner, warehouse: Warehouse, models: ModelStore, version: str
) -> StreamingQuery:
    """Score incoming feature rows and upsert each prediction under its row's date, with the write timestamp.

    For duplicate keys, the row from the most recently landed file is kept, both within and across batches.
    """
    bundle = models.load(version)

    def score_batch(batch: MicroBatch) -> None:
        incoming_df = batch.lines(FEATURES).select(*FEATURES.columns, "landed_ts")
        latest_df = last_per_key(
            incoming_df, SNAPSHOT_KEY, ["landed_ts", *FEATURES.values]
        )
        score_rows(warehouse, latest_df, bundle, datetime.now(UTC))
        warehouse.table(PREDICTIONS).merge_folders()

    return runner.start([FEATURES], score_batch)


def stream_leaderboard(
    runner: Runner, warehouse: Warehouse, size: int = LEADERBOARD_SIZE
) -> StreamingQuery:
    """Maintain each day's top ``size`` predictions by confidence, keeping the latest ``created_ts`` per key.

    Each batch is ranked against the stored leaderboard. A date is only reranked from all of its predictions when
    the batch repeats a key on the leaderboard, since a previously excluded row may then qualify.
    """
    leaderboard_table = warehouse.table(LIVE_LEADERBOARD)
    candidates_table = warehouse.table(LEADERBOARD_CANDIDATES)
    join_keys = list(SNAPSHOT_KEY)
    leaderboard_table.create()

    def get_latest_predictions(df: DataFrame) -> DataFrame:
        return last_per_key(
            df, join_keys, ["created_ts", *_LEADERBOARD_VALUE_COLUMNS]
        ).select(*join_keys, *_LEADERBOARD_VALUE_COLUMNS)

    def update_leaderboard(batch: MicroBatch) -> None:
        incoming_df = batch.rows(PREDICTIONS)
        leaderboard_df = leaderboard_table.read()
        candidates_table.merge_folders()
        candidates_table.append(incoming_df)
        candidates_df = KeyFilter(incoming_df, "as_of_date").narrow(
            candidates_table.read()
        )
        matched_df = (
            KeyFilter(incoming_df, "game_id")
            .narrow(candidates_df)
            .join(incoming_df, join_keys, "left_semi")
        )
        rerank_df = KeyFilter(
            incoming_df.join(leaderboard_df, join_keys, "left_semi"), "as_of_date"
        ).narrow(candidates_df)
        unchanged_df = leaderboard_df.join(
            incoming_df, join_keys, "left_anti"
        ).withColumn("created_ts", lit(None).cast("timestamp_ntz"))
        combined_df = matched_df.unionByName(rerank_df).unionByName(
            unchanged_df.select(*LEADERBOARD_CANDIDATES.columns)
        )
        with cached(
            get_top_by_confidence(get_latest_predictions(combined_df), size)
        ) as top_df:
            leaderboard_table.replace(
                with_player_names(
                    top_df,
                    KeyFilter(top_df, "player_id").narrow(warehouse.read(PLAYERS)),
                )
            )

    return runner.start([PREDICTIONS], update_leaderboard)


def stream_settlements(runner: Runner, warehouse: Warehouse) -> StreamingQuery:
    """Join each prediction to the player's next stat line as both arrive.

    A late line dated between the two updates the settlement, or deletes it if that line's points are null.
    """
    result_store = DeduplicationStore(warehouse, RESULT_LINES)
    prediction_store = DeduplicationStore(warehouse, TRACKED_PREDICTIONS)
    settlements_table = LiveTable(warehouse, SETTLED_PREDICTIONS).create()

    def build_outcome_columns(window: WindowSpec) -> dict[str, Column]:
        return outcome_columns(window) | {
            "outcome_changed": F.max("is_new").over(window.rowsBetween(0, 1))
        }

    def settle_batch(batch: MicroBatch) -> None:
        stats_df = batch.rows(STATS)
        predictions_df = batch.rows(PREDICTIONS)
        game_filter = KeyFilter(
            stats_df.unionByName(predictions_df, allowMissingColumns=True), "game_id"
        )
        games_df = game_filter.narrow(warehouse.read(GAMES))
        lines_df = result_store.add(
            game_log(stats_df, games_df), batch.label, KeyFilter(games_df, "game_date")
        )
        tracked_df = prediction_store.add(
            with_game_date(predictions_df, games_df), batch.label, game_filter
        )
        new_df = lines_df.unionByName(tracked_df, allowMissingColumns=True).filter(
            "is_new"
        )
        with cached(get_surrounding_history(lines_df, new_df)) as history_df:
            outcomes_df = (
                timeline_from_log(history_df)
                .with_window(build_outcome_columns, after=1)
                .drop("is_new", "game_date")
            )
            changes_df = (
                KeyFilter(history_df, "game_id")
                .narrow(tracked_df)
                .join(outcomes_df.hint("merge"), list(LINE_KEY))
                .filter("is_new OR outcome_changed")
                .withColumns({name: F.expr(expr) for name, expr in _HIT_EXPRS.items()})
            )
            settlements_table.apply(
                changes_df, batch.label, keep="outcome_points IS NOT NULL"
            )

    return runner.start([PREDICTIONS, STATS], settle_batch)
