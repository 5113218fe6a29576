"""Streaming ingestion and health monitoring for the game feeds."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from formcast.operators.boxscores import (
    deduplicate_records,
    get_earliest_lines,
    parse_payloads,
    get_rejected_records,
    validate_lines,
)
from formcast.operators.feeds import get_scoreboard_game_ids
from formcast.operators.keyed import (
    KeyFilter,
    prepare_dimension_join,
    prepare_lookup_join,
)
from formcast.plans.ingest import load_games
from formcast.plans.intake import quarantine_corrupt_lines
from formcast.schemas import (
    BOXSCORE_FEED,
    GAME_FEEDS,
    GAMES,
    LINE_KEY,
    LINE_KEY_TYPES,
    PLAYERS,
    REJECTED_BOXSCORES,
    REJECTED_HEADERS,
    SCOREBOARD_FEED,
    STATS,
    TableSpec,
)
from formcast.session import cached
from formcast.sources.warehouse import Warehouse
from formcast.streaming.runner import MicroBatch, Runner
from formcast.streaming.state import DeduplicationStore, LiveTable

log = logging.getLogger(__name__)

PENDING_BOXSCORES = TableSpec(
    "held_boxscores",
    {**REJECTED_BOXSCORES.types, "awaited_game_id": "string"},
    key=("seq", "awaited_game_id"),
)
LINE_ORIGINS = TableSpec(
    "line_origins",
    {**LINE_KEY_TYPES, "seq": "bigint", "batch": "string"},
    sorted_by=LINE_KEY,
)

_HOUR_TYPES = {"fetch_date": "date", "fetch_hour": "int"}
_HEALTH_COUNTS = {
    "record_count": "count(*)",
    "failed": "count_if(payload_fault = 'fetch_failed')",
    "malformed": "count_if(payload_fault = 'malformed')",
    "no_lines": "count_if(payload_fault = 'empty')",
    "readable": "count_if(payload_fault IS NULL)",
    "line_count": "sum(line_count)",
}
FETCHES = TableSpec(
    "boxscore_fetches",
    {"seq": "bigint", **_HOUR_TYPES, "payload_fault": "string", "line_count": "int"},
    key=("seq",),
    sorted_by=("seq",),
)
FEED_HEALTH = TableSpec(
    "feed_health",
    {**_HOUR_TYPES, **dict.fromkeys(_HEALTH_COUNTS, "bigint")},
    key=tuple(_HOUR_TYPES),
)


def stream_games(runner: Runner, warehouse: Warehouse) -> StreamingQuery:
    """Insert new games in ``seq`` order as scoreboard files arrive, and quarantine invalid headers."""
    return runner.start(
        [SCOREBOARD_FEED], lambda batch: _load_headers(warehouse, batch)
    )


def _load_headers(warehouse: Warehouse, batch: MicroBatch) -> None:
    load_games(warehouse, batch.rows(SCOREBOARD_FEED))
    quarantine_corrupt_lines(warehouse, batch.lines(SCOREBOARD_FEED))
    for spec in (GAMES, REJECTED_HEADERS):
        warehouse.table(spec).merge_folders()


def stream_boxscores(runner: Runner, warehouse: Warehouse) -> StreamingQuery:
    """Load both game feeds incrementally, producing the same tables as a single full batch load."""
    return runner.start(GAME_FEEDS, FeedLoader(warehouse).load)


def get_pending_boxscores(warehouse: Warehouse) -> DataFrame:
    """Return the pending box scores whose game header has not arrived yet, and may never arrive."""
    known_games_df = warehouse.read(GAMES).selectExpr("game_id AS awaited_game_id")
    return warehouse.read(PENDING_BOXSCORES).join(
        known_games_df, "awaited_game_id", "left_anti"
    )


class FeedLoader:
    """Loads micro-batches of both game feeds, buffering box scores until their games are known.

    A pending record can be older than one that has since supplied the same stat line. The source ``seq`` of every
    line written by the stream is therefore tracked, so the older record takes precedence once it is released.
    Lines from other writers are never updated.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._held = warehouse.table(PENDING_BOXSCORES)
        self._origins = warehouse.table(LINE_ORIGINS)
        self._held.create()
        self._origins.create()

    def load(self, batch: MicroBatch) -> None:
        """Load the batch's games, then the stat lines from its box scores and from those pending on these games."""
        warehouse = self._warehouse
        scoreboard_df = batch.rows(SCOREBOARD_FEED)
        _load_headers(warehouse, batch)
        quarantine_corrupt_lines(warehouse, batch.lines(BOXSCORE_FEED))
        game_ids_df = get_scoreboard_game_ids(scoreboard_df).toDF("awaited_game_id")
        game_lookup_df = prepare_dimension_join(
            prepare_lookup_join(game_ids_df.distinct()), game_ids_df.count()
        )
        released_df = self._held.read().join(
            game_lookup_df, "awaited_game_id", "left_semi"
        )
        incoming_df = batch.rows(BOXSCORE_FEED).unionByName(
            released_df, allowMissingColumns=True
        )

        with (
            cached(deduplicate_records(incoming_df)) as records_df,
            cached(
                validate_lines(
                    records_df, warehouse.read(GAMES), warehouse.read(PLAYERS)
                )
            ) as validated_df,
        ):
            self._store_lines(validated_df.filter("record_fault IS NULL"), batch.label)
            rejected_df = get_rejected_records(records_df, validated_df)
            self._held.insert_new(rejected_df.filter("reason = 'unknown_game'"))
            warehouse.table(REJECTED_BOXSCORES).insert_new(
                rejected_df.filter("reason != 'unknown_game'")
            )

        # Delete released records last, so they are still available if the batch fails earlier and is retried.
        self._held.delete(released_df)
        for spec in (STATS, LINE_ORIGINS, PENDING_BOXSCORES, REJECTED_BOXSCORES):
            warehouse.table(spec).merge_folders()

    def games_written(self, batch_label: str) -> DataFrame:
        """Return the ``game_id`` of each stat line that a batch inserted or updated."""
        return (
            self._origins.read().filter(col("batch") == batch_label).select("game_id")
        )

    def _store_lines(self, valid_df: DataFrame, batch_label: str) -> None:
        stats_table = self._warehouse.table(STATS)
        join_keys = list(LINE_KEY)
        game_filter = KeyFilter(valid_df, "game_id")
        values_expr = f"struct({', '.join(STATS.values)})"
        existing_df = game_filter.narrow(stats_table.read()).selectExpr(
            *join_keys, f"{values_expr} AS stored"
        )
        origins_df = (
            game_filter.narrow(self._origins.read())
            .groupBy(*join_keys)
            .agg(F.min("seq").alias("stored_seq"))
        )
        joined_df = (
            get_earliest_lines(valid_df)
            .join(existing_df.hint("merge"), join_keys, "left")
            .join(origins_df.hint("merge"), join_keys, "left")
        )
        with cached(
            joined_df.filter("stored IS NULL OR seq <= stored_seq")
        ) as upserts_df:
            # Write origins first. On a retry, a line without one would appear to belong to another writer.
            self._origins.append(upserts_df.withColumn("batch", lit(batch_label)))
            inserted_count = stats_table.append(
                upserts_df.filter("stored IS NULL")
            ).count
            changed_df = upserts_df.filter(f"stored != {values_expr}")
            updated_count = (
                0
                if changed_df.isEmpty()
                else stats_table.upsert(
                    changed_df, KeyFilter(changed_df, "game_id")
                ).count
            )
        log.info(
            "batch %s inserted %d lines and revised %d",
            batch_label,
            inserted_count,
            updated_count,
        )


def stream_feed_health(runner: Runner, warehouse: Warehouse) -> StreamingQuery:
    """Count failed, malformed, empty and readable box-score fetches per UTC hour, ignoring duplicate records."""
    dedup_store = DeduplicationStore(warehouse, FETCHES)
    health_table = LiveTable(warehouse, FEED_HEALTH).create()

    def update_health_counts(batch: MicroBatch) -> None:
        if health_table.has_applied(batch.label):
            return
        quarantine_corrupt_lines(warehouse, batch.lines(BOXSCORE_FEED))
        utc_expr = "timestampadd(MICROSECOND, unix_micros(fetched_ts), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        fetches_df = parse_payloads(batch.rows(BOXSCORE_FEED)).selectExpr(
            "seq",
            f"date({utc_expr}) AS fetch_date",
            f"hour({utc_expr}) AS fetch_hour",
            "payload_fault",
            "if(payload_fault IS NULL, size(lines), 0) AS line_count",
        )
        seq_filter = KeyFilter(batch.rows(BOXSCORE_FEED), "seq")
        new_by_hour = (
            dedup_store.add(fetches_df.distinct(), batch.label, seq_filter)
            .filter("is_new")
            .groupBy(*FEED_HEALTH.key)
        )
        increments_df = new_by_hour.agg(
            *[
                F.expr(f"{expr} AS added_{name}")
                for name, expr in _HEALTH_COUNTS.items()
            ]
        )
        totals_df = increments_df.join(
            health_table.read(), list(FEED_HEALTH.key), "left"
        ).selectExpr(
            *FEED_HEALTH.key,
            *[
                f"coalesce({name}, 0) + added_{name} AS {name}"
                for name in _HEALTH_COUNTS
            ],
        )
        health_table.apply(totals_df, batch.label)

    return runner.start([BOXSCORE_FEED], update_health_counts)
