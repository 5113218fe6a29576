"""Game and box-score ingestion. Existing keys are never overwritten, so loads are idempotent and ranges may overlap.

Games are written before their stat lines, and each load commits its lines atomically. An interrupted load can be
completed by rerunning it.
"""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, isnull

from formcast.operators.boxscores import (
    LINES_PER_GAME,
    PAYLOAD_ERRORS,
    deduplicate_records,
    get_earliest_lines,
    explode_lines_with_errors,
    get_rejected_records,
    validate_lines,
)
from formcast.operators.feeds import (
    get_scoreboard_game_ids,
    conform_headers,
    get_lookback_range,
)
from formcast.operators.keyed import KeyFilter, first_per_key
from formcast.plans.intake import read_boxscores_for_games, quarantine_corrupt_lines
from formcast.schemas import (
    GAMES,
    PLAYERS,
    REJECTED_BOXSCORES,
    REJECTED_HEADERS,
    REJECTED_LINES,
    SCOREBOARD_FEED,
    STATS,
)
from formcast.session import cached, materialize, size_tasks_for_rows
from formcast.sources.landing import Landing, drop_corrupt_lines
from formcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Row counts for a table load. Rows that were neither inserted nor rejected had duplicate keys."""

    attempted: int
    inserted: int
    rejected: int


class IngestReport(NamedTuple):
    games: LoadCounts
    lines: LoadCounts


def backfill(
    landing: Landing, warehouse: Warehouse, start: date, end: date
) -> IngestReport:
    """Load the games listed from ``start`` through ``end`` and all of their box scores in a single batch."""
    # A corrupt line may have a null feed date, in which case it could belong to any range.
    in_range = col("feed_date").between(start, end)
    with cached(
        landing.scan(SCOREBOARD_FEED).filter(in_range | isnull("feed_date"))
    ) as raw_scoreboard:
        scoreboard = drop_corrupt_lines(raw_scoreboard).filter(in_range)
        report = IngestReport(load_games(warehouse, scoreboard), LoadCounts(0, 0, 0))
        quarantine_corrupt_lines(warehouse, raw_scoreboard)
        if report.games.attempted > report.games.rejected:
            with size_tasks_for_rows(
                warehouse.spark, report.games.attempted * LINES_PER_GAME
            ):
                boxscores = read_boxscores_for_games(
                    get_scoreboard_game_ids(scoreboard), landing, warehouse
                )
                report = report._replace(lines=load_boxscores(warehouse, boxscores))
    log.info("loaded %s to %s: %s", start, end, report)
    return report


def ingest_recent(
    landing: Landing, warehouse: Warehouse, run_date: date
) -> IngestReport:
    """Load the week before ``run_date``. The overlap with earlier runs captures late-arriving results."""
    return backfill(landing, warehouse, *get_lookback_range(run_date))


def load_games(warehouse: Warehouse, scoreboard: DataFrame) -> LoadCounts:
    """Insert new games using the earliest valid header for each, and quarantine invalid headers."""
    games_table = warehouse.table(GAMES)
    games_table.require()
    with cached(conform_headers(scoreboard)) as headers:
        attempted, rejected = headers.selectExpr("count(*)", "count(reason)").first()
        earliest = first_per_key(
            headers.filter("reason IS NULL").select(*GAMES.columns, "seq"),
            GAMES.key,
            ["seq"],
        )
        inserted = games_table.insert_new(earliest, KeyFilter(headers, "game_id"))
        warehouse.table(REJECTED_HEADERS).insert_new(
            headers.filter("reason IS NOT NULL").distinct()
        )
    counts = LoadCounts(attempted, inserted.count, rejected)
    log.info("game headers: %s", counts)
    return counts


def load_boxscores(
    warehouse: Warehouse, feed: DataFrame, lenient: bool = False
) -> LoadCounts:
    """Insert new stat lines using the earliest valid version of each, and quarantine rejects.

    A line with a null or unknown game or player causes its whole record to be rejected, which prevents partially
    loaded games. With ``lenient``, only that line is rejected.
    """
    error_col = "line_fault" if lenient else "record_fault"
    with (
        cached(deduplicate_records(feed)) as records,
        cached(
            validate_lines(records, warehouse.read(GAMES), warehouse.read(PLAYERS))
        ) as validated,
    ):
        lines = validated.filter("line_no IS NOT NULL")
        attempted, rejected = lines.selectExpr(
            "count(*)", f"count({error_col})"
        ).first()
        valid_lines = lines.filter(f"{error_col} IS NULL")
        inserted = warehouse.table(STATS).insert_new(
            get_earliest_lines(valid_lines), KeyFilter(valid_lines, "game_id")
        )
        if lenient:
            invalid_lines = lines.filter("line_fault IS NOT NULL").withColumnRenamed(
                "line_fault", "reason"
            )
            warehouse.table(REJECTED_LINES).insert_new(invalid_lines)
        reject_candidates = (
            validated.filter("line_no IS NULL") if lenient else validated
        )
        warehouse.table(REJECTED_BOXSCORES).insert_new(
            get_rejected_records(records, reject_candidates)
        )
    counts = LoadCounts(attempted, inserted.count, rejected)
    log.info("box-score lines: %s", counts)
    return counts


def parse_feed(feed: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Parse box scores without loading them, and return the stat lines and the payload count per error type."""
    observation = Observation()
    error_counts = [
        expr(f"count_if(payload_fault = '{error}') AS {error}")
        for error in PAYLOAD_ERRORS
    ]
    parsed = explode_lines_with_errors(deduplicate_records(feed)).observe(
        observation, *error_counts
    )
    lines = materialize(
        parsed.filter("line_no IS NOT NULL").select("seq", "line_no", *STATS.columns),
        "lines",
    )
    log.info("payloads without lines: %s", observation.get)
    return lines, observation.get
