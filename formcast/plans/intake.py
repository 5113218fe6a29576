"""Intake of game feeds from the landing zone: quarantine corrupt lines and index box-score files by game."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from formcast.operators.keyed import KeyFilter
from formcast.schemas import BOXSCORE_FEED, BOXSCORE_FILES, CORRUPT_LINES
from formcast.session import cached
from formcast.sources.files import ConcurrentWriteError
from formcast.sources.landing import Landing, drop_corrupt_lines
from formcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_corrupt_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Store the raw text and source file of each corrupt line, deduplicated within and across runs."""
    corrupt_lines = lines.filter("damaged_text IS NOT NULL")
    if not corrupt_lines.count():
        return
    quarantine_rows = corrupt_lines.selectExpr(
        "file",
        "sha2(damaged_text, 256) AS text_sha256",
        "damaged_text AS text",
        "'unreadable_line' AS reason",
    ).distinct()
    table = warehouse.table(CORRUPT_LINES)
    try:
        inserted = table.insert_new(quarantine_rows)
    except ConcurrentWriteError:
        # Retry once: the ingest and health streams can try to quarantine the same line concurrently.
        inserted = table.insert_new(quarantine_rows)
    log.warning("quarantined %d damaged lines", inserted.count)


def read_boxscores_for_games(
    game_ids: DataFrame, landing: Landing, warehouse: Warehouse
) -> DataFrame:
    """Return all box scores in the landing zone for the given ``game_id`` values, regardless of feed date.

    A file is indexed by game when it is new or its size changes. After that it is skipped unless it contains a
    requested game. Only file names are collected to the driver, as when Spark plans any scan; records are not.
    """
    index_table = warehouse.table(BOXSCORE_FILES)
    file_key = ["file", "file_size"]
    index_table.create()
    file_index = index_table.read()
    game_filter = KeyFilter(game_ids, "game_id")
    indexed_files = file_index.selectExpr(*file_key, "true AS is_known").distinct()
    matching_files = (
        game_filter.matching(file_index)
        .selectExpr(*file_key, "true AS is_needed")
        .distinct()
    )
    files = (
        landing.files(BOXSCORE_FEED)
        .join(indexed_files, file_key, "left")
        .join(matching_files, file_key, "left")
    )
    files_to_scan = dict(
        files.filter("is_known IS NULL OR is_needed")
        .select("file", "is_known")
        .collect()
    )

    if new_files := [name for name, is_known in files_to_scan.items() if not is_known]:
        scanned = landing.scan(BOXSCORE_FEED, new_files).select(
            *BOXSCORE_FILES.columns, "damaged_text"
        )
        with cached(scanned.distinct()) as new_entries:
            quarantine_corrupt_lines(warehouse, new_entries)
            index_table.append(new_entries)
    log.info(
        "opening %d box-score files, of which %d are new",
        len(files_to_scan),
        len(new_files),
    )
    return game_filter.matching(
        drop_corrupt_lines(landing.scan(BOXSCORE_FEED, list(files_to_scan)))
    )
