"""Data quality audits that persist their findings for review without modifying the audited tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from formcast.operators.audits import (
    find_orphan_rows,
    summarize_orphans,
    find_unloadable_records,
)
from formcast.operators.boxscores import deduplicate_records, validate_lines
from formcast.operators.feeds import get_known_game_ids
from formcast.schemas import (
    GAMES,
    ORPHAN_ROWS,
    PLAYERS,
    UNLOADABLE_BOXSCORES,
    WAREHOUSE_TABLES,
)
from formcast.session import cached
from formcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def audit_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Store the rows that reference an unknown game, player or team, and return a summary per foreign key."""
    tables = {spec: warehouse.read(spec) for spec in WAREHOUSE_TABLES}
    orphans = warehouse.table(ORPHAN_ROWS).replace(find_orphan_rows(tables))
    log.info("%d values name an unknown game, player or team", orphans.count)
    return summarize_orphans(tables, orphans.rows)


def audit_boxscores(
    warehouse: Warehouse, boxscores: DataFrame, scoreboard: DataFrame
) -> DataFrame:
    """Store and return the box-score records that would be rejected even with every scoreboard game loaded."""
    known_game_ids = get_known_game_ids(warehouse.read(GAMES), scoreboard)
    with (
        cached(deduplicate_records(boxscores)) as records,
        cached(
            validate_lines(records, known_game_ids, warehouse.read(PLAYERS))
        ) as validated,
    ):
        unloadable = warehouse.table(UNLOADABLE_BOXSCORES).replace(
            find_unloadable_records(records, validated)
        )
    log.info("%d box-score records cannot load", unloadable.count)
    return unloadable.rows
