"""Full refresh of the teams and players tables from the roster feeds."""

from __future__ import annotations

import logging
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame

from formcast.operators.feeds import conform_players, conform_teams
from formcast.operators.keyed import split_by_key_validity
from formcast.schemas import (
    FOREIGN_KEYS,
    PLAYER_FEED,
    PLAYERS,
    REJECTED_PLAYERS,
    REJECTED_TEAMS,
    TEAM_FEED,
    TEAMS,
)
from formcast.session import cached
from formcast.sources.landing import Landing
from formcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PLAYER_DEPENDENTS = tuple(fk.child for fk in FOREIGN_KEYS if fk.parent is PLAYERS)


class Cascade(StrEnum):
    """How a roster refresh cascades to stat lines, features and predictions."""

    KEEP = "keep"
    ORPHANS = "orphans"
    TRUNCATE = "truncate"


class RosterReport(NamedTuple):
    teams_loaded: int
    teams_rejected: int
    players_loaded: int
    players_rejected: int


def refresh_rosters(
    landing: Landing, warehouse: Warehouse, cascade: Cascade = Cascade.KEEP
) -> RosterReport:
    """Overwrite ``teams`` and then ``players``. Both feeds are read and validated before either table changes."""
    with (
        cached(conform_teams(landing.read(TEAM_FEED))) as team_rows,
        cached(conform_players(landing.read(PLAYER_FEED))) as player_rows,
    ):
        valid_teams, invalid_teams = split_by_key_validity(team_rows, "team_id")
        valid_players, invalid_players = split_by_key_validity(player_rows, "player_id")
        teams_rejected = warehouse.table(REJECTED_TEAMS).replace(invalid_teams).count
        players_rejected = (
            warehouse.table(REJECTED_PLAYERS).replace(invalid_players).count
        )
        teams_loaded = warehouse.table(TEAMS).replace(valid_teams).count
        players_loaded = replace_players(warehouse, valid_players, cascade)
    report = RosterReport(
        teams_loaded, teams_rejected, players_loaded, players_rejected
    )
    log.info("refreshed the rosters: %s", report)
    return report


def replace_players(
    warehouse: Warehouse, roster: DataFrame, cascade: Cascade = Cascade.KEEP
) -> int:
    """Overwrite ``players`` with a validated roster and return its row count.

    The ``orphans`` policy deletes dependent rows for players not in the roster; ``truncate`` deletes all dependent
    rows. Nothing is deleted until the new roster is committed.
    """
    cascade = Cascade(cascade)
    write_result = warehouse.table(PLAYERS).replace(roster)
    for table in map(warehouse.table, PLAYER_DEPENDENTS):
        if cascade is Cascade.TRUNCATE:
            table.truncate()
        elif cascade is Cascade.ORPHANS:
            table.replace(
                table.read().join(write_result.rows, "player_id", "left_semi")
            )
    return write_result.count
