"""Ad hoc SQL access to the warehouse and daily CSV exports of risk data for dashboards."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from formcast.operators import rankings
from formcast.operators.snapshots import latest_per_player, get_snapshot
from formcast.schemas import (
    FEATURES,
    GAMES,
    PLAYERS,
    PREDICTIONS,
    SNAPSHOT_KEY,
    SNAPSHOT_KEY_TYPES,
    WAREHOUSE_TABLES,
    TableSpec,
    double_columns,
)
from formcast.sources.csv_export import read_csv, write_csv
from formcast.sources.files import VersionedDocument
from formcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LATEST_FEATURES_VIEW = "v_player_features_latest"
PICKS_PER_DAY = 25

RISK_CLASSES = TableSpec(
    "risk_classes",
    {
        **SNAPSHOT_KEY_TYPES,
        "player_name": "string",
        **double_columns("sigma_pts", "conf20", "low_cut", "high_cut"),
        "risk_class": "string",
    },
    key=SNAPSHOT_KEY,
    file_format="csv",
)
TOP_PICKS = TableSpec(
    "top_picks",
    {
        "as_of_date": "date",
        "threshold": "int",
        "pick_rank": "int",
        "player_id": "bigint",
        "player_name": "string",
        "game_id": "string",
        **double_columns("confidence", "probability", "mu_pts", "sigma_pts"),
    },
    key=("as_of_date", "threshold", "pick_rank"),
    file_format="csv",
)
GAME_CHOICES = TableSpec(
    "likeliest_and_safest",
    {
        "as_of_date": "date",
        "game_id": "string",
        "player_count": "bigint",
        "likeliest_player_id": "bigint",
        **double_columns("likeliest_p20", "likeliest_sigma"),
        "safest_player_id": "bigint",
        **double_columns("safest_p20", "safest_sigma"),
    },
    key=("as_of_date", "game_id"),
    file_format="csv",
)


def register_views(warehouse: Warehouse) -> None:
    """Register temporary views for the current version of each warehouse table and each player's latest features."""
    tables = {spec: warehouse.read(spec) for spec in WAREHOUSE_TABLES}
    for spec, df in tables.items():
        df.createOrReplaceTempView(spec.name)
    latest_per_player(tables[FEATURES], tables[GAMES]).createOrReplaceTempView(
        LATEST_FEATURES_VIEW
    )


def query_warehouse(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a read-only Spark SQL query on the views from ``register_views``, which reflect all committed writes."""
    register_views(warehouse)
    # Only queries are valid inside parentheses, so commands such as DDL and DML fail to parse.
    return warehouse.spark.sql(f"({query.rstrip().rstrip(';')}\n)")


class DashboardExport:
    """The three CSV datasets for one date, stored under ``<root>/<date>/<run_id>/<name>/``.

    Each run writes a new directory and then points ``<root>/<date>/current`` to it, so a rerun replaces all three
    atomically and a failed run leaves the previous export intact.
    """

    def __init__(self, spark: SparkSession, root: str, day: date):
        self._spark, self._day = spark, day
        self._root = f"{root.rstrip('/')}/{day}"
        self._current = VersionedDocument(spark, f"{self._root}/current")

    def write(
        self,
        warehouse: Warehouse,
        low_cut: float,
        high_cut: float,
        single_file: bool = False,
    ) -> str:
        """Export the date's risk classes, top picks and per-game picks, and return the output directory."""
        predictions = get_snapshot(warehouse.read(PREDICTIONS), self._day)
        players = warehouse.read(PLAYERS)
        datasets = {
            RISK_CLASSES: rankings.risk_classes(
                predictions, players, low_cut, high_cut
            ),
            TOP_PICKS: rankings.select_top_picks(
                predictions, warehouse.read(GAMES), players, PICKS_PER_DAY
            ),
            GAME_CHOICES: rankings.select_likeliest_and_safest(predictions),
        }
        run_id = uuid.uuid4().hex
        for spec, df in datasets.items():
            write_csv(
                df.select(*spec.columns),
                f"{self._root}/{run_id}/{spec.name}",
                spec.key,
                single_file,
            )
        self._current.replace(run_id.encode())
        log.info("exported the dashboard of %s to %s/%s", self._day, self._root, run_id)
        return f"{self._root}/{run_id}"

    def read(self, spec: TableSpec) -> DataFrame:
        if (run_id := self._current.current()) is None:
            raise LookupError(f"nothing has been exported to {self._root}")
        return read_csv(
            self._spark, f"{self._root}/{run_id.decode()}/{spec.name}", spec
        )
