"""Fault-injection queries that fail a job mid-run, restart it, and return the recovered state."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from formcast.functions.numeric import finite_or_null
from formcast.model.bundle import DEFAULT_VERSION
from formcast.model.training import EpochMetrics
from formcast.operators.keyed import union_all
from formcast.plans.daily import daily_run
from formcast.plans.ingest import backfill
from formcast.plans.training import train_model
from formcast.queries import sql_parts as sql
from formcast.queries.sandbox import RUN_DATE, RUN_TIME, SEASON_TO_DATE, Sandbox
from formcast.schemas import (
    BOXSCORE_FEED,
    EXAMPLES,
    FEATURES,
    GAMES,
    LABEL,
    PLAYERS,
    PREDICTIONS,
    SCOREBOARD_FEED,
    STATS,
    TableSpec,
)
from formcast.session import new_scratch_path
from formcast.sources.table import Table, WriteResult
from formcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EPOCHS_BEFORE_STOP = 2


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a job failure."""


class _FailingTable(Table):
    def _write(self, df: DataFrame) -> WriteResult:
        super()._write(df)
        raise InjectedFailure(
            f"stopped with new files of {self.spec.name} written but not yet in effect"
        )


class FailingWarehouse(Warehouse):
    """A warehouse wrapper that fails writes to one table after the data files are written but before the commit."""

    def __init__(self, warehouse: Warehouse, failing_spec: TableSpec):
        super().__init__(warehouse.spark, warehouse.root)
        self._failing = failing_spec.name

    def table(self, spec: TableSpec) -> Table:
        table = super().table(spec)
        return (
            _FailingTable(self.spark, spec, table.path)
            if spec.name == self._failing
            else table
        )


@contextmanager
def _expect_injected_failure() -> Iterator[None]:
    """Log and suppress the expected InjectedFailure. Raise if the block succeeds or fails for another reason."""
    try:
        yield
    except Exception as error:
        if not isinstance(error.__cause__ or error, InjectedFailure):
            raise
        log.warning("first attempt: %s", error)
    else:
        raise RuntimeError("the first attempt was not interrupted")


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a backfill between the games and stats commits, rerun it, and return a summary per stored game."""
    sandbox = Sandbox(spark, data_dir)
    landing = sandbox.landing(SCOREBOARD_FEED, BOXSCORE_FEED)
    warehouse = sandbox.warehouse(GAMES, PLAYERS, STATS)
    with _expect_injected_failure():
        backfill(landing, FailingWarehouse(warehouse, STATS), *SEASON_TO_DATE)
    backfill(landing, warehouse, *SEASON_TO_DATE)

    agg_exprs = [expr("count(*) AS line_count"), expr("sum(points) AS total_points")]
    totals_after = warehouse.read(STATS).groupBy("game_id").agg(*agg_exprs)
    totals_before = (
        sandbox.read(STATS).groupBy("game_id").agg(expr("count(*) AS old_lines"))
    )
    games = warehouse.read(GAMES).select("game_id", "game_date", "status")
    return (
        games.join(totals_after, "game_id", "left")
        .join(totals_before, "game_id", "left")
        .fillna(0)
        .selectExpr(
            *games.columns,
            "line_count",
            "line_count - old_lines AS new_lines",
            "total_points",
        )
    )


RESUME_BACKFILL_SQL = f"""
WITH {sql.HEADERS}, {sql.LINES}, {sql.loaded_tables_cte("loaded", sql.SEASON_SO_FAR)}
SELECT g.game_id, game_date, status, count(s.player_id) AS line_count,
       count(s.player_id) FILTER (given.player_id IS NULL) AS new_lines,
       coalesce(sum(s.points), 0)::BIGINT AS total_points
FROM loaded_games g LEFT JOIN loaded_stats s ON s.game_id = g.game_id
LEFT JOIN player_game_stats given ON given.game_id = s.game_id AND given.player_id = s.player_id
GROUP BY ALL
"""

_CHECKSUM_COLUMNS = {
    GAMES: "0",
    STATS: "points",
    FEATURES: "rolling_pts_10",
    PREDICTIONS: "mu_pts",
}


def _compute_checksums(warehouse: Warehouse, phase: str) -> DataFrame:
    """Return row counts and value sums for the current table versions. Later writes do not affect the result."""
    return union_all(
        warehouse.read(spec).select(
            lit(phase).alias("moment"),
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(finite_or_null(expr(f"double({column})"))), lit(0.0)).alias(
                "value_sum"
            ),
        )
        for spec, column in _CHECKSUM_COLUMNS.items()
    )


def resume_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the daily run in its feature stage, rerun it, and return table checksums after each attempt."""
    sandbox = Sandbox(spark, data_dir)
    landing = sandbox.landing(SCOREBOARD_FEED, BOXSCORE_FEED)
    models = sandbox.models(DEFAULT_VERSION)
    warehouse = sandbox.warehouse(GAMES, PLAYERS, STATS, FEATURES, PREDICTIONS)
    with _expect_injected_failure():
        daily_run(
            landing,
            FailingWarehouse(warehouse, FEATURES),
            models,
            DEFAULT_VERSION,
            RUN_DATE,
            RUN_TIME,
        )
    checksums_after_failure = _compute_checksums(warehouse, "stopped")
    daily_run(landing, warehouse, models, DEFAULT_VERSION, RUN_DATE, RUN_TIME)
    return checksums_after_failure.unionByName(
        _compute_checksums(warehouse, "finished")
    )


RESUME_DAILY_RUN_SQL = f"WITH {sql.DAILY_RUN}" + "UNION ALL".join(
    f"""
SELECT '{phase}' AS moment, '{spec.name}' AS table_name, count(*) AS row_count,
       coalesce(sum({column}::DOUBLE) FILTER (isfinite({column}::DOUBLE)), 0) AS value_sum
FROM {relation}
"""
    for phase, relations in {
        "stopped": (
            "recent_games",
            "recent_stats",
            "player_features_daily",
            "predictions_daily",
        ),
        "finished": ("recent_games", "recent_stats", "snapshots", "predictions"),
    }.items()
    for (spec, column), relation in zip(_CHECKSUM_COLUMNS.items(), relations)
)


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation predictions from a training run resumed after epoch 2 and from an uninterrupted run."""

    def inject_failure(metrics: EpochMetrics) -> None:
        if metrics.epoch == EPOCHS_BEFORE_STOP:
            raise InjectedFailure(f"stopped after epoch {metrics.epoch}")

    sandbox = Sandbox(spark, data_dir)
    examples = sandbox.read(EXAMPLES)
    models = sandbox.models()
    checkpoint_dir = new_scratch_path(spark, "training")
    with _expect_injected_failure():
        train_model(
            examples,
            EXAMPLES.key,
            models,
            "continued",
            progress_folder=checkpoint_dir,
            on_epoch=inject_failure,
        )
    resumed = train_model(
        examples, EXAMPLES.key, models, "continued", progress_folder=checkpoint_dir
    )
    uninterrupted = train_model(examples, EXAMPLES.key, models, "straight")

    renames = {"mu": "mu_straight", "sigma": "sigma_straight"}
    predictions = (
        uninterrupted.bundle.predict(resumed.split.validation)
        .withColumnsRenamed(renames)
        .drop("log_var")
    )
    return resumed.bundle.predict(predictions).select(
        "example_id", LABEL, "mu", "sigma", *renames.values()
    )
