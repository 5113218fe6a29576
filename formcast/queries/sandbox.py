"""Execution environment for the built-in queries: fixed run dates and scratch output locations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from formcast.functions.numeric import round_half_up
from formcast.model.bundle import (
    ModelBundle,
    ModelStore,
    ModelNotFoundError,
    read_bundles,
)
from formcast.schemas import BUNDLES, SCORES, TableSpec
from formcast.session import new_scratch_path
from formcast.sources.landing import Landing
from formcast.sources.warehouse import Warehouse
from formcast.streaming.replay import replay
from formcast.streaming.runner import Runner

RUN_DATE = date(2026, 1, 3)
RUN_TIME = datetime(2026, 1, 3, 12)
SEASON_TO_DATE = (date(2025, 10, 1), date(2025, 12, 30))
DISPLAY_DECIMALS = 6


class Sandbox:
    """Exposes a directory of Parquet tables to jobs as a warehouse, a landing zone and a model store."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, spec: TableSpec) -> str:
        return f"{self.data_dir}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def warehouse(self, *tables: TableSpec) -> Warehouse:
        """Create a warehouse seeded with the given tables. Their files are read in place, not copied."""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        for spec in tables:
            warehouse.table(spec).create(adopt=self.path(spec))
        return warehouse

    def landing(self, *feeds: TableSpec) -> Landing:
        """Create a landing zone seeded with the full contents of the given feeds."""
        landing = Landing(self.spark, new_scratch_path(self.spark, "landing"))
        for spec in feeds:
            landing.deliver(spec, self.read(spec))
        return landing

    def bundle(self, version: str) -> ModelBundle:
        bundle = next(
            read_bundles(self.read(BUNDLES).filter(col("model_version") == version)),
            None,
        )
        if bundle is None:
            raise ModelNotFoundError(
                f"there is no model {version!r} in {self.path(BUNDLES)}"
            )
        return bundle

    def models(self, *versions: str) -> ModelStore:
        """Create a model store seeded with the given versions."""
        models = ModelStore(self.spark, new_scratch_path(self.spark, "models"))
        for version in versions:
            models.save(self.bundle(version))
        return models

    def all_models(self) -> tuple[ModelStore, list[str]]:
        """Create a model store seeded with every model, and return it with the list of versions."""
        models, versions = self.models(), []
        for bundle in read_bundles(self.read(BUNDLES)):
            models.save(bundle)
            versions.append(bundle.version)
        return models, versions

    def replay(
        self,
        sources: Sequence[TableSpec],
        start_stream: Callable[..., StreamingQuery],
        *args,
    ) -> None:
        """Replay full tables through ``start_stream(runner, *args)``, restarting the query between deliveries."""
        runner = Runner(self.landing(), new_scratch_path(self.spark, "stream"))
        replay(
            runner,
            {spec: self.read(spec) for spec in sources},
            lambda runner: start_stream(runner, *args),
        )


def round_for_display(df: DataFrame, columns: Sequence[str] = SCORES) -> DataFrame:
    """Round probabilities and scores for display. They are stored at full precision."""
    return df.withColumns(
        {column: round_half_up(column, DISPLAY_DECIMALS) for column in columns}
    )
