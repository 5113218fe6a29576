"""The warehouse: a root folder with one subfolder per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formcast.operators.keyed import union_all
from formcast.schemas import WAREHOUSE_TABLES, TableSpec
from formcast.sources.table import Table


class Warehouse:
    """Tables stored under ``root``, which can be on any file system shared by the whole cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, f"{self.root}/{spec.name}")

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def create_tables(self) -> list[str]:
        """Create any of the six core tables that are missing as empty, typed tables, and return their names."""
        return [spec.name for spec in WAREHOUSE_TABLES if self.table(spec).create()]

    def describe(self, specs: Sequence[TableSpec] = WAREHOUSE_TABLES) -> DataFrame:
        """Read each table and return its column names and row count."""

        def summarize_table(spec: TableSpec) -> DataFrame:
            df = self.read(spec)
            metadata_exprs = [
                f"'{spec.name}' AS table_name",
                f"'{','.join(df.columns)}' AS column_names",
            ]
            return df.selectExpr(*metadata_exprs, "count(*) AS row_count")

        return union_all(map(summarize_table, specs))
