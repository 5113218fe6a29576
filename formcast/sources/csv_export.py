"""Sorted CSV exports for dashboards, in a format that round-trips losslessly.

Files are UTF-8 with a header. Quotes are escaped by doubling. Nulls are unquoted empty fields; empty strings are quoted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from formcast.operators.timeline import number_rows
from formcast.schemas import TableSpec

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    single_file: bool = False,
) -> None:
    """Write ``df`` to a new directory as CSV, globally sorted when the files are read in name order.

    ``single_file`` writes all rows in one task, for tools that cannot read a directory of part files.
    """
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*order_by)
        if single_file
        else df.orderBy(*order_by)
    )
    sorted_df.write.csv(path, **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a CSV export using its declared schema."""
    # By default quoted empty fields are also read as null. With a unique nullValue sentinel, only unquoted ones are.
    return spark.read.csv(
        path,
        spec.ddl,
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )


def read_numbered_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a CSV export and add each row's 1-based position in the export as ``row_no``."""
    with_position_df = read_csv(spark, path, spec).selectExpr(
        "*", "_metadata.file_name AS file", "monotonically_increasing_id() AS place"
    )
    return number_rows(with_position_df, ["file"], ["place"], "row_no").select(
        "row_no", *spec.columns
    )
