"""Labelled example preparation: filtering, time-based train/validation split and feature standardisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, unix_date, when

from formcast.functions.numeric import all_finite
from formcast.operators.timeline import Timeline
from formcast.schemas import INPUTS, LABEL, LABEL_DATE

TRAINING_FRACTION = 0.8
IS_TRAINING = "split = 'train'"
IS_VALIDATION = "split = 'validation'"


def filter_valid_examples(df: DataFrame) -> DataFrame:
    """Cast the features and label to double, and keep rows where all are finite and the label date is not null."""
    numeric_cols = (*INPUTS, LABEL)
    cols_to_cast = [
        name for name, dtype in df.dtypes if name in numeric_cols and dtype != "double"
    ]
    cast_df = df.withColumns(
        {name: col(name).try_cast("double") for name in cols_to_cast}
    )
    return cast_df.filter(all_finite(numeric_cols)).filter(f"{LABEL_DATE} IS NOT NULL")


def split_summary(
    examples_df: DataFrame, train_fraction: float = TRAINING_FRACTION
) -> DataFrame:
    """Return one row with the training cutoff and the row count of each split, or no rows for empty input.

    ``cutoff_day`` is the interpolated quantile of the label dates in days since the Unix epoch, and ``cutoff_date``
    is the latest label date on or before it. Both are computed exactly from per-date counts in a single scan, so
    the aggregation state grows with the number of dates rather than the number of rows.
    """
    daily_counts_df = examples_df.groupBy(LABEL_DATE).agg(count("*").alias("examples"))
    cutoff = daily_counts_df.selectExpr(
        f"percentile(unix_date({LABEL_DATE}), {train_fraction}D, examples)"
    ).scalar()
    in_training = f"unix_date({LABEL_DATE}) <= cutoff_day"
    return (
        daily_counts_df.withColumn("cutoff_day", cutoff)
        .groupBy("cutoff_day")
        .agg(
            expr("sum(examples) AS usable_rows"),
            expr(f"max({LABEL_DATE}) FILTER (WHERE {in_training}) AS cutoff_date"),
            expr(f"sum(if({in_training}, examples, 0)) AS train_rows"),
            expr(f"sum(if({in_training}, 0, examples)) AS validation_rows"),
        )
    )


class TrainValidationData(NamedTuple):
    """Valid examples with a ``split`` column. Every validation date is later than every training date."""

    rows: DataFrame
    key: tuple[str, ...]
    cutoff_day: float | None
    train_rows: int
    validation_rows: int

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(IS_TRAINING)

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(IS_VALIDATION)

    def in_time_order(self) -> DataFrame:
        """Add ``row_no``, a row number ordered by label date and key, without a global sort."""
        timeline = Timeline(
            self.rows,
            [LABEL_DATE],
            self.key,
            row_bound=self.train_rows + self.validation_rows,
        )
        return timeline.with_row_number("row_no")


def split_by_time(
    df: DataFrame, key_cols: Sequence[str], train_fraction: float = TRAINING_FRACTION
) -> TrainValidationData:
    """Split the valid examples, identified by ``key_cols``, by label date. No date appears in both splits."""
    examples_df = filter_valid_examples(df)
    summary = (
        split_summary(examples_df, train_fraction)
        .select("cutoff_day", "train_rows", "validation_rows")
        .collect()
    )
    cutoff_day, train_rows, validation_rows = summary[0] if summary else (None, 0, 0)
    split = when(unix_date(LABEL_DATE) <= cutoff_day, "train").otherwise("validation")
    return TrainValidationData(
        examples_df.withColumn("split", split),
        tuple(key_cols),
        cutoff_day,
        train_rows,
        validation_rows,
    )


def scaler_statistics(df: DataFrame, column_names: Sequence[str] = INPUTS) -> DataFrame:
    """Return each column's mean and population standard deviation (1 if constant), or no rows for empty input.

    MLlib's ``StandardScaler`` divides by the sample standard deviation, which is not what saved models expect.
    """
    stats_sql = ", ".join(
        f"""struct('{name}' AS feature, {feature_no} AS feature_no, count(*) AS train_rows,
                   if(min({name}) = max({name}), min({name}), avg({name})) AS scaler_mean,
                   if(min({name}) = max({name}), 1D, stddev_pop({name})) AS scaler_scale)"""
        for feature_no, name in enumerate(column_names, start=1)
    )
    return (
        df.selectExpr(f"array({stats_sql}) AS measured")
        .selectExpr("inline(measured)")
        .filter("train_rows > 0")
    )


class Scaler(NamedTuple):
    """The ``mean`` and ``scale`` used to standardise each column in ``names``."""

    names: tuple[str, ...]
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, column_names: Sequence[str] = INPUTS) -> Scaler:
        """Fit the scaler in a single pass. Empty input produces an identity scaler."""
        stats_rows = scaler_statistics(df, column_names).collect()
        feature_stats = {
            row.feature: (row.scaler_mean, row.scaler_scale) for row in stats_rows
        }
        return cls(
            tuple(column_names),
            *np.array([feature_stats.get(name, (0.0, 1.0)) for name in column_names]).T,
        )

    def by_name(self) -> dict[str, tuple[float, float]]:
        return dict(zip(self.names, zip(self.mean.tolist(), self.scale.tolist())))

    def standardise(self, columns: Mapping[str, np.ndarray]) -> np.ndarray:
        """Stack the named arrays into a standardised matrix, with columns in the order of ``names``."""
        return (
            np.column_stack([columns[name] for name in self.names]) - self.mean
        ) / self.scale

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a standardised ``z_<name>`` for each column."""
        return df.withColumns(
            {
                f"z_{name}": (col(name) - mean) / scale
                for name, (mean, scale) in self.by_name().items()
            }
        )
