"""Profile feature and prediction distributions, each with a single scan and fixed-size aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, element_at, expr, lit

from formcast.functions.numeric import all_finite, finite_or_null

# Quantile sketches have a rank error of at most 1 / accuracy. 2**14 HyperLogLog buckets give a standard error of 0.8%.
QUANTILE_ACCURACY = 2000
DISTINCT_SKETCH_BITS = 14


def _unpivot_finite_values(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], variable_col: str
) -> DataFrame:
    """Unpivot ``value_cols`` into ``variable_col`` and ``value``, replacing non-finite values with null."""
    numeric_df = df.selectExpr(
        *id_cols, *[f"double({name}) AS {name}" for name in value_cols]
    )
    return numeric_df.unpivot(
        list(id_cols), list(value_cols), variable_col, "value"
    ).withColumn("value", finite_or_null("value"))


def compute_sigma_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute the min, max and approximate p10, p50 and p90 of the predicted standard deviation per run date."""
    daily_stats = (
        predictions.filter(all_finite(["sigma_pts"]))
        .groupBy("as_of_date")
        .agg(
            expr("count(*) AS value_count"),
            expr("min(sigma_pts) AS min_sigma"),
            expr(
                f"percentile_approx(sigma_pts, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY}) AS marks"
            ),
            expr("max(sigma_pts) AS max_sigma"),
        )
    )
    quantile_exprs = [
        "marks[0] AS sigma_p10",
        "marks[1] AS sigma_p50",
        "marks[2] AS sigma_p90",
    ]
    return daily_stats.selectExpr(
        "as_of_date", "value_count", "min_sigma", *quantile_exprs, "max_sigma"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, min and max, and approximate cardinality, p01, p50 and p99 for each numeric column."""
    # Adding zero normalizes -0.0 to 0.0, which would otherwise hash as distinct values.
    sketch = f"hll_sketch_agg(xxhash64(value + 0D), {DISTINCT_SKETCH_BITS}) FILTER (WHERE value IS NOT NULL)"
    profiles = (
        _unpivot_finite_values(df, [], columns, "column_name")
        .groupBy("column_name")
        .agg(
            expr("count_if(value IS NULL) AS missing_count"),
            expr("count(value) AS value_count"),
            expr(f"hll_sketch_estimate({sketch}) AS distinct_values"),
            expr("min(value) AS min_value"),
            expr(
                f"percentile_approx(value, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY}) AS marks"
            ),
            expr("max(value) AS max_value"),
        )
    )
    count_cols = ["missing_count", "value_count", "distinct_values"]
    quantile_exprs = ["marks[0] AS p01", "marks[1] AS p50", "marks[2] AS p99"]
    column_names_df = df.sparkSession.tvf.explode(lit(list(columns))).toDF(
        "column_name"
    )
    return (
        column_names_df.join(profiles, "column_name", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "column_name", *count_cols, "min_value", *quantile_exprs, "max_value"
        )
    )


def feature_drift(
    features: DataFrame, baseline: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Measure each snapshot's feature drift from the ``baseline`` mean and scale, in units of that scale."""
    feature_index = array_position(lit(list(baseline)), col("feature")).cast("int")
    mean = element_at(lit([mean for mean, _ in baseline.values()]), feature_index)
    scale = element_at(lit([scale for _, scale in baseline.values()]), feature_index)
    observed = (
        _unpivot_finite_values(features, ["as_of_date"], list(baseline), "feature")
        .groupBy("as_of_date", "feature")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(value IS NULL) AS missing_count"),
            expr("avg(value) AS mean_value"),
            expr("stddev_pop(value) AS std_value"),
        )
    )
    return observed.withColumns(
        {
            "mean_shift": (col("mean_value") - mean) / scale,
            "spread_ratio": col("std_value") / scale,
        }
    )
