"""Threshold probabilities and confidence scores for DataFrames with ``mu_pts`` and ``sigma_pts`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from formcast.functions.numeric import clamp, finite_or_null
from formcast.functions.probability import (
    SIGMA_RANGE,
    confidence_score,
    normal_survival,
    threshold_z,
)
from formcast.operators.form import compute_current_form, get_game_log_before
from formcast.schemas import SNAPSHOT_KEY

# The point thresholds that get a probability in every forecast, and the subset that also gets a confidence score.
THRESHOLDS = (15, 20, 25, 30)
CONFIDENCE_THRESHOLDS = (20, 25, 30)


def _sanitize_distribution(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "mu_pts": finite_or_null("mu_pts"),
            "sigma_pts": clamp("sigma_pts", *SIGMA_RANGE),
        }
    )


def with_scores(df: DataFrame) -> DataFrame:
    """Clamp ``sigma_pts`` and add ``p15`` through ``conf30``, which are null where the distribution is unknown."""
    z_scores = {
        f"z{threshold}": threshold_z(threshold, "mu_pts", "sigma_pts")
        for threshold in THRESHOLDS
    }
    return (
        _sanitize_distribution(df)
        .withColumns(z_scores)
        .withColumns(
            {
                f"p{threshold}": normal_survival(f"z{threshold}")
                for threshold in THRESHOLDS
            }
        )
        .withColumns(
            {
                f"conf{threshold}": confidence_score(f"p{threshold}", "sigma_pts")
                for threshold in CONFIDENCE_THRESHOLDS
            }
        )
        .drop(*z_scores)
    )


def with_current_confidence(predictions: DataFrame) -> DataFrame:
    """Recompute the confidence scores from the stored probabilities, leaving all other columns unchanged."""
    sigma = clamp("sigma_pts", *SIGMA_RANGE)
    return predictions.withColumns(
        {
            f"conf{threshold}": confidence_score(finite_or_null(f"p{threshold}"), sigma)
            for threshold in CONFIDENCE_THRESHOLDS
        }
    )


def threshold_ladder(predictions: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Compute ``probability`` and ``confidence`` for every prediction at each of the given point thresholds."""
    return (
        _sanitize_distribution(predictions)
        .withColumn("threshold", explode(lit(list(thresholds)).cast("array<int>")))
        .withColumn("z", threshold_z(col("threshold"), "mu_pts", "sigma_pts"))
        .withColumn("probability", normal_survival("z"))
        .select(
            *SNAPSHOT_KEY,
            "threshold",
            "probability",
            confidence_score("probability", "sigma_pts").alias("confidence"),
        )
    )


def build_baseline_forecast(
    stats: DataFrame, games: DataFrame, as_of_date: date
) -> DataFrame:
    """Build a baseline from the mean and standard deviation of each player's last ten games before ``as_of_date``."""
    form = compute_current_form(get_game_log_before(stats, games, as_of_date)).filter(
        "pts_std_10 IS NOT NULL"
    )
    return with_scores(
        form.selectExpr(
            "player_id",
            "last_game_date",
            "rolling_pts_10 AS mu_pts",
            "pts_std_10 AS sigma_pts",
        )
    )
