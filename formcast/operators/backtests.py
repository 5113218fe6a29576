"""Backtests that compare stored predictions with actual points scored.

A prediction made from one stat line targets the player's next stat line, whose points are the outcome.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, count, count_if, desc, expr, lead, when

from formcast.functions.numeric import all_finite, round_half_up
from formcast.functions.probability import SIGMA_RANGE, gaussian_nll
from formcast.operators.features import HISTORY_LINES, trailing_inputs
from formcast.operators.forecasts import CONFIDENCE_THRESHOLDS, THRESHOLDS
from formcast.operators.keyed import top_per_key
from formcast.operators.timeline import Timeline
from formcast.schemas import INPUTS, LINE_KEY

PROBABILITY_BINS = 10
PICK_DECIMALS = 6

_SHORTLIST_BUFFER_ROWS = 1 << 18


def outcome_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        "outcome_game_id": lead("game_id").over(window),
        "outcome_points": lead("points").over(window),
    }


def with_outcomes(predictions_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``outcome_points``, which is null if the source stat line, the next stat line or its points are missing."""
    outcomes_df = timeline.with_window(outcome_columns, after=1).select(
        *LINE_KEY, "outcome_points"
    )
    return predictions_df.join(outcomes_df, list(LINE_KEY), "left")


def compute_accuracy_by_run(predictions_df: DataFrame) -> DataFrame:
    """Compute error, loss and bias per run date and model, over predictions with an outcome and a valid distribution."""
    is_evaluable = all_finite(["mu_pts", "sigma_pts"]) & expr(
        "sigma_pts > 0 AND outcome_points IS NOT NULL"
    )
    metrics = {
        "mae": expr("abs(outcome_points - mu_pts)"),
        "mean_nll": gaussian_nll("outcome_points", "mu_pts", expr("2 * ln(sigma_pts)")),
        "mean_mu": col("mu_pts"),
        "mean_outcome": col("outcome_points"),
        "mean_sigma": col("sigma_pts"),
    }
    return predictions_df.groupBy("as_of_date", "model_version").agg(
        count("*").alias("prediction_count"),
        count_if(is_evaluable).alias("judged_count"),
        *[
            avg(when(is_evaluable, value)).alias(name)
            for name, value in metrics.items()
        ],
    )


def compute_threshold_calibration(predictions_df: DataFrame) -> DataFrame:
    """Compare predicted probability with observed frequency per model, threshold and probability bin of width 0.1."""
    stack_args = ", ".join(f"{threshold}, p{threshold}" for threshold in THRESHOLDS)
    return (
        predictions_df.filter("outcome_points IS NOT NULL")
        .selectExpr(
            "*", f"stack({len(THRESHOLDS)}, {stack_args}) AS (threshold, probability)"
        )
        .filter("probability BETWEEN 0 AND 1")
        .selectExpr(
            "*",
            f"int(least(floor({PROBABILITY_BINS} * probability), {PROBABILITY_BINS - 1})) AS bin",
            "if(outcome_points >= threshold, 1D, 0D) AS hit",
        )
        .groupBy("model_version", "threshold", "bin")
        .agg(
            expr("count(*) AS row_count"),
            expr("avg(probability) AS mean_probability"),
            expr("avg(hit) AS hit_rate"),
            expr("avg(pow(probability - hit, 2)) AS brier"),
        )
    )


def compute_sigma_calibration(predictions_df: DataFrame) -> DataFrame:
    """Compare predicted sigma with RMSE per model and one-point sigma band. ``mean_z_squared`` should be near 1."""
    is_evaluable = all_finite(["outcome_points", "mu_pts"]) & col("sigma_pts").between(
        *SIGMA_RANGE
    )
    return (
        predictions_df.filter(is_evaluable)
        .groupBy("model_version", expr("int(floor(sigma_pts)) AS sigma_band"))
        .agg(
            expr("count(*) AS row_count"),
            expr("avg(sigma_pts) AS mean_sigma"),
            expr("sqrt(avg(pow(outcome_points - mu_pts, 2))) AS rmse"),
            expr(
                "avg(pow((outcome_points - mu_pts) / sigma_pts, 2)) AS mean_z_squared"
            ),
        )
    )


def build_pick_candidates(timeline: Timeline) -> DataFrame:
    """Return each player's first stat line per ``pick_date`` with the previous line's features, if all are finite."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return (
            trailing_inputs(window)
            | outcome_columns(window)
            | {"pick_date": lead("game_date").over(window)}
        )

    lines_df = timeline.with_window(build_window_columns, before=HISTORY_LINES, after=1)
    candidates_df = lines_df.filter(expr("pick_date > game_date") & all_finite(INPUTS))
    return candidates_df.selectExpr(
        "pick_date",
        "player_id",
        "outcome_game_id AS game_id",
        "outcome_points",
        *INPUTS,
    )


def shortlist_candidates(scored_df: DataFrame, top_k: int) -> DataFrame:
    """Keep each partition's ``top_k`` candidates by confidence per model and date, at any threshold.

    No other row can reach the global top k. Pruning as batches stream through avoids the full sort a window needs.
    """

    def prune_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        max_buffer_rows = _SHORTLIST_BUFFER_ROWS
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) > max_buffer_rows:
                buffer = [_select_top_candidates(pa.concat_batches(buffer), top_k)]
                max_buffer_rows = max(max_buffer_rows, 3 * len(buffer[0]))
        if buffer:
            yield _select_top_candidates(pa.concat_batches(buffer), top_k)

    return scored_df.mapInArrow(prune_partition, scored_df.schema)


def _select_top_candidates(candidates: pa.RecordBatch, top_k: int) -> pa.RecordBatch:
    """Select a batch's top candidates using Spark's ordering: NaN ranks above every number, and null below."""
    models, dates = (
        candidates[name].dictionary_encode("encode")
        for name in ("model_version", "pick_date")
    )
    group_ids = (
        models.indices.to_numpy().astype(np.int64) * len(dates.dictionary)
        + dates.indices.to_numpy()
    )
    player_ids = (
        candidates["player_id"]
        .cast(pa.int64())
        .fill_null(np.iinfo(np.int64).min)
        .to_numpy()
    )
    sorted_group_ids = np.sort(group_ids)
    is_selected = np.zeros(len(candidates), bool)
    top_k_mask = (
        np.arange(len(group_ids)) - np.searchsorted(sorted_group_ids, sorted_group_ids)
        < top_k
    )
    for threshold in CONFIDENCE_THRESHOLDS:
        confidence = np.nan_to_num(
            candidates[f"conf{threshold}"].fill_null(-np.inf).to_numpy(), nan=np.inf
        )
        is_selected[np.lexsort((player_ids, -confidence, group_ids))[top_k_mask]] = True
    return candidates.filter(is_selected)


def evaluate_top_picks(scored_df: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` candidates by confidence per model, date and threshold, with the cumulative hit rate.

    Scores are rounded to display precision before ranking, so floating-point noise does not affect the order.
    """
    stack_args = ", ".join(
        f"{threshold}, p{threshold}, conf{threshold}"
        for threshold in CONFIDENCE_THRESHOLDS
    )
    passthrough_cols = [
        "model_version",
        "pick_date",
        "player_id",
        "game_id",
        "outcome_points",
    ]
    score_cols = [
        f"{prefix}{threshold}"
        for threshold in CONFIDENCE_THRESHOLDS
        for prefix in ("p", "conf")
    ]
    rounded_df = scored_df.select(
        *passthrough_cols,
        *[round_half_up(name, PICK_DECIMALS).alias(name) for name in score_cols],
    )
    unpivoted_df = shortlist_candidates(rounded_df, top_k).selectExpr(
        *passthrough_cols,
        f"stack({len(CONFIDENCE_THRESHOLDS)}, {stack_args}) AS (threshold, probability, confidence)",
    )

    group_cols = ["model_version", "pick_date", "threshold"]
    picks_df = top_per_key(
        unpivoted_df, group_cols, [desc("confidence"), "player_id"], top_k, "pick_rank"
    )
    is_hit = expr("outcome_points >= threshold")
    hit_rate_window = Window.partitionBy("model_version", "threshold")
    return picks_df.select(
        *group_cols,
        *[
            "pick_rank",
            "player_id",
            "game_id",
            "probability",
            "confidence",
            "outcome_points",
        ],
        is_hit.alias("hit"),
        avg(is_hit.cast("double"))
        .over(hit_rate_window.orderBy("pick_date"))
        .alias("hit_rate_to_date"),
    )
