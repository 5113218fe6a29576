"""Dashboard views of predictions: leaderboards with player names, top picks and risk classes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit

from formcast.functions.numeric import all_finite
from formcast.functions.probability import risk_class
from formcast.operators.features import GAME_ORDER
from formcast.operators.forecasts import CONFIDENCE_THRESHOLDS
from formcast.operators.keyed import last_per_key, top_per_key
from formcast.operators.snapshots import get_snapshot, with_game_date
from formcast.schemas import (
    FORECAST,
    LINE_KEY,
    SNAPSHOT_KEY,
    SNAPSHOT_KEY_TYPES,
    TableSpec,
    double_columns,
)

LEADERBOARD = TableSpec(
    "leaderboard",
    {
        **SNAPSHOT_KEY_TYPES,
        "player_name": "string",
        **double_columns(*FORECAST),
        "model_version": "string",
    },
    key=SNAPSHOT_KEY,
    file_format="csv",
)


def with_player_names(df: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``player_name`` after ``player_id``. Rows with no matching player are kept with a null name."""
    columns = list(df.columns)
    columns.insert(columns.index("player_id") + 1, "player_name")
    return df.join(players, "player_id", "left").select(*columns)


def confidence_sort_order() -> list[Column | str]:
    """Return the leaderboard sort order: ``conf20`` descending, NaN treated as null, nulls last, ties broken by key."""
    return [expr("nanvl(conf20, NULL)").desc_nulls_last(), *LINE_KEY]


def build_leaderboard(
    predictions: DataFrame, players: DataFrame, as_of_date: date
) -> DataFrame:
    """Return one date's predictions with player names, unsorted. Use ``confidence_sort_order`` to sort them."""
    return with_player_names(get_snapshot(predictions, as_of_date), players).select(
        *LEADERBOARD.columns
    )


def get_top_by_confidence(predictions: DataFrame, top_n: int) -> DataFrame:
    """Return the first ``top_n`` rows of each date's leaderboard, ranked in ``board_rank``."""
    return top_per_key(
        predictions.filter(all_finite(["conf20"])),
        ["as_of_date"],
        confidence_sort_order(),
        top_n,
        "board_rank",
    )


def select_top_picks(
    predictions: DataFrame, games: DataFrame, players: DataFrame, top_n: int
) -> DataFrame:
    """Select the ``top_n`` players by confidence per date and threshold, using each player's latest game."""
    score_cols = [
        f"{prefix}{threshold}"
        for threshold in CONFIDENCE_THRESHOLDS
        for prefix in ("conf", "p")
    ]
    dated_predictions = with_game_date(
        predictions.select(*SNAPSHOT_KEY, "mu_pts", "sigma_pts", *score_cols), games
    )
    stack_args = ", ".join(
        f"{threshold}, conf{threshold}, p{threshold}"
        for threshold in CONFIDENCE_THRESHOLDS
    )
    candidates = (
        last_per_key(dated_predictions, ["as_of_date", "player_id"], GAME_ORDER)
        .selectExpr(
            "*",
            f"stack({len(CONFIDENCE_THRESHOLDS)}, {stack_args}) AS (threshold, confidence, probability)",
        )
        .filter(all_finite(["confidence"]))
    )
    group_cols = ["as_of_date", "threshold"]
    picks = top_per_key(
        candidates, group_cols, [desc("confidence"), "player_id"], top_n, "pick_rank"
    )
    output_cols = [
        "pick_rank",
        "player_id",
        "game_id",
        "confidence",
        "probability",
        "mu_pts",
        "sigma_pts",
    ]
    return with_player_names(picks.select(*group_cols, *output_cols), players)


def select_likeliest_and_safest(predictions: DataFrame) -> DataFrame:
    """For each date and game, select the player most likely to reach 20 points and the one with the lowest sigma."""
    player_struct = "struct(player_id, p20, sigma_pts AS sigma)"
    per_game = (
        predictions.filter(all_finite(["p20", "sigma_pts"]))
        .groupBy("as_of_date", "game_id")
        .agg(
            expr("count(*) AS player_count"),
            expr(
                f"min_by({player_struct}, struct(-p20, sigma_pts, player_id)) AS likeliest"
            ),
            expr(
                f"min_by({player_struct}, struct(sigma_pts, -p20, player_id)) AS safest"
            ),
        )
    )
    struct_cols = ("likeliest", "safest")
    fields = ("player_id", "p20", "sigma")
    flatten_exprs = [
        f"{struct_col}.{field} AS {struct_col}_{field}"
        for struct_col in struct_cols
        for field in fields
    ]
    return per_game.selectExpr("as_of_date", "game_id", "player_count", *flatten_exprs)


def risk_classes(
    predictions: DataFrame, players: DataFrame, low_cutoff: float, high_cutoff: float
) -> DataFrame:
    """Classify risk by standard deviation alone, since a high-confidence pick can still be volatile."""
    classified = predictions.select(
        *SNAPSHOT_KEY,
        "sigma_pts",
        "conf20",
        lit(float(low_cutoff)).alias("low_cut"),
        lit(float(high_cutoff)).alias("high_cut"),
        risk_class("sigma_pts", low_cutoff, high_cutoff).alias("risk_class"),
    )
    return with_player_names(classified, players)
