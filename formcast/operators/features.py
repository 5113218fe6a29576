"""Build the game log and derive pre-game features and labels from each player's history.

A player's stat lines are ordered by date and then by game id, across seasons. Window frames are row-based, not
date-based: a null occupies a row in the frame but is ignored by aggregates. Features use only preceding rows,
never the current game.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, lag, lead, lit

from formcast.functions.numeric import finite_or_null
from formcast.operators.keyed import prepare_dimension_join, top_per_key
from formcast.operators.timeline import Timeline
from formcast.schemas import INPUTS, LABEL, LABEL_DATE, LINE_KEY, SNAPSHOT_KEY

GAME_ORDER = ("game_date", "game_id")

# Maps each rolling feature to its (aggregate function, source column, window size in rows).
ROLLING_INPUTS = {
    "rolling_pts_5": ("avg", "points", 5),
    "rolling_pts_10": ("avg", "points", 10),
    "pts_std_10": ("stddev_samp", "points", 10),
    "rolling_min_5": ("avg", "minutes", 5),
    "rolling_min_10": ("avg", "minutes", 10),
    "min_std_10": ("stddev_samp", "minutes", 10),
}
HISTORY_LINES = max(window_size for _, _, window_size in ROLLING_INPUTS.values())

# A stat line gets a feature row only if these are non-null, which requires at least two preceding rows.
REQUIRED_HISTORY = ("rolling_pts_10", "pts_std_10", "rolling_min_10")
HAS_HISTORY = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_HISTORY)
PROFILED_COLUMNS = (*LINE_KEY, *REQUIRED_HISTORY)


def with_home_flag_and_opponent(df: DataFrame) -> DataFrame:
    """Add ``home_flag`` and ``opponent_team_id``. A null or unmatched ``team_id`` is treated as the away team."""
    return df.selectExpr(
        "*",
        "if(team_id = home_team_id, 1, 0) AS home_flag",
        "if(team_id = home_team_id, away_team_id, home_team_id) AS opponent_team_id",
    )


def game_log(
    stats: DataFrame, games: DataFrame, through: date | None = None
) -> DataFrame:
    """Inner join stat lines to their game's date and teams, optionally up to and including the date ``through``."""
    games = prepare_dimension_join(
        games.select("game_id", "game_date", "home_team_id", "away_team_id")
    )
    games = games.filter(
        "game_date IS NOT NULL" if through is None else col("game_date") <= through
    )
    return with_home_flag_and_opponent(
        stats.withColumn("minutes", finite_or_null("minutes")).join(games, "game_id")
    )


def timeline_from_log(log: DataFrame, row_bound: int | None = None) -> Timeline:
    return Timeline(log, ["player_id"], GAME_ORDER, row_bound)


def build_player_timeline(
    stats: DataFrame, games: DataFrame, through: date | None = None
) -> Timeline:
    """Build a per-player timeline from the game log. The row count used to size its segments reads no columns."""
    return timeline_from_log(game_log(stats, games, through), row_bound=stats.count())


def build_lookahead_timeline(
    df: DataFrame, stats: DataFrame, games: DataFrame
) -> Timeline:
    """Build a timeline starting at the earliest game in ``df``, since lookahead windows need no earlier rows."""
    start_date = get_earliest_date(
        games.join(df.select("game_id").distinct(), "game_id")
    )
    return build_player_timeline(stats, games.filter(col("game_date") >= start_date))


def get_earliest_date(df: DataFrame) -> Column:
    """Return the minimum ``game_date``, or null, as a literal for predicate pushdown.

    The value is collected as a string to support dates outside Python's range.
    """
    return lit(df.selectExpr("string(min(game_date))").first()[0]).cast("date")


def get_latest_lines(
    log: DataFrame, *group_cols: str, count: int = HISTORY_LINES
) -> DataFrame:
    """Return the latest ``count`` stat lines per player and optional ``group_cols``. The latest has ``recency`` 1."""
    return top_per_key(
        log,
        ["player_id", *group_cols],
        [desc(name) for name in GAME_ORDER],
        count,
        "recency",
    )


def with_previous_date(timeline: Timeline) -> DataFrame:
    return timeline.with_window(
        lambda window: {"prev_game_date": lag("game_date").over(window)}, before=1
    )


def trailing_inputs(window: WindowSpec) -> dict[str, Column]:
    """Return the nine lag and rolling features over a window partitioned by player and sorted in game order."""
    rolling_features = {
        name: F.expr(f"{agg_func}({source_col})").over(
            window.rowsBetween(-window_size, -1)
        )
        for name, (agg_func, source_col, window_size) in ROLLING_INPUTS.items()
    }
    return {
        "rest_days": datediff("game_date", lag("game_date").over(window)),
        **rolling_features,
        "last_game_pts": lag("points").over(window).cast("double"),
        "last_game_min": lag("minutes").over(window),
    }


def _build_label_columns(window: WindowSpec, horizon: int) -> dict[str, Column]:
    return {
        LABEL: lead("points", horizon).over(window).cast("double"),
        LABEL_DATE: lead("game_date", horizon).over(window),
    }


def build_pregame_features(timeline: Timeline) -> DataFrame:
    """Return every stat line with the ten model features. Filter by ``HAS_HISTORY`` to get the rows to store."""
    return timeline.with_window(trailing_inputs, before=HISTORY_LINES)


def build_labelled_features(timeline: Timeline, horizon: int = 1) -> DataFrame:
    """Compute pre-game features and labels (the points and date ``horizon`` rows ahead) with a single sort."""
    return timeline.with_window(
        lambda window: trailing_inputs(window) | _build_label_columns(window, horizon),
        before=HISTORY_LINES,
        after=horizon,
    )


def null_count_exprs() -> list[Column]:
    """Return aggregate expressions for ``row_count`` and each profiled column's null count, aliased to its name."""
    null_counts = [
        F.expr(f"count_if({name} IS NULL) AS {name}") for name in PROFILED_COLUMNS
    ]
    return [F.expr("count(*) AS row_count"), *null_counts]


def profile_nulls(features: DataFrame) -> DataFrame:
    """Compute the null count and fraction for each key column and required history feature."""
    counts = features.agg(*null_count_exprs())
    return counts.unpivot(
        "row_count", list(PROFILED_COLUMNS), "column_name", "missing_count"
    ).selectExpr(
        "column_name",
        "row_count",
        "missing_count",
        "try_divide(missing_count, row_count) AS missing_fraction",
    )


def attach_labels(
    features: DataFrame, timeline: Timeline, horizons: tuple[int, ...] = (0, 1)
) -> DataFrame:
    """Return one row per stored feature row and horizon, labelled from the stat line ``horizon`` rows ahead."""
    label_cols = (LABEL, LABEL_DATE)

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{horizon}": expr
            for horizon in horizons
            for name, expr in _build_label_columns(window, horizon).items()
        }

    labels = timeline.with_window(build_columns, after=max(horizons))
    labels = labels.select(
        *LINE_KEY, *[f"{name}_{horizon}" for horizon in horizons for name in label_cols]
    )
    stack_args = ", ".join(
        f"{horizon}, {LABEL}_{horizon}, {LABEL_DATE}_{horizon}" for horizon in horizons
    )
    return (
        features.join(labels, list(LINE_KEY), "left")
        .selectExpr(
            "*",
            f"stack({len(horizons)}, {stack_args}) AS (horizon, {LABEL}, {LABEL_DATE})",
        )
        .select(*SNAPSHOT_KEY, "horizon", *INPUTS, *label_cols)
    )
