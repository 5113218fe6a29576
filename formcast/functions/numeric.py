"""Helpers for double columns, any of which may contain null, NaN or infinite values."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, lit, when


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def finite_or_null(col: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    col = as_column(col)
    return when(F.abs(col) < math.inf, col)


def all_finite(col_names: Iterable[str]) -> Column:
    """Return true where all the given columns are finite. Supports predicate pushdown to the Parquet scan."""
    return expr(
        " AND ".join(
            f"`{name}` > double('-inf') AND `{name}` < double('inf')"
            for name in col_names
        )
    )


def clamp(col: Column | str, low: float, high: float) -> Column:
    """Clamp finite values to ``[low, high]``. Non-finite values become null instead of being clamped."""
    col = as_column(col)
    return when(F.abs(col) < math.inf, least(greatest(col, lit(low)), lit(high)))


def round_half_up(col_name: str, decimals: int) -> Column:
    """Round a column half up using arithmetic. Spark's ``round`` converts every double to a decimal via a string."""
    scaled = f"abs(`{col_name}`) * 1e{decimals}"
    return expr(
        f"if({scaled} < 1e15, signum(`{col_name}`) * floor({scaled} + 0.5D) / 1e{decimals}, `{col_name}`)"
    )
