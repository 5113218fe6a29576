"""Parse feed text into typed values. Malformed input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    schema_of_variant,
    substring_index,
    when,
)

from formcast.functions.numeric import as_column

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DURATION_PATTERN = (
    rf"(?U)\A\s*({_DECIMAL_PATTERN})\s*(?::\s*({_DECIMAL_PATTERN})\s*)?\z"
)
_LEADING_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_duration_minutes(text: Column | str) -> Column:
    """Parse a decimal (``12.5``) or ``MM:SS`` (``34:30``) duration into minutes, ignoring surrounding whitespace.

    Seconds are not range-checked, and each component has its own sign: ``5:75`` is 6.25, ``-1:30`` is -0.5.
    """
    minutes = regexp_extract(text, _DURATION_PATTERN, 1).try_cast("double")
    seconds = regexp_extract(text, _DURATION_PATTERN, 2).try_cast("double")
    return minutes + coalesce(seconds / 60.0, lit(0.0))


def parse_leading_date(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    return regexp_extract(text, _LEADING_DATE_PATTERN, 0).try_cast("date")


def json_type(variant: Column | str) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``.

    A SQL null returns ``absent``.
    """
    type_name = lower(substring_index(schema_of_variant(as_column(variant)), "<", 1))
    type_expr = when(type_name.isin("string", "boolean", "object", "array"), type_name)
    return (
        type_expr.when(type_name == "void", "null")
        .when(type_name.isNull(), "absent")
        .otherwise("number")
    )


def json_text(variant: Column | str) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null. Numbers are not coerced to strings."""
    variant = as_column(variant)
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def json_integer(variant: Column | str, data_type: str) -> Column:
    """Cast a variant to ``data_type`` if it is a JSON integer in range. ``"5"`` and ``5.0`` return null."""
    variant = as_column(variant)
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast(data_type))
