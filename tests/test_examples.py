from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from formcast.model.examples import (
    Scaler,
    scaler_statistics,
    split_by_time,
    filter_valid_examples,
)
from formcast.operators.profiles import profile_columns
from formcast.schemas import EXAMPLES
from formcast.session import create_small_dataframe
from tests.builders import (
    INF,
    NAN,
    make_model_inputs,
    date_at_offset,
    examples,
    create_table_df,
    collect_sorted_rows,
)


def make_dated_examples(*day_offsets):
    label = {"next_points": 5.0}
    return [
        make_model_inputs(
            example_id=example_id, next_game_date=date_at_offset(day_offset), **label
        )
        for example_id, day_offset in enumerate(day_offsets)
    ]


def split_examples(spark, rows):
    return split_by_time(create_table_df(spark, EXAMPLES, rows), EXAMPLES.key)


def test_filters_out_examples_with_null_or_non_finite_values(spark):
    overrides = [
        {},
        {"rest_days": None},
        {"pts_std_10": NAN},
        {"min_std_10": -INF},
        {"next_points": NAN},
    ]
    rows = [
        row | override
        for row, override in zip(
            make_dated_examples(*range(6)), [*overrides, {"next_game_date": None}]
        )
    ]
    assert collect_sorted_rows(
        filter_valid_examples(create_table_df(spark, EXAMPLES, rows)), "example_id"
    ) == [(0,)]


def test_casts_strings_to_numbers(spark):
    string_label_df = create_table_df(
        spark, EXAMPLES, make_dated_examples(0, 1)
    ).withColumn("next_points", expr("if(example_id = 0, '7', 'DNP')"))
    assert collect_sorted_rows(
        filter_valid_examples(string_label_df), "example_id", "next_points"
    ) == [(0, 7.0)]


def test_split_cutoff_is_interpolated_between_rows(spark):
    split = split_examples(spark, make_dated_examples(25, 6, 10, 12, 13, 18, 20, 22))
    assert split.cutoff_day == pytest.approx(
        (date_at_offset(20) - date(1970, 1, 1)).days + 1.2, abs=1e-9
    )
    assert (split.train_rows, split.validation_rows) == (6, 2)
    assert collect_sorted_rows(
        split.in_time_order().filter("split = 'validation'"), "row_no", "example_id"
    ) == [(7, 7), (8, 0)]


def test_train_and_validation_dates_do_not_overlap(spark):
    assert split_examples(spark, make_dated_examples(0, 1, 1, 1, 1, 1))[3:] == (6, 0)
    empty_split = split_examples(spark, [])
    assert empty_split[2:] == (None, 0, 0)
    assert (
        empty_split.in_time_order().count()
        == scaler_statistics(empty_split.training).count()
        == 0
    )


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_columns(spark):
    df = create_small_dataframe(
        spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "a double, b double"
    )
    scaler = Scaler.fit(df, ["a", "b"])
    assert scaler.by_name() == {"a": (2.0, pytest.approx(0.816497)), "b": (0.1, 1.0)}
    assert collect_sorted_rows(scaler.transform(df), "z_a", "z_b")[0] == (
        pytest.approx(-1.224745),
        0.0,
    )


def test_column_profile_is_within_error_bounds(spark):
    values = np.round(np.random.default_rng(0).lognormal(size=30_000), 3)
    rows = [(value, -0.0 if value < 1 else 0.0, None) for value in values.tolist()] + [
        (NAN, INF, NAN)
    ]
    df = create_small_dataframe(spark, rows, "wide double, zero double, absent double")
    profile = {
        row.column_name: row for row in profile_columns(df, df.columns).collect()
    }

    wide_stats = profile["wide"]
    assert (wide_stats.missing_count, wide_stats.value_count, wide_stats.max_value) == (
        1,
        len(values),
        values.max(),
    )
    assert wide_stats.distinct_values == pytest.approx(len(set(values)), rel=0.05)
    for quantile, estimate in [
        (0.01, wide_stats.p01),
        (0.5, wide_stats.p50),
        (0.99, wide_stats.p99),
    ]:
        assert (
            (values < estimate).mean() - 0.002
            <= quantile
            <= (values <= estimate).mean() + 0.002
        )
    assert profile["zero"].distinct_values == 1
    assert profile["absent"][1:] == (len(rows), 0, 0, *[None] * 5)
    assert collect_sorted_rows(profile_columns(df.limit(0), ["wide"])) == [
        ("wide", 0, 0, 0, *[None] * 5)
    ]
