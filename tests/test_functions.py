import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from formcast.functions.numeric import all_finite, clamp, finite_or_null, round_half_up
from formcast.functions.parsing import parse_duration_minutes, parse_leading_date
from formcast.functions.probability import (
    gaussian_nll,
    normal_survival,
    risk_class,
    sigma_from_log_var,
)
from formcast.operators.feeds import build_date_spine, dates_between, get_lookback_range
from formcast.operators.forecasts import with_scores
from formcast.schemas import SCORES
from formcast.session import create_small_dataframe
from tests.brute_force import approx_if_float
from tests.builders import INF, NAN, date_at_offset


def evaluate_expression(spark, expression, values, data_type="double"):
    df = create_small_dataframe(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def score_distributions(spark, distributions):
    return with_scores(
        create_small_dataframe(spark, distributions, "mu_pts double, sigma_pts double")
    ).collect()


def test_numeric_guards_accept_only_finite_values(spark):
    values = [0.2, 40.0, 7.0, None, NAN, INF, -INF]
    assert evaluate_expression(spark, finite_or_null("x"), values) == [
        0.2,
        40.0,
        7.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, clamp("x", 1, 25), values) == [
        1.0,
        25.0,
        7.0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(spark, all_finite(["x"]), values) == [
        True,
        True,
        True,
        None,
        False,
        False,
        False,
    ]


def test_round_half_up_matches_spark_and_preserves_unroundable_values(spark):
    values = [i / 7919 for i in range(-500, 500)] + [
        0.125,
        -0.125,
        1e-300,
        1e300,
        INF,
        None,
    ]
    for decimals in (2, 6):
        assert evaluate_expression(
            spark, round_half_up("x", decimals), values
        ) == evaluate_expression(spark, F.round("x", decimals), values)
    assert math.isnan(evaluate_expression(spark, round_half_up("x", 6), [NAN])[0])


def test_parse_duration_minutes(spark):
    valid_cases = {
        "34:30": 34.5,
        " 34:30\t": 34.5,
        "34 : 30\n": 34.5,
        "12": 12.0,
        "+12.": 12.0,
        ".5": 0.5,
        "1e1": 10.0,
        "0:00": 0.0,
        "5:75": 6.25,
        "-1:30": -0.5,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "DNP",
        "34:",
        ":30",
        "1:02:03",
        "PT34M30S",
        "12f",
        "1d",
        "1_0",
        "1,5",
        "١٢",
    ]
    assert evaluate_expression(
        spark, parse_duration_minutes("x"), list(valid_cases), "string"
    ) == list(valid_cases.values())
    assert evaluate_expression(
        spark, parse_duration_minutes("x"), invalid_inputs, "string"
    ) == [None] * len(invalid_inputs)


def test_parse_leading_date(spark):
    valid_inputs = [
        "2024-02-29",
        "2024-02-29T00:00:00",
        "2024-02-29 or later",
        "2024-02-291",
    ]
    invalid_inputs = [
        None,
        "",
        "TBD",
        "2025-02-29",
        "2025-13-01",
        "2025-1-5",
        " 2025-01-05",
        "2025",
        "0000-01-01",
        "2025/01/05",
    ]
    assert evaluate_expression(
        spark, parse_leading_date("x"), valid_inputs, "string"
    ) == [date(2024, 2, 29)] * len(valid_inputs)
    assert evaluate_expression(
        spark, parse_leading_date("x"), invalid_inputs, "string"
    ) == [None] * len(invalid_inputs)


def test_date_ranges_are_inclusive_and_never_descending(spark):
    assert get_lookback_range(date(2025, 3, 3)) == (date(2025, 2, 24), date(2025, 3, 2))
    assert dates_between(date_at_offset(0), date_at_offset(2)) == [
        date_at_offset(0),
        date_at_offset(1),
        date_at_offset(2),
    ]
    for start, end in [
        (date_at_offset(0), date_at_offset(2)),
        (date_at_offset(0), date_at_offset(0)),
        (date_at_offset(5), date_at_offset(0)),
    ]:
        assert [
            row.d for row in build_date_spine(spark, start, end, "d").collect()
        ] == dates_between(start, end)


def test_normal_survival_has_double_precision(spark):
    z_scores = [step / 100 for step in range(-4000, 4001)] + [-1e300, 1e300, -INF, INF]
    expected = [0.5 * math.erfc(z / math.sqrt(2)) for z in z_scores]
    assert evaluate_expression(spark, normal_survival("x"), z_scores) == pytest.approx(
        expected, rel=0, abs=1e-15
    )


def test_scores_of_known_distributions(spark):
    expected = {
        (19.5, 6.7): (0.772247, 0.5, 0.227753, 0.067779, 50.0, 22.7753, 6.7779),
        (25.0, 5.0): (
            0.982136,
            0.864334,
            0.539828,
            0.18406,
            115.8207,
            72.3369,
            24.6641,
        ),
        (30.0, 0.2): (1.0, 1.0, 1.0, 0.691462, 670.0, 670.0, 463.2798),
        (None, 5.0): (None,) * 7,
        (20.0, NAN): (None,) * 7,
        (INF, 5.0): (None,) * 7,
    }
    for row, scores in zip(
        score_distributions(spark, list(expected)), expected.values(), strict=True
    ):
        assert [row[name] for name in SCORES] == [
            approx_if_float(value, 1e-5) for value in scores
        ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(st.floats(-1e6, 1e6), st.floats(-50, 50)), min_size=30))
def test_scores_do_not_increase_with_threshold(spark, distributions):
    for row in score_distributions(spark, distributions):
        assert 1 >= row.p15 >= row.p20 >= row.p25 >= row.p30 >= 0
        assert 670 >= row.conf20 >= row.conf25 >= row.conf30 >= 0


def test_gaussian_nll_and_sigma_from_log_var(spark):
    assert evaluate_expression(
        spark, gaussian_nll("x", lit(10.0), lit(0.0)), [12.0]
    ) == pytest.approx([1.999998], abs=1e-9)
    assert evaluate_expression(
        spark, sigma_from_log_var("x"), [0.0, math.log(49)]
    ) == pytest.approx([1, 7])


def test_risk_class_upper_bounds_are_inclusive(spark):
    classes = evaluate_expression(
        spark, risk_class("x", 5, 8), [0.0, 5.0, 5.1, 8.0, 8.1, None, NAN, INF]
    )
    assert classes == ["lock", "lock", "warning", "warning", "avoid", None, None, None]
    with pytest.raises(ValueError):
        risk_class("x", 8, 5)
