import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plantshift.functions.csv_text import split_fields
from plantshift.functions.dates import is_bad_date, parse_day_first
from plantshift.functions.draws import keyed_uniform
from plantshift.functions.geo import haversine_miles
from plantshift.functions.lead_time import (
    handling_days,
    modelled_lead_days,
    planned_lead_days,
)
from plantshift.functions.numbers import money_ratio, one_decimal


def evaluate(spark, function, *arg_lists):
    """Evaluate a column function on each list of literal arguments and return the results."""
    columns = (
        function(*map(F.lit, args)).alias(str(i)) for i, args in enumerate(arg_lists)
    )
    return list(spark.range(1).select(*columns).first())


def test_distances_match_known_values(spark):
    miles = evaluate(
        spark,
        haversine_miles,
        (32.881893, -111.768036, 39.0, -76.0),
        (41.446333, -90.565487, 40.0, -95.0),
        (40.0, -95.0, 40.0, -95.0),
        (12.3, 45.6, -12.3, -134.4),
    )
    assert miles == pytest.approx(
        [2029.96199, 252.5813178, 0, math.pi * 3956], rel=1e-8
    )


def test_distance_is_null_when_coordinate_is_null(spark):
    assert evaluate(spark, haversine_miles, (41.0, None, 40.0, -95.0)) == [None]


def test_date_parsing_is_day_first_and_strict(spark):
    valid = {
        "03-01-2024": date(2024, 1, 3),
        "3-1-2024": date(2024, 1, 3),
        "29-2-2024": date(2024, 2, 29),
    }
    invalid = [
        "31-02-2024",
        "29-02-1900",
        "12-25-2024",
        "00-00-0000",
        "3-1-24",
        "2024-01-03",
        "3-1-2024\n",
        "3-1-2024 9:30",
    ]
    assert evaluate(spark, parse_day_first, *zip([*valid, *invalid])) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_missing_date_is_not_flagged_as_invalid(spark):
    assert (
        evaluate(spark, is_bad_date, [None], [""], ["1-1-2024"], [" "], ["pending"])
        == [False] * 3 + [True] * 2
    )


def test_handling_days_span_range_for_each_ship_mode(spark):
    ship_modes = [
        "Same Day",
        "First Class",
        "Second Class",
        "Standard Class",
        "same day",
        None,
    ]
    assert evaluate(spark, handling_days, *((mode, 0.0) for mode in ship_modes)) == [
        0,
        1,
        3,
        5,
        5,
        5,
    ]
    max_days = evaluate(
        spark, handling_days, *((mode, 1 - 2**-48) for mode in ship_modes)
    )
    assert all(
        upper_bound - 1e-9 < days < upper_bound
        for days, upper_bound in zip(max_days, [1, 3, 5, 9, 9, 9])
    )


def test_lead_time_rounds_half_to_even_and_clamps_at_zero(spark):
    # A uniform sample of 0 maps to -1 day of noise.
    cases = [(2.5, 500.0, 0.0), (3.5, 500.0, 0.0), (0.3, 0.0, 0.0), (3.0, None, 0.0)]
    assert evaluate(spark, modelled_lead_days, *cases) == [2, 4, 0, None]


def test_planned_lead_days_equal_mean_of_lead_time_formula(spark):
    ship_modes = ["Same Day", "First Class", "Second Class", "Surface"]
    assert evaluate(
        spark, planned_lead_days, *((mode, 1000.0) for mode in ship_modes)
    ) == [3, 4.5, 6.5, 9.5]


def test_keyed_samples_are_uniform_and_uncorrelated_with_each_other_and_key(spark):
    base, noise, reseeded = (
        keyed_uniform(*seed_args, "id")
        for seed_args in [(42, "base"), (42, "noise"), (43, "base")]
    )
    stats_df = spark.range(200_000).agg(
        F.min(base),
        F.max(base),
        F.avg(base),
        F.var_pop(base),
        *(F.corr(base, other) for other in (noise, reseeded, "id")),
    )
    assert list(stats_df.first()) == pytest.approx(
        [0, 1, 1 / 2, 1 / 12, 0, 0, 0], abs=0.008
    )


def test_one_decimal_has_no_thousands_separator_or_negative_zero(spark):
    values = [31.25, 31.75, -0.04, -0.0, 12345678.0, -111.25]
    assert evaluate(spark, one_decimal, *zip(values)) == [
        "31.2",
        "31.8",
        "0.0",
        "0.0",
        "12345678.0",
        "-111.2",
    ]


def test_equal_money_ratios_are_equal_doubles(spark):
    pairs = [("0.1", "0.3"), ("1", "3"), ("5", "0")]
    assert evaluate(spark, money_ratio, *(map(Decimal, pair) for pair in pairs)) == [
        1 / 3,
        1 / 3,
        None,
    ]


def test_split_fields_unquotes_values_and_rejects_malformed_quoting(spark):
    records = ['a,,"b,""c""",', '"",""""', " a , b", '"open', 'a"b', '"a" ,b']
    expected = [["a", "", 'b,"c"', ""], ["", '"'], [" a ", " b"], None, None, None]
    assert evaluate(spark, split_fields, *zip(records)) == expected


def test_split_fields_does_not_truncate_long_or_wide_records(spark):
    long_record, wide_record = evaluate(
        spark, split_fields, ['"' + 'x""' * 50_000 + '"'], [",".join(['"x"'] * 20_000)]
    )
    assert long_record == ['x"' * 50_000]
    assert wide_record == ["x"] * 20_000
