"""Scalar SQL expressions, evaluated on hand-picked values."""

from datetime import date

import numpy as np
import pytest

from airshed.config import Pollutant
from airshed.functions import dates, numbers, pollutants, text
from airshed.functions.sql import literal


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(evaluate):
    values = [
        "it's",
        "back\\slash",
        "Jesień",
        0.1 + 0.2,
        1e-300,
        float("inf"),
        2**62,
        date(2024, 2, 29),
        None,
    ]
    assert evaluate(*map(literal, values)) == values


def test_only_iso_dates_are_parsed(evaluate):
    valid = ["2024-02-29", "2024-02-29T23:00:00Z", "2024-02-29 00:00:00", "2024-02-29x"]
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-9 ",
        "2024-02-9T",
        "02024-2-09",
        "+2024-2-09",
        "2024-2- 09",
    ]
    invalid += [
        "20240229",
        "29.02.2024",
        " 2024-02-29",
        "2024",
        "",
        "0000-01-01",
        "2024-02-é9",
        "-024-02-09",
    ]
    parsed = evaluate(
        *(dates.parse_iso_date(literal(date_str)) for date_str in valid + invalid)
    )
    assert parsed == [date(2024, 2, 29)] * len(valid) + [None] * len(invalid)


def test_utc_date_ignores_session_time_zone(evaluate):
    timestamps = [
        "2021-12-31T23:00:00Z",
        "2022-01-01T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ]
    utc_dates = evaluate(
        *(dates.utc_date(f"TIMESTAMP '{timestamp}'") for timestamp in timestamps)
    )
    assert utc_dates == [date(2021, 12, 31), date(2022, 1, 1), date(1969, 12, 31)]


def test_month_to_season(evaluate):
    labels = evaluate(*(dates.month_to_season(str(month)) for month in range(1, 13)))
    assert labels == ["Zima"] * 2 + ["Wiosna"] * 3 + ["Lato"] * 3 + ["Jesień"] * 3 + [
        "Zima"
    ]


def test_pollutant_names_are_lowercased_and_trimmed(evaluate):
    names = [
        "pm25",
        " PM25 ",
        "pm25\t",
        "\N{NO-BREAK SPACE}Pm25\N{EM SPACE}\n",
        "pm 25",
    ]
    assert evaluate(
        *(text.normalize_pollutant_name(literal(name), ["pm25"]) for name in names)
    ) == ["pm25"] * 4 + ["pm 25"]


def test_parse_reported_total(evaluate):
    raw_totals = ["12", ">1000", "> 40 ", "500+", "many", "", None]
    totals = evaluate(
        *(
            text.parse_reported_total(f"string({literal(value)})", "<>", -1)
            for value in raw_totals
        )
    )
    assert totals == [12, 1000, 40, -1, -1, -1, 0]


def test_quantile_interpolation_matches_numpy(evaluate):
    probabilities = [0, 0.25, 0.5, 0.75, 0.995, 1]
    actual = evaluate(
        *(
            numbers.quantile_from_sorted("array(1D, 2D, 3D, 10D)", p)
            for p in probabilities
        )
    )
    assert actual == pytest.approx(np.quantile([1, 2, 3, 10], probabilities))
    assert evaluate(
        numbers.quantile_from_sorted("CAST(array() AS ARRAY<DOUBLE>)", 0.5)
    ) == [None]


def test_percent_with_zero_denominator_is_null(evaluate):
    assert evaluate(numbers.percent("1", "4"), numbers.percent("0", "0")) == [
        25.0,
        None,
    ]


def test_pollutant_without_limits_passes_and_is_never_flagged(spark):
    unbounded_pollutants = [Pollutant("so2", guideline=None, ceiling=None)]
    flags_df = spark.sql("SELECT 'so2' AS parameter, 1e9 AS value").selectExpr(
        pollutants.exceedance_flag("value", unbounded_pollutants),
        f"{pollutants.outside_physical_range(unbounded_pollutants)} IS TRUE",
    )
    assert tuple(flags_df.first()) == (0, False)
