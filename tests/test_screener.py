"""Tests for screener parameters, using a small mart of synthetic companies."""

import pytest

from factlake.errors import MissingInputError
from factlake.plans.marts.metrics import METRICS
from factlake.plans.screener import screens

SPECIAL_CHARS_TEXT = 'Tools\' \\ "Dies" -- %'


@pytest.fixture(scope="module")
def mart(spark):
    rows = [
        (1, "ANV", SPECIAL_CHARS_TEXT, 2022, 390.0, 1.9),
        (1, "ANV", SPECIAL_CHARS_TEXT, 2023, 380.0, 1.5),
        (2, "BLT", SPECIAL_CHARS_TEXT, 2023, 210.0, 0.3),
        (3, None, "Chips", 2023, 60.0, None),
        (4, "DRL", "Chips", 2023, 60.0, 0.7),
        (5, "EEL", None, 2021, None, 0.1),
    ]
    schema = "cik long, ticker string, industry string, fiscal_year int, revenue double, roe double"
    placeholder_metrics = [
        f"0D AS {metric}" for metric in METRICS if metric not in ("revenue", "roe")
    ]
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "ticker AS name", *placeholder_metrics
    )


def collect_column(df, column="cik"):
    return [row[column] for row in df.collect()]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, [1, 1, 2, 4, 3]),
        ({"fiscal_year": 2023, "ascending": True}, [4, 3, 2, 1]),
        (
            {
                "metric": "roe",
                "industry": SPECIAL_CHARS_TEXT,
                "limit": 1,
                "ascending": True,
            },
            [2],
        ),
        ({"metric": "roe", "industry": "Chips"}, [4]),
        ({"industry": "x' OR '1'='1"}, []),
    ],
)
def test_screen(mart, settings, expected):
    assert collect_column(screens.screen(mart, **settings)) == expected


def test_unknown_metric_raises_error_listing_valid_metrics(mart):
    with pytest.raises(ValueError, match="ebitda.*debt_to_equity"):
        screens.screen(mart, "ebitda")
    with pytest.raises(ValueError, match="unknown metric"):
        screens.get_company_series(mart, 1, "cik")


def test_company_series_preserves_nulls(mart):
    assert collect_column(screens.get_company_series(mart, 1), "value") == [
        390.0,
        380.0,
    ]
    assert collect_column(screens.get_company_series(mart, 3, "roe"), "value") == [None]


@pytest.mark.parametrize(
    ("cik", "year", "expected"),
    [(2, None, [1, 2]), (2, 2022, [1]), (5, None, []), (9, 2023, [])],
)
def test_peers(mart, cik, year, expected):
    assert collect_column(screens.get_company_peers(mart, cik, year)) == expected


def test_unbuilt_marts_are_reported(warehouse):
    assert not screens.marts_available(warehouse)
    with pytest.raises(MissingInputError, match="not built"):
        screens.published(warehouse)
