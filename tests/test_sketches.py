"""Tests that approximate aggregates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from factlake.plans.audit import queries
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_tag_reach(spark, folder):
    counts_sql = "count(*), count(DISTINCT cik), count(DISTINCT accn) FROM company_facts GROUP BY ALL"
    exact = run_sql(
        folder,
        f"""SELECT 'year', taxonomy, raw_tag, fy, {counts_sql}
            UNION ALL SELECT 'all', taxonomy, raw_tag, NULL, {counts_sql}""",
    )
    actual = to_sorted_tuples(queries.approx_tag_reach(spark, folder))
    for approx_row, exact_row in zip(actual, to_sorted_tuples(exact), strict=True):
        assert approx_row[:5] == exact_row[:5]
        assert is_within_tolerance(approx_row[5], exact_row[5]) and is_within_tolerance(
            approx_row[6], exact_row[6]
        )


def test_value_quantiles(spark, folder):
    exact = run_sql(
        folder,
        "SELECT taxonomy, raw_tag, unit, list_sort(list(value)) FROM company_facts GROUP BY ALL",
    )
    actual = to_sorted_tuples(queries.approx_value_quantiles(spark, folder))
    for row, (*group_key, values) in zip(actual, to_sorted_tuples(exact), strict=True):
        count = len(values)
        assert [*row[:5], row[8]] == [*group_key, count, values[0], values[-1]]
        for quantile, estimate in zip((0.01, 0.5, 0.99), row[5:8], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.005) * count - 1


def test_column_profile(spark, folder):
    actual = to_sorted_tuples(queries.bronze_column_profile(spark, folder))
    tables = {
        name: run_sql(folder, f"FROM {name}") for name in {row[0] for row in actual}
    }
    assert len(actual) == sum(table.num_columns for table in tables.values())
    for table, column, row_count, null_count, empty_count, distinct_count in actual:
        values = tables[table][column].to_pylist()
        assert (row_count, null_count, empty_count) == (
            len(values),
            values.count(None),
            values.count(""),
        )
        assert is_within_tolerance(distinct_count, len(set(values) - {None}))
