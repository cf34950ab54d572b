"""Calendarize annual results so companies with different fiscal year ends can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.plans.marts.metrics import FLOW_CONCEPTS

_SERIES_KEY = ("cik", "standard_concept", "unit")

# Periods are half-open intervals [``first``, ``after``), in days since the Unix epoch.
_YEAR_START_DAY = "unix_date(make_date(calendar_year, 1, 1))"
_NEXT_YEAR_START_DAY = "(unix_date(make_date(calendar_year, 12, 31)) + 1)"


def calendarize(authoritative_facts: DataFrame) -> DataFrame:
    """Prorate each annual flow evenly by day and sum by calendar year.

    Where periods overlap, the later fiscal year takes precedence. To avoid exploding to daily rows,
    each year is split at period boundaries; a series has at most one period per fiscal year.
    """
    intervals = (
        authoritative_facts.filter(F.col("standard_concept").isin(*FLOW_CONCEPTS))
        .filter("fiscal_period = 'FY' AND period_start <= period_end")
        .selectExpr(
            "*",
            "explode(sequence(year(period_start), year(period_end))) AS calendar_year",
        )
        .selectExpr(
            *_SERIES_KEY,
            "calendar_year",
            f"""struct(fiscal_year, value / (datediff(period_end, period_start) + 1) AS daily,
                greatest(unix_date(period_start), {_YEAR_START_DAY}) AS first,
                least(unix_date(period_end) + 1, {_NEXT_YEAR_START_DAY}) AS after) AS piece""",
        )
    )
    segments_sql = """filter(
        transform(cuts, (cut, i) -> struct(get(cuts, i + 1) - cut AS days,
            array_max(filter(pieces, p -> p.first <= cut AND cut < p.after)).daily AS daily)),
        stretch -> stretch.daily IS NOT NULL)"""
    return (
        intervals.groupBy(*_SERIES_KEY, "calendar_year")
        .agg(F.collect_list("piece").alias("pieces"))
        .selectExpr("*", "sort_array(array_union(pieces.first, pieces.after)) AS cuts")
        .selectExpr("*", f"{segments_sql} AS stretches")
        .selectExpr(
            *_SERIES_KEY,
            "calendar_year",
            "aggregate(stretches, 0D, (total, s) -> total + s.days * s.daily) AS value",
            "aggregate(stretches, 0, (total, s) -> total + s.days) AS covered_days",
        )
        .selectExpr(
            "*",
            f"covered_days = {_NEXT_YEAR_START_DAY} - {_YEAR_START_DAY} AS complete",
        )
    )
