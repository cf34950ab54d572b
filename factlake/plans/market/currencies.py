"""Convert values to USD using exchange rates implied by figures reported in two currencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.ordering import with_position
from factlake.operators.sieves import build_bloom_filter, with_may_match
from factlake.plans.marts.financials import GRAIN
from factlake.runtime.sizing import broadcast_aggregate_if_small

_FIGURE_KEY = ("cik", "raw_tag", "accession_number", "period_start", "period_end")
_FILING_HASH = "xxhash64(cik, accession_number)"


def compute_implied_rates(normalized: DataFrame) -> DataFrame:
    """Compute the exact lower median ``usd_rate`` and quote count per ``unit`` and ``rate_year``.

    A quote is a figure's maximum positive USD value divided by its maximum in the other unit. The
    median is robust to scale errors. USD-only filings yield no quotes and are pruned with a Bloom
    filter before any shuffle.
    """
    positive = normalized.filter("period_end IS NOT NULL AND value > 0")
    non_usd_bloom = build_bloom_filter(positive.filter("unit != 'USD'"), _FILING_HASH)
    figures = (
        with_may_match(positive, non_usd_bloom, _FILING_HASH)
        .filter("may_match")
        .groupBy(F.struct(*_FIGURE_KEY).alias("figure"), "unit")
        .agg(F.max("value").alias("value"))
    )
    usd_figures = figures.filter("unit = 'USD'").selectExpr(
        "figure", "value AS dollars"
    )
    quotes = (
        figures.filter("unit != 'USD'")
        .join(usd_figures, "figure")
        .selectExpr(
            "unit",
            "year(figure.period_end) AS rate_year",
            "dollars / value AS usd_rate",
            "xxhash64(figure) AS tie_break",
        )
    )
    ranked = with_position(quotes, ["unit", "rate_year"], ["usd_rate", "tie_break"])
    medians = ranked.filter("position = (group_size + 1) div 2")
    return medians.selectExpr("unit", "rate_year", "group_size AS quotes", "usd_rate")


def convert_to_usd(authoritative_facts: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each value to USD at its unit's latest rate as of the period-end year, if any."""
    next_year = (
        "lead(rate_year) OVER (PARTITION BY unit ORDER BY rate_year) AS next_year"
    )
    rate_ranges = broadcast_aggregate_if_small(
        rates.selectExpr("*", next_year).withColumnRenamed("unit", "rate_unit")
    )
    join_condition = """unit = rate_unit AND year(period_end) >= rate_year
        AND (next_year IS NULL OR year(period_end) < next_year)"""
    joined = authoritative_facts.join(rate_ranges, F.expr(join_condition), "left")
    return joined.withColumn(
        "usd_rate", F.expr("if(unit = 'USD', 1D, usd_rate)")
    ).selectExpr(
        *GRAIN,
        "unit",
        "value",
        "rate_year",
        "quotes",
        "usd_rate",
        "value * usd_rate AS usd_value",
    )
