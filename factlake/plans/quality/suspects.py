"""Anomaly checks. Flagged rows are reported for review but are not removed from the marts.

The inputs have one row per issuer, period and concept, so per-issuer window partitions are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.text import concat_sorted_distinct
from factlake.plans.marts.financials import pivot_concepts
from factlake.runtime.sizing import broadcast_if_small

# The accepted range for net margin is -10 to 10, inclusive.
MARGIN_OUT_OF_RANGE = "abs(net_margin) > 10"

BALANCE_CONCEPTS = ("total_assets", "total_liabilities", "total_equity")

_YEAR_WINDOW = "OVER (PARTITION BY cik ORDER BY fiscal_year)"


def find_unmapped_revenue_tags(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Find US GAAP tags containing "revenue" that are not mapped to revenue and would be dropped."""
    gaap_tags = facts.filter("taxonomy = 'us-gaap'").select("raw_tag", "taxonomy")
    revenue_tags = gaap_tags.filter("contains(lower(raw_tag), 'revenue')").distinct()
    revenue_mappings = broadcast_if_small(concept_map).filter(
        "standard_concept = 'revenue'"
    )
    return revenue_tags.join(revenue_mappings, ["raw_tag", "taxonomy"], "left_anti")


def find_orphan_rows(facts: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Find rows whose ``cik`` has no match in the company dimension."""
    return facts.join(dim_company.select("cik"), "cik", "left_anti")


def find_margin_outliers(mart: DataFrame) -> DataFrame:
    """Find company-years whose net margin is out of range, labelled low or high in ``side``."""
    return mart.filter(MARGIN_OUT_OF_RANGE).selectExpr(
        "cik",
        "fiscal_year",
        "ticker",
        "name",
        "revenue",
        "net_income",
        "net_margin",
        "if(net_margin < 0, 'low', 'high') AS side",
    )


def find_unbalanced_periods(authoritative_facts: DataFrame) -> DataFrame:
    """Find periods where assets differ by over 1% from liabilities plus equity in the same unit."""
    group_cols = ("fiscal_year", "fiscal_period", "unit")
    gap_expr = "total_assets - total_liabilities - total_equity AS gap"
    return (
        pivot_concepts(authoritative_facts, *group_cols)
        .selectExpr("cik", *group_cols, *BALANCE_CONCEPTS, gap_expr)
        .filter("100 * abs(gap) > abs(total_assets)")
    )


def find_mixed_currency_years(annual_facts: DataFrame) -> DataFrame:
    """Find company-years whose ratios or year-over-year growth mix currencies."""
    units_by_year = (
        annual_facts.repartition("cik")
        .groupBy("cik", "fiscal_year")
        .agg(
            concat_sorted_distinct("unit").alias("units"),
            F.expr("min(unit) != max(unit) AS mixed_within"),
            F.expr("max(if(standard_concept = 'revenue', unit, NULL)) AS revenue_unit"),
        )
    )
    growth_mixed_expr = f"coalesce(revenue_unit != lag(revenue_unit) {_YEAR_WINDOW}, false) AS growth_mixed"
    flagged = units_by_year.selectExpr(
        "cik", "fiscal_year", "units", "mixed_within", growth_mixed_expr
    )
    return flagged.filter("mixed_within OR growth_mixed")


def find_year_gaps(mart: DataFrame) -> DataFrame:
    """Find company-years that follow a missing year, so their growth spans multiple years."""
    return (
        mart.selectExpr("*", f"lag(fiscal_year) {_YEAR_WINDOW} AS previous_year")
        .selectExpr(
            "cik",
            "fiscal_year",
            "previous_year",
            "fiscal_year - previous_year - 1 AS missing_years",
            "revenue_growth_yoy",
        )
        .filter("missing_years > 0")
    )


def find_magnitude_outliers(
    annual_facts: DataFrame, factor: float = 100.0
) -> DataFrame:
    """Find values at least ``factor`` times larger or smaller than both the previous and next."""
    series_window = (
        "OVER (PARTITION BY cik, standard_concept, unit ORDER BY fiscal_year)"
    )
    with_adjacent_values = annual_facts.filter("value != 0").selectExpr(
        "cik",
        "standard_concept",
        "fiscal_year",
        "unit",
        "value",
        f"lag(value) {series_window} AS previous_value",
        f"lead(value) {series_window} AS next_value",
    )
    abs_value = F.abs("value")
    abs_previous = F.abs("previous_value")
    abs_next = F.abs("next_value")
    is_high = (abs_value >= factor * abs_previous) & (abs_value >= factor * abs_next)
    is_low = (abs_previous >= factor * abs_value) & (abs_next >= factor * abs_value)
    return with_adjacent_values.filter(is_high | is_low).withColumn(
        "direction", F.when(is_high, "high").otherwise("low")
    )
