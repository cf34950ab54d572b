"""Quarterly values, TTM metrics and growth streaks. Assumes one input row per issuer and period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.plans.marts.financials import pivot_concepts
from factlake.plans.marts.metrics import CONCEPTS, FLOW_CONCEPTS

# The fiscal periods that end quarters 1 to 4. Q4 is only reported as part of the full year.
QUARTER_PERIODS = ("Q1", "Q2", "Q3", "FY")


def build_quarterly_values(authoritative_facts: DataFrame) -> DataFrame:
    """Return one row of USD values per company and quarter, deriving Q4 flows as FY minus Q1-Q3."""
    quarter_sql = (
        f"int(array_position(array{QUARTER_PERIODS}, fiscal_period)) AS quarter"
    )
    quarterly_facts = (
        authoritative_facts.filter("unit = 'USD'")
        .selectExpr("*", quarter_sql)
        .filter("quarter > 0")
    )

    def build_quarterly_flow_sql(flow: str) -> str:
        year_window = "OVER (PARTITION BY cik, fiscal_year)"
        prior_quarters_sql = " - ".join(
            f"max(if(quarter = {q}, {flow}, NULL)) {year_window}" for q in (1, 2, 3)
        )
        return f"if(quarter = 4, {flow} - {prior_quarters_sql}, {flow}) AS {flow}"

    value_exprs = [
        build_quarterly_flow_sql(concept) if concept in FLOW_CONCEPTS else concept
        for concept in CONCEPTS
    ]
    pivoted = pivot_concepts(quarterly_facts, "fiscal_year", "quarter")
    return pivoted.selectExpr("cik", "fiscal_year", "quarter", *value_exprs)


def compute_ttm(quarterly: DataFrame) -> DataFrame:
    """Compute trailing-twelve-month flows and ratios, null unless all four quarters are present."""
    window = (
        "OVER (PARTITION BY cik ORDER BY fiscal_year * 4L + quarter RANGE 3 PRECEDING)"
    )
    ttm_exprs = [
        f"if(count({f}) {window} = 4, sum({f}) {window}, NULL) AS ttm_{f}"
        for f in FLOW_CONCEPTS
    ]
    return quarterly.selectExpr("*", *ttm_exprs).selectExpr(
        "cik",
        "fiscal_year",
        "quarter",
        "ttm_revenue",
        "ttm_net_income",
        "try_divide(ttm_net_income, ttm_revenue) AS ttm_net_margin",
        "try_divide(ttm_net_income, total_equity) AS ttm_roe",
    )


def find_revenue_streaks(annual_metrics: DataFrame, min_years: int = 3) -> DataFrame:
    """Find consecutive years of revenue growth and each streak's compound annual growth rate."""
    window = "OVER (PARTITION BY cik ORDER BY fiscal_year)"
    growth_years = annual_metrics.selectExpr(
        "cik",
        "fiscal_year",
        "revenue",
        f"lag(fiscal_year) {window} AS year_before",
        f"lag(revenue) {window} AS revenue_before",
    ).filter(
        "year_before + 1 = fiscal_year AND 0 < revenue_before AND revenue_before < revenue"
    )
    return (
        growth_years.selectExpr("*", f"fiscal_year - row_number() {window} AS streak")
        .groupBy("cik", "streak")
        .agg(
            F.expr("min(fiscal_year) AS first_year"),
            F.expr("max(fiscal_year) AS last_year"),
            F.expr("int(count(*)) AS years"),
            F.expr("min(revenue_before) AS base_revenue"),
            F.expr("max(revenue) AS last_revenue"),
        )
        .filter(F.col("years") >= min_years)
        .withColumn("cagr", F.expr("pow(last_revenue / base_revenue, 1D / years) - 1"))
        .drop("streak")
    )
