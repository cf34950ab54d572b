"""Exact peer ranks and quantiles. No year or industry needs to fit in a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.ordering import exact_quantiles, with_standing
from factlake.operators.ranking import top_per_group
from factlake.plans.marts.dimension import with_company
from factlake.plans.marts.metrics import unpivot_metrics, explode_scopes

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Maps each factor's rank column to its SQL expression, signed so that higher is better.
FACTORS = {
    "roe_rank": "roe",
    "margin_rank": "net_margin",
    "growth_rank": "revenue_growth_yoy",
    "leverage_rank": "-debt_to_equity",
}


def compute_quartiles(mart: DataFrame) -> DataFrame:
    """Compute quartiles per metric and year, both overall and by industry."""
    metric_values = unpivot_metrics(mart, ["cik", "fiscal_year", "industry"]).filter(
        "value IS NOT NULL"
    )
    group_cols = ["fiscal_year", "scope", "industry", "metric"]
    quartiles = exact_quantiles(
        explode_scopes(metric_values), group_cols, "value", "cik", QUARTILES
    )
    return quartiles.withColumnRenamed("group_size", "companies")


def compute_percentiles(mart: DataFrame) -> DataFrame:
    """Compute each company's rank and percentile within its industry, per metric and year."""
    with_industry = mart.filter("industry IS NOT NULL")
    metric_values = unpivot_metrics(
        with_industry, ["cik", "fiscal_year", "industry"]
    ).dropna(subset="value")
    return with_standing(
        metric_values, ["industry", "fiscal_year", "metric"], "value", "cik"
    ).selectExpr(
        "cik",
        "fiscal_year",
        "metric",
        "industry",
        "value",
        "group_size AS peers",
        "greater + 1 AS peer_rank",
        "try_divide(smaller, group_size - 1) AS percentile",
    )


def rank_by_composite_score(
    metrics: DataFrame, dim_company: DataFrame, top_n: int = 25
) -> DataFrame:
    """Return the ``top_n`` companies per year with the lowest sum of ranks across ``FACTORS``."""
    not_null_filter = " AND ".join(f"{expr} IS NOT NULL" for expr in FACTORS.values())
    stack_args = ", ".join(
        f"'{rank_col}', {expr}" for rank_col, expr in FACTORS.items()
    )
    factor_values = metrics.filter(
        f"total_equity > 0 AND {not_null_filter}"
    ).selectExpr(
        "cik", "fiscal_year", f"stack({len(FACTORS)}, {stack_args}) AS (factor, value)"
    )
    rank_exprs = [
        F.expr(f"max(if(factor = '{rank_col}', greater + 1, NULL)) AS {rank_col}")
        for rank_col in FACTORS
    ]
    scored = (
        with_standing(factor_values, ["fiscal_year", "factor"], "value", "cik")
        .groupBy("cik", "fiscal_year")
        .agg(*rank_exprs, F.expr("sum(greater + 1) AS score"))
    )
    top_companies = top_per_group(scored, ["fiscal_year"], ["score", "cik"], top_n)
    return with_company(top_companies, dim_company, "ticker", "name").select(
        "fiscal_year", "position", "cik", "ticker", "name", *FACTORS, "score"
    )
