"""The five standard concepts and the ten metrics that can be ranked and charted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factlake.errors import InvalidArgumentError

CONCEPTS = (
    "revenue",
    "net_income",
    "total_assets",
    "total_equity",
    "total_liabilities",
)

# Concepts that accrue over a period; the others are period-end balances.
FLOW_CONCEPTS = ("revenue", "net_income")

# Ratio name -> (numerator, denominator). A ratio is null if either is null or the denominator is 0.
RATIOS = {
    "net_margin": ("net_income", "revenue"),
    "roa": ("net_income", "total_assets"),
    "roe": ("net_income", "total_equity"),
    "debt_to_equity": ("total_liabilities", "total_equity"),
    "revenue_growth_yoy": ("revenue - previous_revenue", "previous_revenue"),
}

METRICS = (*CONCEPTS, *RATIOS)

# Display label for each metric.
LABELS = {
    "revenue": "Revenue",
    "net_income": "Net income",
    "total_assets": "Total assets",
    "total_equity": "Total equity",
    "total_liabilities": "Total liabilities",
    "net_margin": "Net margin",
    "roa": "Return on assets",
    "roe": "Return on equity",
    "debt_to_equity": "Debt / equity",
    "revenue_growth_yoy": "Revenue growth YoY",
}


def validate_metric(metric: str) -> str:
    """Validate that ``metric`` is in ``METRICS``, and so is a safe column name, then return it."""
    if metric not in METRICS:
        raise InvalidArgumentError(
            f"unknown metric {metric!r}: choose from {', '.join(METRICS)}"
        )
    return metric


def unpivot_metrics(mart: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot each mart row into ten rows of ``metric`` and ``value``, including nulls."""
    pairs = ", ".join(f"'{metric}', {metric}" for metric in METRICS)
    return mart.selectExpr(
        *id_cols, f"stack({len(METRICS)}, {pairs}) AS (metric, value)"
    )


def explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into ``scope`` 'all', with a null industry, and 'industry' if it has one."""
    scopes = (
        "explode(if(industry IS NULL, array('all'), array('all', 'industry'))) AS scope"
    )
    other_cols = [name for name in df.columns if name != "industry"]
    return df.selectExpr("*", scopes).selectExpr(
        *other_cols, "scope", "if(scope = 'industry', industry, NULL) AS industry"
    )
