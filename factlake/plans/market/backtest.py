"""Join prices to point-in-time earnings and backtest a net margin screen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.joins import tiled_join
from factlake.operators.ordering import with_position
from factlake.operators.ranking import first_per_group
from factlake.plans.market.prices import get_issuer_tickers
from factlake.plans.marts.financials import pivot_concepts

RESULT_CONCEPTS = ("net_income", "revenue")
QUINTILES = 5


def with_point_in_time_earnings(
    prices: DataFrame, dimension: DataFrame, fact_history: DataFrame
) -> DataFrame:
    """Join each issuer's cleaned prices to its latest annual USD results filed before the price date.

    This is a sort-based as-of join: prices and announcements are unioned, then the latest
    announcement is forward-filled per issuer. Each issuer has at most one price per day.
    """
    quotes = tiled_join(get_issuer_tickers(dimension), prices, "ticker")
    announcements = _build_earnings_announcements(fact_history).selectExpr(
        "cik",
        "known_from AS price_date",
        "struct(fiscal_year, known_from, net_income, revenue) AS news",
    )
    as_of_window = "PARTITION BY cik ORDER BY price_date, news IS NOT NULL ROWS UNBOUNDED PRECEDING"
    return (
        quotes.unionByName(announcements, allowMissingColumns=True)
        .selectExpr("*", f"max(news) OVER ({as_of_window}) AS latest")
        .filter("news IS NULL")
        .selectExpr(
            "cik",
            "price_date",
            "ticker",
            "close_price",
            "latest.fiscal_year",
            "latest.net_income",
            "latest.revenue",
            "try_divide(latest.net_income, latest.revenue) AS net_margin",
        )
    )


def get_month_end_prices(prices: DataFrame) -> DataFrame:
    """Return each ticker's last cleaned price in each calendar month."""
    return first_per_group(
        prices, ["ticker", "trunc(price_date, 'month')"], ["price_date DESC"]
    )


def compute_margin_quintile_returns(
    month_ends: DataFrame, max_age_years: int = 2
) -> DataFrame:
    """Compute the mean next-month return for each month and point-in-time net margin quintile."""
    month_window = "OVER (PARTITION BY cik ORDER BY month)"
    next_return = f"""if(lead(month) {month_window} = add_months(month, 1),
        lead(close_price) {month_window} / close_price - 1, NULL) AS next_return"""
    eligible = (
        month_ends.selectExpr("*", "trunc(price_date, 'month') AS month")
        .selectExpr("*", next_return)
        .filter(
            f"net_margin IS NOT NULL AND fiscal_year >= year(month) - {int(max_age_years)}"
        )
        .select("month", "cik", "net_margin", "next_return")
    )
    quintile = f"int(1 + {QUINTILES} * (position - 1) div group_size) AS quintile"
    return (
        with_position(eligible, ["month"], ["net_margin DESC", "cik"])
        .groupBy("month", F.expr(quintile))
        .agg(
            F.expr("count(*) AS issuers"),
            F.expr("count(next_return) AS priced"),
            F.expr("avg(next_return) AS mean_return"),
        )
    )


def _build_earnings_announcements(fact_history: DataFrame) -> DataFrame:
    """Return each fiscal year's net income and revenue as of every date on which either changed.

    Forward-filling is safe because a USD value can only be superseded by another USD value.
    """
    fill_window = (
        "IGNORE NULLS OVER (PARTITION BY cik, fiscal_year ORDER BY known_from)"
    )
    annual = fact_history.filter("fiscal_period = 'FY' AND unit = 'USD'").filter(
        F.col("standard_concept").isin(*RESULT_CONCEPTS)
    )
    return (
        pivot_concepts(annual, "fiscal_year", "known_from")
        .withColumns({c: F.expr(f"last({c}) {fill_window}") for c in RESULT_CONCEPTS})
        .filter("net_income IS NOT NULL")
    )
