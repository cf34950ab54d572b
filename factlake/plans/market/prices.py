"""Join prices to fundamentals by date and compute valuation multiples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.joins import lookup_join
from factlake.operators.ranking import first_per_group
from factlake.plans.ingest.versions import get_current_facts
from factlake.plans.marts.financials import GRAIN, pivot_concepts

SHARES_OUTSTANDING = (
    "taxonomy = 'dei' AND raw_tag = 'CommonSharesInIssue' AND unit = 'shares'"
)

# Maximum lookback from a share count's date when finding the latest closing price.
MAX_PRICE_AGE_DAYS = 7

# Valuation multiple -> denominator column. The numerator is always market cap.
MULTIPLES = {
    "price_to_earnings": "net_income",
    "price_to_sales": "revenue",
    "price_to_book": "total_equity",
}


def clean_prices(closing_prices: DataFrame) -> DataFrame:
    """Deduplicate prices by upper-cased ticker and date, keeping the highest positive close."""
    return (
        closing_prices.filter("close_price > 0")
        .groupBy(F.upper("ticker").alias("ticker"), "price_date")
        .agg(F.max("close_price").alias("close_price"))
    )


def get_issuer_tickers(dimension: DataFrame) -> DataFrame:
    """Return the current upper-cased ticker of each issuer that has one."""
    listed = dimension.filter("is_current AND ticker IS NOT NULL")
    return listed.selectExpr("cik", "upper(ticker) AS ticker")


def with_period_end_price(
    authoritative_facts: DataFrame, dimension: DataFrame, closing_prices: DataFrame
) -> DataFrame:
    """Add the period-end closing price to authoritative facts, or null if there is none.

    A ticker has at most one cleaned price per day, so its prices fit in a single map. Joining that
    map by issuer avoids shuffling facts that are already partitioned by issuer.
    """
    price_maps = (
        clean_prices(closing_prices)
        .filter("price_date IS NOT NULL")
        .groupBy("ticker")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(price_date, close_price))) AS closes"
            )
        )
    )
    joined = authoritative_facts.join(
        get_issuer_tickers(dimension).join(price_maps, "ticker", "left"), "cik", "left"
    )
    close_price = F.try_element_at("closes", F.col("period_end")).alias("close_price")
    return joined.select(*GRAIN, "value", "period_end", "ticker", close_price)


def get_annual_share_counts(facts: DataFrame) -> DataFrame:
    """Return each company-year's latest ``shares`` outstanding and their as-of date (``counted``)."""
    reported = get_current_facts(
        facts, f"{SHARES_OUTSTANDING} AND fp = 'FY' AND end_date IS NOT NULL"
    )
    order = ["filed DESC", "accn DESC", "end_date DESC", "value DESC"]
    latest = first_per_group(reported, ["cik", "fy"], order)
    return latest.selectExpr(
        "cik", "fy AS fiscal_year", "value AS shares", "end_date AS counted"
    )


def compute_valuations(
    annual_facts: DataFrame,
    share_counts: DataFrame,
    dimension: DataFrame,
    closing_prices: DataFrame,
) -> DataFrame:
    """Compute market cap and price multiples per company-year, using only USD denominators.

    Each share count is exploded to its few candidate price dates so the lookup is an equi-join.
    """
    price_dates = (
        f"explode(sequence(counted - {MAX_PRICE_AGE_DAYS}, counted)) AS price_date"
    )
    latest_quote = (
        "max(if(close_price IS NULL, NULL, struct(price_date, close_price))) AS quote"
    )
    candidates = share_counts.join(
        get_issuer_tickers(dimension), "cik", "left"
    ).selectExpr("*", price_dates)
    market_caps = (
        lookup_join(
            candidates, clean_prices(closing_prices), ["ticker", "price_date"], "left"
        )
        .groupBy("cik", "fiscal_year")
        .agg(F.max("shares").alias("shares"), F.expr(latest_quote))
        .selectExpr("*", "shares * quote.close_price AS market_cap")
    )
    usd_facts = annual_facts.withColumn(
        "value", F.expr("if(unit = 'USD', value, NULL)")
    )
    multiples = [
        f"try_divide(market_cap, {denominator}) AS {name}"
        for name, denominator in MULTIPLES.items()
    ]
    return (
        pivot_concepts(usd_facts, "fiscal_year")
        .join(market_caps, ["cik", "fiscal_year"], "left")
        .selectExpr("cik", "fiscal_year", "shares", "quote.*", "market_cap", *multiples)
    )
