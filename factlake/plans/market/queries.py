"""Market data queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from factlake.plans.market import backtest, currencies, prices
from factlake.plans.marts.financials import authoritative
from factlake.plans.marts.models import (
    ANNUAL_FILTER,
    USD_FILTER,
    Models,
    build_concept_filter,
)
from factlake.runtime.scratch import materialize
from factlake.sources.tables import InputTables


def price_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each authoritative fact with its period-end closing price. The price table is optional."""
    tables = InputTables(spark, data_dir)
    models = Models(tables)
    return prices.with_period_end_price(
        models.authoritative(), models.dimension(), tables.optional("closing_prices")
    )


def valuation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market cap and price multiples for each company-year."""
    models = Models.from_folder(spark, data_dir)
    shares = prices.get_annual_share_counts(models.facts())
    return prices.compute_valuations(
        models.authoritative(ANNUAL_FILTER),
        shares,
        models.dimension(),
        models.tables["closing_prices"],
    )


def currency_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert authoritative values to USD at the rates implied by dual-currency filings."""
    normalized = materialize(
        Models.from_folder(spark, data_dir).normalized().drop("fact_id")
    )
    return currencies.convert_to_usd(
        authoritative(normalized), currencies.compute_implied_rates(normalized)
    )
