"""Data quality queries. Each reads its input tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factlake.functions.keys import surrogate_key
from factlake.plans.marts.financials import GRAIN
from factlake.plans.marts.models import ANNUAL_FILTER, Models, build_concept_filter
from factlake.plans.marts.staging import stage_directory
from factlake.plans.quality import suspects, upkeep
from factlake.plans.quality.drift import compute_yearly_drift
from factlake.sources.tables import InputTables


def uncovered_revenue_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revenue-like tags that the concept map would silently drop."""
    tables = InputTables(spark, data_dir)
    return suspects.find_unmapped_revenue_tags(
        tables["company_facts"], tables["concept_map"]
    )


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authoritative facts whose issuer is missing from the company dimension."""
    models = Models.from_folder(spark, data_dir)
    orphan_models = models.for_issuers(models.dimension(), exclude=True)
    return orphan_models.authoritative().select(
        surrogate_key(*GRAIN).alias("financial_key"), *GRAIN, "value", "filed_date"
    )


def margin_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company-years whose net margin is outside the accepted range."""
    return suspects.find_margin_outliers(
        Models.from_folder(spark, data_dir).annual_mart()
    )


def balance_identity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where assets differ from liabilities plus equity, suggesting a bad tag or value."""
    balance_filter = build_concept_filter(*suspects.BALANCE_CONCEPTS)
    return suspects.find_unbalanced_periods(
        Models.from_folder(spark, data_dir).authoritative(balance_filter)
    )


def mixed_unit_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company-years whose ratios or growth mix currencies, which is not visible in the mart."""
    return suspects.find_mixed_currency_years(
        Models.from_folder(spark, data_dir).authoritative(ANNUAL_FILTER)
    )


def fiscal_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each company's sequence of fiscal years."""
    return suspects.find_year_gaps(Models.from_folder(spark, data_dir).annual_metrics())


def scale_error_suspects(
    spark: SparkSession, data_dir: str, factor: float = 100.0
) -> DataFrame:
    """Find annual values that were likely filed with the wrong order of magnitude."""
    annual_facts = Models.from_folder(spark, data_dir).authoritative(ANNUAL_FILTER)
    return suspects.find_magnitude_outliers(annual_facts, factor)


def metric_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year drift in each metric's distribution across all companies."""
    return compute_yearly_drift(Models.from_folder(spark, data_dir).annual_metrics())


def ticker_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose ticker is missing or maps to another issuer in the current directory."""
    models = Models.from_folder(spark, data_dir)
    ticker_directory = stage_directory(models.tables["ticker_map"])
    return upkeep.find_ticker_mismatches(models.dimension(), ticker_directory)


def overdue_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed issuers whose annual filings are overdue or missing entirely."""
    tables = InputTables(spark, data_dir)
    return upkeep.find_overdue_issuers(tables["company_facts"], tables["ticker_map"])
