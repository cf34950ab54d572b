"""History queries. Each reads from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factlake.plans.history import calendar_years, periods
from factlake.plans.marts.metrics import FLOW_CONCEPTS
from factlake.plans.marts.models import (
    ANNUAL_FILTER,
    USD_FILTER,
    Models,
    build_concept_filter,
)
from factlake.sources.tables import InputTables
from factlake.sources.warehouse import Table, Warehouse


def quarterly_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide company-quarter table in USD, with derived Q4 values."""
    return periods.build_quarterly_values(
        Models.from_folder(spark, data_dir).authoritative(USD_FILTER)
    )


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-twelve-month revenue, net income and ratios for every quarter."""
    return periods.compute_ttm(quarterly_fundamentals(spark, data_dir))


def growth_streaks(spark: SparkSession, data_dir: str, min_years: int = 3) -> DataFrame:
    """Find consecutive years of revenue growth and each streak's compound annual growth rate."""
    return periods.find_revenue_streaks(
        Models.from_folder(spark, data_dir).annual_metrics(), min_years
    )


def calendarized_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate annual revenue and net income to calendar years, regardless of fiscal year end."""
    flows = Models.from_folder(spark, data_dir).authoritative(
        ANNUAL_FILTER, build_concept_filter(*FLOW_CONCEPTS)
    )
    return calendar_years.calendarize(flows)
