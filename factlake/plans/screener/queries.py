"""Screener queries. Each reads its input tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlake.plans.marts.models import Models
from factlake.plans.screener import pages, screens
from factlake.runtime.scratch import materialize
from factlake.sources.warehouse import Warehouse


def screen_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default screen: the top 50 company-years by revenue."""
    return screens.screen(Models.from_folder(spark, data_dir).annual_mart())


def screen_worst_in_industry(
    spark: SparkSession,
    data_dir: str,
    industry: str = "Pooled Trusts",
    fiscal_year: int = 2023,
) -> DataFrame:
    """Return the 25 companies with the lowest return on equity in the given industry and year."""
    mart = _build_industry_mart(Models.from_folder(spark, data_dir), industry)
    return screens.screen(mart, "roe", industry, fiscal_year, limit=25, ascending=True)


def screen_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all screener leaderboards: the top 25 companies per metric, year and industry."""
    return screens.build_leaderboards(Models.from_folder(spark, data_dir).annual_mart())


def screener_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industries and fiscal years available in the screener's filters."""
    return screens.get_filter_options(Models.from_folder(spark, data_dir).annual_mart())


def list_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all current companies in ticker order, for the company picker."""
    return screens.list_companies_by_ticker(
        Models.from_folder(spark, data_dir).dimension()
    )


def metric_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every company's time series for each of the ten charted metrics."""
    return screens.get_all_series(Models.from_folder(spark, data_dir).annual_metrics())


def peer_comparison(
    spark: SparkSession, data_dir: str, cik: int | None = None, fiscal_year: int = 2021
) -> DataFrame:
    """Rank a company's peers by revenue, for both its latest year and ``fiscal_year``.

    ``cik`` defaults to the company with the most landed fact rows.
    """
    models = Models.from_folder(spark, data_dir)
    if cik is None:
        row_counts = models.facts().groupBy("cik").count()
        cik = row_counts.agg(F.expr("min_by(cik, struct(-count, cik))")).first()[0]
    industry = (
        models.dimension().filter(F.col("cik") == cik).agg(F.max("industry")).first()[0]
    )
    mart = materialize(_build_industry_mart(models, industry))
    return screens.peer_lists(mart, cik, {"latest": None, "given": fiscal_year})


def _build_industry_mart(models: Models, industry: str | None) -> DataFrame:
    """Build the annual mart for one industry, filtering out other facts before any shuffle."""
    return models.for_issuers(
        models.dimension().filter(F.col("industry") == industry)
    ).annual_mart()


def publish_company_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company pages as JSON, read them back and return one summary row per chart."""
    models = Models.from_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    pages.publish_pages(warehouse, models.dimension(), models.annual_mart())
    return pages.summarize_pages(warehouse.read(pages.COMPANY_PAGES))
