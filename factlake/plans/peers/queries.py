"""Peer comparison queries. Each reads its input tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factlake.plans.marts.models import Models
from factlake.plans.peers import lookalikes, standings


def industry_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of each metric by year and industry, for peer benchmarking."""
    return standings.compute_quartiles(
        Models.from_folder(spark, data_dir).annual_mart()
    )


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's rank and percentile within its industry, per metric and year."""
    return standings.compute_percentiles(
        Models.from_folder(spark, data_dir).annual_mart()
    )


def multi_factor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 companies per year by combined profitability, growth and leverage rank."""
    models = Models.from_folder(spark, data_dir)
    return standings.rank_by_composite_score(
        models.annual_metrics(), models.dimension()
    )


def nearest_fundamental_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar companies for each company-year, regardless of industry."""
    return lookalikes.find_nearest_peers(
        Models.from_folder(spark, data_dir).annual_metrics()
    )


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company-years into eight clusters by financial features instead of industry code."""
    return lookalikes.cluster_company_years(
        Models.from_folder(spark, data_dir).annual_metrics()
    )
