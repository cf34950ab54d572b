"""Issuer identity queries. Each reads from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factlake.plans.issuers import identity
from factlake.plans.marts.models import Models
from factlake.sources.tables import InputTables


def issuer_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CIKs that belong to one company across reorganisations, based on shared tickers."""
    return identity.compute_lineages(InputTables(spark, data_dir)["ticker_map"])


def issuer_succession_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each delisted issuer through its successors to the surviving CIK."""
    return identity.build_succession_chains(InputTables(spark, data_dir)["ticker_map"])


def stitched_annual_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one annual time series per company across all of its CIK changes."""
    metrics = Models.from_folder(spark, data_dir).annual_metrics()
    return identity.build_consolidated_history(
        metrics, issuer_succession_chains(spark, data_dir)
    )


def similar_issuer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issuer pairs with near-identical names, which are likely duplicates or successors."""
    return identity.find_similar_names(Models.from_folder(spark, data_dir).dimension())
