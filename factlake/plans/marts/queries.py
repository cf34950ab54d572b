"""Queries that build the data models from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factlake.plans.marts import staging
from factlake.plans.marts.models import Models
from factlake.sources.tables import InputTables
from factlake.sources.warehouse import Warehouse


def stg_companyfacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each raw fact, using the mart column names."""
    return staging.stage_facts(InputTables(spark, data_dir)["company_facts"])


def stg_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned profile per issuer, with its primary ticker and exchange."""
    return staging.stage_profiles(InputTables(spark, data_dir)["submissions"])


def stg_ticker_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current ticker directory with upper-case tickers."""
    return staging.stage_directory(InputTables(spark, data_dir)["ticker_map"])


def facts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mapped facts with their standard concept and normalized signs."""
    return Models.from_folder(spark, data_dir).normalized()
