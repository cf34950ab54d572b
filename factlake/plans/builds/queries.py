"""Build queries that read a directory of input tables and write to a temporary warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from factlake.plans.builds import full
from factlake.sources.tables import InputTables
from factlake.sources.warehouse import Warehouse


def weekly_mart_refresh(
    spark: SparkSession, data_dir: str, as_of_year: int = 2026
) -> DataFrame:
    """Rebuild the marts and return their sizes and publication check results."""
    tables = InputTables(spark, data_dir)
    return full.refresh_and_check(Warehouse.temporary(spark), tables, as_of_year)
