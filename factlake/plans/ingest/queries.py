"""Ingestion jobs. Each reads from a folder of input tables and writes to its own warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factlake.plans.ingest import importing, universe
from factlake.runtime.scratch import new_scratch_path
from factlake.sources.archive import read_archive, save_archive
from factlake.sources.tables import InputTables
from factlake.sources.warehouse import Warehouse


def seed_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested ticker with its issuer and whether its request was accepted."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return universe.seed_universe(
        warehouse, tables["universe_requests"], tables["ticker_payloads"]
    )


def refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one message per rejected request, listing all of its unknown tickers."""
    return universe.build_rejection_messages(seed_universe(spark, data_dir))
