"""Queries that run each streaming job over all available input files into a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from factlake.sources.tables import InputTables
from factlake.sources.warehouse import Table, Warehouse
from factlake.streaming import landing, monitors
from factlake.streaming.monitors import ARRIVALS, FILING_MATCHES, FILING_REGISTER
from factlake.streaming.runner import StreamJob


def stream_new_filing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register of all filings seen, each of which triggered one alert."""
    return _drain_and_read(
        monitors.filing_alert_stream(InputTables(spark, data_dir)), FILING_REGISTER
    )


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and late (over 45 days after filing) fact counts by filing week and form."""
    return _drain_and_read(
        monitors.arrival_stream(InputTables(spark, data_dir)), ARRIVALS
    )


def stream_filing_fact_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's status across the two feeds: listed only, facts only, or matched."""
    return _drain_and_read(
        monitors.filing_match_stream(InputTables(spark, data_dir)), FILING_MATCHES
    )


def _drain_and_read(job: StreamJob, table: Table) -> DataFrame:
    warehouse = Warehouse.temporary(job.rows.sparkSession)
    job.drain(warehouse)
    return warehouse.read(table)
