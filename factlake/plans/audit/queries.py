"""Audit queries that run against a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlake.functions.moments import timestamp_ntz_literal
from factlake.plans.audit import loads, reconcile, sketches, trail
from factlake.plans.documents.flatten import fact_rows, frame_rows
from factlake.plans.marts.financials import map_facts_to_concepts
from factlake.plans.marts.models import Models
from factlake.sources.feeds import FACTS_FEED, FRAME_FEED, documents
from factlake.sources.tables import LANDED_TABLES, InputTables
from factlake.sources.warehouse import Warehouse


def load_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and unchanged facts in each load."""
    return loads.count_changes_per_load(InputTables(spark, data_dir)["company_facts"])


def cursor_missed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings to backfill because the shared filing-date cursor skips their facts."""
    tables = InputTables(spark, data_dir)
    fetched = fact_rows(documents(tables["facts_payloads"], FACTS_FEED))
    return loads.find_filings_skipped_by_cursor(fetched, tables["company_facts"])


def new_accessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one load request for each listed filing that never landed."""
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    reconcile.request_missing_filings(
        warehouse, tables["submission_payloads"], tables["company_facts"]
    )
    return warehouse.read(reconcile.LOAD_REQUESTS)


def frame_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source frames with the landed facts, flagging missing and mismatched values."""
    tables = InputTables(spark, data_dir)
    frames = frame_rows(documents(tables["lookup_payloads"], FRAME_FEED))
    return reconcile.reconcile_frames(frames, tables["company_facts"])


def duplicate_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the landed tables with their row and version counts."""
    tables = InputTables(spark, data_dir)
    return loads.find_duplicate_keys(*[tables[name] for name in LANDED_TABLES])


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads with an unusually high or low fact count for a taxonomy."""
    return loads.detect_volume_anomalies(InputTables(spark, data_dir)["company_facts"])


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct issuers and filings per tag, by fiscal year and overall."""
    return sketches.estimate_tag_cardinality(
        InputTables(spark, data_dir)["company_facts"]
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per tag and unit, as a basis for range checks."""
    return sketches.estimate_value_quantiles(
        InputTables(spark, data_dir)["company_facts"]
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, empty-string and approximate distinct counts for every landed column."""
    tables = InputTables(spark, data_dir)
    return sketches.profile_columns({name: tables[name] for name in LANDED_TABLES})


def financials_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each authoritative value to its fact, filing, loads and deciding tiebreak rule."""
    tables = InputTables(spark, data_dir)
    versions = map_facts_to_concepts(tables["company_facts"], tables["concept_map"])
    return trail.build_audit_trail(Models(tables).normalized(), versions)
