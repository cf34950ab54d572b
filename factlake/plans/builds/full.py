"""Full builds of the marts. Tables and test results are published together atomically."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.moments import timestamp_ntz_literal
from factlake.plans.ingest.bronze import bronze_tables, ingest_universe
from factlake.plans.ingest.universe import seed_universe
from factlake.plans.marts import financials, staging
from factlake.plans.marts.models import Models
from factlake.plans.marts.tables import (
    ANNUAL_MART,
    CONCEPT_MAP,
    DIM_COMPANY,
    FCT_FINANCIALS,
    MODEL_SIZES,
    MODEL_TEST_RESULTS,
    PUBLICATION_CHECKS,
)
from factlake.plans.quality import checks
from factlake.runtime.scratch import materialize
from factlake.runtime.together import run_concurrently
from factlake.sources.tables import InputTables, NamedTables
from factlake.sources.warehouse import Draft, Release, Warehouse

STORED_MODELS = (CONCEPT_MAP, DIM_COMPANY, FCT_FINANCIALS, ANNUAL_MART)

# Staging view name -> (landed source table, transformation).
STAGING_VIEWS = {
    "stg_companyfacts": ("company_facts", staging.stage_facts),
    "stg_submissions": ("submissions", staging.stage_profiles),
    "stg_ticker_map": ("ticker_map", staging.stage_directory),
}


def build_staging_views(landed: NamedTables) -> dict[str, DataFrame]:
    return {
        name: transform(landed[source])
        for name, (source, transform) in STAGING_VIEWS.items()
    }


def register_all_views(warehouse: Warehouse) -> None:
    """Register a temp view for each stored table, and for each model under its model name."""
    release = warehouse.latest()
    stored_tables = InputTables(warehouse.spark, warehouse.root)
    views = {table.view_name: release.read(table) for table in release.tables()}
    views |= {
        table.name: views[table.view_name]
        for table in STORED_MODELS
        if release.has(table)
    }
    if "company_facts" in stored_tables:
        views |= build_staging_views(stored_tables)
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def get_model_relations(release: Release, landed: NamedTables) -> dict[str, DataFrame]:
    """Return the staging views and stored model tables, keyed by model name."""
    return build_staging_views(landed) | {
        table.name: release.read(table) for table in STORED_MODELS
    }


def write_marts(draft: Draft, landed: NamedTables) -> dict[str, DataFrame]:
    """Write the mart tables in dependency order, reading upstream tables back from the draft."""
    models = Models(landed)
    run_concurrently(
        draft.warehouse.spark,
        lambda: draft.replace(CONCEPT_MAP, landed["concept_map"]),
        lambda: draft.replace(DIM_COMPANY, models.dimension()),
    )
    dim_company = draft.read(DIM_COMPANY)
    draft.replace(
        FCT_FINANCIALS, financials.fact_table(models.authoritative(), dim_company)
    )
    metrics = financials.annual_metrics(draft.read(FCT_FINANCIALS))
    draft.replace(ANNUAL_MART, financials.annual_mart(metrics, dim_company))
    return get_model_relations(draft, landed)


def build_marts(warehouse: Warehouse, landed: NamedTables) -> dict[str, DataFrame]:
    """Build and test all models, and register each as a temp view under its name.

    Test failures are recorded in ``quality.model_tests`` and do not block publishing any rows.
    """
    with warehouse.publishing() as draft:
        relations = write_marts(draft, landed)
        metrics = materialize(checks.measure_models(relations, landed["company_facts"]))
        run_concurrently(
            warehouse.spark,
            lambda: draft.replace(MODEL_TEST_RESULTS, checks.evaluate_tests(metrics)),
            lambda: draft.replace(
                MODEL_SIZES, checks.summarize_model_sizes(metrics, list(STAGING_VIEWS))
            ),
        )
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return relations


def refresh_and_check(
    warehouse: Warehouse, landed: NamedTables, as_of_year: int
) -> DataFrame:
    """Run the scheduled rebuild, append its check results to the history table and return them."""
    run_columns = {
        "run_at": timestamp_ntz_literal(datetime.now(UTC)),
        "as_of_year": F.lit(as_of_year),
    }
    with warehouse.publishing() as draft:
        results = checks.run_publication_checks(
            write_marts(draft, landed), landed, as_of_year
        )
        if draft.has(PUBLICATION_CHECKS):
            results, _ = draft.stage(results)
        draft.append(PUBLICATION_CHECKS, results.withColumns(run_columns))
    return (
        draft.read(PUBLICATION_CHECKS)
        .filter(F.col("run_at") == run_columns["run_at"])
        .drop(*run_columns)
    )


def run_all_stages(
    warehouse: Warehouse, inputs: NamedTables, strict: bool = False
) -> dict[str, DataFrame]:
    """Seed the universe, ingest it and build the marts.

    Each stage reads the previous stage's published output. Every stage is safe to rerun, so an
    interrupted run can be resumed by restarting it.
    """
    seed_universe(warehouse, inputs["universe_requests"], inputs["ticker_payloads"])
    ingest_universe(warehouse, inputs, strict)
    landed = bronze_tables(warehouse.latest()) | {"concept_map": inputs["concept_map"]}
    return build_marts(warehouse, landed)
