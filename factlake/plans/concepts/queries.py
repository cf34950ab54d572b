"""Concept map queries that run against a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factlake.plans.concepts import draft, usage
from factlake.plans.concepts.propagation import propagate_concepts
from factlake.plans.marts.models import ANNUAL_FILTER, Models
from factlake.sources.tables import InputTables
from factlake.sources.warehouse import Warehouse


def load_concept_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the draft concept map and return each line's parsed fields and validation result."""
    lines = InputTables(spark, data_dir)["concept_map_draft"]
    return draft.load_draft(Warehouse.temporary(spark), lines)


def concept_map_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the current concept map against the draft by tag."""
    tables = InputTables(spark, data_dir)
    proposed_map = draft.select_valid_lines(
        draft.validate_lines(tables["concept_map_draft"])
    )
    return draft.compare_maps(tables["concept_map"], proposed_map)


def mapping_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authoritative values the draft map would change, without modifying any mart."""
    tables = InputTables(spark, data_dir)
    proposed_map = draft.select_valid_lines(
        draft.validate_lines(tables["concept_map_draft"])
    )
    return usage.compute_change_impact(
        tables["company_facts"], tables["concept_map"], proposed_map
    )


def concept_for_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concept, mapping status, and fact and issuer counts for every tag in use."""
    tables = InputTables(spark, data_dir)
    return usage.summarize_tag_usage(tables["company_facts"], tables["concept_map"])


def concept_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of annual filers with a value for each concept, by year and industry."""
    tables = InputTables(spark, data_dir)
    dim_company = Models(tables).dimension()
    return usage.coverage(tables["company_facts"], tables["concept_map"], dim_company)


def tag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings where tags mapped to one concept have different values for the same period."""
    return usage.find_conflicting_tags(Models.from_folder(spark, data_dir).normalized())


def tag_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the issuers that switched between tags of the same concept in each fiscal year."""
    return usage.count_tag_switches(
        Models.from_folder(spark, data_dir).authoritative(ANNUAL_FILTER)
    )


def concept_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose concepts for unmapped tags by propagating them across tags with identical values."""
    tables = InputTables(spark, data_dir)
    return propagate_concepts(tables["company_facts"], tables["concept_map"])
