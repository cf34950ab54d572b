"""Usage, coverage and change impact analysis of the concept map against reported tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.text import concat_sorted_distinct
from factlake.operators.ranking import first_per_group
from factlake.plans.ingest.versions import get_current_facts, get_current_facts_for_keys
from factlake.plans.marts.financials import (
    AUTHORITATIVE_ORDER,
    GRAIN,
    filter_with_fiscal_period,
    normalize,
)
from factlake.plans.marts.metrics import CONCEPTS, explode_scopes
from factlake.plans.marts.models import ANNUAL_FILTER
from factlake.runtime.scratch import materialize
from factlake.runtime.sizing import broadcast_if_small

TAG_KEY = ["taxonomy", "raw_tag"]


def lookup_concept_entries(concept_map: DataFrame, name: str) -> DataFrame:
    """Return the concept map entries whose raw tag or standard concept equals ``name``."""
    return concept_map.filter(
        (F.col("raw_tag") == name) | (F.col("standard_concept") == name)
    )


def summarize_tag_usage(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Return each tag in use with its concept, mapping status and usage statistics."""
    tag_stats = (
        get_current_facts(facts)
        .groupBy(TAG_KEY)
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("cik").alias("issuers"),
            F.min("filed").alias("first_filed"),
            F.max("filed").alias("last_filed"),
        )
    )
    concepts = broadcast_if_small(concept_map).withColumnRenamed(
        "taxonomy", "mapped_taxonomy"
    )
    return tag_stats.join(concepts, "raw_tag", "left").selectExpr(
        *TAG_KEY,
        "standard_concept",
        "taxonomy <=> mapped_taxonomy AS mapped",
        "facts",
        "issuers",
        "first_filed",
        "last_filed",
    )


def coverage(
    facts: DataFrame, concept_map: DataFrame, dim_company: DataFrame
) -> DataFrame:
    """Return the share of annual filers with a value for each concept, by year and industry."""
    concepts = broadcast_if_small(concept_map).select(*TAG_KEY, "standard_concept")
    filers = (
        get_current_facts(facts, ANNUAL_FILTER)
        .filter("fy IS NOT NULL")
        .join(concepts, TAG_KEY, "left")
        .groupBy("cik", F.col("fy").alias("fiscal_year"))
        .agg(*[F.expr(f"any(standard_concept = '{c}') AS {c}") for c in CONCEPTS])
        .join(dim_company.select("cik", "industry"), "cik", "left")
    )
    group_keys = ("fiscal_year", "scope", "industry")
    return (
        explode_scopes(filers)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("filers"), *[F.count_if(c).alias(c) for c in CONCEPTS])
        .unpivot([*group_keys, "filers"], list(CONCEPTS), "standard_concept", "covered")
        .join(concepts, "standard_concept", "left_semi")
        .selectExpr(
            *group_keys,
            "standard_concept",
            "filers",
            "covered",
            "covered / filers AS coverage",
        )
    )


def find_conflicting_tags(normalized: DataFrame) -> DataFrame:
    """Find periods within a filing where tags mapped to the same concept have different values.

    The set of tags collected per group is bounded by the number of tags mapped to one concept.
    """
    group_keys = (
        "cik",
        "accession_number",
        "standard_concept",
        "unit",
        "period_start",
        "period_end",
    )
    return (
        normalized.groupBy(*group_keys)
        .agg(
            concat_sorted_distinct("raw_tag").alias("tags"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("size(collect_set(raw_tag)) AS tag_count"),
        )
        .filter("tag_count > 1 AND min_value != max_value")
        .drop("tag_count")
    )


def count_tag_switches(annual_facts: DataFrame) -> DataFrame:
    """Count the issuers that switched between tags of the same concept in each fiscal year."""
    window_sql = "OVER (PARTITION BY cik, standard_concept ORDER BY fiscal_year)"
    transitions = annual_facts.selectExpr(
        "standard_concept",
        "fiscal_year",
        f"lag(raw_tag) {window_sql} AS from_tag",
        "raw_tag AS to_tag",
    )
    switches = transitions.filter("from_tag != to_tag")
    return switches.groupBy(transitions.columns).agg(F.count("*").alias("issuers"))


def compute_change_impact(
    facts: DataFrame, old_map: DataFrame, new_map: DataFrame
) -> DataFrame:
    """Return the authoritative values that ``new_map`` would add, remove or change.

    The facts are scanned and deduplicated once, then ranked under both maps in the same pass.
    """
    mapping_columns = (*TAG_KEY, "standard_concept", "sign")
    combined_maps = broadcast_if_small(
        materialize(
            old_map.selectExpr(*mapping_columns, "false AS is_new").unionByName(
                new_map.selectExpr(*mapping_columns, "true AS is_new")
            )
        )
    )
    tags = broadcast_if_small(combined_maps.select(TAG_KEY).distinct())
    mapped_facts = get_current_facts_for_keys(facts, tags).join(combined_maps, TAG_KEY)
    candidates = filter_with_fiscal_period(normalize(mapped_facts, "is_new"))
    authoritative = first_per_group(candidates, [*GRAIN, "is_new"], AUTHORITATIVE_ORDER)
    diff_columns = {
        f"{side}_{name}": F.expr(
            f"max(if({condition}, {column}, NULL)) AS {side}_{name}"
        )
        for name, column in (("tag", "raw_tag"), ("unit", "unit"), ("value", "value"))
        for side, condition in (("old", "NOT is_new"), ("new", "is_new"))
    }
    change_sql = (
        "CASE WHEN old_tag IS NULL THEN 'added' WHEN new_tag IS NULL THEN 'removed'"
    )
    return (
        authoritative.groupBy(*GRAIN)
        .agg(*diff_columns.values())
        .filter("NOT (old_unit <=> new_unit AND old_value <=> new_value)")
        .selectExpr(*GRAIN, f"{change_sql} ELSE 'changed' END AS change", *diff_columns)
    )
