"""Deduplicate raw facts to one authoritative value per period and concept, and build the annual mart.

Facts can be heavily skewed by issuer, so they are not partitioned by issuer alone until they are
deduplicated to one value per period and concept, either globally or within each filing bucket.
After that, the number of periods bounds each issuer's row count, and the pivot, the growth window
and the company join share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.keys import IS_AMBIGUOUS_KEY_SQL, surrogate_key
from factlake.operators.ranking import first_per_group
from factlake.plans.marts.dimension import with_company
from factlake.plans.marts.metrics import CONCEPTS, METRICS, RATIOS
from factlake.plans.marts.staging import to_staged_columns
from factlake.runtime.sizing import broadcast_if_small

GRAIN = ("cik", "fiscal_year", "fiscal_period", "standard_concept")

# Prefer USD, then the latest filing, then its latest period. The remaining columns are tiebreakers.
AUTHORITATIVE_ORDER = (
    "unit = 'USD' DESC",
    "filed_date DESC",
    "accession_number DESC",
    "period_end DESC",
    "period_start DESC",
    "raw_tag",
    "value DESC",
    "form DESC",
    "unit",
)


def map_facts_to_concepts(facts: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Filter to facts with a mapped tag and add their ``standard_concept`` and ``sign``.

    Runs before version deduplication to avoid shuffling unmapped facts. Unmapped facts that could
    be a version of a mapped fact are retained with a null concept until ``normalize``.
    """
    joined = facts.join(
        broadcast_if_small(concept_map).drop("notes"), ["taxonomy", "raw_tag"], "left"
    )
    # Without IS TRUE, the optimizer merges this with later filters, which blocks their pushdown.
    return joined.filter(
        f"standard_concept IS NOT NULL OR ({IS_AMBIGUOUS_KEY_SQL}) IS TRUE"
    )


def normalize(mapped: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply staging column names and normalize signs on current mapped facts, keeping ``extra_cols``."""
    return to_staged_columns(mapped.filter("standard_concept IS NOT NULL")).selectExpr(
        "fact_id",
        "cik",
        "fiscal_year",
        "fiscal_period",
        "form",
        "unit",
        "accession_number",
        "filed_date",
        "period_start",
        "period_end",
        "raw_tag",
        "standard_concept",
        "value * sign AS value",
        *extra_cols,
    )


def filter_with_fiscal_period(normalized: DataFrame) -> DataFrame:
    """Filter to facts with a non-null fiscal year and period; only these can be authoritative."""
    return normalized.filter("fiscal_year IS NOT NULL AND fiscal_period IS NOT NULL")


def authoritative(normalized: DataFrame) -> DataFrame:
    """Select the highest-priority fact per company, fiscal year, fiscal period and concept."""
    return first_per_group(
        filter_with_fiscal_period(normalized), GRAIN, AUTHORITATIVE_ORDER
    )


def select_authoritative_by_issuer(bucketed: DataFrame) -> DataFrame:
    """Apply ``authoritative`` to facts partitioned by ``bundle``; later ``cik`` joins need no shuffle.

    Deduplicating within each bucket first bounds the row count of the largest issuer.
    """
    candidates = first_per_group(
        filter_with_fiscal_period(bucketed), ["bundle", *GRAIN], AUTHORITATIVE_ORDER
    )
    return authoritative(candidates.drop("bundle").repartition("cik"))


def fact_table(authoritative_facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the fact table by adding surrogate keys to authoritative facts."""
    return with_company(authoritative_facts, dimension, "company_key").select(
        surrogate_key(*GRAIN).alias("financial_key"),
        "cik",
        "company_key",
        "fiscal_year",
        "fiscal_period",
        "standard_concept",
        "unit",
        "value",
        "form",
        "period_start",
        "period_end",
        "filed_date",
    )


def pivot_concepts(authoritative_facts: DataFrame, *period_cols: str) -> DataFrame:
    """Pivot concepts to columns, with one row per issuer and period, partitioned by issuer."""
    values = [
        F.expr(f"max(if(standard_concept = '{c}', value, NULL)) AS {c}")
        for c in CONCEPTS
    ]
    return (
        authoritative_facts.repartition("cik").groupBy("cik", *period_cols).agg(*values)
    )


def with_ratios(company_years: DataFrame) -> DataFrame:
    """Add the five ratios to each company-year. Growth is relative to the previous available year."""
    ratios = [
        f"try_divide({numerator}, {denominator}) AS {name}"
        for name, (numerator, denominator) in RATIOS.items()
    ]
    return company_years.selectExpr(
        "*",
        "lag(revenue) OVER (PARTITION BY cik ORDER BY fiscal_year) AS previous_revenue",
    ).selectExpr(*company_years.columns, *ratios)


def annual_metrics(authoritative_facts: DataFrame) -> DataFrame:
    """Compute the ten metrics for each company-year."""
    return with_ratios(
        pivot_concepts(
            authoritative_facts.filter("fiscal_period = 'FY'"), "fiscal_year"
        )
    )


def annual_mart(metrics: DataFrame, dimension: DataFrame) -> DataFrame:
    """Enrich annual metrics with the company's key, ticker, name and industry."""
    company_cols = ("company_key", "ticker", "name", "industry")
    enriched = with_company(metrics, dimension, *company_cols)
    return enriched.select("cik", *company_cols, "fiscal_year", *METRICS)
