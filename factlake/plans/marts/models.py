"""The transformation pipeline as lazy DataFrames, so Spark can optimize across its steps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlake.functions.keys import FILING_BUCKET_SQL
from factlake.operators.joins import lookup_join
from factlake.plans.ingest.versions import get_current_facts, get_latest_profiles
from factlake.plans.marts import financials
from factlake.plans.marts.dimension import build_company_dimension
from factlake.runtime.sizing import broadcast_aggregate_if_small
from factlake.sources.tables import InputTables, NamedTables

# Predicates on fact key columns, which are safe to apply before deduplication.
ANNUAL_FILTER = "fp = 'FY'"
USD_FILTER = "unit = 'USD'"


def build_concept_filter(*concepts: str) -> str:
    """Build a predicate for facts mapped to any of ``concepts``; safe to apply before deduplication."""
    return f"standard_concept IN ({', '.join(map(repr, concepts))})"


@dataclass(frozen=True)
class Models:
    """Data models over one set of input tables. Each model reads only the tables it needs."""

    tables: NamedTables
    narrowed_facts: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Models:
        return cls(InputTables(spark, data_dir))

    def for_issuers(self, issuers: DataFrame, exclude: bool = False) -> Models:
        """Return models with facts prefiltered to ``issuers``, or to all others if ``exclude`` is set."""
        how = "left_anti" if exclude else "left_semi"
        facts = lookup_join(
            self.facts(),
            broadcast_aggregate_if_small(issuers.select("cik")),
            ["cik"],
            how,
        )
        return Models(self.tables, facts)

    def facts(self) -> DataFrame:
        return (
            self.tables["company_facts"]
            if self.narrowed_facts is None
            else self.narrowed_facts
        )

    def dimension(self) -> DataFrame:
        return build_company_dimension(get_latest_profiles(self.tables["submissions"]))

    def normalized(self, *filters: str) -> DataFrame:
        """Return mapped facts with normalized signs, matching ``filters`` such as ``ANNUAL_FILTER``."""
        return financials.normalize(
            get_current_facts(self._mapped(), " AND ".join(filters) or "true")
        )

    def authoritative(self, *filters: str) -> DataFrame:
        """Return authoritative facts. USD ranks first, so ``USD_FILTER`` selects the same USD facts."""
        if filters or "fact_id" in self.facts().columns:
            return financials.authoritative(self.normalized(*filters))
        bucketed = get_current_facts(self._mapped()).withColumn(
            "bundle", F.expr(FILING_BUCKET_SQL)
        )
        return financials.select_authoritative_by_issuer(
            financials.normalize(bucketed, "bundle")
        )

    def fact_table(self) -> DataFrame:
        return financials.fact_table(self.authoritative(), self.dimension())

    def annual_metrics(self) -> DataFrame:
        """Return the annual mart without its company columns."""
        return financials.annual_metrics(self.authoritative(ANNUAL_FILTER))

    def annual_mart(self) -> DataFrame:
        return financials.annual_mart(self.annual_metrics(), self.dimension())

    def _mapped(self) -> DataFrame:
        return financials.map_facts_to_concepts(
            self.facts(), self.tables["concept_map"]
        )
