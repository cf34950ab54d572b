"""Flatten the typed documents from ``sources.feeds`` into rows. No transformation here shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.keys import parse_cik
from factlake.functions.text import comma_separated

_FACT_FIELDS = (
    "fact.val AS value",
    "fact.fy",
    "fact.fp",
    "fact.form",
    "fact.frame",
    "fact.accn",
    "fact.start AS start_date",
    "fact.end AS end_date",
    "fact.filed",
)

# Maps each filing index column to the parallel array it is read from.
_FILING_ARRAY_FIELDS = {
    "accession_number": "accessionNumber",
    "form": "form",
    "filing_date": "filingDate",
    "primary_document": "primaryDocument",
    "primary_doc_description": "primaryDocDescription",
}


def flatten_tags(documents: DataFrame) -> DataFrame:
    """Return one row per fact document, taxonomy and tag, with the tag's content in ``tag``."""
    parent_cols = ("payload_id", "fetched_at")
    return documents.selectExpr(
        *parent_cols, "document.cik", "explode(document.facts) AS (taxonomy, tags)"
    ).selectExpr(*parent_cols, "cik", "taxonomy", "explode(tags) AS (raw_tag, tag)")


def fact_rows(documents: DataFrame) -> DataFrame:
    """Flatten fact documents to one row per reported value."""
    parent_cols = ("payload_id", "fetched_at", "cik", "taxonomy", "raw_tag")
    return _explode_unit_facts(
        flatten_tags(documents).select(*parent_cols, "tag.units"), parent_cols
    )


def concept_rows(documents: DataFrame) -> DataFrame:
    """Flatten concept documents (one tag for one issuer) to one row per value."""
    parent_cols = ("payload_id", "entity_name", "cik", "taxonomy", "raw_tag")
    concepts = documents.selectExpr(
        "payload_id",
        "document.entityName AS entity_name",
        "document.cik",
        "document.taxonomy",
        "document.tag AS raw_tag",
        "document.units",
    )
    return _explode_unit_facts(concepts, parent_cols)


def frame_rows(documents: DataFrame) -> DataFrame:
    """Flatten frame documents (one tag for one calendar period) to one row per issuer entry."""
    entries = documents.selectExpr(
        "payload_id",
        "document.taxonomy",
        "document.tag",
        "document.ccp",
        "document.uom",
        "document.label",
        "document.pts",
        "posexplode(document.data) AS (position, entry)",
    )
    return entries.selectExpr(
        "payload_id",
        "position",
        "taxonomy",
        "tag AS raw_tag",
        "ccp AS frame",
        "uom AS unit",
        "label",
        "pts",
        "entry.cik",
        "entry.entityName AS entity_name",
        "entry.accn",
        "entry.start AS start_date",
        "entry.end AS end_date",
        "entry.val AS value",
    )


def filing_rows(documents: DataFrame) -> DataFrame:
    """Return one row per filing listed in a profile. Shorter arrays are padded with nulls."""
    arrays_sql = ", ".join(
        f"coalesce(recent.{key}, array())" for key in _FILING_ARRAY_FIELDS.values()
    )
    columns = [
        f"filing.`{index}` AS {name}" for index, name in enumerate(_FILING_ARRAY_FIELDS)
    ]
    return (
        documents.withColumn("cik", parse_cik("document.cik"))
        .select("payload_id", "fetched_at", "cik", "document.filings.recent")
        .selectExpr("*", f"posexplode(arrays_zip({arrays_sql})) AS (position, filing)")
        .selectExpr("payload_id", "position", "fetched_at", "cik", *columns)
    )


def flatten_profiles(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per profile document, with the columns of the ``submissions`` table."""
    return documents.select(*passthrough_cols, "fetched_at", "document.*").select(
        *passthrough_cols,
        "cik",
        "name",
        comma_separated(F.col("tickers")).alias("tickers"),
        comma_separated(F.col("exchanges")).alias("exchanges"),
        "sic",
        F.col("sicDescription").alias("sic_description"),
        F.col("stateOfIncorporation").alias("state_of_incorporation"),
        F.col("fiscalYearEnd").alias("fiscal_year_end"),
        F.col("fetched_at").alias("loaded_at"),
    )


def flatten_directory(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per directory page entry. Fields found only in later pages stay VARIANT."""
    entries = documents.selectExpr(
        *passthrough_cols, "fetched_at", "explode(document) AS (ordinal, entry)"
    )
    return entries.selectExpr(
        *passthrough_cols,
        "cast(ordinal AS bigint) AS entry_no",
        "entry.cik_str AS cik",
        "entry.ticker",
        "entry.title",
        "fetched_at AS loaded_at",
        "entry.exchange",
        "entry.lot_size",
    )


def _explode_unit_facts(df: DataFrame, parent_cols: tuple[str, ...]) -> DataFrame:
    return (
        df.selectExpr(*parent_cols, "explode(units) AS (unit, facts)")
        .selectExpr(*parent_cols, "unit", "explode(facts) AS fact")
        .selectExpr(*parent_cols, "unit", *_FACT_FIELDS)
    )
