"""Removing personal data, and the words from which a reader could infer it again.

Following Sánchez and Batet, "C-sanitized" (2016), a term discloses the share

    PMI(entity; term) / IC(entity) = log(P(entity | term) / P(entity)) / -log P(entity)

of a protected entity's information: 0 if the two are independent, 1 if the term never occurs
without the entity. The probabilities are document counts over the whole corpus. Only built-in
functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlake.errors import InvalidArgumentError
from factlake.llm.columns import (
    TERM_CHARACTERS,
    let,
    evaluate_once,
    row_key,
    unique_column_name,
    extract_terms,
    text_or_empty,
    with_struct_fields,
)
from factlake.llm.identifiers import DIRECT_IDENTIFIERS, Detector, find_mentions
from factlake.llm.spans import find_match_spans, replace_spans
from factlake.operators.joins import lookup_join, tiled_join
from factlake.runtime.scratch import materialize
from factlake.runtime.sizing import broadcast_if_small

REDACTION_PLACEHOLDER = "[REDACTED]"
TERM_KIND = "term"

_TERM_PATTERN = f"[{TERM_CHARACTERS}]++"
_SPANS_TYPE = "array<struct<kind string, start int, end int, replacement string>>"


@dataclass(frozen=True)
class SanitisationPolicy:
    """What is protected, and how much of it other words may give away.

    A term occurs with an entity if both stand in one text, however far apart. That is evidence
    only if it happens in ``min_support`` different texts, since copies prove nothing and every
    rare word is tied to whatever it once stood beside. A term that discloses
    ``max_disclosure`` or more is generalised to its first ``stem_characters`` and a star, which
    stands for all terms that begin so. If the stem discloses as much, the term is removed.

    Entities in fewer texts than ``min_support`` are protected together, as one entity of their
    kind. A term that keeps to the texts of one-off addresses is so judged on all of them.
    """

    detectors: Sequence[Detector] = DIRECT_IDENTIFIERS
    max_disclosure: float = 0.9
    min_support: int = 3
    stem_characters: int = 3

    def __post_init__(self) -> None:
        if not self.detectors or not 0 < self.max_disclosure <= 1:
            raise InvalidArgumentError(
                "a policy needs a detector and a disclosure in (0, 1]"
            )


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add the personal data of every document, and its text without it.

    ``spans``           ``kind``, ``start``, ``end`` and ``replacement``, by detector and then by
                        start; revealing terms come last, as the kind ``term``
    ``sanitised_text``  the text with the spans replaced

    Revealing terms are replaced throughout each document that mentions a protected entity, where
    they would undo its removal. Other documents stay as they are, among them null and empty texts.
    Repeated rows get the same result. A document's spans are gathered in one row, as its text is.
    """
    searched = _detect_mentions(documents, policy)
    holders = _filter_rows_with_mentions(searched)
    term_spans = _term_spans(
        holders, materialize(_compute_revealing_terms(documents, holders, policy))
    )

    def direct_span(mention: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(mention["kind"]), F.lit("]"))
        return F.struct(mention["kind"], mention["start"], mention["end"], placeholder)

    nothing = F.array().cast(_SPANS_TYPE)
    direct = F.transform("mentions", direct_span).cast(_SPANS_TYPE)
    changed = holders.join(broadcast_if_small(term_spans), "key", "left").select(
        "row",
        evaluate_once(F.concat(direct, F.coalesce("term_spans", nothing))).alias(
            "spans"
        ),
    )
    unchanged = searched.filter(F.size("mentions") == 0).select(
        "row", nothing.alias("spans")
    )
    found = unique_column_name(documents, "found")
    cleaned = replace_spans(F.col("row.text"), F.col("spans")).alias("sanitised_text")
    both = changed.unionByName(unchanged).select(
        "row", F.struct("spans", cleaned).alias(found)
    )
    return with_struct_fields(both.select("row.*", found), F.col(found)).drop(found)


def find_revealing_terms(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """For review: each revealing ``term``, its greatest ``disclosure`` and its ``replacement``."""
    return _compute_revealing_terms(
        documents,
        _filter_rows_with_mentions(_detect_mentions(documents, policy)),
        policy,
    )


def _detect_mentions(documents: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    mentions = evaluate_once(find_mentions(text_or_empty(), policy.detectors)).alias(
        "mentions"
    )
    return documents.select(
        row_key().alias("key"), F.struct("*").alias("row"), mentions
    )


def _filter_rows_with_mentions(searched: DataFrame) -> DataFrame:
    """The rows that mention an entity. Only these are stored and shuffled."""
    return materialize(searched.filter(F.size("mentions") > 0)).withColumn(
        "text", F.col("row.text")
    )


def _compute_revealing_terms(
    documents: DataFrame, holders: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    risks = materialize(
        _compute_disclosures(documents, holders, policy)
        .filter(F.col("disclosure") >= policy.max_disclosure)
        .groupBy("term")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    is_stem = F.col("term").endswith("*")
    terms = risks.filter(~is_stem).withColumn("stem", _stem(F.col("term"), policy))
    stems = risks.filter(is_stem).selectExpr("term AS stem", "true AS stem_reveals")
    hides = F.col("stem_reveals").isNull() & (F.length("term") > policy.stem_characters)
    replacement = F.when(hides, F.col("stem")).otherwise(REDACTION_PLACEHOLDER)
    judged = lookup_join(terms, stems, ["stem"], "left")
    return judged.select("term", "disclosure", replacement.alias("replacement"))


def _compute_disclosures(
    documents: DataFrame, holders: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """The ``disclosure`` of each ``term`` or stem about each entity that it could reveal.

    At best a term is in all of an entity's documents. One that would disclose too little even then
    is never paired, and that bound is highest for the commonest entity of a text.
    """
    # One more document, without any entity, leaves information in an entity that all others have.
    prior = F.col("with_entity") / (documents.count() + 1)

    def disclosure(together: str) -> Column:
        return 1 - F.log(F.col(together) / F.col("with_term")) / F.log(prior)

    could_reveal = disclosure("with_entity") >= policy.max_disclosure
    each_term = F.explode(_with_stems(extract_terms(text_or_empty()), policy)).alias(
        "term"
    )
    texts = materialize(
        holders.groupBy("text", "mentions")
        .agg(F.count("*").alias("copies"))
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    entities = materialize(_extract_entities(texts, policy))
    frequencies = materialize(
        documents.select(each_term)
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
        .filter(F.col("with_term") >= policy.min_support)
    )
    commonest = entities.groupBy("text_id").agg(
        F.max("with_entity").alias("with_entity")
    )
    used = texts.join(commonest, "text_id").select("text_id", "with_entity", each_term)
    terms = lookup_join(used, broadcast_if_small(frequencies), ["term"]).filter(
        could_reveal
    )
    return (
        tiled_join(entities, terms.drop("with_entity"), "text_id")
        .filter(could_reveal)
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"), F.count("*").alias("support"))
        .filter(F.col("support") >= policy.min_support)
        .select("term", disclosure("together").alias("disclosure"))
    )


def _extract_entities(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Per text, each ``entity`` or pool of rare ones, and the documents ``with_entity``."""
    spelling = F.regexp_replace(F.lower("value"), r"[\s()-]+", "")
    mentioned = (
        texts.select("text_id", "copies", F.inline("mentions"))
        .select(
            "text_id", "copies", "kind", F.xxhash64("kind", spelling).alias("entity")
        )
        .distinct()
    )
    supports = mentioned.groupBy("entity").agg(F.count("*").alias("support"))
    is_rare = F.col("support") < policy.min_support
    entity = (
        F.when(is_rare, F.xxhash64("kind")).otherwise(F.col("entity")).alias("entity")
    )
    pooled = materialize(
        lookup_join(mentioned, supports, ["entity"])
        .select("text_id", "copies", entity)
        .distinct()
    )
    counts = pooled.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    return lookup_join(pooled, counts, ["entity"])


def _term_spans(holders: DataFrame, revealing: DataFrame) -> DataFrame:
    """``key`` and ``term_spans`` of the holders that have a revealing term outside a mention."""
    replacements = broadcast_if_small(revealing).select("term", "replacement")
    terms = holders.select("key", F.explode(extract_terms(F.col("text"))).alias("term"))
    keys = materialize(terms.join(replacements, "term").select("key").distinct())
    affected = holders.join(broadcast_if_small(keys), "key", "left_semi")
    within_mentions = (
        affected.select("key", F.explode("mentions").alias("mention"))
        .select(
            "key",
            "mention",
            F.inline(find_match_spans(F.col("mention.value"), _TERM_PATTERN)),
        )
        .selectExpr(
            "key", "mention.start + start AS start", "mention.start + end AS end"
        )
    )
    span = F.struct(F.lit(TERM_KIND).alias("kind"), "start", "end", "replacement")
    return materialize(
        affected.select("key", F.inline(find_match_spans(F.col("text"), _TERM_PATTERN)))
        .join(replacements, F.lower("value") == F.col("term"))
        .join(within_mentions, ["key", "start", "end"], "left_anti")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(span)).alias("term_spans"))
    )


def _stem(term: Column, policy: SanitisationPolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.stem_characters), F.lit("*"))


def _with_stems(terms: Column, policy: SanitisationPolicy) -> Column:
    """The distinct terms and their distinct stems."""

    def extended(distinct: Column) -> Column:
        stems = F.transform(distinct, lambda term: _stem(term, policy))
        return F.concat(distinct, F.array_distinct(stems))

    return let(F.array_distinct(terms), extended)
