"""Queries that run each operator on a corpus directory with default settings and compact output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factlake.llm.corpus import repartition_if_small, read_table
from factlake.llm.decontamination import find_leaks
from factlake.llm.identifiers import DIRECT_IDENTIFIERS
from factlake.llm.language import fit_language_model, identify_languages
from factlake.llm.licenses import scan_licenses
from factlake.llm.ordinal_quality import fit_ordinal_model, grade_documents
from factlake.llm.quality_rules import evaluate_quality, learn_quality_rules
from factlake.llm.sampling import assign_fold
from factlake.llm.sanitisation import TERM_KIND, sanitise
from factlake.llm.simhash import group_near_duplicates
from factlake.llm.tokens import decode, encode, load_tokenizer
from factlake.llm.toxicity import fit_toxicity_model, score_toxicity
from factlake.llm.warc import fetch_urls, write_archive
from factlake.runtime.scratch import new_scratch_path

# Ordinal grades derived from a document's quality and toxicity labels.
JUNK, ABUSIVE_PROSE, CLEAN_PROSE = 0, 1, 2


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license grants and rights reservations, with coverage and spans."""
    scanned = scan_licenses(_read_documents(spark, sf_dir))
    return scanned.select(
        "doc_id",
        F.size("licenses").cast("bigint").alias("n_matches"),
        F.array_join(F.array_distinct("licenses.license"), ",").alias("license_ids"),
        "best_coverage",
        _format_spans(F.col("licenses"), "license").alias("spans"),
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read each page's record back by URL."""
    pages = read_table(spark, sf_dir, "pages")
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(pages, archive_dir)
    return fetch_urls(pages, archive_dir).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and leaked item ids."""
    with_leaks = find_leaks(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return with_leaks.select(
        "doc_id",
        "contaminated",
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
    )


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected grade and the probability of a grade above ``JUNK``."""
    documents = _read_documents(spark, sf_dir)
    held_out = assign_fold(5) == 0
    prose_grade = F.when(F.col("toxic") == 1, ABUSIVE_PROSE).otherwise(CLEAN_PROSE)
    grade = F.when(F.col("quality") == 0, JUNK).when(F.col("quality") == 1, prose_grade)
    ratings = (
        read_table(spark, sf_dir, "labels").filter(~held_out).withColumn("grade", grade)
    )
    graded = grade_documents(
        documents, fit_ordinal_model(documents, ratings), min_grade=ABUSIVE_PROSE
    )
    return graded.select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    tokenizer = load_tokenizer()
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode(encode(_read_documents(spark, sf_dir), tokenizer), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    grouped = group_near_duplicates(_read_documents(spark, sf_dir))
    return grouped.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's direct identifier counts by kind and all spans to be sanitised."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    identifier_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitise(_read_documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            count_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in DIRECT_IDENTIFIERS
        ),
        F.sha2(_format_spans(identifier_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability. One of five folds is held out from training."""
    documents = _read_documents(spark, sf_dir)
    held_out = assign_fold(5) == 0
    model = fit_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main text statistics, filter result and any learned rule it fails."""
    documents = _read_documents(spark, sf_dir)
    rules = learn_quality_rules(documents, read_table(spark, sf_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(documents, rules)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main language and language spans. One of three folds is held out."""
    documents = _read_documents(spark, sf_dir)
    held_out = assign_fold(3) == 1
    return identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        _format_spans(F.col("language_spans"), "language").alias("spans"),
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, sf_dir, "documents"))


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated string of ``label:start:end`` entries."""
    formatted = F.transform(
        spans,
        lambda span: F.concat_ws(":", span[label_field], span["start"], span["end"]),
    )
    return F.array_join(formatted, ",")
