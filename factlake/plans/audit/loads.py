"""Load audits for the append-only tables: changes, duplicates, missed data and volume anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlake.functions.keys import (
    FACT_KEY_COLUMNS,
    FILING_HASH_SQL,
    FACT_GROUPING_KEYS,
    fact_id,
)
from factlake.operators.joins import lookup_join, union_all
from factlake.operators.sieves import build_bloom_filter, with_may_match
from factlake.plans.ingest.facts import run_cursors, with_admission
from factlake.plans.ingest.versions import (
    FACT_CONTENT,
    PROFILE_CONTENT,
    repartition_by_filing,
    get_latest_snapshot,
    with_numeric_cik,
)
from factlake.runtime.scratch import materialize
from factlake.runtime.sizing import broadcast_aggregate_if_small


def count_changes_per_load(facts: DataFrame) -> DataFrame:
    """Count the inserted, updated, unchanged and duplicate rows in each load.

    Facts are first deduplicated within each load, so a window partition has at most one row per
    load.
    """
    versions = facts.groupBy(F.unhex(fact_id()).alias("fact_id"), "loaded_at").agg(
        F.expr("count(*) AS copies"),
        F.expr(f"max(struct({', '.join(FACT_CONTENT)})) AS content"),
    )
    with_previous = versions.selectExpr(
        "*", "lag(content) OVER (PARTITION BY fact_id ORDER BY loaded_at) AS earlier"
    )
    return with_previous.groupBy("loaded_at").agg(
        F.expr("sum(copies) AS landed_rows"),
        F.expr("sum(copies - 1) AS duplicates"),
        F.expr("count_if(earlier IS NULL) AS inserted"),
        F.expr("count_if(content != earlier) AS updated"),
        F.expr("count_if(content = earlier) AS unchanged"),
        F.expr(
            "count_if(earlier IS NOT NULL AND NOT content.fy <=> earlier.fy) AS moved_year"
        ),
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the facts added or changed between the ``old`` and ``new`` bronze snapshots.

    Facts that are identical in both snapshots cancel out in a 128-bit XOR checksum per filing.
    Only filings with a nonzero checksum are shuffled and compared, and ``fact_id`` is recomputed
    only for the facts that differ.
    """
    columns = ("fact_id", *FACT_KEY_COLUMNS, *FACT_CONTENT)
    combined = old.selectExpr(*columns, "false AS is_new").unionByName(
        new.selectExpr(*columns, "true AS is_new")
    )
    fields = ", ".join(f"{name} IS NULL, {name}" for name in FACT_CONTENT)
    checksums = combined.groupBy(F.expr(FILING_HASH_SQL).alias("filing")).agg(
        *(
            F.expr(f"bit_xor(xxhash64({salt}, fact_id, {fields})) AS half_{salt}")
            for salt in (1, 2)
        )
    )
    bloom_filter = build_bloom_filter(
        checksums.filter("half_1 != 0 OR half_2 != 0"), "filing"
    )
    candidates = (
        with_may_match(combined, bloom_filter, FILING_HASH_SQL)
        .filter("may_match")
        .drop("may_match")
    )
    content_sql = f"struct({', '.join(FACT_CONTENT)})"
    window_sql = f"PARTITION BY {', '.join(FACT_GROUPING_KEYS)} ORDER BY is_new"
    return (
        repartition_by_filing(candidates)
        .selectExpr("*", f"lag({content_sql}) OVER ({window_sql}) AS old")
        .filter(f"is_new AND NOT old <=> {content_sql}")
        .withColumn("fact_id", fact_id())
        .selectExpr(
            "fact_id",
            "if(old IS NULL, 'added', 'changed') AS change",
            "cik",
            "raw_tag",
            "accn",
            "old.value AS old_value",
            "value AS new_value",
            "old.fy AS old_fy",
            "fy AS new_fy",
        )
    )


def dry_run_ingest(fetched: DataFrame, landed: DataFrame) -> DataFrame:
    """Return each fetched fact's ID and filing, and whether ingestion would accept it."""
    columns = (fact_id().alias("fact_id"), "cik", "accn", "filed", "fetched_at")
    candidates = materialize(fetched.select(*columns))
    cursors = materialize(
        run_cursors(candidates, landed.agg(F.max("filed")).first()[0])
    )
    return with_admission(candidates, cursors)


def find_filings_skipped_by_cursor(fetched: DataFrame, landed: DataFrame) -> DataFrame:
    """Find filings with fetched facts that never landed and that the filing-date cursor skips."""
    dry_run = dry_run_ingest(fetched, landed)
    issuer_facts = lookup_join(
        landed,
        broadcast_aggregate_if_small(dry_run.select("cik").distinct()),
        ["cik"],
        "left_semi",
    )
    skipped_facts = (
        dry_run.groupBy("fact_id", "cik", "accn")
        .agg(
            F.expr("any(admitted) AS admitted"),
            F.expr("max(filed) AS filed"),
            F.expr("min(fetched_at) AS fetched_at"),
        )
        .filter("NOT admitted")
    )
    landed_ids = issuer_facts.select(fact_id().alias("fact_id")).distinct()
    filings = (
        skipped_facts.join(landed_ids, "fact_id", "left_anti")
        .groupBy("cik", "accn")
        .agg(
            F.expr("count(*) AS missed_facts"),
            F.expr("max(filed) AS filed"),
            F.expr("min(fetched_at) AS first_fetched_at"),
        )
    )
    known_issuers = landed.selectExpr("cik", "false AS new_issuer").distinct()
    return lookup_join(filings, known_issuers, ["cik"], "left").fillna(
        True, ["new_issuer"]
    )


def find_duplicate_keys(
    facts: DataFrame, submissions: DataFrame, ticker_map: DataFrame
) -> DataFrame:
    """Find duplicate keys in the landed tables. ``versions = 1`` means the content is identical."""

    def find_duplicates(
        table_name: str, df: DataFrame, key: Column, content_columns: Sequence[str]
    ) -> DataFrame:
        return (
            df.groupBy(key.cast("string").alias("grain"), *content_columns)
            .count()
            .groupBy(F.lit(table_name).alias("table_name"), "grain")
            .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
            .filter("row_count > 1")
        )

    return union_all(
        [
            find_duplicates("company_facts", facts, fact_id(), FACT_CONTENT),
            find_duplicates(
                "submissions",
                with_numeric_cik(submissions),
                F.col("cik"),
                PROFILE_CONTENT,
            ),
            find_duplicates(
                "ticker_map",
                get_latest_snapshot(ticker_map),
                F.upper("ticker"),
                ["cik", "title"],
            ),
        ]
    )


def detect_volume_anomalies(
    facts: DataFrame, lookback: int = 12, threshold: float = 3.0
) -> DataFrame:
    """Flag anomalous row counts per load and taxonomy by z-score over ``lookback`` prior loads.

    A taxonomy missing from a load gets a row count of 0. After the first aggregation, all steps
    operate on one row per load and taxonomy.
    """
    counts = materialize(
        facts.groupBy("loaded_at", "taxonomy").agg(F.expr("count(*) row_count"))
    )
    loads = counts.select("loaded_at").distinct()
    load_numbers = F.sequence(F.lit(1), loads.agg(F.count("*")).scalar())
    dense_counts = (
        counts.select("taxonomy")
        .distinct()
        .withColumn("load_numbers", load_numbers)
        .selectExpr("taxonomy", "explode(load_numbers) AS load_no")
        .join(
            loads.selectExpr("*", "row_number() OVER (ORDER BY loaded_at) load_no"),
            "load_no",
        )
        .join(counts, ["loaded_at", "taxonomy"], "left")
        .fillna(0, ["row_count"])
    )
    window_sql = (
        "OVER (PARTITION BY taxonomy ORDER BY load_no "
        f"ROWS BETWEEN {int(lookback)} PRECEDING AND 1 PRECEDING)"
    )
    baselines = dense_counts.selectExpr(
        "loaded_at",
        "taxonomy",
        "row_count",
        f"if(load_no > {int(lookback)}, avg(row_count) {window_sql}, NULL) AS baseline_mean",
        f"if(load_no > {int(lookback)}, stddev_samp(row_count) {window_sql}, NULL) AS baseline_stddev",
    )
    z_score = F.expr("try_divide(row_count - baseline_mean, baseline_stddev)")
    anomalous = F.coalesce(F.abs(z_score) > threshold, F.lit(False))
    return baselines.withColumns({"z_score": z_score, "anomalous": anomalous})
