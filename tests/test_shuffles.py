"""Tests that jobs on the fact table minimize shuffled rows and columns without losing data."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from factlake import InputTables
from factlake.cli import discover_queries
from factlake.operators import sieves
from factlake.plans.audit.loads import diff_snapshots
from factlake.plans.ingest.importing import import_folder
from factlake.plans.ingest.versions import get_current_facts_for_keys, get_latest_facts
from factlake.plans.marts.models import Models
from factlake.runtime import sizing
from tests.support import (
    fact,
    make_facts_body,
    frame,
    payload,
    profile,
    to_sorted_tuples,
    write_tables,
)

LATE_ARRIVAL_TIMESTAMP = datetime(2025, 1, 1)
CONCEPT_MAP = [
    {
        "raw_tag": "Sales",
        "taxonomy": "us-gaap",
        "standard_concept": "revenue",
        "sign": 1,
    }
]

# Hash-based IDs, plus Spark's internal alias for the second half of a 128-bit window key.
HASH_COLUMNS = {"fact_id", "financial_key", "_w1"}


def exchanges(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from exchanges(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from exchanges(plan.plan())
    elif plan.nodeName() == "Exchange":
        yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from exchanges(children.apply(i))


def get_shuffle_stats(df):
    """Return the column names and count of records written so far for each shuffle in the plan."""
    return [
        (
            set(exchange.schema().fieldNames()),
            exchange.metrics().apply("shuffleRecordsWritten").value(),
        )
        for exchange in exchanges(df._jdf.queryExecution().executedPlan())
    ]


@pytest.fixture
def shuffled(monkeypatch):
    """Record the columns of every shuffle upstream of a DataFrame write."""
    shuffle_columns = []
    for method in ("save", "parquet"):

        def spy_write(
            writer, *args, original_write=getattr(DataFrameWriter, method), **kwargs
        ):
            shuffle_columns.extend(
                columns for columns, _ in get_shuffle_stats(writer._df)
            )
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method, spy_write)
    return shuffle_columns


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("small"),
        company_facts=[
            fact(loaded_at=datetime(2020, 6, 1)),
            fact(value=5.0, loaded_at=LATE_ARRIVAL_TIMESTAMP),
        ],
        submissions=[profile()],
        concept_map=CONCEPT_MAP,
        facts_payloads=[payload(1, make_facts_body(1, {"fy": 2022, "fp": "FY"}))],
    )


@pytest.mark.parametrize(
    "name",
    [
        "stg_companyfacts",
        "fundamental_anomaly_scores",
        "currency_translation",
        "price_enrichment",
        "concept_for_tag",
        "weekly_mart_refresh",
    ],
)
def test_fact_shuffles_exclude_hash_columns(spark, folder, shuffled, name):
    result_df = discover_queries()[name](spark, folder)
    shuffled.extend(columns for columns, _ in get_shuffle_stats(result_df))
    fact_shuffles = [
        columns for columns in shuffled if {"cik", "unit", "value"} <= columns
    ]
    assert fact_shuffles
    assert not [columns for columns in fact_shuffles if columns & HASH_COLUMNS]


def test_large_fact_table_only_lowers_partition_sizes(spark, folder):
    session = spark.newSession()
    config_keys = (
        sizing.MAX_PARTITION_BYTES_SETTING,
        sizing.ADVISORY_PARTITION_BYTES_SETTING,
        sizing.INITIAL_PARTITIONS_SETTING,
    )
    InputTables(session, folder)["company_facts"]
    assert [session.conf.get(key, None) for key in config_keys] == [None] * 3

    session.conf.set(sizing.TASK_BYTES_SETTING, "100")
    session.conf.set(sizing.ADVISORY_PARTITION_BYTES_SETTING, "150b")
    num_partitions = (
        sizing.estimate_bytes(InputTables(session, folder)["company_facts"]) // 100
    )
    assert [session.conf.get(key) for key in config_keys] == [
        "100",
        "150",
        str(num_partitions),
    ]


@pytest.mark.parametrize(("words", "most"), [(sieves.SIEVE_WORDS, 1010), (2, 5000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    bloom_filter = sieves.build_bloom_filter(spark.range(1000), "xxhash64(id)")
    flagged_df = sieves.with_may_match(spark.range(5000), bloom_filter, "xxhash64(id)")
    candidates = to_sorted_tuples(flagged_df.filter("may_match"), "id")
    assert candidates[:1000] == [(i,) for i in range(1000)]
    assert len(candidates) <= most and bloom_filter.count() <= words


def test_snapshot_diff_shuffles_facts_only_for_changed_filings(spark):
    initial_facts = [fact(accn=str(i)) for i in range(200)]
    late_facts = [
        fact(accn="7", value=5.0, loaded_at=LATE_ARRIVAL_TIMESTAMP),
        fact(accn="new", loaded_at=LATE_ARRIVAL_TIMESTAMP),
    ]
    old_df, new_df = (
        get_latest_facts(frame(spark, "company_facts", rows)).localCheckpoint()
        for rows in (
            initial_facts,
            initial_facts
            + late_facts
            + [fact(accn="8", loaded_at=LATE_ARRIVAL_TIMESTAMP)],
        )
    )
    changes_df = diff_snapshots(old_df, new_df)
    actual = sorted((row.accn, row.change) for row in changes_df.collect())
    assert actual == [("7", "changed"), ("new", "added")]
    assert [
        row_count
        for columns, row_count in get_shuffle_stats(changes_df)
        if "raw_tag" in columns
    ] == [3]


def test_audit_trail_shuffles_candidates_once(spark, folder, shuffled):
    audit_trail_df = discover_queries()["financials_audit_trail"](spark, folder)
    shuffled.extend(columns for columns, _ in get_shuffle_stats(audit_trail_df))
    assert sum("period_start" in columns for columns in shuffled) == 1


def test_unmatched_facts_are_filtered_before_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts_df = frame(
        spark, "company_facts", [fact(cik=cik, start_date=None) for cik in range(200)]
    )
    keys_df = spark.createDataFrame([(7, None)], "cik int, start_date date")
    matched_df = get_current_facts_for_keys(facts_df, keys_df)
    assert [row.cik for row in matched_df.collect()] == [7]
    assert max(row_count for _, row_count in get_shuffle_stats(matched_df)) == 1


def test_import_reports_row_counts_with_single_fact_shuffle(
    warehouse, tmp_path, shuffled
):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "high.json").write_text(
        make_facts_body(1, {"val": 2}, {"val": 2}, {"accn": "b"})
    )
    (input_dir / "low.json").write_text(make_facts_body(1, {"val": 1}, {"accn": "b"}))
    file_report_df = import_folder(warehouse, str(input_dir)).files
    counts = to_sorted_tuples(file_report_df, "file_name", "read_rows", "stored_rows")
    assert counts == [("high.json", 3, 2), ("low.json", 2, 1)]
    assert sum({"payload_id", "raw_tag"} <= columns for columns in shuffled) == 1


@pytest.fixture
def moved(monkeypatch):
    """Return a function counting rows with the given columns shuffled by all writes so far."""
    shuffle_stats = []
    for method in ("save", "parquet"):

        def spy_write(
            writer, *args, original_write=getattr(DataFrameWriter, method), **kwargs
        ):
            original_write(writer, *args, **kwargs)
            writer._df.collect()
            shuffle_stats.extend(get_shuffle_stats(writer._df))

        monkeypatch.setattr(DataFrameWriter, method, spy_write)
    return lambda *names: sum(
        row_count for columns, row_count in shuffle_stats if set(names) <= columns
    )


@pytest.fixture
def candidate_shuffles(spark, folder, shuffled, configure):
    """Return a function counting a query's shuffles of normalized facts with auto-broadcast off."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def count_shuffles(query_name):
        result_df = discover_queries()[query_name](spark, folder)
        shuffled.extend(columns for columns, _ in get_shuffle_stats(result_df))
        return sum(
            {"standard_concept", "filed_date"} <= columns for columns in shuffled
        )

    return count_shuffles


def test_large_issuer_filings_are_reduced_before_shuffle_by_issuer(spark, tmp_path):
    facts = [fact(accn=f"{i:04d}", value=float(i)) for i in range(5000)]
    folder = write_tables(tmp_path, company_facts=facts, concept_map=CONCEPT_MAP)
    authoritative_df = Models.from_folder(spark, folder).authoritative()
    assert [row.value for row in authoritative_df.collect()] == [4999.0]
    (shuffled_rows,) = [
        row_count
        for columns, row_count in get_shuffle_stats(authoritative_df)
        if "filed_date" in columns
    ]
    assert shuffled_rows <= 1024


def test_filings_are_scored_without_exploding_signals(
    spark, folder, shuffled, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    scores_df = discover_queries()["fundamental_anomaly_scores"](spark, folder)
    assert [(row.score, row.main_signal) for row in scores_df.collect()] == [
        (0.0, None)
    ]
    assert sum("accession_number" in columns for columns in shuffled) == 2


def test_exchange_rate_inference_skips_usd_only_filings(spark, tmp_path, moved):
    facts = [fact(cik=cik) for cik in range(200)]
    facts += [fact(cik=7, unit="EUR", value=50.0), fact(cik=500, unit="EUR", value=4.0)]
    folder = write_tables(tmp_path, company_facts=facts, concept_map=CONCEPT_MAP)
    translated_df = discover_queries()["currency_translation"](spark, folder)
    assert to_sorted_tuples(
        translated_df.filter("unit = 'EUR'"), "cik", "usd_value"
    ) == [(500, 8.0)]
    assert moved() - len(facts) < 20


def test_price_enrichment_joins_by_issuer_with_single_fact_shuffle(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    prices = [(fact()["end_date"], 3.0), (fact()["end_date"], 2.0), (None, 9.0)]
    folder = write_tables(
        tmp_path,
        company_facts=[fact(), fact(cik=2), fact(cik=3), fact(fy=2021, end_date=None)],
        submissions=[profile(), profile(cik="2")],
        concept_map=CONCEPT_MAP,
        closing_prices=[
            {"ticker": "acme", "price_date": d, "close_price": c} for d, c in prices
        ],
    )
    enriched_df = discover_queries()["price_enrichment"](spark, folder)
    actual = sorted(
        (row.cik, row.fiscal_year, row.close_price) for row in enriched_df.collect()
    )
    assert actual == [(1, 2020, 3.0), (1, 2021, None), (2, 2020, 3.0), (3, 2020, None)]
    assert (
        sum("period_end" in columns for columns, _ in get_shuffle_stats(enriched_df))
        == 1
    )


def test_scheduled_rebuild_joins_companies_without_extra_shuffle(candidate_shuffles):
    assert candidate_shuffles("weekly_mart_refresh") == 2
