"""Report tests on small inputs, with expected results computed by hand, not by another query."""

import json
from datetime import date, datetime, timedelta

import pytest

from factlake.cli import discover_queries
from tests.support import (
    CONCEPT_MAP,
    fact,
    make_facts_body,
    payload,
    profile,
    to_sorted_tuples,
    write_tables,
)

QUERIES = discover_queries()
LATER_TIMESTAMP = datetime(2025, 6, 1)


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns a query runner.

    The runner takes a query name and optional space-separated columns, and returns sorted rows.
    """

    def write_inputs(company_facts=(), **tables):
        data_dir = write_tables(
            tmp_path, company_facts=company_facts, concept_map=CONCEPT_MAP, **tables
        )
        return lambda name, columns="": to_sorted_tuples(
            QUERIES[name](spark, data_dir), *columns.split()
        )

    return write_inputs


def amended(month, **overrides):
    return fact(accn=f"amendment-{month}", filed=date(2021, month, 1), **overrides)


def make_listing(cik, ticker, loaded_at=LATER_TIMESTAMP):
    return {"cik": cik, "ticker": ticker, "title": "x", "loaded_at": loaded_at}


def make_price(ticker, price_date, close_price):
    return {"ticker": ticker, "price_date": price_date, "close_price": close_price}


def test_newer_unmapped_version_supersedes_mapped_fact(given):
    run_query = given(
        [
            fact(unit="USD|x"),
            fact(raw_tag="Sales|USD", unit="x", loaded_at=LATER_TIMESTAMP),
        ]
    )
    assert run_query("facts_normalized") == []


def test_maintenance_reports_use_corrected_filing_dates_and_current_directory(given):
    recent_date = date(2025, 2, 1)
    run_query = given(
        [
            fact(filed=recent_date),
            fact(loaded_at=LATER_TIMESTAMP),
            fact(cik=2, filed=recent_date),
        ],
        ticker_map=[
            make_listing(1, "OTHER"),
            make_listing(2, "acme"),
            make_listing(3, "NEW"),
        ],
        submissions=[profile()],
    )
    overdue = run_query("overdue_filers", "cik last_annual_filed days_since")
    assert overdue == [(1, date(2021, 2, 1), 1581), (3, None, None)]
    assert run_query("ticker_mismatches", "cik ticker listed_cik") == [(1, "ACME", 2)]


def test_refetch_queue_includes_only_issuers_whose_latest_fetches_failed(given):
    valid_body = make_facts_body(1, {})
    fetches = [
        (1, 1, valid_body),
        (1, 2, "{"),
        (1, 3, None),
        (2, 1, "{"),
        (2, 2, valid_body),
        (2, 2, "{"),
        (3, 1, ""),
    ]
    payloads = [
        payload(n, body, run, request_cik=cik)
        for n, (cik, run, body) in enumerate(fetches)
    ]
    queue = given(facts_payloads=payloads)(
        "refetch_queue", "request_cik last_valid_at failed_fetches"
    )
    assert queue == [(1, datetime(2026, 1, 1), 2), (3, None, 1)]


def test_load_volume_baseline_uses_previous_twelve_loads(given):
    load_sizes = [1, 3] * 6 + [6, 3]
    day_offsets = [day for day, size in enumerate(load_sizes) for _ in range(size)]
    facts = [fact(loaded_at=LATER_TIMESTAMP + timedelta(day)) for day in day_offsets]
    rows = given(facts)(
        "load_volume_anomalies", "loaded_at baseline_mean z_score anomalous"
    )
    assert [row[3] for row in rows] == [False] * 12 + [True, False]
    assert rows[11][1:3] == (None, None)
    assert rows[12][1:3] == pytest.approx((2, 4 / (12 / 11) ** 0.5))


def test_audit_trail_reports_deciding_rule_for_conflicting_values(given):
    facts = [
        fact(),
        amended(3, value=90.0),
        amended(4, value=90.0),
        amended(4, value=90.0, loaded_at=LATER_TIMESTAMP),
    ]
    facts += [fact(cik=2), amended(3, cik=2, unit="EUR")]
    facts += [fact(cik=3, value=0.0), amended(3, cik=3, value=-0.0)]
    columns = "cik candidates rival_value decided_by first_loaded_at last_loaded_at"
    first_loaded_at = datetime(2021, 3, 1)
    assert given(facts)("financials_audit_trail", columns) == [
        (1, 3, 100.0, "filed_date", first_loaded_at, LATER_TIMESTAMP),
        (2, 2, 100.0, "usd", first_loaded_at, first_loaded_at),
        (3, 2, None, None, first_loaded_at, first_loaded_at),
    ]


def test_fourth_quarter_is_annual_total_minus_first_three_quarters(given):
    quarterly_facts = [
        fact(fp=f"Q{quarter}", value=10.0 * quarter) for quarter in (1, 2, 3)
    ]
    run_query = given(
        [*quarterly_facts, fact(), fact(fy=2021, fp="Q1", value=15.0), fact(fy=2021)]
    )
    assert run_query("quarterly_fundamentals", "fiscal_year quarter revenue") == [
        *[(2020, quarter, 10.0 * quarter) for quarter in (1, 2, 3, 4)],
        (2021, 1, 15.0),
        (2021, 4, None),
    ]
    ttm_rows = run_query("trailing_twelve_months", "fiscal_year quarter ttm_revenue")
    assert [row for row in ttm_rows if row[2]] == [(2020, 4, 100.0), (2021, 1, 105.0)]


def test_valuation_ratios_use_latest_close_within_week_and_only_usd_values(given):
    shares = fact(
        taxonomy="dei", raw_tag="CommonSharesInIssue", unit="shares", value=50.0
    )
    closes = {date(2020, 12, 25): 3.0, date(2020, 12, 30): 4.0, date(2021, 1, 1): 9.0}
    run_query = given(
        [
            fact(),
            shares,
            fact(raw_tag="Deficit", value=20.0),
            fact(raw_tag="Capital", unit="EUR"),
        ],
        submissions=[profile()],
        closing_prices=[make_price("acme", *close) for close in closes.items()],
    )
    assert run_query("valuation_ratios") == [
        (1, 2020, 50.0, date(2020, 12, 30), 4.0, 200.0, -10.0, 2.0, None)
    ]
    assert run_query("mixed_unit_years", "cik fiscal_year") == [(1, 2020)]


def test_currency_translation_uses_latest_lower_median_rate(given):
    usd_facts = [
        fact(cik=cik, value=value)
        for cik, value in enumerate([125.0, 150.0, 175.0, 1e6])
    ]
    eur_facts = [fact(cik=cik, unit="EUR") for cik in range(4)]
    eur_facts += [fact(cik=9, fy=year, unit="EUR", value=10.0) for year in (2019, 2022)]
    rows = given(usd_facts + eur_facts)(
        "currency_translation", "cik fiscal_year rate_year quotes usd_value"
    )
    assert rows[0] == (0, 2020, None, None, 125.0)
    assert rows[4:] == [(9, 2019, None, None, None), (9, 2022, 2020, 4, 15.0)]


def test_calendarization_assigns_overlapping_days_to_later_fiscal_year(given):
    facts = [
        fact(start_date=date(2019, 7, 1), end_date=date(2020, 6, 30), value=366.0),
        fact(
            fy=2021,
            start_date=date(2020, 6, 1),
            end_date=date(2021, 5, 31),
            value=730.0,
        ),
        fact(fy=2022, start_date=date(2023, 1, 1)),
    ]
    assert given(facts)(
        "calendarized_results", "calendar_year value covered_days complete"
    ) == [
        (2019, 184.0, 184, False),
        (2020, 152 + 2.0 * 214, 366, True),
        (2021, 302.0, 151, False),
    ]


def test_company_pages_rank_each_company_in_its_latest_year(given):
    run_query = given(
        [fact(), fact(fy=2021, raw_tag="Profit"), fact(cik=2, value=50.0)],
        submissions=[profile(cik=str(cik)) for cik in (1, 2, 3)],
    )
    rows = run_query(
        "publish_company_pages", "label cik points latest_year peers peer_position"
    )
    assert len(rows) == 30
    assert [row[1:] for row in rows if row[0] == "Revenue"] == [
        (1, 1, 2020, 1, 1),
        (2, 1, 2020, 2, 2),
        (3, 0, None, 0, None),
    ]


def test_concepts_propagate_across_three_hops(given):
    edges = [("Sales", "A", 2), ("A", "B", 2), ("B", "C", 2), ("C", "Lone", 1)]
    facts = [
        fact(cik=cik, raw_tag=tag, fy=2010 + index)
        for index, (*tags, num_issuers) in enumerate(edges)
        for tag in tags
        for cik in range(num_issuers)
    ]
    assert given(facts)(
        "concept_propagation", "hops raw_tag source_tag standard_concept"
    ) == [
        (hops, tag, "Sales", "revenue")
        for hops, tag in enumerate(["Sales", "A", "B", "C"])
    ]


def test_data_quality_checks_flag_anomalies_for_one_company(given):
    revenues = {2015: 100.0, 2016: 110_000.0, 2017: 120.0, 2020: 1.0}
    values_by_tag = {
        "Profit": 11.0,
        "Holdings": 100.0,
        "Capital": 30.0,
        "Debts": 50.0,
        "netrevenue": 1.0,
    }
    facts = [fact(fy=year, value=value) for year, value in revenues.items()]
    run_query = given(
        facts + [fact(raw_tag=tag, value=value) for tag, value in values_by_tag.items()]
    )
    assert run_query("scale_error_suspects", "fiscal_year value") == [(2016, 110_000.0)]
    assert run_query("margin_out_of_range", "fiscal_year net_margin") == [(2020, 11.0)]
    assert run_query("balance_identity_breaks", "fiscal_year total_assets") == [
        (2020, 100.0)
    ]
    assert run_query("uncovered_revenue_tags", "raw_tag") == [("netrevenue",)]
    assert run_query("fiscal_year_gaps", "fiscal_year previous_year missing_years") == [
        (2020, 2017, 2)
    ]
    assert len(run_query("orphan_facts")) == 8


def test_detects_tag_conflicts_and_migrations(given):
    run_query = given(
        [fact(), fact(fy=2021), fact(fy=2021, raw_tag="NetRevenue", value=121.0)]
    )
    assert run_query("tag_conflicts", "accession_number min_value max_value") == [
        ("annual-2021", 100.0, 121.0)
    ]
    assert run_query("tag_migrations", "fiscal_year from_tag to_tag issuers") == [
        (2021, "Sales", "NetRevenue", 1)
    ]


def test_growth_streak_ends_at_first_year_without_growth(given):
    revenues = enumerate([10.0, 20.0, 30.0, 80.0, 80.0, 90.0], 2015)
    (streak,) = given([fact(fy=year, value=value) for year, value in revenues])(
        "growth_streaks"
    )
    assert streak == pytest.approx((1, 2016, 2018, 3, 10, 80, 1))


def test_peer_rankings_and_benchmarks_handle_ties(given):
    revenues = {1: 10.0, 2: 20.0, 3: 20.0, 4: 60.0}
    values_by_tag = {"Profit": 6.0, "Capital": 3.0, "Debts": 3.0}
    facts = [fact(cik=cik, value=value) for cik, value in revenues.items()]
    facts += [fact(cik=cik, fy=2019, value=10.0) for cik in revenues]
    facts += [
        fact(cik=cik, raw_tag=tag, value=v)
        for cik in (1, 4)
        for tag, v in values_by_tag.items()
    ]
    run_query = given(facts, submissions=[profile(cik=str(cik)) for cik in revenues])

    def get_2020_rows(name, columns, metric="revenue"):
        return [
            row[2:] for row in run_query(name, columns) if row[:2] == (metric, 2020)
        ]

    assert (
        get_2020_rows("industry_benchmarks", "metric fiscal_year p25 p50 p75")
        == [(17.5, 20, 30)] * 2
    )
    percentiles = get_2020_rows(
        "peer_percentiles", "metric fiscal_year cik peer_rank percentile"
    )
    assert percentiles == [(1, 4, 0), (2, 2, 1 / 3), (3, 2, 1 / 3), (4, 1, 1)]
    assert get_2020_rows(
        "metric_distribution_drift", "metric fiscal_year distance"
    ) == [(0.75,)]
    coverage = get_2020_rows(
        "concept_coverage", "standard_concept fiscal_year coverage", "net_income"
    )
    assert coverage == [(0.5,)] * 2
    ranks = run_query(
        "multi_factor_screen", "position cik margin_rank growth_rank score"
    )
    assert ranks == [(1, 1, 1, 2, 5), (2, 4, 2, 1, 5)]


def test_history_is_stitched_when_ticker_moves_to_new_cik(given):
    listings = [
        make_listing(5, "x", datetime(2020, 1, 1)),
        make_listing(2, "X"),
        make_listing(9, "Y"),
    ]
    run_query = given(
        [fact(cik=5), fact(cik=2, fy=2021, value=150.0)], ticker_map=listings
    )
    assert run_query("issuer_lineage_groups") == [
        (2, 2, 2, 1),
        (5, 2, 2, 1),
        (9, 9, 1, 1),
    ]
    chains = run_query("issuer_succession_chains", "cik final_cik hops")
    assert chains == [(2, 2, 0), (5, 2, 1), (9, 9, 0)]
    history = run_query("stitched_annual_history", "fiscal_year revenue_growth_yoy")
    assert history == [(2020, None), (2021, 0.5)]


def test_draft_diff_and_impact_report_sign_change_and_removed_tag(given):
    lines = [
        "raw_tag,taxonomy,standard_concept,sign,notes",
        "Sales,us-gaap,revenue,-1,",
    ]
    draft = [
        {"line_no": line_no, "line_text": text} for line_no, text in enumerate(lines, 1)
    ]
    run_query = given([fact(), fact(raw_tag="Profit")], concept_map_draft=draft)
    statuses = dict(run_query("concept_map_diff", "raw_tag status"))
    assert (statuses["Sales"], statuses["Profit"]) == ("changed", "removed")
    assert run_query("mapping_change_impact", "change old_value new_value") == [
        ("changed", 100.0, -100.0),
        ("removed", 100.0, None),
    ]


def test_reconciles_fetched_documents_with_ingested_facts(given):
    entry = {
        "accn": "annual-2020",
        "entityName": "",
        "start": "2020-01-01",
        "end": "2020-12-31",
    }
    data = [
        entry | {"cik": cik, "val": value}
        for cik, value in [(1, 100), (1, 7), (2, 100)]
    ]
    frame = {
        "taxonomy": "us-gaap",
        "tag": "Sales",
        "ccp": "CY2020",
        "uom": "USD",
        "data": data,
    }
    filings = {"accn": "old", "filed": "2021-01-31"}, {
        "accn": "new",
        "filed": "2021-02-01",
    }
    run_query = given(
        [
            fact(value=1.0),
            fact(loaded_at=LATER_TIMESTAMP),
            fact(loaded_at=LATER_TIMESTAMP),
        ],
        facts_payloads=[payload(1, make_facts_body(2, *filings))],
        lookup_payloads=[payload(1, json.dumps(frame), feed="frame")],
    )
    assert run_query("cursor_missed_facts", "cik accn new_issuer") == [(2, "old", True)]
    assert run_query("frame_reconciliation", "cik status landed_value") == [
        (1, "different", 100.0),
        (1, "equal", 100.0),
        (2, "missing", None),
    ]
    assert run_query("duplicate_grains", "row_count versions") == [(3, 2)]
    assert run_query("tag_catalog", "raw_tag issuers units") == [("Sales", 1, "USD")]
