"""Tests for mart transformations: hand-computed cases, data quality and incremental refresh."""

from datetime import date
from hashlib import md5

import pytest
from factlake.plans.builds import full
from factlake.plans.marts.models import Models
from tests.support import CONCEPT_MAP, fact, frame, profile, stop, to_sorted_tuples


@pytest.fixture
def landed(spark):
    def make_tables(facts, profiles=(), concept_map=CONCEPT_MAP):
        rows_by_table = {
            "company_facts": facts,
            "submissions": profiles,
            "concept_map": concept_map,
        }
        return {
            name: frame(spark, name, rows_by_table.get(name, []))
            for name in (*rows_by_table, "ticker_map")
        }

    return make_tables


def digest(text):
    return md5(text.encode()).hexdigest()


def test_fact_deduplication_prefers_usd_then_most_recent(landed):
    facts = [
        fact(value=1.0),
        fact(value=2.0, accn="amended", filed=date(2021, 6, 1)),
        fact(
            value=3.0,
            accn="amended",
            filed=date(2021, 6, 1),
            end_date=date(2019, 12, 31),
        ),
        fact(value=4.0, accn="in euros", filed=date(2022, 1, 1), unit="EUR"),
        fact(value=5.0, accn="undated", filed=None),
        fact(value=6.0, raw_tag="Unmapped"),
        fact(value=7.0, raw_tag="Deficit"),
    ]
    fact_table_df = Models(landed(facts, [profile(cik="0000000001")])).fact_table()
    assert to_sorted_tuples(
        fact_table_df, "standard_concept", "value", "financial_key", "company_key"
    ) == [
        (concept, value, digest(f"1-2020-FY-{concept}"), digest("1-1900-01-01"))
        for concept, value in (("net_income", -7.0), ("revenue", 2.0))
    ]


def test_ratios_are_null_safe_and_growth_spans_missing_years(landed):
    revenues = {2015: -50.0, 2018: 100.0, 2019: 0.0, 2020: 80.0}
    facts = [fact(fy=year, value=value) for year, value in revenues.items()]
    facts += [fact(fy=year, raw_tag="Profit", value=20.0) for year in (2018, 2019)]
    metrics_df = Models(landed(facts)).annual_metrics()
    assert to_sorted_tuples(
        metrics_df, "fiscal_year", "net_margin", "revenue_growth_yoy"
    ) == [
        (2015, None, None),
        (2018, 0.2, -3.0),
        (2019, None, -1.0),
        (2020, None, None),
    ]
