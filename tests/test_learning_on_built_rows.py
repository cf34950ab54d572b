"""Tests for the ML models on a small synthetic market with known structure and edge-case rows."""

from datetime import date
from itertools import product
from random import Random

import numpy as np
import pytest
from factlake.plans.learning import queries as learning
from factlake.plans.learning.anomalies import compute_filing_signals
from factlake.plans.marts.models import Models
from factlake.plans.peers import queries as peers
from tests.support import CONCEPT_MAP, fact, profile, to_sorted_tuples, write_tables

# Each sector's asset turnover, net margin and equity ratio.
SECTORS = {"1": (0.1, 0.3, 0.2), "2": (1.0, -0.2, 0.5), "3": (3.0, 0.05, 0.8)}
WORD_TO_CONCEPT = {
    "Billings": "revenue",
    "Surplus": "net_income",
    "Payroll": "none",
    "Freight": "none",
}


def company_facts(rng: Random, cik: int, sector: str) -> list[dict]:
    turnover, margin, equity_ratio = SECTORS[sector]
    growth = rng.uniform(0.8, 1.4)
    revenue = rng.uniform(1e5, 1e6)
    rows = []
    for year in range(2015, 2024):
        revenue *= growth * rng.gauss(1, 0.01)
        values_by_tag = {
            "Sales": revenue * (1000 if rng.random() < 0.02 else 1),
            "Profit": revenue * rng.gauss(margin, 0.02),
            "Holdings": revenue / turnover,
            "Capital": revenue / turnover * equity_ratio,
            f"Special{sector}": 1.0,
        }
        sampled_values = [
            (tag, value) for tag, value in values_by_tag.items() if rng.random() < 0.95
        ]
        rows += [
            fact(cik=cik, fy=year, raw_tag=tag, value=value)
            for tag, value in sampled_values
        ]
    return rows


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    rng = Random(6)
    sectors = {cik: rng.choice(list(SECTORS)) for cik in range(1, 61)}
    facts = [
        row
        for cik, sector in sectors.items()
        for row in company_facts(rng, cik, sector)
    ]
    cloned_facts = [
        row | {"cik": cik} for cik in (71, 72) for row in facts if row["cik"] == 1
    ]
    edge_cases = [
        fact(cik=81, fy=None),
        fact(cik=82, value=0.0),
        fact(cik=83, raw_tag="", taxonomy=""),
    ]
    tags = product(
        ["Total", "Group", "Net", ""],
        WORD_TO_CONCEPT,
        ["Audited", "Amount", "2020", "Été", ""],
    )
    reviews = [
        {
            "review_id": n,
            "taxonomy": "us-gaap",
            "raw_tag": "".join(tag),
            "verdict": WORD_TO_CONCEPT[tag[1]],
        }
        for n, tag in enumerate(rng.sample(list(tags), 80))
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        company_facts=facts + facts[:50] + cloned_facts + edge_cases,
        submissions=[
            profile(cik=str(cik), sic=f"{sector}000") for cik, sector in sectors.items()
        ],
        concept_map=CONCEPT_MAP,
        tag_reviews=[*reviews, reviews[1] | {"review_id": 100, "verdict": None}],
    )


def test_tags_are_classified_by_keyword(spark, market):
    predictions_pdf = learning.tag_concept_classifier(spark, market).toPandas()
    assert predictions_pdf.split.value_counts().to_dict() == {
        "train": 64,
        "test": 16,
        "unlabelled": 4,
    }
    assert (predictions_pdf.predicted == predictions_pdf.label)[
        predictions_pdf.split == "test"
    ].all()
    assert predictions_pdf.confidence.between(0, 1).all()


def test_sector_classifier_predicts_true_sectors(spark, market):
    predictions_pdf = (
        learning.sector_classifier(spark, market).toPandas().set_index("cik")
    )
    assert predictions_pdf.split.value_counts().to_dict() == {
        "train": 48,
        "test": 12,
        "unlabelled": 5,
    }
    assert (predictions_pdf.predicted == predictions_pdf.sector)[
        predictions_pdf.split == "test"
    ].all()
    assert predictions_pdf.predicted[71] == predictions_pdf.sector[1]
    assert predictions_pdf.predicted.isin(list(SECTORS)).all()


def test_steady_growth_is_forecast_despite_scale_errors(spark, market):
    test_pdf = (
        learning.revenue_forecast(spark, market).where("split = 'test'").toPandas()
    )
    assert np.log(test_pdf.forecast / test_pdf.next_revenue).abs().median() < 0.04


def test_consistently_unprofitable_companies_have_high_loss_risk(spark, market):
    test_pdf = (
        learning.loss_risk_model(spark, market).where("split = 'test'").toPandas()
    )
    assert ((test_pdf.probability > 0.5) == test_pdf.next_loss).mean() > 0.95


@pytest.mark.parametrize("distinct_points", [1, 3])
def test_fewer_distinct_points_than_clusters(spark, tmp_path, distinct_points):
    facts = [
        fact(cik=cik, raw_tag=tag, value=10.0 ** (cik % distinct_points))
        for cik, tag in product(range(6), ["Sales", "Profit", "Holdings", "Capital"])
    ]
    folder = write_tables(tmp_path, company_facts=facts, concept_map=CONCEPT_MAP)
    clusters_df = peers.peer_clusters(spark, folder)
    assert (
        to_sorted_tuples(clusters_df, "members", "distance")
        == [(6 // distinct_points, 0.0)] * 6
    )


def test_injected_errors_get_highest_anomaly_scores(spark, tmp_path):
    rng = Random(4)
    asset_ratios = {
        "Holdings": 1.0,
        "Capital": 0.4,
        "Debts": 0.6,
        "Sales": 0.8,
        "Profit": 0.15,
    }
    # Inject two scale errors and one sign error. Issuer 12 has no other filing.
    injected_errors = {
        (3, 2015, "Sales"): 1000,
        (7, 2018, "Profit"): -1,
        (12, 2010, "Holdings"): 0.001,
    }
    facts = [
        fact(
            cik=cik,
            fy=year,
            raw_tag=tag,
            value=value * injected_errors.get((cik, year, tag), 1),
        )
        for cik in range(1, 13)
        for year in range(2010, 2011 if cik == 12 else 2020)
        for tag, ratio in asset_ratios.items()
        for value in [1e6 * cik * ratio * rng.gauss(1, 0.01)]
    ]
    facts.append(fact(cik=13, value=0.0, start_date=None, end_date=None))
    profiles = [profile(cik=str(cik)) for cik in range(2, 13)]
    folder = write_tables(
        tmp_path, company_facts=facts, submissions=profiles, concept_map=CONCEPT_MAP
    )

    scores_df = learning.fundamental_anomaly_scores(spark, folder)
    ranked_rows = to_sorted_tuples(scores_df, "position", "cik", "fiscal_year", "score")
    assert {row[1:3] for row in ranked_rows[:3]} == {
        error[:2] for error in injected_errors
    }
    assert ranked_rows[2][3] > 5 * ranked_rows[3][3]
    assert [row[0] for row in ranked_rows] == list(range(1, 113))


def make_constant_revenue_filings(cik: int, year: int) -> list[dict]:
    """Build quarterly and year-to-date facts for a company with revenue of 1,000 per day."""
    rows = []
    for quarter, period in enumerate(["Q1", "Q2", "Q3", "FY"]):
        end = date(year, 3 * quarter + 3, 30 if quarter in (1, 2) else 31)
        filing = {
            "cik": cik,
            "fy": year,
            "fp": period,
            "accn": f"{year}-{period}",
            "end_date": end,
        }
        rows.append(
            fact(raw_tag="Holdings", value=365_250.0, start_date=None, **filing)
        )
        for start in {date(year, 1, 1), date(year, 3 * (quarter % 3) + 1, 1)}:
            days = (end - start).days + 1
            for tag, daily_amount in (("Sales", 1000.0), ("Profit", 100.0)):
                rows.append(
                    fact(
                        raw_tag=tag,
                        value=daily_amount * days,
                        start_date=start,
                        **filing,
                    )
                )
    return rows


def test_flow_metrics_are_annualised_by_period_length(spark, tmp_path):
    facts = [
        row
        for cik in (1, 2)
        for year in (2020, 2021)
        for row in make_constant_revenue_filings(cik, year)
    ]
    for row in facts:
        if (row["cik"], row["accn"]) == (2, "2021-Q3") and row["start_date"]:
            row["value"] *= 3
    folder = write_tables(tmp_path, company_facts=facts, concept_map=CONCEPT_MAP)
    signals_df = compute_filing_signals(
        Models.from_folder(spark, folder).normalized()
    ).where("cik = 1")
    assert np.array(to_sorted_tuples(signals_df, "turnover")) == pytest.approx(
        0, abs=1e-9
    )
    scores_df = learning.fundamental_anomaly_scores(spark, folder)
    ranked_rows = to_sorted_tuples(
        scores_df, "position", "cik", "accession_number", "score"
    )
    assert ranked_rows[0][1:3] == (2, "2021-Q3")
    assert ranked_rows[1][3] == 0
