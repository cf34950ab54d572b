"""Tests for the ML models: held-out performance, data leakage and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from factlake import InputTables
from factlake.definitions import load_definition
from factlake.plans.learning import outlook
from factlake.plans.learning.sectors import infer_sectors
from factlake.plans.learning.tags import suggest_concepts
from factlake.plans.marts.models import Models
from factlake.runtime.scratch import materialize
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return InputTables(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def metrics(tables):
    return materialize(Models(tables).annual_metrics())


@pytest.fixture(scope="module")
def odd_metrics(spark, odd_dir):
    return materialize(Models.from_folder(spark, odd_dir).annual_metrics())


@pytest.fixture(scope="module")
def points(tables):
    return run_sql(tables.folder, load_definition("financial_shapes")).to_pandas()


def held_out(predictions_df):
    test_pdf = predictions_df.where("split = 'test'").toPandas()
    assert len(test_pdf) >= 200
    return test_pdf


def perturb_future_metrics(metrics_df):
    is_future = F.col("fiscal_year") > 2020
    scale_factors = {"revenue": 3, "net_income": -1, "net_margin": -1, "roa": -1}
    return metrics_df.withColumns(
        {
            name: F.when(is_future, factor).otherwise(1) * F.col(name)
            for name, factor in scale_factors.items()
        }
    )


def test_tag_classifier_generalizes_without_label_leakage(tables):
    reviews_df = tables["tag_reviews"]
    other_inputs = (tables["company_facts"], tables["concept_map"])
    suggestions_df = suggest_concepts(reviews_df, *other_inputs)
    test_pdf = held_out(suggestions_df)
    is_correct = test_pdf.label == test_pdf.predicted
    assert is_correct.mean() >= 0.9
    assert is_correct.groupby(test_pdf.label).mean().mean() >= 0.85

    perturbed_verdict = F.expr(
        "if(review_id % 5 = 0 AND verdict IS NOT NULL, 'revenue', verdict)"
    )
    rerun_df = suggest_concepts(
        reviews_df.withColumn("verdict", perturbed_verdict), *other_inputs
    )
    assert_same_rows(rerun_df.drop("label"), suggestions_df.drop("label"))


def test_sector_classifier_generalizes_without_label_leakage(tables, metrics):
    facts_df = tables["company_facts"]
    dimension_df = Models(tables).dimension()
    predictions_df = infer_sectors(facts_df, metrics, dimension_df)
    test_pdf = held_out(predictions_df)
    majority_baseline = test_pdf.sector.value_counts(normalize=True).max()
    assert (test_pdf.sector == test_pdf.predicted).mean() >= majority_baseline + 0.5

    perturbed_sic = F.expr("if(cik % 5 = 0 AND sic RLIKE '^[0-9]', '0', sic)")
    rerun_df = infer_sectors(
        facts_df, metrics, dimension_df.withColumn("sic", perturbed_sic)
    )
    assert_same_rows(rerun_df.drop("sector"), predictions_df.drop("sector"))


def test_revenue_forecast_beats_naive_baseline_without_lookahead(metrics):
    forecasts_df = outlook.forecast_revenue(metrics)
    test_pdf = held_out(forecasts_df)
    error, baseline_error = (
        np.log(test_pdf[c] / test_pdf.next_revenue).abs()
        for c in ("forecast", "revenue")
    )
    assert error.median() <= 0.8 * baseline_error.median()

    rerun_df = outlook.forecast_revenue(perturb_future_metrics(metrics))
    historical_dfs = [
        df.where("fiscal_year <= 2020").drop("next_revenue")
        for df in (rerun_df, forecasts_df)
    ]
    assert_same_rows(*historical_dfs)


def test_loss_risk_model_has_high_auc_without_lookahead(metrics):
    risks_df = outlook.predict_loss_risk(metrics)
    test_pdf = held_out(risks_df)
    is_loss = test_pdf.next_loss.astype(bool)
    auc = (test_pdf.probability.rank()[is_loss].mean() - (is_loss.sum() + 1) / 2) / (
        ~is_loss
    ).sum()
    assert auc >= 0.9

    rerun_df = outlook.predict_loss_risk(perturb_future_metrics(metrics))
    historical_dfs = [
        df.where("fiscal_year <= 2020").drop("next_loss") for df in (rerun_df, risks_df)
    ]
    assert_same_rows(*historical_dfs)


def test_outlook_predictions_stay_in_range_on_edge_cases(odd_metrics):
    forecasts_pdf = outlook.forecast_revenue(odd_metrics).toPandas()
    assert ((forecasts_pdf.forecast > 0) & np.isfinite(forecasts_pdf.forecast)).all()
    assert (
        outlook.predict_loss_risk(odd_metrics)
        .toPandas()
        .probability.between(0, 1)
        .all()
    )


def test_models_use_fallbacks_with_insufficient_training_data(
    spark, odd_dir, odd_metrics
):
    recent_df = odd_metrics.where("fiscal_year > 2019")
    assert (
        outlook.forecast_revenue(recent_df).where("NOT forecast <=> revenue").isEmpty()
    )
    assert set(
        to_sorted_tuples(outlook.predict_loss_risk(recent_df), "probability")
    ) == {(0.5,)}

    edge_case_tables = InputTables(spark, odd_dir)
    other_inputs = (edge_case_tables["company_facts"], edge_case_tables["concept_map"])
    for predicate, expected in (
        ("false", (None, None)),
        ("verdict = 'none'", ("none", 1.0)),
    ):
        suggestions_df = suggest_concepts(
            edge_case_tables["tag_reviews"].where(predicate), *other_inputs
        )
        assert set(to_sorted_tuples(suggestions_df, "predicted", "confidence")) == {
            expected
        }
