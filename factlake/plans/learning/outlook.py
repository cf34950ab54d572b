"""Forecast next year's revenue and loss risk from each company's history.

Feature windows end at the current row's year, and models are fitted on early years only. Later
years therefore form an out-of-time test set with no leakage from future data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlake.functions.numbers import clip, log_ratio
from factlake.plans.learning.classify import SCORE_DIGITS, with_probabilities
from factlake.runtime.scratch import materialize_with_metrics

LAST_TRAIN_YEAR = 2019

# Absolute log growth at which a year gets half weight in a company's mean growth.
TYPICAL_GROWTH = 0.4

# The Huber loss is quadratic up to this log error and linear beyond it.
HUBER_DELTA = 0.1
_HUBER_ITERATIONS = 4
_RIDGE_PENALTY = 1e-5

_EXPANDING_WINDOW = "OVER (PARTITION BY cik ORDER BY fiscal_year)"
_THREE_ROW_WINDOW = "OVER (PARTITION BY cik ORDER BY fiscal_year ROWS 2 PRECEDING)"


def forecast_revenue(
    metrics: DataFrame, last_train_year: int = LAST_TRAIN_YEAR
) -> DataFrame:
    """Forecast next year's revenue for each company-year with a regression on historical growth.

    A company's mean growth is shrunk towards zero when its history is short; the ``novelty``
    feature lets the regression compensate with the typical growth across all companies.
    Scale or currency changes appear as extreme growth. They are downweighted in the means, and the
    Huber loss limits their influence on the fit, so outliers do not need to be dropped.
    """
    log_growth = log_ratio("revenue", f"lag(revenue) {_EXPANDING_WINDOW}")
    total_weight = f"(coalesce(sum(trust) {_EXPANDING_WINDOW}, 0) + 1)"
    features = {
        "last_growth": "coalesce(growth, 0)",
        "recent_growth": f"coalesce(sum(growth) {_THREE_ROW_WINDOW}, 0) / 3",
        "usual_growth": f"coalesce(sum(growth) {_EXPANDING_WINDOW}, 0) / {total_weight}",
        "novelty": f"1 / {total_weight}",
    }
    company_years, observed = materialize_with_metrics(
        _with_next_year_target(
            metrics.filter("revenue > 0"), "next_revenue", "revenue", last_train_year
        )
        .selectExpr(
            "*",
            f"{log_growth} / (fiscal_year - lag(fiscal_year) {_EXPANDING_WINDOW}) AS yearly",
        )
        .selectExpr("*", f"1 / (1 + pow(yearly / {TYPICAL_GROWTH}, 4)) AS trust")
        .selectExpr("*", "trust * yearly AS growth")
        .selectExpr(
            "cik",
            "fiscal_year",
            "revenue",
            "next_revenue",
            "split",
            f"if(split = 'train', {log_ratio('next_revenue', 'revenue')}, NULL) AS target",
            *[f"{formula} AS {name}" for name, formula in features.items()],
        ),
        examples=F.count("target"),
    )
    growth = F.lit(0.0)
    if observed["examples"]:
        growth = _fit_huber_regression(
            company_years.dropna(subset="target"), ["1D", *features]
        )
    return company_years.withColumn("growth", growth).selectExpr(
        "cik",
        "fiscal_year",
        "revenue",
        "next_revenue",
        "split",
        "revenue * exp(growth) AS forecast",
    )


def predict_loss_risk(
    metrics: DataFrame, last_train_year: int = LAST_TRAIN_YEAR
) -> DataFrame:
    """Predict each company-year's probability of a net loss next year; 0.5 without training data."""
    margin = f"10 * {clip('net_margin', 0.3)}"
    roa = f"20 * {clip('roa', 0.1)}"
    features = {
        "is_loss": "double(net_income < 0)",
        "loss_share": f"(count_if(net_income < 0) {_EXPANDING_WINDOW} + 0.5D) / (count(*) {_EXPANDING_WINDOW} + 1)",
        "margin": margin,
        "recent_margin": f"avg({margin}) {_THREE_ROW_WINDOW}",
        "usual_margin": f"avg({margin}) {_EXPANDING_WINDOW}",
        "return": roa,
        "usual_return": f"avg({roa}) {_EXPANDING_WINDOW}",
        "solvency": clip("try_divide(total_equity, total_assets) - 0.5", 1),
    }
    features["losses_without_margin"] = (
        f"if(count(net_margin) {_EXPANDING_WINDOW} = 0, 4 * ({features['loss_share']} - 0.5), 0)"
    )
    with_income = metrics.filter("net_income IS NOT NULL")
    columns = ("cik", "fiscal_year", "next_loss", "split")
    company_years = _with_next_year_target(
        with_income, "next_loss", "net_income < 0", last_train_year
    ).selectExpr(
        *columns,
        *[f"coalesce({formula}, 0) AS {name}" for name, formula in features.items()],
    )
    probability = "if(size(chances) = 0, 0.5D, coalesce(chances['true'], 0))"
    scored = with_probabilities(
        company_years, "next_loss", numbers=list(features), iterations=15
    )
    return scored.selectExpr(
        *columns, f"round({probability}, {SCORE_DIGITS}) AS probability"
    )


def _fit_huber_regression(train: DataFrame, features: list[str]) -> Column:
    """Regress ``target`` on ``features`` and return the linear prediction expression.

    Uses iteratively reweighted least squares: each pass is one aggregation that downweights large residuals.
    """
    prediction = "0D"
    for _ in range(_HUBER_ITERATIONS):
        weight = (
            f"1 / greatest(1, abs(target - ({prediction})) / {HUBER_DELTA}) AS weight"
        )
        products = [
            f"avg(weight * {a} * {b})" for a in features for b in (*features, "target")
        ]
        means = train.selectExpr("*", weight).selectExpr(*products).first()
        moments = np.array(means).reshape(len(features), -1)
        coefficients = np.linalg.solve(
            moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(features)), moments[:, -1]
        )
        prediction = " + ".join(
            f"{w:.{SCORE_DIGITS}f}D * {name}" for w, name in zip(coefficients, features)
        )
    return F.expr(prediction)


def _with_next_year_target(
    df: DataFrame, name: str, value: str, last_train_year: int
) -> DataFrame:
    """Add ``split`` and column ``name``: the next fiscal year's ``value``, or null if that year is missing."""
    has_next_year = f"lead(fiscal_year) {_EXPANDING_WINDOW} - 1 = fiscal_year"
    return df.selectExpr(
        "*", f"if({has_next_year}, lead({value}) {_EXPANDING_WINDOW}, NULL) {name}"
    ).selectExpr(
        "*",
        f"""CASE WHEN {name} IS NULL THEN 'unlabelled'
                 WHEN fiscal_year <= {int(last_train_year)} THEN 'train'
                 ELSE 'test' END AS split""",
    )
