"""Queries that train and apply the ML models on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factlake.plans.learning.anomalies import rank_anomalous_filings
from factlake.plans.learning.outlook import forecast_revenue, predict_loss_risk
from factlake.plans.learning.sectors import infer_sectors
from factlake.plans.learning.tags import suggest_concepts
from factlake.plans.marts.models import Models
from factlake.sources.tables import InputTables


def tag_concept_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a concept for each unmapped tag using a classifier trained on analyst reviews."""
    tables = InputTables(spark, data_dir)
    return suggest_concepts(
        tables["tag_reviews"], tables["company_facts"], tables["concept_map"]
    )


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each issuer's sector from its facts, including issuers without an industry code."""
    models = Models.from_folder(spark, data_dir)
    return infer_sectors(models.facts(), models.annual_metrics(), models.dimension())


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's revenue for each company-year."""
    return forecast_revenue(Models.from_folder(spark, data_dir).annual_metrics())


def loss_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company-year's probability of a net loss in the following year."""
    return predict_loss_risk(Models.from_folder(spark, data_dir).annual_metrics())


def fundamental_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all filings by multivariate anomaly score for manual review."""
    models = Models.from_folder(spark, data_dir)
    return rank_anomalous_filings(models.normalized(), models.dimension())
