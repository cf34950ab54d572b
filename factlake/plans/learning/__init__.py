"""Spark ML models trained on the facts: suggestions, forecasts and anomaly scores."""
