"""Data quality: declarative tests, publication checks and anomaly reports."""
