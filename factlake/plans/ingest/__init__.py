"""Ingest fetched documents for the requested tickers into the three bronze tables."""
