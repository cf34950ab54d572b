"""Fetched JSON documents: validation, quarantine, and flattening into rows."""
