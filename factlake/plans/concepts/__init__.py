"""Concept map governance: draft validation, coverage and change impact analysis."""
