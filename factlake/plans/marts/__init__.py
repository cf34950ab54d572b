"""Transformation layer: staging, concept mapping and the three mart tables."""
