"""Batch pipelines, with one package per subject area.

Each package contains DataFrame transformations and the jobs that persist their results. Its
``queries`` module runs them on a folder of input tables, and ``sql`` provides plain SQL reference
implementations for the tests to compare against.
"""
