"""Audits of the landed tables: changes per load, data loss and data profiling."""
