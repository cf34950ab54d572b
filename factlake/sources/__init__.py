"""Readers and writers for input tables, fetched documents, the payload archive and the warehouse."""
