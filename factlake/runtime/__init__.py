"""Runtime utilities: shared scratch space, size checks, file I/O and concurrent actions."""
