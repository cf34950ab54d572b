"""Fundamentals joined with closing prices. Nothing else in the library depends on prices."""
