"""Date and timestamp literals matching the tables' convention: UTC, without a time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime | str | None) -> Column:
    """Return a ``timestamp_ntz`` literal, cast from a string to avoid time zone conversion."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def date_literal(value: date | str | None) -> Column:
    """Return a nullable ``date`` literal."""
    return F.lit(None if value is None else str(value)).cast("date")
