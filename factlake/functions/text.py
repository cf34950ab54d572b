"""String expressions for comma-separated lists, tokenization and trigrams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_TRIGRAM_PATTERN = r"(?s)(?=(.{3}))."
_CAMEL_CASE_WORD_PATTERN = r"\p{Lu}+(?!\p{Ll})|\p{Lu}?[\p{L}&&[^\p{Lu}]]+|\p{N}+"


def first_item(column: str) -> Column:
    """Return the first item of a comma-separated string, or null if that item is empty."""
    return F.expr(f"nullif(substring_index({column}, ',', 1), '')")


def comma_separated(items: Column) -> Column:
    """Join an array with commas, preserving order; null for a null or empty array."""
    return F.when(F.size(items) > 0, F.array_join(items, ","))


def concat_sorted_distinct(column: Column | str) -> Column:
    """Aggregate distinct values into a sorted, comma-separated string. For low cardinality only."""
    return comma_separated(F.sort_array(F.collect_set(column)))


def split_comma_separated(column: str) -> Column:
    """Split a user-entered list on commas, trimming whitespace and dropping empty items."""
    trimmed = F.transform(
        F.split(column, ","), lambda x: F.regexp_replace(x, _TRIM_PATTERN, "")
    )
    return F.array_remove(trimmed, "")


def split_camel_case(column: str) -> Column:
    """Split a camel-case name such as ``NetIncomeLoss`` into lowercase words."""
    words = F.regexp_extract_all(column, F.lit(_CAMEL_CASE_WORD_PATTERN), 0)
    return F.transform(words, lambda word: F.lower(word))


def normalize_alphanumeric(column: str) -> Column:
    """Lowercase a string and remove non-alphanumeric characters, keeping accented letters."""
    return F.regexp_replace(F.lower(column), r"[^\p{L}\p{Nd}]", "")


def trigrams(column: str) -> Column:
    """Return the sorted, distinct character trigrams of a string."""
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(column, F.lit(_TRIGRAM_PATTERN), 1))
    )
