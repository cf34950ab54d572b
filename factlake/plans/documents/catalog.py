"""Data dictionary of the tags in the fetched documents, for concept map maintainers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.text import concat_sorted_distinct
from factlake.plans.documents.flatten import flatten_tags

# Unpivot a tag's attributes into (kind, text) pairs so that one aggregation can count them all.
_TAG_ATTRIBUTES_SQL = """
    inline(concat(
        array(
            struct('use' AS kind, '' AS text),
            struct('label' AS kind, tag.label AS text),
            struct('description' AS kind, tag.description AS text)
        ),
        transform(map_keys(tag.units), unit -> struct('unit' AS kind, unit AS text))
    ))
"""


def describe_tags(documents: DataFrame) -> DataFrame:
    """Return each tag's issuer count, units, and the label and description most issuers use."""
    attribute_counts = (
        flatten_tags(documents)
        .selectExpr("taxonomy", "raw_tag", "cik", _TAG_ATTRIBUTES_SQL)
        .filter("text IS NOT NULL")
        .groupBy("taxonomy", "raw_tag", "kind", "text")
        .agg(F.count_distinct("cik").alias("votes"))
    )
    most_common_exprs = [
        F.expr(f"min(struct(-votes, text)) FILTER (WHERE kind = '{kind}')")[
            "text"
        ].alias(kind)
        for kind in ("label", "description")
    ]
    return attribute_counts.groupBy("taxonomy", "raw_tag").agg(
        F.expr("max(votes) FILTER (WHERE kind = 'use') AS issuers"),
        *most_common_exprs,
        concat_sorted_distinct(F.expr("if(kind = 'unit', text, NULL)")).alias("units"),
    )
