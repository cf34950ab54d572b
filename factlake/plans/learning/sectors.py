"""Infer an issuer's sector from its tag usage and financial ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.numbers import clip, log_ratio
from factlake.plans.learning.classify import with_prediction, with_probabilities

# Ratios that vary by sector, clipped to limit the effect of filing errors and scaled to similar ranges.
NUMERIC_FEATURES = {
    "turnover": f"2 * {clip(log_ratio('revenue', 'total_assets'), 4)}",
    "margin": f"10 * {clip('net_margin', 0.5)}",
    "solvency": f"10 * {clip('try_divide(total_equity, total_assets) - 0.5', 0.6)}",
    "growth": f"10 * {clip('revenue_growth_yoy', 0.5)}",
}


def infer_sectors(
    facts: DataFrame, metrics: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return the SIC sector, if any, and the predicted sector for each issuer with facts.

    One in five issuers is held out for testing. Each tag is a separate feature, hashed because tags
    can be very long. Ratio features are the medians of an issuer's annual values.
    """
    tag_hashes = facts.selectExpr(
        "cik", "xxhash64(taxonomy, raw_tag) AS tag"
    ).distinct()
    issuer_tags = tag_hashes.groupBy("cik").agg(
        F.expr("collect_list(hex(tag)) AS tags")
    )
    ratios = metrics.groupBy("cik").agg(
        *[F.expr(f"median({v}) AS {k}") for k, v in NUMERIC_FEATURES.items()]
    )
    sectors = dimension.selectExpr("cik", "regexp_substr(sic, '^[0-9]') AS sector")
    null_flags = {
        f"{name}_unknown": F.isnull(name).cast("double") for name in NUMERIC_FEATURES
    }
    issuers = (
        issuer_tags.join(ratios, "cik", "left")
        .join(sectors, "cik", "left")
        .withColumns(null_flags)
        .fillna(0.0, list(NUMERIC_FEATURES))
        .selectExpr(
            "*",
            """CASE WHEN sector IS NULL THEN 'unlabelled'
                    WHEN cik % 5 = 0 THEN 'test'
                    ELSE 'train' END AS split""",
        )
    )
    scored = with_probabilities(
        issuers, "sector", tokens="tags", numbers=[*NUMERIC_FEATURES, *null_flags]
    )
    return with_prediction(scored).select(
        "cik", "sector", "split", "predicted", "confidence"
    )
