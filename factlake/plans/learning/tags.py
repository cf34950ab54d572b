"""Suggest concepts for unmapped tags using a classifier trained on analyst reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.text import split_camel_case
from factlake.operators.ranking import first_per_group
from factlake.plans.concepts.usage import TAG_KEY
from factlake.plans.learning.classify import with_prediction, with_probabilities
from factlake.plans.marts.metrics import CONCEPTS
from factlake.runtime.sizing import broadcast_if_small

CLASS_LABELS = (*CONCEPTS, "none")


def suggest_concepts(
    reviews: DataFrame, facts: DataFrame, concept_map: DataFrame
) -> DataFrame:
    """Return each unmapped tag with its latest label, if any, and the concept predicted from its tokens.

    One in five reviews is held out to measure how well the predictions generalize.
    """
    valid_reviews = reviews.filter(F.col("verdict").isin(*CLASS_LABELS))
    tags = (
        facts.select(TAG_KEY)
        .unionByName(reviews.select(TAG_KEY))
        .distinct()
        .join(broadcast_if_small(concept_map), TAG_KEY, "left_anti")
        .join(
            first_per_group(valid_reviews, TAG_KEY, ["review_id DESC"]), TAG_KEY, "left"
        )
        .selectExpr(
            *TAG_KEY,
            "verdict AS label",
            """CASE WHEN verdict IS NULL THEN 'unlabelled'
                    WHEN review_id % 5 = 0 THEN 'test'
                    ELSE 'train' END AS split""",
        )
        .withColumn(
            "words", F.array_append(split_camel_case("raw_tag"), F.col("taxonomy"))
        )
    )
    scored = with_prediction(
        with_probabilities(tags, "label", tokens="words", penalty=3e-4)
    )
    return scored.select(*TAG_KEY, "label", "split", "predicted", "confidence")
