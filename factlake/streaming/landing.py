"""Streaming jobs that incrementally update the bronze facts and the marts.

They are stateless and use no watermark. Each micro-batch is merged with the stored rows, so the
result does not depend on arrival order, late data or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from factlake.errors import InvalidInputError
from factlake.plans.builds.incremental import (
    MAPPED_FACTS,
    note_concept_map,
    refresh_dimension,
    refresh_marts,
)
from factlake.plans.documents.flatten import flatten_profiles
from factlake.plans.documents.quarantine import accepted
from factlake.plans.ingest.facts import merge_without_cursor
from factlake.plans.marts.financials import map_facts_to_concepts
from factlake.sources.feeds import FACTS_FEED, PROFILE_FEED
from factlake.sources.tables import InputTables
from factlake.sources.warehouse import Draft
from factlake.streaming.runner import StreamJob


def facts_stream(tables: InputTables, files_per_batch: int | None = None) -> StreamJob:
    """Merge incoming fact documents into the bronze fact table, regardless of filing date."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        with accepted(draft, batch_df, FACTS_FEED) as valid_df:
            merge_without_cursor(draft, valid_df)

    return StreamJob(
        "facts_stream", tables.stream("facts_payloads", files_per_batch), apply_batch
    )


def dimension_stream(
    tables: InputTables, files_per_batch: int | None = None
) -> StreamJob:
    """Apply incoming profile documents to a dimension initialized from the landed profiles."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        with accepted(draft, batch_df, PROFILE_FEED) as valid_df:
            refresh_dimension(draft, flatten_profiles(valid_df))

    return StreamJob(
        "dimension_stream",
        tables.stream("submission_payloads", files_per_batch),
        apply_batch,
        prepare=lambda draft: refresh_dimension(draft, tables["submissions"]),
    )


def marts_stream(tables: InputTables, files_per_batch: int | None = None) -> StreamJob:
    """Apply incoming facts to the fact table and the annual mart. The other inputs are static."""

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        concept_map_df = tables["concept_map"]
        submissions_df = tables["submissions"]
        full_refresh = note_concept_map(draft, concept_map_df)
        if full_refresh and draft.has(MAPPED_FACTS):
            raise InvalidInputError(
                "the concept map changed; update the marts, then resume"
            )
        profiles_df = submissions_df if full_refresh else submissions_df.limit(0)
        refresh_marts(
            draft,
            map_facts_to_concepts(batch_df, concept_map_df),
            profiles_df,
            full_refresh,
        )

    return StreamJob(
        "marts_stream", tables.stream("company_facts", files_per_batch), apply_batch
    )
