"""Upserts and merges into keyed tables that rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.operators.ranking import first_per_group
from factlake.runtime.sizing import broadcast_if_small
from factlake.sources.layout import ALL_ISSUERS, IssuerBuckets, issuer_bucket
from factlake.sources.warehouse import Draft, Release, Table, Warehouse

# Average number of appends per partition above which ``compact`` rewrites a table.
MAX_APPENDS = 16


@dataclass(frozen=True)
class Batch:
    """Staged rows and the issuers and partitions they affect. Readable while the draft is open."""

    rows: DataFrame
    size: int
    issuers: IssuerBuckets
    partitions: set[str]


def read_stored_versions(release: Release, table: Table, batch: Batch) -> DataFrame:
    """Return the existing rows that match the batch's keys, scanning only its issuer buckets."""
    key = list(table.key)
    keys_df = broadcast_if_small(batch.rows.select(key))
    return release.read(table, batch.issuers).join(keys_df, key, "left_semi")


def upsert(
    draft: Draft, table: Table, source_df: DataFrame, deleted: str = "false"
) -> Batch:
    """Insert or replace rows by key. Keys in ``source_df`` must be unique.

    Rows matching the SQL predicate ``deleted`` delete their key instead. If a row moves to
    another partition, its previous partition is rewritten too.
    """
    if not draft.has(table):
        row_count = draft.replace(table, source_df.filter(f"NOT ({deleted})"))
        return Batch(draft.read(table), row_count, ALL_ISSUERS, draft.partitions(table))
    batch = stage_batch(draft, table, source_df)
    if not batch.size:
        return batch
    key = list(table.key)
    affected_partitions = set(batch.partitions)
    if not set(table.partition_by) <= set(key):
        old_partitions_df = read_stored_versions(draft, table, batch).select(
            draft.layout(table).partition()
        )
        affected_partitions.update(
            path for (path,) in old_partitions_df.distinct().collect()
        )
    existing_df = draft.read_partitions(table, affected_partitions)
    unchanged_df = existing_df.join(
        broadcast_if_small(batch.rows.select(key)), key, "left_anti"
    )
    upserts_df = batch.rows.filter(f"NOT ({deleted})").select(existing_df.columns)
    draft.replace_partitions(
        table, affected_partitions, unchanged_df.unionByName(upserts_df)
    )
    return batch


def merge(
    draft: Draft,
    table: Table,
    source_df: DataFrame,
    resolve: Callable[[DataFrame, DataFrame], DataFrame],
) -> Batch:
    """Upsert the result of ``resolve(source rows, matching stored rows)``. Keys must be unique."""
    if not draft.has(table):
        return upsert(draft, table, source_df)
    batch = stage_batch(draft, table, source_df)
    if not batch.size:
        return batch
    return upsert(
        draft, table, resolve(batch.rows, read_stored_versions(draft, table, batch))
    )


def merge_by_precedence(
    draft: Draft, table: Table, source_df: DataFrame, order: Sequence[str]
) -> Batch:
    """Keep the first row per key by ``order``, regardless of arrival. Ties keep the existing row."""
    deduplicated_df = first_per_group(source_df, table.key, order)
    return merge(draft, table, deduplicated_df, partial(outranking, table.key, order))


def outranking(
    key: Sequence[str], order: Sequence[str], fresh: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the ``fresh`` rows that sort strictly before all ``stored`` rows with the same key."""
    incoming_df = fresh.selectExpr("*", "true AS is_new")
    combined_df = incoming_df.unionByName(stored.selectExpr("*", "false AS is_new"))
    return (
        first_per_group(combined_df, key, [*order, "is_new"])
        .filter("is_new")
        .drop("is_new")
    )


def insert_if_absent(draft: Draft, table: Table, source_df: DataFrame) -> int:
    """Append the rows whose key is not yet in the table and return the number inserted."""
    if not draft.has(table):
        return draft.replace(table, source_df)
    batch = stage_batch(draft, table, source_df)
    key = list(table.key)
    if not batch.size:
        return 0
    existing_keys_df = read_stored_versions(draft, table, batch).select(key)
    return draft.append(table, batch.rows.join(existing_keys_df, key, "left_anti"))


def replace_issuers(
    draft: Draft, table: Table, issuers: IssuerBuckets, source_df: DataFrame
) -> None:
    """Overwrite all rows for the given issuers with ``source_df``."""
    if not draft.has(table) or not (~issuers).chosen:
        draft.replace(table, source_df)
        return
    affected_partitions = draft.partitions(table, issuers)
    if issuers.buckets > draft.layout(table).buckets:
        source_df = source_df.unionByName(
            (~issuers).among(draft.read_partitions(table, affected_partitions))
        )
    draft.replace_partitions(table, affected_partitions, source_df)


def compact(warehouse: Warehouse, max_appends: int = MAX_APPENDS) -> list[str]:
    """Rewrite tables fragmented by many small appends and return their names. Rows are unchanged."""
    with warehouse.publishing() as draft:
        for table in draft.tables():
            if len(draft.folders(table)) > (max_appends + 1) * len(
                draft.partitions(table)
            ):
                draft.replace(table, draft.read(table))
    return list(draft.changes())


def stage_batch(draft: Draft, table: Table, source_df: DataFrame) -> Batch:
    """Stage rows, tracking issuers at the highest bucket count in use so any table can be pruned."""
    layout, num_buckets = draft.layout(table), 1
    if layout.buckets:
        base_release = draft.origin
        num_buckets = max(
            [
                layout.buckets,
                *(base_release.layout(t).buckets for t in base_release.tables()),
            ]
        )
    staged_df, metrics = draft.stage(
        source_df,
        buckets=F.collect_set(F.expr(issuer_bucket(num_buckets))),
        partitions=F.collect_set(layout.partition()),
    )
    issuers = IssuerBuckets(num_buckets, frozenset(metrics["buckets"]))
    return Batch(staged_df, metrics["size"], issuers, set(metrics["partitions"]))
