"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from factlake.errors import InvalidArgumentError
from factlake.llm.batches import apply_text_udf
from factlake.llm.columns import row_key, unique_column_name
from factlake.llm.hamming_links import hamming_components
from factlake.operators.joins import lookup_join
from factlake.runtime.scratch import materialize, materialize_with_metrics
from factlake.runtime.sizing import broadcast_if_small

SEED = 42

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)
_BYTE_OFFSETS = np.arange(8) * 256


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size (``shingle_words``) and inclusive Hamming distance limit (``max_distance``).

    The other two settings only affect performance. Increasing ``agreeing_blocks`` produces more,
    smaller buckets; the default gives ten keys of about 26 bits. ``shard_size`` sets the tree size.
    """

    shingle_words: int = 3
    max_distance: int = 3
    agreeing_blocks: int = 2
    shard_size: int = 512

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.agreeing_blocks, self.shard_size) < 1:
            raise InvalidArgumentError(
                "shingles, blocks and shards need a size of at least 1"
            )
        if not 0 <= self.max_distance <= 64 - self.agreeing_blocks:
            raise InvalidArgumentError(
                "the distance must leave a bit for each agreeing block"
            )


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts. A text shorter than a shingle is treated as one shingle; a text with no words returns 0.
    """
    words = text.encode().lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    byte_values = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    bit_counts = (
        np.bincount(byte_values.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BITS_OF_BYTE
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def group_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the minimum id in the row's connected component, including its own. Null and
    empty texts have fingerprint 0 and are matched as usual. Rows with a null id are also matched
    but never supply the component id. Duplicate rows are preserved.
    """
    grouped = _assign_duplicate_groups(documents, config)
    return grouped.selectExpr(
        "key.id AS doc_id", "fingerprint", "keeper.id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving the input schema.

    Null ids sort last. Ties on id and text are broken by the lowest hash of the full row. Text is
    shuffled only if the keys to drop are too many to broadcast, or if there are duplicate rows.
    """
    key_counts = (
        _assign_duplicate_groups(documents, config).groupBy("key", "keeper").count()
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter("key != keeper OR count > 1").selectExpr(
            "key", "key = keeper AS repeated"
        ),
        repeated=F.count_if("repeated"),
    )
    temp_column = unique_column_name(documents, "surplus")

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(keys).select(F.col("key").alias(temp_column))
        return documents.join(lookup, row_key() == F.col(temp_column), how)

    unique_rows = filter_by_keys(duplicate_keys, "left_anti")
    if not metrics["repeated"]:
        return unique_rows
    dedup_window = Window.partitionBy(row_key()).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    ranked = filter_by_keys(duplicate_keys.filter("repeated"), "left_semi")
    ranked = ranked.withColumn(temp_column, F.row_number().over(dedup_window))
    return unique_rows.union(ranked.filter(F.col(temp_column) == 1).drop(temp_column))


def _assign_duplicate_groups(documents: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its group's canonical key, ``keeper``."""
    batch_fn = partial(_fingerprint_batch, config.shingle_words)
    udf_result = apply_text_udf(documents.sparkSession, batch_fn, "fingerprint bigint")
    row_fingerprints = materialize(
        documents.select(
            row_key().alias("key"), udf_result["fingerprint"].alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        row_fingerprints.groupBy("fingerprint").agg(
            _min_key_nulls_last("key").alias("key")
        )
    )
    components = hamming_components(
        distinct_fingerprints,
        config.max_distance,
        config.agreeing_blocks,
        config.shard_size,
    )
    joined = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        joined.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_keys = labelled.groupBy("component").agg(
        _min_key_nulls_last("key").alias("keeper")
    )
    fingerprint_groups = lookup_join(
        labelled.drop("key"), canonical_keys, ["component"]
    )
    return lookup_join(row_fingerprints, fingerprint_groups, ["fingerprint"])


def _min_key_nulls_last(key_column: str) -> Column:
    return F.min(F.struct(F.col(key_column)["id"].isNull(), key_column))[key_column]


def _fingerprint_batch(shingle_words: int, texts: list[str]) -> dict:
    return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}
