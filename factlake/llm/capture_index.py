"""A two-level sparse index from URL keys to captures, queried with byte-range reads.

Captures are range-partitioned and sorted by key into shards. Each shard is a file of independently
compressed JSON Lines blocks, with a sparse index of one line per block. A lookup binary-searches
the block index, reads only the matching blocks, and binary-searches their lines::

    <folder>/blocks/<hash>.cdx.gz   the blocks of a shard
    <folder>/blocks/<hash>.idx      their first and last keys, offsets and lengths
    <folder>/shards/                the first and last key of each shard, as Parquet

Spark commits ``shards/`` after all other files, so the index becomes visible atomically.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.errors import InvalidArgumentError, MissingInputError
from factlake.llm.batches import prepare_workers
from factlake.llm.task_files import FileWriter, RangeReader
from factlake.llm.warc_records import gunzip_member, gzip_member
from factlake.runtime.files import Location

# Caps the size of the shard list that a lookup broadcasts, assuming bounded key lengths.
MAX_SHARDS = 20_000

_SHARD_SCHEMA = "first string, last string, file string, offset bigint, length bigint"
_BLOCK_REQUEST_SCHEMA = (
    "file string, offset bigint, length bigint, ranges array<array<string>>"
)


class Extent(NamedTuple):
    """The byte range of a block or block index covering the keys from ``first`` to ``last``."""

    first: str
    last: str
    file: str
    offset: int
    length: int


def write_index(entries: DataFrame, folder: str, block_lines: int) -> None:
    """Index the string columns ``key`` and ``entry``. A hot key may span blocks and shards."""
    if block_lines < 1:
        raise InvalidArgumentError("a block needs at least one line")
    spark = entries.sparkSession
    prepare_workers(spark)
    num_shards = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SHARDS)
    sorted_entries = entries.repartitionByRange(
        num_shards, "key", "entry"
    ).sortWithinPartitions("key", "entry")
    write_shard = partial(
        _write_shard, f"{Location(spark, folder).qualified()}/blocks", block_lines
    )
    sorted_entries.mapInArrow(write_shard, _SHARD_SCHEMA).hint(
        "rebalance"
    ).write.parquet(f"{folder}/shards")


def search_index(key_ranges: DataFrame, folder: str) -> DataFrame:
    """Return every matching ``entry`` for each inclusive key range (``low``, ``high``)."""
    spark = key_ranges.sparkSession
    if not Location(spark, f"{folder}/shards/_SUCCESS").exists():
        raise MissingInputError(f"no complete capture index in {folder}")
    prepare_workers(spark)
    shard_rows = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
    shards = spark.sparkContext.broadcast(
        sorted(Extent(*shard) for shard in shard_rows)
    )
    blocks_path = f"{Location(spark, folder).qualified()}/blocks"
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sort by key so each task reads only a few block indexes. Then repartition the block requests
    # to avoid skew, since one range may match any number of blocks.
    sorted_ranges = key_ranges.repartitionByRange(
        num_partitions, "low"
    ).sortWithinPartitions("low")
    requests = sorted_ranges.mapInArrow(
        partial(_find_blocks, blocks_path, shards), _BLOCK_REQUEST_SCHEMA
    )
    repartitioned = requests.repartition(
        num_partitions, "file", "offset", F.col("ranges")[0]
    )
    return repartitioned.mapInArrow(partial(_read_blocks, blocks_path), "entry string")


def find_overlapping_extents(
    extents: Sequence[Extent], low: str, high: str
) -> Sequence[Extent]:
    """Binary-search sorted extents for those that overlap the inclusive key range."""
    start = bisect_left(extents, low, key=attrgetter("last"))
    return extents[
        start : bisect_right(extents, high, lo=start, key=attrgetter("first"))
    ]


def _write_shard(
    folder: str, block_lines: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in _pairs(batch, "key", "entry"))
    block = list(islice(lines, block_lines))
    if not block:
        return
    shard_writer = FileWriter(folder, ".cdx.gz")
    block_metadata = []
    while block:
        block_metadata.append(
            (
                block[0][0],
                block[-1][0],
                shard_writer.append(gzip_member(_to_json_lines(block))),
            )
        )
        block = list(islice(lines, block_lines))
    name = shard_writer.finish()
    extents = [
        Extent(first, last, name, *byte_range)
        for first, last, byte_range in block_metadata
    ]
    index_writer = FileWriter(folder, ".idx")
    byte_range = index_writer.append(_to_json_lines(extents))
    shard_extent = Extent(
        extents[0].first, extents[-1].last, index_writer.finish(), *byte_range
    )
    yield pa.RecordBatch.from_pylist([shard_extent._asdict()])


def _find_blocks(
    folder: str, shards: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with RangeReader(folder) as reader:

        @lru_cache(maxsize=4)
        def read_block_index(shard: Extent) -> list[Extent]:
            lines = _from_json_lines(
                reader.read(shard.file, shard.offset, shard.length)
            )
            return [Extent(*line) for line in lines]

        for batch in batches:
            ranges_by_block = defaultdict(list)
            for low, high in _pairs(batch, "low", "high"):
                for shard in find_overlapping_extents(shards.value, low, high):
                    for block in find_overlapping_extents(
                        read_block_index(shard), low, high
                    ):
                        ranges_by_block[block].append([low, high])
            requests = [
                {
                    "file": block.file,
                    "offset": block.offset,
                    "length": block.length,
                    "ranges": ranges,
                }
                for block, ranges in ranges_by_block.items()
            ]
            if requests:
                yield pa.RecordBatch.from_pylist(requests)


def _read_blocks(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key = itemgetter(0)
    with RangeReader(folder) as reader:
        for batch in batches:
            for file, offset, length, ranges in zip(*batch.columns, strict=True):
                block = reader.read(file.as_py(), offset.as_py(), length.as_py())
                lines = _from_json_lines(gunzip_member(block))
                matches_per_range = [
                    lines[
                        bisect_left(lines, low, key=key) : bisect_right(
                            lines, high, key=key
                        )
                    ]
                    for low, high in ranges.as_py()
                ]
                entries = [
                    entry for matches in matches_per_range for _, entry in matches
                ]
                yield pa.record_batch({"entry": pa.array(entries, pa.string())})


def _pairs(
    batch: pa.RecordBatch, first_col: str, second_col: str
) -> Iterator[tuple[str, str]]:
    return zip(batch[first_col].to_pylist(), batch[second_col].to_pylist(), strict=True)


def _to_json_lines(rows: Iterable[Sequence]) -> bytes:
    return "".join(f"{json.dumps(row)}\n" for row in rows).encode()


def _from_json_lines(content: bytes) -> list[list]:
    return json.loads(b"[%s]" % b",".join(content.splitlines()))
