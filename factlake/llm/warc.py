"""Write web pages to WARC files and fetch them by URL or domain through a capture index::

    <folder>/records/<hash>.warc.gz
    <folder>/index/

Tasks read and write these files directly, so the folder must be accessible to pyarrow on every
executor, e.g. on HDFS, an object store or a shared mount.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factlake.errors import InvalidArgumentError, InvalidInputError
from factlake.llm.arrays import iter_chunk_slices
from factlake.llm.batches import prepare_workers
from factlake.llm.capture_index import search_index, write_index
from factlake.llm.task_files import FileWriter, RangeReader
from factlake.llm.url_keys import host_key, url_key
from factlake.llm.warc_records import (
    WarcRecord,
    build_capture_record,
    digest,
    build_warcinfo_record,
)
from factlake.operators.joins import lookup_join
from factlake.runtime.files import Location
from factlake.runtime.scratch import staged
from factlake.runtime.sizing import broadcast_if_small

_BATCH_BYTES = 4 << 20
_MAX_RECORDS_PER_FILE = 100_000
_ORIGINAL_CACHE_SIZE = 16

_LOCATION_TYPE = "struct<file string, offset bigint, length bigint>"
_WRITTEN_RECORD_SCHEMA = f"url string, record_id string, refers_to string, revisited boolean, place {_LOCATION_TYPE}"
_INDEX_ENTRY_SCHEMA = f"url string, place {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
_PAGE_SCHEMA = (
    "page_id bigint, url string, captured_at string, record_type string, refers_to bigint, "
    "payload binary"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    block_lines: int = 1000,
) -> None:
    """Write and index one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``).

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    record and its duplicates as revisit records. Null ids sort lowest, and rows tied for the
    largest id are all responses.

    Pages without a URL can be fetched with a null or empty URL. Other columns are ignored, and
    empty input produces an empty archive. ``captured_at`` sets the record timestamp and defaults
    to now. A failed run can be retried in the same folder.
    """
    spark = pages.sparkSession
    if Location(spark, f"{folder}/index/shards").exists():
        raise InvalidArgumentError(f"{folder} holds an archive already")
    prepare_workers(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    write_partition = partial(
        _write_records, _records_folder(pages, folder), date, file_bytes
    )
    with (
        staged(_find_originals(payloads, min_revisit_bytes)) as originals,
        staged(
            _join_originals(payloads, originals, min_revisit_bytes).mapInArrow(
                write_partition, _WRITTEN_RECORD_SCHEMA
            )
        ) as written,
    ):
        write_index(_build_index_entries(written), f"{folder}/index", block_lines)


def fetch_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Fetch the captures whose URL key matches that of a value in the ``url`` column, once each.

    Each row has ``page_id``, ``url``, ``captured_at``, ``record_type``, the full ``payload`` and,
    for revisits, the original page's id in ``refers_to``. Unknown URLs produce no rows. The job
    fails if a payload does not match its recorded digest.
    """
    keys = urls.select(url_key(F.col("url")).alias("low")).distinct()
    return _fetch_records(
        search_index(keys.withColumn("high", F.col("low")), f"{folder}/index"), folder
    )


def fetch_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Like ``fetch_urls``, but fetch all captures of each ``domain`` and its subdomains."""
    delimiters = F.explode(F.lit([")", ":", ","])).alias("ending")
    prefixes = (
        domains.select(host_key(F.col("domain")).alias("host"), delimiters)
        .dropna()
        .distinct()
    )
    low = F.concat("host", "ending")
    key_ranges = prefixes.select(
        low.alias("low"), F.concat(low, F.lit("\U0010ffff")).alias("high")
    )
    return _fetch_records(
        search_index(key_ranges, f"{folder}/index").distinct(), folder
    )


def _records_folder(df: DataFrame, folder: str) -> str:
    return f"{Location(df.sparkSession, folder).qualified()}/records"


def _payload_dedup_key(min_bytes: int) -> Column:
    """Return the payload deduplication key, using SHA-256 because SHA-1 collisions can be crafted.

    Payloads under ``min_bytes`` get a per-page key that matches nothing, to avoid partition skew.
    """
    is_large = F.length("payload") >= min_bytes
    page_hash = F.xxhash64("page_id", "url").cast("string")
    return F.when(is_large, F.sha2("payload", 256)).otherwise(page_hash)


def _find_originals(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """For each duplicated ``content`` key, select the ``original`` page that stores the payload."""
    return (
        payloads.where(F.length("payload") >= min_bytes)
        .groupBy(_payload_dedup_key(min_bytes).alias("content"))
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )


def _join_originals(
    payloads: DataFrame, originals: DataFrame, min_bytes: int
) -> DataFrame:
    """Join each duplicate page to its ``original`` and flag the originals as ``revisited``."""
    keyed = payloads.withColumn("content", _payload_dedup_key(min_bytes))
    is_original = F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return keyed.join(broadcast_if_small(originals), "content", "left").select(
        "page_id",
        "url",
        "payload",
        F.when(~is_original, F.col("original")).alias("original"),
        (is_original & F.col("copies").isNotNull()).alias("revisited"),
    )


def _write_records(
    folder: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in iter_chunk_slices(
            pc.binary_length(batch["payload"]).to_numpy(), _BATCH_BYTES
        )
        for page in batch[chunk].to_pylist()
    )
    captures = (
        (
            page,
            build_capture_record(
                date, page["page_id"], page["url"], page["payload"], page["original"]
            ),
        )
        for page in pages
    )
    for first_capture in captures:
        writer = FileWriter(folder, ".warc.gz")
        written = []
        writer.append(build_warcinfo_record(date, first_capture[1]).serialise())
        for page, record in chain([first_capture], captures):
            ids = record.fields["WARC-Record-ID"], record.fields.get("WARC-Refers-To")
            written.append(
                (
                    page["url"],
                    *ids,
                    page["revisited"],
                    *writer.append(record.serialise()),
                )
            )
            if writer.size >= file_bytes or len(written) >= _MAX_RECORDS_PER_FILE:
                break
        *string_columns, revisited, offsets, lengths = zip(*written, strict=True)
        locations = pa.StructArray.from_arrays(
            [[writer.finish()] * len(written), offsets, lengths],
            ["file", "offset", "length"],
        )
        columns = [
            *(pa.array(values, pa.string()) for values in string_columns),
            pa.array(revisited),
            locations,
        ]
        yield pa.record_batch(
            columns, ["url", "record_id", "refers_to", "revisited", "place"]
        )


def _build_index_entries(written: DataFrame) -> DataFrame:
    """Build index entries. Revisits include their original's location to avoid a second lookup."""
    originals = (
        written.where("revisited")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min("place").alias("original"))
    )
    revisits = lookup_join(
        written.where("refers_to IS NOT NULL"), originals, ["refers_to"]
    )
    records = written.where("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )
    entry = F.to_json(F.struct("url", "place", "original"))
    return records.select(url_key(F.col("url")).alias("key"), entry.alias("entry"))


def _fetch_records(entries: DataFrame, folder: str) -> DataFrame:
    """Partition index entries by file and byte range, then read their records in offset order."""
    locations = entries.select(
        F.from_json("entry", _INDEX_ENTRY_SCHEMA).alias("entry")
    ).select("entry.*")
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = locations.repartition(
        num_partitions, "place.file", F.shiftright("place.offset", 20)
    )
    schema = StructType.fromDDL(_PAGE_SCHEMA)
    read_partition = partial(
        _read_records, _records_folder(entries, folder), to_arrow_schema(schema)
    )
    return partitioned.sortWithinPartitions("place").mapInArrow(read_partition, schema)


def _read_records(
    folder: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages, buffered_bytes = [], 0
    with RangeReader(folder) as record_reader, RangeReader(folder) as original_reader:
        # Cache originals, since millions of revisits may refer to the same record.
        @lru_cache(_ORIGINAL_CACHE_SIZE)
        def read_original(file: str, offset: int, length: int) -> WarcRecord:
            return WarcRecord.parse(original_reader.read(file, offset, length))

        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            record = source = WarcRecord.parse(record_reader.read(**entry["place"]))
            if entry["original"]:
                source = read_original(**entry["original"])
            payload = source.payload
            if digest(payload) != record.fields["WARC-Payload-Digest"]:
                raise InvalidInputError(
                    f"the payload at {entry['place']} has the wrong digest"
                )
            pages.append(
                {
                    "page_id": record.page_id,
                    "url": entry["url"],
                    "captured_at": record.fields["WARC-Date"],
                    "record_type": record.fields["WARC-Type"],
                    "refers_to": source.page_id if entry["original"] else None,
                    "payload": payload,
                }
            )
            buffered_bytes += len(source.block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, schema)
                pages, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, schema)
