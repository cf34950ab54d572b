"""Distributed listing, reading and writing of directories with many small files.

Spark's built-in file sources hold the whole listing on the driver and skip empty and hidden files.
This module returns one row for every file. The directory must be accessible to PyArrow on every
executor, for example on a shared mount or HDFS.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlake.errors import MissingInputError
from factlake.operators.joins import union_all
from factlake.runtime.files import Location
from factlake.runtime.scratch import materialize_with_metrics
from factlake.runtime.shipping import ship_library

FILES_PER_TASK = 2_000

_BATCH_BYTES = 8 << 20
_FILE_CONTENT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "body": pa.string(),
        "fault": pa.string(),
    }
)


def write_files(files: DataFrame, output_dir: str) -> int:
    """Write each row's ``body`` unchanged to its relative ``file_name`` and return the file count.

    Task retries are idempotent: they write the same bytes to the same paths.
    """
    target = Location(files.sparkSession, output_dir)
    target.make_folder()
    ship_library(files.sparkSession)
    contents_df = files.select("file_name", F.col("body").cast("binary"))
    return contents_df.mapInArrow(
        partial(_write, _to_uri(target)), "file_name string"
    ).count()


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read files recursively into rows of relative ``file_name``, ``size_bytes`` and text ``body``.

    A file that cannot be read as UTF-8 has a null body and an error message in ``fault``.
    """
    source = Location(spark, input_dir)
    if not source.exists() or source.is_file():
        raise MissingInputError(f"folder {input_dir} not found")
    ship_library(spark)

    def repartition_paths(paths_df: DataFrame, path_count: int) -> DataFrame:
        num_partitions = max(
            min(path_count, spark.sparkContext.defaultParallelism),
            path_count // FILES_PER_TASK,
            1,
        )
        return paths_df.repartition(num_partitions, "file_name")

    list_entries = partial(_list_entries, _to_uri(source))
    pending_dirs = spark.range(0, 1, 1, 1).selectExpr("'' AS file_name")
    files_by_depth = []
    file_count = 0
    while True:
        entries_df, metrics = materialize_with_metrics(
            pending_dirs.mapInArrow(
                list_entries, "file_name string, size_bytes bigint, is_folder boolean"
            ),
            folders=F.count_if("is_folder"),
            files=F.count_if(~F.col("is_folder")),
        )
        files_by_depth.append(entries_df.filter("NOT is_folder"))
        file_count += metrics["files"]
        if not metrics["folders"]:
            schema = "file_name string, size_bytes bigint, body string, fault string"
            return repartition_paths(union_all(files_by_depth), file_count).mapInArrow(
                partial(_read, _to_uri(source)), schema
            )
        pending_dirs = repartition_paths(
            entries_df.filter("is_folder"), metrics["folders"]
        )


def _to_uri(location: Location) -> str:
    return quote(location.qualified(), safe="/:@")


def _write(address: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(address)
    for batch in batches:
        paths = [f"{root}/{name}" for name in batch["file_name"].to_pylist()]
        for parent in {path.rpartition("/")[0] for path in paths}:
            fs.create_dir(parent)
        for path, content in zip(paths, batch["body"], strict=True):
            with fs.open_output_stream(path, compression=None) as stream:
                stream.write(content.as_buffer())
        yield batch.select(["file_name"])


def _list_entries(
    address: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(address)
    for batch in batches:
        for directory in batch["file_name"].to_pylist():
            entries = fs.get_file_info(FileSelector(f"{root}/{directory}".rstrip("/")))
            for start in range(0, len(entries), FILES_PER_TASK):
                chunk = entries[start : start + FILES_PER_TASK]
                yield pa.record_batch(
                    {
                        "file_name": [
                            f"{directory}/{entry.base_name}".lstrip("/")
                            for entry in chunk
                        ],
                        "size_bytes": [entry.size or 0 for entry in chunk],
                        "is_folder": [
                            entry.type == FileType.Directory for entry in chunk
                        ],
                    }
                )


def _read(address: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(address)
    records, buffered_bytes = [], 0
    for batch in batches:
        for record in batch.to_pylist():
            try:
                with fs.open_input_file(f"{root}/{record['file_name']}") as stream:
                    record["body"] = stream.read().decode("utf-8")
            except UnicodeDecodeError:
                record["fault"] = "not UTF-8 text"
            except (FileNotFoundError, PermissionError):
                record["fault"] = "unreadable"
            records.append(record)
            buffered_bytes += record["size_bytes"]
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _FILE_CONTENT_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _FILE_CONTENT_SCHEMA)
