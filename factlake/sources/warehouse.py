"""Tables stored as partitioned Parquet directories, with atomic commits and snapshot isolation.

Every write goes to a new directory. When a job finishes, it commits a release: a JSON manifest that
lists the current directories of each partition along with the job's cursor. Readers never see
uncommitted data, an interrupted job leaves the tables unchanged, and earlier releases stay
readable. A read is a plain scan of the listed directories. Nothing is ever overwritten or deleted::

    <root>/<namespace>/<table>/write_id=<id>/[issuer_bucket=<n>/][<column>=<value>/]part-*.parquet
    <root>/_releases/<version>.json
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Container, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from factlake.errors import ConcurrentWriteError, MissingInputError, SchemaChangeError
from factlake.runtime.files import Location
from factlake.runtime.scratch import RollingCheckpoint, new_scratch_path
from factlake.runtime.sizing import estimate_bytes
from factlake.sources.layout import ALL_ISSUERS, IssuerBuckets, Layout, bucket_scale

log = logging.getLogger(__name__)

# Data types allowed for new columns when an append evolves the schema.
ADDABLE_TYPES = ("bigint", "int", "double", "string", "date", "boolean")

_MAX_PUBLISH_ATTEMPTS = 10

# Number of small files a partition can accumulate from merges before a merge compacts them.
MAX_SMALL_FILES = 4
_SMALL_FILE_BYTES = 2 << 20

# Adds the layout's partition columns and co-locates the rows of each output partition.
Partitioner = Callable[[Layout, DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table. Its ``key`` columns, if any, are never null.

    The table is partitioned by the integer columns in ``partition_by`` and hash-bucketed by
    ``cik``. ``buckets`` is a power of two and is multiplied by the session's bucket scale.

    If the key is a hash of other columns, ``key_formula`` holds its SQL expression. The key is then
    computed at write time, which keeps it out of the preceding shuffle. ``alike`` lists columns
    with similar values in adjacent rows; they are placed together to improve shuffle compression.
    """

    namespace: str
    name: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    buckets: int = 0
    file_format: str = "parquet"
    key_formula: str | None = None
    alike: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def view_name(self) -> str:
        return f"{self.namespace}_{self.name}"

    @property
    def write_options(self) -> dict[str, bool | str]:
        """Return the DataFrameWriter options for this table.

        Success markers are disabled because the release marks a write as complete. Dictionary
        encoding cannot shrink a unique key. Zstandard halves hex digests, which Snappy cannot
        compress.
        """
        unique_columns = self.key if len(self.key) == 1 else ()
        return {
            "ignoreNullFields": False,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
            **{f"parquet.enable.dictionary#{name}": False for name in unique_columns},
            **({"compression": "zstd"} if self.key_formula else {}),
        }


class Release:
    """A point-in-time snapshot of a warehouse's tables and job cursors."""

    def __init__(
        self, warehouse: Warehouse, version: int, entries: dict[str, Any]
    ) -> None:
        self.warehouse = warehouse
        self.version = version
        self.entries = entries

    def has(self, table: Table) -> bool:
        return str(table) in self.entries

    def tables(self) -> list[Table]:
        return [
            Table(**entry["table"])
            for entry in self.entries.values()
            if "table" in entry
        ]

    def progress(self, job_name: str) -> dict[str, Any]:
        """Return the job's last recorded progress, or an empty dict before its first run."""
        return self.entries.get(job_name, {}).get("progress", {})

    def folders(self, table: Table) -> list[str]:
        """Return the table's data directories, each as ``<write>/<partition>``."""
        return self._entry(table)["folders"]

    def schema(self, table: Table) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def layout(self, table: Table) -> Layout:
        return Layout(**self._entry(table)["layout"])

    def partitions(
        self, table: Table, issuers: IssuerBuckets = ALL_ISSUERS
    ) -> set[str]:
        """Return the partitions that may contain rows for the given issuers."""
        return self.layout(table).holding(
            issuers, map(_partition_of, self.folders(table))
        )

    def read(self, table: Table, issuers: IssuerBuckets = ALL_ISSUERS) -> DataFrame:
        """Read the table, optionally filtering by issuer with bucket pruning."""
        return issuers.among(
            self.read_partitions(table, self.partitions(table, issuers))
        )

    def read_partitions(self, table: Table, partitions: Container[str]) -> DataFrame:
        base_path = self.warehouse.folder(table)
        schema = self.schema(table)
        paths = [
            f"{base_path}/{f}"
            for f in self.folders(table)
            if _partition_of(f) in partitions
        ]
        df = self.warehouse.spark.read.load(
            paths, table.file_format, schema, basePath=base_path
        )
        return df.select(schema.names)

    def register_views(self, namespace: str) -> list[str]:
        """Register each non-empty table in a namespace as temp view ``<namespace>_<table>``."""
        registered = []
        for table in self.tables():
            if table.namespace != namespace:
                continue
            if self.folders(table):
                self.read(table).createOrReplaceTempView(table.view_name)
                registered.append(table.view_name)
            else:
                self.warehouse.spark.catalog.dropTempView(table.view_name)
        return sorted(registered)

    def _entry(self, table: Table) -> dict[str, Any]:
        if not self.has(table):
            raise MissingInputError(f"table {table} not found in {self.warehouse.root}")
        return self.entries[str(table)]


class Draft(Release):
    """An open transaction for the next release. Only the draft sees its uncommitted writes."""

    def __init__(self, origin: Release, cleanup: ExitStack) -> None:
        super().__init__(origin.warehouse, origin.version + 1, dict(origin.entries))
        self.origin = origin
        self._cleanup = cleanup

    def changes(self) -> dict[str, Any]:
        """Return the table and job entries that differ from the base release."""
        return {
            name: e
            for name, e in self.entries.items()
            if self.origin.entries.get(name) != e
        }

    def remember(self, job_name: str, **progress: Any) -> None:
        """Record a job's cursor, to be committed atomically with the data."""
        self.entries[job_name] = {"progress": {**self.progress(job_name), **progress}}

    def stage(
        self, df: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint ``df`` for the draft's lifetime; return it with ``size`` and other metrics."""
        checkpoint = RollingCheckpoint()
        self._cleanup.callback(checkpoint.release)
        return checkpoint.store_measuring(df, size=F.count("*"), **metrics)

    def replace(
        self, table: Table, df: DataFrame, deal: Partitioner = Layout.dealt
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        A custom partitioner passed as ``deal`` can reuse the write shuffle to drop rows.
        """
        layout = Layout(
            table.buckets * bucket_scale(df.sparkSession), table.partition_by
        )
        return self._write(table, df, df.schema, layout, [], deal=deal)

    def replace_partitions(
        self,
        table: Table,
        partitions: Collection[str],
        df: DataFrame,
        retained_df: DataFrame | None = None,
    ) -> int:
        """Overwrite the given partitions with ``df``. Other partitions keep their files.

        ``retained_df`` holds existing rows to keep in these partitions. They are already grouped by
        partition, so they are copied without a shuffle unless that leaves too many small files.
        """
        retained_folders = [
            f for f in self.folders(table) if _partition_of(f) not in partitions
        ]
        schema = self.schema(table)
        df = df.select(schema.names)
        if retained_df is not None and self._is_fragmented(table, partitions):
            df = df.unionByName(retained_df)
            retained_df = None
        return self._write(
            table, df, schema, self.layout(table), retained_folders, retained_df
        )

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df``, adding any new columns and creating the table if it does not exist.

        Appending an empty DataFrame to an existing table writes nothing.
        """
        if not self.has(table):
            return self.replace(table, df)
        schema = _merge_schemas(self.schema(table), df.schema)
        if df.isEmpty():
            return 0
        return self._write(table, df, schema, self.layout(table), self.folders(table))

    def _is_fragmented(self, table: Table, partitions: Collection[str]) -> bool:
        stored_df = self.read_partitions(table, partitions)
        excess_files = (
            len(stored_df.inputFiles()) - estimate_bytes(stored_df) // _SMALL_FILE_BYTES
        )
        return excess_files >= MAX_SMALL_FILES * len(partitions)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        schema: StructType,
        layout: Layout,
        retained_folders: list[str],
        retained_df: DataFrame | None = None,
        deal: Partitioner = Layout.dealt,
    ) -> int:
        write_dir = f"write_id=v{self.version:010d}-{uuid4().hex[:12]}"
        observation = Observation()
        metrics = F.count("*").alias("rows"), F.collect_set(layout.partition()).alias(
            "partitions"
        )
        key_exprs = (
            {table.key[0]: F.expr(table.key_formula)} if table.key_formula else {}
        )
        input_df = df.drop(*key_exprs)
        if table.alike:
            input_df = input_df.select(
                sorted(input_df.columns, key=lambda c: c not in table.alike)
            )
        partitioned_df = deal(layout, input_df)
        if retained_df is not None:
            partitioned_df = partitioned_df.unionByName(
                layout.with_bucket(retained_df), allowMissingColumns=True
            )
            key_exprs = {
                name: F.coalesce(name, expr) for name, expr in key_exprs.items()
            }
        output_df = layout.ordered(
            partitioned_df.observe(observation, *metrics)
        ).withColumns(key_exprs)
        output_df.select(*dict.fromkeys(df.columns + layout.columns)).write.save(
            f"{self.warehouse.folder(table)}/{write_dir}",
            format=table.file_format,
            partitionBy=layout.columns or None,
            **table.write_options,
        )
        stats = observation.get
        self.entries[str(table)] = {
            "table": asdict(table),
            "schema": schema.jsonValue(),
            "layout": asdict(layout),
            "folders": retained_folders
            + [f"{write_dir}/{p}" for p in sorted(stats["partitions"])],
        }
        log.info("wrote %d rows for %s", stats["rows"], table)
        return stats["rows"]


class Warehouse:
    """A directory of published tables on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space for the application's lifetime."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.namespace}/{table.name}"

    def latest(self) -> Release:
        """Return the latest release; version 0 is the empty warehouse.

        Versions are contiguous, so an exponential search finds the latest in logarithmic time
        without listing the directory.
        """
        version, step = 0, 1
        while step:
            if self._release_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return self.release(version) if version else Release(self, 0, {})

    def release(self, version: int) -> Release:
        """Return the warehouse snapshot as of ``version``."""
        manifest = self._release_file(version)
        if not manifest.exists():
            raise MissingInputError(f"release {version} not found in {self.root}")
        return Release(self, version, json.loads(manifest.read_text()))

    def read(self, table: Table) -> DataFrame:
        return self.latest().read(table)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, commit, and read it back."""
        with self.publishing() as draft:
            draft.replace(table, df)
        return draft.read(table)

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Open a multi-table transaction that commits on exit, unless the block raises."""
        with ExitStack() as cleanup:
            draft = Draft(self.latest(), cleanup)
            yield draft
            if draft.changes():
                self._publish(draft)

    def _publish(self, draft: Draft) -> None:
        """Commit the draft on top of the latest release using optimistic concurrency control."""
        changes = draft.changes()
        expected = draft.origin.entries
        for _ in range(_MAX_PUBLISH_ATTEMPTS):
            head = self.latest()
            conflicts = [
                name for name in changes if head.entries.get(name) != expected.get(name)
            ]
            if conflicts:
                raise ConcurrentWriteError(
                    f"another job changed {', '.join(conflicts)}"
                )
            manifest_json = json.dumps(head.entries | changes, indent=1)
            if self._release_file(head.version + 1).create_text(manifest_json):
                log.info(
                    "published release %d: %s", head.version + 1, ", ".join(changes)
                )
                return
        raise ConcurrentWriteError(f"could not add a release to {self.root}")

    def _release_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_releases/{version:010d}.json")


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Existing columns are never retyped or dropped."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing
    }
    new_fields = []
    for field in incoming:
        dtype = field.dataType.simpleString()
        if field.name.lower() not in existing_types:
            if dtype not in ADDABLE_TYPES:
                raise SchemaChangeError(
                    f"cannot add column {field.name} of type {dtype}"
                )
            new_fields.append(StructField(field.name, field.dataType))
        elif dtype != existing_types[field.name.lower()]:
            raise SchemaChangeError(
                f"cannot change the type of column {field.name} to {dtype}"
            )
    return StructType(existing.fields + new_fields)
