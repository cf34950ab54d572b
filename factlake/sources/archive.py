"""Archive of raw payloads as unmodified files, for replay without refetching from the source::

<folder>/<payload table>/<fetched_at, such as 20250804T060000>/<payload_id>.json
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlake.errors import MissingInputError
from factlake.operators.joins import union_all
from factlake.runtime.files import Location
from factlake.runtime.scratch import materialize_with_metrics
from factlake.sources.folders import read_files, write_files

_ARCHIVE_PATH_PATTERN = r"\A(\w+)/(\d{8}T\d{6}(?:\.\d{1,6})?)/(0|-?[1-9]\d*)\.json\z"


@dataclass(frozen=True)
class Archive:
    """All ``files`` in a directory. ``documents`` counts those that match the archive layout."""

    files: DataFrame
    documents: int

    def __getitem__(self, name: str) -> DataFrame:
        """The documents of a payload table. One that is not UTF-8 text has a null body."""
        table_files = self.files.filter(F.col("source_table") == name)
        return table_files.select("payload_id", "fetched_at", "body")

    def strays(self) -> DataFrame:
        """Return the files not matched to a payload table, with the ``read_files`` schema."""
        unmatched_files = self.files.filter("source_table IS NULL")
        return unmatched_files.select("file_name", "size_bytes", "body", "fault")


def save_archive(payload_tables: Mapping[str, DataFrame], archive_dir: str) -> int:
    """Write each non-null body, unchanged, to a separate file and return the file count."""
    # Formatting functions would apply the session time zone; a cast does not.
    run_timestamp = F.translate(F.col("fetched_at").cast("string"), " -:", "T")
    files = union_all(
        payloads.filter("body IS NOT NULL").select(
            F.format_string(f"{name}/%s/%d.json", run_timestamp, "payload_id").alias(
                "file_name"
            ),
            "body",
        )
        for name, payloads in payload_tables.items()
    )
    return write_files(files, archive_dir)


def read_archive(
    spark: SparkSession, archive_dir: str, table_names: Iterable[str]
) -> Archive:
    """Read an archive directory once and match its files to the given payload tables by path."""
    if not Location(spark, archive_dir).exists():
        raise MissingInputError(f"archive folder {archive_dir} not found")
    table_name, run_timestamp, payload_id = (
        F.regexp_extract("file_name", _ARCHIVE_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    run_timestamp = F.regexp_replace(
        run_timestamp, r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)", "$1-$2-$3 $4:$5:"
    )
    files_with_metadata = read_files(spark, archive_dir).withColumns(
        {
            "payload_id": payload_id.try_cast("bigint"),
            "fetched_at": run_timestamp.try_cast("timestamp_ntz"),
        }
    )
    is_valid_path = table_name.isin(*table_names) & F.expr(
        "payload_id IS NOT NULL AND fetched_at IS NOT NULL"
    )
    files, metrics = materialize_with_metrics(
        files_with_metadata.withColumn(
            "source_table", F.when(is_valid_path, table_name)
        ),
        documents=F.count("source_table"),
    )
    return Archive(files, metrics["documents"])
