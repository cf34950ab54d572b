"""Register releases in the Spark catalog so they can be queried in SQL without this library."""

from __future__ import annotations

import json
from hashlib import sha256

from pyspark.sql.types import StructType

from factlake.runtime.files import Location
from factlake.sources.layout import BUCKET, NULL_FOLDER
from factlake.sources.warehouse import Release, Table


def register_release(release: Release, prefix: str = "") -> list[str]:
    """Register each table as a ``<namespace>.<table>`` view and return the view names.

    Each namespace becomes a database, and each view reads an external table with exactly this
    release's partitions. Earlier releases' tables remain; replacing a view switches readers atomically.
    """
    return sorted(
        _register_table(release, table, prefix + table.namespace)
        for table in release.tables()
    )


def _register_table(release: Release, table: Table, database: str) -> str:
    spark = release.warehouse.spark
    schema = release.schema(table).toNullable()
    table_path = Location(spark, release.warehouse.folder(table)).qualified()
    snapshot_hash = sha256(
        json.dumps([table_path, release.entries[str(table)]]).encode()
    ).hexdigest()[:12]
    snapshot_table = f"{database}.{table.name}_{snapshot_hash}"
    partition_columns = ["write_id", *release.layout(table).columns]
    storage_schema = StructType(schema.fields[:]).add("write_id", "string")
    if BUCKET in partition_columns:
        storage_schema.add(BUCKET, "integer")

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {table_path.rpartition('/')[0]!r}"
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {snapshot_table} ({storage_schema.toDDL()}) USING {table.file_format}
            PARTITIONED BY ({", ".join(partition_columns)}) LOCATION {table_path!r}"""
    )
    if partition_clauses := " ".join(map(_partition_clause, release.folders(table))):
        spark.sql(f"ALTER TABLE {snapshot_table} ADD IF NOT EXISTS {partition_clauses}")
    view = f"{database}.{table.name}"
    columns = ", ".join(schema.names)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {snapshot_table}"
    )
    return view


def _partition_clause(folder: str) -> str:
    segments = (segment.partition("=") for segment in folder.strip("/").split("/"))
    partition_spec = ", ".join(f"{name} = '{value}'" for name, _, value in segments)
    return f"PARTITION ({partition_spec})".replace(f"'{NULL_FOLDER}'", "NULL")
