"""Input tables and their explicit schemas. Schemas are never inferred from the files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from importlib.resources import files
from typing import Protocol

from pyarrow.csv import read_csv
from pyspark.sql import DataFrame, SparkSession

from factlake.errors import MissingInputError
from factlake.runtime.files import Location
from factlake.runtime.sizing import limit_task_size
from factlake.sources.warehouse import Table, Warehouse

SCHEMAS = {
    "company_facts": (
        "cik bigint, taxonomy string, raw_tag string, unit string, value double, fy int, "
        "fp string, form string, frame string, accn string, start_date date, end_date date, "
        "filed date, loaded_at timestamp_ntz"
    ),
    "submissions": (
        "cik string, name string, tickers string, exchanges string, sic string, "
        "sic_description string, state_of_incorporation string, fiscal_year_end string, "
        "loaded_at timestamp_ntz"
    ),
    "ticker_map": "cik bigint, ticker string, title string, loaded_at timestamp_ntz",
    "facts_payloads": (
        "payload_id bigint, request_cik bigint, fetched_at timestamp_ntz, body string"
    ),
    "submission_payloads": (
        "payload_id bigint, request_cik bigint, fetched_at timestamp_ntz, body string"
    ),
    "ticker_payloads": "payload_id bigint, fetched_at timestamp_ntz, body string",
    "lookup_payloads": "payload_id bigint, feed string, fetched_at timestamp_ntz, body string",
    "universe_requests": "request_id bigint, tickers string",
    "closing_prices": "ticker string, price_date date, close_price double",
    "concept_map": (
        "raw_tag string, taxonomy string, standard_concept string, sign int, notes string"
    ),
    "concept_map_draft": "line_no bigint, line_text string",
    "tag_reviews": "review_id bigint, taxonomy string, raw_tag string, verdict string",
}

# Append-only landing tables.
LANDED_TABLES = ("company_facts", "submissions", "ticker_map")

# Tables whose size drives task sizing.
_FACT_SOURCES = ("company_facts", "facts_payloads")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given DDL schema that the optimizer knows is empty."""
    return spark.sql(f"SELECT inline(cast(array() AS array<struct<{schema}>>)) LIMIT 0")


def default_concept_map(spark: SparkSession) -> DataFrame:
    """Load the default mapping from ten common US GAAP tags to the five standard concepts."""
    with files(__package__).joinpath("default_concept_map.csv").open("rb") as csv_file:
        return spark.createDataFrame(read_csv(csv_file), SCHEMAS["concept_map"])


class NamedTables(Protocol):
    """A lookup of input tables by name, such as ``InputTables`` or a dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class InputTables:
    """Input tables stored under ``folder``, each as a ``<name>.parquet`` file or directory.

    ``folder`` may also be a warehouse, in which case its bronze tables serve as the landing tables
    and the concept map is the one it was built with. A missing concept map falls back to the default.
    """

    spark: SparkSession
    folder: str
    stand_ins: Mapping[str, DataFrame] = field(default_factory=dict)

    def replacing(self, **tables: DataFrame) -> InputTables:
        """Return a copy in which the given DataFrames override the stored tables."""
        return InputTables(self.spark, self.folder, {**self.stand_ins, **tables})

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return (
            name in self.stand_ins
            or self._has_files(name)
            or self._stored(name) is not None
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.stand_ins:
            return self.stand_ins[name]
        df = self._read(name)
        if name in _FACT_SOURCES:
            limit_task_size(df)
        return df

    def optional(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it is missing."""
        return self[name] if name in self else empty_table(self.spark, SCHEMAS[name])

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        path = self._existing_path(name)
        if name in _FACT_SOURCES:
            limit_task_size(self._read(name))
        if Location(self.spark, path).is_file():
            # The file source only accepts directories and globs, so match a single file with a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.parquet(path)

    def _read(self, name: str) -> DataFrame:
        if not self._has_files(name):
            if (warehouse_df := self._stored(name)) is not None:
                return warehouse_df
            if name == "concept_map":
                return default_concept_map(self.spark)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._existing_path(name))

    def _has_files(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def _stored(self, name: str) -> DataFrame | None:
        release = Warehouse(self.spark, self.folder).latest()
        table = Table("bronze" if name in LANDED_TABLES else "staging", name)
        if release.has(table):
            return release.read(table)
        treat_as_empty = name in LANDED_TABLES and any(
            t.namespace == "bronze" for t in release.tables()
        )
        return empty_table(self.spark, SCHEMAS[name]) if treat_as_empty else None

    def _existing_path(self, name: str) -> str:
        if not self._has_files(name):
            raise MissingInputError(
                f"input table {name} not found at {self.path(name)}"
            )
        return self.path(name)
