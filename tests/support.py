"""Helpers for building small input tables and comparing results. All test data is synthetic."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from factlake.definitions import load_definition
from factlake.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

CONCEPT_MAP = [
    {"raw_tag": tag, "taxonomy": taxonomy, "standard_concept": concept, "sign": sign}
    for tag, taxonomy, concept, sign in [
        ("Sales", "us-gaap", "revenue", 1),
        ("NetRevenue", "us-gaap", "revenue", 1),
        ("ForeignRevenue", "ifrs-full", "revenue", 1),
        ("Profit", "us-gaap", "net_income", 1),
        ("Deficit", "us-gaap", "net_income", -1),
        ("Holdings", "us-gaap", "total_assets", 1),
        ("Capital", "us-gaap", "total_equity", 1),
        ("Debts", "us-gaap", "total_liabilities", 1),
    ]
]


def fact(**overrides) -> dict:
    """Build an ingested annual revenue fact, deriving its accession number and dates from ``fy``."""
    year = overrides.get("fy") or 2020
    defaults = {
        "cik": 1,
        "taxonomy": "us-gaap",
        "raw_tag": "Sales",
        "unit": "USD",
        "value": 100.0,
        "fy": year,
        "fp": "FY",
        "form": "10-K",
        "accn": f"annual-{year}",
        "start_date": date(year, 1, 1),
        "end_date": date(year, 12, 31),
        "filed": date(year + 1, 2, 1),
        "loaded_at": datetime(year + 1, 3, 1),
    }
    return defaults | overrides


def profile(**overrides) -> dict:
    """Build an ingested issuer profile row."""
    defaults = {
        "cik": "1",
        "name": "Acme",
        "tickers": "ACME",
        "loaded_at": datetime(2020, 1, 1),
    }
    return defaults | {"sic": "1000", "sic_description": "Mining"} | overrides


def make_facts_body(cik: int | str, *facts: Mapping, tag: str = "Sales") -> str:
    """Build a JSON facts document with the given facts under one tag."""
    entries = [{"val": 1, "accn": "a", **entry} for entry in facts]
    tags = {tag: {"units": {"USD": entries}}}
    return json.dumps({"cik": cik, "entityName": "Acme", "facts": {"us-gaap": tags}})


def make_directory_body(*entries: tuple[int, str], **extra) -> str:
    """Build a JSON directory page from (cik, ticker) pairs, adding the ``extra`` fields to each."""
    listings = [
        {"cik_str": cik, "ticker": t, "title": f"{t} Inc", **extra}
        for cik, t in entries
    ]
    return json.dumps(dict(enumerate(listings)))


def payload(payload_id: int, body: str | None, run: int = 1, **overrides) -> dict:
    """Build a payload row. Run 1 is fetched on 2026-01-01, run 2 a day later, and so on."""
    defaults = {
        "payload_id": payload_id,
        "request_cik": 0,
        "fetched_at": datetime(2026, 1, run),
    }
    return defaults | {"body": body} | overrides


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def append_input_file(data_dir: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as deterministically sorted tuples, optionally selecting only ``columns``."""
    selected = data.select(list(columns)) if columns else data
    table = selected.toArrow() if isinstance(selected, DataFrame) else selected
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=True)
        if not _rows_approx_equal(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def assert_matches_definition(actual: DataFrame, name: str, data_dir: str) -> pa.Table:
    """Assert that the columns and rows match the named SQL definition run on ``data_dir``.

    Return the result of the SQL definition.
    """
    expected = run_sql(data_dir, load_definition(name))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
    return expected


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files so that scanning them fails, preserving their size and mtime."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}

    def overwrite(zero_fill: bool) -> None:
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(bytes(len(content)) if zero_fill else content)
            os.utime(file, ns=(mtime_ns, mtime_ns))

    overwrite(zero_fill=True)
    try:
        yield
    finally:
        overwrite(zero_fill=False)


def stop(*_arguments, **_options) -> None:
    """Raise ``InterruptedError`` to simulate a job being killed at the patched step."""
    raise InterruptedError("stopped by the test")


def _row_sort_key(row: Sequence) -> list:
    """Return a sort key with float values last, so that rounding errors cannot misalign rows."""
    exact_keys = [
        (0, 0) if v is None else (1, 0) if isinstance(v, float) else (2, v) for v in row
    ]
    return exact_keys + [v for v in row if isinstance(v, float)]


def _rows_approx_equal(row: Sequence, other: Sequence) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(row, other, strict=True)
    )
