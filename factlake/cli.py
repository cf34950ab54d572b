"""Load filings, build the marts and query them.

Exit status: 0 on success, 1 if the command failed, 2 on a usage error, and 3 if the command
completed but a request was rejected or an error-level test failed.
"""

from __future__ import annotations

import logging
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlake import plans
from factlake.errors import FactlakeError, InvalidArgumentError
from factlake.plans.audit.reconcile import request_missing_filings
from factlake.plans.builds import cycle, full, incremental
from factlake.plans.concepts.draft import read_concept_map
from factlake.plans.concepts.usage import lookup_concept_entries
from factlake.plans.documents.quarantine import validate_payload_tables
from factlake.plans.ingest import bronze, facts, importing, sensor, universe
from factlake.plans.marts.metrics import METRICS
from factlake.plans.marts.tables import DIM_COMPANY, MODEL_SIZES, MODEL_TEST_RESULTS
from factlake.plans.quality.checks import count_blocking_failures
from factlake.plans.screener import pages, screens
from factlake.runtime.files import Location
from factlake.session import create_session
from factlake.sources import merges
from factlake.sources.archive import save_archive
from factlake.sources.catalog import register_release
from factlake.sources.feeds import FEEDS_BY_TABLE
from factlake.sources.tables import LANDED_TABLES, InputTables, default_concept_map
from factlake.sources.warehouse import Table, Warehouse
from factlake.streaming.jobs import STREAM_JOBS

SUCCESS, FAILED, REFUSED = 0, 1, 3

# Rows to display unless ``--limit`` is set; ``--output`` writes the full result.
DEFAULT_ROW_LIMIT = 100

# Input tables that ingestion does not load into the warehouse.
ATTACHABLE_TABLES = ("closing_prices", "tag_reviews", "concept_map_draft")


@dataclass(frozen=True)
class Call:
    """The Spark session, parsed options, warehouse and inputs of one CLI invocation."""

    spark: SparkSession
    options: Namespace

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def on_bronze(self) -> bool:
        """Whether to read the warehouse's bronze tables instead of the landed input tables."""
        return not self.options.input or bool(vars(self.options).get("from_bronze"))

    @property
    def inputs(self) -> InputTables:
        tables = InputTables(self.spark, self.options.input or self.options.warehouse)
        if path := vars(self.options).get("concept_map"):
            tables = tables.replacing(concept_map=read_concept_map(self.spark, path))
        if (tickers := vars(self.options).get("tickers")) is not None:
            request_df = self.spark.range(1).select(F.col("id"), F.lit(tickers))
            tables = tables.replacing(
                universe_requests=request_df.toDF("request_id", "tickers")
            )
        if vars(self.options).get("from_bronze"):
            bronze_tables = InputTables(self.spark, self.options.warehouse)
            tables = tables.replacing(
                **{name: bronze_tables[name] for name in LANDED_TABLES}
            )
        return tables

    def deliver(self, df: DataFrame) -> int:
        output = self.options.output
        if not output:
            df.show(self.options.limit, truncate=False)
        elif Location(self.spark, output).exists():
            raise InvalidArgumentError(f"{output} exists already; name a new folder")
        else:
            df.write.parquet(output)
        return SUCCESS


_Option = tuple[str, dict]
_COMMANDS: dict[Callable[[Call], int], tuple[_Option, ...]] = {}


def option(name: str, help_text: str, **kwargs: object) -> _Option:
    return name, {"help": help_text, **kwargs}


def command(*options: _Option) -> Callable:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def decorator(handler: Callable[[Call], int]) -> Callable[[Call], int]:
        _COMMANDS[handler] = options
        return handler

    return decorator


INPUT_OPTION = option("--input", "folder of input tables", required=True)
OPTIONAL_INPUT_OPTION = option(
    "--input", "folder of input tables; without it, the warehouse's own are read"
)
WAREHOUSE_OPTION = option("--warehouse", "folder of the warehouse", required=True)
OUTPUT_OPTION = option("--output", "write the whole result to this new Parquet folder")
LIMIT_OPTION = option(
    "--limit", "how many rows to show", type=int, default=DEFAULT_ROW_LIMIT
)
TICKERS_OPTION = option(
    "--tickers", "comma-separated tickers, in place of the request table"
)
STRICT_OPTION = option("--strict", "fail on an invalid document", action="store_true")
CONCEPT_MAP_OPTION = option(
    "--concept-map", "CSV file to use in place of the concept map table"
)
FROM_BRONZE_OPTION = option(
    "--from-bronze", "read the warehouse's bronze tables", action="store_true"
)
METRIC_OPTION = option("--metric", f"one of {', '.join(METRICS)}", default="revenue")
YEAR_OPTION = option("--year", "fiscal year", type=int)
CIK_ARGUMENT = option("cik", "the company's number", type=int)


@command(INPUT_OPTION, WAREHOUSE_OPTION, TICKERS_OPTION, LIMIT_OPTION, OUTPUT_OPTION)
def seed(call: Call) -> int:
    """Resolve requested tickers to issuers and write the universe."""
    inputs = call.inputs
    universe.seed_universe(
        call.warehouse, inputs["universe_requests"], inputs["ticker_payloads"]
    )
    return _report_rejections(call)


@command(INPUT_OPTION, WAREHOUSE_OPTION, STRICT_OPTION, LIMIT_OPTION, OUTPUT_OPTION)
def validate(call: Call) -> int:
    """Validate all fetched documents and quarantine the invalid ones."""
    inputs = call.inputs
    payloads = {name: inputs[name] for name in FEEDS_BY_TABLE}
    validation_df = validate_payload_tables(
        call.warehouse, payloads, call.options.strict
    )
    counts_df = validation_df.groupBy("source_table", "valid", "reason").count()
    return call.deliver(counts_df.orderBy("source_table", F.desc("count")))


@command(INPUT_OPTION, WAREHOUSE_OPTION, STRICT_OPTION)
def ingest(call: Call) -> int:
    """Load the documents of the seeded universe into the bronze tables."""
    universe.require_issuers(call.warehouse.latest())
    return _report_counts(
        bronze.ingest_universe(call.warehouse, call.inputs, call.options.strict)
    )


@command(INPUT_OPTION, WAREHOUSE_OPTION, STRICT_OPTION)
def merge(call: Call) -> int:
    """Merge the landed tables and all fetched documents into the bronze tables."""
    return _report_counts(
        bronze.merge_everything(call.warehouse, call.inputs, call.options.strict)
    )


@command(
    INPUT_OPTION,
    WAREHOUSE_OPTION,
    option("table", "the table to copy", choices=ATTACHABLE_TABLES),
)
def attach(call: Call) -> int:
    """Copy an additional input table into the warehouse for queries that depend on it."""
    name = call.options.table
    with call.warehouse.publishing() as transaction:
        row_count = transaction.replace(Table("staging", name), call.inputs[name])
    return _report_counts({name: row_count})


@command(INPUT_OPTION, option("folder", "archive folder to write to"))
def archive(call: Call) -> int:
    """Save the fetched documents as JSON files."""
    payloads = {name: call.inputs[name] for name in bronze.BRONZE_SOURCES}
    return _report_counts({"files saved": save_archive(payloads, call.options.folder)})


@command(WAREHOUSE_OPTION, option("folder", "archive folder to read"), STRICT_OPTION)
def replay(call: Call) -> int:
    """Load the bronze tables from archived JSON files."""
    options = call.options
    return _report_counts(
        importing.replay_archive(call.warehouse, options.folder, options.strict)
    )


@command(
    WAREHOUSE_OPTION,
    option("folder", "folder of JSON files, named in any way"),
    LIMIT_OPTION,
    OUTPUT_OPTION,
)
def load(call: Call) -> int:
    """Import any folder of JSON files into the bronze tables and report each file's status."""
    import_result = importing.import_folder(
        call.warehouse, call.options.folder
    ).or_fail()
    _report_counts(import_result.landed)
    return call.deliver(import_result.files.orderBy("file_name"))


@command(
    INPUT_OPTION,
    WAREHOUSE_OPTION,
    option("years", "first and last fiscal year", type=int, nargs=2),
)
def backfill(call: Call) -> int:
    """Reload fiscal years from the fetched documents, bypassing the incremental cursor."""
    payloads_df = call.inputs["facts_payloads"]
    reloaded_df = facts.backfill_years(call.warehouse, payloads_df, *call.options.years)
    return _report_counts({"facts reloaded": reloaded_df.count()})


@command(OPTIONAL_INPUT_OPTION, WAREHOUSE_OPTION, FROM_BRONZE_OPTION)
def poll(call: Call) -> int:
    """Request an ingest if new filings have landed, and a load for each listed but missing one."""
    facts_df, submissions_df = map(
        call.inputs.optional, ("company_facts", "submission_payloads")
    )
    if call.on_bronze:
        with call.warehouse.publishing() as transaction:
            run_count = int(sensor.poll_stored_facts(transaction).decision == "run")
    else:
        run_count = sensor.poll_new_filings(call.warehouse, facts_df)
    filing_count = request_missing_filings(call.warehouse, submissions_df, facts_df)
    return _report_counts(
        {"ingest runs requested": run_count, "filings requested": filing_count}
    )


@command(
    OPTIONAL_INPUT_OPTION, WAREHOUSE_OPTION, FROM_BRONZE_OPTION, CONCEPT_MAP_OPTION
)
def transform(call: Call) -> int:
    """Build and test the marts."""
    full.build_marts(call.warehouse, call.inputs)
    return _report_tests(call)


@command(
    INPUT_OPTION,
    WAREHOUSE_OPTION,
    TICKERS_OPTION,
    STRICT_OPTION,
    CONCEPT_MAP_OPTION,
    LIMIT_OPTION,
    OUTPUT_OPTION,
)
def run(call: Call) -> int:
    """Run the seed, ingest and transform stages."""
    full.run_all_stages(call.warehouse, call.inputs, call.options.strict)
    seed_status = _report_rejections(call)
    universe.require_issuers(call.warehouse.latest())
    return max(seed_status, _report_tests(call))


@command(
    OPTIONAL_INPUT_OPTION,
    WAREHOUSE_OPTION,
    FROM_BRONZE_OPTION,
    CONCEPT_MAP_OPTION,
    option(
        "--as-of-year",
        "year to judge freshness by",
        type=int,
        default=datetime.now(UTC).year,
    ),
)
def refresh(call: Call) -> int:
    """Rebuild the marts and run the publication checks; intended for scheduled runs."""
    checks_df = full.refresh_and_check(
        call.warehouse, call.inputs, call.options.as_of_year
    )
    checks_df.orderBy("severity", "check_name").show(truncate=False)
    return REFUSED if count_blocking_failures(checks_df) else SUCCESS


@command(
    OPTIONAL_INPUT_OPTION, WAREHOUSE_OPTION, FROM_BRONZE_OPTION, CONCEPT_MAP_OPTION
)
def update(call: Call) -> int:
    """Incrementally update the marts with the loads since the last update."""
    changes_df = incremental.apply_new_loads(call.warehouse, call.inputs)
    return _report_counts({"company-years changed": changes_df.count()})


@command(
    INPUT_OPTION,
    WAREHOUSE_OPTION,
    STRICT_OPTION,
    CONCEPT_MAP_OPTION,
    LIMIT_OPTION,
    OUTPUT_OPTION,
)
def operate(call: Call) -> int:
    """Ingest, poll and update the marts for each new fetch run."""
    log_df = cycle.run_cycles(call.warehouse, call.inputs, call.options.strict)
    return call.deliver(log_df.orderBy(F.desc("fetched_at")))


@command(
    INPUT_OPTION,
    WAREHOUSE_OPTION,
    option("name", "the stream to run", choices=sorted(STREAM_JOBS)),
    option("--every", "keep running, with a batch at an interval such as '5 minutes'"),
    option("--files-per-batch", "the most files that a batch takes", type=int),
)
def stream(call: Call) -> int:
    """Run a streaming job over the files that have arrived since its last run."""
    job = STREAM_JOBS[call.options.name](call.inputs, call.options.files_per_batch)
    if call.options.every:
        job.start(call.warehouse, call.options.every).awaitTermination()
    else:
        job.drain(call.warehouse)
    return SUCCESS


@command(
    WAREHOUSE_OPTION,
    option("--keep", "appends to allow", type=int, default=merges.MAX_APPENDS),
)
def compact(call: Call) -> int:
    """Compact tables that have accumulated many small appends."""
    return _report_counts(
        {"tables compacted": len(merges.compact(call.warehouse, call.options.keep))}
    )


@command(
    WAREHOUSE_OPTION,
    METRIC_OPTION,
    YEAR_OPTION,
    option("--industry", "only this industry"),
    option("--limit", "how many rows", type=int, default=50),
    option("--worst", "lowest values first", action="store_true"),
    OUTPUT_OPTION,
)
def screen(call: Call) -> int:
    """Rank company-years by a metric."""
    mart_df = screens.published(call.warehouse)
    options = call.options
    return call.deliver(
        screens.screen(
            mart_df,
            options.metric,
            options.industry,
            options.year,
            options.limit,
            options.worst,
        )
    )


@command(WAREHOUSE_OPTION, CIK_ARGUMENT, METRIC_OPTION, LIMIT_OPTION, OUTPUT_OPTION)
def series(call: Call) -> int:
    """Show the annual time series of a metric for one company."""
    mart_df = screens.published(call.warehouse)
    return call.deliver(
        screens.get_company_series(mart_df, call.options.cik, call.options.metric)
    )


@command(WAREHOUSE_OPTION, CIK_ARGUMENT, YEAR_OPTION, LIMIT_OPTION, OUTPUT_OPTION)
def peers(call: Call) -> int:
    """Rank a company's industry peers by revenue."""
    mart_df = screens.published(call.warehouse)
    return call.deliver(
        screens.get_company_peers(mart_df, call.options.cik, call.options.year)
    )


@command(WAREHOUSE_OPTION, LIMIT_OPTION, OUTPUT_OPTION)
def companies(call: Call) -> int:
    """List the companies in ticker order."""
    dim_company_df = screens.published(call.warehouse, DIM_COMPANY)
    return call.deliver(
        screens.list_companies_by_ticker(dim_company_df).orderBy("position")
    )


@command(WAREHOUSE_OPTION, LIMIT_OPTION, OUTPUT_OPTION)
def filters(call: Call) -> int:
    """List the industries and fiscal years that can be screened."""
    filter_options_df = screens.get_filter_options(screens.published(call.warehouse))
    return call.deliver(filter_options_df.orderBy("filter_name", "position"))


@command(WAREHOUSE_OPTION)
def publish(call: Call) -> int:
    """Write the company pages and peer lists as JSON for a dashboard."""
    dim_company_df = screens.published(call.warehouse, DIM_COMPANY)
    page_count = pages.publish_pages(
        call.warehouse, dim_company_df, screens.published(call.warehouse)
    )
    return _report_counts({"pages published": page_count})


@command(
    option("name", "a tag or a concept"),
    CONCEPT_MAP_OPTION,
    LIMIT_OPTION,
    OUTPUT_OPTION,
)
def lookup(call: Call) -> int:
    """Look up a tag's concept, or a concept's tags, in the default or a custom concept map."""
    path = call.options.concept_map
    concept_map_df = (
        read_concept_map(call.spark, path) if path else default_concept_map(call.spark)
    )
    return call.deliver(lookup_concept_entries(concept_map_df, call.options.name))


@command(
    WAREHOUSE_OPTION, option("--prefix", "put before each database name", default="")
)
def register(call: Call) -> int:
    """Register the current tables in the Spark catalog as <namespace>.<table> for SQL clients."""
    return _report_counts(
        {"tables": len(register_release(call.warehouse.latest(), call.options.prefix))}
    )


@command(
    WAREHOUSE_OPTION, option("statement", "Spark SQL"), LIMIT_OPTION, OUTPUT_OPTION
)
def sql(call: Call) -> int:
    """Run SQL, referencing models by name and stored tables as <namespace>_<table>."""
    full.register_all_views(call.warehouse)
    return call.deliver(call.spark.sql(call.options.statement))


@command(
    option("name", "the query to run"),
    OPTIONAL_INPUT_OPTION,
    option("--warehouse", "folder of the warehouse to query"),
    LIMIT_OPTION,
    OUTPUT_OPTION,
)
def query(call: Call) -> int:
    """Run a built-in query against a folder of input tables or a warehouse."""
    queries = discover_queries()
    options = call.options
    if options.name not in queries:
        raise InvalidArgumentError(
            f"unknown query {options.name!r}: choose from {', '.join(queries)}"
        )
    if bool(options.input) == bool(options.warehouse):
        raise InvalidArgumentError("give either --input or --warehouse")
    return call.deliver(
        queries[options.name](call.spark, options.input or options.warehouse)
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    packages = [
        f"factlake.plans.{info.name}" for info in pkgutil.iter_modules(plans.__path__)
    ]
    modules = [
        import_module(f"{name}.queries") for name in (*packages, "factlake.streaming")
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("factlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session(options.local)
    try:
        return options.run(Call(spark, options))
    except FactlakeError as error:
        print(f"factlake: {error}", file=sys.stderr)
        return FAILED


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="factlake", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine's cores"
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for handler, options in _COMMANDS.items():
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        for name, kwargs in options:
            subparser.add_argument(name, **kwargs)
    return parser


def _report_counts(counts: Mapping[str, int]) -> int:
    for name, count in counts.items():
        print(f"{name}: {count}")
    return SUCCESS


def _report_rejections(call: Call) -> int:
    rejected_df = call.warehouse.read(universe.REJECTED_REQUESTS)
    if rejected_df.isEmpty():
        return SUCCESS
    call.deliver(rejected_df.orderBy("request_id"))
    return REFUSED


def _report_tests(call: Call) -> int:
    results_df = call.warehouse.read(MODEL_TEST_RESULTS)
    call.warehouse.read(MODEL_SIZES).orderBy("kind", "model").show(truncate=False)
    results_df.filter("NOT passed").orderBy("severity", "model").show(
        DEFAULT_ROW_LIMIT, truncate=False
    )
    return REFUSED if count_blocking_failures(results_df) else SUCCESS
