"""Load the bronze tables from JSON files in an arbitrary folder or an archive of fetch runs."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factlake.errors import MissingInputError
from factlake.functions.keys import FILING_BUCKET_SQL, parse_cik, pad_cik
from factlake.functions.moments import timestamp_ntz_literal
from factlake.operators.joins import lookup_join, union_all
from factlake.plans.documents.flatten import (
    flatten_directory,
    fact_rows,
    flatten_profiles,
)
from factlake.plans.ingest.bronze import (
    BRONZE_FEEDS,
    BRONZE_SOURCES,
    WITHOUT_CURSOR,
    land,
)
from factlake.plans.ingest.directory import DIRECTORY
from factlake.plans.ingest.facts import FACTS
from factlake.plans.ingest.profiles import PROFILES
from factlake.plans.ingest.versions import FACT_COLUMNS, repartition_by_filing
from factlake.runtime.together import run_concurrently
from factlake.sources.archive import Archive, read_archive
from factlake.sources.feeds import parsed_once, select_valid_documents
from factlake.sources.folders import read_files
from factlake.sources.merges import insert_if_absent
from factlake.sources.warehouse import Draft, Table, Warehouse

IMPORTED_FILES = Table("control", "imported_files")
REJECTED_FILES = Table("quarantine", "files", key=("file_name", "digest"))
IMPORT_PROGRESS = "folder_import"

# Order matters: a file is classified as the first kind whose schema it matches.
FILE_KINDS = {"facts": FACTS, "submissions": PROFILES, "directory": DIRECTORY}
REJECTED = "rejected"


@dataclass(frozen=True)
class ImportResult:
    """Loaded row counts per table (``landed``) and a per-file report (``files``).

    The report has each file's name, size, ``kind`` and ``cik``, the number of rows read from it
    (``read_rows``), and the number of bronze rows that match one of those (``stored_rows``).
    """

    landed: Mapping[str, int]
    files: DataFrame

    def or_fail(self) -> ImportResult:
        if self.files.filter(F.col("kind") != REJECTED).isEmpty():
            raise MissingInputError(
                f"the folder holds nothing to load; see {REJECTED_FILES}"
            )
        return self


def import_folder(warehouse: Warehouse, folder: str) -> ImportResult:
    """Load all JSON files under a folder as one run, classifying each by its content.

    File names and timestamps are not interpreted. Unrecognized files go to ``quarantine.files``
    with a reason. The run uses the timestamp of these files' first import, so reruns are idempotent.
    """
    return _import_files(warehouse, read_files(warehouse.spark, folder))


def replay_archive(
    warehouse: Warehouse, folder: str, strict: bool = False
) -> Mapping[str, int]:
    """Restore an archive, or import any other folder by content and fail if nothing is loadable."""
    archive = read_archive(warehouse.spark, folder, BRONZE_SOURCES)
    if archive.documents:
        return restore_archive(warehouse, archive, strict)
    return _import_files(warehouse, archive.strays()).or_fail().landed


def restore_archive(
    warehouse: Warehouse, archive: Archive, strict: bool = False
) -> Mapping[str, int]:
    """Load every document in an archive, without filtering by universe or cursor.

    Returns the loaded row count per table; a rerun loads nothing. Files that do not match the
    archive layout are quarantined.
    """
    with warehouse.publishing() as draft:
        _quarantine_files(
            draft, archive.strays(), F.lit("not named <table>/<run>/<payload_id>.json")
        )
        row_counts = land(draft, archive, WITHOUT_CURSOR, strict)
    draft.register_views("bronze")
    return row_counts


def _import_files(warehouse: Warehouse, files: DataFrame) -> ImportResult:
    row_counts = dict.fromkeys(map(str, BRONZE_FEEDS), 0)
    with warehouse.publishing() as draft:
        files, metrics = draft.stage(
            files.withColumn("payload_id", F.monotonically_increasing_id()),
            contents=F.bit_xor(F.xxhash64("file_name", "size_bytes", "body")),
        )
        fingerprint = f"{metrics['size']} files, {metrics['contents']}"
        imported_at = draft.progress(IMPORT_PROGRESS).get(fingerprint)
        if not imported_at:
            imported_at = str(datetime.now(UTC).replace(tzinfo=None))
            draft.remember(IMPORT_PROGRESS, **{fingerprint: imported_at})
            row_counts = _load_files(
                draft,
                files.withColumn("fetched_at", timestamp_ntz_literal(imported_at)),
            )
    draft.register_views("bronze")
    file_report = draft.read(IMPORTED_FILES).filter(
        F.col("imported_at") == timestamp_ntz_literal(imported_at)
    )
    return ImportResult(row_counts, file_report.drop("imported_at"))


def _load_files(draft: Draft, files: DataFrame) -> dict[str, int]:
    """Classify and load files, trying each kind's schema on the files that are still unmatched."""
    with ExitStack() as stack:
        documents, validation_errors, unmatched = {}, [], files
        for kind, table in FILE_KINDS.items():
            parsed = stack.enter_context(parsed_once(unmatched, BRONZE_FEEDS[table]))
            documents[table], invalid = select_valid_documents(parsed), parsed.filter(
                "reason IS NOT NULL"
            )
            validation_errors.append(
                invalid.selectExpr("payload_id", f"'as {kind}: ' || reason AS reason")
            )
            unmatched = invalid.select("payload_id", "fetched_at", "body")

        combined_reasons = F.concat_ws(
            "; ", F.sort_array(F.collect_list("reason"))
        ).alias("reasons")
        reasons = (
            union_all(validation_errors).groupBy("payload_id").agg(combined_reasons)
        )
        file_metadata = files.drop("fetched_at", "body")
        rejected = unmatched.join(file_metadata, "payload_id").join(
            reasons, "payload_id"
        )
        *counts, _ = run_concurrently(
            files.sparkSession,
            *(
                partial(WITHOUT_CURSOR[table], draft, df)
                for table, df in documents.items()
            ),
            lambda: _quarantine_files(draft, rejected, F.col("reasons")),
        )
        draft.append(IMPORTED_FILES, _build_file_report(draft, files, documents))
    return dict(zip(map(str, documents), counts, strict=True))


def _quarantine_files(draft: Draft, files: DataFrame, reason: Column) -> None:
    empty_reason = F.when(F.col("size_bytes") == 0, "empty")
    quarantine_rows = files.select(
        "file_name",
        F.sha1(F.coalesce("body", "fault")).alias("digest"),
        F.coalesce("fault", empty_reason, reason).alias("reason"),
        "body",
    )
    insert_if_absent(draft, REJECTED_FILES, quarantine_rows)


def _count_document_facts(
    source_facts: DataFrame, stored_facts: DataFrame
) -> DataFrame:
    """Count each document's facts and the stored facts that match one of them.

    Identical rows sort next to each other within their filing, with the stored row first.
    """
    aligned = source_facts.withColumnRenamed("fetched_at", "loaded_at").select(
        "payload_id", *FACT_COLUMNS
    )
    combined = repartition_by_filing(
        aligned.unionByName(
            stored_facts.select(*FACT_COLUMNS), allowMissingColumns=True
        )
    )
    window = f"OVER (PARTITION BY {FILING_BUCKET_SQL}, {', '.join(FACT_COLUMNS)} ORDER BY payload_id)"
    flagged = combined.selectExpr(
        "payload_id",
        f"first(payload_id) {window} IS NULL AS is_stored",
        f"lag(payload_id) {window} <=> payload_id AS is_repeat",
    )
    return (
        flagged.filter("payload_id IS NOT NULL")
        .groupBy("payload_id")
        .agg(
            F.expr("count(*) AS read_rows"),
            F.expr("count_if(is_stored AND NOT is_repeat) AS stored_rows"),
        )
    )


def _build_file_report(
    draft: Draft, files: DataFrame, documents: Mapping[Table, DataFrame]
) -> DataFrame:
    profiles = flatten_profiles(documents[PROFILES], "payload_id")
    rows_by_table = {
        PROFILES: profiles.withColumn("cik", pad_cik(parse_cik("cik"))),
        DIRECTORY: flatten_directory(documents[DIRECTORY], "payload_id"),
    }
    cik_by_table = {
        FACTS: F.col("document.cik"),
        PROFILES: parse_cik("document.cik"),
        DIRECTORY: F.lit(None).cast("bigint"),
    }

    def count_rows(table: Table) -> DataFrame:
        row_struct = F.struct(*draft.schema(table).names).alias("row")
        source_counts = rows_by_table[table].groupBy("payload_id", row_struct).count()
        stored = draft.read(table).select(row_struct, F.lit(True).alias("is_stored"))
        return (
            lookup_join(source_counts, stored, ["row"], "left")
            .groupBy("payload_id")
            .agg(
                F.sum("count").alias("read_rows"),
                F.count("is_stored").alias("stored_rows"),
            )
        )

    fact_counts = _count_document_facts(fact_rows(documents[FACTS]), draft.read(FACTS))
    file_kinds = union_all(
        documents[table].select(
            "payload_id", F.lit(kind).alias("kind"), cik_by_table[table].alias("cik")
        )
        for kind, table in FILE_KINDS.items()
    )
    return (
        files.selectExpr(
            "payload_id", "fetched_at AS imported_at", "file_name", "size_bytes"
        )
        .join(file_kinds, "payload_id", "left")
        .join(
            union_all([fact_counts, *map(count_rows, rows_by_table)]),
            "payload_id",
            "left",
        )
        .fillna({"kind": REJECTED, "read_rows": 0, "stored_rows": 0})
        .drop("payload_id")
    )
