"""Parse and validate a hand-edited CSV concept map, and diff it against the current map."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factlake.errors import InvalidInputError, MissingInputError
from factlake.operators.changes import side_by_side
from factlake.plans.marts.metrics import CONCEPTS
from factlake.runtime.files import Location
from factlake.runtime.scratch import materialize
from factlake.runtime.together import run_concurrently
from factlake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

PROPOSED_MAP = Table("governance", "proposed_concept_map")
REJECTED_LINES = Table("quarantine", "concept_map_lines")

MAP_COLUMNS = ("raw_tag", "taxonomy", "standard_concept", "sign", "notes")
HEADER = ",".join(MAP_COLUMNS)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_LINE_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(MAP_COLUMNS) - 1}}}\z"
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and add a ``verdict``: ``ok``, or the first validation rule it fails.

    Spark's CSV parser pads short lines and accepts unclosed quotes, so a regex catches those first.
    """
    string_schema = ", ".join(f"{name} string" for name in MAP_COLUMNS)
    fields = F.from_csv("line_text", string_schema, {"escape": '"'})
    parsed = lines.filter(~F.col("line_text").isin("", HEADER)).select(
        "line_no",
        F.when(F.col("line_text").rlike(_CSV_LINE_PATTERN), fields).alias("fields"),
    )
    records = parsed.selectExpr(
        "line_no",
        "fields IS NULL AS malformed",
        *[f"nullif(fields.{name}, '') AS {name}" for name in MAP_COLUMNS],
    )
    tag_counts = records.groupBy("raw_tag").agg(F.count("*").alias("uses"))
    sign = F.expr("if(sign IN ('1', '+1', '-1'), cast(sign AS int), NULL)")
    verdict = (
        F.when(F.col("malformed"), "malformed")
        .when(
            F.expr(" OR ".join(f"{name} IS NULL" for name in MAP_COLUMNS[:4])),
            "missing_field",
        )
        .when(sign.isNull(), "bad_sign")
        .when(~F.col("standard_concept").isin(*CONCEPTS), "unknown_concept")
        .when(F.col("uses") > 1, "duplicate_tag")
        .otherwise("ok")
    )
    validated = records.join(tag_counts, "raw_tag", "left").withColumns(
        {"verdict": verdict, "sign": sign}
    )
    return validated.select("line_no", *MAP_COLUMNS, "verdict")


def select_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that passed validation as a concept map."""
    return validated.filter("verdict = 'ok'").select(*MAP_COLUMNS)


def has_header(lines: DataFrame) -> bool:
    """Return whether the first line is the expected CSV header."""
    return lines.agg(F.min_by("line_text", "line_no")).first()[0] == HEADER


def load_draft(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write a draft's valid lines to a typed table, quarantine the rest and return both."""
    validated = materialize(validate_lines(lines))
    rejected = (
        validated.filter("verdict != 'ok'")
        .select("line_no", "verdict")
        .join(lines, "line_no")
    )
    with warehouse.publishing() as draft:
        header_present, *_ = run_concurrently(
            warehouse.spark,
            lambda: has_header(lines),
            lambda: draft.replace(PROPOSED_MAP, select_valid_lines(validated)),
            lambda: draft.replace(REJECTED_LINES, rejected),
        )
    if not header_present:
        log.warning("the concept map draft does not start with the header %s", HEADER)
    return validated


def read_concept_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a concept map from a CSV file, raising ``InvalidInputError`` if any line is invalid."""
    if not Location(spark, path).is_file():
        raise MissingInputError(f"concept map {path} not found")
    lines = spark.read.text(path, wholetext=True).selectExpr(
        r"posexplode(split(value, '\r?\n'))"
    )
    validated = materialize(
        validate_lines(lines.selectExpr("pos + 1L AS line_no", "col AS line_text"))
    )
    if first_rejected := validated.filter("verdict != 'ok'").orderBy("line_no").first():
        raise InvalidInputError(
            f"{path}, line {first_rejected.line_no}: {first_rejected.verdict}"
        )
    return select_valid_lines(validated)


def compare_maps(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each tag in either map as added, removed, changed or same, ignoring notes."""
    columns = ("raw_tag", "taxonomy", "standard_concept AS concept", "sign")
    diff_columns = [
        f"{s}.{c} AS {s}_{c}"
        for c in ("taxonomy", "concept", "sign")
        for s in ("old", "new")
    ]
    return side_by_side(
        old.selectExpr(*columns), new.selectExpr(*columns), ["raw_tag"]
    ).selectExpr(
        "raw_tag",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                WHEN old = new THEN 'same'
                ELSE 'changed' END AS status""",
        *diff_columns,
    )
