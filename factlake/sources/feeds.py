"""Schemas, validation and typed parsing for the five JSON feeds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlake.functions.json_shapes import (
    VARIANT,
    DATE,
    INT,
    LONG,
    NUMBER,
    STRING,
    ListOf,
    MapOf,
    Record,
    Shape,
    parse_json_strict,
    validation_error_sql,
    read_as,
)
from factlake.functions.keys import DIGITS_PATTERN
from factlake.operators.joins import union_all
from factlake.runtime.scratch import cached, materialize_with_metrics
from factlake.runtime.sizing import spread_if_small
from factlake.sources.large_documents import parse_large_documents

_FACT = Record(
    required={"val": NUMBER, "accn": STRING},
    optional={
        "start": DATE,
        "end": DATE,
        "fy": INT,
        "fp": STRING,
        "form": STRING,
        "filed": DATE,
        "frame": STRING,
    },
)
_FACTS_BY_UNIT = MapOf(ListOf(_FACT))
_TAG = Record(
    required={"units": _FACTS_BY_UNIT},
    optional={"label": STRING, "description": STRING},
)
_RECENT_FILINGS = Record(
    required={},
    optional={
        "accessionNumber": ListOf(STRING),
        "form": ListOf(STRING),
        "filingDate": ListOf(DATE),
        "primaryDocument": ListOf(STRING),
        "primaryDocDescription": ListOf(STRING),
    },
)
_DIRECTORY_ENTRY = Record(
    required={"cik_str": LONG, "ticker": STRING, "title": STRING},
    optional={"exchange": VARIANT, "lot_size": VARIANT},
)
_FRAME_ENTRY = Record(
    required={"accn": STRING, "cik": LONG, "entityName": STRING, "val": NUMBER},
    optional={"start": DATE, "end": DATE},
)


@dataclass(frozen=True)
class Feed:
    """A document type. ``label`` is its ``feed`` column value in a table shared by several feeds."""

    source_table: str
    shape: Shape
    label: str | None = None

    def owns_row(self) -> str:
        return f"feed = '{self.label}'" if self.label else "true"


FACTS_FEED = Feed(
    "facts_payloads",
    Record(
        required={"cik": LONG, "entityName": STRING, "facts": MapOf(MapOf(_TAG))},
        optional={},
    ),
)
PROFILE_FEED = Feed(
    "submission_payloads",
    Record(
        required={"cik": STRING, "name": STRING},
        optional={
            "tickers": ListOf(STRING),
            "exchanges": ListOf(STRING),
            "sic": STRING,
            "sicDescription": STRING,
            "stateOfIncorporation": STRING,
            "fiscalYearEnd": STRING,
            "filings": Record(required={}, optional={"recent": _RECENT_FILINGS}),
        },
    ),
)
DIRECTORY_FEED = Feed(
    "ticker_payloads", MapOf(_DIRECTORY_ENTRY, key_pattern=DIGITS_PATTERN)
)
CONCEPT_FEED = Feed(
    "lookup_payloads",
    Record(
        required={
            "cik": LONG,
            "taxonomy": STRING,
            "tag": STRING,
            "entityName": STRING,
            "units": _FACTS_BY_UNIT,
        },
        optional={},
    ),
    label="concept",
)
FRAME_FEED = Feed(
    "lookup_payloads",
    Record(
        required={
            "taxonomy": STRING,
            "tag": STRING,
            "ccp": STRING,
            "uom": STRING,
            "data": ListOf(_FRAME_ENTRY),
        },
        optional={"label": STRING, "pts": INT},
    ),
    label="frame",
)

FEEDS_BY_TABLE = {
    "facts_payloads": (FACTS_FEED,),
    "submission_payloads": (PROFILE_FEED,),
    "ticker_payloads": (DIRECTORY_FEED,),
    "lookup_payloads": (CONCEPT_FEED, FRAME_FEED),
}

_NOT_JSON = "not one JSON value"

# Spark's parser limits keys to 50,000 characters, number length and depth to 1,000, and also caps
# string and document size. Only bodies matching these predicates can be valid yet rejected by it.
_LARGE_OBJECT = r"""octet_length(body) > 1000
    AND startswith(btrim(body, ' \t\r\n'), '{') AND endswith(btrim(body, ' \t\r\n'), '}')"""
_MAY_EXCEED_LIMITS = """(octet_length(body) > 50000 OR body RLIKE '[0-9]{300}'
    OR length(body) - length(translate(body, '[{', '')) > 990)"""
_NEEDS_FALLBACK_PARSE = (
    f"reason <=> '{_NOT_JSON}' AND {_LARGE_OBJECT} AND {_MAY_EXCEED_LIMITS}"
)
_REJECTED_BODY = "if(reason IS NULL, NULL, body)"


def validate(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add a rejection ``reason`` for bodies that fail feed validation. Valid rows get a null body."""
    validated_df = (
        _with_rejection_reason(payloads, feeds)
        .drop("json")
        .withColumn("body", F.expr(_REJECTED_BODY))
    )
    needs_fallback = f"{_NEEDS_FALLBACK_PARSE} AND ({' OR '.join(feed.owns_row() for feed in feeds)}) IS TRUE"
    validated_df, metrics = materialize_with_metrics(
        validated_df, doubtful=F.count_if(F.expr(needs_fallback))
    )
    if not metrics["doubtful"]:
        return validated_df
    reparsed_dfs = (
        parse_large_documents(
            validated_df.filter(needs_fallback).filter(f.owns_row()), f.shape
        )
        for f in feeds
    )
    return union_all(
        [
            validated_df.filter(f"NOT ({needs_fallback})"),
            *(df.drop("document") for df in reparsed_dfs),
        ]
    )


@contextmanager
def parsed_once(payloads: DataFrame, feed: Feed) -> Iterator[DataFrame]:
    """Yield a feed's rows with either a typed ``document``, or a ``reason`` and the rejected ``body``.

    The rows are cached until the context exits.
    """
    with cached(_parse(payloads, feed)) as parsed_df:
        fallback_df = parsed_df.filter(_NEEDS_FALLBACK_PARSE).drop("document")
        if not fallback_df.count():
            yield parsed_df
            return
        with cached(parse_large_documents(fallback_df, feed.shape)) as reparsed_df:
            yield parsed_df.filter(f"NOT ({_NEEDS_FALLBACK_PARSE})").unionByName(
                reparsed_df
            )


def select_valid_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the typed documents that passed validation."""
    return parsed_df.filter("reason IS NULL").select(
        "payload_id", "fetched_at", "document"
    )


def documents(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid documents as ``payload_id``, ``fetched_at`` and a typed ``document``."""
    candidates_df = spread_if_small(
        payloads.filter(feed.owns_row()), "payload_id"
    ).filter(_LARGE_OBJECT)
    needs_fallback = (
        f"try_parse_json('[' || body || ']') IS NULL AND {_MAY_EXCEED_LIMITS}"
    )
    unparsed_df = _evaluate_once(candidates_df, "in_doubt", needs_fallback).filter(
        "in_doubt"
    )
    fallback_df, metrics = materialize_with_metrics(unparsed_df, rows=F.count("*"))
    valid_df = select_valid_documents(_parse(payloads, feed))
    if not metrics["rows"]:
        return valid_df
    return valid_df.unionByName(
        select_valid_documents(parse_large_documents(fallback_df, feed.shape))
    )


def _parse(payloads: DataFrame, feed: Feed) -> DataFrame:
    validated_df = _with_rejection_reason(payloads.filter(feed.owns_row()), [feed])
    document_sql = f"if(reason IS NULL, {read_as('json', feed.shape)}, NULL)"
    return _evaluate_once(validated_df, "document", document_sql).selectExpr(
        "payload_id", "fetched_at", "document", "reason", f"{_REJECTED_BODY} AS body"
    )


def _with_rejection_reason(payloads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    when_clauses = [
        f"WHEN {feed.owns_row()} THEN {validation_error_sql('json', feed.shape)}"
        for feed in feeds
    ]
    reason_sql = f"""CASE WHEN body IS NULL THEN 'no body'
                      WHEN json IS NULL THEN '{_NOT_JSON}'
                      {" ".join(when_clauses)}
                      ELSE 'unknown feed' END"""
    parsed_df = _evaluate_once(
        spread_if_small(payloads, "payload_id"), "json", parse_json_strict("body")
    )
    return _evaluate_once(parsed_df, "reason", reason_sql)


def _evaluate_once(df: DataFrame, column_name: str, expression: str) -> DataFrame:
    """Add a column using a single-element ``explode`` as an optimization barrier.

    The optimizer inlines a plain column's expression into every filter on it, which would parse
    each document several times. It does not push those filters through a generator.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {column_name}")
