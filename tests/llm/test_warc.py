"""Tests that archives contain standard WARC records and lookups read only the required blocks."""

import gzip
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from factlake.errors import InvalidArgumentError, InvalidInputError, MissingInputError
from factlake.llm.task_files import FileWriter
from factlake.llm.url_keys import MAX_KEY_CHARACTERS, url_key
from factlake.llm.warc import fetch_domains, fetch_urls, write_archive
from factlake.llm.warc_records import WarcRecord, build_capture_record, gzip_member
from tests.llm.corpora import (
    with_extra_columns,
    generate_text,
    records,
    create_dataframe,
)

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
EDGE_CASE_PAGES = [
    (1, "http://a.example.com/1", LARGE),
    (2, "https://www.example.com/2", LARGE),
    (3, "http://example.org/ü\r\nInjected: 1", LARGE),
    (3, "http://example.org/tie", LARGE),
    (4, "http://example.com:8080/4", SMALL),
    (5, "http://example.community/5", SMALL),
    (6, None, None),
    (7, "", ""),
    (8, "not a url " * 500, "WARC/1.1\r\n\r\nlooks like a record\r\n\r\n"),
    (9, "http://example.org/long", generate_text(1, 200_000)),
    (10, "http://example.org/twice", "<p>"),
    (10, "http://example.org/twice", "<p>"),
    *((100 + n, "http://busy.example.net/", f"<p>{n}</p>") for n in range(30)),
    (None, "http://example.org/no-id", LARGE),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("web") / "an archive 100%")
    pages_df = with_extra_columns(
        create_dataframe(spark, EDGE_CASE_PAGES, SCHEMA),
        "payload",
        "original",
        "content",
    )
    captured_at = datetime(2026, 1, 2, tzinfo=UTC)
    write_archive(
        pages_df, archive_dir, captured_at=captured_at, file_bytes=3000, block_lines=4
    )
    return archive_dir


def create_urls_df(spark, *urls):
    return create_dataframe(spark, [(url,) for url in urls], "url string")


def test_all_pages_round_trip(spark, archive):
    result = records(
        fetch_urls(create_dataframe(spark, EDGE_CASE_PAGES, SCHEMA), archive), "page_id"
    )
    pages = sorted(
        repr((row["page_id"], row["url"], row["payload"].decode())) for row in result
    )
    assert pages == sorted(
        repr((page_id, url, html or "")) for page_id, url, html in EDGE_CASE_PAGES
    )
    revisits = [
        (r["page_id"], r["refers_to"]) for r in result if r["record_type"] == "revisit"
    ]
    assert revisits == [(1, 3), (2, 3), (None, 3)]
    assert {row["captured_at"] for row in result} == {"2026-01-02T00:00:00Z"}


def test_writes_standard_warc_and_omits_revisit_payloads(archive):
    contents = [
        gzip.decompress(file.read_bytes())
        for file in Path(archive, "records").iterdir()
    ]
    assert all(
        content.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for content in contents
    )
    archive_bytes = b"".join(contents)
    assert archive_bytes.count(b"WARC-Type: revisit") == 3
    assert archive_bytes.count(LARGE.encode()) == 2
    assert b"\r\nInjected" not in archive_bytes


def test_domain_lookup_includes_subdomains_but_not_other_prefix_matches(spark, archive):
    domains_df = create_dataframe(
        spark, [("Example.com",), ("a.example.com",), (None,)], "domain string"
    )
    assert [
        r["page_id"] for r in records(fetch_domains(domains_df, archive), "page_id")
    ] == [1, 2, 4]


def test_lookup_reads_only_matching_index_blocks(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    pages = [(n, f"http://example.com/{n:03d}", "<p>") for n in range(100)]
    write_archive(create_dataframe(spark, pages, SCHEMA), str(tmp_path), block_lines=5)
    (shard,) = tmp_path.glob("index/blocks/*.cdx.gz")
    (block_index,) = tmp_path.glob("index/blocks/*.idx")
    assert len(block_index.read_text().splitlines()) == 20

    # Deliberately corrupt the first half of the index so that reading those blocks fails.
    midpoint = shard.stat().st_size // 2
    shard.write_bytes(bytes(midpoint) + shard.read_bytes()[midpoint:])
    urls_df = create_urls_df(
        spark, "https://WWW.example.com/090#top", "http://example.com/unknown"
    )
    assert [row.page_id for row in fetch_urls(urls_df, str(tmp_path)).collect()] == [90]
    with pytest.raises(PythonException, match="damaged"):
        fetch_urls(
            create_urls_df(spark, "http://example.com/003"), str(tmp_path)
        ).collect()


def test_empty_input_creates_archive_that_cannot_be_overwritten(spark, tmp_path):
    empty_df = create_dataframe(spark, [], SCHEMA)
    with pytest.raises(MissingInputError):
        fetch_urls(empty_df, str(tmp_path))
    write_archive(empty_df, str(tmp_path))
    assert (
        fetch_urls(
            create_urls_df(spark, "http://example.com/"), str(tmp_path)
        ).collect()
        == []
    )
    with pytest.raises(InvalidArgumentError, match="already"):
        write_archive(empty_df, str(tmp_path))


def test_url_key_canonicalises_to_surt_form(spark):
    expected = {
        "https://user@www.Blog.Example.com:443/A?z=1&b=2#top": "com,example,blog)/A?b=2&z=1",
        "example.com": "com,example)/",
        "http://example.com:8080?q": "com,example:8080)/?q",
        "http://[::1]/x@y": "[::1])/x@y",
        None: ")/",
    }
    long_urls = [f"http://example.com/{'a' * 500}{suffix}" for suffix in "12"]
    keys = dict(
        create_urls_df(spark, *expected, *long_urls)
        .select("url", url_key(F.col("url")))
        .collect()
    )
    assert {url: keys[url] for url in expected} == expected
    assert keys[long_urls[0]] != keys[long_urls[1]]
    assert len(keys[long_urls[0]]) == MAX_KEY_CHARACTERS


def test_revisit_references_original_record_id():
    original = build_capture_record("2026", 2, "http://example.com/b", b"same", None)
    revisit = build_capture_record(
        "2026", 1, None, b"same", {"page_id": 2, "url": "http://example.com/b"}
    )
    assert revisit.fields["WARC-Refers-To"] == original.fields["WARC-Record-ID"]
    assert WarcRecord.parse(revisit.serialise()).payload == b""
    with pytest.raises(InvalidInputError):
        WarcRecord.parse(
            gzip_member(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort\r\n\r\n")
        )


def test_task_retries_commit_exactly_one_file(tmp_path):
    failed_writer, first_writer, retry_writer = (
        FileWriter(tmp_path.as_uri(), ".warc.gz") for _ in range(3)
    )
    for writer in (failed_writer, first_writer, retry_writer):
        writer.append(b"records")
    assert first_writer.finish() == retry_writer.finish()
    assert len(list(tmp_path.glob("*.warc.gz"))) == 1
