"""Build, serialise and parse WARC 1.1 (ISO 28500) records, each a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

from factlake.errors import InvalidInputError

RESPONSE, REVISIT = "response", "revisit"

# Custom header that stores the page id; the WARC format allows extension fields.
PAGE_ID_HEADER = "Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, wbits=_GZIP_WBITS)


def gunzip_member(member: bytes) -> bytes:
    try:
        return zlib.decompress(member, _GZIP_WBITS)
    except zlib.error as error:
        raise InvalidInputError(
            f"a compressed part of the archive is damaged: {error}"
        ) from error


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, or return ``about:blank`` if it is None or empty."""
    return quote(url, _URI_SAFE_CHARACTERS) if url else "about:blank"


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record's header fields and content block."""

    fields: Mapping[str, str]
    block: bytes

    @classmethod
    def parse(cls, member: bytes) -> WarcRecord:
        header, _, body = gunzip_member(member).partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = len(body) - len(_BLANK_LINE)
        if not version.startswith("WARC/") or fields.get("Content-Length") != str(
            length
        ):
            raise InvalidInputError(
                "the index points at something that is not one WARC record"
            )
        return cls(fields, body[:length])

    def serialise(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
        )
        return gzip_member(
            b"".join((header.encode(), _BLANK_LINE, self.block, _BLANK_LINE))
        )

    @property
    def page_id(self) -> int | None:
        return (
            int(self.fields[PAGE_ID_HEADER]) if PAGE_ID_HEADER in self.fields else None
        )

    @property
    def payload(self) -> bytes:
        """The HTTP response body."""
        return self.block.partition(_BLANK_LINE)[2]


def build_warcinfo_record(date: str, first_record: WarcRecord) -> WarcRecord:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("before", first_record.fields["WARC-Record-ID"]),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return WarcRecord(fields, b"software: factlake\r\nformat: WARC File Format 1.1\r\n")


def build_capture_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: Mapping | None,
) -> WarcRecord:
    """Build a response record, or a revisit record if ``original`` is given.

    ``original`` holds the ``page_id`` and ``url`` of the page that stores the same payload.
    """
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(date, page_id, url, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields[PAGE_ID_HEADER] = str(page_id)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], payload_digest
            ),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    else:
        block += payload
    return WarcRecord(fields | {"WARC-Block-Digest": digest(block)}, block)


def _record_id(*key_parts: object) -> str:
    """Derive a deterministic record id, so that task retries and revisits compute the same value."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"
