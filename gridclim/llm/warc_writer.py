"""Write web pages as WARC 1.1 archives with deduplicated payloads."""

from __future__ import annotations

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    when,
)

from gridclim.llm.tasks import clean_text
from gridclim.operators.salting import join_lookup
from gridclim.runtime import checkpoint_with_count

PAGE_ID_FIELD = "WARC-Page-ID"

_LINE_END = "\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) into a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id is a ``response`` and the others are ``revisit`` records that refer to it. Each task writes
    one archive as a single gzip stream; use ``warc.normalise_archives`` to make them seekable.

    Null html is written as an empty payload. A missing URL becomes ``about:blank``, and whitespace
    and control characters in a URL become ``%20``. Duplicate rows each produce a record. A page
    with a null id becomes a revisit if a duplicate with an id exists. Other columns are ignored,
    and empty input produces no records.
    """
    payloads = pages.select(
        "page_id", "url", clean_text("html").alias("html")
    ).withColumns({"n_bytes": octet_length("html"), "sha1": F.sha1("html")})
    duplicates = (
        payloads.filter(col("n_bytes") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("first_page"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    records = join_lookup(payloads, *checkpoint_with_count(duplicates), "sha1").select(
        _format_record(captured_at)
    )
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": _LINE_END * 2,
    }
    records.write.options(**options).text(folder)


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 to the upper-case Base32 encoding used in WARC digests."""
    groups = (
        lpad(conv(sha1.substr(start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)
    )
    digits = string.digits + string.ascii_uppercase[:22]
    return translate(concat(*groups), digits, string.ascii_uppercase + "234567")


def _format_record(captured_at: datetime) -> Column:
    """Format a page as a WARC record, without the two trailing CRLFs."""
    first_page = col("first_page")
    is_revisit = first_page.isNotNull() & ~first_page.eqNullSafe(col("page_id"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("n_bytes"),
        },
    )
    body = when(is_revisit, "").otherwise(col("html"))
    target_uri = regexp_replace(nullif("url", lit("")), r"[\x00-\x20\x7F]", "%20")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(target_uri, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(first_page)),
        PAGE_ID_FIELD: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(_format_header("WARC/1.1", fields), http_header, body)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header from the non-null fields, including the terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page id and payload hash, so task retries are idempotent."""
    digest = md5(concat_ws(" ", page_id, "sha1"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
