"""Round-trip tests for writing, normalising and reading WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from gridclim import frames
from gridclim.llm import warc
from gridclim.llm.warc_writer import write_archives
from gridclim.operators import salting
from tests.building import collect_sorted
from tests.llm.building import EDGE_CASE_TEXTS, prose, with_conflicting_columns

NOON = datetime(2021, 1, 6, 12, tzinfo=UTC)
FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"


def make_warc_record(record_id, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
    )
    header += "Note: one\r\n two\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


RECORDS = [
    make_warc_record(record_id, block)
    for record_id, block in enumerate(
        [b"", bytes(range(256)), FAKE_RECORD_HEADER.encode(), prose(10**5, 1).encode()]
    )
]


def round_trip(spark, tmp_path, page_ids, urls, htmls, **options):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pa.table([list(page_ids), urls, htmls], schema=schema))
    )
    output_dir = str(tmp_path / "two words")
    write_archives(pages_df, str(tmp_path / "whole"), NOON, **options)
    assert not any(
        collect_sorted(
            warc.normalise_archives(spark, str(tmp_path / "whole"), output_dir), "error"
        )
    )
    return warc.read_records(warc.read_index(spark, output_dir), output_dir)


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    # The last three archives are intentionally corrupt.
    archives = {
        "a.warc.gz": (gzip.compress(warc_bytes), 4),
        "b.warc.gz": (
            gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:]),
            4,
        ),
        "c.warc.gz": (gzip.compress(b""), 0),
        "d.warc.gz": (gzip.compress(warc_bytes)[:-999], 3),
        "e.warc.gz": (gzip.compress(RECORDS[0] + b"garbage"), 1),
        "f.warc.gz": (b"not gzip", 0),
    }
    source = tmp_path / "source"
    target = tmp_path / "target"
    source.mkdir()
    for name, (data, _) in archives.items():
        (source / name).write_bytes(data)

    for _ in range(2):
        report_df = warc.normalise_archives(spark, str(source), str(target))
    expected = [(name, count, name > "d") for name, (_, count) in archives.items()]
    assert (
        collect_sorted(report_df, "archive", "n_records", "error IS NOT NULL")
        == expected
    )
    assert len(list(target.iterdir())) == 2 * len(archives)
    for name, (original, count) in archives.items():
        data = (target / name).read_bytes()
        index = (target / f"{name}{warc.INDEX_SUFFIX}").read_text()
        entries = map(json.loads, index.splitlines())
        members = [
            data[entry["offset"] : entry["offset"] + entry["length"]]
            for entry in entries
        ]
        assert (b"".join(members), list(map(gzip.decompress, members))) == (
            data,
            RECORDS[:count],
        )
        assert (source / name).read_bytes() == original

    filtered_index_df = warc.read_index(spark, str(target)).filter(
        "record_id = '<urn:x:1>'"
    )
    actual = collect_sorted(
        warc.read_records(filtered_index_df, str(target)), "fields.note", "payload"
    )
    assert actual == [("one two", bytes(range(256)))] * 3
    with pytest.raises(ValueError, match="differ"):
        warc.normalise_archives(spark, str(source), f"{source}/")


def test_payloads_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 5)
    htmls = [*EDGE_CASE_TEXTS, *[FAKE_RECORD_HEADER] * 20]
    urls = [None, "", "http://a.invalid/\r\nWARC-Type: x"]
    urls += ["http://a.invalid/"] * (len(htmls) - len(urls))
    records_df = round_trip(spark, tmp_path, range(len(htmls)), urls, htmls)
    payloads = [(html or "").encode() for html in htmls]
    expected = []
    for page_id, payload in enumerate(payloads):
        first_page_id = payloads.index(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        type_and_reference = (
            ("response", None)
            if first_page_id == page_id
            else ("revisit", first_page_id)
        )
        expected.append((page_id, len(payload), digest.decode(), *type_and_reference))
    summary_df = warc.summarise_records(records_df)
    assert collect_sorted(summary_df, *summary_df.columns) == expected
    assert sum(collect_sorted(records_df, "length(payload)")) == sum(
        map(len, set(payloads))
    )


def test_small_payloads_and_duplicate_rows_are_written_in_full(spark, tmp_path):
    page_ids = [1, 1, 2, None, 3, 4]
    htmls = ["long"] * 4 + ["abc"] * 2
    records_df = round_trip(
        spark, tmp_path, page_ids, [None] * 6, htmls, min_revisit_bytes=4
    )
    summary_df = warc.summarise_records(records_df)
    expected = [(None, 1), (1, None), (1, None), (2, 1), (3, None), (4, None)]
    assert collect_sorted(summary_df, "page_id", "refers_to") == expected


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.summarise_records(round_trip(spark, tmp_path, [], [], [])).isEmpty()


@pytest.mark.parametrize("length", ["", "-1", "9" * 15])
def test_invalid_content_length_raises_malformed_record(length):
    stream = io.BytesIO(f"WARC/1.1\r\nContent-Length: {length}\r\n\r\nx".encode())
    with pytest.raises(warc.MalformedRecord):
        list(warc.parse_records(stream))
