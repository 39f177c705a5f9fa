"""Make gzipped WARC archives seekable, and read their records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the
start. With one gzip member per record and an offset index, many tasks can read the same archive in
parallel, and filtering the index skips unneeded records.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    octet_length,
    sha1,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridclim.llm.tasks import Batches
from gridclim.llm.warc_writer import PAGE_ID_FIELD, sha1_to_base32
from gridclim.operators.salting import join_lookup
from gridclim.runtime import checkpoint, checkpoint_with_count
from gridclim.sources.files import HadoopFolder

INDEX_SUFFIX = ".index.jsonl"

_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "error": pa.string()}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_SPLIT_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_GZIP_WBITS = 31


class MalformedRecord(ValueError):
    """Raised when the next WARC record in a decompressed stream is invalid or truncated."""


@dataclass(frozen=True)
class Record:
    """A WARC record: its raw header, ``fields`` keyed by lower-case name, and content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header, if any. Transfer encodings are not decoded."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 3
) -> DataFrame:
    """Rewrite each ``*.gz`` archive in ``source`` into ``target``, one gzip member per record.

    Each archive is decompressed in a single streaming pass, so a task holds one record in memory at
    a time. File names and record bytes are preserved, and a JSON Lines sidecar index is added. Both
    files are committed by rename, the index last, so failed or retried tasks never expose partial
    output to readers.

    Runs eagerly and returns ``archive``, ``n_records`` and ``error``. For a corrupt archive, the
    complete records before the corruption are kept and ``error`` describes the failure. Empty and
    multi-member archives need no special handling.
    """
    source_uri = HadoopFolder(spark, source).uri
    target_uri = HadoopFolder(spark, target).uri
    if source_uri == target_uri:
        raise ValueError("the target folder must differ from the source folder")

    def rewrite_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["archive"].to_pylist()
            reports = [
                _rewrite_archive(source_uri, target_uri, name, level) for name in names
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    )
    names = files.select(substring_index("path", "/", -1).alias("archive"))
    return checkpoint(
        names.mapInArrow(rewrite_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: one row per record with its location, type, id and URL."""
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder)
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read ``archive``, ``offset``, ``fields`` and ``payload`` for each record in ``index``."""
    spark = index.sparkSession
    uri = HadoopFolder(spark, folder).uri

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in _fetch(
            uri, (entry for batch in batches for entry in batch.to_pylist())
        ):
            buffer.append(row)
            n_bytes += len(row["payload"]) + 1024
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)

    # Set the partition count explicitly: index rows are far smaller than the records they point to,
    # so Spark must not size the partitions from them.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("archive", "offset", "length")
        .repartition(n_partitions, "archive", floor(col("offset") / _SPLIT_BYTES))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def summarise_records(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Size and digest are computed from the payload that was read. Revisit records have no payload, so
    their size, digest and ``refers_to`` page id come from the referenced response, or are null if
    that response is missing.
    """
    fields = col("fields")
    page_id = fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id")
    size = octet_length("payload").cast("long")
    digest = sha1_to_base32(sha1("payload"))
    summaries = checkpoint(
        records.select(
            fields["warc-type"].alias("record_type"),
            fields["warc-record-id"].alias("record_id"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "target"
            ),
            struct(page_id, size.alias("size"), digest.alias("digest")).alias("own"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    targets = summaries.where(is_revisit).groupBy("target").count()
    responses = summaries.groupBy(col("record_id").alias("target")).agg(
        F.min("own").alias("original")
    )
    resolved = when(is_revisit, col("original")).otherwise(col("own"))
    originals = checkpoint_with_count(targets.join(responses, "target", "left"))
    return join_lookup(summaries, *originals, "target").select(
        "own.page_id",
        resolved["size"].alias("payload_bytes"),
        resolved["digest"].alias("payload_digest"),
        "record_type",
        when(is_revisit, col("original.page_id")).alias("refers_to"),
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a decompressed stream, delimiting blocks by ``Content-Length`` only."""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecord("expected a version line")
        header, fields, name = bytearray(line), {}, ""
        while (
            line := stream.readline(max(_MAX_HEADER_BYTES - len(header), 0))
        ).strip():
            header += line
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                fields[name] += f" {text.strip()}"
            else:
                raw_name, _, value = text.partition(":")
                name = raw_name.strip().lower()
                fields[name] = value.strip()
        if not line or not fields.get("content-length", "").isdecimal():
            raise MalformedRecord("header without an end or a length")
        yield Record(
            bytes(header + line),
            fields,
            _read_exact(stream, int(fields["content-length"])),
        )


def _read_exact(stream: BinaryIO, n_bytes: int) -> bytes:
    """Read exactly ``n_bytes``, in chunks so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while n_bytes:
        chunks.append(stream.read(min(n_bytes, _BATCH_BYTES)))
        if not chunks[-1]:
            raise MalformedRecord("block shorter than its length")
        n_bytes -= len(chunks[-1])
    return b"".join(chunks)


def _rewrite_archive(source_uri: str, target_uri: str, name: str, level: int) -> dict:
    source_fs, source_dir = _resolve_file_system(source_uri)
    target_fs, target_dir = _resolve_file_system(target_uri)
    target_fs.create_dir(target_dir)
    # Spark's readers skip file names that start with an underscore.
    temp_path = f"{target_dir}/_{uuid.uuid4().hex}"
    report = {"archive": name, "n_records": 0, "error": None}
    with (
        source_fs.open_input_stream(f"{source_dir}/{name}", None) as compressed,
        target_fs.open_output_stream(temp_path, None, _SPLIT_BYTES) as archive,
        target_fs.open_output_stream(
            temp_path + INDEX_SUFFIX, None, _SPLIT_BYTES
        ) as index,
    ):
        try:
            for record in parse_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                member = zlib.compress(
                    record.header + record.block + _BLANK_LINE, level, _GZIP_WBITS
                )
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_type": record.fields.get("warc-type"),
                    "record_id": record.fields.get("warc-record-id"),
                    "url": record.fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                report["n_records"] += 1
        except (MalformedRecord, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["error"] = str(error)
    for suffix in ("", INDEX_SUFFIX):
        target_fs.move(temp_path + suffix, f"{target_dir}/{name}{suffix}")
    return report


def _fetch(folder_uri: str, entries: Iterator[dict]) -> Iterator[dict]:
    fs, folder = _resolve_file_system(folder_uri)
    for name, archive_entries in groupby(entries, itemgetter("archive")):
        with fs.open_input_file(f"{folder}/{name}") as file:
            # Buffer reads so that adjacent records are fetched in a single storage request.
            archive = io.BufferedReader(file, _SPLIT_BYTES)
            for entry in archive_entries:
                archive.seek(entry["offset"])
                decompressed = zlib.decompress(
                    archive.read(entry["length"]), _GZIP_WBITS
                )
                record = next(parse_records(io.BytesIO(decompressed)))
                yield entry | {"fields": record.fields, "payload": record.payload}


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
