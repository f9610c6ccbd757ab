"""Write WARC archives, normalise their compression, and read records by offset.

An archive gzipped as a single stream is compact, but reading a record requires decompressing
everything before it. Normalisation decompresses the file once and rewrites it with one gzip member
per record, plus a JSON Lines index of the members. Spark can then filter and partition the index
instead of the archive, and each task reads only its assigned records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm import storage
from plateflow.llm.corpus import coalesce_empty
from plateflow.llm.workers import map_batches, map_partitions
from plateflow.operators.joins import broadcast_if_small, get_shuffle_partitions
from plateflow.sources import files
from plateflow.sources.scratch import stage, staged

_HEADER_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
_RECORD_SCHEMA = (
    "record_type string, headers map<string, string>, http_headers map<string, string>, "
    "payload binary"
)
_BATCH_BYTES = 4 << 20


class Record(NamedTuple):
    """A WARC record: raw header bytes (`head`), parsed header fields and content block."""

    head: bytes
    fields: dict[str, str]
    block: bytes


@staged
def write_archives(
    pages: DataFrame,
    out_dir: str | None = None,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 1,
) -> DataFrame:
    """Write one record per page to single-stream gzip WARC files and return each file's `path`.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the smallest page_id gets a response record and the other
    ids get revisit records that refer to it. A row with a null page_id is always a response,
    duplicate rows are all written, and a null url becomes about:blank. Other columns are ignored.
    Empty input produces no files.
    """
    folder = storage.resolve_output_folder(pages.sparkSession, out_dir, "archives")
    warc_date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce_empty("html").cast("binary")
    payloads = pages.select("page_id", "url", payload.alias("payload"))
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    by_digest = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    originals = stage(originals.filter(F.col("copies") > 1).drop("copies"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if (first_batch := next(batches, None)) is None:
            return
        path = storage.partition_file_path(folder, ".warc.gz")
        with (
            storage.create_file(path) as file,
            gzip.GzipFile("", "wb", level, file, 0) as stream,
        ):
            for batch in chain([first_batch], batches):
                stream.write(
                    b"".join(_record(warc_date, **page) for page in batch.to_pylist())
                )
        yield [[path]]

    with_originals = payloads.join(broadcast_if_small(originals), "digest", "left")
    return map_partitions(with_originals, write_partition, "path string")


def normalise_archives(
    archives: DataFrame, out_dir: str | None = None, level: int = 6
) -> str:
    """Rewrite the gzipped WARC file at each `path` with one gzip member per record, and index it.

    Returns the output folder. Records are copied byte for byte, one at a time, regardless of the
    input's member boundaries. Null and duplicate paths are skipped. A truncated or non-WARC file
    fails the job and leaves no partial output for that file.
    """
    folder = storage.resolve_output_folder(archives.sparkSession, out_dir, "archives")

    def normalise_batch(paths: pa.Array) -> list:
        return [[_normalise_file(path, folder, level) for path in paths.to_pylist()]]

    paths = (
        archives.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(archives), "path")
    )
    output_files = map_batches(paths.distinct(), normalise_batch, "file string")
    output_files.write.parquet(f"{folder}/_files")
    return folder


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's index: path, offset, length, record_type, record_id and url."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter="*.idx", mode="FAILFAST"
    )
    path = F.concat(F.lit(f"{files.qualify_path(spark, folder)}/"), "file")
    return reader.json(folder).withColumn("path", path).drop("file")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by `index`. Filter the index first to read a subset.

    Returns record_type, the WARC `headers` and `http_headers` keyed by lowercase name, and
    `payload`. For a record with no HTTP message, the payload is the entire content block.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows, buffered_bytes = [], 0
        for path, members in groupby(entries, itemgetter("path")):
            with storage.open_file(path) as file:
                for member in members:
                    content = gzip.decompress(
                        file.read_at(member["length"], member["offset"])
                    )
                    rows.append(
                        _split_record(next(_iter_records(io.BytesIO(content), path)))
                    )
                    if (
                        buffered_bytes := buffered_bytes + len(content)
                    ) >= _BATCH_BYTES:
                        yield zip(*rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows)

    # Index rows are tiny, so partition by the archive byte range they reference to balance reads.
    offset_bucket = F.floor(F.col("offset") / _BATCH_BYTES)
    entries = index.select("path", "offset", "length")
    entries = entries.repartition(get_shuffle_partitions(index), "path", offset_bucket)
    return map_partitions(
        entries.sortWithinPartitions("path", "offset"), read_partition, _RECORD_SCHEMA
    )


def _record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{page}/{digest}').urn}>"

    is_revisit = None not in (page_id, original) and page_id != original
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original)
        fields["Refers-To-Page-ID"] = original
    return _serialize_headers("WARC/1.1", fields) + block + _HEADER_TERMINATOR


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _normalise_file(source: str, folder: str, level: int) -> str:
    # Inputs from different folders may share a file name, so append a hash of the full path.
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    with (
        storage.create_file(f"{folder}/{name}.idx") as index,
        storage.create_file(f"{folder}/{name}") as archive,
        storage.open_file(source) as file,
        gzip.GzipFile(fileobj=file, mode="rb") as decompressed,
    ):
        for raw_headers, fields, block in _iter_records(decompressed, source):
            member = gzip.compress(
                raw_headers + block + _HEADER_TERMINATOR, level, mtime=0
            )
            entry = {
                "file": name,
                "offset": archive.tell(),
                "length": archive.write(member),
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
    return name


def _iter_records(stream: BinaryIO, path: str) -> Iterator[Record]:
    """Yield records framed by Content-Length, so block content is never parsed as a header."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a WARC record, found {line[:40]!r}")
        lines = [line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        raw_headers = b"".join(lines)
        fields = _parse_headers(raw_headers)
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError(f"{path}: a record is cut off or has no length")
        yield Record(raw_headers, fields, block)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, joining folded continuation lines."""
    fields, name = {}, ""
    for line in raw_headers.decode(errors="replace").split("\n")[1:]:
        if line.startswith((" ", "\t")) and name:
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            raw_name, _, value = line.partition(":")
            name = raw_name.strip().lower()
            fields[name] = value.strip()
    return fields


def _split_record(record: Record) -> tuple:
    raw_http_headers, payload = b"", record.block
    if record.fields.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = record.block.partition(_HEADER_TERMINATOR)
    return (
        record.fields.get("warc-type"),
        record.fields,
        _parse_headers(raw_http_headers),
        payload,
    )
