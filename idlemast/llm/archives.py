"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

The first pass lists every capture with its payload digest. Spark selects one original per digest and collects the
duplicate captures for each file. The second pass rewrites each file. Payloads are never shuffled, and each task holds
one record in memory at a time. Tasks open files through PyArrow, so the directories must be on a file system that
both PyArrow and Spark can access, such as HDFS, S3 or a shared mount.
"""

import gzip
import io
import posixpath
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from idlemast.llm.archive_formats import (
    ArchiveError,
    ArcRecord,
    digest,
    read_arc_records,
    read_warc_records,
    split_http,
    build_warc_record,
)
from idlemast.operators.keyed import join_summary
from idlemast.sources.folders import exists
from idlemast.workspace import materialize

_BATCH_BYTES = 4 * 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CORRUPT_ARCHIVE_ERRORS = (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error)

_CAPTURE_SCHEMA = """
    path string, number bigint, record_id string, url string, date string, http_headers string,
    payload_digest string, payload_bytes bigint
"""
_MANIFEST_SCHEMA = (
    "arc_file string, warc_file string, records bigint, revisits bigint, damage string"
)
_WARC_RECORD_SCHEMA = """
    warc_file string, record_type string, record_id string, url string, captured_at timestamp, content_type string,
    payload_digest string, refers_to string, http_headers string, payload binary
"""


def convert_arc_to_warc(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    min_revisit_bytes: int = 0,
    precedence: Column | str = "date",
    compression_level: int = 1,
) -> DataFrame:
    """Convert every plain or gzipped ARC file in ``arc_dir`` to ``<name>.warc.gz`` in the new directory ``warc_dir``.

    Version blocks become ``warcinfo`` records, HTTP and DNS captures become ``response`` records, and anything else
    becomes a ``resource``. Record IDs are derived from the file name and the record, so they are stable across reruns.
    HTTP responses with identical payloads of at least ``min_revisit_bytes`` (including empty payloads) are
    deduplicated: one is kept as the original and the rest become ``revisit`` records that refer to it. The original
    is the first when ordered by ``precedence``, an expression over ``url``, ``date`` and ``http_headers``, with nulls
    last and ties broken by file order.

    Returns the manifest, also written to ``_manifest``, with one row per file: ``arc_file``, ``warc_file``,
    ``records``, ``revisits`` and ``damage``. A corrupt file is converted up to the first error, which is reported in
    ``damage``. Zero-byte files are skipped. Files are written atomically, so tasks are safe to retry.
    """
    warc_dir = str(warc_dir).rstrip("/")
    if exists(spark, warc_dir):
        raise FileExistsError(f"{warc_dir} exists already.")
    files = _files(spark, arc_dir, "*")
    captures = _flat_map_files(
        files, lambda file: _read_captures(file["path"]), _CAPTURE_SCHEMA
    )
    order_col = F.col(precedence) if isinstance(precedence, str) else precedence
    sort_key = F.struct(
        order_col.isNull().alias("unranked"),
        order_col.alias("rank"),
        "path",
        "number",
        "record_id",
        "url",
        "date",
    )
    candidates = materialize(
        captures.where(F.col("payload_bytes") >= min_revisit_bytes).select(
            "payload_digest", sort_key.alias("capture")
        )
    )
    originals = (
        candidates.groupBy("payload_digest")
        .agg(F.min("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    capture_locations = candidates.select(
        "payload_digest", "capture.path", "capture.number"
    )
    revisit = F.struct("number", "original.record_id", "original.url", "original.date")
    # Each file's revisit list is bounded by its record count. Sorting it keeps the repartition deterministic, so a
    # retried task assigns files to the same partitions as the failed attempt.
    revisits = (
        join_summary(
            capture_locations,
            originals,
            "payload_digest",
            "copies",
            candidates.count(),
            F.xxhash64("path", "number"),
        )
        .where("path <> original.path OR number <> original.number")
        .groupBy("path")
        .agg(F.sort_array(F.collect_list(revisit)).alias("revisits"))
    )
    files_to_convert = files.join(revisits, "path", "left").repartition(
        max(files.count(), 1)
    )
    manifest = _flat_map_files(
        files_to_convert,
        lambda file: [_convert_arc_file(file, warc_dir, compression_level)],
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{warc_dir}/_manifest/files")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{warc_dir}/_manifest/files")


def read_warc(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in a directory. Raises on a malformed record or digest mismatch.

    Returns one row per record, with ``warc_file``, ``record_type``, ``record_id``, ``url``, ``captured_at``,
    ``content_type``, ``payload_digest``, ``refers_to``, ``http_headers`` and ``payload`` (empty for revisits).
    """
    return _flat_map_files(
        _files(spark, warc_dir, "*.{warc,warc.gz}"),
        lambda file: _read_warc_rows(file["path"]),
        _WARC_RECORD_SCHEMA,
    )


def _files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """List the matching file paths without reading their contents, balanced across partitions by file size."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(str(directory))
        .select("path")
    )


def _flat_map_files(
    files: DataFrame, process_file: Callable[[dict], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``process_file`` to each file and emit the resulting rows in size-limited Arrow batches."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in process_file(file)
        ):
            rows.append(row)
            buffered_bytes += sum(
                [len(value) for value in row if isinstance(value, (str, bytes))]
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return files.mapInArrow(process_partition, schema)


def _read_captures(path: str) -> Iterator[tuple]:
    """Yield an ARC file's HTTP captures. Stops silently at corrupt data, which the conversion pass reports."""
    with suppress(*_CORRUPT_ARCHIVE_ERRORS), _open(path) as stream:
        for record in read_arc_records(stream):
            headers, payload = split_http(record.block)
            if headers:
                identifiers = (
                    _make_record_id(path, record),
                    record.url,
                    _format_warc_date(record),
                )
                yield path, record.number, *identifiers, headers.decode(
                    "latin-1"
                ), digest(payload), len(payload)


def _convert_arc_file(file: dict, warc_dir: str, compression_level: int) -> tuple:
    """Convert one ARC file to WARC, with one gzip member per record, and return its manifest row."""
    path = file["path"]
    originals = {revisit["number"]: revisit for revisit in file["revisits"] or []}
    warc_file = f"{warc_dir}/{posixpath.basename(path)}.warc.gz"
    record_counts = Counter()
    error_message = None
    warcinfo_id = None
    with _open_atomic_output(warc_file) as output:
        try:
            with _open(path) as stream:
                for record in read_arc_records(stream):
                    fields, block = _to_warc_fields_and_block(
                        record, originals.get(record.number)
                    )
                    fields |= {
                        "WARC-Record-ID": _make_record_id(path, record),
                        "WARC-Date": _format_warc_date(record),
                    }
                    if fields["WARC-Type"] == "warcinfo":
                        warcinfo_id, fields["WARC-Filename"] = fields[
                            "WARC-Record-ID"
                        ], posixpath.basename(warc_file)
                    else:
                        fields["WARC-Warcinfo-ID"] = warcinfo_id
                    output.write(
                        zlib.compress(
                            build_warc_record(fields, block),
                            compression_level,
                            wbits=31,
                        )
                    )
                    record_counts[fields["WARC-Type"]] += 1
        except _CORRUPT_ARCHIVE_ERRORS as error:
            error_message = str(error)
    return (
        path,
        warc_file,
        record_counts.total(),
        record_counts["revisit"],
        error_message,
    )


def _to_warc_fields_and_block(
    record: ArcRecord, original: dict | None
) -> tuple[dict[str, str | None], bytes]:
    """Map an ARC record to its WARC header fields (record type and type-specific fields) and content block."""
    if record.url.startswith("filedesc:"):
        return {
            "WARC-Type": "warcinfo",
            "Content-Type": record.content_type,
        }, record.block
    headers, payload = split_http(record.block)
    declared_type = (
        record.content_type
        if "/" in record.content_type
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": (
            "response" if headers or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": (
            None if record.ip_address in ("-", "0.0.0.0") else record.ip_address
        ),
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": (
            "application/http; msgtype=response" if headers else declared_type
        ),
    }
    if original is None:
        return fields, record.block
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return fields | revisit_fields, headers


def _make_record_id(path: str, record: ArcRecord) -> str:
    record_key = f"{posixpath.basename(path)} {record.number} {record.captured_at.timestamp()} {record.url}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _format_warc_date(record: ArcRecord) -> str:
    return record.captured_at.isoformat().replace("+00:00", "Z")


def _read_warc_rows(path: str) -> Iterator[tuple]:
    try:
        with _open(path) as stream:
            for fields, block in read_warc_records(stream):
                content_type, date = fields.get("content-type"), fields.get("warc-date")
                is_http = (content_type or "").startswith("application/http")
                headers, payload = split_http(block) if is_http else (b"", block)
                yield (
                    path,
                    *map(
                        fields.get, ("warc-type", "warc-record-id", "warc-target-uri")
                    ),
                    datetime.fromisoformat(date) if date else None,
                    content_type,
                    *map(fields.get, ("warc-payload-digest", "warc-refers-to")),
                    headers.decode("latin-1"),
                    payload,
                )
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise ArchiveError(f"{path}: {error}") from error


@contextmanager
def _open(path: str) -> Iterator[io.BufferedIOBase]:
    """Open a file as a binary stream, decompressing it if it starts with the gzip magic bytes."""
    file_system, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_stream(fs_path, compression=None), 2**20
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )


@contextmanager
def _open_atomic_output(path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a hidden temporary file, and rename the file to ``path`` on success."""
    file_system, fs_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and a path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", path, re.DOTALL
    ).groups("")
    scheme = {"": "file", "s3a": "s3"}.get(scheme, scheme)
    return FileSystem.from_uri(
        f"{scheme}://{authority}{quote(posixpath.abspath(uri_path))}"
    )
