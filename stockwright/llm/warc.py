"""Writer and splittable reader for WARC 1.1 archives with one gzip member per record.

The reader assigns each task a byte range. The task scans it for the gzip magic bytes and accepts a
candidate only if it decompresses to WARC records. It reads every member that starts in its range,
even one that ends beyond it. Tasks open files with PyArrow, so paths need a scheme supported by
both PyArrow and Spark, such as ``file``, ``hdfs``, ``s3a`` or ``gs``.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    conv,
    explode,
    length,
    lit,
    lpad,
    sequence,
    sha1,
    struct,
    substring,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.llm import warc_members
from stockwright.llm.rows import encode_utf8
from stockwright.operators.joins import join_lookup
from stockwright.sources import storage

RECORD_SCHEMA = """
    path string, offset long, record_type string, record_id string, refers_to string, url string,
    headers map<string, string>, http_head string, payload binary, error string"""
PAGE_ID_HEADER = "warc-page-id"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BATCH_BYTES = 8 * 2**20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to the empty ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id (then the largest URL) is written as a response and the others as revisits of it. Exact
    duplicates of that row are also responses. Null HTML becomes an empty payload, the header for a
    null id or URL is omitted, and spaces and control characters in a URL are percent-encoded.

    Returns the ``path`` and ``records`` count of each file written; empty input writes no files.
    Each task writes a hidden temporary file and renames it on completion, so failed or retried
    tasks leave no duplicates visible to readers.
    """
    spark = pages.sparkSession
    if storage.list_child_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir = storage.make_folder(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    page = struct("page_id", "url").alias("page")
    payloads = pages.select(page, encode_utf8("html").alias("payload"))
    payloads = payloads.withColumn("digest", unhex(sha1("payload")))
    digest_groups = payloads.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = digest_groups.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    originals = storage.store(originals.filter(col("copies") > 1).drop("copies"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(warc_date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        if (first_record := next(records, None)) is None:
            return
        task_context = TaskContext.get()
        file_name = f"part-{task_context.partitionId():05d}.warc.gz"
        file_system, directory = _resolve_path(output_dir)
        temp_path = f"{directory}/.{file_name}.{task_context.taskAttemptId()}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for count, record in enumerate(chain([first_record], records), 1):
                file.write(gzip.compress(record, compresslevel=6, mtime=0))
        file_system.move(temp_path, f"{directory}/{file_name}")
        yield pa.record_batch(
            {"path": [f"{output_dir}/{file_name}"], "records": [count]}
        )

    joined_df = join_lookup(payloads, originals, ["digest"], "left")
    return storage.store(
        joined_df.mapInArrow(write_partition, "path string, records long")
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` as ``RECORD_SCHEMA`` rows, one task per byte range.

    ``split_bytes`` defaults to ``spark.sql.files.maxPartitionBytes`` and does not affect the rows
    returned. ``offset`` is the start of the record's gzip member. ``headers`` has lowercase keys.
    The block of an HTTP record is split into ``http_head`` and ``payload``, which is not decoded.
    Each corrupt byte range produces one row with an ``error``, and reading resumes after it.
    """
    split_bytes = (
        split_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    files = (
        reader.option("recursiveFileLookup", "true").load(path).select("path", "length")
    )
    start_offsets = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.filter(col("length") > 0).select(
        "path", explode(start_offsets).alias("start")
    )
    splits = storage.store(splits)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_range(
                split["path"], split["start"], split["start"] + split_bytes
            ):
                rows.append(row)
                buffered_bytes += len(row.get("payload", b"")) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, **response_columns: Column) -> DataFrame:
    """Return responses and revisits with ``response_columns`` evaluated on the original response.

    The values are null if a revisit's response is missing from ``records``. Payloads are dropped;
    include ``payload`` in ``response_columns`` only if needed, because it would be shuffled.
    """
    is_response = col("record_type") == "response"
    response_struct = struct(
        *(column.alias(name) for name, column in response_columns.items())
    )
    captures = records.filter(is_response | (col("record_type") == "revisit"))
    captures = captures.withColumn("own", when(is_response, response_struct))
    captures = storage.store(captures.drop("payload"))
    referenced_ids = storage.store(
        captures.select(col("refers_to").alias("record_id")).distinct()
    )
    targets = join_lookup(
        captures.filter(is_response), referenced_ids, ["record_id"], "left_semi"
    )
    targets = targets.groupBy(col("record_id").alias("refers_to"))
    targets = storage.store(targets.agg(any_value("own").alias("referred")))
    resolved_columns = {
        name: coalesce("own", "referred")[name] for name in response_columns
    }
    joined_df = join_lookup(captures, targets, ["refers_to"], "left")
    return joined_df.withColumns(resolved_columns).drop("own", "referred")


def base32_sha1(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used by WARC. Every ten hex digits map to eight characters."""
    hex_digest = sha1(payload)
    parts = (
        conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
    )
    return translate(
        concat(*(lpad(part, 8, "0") for part in parts)), _BASE32_HEX, _BASE32
    )


def _serialize_record(
    warc_date: str, digest: bytes, page: dict, payload: bytes, original: dict | None
) -> bytes:
    is_revisit = original not in (None, page)
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    block = http_head.encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, digest, warc_date)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original)
        headers["WARC-Refers-To-Date"] = warc_date
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page: dict, digest: bytes, warc_date: str) -> str:
    """Build a deterministic id so that a revisit can reference a response written by another task."""
    name = repr((page["page_id"], page["url"], digest, warc_date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str | None:
    return page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
    )


def _read_range(path: str, start: int, end: int) -> Iterator[dict]:
    file_system, file_path = _resolve_path(path)
    with file_system.open_input_file(file_path) as file:
        for member in warc_members.iter_members_in_range(file, start, end):
            source_fields = {"path": path, "offset": member.start}
            if not member.records:
                yield source_fields | {
                    "error": f"{member.end - member.start} damaged bytes"
                }
            for headers, block in member.records:
                yield source_fields | _extract_record_fields(headers, block)


def _extract_record_fields(headers: dict[str, str], block: bytes) -> dict:
    http_head = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        head, block = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][:2]
        http_head = head.decode("latin-1")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_head": http_head,
        "payload": block,
    }


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
