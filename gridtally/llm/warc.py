"""Write web pages as WARC archives, and read archives back into DataFrames.

A large record is stored as a first segment plus continuation records, which may span multiple
files. The reader groups segments by origin ID, sorts them by segment number, verifies the total
length, and then decodes the HTTP chunked transfer encoding. Only segmented records are shuffled.
"""

import gzip
import io
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from gridtally.llm import warc_format
from gridtally.llm.batches import batch_by_size, split_text_batches
from gridtally.llm.frames import (
    join_decisions,
    limit_batch_bytes,
    text_key,
    text_or_empty,
)
from gridtally.llm.warc_format import (
    CorruptRecordError,
    HeaderFields,
    payload_digest,
    parse_int_field,
)
from gridtally.operators.joins import attach
from gridtally.storage import (
    list_file_names,
    materialize,
    resolve_arrow_filesystem,
    rename,
)

STATUS_OK = "ok"

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "n_segments": pa.int32(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "status": pa.string(),
        "file": pa.string(),
    }
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "file": pa.string(),
    }
)
_BATCH_BYTES = 1 << 22
_PLACEHOLDER_URL = "about:invalid"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
# The standard WARC profile URI for revisit records with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _build_page_records(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield the serialized record for a page, segmented if its block exceeds `segment_bytes`."""
    digest = payload_digest(page["text"])
    origin_id = _record_id(page["page_id"], digest)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or _PLACEHOLDER_URL, safe=string.punctuation
        ),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": origin_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    block = _HTTP_HEADER
    if page["first_id"] is None:
        block += warc_format.encode_chunked(page["text"], chunk_bytes)
    else:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["first_id"], digest)

    for segment_number, start in enumerate(range(0, len(block), segment_bytes), 1):
        end = start + segment_bytes
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(origin_id, segment_number),
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
            }
        fields["WARC-Segment-Number"] = (
            segment_number if len(block) > segment_bytes else None
        )
        yield warc_format.serialize_record(fields | common_fields, block[start:end])


def _gzip_for_text_writer(record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the trailing zero byte.

    The text writer restores that byte as its line separator. A gzip member ends with the high byte
    of its uncompressed size; if that is nonzero, an empty member is appended first.
    """
    compressor = zlib.compressobj(1, wbits=31)
    member = compressor.compress(record) + compressor.flush()
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Find pages with duplicate payloads, with the original (smallest) `page_id` as `first_id`."""
    digests = materialize(
        pages.where(octet_length("text") >= min_revisit_bytes).select(
            "page_id",
            text_key().alias("text_key"),
            unhex(sha2("text", 256)).alias("digest"),
        ),
        "payload-digests",
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    )
    return (
        attach(digests, originals.where("copies > 1"), ["digest"])
        .where("NOT page_id <=> first_id")
        .select("page_id", "text_key", "first_id")
        .distinct()
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = 1 << 14,
    chunk_bytes: int = 1 << 12,
    records_per_file: int = 30_000,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write a WARC record per row (`page_id`, `url`, `html`) to `output_dir`, which must not exist.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is written as
    a response and the others as revisits. Blocks larger than `segment_bytes` are segmented, so a
    file holds at most `records_per_file` blocks of that size, regardless of page length. Each
    record is a separate gzip member. Spark commits the files, so failed or retried tasks leave no
    partial or duplicate output.

    Null `html` is written as an empty payload. Spaces, control characters and non-ASCII characters
    in a URL are percent-encoded, and a null or empty URL reads back as null. Null IDs sort last.
    Rows with the same ID and payload produce the same record, written once per row. Other columns
    are ignored, and an empty DataFrame produces a directory with no records.
    """
    spark = pages.sparkSession
    limit_batch_bytes(spark)
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("text"),
    )
    warc_date = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            lines = [
                _gzip_for_text_writer(record)
                for page in batch.to_pylist()
                for record in _build_page_records(
                    page, warc_date, segment_bytes, chunk_bytes
                )
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    join_keys = {"page_id": col("page_id"), "text_key": text_key()}
    (
        join_decisions(
            pages, _find_revisits(pages, min_revisit_bytes), join_keys, "left"
        )
        .select("page_id", "url", "first_id", col("text").cast("binary"))
        .mapInArrow(serialize_pages, "line binary")
        .select(col("line").cast("string"))
        .write.option("maxRecordsPerFile", records_per_file)
        .text(output_dir, compression="none", lineSep="\0")
    )
    for name in list_file_names(spark, output_dir, [""])[""]:
        if name.startswith("part-"):
            rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def _build_row(
    fields: HeaderFields, file: str, status: str, n_segments: int = 1
) -> dict:
    url = fields.get("warc-target-uri")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": parse_int_field(fields, "page-id"),
        "url": None if url == _PLACEHOLDER_URL else url,
        "refers_to_record": fields.get("warc-refers-to"),
        "n_segments": n_segments,
        "status": status,
        "file": file,
    }


def _decode_record(
    fields: HeaderFields, block: bytes, file: str, n_segments: int = 1
) -> dict:
    """Decode a record with a complete block into a row, verifying its payload digest."""
    row = _build_row(fields, file, STATUS_OK, n_segments)
    if row["record_type"] == "revisit":
        return row
    try:
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        payload = warc_format.extract_http_payload(block) if is_http else block
    except CorruptRecordError as error:
        return row | {"status": str(error)}
    digest = payload_digest(payload)
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        row["status"] = "digest_mismatch"
    return row | {"payload": payload, "payload_digest": digest}


def _reassemble_segments(segments: list[dict]) -> Iterator[dict]:
    """Reassemble the sorted segments of one origin, yielding a row per copy of the first segment.

    If the first segment is missing, yields a single error row for the orphaned continuations.
    """
    blocks = {segment["number"]: segment["block"] for segment in segments}
    total_length = parse_int_field(
        dict(segments[-1]["fields"]), "warc-segment-total-length"
    )
    error_status = None
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        error_status = "missing_segment"
    elif any(segment["block"] != blocks[segment["number"]] for segment in segments):
        error_status = "conflicting_segments"
    elif total_length != sum(map(len, blocks.values())):
        error_status = "length_mismatch"

    placeholder = {
        "fields": {"warc-record-id": segments[0]["origin"]},
        "file": segments[0]["file"],
    }
    for first in [segment for segment in segments if segment["number"] == 1] or [
        placeholder
    ]:
        fields = dict(first["fields"])
        if error_status:
            yield _build_row(fields, first["file"], error_status, len(blocks))
        else:
            yield _decode_record(
                fields, b"".join(blocks.values()), first["file"], len(blocks)
            )


def _read_unsegmented_records(file: str, stream: io.BufferedReader) -> Iterator[dict]:
    try:
        for fields, block in warc_format.read_records(stream):
            if "warc-segment-number" not in fields:
                yield _decode_record(fields, block, file)
    except CorruptRecordError as error:
        yield _build_row({}, file, str(error), n_segments=0)


def _segments(file: str, stream: io.BufferedReader) -> Iterator[dict]:
    # Corrupt files are reported by `_read_unsegmented_records`.
    with suppress(CorruptRecordError):
        for fields, block in warc_format.read_records(stream):
            if "warc-segment-number" in fields:
                yield {
                    "origin": fields.get(
                        "warc-segment-origin-id", fields.get("warc-record-id")
                    ),
                    "number": parse_int_field(fields, "warc-segment-number"),
                    "fields": fields,
                    "block": block,
                    "file": file,
                }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def estimate_row_bytes(row: dict) -> int:
        return 500 + len(row.get("block") or row.get("payload") or b"")

    for batch_rows in batch_by_size(rows, _BATCH_BYTES, estimate_row_bytes):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _scan(rows_of, schema: pa.Schema, open_large, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            source = (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else open_large(path)
            )
            with io.BufferedReader(source) as stream:
                is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
                decompressed = (
                    io.BufferedReader(gzip.GzipFile(fileobj=stream))
                    if is_gzip
                    else stream
                )
                yield from _to_record_batches(rows_of(path, decompressed), schema)


def _reassemble_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        segment.as_py() for batch in batches for segment in batch.to_struct_array()
    )
    by_origin = groupby(segments, lambda segment: segment["origin"])
    return _to_record_batches(
        (row for _, group in by_origin for row in _reassemble_segments(list(group))),
        _RECORD_SCHEMA,
    )


def _load_archive_files(spark: SparkSession, input_dir: str, max_loaded_bytes: int):
    """Return a DataFrame of file `path` and `content`, and a function that opens large files.

    Files over `max_loaded_bytes` have null `content`. The function is None if there are none.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    small_files = files.where(col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    large_files = files.where(col("length") > max_loaded_bytes).select("path")
    if large_files.isEmpty():
        return small_files, None
    filesystem, _ = resolve_arrow_filesystem(spark, input_dir)
    has_buckets = filesystem.type_name in ("s3", "gcs")

    def open_large(path: str) -> pa.NativeFile:
        authority, uri_path = re.fullmatch(
            r"(?s)[^:]+:(?://([^/]*))?(.*)", path
        ).groups()
        return filesystem.open_input_file(
            authority + uri_path if has_buckets else uri_path
        )

    return small_files.unionByName(large_files, allowMissingColumns=True), open_large


def read_archives(
    spark: SparkSession, input_dir: str, max_loaded_bytes: int = 1 << 26
) -> DataFrame:
    """Read the plain or gzipped WARC files under `input_dir` into one row per logical record.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `refers_to_record`, `n_segments`,
    `payload`, `payload_digest` (computed from the payload), `status` and `file`. Revisits have no
    payload; see `resolve_revisits`. Spark loads files up to `max_loaded_bytes`, and larger ones
    are streamed, so a task holds at most that many bytes plus one record in memory.

    Corrupt data never fails the job. `status` is ``ok`` or the record's error code:
    ``missing_segment``, ``conflicting_segments``, ``length_mismatch``, ``bad_http_head``,
    ``bad_chunking`` or ``digest_mismatch``. A truncated or corrupt file yields the records before
    the error, plus a row with ``truncated``, ``bad_record_head`` or ``bad_compression``. Duplicate
    records are preserved, but duplicate continuation segments are used only once.
    """
    limit_batch_bytes(spark)
    files, open_large = _load_archive_files(spark, input_dir, max_loaded_bytes)

    def scan(rows_of, schema: pa.Schema) -> DataFrame:
        reader = partial(_scan, rows_of, schema, open_large)
        return files.mapInArrow(reader, from_arrow_schema(schema))

    reassembled = (
        scan(_segments, _SEGMENT_SCHEMA)
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
        .mapInArrow(_reassemble_batches, from_arrow_schema(_RECORD_SCHEMA))
    )
    return scan(_read_unsegmented_records, _RECORD_SCHEMA).union(reassembled)


def resolve_revisits(records: DataFrame, inherited_cols: list[str]) -> DataFrame:
    """Fill `inherited_cols` of each revisit from the response it refers to.

    The response's `page_id` is added as `refers_to`. All of these are null if the response is not
    in `records`. The input is materialized first, so drop unneeded columns before calling this.
    """
    records = materialize(records, "archive-records")
    responses = (
        records.where("record_type = 'response' AND record_id IS NOT NULL")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.max(struct("page_id", *inherited_cols)).alias("response"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = (
        attach(records.where(is_revisit), responses, ["refers_to_record"], "left")
        .withColumns({name: col("response")[name] for name in inherited_cols})
        .select(*records.columns, col("response.page_id").alias("refers_to"))
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
