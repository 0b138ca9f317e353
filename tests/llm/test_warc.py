import base64
import gzip
import hashlib
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridtally.llm import warc, warc_format
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS

PAGE_SCHEMA = "page_id long, url string, html string"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"4;note=x\r\nWiki\r\n6\r\n\r\npedi\r\n1\r\na\r\n0\r\nTrailer: yes\r\n\r\n"
)


def make_segment_record(origin_id, segment_number, block, total_length=None):
    """Serialize a WARC segment record manually, so tests can create deliberately corrupt ones."""
    fields = "WARC-Type: response\r\nContent-Type: application/http\r\nWARC-Record-ID:"
    if segment_number > 1:
        fields = "WARC-Type: continuation\r\nWARC-Segment-Origin-ID:\r\n"
    total_length = (
        f"WARC-Segment-Total-Length: {total_length}\r\n" if total_length else ""
    )
    header = f"WARC/1.0\r\n{fields} {origin_id}\r\nWARC-Segment-Number: {segment_number}\r\n{total_length}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@given(st.binary(), st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        warc_format.extract_http_payload(
            CHUNKED_HEADERS + warc_format.encode_chunked(payload, chunk_size)
        )
        == payload
    )


def test_segmented_pages_round_trip_across_multiple_files(spark, table, tmp_path):
    fake_record_boundary = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [
        *EDGE_CASE_ROWS,
        (1, fake_record_boundary),
        (3, "é" * 4_000),
        (2, "é" * 4_000),
        (4, "é" * 4_000),
    ]
    pages = table(
        PAGE_SCHEMA,
        [(page_id, "http://a.test/ b\r\nX: é", html) for page_id, html in rows],
    )
    archive_dir = tmp_path / "with space"
    warc.write_archives(
        pages, str(archive_dir), 3_000, chunk_bytes=333, records_per_file=7
    )

    expected = []
    for page_id, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        ]
        canonical_id = min(matching_ids, default=None)
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                payload,
                digest,
                *type_and_reference,
                "http://a.test/%20b%0D%0AX:%20%C3%A9",
            )
        )
    inherited_columns = ["payload", "payload_digest"]
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, str(archive_dir)), inherited_columns
    )
    columns = ["page_id", *inherited_columns, "record_type", "refers_to", "url"]
    assert_same_rows(records_df.select(columns), expected)
    assert (
        records_df.filter("status != 'ok'").isEmpty()
        and not records_df.filter("n_segments > 100").isEmpty()
    )

    files = list(archive_dir.glob("*.warc.gz"))
    assert len(files) > 10
    for file in files:
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            assert (
                decompressor.decompress(remaining).startswith(b"WARC/1.1\r\n")
                and decompressor.eof
            )
            remaining = decompressor.unused_data


def test_small_payloads_are_not_deduplicated_and_null_urls_are_preserved(
    spark, table, tmp_path
):
    pages = table(
        PAGE_SCHEMA, [(page_id, None, html) for page_id, html in enumerate("aaéé")]
    )
    warc.write_archives(pages, str(tmp_path / "out"), min_revisit_bytes=2)
    records_df = (
        warc.read_archives(spark, str(tmp_path)).filter("url IS NULL").sort("page_id")
    )
    assert [row.record_type for row in records_df.collect()] == ["response"] * 3 + [
        "revisit"
    ]


@pytest.mark.parametrize("max_loaded_bytes", [0, 1 << 20], ids=["streamed", "loaded"])
def test_segments_are_reassembled_in_order_and_validated(
    spark, tmp_path, max_loaded_bytes
):
    block1 = CHUNKED_RESPONSE[:30]
    block2 = CHUNKED_RESPONSE[30:60]
    block3 = CHUNKED_RESPONSE[60:]
    total_length = len(CHUNKED_RESPONSE)
    continuations = [
        make_segment_record("sound", 3, block3, total_length),
        make_segment_record("sound", 2, block2),
        make_segment_record("gap", 3, block3, total_length),
        make_segment_record("short", 2, block2, total_length),
        make_segment_record("torn", 2, block2, 60),
        make_segment_record("orphan", 2, block2 + block3, total_length),
        make_segment_record("rivals", 2, block2 + block3, total_length),
        make_segment_record("rivals", 2, block3 + block2, total_length),
    ]
    first_segments = [
        make_segment_record(name, 1, block1)
        for name in "sound gap short torn rivals endless".split()
    ]
    bad_digest_headers = {
        "WARC-Record-ID": "altered",
        "WARC-Payload-Digest": "sha1:" + "A" * 32,
    }
    archive_dir = tmp_path / "a b%20c"
    archive_dir.mkdir()
    (archive_dir / "a.warc").write_bytes(
        b"".join(continuations) + warc_format.serialize_record(bad_digest_headers, b"x")
    )
    (archive_dir / "b.warc.gz").write_bytes(
        gzip.compress(b"".join([*first_segments, continuations[1]]))
    )
    (archive_dir / "c.warc").write_bytes(make_segment_record("cut", 1, block1)[:-10])

    records_df = warc.read_archives(spark, str(archive_dir), max_loaded_bytes)
    assert_same_rows(
        records_df.select("record_id", "status", "payload"),
        [
            ("sound", "ok", b"Wiki\r\npedia"),
            *[(name, "missing_segment", None) for name in ("gap", "orphan", "endless")],
            ("short", "length_mismatch", None),
            ("torn", "bad_chunking", None),
            ("rivals", "conflicting_segments", None),
            ("altered", "digest_mismatch", b"x"),
            (None, "truncated", None),
        ],
    )


def test_empty_input_writes_empty_archive(spark, table, tmp_path):
    warc.write_archives(table(PAGE_SCHEMA, []), str(tmp_path / "out"))
    assert warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)), []).isEmpty()
