"""Tests for WARC round trips and recovery. The pages and corrupt records defined here are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import warc
from curbflow.llm.warc_records import READ_BYTES, serialize_record, recover_records
from curbflow.operators.joins import BROADCAST_LIMIT_SETTING
from curbflow.session import temporary_settings
from curbflow.sources.dataset import read_table
from tests.helpers import assert_rows
from tests.llm.helpers import generate_text, with_clashing_columns


def record(record_id, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return serialize_record(
        fields, generate_text(record_id, 20).encode() if block is None else block
    )


def recover_spans(content, **options):
    return list(recover_records(io.BytesIO(content), len(content), **options))


EDGE_CASE_PAGES = [
    (5, "http://example.com/é x\r\nWARC-Type: revisit", "<p>é😀</p>"),
    (3, "http://example.com/" + "a" * 50_000, "<p>é😀</p>"),
    (None, "http://example.com/unnumbered", "<p>é😀</p>"),
    (2, None, None),
    (2, None, None),
    (4, "", ""),
    (6, "http://example.com/nested", record(0).decode()),
    (7, "http://example.com/long", generate_text(7, 500_000)),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def expected_pages(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            row[0]
            for row in rows
            if (row[2] or "") == (html or "") and row[0] is not None
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


def test_all_pages_round_trip(spark, city):
    assert_rows(
        warc.archive_round_trip(spark, city),
        expected_pages(read_table(spark, city, "pages").collect()),
    )


@pytest.mark.parametrize(
    ("rows", "level"),
    [(EDGE_CASE_PAGES, 1), (EDGE_CASE_PAGES, None), ([], 1)],
    ids=["gzip", "plain", "empty"],
)
def test_edge_case_pages_round_trip(spark, tmp_path, rows, level):
    archive_dir = str(tmp_path / "crawl é 100%")
    with temporary_settings(spark, {} if level else {BROADCAST_LIMIT_SETTING: "0"}):
        assert warc.write_archives(
            make_pages_df(spark, rows), archive_dir, level=level
        ) == len(rows)
    spans = warc.scan_archives(spark, archive_dir)
    assert_rows(warc.describe_pages(spans), expected_pages(rows))

    records = spans.collect()
    payloads = {row.fields["warc-record-id"]: row.payload for row in records}
    resolved_payloads = [
        payloads[row.fields.get("warc-refers-to", row.fields["warc-record-id"])]
        for row in records
    ]
    assert sorted(resolved_payloads) == sorted(
        (html or "").encode() for _, _, html in rows
    )


def test_write_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "earlier.warc").touch()
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, []), str(tmp_path))


def test_corrupt_spans_are_quarantined_and_later_records_recovered(spark, tmp_path):
    (tmp_path / "in").mkdir()
    members = [gzip.compress(record(record_id)) for record_id in range(4)]
    (tmp_path / "in/a.warc.gz").write_bytes(
        members[0] + members[1][:-8] + bytes(8) + members[2] + members[3][:30]
    )
    (tmp_path / "in/b.warc").write_bytes(
        b"junk" + record(4, b"abc").replace(b"\nabc", b"\nabd") + record(5)
    )
    (tmp_path / "in/empty.warc").touch()
    records, corrupt_spans = warc.salvage_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert_rows(
        records.select("payload"),
        [(generate_text(record_id, 20).encode(),) for record_id in (0, 2, 5)],
    )
    assert_rows(
        corrupt_spans.drop("archive"),
        [
            (len(members[0]), len(members[1]), "bad_gzip"),
            (sum(map(len, members[:3])), 30, "truncated"),
            (0, 4 + len(record(4, b"abc")), "no_version_line"),
        ],
    )


@settings(max_examples=500, deadline=None)
@given(
    st.booleans(),
    st.integers(0, 3),
    st.integers(1, 200),
    st.integers(0, 400),
    st.binary(max_size=20),
)
def test_corruption_affects_only_one_record_and_spans_cover_all_bytes(
    compressed, corrupt_id, start, length, junk
):
    parts = [
        gzip.compress(record(record_id)) if compressed else record(record_id)
        for record_id in range(4)
    ]
    parts[corrupt_id] = (
        parts[corrupt_id][:start] + junk + parts[corrupt_id][start + length :]
    )
    spans = recover_spans(content := b"".join(parts))
    assert {
        generate_text(record_id, 20).encode()
        for record_id in range(4)
        if record_id != corrupt_id
    } <= {span.payload for span in spans}
    assert [span.offset for span in spans] + [len(content)] == [0] + [
        span.offset + span.length for span in spans
    ]


@pytest.mark.parametrize("junk", range(READ_BYTES - 12, READ_BYTES + 3))
def test_finds_version_line_across_read_boundary(junk):
    assert [
        (span.offset, span.fault) for span in recover_spans(bytes(junk) + record(1))
    ] == [
        (0, "no_version_line"),
        (junk, None),
    ]


def test_handles_wrong_content_length_and_oversized_or_multi_record_gzip_members():
    bad_length_record = record(1, b"abc").replace(
        b"Content-Length: 3", b"Content-Length: 9"
    )
    assert [span.fault for span in recover_spans(bad_length_record + record(2))] == [
        "wrong_length",
        None,
    ]
    oversized_member = gzip.compress(record(1, bytes(10**6)))
    assert [
        span.fault
        for span in recover_spans(oversized_member + record(2), max_bytes=1000)
    ] == ["too_large", None]
    assert [
        span.fault for span in recover_spans(gzip.compress(record(1) + record(2)))
    ] == [None, None]
