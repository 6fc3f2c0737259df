"""Tests for WARC archive round trips, including payloads that look like WARC records."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from meterlake.llm import queries, warc
from meterlake.llm.warc_format import encode_record
from tests.llm.corpus import (
    to_multiset,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import make_df

# Synthetic records to embed in payloads. They form a valid WARC record sequence on their own.
DECOY_HEADERS = {"WARC-Type": "response", "WARC-Page-ID": 666}
DECOY_RECORDS = b"".join(
    encode_record(DECOY_HEADERS, random_text(n, 20).encode(), None) for n in range(30)
)


def make_pages_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, rows, page_id="bigint", url="string", html="string")
    ).coalesce(2)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_rows(rows, min_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (
                row[0]
                for row in rows
                if (row[2] or "") == (html or "") and row[0] is not None
            ),
            default=None,
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_bytes
        yield page_id, len(payload), digest(payload), (
            "revisit" if is_revisit else "response"
        ), (canonical_id if is_revisit else None)


@pytest.mark.parametrize("gzip_level, min_bytes", [(None, 0), (1, 5)])
def test_round_trip_across_many_splits(spark, tmp_path, gzip_level, min_bytes):
    rows = [
        *((n, f"http://example.org/{n}", random_text(n % 25, 40)) for n in range(40)),
        (50, "http://example.org/archive", DECOY_RECORDS.decode()),
        (
            51,
            "http://example.org/\r\nWARC-Type: é",
            DECOY_RECORDS.decode().removesuffix("\r\n\r\n"),
        ),
        (52, None, None),
        (53, "", ""),
        (54, "http://example.org/" + "long" * 5000, random_text("long", 20_000)),
        *[(55, "http://example.org/twice", "twice")] * 2,
        (None, None, "twice"),
        (None, None, "no id"),
    ]
    archive_dir = str(tmp_path / "web archives")
    written_files_df = warc.write_archives(
        make_pages_df(spark, rows),
        archive_dir,
        None,
        min_bytes,
        gzip_level,
        file_bytes=15_000,
    )
    assert sum(file.records for file in written_files_df.collect()) == len(rows)

    records_df = warc.read_archives(spark, archive_dir, split_bytes=1500)
    resolved_df = warc.resolve_revisits(records_df)
    assert to_multiset(
        resolved_df.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    ) == to_multiset(expected_rows(rows, min_bytes))
    records_by_id = {row.page_id: row for row in records_df.collect()}
    assert (
        records_by_id[50].payload == DECOY_RECORDS and records_by_id[0].payload == b""
    )
    assert (records_by_id[51].url, records_by_id[52].url) == (
        "http://example.org/%0D%0AWARC-Type:%20%C3%A9",
        None,
    )


def test_gzip_members_nested_in_uncompressed_member_are_not_read_as_records(
    spark, tmp_path
):
    inner_members = b"".join(
        encode_record(DECOY_HEADERS, random_text(n, 20).encode(), 6) for n in range(30)
    )
    outer_members = [
        encode_record({"WARC-Type": "resource", "WARC-Page-ID": n}, inner_members, 0)
        for n in range(3)
    ]
    assert inner_members in outer_members[0]
    (tmp_path / "nested.warc.gz").write_bytes(b"".join(outer_members))
    records_df = warc.read_archives(spark, str(tmp_path), split_bytes=3000)
    assert to_multiset(records_df.select("page_id", "payload")) == to_multiset(
        (n, inner_members) for n in range(3)
    )


def test_output_conforms_to_warc_spec(spark, tmp_path):
    pages_df = make_pages_df(spark, [(1, "http://example.org/", "<p>é</p>")])
    warc.write_archives(
        pages_df, str(tmp_path / "out"), datetime(2025, 1, 2, tzinfo=UTC)
    )
    (path,) = (tmp_path / "out").glob("*.warc.gz")
    header, _, body = gzip.decompress(path.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, fields["WARC-Type"], fields["WARC-Date"]) == (
        "WARC/1.1",
        "response",
        "2025-01-02T00:00:00Z",
    )
    assert (
        body.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())
        and int(fields["Content-Length"]) == len(body) - 4
    )


def test_reading_truncated_archive_raises(spark, tmp_path):
    # Deliberately truncate the last record.
    (tmp_path / "cut.warc").write_bytes(DECOY_RECORDS[:-10])
    with pytest.raises(Exception, match="no whole WARC record at offset"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        warc.write_archives(make_pages_df(spark, []), str(tmp_path / "out")).collect()
        == []
    )
    assert (
        warc.resolve_revisits(
            warc.read_archives(spark, str(tmp_path / "out"))
        ).collect()
        == []
    )


def test_warc_round_trip_query_on_sample_data(spark, medium_extract):
    assert to_multiset(queries.warc_round_trip(spark, medium_extract)) == to_multiset(
        expected_rows(read_sample_rows(medium_extract, "pages"))
    )
