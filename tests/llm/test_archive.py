from __future__ import annotations

import gzip
from collections import Counter
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakemart.llm import warc
from lakemart.llm.archive import Archive, build_page_index
from tests.llm.samples import LONG_TEXT, with_conflicting_columns
from tests.support import table_of

# These pages and records are synthetic test data.
LARGE, SMALL = "é" * 500, "x" * 999
WARC_LIKE_PAYLOAD = (
    "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n"
)


def record(headers: bytes, block: bytes) -> bytes:
    return b"WARC/1.0\r\n%s\r\ncontent-length:  %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


EXTERNAL_RECORDS = [
    record(b"WARC-Type: warcinfo", b""),
    record(b"warc-type: resource\r\nX-Odd: \xff", b"\x00\xfe\r\n\r\n\x80"),
    record(
        b"Content-Type: application/http",
        b"HTTP/1.1 200 OK\r\n\r\n\x00\xfe\r\n\r\n\x80",
    ),
    record(b"Content-Type: application/http", b"HTTP/1.1 200 cut off"),
]


def pages(spark, rows):
    return with_conflicting_columns(
        table_of(spark, "page_id long, url string, html string", *rows)
    )


def stored(spark, archive, folder):
    archive.write(str(folder / "archive"))
    return Archive.read(spark, str(folder / "archive"))


def record_counts(records_df):
    return Counter(bytes(row.record) for row in records_df.collect())


def test_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    responses = [
        (99, "http://a.example/", LARGE),
        (100, None, SMALL),
        (101, "http://a.example/ \r\nWARC-Type: revisit", SMALL),
        (102, "", None),
        (103, "http://a.example/ü", ""),
        (104, "http://a.example/", WARC_LIKE_PAYLOAD),
        (105, "http://a.example/", LONG_TEXT),
    ]
    revisits = [(n, f"http://b.example/{n}", LARGE) for n in (None, *range(99))]
    archive = stored(
        spark, Archive.of_pages(pages(spark, responses * 2 + revisits)), tmp_path
    )
    assert archive.payloads.count() == 4

    def build_expected_rows(rows, *extra_fields):
        payloads = ((page_id, (html or "").encode()) for page_id, _, html in rows)
        return [
            (page_id, len(payload), sha1(payload).hexdigest(), *extra_fields)
            for page_id, payload in payloads
        ]

    actual = Counter(row[:5] for row in build_page_index(archive.records()).collect())
    assert actual == Counter(
        build_expected_rows(responses, "response", None)
        + build_expected_rows(revisits, "revisit", 99)
    )

    warc.write_files(archive.records(), str(tmp_path / "files"), records_per_file=30)
    assert record_counts(
        warc.read_files(spark, str(tmp_path / "files"))
    ) == record_counts(archive.records())


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    archive = stored(
        spark,
        Archive.of_records(warc.read_files(spark, f"{tmp_path}/*.warc*")),
        tmp_path,
    )
    assert archive.payloads.count() == 1
    assert record_counts(archive.records()) == Counter(EXTERNAL_RECORDS * 2)


def test_missing_or_corrupt_payload_raises(spark):
    archive = Archive.of_records(
        table_of(spark, "record binary", (EXTERNAL_RECORDS[1],), (None,))
    )
    for payloads_df in (
        archive.payloads.limit(0),
        archive.payloads.withColumn("payload", F.lit(b"x")),
    ):
        with pytest.raises(PySparkException, match="lost or altered"):
            Archive(archive.headers, payloads_df).records().collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(EXTERNAL_RECORDS[1][:-6])
    with pytest.raises(PySparkException, match="not as long"):
        warc.read_files(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    archive = stored(spark, Archive.of_pages(pages(spark, [])), tmp_path)
    assert build_page_index(archive.records()).collect() == []
