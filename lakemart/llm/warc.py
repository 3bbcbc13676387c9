"""Build, parse, read and write records in the WARC format (ISO 28500).

A `record` column holds whole records as bytes. A record's header is everything before its payload:
the WARC fields and, if the block is an HTTP message, the HTTP fields.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A blank line terminates a header block, and the same bytes terminate a record.
HEADER_SEPARATOR = "\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_BATCH_BYTES = 4 << 20
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)


def build_header_block(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a header block from `first_line`, one line per non-null field, and a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit(first_line), *lines), F.lit(HEADER_SEPARATOR)
    )


def extract_warc_header(record: Column) -> Column:
    """Return a record's WARC header, up to the first blank line, as a string."""
    return F.substring_index(record.cast("string"), HEADER_SEPARATOR, 1)


def get_header_field(header: Column, name: str) -> Column:
    """Return a field's value from the output of `extract_warc_header`, or null if it is absent."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(F.regexp_extract(header, pattern, 1), F.lit(""))


def split_records(records: DataFrame) -> DataFrame:
    """Split each `record` into `header` and `payload`, dropping only the final `HEADER_SEPARATOR`."""
    record = F.col("record")
    is_http = F.lower(
        get_header_field(extract_warc_header(record), "Content-Type")
    ).startswith("application/http")
    num_header_blocks = F.when(is_http, 2).otherwise(1)
    header = F.call_function(
        "substring_index",
        record.cast("string"),
        F.lit(HEADER_SEPARATOR),
        num_header_blocks,
    )
    payload_end = F.length(record) - len(HEADER_SEPARATOR)
    is_valid = (record.substr(1, 5) == F.lit(b"WARC/")) & F.endswith(
        record, F.lit(HEADER_SEPARATOR.encode())
    )
    header_length = F.when(
        is_valid, F.least(F.octet_length(header) + len(HEADER_SEPARATOR), payload_end)
    )
    with_header_length = records.select(
        record, header_length.otherwise(F.raise_error("Not a WARC record")).alias("cut")
    )
    return with_header_length.select(
        F.substring(record, F.lit(1), "cut").alias("header"),
        F.substring(record, F.col("cut") + 1, payload_end - F.col("cut")).alias(
            "payload"
        ),
    )


def write_files(records: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write the records to a new directory of gzipped WARC files."""
    # Strip the record terminator: the text writer passes bytes through and re-adds it as `lineSep`.
    trimmed = records.selectExpr(
        f"string(substring(record, 1, length(record) - {len(HEADER_SEPARATOR)}))"
    )
    writer = trimmed.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=HEADER_SEPARATOR)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per `record`. Malformed files raise an error.

    Each task holds one file at a time in its stored form, and unpacks it record by record.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(_unpack_files, "record binary")


def _unpack_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content in (file.as_buffer() for batch in batches for file in batch["content"]):
        stream = io.BufferedReader(pa.BufferReader(content))
        is_gzipped = stream.peek().startswith(_GZIP_MAGIC)
        records, buffered_bytes = [], 0
        for record in _iter_records(
            gzip.GzipFile(fileobj=stream) if is_gzipped else stream
        ):
            records.append(record)
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch({"record": records})
                records, buffered_bytes = [], 0
        if records:
            yield pa.record_batch({"record": records})


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    terminator = HEADER_SEPARATOR.encode()
    while header := stream.readline():
        while not header.endswith(terminator) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC record: {header[:80]!r}")
        body = stream.read(int(length_match[1]) + len(terminator))
        if body[int(length_match[1]) :] != terminator:
            raise ValueError(
                f"A WARC record is not as long as it says: {header[:200]!r}"
            )
        yield header + body
