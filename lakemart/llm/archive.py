"""A content-addressed web archive that stores deduplicated payloads separately from headers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import warc
from lakemart.llm.corpus import WHITE_SPACE, encode_utf8
from lakemart.llm.frames import materialize_and_clean_shuffle, freeing_shuffles
from lakemart.operators.joins import salted_join
from lakemart.session import materialize

# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Archive:
    """WARC records stored as two tables that join on `address`, the SHA-256 of a payload.

    `headers` holds each record's exact `header` bytes, with a null address if the record has no
    payload. `payloads` holds each distinct `payload`.
    """

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def of_records(cls, records: DataFrame) -> Archive:
        """Build an archive from every non-null `record` of any type, including duplicates."""
        parts = warc.split_records(records.filter("record IS NOT NULL"))
        return cls(
            parts.select("header", _content_address("payload")),
            _distinct_payloads(parts),
        )

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        revisit_bytes: int = 1000,
        date: str = "1970-01-01T00:00:00Z",
    ) -> Archive:
        """Build an archive with one record per page (`page_id`, `url`, `html`), fetched at `date`.

        When pages share a payload of at least `revisit_bytes`, the one with the highest id becomes
        a response record and the others become revisit records; ties are broken by URL. All other
        pages become response records.

        Null HTML is treated as an empty payload, a null URL becomes `about:blank`, and a null id
        sorts lowest. Whitespace in URLs is percent-encoded. Duplicate rows produce one record.
        Other columns are ignored, and empty input produces an empty archive.
        """
        normalized = pages.select(
            F.col("page_id").cast("long"),
            _uri("url").alias("uri"),
            encode_utf8("html").alias("payload"),
        )
        page_metadata = normalized.select(
            F.struct("page_id", "uri").alias("page"),
            _content_address("payload"),
            F.sha1("payload").alias("sha1"),
            F.length("payload").alias("size"),
        )
        page_metadata = materialize(page_metadata.distinct())
        originals = (
            page_metadata.filter(F.col("size") >= revisit_bytes)
            .groupBy("address")
            .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        is_revisit = F.col("original") != F.col("page")
        resolved = salted_join(
            page_metadata, originals, ["address"], "left"
        ).withColumn("original", F.when(is_revisit, F.col("original")))
        address = F.when(F.isnull("original"), F.col("address")).alias("address")
        return cls(
            resolved.select(_page_header(date), address), _distinct_payloads(normalized)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Archive:
        headers = spark.read.schema("header binary, address binary").parquet(
            f"{path}/headers"
        )
        payloads = spark.read.schema("address binary, payload binary").parquet(
            f"{path}/payloads"
        )
        return cls(headers, payloads)

    def write(self, path: str) -> None:
        """Write the archive to a new directory.

        Payloads are deduplicated by their bytes, and an address collision raises an error. The
        headers are written last, so a readable archive is always complete.
        """
        spark = self.headers.sparkSession
        with freeing_shuffles(spark):
            self.payloads.write.parquet(f"{path}/payloads", compression="zstd")
            address_counts = (
                spark.read.parquet(f"{path}/payloads").groupBy("address").count()
            )
            if not address_counts.filter("count > 1").isEmpty():
                raise ValueError("Different payloads have the same address")
            self.headers.write.parquet(f"{path}/headers", compression="zstd")

    def records(self) -> DataFrame:
        """Rebuild each `record` byte for byte. A lost or altered payload is an error."""
        joined = salted_join(self.headers, self.payloads, ["address"], "left")
        payload = F.coalesce("payload", F.lit(b""))
        record = F.concat("header", payload, F.lit(warc.HEADER_SEPARATOR.encode()))
        error_message = F.concat(
            F.lit("The archive has lost or altered payload "), F.hex("address")
        )
        verified = F.when(
            _content_address("payload").eqNullSafe(F.col("address")), record
        )
        return joined.select(
            verified.otherwise(F.raise_error(error_message)).alias("record")
        )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index row for each `record`, resolving revisits to their response records.

    Returns `page_id`, `payload_bytes`, `payload_digest` (SHA-1), `record_type`, `refers_to` and
    `url`. Size and digest are computed from the payload itself, and are null if a revisit's
    response is missing.
    """
    parts = warc.split_records(records).withColumn(
        "fields", warc.extract_warc_header(F.col("header"))
    )
    fields = F.col("fields")
    record_id = warc.get_header_field(fields, "WARC-Record-ID")
    record_type = warc.get_header_field(fields, "WARC-Type")
    payload_record_id = F.when(
        record_type == "revisit", warc.get_header_field(fields, "WARC-Refers-To")
    ).otherwise(record_id)
    index = materialize_and_clean_shuffle(
        parts.select(
            warc.get_header_field(fields, "Page-ID").try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            record_type.alias("record_type"),
            F.lit(None).cast("long").alias("refers_to"),
            warc.get_header_field(fields, "WARC-Target-URI").alias("url"),
            payload_record_id.alias("holder"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = index.filter(~is_revisit)
    payload_lookup = non_revisits.selectExpr(
        "holder", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = index.filter(is_revisit).select(
        "holder", "page_id", "record_type", "url"
    )
    resolved = salted_join(revisits, payload_lookup.distinct(), ["holder"], "left")
    return non_revisits.unionByName(resolved).drop("holder")


def _content_address(payload_col: str) -> Column:
    return F.when(F.length(payload_col) > 0, F.unhex(F.sha2(payload_col, 256))).alias(
        "address"
    )


def _distinct_payloads(df: DataFrame) -> DataFrame:
    payloads = df.select("payload").distinct().filter("length(payload) > 0")
    return payloads.select(_content_address("payload"), "payload")


def _uri(url_col: str) -> Column:
    uri = F.coalesce(F.nullif(F.col(url_col), F.lit("")), F.lit("about:blank"))
    for char in WHITE_SPACE:
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def _record_id(page_col: str) -> Column:
    """Derive a deterministic UUIDv8 from a page and its payload, so retries produce the same id."""
    digest = F.sha2(F.concat(F.to_json(page_col), "sha1"), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _page_header(date: str) -> Column:
    is_revisit = F.isnotnull("original")
    http_header = warc.build_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("page.uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page.page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return (
        F.concat(warc.build_header_block("WARC/1.1", fields), http_header)
        .cast("binary")
        .alias("header")
    )
