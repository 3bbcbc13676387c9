"""Pre-load validation of delivered files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.files import CENSUS_FILES, EXAM_FILES, ITEM_FILES
from lakemart.functions.literals import literal_array
from lakemart.layouts import ITEMS, NEW_EXAM, OLD_EXAM, CensusLayout
from lakemart.operators.joins import lookup_join
from lakemart.operators.structure import melt
from lakemart.session import materialize
from lakemart.sources.lake import Lake, Table
from lakemart.sources.lines import IS_OLD_EXAM, with_file_metadata, headers, records

QUARANTINE = Table("bronze", "quarantine", ("delivery",))


def detect_header_drift(lines: DataFrame, census_layout: CensusLayout) -> DataFrame:
    """Return the missing, unexpected and reordered fields in each file's header.

    Census columns are read by name, so their order is not checked.
    """
    expected_fields = _expected_layout_expr(
        literal_array, census=literal_array(census_layout.fields)
    )
    is_moved = "(name, place) -> array_position(header, name) NOT IN (0, place + 1)"
    drift_exprs = {
        "missing": "array_except(expected, header)",
        "unexpected": "array_except(header, expected)",
        "moved": f"if(dataset = '{CENSUS_FILES}', array(), filter(expected, {is_moved}))",
    }
    files = _loadable_files(lines).withColumn("expected", F.expr(expected_fields))
    findings = melt(files, ["file_name"], drift_exprs, "finding", "names")
    return findings.select(
        "file_name", F.explode("names").alias("field_name"), "finding"
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a wrong field count, wrong year or embedded line break, with the reason.

    A permissive read would pad or truncate these lines, or load them under the wrong year.
    """
    files = _loadable_files(lines).selectExpr(
        "file_name",
        "file_year",
        f"{_expected_layout_expr(len, census='size(header)')} AS expected_count",
        f"CASE dataset WHEN '{EXAM_FILES}' THEN {list(NEW_EXAM).index('nu_ano')} "
        f"WHEN '{CENSUS_FILES}' THEN int(array_position(header, 'nu_ano_censo')) - 1 "
        "END AS year_place",
    )
    validated = lookup_join(
        records(lines), materialize(files), ["file_name"]
    ).selectExpr(
        "file_name",
        "line_no",
        "CASE WHEN size(fields) < expected_count THEN 'too_few_fields' "
        "WHEN size(fields) > expected_count THEN 'too_many_fields' "
        "WHEN get(fields, year_place) != file_year THEN 'wrong_year' "
        r"WHEN exists(fields, field -> contains(field, '\r')) THEN 'line_break' END AS reason",
        "size(fields) AS field_count",
        "expected_count",
        "line_bytes",
    )
    return validated.dropna(subset="reason")


def quarantine(lake: Lake, lines: DataFrame) -> DataFrame:
    """Write malformed lines to the quarantine table, byte for byte, and return the stored rows.

    The `delivery` partition value is a checksum of the malformed rows, so the write is idempotent
    and leaves other deliveries untouched.
    """
    malformed = materialize(find_malformed_lines(lines))
    checksum = malformed.selectExpr("hex(coalesce(bit_xor(xxhash64(*)), 0))").first()[0]
    lake.overwrite_partitions(
        malformed.withColumn("delivery", F.lit(checksum)), QUARANTINE
    )
    return lake.read(QUARANTINE).filter(F.col("delivery") == checksum).drop("delivery")


def _loadable_files(lines: DataFrame) -> DataFrame:
    return headers(with_file_metadata(lines)).dropna(subset=["dataset", "file_year"])


def _expected_layout_expr(
    layout_to_sql: Callable[[Sequence[str]], object], census: str
) -> str:
    """Build a CASE expression that applies `layout_to_sql` to each file's expected layout.

    Census files use the `census` expression instead.
    """
    return (
        f"CASE WHEN dataset = '{CENSUS_FILES}' THEN {census} "
        f"WHEN dataset = '{ITEM_FILES}' THEN {layout_to_sql(list(ITEMS))} "
        f"WHEN {IS_OLD_EXAM} THEN {layout_to_sql(list(OLD_EXAM))} ELSE {layout_to_sql(list(NEW_EXAM))} END"
    )
