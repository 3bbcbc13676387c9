"""Parse raw strings into typed columns. Malformed values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_count(column: str) -> Column:
    """Parse a census count, trimming whitespace and truncating decimals; null on int32 overflow."""
    integer_part = rf"regexp_extract({column}, r'^\s*([+-]?\d+)\.\d*\s*\z', 1)"
    return F.expr(
        f"try_cast(if(contains({column}, '.'), {integer_part}, {column}) AS int)"
    )


def parse_integer(column: str) -> Column:
    """Parse an integer, accepting only digits with an optional sign."""
    return F.expr(
        rf"if({column} RLIKE r'^[+-]?\d+\z', try_cast({column} AS int), NULL)"
    )


def parse_decimal(column: str) -> Column:
    """Parse a number in decimal-point notation; commas, exponents and 'NaN' yield null."""
    pattern = r"r'^[+-]?(\d+(\.\d*)?|\.\d+)\z'"
    return F.expr(f"if({column} RLIKE {pattern}, try_cast({column} AS double), NULL)")


def parse_date(column: str) -> Column:
    """Parse the first nine characters as a case-insensitive ddMMMyyyy date, e.g. 04FEB2019."""
    is_well_formed = rf"{column} RLIKE r'^\d\d[A-Za-z]{{3}}(?!0000)\d{{4}}'"
    return F.expr(
        f"if({is_well_formed}, try_to_date(left({column}, 9), 'ddMMMyyyy'), NULL)"
    )


def split_fields(column: str) -> Column:
    """Split a line on unquoted ';' delimiters and strip each field's enclosing double quotes."""
    field_pattern = r"""r'\G"?((?<=")[^"]*|[^;]*)"?;'"""
    quote_aware_split = f"regexp_extract_all(concat({column}, ';'), {field_pattern}, 1)"
    return F.expr(
        f"""if(contains({column}, '"'), {quote_aware_split}, split({column}, ';'))"""
    )
