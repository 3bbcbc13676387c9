"""Row-wise counts and sums across columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.literals import Value, literal


def count_equal(expected: Mapping[str, Value]) -> Column:
    """Count the columns that equal their expected value; nulls never match."""
    match_exprs = [
        f"if({column} = {literal(value)}, 1, 0)" for column, value in expected.items()
    ]
    return F.expr(" + ".join(match_exprs) or "0")


def sum_columns(columns: Iterable[str]) -> Column:
    """Sum integer columns as bigint, treating nulls as zero."""
    return F.expr(
        " + ".join(f"coalesce(bigint({column}), 0)" for column in columns) or "0L"
    )


def correct_answers(answers: str, key: str) -> Column:
    """Count the positions where two strings match, up to the length of the shorter one.

    Returns null if either string is null.
    """
    matches = f"zip_with(split({answers}, ''), split({key}, ''), (a, k) -> a <=> k)"
    is_ascii = " AND ".join(
        f"octet_length({column}) = length({column})" for column in (answers, key)
    )
    # Splitting an empty string yields one empty element, which must not count as an answer.
    return F.expr(
        f"CASE WHEN {answers} IS NULL OR {key} IS NULL THEN NULL "
        f"WHEN {answers} = '' OR {key} = '' THEN 0 "
        f"WHEN {is_ascii} THEN {_count_equal_bytes_expr(answers, key)} "
        f"ELSE array_size(array_remove({matches}, false)) END"
    )


def _count_equal_bytes_expr(left: str, right: str) -> str:
    """Build SQL to count matching bytes in two non-empty strings, avoiding a string per byte."""
    positions = "sequence(1, least(length(a), length(k)))"
    count_expr = (
        f"array_size(filter({positions}, n -> substr(a, n, 1) = substr(k, n, 1)))"
    )
    # Bind the strings as lambda arguments so they are cast once rather than at every position.
    return f"zip_with(array(binary({left})), array(binary({right})), (a, k) -> {count_expr})[0]"
