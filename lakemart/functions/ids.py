"""Deterministic surrogate ids derived from row values, so independent jobs produce the same id."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_CHARS = 64


def surrogate_id(
    key_parts: Iterable[Column | str], seed: str, separator: str = ""
) -> Column:
    """Return the SHA-256 hex digest of the key parts, cast to strings and followed by the seed.

    Nulls are treated as empty strings. Without a separator, ('AB', 'C') and ('A', 'BC') collide.
    """
    columns = (F.col(part) if isinstance(part, str) else part for part in key_parts)
    string_cols = [F.coalesce(column.cast("string"), F.lit("")) for column in columns]
    return F.sha2(F.concat_ws(separator, *string_cols, F.lit(seed)), 256)


def format_record(columns: Iterable[str]) -> Column:
    """Format the columns as a string such as `{a b, null, 3}`.

    This matches Spark's default struct-to-string cast. It is built explicitly because that cast
    depends on a session setting, and ids must be stable across sessions.
    """
    values = ", ".join(f"coalesce(string({column}), 'null')" for column in columns)
    return F.expr(f"concat('{{', concat_ws(', ', {values}), '}}')")
