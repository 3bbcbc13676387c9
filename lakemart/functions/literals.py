"""Render Python values as Spark SQL literals."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

Value = str | int | float | bool | None

# Dollar signs are escaped too, because Spark substitutes ${...} variables before parsing.
_SPECIAL_CHARS_PATTERN = re.compile(r"['\\$\x00-\x1f]")


def literal(value: Value) -> str:
    """Return a SQL literal that round-trips `value` exactly, escaping special characters."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _SPECIAL_CHARS_PATTERN.sub(
                lambda match: f"\\u{ord(match.group()):04x}", value
            )
            + "'"
        )
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"No SQL literal for a value of type {type(value).__name__}")


def long_array(values: Iterable[int]) -> str:
    """Build a SQL bigint array by splitting a string, as per-element literals are slow to plan."""
    csv_values = ",".join(map(str, values))
    return f"try_cast(split('{csv_values}', ',') AS array<bigint>)"


def literal_array(values: Iterable[Value]) -> str:
    """Return a SQL array literal containing `values`."""
    return f"array({', '.join(map(literal, values))})"
