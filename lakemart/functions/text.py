"""Normalize names for case- and accent-insensitive comparison."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.literals import literal


def _normalize_string(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).upper()


_LATIN1_REPLACEMENTS = {
    char: _normalize_string(char)
    for char in map(chr, range(256))
    if _normalize_string(char) != char
}
_ONE_TO_ONE = {
    char: replacement
    for char, replacement in _LATIN1_REPLACEMENTS.items()
    if len(replacement) == 1
}
_ONE_TO_MANY = {
    char: replacement
    for char, replacement in _LATIN1_REPLACEMENTS.items()
    if len(replacement) > 1
}


def normalize_text(column: str) -> Column:
    """Strip accents from Latin-1 text and uppercase it without a Python UDF. Does not trim.

    Equivalent to NFKD decomposition followed by dropping combining marks and uppercasing.
    Characters outside Latin-1, which cannot occur in the source files, pass through unchanged.
    """
    source_chars = "".join(_ONE_TO_ONE)
    target_chars = "".join(_ONE_TO_ONE.values())
    expr = f"translate({column}, {literal(source_chars)}, {literal(target_chars)})"
    for char, replacement in _ONE_TO_MANY.items():
        expr = f"replace({expr}, {literal(char)}, {literal(replacement)})"
    return F.expr(expr)
