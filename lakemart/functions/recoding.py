"""Map codes and value ranges to labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.literals import Value, literal

COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "like", "rlike")


def recode(column: str, labels: Mapping[Value, Value], default: Value = None) -> Column:
    """Map codes to labels by exact match; null and unmapped codes fall back to `default`."""
    if not labels:
        return F.lit(default).cast("string")
    entries = ", ".join(
        f"{literal(code)}, {literal(label)}" for code, label in labels.items()
    )
    lookup_expr = f"try_element_at(map({entries}), {column})"
    return F.expr(
        lookup_expr
        if default is None
        else f"coalesce({lookup_expr}, {literal(default)})"
    )


def recode_by_rules(
    column: str,
    rules: Sequence[tuple[Value, Value]],
    comparison: str,
    default: Value = None,
) -> Column:
    """Return the label of the first matching `(operand, label)` rule, or `default` if none match."""
    if comparison not in COMPARISONS:
        raise ValueError(
            f"Unknown comparison {comparison!r}; choose from {COMPARISONS}"
        )
    if not rules:
        return F.lit(default)
    when_clauses = " ".join(
        f"WHEN {column} {comparison} {literal(operand)} THEN {literal(label)}"
        for operand, label in rules
    )
    return F.expr(f"CASE {when_clauses} ELSE {literal(default)} END")


def null_if_not_in(column: str, allowed_codes: Iterable[str]) -> Column:
    """Replace any value not in `allowed_codes` with null."""
    return recode(column, {code: code for code in allowed_codes})


def null_if(column: str, sentinel: Value) -> Column:
    """Replace a missing-value sentinel with null."""
    return F.expr(f"nullif({column}, {literal(sentinel)})")
