"""Code lists that map exam and census codes to labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.literals import literal_array
from lakemart.functions.recoding import null_if_not_in, recode
from lakemart.operators.joins import collect_bounded

MAX_CODES = 100_000


class CodeLists:
    """Code-to-label mappings, keyed by field name.

    The lists are defined by the source forms and do not grow with the data. They are embedded in
    the query plan as literals, so decoding hundreds of fields requires no join or shuffle.
    """

    def __init__(self, mappings: Mapping[str, Mapping[str, str]]) -> None:
        self._lists = {
            field: dict(sorted(labels.items())) for field, labels in mappings.items()
        }

    @classmethod
    def of(cls, df: DataFrame) -> CodeLists:
        """Build code lists from a DataFrame of `field_name`, `raw_code` and `label_text`."""
        mappings: dict[str, dict[str, str]] = {}
        labels_df = df.select("field_name", "raw_code", "label_text")
        for field, code, label in collect_bounded(labels_df, MAX_CODES, "code labels"):
            mappings.setdefault(field, {})[code] = label
        return cls(mappings)

    def __getitem__(self, field: str) -> Mapping[str, str]:
        """Return a field's code-to-label mapping, sorted by code."""
        return self._lists[field]

    def coded(self, fields: Iterable[str]) -> list[str]:
        """Return the subset of `fields` that have a code list."""
        return [field for field in fields if field in self._lists]

    def decoded(self, field: str) -> Column:
        """Map a field's codes to labels by exact match; unknown codes become null.

        A field without a code list is returned unchanged.
        """
        return recode(field, self[field]) if field in self._lists else F.col(field)

    def listed(self, field: str) -> Column:
        """Like `decoded`, but keep the short code instead of replacing it with its label."""
        return (
            null_if_not_in(field, self[field]) if field in self._lists else F.col(field)
        )

    def numbered(self, field: str) -> Column:
        """Like `decoded`, but return the code's index in its list, the cheapest grouping key."""
        if field not in self._lists:
            return F.col(field)
        return recode(field, {code: index for index, code in enumerate(self[field])})

    def label_of(self, field: str, index_col: str) -> Column:
        """Look up a field's labels from a column produced by `numbered`."""
        if field not in self._lists:
            return F.col(index_col)
        return F.expr(f"get({literal_array(self[field].values())}, {index_col})")

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode every column that has a code list."""
        return df.withColumns(
            {field: self.decoded(field) for field in self.coded(df.columns)}
        )
