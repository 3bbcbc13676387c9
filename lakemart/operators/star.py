"""Star schema dimensions built from the distinct values of a struct column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from lakemart.functions.ids import format_record, surrogate_id


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row per distinct combination of struct fields, keyed by their hash.

    Fact and dimension rows compute the surrogate key independently, so no lookup join is needed.
    `attributes` maps each source field to its column name in the dimension.
    """

    id_column: str
    struct: str
    attributes: Mapping[str, str]
    seed: str

    def attribute(self, name: str) -> str | None:
        """Resolve a field or attribute name to its dimension column, or None if not found."""
        return name if name in self.attributes.values() else self.attributes.get(name)

    def id(self) -> Column:
        """Compute the surrogate key from the struct column."""
        return self.id_of([f"{self.struct}.{field}" for field in self.attributes])

    def id_of(self, columns: Iterable[str]) -> Column:
        """Compute the surrogate key from the given attribute columns."""
        return surrogate_id([format_record(columns)], self.seed).alias(self.id_column)

    def rows(self, source_df: DataFrame) -> DataFrame:
        """Build the dimension table, deduplicating first so each combination is hashed once."""
        fields_df = source_df.select(f"{self.struct}.*").select(*self.attributes)
        return self.with_id(fields_df.distinct())

    def with_id(self, fields_df: DataFrame) -> DataFrame:
        """Rename flattened fields to their dimension column names and prepend the surrogate key."""
        # Renaming the inputs of the hash afterwards would make Catalyst infer a constraint for
        # every subset of them.
        renamed_df = fields_df.withColumnsRenamed(dict(self.attributes))
        return renamed_df.select(self.id_of(self.attributes.values()), "*")
