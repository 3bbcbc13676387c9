"""Schema introspection: describe a table's schema as a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from lakemart.session import create_literal_table


def schema_table(df: DataFrame, table_name: str) -> DataFrame:
    """List each non-struct column and each leaf field of a struct column, with its data type.

    `coluna_2` is empty for non-struct columns, and holds the dotted path for nested fields.
    """
    entries = [
        (table_name, column.name, ".".join(path), type_name)
        for column in df.schema
        for path, type_name in _iter_leaf_fields(column.dataType, ())
    ]
    schema = "tabela string, coluna_1 string, coluna_2 string, tipo string"
    return create_literal_table(df.sparkSession, entries, schema)


def _iter_leaf_fields(
    dtype: DataType, path: tuple[str, ...]
) -> Iterator[tuple[tuple[str, ...], str]]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _iter_leaf_fields(field.dataType, (*path, field.name))
    else:
        json_type = dtype.jsonValue()
        yield path, json_type if isinstance(json_type, str) else dtype.simpleString()
