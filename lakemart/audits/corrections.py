"""Field-level change log for corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.joins import prefilter_by_keys
from lakemart.operators.ranking import first_per_group
from lakemart.operators.structure import columns_to_array, map_positions_to_names


def build_change_log(records: DataFrame, year_col: str, id_col: str) -> DataFrame:
    """Return one row per field that changed between consecutive versions of a record.

    Numeric values go in `old_number` and `new_number`, all others in `old_text` and `new_text`.
    Corrections are rare, so records are prefiltered by key before full rows are shuffled.
    """
    key_cols = [year_col, id_col]
    string_cols = [name for name, dtype in records.dtypes if dtype == "string"]
    numeric_cols = [
        name for name in records.columns if name not in (*string_cols, "landed_at")
    ]
    keyed_records = records.dropna(subset=key_cols)
    correction_flags = keyed_records.groupBy(key_cols).agg(
        (F.min("landed_at") < F.max("landed_at")).alias("again")
    )
    prefiltered = prefilter_by_keys(
        keyed_records, correction_flags.filter("again"), key_cols
    )
    # Repartition by record key so deduplication and version comparison share one shuffle.
    versions = prefiltered.repartition(*key_cols).select(
        *key_cols,
        "landed_at",
        columns_to_array(string_cols).alias("texts"),
        columns_to_array(numeric_cols, "double").alias("numbers"),
    )
    version_window = Window.partitionBy(*key_cols).orderBy("landed_at")
    previous_version = F.lag(F.struct("landed_at", "texts", "numbers")).over(
        version_window
    )
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    equality_expr = "zip_with({0}, old.{0}, (a, b) -> a <=> b)".format
    changed_positions = f"transform({equality_expr('texts')} || {equality_expr('numbers')}, (same, at) -> IF(same, NULL, at))"
    changes = (
        first_per_group(versions, [*key_cols, "landed_at"], ["landed_at"])
        .withColumns(
            {
                "old": previous_version,
                "deliveries": F.count("landed_at").over(unbounded_window),
            }
        )
        .filter("deliveries > 1")
        .withColumn("place", F.explode(F.array_compact(F.expr(changed_positions))))
        .selectExpr(
            f"{year_col} AS year",
            f"{id_col} AS record_id",
            "landed_at",
            "place AS field_name",
            "old.landed_at AS previous_landed_at",
            "get(old.texts, place) AS old_text",
            "get(texts, place) AS new_text",
            f"get(old.numbers, place - {len(string_cols)}) AS old_number",
            f"get(numbers, place - {len(string_cols)}) AS new_number",
        )
    )
    return map_positions_to_names(changes, "field_name", [*string_cols, *numeric_cols])
