"""Merge-on-read lake tables whose write cost is proportional to the batch size.

Batches are append-only. Rows are merged by key on read, and the table is compacted once it has
doubled in size, which keeps write amplification low.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.joins import lookup_join
from lakemart.operators.ranking import first_per_group
from lakemart.sources.lake import Lake, Table

# Opening a file costs about as much as reading this many bytes.
_BYTES_PER_FILE = 4 * 1024**2
# Growth below this threshold does not justify compaction.
SLACK_BYTES = 100 * _BYTES_PER_FILE


@dataclass(frozen=True)
class _MergedTable(ABC):
    lake: Lake
    table: Table
    keys: tuple[str, ...]

    def exists(self) -> bool:
        return self.lake.schema(self.table) is not None

    def read(self) -> DataFrame:
        """Read the table, merged to one row per key."""
        return self._merged(self.lake.read(self.table))

    def compact(self) -> None:
        """Rewrite the table with one row per key. The table is unchanged on failure."""
        self._replace(self.read())

    @abstractmethod
    def _merged(self, rows: DataFrame) -> DataFrame:
        """Merge to one row per key, keeping the same columns. Duplicate rows must count once."""

    def _append(self, rows: DataFrame) -> None:
        if not self.exists():
            self._replace(rows)
            return
        if (
            self._reading_cost()
            > 2 * int(self._note("compact_cost") or 0) + SLACK_BYTES
        ):
            self.compact()
        self.lake.write(self._clustered(rows), self.table, "append")

    def _replace(self, rows: DataFrame) -> None:
        self.lake.write(self._clustered(rows), self.table)
        self._set_note("compact_cost", self._reading_cost())

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns so that the file count scales with data volume.

        Unpartitioned tables skip this step, as the shuffle that produced one row per key has
        already sized the tasks.
        """
        if not self.table.partition_by:
            return rows
        return rows.hint("rebalance", *self.table.partition_by)

    def _reading_cost(self) -> int:
        file_count, size_bytes = self.lake.files.usage(self.lake.path(self.table))
        return size_bytes + file_count * _BYTES_PER_FILE

    def _note(self, name: str) -> str | None:
        return self.lake.files.read_text(f"{self.lake.path(self.table)}/_{name}")

    def _set_note(self, name: str, value: int) -> None:
        self.lake.files.write_text(f"{self.lake.path(self.table)}/_{name}", str(value))


@dataclass(frozen=True)
class UpsertTable(_MergedTable):
    """File-based upsert table that keeps the record with the highest `version` for each key.

    The partition columns must be a subset of `keys`. Upserts are idempotent, and the result does
    not depend on batch order.
    """

    version: str

    def upsert(self, batch_df: DataFrame) -> None:
        """Insert new keys and update existing keys for which the batch has a newer record."""
        self._append(self._merged(batch_df))

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the changelog that upserting a cached batch would produce.

        Each key's before image has `sign` -1 and its after image has `sign` 1. Only the batch's
        partitions are scanned, and only records matching its keys are merged.
        """
        before_df = batch_df.limit(0)
        if self.exists():
            existing_df = self.lake.read(self.table)
            for column in self.table.partition_by:
                partition_values = batch_df.agg(F.collect_set(column)).first()[0]
                existing_df = existing_df.filter(F.col(column).isin(partition_values))
            before_df = self._merged(
                lookup_join(
                    existing_df, batch_df.select(*self.keys).distinct(), self.keys
                )
            )
        after_df = self._merged(batch_df.unionByName(before_df))
        return after_df.withColumn("sign", F.lit(1)).unionByName(
            before_df.withColumn("sign", F.lit(-1))
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return first_per_group(rows, self.keys, [F.desc(self.version)])


@dataclass(frozen=True)
class AggregateTable(_MergedTable):
    """Per-key aggregates over micro-batches: the minimum of `minima` and the sum of other measures.

    Each stored row records the first and last batch it covers. `attributes` are additional
    grouping columns rather than measures. They are grouped by their hash, so a query that drops
    them does not shuffle them.
    """

    minima: tuple[str, ...] = ()
    attributes: tuple[str, ...] = ()

    def add(self, totals_df: DataFrame, batch_id: int) -> None:
        """Append a batch's aggregates (one row per key), unless the batch was already committed."""
        if self.exists() and self._note("last_batch") == str(batch_id):
            return
        batch_id_col = F.lit(batch_id).cast("long")
        value_cols = (name for name in totals_df.columns if name not in self.keys)
        batch_range_cols = batch_id_col.alias("first_batch"), batch_id_col.alias(
            "last_batch"
        )
        self._append(totals_df.select(*self.keys, *value_cols, *batch_range_cols))
        self._set_note("last_batch", batch_id)

    def totals(self) -> DataFrame:
        return self.read().drop("first_batch", "last_batch")

    def _merged(self, rows: DataFrame) -> DataFrame:
        keys, value_cols = self.keys, rows.drop(*self.keys, *self.attributes).columns
        if self.attributes:
            # xxhash64 skips nulls, so also hash a null indicator for each attribute.
            digest = F.xxhash64(*self.attributes, *map(F.isnull, self.attributes))
            keys, rows = (*keys, "_digest"), rows.withColumn("_digest", digest)
        # Partially written batches are replayed. Deduplicate rows with the same key and last batch,
        # keeping the one that covers the widest batch range.
        deduped_df = first_per_group(
            rows.repartition(*keys), [*keys, "last_batch"], ["first_batch"]
        )
        agg_fns = dict.fromkeys([*self.minima, "first_batch"], F.min) | {
            "last_batch": F.max
        }
        # A window over these sorted rows buffers one key at a time; groupBy would hold all keys.
        exprs = {
            n: agg_fns.get(n, F.sum)(n).over(Window.partitionBy(*keys))
            for n in value_cols
        }
        exprs["_latest"] = F.col("last_batch") == exprs["last_batch"]
        return (
            deduped_df.withColumns(exprs).filter("_latest").drop("_latest", "_digest")
        )
