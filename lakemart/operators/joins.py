"""Skew-aware joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 1024**2
VALUE_OVERHEAD_BYTES = 16
# A key is hot if it exceeds both this fraction of all rows and this row count.
HOT_KEY_FRACTION = 0.001
HOT_ROWS = 50
# The key prefilter stays below `BROADCAST_BYTES` even with every two-byte slot of every page set.
SIEVE_PAGES = 50_000
SIEVE_SLOTS = 500

HotKeys = Callable[[], list[int]]


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"Found more than {limit} {description}, which is too many to hold in memory"
        )
    return collected


def estimate_table_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in bytes."""
    return sum(estimate_column_bytes(rows))


def estimate_column_bytes(rows: DataFrame) -> list[int]:
    """Estimate each column's in-memory size: its values as strings, plus offsets and padding."""
    sizes = (f"coalesce(octet_length(string(`{name}`)), 0L)" for name in rows.columns)
    totals = [f"coalesce(sum({size} + {VALUE_OVERHEAD_BYTES}), 0)" for size in sizes]
    return list(rows.selectExpr(*totals).first())


def fits_broadcast(size: int) -> bool:
    return size <= BROADCAST_BYTES


def hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the `xxhash64` of each hot key, detected with an approximate top-k sketch."""
    top_k = round(1 / HOT_KEY_FRACTION)
    hashes = rows.select(F.xxhash64(*keys).alias("hash"))
    sketch = f"approx_top_k(hash, {top_k}, {2 * top_k})"
    top_keys, total = hashes.selectExpr(sketch, "count(*)").first()
    threshold = max(HOT_KEY_FRACTION * total, HOT_ROWS)
    return sorted(key for key, count in top_keys or () if count > threshold)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    get_hot_keys: HotKeys | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table while avoiding skew from hot keys.

    Unless `lookup_bytes` gives an upper bound, the lookup is scanned to estimate its size, so pass
    a stored or materialized table. Small lookups are broadcast; large ones use `salted_join`.
    """
    _validate_join_type(how)
    if fits_broadcast(
        estimate_table_bytes(lookup) if lookup_bytes is None else lookup_bytes
    ):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, get_hot_keys)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    get_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across partitions.

    Only the lookup rows for hot keys are replicated. Detecting them costs an extra scan of `rows`,
    unless `get_hot_keys` provides a cheaper way to get their `hot_key_hashes`.
    """
    _validate_join_type(how)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = F.xxhash64(*keys).isin(
        get_hot_keys() if get_hot_keys else hot_key_hashes(rows, keys)
    )
    # Salt by partition ID: it is stable on retry and, unlike a row hash, spreads duplicate rows.
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return (
        rows.withColumn("_salt", salt)
        .join(lookup.withColumn("_salt", F.explode(all_salts)), [*keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the keys in `keys_df`, allowing false positives, without shuffling `rows`.

    As in a Bloom filter, keys are hashed to a fixed number of slots; only those set by `keys_df`
    are broadcast. The false positive rate is 4% for a million keys and a third for ten million.
    The key columns must have the same types in both DataFrames.
    """
    page = F.pmod(F.hash(*keys), SIEVE_PAGES)
    slot = F.pmod(F.xxhash64(*keys), SIEVE_SLOTS).cast("short")
    key_filter = keys_df.groupBy(page.alias("_page")).agg(
        F.collect_set(slot).alias("_slots")
    )
    might_match = (page == F.col("_page")) & F.array_contains("_slots", slot)
    return rows.join(F.broadcast(key_filter), might_match, "semi")


def _validate_join_type(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is 'inner' or 'left', not {how!r}")
