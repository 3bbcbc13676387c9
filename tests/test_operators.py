from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.operators import joins, structure
from lakemart.operators.components import connected_components
from lakemart.operators.encoding import collect_categories, one_hot_encode
from lakemart.operators.markers import replace_sentinel_with_max_plus_one
from lakemart.operators.quantiles import quantiles, value_counts
from lakemart.operators.ranking import (
    first_per_group,
    add_row_index,
    renumber,
    rank_from_counts,
)
from lakemart.operators.schemas import schema_table
from lakemart.operators.star import Dimension
from tests.support import plan_of, table_of, collect_sorted_tuples


@pytest.fixture
def never_broadcast(spark, monkeypatch):
    """Return a session with broadcast joins and AQE partition coalescing disabled."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_salts_hot_key_and_preserves_rows(never_broadcast, how):
    skewed_df = never_broadcast.range(0, 6000, numPartitions=8).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id END AS key"
    )
    lookup_df = never_broadcast.range(5000).selectExpr("id AS key", "-id AS found")
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)

    assert "Broadcast" not in plan_of(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == 0
            ).values()
        )
        <= 1000
    )


def test_lookup_broadcast_depends_on_byte_size_not_row_count(
    never_broadcast, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    df = never_broadcast.range(10)
    for width, is_broadcast in ((1, True), (1000, False)):
        lookup_df = never_broadcast.range(2).withColumn("text", F.lit("x" * width))
        assert (
            "Broadcast" in plan_of(joins.lookup_join(df, lookup_df, ["id"]))
        ) is is_broadcast


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(joins.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        joins.collect_bounded(spark.range(3), 2, "rows")


def test_quantiles_match_numpy(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "a", None]),
            rng.choice([None, 0.0, 7.5]),
            rng.gauss(0, 99),
        )
        for _ in range(501)
    ]
    rows += [("single", 1.0, 2.0), ("empty", None, 3.0), ("empty", None, 4.0)]
    quantile_specs = {
        f"{c}{n}": (c, p) for c in "xy" for n, p in enumerate([0, 0.1, 0.5, 0.9, 1])
    }
    counts_df = value_counts(
        table_of(spark, "k string, x double, y double", *rows), ["k"], ["x", "y"]
    )

    actual = quantiles(counts_df, ["k"], quantile_specs).collect()
    assert len(actual) == 5
    for group in actual:
        for name, (column, probability) in quantile_specs.items():
            values = [row["kxy".index(column)] for row in rows if row[0] == group.k]
            non_null = [value for value in values if value is not None]
            assert group[name] == (
                pytest.approx(np.quantile(non_null, probability)) if non_null else None
            )
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(counts_df, ["k"], {"beyond": ("x", 50)})


def test_rank_from_counts_gives_ties_the_same_rank(spark):
    counts_df = table_of(
        spark, "k int, v int, weight long", (1, 10, 2), (1, 20, 3), (2, 10, 1)
    )
    ranked_df = rank_from_counts(counts_df, ["k"], "v").select(
        "k", "v", "below", "above", "group_size"
    )
    assert collect_sorted_tuples(ranked_df) == [
        (1, 10, 0, 3, 5),
        (1, 20, 2, 0, 5),
        (2, 10, 0, 0, 1),
    ]


def test_first_per_group_applies_partial_limit_before_shuffle(spark):
    df = table_of(
        spark, "k string, v int", ("a", 2), ("a", 1), ("a", 1), (None, None), (None, 5)
    )
    result_df = first_per_group(df, ["k"], ["v"])
    assert "Partial" in plan_of(result_df)
    assert collect_sorted_tuples(result_df) == [(None, None), ("a", 1)]


def test_renumber_orders_strings_lexicographically(spark):
    df = table_of(
        spark, "k int, v string", (1, "2"), (1, "10"), (1, "10"), (1, None), (2, "9")
    )
    numbered_df = (
        renumber(df.withColumn("was", F.col("v")), "v", ["k"], ["v"])
        .drop("k")
        .distinct()
    )
    assert collect_sorted_tuples(numbered_df) == [
        ("1", None),
        ("1", "9"),
        ("2", "10"),
        ("3", "2"),
    ]


def test_row_index_is_contiguous_across_uneven_partitions(spark):
    df = spark.range(0, 100, numPartitions=9).filter("id < 7 OR id % 40 = 0")
    indexed_df = add_row_index(df, "n")
    assert collect_sorted_tuples(indexed_df.select("n")) == [(n,) for n in range(9)]
    assert collect_sorted_tuples(indexed_df.drop("n")) == collect_sorted_tuples(df)


def test_sentinel_is_replaced_with_yearly_max_plus_one(spark):
    rows = [("2019", 5, 8), ("2019", 8, None), ("2020", 8, 2**31 - 1), ("2020", -4, 8)]
    replaced_df = replace_sentinel_with_max_plus_one(
        table_of(spark, "y string, a int, b int", *rows), ["a", "b"], 8, "y"
    )
    assert collect_sorted_tuples(replaced_df) == [
        ("2019", 5, None),
        ("2019", 6, None),
        ("2020", -4, None),
        ("2020", -3, 2**31 - 1),
    ]


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (900, 900),
    ]
    components_df = connected_components(
        table_of(spark, "a int, b int", *edges), "a", "b"
    )
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )
    assert collect_sorted_tuples(components_df) == sorted(expected.items())


def test_one_hot_encode_sorts_categories(spark):
    df = table_of(spark, "c string", ("b",), ("it's",), ("B",), (None,))
    assert one_hot_encode(df, "c").columns == ["c", "c_0", "c_1", "c_2"]
    assert collect_sorted_tuples(one_hot_encode(df, "c")) == [
        (None, None, None, None),
        ("B", 1, 0, 0),
        ("b", 0, 1, 0),
        ("it's", 0, 0, 1),
    ]
    assert collect_sorted_tuples(one_hot_encode(df.dropna(), "c", ["b"])) == [
        ("B", 0),
        ("b", 1),
        ("it's", 0),
    ]
    with pytest.raises(ValueError, match="too many"):
        collect_categories(df, "c", limit=2)


def test_dimension_ids_match_fact_foreign_keys(spark):
    flat_df = table_of(
        spark, "a string, b int", ("x", 1), ("x", 1), (None, None), ("x", None)
    )
    nested_df = structure.nest_columns(flat_df, [], {"s": ["a", "b"]})
    dimension = Dimension("id", "s", {"a": "first", "b": "second"}, "seed")
    dimension_df = dimension.rows(nested_df)
    assert dimension_df.columns == ["id", "first", "second"]
    assert collect_sorted_tuples(dimension_df.select("id")) == collect_sorted_tuples(
        nested_df.select(dimension.id()).distinct()
    )
    assert dimension_df.count() == 3


def test_nest_and_flatten_round_trip(spark):
    flat_df = table_of(spark, "K int, A string, B int", (1, "x", None), (2, None, None))
    round_trip_df = structure.lowercase_column_names(
        structure.flatten(structure.nest_columns(flat_df, ["K"], {"s": "AB"}))
    )
    assert round_trip_df.columns == ["k", "a", "b"]
    assert collect_sorted_tuples(round_trip_df) == collect_sorted_tuples(flat_df)


def test_convert_by_prefix(spark):
    df = table_of(spark, "qt_a string, no_qt_a string", ("ab", "ab"))
    assert collect_sorted_tuples(
        structure.convert_by_prefix(df, {"qt_": F.length})
    ) == [(2, "ab")]


def test_melt_matches_unpivot(spark):
    df = table_of(
        spark, "k int, a int, b int", (1, 2, None), (1, 2, None), (None, None, 3)
    )
    args = (["k"], ["a", "b"], "name", "value")
    assert collect_sorted_tuples(structure.melt(df, *args)) == collect_sorted_tuples(
        df.unpivot(*args)
    )


def test_unions_resolve_columns_by_name_and_preserve_duplicates(spark):
    left_df = table_of(spark, "a int, b int", (1, 2))
    right_df = table_of(spark, "b int, a int", (2, 1))
    assert (
        collect_sorted_tuples(
            structure.replicate(structure.union_all([left_df, right_df]), 3)
        )
        == [(1, 2)] * 6
    )
    with pytest.raises(ValueError, match="one copy"):
        structure.replicate(left_df, 0)


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    multi_partition_df = spark.range(
        0, 100, numPartitions=max(5, spark.sparkContext.defaultParallelism)
    )
    assert structure.ensure_parallelism(multi_partition_df) is multi_partition_df
    single_partition_df = spark.range(0, 100, numPartitions=1)
    assert collect_sorted_tuples(
        structure.ensure_parallelism(single_partition_df)
    ) == collect_sorted_tuples(single_partition_df)


def test_schema_table_handles_complex_and_nested_types(spark):
    df = table_of(spark, "n long, s struct<d: date, t: struct<l: array<int>>>")
    assert collect_sorted_tuples(schema_table(df, "T")) == [
        ("T", "n", "", "long"),
        ("T", "s", "d", "date"),
        ("T", "s", "t.l", "array<int>"),
    ]
