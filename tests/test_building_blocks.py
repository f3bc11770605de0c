"""Test joins, running aggregates and iterative graph algorithms against brute-force references."""

from random import Random

import pytest
from pyspark.sql import functions as F

from seasongap.operators import joins
from seasongap.operators.graphs import connected_components, resolve_pointers
from seasongap.operators.joins import join_salted, join_skewed
from seasongap.operators.ordered import (
    max_before,
    min_after,
    with_row_numbers,
    sum_before,
    with_running_aggregates,
)
from tests.support import bag, plain


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_join_matches_standard_join_with_mixed_key_types(spark, how):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key INT, row STRING"
    )
    right_df = spark.createDataFrame(
        [(1, "x"), (None, "y"), (2**40, "z")], "key BIGINT, more STRING"
    )

    result = join_skewed(left_df, right_df, "key", how)

    assert bag(result.collect()) == bag(left_df.join(right_df, "key", how).collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join_for_hot_and_cold_keys(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(joins, "SHARES_PER_TABLE", 10)
    keys = [1] * 30 + [None] * 20 + [2] * 10 + [3] * 5 + [4, 5]
    left_df = spark.createDataFrame(list(enumerate(keys)), "id INT, key INT")
    right_df = spark.createDataFrame(
        list(zip([1, 1, None, 3, 4, 6], "uvwxyz")), "key INT, x STRING"
    )

    result = join_salted(left_df, right_df, ["key"], "id", how)

    assert bag(result.collect()) == bag(left_df.join(right_df, "key", how).collect())


def test_running_aggregates_span_chunk_boundaries(spark, many_partitions):
    rng = Random(0)
    rows = [
        (key, position, rng.choice([None, None, rng.randrange(100)]))
        for key in range(3)
        for position in rng.sample(range(-60, 60), 40)
    ]
    value = F.col("value")

    result = with_running_aggregates(
        spark.createDataFrame(rows, "key INT, place INT, value INT"),
        ["key"],
        "place",
        F.floor(F.col("place") / 5),
        most=max_before(value),
        least=min_after(value),
        total=sum_before(value),
    )

    def compute_expected(key, position):
        preceding = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        following = [
            v for k, p, v in rows if k == key and p > position and v is not None
        ]
        return (
            max(preceding, default=None),
            min(following, default=None),
            sum(preceding),
        )

    assert bag(result.collect()) == bag(
        (*row, *compute_expected(*row[:2])) for row in rows
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    numbered_df = with_row_numbers(spark.range(500).orderBy(F.desc("id")), "line")

    assert numbered_df.rdd.getNumPartitions() > 1
    assert plain(numbered_df.collect()) == [
        (row_number, 500 - row_number) for row_number in range(1, 501)
    ]


def test_resolve_pointers_handles_long_chains_and_cycles(spark):
    rng = Random(0)
    pointers = {node: node + 1 for node in range(300)}
    pointers |= {node: rng.randrange(1000, 1070) for node in range(1000, 1060)}
    pointers |= {-1: -1, -2: -3, -3: -2, -4: -3}

    def find_root(node):
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    pointers_df = spark.createDataFrame(
        list(pointers.items()), "source BIGINT, target BIGINT"
    )
    assert bag(resolve_pointers(pointers_df).collect()) == bag(
        (node, *find_root(node)) for node in pointers
    )


def test_connected_components_on_shuffled_path_and_random_graph(spark):
    rng = Random(0)
    path = rng.sample(range(-100, 100), 200) + [2**63 - 1]
    edges = list(zip(path, path[1:]))
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        [(max(e), min(e)) for e in edges], "high BIGINT, low BIGINT"
    )

    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
    assert bag(connected_components(edges_df).collect()) == bag(expected)
