"""Connected components against a plain union-find."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geopulse.operators import components
from geopulse.tables import is_single_machine


def smallest_reachable(n, pairs):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = sorted((root(a), root(b)))
        parent[rb] = ra
    return {x: root(x) for x in range(n)}


def components_of(spark, n, pairs):
    edges = spark.createDataFrame(pairs, "src long, dst long")
    return {r.id: r.label for r in components.connected_components(spark.range(n), edges).collect()}


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_STEPS", 12)
    order = list(range(1000))
    random.Random(3).shuffle(order)
    got = components_of(spark, 1000, list(zip(order, order[1:])))
    assert set(got.values()) == {0} and len(got) == 1000


def test_random_graph(spark):
    rng = random.Random(11)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    assert components_of(spark, 300, pairs) == smallest_reachable(300, pairs)


def test_unsettled_labels_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError):
        components_of(spark, 50, [(i, i + 1) for i in range(49)])


def test_nulls_loops_and_unknown_ends_are_ignored(spark):
    edges = spark.createDataFrame([(0, 0), (1, None), (2, 99), (3, 4)], "src long, dst long")
    got = components.connected_components(spark.range(5), edges).orderBy("id").collect()
    assert [r.label for r in got] == [0, 1, 2, 3, 3]


def test_nothing_stays_cached(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    edges = spark.range(20).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    components.connected_components(spark.range(20), edges).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_only_local_masters_count_as_one_machine():
    assert is_single_machine("local[8]") and is_single_machine("local")
    assert not is_single_machine("local-cluster[3,2,1024]") and not is_single_machine("yarn")
