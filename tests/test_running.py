"""Running sums and previous values against plain loops."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from mercato.operators.running import with_running


@pytest.fixture()
def split(spark):
    """Small partitions stay apart, so that large groups lie in several."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


def test_equals_loops_for_large_and_small_groups(spark):
    rng = random.Random(2)
    groups = ["most"] * 3000 + ["some"] * 300 + [None] * 200 + [f"g{i}" for i in range(100)]
    rows = [(g, i, rng.randrange(10), rng.choice([None, "x", "y"])) for i, g in enumerate(groups)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "g string, i int, n int, part string").repartition(5)
    found = with_running(table, ["g"], ["i"], ["part", "i"], {"total": F.col("n"), "rows": F.lit(1)}).collect()
    want = []
    for _, members in groupby(sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1])), key=lambda r: r[0]):
        total, before = 0, (None, None)
        for k, (g, i, n, part) in enumerate(members):
            total += n
            want.append((g, i, n, part, *before, total, k + 1))
            before = part, i
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_whole_and_empty_tables(spark):
    table = spark.range(50)
    assert {r["id"]: r["sum"] for r in with_running(table, [], ["id"], sums={"sum": F.col("id")}).collect()} == {i: i * (i + 1) // 2 for i in range(50)}
    assert with_running(table.where("id < 0"), [], ["id"], ["id"]).columns == ["id", "previous_id"]


def test_equals_loops_for_groups_in_several_partitions(spark, split):
    test_equals_loops_for_large_and_small_groups(spark)
    test_whole_and_empty_tables(spark)


def test_runs_go_on_across_partitions(spark, split):
    """Long and short runs; every row comes twice, and groups and values may be missing."""
    rng = random.Random(3)
    sizes = {"most": 1000, "some": 150, None: 150} | {f"g{i}": 1 for i in range(100)}
    rows = [(g, i, rng.choice(["x", "y", None]) if i % 500 < 200 else "z") for g, n in sizes.items() for i in range(n) for _ in range(2)]
    rows[1::2] = rows[::2]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "g string, i int, v string").repartition(5)
    found = with_running(table, ["g"], ["i"], ["v"], {"rows": F.lit(1)}, runs="run").collect()
    want = []
    for _, members in groupby(rows, key=lambda r: r[0]):
        run, before = 1, None
        for k, (g, i, v) in enumerate(members):
            run += k > 0 and v != before
            want.append((g, i, v, before, k + 1, run))
            before = v
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
