"""Exact quantiles against sorting."""

from __future__ import annotations

import random

import pytest

from mercato.operators.quantiles import exact_quantiles

SHARES = [(1, 100), (1, 2), (9, 10), (1, 1)]


@pytest.mark.parametrize("bins", [2, 1024])
def test_equals_sorting(spark, bins):
    rng = random.Random(4)
    groups = {
        "many": [rng.randrange(-(2**60), 2**60) for _ in range(500)],
        None: [rng.randrange(5) for _ in range(300)],
        "one": [7],
        "same": [3] * 100,
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [("many", None), ("none", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", SHARES, bins=bins).collect()
    assert {r["g"]: (r["n"], r["quantiles"]) for r in found} == {
        g: (len(v), [sorted(v)[-(-a * len(v) // b) - 1] for a, b in SHARES]) for g, v in groups.items()
    }


def test_whole_and_empty_tables(spark):
    table = spark.range(10)
    assert [tuple(r) for r in exact_quantiles(table, [], "id", [(1, 2)]).collect()] == [(10, [4])]
    assert exact_quantiles(table.where("id < 0"), [], "id", [(1, 2)]).collect() == []
