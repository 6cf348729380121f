"""The command-line entry point."""

from __future__ import annotations

import os

from mercato.__main__ import main, query_names


def test_lists_every_query():
    names = query_names()
    assert "revenue_by_state" in names and "seller_cohort_retention" in names
    assert main(["--list"]) == 0


def test_writes_a_query_result(spark, tables_dir, scratch):
    out = os.path.join(scratch, "revenue")
    assert main(["revenue_by_state", tables_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("state_name").distinct().count() > 0
