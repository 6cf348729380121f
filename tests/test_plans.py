"""Physical plans: every query stays in the JVM, joins on keys, pushes its
filters into the Parquet scan and reads only the columns it needs."""

from __future__ import annotations

import contextlib
import io

import pytest

from mercato import jobs

READ_ONLY = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == "mercato.jobs"
    and name not in {"build_star_schema", "build_funnel_model", "ingest_funnel", "assign_review_key"}
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_no_cartesian_joins_no_windows(spark, tables_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"
    # Rankings and "latest" picks are aggregates, so no window gathers a whole table into one task.
    assert "Window " not in plan and "WindowGroupLimit" not in plan, f"{name} plans a window"


def test_filter_reaches_the_scan(spark, tables_dir):
    plan = plan_text(jobs.delivery_durations(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(order_delivered_customer_date)]" in plan


def test_lookup_by_id_pushes_equality(spark, tables_dir):
    from mercato.plans.funnel import lookup_seller
    from mercato.sources.tables import read_table

    plan = plan_text(lookup_seller(read_table(spark, tables_dir, "sellers"), "abc"))
    assert "EqualTo(seller_id,abc)" in plan


def test_columns_are_pruned(spark, tables_dir):
    plan = plan_text(jobs.revenue_by_state(spark, tables_dir))
    assert "ReadSchema: struct<order_id:string,price:decimal(10,2)>" in plan
    assert "ReadSchema: struct<customer_id:string,customer_state:string>" in plan
    assert "order_status" not in plan


def test_item_rows_are_aggregated_before_joining(spark, tables_dir):
    plan = plan_text(jobs.seller_ratings(spark, tables_dir))
    # Partial aggregation on both sides of the order join, then per seller.
    assert plan.count("HashAggregate") >= 6


def test_rows_are_repeated_for_kpi_levels_in_small_tasks(spark, tables_dir):
    assert "REPARTITION_BY_NUM" in plan_text(jobs.mart_marketplace_kpis(spark, tables_dir))


def test_address_periods_come_from_one_pass_over_the_orders(spark, tables_dir):
    plan = plan_text(jobs.customer_moves(spark, tables_dir))
    # The orders in sequence, and what their partitions hand on.
    assert plan.count("ReadSchema: ") == 2 and "SortMergeJoin" not in plan
