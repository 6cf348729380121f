"""Forecasts: how good they are on orders they haven't seen, and that nothing later than their start matters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato.plans.forecasts import forecast_category_sales, late_delivery_risk, slower_than
from mercato.sources.tables import TableSet
from tests.conftest import data_dir

YEAR, MONDAY = dt.date(2023, 1, 1), dt.date(2023, 7, 31)


def ranked_right(rows: list[tuple[float, bool]]) -> float:
    """The share of pairs of a late and an on-time order in which the late one has more; equal ones count half."""
    values = sorted({v for v, _ in rows})
    place = {v: i for i, v in enumerate(values)}
    late, on_time = [0] * len(values), [0] * len(values)
    for v, is_late in rows:
        (late if is_late else on_time)[place[v]] += 1
    right, below = 0.0, 0
    for a, b in zip(late, on_time, strict=True):
        right += a * (below + b / 2)
        below += b
    return right / (sum(late) * below)


def test_risk_ranks_orders_and_matches_the_late_share(spark):
    t = TableSet(spark, data_dir("sf0.1"))
    risk = late_delivery_risk(t.purchase_orders, t.order_items, t.buyers, t.sellers, YEAR)
    assert risk.count() == t.purchase_orders.where(F.col("order_purchase_timestamp") >= F.lit(YEAR)).count()
    promise = F.timestamp_diff("SECOND", "order_estimated_delivery_date", "order_purchase_timestamp")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    rows = risk.join(t.purchase_orders, "order_id").select("risk", promise.alias("promise"), late.alias("late")).where("late IS NOT NULL").collect()
    assert all(0 <= r["risk"] <= 1 for r in rows)
    by_risk, by_promise = (ranked_right([(r[c], r["late"]) for r in rows]) for c in ("risk", "promise"))
    assert by_risk > by_promise - 0.01
    assert sum(r["risk"] for r in rows) / len(rows) == pytest.approx(sum(r["late"] for r in rows) / len(rows), abs=0.02)


def test_risk_uses_only_what_was_known(spark, tables_dir):
    t = TableSet(spark, tables_dir)
    new = F.col("order_purchase_timestamp") >= F.lit(YEAR)
    changed = t.purchase_orders
    for column in ("order_delivered_customer_date", "order_delivered_carrier_date", "order_approved_at"):
        changed = changed.withColumn(column, F.when(~new, F.col(column)))
    found, again = ({r[0]: r[1] for r in late_delivery_risk(o, t.order_items, t.buyers, t.sellers, YEAR).collect()} for o in (t.purchase_orders, changed))
    assert found == pytest.approx(again)


def test_risk_without_history_or_estimate(spark, tables_dir):
    t = TableSet(spark, tables_dir)
    orders = t.purchase_orders.withColumn("order_estimated_delivery_date", F.when(F.col("order_status") != "delivered", F.col("order_estimated_delivery_date")))
    rows = late_delivery_risk(orders, t.order_items.limit(0), t.buyers, t.sellers, dt.date(2020, 1, 1)).join(orders, "order_id").collect()
    assert {(r["order_status"] == "delivered", r["risk"]) for r in rows} == {(True, 0.0), (False, 0.5)}


def test_deliveries_are_counted_only_for_promises_that_occur(spark):
    took = spark.createDataFrame([("a", 1), ("a", 5), ("a", 5), ("a", 9), ("b", 2), (None, 3)], "seller string, took int")
    promises = spark.createDataFrame([("a", 5), ("a", 5), ("a", 480), ("c", 1), (None, 3)], "seller string, promised int")
    assert sorted(tuple(r) for r in slower_than(took, promises, "seller").collect()) == [("a", 5, 4, 2.0), ("a", 480, 4, 0.0)]


def test_forecast_is_as_good_as_a_plain_one(spark):
    t = TableSet(spark, data_dir("sf0.1"))
    rows = forecast_category_sales(t.order_items, t.purchase_orders, t.products, MONDAY).collect()
    sold = t.order_items.join(t.purchase_orders, "order_id").join(t.products, "product_id", "left")
    sold = sold.select("product_category_name", F.date_diff("order_purchase_timestamp", F.lit(MONDAY)).alias("day"))
    before = {r[0]: r[1] / 8 for r in sold.where("day BETWEEN -56 AND -1").groupBy("product_category_name").count().collect()}
    weeks = {(r[0], r[1]): r[2] for r in sold.where("day BETWEEN 0 AND 55").groupBy("product_category_name", F.expr("day div 7")).count().collect()}
    categories = {r[0] for r in sold.where("day < 0").select("product_category_name").distinct().collect()}
    units = {(r["product_category_name"], (r["week_start"] - MONDAY).days // 7): r["units"] for r in rows}
    assert len(rows) == len(units)
    assert units == {(c, k): weeks.get((c, k), 0) for c in categories for k in range(8)}
    plain = sum(abs(u - before.get(c, 0)) for (c, _), u in units.items())
    assert sum(abs(r["units"] - r["forecast"]) for r in rows) <= 1.02 * plain


def test_forecast_ignores_later_sales(spark, tables_dir):
    t = TableSet(spark, tables_dir)
    earlier = t.purchase_orders.where(F.col("order_purchase_timestamp") < F.lit(MONDAY))
    found, again = ({r[:2]: r["forecast"] for r in forecast_category_sales(t.order_items, o, t.products, MONDAY).collect()} for o in (t.purchase_orders, earlier))
    assert found == pytest.approx(again)
    assert forecast_category_sales(t.order_items, earlier.limit(0), t.products, MONDAY).count() == 0
