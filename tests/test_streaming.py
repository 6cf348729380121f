"""Streaming jobs on small made-up export files: arrival order, late items,
re-exported rows and restarts."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import Observation
from pyspark.sql import functions as F

from mercato.plans.star import FACT_ORDER_ITEMS_SQL
from mercato.sources.schemas import ORDER_ITEMS, PURCHASE_ORDERS, REVIEWS, SPECS
from mercato.sources.tables import read_table
from mercato.streaming.daily_kpis import daily_kpis, start_daily_kpis
from mercato.streaming.overdue import EVENTS, overdue_alerts, start_overdue_alerts
from mercato.streaming.sales_fact import refresh_sales_fact, sales_fact
from mercato.streaming.store import BucketStore
from mercato.streaming.upsert import current_table, read_export_stream, start_upsert, touched_buckets
from tests.oracle import assert_same, duck

T = dt.datetime


def drop_file(spark, rows, schema, folder, name, mtime):
    """Write one export file (made-up rows) into a watched folder."""
    staged = os.path.join(folder + "_staged", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(staged, part), target)
    os.utime(target, (mtime, mtime))


def order(oid, day, status="delivered"):
    return (oid, "c1", status, T(2022, 1, day, 12), None, None, None, None)


def orders_table(spark, path):
    return {r.order_id: r.order_status for r in current_table(spark, path, PURCHASE_ORDERS.schema()).collect()}


def test_later_file_wins_and_restart_resumes(spark, scratch):
    schema = PURCHASE_ORDERS.schema()
    watched, table, ckpt = (os.path.join(scratch, d) for d in ("in", "table", "ckpt"))
    now = time.time() - 1000
    drop_file(spark, [order("o1", 1), order("o2", 2)], schema, watched, "f0", now)

    def run():
        start_upsert(read_export_stream(spark, watched, schema), table, ckpt, ["order_id"], buckets=4).awaitTermination()

    run()
    assert orders_table(spark, table) == {"o1": "delivered", "o2": "delivered"}
    drop_file(spark, [order("o2", 2, "canceled"), order("o3", 3)], schema, watched, "f1", now + 1)
    run()
    run()
    assert orders_table(spark, table) == {"o1": "delivered", "o2": "canceled", "o3": "delivered"}


def test_grouping_of_files_into_batches_does_not_matter(spark, scratch):
    schema = PURCHASE_ORDERS.schema()
    now = time.time() - 1000
    # The later file has the smaller name; its own last row wins.
    files = [("z", [order("o1", 1, "created"), order("o2", 1)], now), ("a", [order("o1", 1, "approved"), order("o1", 1, "shipped")], now + 5)]
    found = []
    for apart in (True, False):
        watched, table, ckpt = (os.path.join(scratch, f"{d}{apart}") for d in ("in", "table", "ckpt"))
        for k, (name, rows, mtime) in enumerate(files):
            drop_file(spark, rows, schema, watched, name, mtime)
            if apart or k == len(files) - 1:
                start_upsert(read_export_stream(spark, watched, schema), table, ckpt, ["order_id"]).awaitTermination()
        found.append(orders_table(spark, table))
    assert found == [{"o1": "shipped", "o2": "delivered"}] * 2


def test_a_repeated_batch_starts_from_the_one_before(spark, scratch):
    store = BucketStore(spark, os.path.join(scratch, "table"), 4)

    def rows(*values):
        return spark.createDataFrame([(v, 1) for v in values], "v string, bucket int")

    store.write(0, [1], {"t": rows("first")})
    store.write(1, [1], {"t": rows("failed after writing")})
    assert [r.v for r in store.read("t", "v string", store.versions(before=1)).collect()] == ["first"]
    store.write(1, [1], {"t": rows("again")})
    assert [r.v for r in store.read("t", "v string", store.versions()).collect()] == ["again"]


def test_items_before_their_order_still_count(spark, scratch):
    orders_dir, items_dir = os.path.join(scratch, "orders"), os.path.join(scratch, "items")
    table, ckpt = os.path.join(scratch, "days"), os.path.join(scratch, "ckpt")
    now = time.time() - 1000

    def item(oid, n, price):
        return (oid, n, "p1", "s1", T(2022, 1, 5), Decimal(price), Decimal("1.00"))

    def run():
        orders = read_export_stream(spark, orders_dir, PURCHASE_ORDERS.schema())
        start_daily_kpis(orders, read_export_stream(spark, items_dir, ORDER_ITEMS.schema()), table, ckpt).awaitTermination()
        return {r.purchase_date: (r.orders, r.revenue) for r in daily_kpis(spark, table).collect()}

    drop_file(spark, [order("o1", 1)], PURCHASE_ORDERS.schema(), orders_dir, "o0", now)
    # The item of o2 arrives before o2 itself.
    drop_file(spark, [item("o1", 1, "10.00"), item("o2", 1, "7.50")], ORDER_ITEMS.schema(), items_dir, "i0", now)
    assert run() == {dt.date(2022, 1, 1): (1, Decimal("10.00"))}
    drop_file(spark, [order("o2", 1), order("o3", 2)], PURCHASE_ORDERS.schema(), orders_dir, "o1", now + 1)
    assert run() == {dt.date(2022, 1, 1): (2, Decimal("17.50")), dt.date(2022, 1, 2): (1, Decimal("0.00"))}


def test_a_late_load_gives_the_same_fact(spark, tables_dir, scratch):
    """Thirds of the tables by order; the second arrives last."""
    tables = [read_table(spark, tables_dir, n) for n in ("order_items", "purchase_orders", "payments", "reviews")]
    third = F.pmod(F.xxhash64("order_id"), F.lit(3))
    for load in (1, 3, 2):
        assert refresh_sales_fact(spark, f"{scratch}/fact", load, *(t.where(third == load - 1) for t in tables), buckets=4)
    assert not refresh_sales_fact(spark, f"{scratch}/fact", 2, *tables)
    assert_same(sales_fact(spark, f"{scratch}/fact"), duck(tables_dir), FACT_ORDER_ITEMS_SQL)


def test_sales_fact_reads_a_load_once(spark, scratch, tables_dir):
    items, *others = (read_table(spark, tables_dir, n) for n in ("order_items", "purchase_orders", "payments", "reviews"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert refresh_sales_fact(spark, f"{scratch}/fact", 1, items.mapInArrow(counted, items.schema), *others, buckets=4)
    assert read.value == sales_fact(spark, f"{scratch}/fact").count() == items.count()


def test_buckets_are_seen_while_a_load_is_stored(spark, scratch):
    """Made-up order ids, one of them missing."""
    rows = spark.createDataFrame([(o,) for o in ("a", "b", "b", None)], "order_id string")
    bucket, seen = BucketStore(spark, scratch, 1000).bucket("order_id").alias("bucket"), [Observation(), Observation()]
    for part, written in zip((rows, rows.limit(0)), seen, strict=True):
        part.observe(written, F.collect_set(bucket).alias("buckets")).write.parquet(f"{scratch}/{seen.index(written)}")
    assert touched_buckets(seen) == touched_buckets(rows.select(bucket))
    assert len(touched_buckets(seen)) == 3


def test_a_load_without_rows_changes_nothing(spark, scratch):
    """Made-up rows: an item without an order, a payment without an order id and repeated payments."""
    schemas = [ORDER_ITEMS.schema(), PURCHASE_ORDERS.schema(), SPECS["payments"].schema(), REVIEWS.schema(exclude=("review_key",))]
    rows = [[(o, 1, "p", "s", None, Decimal("5.00"), None) for o in ("o1", "o2")], [order("o1", 1)], [(o, 1, "card", 1, Decimal("2.00")) for o in ("o1", "o1", None)], []]
    for load, tables in enumerate(([[]] * 4, rows, [[]] * 4)):
        assert refresh_sales_fact(spark, f"{scratch}/fact", load, *map(spark.createDataFrame, tables, schemas))
        found = {r.order_id: (r.payment_value, r.purchase_date) for r in sales_fact(spark, f"{scratch}/fact").collect()}
        assert found == ({"o1": (Decimal("4.00"), dt.date(2022, 1, 1)), "o2": (None, None)} if load else {})


def test_overdue_orders_are_reported_once(spark, scratch):
    """Made-up orders with estimates at midnight of the 5th; the stream is stopped twice."""
    estimate = T(2022, 1, 5)

    def placed(oid, day, status="shipped", due=estimate):
        return (oid, T(2022, 1, day), False, f"c-{oid}", status, due)

    def delivered(oid, day, hour=0):
        return (oid, T(2022, 1, day, hour), True, None, None, None)

    days = [
        [placed(o, 1) for o in ("in time", "late", "never", "at the minute")] + [placed("canceled", 1, "canceled"), placed("no estimate", 1, due=None), delivered("early bird", 2)],
        [placed("early bird", 3), delivered("in time", 4), delivered("at the minute", 5), placed("other", 5, due=T(2022, 2, 1))],
        [delivered("other", 6), placed("due before it was placed", 6)],
        [delivered("late", 7), delivered("due before it was placed", 7, 1)],
    ]
    found = []
    for k, events in enumerate(days):
        drop_file(spark, events, EVENTS, f"{scratch}/in", f"f{k}", time.time() - 1000 + k)
        if k == 1:
            continue
        start_overdue_alerts(spark.readStream.schema(EVENTS).parquet(f"{scratch}/in"), f"{scratch}/alerts", f"{scratch}/ckpt").awaitTermination()
        found.append(sorted(tuple(r) for r in overdue_alerts(spark, f"{scratch}/alerts").collect()))
    alert = {o: (o, f"c-{o}", estimate) for o in ("late", "never", "due before it was placed")}
    assert found[0] == []
    assert found[1] == found[2] == [alert["due before it was placed"], alert["late"], alert["never"]]


def test_a_delivery_that_is_told_late_still_counts(spark, scratch):
    """Made-up orders; the delivery of the first comes after later events."""
    due = T(2022, 1, 9)
    files = [
        [(o, T(2022, 1, 1), False, "c", "shipped", due) for o in ("o1", "o2")],
        [("o3", T(2022, 1, 8), False, "c", "shipped", T(2022, 2, 1))],
        [("o1", T(2022, 1, 7), True, None, None, None)],
        [("o3", T(2022, 1, 10), True, None, None, None)],
    ]
    for k, events in enumerate(files):
        drop_file(spark, events, EVENTS, f"{scratch}/in", f"f{k}", time.time() - 1000 + k)
        start_overdue_alerts(spark.readStream.schema(EVENTS).parquet(f"{scratch}/in"), f"{scratch}/alerts", f"{scratch}/ckpt").awaitTermination()
    assert [tuple(r) for r in overdue_alerts(spark, f"{scratch}/alerts").collect()] == [("o2", "c", due)]
