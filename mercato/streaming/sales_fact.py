"""A stored sales fact that follows numbered loads of orders, items, payments and reviews.

Next to the fact, one row per order keeps what later loads can change: the
order's dates, the sum of its payments and its latest review. A load is merged
into the buckets of orders that it touches (see ``store``); late payments and
reviews so reach the items that earlier loads brought.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.plans.star import FACT_COLUMNS, order_dates, order_payment_totals
from mercato.streaming.store import BucketStore
from mercato.streaming.upsert import stored_schema, touched_buckets

ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
FACT_SCHEMA = (
    "order_id string, order_item_id int, customer_id string, product_id string, seller_id string, price decimal(10,2), freight_value decimal(10,2), "
    "payment_value decimal(20,2), review_score int, purchase_date date, delivered_date date, estimated_delivery_date date"
)


def order_changes(load: int, purchase_orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """What a load says about each order; rows of one order are still apart."""
    dates = order_dates(purchase_orders)
    sale = F.struct(F.lit(load).cast("long").alias("load"), *(c for c in dates.columns if c != "order_id"))
    review = F.struct("review_creation_date", "review_answer_timestamp", "review_score")
    parts = [dates.select("order_id", sale.alias("sale")), order_payment_totals(payments), reviews.select("order_id", review.alias("review"))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def refresh_sales_fact(
    spark: SparkSession,
    path: str,
    load: int,
    order_items: DataFrame,
    purchase_orders: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    buckets: int = 32,
) -> bool:
    """Bring the fact stored at ``path`` up to date with load number ``load``; False if it was merged before.

    Loads bring new item, payment and review rows; equal rows within a load
    each count. An order that comes again takes the dates of the load with the
    higher number. Merge loads one at a time; a load that arrives late gives
    the same fact as one in order.
    """
    store = BucketStore(spark, path, buckets)
    if store.holds(load):
        return False
    # The load is read once; the steps below start from its stored rows and the buckets seen on the way.
    version, key = store.new_version(load), store.bucket("order_id").alias("bucket")
    arrived, seen = [], []
    for name, rows in (("orders", order_changes(load, purchase_orders, payments, reviews)), ("items", order_items.select(*ITEM_COLUMNS))):
        folder = f"{path}/arrived-{name}/{version}"
        seen.append(Observation())
        rows.observe(seen[-1], F.collect_set(key).alias("buckets")).write.parquet(folder)
        arrived.append(spark.read.schema(rows.schema).parquet(folder))
    changes, items = arrived
    touched = touched_buckets(seen)
    if not touched:
        return True
    before = {b: v for b, v in store.versions().items() if b in touched}
    orders_schema = stored_schema(changes.schema)
    orders = (
        changes.unionByName(store.read("orders", orders_schema, before))
        .groupBy("order_id")
        .agg(F.max("sale").alias("sale"), F.sum("payment_value").cast("decimal(20,2)").alias("payment_value"), F.max("review").alias("review"))
    )
    store.write_table("orders", version, orders.select("*", key))
    orders = store.read("orders", orders_schema, dict.fromkeys(touched, version))
    by_order = orders.select("order_id", "sale.*", "payment_value", "review.review_score")
    items = items.unionByName(store.read("fact", FACT_SCHEMA, before).select(*ITEM_COLUMNS))
    store.write_table("fact", version, items.join(by_order, "order_id", "left").select(*FACT_COLUMNS, key))
    store.publish(load, touched, version)
    return True


def sales_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact stored at ``path``."""
    store = BucketStore(spark, path)
    return store.read("fact", FACT_SCHEMA, store.versions())
