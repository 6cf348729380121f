"""Daily orders and item revenue, kept current as order and item exports stream in.

Both exports form one stream. Stored by buckets of the order id are each
order's date and the summed price of its items, which wait there if the order
has not arrived yet; next to them, each bucket's part of the day table. A
batch updates only the buckets it touches, so no row is kept in the stream's
own state and none is ever too late. The day table is the sum over buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.streaming.store import BucketStore
from mercato.streaming.upsert import start, touched_buckets

PARTS = "order_id string, purchase_date date, orders bigint, revenue decimal(38,2)"
DAYS = "purchase_date date, orders bigint, revenue decimal(38,2)"


def start_daily_kpis(orders: DataFrame, items: DataFrame, table_path: str, checkpoint_path: str, buckets: int = 32, **trigger) -> StreamingQuery:
    """Start updating the day table at ``table_path`` from an order stream and an item stream."""
    store = BucketStore(orders.sparkSession, table_path, buckets)
    nothing = F.lit(None)
    dated = orders.select(
        "order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"), F.lit(1).cast("bigint").alias("orders"), nothing.cast("decimal(38,2)").alias("revenue")
    )
    sold = items.select("order_id", nothing.cast("date").alias("purchase_date"), F.lit(0).cast("bigint").alias("orders"), F.col("price").cast("decimal(38,2)").alias("revenue"))

    def merge(rows: DataFrame, batch: int) -> None:
        touched = touched_buckets(rows.select(store.bucket("order_id").alias("bucket")))
        if not touched:
            return
        before = {b: v for b, v in store.versions(batch).items() if b in touched}
        parts = rows.unionByName(store.read("orders", PARTS, before)).withColumn("is_order", F.col("orders") > 0)
        parts = parts.groupBy("order_id", "purchase_date", "is_order").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
        parts = parts.withColumn("bucket", store.bucket("order_id"))
        prices = parts.where("not is_order and order_id is not null").select("order_id", F.col("revenue").alias("price"))
        days = parts.where("is_order").drop("revenue").join(prices, "order_id", "left")
        revenue = F.sum(F.coalesce(F.col("price") * F.col("orders"), F.lit(0))).cast("decimal(38,2)")
        days = days.groupBy("bucket", "purchase_date").agg(F.sum("orders").alias("orders"), revenue.alias("revenue"))
        store.write(batch, touched, {"orders": parts.drop("is_order"), "days": days})

    return start(dated.unionByName(sold), merge, checkpoint_path, **trigger)


def daily_kpis(spark: SparkSession, table_path: str) -> DataFrame:
    """The current day table: ``purchase_date`` (NULL for orders without one), ``orders``, ``revenue`` (0.00 when none)."""
    store = BucketStore(spark, table_path)
    days = store.read("days", DAYS, store.versions())
    return days.groupBy("purchase_date").agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
