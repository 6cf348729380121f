"""Alerts for orders whose estimated delivery date passes without a delivery.

Orders and deliveries form one stream of events. Orders that still wait for
something are stored by buckets (see ``store``), and each batch is merged into
them. The latest event so far is the stream's time, so an order is reported
with the batch that passes its estimate, and catching up after a stop gives the
same alerts. A batch's alerts and what still waits after it become current
together, so nothing is lost or told twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.session import stored
from mercato.streaming.store import BucketStore
from mercato.streaming.upsert import start

EVENTS = "order_id string, happened_at timestamp_ntz, delivered boolean, customer_id string, order_status string, order_estimated_delivery_date timestamp_ntz"
ALERTS = "order_id string, customer_id string, order_estimated_delivery_date timestamp_ntz"
#: Orders without a delivery so far, and deliveries whose order hasn't come yet.
WAITING = "order_id string, delivered_at timestamp_ntz, placed struct<at: timestamp_ntz, customer_id: string, estimate: timestamp_ntz>"
#: How long a delivery waits for its order.
FORGET = "INTERVAL 365 DAYS"


def start_overdue_alerts(events: DataFrame, alerts_path: str, checkpoint_path: str, buckets: int = 32, **trigger) -> StreamingQuery:
    """Start adding alerts to the tables at ``alerts_path`` from a stream with the columns of ``EVENTS``.

    A row of ``events`` says that an order was placed or delivered; they come about in the order of ``happened_at``.
    Orders without an estimate and canceled ones are never reported.
    """
    store = BucketStore(events.sparkSession, alerts_path, buckets)
    estimate = F.when(~F.col("order_status").eqNullSafe("canceled"), F.col("order_estimated_delivery_date"))
    is_delivery = F.coalesce("delivered", F.lit(False))
    rows = events.where("order_id IS NOT NULL AND happened_at IS NOT NULL").select(
        "order_id",
        F.when(is_delivery, F.col("happened_at")).alias("delivered_at"),
        F.when(~is_delivery, F.struct(F.col("happened_at").alias("at"), "customer_id", estimate.alias("estimate"))).alias("placed"),
    )

    def merge(rows: DataFrame, batch: int) -> None:
        before = store.versions(batch)
        times = rows.select(F.coalesce("delivered_at", "placed.at").alias("latest")).unionByName(store.read("clock", "latest timestamp_ntz", before))
        latest = times.agg(F.max("latest")).first()[0]
        if latest is None:
            return
        now = F.lit(str(latest)).cast("timestamp_ntz")
        orders = rows.unionByName(store.read("waiting", WAITING, before)).groupBy("order_id").agg(F.min("delivered_at").alias("delivered_at"), F.max("placed").alias("placed"))
        due = F.col("placed.estimate")
        overdue = F.coalesce((due < now) & (F.col("delivered_at").isNull() | (F.col("delivered_at") > due)), F.lit(False))
        waits = F.when(F.col("placed").isNull(), F.col("delivered_at") > now - F.expr(FORGET)).otherwise(F.col("delivered_at").isNull() & due.isNotNull())
        orders = stored(orders.select("*", overdue.alias("overdue"), store.bucket("order_id").alias("bucket")).where(F.col("overdue") | waits), "open-orders")
        alerts = orders.where("overdue").select("order_id", "placed.customer_id", due.alias("order_estimated_delivery_date"), "bucket")
        tables = {"alerts": alerts, "waiting": orders.where("NOT overdue").drop("overdue"), "clock": orders.sparkSession.range(1).select(now.alias("latest"), F.lit(0).alias("bucket"))}
        store.write(batch, list(range(buckets)), tables)

    return start(rows, merge, checkpoint_path, **trigger)


def overdue_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts so far."""
    return BucketStore(spark, alerts_path).read_all("alerts", ALERTS)
