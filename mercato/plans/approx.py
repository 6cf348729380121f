"""Approximate aggregates for very large tables.

* ``approx_people_by_state``: distinct people per state from theta sketches,
  merged map-side like any partial aggregate. A sketch keeps up to 2**14
  hashes, so smaller groups are counted exactly and the standard error of
  larger ones is below 1%; memory per state is bounded however many people it has.
* ``approx_delivery_quantiles``: median and 90th percentile of delivery time
  per state from ``percentile_approx`` (a mergeable quantile summary whose
  rank error is at most ``1/accuracy`` of the group's size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import seconds_between


def approx_people_by_state(buyers: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct non-NULL people per buyer state (NULL state a group),
    within 5% of the exact count and exact below ``2**log_size`` people."""
    sketch = F.theta_sketch_agg("customer_unique_id", log_size)
    people = F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")
    return buyers.groupBy("customer_state").agg(people.alias("occurrence"))


def approx_delivery_quantiles(buyers: DataFrame, purchase_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th and 90th percentile of purchase-to-delivery
    seconds per buyer state, over orders that reached the customer."""
    durations = (
        purchase_orders.where(F.col("order_delivered_customer_date").isNotNull())
        .select(
            "customer_id",
            seconds_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias("seconds"),
        )
        .join(buyers.select("customer_id", "customer_state"), "customer_id")
    )
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return durations.groupBy("customer_state").agg(F.count("seconds").alias("n"), q.alias("q")).select(
        "customer_state",
        "n",
        F.col("q").getItem(0).cast("bigint").alias("p50_seconds"),
        F.col("q").getItem(1).cast("bigint").alias("p90_seconds"),
    )
