"""Delivery and shipping performance.

Durations are exact to the microsecond and truncated toward zero to whole
seconds or days (``mercato.functions.metrics``). An order is late when it
reached the customer strictly after its estimate, compared as timestamps.

Item-weighted measures (per seller, per category) join the item rows to the
per-order duration on the unique ``order_id`` and aggregate per key with
partial aggregation. The join key is the order, never the seller or
product, so a seller or category holding a third of all item rows is never
a single join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    dec0,
    is_late,
    mean_duration,
    micros_between,
    percent,
    rounded_ratio,
    seconds_between,
    truncated_mean_from_parts,
    unscaled,
)
from mercato.operators.quantiles import exact_quantiles
from mercato.plans.common import join_on_key, product_categories
from mercato.session import stored

PURCHASE = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"


def avg_delivery_time(purchase_orders: DataFrame) -> DataFrame:
    """Mean purchase-to-delivery time in whole days (truncated); negative durations count."""
    return purchase_orders.agg(mean_duration(F.col(PURCHASE), F.col(DELIVERED), MICROS_PER_DAY).alias("avg_days"))


AVG_DELIVERY_TIME_SQL = """
SELECT CAST(CASE WHEN count(d) = 0 THEN NULL ELSE sum(d) // (CAST(count(d) AS HUGEINT) * 86400000000) END AS BIGINT) AS avg_days
FROM (SELECT CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS HUGEINT) AS d FROM purchase_orders)
"""


def delivery_vs_estimate(purchase_orders: DataFrame) -> DataFrame:
    """Every order with delivered minus estimated, in whole seconds (positive is late)."""
    return purchase_orders.select(
        "order_id",
        DELIVERED,
        ESTIMATED,
        seconds_between(F.col(ESTIMATED), F.col(DELIVERED)).alias("estimated_actual_diff_seconds"),
    )


DELIVERY_VS_ESTIMATE_SQL = """
SELECT order_id, order_delivered_customer_date, order_estimated_delivery_date,
  CAST((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) // 1000000 AS BIGINT) AS estimated_actual_diff_seconds
FROM purchase_orders
"""


def late_delivery_count(purchase_orders: DataFrame) -> DataFrame:
    """Number of orders delivered strictly after their estimate."""
    return purchase_orders.agg(F.count_if(is_late(F.col(DELIVERED), F.col(ESTIMATED))).alias("late_orders"))


LATE_DELIVERY_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS late_orders FROM purchase_orders
WHERE order_delivered_customer_date > order_estimated_delivery_date
"""


def delivery_durations(purchase_orders: DataFrame) -> DataFrame:
    """Actual and promised time from purchase, for orders that reached the customer."""
    return purchase_orders.where(F.col(DELIVERED).isNotNull()).select(
        "order_id",
        PURCHASE,
        DELIVERED,
        ESTIMATED,
        seconds_between(F.col(PURCHASE), F.col(DELIVERED)).alias("actual_delivery_seconds"),
        seconds_between(F.col(PURCHASE), F.col(ESTIMATED)).alias("estimated_delivery_seconds"),
    )


DELIVERY_DURATIONS_SQL = """
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
  CAST((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) // 1000000 AS BIGINT) AS actual_delivery_seconds,
  CAST((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) // 1000000 AS BIGINT) AS estimated_delivery_seconds
FROM purchase_orders WHERE order_delivered_customer_date IS NOT NULL
"""


def by_order(order_items: DataFrame) -> DataFrame:
    """Item rows hash-partitioned on ``order_id``. Grouping by ``order_id`` and
    another key, then joining on ``order_id``, reuses this one shuffle."""
    return order_items.repartition("order_id")


def items_per_order_key(order_items: DataFrame, key: str) -> DataFrame:
    """``order_id``, ``key`` and ``item_rows`` (1 per item row), ready to meet
    an order-level table on ``order_id``: the join is many-to-one, so Spark
    broadcasts the order side when it is small and otherwise shuffles the
    item rows once; measures are then summed per key with partial
    aggregation."""
    return order_items.select("order_id", key, F.lit(1).alias("item_rows"))


def shipping_per_seller(purchase_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """``seller_id``, ``shipping_micros`` (exact sum) and ``shipped_rows`` over item rows
    of orders handed to the carrier at or after approval."""
    shipped = purchase_orders.where(
        F.col(APPROVED).isNotNull() & F.col(CARRIER).isNotNull() & (F.col(CARRIER) >= F.col(APPROVED))
    ).select("order_id", dec0(micros_between(F.col(APPROVED), F.col(CARRIER))).alias("micros"))
    return (
        items_per_order_key(order_items, "seller_id")
        .join(shipped, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum(F.col("micros") * F.col("item_rows")).alias("shipping_micros"),
            F.sum("item_rows").alias("shipped_rows"),
        )
    )


def seller_shipping_speed(purchase_orders: DataFrame, order_items: DataFrame, fastest_first: bool = True) -> DataFrame:
    """Mean approval-to-carrier time per seller in whole seconds, item-weighted.

    ``fastest_first`` gives the fastest ranking; ``False`` the slowest.
    """
    avg = truncated_mean_from_parts(F.col("shipping_micros"), F.col("shipped_rows"), MICROS_PER_SECOND)
    out = shipping_per_seller(purchase_orders, order_items).select("seller_id", avg.alias("avg_shipping_seconds"))
    order = F.col("avg_shipping_seconds").asc_nulls_last() if fastest_first else F.col("avg_shipping_seconds").desc()
    return out.orderBy(order, F.col("seller_id").asc_nulls_last())


def fastest_sellers(purchase_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    return seller_shipping_speed(purchase_orders, order_items, fastest_first=True)


def slowest_sellers(purchase_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    return seller_shipping_speed(purchase_orders, order_items, fastest_first=False)


SELLER_SHIPPING_SPEED_SQL = """
SELECT i.seller_id,
  CAST(sum(CAST(epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_approved_at) AS HUGEINT)) // (CAST(count(*) AS HUGEINT) * 1000000) AS BIGINT) AS avg_shipping_seconds
FROM purchase_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_approved_at IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
  AND o.order_delivered_carrier_date >= o.order_approved_at
GROUP BY i.seller_id
ORDER BY avg_shipping_seconds, i.seller_id NULLS LAST
"""


SLOWEST_SELLERS_SQL = SELLER_SHIPPING_SPEED_SQL.replace(
    "ORDER BY avg_shipping_seconds, i.seller_id NULLS LAST", "ORDER BY avg_shipping_seconds DESC, i.seller_id NULLS LAST"
)


def delivered_orders(purchase_orders: DataFrame) -> DataFrame:
    """Orders with a delivery-to-customer timestamp: ``order_id``, duration in
    microseconds, and whether it was late."""
    return purchase_orders.where(F.col(DELIVERED).isNotNull()).select(
        "order_id",
        "customer_id",
        dec0(micros_between(F.col(PURCHASE), F.col(DELIVERED))).alias("micros"),
        is_late(F.col(DELIVERED), F.col(ESTIMATED)).alias("late"),
    )


def delivery_time_by_state(buyers: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Mean purchase-to-delivery time per buyer state in whole seconds, slowest first."""
    per_state = (
        delivered_orders(purchase_orders)
        .join(buyers.select("customer_id", "customer_state"), "customer_id")
        .groupBy("customer_state")
        .agg(F.sum("micros").alias("micros"), F.count("micros").alias("n"))
    )
    return per_state.select(
        "customer_state",
        truncated_mean_from_parts(F.col("micros"), F.col("n"), MICROS_PER_SECOND).alias("avg_delivery_seconds"),
    ).orderBy(F.col("avg_delivery_seconds").desc(), F.col("customer_state").asc_nulls_last())


DELIVERY_TIME_BY_STATE_SQL = """
SELECT customer_state,
  CAST(CASE WHEN count(d) = 0 THEN NULL ELSE sum(d) // (CAST(count(d) AS HUGEINT) * 1000000) END AS BIGINT) AS avg_delivery_seconds
FROM (
  SELECT b.customer_state, CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS HUGEINT) AS d
  FROM purchase_orders o JOIN buyers b ON o.customer_id = b.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL
)
GROUP BY customer_state
ORDER BY avg_delivery_seconds DESC, customer_state NULLS LAST
"""


def delivery_per_product(purchase_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per ``product_id`` over delivered item rows: ``micros`` (exact sum of
    purchase-to-delivery time), ``timed_rows`` (rows with a purchase time),
    ``rows`` and ``late_rows``."""
    return (
        items_per_order_key(order_items, "product_id")
        .join(delivered_orders(purchase_orders).drop("customer_id"), "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(F.col("micros") * F.col("item_rows")).alias("micros"),
            F.sum(F.when(F.col("micros").isNotNull(), F.col("item_rows"))).alias("timed_rows"),
            F.sum("item_rows").alias("rows"),
            F.sum(F.when(F.col("late"), F.col("item_rows")).otherwise(0)).alias("late_rows"),
        )
    )


def delivery_time_by_category(purchase_orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Mean purchase-to-delivery time of delivered items per category, fastest first."""
    per_category = (
        delivery_per_product(purchase_orders, order_items)
        .join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(F.sum("micros").alias("micros"), F.sum("timed_rows").alias("rows"))
    )
    return per_category.select(
        "product_category_name",
        truncated_mean_from_parts(F.col("micros"), F.col("rows"), MICROS_PER_SECOND).alias("avg_delivery_seconds"),
    ).orderBy(F.col("avg_delivery_seconds").asc_nulls_last(), F.col("product_category_name").asc_nulls_last())


DELIVERY_TIME_BY_CATEGORY_SQL = """
SELECT product_category_name,
  CAST(CASE WHEN count(d) = 0 THEN NULL ELSE sum(d) // (CAST(count(d) AS HUGEINT) * 1000000) END AS BIGINT) AS avg_delivery_seconds
FROM (
  SELECT p.product_category_name, CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS HUGEINT) AS d
  FROM purchase_orders o
  JOIN order_items i ON o.order_id = i.order_id
  JOIN products p ON i.product_id = p.product_id
  WHERE o.order_delivered_customer_date IS NOT NULL
)
GROUP BY product_category_name
ORDER BY avg_delivery_seconds, product_category_name NULLS LAST
"""


__all__ = [
    "avg_delivery_time",
    "delivery_vs_estimate",
    "late_delivery_count",
    "delivery_durations",
    "seller_shipping_speed",
    "fastest_sellers",
    "slowest_sellers",
    "delivery_time_by_state",
    "delivery_time_by_category",
    "delivered_orders",
    "delivery_per_product",
    "shipping_per_seller",
    "product_categories",
    "freight_share_by_state_pair",
]


def freight_share_by_state_pair(
    order_items: DataFrame, purchase_orders: DataFrame, buyers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Freight against price by seller state and buyer state: item rows with
    price and freight, their count, summed price and freight, and freight as
    a percentage of price (exact, rounded once to 2 places).

    Item rows take the buyer's state through their order (joined on the
    unique ``order_id``), are summed per seller and buyer state, and only
    then meet the seller table, so a hot seller is a partial aggregate, not
    a join partition. Rows whose order, buyer or seller is unknown drop.
    """
    order_state = purchase_orders.select("order_id", "customer_id").join(
        buyers.select("customer_id", "customer_state"), "customer_id"
    )
    per_seller = (
        order_items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
        .select("order_id", "seller_id", "price", "freight_value")
        .join(order_state.select("order_id", "customer_state"), "order_id")
        .groupBy("seller_id", "customer_state")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    )
    per_pair = (
        per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(F.sum("items").alias("items"), F.sum("price").alias("price"), F.sum("freight").alias("freight"))
    )
    share = rounded_ratio(unscaled(F.col("freight"), 2) * 100, unscaled(F.col("price"), 2), 2, 12)
    return per_pair.select(
        "seller_state",
        "customer_state",
        F.col("items").cast("bigint").alias("items"),
        F.col("price").cast("decimal(20,2)").alias("total_price"),
        F.col("freight").cast("decimal(20,2)").alias("total_freight"),
        share.alias("freight_pct_of_price"),
    ).orderBy(F.col("items").desc(), F.col("seller_state").asc_nulls_last(), F.col("customer_state").asc_nulls_last())


FREIGHT_SHARE_BY_STATE_PAIR_SQL = """
SELECT s.seller_state, b.customer_state, CAST(count(*) AS BIGINT) AS items,
  CAST(sum(i.price) AS DECIMAL(20,2)) AS total_price, CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS total_freight,
  CAST(CASE WHEN sum(i.price) = 0 THEN NULL ELSE
    CAST((2 * 100 * CAST(sum(i.freight_value) * 100 AS HUGEINT) * 100 + CAST(sum(i.price) * 100 AS HUGEINT)) // (2 * CAST(sum(i.price) * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01
  END AS DECIMAL(12,2)) AS freight_pct_of_price
FROM order_items i
JOIN purchase_orders o ON i.order_id = o.order_id
JOIN buyers b ON o.customer_id = b.customer_id
JOIN sellers s ON i.seller_id = s.seller_id
WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
GROUP BY 1, 2 ORDER BY items DESC, 1 NULLS LAST, 2 NULLS LAST
"""


def state_pair_delivery(
    order_items: DataFrame, purchase_orders: DataFrame, buyers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Delivery by seller state and buyer state over delivered item rows:
    ``items``, ``avg_delivery_seconds`` (exact mean, truncated) and
    ``late_item_pct`` (exact, rounded once to 2 places). Slowest first.

    Orders meet their buyer first; item rows join that on ``order_id``, are
    summed per seller and buyer state, and only then meet the seller table.
    """
    delivered = (
        delivered_orders(purchase_orders)
        .join(buyers.select("customer_id", "customer_state"), "customer_id")
        .select("order_id", "customer_state", "micros", "late")
    )
    per_seller = (
        order_items.select("order_id", "seller_id")
        .join(delivered, "order_id")
        .groupBy("seller_id", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("micros").alias("micros"),
            F.count("micros").alias("timed"),
            F.count_if(F.col("late")).alias("late"),
        )
    )
    per_pair = (
        per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(*[F.sum(c).alias(c) for c in ("items", "micros", "timed", "late")])
    )
    return per_pair.select(
        "seller_state",
        "customer_state",
        F.col("items").cast("bigint").alias("items"),
        truncated_mean_from_parts(F.col("micros"), F.col("timed"), MICROS_PER_SECOND).alias("avg_delivery_seconds"),
        percent(F.col("late"), F.col("items")).alias("late_item_pct"),
    ).orderBy(
        F.col("avg_delivery_seconds").desc(), F.col("seller_state").asc_nulls_last(), F.col("customer_state").asc_nulls_last()
    )


STATE_PAIR_DELIVERY_SQL = """
WITH d AS (
  SELECT s.seller_state, b.customer_state,
    CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS HUGEINT) AS us,
    o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
  FROM order_items i
  JOIN purchase_orders o ON i.order_id = o.order_id
  JOIN buyers b ON o.customer_id = b.customer_id
  JOIN sellers s ON i.seller_id = s.seller_id
  WHERE o.order_delivered_customer_date IS NOT NULL)
SELECT seller_state, customer_state, CAST(count(*) AS BIGINT) AS items,
  CAST(CASE WHEN count(us) = 0 THEN NULL ELSE sum(us) // (CAST(count(us) AS HUGEINT) * 1000000) END AS BIGINT) AS avg_delivery_seconds,
  CAST(CAST((2 * 10000 * CAST(count(*) FILTER (WHERE late) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS late_item_pct
FROM d GROUP BY 1, 2 ORDER BY avg_delivery_seconds DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST
"""


def median_delivery_time(buyers: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of purchase-to-delivery seconds per buyer state: the smallest durations that at
    least half, or nine in ten, of the state's deliveries don't exceed."""
    took = seconds_between(F.col(PURCHASE), F.col(DELIVERED)).alias("seconds")
    deliveries = purchase_orders.select("customer_id", took).join(buyers.select("customer_id", "customer_state"), "customer_id")
    found = exact_quantiles(deliveries, ["customer_state"], "seconds", [(1, 2), (9, 10)])
    return found.select("customer_state", "n", F.get("quantiles", F.lit(0)).alias("median_seconds"), F.get("quantiles", F.lit(1)).alias("p90_seconds"))


MEDIAN_DELIVERY_TIME_SQL = """
SELECT customer_state, count(*) AS n, CAST(quantile_disc(s, 0.5) AS BIGINT) AS median_seconds, CAST(quantile_disc(s, 0.9) AS BIGINT) AS p90_seconds
FROM (
  SELECT customer_state, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) // 1000000 AS s
  FROM purchase_orders o JOIN buyers b ON o.customer_id = b.customer_id)
WHERE s IS NOT NULL GROUP BY customer_state
"""


def delivery_promise_by_route(purchase_orders: DataFrame, order_items: DataFrame, buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state and buyer state the days within which nine in ten orders arrived, next to the mean days promised.

    Days are calendar days from the purchase. An order counts once on each of
    its routes; it needs a purchase, a delivery and an estimate. Unknown states are NULL.
    """
    dates = purchase_orders.select("order_id", "customer_id", PURCHASE, DELIVERED, ESTIMATED).dropna(subset=[PURCHASE, DELIVERED, ESTIMATED])
    needed, promised = (F.datediff(F.to_date(end), F.to_date(PURCHASE)).alias(name) for end, name in ((DELIVERED, "needed"), (ESTIMATED, "promised")))
    orders = dates.select("order_id", "customer_id", needed, promised).join(buyers.select("customer_id", "customer_state"), "customer_id", "left")
    sold = order_items.select("order_id", "seller_id").distinct().join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    route = ["seller_state", "customer_state"]
    taken = stored(sold.select("order_id", "seller_state").distinct().join(orders, "order_id").select(*route, "needed", "promised"), "routes")
    days = exact_quantiles(taken, route, "needed", [(9, 10)]).select(*route, F.get("quantiles", F.lit(0)).cast("int").alias("needed_days"))
    means = taken.groupBy(*route).agg(F.count(F.lit(1)).alias("orders"), rounded_ratio(F.sum("promised"), F.count("promised"), 2, 10).alias("avg_promised_days"))
    return join_on_key(means, days, route, "inner").select(*route, "orders", "needed_days", "avg_promised_days")


DELIVERY_PROMISE_BY_ROUTE_SQL = """
WITH r AS (
  SELECT DISTINCT o.order_id, seller_state, customer_state, date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS needed,
    date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS promised
  FROM purchase_orders o JOIN order_items i ON o.order_id = i.order_id LEFT JOIN sellers s ON i.seller_id = s.seller_id LEFT JOIN buyers b ON o.customer_id = b.customer_id
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
SELECT seller_state, customer_state, count(*) AS orders, CAST(quantile_disc(needed, 0.9) AS INTEGER) AS needed_days,
  CAST(sign(sum(promised)) * CAST((200 * abs(CAST(sum(promised) AS HUGEINT)) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_promised_days
FROM r GROUP BY seller_state, customer_state
"""
