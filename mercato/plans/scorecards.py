"""Scorecards: one row per seller, category or buyer state, combining measures
that the single-purpose queries compute one at a time.

Each measure is first aggregated to the scorecard's key on its own (partial
aggregation, so hot keys cost one small shuffle), then the per-key tables are
joined on the key with NULL-safe equality, since a NULL key is a group of
its own. Definitions are exactly those of the single-purpose queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import (
    MICROS_PER_SECOND,
    dec0,
    exact_mean_from_parts,
    is_late,
    micros_between,
    percent,
    truncated_mean_from_parts,
)
from mercato.plans.common import CATEGORY, ENGLISH, join_on_key, product_categories
from mercato.plans.customers import order_revenue
from mercato.plans.logistics import by_order
from mercato.plans.reviews import reviews_per_order


def order_facts(purchase_orders: DataFrame) -> DataFrame:
    """Per order: exact shipping microseconds (when handed to the carrier at or
    after approval), whether it reached the customer, and whether it was late."""
    shipped = (
        F.col("order_approved_at").isNotNull()
        & F.col("order_delivered_carrier_date").isNotNull()
        & (F.col("order_delivered_carrier_date") >= F.col("order_approved_at"))
    )
    delivered = F.col("order_delivered_customer_date").isNotNull()
    return purchase_orders.select(
        "order_id",
        F.when(shipped, dec0(micros_between(F.col("order_approved_at"), F.col("order_delivered_carrier_date")))).alias(
            "ship_micros"
        ),
        delivered.alias("delivered"),
        (delivered & is_late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))).alias("late"),
    )


def item_outcomes(order_items: DataFrame, purchase_orders: DataFrame, reviews: DataFrame, key: str) -> DataFrame:
    """Per ``key`` over its item rows, from one pass: ``items``, ``orders``,
    price and freight sums and counts, shipping microseconds and rows,
    delivered and late rows, and item × review score sums.

    Item rows are first collapsed per (order, key); each such row then meets
    its order and its order's review totals on the unique ``order_id``.
    """
    per_order = by_order(order_items).groupBy("order_id", key).agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum("freight_value").alias("freight_sum"),
        F.count("freight_value").alias("freight_n"),
    )
    rows = F.col("item_rows")
    return (
        per_order.join(order_facts(purchase_orders), "order_id", "left")
        .join(reviews_per_order(reviews), "order_id", "left")
        .groupBy(key)
        .agg(
            F.sum(rows).alias("items"),
            F.count("order_id").alias("orders"),
            F.sum("price_sum").alias("price_sum"),
            F.sum("price_n").alias("price_n"),
            F.sum("freight_sum").alias("freight_sum"),
            F.sum("freight_n").alias("freight_n"),
            F.sum(F.col("ship_micros") * rows).alias("ship_micros"),
            F.sum(F.when(F.col("ship_micros").isNotNull(), rows)).alias("ship_rows"),
            F.sum(F.when(F.col("delivered"), rows)).alias("delivered_rows"),
            F.sum(F.when(F.col("late"), rows)).alias("late_rows"),
            F.sum(F.col("score_sum") * rows).alias("score_sum"),
            F.sum(F.col("score_n") * rows).alias("score_n"),
        )
    )


def seller_scorecard(
    order_items: DataFrame, purchase_orders: DataFrame, reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Per seller in ``order_items``: state, items, orders, revenue, mean
    shipping seconds, late-item percentage and mean rating."""
    o = item_outcomes(order_items, purchase_orders, reviews, "seller_id")
    out = join_on_key(o, sellers.select("seller_id", "seller_state"), ["seller_id"])
    return out.select(
        "seller_id",
        "seller_state",
        F.col("items").cast("bigint").alias("items"),
        F.col("orders").cast("bigint").alias("orders"),
        F.col("price_sum").cast("decimal(20,2)").alias("revenue"),
        truncated_mean_from_parts(F.col("ship_micros"), F.col("ship_rows"), MICROS_PER_SECOND).alias("avg_shipping_seconds"),
        percent(F.coalesce("late_rows", F.lit(0)), F.col("delivered_rows")).alias("late_item_pct"),
        exact_mean_from_parts(F.col("score_sum"), F.col("score_n"), 0, 2, 10).alias("avg_rating"),
    )


def category_scorecard(
    order_items: DataFrame,
    products: DataFrame,
    category_translation: DataFrame,
    purchase_orders: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Per category of sold items: units, revenue, mean price and freight,
    late-delivery percentage and mean review score."""
    per_category = (
        item_outcomes(order_items, purchase_orders, reviews, "product_id")
        .join(product_categories(products, category_translation), "product_id")
        .groupBy(CATEGORY, ENGLISH)
        .agg(*[F.sum(c).alias(c) for c in ("items", "price_sum", "price_n", "freight_sum", "freight_n", "delivered_rows", "late_rows", "score_sum", "score_n")])
    )
    return per_category.select(
        CATEGORY,
        ENGLISH,
        F.col("items").cast("bigint").alias("units_sold"),
        F.col("price_sum").cast("decimal(20,2)").alias("total_revenue"),
        exact_mean_from_parts(F.col("price_sum"), F.col("price_n"), 2).alias("avg_price"),
        exact_mean_from_parts(F.col("freight_sum"), F.col("freight_n"), 2).alias("avg_freight_cost"),
        percent(F.coalesce("late_rows", F.lit(0)), F.col("delivered_rows")).alias("late_delivery_percentage"),
        exact_mean_from_parts(F.col("score_sum"), F.col("score_n"), 0, 2, 10).alias("avg_review_score"),
    )


def state_scorecard(buyers: DataFrame, purchase_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per buyer state: distinct people, orders, item revenue and mean delivery seconds."""
    people = buyers.groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("people"))
    delivered = F.col("order_delivered_customer_date").isNotNull()
    micros = F.when(delivered, dec0(micros_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))))
    per_state = (
        purchase_orders.select("order_id", "customer_id", micros.alias("micros"))
        .join(buyers.select("customer_id", "customer_state"), "customer_id")
        .join(order_revenue(order_items), "order_id", "left")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("order_revenue").alias("revenue"),
            F.sum("micros").alias("micros"),
            F.count("micros").alias("n"),
        )
    )
    out = join_on_key(people, per_state, ["customer_state"])
    return out.select(
        "customer_state",
        "people",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        truncated_mean_from_parts(F.col("micros"), F.col("n"), MICROS_PER_SECOND).alias("avg_delivery_seconds"),
    )


_SCORE_MEAN = "CAST(CASE WHEN count(r.review_score) = 0 THEN NULL ELSE CAST((2 * 100 * CAST(sum(r.review_score) AS HUGEINT) + count(r.review_score)) // (2 * count(r.review_score)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2))"

SELLER_SCORECARD_SQL = f"""
WITH s AS (SELECT seller_id, CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
    CAST(sum(price) AS DECIMAL(20,2)) AS revenue FROM order_items GROUP BY seller_id),
sh AS (SELECT i.seller_id,
    CAST(sum(CAST(epoch_us(o.order_delivered_carrier_date) - epoch_us(o.order_approved_at) AS HUGEINT)) // (CAST(count(*) AS HUGEINT) * 1000000) AS BIGINT) AS avg_shipping_seconds
  FROM purchase_orders o JOIN order_items i ON o.order_id = i.order_id
  WHERE o.order_approved_at IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL AND o.order_delivered_carrier_date >= o.order_approved_at
  GROUP BY i.seller_id),
lt AS (SELECT i.seller_id,
    CAST(CAST((2 * 10000 * CAST(count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS late_item_pct
  FROM purchase_orders o JOIN order_items i ON o.order_id = i.order_id WHERE o.order_delivered_customer_date IS NOT NULL GROUP BY i.seller_id),
rt AS (SELECT i.seller_id, {_SCORE_MEAN} AS avg_rating FROM order_items i JOIN reviews r ON i.order_id = r.order_id GROUP BY i.seller_id)
SELECT s.seller_id, se.seller_state, s.items, s.orders, s.revenue, sh.avg_shipping_seconds, lt.late_item_pct, rt.avg_rating
FROM s
LEFT JOIN sellers se ON s.seller_id = se.seller_id
LEFT JOIN sh ON s.seller_id IS NOT DISTINCT FROM sh.seller_id
LEFT JOIN lt ON s.seller_id IS NOT DISTINCT FROM lt.seller_id
LEFT JOIN rt ON s.seller_id IS NOT DISTINCT FROM rt.seller_id
"""

STATE_SCORECARD_SQL = """
WITH p AS (SELECT customer_state, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS people FROM buyers GROUP BY customer_state),
o AS (SELECT b.customer_state, CAST(count(*) AS BIGINT) AS orders FROM purchase_orders o JOIN buyers b ON o.customer_id = b.customer_id GROUP BY b.customer_state),
r AS (SELECT b.customer_state, sum(i.price) AS revenue FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id JOIN buyers b ON o.customer_id = b.customer_id GROUP BY b.customer_state),
d AS (SELECT customer_state, CAST(CASE WHEN count(d) = 0 THEN NULL ELSE sum(d) // (CAST(count(d) AS HUGEINT) * 1000000) END AS BIGINT) AS avg_delivery_seconds
  FROM (SELECT b.customer_state, CAST(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS HUGEINT) AS d
    FROM purchase_orders o JOIN buyers b ON o.customer_id = b.customer_id WHERE o.order_delivered_customer_date IS NOT NULL) GROUP BY customer_state)
SELECT p.customer_state, p.people, coalesce(o.orders, 0) AS orders, CAST(coalesce(r.revenue, 0) AS DECIMAL(20,2)) AS revenue, d.avg_delivery_seconds
FROM p
LEFT JOIN o ON p.customer_state IS NOT DISTINCT FROM o.customer_state
LEFT JOIN r ON p.customer_state IS NOT DISTINCT FROM r.customer_state
LEFT JOIN d ON p.customer_state IS NOT DISTINCT FROM d.customer_state
"""

CATEGORY_SCORECARD_SQL = f"""
WITH base AS (SELECT i.*, p.product_category_name, t.product_category_name_english
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name),
s AS (SELECT product_category_name, product_category_name_english, CAST(count(*) AS BIGINT) AS units_sold,
    CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue,
    CAST(CASE WHEN count(price) = 0 THEN NULL ELSE CAST((2 * CAST(sum(price) * 100 AS HUGEINT) + count(price)) // (2 * count(price)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(20,2)) AS avg_price,
    CAST(CASE WHEN count(freight_value) = 0 THEN NULL ELSE CAST((2 * CAST(sum(freight_value) * 100 AS HUGEINT) + count(freight_value)) // (2 * count(freight_value)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(20,2)) AS avg_freight_cost
  FROM base GROUP BY 1, 2),
lt AS (SELECT b.product_category_name,
    CAST(CAST((2 * 10000 * CAST(count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS late_delivery_percentage
  FROM base b JOIN purchase_orders o ON b.order_id = o.order_id WHERE o.order_delivered_customer_date IS NOT NULL GROUP BY 1),
rt AS (SELECT b.product_category_name, {_SCORE_MEAN} AS avg_review_score FROM base b JOIN reviews r ON b.order_id = r.order_id GROUP BY 1)
SELECT s.product_category_name, s.product_category_name_english, s.units_sold, s.total_revenue, s.avg_price, s.avg_freight_cost,
  lt.late_delivery_percentage, rt.avg_review_score
FROM s
LEFT JOIN lt ON s.product_category_name IS NOT DISTINCT FROM lt.product_category_name
LEFT JOIN rt ON s.product_category_name IS NOT DISTINCT FROM rt.product_category_name
"""
