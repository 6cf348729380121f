"""The item-grain star schema: one sales fact and eight dimensions.

``fact_order_items`` keeps the stated grain, one row per item row: the
order's payments are summed and its latest review chosen *before* joining,
so each of the three left joins on ``order_id`` matches at most one row.
The three order-level inputs are aggregated by ``order_id`` and the item rows
are shuffled on ``order_id`` once; the joins reuse that partitioning.

``fact_order_items_expanded`` is the fact as a plain three-way left join
writes it: each item repeated per payment row and per review row of its
order. It is kept for comparison with reports built that way.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.common import CATEGORY, ENGLISH

FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "payment_value",
    "review_score",
    "purchase_date",
    "delivered_date",
    "estimated_delivery_date",
)


def order_dates(purchase_orders: DataFrame) -> DataFrame:
    """``order_id``, ``customer_id`` and the purchase, delivery and estimate dates."""
    return purchase_orders.select(
        "order_id",
        "customer_id",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.to_date("order_delivered_customer_date").alias("delivered_date"),
        F.to_date("order_estimated_delivery_date").alias("estimated_delivery_date"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """``order_id`` and ``payment_value``: the sum of all its payment rows."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(20,2)").alias("payment_value"))


def latest_review_score(reviews: DataFrame) -> DataFrame:
    """``order_id`` and the score of its latest review row: latest creation
    date, then latest answer, then highest score."""
    latest = F.struct(
        F.col("review_creation_date").alias("c"), F.col("review_answer_timestamp").alias("a"), F.col("review_score").alias("s")
    )
    return reviews.groupBy("order_id").agg(F.max(latest).getField("s").alias("review_score"))


def fact_order_items(
    order_items: DataFrame, purchase_orders: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """The sales fact, one row per item row."""
    return (
        order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
        .join(order_dates(purchase_orders), "order_id", "left")
        .join(order_payment_totals(payments), "order_id", "left")
        .join(latest_review_score(reviews), "order_id", "left")
        .select(*FACT_COLUMNS)
    )


FACT_ORDER_ITEMS_SQL = """
WITH pay AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(20,2)) AS payment_value FROM payments GROUP BY order_id),
rv AS (SELECT order_id, review_score FROM (
  SELECT order_id, review_score,
    row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST, review_score DESC NULLS LAST) AS rn
  FROM reviews) WHERE rn = 1)
SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id, i.price, i.freight_value, pay.payment_value, rv.review_score,
  CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, CAST(o.order_delivered_customer_date AS DATE) AS delivered_date,
  CAST(o.order_estimated_delivery_date AS DATE) AS estimated_delivery_date
FROM order_items i
LEFT JOIN purchase_orders o ON i.order_id = o.order_id
LEFT JOIN pay ON i.order_id = pay.order_id
LEFT JOIN rv ON i.order_id = rv.order_id
"""


def fact_order_items_expanded(
    order_items: DataFrame, purchase_orders: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Items × payment rows × review rows of the order, as a three-way left join."""
    return (
        order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
        .join(order_dates(purchase_orders), "order_id", "left")
        .join(payments.select("order_id", "payment_value"), "order_id", "left")
        .join(reviews.select("order_id", "review_score"), "order_id", "left")
        .select(*FACT_COLUMNS)
    )


FACT_ORDER_ITEMS_EXPANDED_SQL = """
SELECT i.order_id, i.order_item_id, o.customer_id, i.product_id, i.seller_id, i.price, i.freight_value, p.payment_value, r.review_score,
  CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, CAST(o.order_delivered_customer_date AS DATE) AS delivered_date,
  CAST(o.order_estimated_delivery_date AS DATE) AS estimated_delivery_date
FROM order_items i
LEFT JOIN purchase_orders o ON i.order_id = o.order_id
LEFT JOIN payments p ON i.order_id = p.order_id
LEFT JOIN reviews r ON i.order_id = r.order_id
"""


def dim_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Products with the English name of exactly their category, weight and sides."""
    return products.join(category_translation.select(CATEGORY, ENGLISH), CATEGORY, "left").select(
        "product_id",
        CATEGORY,
        ENGLISH,
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


DIM_PRODUCTS_SQL = """
SELECT p.product_id, p.product_category_name, t.product_category_name_english,
  p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

# Review columns of the dimension: everything but a generated key.
REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)


def dim_customers(buyers: DataFrame) -> DataFrame:
    """Customer dimension: every buyer record with all its columns."""
    return buyers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Seller dimension with all its columns."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_orders(purchase_orders: DataFrame) -> DataFrame:
    """Order dimension: status and the five lifecycle timestamps."""
    return purchase_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )


def dim_order_payments(payments: DataFrame) -> DataFrame:
    """Payment dimension; several rows per order."""
    return payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def dim_order_reviews(reviews: DataFrame) -> DataFrame:
    """Review dimension without any generated key."""
    return reviews.select(*REVIEW_COLUMNS)


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """Coordinate samples; several per zip prefix, so joining it multiplies rows."""
    return geolocation.select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"
    )


def dim_category_translation(category_translation: DataFrame) -> DataFrame:
    """Category name lookup."""
    return category_translation.select(CATEGORY, ENGLISH)


DIM_CUSTOMERS_SQL = "SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM buyers"
DIM_SELLERS_SQL = "SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers"
DIM_ORDERS_SQL = """SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
  order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM purchase_orders"""
DIM_ORDER_PAYMENTS_SQL = "SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM payments"
DIM_ORDER_REVIEWS_SQL = """SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
  review_creation_date, review_answer_timestamp FROM reviews"""
DIM_GEOLOCATION_SQL = """SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
FROM geolocation"""
DIM_CATEGORY_TRANSLATION_SQL = "SELECT product_category_name, product_category_name_english FROM category_translation"


def star_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The fact and the eight dimensions, by stored table name."""
    t = tables
    return {
        "fact_order_items": fact_order_items(t["order_items"], t["purchase_orders"], t["payments"], t["reviews"]),
        "dim_customers": dim_customers(t["buyers"]),
        "dim_products": dim_products(t["products"], t["category_translation"]),
        "dim_sellers": dim_sellers(t["sellers"]),
        "dim_orders": dim_orders(t["purchase_orders"]),
        "dim_order_payments": dim_order_payments(t["payments"]),
        "dim_order_reviews": dim_order_reviews(t["reviews"]),
        "dim_geolocation": dim_geolocation(t["geolocation"]),
        "dim_category_translation": dim_category_translation(t["category_translation"]),
    }


def build_star_schema(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the fact and eight dimensions as Parquet into new folders under
    ``out_dir`` (an existing table folder is an error) and return
    ``table_name`` and ``row_count`` of what was stored.

    The fact is partitioned by ``purchase_date`` so date filters prune whole
    folders; the ``rebalance`` hint lets adaptive execution split a day that
    holds an outsized share of rows instead of writing it from one task.
    """
    spark: SparkSession = next(iter(tables.values())).sparkSession
    stored = []
    for name, df in star_tables(tables).items():
        path = os.path.join(out_dir, name)
        if name == "fact_order_items":
            df.hint("rebalance", "purchase_date").write.mode("errorifexists").partitionBy("purchase_date").parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        stored.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        )
    out = stored[0]
    for s in stored[1:]:
        out = out.unionByName(s)
    return out
