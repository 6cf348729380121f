"""Payment questions: methods, installments and order value by method.

An order's value is the summed price of its item rows. It is attributed to
every payment row of the order, so an order split over two payment rows
counts twice; totals by method therefore exceed item revenue. Order values
are computed once per order before meeting the payments on the unique
``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import exact_mean_from_parts, percent, percent_where, unscaled
from mercato.plans.customers import order_revenue


def payment_type_counts(payments: DataFrame) -> DataFrame:
    """Payment rows per type, most first."""
    return (
        payments.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("count_payment_type"))
        .orderBy(F.col("count_payment_type").desc(), F.col("payment_type").asc_nulls_last())
    )


PAYMENT_TYPE_COUNTS_SQL = """
SELECT payment_type, CAST(count(*) AS BIGINT) AS count_payment_type FROM payments
GROUP BY payment_type ORDER BY count_payment_type DESC, payment_type NULLS LAST
"""

# Installment bands: (label, lowest, highest), both inclusive; the rest is '13+ installments'.
INSTALLMENT_BANDS = (
    ("1 installment", 1, 1),
    ("2-3 installments", 2, 3),
    ("4-6 installments", 4, 6),
    ("7-12 installments", 7, 12),
)
OTHER_INSTALLMENTS = "13+ installments"


def installment_band(installments):
    """Band label of an installment count; zero, negative and NULL fall into the last band."""
    expr = None
    for label, low, high in INSTALLMENT_BANDS:
        cond = installments.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_INSTALLMENTS))


def installment_ranges(payments: DataFrame) -> DataFrame:
    """Payment rows per installment band, most first."""
    return (
        payments.groupBy(installment_band(F.col("payment_installments")).alias("installments_range"))
        .agg(F.count(F.lit(1)).alias("installment_count"))
        .orderBy(F.col("installment_count").desc(), F.col("installments_range").asc_nulls_last())
    )


INSTALLMENT_RANGES_SQL = """
SELECT CASE WHEN payment_installments = 1 THEN '1 installment'
  WHEN payment_installments BETWEEN 2 AND 3 THEN '2-3 installments'
  WHEN payment_installments BETWEEN 4 AND 6 THEN '4-6 installments'
  WHEN payment_installments BETWEEN 7 AND 12 THEN '7-12 installments'
  ELSE '13+ installments' END AS installments_range,
  CAST(count(*) AS BIGINT) AS installment_count
FROM payments GROUP BY 1 ORDER BY installment_count DESC, 1
"""


def multi_installment_share(payments: DataFrame) -> DataFrame:
    """Percentage of payment rows with more than one installment."""
    return payments.agg(percent_where(F.col("payment_installments") > 1).alias("multiple_installment_percent"))


MULTI_INSTALLMENT_SHARE_SQL = """
SELECT CAST(CASE WHEN count(*) = 0 THEN NULL ELSE
  CAST((2 * 10000 * CAST(count(*) FILTER (WHERE payment_installments > 1) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01
  END AS DECIMAL(7,2)) AS multiple_installment_percent
FROM payments
"""


def payment_rows_with_order_value(payments: DataFrame, order_items: DataFrame) -> DataFrame:
    """Payment rows of orders that have items, with ``order_revenue``."""
    return payments.select("order_id", "payment_type").join(order_revenue(order_items), "order_id")


def revenue_by_payment_type(payments: DataFrame, order_items: DataFrame) -> DataFrame:
    """Order value summed over payment rows per type, highest first."""
    return (
        payment_rows_with_order_value(payments, order_items)
        .groupBy("payment_type")
        .agg(F.sum("order_revenue").cast("decimal(20,2)").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), F.col("payment_type").asc_nulls_last())
    )


REVENUE_BY_PAYMENT_TYPE_SQL = """
WITH v AS (SELECT order_id, sum(price) AS value FROM order_items GROUP BY order_id)
SELECT p.payment_type, CAST(sum(v.value) AS DECIMAL(20,2)) AS total_revenue
FROM payments p JOIN v ON p.order_id = v.order_id
GROUP BY p.payment_type ORDER BY total_revenue DESC, p.payment_type NULLS LAST
"""


def order_value_by_payment_type(order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Exact mean order value over the payment rows of each type, highest first."""
    per_type = (
        payment_rows_with_order_value(payments, order_items)
        .groupBy("payment_type")
        .agg(F.sum("order_revenue").alias("s"), F.count("order_revenue").alias("n"))
    )
    return per_type.select(
        "payment_type", exact_mean_from_parts(F.col("s"), F.col("n"), 2).alias("avg_order_value")
    ).orderBy(F.col("avg_order_value").desc(), F.col("payment_type").asc_nulls_last())


ORDER_VALUE_BY_PAYMENT_TYPE_SQL = """
WITH v AS (SELECT order_id, sum(price) AS value FROM order_items GROUP BY order_id)
SELECT p.payment_type,
  CAST(CASE WHEN count(v.value) = 0 THEN NULL ELSE CAST((2 * CAST(sum(v.value) * 100 AS HUGEINT) + count(v.value)) // (2 * count(v.value)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(20,2)) AS avg_order_value
FROM payments p JOIN v ON p.order_id = v.order_id
GROUP BY p.payment_type ORDER BY avg_order_value DESC, p.payment_type NULLS LAST
"""


def payment_split_orders(payments: DataFrame) -> DataFrame:
    """Orders paid with two or more payment types: rows, value and share of each type.

    Rows without a type are a part of their own; NULL values count as 0. The
    share is NULL for an order that paid nothing.
    """
    paid = F.coalesce("payment_value", F.lit(0).cast("decimal(10,2)"))
    parts = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum(paid).cast("decimal(20,2)").alias("type_value"))
    )
    whole = parts.groupBy("order_id").agg(
        F.collect_list(F.struct("payment_type", "payments", "type_value")).alias("parts"),  # one for each payment type
        F.count("payment_type").alias("types"),
        F.sum("type_value").cast("decimal(20,2)").alias("total_paid"),
    )
    share = percent(unscaled(F.col("type_value"), 2), unscaled(F.col("total_paid"), 2), precision=20)
    split = whole.where(F.col("types") > 1).select("order_id", F.inline("parts"), "total_paid")
    return split.select("order_id", "payment_type", "payments", "type_value", "total_paid", share.alias("share_pct"))


PAYMENT_SPLIT_ORDERS_SQL = """
WITH parts AS (SELECT order_id, payment_type, count(*) AS payments, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(20,2)) AS type_value
  FROM payments WHERE order_id IS NOT NULL GROUP BY order_id, payment_type),
whole AS (SELECT order_id, CAST(sum(type_value) AS DECIMAL(20,2)) AS total_paid FROM parts GROUP BY order_id HAVING count(payment_type) > 1)
SELECT order_id, payment_type, CAST(payments AS BIGINT) AS payments, type_value, total_paid,
  CAST(CASE WHEN total_paid = 0 THEN NULL ELSE CAST((2 * 10000 * CAST(type_value * 100 AS HUGEINT) + CAST(total_paid * 100 AS HUGEINT)) // (2 * CAST(total_paid * 100 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(20,2)) AS share_pct
FROM parts JOIN whole USING (order_id)
"""


def reconcile_order_payments(purchase_orders: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order cost and what was paid for it, for every order id that any of the tables names.

    The three tables are stacked and summed by order, so they are shuffled
    once, after partial sums. NULL amounts count as 0.
    """
    nothing, zero = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(10,2)")
    due = F.coalesce("price", zero) + F.coalesce("freight_value", zero)
    parts = (
        purchase_orders.select("order_id", "order_status", nothing.alias("item_rows"), nothing.alias("payment_rows"), zero.alias("due"), zero.alias("paid")),
        order_items.select("order_id", F.lit(None).cast("string"), nothing + 1, nothing, due, zero),
        payments.select("order_id", F.lit(None).cast("string"), nothing, nothing + 1, zero, F.coalesce("payment_value", zero)),
    )
    sums = parts[0].union(parts[1]).union(parts[2]).where(F.col("order_id").isNotNull()).groupBy("order_id")
    sums = sums.agg(
        F.max("order_status").alias("order_status"),
        F.sum("item_rows").alias("item_rows"),
        F.sum("payment_rows").alias("payment_rows"),
        F.sum("due").cast("decimal(20,2)").alias("amount_due"),
        F.sum("paid").cast("decimal(20,2)").alias("amount_paid"),
    )
    return sums.withColumn("difference", (F.col("amount_paid") - F.col("amount_due")).cast("decimal(20,2)"))


RECONCILE_ORDER_PAYMENTS_SQL = """
WITH i AS (SELECT order_id, count(*) AS item_rows, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS due FROM order_items GROUP BY order_id),
p AS (SELECT order_id, count(*) AS payment_rows, sum(coalesce(payment_value, 0)) AS paid FROM payments GROUP BY order_id),
ids AS (SELECT order_id FROM purchase_orders UNION SELECT order_id FROM i UNION SELECT order_id FROM p)
SELECT ids.order_id, o.order_status, CAST(coalesce(item_rows, 0) AS BIGINT) AS item_rows, CAST(coalesce(payment_rows, 0) AS BIGINT) AS payment_rows,
  CAST(coalesce(due, 0) AS DECIMAL(20,2)) AS amount_due, CAST(coalesce(paid, 0) AS DECIMAL(20,2)) AS amount_paid,
  CAST(coalesce(paid, 0) - coalesce(due, 0) AS DECIMAL(20,2)) AS difference
FROM ids LEFT JOIN purchase_orders o ON ids.order_id = o.order_id LEFT JOIN i ON ids.order_id = i.order_id LEFT JOIN p ON ids.order_id = p.order_id
WHERE ids.order_id IS NOT NULL
"""
