"""What changes over time: prices, addresses and the orders waiting for delivery.

Each question compares a row with the one before it, or counts up to it. The
rows of one product, person or state may be most of the table, so they are
followed across partitions (``mercato.operators.running``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.running import with_running
from mercato.plans.logistics import DELIVERED, PURCHASE


def price_changes(order_items: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Every sale of a product by a seller at another price than that seller's sale of it just before.

    Sales follow the purchase time, then order and item id. Rows without
    product, seller, price or purchase time are left out.
    """
    orders = purchase_orders.select("order_id", F.col(PURCHASE).alias("sold_at")).where("sold_at IS NOT NULL")
    sales = order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price").dropna().join(orders, "order_id")
    sales = with_running(sales, ["product_id", "seller_id"], ["sold_at", "order_id", "order_item_id"], ["price"])
    return sales.where("price <> previous_price").select("order_id", "order_item_id", "product_id", "seller_id", "sold_at", "price", "previous_price")


PRICE_CHANGES_SQL = """
SELECT * FROM (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.order_purchase_timestamp AS sold_at, i.price,
    lag(i.price) OVER (PARTITION BY i.product_id, i.seller_id ORDER BY o.order_purchase_timestamp, i.order_id, i.order_item_id) AS previous_price
  FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id
  WHERE i.product_id IS NOT NULL AND i.seller_id IS NOT NULL AND i.price IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL)
WHERE price <> previous_price
"""


def customer_moves(buyers: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Each person's addresses: periods of consecutive orders to one zip prefix, numbered from 1.

    A period lasts from its first order to the next period's; the last one has
    no end. City and state are those of its last order. Orders without person,
    prefix or purchase time are left out.
    """
    place = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    people = buyers.select("customer_id", "customer_unique_id", *place).dropna(subset=["customer_unique_id", "customer_zip_code_prefix"])
    orders = purchase_orders.select("customer_id", "order_id", F.col(PURCHASE).alias("at")).where("at IS NOT NULL").join(people, "customer_id").drop("customer_id")
    orders = with_running(orders, ["customer_unique_id"], ["at", "order_id"], ["customer_zip_code_prefix"], runs="period")
    # The first order to a new address also ends the period before, so it counts there once more, as its end.
    moved = F.col("customer_zip_code_prefix") != F.col("previous_customer_zip_code_prefix")
    orders = orders.withColumn("ends", F.explode(F.when(moved, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    own = F.col("ends") == 0
    return (
        orders.groupBy("customer_unique_id", (F.col("period") - F.col("ends")).cast("int").alias("period"))
        .agg(
            F.max_by(F.struct(*place), F.when(own, F.struct("at", "order_id"))).alias("last"),
            F.min(F.when(own, F.col("at"))).alias("valid_from"),
            F.max(F.when(~own, F.col("at"))).alias("valid_to"),
            F.count_if(own).alias("orders"),
        )
        .select("customer_unique_id", "period", "last.*", "valid_from", "valid_to", "orders")
    )


CUSTOMER_MOVES_SQL = """
WITH o AS (
  SELECT b.*, o.order_id, o.order_purchase_timestamp AS moment,
    lag(customer_zip_code_prefix) OVER (PARTITION BY customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS previous
  FROM purchase_orders o JOIN buyers b ON o.customer_id = b.customer_id
  WHERE customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
p AS (SELECT *, sum(CASE WHEN previous = customer_zip_code_prefix THEN 0 ELSE 1 END) OVER (PARTITION BY customer_unique_id ORDER BY moment, order_id) AS period FROM o)
SELECT customer_unique_id, CAST(period AS INTEGER) AS period, customer_zip_code_prefix,
  last(customer_city ORDER BY moment, order_id) AS customer_city, last(customer_state ORDER BY moment, order_id) AS customer_state, min(moment) AS valid_from,
  lead(min(moment)) OVER (PARTITION BY customer_unique_id ORDER BY period) AS valid_to, count(*) AS orders
FROM p GROUP BY customer_unique_id, period, customer_zip_code_prefix
"""


def open_orders_over_time(purchase_orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders waiting for delivery per buyer state and day, from its first purchase to its last delivery.

    ``open_at_end`` counts orders open at the midnight that ends the day, before anything
    happens then; ``peak`` is the most that were open at any moment of the day.
    Only orders delivered after their purchase count. An order is two events,
    however long it is open.
    """
    orders = purchase_orders.where(F.col(DELIVERED) > F.col(PURCHASE)).join(buyers.select("customer_id", "customer_state"), "customer_id", "left")
    events = F.array(*(F.struct(F.col(at).alias("at"), F.lit(new).alias("placed"), F.lit(1 - new).alias("delivered")) for at, new in ((PURCHASE, 1), (DELIVERED, 0))))
    moments = orders.select("customer_state", F.inline(events)).groupBy("customer_state", "at").agg(F.sum("placed").alias("placed"), F.sum("delivered").alias("delivered"))
    change = F.col("placed") - F.col("delivered")
    moments = with_running(moments, ["customer_state"], ["at"], sums={"open": change})
    day = F.to_date("at")
    before = F.when(F.min("at") > F.min(day).cast("timestamp_ntz"), F.min_by(F.col("open") - change, "at"))
    busy = moments.groupBy("customer_state", day.alias("day")).agg(
        F.sum("placed").alias("placed"), F.sum("delivered").alias("delivered"), F.greatest(F.max("open"), before).alias("peak")
    )
    quiet = busy.groupBy("customer_state").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    quiet = quiet.select("customer_state", "day", *(F.lit(0).cast("long").alias(c) for c in ("placed", "delivered")), F.lit(None).cast("long").alias("peak"))
    days = busy.unionByName(quiet).groupBy("customer_state", "day").agg(*(F.sum(c).alias(c) for c in ("placed", "delivered")), F.max("peak").alias("peak"))
    days = with_running(days, ["customer_state"], ["day"], sums={"open_at_end": change})
    return days.select("customer_state", "day", "placed", "delivered", "open_at_end", F.coalesce("peak", "open_at_end").alias("peak"))


OPEN_ORDERS_OVER_TIME_SQL = """
WITH o AS (
  SELECT customer_state, order_purchase_timestamp AS start, order_delivered_customer_date AS stop FROM purchase_orders o LEFT JOIN buyers b ON o.customer_id = b.customer_id
  WHERE order_delivered_customer_date > order_purchase_timestamp),
d AS (SELECT customer_state, CAST(unnest(range(CAST(min(start) AS DATE), CAST(max(stop) AS DATE) + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM o GROUP BY customer_state),
m AS (
  SELECT customer_state, moment, sum(sum(n)) OVER (PARTITION BY customer_state ORDER BY moment) AS open FROM (
    SELECT customer_state, start AS moment, 1 AS n FROM o UNION ALL SELECT customer_state, stop, -1 FROM o UNION ALL SELECT customer_state, CAST(day AS TIMESTAMP), 0 FROM d)
  GROUP BY customer_state, moment),
p AS (SELECT customer_state, CAST(moment AS DATE) AS day, max(open) AS peak FROM m GROUP BY ALL),
a AS (SELECT customer_state, CAST(start AS DATE) AS day, count(*) AS placed FROM o GROUP BY ALL),
z AS (SELECT customer_state, CAST(stop AS DATE) AS day, count(*) AS delivered FROM o GROUP BY ALL)
SELECT d.customer_state, d.day, coalesce(placed, 0) AS placed, coalesce(delivered, 0) AS delivered,
  CAST(sum(coalesce(placed, 0) - coalesce(delivered, 0)) OVER (PARTITION BY d.customer_state ORDER BY d.day) AS BIGINT) AS open_at_end, CAST(peak AS BIGINT) AS peak
FROM d LEFT JOIN p ON d.customer_state IS NOT DISTINCT FROM p.customer_state AND d.day = p.day
LEFT JOIN a ON d.customer_state IS NOT DISTINCT FROM a.customer_state AND d.day = a.day
LEFT JOIN z ON d.customer_state IS NOT DISTINCT FROM z.customer_state AND d.day = z.day
"""
