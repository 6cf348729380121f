"""Buyer and revenue questions: where people are, how often they buy, who spends.

Revenue is always ``sum(price)`` of item rows: freight and payments are left
out, and every order status counts. ``customer_id`` identifies one buyer
record per order; the person is ``customer_unique_id``.

Plan shape: item rows are summed per order first (a partial aggregate that
shrinks the largest table before any join), orders are matched to their buyer
record on the unique ``customer_id``, and only then do rows meet on
``order_id``. Final groupings are by state or person, each aggregated
partially on the map side, so a state or person holding a third of all rows
still costs one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import micros_between, percent, rounded_ratio
from mercato.operators.quantiles import exact_quantiles
from mercato.session import stored


def order_revenue(order_items: DataFrame) -> DataFrame:
    """``order_id`` and ``order_revenue``: the summed price of its item rows."""
    return order_items.groupBy("order_id").agg(F.sum("price").alias("order_revenue"))


def orders_with_buyer(purchase_orders: DataFrame, buyers: DataFrame, *buyer_columns: str) -> DataFrame:
    """Orders matched to their buyer record (inner join on ``customer_id``)."""
    cols = ["customer_id", *buyer_columns]
    return purchase_orders.select("order_id", "customer_id").join(buyers.select(*cols), "customer_id")


def customers_by_state(buyers: DataFrame) -> DataFrame:
    """Distinct people per buyer state, most first."""
    return (
        buyers.groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id").alias("occurrence"))
        .orderBy(F.col("occurrence").desc(), F.col("customer_state").asc_nulls_last())
    )


CUSTOMERS_BY_STATE_SQL = """
SELECT customer_state, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS occurrence
FROM buyers
GROUP BY customer_state
ORDER BY occurrence DESC, customer_state NULLS LAST
"""


def orders_by_city(buyers: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Orders per buyer city name; same-named cities in different states merge."""
    return (
        orders_with_buyer(purchase_orders, buyers, "customer_city")
        .groupBy("customer_city")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy(F.col("order_count").desc(), F.col("customer_city").asc_nulls_last())
    )


ORDERS_BY_CITY_SQL = """
SELECT b.customer_city, CAST(count(*) AS BIGINT) AS order_count
FROM purchase_orders o JOIN buyers b ON o.customer_id = b.customer_id
GROUP BY b.customer_city
ORDER BY order_count DESC, b.customer_city NULLS LAST
"""


def orders_per_person(buyers: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """``customer_unique_id`` and ``orders``; NULL ids form one group."""
    return (
        orders_with_buyer(purchase_orders, buyers, "customer_unique_id")
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def repeat_customer_rate(buyers: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Percentage of purchasing people with more than one order."""
    return orders_per_person(buyers, purchase_orders).agg(
        percent(F.count_if(F.col("orders") > 1), F.count(F.lit(1))).alias("repeat_customer_percentage")
    )


REPEAT_CUSTOMER_RATE_SQL = """
WITH per_person AS (
  SELECT b.customer_unique_id, count(*) AS n
  FROM purchase_orders o JOIN buyers b ON o.customer_id = b.customer_id
  GROUP BY b.customer_unique_id
)
SELECT CAST(CASE WHEN count(*) = 0 THEN NULL
  ELSE CAST((2 * 10000 * CAST(count(*) FILTER (WHERE n > 1) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01
  END AS DECIMAL(7,2)) AS repeat_customer_percentage
FROM per_person
"""


def avg_orders_per_customer(buyers: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Mean orders per buyer record and per person, each rounded once to 2 places."""
    joined = orders_with_buyer(purchase_orders, buyers, "customer_unique_id")
    totals = joined.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("records"),
        # NULL person ids form one person of their own.
        (F.count_distinct("customer_unique_id") + F.max(F.col("customer_unique_id").isNull().cast("int"))).alias("people"),
    )
    return totals.select(
        rounded_ratio(F.col("orders"), F.col("records"), 2, 10).alias("avg_no_of_orders"),
        rounded_ratio(F.col("orders"), F.col("people"), 2, 10).alias("avg_orders_per_person"),
    )


AVG_ORDERS_PER_CUSTOMER_SQL = """
WITH j AS (
  SELECT o.customer_id, b.customer_unique_id
  FROM purchase_orders o JOIN buyers b ON o.customer_id = b.customer_id
), r AS (SELECT customer_id, count(*) AS n FROM j GROUP BY customer_id),
p AS (SELECT customer_unique_id, count(*) AS n FROM j GROUP BY customer_unique_id),
t AS (SELECT (SELECT sum(n) FROM r) AS orders, (SELECT count(*) FROM r) AS records, (SELECT count(*) FROM p) AS people)
SELECT
  CAST(CASE WHEN records = 0 THEN NULL ELSE CAST((2 * 100 * CAST(orders AS HUGEINT) + records) // (2 * records) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_no_of_orders,
  CAST(CASE WHEN people = 0 THEN NULL ELSE CAST((2 * 100 * CAST(orders AS HUGEINT) + people) // (2 * people) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_orders_per_person
FROM t
"""


def revenue_by_state(buyers: DataFrame, purchase_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Item revenue per buyer state, highest first."""
    return (
        orders_with_buyer(purchase_orders, buyers, "customer_state")
        .join(order_revenue(order_items), "order_id")
        .groupBy(F.col("customer_state").alias("state_name"))
        .agg(F.sum("order_revenue").cast("decimal(20,2)").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("state_name").asc_nulls_last())
    )


REVENUE_BY_STATE_SQL = """
SELECT b.customer_state AS state_name, CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue
FROM order_items i
JOIN purchase_orders o ON i.order_id = o.order_id
JOIN buyers b ON o.customer_id = b.customer_id
GROUP BY b.customer_state
ORDER BY revenue DESC, state_name NULLS LAST
"""


def spend_per_person(buyers: DataFrame, purchase_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """``customer_unique_id`` (non-NULL) and ``customer_spending``, the summed item price."""
    return (
        orders_with_buyer(purchase_orders, buyers, "customer_unique_id")
        .where(F.col("customer_unique_id").isNotNull())
        .join(order_revenue(order_items), "order_id")
        .groupBy("customer_unique_id")
        .agg(F.sum("order_revenue").cast("decimal(20,2)").alias("customer_spending"))
    )


def top_customers_by_spend(buyers: DataFrame, purchase_orders: DataFrame, order_items: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` people with the highest lifetime item spending; ties by smaller id."""
    return (
        spend_per_person(buyers, purchase_orders, order_items)
        .orderBy(F.col("customer_spending").desc(), F.col("customer_unique_id").asc_nulls_last())
        .limit(n)
    )


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT b.customer_unique_id, CAST(sum(i.price) AS DECIMAL(20,2)) AS customer_spending
FROM order_items i
JOIN purchase_orders o ON i.order_id = o.order_id
JOIN buyers b ON o.customer_id = b.customer_id
WHERE b.customer_unique_id IS NOT NULL
GROUP BY b.customer_unique_id
ORDER BY customer_spending DESC, b.customer_unique_id
LIMIT 10
"""


def seller_repeat_buyers(buyers: DataFrame, purchase_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per seller: ``people`` (distinct non-NULL persons who bought its items),
    ``repeat_people`` (those with items of the seller in two or more orders)
    and ``repeat_pct`` (exact, rounded once to 2 places). Most people first.

    Item rows take the person through their order (two joins on unique ids),
    are reduced to distinct (seller, person, order) triples, then counted per
    (seller, person) and per seller, each with partial aggregation, so a
    seller with a large share of the rows is spread over its people.
    """
    people = orders_with_buyer(purchase_orders, buyers, "customer_unique_id").where(
        F.col("customer_unique_id").isNotNull()
    )
    per_person = (
        order_items.select("order_id", "seller_id")
        .join(people.select("order_id", "customer_unique_id"), "order_id")
        .groupBy("seller_id", "customer_unique_id")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return (
        per_person.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("people"), F.count_if(F.col("orders") > 1).alias("repeat_people"))
        .select("seller_id", "people", "repeat_people", percent(F.col("repeat_people"), F.col("people")).alias("repeat_pct"))
        .orderBy(F.col("people").desc(), F.col("seller_id").asc_nulls_last())
    )


SELLER_REPEAT_BUYERS_SQL = """
WITH p AS (
  SELECT i.seller_id, b.customer_unique_id, count(DISTINCT i.order_id) AS orders
  FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id JOIN buyers b ON o.customer_id = b.customer_id
  WHERE b.customer_unique_id IS NOT NULL
  GROUP BY 1, 2)
SELECT seller_id, CAST(count(*) AS BIGINT) AS people, CAST(count(*) FILTER (WHERE orders > 1) AS BIGINT) AS repeat_people,
  CAST(CAST((2 * 10000 * CAST(count(*) FILTER (WHERE orders > 1) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS repeat_pct
FROM p GROUP BY seller_id ORDER BY people DESC, seller_id NULLS LAST
"""


def customer_rfm_scores(buyers: DataFrame, purchase_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per person the latest purchase, orders and spending, each with a score from 1 to 5.

    A score is 1 plus the whole fifths of all people who have a strictly lower
    value, so equal values share a score; an unknown latest purchase is lowest.
    """
    people = (
        purchase_orders.select("order_id", "customer_id", "order_purchase_timestamp")
        .join(buyers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id"), "customer_id")
        .join(order_revenue(order_items), "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_purchase_timestamp").alias("last_purchase"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("order_revenue"), F.lit(0)).cast("decimal(20,2)").alias("spending"),
        )
    )
    people = stored(people, "people")
    first_time = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    measures = {
        "recency_score": F.coalesce(micros_between(first_time, F.col("last_purchase")), F.lit(-1)),
        "frequency_score": F.col("orders"),
        "spending_score": (F.col("spending") * 100).cast("long"),
    }
    values = F.array(*(F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()))
    fifths = exact_quantiles(people.select(F.inline(values)), ["measure"], "value", [(k, 5) for k in range(1, 5)])
    cuts = {r["measure"]: r["quantiles"] for r in fifths.collect()}  # one row for each measure

    def score(name: str) -> Column:
        return sum((F.when(measures[name] > cut, 1).otherwise(0) for cut in cuts.get(name, [])), F.lit(1)).cast("int").alias(name)

    return people.select("*", *map(score, measures))


CUSTOMER_RFM_SCORES_SQL = """
WITH r AS (SELECT order_id, sum(price) AS revenue FROM order_items GROUP BY order_id),
p AS (
  SELECT b.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase, count(*) AS orders, CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(20,2)) AS spending
  FROM purchase_orders o JOIN buyers b ON o.customer_id = b.customer_id LEFT JOIN r ON o.order_id = r.order_id
  WHERE b.customer_unique_id IS NOT NULL GROUP BY 1)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY spending) - 1) // count(*) OVER () AS INTEGER) AS spending_score
FROM p
"""
