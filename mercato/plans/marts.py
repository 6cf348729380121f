"""Reporting tables behind the marketplace and funnel dashboards.

* ``mart_marketplace_kpis``: revenue, freight, units and distinct orders,
  people and sellers, overall and per purchase month, buyer state and
  category, from sales summed by order, seller and category.
* ``mart_funnel_dropoff``: lead → closed → listed seller → selling seller,
  per origin and overall (a rollup), with step rates.
* ``acquired_seller_outcomes``: what sellers acquired from each lead origin
  go on to sell, how late they deliver and how they are rated.
* ``review_score_vs_repeat``: repeat-purchase rate by the score a person
  gave their first order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import exact_mean_from_parts, fraction, label_or, percent
from mercato.plans.common import join_on_key, salted_join
from mercato.plans.funnel import UNKNOWN_ORIGIN, funnel_model
from mercato.plans.logistics import by_order
from mercato.plans.reviews import reviews_per_order
from mercato.plans.star import latest_review_score
from mercato.sources.staging import normalize_deals, normalize_leads

LEVELS = ("all", "month", "state", "category")


def mart_marketplace_kpis(
    order_items: DataFrame, purchase_orders: DataFrame, buyers: DataFrame, products: DataFrame
) -> DataFrame:
    """KPIs per level ('all', 'month', 'state', 'category') and member.

    An item row counts under a level only when it matched that level's
    dimension: its order for 'month', its order's buyer for 'state' and its
    product for 'category'; under 'all' it always counts. A NULL member
    (an unknown state, say) stays NULL.
    """
    orders = purchase_orders.select(
        "order_id", "customer_id", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month"), F.lit(True).alias("m_month")
    )
    people = buyers.select("customer_id", "customer_unique_id", "customer_state", F.lit(True).alias("m_state"))
    categories = products.select("product_id", "product_category_name", F.lit(True).alias("m_category"))
    # Each row is repeated for its levels below; with a fixed number of tasks, Spark does not pack them by their size before that.
    tasks = int(order_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sold = (
        order_items.join(categories, "product_id", "left")
        .repartition(tasks, "order_id")
        .groupBy("order_id", "seller_id", "m_category", "product_category_name")
        .agg(F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"), F.count(F.lit(1)).alias("units"))
        .join(orders.join(people, "customer_id", "left"), "order_id", "left")
    )

    def member_of(level: str, member: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), member.cast("string").alias("member"))

    levels = F.array_compact(
        F.array(
            member_of("all", F.lit("all")),
            F.when(F.col("m_month"), member_of("month", F.col("month"))),
            F.when(F.col("m_state"), member_of("state", F.col("customer_state"))),
            F.when(F.col("m_category"), member_of("category", F.col("product_category_name"))),
        )
    )
    sold = sold.select(F.explode(levels).alias("at"), "order_id", "customer_unique_id", "seller_id", "revenue", "freight", "units")
    sold = sold.select("at.*", "*").drop("at")

    # An order has one buyer, so orders are counted on the way from order to person to member.
    sums = [F.sum(c).alias(c) for c in ("revenue", "freight", "units")]
    by_person = sold.groupBy("level", "member", "customer_unique_id", "order_id").agg(*sums)
    by_person = by_person.groupBy("level", "member", "customer_unique_id").agg(*sums, F.count("order_id").alias("orders"))
    kpis = by_person.groupBy("level", "member").agg(*sums, F.sum("orders").alias("orders"), F.count("customer_unique_id").alias("people"))
    sellers = sold.select("level", "member", "seller_id").distinct().groupBy("level", "member").agg(F.count("seller_id").alias("sellers"))
    money = [F.col(c).cast("decimal(20,2)").alias(c) for c in ("revenue", "freight")]
    return join_on_key(kpis, sellers, ["level", "member"]).select("level", "member", *money, "units", "orders", "people", "sellers")


MART_MARKETPLACE_KPIS_SQL = """
WITH base AS (
  SELECT i.order_id, i.seller_id, i.price, i.freight_value, b.customer_unique_id,
    o.order_id IS NOT NULL AS m_month, strftime(CAST(o.order_purchase_timestamp AS DATE), '%Y-%m') AS month,
    b.customer_id IS NOT NULL AS m_state, b.customer_state AS state,
    p.product_id IS NOT NULL AS m_category, p.product_category_name AS category
  FROM order_items i
  LEFT JOIN purchase_orders o ON i.order_id = o.order_id
  LEFT JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN products p ON i.product_id = p.product_id
)
SELECT 'all' AS level, 'all' AS member, CAST(sum(price) AS DECIMAL(20,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight,
  CAST(count(*) AS BIGINT) AS units, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS people, CAST(count(DISTINCT seller_id) AS BIGINT) AS sellers FROM base
UNION ALL SELECT 'month', month, CAST(sum(price) AS DECIMAL(20,2)), CAST(sum(freight_value) AS DECIMAL(20,2)), count(*), count(DISTINCT order_id), count(DISTINCT customer_unique_id), count(DISTINCT seller_id) FROM base WHERE m_month GROUP BY month
UNION ALL SELECT 'state', state, CAST(sum(price) AS DECIMAL(20,2)), CAST(sum(freight_value) AS DECIMAL(20,2)), count(*), count(DISTINCT order_id), count(DISTINCT customer_unique_id), count(DISTINCT seller_id) FROM base WHERE m_state GROUP BY state
UNION ALL SELECT 'category', category, CAST(sum(price) AS DECIMAL(20,2)), CAST(sum(freight_value) AS DECIMAL(20,2)), count(*), count(DISTINCT order_id), count(DISTINCT customer_unique_id), count(DISTINCT seller_id) FROM base WHERE m_category GROUP BY category
"""


def _lead_deals(leads_raw: DataFrame, deals_raw: DataFrame) -> DataFrame:
    """Lead rows with their deal (if any): ``origin`` label, ``mql_id``,
    ``has_deal``, ``seller_id`` and declared revenue."""
    deals = normalize_deals(deals_raw).select("mql_id", "seller_id", "declared_monthly_revenue").withColumn(
        "has_deal", F.lit(True)
    )
    leads = normalize_leads(leads_raw).select("mql_id", label_or(F.col("origin"), UNKNOWN_ORIGIN).alias("origin"))
    return leads.join(deals, "mql_id", "left").select(
        "origin", "mql_id", F.coalesce("has_deal", F.lit(False)).alias("has_deal"), "seller_id", "declared_monthly_revenue"
    )


def mart_funnel_dropoff(leads_raw: DataFrame, deals_raw: DataFrame, sellers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Stage counts and step rates per origin, plus an overall row (origin NULL).

    Seller flags are attached to the deals, where ``seller_id`` is mostly
    present, and the flagged deals then meet the leads on ``mql_id``; most
    leads have no deal, so joining lead rows on ``seller_id`` would send
    them all to the partition of the NULL key.
    """
    listed = sellers.where(F.col("seller_id").isNotNull()).select("seller_id").distinct().withColumn("listed", F.lit(True))
    selling = order_items.where(F.col("seller_id").isNotNull()).select("seller_id").distinct().withColumn("selling", F.lit(True))
    deals = (
        normalize_deals(deals_raw)
        .select("mql_id", "seller_id", "declared_monthly_revenue")
        .join(listed, "seller_id", "left")
        .join(selling, "seller_id", "left")
        .select(
            "mql_id",
            "declared_monthly_revenue",
            F.lit(True).alias("has_deal"),
            F.coalesce("listed", F.lit(False)).alias("listed"),
            (F.coalesce("listed", F.lit(False)) & F.coalesce("selling", F.lit(False))).alias("selling"),
        )
    )
    leads = normalize_leads(leads_raw).select("mql_id", label_or(F.col("origin"), UNKNOWN_ORIGIN).alias("origin"))
    rows = leads.join(deals, "mql_id", "left").select(
        "origin",
        "mql_id",
        F.coalesce("has_deal", F.lit(False)).alias("has_deal"),
        "declared_monthly_revenue",
        F.coalesce("listed", F.lit(False)).alias("is_listed"),
        F.coalesce("selling", F.lit(False)).alias("is_selling"),
    )
    closed_rev = F.when(F.col("has_deal"), F.col("declared_monthly_revenue"))
    agg = rows.rollup("origin").agg(
        F.grouping_id().alias("gid"),
        F.count_distinct("mql_id").alias("leads"),
        F.count_distinct(F.when(F.col("has_deal"), F.col("mql_id"))).alias("closed"),
        F.count_distinct(F.when(F.col("is_listed"), F.col("mql_id"))).alias("listed"),
        F.count_distinct(F.when(F.col("is_selling"), F.col("mql_id"))).alias("selling"),
        F.sum(closed_rev).alias("rev_sum"),
        F.count(closed_rev).alias("rev_n"),
    )
    return agg.select(
        F.when(F.col("gid") == 1, F.lit(None).cast("string")).otherwise(F.col("origin")).alias("origin"),
        "leads",
        "closed",
        "listed",
        "selling",
        fraction(F.col("closed"), F.col("leads")).alias("close_rate"),
        fraction(F.col("listed"), F.col("closed")).alias("listing_rate"),
        fraction(F.col("selling"), F.col("listed")).alias("selling_rate"),
        exact_mean_from_parts(F.col("rev_sum"), F.col("rev_n"), 4, 2, 30).alias("avg_declared_revenue"),
    )


def acquired_seller_outcomes(
    leads_raw: DataFrame, deals_raw: DataFrame, order_items: DataFrame, purchase_orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Per lead origin: acquired sellers with sales, their orders, revenue,
    late-item percentage and item-weighted review score."""
    acquired = (
        _lead_deals(leads_raw, deals_raw)
        .where(F.col("has_deal") & F.col("seller_id").isNotNull())
        .select("origin", "seller_id")
        .distinct()
    )
    origins = acquired.select("origin").distinct()
    sold = order_items.join(acquired.select("seller_id").distinct(), "seller_id", "left_semi")
    outcomes = (
        by_order(sold)
        .groupBy("order_id", "seller_id")
        .agg(F.count(F.lit(1)).alias("item_rows"), F.sum("price").alias("revenue"))
        .join(
            purchase_orders.select(
                "order_id",
                F.col("order_delivered_customer_date").isNotNull().alias("delivered"),
                (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
            ),
            "order_id",
        )
        .join(reviews_per_order(reviews), "order_id", "left")
    )
    rows = F.col("item_rows")
    # A seller may hold a large share of all item rows: spread it over the join by order.
    per_origin = (
        salted_join(outcomes, acquired, "seller_id", spread_by="order_id")
        .groupBy("origin")
        .agg(
            F.count_distinct("seller_id").alias("sellers"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.when(F.col("delivered"), rows)).alias("delivered_rows"),
            F.sum(F.when(F.col("delivered") & F.col("late"), rows)).alias("late_rows"),
            F.sum(F.col("score_sum") * rows).alias("score_sum"),
            F.sum(F.col("score_n") * rows).alias("score_n"),
        )
    )
    return origins.join(per_origin, "origin", "left").select(
        "origin",
        F.coalesce("sellers", F.lit(0)).cast("bigint").alias("sellers"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        percent(F.coalesce("late_rows", F.lit(0)), F.col("delivered_rows")).alias("late_item_pct"),
        exact_mean_from_parts(F.col("score_sum"), F.col("score_n"), 0, 2, 10).alias("avg_score"),
    )


def review_score_vs_repeat(buyers: DataFrame, purchase_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """People by the latest review score of their first order: count and
    percentage with more than one order."""
    orders = purchase_orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        buyers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id"), "customer_id"
    )
    # Earliest purchase first (unknown times last), then the smaller order id.
    first_key = F.struct(
        F.col("order_purchase_timestamp").isNull().alias("unknown"), F.col("order_purchase_timestamp").alias("t"), F.col("order_id").alias("o")
    )
    per_person = orders.groupBy("customer_unique_id").agg(
        F.min(first_key).getField("o").alias("order_id"), F.count(F.lit(1)).alias("orders")
    )
    scored = per_person.join(latest_review_score(reviews), "order_id", "left")
    return (
        scored.groupBy(F.col("review_score").alias("first_order_score"))
        .agg(F.count(F.lit(1)).alias("people"), F.count_if(F.col("orders") > 1).alias("repeaters"))
        .select("first_order_score", "people", percent(F.col("repeaters"), F.col("people")).alias("repeat_pct"))
        .orderBy(F.col("first_order_score").asc_nulls_last())
    )


REVIEW_SCORE_VS_REPEAT_SQL = """
WITH o AS (
  SELECT p.order_id, b.customer_unique_id, p.order_purchase_timestamp
  FROM purchase_orders p JOIN buyers b ON p.customer_id = b.customer_id WHERE b.customer_unique_id IS NOT NULL),
per AS (
  SELECT customer_unique_id, count(*) AS orders,
    arg_min(order_id, (order_purchase_timestamp IS NULL, order_purchase_timestamp, order_id)) AS first_order FROM o GROUP BY customer_unique_id),
rv AS (SELECT order_id, review_score FROM (
  SELECT order_id, review_score,
    row_number() OVER (PARTITION BY order_id ORDER BY review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST, review_score DESC NULLS LAST) AS rn
  FROM reviews) WHERE rn = 1)
SELECT rv.review_score AS first_order_score, CAST(count(*) AS BIGINT) AS people,
  CAST(CAST((2 * 10000 * CAST(count(*) FILTER (WHERE per.orders > 1) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS repeat_pct
FROM per LEFT JOIN rv ON per.first_order = rv.order_id
GROUP BY rv.review_score ORDER BY first_order_score NULLS LAST
"""


__all__ = [
    "mart_marketplace_kpis",
    "mart_funnel_dropoff",
    "acquired_seller_outcomes",
    "review_score_vs_repeat",
    "funnel_model",
    "LEVELS",
]


# Months after acquisition at which a seller's activity is checked.
RETENTION_MONTHS = (1, 3, 6)


def seller_cohort_retention(
    deals_raw: DataFrame, order_items: DataFrame, purchase_orders: DataFrame, months: tuple[int, ...] = RETENTION_MONTHS
) -> DataFrame:
    """Acquired sellers by the month of their first won deal (``cohort_month``,
    'YYYY-MM'), and how many of them sold in the calendar month exactly k
    months later, with that share as a fraction to 4 places. Both are NULL
    while that month lies beyond the latest purchase month in the data.

    A seller sold in a month when an order bought in that month holds one of
    its item rows. Sales are first reduced to distinct (seller, month) pairs,
    so the join with the acquired sellers is at most one row per seller and
    month, however many items a seller has.
    """
    cohorts = (
        normalize_deals(deals_raw)
        .where(F.col("seller_id").isNotNull() & F.col("won_date").isNotNull())
        .groupBy("seller_id")
        .agg(F.trunc(F.min("won_date"), "month").alias("cohort"))
    )
    active = (
        order_items.select("order_id", "seller_id")
        .join(purchase_orders.select("order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")), "order_id")
        .where(F.col("month").isNotNull())
        .select("seller_id", "month")
        .distinct()
    )
    offset = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    per_seller = (
        cohorts.join(active, "seller_id", "left")
        .groupBy("seller_id", "cohort")
        .agg(*[F.max(F.coalesce(offset == k, F.lit(False))).alias(f"m{k}") for k in months])
    )
    counts = per_seller.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("sellers"), *[F.count_if(F.col(f"m{k}")).alias(f"active_{k}m") for k in months]
    )
    latest = purchase_orders.select(F.trunc(F.to_date(F.max("order_purchase_timestamp")), "month")).scalar()

    def observed(k: int, value):
        return F.when(F.add_months(F.col("cohort"), k) <= latest, value)

    return counts.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "sellers",
        *[observed(k, F.col(f"active_{k}m")).alias(f"active_{k}m") for k in months],
        *[observed(k, fraction(F.col(f"active_{k}m"), F.col("sellers"))).alias(f"rate_{k}m") for k in months],
    ).orderBy("cohort_month")


SELLER_COHORT_RETENTION_SQL = """
WITH c AS (
  SELECT seller_id, date_trunc('month', min(CAST(CAST(won_date AS TIMESTAMP) AS DATE))) AS cohort
  FROM deals_raw WHERE seller_id IS NOT NULL AND won_date IS NOT NULL GROUP BY seller_id),
a AS (
  SELECT DISTINCT i.seller_id, date_trunc('month', CAST(o.order_purchase_timestamp AS DATE)) AS month
  FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id WHERE o.order_purchase_timestamp IS NOT NULL),
s AS (
  SELECT c.seller_id, c.cohort,
    coalesce(bool_or(date_diff('month', c.cohort, a.month) = 1), false) AS m1,
    coalesce(bool_or(date_diff('month', c.cohort, a.month) = 3), false) AS m3,
    coalesce(bool_or(date_diff('month', c.cohort, a.month) = 6), false) AS m6
  FROM c LEFT JOIN a ON c.seller_id = a.seller_id GROUP BY c.seller_id, c.cohort),
t AS (
  SELECT cohort, strftime(cohort, '%Y-%m') AS cohort_month, CAST(count(*) AS BIGINT) AS sellers,
    CAST(count(*) FILTER (WHERE m1) AS BIGINT) AS active_1m, CAST(count(*) FILTER (WHERE m3) AS BIGINT) AS active_3m,
    CAST(count(*) FILTER (WHERE m6) AS BIGINT) AS active_6m
  FROM s GROUP BY 1, 2),
hz AS (SELECT date_trunc('month', CAST(max(order_purchase_timestamp) AS DATE)) AS h FROM purchase_orders)
SELECT cohort_month, sellers,
  CASE WHEN cohort + INTERVAL 1 MONTH <= h THEN active_1m END AS active_1m,
  CASE WHEN cohort + INTERVAL 3 MONTH <= h THEN active_3m END AS active_3m,
  CASE WHEN cohort + INTERVAL 6 MONTH <= h THEN active_6m END AS active_6m,
  CASE WHEN cohort + INTERVAL 1 MONTH <= h THEN CAST(CAST((2 * 10000 * CAST(active_1m AS HUGEINT) + sellers) // (2 * sellers) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS rate_1m,
  CASE WHEN cohort + INTERVAL 3 MONTH <= h THEN CAST(CAST((2 * 10000 * CAST(active_3m AS HUGEINT) + sellers) // (2 * sellers) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS rate_3m,
  CASE WHEN cohort + INTERVAL 6 MONTH <= h THEN CAST(CAST((2 * 10000 * CAST(active_6m AS HUGEINT) + sellers) // (2 * sellers) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(10,4)) END AS rate_6m
FROM t, hz ORDER BY cohort_month
"""
