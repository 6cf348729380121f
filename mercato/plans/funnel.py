"""Seller-acquisition funnel: marketing-qualified leads, closed deals, conversion.

Leads and deals arrive as text and are normalised by
``mercato.sources.staging``. A deal closes a lead when their ``mql_id`` are
equal. A deal may name a seller the marketplace does not know; such deals
are kept and flagged rather than rejected.

Conversion counts distinct lead ids: lead ids are paired with the distinct
set of closed ids by a left join, which never multiplies rows, and counted
per origin with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import exact_mean_from_parts, fraction, label_or
from mercato.plans.common import salted_join
from mercato.plans.logistics import items_per_order_key
from mercato.sources.staging import normalize_deals, normalize_leads

UNKNOWN_ORIGIN = "unknown_origin"
DECLARED = "declared_monthly_revenue"


def funnel_model(leads_raw: DataFrame, deals_raw: DataFrame) -> DataFrame:
    """Every lead with its closed deal's attributes, if any (lead grain)."""
    deals = normalize_deals(deals_raw).select(
        "mql_id",
        "seller_id",
        "business_type",
        "lead_type",
        "has_company",
        "declared_product_catalog_size",
        DECLARED,
        "won_date",
    )
    return normalize_leads(leads_raw).join(deals, "mql_id", "left").select(
        "mql_id",
        "first_contact_date",
        "landing_page_id",
        "origin",
        "seller_id",
        "business_type",
        "lead_type",
        "has_company",
        "declared_product_catalog_size",
        DECLARED,
        "won_date",
    )


FUNNEL_MODEL_SQL = """
WITH l AS (SELECT mql_id, CAST(first_contact_date AS DATE) AS first_contact_date, landing_page_id, origin FROM leads_raw),
d AS (SELECT mql_id, seller_id, business_type, lead_type,
  CASE WHEN lower(has_company) IN ('true','yes','1') THEN true WHEN lower(has_company) IN ('false','no','0') THEN false END AS has_company,
  CAST(nullif(declared_product_catalog_size, '') AS DECIMAL(20,4)) AS declared_product_catalog_size,
  CAST(nullif(declared_monthly_revenue, '') AS DECIMAL(20,4)) AS declared_monthly_revenue,
  CAST(CAST(won_date AS TIMESTAMP) AS DATE) AS won_date FROM deals_raw)
SELECT l.mql_id, l.first_contact_date, l.landing_page_id, l.origin, d.seller_id, d.business_type, d.lead_type, d.has_company,
  d.declared_product_catalog_size, d.declared_monthly_revenue, d.won_date
FROM l LEFT JOIN d ON l.mql_id = d.mql_id
"""


def closed_ids(deals: DataFrame) -> DataFrame:
    """Distinct non-NULL ``mql_id`` of deals, with ``closed`` = true."""
    return deals.where(F.col("mql_id").isNotNull()).select("mql_id").distinct().withColumn("closed", F.lit(True))


def lead_conversion(leads: DataFrame, deals: DataFrame, *group: str) -> DataFrame:
    """Per group: ``total_mqls`` (distinct lead ids) and ``closed_mqls``."""
    ids = leads.select(*group, "mql_id").distinct()  # a group whose leads all lack an id counts none but stays
    flagged = ids.join(closed_ids(deals), "mql_id", "left")
    agg = [F.count("mql_id").alias("total_mqls"), F.count("closed").alias("closed_mqls")]
    return flagged.groupBy(*group).agg(*agg) if group else flagged.agg(*agg)


def funnel_conversion(leads_raw: DataFrame, deals_raw: DataFrame) -> DataFrame:
    """Overall conversion: distinct leads, closed leads and their ratio to 4 places."""
    c = lead_conversion(leads_raw, deals_raw)
    return c.select(
        "total_mqls",
        "closed_mqls",
        fraction(F.col("closed_mqls"), F.col("total_mqls")).alias("mql_to_close_conversion_rate"),
    )


FUNNEL_CONVERSION_SQL = """
WITH ids AS (SELECT DISTINCT mql_id FROM leads_raw WHERE mql_id IS NOT NULL),
c AS (SELECT DISTINCT mql_id FROM deals_raw WHERE mql_id IS NOT NULL),
t AS (SELECT CAST(count(*) AS BIGINT) AS total_mqls, CAST(count(c.mql_id) AS BIGINT) AS closed_mqls FROM ids LEFT JOIN c ON ids.mql_id = c.mql_id)
SELECT total_mqls, closed_mqls,
  CAST(CASE WHEN total_mqls = 0 THEN NULL ELSE CAST((2 * 10000 * CAST(closed_mqls AS HUGEINT) + total_mqls) // (2 * total_mqls) AS DECIMAL(18,0)) * 0.0001 END AS DECIMAL(10,4)) AS mql_to_close_conversion_rate
FROM t
"""


def conversion_by_origin(leads_raw: DataFrame, deals_raw: DataFrame) -> DataFrame:
    """Conversion per origin; NULL origin is 'unknown_origin', apart from 'unknown'."""
    leads = leads_raw.select("mql_id", label_or(F.col("origin"), UNKNOWN_ORIGIN).alias("origin"))
    c = lead_conversion(leads, deals_raw, "origin")
    return c.select(
        "origin",
        "total_mqls",
        "closed_mqls",
        fraction(F.col("closed_mqls"), F.col("total_mqls")).alias("conversion_rate"),
    ).orderBy(F.col("conversion_rate").desc(), F.col("origin").asc_nulls_last())


CONVERSION_BY_ORIGIN_SQL = """
WITH ids AS (SELECT DISTINCT coalesce(origin, 'unknown_origin') AS origin, mql_id FROM leads_raw),
c AS (SELECT DISTINCT mql_id FROM deals_raw WHERE mql_id IS NOT NULL),
t AS (SELECT ids.origin, CAST(count(ids.mql_id) AS BIGINT) AS total_mqls, CAST(count(c.mql_id) AS BIGINT) AS closed_mqls
  FROM ids LEFT JOIN c ON ids.mql_id = c.mql_id GROUP BY ids.origin)
SELECT origin, total_mqls, closed_mqls,
  CAST(CASE WHEN total_mqls = 0 THEN NULL ELSE CAST((2 * 10000 * CAST(closed_mqls AS HUGEINT) + total_mqls) // (2 * total_mqls) AS DECIMAL(18,0)) * 0.0001 END AS DECIMAL(10,4)) AS conversion_rate
FROM t ORDER BY conversion_rate DESC NULLS LAST, origin
"""

# DuckDB text of the typed deals, shared by the oracle queries below.
_DEALS_SQL = """deals AS (SELECT mql_id, seller_id, business_type,
  CASE WHEN lower(has_company) IN ('true','yes','1') THEN true WHEN lower(has_company) IN ('false','no','0') THEN false END AS has_company,
  CASE WHEN lower(has_gtin) IN ('true','yes','1') THEN true WHEN lower(has_gtin) IN ('false','no','0') THEN false END AS has_gtin,
  CAST(nullif(declared_monthly_revenue, '') AS DECIMAL(20,4)) AS rev FROM deals_raw)"""

_MEAN4_SQL = "CAST(CASE WHEN count({c}) = 0 THEN NULL ELSE CAST(sign(sum({c})) * ((2 * abs(CAST(sum({c}) * 10000 AS HUGEINT)) * 100 + count({c}) * 10000) // (2 * count({c}) * 10000)) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(30,2))"


def declared_revenue_by_business_type(deals_raw: DataFrame) -> DataFrame:
    """Deals, total and exact mean declared monthly revenue per business type."""
    deals = normalize_deals(deals_raw)
    per_type = deals.groupBy("business_type").agg(
        F.count(F.lit(1)).alias("sellers_closed"),
        F.sum(DECLARED).alias("s"),
        F.count(DECLARED).alias("n"),
    )
    return per_type.select(
        "business_type",
        "sellers_closed",
        F.round(F.col("s"), 2).cast("decimal(30,2)").alias("total_declared_revenue"),
        exact_mean_from_parts(F.col("s"), F.col("n"), 4, 2, 30).alias("avg_declared_revenue"),
    ).orderBy(F.col("total_declared_revenue").desc_nulls_first(), F.col("business_type").asc_nulls_last())


DECLARED_REVENUE_BY_BUSINESS_TYPE_SQL = f"""
WITH {_DEALS_SQL}
SELECT business_type, CAST(count(*) AS BIGINT) AS sellers_closed,
  CAST(round(sum(rev), 2) AS DECIMAL(30,2)) AS total_declared_revenue,
  {_MEAN4_SQL.format(c="rev")} AS avg_declared_revenue
FROM deals GROUP BY business_type ORDER BY total_declared_revenue DESC NULLS FIRST, business_type NULLS LAST
"""


def declared_revenue_by_company_status(deals_raw: DataFrame) -> DataFrame:
    """Deals and exact mean declared revenue by has_company ('true', 'false', 'unknown')."""
    deals = normalize_deals(deals_raw)
    status = label_or(F.col("has_company").cast("string"), "unknown").alias("has_company")
    per_status = deals.groupBy(status).agg(
        F.count(F.lit(1)).alias("sellers"), F.sum(DECLARED).alias("s"), F.count(DECLARED).alias("n")
    )
    return per_status.select(
        "has_company", "sellers", exact_mean_from_parts(F.col("s"), F.col("n"), 4, 2, 30).alias("avg_declared_revenue")
    ).orderBy(F.col("avg_declared_revenue").desc_nulls_first(), F.col("has_company").asc_nulls_last())


DECLARED_REVENUE_BY_COMPANY_STATUS_SQL = f"""
WITH {_DEALS_SQL}
SELECT coalesce(CASE WHEN has_company THEN 'true' WHEN NOT has_company THEN 'false' END, 'unknown') AS has_company,
  CAST(count(*) AS BIGINT) AS sellers,
  {_MEAN4_SQL.format(c="rev")} AS avg_declared_revenue
FROM deals GROUP BY 1 ORDER BY avg_declared_revenue DESC NULLS FIRST, 1
"""


def declared_revenue_by_seller_state(deals_raw: DataFrame, sellers: DataFrame) -> DataFrame:
    """Acquired sellers per seller state and their exact mean positive declared
    revenue (0 when no deal declared more than zero)."""
    deals = normalize_deals(deals_raw).select("seller_id", DECLARED)
    joined = deals.join(sellers.select("seller_id", "seller_state"), "seller_id")
    positive = F.when(F.col(DECLARED) > 0, F.col(DECLARED))
    per_state = joined.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum(positive).alias("s"), F.count(positive).alias("n")
    )
    avg = F.coalesce(exact_mean_from_parts(F.col("s"), F.col("n"), 4, 2, 30), F.lit(0).cast("decimal(30,2)"))
    return per_state.select("seller_state", "sellers", avg.alias("avg_revenue")).orderBy(
        F.col("avg_revenue").desc(), F.col("seller_state").asc_nulls_last()
    )


DECLARED_REVENUE_BY_SELLER_STATE_SQL = f"""
WITH {_DEALS_SQL}, j AS (SELECT s.seller_state, CASE WHEN d.rev > 0 THEN d.rev END AS pos FROM deals d JOIN sellers s ON d.seller_id = s.seller_id)
SELECT seller_state, CAST(count(*) AS BIGINT) AS sellers,
  CAST(coalesce({_MEAN4_SQL.format(c="pos")}, 0) AS DECIMAL(30,2)) AS avg_revenue
FROM j GROUP BY seller_state ORDER BY avg_revenue DESC, seller_state NULLS LAST
"""


def delivery_days_per_seller(order_items: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Per ``seller_id``: calendar ``days`` summed over delivered item rows and ``rows``."""
    delivered = purchase_orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        F.datediff(
            F.to_date(F.col("order_delivered_customer_date")), F.to_date(F.col("order_purchase_timestamp"))
        ).alias("days"),
    )
    return (
        items_per_order_key(order_items, "seller_id")
        .join(delivered, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum(F.col("days").cast("long") * F.col("item_rows")).alias("days"),
            F.sum(F.when(F.col("days").isNotNull(), F.col("item_rows"))).alias("rows"),
        )
    )


def delivery_days_by_business_type(deals_raw: DataFrame, order_items: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Exact mean calendar days to deliver the items of acquired sellers, per business type."""
    deals = normalize_deals(deals_raw).select("seller_id", "business_type")
    per_type = (
        delivery_days_per_seller(order_items, purchase_orders)
        .join(deals, "seller_id")
        .groupBy("business_type")
        .agg(F.sum("days").alias("days"), F.sum("rows").alias("rows"))
    )
    return per_type.select(
        "business_type", exact_mean_from_parts(F.col("days"), F.col("rows"), 0, 2, 10).alias("avg_delivery_days")
    ).orderBy(F.col("avg_delivery_days").asc_nulls_last(), F.col("business_type").asc_nulls_last())


DELIVERY_DAYS_BY_BUSINESS_TYPE_SQL = f"""
WITH {_DEALS_SQL}, j AS (
  SELECT d.business_type, date_diff('day', CAST(o.order_purchase_timestamp AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days
  FROM deals d JOIN order_items i ON d.seller_id = i.seller_id JOIN purchase_orders o ON i.order_id = o.order_id
  WHERE o.order_delivered_customer_date IS NOT NULL)
SELECT business_type,
  CAST(CASE WHEN count(days) = 0 THEN NULL ELSE CAST(sign(sum(days)) * ((2 * abs(CAST(sum(days) AS HUGEINT)) * 100 + count(days)) // (2 * count(days))) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_delivery_days
FROM j GROUP BY business_type ORDER BY avg_delivery_days, business_type NULLS LAST
"""


def normalize_leads_table(leads_raw: DataFrame) -> DataFrame:
    """Typed leads, one row per staged row."""
    return normalize_leads(leads_raw)


NORMALIZE_LEADS_SQL = """
SELECT mql_id, CAST(first_contact_date AS DATE) AS first_contact_date, landing_page_id, origin FROM leads_raw
"""


def normalize_deals_table(deals_raw: DataFrame) -> DataFrame:
    """Typed deals, one row per staged row."""
    return normalize_deals(deals_raw)


NORMALIZE_DEALS_SQL = """
SELECT mql_id, seller_id, sdr_id, sr_id, CAST(CAST(won_date AS TIMESTAMP) AS DATE) AS won_date,
  business_segment, business_type, lead_type, lead_behaviour_profile,
  CASE WHEN lower(has_company) IN ('true','yes','1') THEN true WHEN lower(has_company) IN ('false','no','0') THEN false END AS has_company,
  CASE WHEN lower(has_gtin) IN ('true','yes','1') THEN true WHEN lower(has_gtin) IN ('false','no','0') THEN false END AS has_gtin,
  average_stock,
  CAST(nullif(declared_product_catalog_size, '') AS DECIMAL(20,4)) AS declared_product_catalog_size,
  CAST(nullif(declared_monthly_revenue, '') AS DECIMAL(20,4)) AS declared_monthly_revenue
FROM deals_raw
"""


def known_seller_ids(sellers: DataFrame) -> DataFrame:
    """Distinct non-NULL seller ids with ``seller_known`` = true."""
    return sellers.where(F.col("seller_id").isNotNull()).select("seller_id").distinct().withColumn("seller_known", F.lit(True))


def deals_with_seller_flag(deals_raw: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every deal with ``seller_known``: whether its seller id names a known seller."""
    deals = normalize_deals(deals_raw).select("mql_id", "seller_id")
    return deals.join(known_seller_ids(sellers), "seller_id", "left").select(
        "mql_id", "seller_id", F.coalesce(F.col("seller_known"), F.lit(False)).alias("seller_known")
    )


DEALS_WITH_SELLER_FLAG_SQL = """
SELECT d.mql_id, d.seller_id, d.seller_id IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) IS TRUE AS seller_known
FROM deals_raw d
"""


def staged_orphan_sellers(deals_raw: DataFrame, sellers: DataFrame) -> DataFrame:
    """Distinct staged deal seller ids (NULL included) that name no known seller."""
    return deals_raw.select("seller_id").distinct().join(sellers.select("seller_id"), "seller_id", "left_anti")


STAGED_ORPHAN_SELLERS_SQL = """
SELECT DISTINCT d.seller_id FROM deals_raw d
WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = d.seller_id)
"""


def lookup_seller(sellers: DataFrame, seller_id: str | None = None) -> DataFrame:
    """Every seller row whose id equals ``seller_id`` exactly (default: the smallest id).

    The default is found by an aggregate joined back, so no value passes
    through the driver.
    """
    if seller_id is not None:
        return sellers.where(F.col("seller_id") == F.lit(seller_id))
    smallest = sellers.agg(F.min("seller_id").alias("seller_id"))
    return sellers.join(smallest, "seller_id", "left_semi")


LOOKUP_SELLER_SQL = """
SELECT * FROM sellers WHERE seller_id = (SELECT min(seller_id) FROM sellers)
"""


def declared_vs_actual_revenue(deals_raw: DataFrame, order_items: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Per acquired seller the monthly revenue it declared and what it sold per month since its first deal.

    Months run from the deal's to that of the latest order, both counted.
    Sellers without a won date have no revenue, months or monthly revenue.
    """
    acquired = (
        normalize_deals(deals_raw)
        .where("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(F.min("won_date").alias("won_date"), F.max("declared_monthly_revenue").alias("declared_monthly_revenue"))
    )
    bought = purchase_orders.select("order_id", F.to_date("order_purchase_timestamp").alias("bought"))
    # A seller may hold a large share of all item rows: spread it over the join by order.
    sold = (
        salted_join(order_items.select("order_id", "seller_id", "price"), acquired.select("seller_id", "won_date"), "seller_id", spread_by="order_id")
        .join(bought, "order_id")
        .where("bought >= won_date")
        .groupBy("seller_id")
        .agg(F.sum("price").alias("sold"))
    )
    latest = purchase_orders.select(F.to_date(F.max("order_purchase_timestamp"))).scalar()
    month = [12 * F.year(d) + F.month(d) for d in (latest, F.col("won_date"))]
    known = F.col("won_date").isNotNull()
    return (
        acquired.join(sold, "seller_id", "left")
        .withColumn("revenue", F.when(known, F.coalesce("sold", F.lit(0))).cast("decimal(20,2)"))
        .withColumn("months", F.greatest(month[0] - month[1] + 1, F.when(known, 0)).cast("int"))
        .withColumn("actual_monthly_revenue", exact_mean_from_parts(F.col("revenue"), F.col("months"), 2))
        .select("seller_id", "won_date", "declared_monthly_revenue", "revenue", "months", "actual_monthly_revenue")
    )


DECLARED_VS_ACTUAL_REVENUE_SQL = f"""
WITH a AS (
  SELECT seller_id, min(won_date) AS won_date, max(declared_monthly_revenue) AS declared_monthly_revenue
  FROM ({NORMALIZE_DEALS_SQL}) WHERE seller_id IS NOT NULL GROUP BY seller_id),
s AS (
  SELECT i.seller_id, sum(i.price) AS sold FROM order_items i JOIN a ON i.seller_id = a.seller_id JOIN purchase_orders o ON i.order_id = o.order_id
  WHERE CAST(o.order_purchase_timestamp AS DATE) >= a.won_date GROUP BY i.seller_id),
m AS (
  SELECT a.*, CASE WHEN won_date IS NOT NULL THEN CAST(coalesce(sold, 0) AS DECIMAL(20,2)) END AS revenue,
    CASE WHEN won_date IS NOT NULL THEN CAST(greatest(0, 1 + date_diff('month', won_date, (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM purchase_orders))) AS INTEGER) END AS months
  FROM a LEFT JOIN s ON a.seller_id = s.seller_id)
SELECT *, CASE WHEN months > 0 THEN CAST(CAST((2 * CAST(revenue * 100 AS HUGEINT) + months) // (2 * months) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) END AS actual_monthly_revenue
FROM m
"""


def time_to_close(leads_raw: DataFrame, deals_raw: DataFrame) -> DataFrame:
    """Per lead origin and number of days at which leads closed, the share of leads still open afterwards.

    Leads that are still open count as at risk up to the latest date in the two
    tables, so they neither pass for closed nor drop out (a Kaplan-Meier
    estimate). A lead is an id with its earliest contact; it closes with its earliest deal. Leads
    without a contact date, whose deals have no date, or that closed before contact are left out.
    """
    leads, deals = normalize_leads(leads_raw), normalize_deals(deals_raw)
    latest = leads.select(F.col("first_contact_date").alias("d")).unionByName(deals.select(F.col("won_date").alias("d"))).agg(F.max("d")).scalar()
    # NULL origins come last, so any other origin of the same date is taken.
    first = F.min(F.when(F.col("first_contact_date").isNotNull(), F.struct("first_contact_date", F.col("origin").isNull().alias("unknown"), "origin")))
    contacts = leads.where("mql_id IS NOT NULL").groupBy("mql_id").agg(first.alias("first")).where("first IS NOT NULL")
    closings = deals.where("mql_id IS NOT NULL").groupBy("mql_id").agg(F.min("won_date").alias("won"), F.lit(True).alias("has_deal"))
    known = contacts.join(closings, "mql_id", "left").where("has_deal IS NULL OR won >= first.first_contact_date")
    days = F.datediff(F.coalesce("won", latest), F.col("first.first_contact_date"))
    counts = known.groupBy(label_or(F.col("first.origin"), "unknown_origin").alias("origin"), days.alias("days")).agg(
        F.count(F.lit(1)).alias("leads"), F.count("won").alias("closed")
    )
    # At most one entry for each day that the tables span.
    per_origin = counts.groupBy("origin").agg(F.sum("leads").alias("leads"), F.array_sort(F.collect_list(F.struct("days", "leads", "closed"))).alias("counts"))
    rows = "array<struct<days:int,at_risk:bigint,closed:bigint,open_share:double>>"
    start = F.struct(F.col("leads").alias("left"), F.lit(1.0).alias("open"), F.array().cast(rows).alias("rows"))

    def step(so_far: Column, day: Column) -> Column:
        still = so_far["open"] * (1 - day["closed"] / so_far["left"])
        found = F.struct(day["days"].alias("days"), so_far["left"].alias("at_risk"), day["closed"].alias("closed"), still.alias("open_share"))
        rows = F.when(day["closed"] > 0, F.array_append(so_far["rows"], found)).otherwise(so_far["rows"])
        return F.struct((so_far["left"] - day["leads"]).alias("left"), still.alias("open"), rows.alias("rows"))

    return per_origin.select("origin", F.aggregate("counts", start, step)["rows"].alias("rows")).select("origin", F.inline("rows"))


TIME_TO_CLOSE_SQL = f"""
WITH l AS ({NORMALIZE_LEADS_SQL}), d AS ({NORMALIZE_DEALS_SQL}),
e AS (SELECT greatest((SELECT max(first_contact_date) FROM l), (SELECT max(won_date) FROM d)) AS latest),
c AS (SELECT mql_id, min(first_contact_date) AS contact FROM l WHERE mql_id IS NOT NULL GROUP BY mql_id HAVING min(first_contact_date) IS NOT NULL),
o AS (SELECT c.*, (SELECT min(origin) FROM l WHERE l.mql_id = c.mql_id AND l.first_contact_date = c.contact) AS origin FROM c),
w AS (SELECT mql_id, min(won_date) AS won FROM d WHERE mql_id IS NOT NULL GROUP BY mql_id),
k AS (
  SELECT coalesce(origin, 'unknown_origin') AS origin, CAST(date_diff('day', contact, coalesce(won, latest)) AS INTEGER) AS days, won IS NOT NULL AS closed
  FROM o LEFT JOIN w ON o.mql_id = w.mql_id, e WHERE w.mql_id IS NULL OR won >= contact),
n AS (SELECT origin, days, count(*) AS leads, count(*) FILTER (WHERE closed) AS closed FROM k GROUP BY origin, days),
r AS (SELECT *, CAST(sum(leads) OVER (PARTITION BY origin ORDER BY days DESC) AS BIGINT) AS at_risk FROM n)
SELECT origin, days, at_risk, closed, CAST(product(1 - closed / at_risk) OVER (PARTITION BY origin ORDER BY days) AS DOUBLE) AS open_share FROM r WHERE closed > 0
"""
