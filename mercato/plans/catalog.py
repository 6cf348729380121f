"""Product-category questions: units, revenue, price, freight, weight and lateness.

Item rows are first reduced to one row per ``product_id`` (a partial
aggregate, so a product holding a third of all sales costs one small
shuffle), then matched to the product's category and English name, then
summed per category. Means are exact sums over exact counts, rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import dec0, exact_mean_from_parts, int_div, percent, rounded_ratio, unscaled
from mercato.plans.common import CATEGORY, ENGLISH, join_on_key, product_categories
from mercato.plans.logistics import delivery_per_product


def sales_per_product(order_items: DataFrame) -> DataFrame:
    """Per ``product_id``: ``units`` (item rows), ``price_sum``, ``price_n``,
    ``freight_sum``, ``freight_n`` and ``profit`` (price minus freight where
    both are present)."""
    return order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum("freight_value").alias("freight_sum"),
        F.count("freight_value").alias("freight_n"),
        F.sum(F.col("price") - F.col("freight_value")).alias("profit"),
    )


def sales_per_category(order_items: DataFrame, products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Per (category, English name) over item rows with a known product: the
    summed parts of :func:`sales_per_product`."""
    return (
        sales_per_product(order_items)
        .join(product_categories(products, category_translation), "product_id")
        .groupBy(CATEGORY, ENGLISH)
        .agg(
            F.sum("units").alias("units"),
            F.sum("price_sum").alias("price_sum"),
            F.sum("price_n").alias("price_n"),
            F.sum("freight_sum").alias("freight_sum"),
            F.sum("freight_n").alias("freight_n"),
            F.sum("profit").alias("profit"),
        )
    )


def _by_category(df: DataFrame, measure: Column, name: str, descending: bool = True) -> DataFrame:
    out = df.select(CATEGORY, ENGLISH, measure.alias(name))
    order = F.col(name).desc() if descending else F.col(name).asc_nulls_last()
    return out.orderBy(order, F.col(CATEGORY).asc_nulls_last())


def units_by_category(order_items: DataFrame, products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Item rows sold per category, most first."""
    s = sales_per_category(order_items, products, category_translation)
    return _by_category(s, F.col("units").cast("bigint"), "units_sold")


def revenue_by_category(order_items: DataFrame, products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Summed item price per category, highest first."""
    s = sales_per_category(order_items, products, category_translation)
    return _by_category(s, F.col("price_sum").cast("decimal(20,2)"), "total_revenue")


def avg_price_by_category(order_items: DataFrame, products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Exact mean item price per category rounded once to 2 places, highest first."""
    s = sales_per_category(order_items, products, category_translation)
    return _by_category(s, exact_mean_from_parts(F.col("price_sum"), F.col("price_n"), 2), "avg_price")


def avg_freight_by_category(order_items: DataFrame, products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Exact mean item freight per category rounded once to 2 places, highest first."""
    s = sales_per_category(order_items, products, category_translation)
    return _by_category(s, exact_mean_from_parts(F.col("freight_sum"), F.col("freight_n"), 2), "avg_freight_cost")


def top_profit_categories(
    order_items: DataFrame, products: DataFrame, category_translation: DataFrame, n: int | None = 10
) -> DataFrame:
    """The ``n`` categories with the highest price minus freight (all when ``n`` is None)."""
    s = sales_per_category(order_items, products, category_translation)
    out = _by_category(s, F.col("profit").cast("decimal(20,2)"), "profit")
    return out if n is None else out.limit(n)


def weight_price_correlation(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Pearson correlation of product weight and item price over sold items.

    Each product contributes its item count and the exact sums of its prices
    in cents and their squares; within a product the weight is constant, so
    the six global moment sums follow exactly in ``decimal(38,0)``. A
    constant side (equal minimum and maximum) or fewer than two pairs gives
    NULL, never a division error.
    """
    per_product = (
        order_items.where(F.col("price").isNotNull())
        .select("product_id", dec0(F.col("price") * 100).alias("c"))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("c").alias("sc"),
            F.sum(F.col("c") * F.col("c")).alias("sc2"),
            F.min("c").alias("cmin"),
            F.max("c").alias("cmax"),
        )
    )
    weighted = per_product.join(
        products.where(F.col("product_weight_g").isNotNull()).select("product_id", dec0(F.col("product_weight_g")).alias("w")),
        "product_id",
    )
    m = weighted.agg(
        F.sum("n").alias("n"),
        F.sum(F.col("w") * F.col("n")).alias("sw"),
        F.sum(F.col("w") * F.col("w") * F.col("n")).alias("sw2"),
        F.sum("sc").alias("sc"),
        F.sum("sc2").alias("sc2"),
        F.sum(F.col("w") * F.col("sc")).alias("swc"),
        F.min("w").alias("wmin"),
        F.max("w").alias("wmax"),
        F.min("cmin").alias("cmin"),
        F.max("cmax").alias("cmax"),
    )
    # Moments around whole numbers near the means, still exact: nearly constant values keep all their digits.
    for side, total in (("w", "sw"), ("c", "sc")):
        m = m.withColumn(f"m{side}", int_div(F.col(total), F.col("n")))
    n, mw, mc = (F.col(c) for c in ("n", "mw", "mc"))

    def around(moment: str, a: Column, sum_a: str, b: Column, sum_b: str) -> Column:
        return dec0(F.col(moment) - dec0(a * F.col(sum_b)) - dec0(b * F.col(sum_a)) + dec0(dec0(a * b) * n)).cast("double")

    off_w = dec0(F.col("sw") - dec0(mw * n)).cast("double")
    off_c = dec0(F.col("sc") - dec0(mc * n)).cast("double")
    sxx = around("sw2", mw, "sw", mw, "sw") - off_w * off_w / n
    syy = around("sc2", mc, "sc", mc, "sc") - off_c * off_c / n
    sxy = around("swc", mw, "sw", mc, "sc") - off_w * off_c / n
    constant = (F.col("wmin") == F.col("wmax")) | (F.col("cmin") == F.col("cmax"))
    r = F.when((n >= 2) & ~constant, sxy / (F.sqrt(sxx) * F.sqrt(syy)))
    # Presented to 12 decimal places: beyond that, floating-point evaluation order shows.
    return m.select(F.round(r, CORRELATION_DECIMALS).alias("weight_price_corr"))


CORRELATION_DECIMALS = 12

WEIGHT_PRICE_CORRELATION_SQL = """
SELECT CASE WHEN isnan(r) THEN NULL ELSE round(r, 12) END AS weight_price_corr FROM (
  SELECT corr(CAST(p.product_weight_g AS DOUBLE), CAST(i.price AS DOUBLE)) AS r
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  WHERE p.product_weight_g IS NOT NULL AND i.price IS NOT NULL
)
"""

# Weight bands in grams, lower bound inclusive, upper bound exclusive.
WEIGHT_BANDS = (
    ("0-500g", None, 500),
    ("500-1000g", 500, 1000),
    ("1000-2000g", 1000, 2000),
    ("2000-5000g", 2000, 5000),
    ("5000g+", 5000, None),
)


def weight_band(weight: Column) -> Column:
    """The band label of a weight; NULL weight gives NULL."""
    expr = None
    for label, low, high in WEIGHT_BANDS:
        cond = F.lit(True)
        if high is not None:
            cond = weight < high
        if low is not None and high is None:
            cond = weight >= low
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(weight.isNull(), F.lit(None).cast("string")).otherwise(expr)


def price_by_weight_bucket(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Exact mean item price per weight band, cheapest first; NULL weights drop."""
    banded = (
        sales_per_product(order_items)
        .join(
            products.where(F.col("product_weight_g").isNotNull()).select(
                "product_id", weight_band(F.col("product_weight_g")).alias("weight_bucket")
            ),
            "product_id",
        )
        .groupBy("weight_bucket")
        .agg(F.sum("price_sum").alias("price_sum"), F.sum("price_n").alias("price_n"))
    )
    return banded.select(
        "weight_bucket", exact_mean_from_parts(F.col("price_sum"), F.col("price_n"), 2).alias("avg_price")
    ).orderBy(F.col("avg_price").asc_nulls_last(), F.col("weight_bucket").asc_nulls_last())


def late_rate_by_category(
    purchase_orders: DataFrame, order_items: DataFrame, products: DataFrame, category_translation: DataFrame
) -> DataFrame:
    """Percentage of delivered item rows that arrived after the estimate, per category."""
    per_category = (
        delivery_per_product(purchase_orders, order_items)
        .join(product_categories(products, category_translation), "product_id")
        .groupBy(CATEGORY, ENGLISH)
        .agg(F.sum("late_rows").alias("late_rows"), F.sum("rows").alias("rows"))
    )
    return _by_category(per_category, percent(F.col("late_rows"), F.col("rows")), "late_delivery_percentage")


_CATEGORY_JOIN = """
FROM order_items i
JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

UNITS_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name, t.product_category_name_english, CAST(count(*) AS BIGINT) AS units_sold
{_CATEGORY_JOIN}
GROUP BY 1, 2 ORDER BY units_sold DESC, 1 NULLS LAST
"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name, t.product_category_name_english, CAST(sum(i.price) AS DECIMAL(20,2)) AS total_revenue
{_CATEGORY_JOIN}
GROUP BY 1, 2 ORDER BY total_revenue DESC, 1 NULLS LAST
"""

AVG_PRICE_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name, t.product_category_name_english,
  CAST(CASE WHEN count(i.price) = 0 THEN NULL ELSE CAST((2 * CAST(sum(i.price) * 100 AS HUGEINT) + count(i.price)) // (2 * count(i.price)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(20,2)) AS avg_price
{_CATEGORY_JOIN}
GROUP BY 1, 2 ORDER BY avg_price DESC, 1 NULLS LAST
"""

AVG_FREIGHT_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name, t.product_category_name_english,
  CAST(CASE WHEN count(i.freight_value) = 0 THEN NULL ELSE CAST((2 * CAST(sum(i.freight_value) * 100 AS HUGEINT) + count(i.freight_value)) // (2 * count(i.freight_value)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(20,2)) AS avg_freight_cost
{_CATEGORY_JOIN}
GROUP BY 1, 2 ORDER BY avg_freight_cost DESC, 1 NULLS LAST
"""

TOP_PROFIT_CATEGORIES_SQL = f"""
SELECT p.product_category_name, t.product_category_name_english, CAST(sum(i.price - i.freight_value) AS DECIMAL(20,2)) AS profit
{_CATEGORY_JOIN}
GROUP BY 1, 2 ORDER BY profit DESC, 1 NULLS LAST
LIMIT 10
"""

PRICE_BY_WEIGHT_BUCKET_SQL = """
SELECT weight_bucket,
  CAST(CASE WHEN count(price) = 0 THEN NULL ELSE CAST((2 * CAST(sum(price) * 100 AS HUGEINT) + count(price)) // (2 * count(price)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(20,2)) AS avg_price
FROM (
  SELECT i.price, CASE WHEN p.product_weight_g < 500 THEN '0-500g' WHEN p.product_weight_g < 1000 THEN '500-1000g'
    WHEN p.product_weight_g < 2000 THEN '1000-2000g' WHEN p.product_weight_g < 5000 THEN '2000-5000g' ELSE '5000g+' END AS weight_bucket
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  WHERE p.product_weight_g IS NOT NULL
)
GROUP BY weight_bucket ORDER BY avg_price, weight_bucket
"""

LATE_RATE_BY_CATEGORY_SQL = """
SELECT p.product_category_name, t.product_category_name_english,
  CAST(CAST((2 * 10000 * CAST(count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS late_delivery_percentage
FROM purchase_orders o
JOIN order_items i ON o.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2 ORDER BY late_delivery_percentage DESC, 1 NULLS LAST
"""


def freight_share_by_category(order_items: DataFrame, products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Freight against price per category: summed price and freight of item
    rows with both values, and freight as a percentage of price (exact,
    rounded once to 2 places; NULL when the price total is 0). Highest share first."""
    both = order_items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    per_category = (
        both.groupBy("product_id")
        .agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
        .join(product_categories(products, category_translation), "product_id")
        .groupBy(CATEGORY, ENGLISH)
        .agg(F.sum("price").alias("price"), F.sum("freight").alias("freight"))
    )
    share = rounded_ratio(unscaled(F.col("freight"), 2) * 100, unscaled(F.col("price"), 2), 2, 12)
    return per_category.select(
        CATEGORY,
        ENGLISH,
        F.col("price").cast("decimal(20,2)").alias("total_price"),
        F.col("freight").cast("decimal(20,2)").alias("total_freight"),
        share.alias("freight_pct_of_price"),
    ).orderBy(F.col("freight_pct_of_price").desc(), F.col(CATEGORY).asc_nulls_last())


FREIGHT_SHARE_BY_CATEGORY_SQL = f"""
SELECT p.product_category_name, t.product_category_name_english,
  CAST(sum(i.price) AS DECIMAL(20,2)) AS total_price, CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS total_freight,
  CAST(CASE WHEN sum(i.price) = 0 THEN NULL ELSE
    CAST(sign(sum(i.price)) * (2 * 100 * CAST(sum(i.freight_value) * 100 AS HUGEINT) * 100 + abs(CAST(sum(i.price) * 100 AS HUGEINT))) // (2 * abs(CAST(sum(i.price) * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01
  END AS DECIMAL(12,2)) AS freight_pct_of_price
{_CATEGORY_JOIN}
WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
GROUP BY 1, 2 ORDER BY freight_pct_of_price DESC, 1 NULLS LAST
"""


# Item price bands, lower bound inclusive, upper bound exclusive.
PRICE_BANDS = (
    ("0-50", None, 50),
    ("50-100", 50, 100),
    ("100-200", 100, 200),
    ("200-500", 200, 500),
    ("500+", 500, None),
)


def price_band(price: Column) -> Column:
    """The band label of an item price; NULL price gives NULL."""
    expr = None
    for label, low, high in PRICE_BANDS:
        cond = price < high if high is not None else price >= low
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(price.isNull(), F.lit(None).cast("string")).otherwise(expr)


def category_price_bands(order_items: DataFrame, products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Item rows and revenue per category and price band, with the band's share
    of the category's item rows (exact, rounded once to 2 places). Rows with
    a NULL price are left out."""
    per_product = (
        order_items.where(F.col("price").isNotNull())
        .groupBy("product_id", price_band(F.col("price")).alias("price_band"))
        .agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"))
    )
    per_band = (
        per_product.join(product_categories(products, category_translation), "product_id")
        .groupBy(CATEGORY, ENGLISH, "price_band")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    totals = per_band.groupBy(CATEGORY).agg(F.sum("units").alias("category_units"))
    return (
        join_on_key(per_band, totals, [CATEGORY])
        .select(
            CATEGORY,
            ENGLISH,
            "price_band",
            F.col("units").cast("bigint").alias("units"),
            F.col("revenue").cast("decimal(20,2)").alias("revenue"),
            percent(F.col("units"), F.col("category_units")).alias("pct_of_category_units"),
        )
        .orderBy(F.col(CATEGORY).asc_nulls_last(), "price_band")
    )


CATEGORY_PRICE_BANDS_SQL = f"""
WITH b AS (
  SELECT p.product_category_name, t.product_category_name_english,
    CASE WHEN i.price < 50 THEN '0-50' WHEN i.price < 100 THEN '50-100' WHEN i.price < 200 THEN '100-200'
      WHEN i.price < 500 THEN '200-500' ELSE '500+' END AS price_band,
    CAST(count(*) AS BIGINT) AS units, CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue
  {_CATEGORY_JOIN}
  WHERE i.price IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT product_category_name, product_category_name_english, price_band, units, revenue,
  CAST(CAST((2 * 10000 * CAST(units AS HUGEINT) + sum(units) OVER (PARTITION BY product_category_name))
    // (2 * sum(units) OVER (PARTITION BY product_category_name)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS pct_of_category_units
FROM b ORDER BY product_category_name NULLS LAST, price_band
"""


def categories_bought_together(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories that orders hold together, and how much more often than by chance (``lift``).

    Each order becomes the small set of its categories, from which pairs
    are made in place; orders are never joined with themselves.
    """
    known = products.where(F.col(CATEGORY).isNotNull()).select("product_id", CATEGORY)
    orders = order_items.select("order_id", "product_id").join(known, "product_id").groupBy("order_id").agg(F.collect_set(CATEGORY).alias("held"))
    alone = orders.select(F.explode("held").alias("category")).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    pairs = orders.select("held", F.explode("held").alias("category_a"))
    pairs = pairs.select("category_a", F.explode(F.filter("held", lambda b: b > F.col("category_a"))).alias("category_b"))
    pairs = pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(alone.select(F.col("category").alias(f"category_{side}"), F.col("n").alias(f"orders_{side}")), f"category_{side}")
    total = orders.agg(F.count(F.lit(1))).scalar()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("category_a", "category_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together").cast("double") * total / by_chance).alias("lift"))


CATEGORIES_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT i.order_id, p.product_category_name AS c FROM order_items i JOIN products p ON i.product_id = p.product_id
  WHERE p.product_category_name IS NOT NULL),
alone AS (SELECT c, count(*) AS n FROM held GROUP BY c),
pairs AS (SELECT a.c AS category_a, b.c AS category_b, count(*) AS orders_together FROM held a JOIN held b ON a.order_id = b.order_id AND a.c < b.c GROUP BY ALL)
SELECT category_a, category_b, CAST(orders_together AS BIGINT) AS orders_together, CAST(x.n AS BIGINT) AS orders_a, CAST(y.n AS BIGINT) AS orders_b,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN alone x ON x.c = category_a JOIN alone y ON y.c = category_b
"""
