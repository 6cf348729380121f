"""Data-quality profiles: row counts, NULL counts, repeated keys, cardinality,
ranges and value frequencies.

Profiles are parameterised by table and columns and built once, so every
table is profiled the same way. All NULL counts of a table come from one
aggregate over one scan, reshaped into rows with ``unpivot``; nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import percent_where
from mercato.sources.staging import normalize_deals, normalize_leads

# Columns profiled for NULLs in the staged funnel tables.
FUNNEL_NULL_COLUMNS = {
    "leads_raw": ("mql_id", "first_contact_date", "origin"),
    "deals_raw": ("mql_id", "won_date"),
}

# Keys whose repeats are profiled: declared keys, and natural keys of keyless tables.
DUPLICATE_KEYS = {
    "buyers": ("customer_id",),
    "purchase_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
    "payments": ("order_id", "payment_sequential"),
    "reviews": ("review_id",),
    "leads_raw": ("mql_id",),
    "deals_raw": ("mql_id",),
}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_text(df: DataFrame, key: Sequence[str]) -> Column:
    """A key rendered as text: parts joined by ``|``; NULL if any part is NULL."""
    if len(key) == 1:
        return df[key[0]].cast("string")
    return F.concat(*[x for i, k in enumerate(key) for x in ((F.lit("|"),) if i else ()) + (df[k].cast("string"),)])


def profile_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``rows`` for every table, repeated rows included."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    )


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``table_name``, ``column_name``, ``nulls`` for the given columns of one
    table, from a single aggregate. An empty table gives zeros."""
    cols = list(columns) if columns is not None else df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "nulls")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", F.col("nulls").cast("bigint"))


def profile_nulls(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """NULL count per column; ``columns`` limits the columns of named tables."""
    columns = columns or {}
    return _union([null_counts(df, name, columns.get(name)) for name, df in tables.items()])


def repeated_keys(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """Key values (as text) found in more than one row, with ``occurrences``.
    NULL keys group together as one value."""
    return (
        df.select(key_text(df, key).alias("key_value"))
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")
    )


def profile_duplicate_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = DUPLICATE_KEYS) -> DataFrame:
    """Repeated key values of every table that has a key in ``keys``."""
    return _union([repeated_keys(df, name, keys[name]) for name, df in tables.items() if name in keys])


def profile_cardinality(buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Exact distinct non-NULL cities and states among buyers and among sellers."""

    def one(df: DataFrame, name: str, city: str, state: str) -> DataFrame:
        return df.agg(
            F.count_distinct(city).alias("unique_cities"), F.count_distinct(state).alias("unique_states")
        ).select(F.lit(name).alias("table_name"), "unique_cities", "unique_states")

    return one(buyers, "buyers", "customer_city", "customer_state").unionByName(
        one(sellers, "sellers", "seller_city", "seller_state")
    )


def profile_ranges(leads_raw: DataFrame, deals_raw: DataFrame) -> DataFrame:
    """Minimum and maximum of contact dates, won dates and declared monthly
    revenue after normalisation, rendered as text (dates ``YYYY-MM-DD``,
    revenue with 4 decimals)."""
    leads = normalize_leads(leads_raw)
    deals = normalize_deals(deals_raw)

    def one(df: DataFrame, column: str) -> DataFrame:
        return df.agg(
            F.min(column).cast("string").alias("min_value"), F.max(column).cast("string").alias("max_value")
        ).select(F.lit(column).alias("column_name"), "min_value", "max_value")

    return _union([one(leads, "first_contact_date"), one(deals, "won_date"), one(deals, "declared_monthly_revenue")])


def value_frequencies(df: DataFrame, column: str, value: Column) -> DataFrame:
    """Rows per value of one column (NULL its own value)."""
    return (
        df.groupBy(value.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(column).alias("column_name"), "value", "rows")
    )


def profile_frequencies(leads_raw: DataFrame, deals_raw: DataFrame) -> DataFrame:
    """Rows per lead origin (stored text) and per normalised company and GTIN flag."""
    deals = normalize_deals(deals_raw)
    return _union(
        [
            value_frequencies(leads_raw, "origin", F.col("origin")),
            value_frequencies(deals, "has_company", F.col("has_company").cast("string")),
            value_frequencies(deals, "has_gtin", F.col("has_gtin").cast("string")),
        ]
    ).orderBy(F.col("column_name"), F.col("rows").desc(), F.col("value").asc_nulls_last())


def items_sold_per_product(order_items: DataFrame) -> DataFrame:
    """Item rows per product, most sold first."""
    return (
        order_items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("total_items_sold"))
        .orderBy(F.col("total_items_sold").desc(), F.col("product_id").asc_nulls_last())
    )


def distinct_payment_types(payments: DataFrame) -> DataFrame:
    """Observed payment types, NULL included."""
    return payments.select("payment_type").distinct()


def multi_payment_orders(payments: DataFrame) -> DataFrame:
    """Orders with more than one payment row, their row count and total paid."""
    return (
        payments.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("no_of_payments"), F.sum("payment_value").cast("decimal(20,2)").alias("total_paid"))
        .where(F.col("no_of_payments") > 1)
        .orderBy(F.col("no_of_payments").desc(), F.col("order_id").asc_nulls_last())
    )


def geo_repeated_locations(geolocation: DataFrame) -> DataFrame:
    """Zip prefix, city and state groups with more than one coordinate sample."""
    keys = ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"]
    return geolocation.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def declared_revenue_coverage(deals_raw: DataFrame) -> DataFrame:
    """Percentage of deals with a declared revenue, and with one above zero."""
    rev = F.col("declared_monthly_revenue")
    return normalize_deals(deals_raw).agg(
        percent_where(rev.isNotNull()).alias("pct_with_revenue"),
        percent_where(rev > 0).alias("pct_with_nonzero_revenue"),
    )


PROFILE_CARDINALITY_SQL = """
SELECT 'buyers' AS table_name, CAST(count(DISTINCT customer_city) AS BIGINT) AS unique_cities, CAST(count(DISTINCT customer_state) AS BIGINT) AS unique_states FROM buyers
UNION ALL
SELECT 'sellers', CAST(count(DISTINCT seller_city) AS BIGINT), CAST(count(DISTINCT seller_state) AS BIGINT) FROM sellers
"""

ITEMS_SOLD_PER_PRODUCT_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS total_items_sold FROM order_items
GROUP BY product_id ORDER BY total_items_sold DESC, product_id NULLS LAST
"""

DISTINCT_PAYMENT_TYPES_SQL = "SELECT DISTINCT payment_type FROM payments"

MULTI_PAYMENT_ORDERS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS no_of_payments, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_paid
FROM payments GROUP BY order_id HAVING count(*) > 1
ORDER BY no_of_payments DESC, order_id NULLS LAST
"""

GEO_REPEATED_LOCATIONS_SQL = """
SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state, CAST(count(*) AS BIGINT) AS occurrences
FROM geolocation GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

DECLARED_REVENUE_COVERAGE_SQL = """
WITH d AS (SELECT CAST(nullif(declared_monthly_revenue, '') AS DECIMAL(20,4)) AS rev FROM deals_raw)
SELECT
  CAST(CASE WHEN count(*) = 0 THEN NULL ELSE CAST((2 * 10000 * CAST(count(rev) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(7,2)) AS pct_with_revenue,
  CAST(CASE WHEN count(*) = 0 THEN NULL ELSE CAST((2 * 10000 * CAST(count(*) FILTER (WHERE rev > 0) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(7,2)) AS pct_with_nonzero_revenue
FROM d
"""

PROFILE_ROW_COUNTS_SQL = """
SELECT 'buyers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM buyers
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'category_translation', count(*) FROM category_translation
UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'geolocation', count(*) FROM geolocation
UNION ALL SELECT 'leads_raw', count(*) FROM leads_raw
UNION ALL SELECT 'deals_raw', count(*) FROM deals_raw
"""

PROFILE_DUPLICATE_KEYS_SQL = """
SELECT 'buyers' AS table_name, customer_id AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM buyers GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'purchase_orders', order_id, count(*) FROM purchase_orders GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_items', order_id || '|' || CAST(order_item_id AS VARCHAR), count(*) FROM order_items GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*) FROM products GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'sellers', seller_id, count(*) FROM sellers GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'category_translation', product_category_name, count(*) FROM category_translation GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'payments', order_id || '|' || CAST(payment_sequential AS VARCHAR), count(*) FROM payments GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'reviews', review_id, count(*) FROM reviews GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'leads_raw', mql_id, count(*) FROM leads_raw GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'deals_raw', mql_id, count(*) FROM deals_raw GROUP BY 2 HAVING count(*) > 1
"""

PROFILE_RANGES_SQL = """
WITH l AS (SELECT CAST(first_contact_date AS DATE) AS d FROM leads_raw),
dl AS (SELECT CAST(CAST(won_date AS TIMESTAMP) AS DATE) AS w, CAST(nullif(declared_monthly_revenue, '') AS DECIMAL(20,4)) AS rev FROM deals_raw)
SELECT 'first_contact_date' AS column_name, CAST(min(d) AS VARCHAR) AS min_value, CAST(max(d) AS VARCHAR) AS max_value FROM l
UNION ALL SELECT 'won_date', CAST(min(w) AS VARCHAR), CAST(max(w) AS VARCHAR) FROM dl
UNION ALL SELECT 'declared_monthly_revenue', CAST(min(rev) AS VARCHAR), CAST(max(rev) AS VARCHAR) FROM dl
"""

PROFILE_FREQUENCIES_SQL = """
WITH d AS (SELECT
  CASE WHEN lower(has_company) IN ('true','yes','1') THEN 'true' WHEN lower(has_company) IN ('false','no','0') THEN 'false' END AS has_company,
  CASE WHEN lower(has_gtin) IN ('true','yes','1') THEN 'true' WHEN lower(has_gtin) IN ('false','no','0') THEN 'false' END AS has_gtin
  FROM deals_raw)
SELECT * FROM (
  SELECT 'origin' AS column_name, origin AS value, CAST(count(*) AS BIGINT) AS rows FROM leads_raw GROUP BY origin
  UNION ALL SELECT 'has_company', has_company, count(*) FROM d GROUP BY has_company
  UNION ALL SELECT 'has_gtin', has_gtin, count(*) FROM d GROUP BY has_gtin
) ORDER BY column_name, rows DESC, value NULLS LAST
"""


def _null_sql(table: str, columns: Sequence[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM {table}"
        for c in columns
    )


def _profile_nulls_sql() -> str:
    from mercato.sources.schemas import MARKETPLACE_COLUMNS

    parts = [_null_sql(t, cols) for t, cols in MARKETPLACE_COLUMNS.items()]
    parts += [_null_sql(t, cols) for t, cols in FUNNEL_NULL_COLUMNS.items()]
    return "\nUNION ALL ".join(parts)


# NULL counts of every marketplace column and the profiled funnel columns.
PROFILE_NULLS_SQL = _profile_nulls_sql()
