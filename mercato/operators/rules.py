"""Data-quality rules: named predicates that flag rows, never delete them.

A rule flags the rows on which its predicate is TRUE; a NULL comparison is
not a violation. Row rules of one table are evaluated together: counting
uses one aggregate over one scan, and tagging adds one array column naming
every broken rule. Rules that need a second table are joins (inner for
comparisons against the order, anti for missing parents) and return the
flagged rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.sources.staging import normalize_deals, normalize_leads

# Accepted payment types.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
# Payment types for which zero installments is a data error.
NON_CREDIT_TYPES = ("boleto", "voucher", "debit_card")
# Coordinate bounds of the marketplace's region: latitude and longitude, inclusive.
LAT_BOUNDS = (-34, 5)
LNG_BOUNDS = (-74, -34)
MAX_WEIGHT_G = 30_000
MAX_SIDE_CM = 200
MAX_PAYMENT = 5_000
MIN_NAME_LENGTH = 10
MIN_MESSAGE_LENGTH = 5
MAX_MESSAGE_LENGTH = 500

# A well-formed city name: words of letters, hyphens and apostrophes with spaces between them. A number may be a word
# of its own, but neither the first nor the last.
CITY_NAME = r"^[\p{L}'-]+((( +[0-9]+)* +[\p{L}'-]+)+)?\z"


@dataclass(frozen=True)
class RowRule:
    name: str
    table: str
    predicate: Callable[[], Column]
    description: str


def _any(*cs: Column) -> Column:
    out = cs[0]
    for c in cs[1:]:
        out = out | c
    return out


def _city_malformed() -> Column:
    city = F.col("customer_city")
    return city.isNull() | ~city.rlike(CITY_NAME)


def _col(name: str) -> Column:
    return F.col(name)


ROW_RULES: tuple[RowRule, ...] = (
    RowRule("customer_state_too_long", "buyers", lambda: F.length("customer_state") > 2, "state longer than 2 characters"),
    RowRule("customer_city_malformed", "buyers", _city_malformed, "city empty, NULL, or with digits, symbols or padding"),
    RowRule(
        "approved_before_purchase",
        "purchase_orders",
        lambda: _col("order_approved_at") < _col("order_purchase_timestamp"),
        "approved before purchase",
    ),
    RowRule(
        "carrier_before_approval",
        "purchase_orders",
        lambda: _col("order_delivered_carrier_date") < _col("order_approved_at"),
        "handed to carrier before approval",
    ),
    RowRule(
        "delivered_after_estimate",
        "purchase_orders",
        lambda: _col("order_delivered_customer_date") > _col("order_estimated_delivery_date"),
        "delivered after the estimate",
    ),
    RowRule(
        "delivered_before_carrier",
        "purchase_orders",
        lambda: _col("order_delivered_customer_date") < _col("order_delivered_carrier_date"),
        "delivered before reaching the carrier",
    ),
    RowRule(
        "delivered_without_date",
        "purchase_orders",
        lambda: (_col("order_status") == "delivered") & _col("order_delivered_customer_date").isNull(),
        "status delivered without a delivery time",
    ),
    RowRule(
        "canceled_with_delivery",
        "purchase_orders",
        lambda: (_col("order_status") == "canceled") & _col("order_delivered_customer_date").isNotNull(),
        "status canceled with a delivery time",
    ),
    RowRule(
        "item_amount_nonpositive",
        "order_items",
        lambda: (_col("price") <= 0) | (_col("freight_value") <= 0),
        "price or freight zero or negative",
    ),
    RowRule("freight_exceeds_price", "order_items", lambda: _col("freight_value") > _col("price"), "freight above price"),
    RowRule("product_weight_nonpositive", "products", lambda: _col("product_weight_g") <= 0, "weight zero or negative"),
    RowRule(
        "product_dimension_nonpositive",
        "products",
        lambda: _any(_col("product_height_cm") <= 0, _col("product_width_cm") <= 0, _col("product_length_cm") <= 0),
        "a side zero or negative",
    ),
    RowRule("product_overweight", "products", lambda: _col("product_weight_g") > MAX_WEIGHT_G, "weight above 30 kg"),
    RowRule(
        "product_oversized",
        "products",
        lambda: _any(
            _col("product_height_cm") > MAX_SIDE_CM, _col("product_width_cm") > MAX_SIDE_CM, _col("product_length_cm") > MAX_SIDE_CM
        ),
        "a side above 200 cm",
    ),
    RowRule("product_category_missing", "products", lambda: _col("product_category_name").isNull(), "no category"),
    RowRule("product_name_short", "products", lambda: _col("product_name_length") < MIN_NAME_LENGTH, "name under 10 characters"),
    RowRule("product_without_photos", "products", lambda: _col("product_photos_qty") == 0, "no photos"),
    RowRule("seller_state_too_long", "sellers", lambda: F.length("seller_state") > 2, "state longer than 2 characters"),
    RowRule("seller_city_leading_digit", "sellers", lambda: _col("seller_city").rlike("^[0-9]"), "city starts with a digit"),
    RowRule("payment_nonpositive", "payments", lambda: _col("payment_value") <= 0, "value zero or negative"),
    RowRule("payment_outlier", "payments", lambda: _col("payment_value") > MAX_PAYMENT, "value above 5000"),
    RowRule("installments_negative", "payments", lambda: _col("payment_installments") < 0, "negative installments"),
    RowRule(
        "installments_zero_noncredit",
        "payments",
        lambda: (_col("payment_installments") == 0) & _col("payment_type").isin(*NON_CREDIT_TYPES),
        "zero installments on a non-credit payment",
    ),
    RowRule("payment_type_unknown", "payments", lambda: ~_col("payment_type").isin(*PAYMENT_TYPES), "unknown payment type"),
    RowRule("geo_city_numeric", "geolocation", lambda: _col("geolocation_city").rlike(r"^[0-9]+\z"), "city is all digits"),
    RowRule(
        "geo_out_of_bounds",
        "geolocation",
        lambda: ~_col("geolocation_lat").between(*LAT_BOUNDS) | ~_col("geolocation_lng").between(*LNG_BOUNDS),
        "coordinates outside the region",
    ),
    RowRule("geo_state_bad_length", "geolocation", lambda: F.length("geolocation_state") != 2, "state not 2 characters"),
    RowRule("review_score_out_of_range", "reviews", lambda: ~_col("review_score").between(1, 5), "score outside 1 to 5"),
    RowRule(
        "answer_before_review",
        "reviews",
        lambda: _col("review_answer_timestamp") < _col("review_creation_date"),
        "answered before creation",
    ),
    RowRule(
        "review_message_short",
        "reviews",
        lambda: F.length("review_comment_message") < MIN_MESSAGE_LENGTH,
        "message under 5 characters",
    ),
    RowRule(
        "review_message_long",
        "reviews",
        lambda: F.length("review_comment_message") > MAX_MESSAGE_LENGTH,
        "message over 500 characters",
    ),
    RowRule("category_name_has_digit", "category_translation", lambda: _col("product_category_name").rlike("[0-9]"), "digit in category"),
    RowRule(
        "category_english_has_digit",
        "category_translation",
        lambda: _col("product_category_name_english").rlike("[0-9]"),
        "digit in English name",
    ),
    RowRule(
        "category_name_padded",
        "category_translation",
        lambda: _any(
            _col("product_category_name").startswith(" "),
            _col("product_category_name").endswith(" "),
            _col("product_category_name_english").startswith(" "),
            _col("product_category_name_english").endswith(" "),
        ),
        "leading or trailing space in a name",
    ),
)

RULES_BY_NAME = {r.name: r for r in ROW_RULES}


def rules_for(table: str) -> list[RowRule]:
    return [r for r in ROW_RULES if r.table == table]


def violations(df: DataFrame, rule_name: str) -> DataFrame:
    """Rows of ``df`` that break one row rule."""
    return df.where(RULES_BY_NAME[rule_name].predicate())


def count_row_rules(df: DataFrame, table: str, with_nulls: bool = False) -> DataFrame:
    """``table_name``, ``check_name``, ``flagged`` for every row rule of a table
    and its row count (and, with ``with_nulls``, a ``nulls:<column>`` count
    per column), all from one aggregate over one scan."""
    rules = rules_for(table)
    measures = [F.count(F.lit(1)).alias("rows"), *[F.count_if(r.predicate()).alias(r.name) for r in rules]]
    if with_nulls:
        measures += [F.count_if(F.col(c).isNull()).alias(f"nulls:{c}") for c in df.columns]
    wide = df.agg(*measures)
    return wide.unpivot([], wide.columns, "check_name", "flagged").select(
        F.lit(table).alias("table_name"), "check_name", F.col("flagged").cast("bigint")
    )


def tag_row_rules(df: DataFrame, table: str) -> DataFrame:
    """All rows of ``df`` with ``broken_rules``: the names of the row rules each breaks."""
    rules = rules_for(table)
    tags = F.array(*[F.when(r.predicate(), F.lit(r.name)) for r in rules]) if rules else F.array()
    return df.withColumn("broken_rules", F.filter(tags.cast("array<string>"), lambda x: x.isNotNull()))


# Rules that compare a row with its order or check a parent table.


def _orders_times(purchase_orders: DataFrame) -> DataFrame:
    return purchase_orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date")


def shipping_limit_before_purchase(order_items: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Item rows whose shipping limit precedes their order's purchase, with the purchase time."""
    return (
        order_items.join(_orders_times(purchase_orders).drop("order_delivered_customer_date"), "order_id")
        .where(F.col("shipping_limit_date") < F.col("order_purchase_timestamp"))
    )


def review_before_purchase(reviews: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Reviews created before their order's purchase, with the purchase time."""
    return (
        reviews.join(_orders_times(purchase_orders).drop("order_delivered_customer_date"), "order_id")
        .where(F.col("review_creation_date") < F.col("order_purchase_timestamp"))
        .select(*reviews.columns, "order_purchase_timestamp")
    )


def review_before_delivery(reviews: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Reviews created before their delivered order reached the customer."""
    return (
        reviews.join(_orders_times(purchase_orders).drop("order_purchase_timestamp"), "order_id")
        .where(
            F.col("order_delivered_customer_date").isNotNull()
            & (F.col("review_creation_date") < F.col("order_delivered_customer_date"))
        )
        .select(*reviews.columns, "order_delivered_customer_date")
    )


def review_without_order(reviews: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Reviews whose order id names no order."""
    return reviews.join(purchase_orders.select("order_id"), "order_id", "left_anti")


def translation_unused(category_translation: DataFrame, products: DataFrame) -> DataFrame:
    """Translated categories that no product uses."""
    used = products.select("product_category_name").distinct()
    return category_translation.select("product_category_name").distinct().join(used, "product_category_name", "left_anti")


def category_untranslated(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Product categories, NULL included, with no translation."""
    return (
        products.select("product_category_name")
        .distinct()
        .join(category_translation.select("product_category_name"), "product_category_name", "left_anti")
    )


CROSS_RULES: Mapping[str, tuple[str, Callable[..., DataFrame], Sequence[str]]] = {
    "shipping_limit_before_purchase": ("order_items", shipping_limit_before_purchase, ("order_items", "purchase_orders")),
    "review_before_purchase": ("reviews", review_before_purchase, ("reviews", "purchase_orders")),
    "review_before_delivery": ("reviews", review_before_delivery, ("reviews", "purchase_orders")),
    "review_without_order": ("reviews", review_without_order, ("reviews", "purchase_orders")),
    "translation_unused": ("category_translation", translation_unused, ("category_translation", "products")),
    "category_untranslated": ("products", category_untranslated, ("products", "category_translation")),
}


# Funnel rules.


def deals_missing_seller(deals: DataFrame, sellers: DataFrame) -> DataFrame:
    """Deals whose seller id is NULL or names no known seller."""
    return deals.join(sellers.select("seller_id"), "seller_id", "left_anti")


def deal_won_before_contact(deals: DataFrame, leads: DataFrame) -> DataFrame:
    """Deals won before the lead's first contact; lead and deal columns, ``mql_id`` once."""
    return deals.join(leads, "mql_id").where(F.col("won_date") < F.col("first_contact_date"))


def leads_without_deal(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Lead rows whose ``mql_id`` has no deal."""
    return leads.join(deals.select("mql_id"), "mql_id", "left_anti")


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("flagged")).select(F.lit(name).alias("check_name"), "flagged")


def _repeated_ids(df: DataFrame, name: str) -> DataFrame:
    repeated = df.groupBy("mql_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return _count(repeated, name)


def validate_funnel(leads_raw: DataFrame, deals_raw: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per funnel check with the number of rows (or ids) it flags."""
    leads = normalize_leads(leads_raw)
    deals = normalize_deals(deals_raw)
    lead_profile = leads.agg(
        F.count(F.lit(1)).alias("leads_rows"),
        F.count_if(F.col("mql_id").isNull()).alias("leads_null_mql_id"),
        F.count_if(F.col("first_contact_date").isNull()).alias("leads_null_first_contact_date"),
        F.count_if(F.col("origin").isNull()).alias("leads_null_origin"),
    )
    deal_profile = deals.agg(
        F.count(F.lit(1)).alias("deals_rows"),
        F.count_if(F.col("mql_id").isNull()).alias("deals_null_mql_id"),
        F.count_if(F.col("won_date").isNull()).alias("deals_null_won_date"),
    )
    parts = [
        lead_profile.unpivot([], lead_profile.columns, "check_name", "flagged"),
        deal_profile.unpivot([], deal_profile.columns, "check_name", "flagged"),
        _repeated_ids(leads, "leads_repeated_mql_id"),
        _repeated_ids(deals, "deals_repeated_mql_id"),
        _count(deals_missing_seller(deals, sellers), "deals_missing_seller"),
        _count(deal_won_before_contact(deals, leads), "deal_won_before_contact"),
        _count(leads_without_deal(leads, deals), "leads_without_deal"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("flagged").cast("bigint"))


VALIDATE_FUNNEL_SQL = """
WITH l AS (SELECT mql_id, CAST(first_contact_date AS DATE) AS first_contact_date, origin FROM leads_raw),
d AS (SELECT mql_id, seller_id, CAST(CAST(won_date AS TIMESTAMP) AS DATE) AS won_date FROM deals_raw)
SELECT 'leads_rows' AS check_name, CAST(count(*) AS BIGINT) AS flagged FROM l
UNION ALL SELECT 'leads_null_mql_id', count(*) FILTER (WHERE mql_id IS NULL) FROM l
UNION ALL SELECT 'leads_null_first_contact_date', count(*) FILTER (WHERE first_contact_date IS NULL) FROM l
UNION ALL SELECT 'leads_null_origin', count(*) FILTER (WHERE origin IS NULL) FROM l
UNION ALL SELECT 'deals_rows', count(*) FROM d
UNION ALL SELECT 'deals_null_mql_id', count(*) FILTER (WHERE mql_id IS NULL) FROM d
UNION ALL SELECT 'deals_null_won_date', count(*) FILTER (WHERE won_date IS NULL) FROM d
UNION ALL SELECT 'leads_repeated_mql_id', count(*) FROM (SELECT mql_id FROM l GROUP BY mql_id HAVING count(*) > 1)
UNION ALL SELECT 'deals_repeated_mql_id', count(*) FROM (SELECT mql_id FROM d GROUP BY mql_id HAVING count(*) > 1)
UNION ALL SELECT 'deals_missing_seller', count(*) FROM d WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = d.seller_id)
UNION ALL SELECT 'deal_won_before_contact', count(*) FROM d JOIN l ON d.mql_id = l.mql_id WHERE d.won_date < l.first_contact_date
UNION ALL SELECT 'leads_without_deal', count(*) FROM l WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.mql_id = l.mql_id)
"""


def count_review_order_rules(reviews: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """The three rules that compare a review with its order, counted from one
    left join of the reviews to their orders (order ids are unique)."""
    orders = purchase_orders.select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", F.lit(True).alias("_order")
    )
    created = F.col("review_creation_date")
    delivered = F.col("order_delivered_customer_date")
    wide = (
        reviews.select("order_id", "review_creation_date")
        .join(orders, "order_id", "left")
        .agg(
            F.count_if(created < F.col("order_purchase_timestamp")).alias("review_before_purchase"),
            F.count_if(delivered.isNotNull() & (created < delivered)).alias("review_before_delivery"),
            F.count_if(F.col("_order").isNull()).alias("review_without_order"),
        )
    )
    return wide.unpivot([], wide.columns, "check_name", "flagged").select(
        F.lit("reviews").alias("table_name"), "check_name", "flagged"
    )


def validate_marketplace(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every marketplace row rule and cross-table rule with the rows it flags,
    plus row and NULL-cell profiles and repeated-key counts per table.

    Output: ``table_name``, ``check_name``, ``flagged``. Rows are only counted,
    never removed.
    """
    from mercato.operators.profiles import DUPLICATE_KEYS, repeated_keys

    parts: list[DataFrame] = []
    for name, df in tables.items():
        parts.append(count_row_rules(df, name, with_nulls=True))
        if name in DUPLICATE_KEYS:
            rk = repeated_keys(df, name, DUPLICATE_KEYS[name])
            parts.append(
                rk.agg(F.count(F.lit(1)).alias("flagged")).select(
                    F.lit(name).alias("table_name"), F.lit("repeated_key_values").alias("check_name"), "flagged"
                )
            )
    review_rules = ("review_before_purchase", "review_before_delivery", "review_without_order")
    if "reviews" in tables and "purchase_orders" in tables:
        parts.append(count_review_order_rules(tables["reviews"], tables["purchase_orders"]))
    for rule, (table, fn, inputs) in CROSS_RULES.items():
        if rule not in review_rules and all(i in tables for i in inputs):
            flagged = fn(*[tables[i] for i in inputs])
            parts.append(
                flagged.agg(F.count(F.lit(1)).alias("flagged")).select(
                    F.lit(table).alias("table_name"), F.lit(rule).alias("check_name"), "flagged"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", F.col("flagged").cast("bigint"))


def flag_bad_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every row of every marketplace table, as ``table_name``, ``record``
    (the row as JSON) and ``broken_rules`` (names of the row rules it breaks,
    plus ``shipping_limit_before_purchase`` for item rows, which needs the order)."""
    parts = []
    for name, df in tables.items():
        tagged = tag_row_rules(df, name)
        if name == "order_items" and "purchase_orders" in tables:
            # One left join to the order's purchase time adds the rule that needs the order.
            purchase = tables["purchase_orders"].select("order_id", F.col("order_purchase_timestamp").alias("_purchase"))
            early = F.col("shipping_limit_date") < F.col("_purchase")
            tagged = tagged.join(purchase, "order_id", "left").select(
                *df.columns,
                F.when(early, F.array_append(F.col("broken_rules"), F.lit("shipping_limit_before_purchase")))
                .otherwise(F.col("broken_rules"))
                .alias("broken_rules"),
            )
        parts.append(
            tagged.select(
                F.lit(name).alias("table_name"),
                F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("record"),
                "broken_rules",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_seller_links(deals: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row: ``missing_seller_links``, the deals whose seller is NULL or unknown."""
    return deals_missing_seller(deals, sellers).agg(F.count(F.lit(1)).alias("missing_seller_links"))


def mqls_without_deals(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """One row: ``mqls_without_deals``, the lead rows that never closed."""
    return leads_without_deal(leads, deals).agg(F.count(F.lit(1)).alias("mqls_without_deals"))


# DuckDB SQL of each rule: the rows it flags.
CUSTOMER_STATE_TOO_LONG_SQL = "SELECT * FROM buyers WHERE length(customer_state) > 2"
CUSTOMER_CITY_MALFORMED_SQL = r"""SELECT * FROM buyers
WHERE customer_city IS NULL OR NOT regexp_full_match(customer_city, '[\pL''-]+((( +[0-9]+)* +[\pL''-]+)+)?')"""
APPROVED_BEFORE_PURCHASE_SQL = "SELECT * FROM purchase_orders WHERE order_approved_at < order_purchase_timestamp"
CARRIER_BEFORE_APPROVAL_SQL = "SELECT * FROM purchase_orders WHERE order_delivered_carrier_date < order_approved_at"
DELIVERED_AFTER_ESTIMATE_SQL = "SELECT * FROM purchase_orders WHERE order_delivered_customer_date > order_estimated_delivery_date"
DELIVERED_BEFORE_CARRIER_SQL = "SELECT * FROM purchase_orders WHERE order_delivered_customer_date < order_delivered_carrier_date"
DELIVERED_WITHOUT_DATE_SQL = "SELECT * FROM purchase_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL"
CANCELED_WITH_DELIVERY_SQL = "SELECT * FROM purchase_orders WHERE order_status = 'canceled' AND order_delivered_customer_date IS NOT NULL"
ITEM_AMOUNT_NONPOSITIVE_SQL = "SELECT * FROM order_items WHERE price <= 0 OR freight_value <= 0"
FREIGHT_EXCEEDS_PRICE_SQL = "SELECT * FROM order_items WHERE freight_value > price"
PRODUCT_WEIGHT_NONPOSITIVE_SQL = "SELECT * FROM products WHERE product_weight_g <= 0"
PRODUCT_DIMENSION_NONPOSITIVE_SQL = "SELECT * FROM products WHERE product_height_cm <= 0 OR product_width_cm <= 0 OR product_length_cm <= 0"
PRODUCT_OVERWEIGHT_SQL = "SELECT * FROM products WHERE product_weight_g > 30000"
PRODUCT_OVERSIZED_SQL = "SELECT * FROM products WHERE product_height_cm > 200 OR product_width_cm > 200 OR product_length_cm > 200"
PRODUCT_CATEGORY_MISSING_SQL = "SELECT * FROM products WHERE product_category_name IS NULL"
PRODUCT_NAME_SHORT_SQL = "SELECT * FROM products WHERE product_name_length < 10"
PRODUCT_WITHOUT_PHOTOS_SQL = "SELECT * FROM products WHERE product_photos_qty = 0"
SELLER_STATE_TOO_LONG_SQL = "SELECT * FROM sellers WHERE length(seller_state) > 2"
SELLER_CITY_LEADING_DIGIT_SQL = "SELECT * FROM sellers WHERE regexp_matches(seller_city, '^[0-9]')"
PAYMENT_NONPOSITIVE_SQL = "SELECT * FROM payments WHERE payment_value <= 0"
PAYMENT_OUTLIER_SQL = "SELECT * FROM payments WHERE payment_value > 5000"
INSTALLMENTS_NEGATIVE_SQL = "SELECT * FROM payments WHERE payment_installments < 0"
INSTALLMENTS_ZERO_NONCREDIT_SQL = "SELECT * FROM payments WHERE payment_installments = 0 AND payment_type IN ('boleto', 'voucher', 'debit_card')"
PAYMENT_TYPE_UNKNOWN_SQL = "SELECT * FROM payments WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')"
GEO_CITY_NUMERIC_SQL = r"SELECT * FROM geolocation WHERE regexp_matches(geolocation_city, '^[0-9]+\z')"
GEO_OUT_OF_BOUNDS_SQL = "SELECT * FROM geolocation WHERE geolocation_lat NOT BETWEEN -34 AND 5 OR geolocation_lng NOT BETWEEN -74 AND -34"
GEO_STATE_BAD_LENGTH_SQL = "SELECT * FROM geolocation WHERE length(geolocation_state) <> 2"
REVIEW_SCORE_OUT_OF_RANGE_SQL = "SELECT * FROM reviews WHERE review_score NOT BETWEEN 1 AND 5"
ANSWER_BEFORE_REVIEW_SQL = "SELECT * FROM reviews WHERE review_answer_timestamp < review_creation_date"
REVIEW_MESSAGE_SHORT_SQL = "SELECT * FROM reviews WHERE length(review_comment_message) < 5"
REVIEW_MESSAGE_LONG_SQL = "SELECT * FROM reviews WHERE length(review_comment_message) > 500"
CATEGORY_NAME_HAS_DIGIT_SQL = "SELECT * FROM category_translation WHERE regexp_matches(product_category_name, '[0-9]')"
CATEGORY_ENGLISH_HAS_DIGIT_SQL = "SELECT * FROM category_translation WHERE regexp_matches(product_category_name_english, '[0-9]')"
CATEGORY_NAME_PADDED_SQL = """SELECT * FROM category_translation WHERE starts_with(product_category_name, ' ') OR ends_with(product_category_name, ' ')
  OR starts_with(product_category_name_english, ' ') OR ends_with(product_category_name_english, ' ')"""
SHIPPING_LIMIT_BEFORE_PURCHASE_SQL = """SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value, o.order_purchase_timestamp
FROM order_items i JOIN purchase_orders o ON i.order_id = o.order_id WHERE i.shipping_limit_date < o.order_purchase_timestamp"""
REVIEW_BEFORE_PURCHASE_SQL = """SELECT r.*, o.order_purchase_timestamp FROM reviews r JOIN purchase_orders o ON r.order_id = o.order_id
WHERE r.review_creation_date < o.order_purchase_timestamp"""
REVIEW_BEFORE_DELIVERY_SQL = """SELECT r.*, o.order_delivered_customer_date FROM reviews r JOIN purchase_orders o ON r.order_id = o.order_id
WHERE o.order_delivered_customer_date IS NOT NULL AND r.review_creation_date < o.order_delivered_customer_date"""
REVIEW_WITHOUT_ORDER_SQL = "SELECT * FROM reviews r WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = r.order_id)"
TRANSLATION_UNUSED_SQL = """SELECT DISTINCT product_category_name FROM category_translation t
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_category_name = t.product_category_name)"""
CATEGORY_UNTRANSLATED_SQL = """SELECT DISTINCT product_category_name FROM products p
WHERE NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)"""
DEALS_MISSING_SELLER_SQL = """SELECT CAST(count(*) AS BIGINT) AS missing_seller_links FROM deals_raw d
WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = d.seller_id)"""
LEADS_WITHOUT_DEAL_SQL = """SELECT CAST(count(*) AS BIGINT) AS mqls_without_deals FROM leads_raw l
WHERE NOT EXISTS (SELECT 1 FROM deals_raw d WHERE d.mql_id = l.mql_id)"""
DEAL_WON_BEFORE_CONTACT_SQL = """WITH l AS (SELECT mql_id, CAST(first_contact_date AS DATE) AS first_contact_date, landing_page_id, origin FROM leads_raw),
d AS (SELECT mql_id, seller_id, sdr_id, sr_id, CAST(CAST(won_date AS TIMESTAMP) AS DATE) AS won_date, business_segment, business_type, lead_type,
  lead_behaviour_profile,
  CASE WHEN lower(has_company) IN ('true','yes','1') THEN true WHEN lower(has_company) IN ('false','no','0') THEN false END AS has_company,
  CASE WHEN lower(has_gtin) IN ('true','yes','1') THEN true WHEN lower(has_gtin) IN ('false','no','0') THEN false END AS has_gtin,
  average_stock, CAST(nullif(declared_product_catalog_size, '') AS DECIMAL(20,4)) AS declared_product_catalog_size,
  CAST(nullif(declared_monthly_revenue, '') AS DECIMAL(20,4)) AS declared_monthly_revenue FROM deals_raw)
SELECT d.*, l.first_contact_date, l.landing_page_id, l.origin FROM d JOIN l ON d.mql_id = l.mql_id WHERE d.won_date < l.first_contact_date"""
