"""Declared table specifications: column types, keys, references and column rules.

These are the contracts the typed tables keep. Parquet does not enforce
keys, references or text lengths, so ``mercato.operators.constraints`` checks
them as Spark jobs before a batch is stored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type of a declared type name such as ``decimal(10,2)``."""
    if name.startswith("decimal("):
        p, s = name[len("decimal(") : -1].split(",")
        return T.DecimalType(int(p), int(s))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class Reference:
    """A foreign key: non-NULL ``column`` of the child must exist in ``parent.parent_column``."""

    column: str
    parent: str
    parent_column: str
    warning_only: bool = False

    def name(self, child: str) -> str:
        return f"{child}.{self.column}->{self.parent}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    precision: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def schema(self, exclude: tuple[str, ...] = ()) -> T.StructType:
        """The Spark schema, optionally without generated columns."""
        return T.StructType([T.StructField(c, spark_type(t), True) for c, t in self.columns if c not in exclude])

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that may not be NULL: the key and declared NOT NULL columns."""
        out = list(self.key)
        out += [c for c in self.not_null if c not in out]
        return tuple(out)


ID = 50
CITY = 100
STATE = 5

BUYERS = TableSpec(
    "buyers",
    (
        ("customer_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_zip_code_prefix", "int"),
        ("customer_city", "string"),
        ("customer_state", "string"),
    ),
    key=("customer_id",),
    max_length={"customer_id": ID, "customer_unique_id": ID, "customer_city": CITY, "customer_state": STATE},
)

SELLERS = TableSpec(
    "sellers",
    (
        ("seller_id", "string"),
        ("seller_zip_code_prefix", "int"),
        ("seller_city", "string"),
        ("seller_state", "string"),
    ),
    key=("seller_id",),
    max_length={"seller_id": ID, "seller_city": CITY, "seller_state": STATE},
)

PRODUCTS = TableSpec(
    "products",
    (
        ("product_id", "string"),
        ("product_category_name", "string"),
        ("product_name_length", "int"),
        ("product_description_length", "int"),
        ("product_photos_qty", "int"),
        ("product_weight_g", "int"),
        ("product_length_cm", "int"),
        ("product_height_cm", "int"),
        ("product_width_cm", "int"),
    ),
    key=("product_id",),
    max_length={"product_id": ID, "product_category_name": CITY},
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    (("product_category_name", "string"), ("product_category_name_english", "string")),
    key=("product_category_name",),
    max_length={"product_category_name": CITY, "product_category_name_english": CITY},
)

PURCHASE_ORDERS = TableSpec(
    "purchase_orders",
    (
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_status", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("order_approved_at", "timestamp_ntz"),
        ("order_delivered_carrier_date", "timestamp_ntz"),
        ("order_delivered_customer_date", "timestamp_ntz"),
        ("order_estimated_delivery_date", "timestamp_ntz"),
    ),
    key=("order_id",),
    references=(Reference("customer_id", "buyers", "customer_id"),),
    max_length={"order_id": ID, "customer_id": ID, "order_status": ID},
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("shipping_limit_date", "timestamp_ntz"),
        ("price", "decimal(10,2)"),
        ("freight_value", "decimal(10,2)"),
    ),
    key=("order_id", "order_item_id"),
    references=(
        Reference("order_id", "purchase_orders", "order_id"),
        Reference("product_id", "products", "product_id"),
        Reference("seller_id", "sellers", "seller_id"),
    ),
    max_length={"order_id": ID, "product_id": ID, "seller_id": ID},
    precision={"price": "decimal(10,2)", "freight_value": "decimal(10,2)"},
)

PAYMENTS = TableSpec(
    "payments",
    (
        ("order_id", "string"),
        ("payment_sequential", "int"),
        ("payment_type", "string"),
        ("payment_installments", "int"),
        ("payment_value", "decimal(10,2)"),
    ),
    max_length={"order_id": ID, "payment_type": ID},
    precision={"payment_value": "decimal(10,2)"},
)

GEOLOCATION = TableSpec(
    "geolocation",
    (
        ("geolocation_zip_code_prefix", "int"),
        ("geolocation_lat", "decimal(10,6)"),
        ("geolocation_lng", "decimal(10,6)"),
        ("geolocation_city", "string"),
        ("geolocation_state", "string"),
    ),
)

REVIEWS = TableSpec(
    "reviews",
    (
        ("review_key", "bigint"),
        ("review_id", "string"),
        ("order_id", "string"),
        ("review_score", "int"),
        ("review_comment_title", "string"),
        ("review_comment_message", "string"),
        ("review_creation_date", "timestamp_ntz"),
        ("review_answer_timestamp", "timestamp_ntz"),
    ),
    key=("review_key",),
    not_null=("review_id", "order_id"),
    references=(Reference("order_id", "purchase_orders", "order_id"),),
    max_length={"review_id": ID, "order_id": ID},
)

LEADS = TableSpec(
    "leads",
    (
        ("mql_id", "string"),
        ("first_contact_date", "date"),
        ("landing_page_id", "string"),
        ("origin", "string"),
    ),
    key=("mql_id",),
)

DEALS = TableSpec(
    "deals",
    (
        ("mql_id", "string"),
        ("seller_id", "string"),
        ("sdr_id", "string"),
        ("sr_id", "string"),
        ("won_date", "date"),
        ("business_segment", "string"),
        ("business_type", "string"),
        ("lead_type", "string"),
        ("lead_behaviour_profile", "string"),
        ("has_company", "boolean"),
        ("has_gtin", "boolean"),
        ("average_stock", "string"),
        ("declared_product_catalog_size", "decimal(20,4)"),
        ("declared_monthly_revenue", "decimal(20,4)"),
    ),
    key=("mql_id",),
    references=(
        Reference("mql_id", "leads", "mql_id"),
        Reference("seller_id", "sellers", "seller_id", warning_only=True),
    ),
)

# Marketplace tables in load order: parents before the tables that refer to them.
MARKETPLACE_SPECS = (
    BUYERS,
    SELLERS,
    PRODUCTS,
    CATEGORY_TRANSLATION,
    PURCHASE_ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    GEOLOCATION,
)

SPECS = {s.name: s for s in MARKETPLACE_SPECS + (LEADS, DEALS)}

# Column names of each marketplace table as delivered (reviews without its generated key).
MARKETPLACE_COLUMNS = {
    s.name: tuple(c for c in s.column_names if c != "review_key") for s in MARKETPLACE_SPECS
}
