"""Quality rules on made-up rows: each flags the first, spares the second and does not flag missing values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.operators import rules
from mercato.sources.schemas import SPECS

EARLY, LATE = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)
BOUGHT, APPROVED, CARRIER = "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date"
DELIVERED, ESTIMATE, STATUS = "order_delivered_customer_date", "order_estimated_delivery_date", "order_status"

CASES = {
    "approved_before_purchase": ("purchase_orders", {BOUGHT: LATE, APPROVED: EARLY}, {BOUGHT: EARLY, APPROVED: EARLY}),
    "carrier_before_approval": ("purchase_orders", {APPROVED: LATE, CARRIER: EARLY}, {APPROVED: EARLY, CARRIER: LATE}),
    "delivered_after_estimate": ("purchase_orders", {ESTIMATE: EARLY, DELIVERED: LATE}, {ESTIMATE: LATE, DELIVERED: LATE}),
    "delivered_before_carrier": ("purchase_orders", {CARRIER: LATE, DELIVERED: EARLY}, {CARRIER: EARLY, DELIVERED: LATE}),
    "delivered_without_date": ("purchase_orders", {STATUS: "delivered"}, {STATUS: "delivered", DELIVERED: LATE}),
    "canceled_with_delivery": ("purchase_orders", {STATUS: "canceled", DELIVERED: LATE}, {STATUS: "canceled"}),
    "payment_nonpositive": ("payments", {"payment_value": Decimal(0)}, {"payment_value": Decimal("0.01")}),
    "payment_outlier": ("payments", {"payment_value": Decimal("5000.01")}, {"payment_value": Decimal(5000)}),
    "installments_negative": ("payments", {"payment_installments": -1}, {"payment_installments": 0}),
    "installments_zero_noncredit": (
        "payments",
        {"payment_type": "boleto", "payment_installments": 0},
        {"payment_type": "credit_card", "payment_installments": 0},
    ),
    "payment_type_unknown": ("payments", {"payment_type": "shells"}, {"payment_type": "voucher"}),
    "review_score_out_of_range": ("reviews", {"review_score": 6}, {"review_score": 5}),
    "answer_before_review": (
        "reviews",
        {"review_creation_date": LATE, "review_answer_timestamp": EARLY},
        {"review_creation_date": EARLY, "review_answer_timestamp": EARLY},
    ),
    "review_message_short": ("reviews", {"review_comment_message": "good"}, {"review_comment_message": "great"}),
    "review_message_long": ("reviews", {"review_comment_message": "x" * 501}, {"review_comment_message": "x" * 500}),
    "item_amount_nonpositive": (
        "order_items",
        {"price": Decimal(1), "freight_value": Decimal(0)},
        {"price": Decimal(1), "freight_value": Decimal(1)},
    ),
    "freight_exceeds_price": (
        "order_items",
        {"price": Decimal(1), "freight_value": Decimal(2)},
        {"price": Decimal(1), "freight_value": Decimal(1)},
    ),
    "product_weight_nonpositive": ("products", {"product_weight_g": 0}, {"product_weight_g": 1}),
    "product_overweight": ("products", {"product_weight_g": 30_001}, {"product_weight_g": 30_000}),
    "product_oversized": ("products", {"product_width_cm": 201}, {"product_width_cm": 200}),
    "seller_state_too_long": ("sellers", {"seller_state": "ABC"}, {"seller_state": "AB"}),
    "seller_city_leading_digit": ("sellers", {"seller_city": "4 rios"}, {"seller_city": "rio 4"}),
    "geo_city_numeric": ("geolocation", {"geolocation_city": "123"}, {"geolocation_city": "km 3"}),
}


@pytest.mark.parametrize("name", CASES)
def test_rule(spark, name):
    table, flagged, spared = CASES[name]
    schema = SPECS[table].schema()
    rows = [tuple(values.get(f, None) for f in schema.fieldNames()) for values in (flagged, spared, {})]
    for field in schema.fields:
        field.nullable = True
    found = rules.violations(spark.createDataFrame(rows, schema), name).collect()
    assert [tuple(r) for r in found] == rows[:1]


@pytest.mark.parametrize(
    ("city", "well_formed"),
    [("são paulo", True), ("d'oeste", True), ("vila km 12 sul", True), ("km 12", False), ("12 km", False), ("x2", False), ("a/b", False), (" a", False), ("a ", False), ("", False), (None, False)],
)
def test_city_names(spark, city, well_formed):
    schema = SPECS["buyers"].schema()
    row = tuple(city if f == "customer_city" else "1" if t == "string" else 1 for f, t in SPECS["buyers"].columns)
    assert rules.violations(spark.createDataFrame([row], schema), "customer_city_malformed").count() == (0 if well_formed else 1)
