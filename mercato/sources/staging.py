"""Normalise staged funnel text into typed leads and deals.

Both staging tables carry every column as text. Leads get a real contact
date; deals get a won date, strict booleans and exact decimals. Each is a
single projection, so normalisation fuses into the scan's code-generated
stage and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.parse import strict_date, strict_decimal, word_boolean

DECLARED_NUMERIC = "decimal(20,4)"

LEAD_COLUMNS = ("mql_id", "first_contact_date", "landing_page_id", "origin")
DEAL_COLUMNS = (
    "mql_id",
    "seller_id",
    "sdr_id",
    "sr_id",
    "won_date",
    "business_segment",
    "business_type",
    "lead_type",
    "lead_behaviour_profile",
    "has_company",
    "has_gtin",
    "average_stock",
    "declared_product_catalog_size",
    "declared_monthly_revenue",
)


def normalize_leads(leads_raw: DataFrame) -> DataFrame:
    """Typed leads: ``first_contact_date`` becomes a date, the rest is kept as is."""
    return leads_raw.select(
        F.col("mql_id").cast("string").alias("mql_id"),
        strict_date(F.col("first_contact_date"), "first_contact_date").alias("first_contact_date"),
        F.col("landing_page_id").cast("string").alias("landing_page_id"),
        F.col("origin").cast("string").alias("origin"),
    )


def normalize_deals(deals_raw: DataFrame) -> DataFrame:
    """Typed deals: won date, word booleans and ``decimal(20,4)`` numerics."""
    return deals_raw.select(
        F.col("mql_id").cast("string").alias("mql_id"),
        F.col("seller_id").cast("string").alias("seller_id"),
        F.col("sdr_id").cast("string").alias("sdr_id"),
        F.col("sr_id").cast("string").alias("sr_id"),
        strict_date(F.col("won_date"), "won_date").alias("won_date"),
        F.col("business_segment").cast("string").alias("business_segment"),
        F.col("business_type").cast("string").alias("business_type"),
        F.col("lead_type").cast("string").alias("lead_type"),
        F.col("lead_behaviour_profile").cast("string").alias("lead_behaviour_profile"),
        word_boolean(F.col("has_company")).alias("has_company"),
        word_boolean(F.col("has_gtin")).alias("has_gtin"),
        F.col("average_stock").cast("string").alias("average_stock"),
        strict_decimal(F.col("declared_product_catalog_size"), DECLARED_NUMERIC, "declared_product_catalog_size").alias(
            "declared_product_catalog_size"
        ),
        strict_decimal(F.col("declared_monthly_revenue"), DECLARED_NUMERIC, "declared_monthly_revenue").alias(
            "declared_monthly_revenue"
        ),
    )
