"""One function per query, bound to a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the query's DataFrame without
running it. The query logic lives in ``mercato.plans``,
``mercato.operators`` and ``mercato.sources``; these bindings only read the
tables each query needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import constraints, keys, profiles, rules
from mercato.plans import approx, catalog, customers, forecasts, funnel, history, logistics, marts, payments, places, reviews, scorecards, star
from mercato.session import new_output_dir
from mercato.sources import ingest
from mercato.sources.schemas import SPECS
from mercato.sources.tables import FUNNEL_TABLES, MARKETPLACE_TABLES, TableSet


def _t(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the tables, typed as in ``tables_dir``, under a new folder; list their columns."""
    t = _t(spark, tables_dir)
    delivered = {name: getattr(t, name).schema for name in MARKETPLACE_TABLES}
    return ingest.create_tables(spark, new_output_dir(spark, "tables"), delivered)


# Buyers and revenue


def customers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customers_by_state(_t(spark, tables_dir).buyers)


def orders_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.orders_by_city(t.buyers, t.purchase_orders)


def repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.repeat_customer_rate(t.buyers, t.purchase_orders)


def avg_orders_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.avg_orders_per_customer(t.buyers, t.purchase_orders)


def revenue_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.revenue_by_state(t.buyers, t.purchase_orders, t.order_items)


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.top_customers_by_spend(t.buyers, t.purchase_orders, t.order_items)


def seller_repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.seller_repeat_buyers(t.buyers, t.purchase_orders, t.order_items)


# Delivery and shipping


def avg_delivery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.avg_delivery_time(_t(spark, tables_dir).purchase_orders)


def delivery_vs_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.delivery_vs_estimate(_t(spark, tables_dir).purchase_orders)


def late_delivery_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.late_delivery_count(_t(spark, tables_dir).purchase_orders)


def delivery_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logistics.delivery_durations(_t(spark, tables_dir).purchase_orders)


def seller_shipping_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return logistics.seller_shipping_speed(t.purchase_orders, t.order_items)


def slowest_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return logistics.slowest_sellers(t.purchase_orders, t.order_items)


def freight_share_by_state_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return logistics.freight_share_by_state_pair(t.order_items, t.purchase_orders, t.buyers, t.sellers)


def state_pair_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return logistics.state_pair_delivery(t.order_items, t.purchase_orders, t.buyers, t.sellers)


def delivery_time_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return logistics.delivery_time_by_state(t.buyers, t.purchase_orders)


def delivery_time_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return logistics.delivery_time_by_category(t.purchase_orders, t.order_items, t.products)


# Product categories


def units_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.units_by_category(t.order_items, t.products, t.category_translation)


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.revenue_by_category(t.order_items, t.products, t.category_translation)


def avg_price_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.avg_price_by_category(t.order_items, t.products, t.category_translation)


def avg_freight_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.avg_freight_by_category(t.order_items, t.products, t.category_translation)


def weight_price_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.weight_price_correlation(t.products, t.order_items)


def price_by_weight_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.price_by_weight_bucket(t.products, t.order_items)


def late_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.late_rate_by_category(t.purchase_orders, t.order_items, t.products, t.category_translation)


def freight_share_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.freight_share_by_category(t.order_items, t.products, t.category_translation)


def category_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.category_price_bands(t.order_items, t.products, t.category_translation)


def top_profit_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.top_profit_categories(t.order_items, t.products, t.category_translation)


# Payments


def payment_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payment_type_counts(_t(spark, tables_dir).payments)


def payment_split_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.payment_split_orders(_t(spark, tables_dir).payments)


def reconcile_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return payments.reconcile_order_payments(t.purchase_orders, t.order_items, t.payments)


def categories_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return catalog.categories_bought_together(t.order_items, t.products)


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return customers.customer_rfm_scores(t.buyers, t.purchase_orders, t.order_items)


def declared_vs_actual_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return funnel.declared_vs_actual_revenue(t.deals_raw, t.order_items, t.purchase_orders)


def delivery_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return places.delivery_by_distance(t.order_items, t.purchase_orders, t.buyers, t.sellers, t.geolocation)


def standardize_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return places.standardize_city_names(t.buyers, t.sellers, t.geolocation)


def installment_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.installment_ranges(_t(spark, tables_dir).payments)


def multi_installment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.multi_installment_share(_t(spark, tables_dir).payments)


def revenue_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return payments.revenue_by_payment_type(t.payments, t.order_items)


def order_value_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return payments.order_value_by_payment_type(t.order_items, t.payments)


# Reviews


def avg_review_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.avg_review_score(_t(spark, tables_dir).reviews)


def review_score_by_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reviews.review_score_by_lateness(t.purchase_orders, t.reviews)


def review_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.review_score_distribution(_t(spark, tables_dir).reviews)


def lowest_rated_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reviews.lowest_rated_categories(t.order_items, t.products, t.reviews, t.category_translation)


def seller_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reviews.seller_ratings(t.order_items, t.reviews)


def worst_rated_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reviews.worst_rated_sellers(t.order_items, t.reviews)


def review_text_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.review_text_coverage(_t(spark, tables_dir).reviews)


def avg_review_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.avg_review_response_time(_t(spark, tables_dir).reviews)


# Funnel


def funnel_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return funnel.funnel_model(t.leads_raw, t.deals_raw)


def funnel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return funnel.funnel_conversion(t.leads_raw, t.deals_raw)


def conversion_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return funnel.conversion_by_origin(t.leads_raw, t.deals_raw)


def declared_revenue_by_business_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.declared_revenue_by_business_type(_t(spark, tables_dir).deals_raw)


def declared_revenue_by_company_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.declared_revenue_by_company_status(_t(spark, tables_dir).deals_raw)


def declared_revenue_by_seller_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return funnel.declared_revenue_by_seller_state(t.deals_raw, t.sellers)


def delivery_days_by_business_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return funnel.delivery_days_by_business_type(t.deals_raw, t.order_items, t.purchase_orders)


def normalize_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.normalize_leads_table(_t(spark, tables_dir).leads_raw)


def normalize_deals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.normalize_deals_table(_t(spark, tables_dir).deals_raw)


def deals_with_seller_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return funnel.deals_with_seller_flag(t.deals_raw, t.sellers)


def staged_orphan_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return funnel.staged_orphan_sellers(t.deals_raw, t.sellers)


def lookup_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel.lookup_seller(_t(spark, tables_dir).sellers)


# Profiles


def _tables(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    t = _t(spark, tables_dir)
    return {n: getattr(t, n) for n in names}


def profile_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_row_counts(_tables(spark, tables_dir, MARKETPLACE_TABLES + FUNNEL_TABLES))


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_nulls(
        _tables(spark, tables_dir, MARKETPLACE_TABLES + FUNNEL_TABLES), profiles.FUNNEL_NULL_COLUMNS
    )


def profile_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_duplicate_keys(_tables(spark, tables_dir, tuple(profiles.DUPLICATE_KEYS)))


def profile_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profiles.profile_cardinality(t.buyers, t.sellers)


def profile_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profiles.profile_ranges(t.leads_raw, t.deals_raw)


def profile_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return profiles.profile_frequencies(t.leads_raw, t.deals_raw)


def items_sold_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.items_sold_per_product(_t(spark, tables_dir).order_items)


def distinct_payment_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.distinct_payment_types(_t(spark, tables_dir).payments)


def multi_payment_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.multi_payment_orders(_t(spark, tables_dir).payments)


def geo_repeated_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.geo_repeated_locations(_t(spark, tables_dir).geolocation)


def declared_revenue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.declared_revenue_coverage(_t(spark, tables_dir).deals_raw)


# Rules and constraints

PRIMARY_KEYS = constraints.PRIMARY_KEYS
RELATIONS = constraints.RELATIONS
CONTRACT_TABLES = constraints.CONTRACT_TABLES


def validate_marketplace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.validate_marketplace(_tables(spark, tables_dir, MARKETPLACE_TABLES))


def validate_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rules.validate_funnel(t.leads_raw, t.deals_raw, t.sellers)


def flag_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = tuple(n for n in MARKETPLACE_TABLES if n != "category_translation")
    return rules.flag_bad_rows(_tables(spark, tables_dir, names))


def enforce_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraints.enforce_primary_key(_tables(spark, tables_dir, tuple(PRIMARY_KEYS)), PRIMARY_KEYS)


def enforce_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = tuple({n for r in RELATIONS for n in (r.child, r.parent)})
    return constraints.enforce_foreign_key(_tables(spark, tables_dir, names), RELATIONS)


def enforce_column_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    specs = {n: SPECS[n] for n in CONTRACT_TABLES}
    return constraints.enforce_column_contract(_tables(spark, tables_dir, CONTRACT_TABLES), specs)


def assign_review_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.assign_review_key(_t(spark, tables_dir).reviews)


# Star and funnel models


def fact_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return star.fact_order_items(t.order_items, t.purchase_orders, t.payments, t.reviews)


def fact_order_items_expanded(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return star.fact_order_items_expanded(t.order_items, t.purchase_orders, t.payments, t.reviews)


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return star.dim_products(t.products, t.category_translation)


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_customers(_t(spark, tables_dir).buyers)


def dim_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_sellers(_t(spark, tables_dir).sellers)


def dim_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_orders(_t(spark, tables_dir).purchase_orders)


def dim_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_order_payments(_t(spark, tables_dir).payments)


def dim_order_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_order_reviews(_t(spark, tables_dir).reviews)


def dim_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_geolocation(_t(spark, tables_dir).geolocation)


def dim_category_translation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_category_translation(_t(spark, tables_dir).category_translation)


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star under a fresh folder of the shared folder; report row counts."""
    return star.build_star_schema(_tables(spark, tables_dir, MARKETPLACE_TABLES), new_output_dir(spark, "star"))


def build_funnel_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the funnel table under a fresh folder of the shared folder; return the stored rows."""
    t = _t(spark, tables_dir)
    path = new_output_dir(spark, "funnel") + "/funnel_model"
    funnel.funnel_model(t.leads_raw, t.deals_raw).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Reporting tables and scorecards


def mart_marketplace_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.mart_marketplace_kpis(t.order_items, t.purchase_orders, t.buyers, t.products)


def mart_funnel_dropoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.mart_funnel_dropoff(t.leads_raw, t.deals_raw, t.sellers, t.order_items)


def acquired_seller_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.acquired_seller_outcomes(t.leads_raw, t.deals_raw, t.order_items, t.purchase_orders, t.reviews)


def seller_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.seller_cohort_retention(t.deals_raw, t.order_items, t.purchase_orders)


def review_score_vs_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return marts.review_score_vs_repeat(t.buyers, t.purchase_orders, t.reviews)


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scorecards.seller_scorecard(t.order_items, t.purchase_orders, t.reviews, t.sellers)


def category_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scorecards.category_scorecard(t.order_items, t.products, t.category_translation, t.purchase_orders, t.reviews)


def state_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return scorecards.state_scorecard(t.buyers, t.purchase_orders, t.order_items)


def approx_people_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_people_by_state(_t(spark, tables_dir).buyers)


def approx_delivery_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return approx.approx_delivery_quantiles(t.buyers, t.purchase_orders)


# Changes over time, and answers that take several passes


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.price_changes(t.order_items, t.purchase_orders)


def customer_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.customer_moves(t.buyers, t.purchase_orders)


def open_orders_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return history.open_orders_over_time(t.purchase_orders, t.buyers)


def median_delivery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return logistics.median_delivery_time(t.buyers, t.purchase_orders)


def delivery_promise_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return logistics.delivery_promise_by_route(t.purchase_orders, t.order_items, t.buyers, t.sellers)


def time_to_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return funnel.time_to_close(t.leads_raw, t.deals_raw)


def misspelled_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return places.misspelled_cities(t.buyers, t.sellers, t.geolocation)


def nearest_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return places.nearest_sellers(t.buyers, t.sellers, t.order_items, t.products, t.geolocation)


def late_delivery_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risks of the orders bought from 2023 on, from what was delivered before."""
    t = _t(spark, tables_dir)
    return forecasts.late_delivery_risk(t.purchase_orders, t.order_items, t.buyers, t.sellers, dt.date(2023, 1, 1))


def forecast_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sales of August and September 2023, from what was bought before."""
    t = _t(spark, tables_dir)
    return forecasts.forecast_category_sales(t.order_items, t.purchase_orders, t.products, dt.date(2023, 7, 31))


def review_phrases_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.review_phrases_by_score(_t(spark, tables_dir).reviews)


# Loading


def ingest_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage, type and store the lead and deal exports under a fresh folder of the shared folder."""
    from mercato.sources.ingest import ingest_funnel as load_funnel

    t = _t(spark, tables_dir)
    return load_funnel(t.leads_raw, t.deals_raw, t.sellers, new_output_dir(spark, "funnel-ingest"))


# Quality rules, one query each: the rows a rule flags.


def _row_rule(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    rule = rules.RULES_BY_NAME[name]
    return rules.violations(getattr(_t(spark, tables_dir), rule.table), name)


def customer_state_too_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "customer_state_too_long")


def customer_city_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "customer_city_malformed")


def approved_before_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "approved_before_purchase")


def carrier_before_approval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "carrier_before_approval")


def delivered_after_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "delivered_after_estimate")


def delivered_before_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "delivered_before_carrier")


def delivered_without_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "delivered_without_date")


def canceled_with_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "canceled_with_delivery")


def item_amount_nonpositive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "item_amount_nonpositive")


def freight_exceeds_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "freight_exceeds_price")


def product_weight_nonpositive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "product_weight_nonpositive")


def product_dimension_nonpositive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "product_dimension_nonpositive")


def product_overweight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "product_overweight")


def product_oversized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "product_oversized")


def product_category_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "product_category_missing")


def product_name_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "product_name_short")


def product_without_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "product_without_photos")


def seller_state_too_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "seller_state_too_long")


def seller_city_leading_digit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "seller_city_leading_digit")


def payment_nonpositive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "payment_nonpositive")


def payment_outlier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "payment_outlier")


def installments_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "installments_negative")


def installments_zero_noncredit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "installments_zero_noncredit")


def payment_type_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "payment_type_unknown")


def geo_city_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "geo_city_numeric")


def geo_out_of_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "geo_out_of_bounds")


def geo_state_bad_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "geo_state_bad_length")


def review_score_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "review_score_out_of_range")


def answer_before_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "answer_before_review")


def review_message_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "review_message_short")


def review_message_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "review_message_long")


def category_name_has_digit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "category_name_has_digit")


def category_english_has_digit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "category_english_has_digit")


def category_name_padded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _row_rule(spark, tables_dir, "category_name_padded")


def shipping_limit_before_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rules.shipping_limit_before_purchase(t.order_items, t.purchase_orders)


def review_before_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rules.review_before_purchase(t.reviews, t.purchase_orders)


def review_before_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rules.review_before_delivery(t.reviews, t.purchase_orders)


def review_without_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rules.review_without_order(t.reviews, t.purchase_orders)


def translation_unused(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rules.translation_unused(t.category_translation, t.products)


def category_untranslated(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rules.category_untranslated(t.products, t.category_translation)


def deals_missing_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rules.missing_seller_links(funnel.normalize_deals_table(t.deals_raw), t.sellers)


def deal_won_before_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rules.deal_won_before_contact(funnel.normalize_deals_table(t.deals_raw), funnel.normalize_leads_table(t.leads_raw))


def leads_without_deal(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return rules.mqls_without_deals(funnel.normalize_leads_table(t.leads_raw), funnel.normalize_deals_table(t.deals_raw))
