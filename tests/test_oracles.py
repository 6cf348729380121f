"""Every query with an exact definition against its DuckDB SQL, at sf0.01 and
on the small table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from mercato import jobs
from mercato.operators import constraints, profiles, rules
from mercato.plans import catalog, customers, funnel, history, logistics, marts, payments, places, reviews, scorecards, star
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (jobs.customers_by_state, customers.CUSTOMERS_BY_STATE_SQL, True),
    (jobs.orders_by_city, customers.ORDERS_BY_CITY_SQL, True),
    (jobs.repeat_customer_rate, customers.REPEAT_CUSTOMER_RATE_SQL, True),
    (jobs.avg_orders_per_customer, customers.AVG_ORDERS_PER_CUSTOMER_SQL, True),
    (jobs.revenue_by_state, customers.REVENUE_BY_STATE_SQL, True),
    (jobs.top_customers_by_spend, customers.TOP_CUSTOMERS_BY_SPEND_SQL, True),
    (jobs.seller_repeat_buyers, customers.SELLER_REPEAT_BUYERS_SQL, True),
    (jobs.avg_delivery_time, logistics.AVG_DELIVERY_TIME_SQL, True),
    (jobs.delivery_vs_estimate, logistics.DELIVERY_VS_ESTIMATE_SQL, False),
    (jobs.late_delivery_count, logistics.LATE_DELIVERY_COUNT_SQL, True),
    (jobs.delivery_durations, logistics.DELIVERY_DURATIONS_SQL, False),
    (jobs.seller_shipping_speed, logistics.SELLER_SHIPPING_SPEED_SQL, True),
    (jobs.slowest_sellers, logistics.SLOWEST_SELLERS_SQL, True),
    (jobs.delivery_time_by_state, logistics.DELIVERY_TIME_BY_STATE_SQL, True),
    (jobs.delivery_time_by_category, logistics.DELIVERY_TIME_BY_CATEGORY_SQL, True),
    (jobs.units_by_category, catalog.UNITS_BY_CATEGORY_SQL, True),
    (jobs.revenue_by_category, catalog.REVENUE_BY_CATEGORY_SQL, True),
    (jobs.avg_price_by_category, catalog.AVG_PRICE_BY_CATEGORY_SQL, True),
    (jobs.avg_freight_by_category, catalog.AVG_FREIGHT_BY_CATEGORY_SQL, True),
    (jobs.weight_price_correlation, catalog.WEIGHT_PRICE_CORRELATION_SQL, True),
    (jobs.price_by_weight_bucket, catalog.PRICE_BY_WEIGHT_BUCKET_SQL, True),
    (jobs.late_rate_by_category, catalog.LATE_RATE_BY_CATEGORY_SQL, True),
    (jobs.top_profit_categories, catalog.TOP_PROFIT_CATEGORIES_SQL, True),
    (jobs.freight_share_by_category, catalog.FREIGHT_SHARE_BY_CATEGORY_SQL, True),
    (jobs.category_price_bands, catalog.CATEGORY_PRICE_BANDS_SQL, True),
    (jobs.freight_share_by_state_pair, logistics.FREIGHT_SHARE_BY_STATE_PAIR_SQL, True),
    (jobs.state_pair_delivery, logistics.STATE_PAIR_DELIVERY_SQL, True),
    (jobs.payment_type_counts, payments.PAYMENT_TYPE_COUNTS_SQL, True),
    (jobs.payment_split_orders, payments.PAYMENT_SPLIT_ORDERS_SQL, False),
    (jobs.reconcile_order_payments, payments.RECONCILE_ORDER_PAYMENTS_SQL, False),
    (jobs.categories_bought_together, catalog.CATEGORIES_BOUGHT_TOGETHER_SQL, False),
    (jobs.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL, False),
    (jobs.declared_vs_actual_revenue, funnel.DECLARED_VS_ACTUAL_REVENUE_SQL, False),
    (jobs.delivery_by_distance, places.DELIVERY_BY_DISTANCE_SQL, False),
    (jobs.standardize_city_names, places.STANDARDIZE_CITY_NAMES_SQL, False),
    (jobs.installment_ranges, payments.INSTALLMENT_RANGES_SQL, True),
    (jobs.multi_installment_share, payments.MULTI_INSTALLMENT_SHARE_SQL, True),
    (jobs.revenue_by_payment_type, payments.REVENUE_BY_PAYMENT_TYPE_SQL, True),
    (jobs.order_value_by_payment_type, payments.ORDER_VALUE_BY_PAYMENT_TYPE_SQL, True),
    (jobs.avg_review_score, reviews.AVG_REVIEW_SCORE_SQL, True),
    (jobs.review_score_by_lateness, reviews.REVIEW_SCORE_BY_LATENESS_SQL, True),
    (jobs.review_score_distribution, reviews.REVIEW_SCORE_DISTRIBUTION_SQL, True),
    (jobs.lowest_rated_categories, reviews.LOWEST_RATED_CATEGORIES_SQL, True),
    (jobs.seller_ratings, reviews.SELLER_RATINGS_SQL, True),
    (jobs.worst_rated_sellers, reviews.WORST_RATED_SELLERS_SQL, True),
    (jobs.review_text_coverage, reviews.REVIEW_TEXT_COVERAGE_SQL, True),
    (jobs.avg_review_response_time, reviews.AVG_REVIEW_RESPONSE_TIME_SQL, True),
    (jobs.funnel_model, funnel.FUNNEL_MODEL_SQL, False),
    (jobs.funnel_conversion, funnel.FUNNEL_CONVERSION_SQL, True),
    (jobs.conversion_by_origin, funnel.CONVERSION_BY_ORIGIN_SQL, True),
    (jobs.declared_revenue_by_business_type, funnel.DECLARED_REVENUE_BY_BUSINESS_TYPE_SQL, True),
    (jobs.declared_revenue_by_company_status, funnel.DECLARED_REVENUE_BY_COMPANY_STATUS_SQL, True),
    (jobs.declared_revenue_by_seller_state, funnel.DECLARED_REVENUE_BY_SELLER_STATE_SQL, True),
    (jobs.delivery_days_by_business_type, funnel.DELIVERY_DAYS_BY_BUSINESS_TYPE_SQL, True),
    (jobs.normalize_leads, funnel.NORMALIZE_LEADS_SQL, False),
    (jobs.normalize_deals, funnel.NORMALIZE_DEALS_SQL, False),
    (jobs.deals_with_seller_flag, funnel.DEALS_WITH_SELLER_FLAG_SQL, False),
    (jobs.staged_orphan_sellers, funnel.STAGED_ORPHAN_SELLERS_SQL, False),
    (jobs.lookup_seller, funnel.LOOKUP_SELLER_SQL, False),
    (jobs.profile_row_counts, profiles.PROFILE_ROW_COUNTS_SQL, False),
    (jobs.profile_nulls, profiles.PROFILE_NULLS_SQL, False),
    (jobs.profile_duplicate_keys, profiles.PROFILE_DUPLICATE_KEYS_SQL, False),
    (jobs.profile_cardinality, profiles.PROFILE_CARDINALITY_SQL, False),
    (jobs.profile_ranges, profiles.PROFILE_RANGES_SQL, False),
    (jobs.profile_frequencies, profiles.PROFILE_FREQUENCIES_SQL, True),
    (jobs.items_sold_per_product, profiles.ITEMS_SOLD_PER_PRODUCT_SQL, True),
    (jobs.distinct_payment_types, profiles.DISTINCT_PAYMENT_TYPES_SQL, False),
    (jobs.multi_payment_orders, profiles.MULTI_PAYMENT_ORDERS_SQL, True),
    (jobs.geo_repeated_locations, profiles.GEO_REPEATED_LOCATIONS_SQL, False),
    (jobs.declared_revenue_coverage, profiles.DECLARED_REVENUE_COVERAGE_SQL, False),
    (jobs.validate_funnel, rules.VALIDATE_FUNNEL_SQL, False),
    (jobs.enforce_primary_key, constraints.ENFORCE_PRIMARY_KEY_SQL, False),
    (jobs.enforce_foreign_key, constraints.ENFORCE_FOREIGN_KEY_SQL, False),
    (jobs.enforce_column_contract, constraints.ENFORCE_COLUMN_CONTRACT_SQL, False),
    (jobs.fact_order_items, star.FACT_ORDER_ITEMS_SQL, False),
    (jobs.fact_order_items_expanded, star.FACT_ORDER_ITEMS_EXPANDED_SQL, False),
    (jobs.dim_products, star.DIM_PRODUCTS_SQL, False),
    (jobs.dim_customers, star.DIM_CUSTOMERS_SQL, False),
    (jobs.dim_sellers, star.DIM_SELLERS_SQL, False),
    (jobs.dim_orders, star.DIM_ORDERS_SQL, False),
    (jobs.dim_order_payments, star.DIM_ORDER_PAYMENTS_SQL, False),
    (jobs.dim_order_reviews, star.DIM_ORDER_REVIEWS_SQL, False),
    (jobs.dim_geolocation, star.DIM_GEOLOCATION_SQL, False),
    (jobs.dim_category_translation, star.DIM_CATEGORY_TRANSLATION_SQL, False),
    (jobs.mart_marketplace_kpis, marts.MART_MARKETPLACE_KPIS_SQL, False),
    (jobs.review_score_vs_repeat, marts.REVIEW_SCORE_VS_REPEAT_SQL, True),
    (jobs.seller_cohort_retention, marts.SELLER_COHORT_RETENTION_SQL, True),
    (jobs.seller_scorecard, scorecards.SELLER_SCORECARD_SQL, False),
    (jobs.category_scorecard, scorecards.CATEGORY_SCORECARD_SQL, False),
    (jobs.state_scorecard, scorecards.STATE_SCORECARD_SQL, False),
    (jobs.price_changes, history.PRICE_CHANGES_SQL, False),
    (jobs.customer_moves, history.CUSTOMER_MOVES_SQL, False),
    (jobs.open_orders_over_time, history.OPEN_ORDERS_OVER_TIME_SQL, False),
    (jobs.median_delivery_time, logistics.MEDIAN_DELIVERY_TIME_SQL, False),
    (jobs.delivery_promise_by_route, logistics.DELIVERY_PROMISE_BY_ROUTE_SQL, False),
    (jobs.time_to_close, funnel.TIME_TO_CLOSE_SQL, False),
    (jobs.misspelled_cities, places.MISSPELLED_CITIES_SQL, False),
    (jobs.nearest_sellers, places.NEAREST_SELLERS_SQL, False),
    (jobs.review_phrases_by_score, reviews.REVIEW_PHRASES_BY_SCORE_SQL, False),
]

RULE_QUERIES = [r.name for r in rules.ROW_RULES] + [
    "shipping_limit_before_purchase",
    "review_before_purchase",
    "review_before_delivery",
    "review_without_order",
    "translation_unused",
    "category_untranslated",
    "deals_missing_seller",
    "deal_won_before_contact",
    "leads_without_deal",
]
CASES += [(getattr(jobs, n), getattr(rules, n.upper() + "_SQL"), False) for n in RULE_QUERIES]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, scale, job, sql, ordered):
    folder = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, folder), duck(folder), sql, ordered=ordered)
