"""Totals that different queries must agree on, and the exact-rounding helper
against Python's decimal arithmetic."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from mercato import jobs
from mercato.functions.metrics import rounded_ratio, truncated_mean_from_parts
from mercato.sources.tables import read_table


def test_state_and_category_revenue_total_the_same_price_sum(spark, tables_dir):
    items = read_table(spark, tables_dir, "order_items")
    orders = read_table(spark, tables_dir, "purchase_orders")
    buyers = read_table(spark, tables_dir, "buyers")
    products = read_table(spark, tables_dir, "products")
    by_state = jobs.revenue_by_state(spark, tables_dir).agg(F.sum("revenue")).first()[0]
    joined = items.join(orders, "order_id").join(buyers, "customer_id").agg(F.sum("price")).first()[0]
    assert by_state == joined
    by_category = jobs.revenue_by_category(spark, tables_dir).agg(F.sum("total_revenue")).first()[0]
    assert by_category == items.join(products, "product_id").agg(F.sum("price")).first()[0]


def test_late_count_equals_rule_count(spark, tables_dir):
    late = jobs.late_delivery_count(spark, tables_dir).first()[0]
    assert late == jobs.delivered_after_estimate(spark, tables_dir).count()


def test_fact_has_item_grain(spark, tables_dir):
    assert jobs.fact_order_items(spark, tables_dir).count() == read_table(spark, tables_dir, "order_items").count()


def test_unconverted_leads_match_the_funnel(spark, tables_dir):
    conv = jobs.funnel_conversion(spark, tables_dir).first()
    leads = read_table(spark, tables_dir, "leads_raw")
    distinct_ids = leads.where(F.col("mql_id").isNotNull()).select("mql_id").distinct().count()
    assert conv.total_mqls == distinct_ids
    if leads.count() == distinct_ids:
        assert conv.total_mqls - conv.closed_mqls == jobs.leads_without_deal(spark, tables_dir).first()[0]


def test_scorecards_agree_with_single_queries(spark, tables_dir):
    card = {r.seller_id: r for r in jobs.seller_scorecard(spark, tables_dir).collect()}
    for r in jobs.seller_ratings(spark, tables_dir).collect():
        assert card[r.seller_id].avg_rating == r.avg_rating
    for r in jobs.seller_shipping_speed(spark, tables_dir).collect():
        assert card[r.seller_id].avg_shipping_seconds == r.avg_shipping_seconds


def _half_up(num: int, den: int, scale: int) -> Decimal:
    q = Decimal(num) / Decimal(den)
    sign = -1 if q < 0 else 1
    return sign * abs(q).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_rounded_ratio_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(400)]
    # Exact .5 boundaries, both signs, and tiny ratios.
    pairs += [(5, 1000), (-5, 1000), (15, 1000), (-15, 1000), (1, 3), (-1, 3), (2, 3), (100, 20001), (0, 7)]
    pairs += [(n, -d) for n, d in pairs[:20]]
    df = spark.createDataFrame(pairs, "n long, d long")
    for scale in (0, 2, 4):
        got = df.select("n", "d", rounded_ratio(F.col("n"), F.col("d"), scale, 38).alias("r")).collect()
        for row in got:
            assert row.r == _half_up(row.n, row.d, scale), (row.n, row.d, scale)
    assert df.select(rounded_ratio(F.col("n"), F.lit(0), 2).alias("r")).first().r is None


def test_truncated_means_round_toward_zero(spark):
    df = spark.createDataFrame([(-7_500_000, 2), (7_500_000, 2), (-1, 3)], "total long, n long")
    got = [r[0] for r in df.select(truncated_mean_from_parts(F.col("total"), F.col("n"), 1_000_000)).collect()]
    assert got == [-3, 3, 0]
