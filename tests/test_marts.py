"""Reporting tables, quality summaries and approximate aggregates against
brute-force computations in pandas over whole tables."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from mercato import jobs
from mercato.operators import rules
from mercato.sources.tables import MARKETPLACE_TABLES, read_table


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request):
    """The brute-force checks run on the regular tables and on the copy with
    NULLs, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def pdf(spark, tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def half_up(num, den, places):
    if den == 0:
        return None
    q = Decimal(num) / Decimal(den)
    return q.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def typed_funnel(tables_dir):
    leads = pd.read_parquet(os.path.join(tables_dir, "leads_raw.parquet"))
    deals = pd.read_parquet(os.path.join(tables_dir, "deals_raw.parquet"))
    deals["rev"] = deals["declared_monthly_revenue"].map(lambda v: None if v in (None, "") else Decimal(v))
    leads["origin"] = leads["origin"].where(leads["origin"].notna(), "unknown_origin")
    return leads, deals


def test_funnel_dropoff_by_brute_force(spark, tables_dir):
    leads, deals = typed_funnel(tables_dir)
    sellers = set(pdf(spark, tables_dir, "sellers")["seller_id"].dropna())
    selling = set(pdf(spark, tables_dir, "order_items")["seller_id"].dropna())
    got = {r.origin: r for r in jobs.mart_funnel_dropoff(spark, tables_dir).collect()}
    # NULL ids never match in a join; pandas would pair them.
    merged = leads.merge(deals[deals["mql_id"].notna()][["mql_id", "seller_id", "rev"]], on="mql_id", how="left", indicator=True)
    groups = [(o, g) for o, g in merged.groupby("origin")] + [(None, merged)]
    for origin, g in groups:
        closed = g[g["_merge"] == "both"]
        listed = closed[closed["seller_id"].isin(sellers)]
        sell = listed[listed["seller_id"].isin(selling)]
        row = got[origin]
        assert row.leads == g["mql_id"].nunique()
        assert row.closed == closed["mql_id"].nunique()
        assert row.listed == listed["mql_id"].nunique()
        assert row.selling == sell["mql_id"].nunique()
        assert row.close_rate == half_up(row.closed, row.leads, 4)
        revs = [v for v in closed["rev"] if v is not None]
        assert row.avg_declared_revenue == (half_up(sum(revs), len(revs), 2) if revs else None)
    assert len(got) == len(groups)


def test_acquired_seller_outcomes_by_brute_force(spark, tables_dir):
    leads, deals = typed_funnel(tables_dir)
    items = pdf(spark, tables_dir, "order_items")
    orders = pdf(spark, tables_dir, "purchase_orders")
    revs = pdf(spark, tables_dir, "reviews")
    got = {r.origin: r for r in jobs.acquired_seller_outcomes(spark, tables_dir).collect()}
    acquired = leads.merge(deals[deals["mql_id"].notna()][["mql_id", "seller_id"]], on="mql_id").dropna(subset=["seller_id"])
    pairs = acquired[["origin", "seller_id"]].drop_duplicates()
    io = items.merge(orders[orders["order_id"].notna()], on="order_id")
    assert set(got) == set(pairs["origin"])
    for origin, g in pairs.groupby("origin"):
        rows = io[io["seller_id"].isin(set(g["seller_id"]))]
        row = got[origin]
        assert row.sellers == rows["seller_id"].nunique()
        assert row.orders == rows["order_id"].nunique()
        assert row.revenue == sum(rows["price"].dropna(), Decimal("0.00"))
        delivered = rows[rows["order_delivered_customer_date"].notna()]
        late = (delivered["order_delivered_customer_date"] > delivered["order_estimated_delivery_date"]).sum()
        assert row.late_item_pct == half_up(100 * int(late), len(delivered), 2)
        scored = rows[["order_id"]].merge(revs[["order_id", "review_score"]], on="order_id")["review_score"].dropna()
        assert row.avg_score == half_up(int(scored.sum()), len(scored), 2)


def test_approx_people_within_five_percent(spark, tables_dir):
    exact = {r.customer_state: r.occurrence for r in jobs.customers_by_state(spark, tables_dir).collect()}
    approx = {r.customer_state: r.occurrence for r in jobs.approx_people_by_state(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        if n < 100:
            assert approx[state] == n
        else:
            assert abs(approx[state] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_of_rank(spark, tables_dir):
    orders = pdf(spark, tables_dir, "purchase_orders")
    buyers = pdf(spark, tables_dir, "buyers")
    j = orders[orders["order_delivered_customer_date"].notna()].merge(buyers, on="customer_id")
    j["s"] = (j["order_delivered_customer_date"] - j["order_purchase_timestamp"]).dt.total_seconds()
    got = {r.customer_state: r for r in jobs.approx_delivery_quantiles(spark, tables_dir).collect()}
    for state, g in j.groupby("customer_state", dropna=False):
        key = None if pd.isna(state) else state
        values = sorted(g["s"].dropna())
        row = got[key]
        assert row.n == len(values)
        for q, v in ((0.5, row.p50_seconds), (0.9, row.p90_seconds)):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            target = q * len(values)
            assert below - 0.01 * len(values) - 1 <= target <= at_most + 0.01 * len(values) + 1


def test_marketplace_summary_agrees_with_each_rule(spark, tables_dir):
    tables = {n: read_table(spark, tables_dir, n) for n in MARKETPLACE_TABLES}
    summary = {(r.table_name, r.check_name): r.flagged for r in jobs.validate_marketplace(spark, tables_dir).collect()}
    for rule in rules.ROW_RULES:
        assert summary[(rule.table, rule.name)] == rules.violations(tables[rule.table], rule.name).count()
    assert summary[("order_items", "shipping_limit_before_purchase")] == rules.shipping_limit_before_purchase(
        tables["order_items"], tables["purchase_orders"]
    ).count()
    flagged_somewhere = {name for (t, name), n in summary.items() if n and name in rules.RULES_BY_NAME}
    assert len(flagged_somewhere) >= 20


def test_flag_bad_rows_keeps_every_row(spark, tables_dir):
    tagged = jobs.flag_bad_rows(spark, tables_dir)
    counts = {r.table_name: r[1] for r in tagged.groupBy("table_name").count().collect()}
    for name, n in counts.items():
        assert n == read_table(spark, tables_dir, name).count()
    broken = tagged.where("size(broken_rules) > 0").count()
    assert 0 < broken < tagged.count()
    early = tagged.where("array_contains(broken_rules, 'shipping_limit_before_purchase')").count()
    items, orders = read_table(spark, tables_dir, "order_items"), read_table(spark, tables_dir, "purchase_orders")
    assert early == rules.shipping_limit_before_purchase(items, orders).count()


def test_star_schema_row_counts(spark, tables_dir):
    counts = {r.table_name: r.row_count for r in jobs.build_star_schema(spark, tables_dir).collect()}
    assert counts["fact_order_items"] == read_table(spark, tables_dir, "order_items").count()
    assert counts["dim_order_reviews"] == read_table(spark, tables_dir, "reviews").count()
    assert counts["dim_products"] == read_table(spark, tables_dir, "products").count()
    assert len(counts) == 9


@pytest.mark.parametrize("name", ["seller_scorecard", "category_scorecard", "state_scorecard"])
def test_scorecards_have_one_row_per_key(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    key = df.columns[0]
    assert df.count() == df.select(key).distinct().count()


def test_review_rules_in_the_summary_match_each_rule(spark, tables_dir):
    tables = {n: read_table(spark, tables_dir, n) for n in ("reviews", "purchase_orders")}
    got = {r.check_name: r.flagged for r in rules.count_review_order_rules(tables["reviews"], tables["purchase_orders"]).collect()}
    for name in ("review_before_purchase", "review_before_delivery", "review_without_order"):
        assert got[name] == getattr(rules, name)(tables["reviews"], tables["purchase_orders"]).count()
