"""Small hand-computed cases for the decisions the queries make: rounding,
NULL groups, ties, calendar days, item weighting and strict parsing.

All ids, cities and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators import rules
from mercato.plans import catalog, customers, funnel, logistics, payments, reviews, star
from mercato.sources.schemas import SPECS
from mercato.sources.staging import normalize_deals

T = dt.datetime
D = Decimal

RAW_DEAL_COLUMNS = [c for c, _ in SPECS["deals"].columns]


def frame(spark, table, rows, exclude=("review_key",)):
    schema = SPECS[table].schema(exclude=exclude) if table in SPECS else None
    return spark.createDataFrame(rows, schema)


def text_frame(spark, columns, rows):
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(rows, schema)


def order(oid, cid="c1", status="delivered", purchase=T(2022, 1, 1, 10), approved=None, carrier=None, delivered=None, estimated=None):
    return (oid, cid, status, purchase, approved, carrier, delivered, estimated)


def item(oid, n, pid="p1", sid="s1", price="10.00", freight="1.00"):
    return (oid, n, pid, sid, T(2022, 1, 2), None if price is None else D(price), None if freight is None else D(freight))


def buyer(cid, uid, state="SP", city="town"):
    return (cid, uid, 1000, city, state)


def test_repeat_rate_and_orders_per_person(spark):
    b = frame(spark, "buyers", [buyer("c1", "x"), buyer("c2", "x"), buyer("c3", "y")])
    o = frame(spark, "purchase_orders", [order("o1", "c1"), order("o2", "c2"), order("o3", "c3")])
    assert customers.repeat_customer_rate(b, o).first()[0] == D("50.00")
    row = customers.avg_orders_per_customer(b, o).first()
    assert (row[0], row[1]) == (D("1.00"), D("1.50"))


def test_translation_matches_portuguese_name(spark):
    p = frame(spark, "products", [("p1", "casa", 20, 100, 1, 500, 10, 10, 10)])
    t = spark.createDataFrame([("casa", "home")], "product_category_name string, product_category_name_english string")
    i = frame(spark, "order_items", [item("o1", 1)])
    assert catalog.units_by_category(i, p, t).first()["product_category_name_english"] == "home"


def test_late_rate_keeps_decimals(spark):
    o = frame(
        spark,
        "purchase_orders",
        [
            order("o1", delivered=T(2022, 1, 5, 9), estimated=T(2022, 1, 5)),
            order("o2", delivered=T(2022, 1, 4), estimated=T(2022, 1, 5)),
            order("o3", delivered=T(2022, 1, 4), estimated=T(2022, 1, 5)),
        ],
    )
    i = frame(spark, "order_items", [item("o1", 1), item("o2", 1), item("o3", 1)])
    p = frame(spark, "products", [("p1", "casa", 20, 100, 1, 500, 10, 10, 10)])
    t = spark.createDataFrame([], "product_category_name string, product_category_name_english string")
    assert catalog.late_rate_by_category(o, i, p, t).first()["late_delivery_percentage"] == D("33.33")
    # Delivered at 09:00 on the estimated day is late.
    assert logistics.late_delivery_count(o).first()[0] == 1


def test_top_ten_breaks_ties_by_smaller_key(spark):
    prods = [(f"p{k}", f"cat{k:02d}", 20, 100, 1, 500, 10, 10, 10) for k in range(11)]
    p = frame(spark, "products", prods)
    t = spark.createDataFrame([], "product_category_name string, product_category_name_english string")
    # Profits 110, 100, ..., 20, then two categories tied at 10.
    its = [item("o1", k + 1, pid=f"p{k}", price=f"{(11 - k) * 10 + 1}.00") for k in range(10)]
    its.append(item("o1", 11, pid="p10", price="11.00"))
    i = frame(spark, "order_items", its)
    out = catalog.top_profit_categories(i, p, t).collect()
    assert len(out) == 10
    assert out[-1]["product_category_name"] == "cat09"


def test_review_before_delivery_needs_a_delivery(spark):
    o = frame(spark, "purchase_orders", [order("o1", delivered=T(2022, 1, 10)), order("o2", delivered=None)])
    r = frame(
        spark,
        "reviews",
        [("r1", "o1", 5, None, None, T(2022, 1, 9), T(2022, 1, 9, 5)), ("r2", "o2", 5, None, None, T(2022, 1, 9), None)],
    )
    assert [x.review_id for x in rules.review_before_delivery(r, o).collect()] == ["r1"]


def test_unused_and_untranslated_categories(spark):
    p = frame(spark, "products", [("p1", "a", 1, 1, 1, 1, 1, 1, 1), ("p2", "b", 1, 1, 1, 1, 1, 1, 1), ("p3", None, 1, 1, 1, 1, 1, 1, 1)])
    t = spark.createDataFrame([("b", "B"), ("c", "C")], "product_category_name string, product_category_name_english string")
    assert [r[0] for r in rules.translation_unused(t, p).collect()] == ["c"]
    assert sorted(rules.category_untranslated(p, t).collect(), key=lambda r: (r[0] is None, r[0])) == [("a",), (None,)]


@pytest.fixture()
def one_order(spark):
    i = frame(spark, "order_items", [item("o1", 1, price="10.00"), item("o1", 2, price="20.00")])
    o = frame(spark, "purchase_orders", [order("o1", delivered=T(2022, 1, 5))])
    pay = frame(spark, "payments", [("o1", 1, "voucher", 1, D("5.00")), ("o1", 2, "voucher", 1, D("25.00"))])
    r = frame(
        spark,
        "reviews",
        [("r1", "o1", 2, None, None, T(2022, 1, 6), T(2022, 1, 6, 5)), ("r2", "o1", 4, None, None, T(2022, 1, 7), T(2022, 1, 7, 5))],
    )
    return i, o, pay, r


def test_fact_keeps_item_grain(spark, one_order):
    i, o, pay, r = one_order
    fact = star.fact_order_items(i, o, pay, r).collect()
    assert len(fact) == 2
    assert {x.payment_value for x in fact} == {D("30.00")}
    assert {x.review_score for x in fact} == {4}
    assert star.fact_order_items_expanded(i, o, pay, r).count() == 8


def test_order_value_counts_once_per_payment_row(spark, one_order):
    i, _, pay, _ = one_order
    assert payments.revenue_by_payment_type(pay, i).first()["total_revenue"] == D("60.00")
    assert payments.order_value_by_payment_type(i, pay).first()["avg_order_value"] == D("30.00")


def test_seller_rating_is_item_weighted(spark):
    i = frame(spark, "order_items", [item("o1", 1), item("o1", 2), item("o2", 1)])
    r = frame(
        spark,
        "reviews",
        [("r1", "o1", 5, None, None, T(2022, 1, 6), None), ("r2", "o2", 2, None, None, T(2022, 1, 6), None)],
    )
    assert reviews.seller_ratings(i, r).first()["avg_rating"] == D("4.00")


def test_odd_installments_fall_in_last_band(spark):
    pay = frame(spark, "payments", [("o1", 1, "boleto", n, D("1.00")) for n in (0, -1, None, 13)])
    assert [tuple(r) for r in payments.installment_ranges(pay).collect()] == [("13+ installments", 4)]


def test_state_length_rules_differ(spark):
    b = frame(spark, "buyers", [buyer("c1", "x", state="X")])
    assert rules.violations(b, "customer_state_too_long").count() == 0
    g = spark.createDataFrame([(1000, D("-20.0"), D("-45.0"), "town", "X")], SPECS["geolocation"].schema())
    assert rules.violations(g, "geo_state_bad_length").count() == 1


def test_weight_bands(spark):
    p = frame(spark, "products", [(f"p{w}", "a", 20, 1, 1, w, 1, 1, 1) for w in (499, 500, 4999, 5000)] + [("pn", "a", 20, 1, 1, None, 1, 1, 1)])
    i = frame(spark, "order_items", [item("o1", k, pid=pid) for k, pid in enumerate(["p499", "p500", "p4999", "p5000", "pn"])])
    bands = {r[0] for r in catalog.price_by_weight_bucket(p, i).collect()}
    assert bands == {"0-500g", "500-1000g", "2000-5000g", "5000g+"}


def test_durations_truncate_and_calendar_days_do_not(spark):
    o = frame(spark, "purchase_orders", [order("o1", purchase=T(2022, 1, 1, 23), delivered=T(2022, 1, 2, 1), estimated=T(2022, 1, 10))])
    assert logistics.avg_delivery_time(o).first()[0] == 0
    assert logistics.delivery_durations(o).first()["actual_delivery_seconds"] == 7200
    i = frame(spark, "order_items", [item("o1", 1, sid="s1")])
    deals = text_frame(spark, RAW_DEAL_COLUMNS, [("m1", "s1", None, None, "2022-01-01 10:00:00", None, "reseller", None, None, None, None, None, None, "10")])
    assert funnel.delivery_days_by_business_type(deals, i, o).first()["avg_delivery_days"] == D("1.00")


def test_mean_price_rounds_once(spark):
    p = frame(spark, "products", [("p1", "a", 20, 1, 1, 1, 1, 1, 1)])
    t = spark.createDataFrame([], "product_category_name string, product_category_name_english string")
    rows = [item("o1", 1, price="100.00")] + [item("o2", k, price="0.00") for k in range(1, 20001)]
    i = frame(spark, "order_items", rows)
    assert catalog.avg_price_by_category(i, p, t).first()["avg_price"] == D("0.00")


def test_conversion_without_leads_is_null(spark):
    leads = text_frame(spark, ["mql_id", "first_contact_date", "landing_page_id", "origin"], [])
    deals = text_frame(spark, RAW_DEAL_COLUMNS, [])
    row = funnel.funnel_conversion(leads, deals).first()
    assert (row[0], row[1], row[2]) == (0, 0, None)


def test_constant_weight_gives_null_correlation(spark):
    p = frame(spark, "products", [("p1", "a", 20, 1, 1, 700, 1, 1, 1), ("p2", "a", 20, 1, 1, 700, 1, 1, 1)])
    i = frame(spark, "order_items", [item("o1", 1, pid="p1", price="5.00"), item("o1", 2, pid="p2", price="9.00")])
    assert catalog.weight_price_correlation(p, i).first()[0] is None


def test_correlation_matches_pearson(spark):
    p = frame(spark, "products", [("p1", "a", 20, 1, 1, 100, 1, 1, 1), ("p2", "a", 20, 1, 1, 300, 1, 1, 1)])
    prices = [("p1", "10.00"), ("p1", "12.00"), ("p2", "30.00"), ("p2", "27.00")]
    i = frame(spark, "order_items", [item("o1", k, pid=pid, price=pr) for k, (pid, pr) in enumerate(prices)])
    xs, ys = [100, 100, 300, 300], [10, 12, 30, 27]
    mx, my = sum(xs) / 4, sum(ys) / 4
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    assert catalog.weight_price_correlation(p, i).first()[0] == pytest.approx(sxy / (sxx * syy) ** 0.5, rel=1e-12)


def test_city_rule(spark):
    cities = ["são josé", "d'oeste", "z1z", "km 14"]
    b = frame(spark, "buyers", [buyer(f"c{k}", "x", city=c) for k, c in enumerate(cities)])
    flagged = {r.customer_city for r in rules.violations(b, "customer_city_malformed").collect()}
    assert flagged == {"z1z", "km 14"}


def test_word_booleans_are_strict(spark):
    rows = [tuple([f"m{k}"] + [None] * 8 + [v] + [None] * 4) for k, v in enumerate(["YES", "0", "t", " yes "])]
    out = normalize_deals(text_frame(spark, RAW_DEAL_COLUMNS, rows)).orderBy("mql_id").collect()
    assert [r.has_company for r in out] == [True, False, None, None]


def test_unparseable_number_fails(spark):
    rows = [tuple(["m1"] + [None] * 12 + ["lots"])]
    with pytest.raises(Exception):
        normalize_deals(text_frame(spark, RAW_DEAL_COLUMNS, rows)).collect()


def test_unknown_and_null_origins_stay_apart(spark):
    leads = text_frame(
        spark, ["mql_id", "first_contact_date", "landing_page_id", "origin"], [("m1", "2022-06-01", "lp", "unknown"), ("m2", "2022-06-01", "lp", None)]
    )
    deals = text_frame(spark, RAW_DEAL_COLUMNS, [])
    assert {r.origin for r in funnel.conversion_by_origin(leads, deals).collect()} == {"unknown", "unknown_origin"}


def test_positive_revenue_mean_per_state(spark):
    sellers = spark.createDataFrame([("s1", 1, "a", "SP"), ("s2", 1, "b", "RJ")], SPECS["sellers"].schema())
    rev = [("s1", "0.0"), ("s1", None), ("s1", "100"), ("s2", "0.0")]
    deals = text_frame(spark, RAW_DEAL_COLUMNS, [tuple([f"m{k}", s] + [None] * 11 + [v]) for k, (s, v) in enumerate(rev)])
    out = {r.seller_state: (r.sellers, r.avg_revenue) for r in funnel.declared_revenue_by_seller_state(deals, sellers).collect()}
    assert out == {"SP": (3, D("100.00")), "RJ": (1, D("0.00"))}


def test_rule_counts_share_one_aggregate(spark):
    p = frame(spark, "products", [("p1", None, 5, 1, 0, 0, 250, 1, 1), ("p2", "a", 20, 1, 2, 100, 10, 10, 10)])
    counts = {r.check_name: r.flagged for r in rules.count_row_rules(p, "products").collect()}
    assert counts["rows"] == 2
    assert counts["product_category_missing"] == 1
    assert counts["product_oversized"] == 1
    assert counts["product_without_photos"] == 1
    assert counts["product_name_short"] == 1
    tagged = rules.tag_row_rules(p, "products").where(F.col("product_id") == "p2").first()
    assert tagged.broken_rules == []


def test_correlation_of_nearly_constant_prices(spark):
    """Made-up sales whose prices differ by cents around five million: r is 0.5 exactly."""
    p = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "product_id string, product_weight_g int")
    i = spark.createDataFrame([("a", "5000000.00"), ("b", "5000000.02"), ("c", "5000000.01")], "product_id string, price string")
    i = i.withColumn("price", F.col("price").cast("decimal(10,2)"))
    assert catalog.weight_price_correlation(p, i).first()[0] == 0.5
    assert catalog.weight_price_correlation(p.withColumn("product_weight_g", F.lit(7)), i).first()[0] is None
    assert catalog.weight_price_correlation(p, i.where("false")).first()[0] is None


@pytest.mark.parametrize("text", ["2018", "2018-1", "2018-01-01 banana", "2018-02-30", "", " 2018-01-01", "2018-01-01 25:00:00"])
def test_unreadable_dates_fail(spark, text):
    from mercato.functions.parse import strict_date

    with pytest.raises(Exception, match="cannot parse day"):
        spark.createDataFrame([(text,)], "d string").select(strict_date(F.col("d"), "day")).collect()


def test_readable_dates(spark):
    from mercato.functions.parse import strict_date

    texts = ["2018-01-31", "2018-01-31 23:59:59", "2018-01-31T10:00", "2018-01-31 10:00:00.123", None]
    found = spark.createDataFrame([(t,) for t in texts], "d string").select(strict_date(F.col("d"), "day")).collect()
    assert [str(r[0]) for r in found] == ["2018-01-31"] * 4 + ["None"]


def test_origin_without_lead_ids_stays(spark):
    from mercato.plans import funnel

    leads = spark.createDataFrame([(None, "ads"), (None, "ads"), ("m1", None)], "mql_id string, origin string")
    deals = spark.createDataFrame([("m1",), (None,)], "mql_id string")
    found = {r.origin: tuple(r)[1:] for r in funnel.conversion_by_origin(leads, deals).collect()}
    assert found["ads"] == (0, 0, None)
    assert found["unknown_origin"][:2] == (1, 1)


def test_people_sketches_keep_their_bound(spark):
    """Made-up buyers: 2,000 small states, and one of 60,000 people."""
    from mercato.plans.approx import approx_people_by_state

    small = spark.range(200_000).select((F.col("id") % 2000).cast("string").alias("customer_state"), (F.col("id") % 50_000).cast("string").alias("customer_unique_id"))
    large = spark.range(60_000).select(F.lit("all").alias("customer_state"), F.col("id").cast("string").alias("customer_unique_id"))
    found = {r.customer_state: r.occurrence for r in approx_people_by_state(small.unionByName(large)).collect()}
    assert abs(found.pop("all") - 60_000) < 3_000
    assert set(found.values()) == {25}


def test_equal_spending_shares_a_score(spark):
    """Made-up people who spent 10, 10, 20 and 30; the last one's purchase time is unknown."""
    from mercato.plans.customers import customer_rfm_scores

    day = dt.datetime(2023, 1, 1)
    buyers = spark.createDataFrame([(f"c{i}", f"p{i}") for i in range(4)] + [("c4", None)], "customer_id string, customer_unique_id string")
    orders = spark.createDataFrame(
        [(f"o{i}", f"c{i}", None if i == 3 else day + dt.timedelta(days=i)) for i in range(5)],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz",
    )
    items = spark.createDataFrame([(f"o{i}", D(p)) for i, p in enumerate((10, 10, 20, 30, 99))], "order_id string, price decimal(10,2)")
    got = customer_rfm_scores(buyers, orders, items).orderBy("customer_unique_id").collect()
    assert [r["spending_score"] for r in got] == [1, 1, 3, 4]
    assert [r["recency_score"] for r in got] == [2, 3, 4, 1]
    assert [r["frequency_score"] for r in got] == [1, 1, 1, 1]


def test_city_spellings_share_the_most_frequent_one(spark):
    """Made-up cities."""
    from mercato.plans.places import standardize_city_names

    buyers = spark.createDataFrame([(c,) for c in ["São João", "sao joao", "sao joao", None, "x-1", "x 1"]], "customer_city string")
    sellers = spark.createDataFrame([(" SÃO \t JOAO ",)], "seller_city string")
    places = spark.createDataFrame([("",)], "geolocation_city string")
    got = {r["city"]: (r["city_rows"], r["standard_city"]) for r in standardize_city_names(buyers, sellers, places).collect()}
    city = "sao joao"
    assert got == {"São João": (1, city), city: (2, city), " SÃO \t JOAO ": (1, city), "x-1": (1, "x-1"), "x 1": (1, "x 1"), "": (1, "")}


def test_items_of_unknown_distance_form_their_own_band(spark):
    """Made-up places one degree of longitude apart on the equator, and a buyer without a known place."""
    from mercato.plans.places import delivery_by_distance

    day = dt.datetime(2023, 1, 1)
    items = spark.createDataFrame([("a", "s", D("3.00")), ("b", "s", D("4.01")), ("c", "s", None)], "order_id string, seller_id string, freight_value decimal(10,2)")
    orders = spark.createDataFrame(
        [("a", "1", day, day + dt.timedelta(days=1), day), ("b", "2", day, None, day)],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    buyers = spark.createDataFrame([("1", 7), ("2", 8)], "customer_id string, customer_zip_code_prefix int")
    sellers = spark.createDataFrame([("s", 9)], "seller_id string, seller_zip_code_prefix int")
    samples = [(7, D(0), D(-50)), (9, D(0), D(-47)), (8, D(60), D(0))]
    places = spark.createDataFrame(samples, "geolocation_zip_code_prefix int, geolocation_lat decimal(10,6), geolocation_lng decimal(10,6)")
    got = {r["distance_km"]: tuple(r)[1:] for r in delivery_by_distance(items, orders, buyers, sellers, places).collect()}
    assert got == {250: (1, D("3.00"), 86400, D("100.00")), None: (2, D("4.01"), None, None)}


def test_periods_of_an_address_follow_each_other(spark):
    """Made-up orders: there and back again, one row twice, and some without person, prefix, buyer or time."""
    from mercato.plans.history import customer_moves

    buyers = [("c1", "x", 1, "Aa", "SP"), ("c2", "x", 2, "B", None), ("c3", "x", 1, "AA", "SP"), ("c4", "y", 1, None, "SP"), ("c5", None, 1, "A", "SP"), ("c6", "x", None, "A", "SP")]
    days = [("c1", 1), ("c1", 2), ("c2", 3), ("c2", 3), ("c3", 5), ("c4", 1), ("c5", 1), ("c6", 4), ("c9", 1), (None, 1)]
    orders = [order(f"o{c}{d}", c, purchase=T(2022, 1, d)) for c, d in days] + [order("o0", "c1", purchase=None)]
    b, o = frame(spark, "buyers", buyers), frame(spark, "purchase_orders", orders)
    assert sorted(map(tuple, customer_moves(b, o).collect())) == [
        ("x", 1, 1, "Aa", "SP", T(2022, 1, 1), T(2022, 1, 3), 2),
        ("x", 2, 2, "B", None, T(2022, 1, 3), T(2022, 1, 5), 2),
        ("x", 3, 1, "AA", "SP", T(2022, 1, 5), None, 1),
        ("y", 1, 1, None, "SP", T(2022, 1, 1), None, 1),
    ]
    assert customer_moves(b, o.limit(0)).collect() == []
