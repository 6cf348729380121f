"""Loading: CSV quoting rules, strict types, surrogate keys, checked appends
and the funnel load. Texts and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators.constraints import append_checked
from mercato.operators.keys import assign_review_key, assign_surrogate_key
from mercato.sources.ingest import ingest_funnel, read_csv_export, read_reviews_csv
from mercato.sources.schemas import PURCHASE_ORDERS, SPECS
from mercato.sources.tables import read_table

T = dt.datetime


def write_text(path: str, text: str) -> None:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_empty_field_is_null_and_quoted_empty_is_text(spark, scratch):
    # Made-up reviews: an empty field, a quoted empty field, and a quoted
    # field holding a line break, doubled quotes, an emoji and padding.
    text = (
        "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,,"",2022-01-01 00:00:00,2022-01-02 10:00:00\n'
        'r2,o2,4,"t","said ""fine"",\r\nthen left 😀 ",2022-01-03 00:00:00,\n'
    )
    path = os.path.join(scratch, "reviews")
    write_text(path, text)
    rows = {r.review_id: r for r in read_reviews_csv(spark, path).collect()}
    assert rows["r1"].review_comment_title is None
    assert rows["r1"].review_comment_message == ""
    assert rows["r2"].review_comment_message == 'said "fine",\r\nthen left 😀 '
    assert rows["r2"].review_answer_timestamp is None
    assert rows["r1"].review_answer_timestamp == T(2022, 1, 2, 10)


def test_csv_bad_integer_fails_the_load(spark, scratch):
    path = os.path.join(scratch, "sellers")
    write_text(path, "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,bad,town,SP\n")
    df = read_csv_export(spark, path, SPECS["sellers"].schema())
    with pytest.raises(Exception):
        df.write.format("noop").mode("overwrite").save()


def test_review_keys_do_not_depend_on_partitioning(spark, tables_dir):
    reviews = read_table(spark, tables_dir, "reviews")
    one = assign_review_key(reviews.coalesce(1)).collect()
    seven = assign_review_key(reviews.repartition(7)).collect()
    assert sorted(r.review_key for r in one) == list(range(1, len(one) + 1))
    assert sorted(one) == sorted(seven)


def test_surrogate_keys_follow_the_sort_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", None), ("a", 1), ("a", None)], "k string, v int")
    out = [tuple(r) for r in assign_surrogate_key(df.repartition(3), ["k", "v"], "key").orderBy("key").collect()]
    assert out == [(1, "a", 1), (2, "a", 1), (3, "a", None), (4, "b", 2), (5, "c", None)]


def test_checked_append_is_all_or_nothing(spark, scratch):
    schema = PURCHASE_ORDERS.schema()
    buyers = spark.createDataFrame([("c1", "u1", 1, "t", "SP")], SPECS["buyers"].schema())

    def row(oid):
        return (oid, "c1", "delivered", T(2022, 1, 1), None, None, None, None)

    target = os.path.join(scratch, "orders")
    first = append_checked(spark.createDataFrame([row("o1"), row("o2")], schema), PURCHASE_ORDERS, target, {"buyers": buyers})
    assert first.accepted
    again = append_checked(spark.createDataFrame([row("o2"), row("o3")], schema), PURCHASE_ORDERS, target, {"buyers": buyers})
    assert not again.accepted and again.existing_keys == 1
    assert sorted(r.order_id for r in spark.read.parquet(target).collect()) == ["o1", "o2"]
    orphan = spark.createDataFrame([("o9", "c9", "delivered", T(2022, 1, 1), None, None, None, None)], schema)
    assert append_checked(orphan, PURCHASE_ORDERS, target, {"buyers": buyers}).orphans == 1
    assert spark.read.parquet(target).count() == 2


def test_funnel_load_keeps_deals_with_unknown_sellers(spark, scratch, tables_dir):
    leads = read_table(spark, tables_dir, "leads_raw")
    deals = read_table(spark, tables_dir, "deals_raw")
    sellers = read_table(spark, tables_dir, "sellers")
    report = {r.table_name: r for r in ingest_funnel(leads, deals, sellers, scratch).collect()}
    assert report["leads"].rows_stored == leads.count()
    assert report["deals"].rows_stored == deals.count()
    unknown = deals.join(sellers, "seller_id", "left_anti").count()
    assert report["deals"].seller_warnings == unknown > 0
    stored = spark.read.parquet(os.path.join(scratch, "deals"))
    assert stored.schema["declared_monthly_revenue"].dataType.simpleString() == "decimal(20,4)"
    assert stored.where(F.col("declared_monthly_revenue") < 0).count() == 0


def test_declared_tables_are_empty_and_typed(spark, scratch):
    from mercato.sources.ingest import create_tables

    listing = create_tables(spark, scratch)
    names = {r.table_name for r in listing.select("table_name").distinct().collect()}
    assert names == set(SPECS) | {"leads_staging", "deals_staging"}
    items = spark.read.parquet(os.path.join(scratch, "order_items"))
    assert items.count() == 0
    assert items.schema["price"].dataType.simpleString() == "decimal(10,2)"
    keys = {(r.table_name, r.column_name) for r in listing.where("required").collect()}
    assert ("order_items", "order_item_id") in keys and ("reviews", "review_key") in keys
    # Declaring again leaves stored tables alone.
    spark.createDataFrame([("s1", 1, "town", "SP")], SPECS["sellers"].schema()).write.mode("overwrite").parquet(
        os.path.join(scratch, "sellers")
    )
    create_tables(spark, scratch)
    assert spark.read.parquet(os.path.join(scratch, "sellers")).count() == 1


def test_text_staging_keeps_every_value_as_written(spark, scratch):
    from mercato.sources.ingest import read_text_export

    # Made-up staged deal flags: padded, mixed case, empty and missing values.
    path = os.path.join(scratch, "deals_staging")
    write_text(path, 'mql_id,has_company,declared_monthly_revenue\nm1," yes ",""\nm2,TRUE,\nm3,t,1000.5\n')
    rows = {r.mql_id: r for r in read_text_export(spark, path, ["mql_id", "has_company", "declared_monthly_revenue"]).collect()}
    assert rows["m1"].has_company == " yes " and rows["m1"].declared_monthly_revenue == ""
    assert rows["m2"].declared_monthly_revenue is None
    assert rows["m3"].declared_monthly_revenue == "1000.5"


def test_length_breaches_are_counted_but_null_required_columns_reject(spark):
    from mercato.operators.constraints import check_batch
    from mercato.sources.schemas import REVIEWS, SELLERS

    # A made-up seller whose state is longer than the declared 5 characters.
    long_state = spark.createDataFrame([("s1", 1, "town", "LONGSTATE")], SELLERS.schema())
    result = check_batch(long_state, SELLERS)
    assert result.accepted and result.column_breaches == 1 and result.violations == 1
    # A made-up review without its review id.
    no_id = spark.createDataFrame(
        [(1, None, "o1", 5, None, None, T(2022, 1, 1), None)], REVIEWS.schema()
    )
    result = check_batch(no_id, REVIEWS)
    assert not result.accepted and result.null_required == 1


def test_exports_are_counted_as_they_are_stored(spark, scratch):
    """Made-up exports: a state that is too long, a repeated review, a review without order id, and tables without rows."""
    from mercato.sources.ingest import ingest_marketplace
    from mercato.sources.schemas import MARKETPLACE_SPECS

    rows = {
        "sellers": "s1,1,town,LONGSTATE\ns2,,,\n",
        "buyers": "c1,u1,1,town,SP\n",
        "purchase_orders": "o1,c1,delivered,2022-01-01 00:00:00,,,,\n",
        "payments": "o1,1,card,1,2.00\n,,,,\n",
    }
    review = "r1,o1,5,,,2022-01-01 00:00:00,\n"
    for run, reviews, want in (("kept", 2 * review, (2, 0)), ("rejected", review + "r2,,5,,,2022-01-01 00:00:00,\n", (0, 1)), ("empty", "", (0, 0))):
        for spec in MARKETPLACE_SPECS:
            header = ",".join(c for c in spec.column_names if c != "review_key")
            write_text(f"{scratch}/{run}/{spec.name}", f"{header}\n{reviews if spec.name == 'reviews' else rows.get(spec.name, '')}")
        report = {r[0]: r[1:] for r in ingest_marketplace(spark, f"{scratch}/{run}", f"{scratch}/{run}-stored").collect()}
        known = {"sellers": (2, 1), "buyers": (1, 0), "purchase_orders": (1, 0), "payments": (2, 0), "reviews": want}
        assert report == {s.name: known.get(s.name, (0, 0)) for s in MARKETPLACE_SPECS}


def test_observed_breaches_are_not_counted_again(spark, tables_dir):
    from pyspark.sql import Observation

    from mercato.operators.constraints import breach_counts, column_contract

    reviews, spec, seen = read_table(spark, tables_dir, "reviews").withColumn("order_id", F.lit(None).cast("string")), SPECS["reviews"], Observation()
    reviews.observe(seen, *breach_counts(reviews, spec)).write.format("noop").mode("overwrite").save()
    found = column_contract(reviews, spec, counted=seen.get)
    assert sorted(found.collect()) == sorted(column_contract(reviews, spec).collect())
    assert not found.inputFiles()
