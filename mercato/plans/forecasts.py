"""What to expect: late deliveries of new orders, and the units categories will sell."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import MICROS_PER_DAY, micros_between
from mercato.plans.common import CATEGORY, salted_join
from mercato.plans.logistics import DELIVERED, ESTIMATED, PURCHASE
from mercato.session import stored

#: Delivery times are counted in quarters of a day, up to 120 days.
STEP_MICROS, STEPS = MICROS_PER_DAY // 4, 480

HORIZON = 8
#: Weeks over which a category's share of all sales, and the sales of all categories, may be averaged.
SHARE_WEEKS, LEVEL_WEEKS = (8, 26, 52), (4, 8, 13)


def steps(start: Column, end: Column) -> Column:
    """Time from ``start`` to ``end`` in whole steps, between 0 and ``STEPS``."""
    return F.least(F.greatest(F.floor(micros_between(start, end) / STEP_MICROS), F.lit(0)), F.lit(STEPS)).cast("int")


def slower_than(deliveries: DataFrame, promises: DataFrame, *by: str) -> DataFrame:
    """For each ``by`` and ``promised`` of ``promises``: ``n`` deliveries, and how many of them were ``slower`` than promised.

    Those of the same step count half. Deliveries are counted by step first, so a group is at most ``STEPS`` + 1 rows, and
    so are its promises. Groups without deliveries have no rows.
    """
    times = deliveries.groupBy(*by, "took").agg(F.count(F.lit(1)).alias("n"))
    groups = times.groupBy(*by).agg(F.sum("n").alias("n"), F.collect_list(F.struct("took", "n")).alias("times"))
    late = F.aggregate("times", F.lit(0.0), lambda total, t: total + t["n"] * F.when(t["took"] > F.col("promised"), 1.0).when(t["took"] == F.col("promised"), 0.5).otherwise(0.0))
    return promises.select(*by, "promised").distinct().join(groups, list(by)).select(*by, "promised", "n", late.alias("slower"))


def late_delivery_risk(
    purchase_orders: DataFrame, order_items: DataFrame, buyers: DataFrame, sellers: DataFrame, since: dt.date, settled_days: int = 60, weight: int = 200
) -> DataFrame:
    """For each order bought from ``since`` on, how likely it is to arrive after its estimate.

    The risk is the share of earlier deliveries that took longer than the order is promised to take: those of the same
    seller, filled up with ``weight`` deliveries like those between the same states, and these with ``weight`` like all.
    An order of several sellers has the highest risk of its parts. Only deliveries before ``since`` count, and only of
    orders at least ``settled_days`` older, as of newer ones only the fast have arrived. An order without an estimate
    can't miss it and has risk 0.
    """
    orders = purchase_orders.join(buyers.select("customer_id", F.col("customer_state").alias("to_state")), "customer_id", "left")
    start = F.lit(since).cast("timestamp_ntz")
    old = (F.col(PURCHASE) < F.lit(since - dt.timedelta(settled_days)).cast("timestamp_ntz")) & (F.col(DELIVERED) < start)
    parts = order_items.select("order_id", "seller_id").distinct()
    parts = salted_join(parts, sellers.select("seller_id", F.col("seller_state").alias("from_state")), "seller_id", "order_id", how="left")

    past = orders.where(old).select("order_id", "to_state", steps(F.col(PURCHASE), F.col(DELIVERED)).alias("took"))
    past = stored(past.join(parts, "order_id", "left").withColumn("all", F.lit(0)), "past-deliveries")
    new = orders.where(F.col(PURCHASE) >= start).select("order_id", "to_state", steps(F.col(PURCHASE), F.col(ESTIMATED)).alias("promised"), F.col(ESTIMATED).isNotNull().alias("estimated"))
    risks = new = stored(new.join(parts, "order_id", "left").withColumn("all", F.lit(0)), "new-orders")

    # Of all, of the same route, of the same seller: each filled up with deliveries like the ones before.
    for by in (["all"], ["from_state", "to_state"], ["seller_id"]):
        risks = risks.join(slower_than(past, new, *by), [*by, "promised"], "left")
        n, slower = F.coalesce("n", F.lit(0)), F.coalesce("slower", F.lit(0.0))
        risk = (slower + weight * F.col("risk")) / (n + weight) if by != ["all"] else (slower + 0.5) / (n + 1)
        risks = risks.select(*new.columns, risk.alias("risk"))
    return risks.groupBy("order_id").agg(F.max(F.when(F.col("estimated"), F.col("risk")).otherwise(0.0)).alias("risk"))


def forecast_category_sales(order_items: DataFrame, purchase_orders: DataFrame, products: DataFrame, start: dt.date, backtests: int = 6) -> DataFrame:
    """Units that each product category is expected to sell in each of the eight weeks from ``start``, a Monday, next to those it sold.

    A category gets its share of all sales. Over how many weeks the shares and the sales of all categories are best
    averaged is found out by forecasting ``backtests`` earlier periods of eight weeks, each from what was sold before it.
    Products without a category, and unknown ones, are the NULL category. Categories without a sale before ``start`` have no rows.
    """
    day = F.col(PURCHASE).cast("date")
    bought = purchase_orders.where(F.col(PURCHASE).isNotNull()).select("order_id", F.date_sub(day, F.weekday(day)).alias("week"))
    weekly = order_items.select("order_id", "product_id").join(bought, "order_id").groupBy("product_id", "week").agg(F.count(F.lit(1)).alias("units"))
    weekly = weekly.join(products.select("product_id", CATEGORY), "product_id", "left").groupBy(CATEGORY, "week").agg(F.sum("units").alias("units"))

    # Each period looks at the same weeks from its own start: 1 is the last week before it, 0 its first.
    periods = weekly.select("*", F.explode(F.sequence(F.lit(0), F.lit(backtests))).alias("period"))
    periods = periods.withColumn("age", F.call_function("div", F.date_diff(F.lit(start), "week"), F.lit(7)) - HORIZON * F.col("period")).where(F.col("age") > -HORIZON)

    def units(first: int, last: int) -> Column:
        return F.sum(F.when(F.col("age").between(first, last), F.col("units")).otherwise(0))

    windows = sorted({*SHARE_WEEKS, *LEVEL_WEEKS})
    sold = periods.groupBy("period", CATEGORY).agg(
        F.count_if(F.col("age") > 0).alias("weeks_before"),
        *(units(1, w).alias(f"last_{w}") for w in windows),
        F.array(*(units(-k, -k) for k in range(HORIZON))).alias("units"),
    )
    sold = stored(sold.where("weeks_before > 0"), "period-sales")
    totals = sold.groupBy("period").agg(*(F.sum(f"last_{w}").alias(f"all_{w}") for w in windows))
    sold = sold.join(totals, "period")

    def expected(share: int, level: int) -> Column:
        return F.when(F.col(f"all_{share}") > 0, F.col(f"last_{share}") / F.col(f"all_{share}") * F.col(f"all_{level}") / level).otherwise(0.0)

    def missed(share: int, level: int) -> Column:
        forecast = expected(share, level)
        return F.coalesce(F.sum(F.aggregate("units", F.lit(0.0), lambda total, u: total + F.abs(u - forecast))), F.lit(0.0))

    choices = list(product(SHARE_WEEKS, LEVEL_WEEKS))
    errors = sold.where("period > 0").agg(*(missed(*c).alias(f"choice_{i}") for i, c in enumerate(choices))).first()
    best = choices[min(range(len(choices)), key=lambda i: errors[i])]
    found = sold.where("period = 0").select(CATEGORY, expected(*best).alias("forecast"), F.posexplode("units").alias("k", "units"))
    return found.select(CATEGORY, F.date_add(F.lit(start), F.col("k") * 7).alias("week_start"), "units", "forecast")
