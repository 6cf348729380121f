"""Exact quantiles of groups of any size, without sorting.

Equal values are counted first. Then each round splits the range in which a
quantile lies into bins, counts the values in each and goes on with the bin
that holds the wanted rank, until one value is left. A group's rows are only
ever counted, so a group that holds most of the table is spread over all
tasks; what is gathered for one group are the counts of its bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import stored


def exact_quantiles(rows: DataFrame, by: Sequence[str], value: str, shares: Sequence[tuple[int, int]], bins: int = 1024) -> DataFrame:
    """For each group ``by``, ``n`` non-NULL values and ``quantiles``: for each share ``(a, b)`` the smallest value that
    at least ``a / b`` of all values don't exceed.

    ``value`` is a whole number between -2**61 and 2**61. NULL is a group like
    any other; groups without a value are left out, so an empty table gives an
    empty result.
    """
    group = F.struct(*by) if by else F.struct(F.lit(0))
    counts = rows.where(F.col(value).isNotNull()).groupBy(group.alias("of"), F.col(value).cast("long").alias("value")).agg(F.count(F.lit(1)).alias("times"))
    counts = stored(counts, "value-counts")
    groups = counts.groupBy("of").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("times").alias("n"))
    ranks = F.array(*(F.struct(F.lit(k).alias("k"), F.call_function("div", F.col("n") * a + (b - 1), F.lit(b)).alias("rank")) for k, (a, b) in enumerate(shares)))
    state = stored(groups.select("of", "low", "high", "n", F.explode(ranks).alias("_r")).select("of", "low", "high", "n", "_r.*"), "quantile-ranges")
    while not state.where("low < high").isEmpty():
        width = F.call_function("div", F.col("high") - F.col("low"), F.lit(bins)) + 1
        inside = counts.join(state, "of").where(F.col("value").between(F.col("low"), F.col("high")))
        binned = inside.groupBy("of", "k", "n", "rank", F.call_function("div", F.col("value") - F.col("low"), width).alias("bin"))
        binned = binned.agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("times").alias("times"))
        in_order = F.array_sort(F.collect_list(F.struct("low", "high", "times")))
        # From bin to bin until the values so far reach the rank; ``before`` are those in earlier bins.
        nothing = F.struct(F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high"), F.lit(0).cast("long").alias("before"))
        found = F.aggregate(
            "in_order",
            nothing,
            lambda at, bin: F.when(at["low"].isNotNull(), at)
            .when(at["before"] + bin["times"] >= F.col("rank"), F.struct(bin["low"].alias("low"), bin["high"].alias("high"), at["before"].alias("before")))
            .otherwise(F.struct(at["low"].alias("low"), at["high"].alias("high"), (at["before"] + bin["times"]).alias("before"))),
        )
        found = binned.groupBy("of", "k", "n", "rank").agg(in_order.alias("in_order")).select("of", "k", "n", "rank", found.alias("at"))
        state = stored(found.select("of", "at.low", "at.high", "n", "k", (F.col("rank") - F.col("at.before")).alias("rank")), "quantile-ranges")
    result = state.groupBy("of", "n").agg(F.transform(F.array_sort(F.collect_list(F.struct("k", "low"))), lambda x: x["low"]).alias("quantiles"))
    return result.select(*(F.col(f"of.{c}").alias(c) for c in by), "n", "quantiles")
