"""Running sums, previous values and runs of equal rows in groups of any size.

A window over a whole group would put the group into one task. Here rows are
range-partitioned by group and order, so that a large group lies in several
neighbouring partitions; a window sees one partition's part of a group. What
comes from the parts before it is added at the end: only the last group of a
partition can go on in the next, so that table has one row for each partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import stored


def with_running(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], previous: Sequence[str] = (), sums: Mapping[str, Column] | None = None, runs: str | None = None
) -> DataFrame:
    """``rows`` with ``previous_<column>`` of the row before in its group, and running sums up to and with each row.

    Groups are the distinct values of ``by``, NULL included; rows follow
    ``order_by``, NULL first. Rows equal in all of ``order_by`` follow each
    other in some order. ``sums`` names long expressions that aren't NULL. The first row of a
    group has NULL as its previous values. ``runs`` names a column that numbers each group's runs
    of rows with equal ``previous`` columns from 1. An empty table gives an empty result.
    """
    sums = dict(sums or {})
    group, values = F.struct(F.lit(0), *by), F.struct(F.lit(True).alias("any"), *previous)
    part = Window.partitionBy("_part", *by).orderBy(*order_by)
    so_far = part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = rows.repartitionByRange(*by, *order_by).withColumn("_part", F.spark_partition_id())
    ranged = ranged.withColumns({"_place": F.row_number().over(part), "_before": F.lag(values).over(part)})
    if runs:
        sums[runs] = F.coalesce(F.col("_before") != values, F.lit(False))
    totals = F.struct(F.lit(0).alias("none"), *(F.sum(v.cast("long")).over(so_far).alias(name) for name, v in sums.items()))
    running = stored(ranged.withColumn("_sums", totals), "running")

    # What each partition's last row hands on to the next partition; one row for each partition.
    row, place = F.struct(group.alias("of"), values.alias("values"), F.col("_sums").alias("sums")), F.struct(group, "_place")
    ends = running.groupBy("_part").agg(F.min_by(row, place).alias("first"), F.max_by(row, place).alias("last"))
    ends = ends.select("_part", "last", *(F.lead(c).over(Window.orderBy("_part")).alias(f"next_{c}") for c in ("_part", "first")))
    handed = {name: F.col("last.sums")[name] for name in sums}
    if runs:
        # A run may also end between two partitions.
        handed[runs] += F.when((F.col("next_first.of") == F.col("last.of")) & (F.col("next_first.values") != F.col("last.values")), 1).otherwise(0)
    earlier = Window.partitionBy("last.of").orderBy("_part")
    handed = F.struct(F.lit(0).alias("none"), *(F.sum(v).over(earlier).alias(name) for name, v in handed.items()))
    carried = stored(ends.select(F.col("next__part").alias("_next"), F.col("last.of").alias("_of"), F.col("last.values").alias("_carried"), handed.alias("_handed")), "carried")

    found = running.join(F.broadcast(carried), (F.col("_part") == F.col("_next")) & (group == F.col("_of")), "left")
    last = F.coalesce("_before", "_carried")
    return found.select(
        *rows.columns,
        *(last[c].alias(f"previous_{c}") for c in previous),
        *((F.col("_sums")[name] + F.coalesce(F.col("_handed")[name], F.lit(0)) + int(name == runs)).alias(name) for name in sums),
    )
