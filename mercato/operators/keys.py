"""Surrogate keys: consecutive integers 1..n in a stable sort order.

A global ``row_number()`` would pull every row into one task. Instead the
rows are range-partitioned on the sort key and sorted within partitions, each
row takes its position inside its partition, and each partition takes an
offset: the number of rows in the partitions before it. The per-partition
counts hold one row per partition, so that small table is the only thing
summed in order and broadcast back. The ranged rows are checkpointed to the
session's checkpoint folder first, so counts and positions come from the
same materialised rows even if an executor is lost and a task reruns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import shared_dir


def assign_surrogate_key(df: DataFrame, order_by: Sequence[str], key_name: str = "surrogate_key") -> DataFrame:
    """``df`` with ``key_name`` (bigint): 1..n following ``order_by`` (ascending,
    NULLs last). Rows equal in every ``order_by`` column get consecutive keys
    in some order; the same rows give the same keys however they are split."""
    order = [F.col(c).asc_nulls_last() for c in order_by]
    shared_dir(df.sparkSession)  # where the checkpoint goes
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total runs over that small table only.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset")
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    keyed = ranged.join(F.broadcast(offsets), "_part")
    key = (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(key_name)
    return keyed.select(key, *df.columns)


# Sort order of review keys: review id, order id, then the remaining columns.
REVIEW_KEY_ORDER = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)


def assign_review_key(reviews: DataFrame) -> DataFrame:
    """Reviews with ``review_key`` first, then the seven review columns."""
    return assign_surrogate_key(reviews.select(*REVIEW_KEY_ORDER), REVIEW_KEY_ORDER, "review_key")


ASSIGN_REVIEW_KEY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_id NULLS LAST, order_id NULLS LAST, review_score NULLS LAST,
    review_comment_title NULLS LAST, review_comment_message NULLS LAST, review_creation_date NULLS LAST,
    review_answer_timestamp NULLS LAST) AS BIGINT) AS review_key,
  review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
FROM reviews
"""
