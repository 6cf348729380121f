"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str = "doc_id", folds: int = 5):
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def sample_per_label(docs: DataFrame, label: str, most: int, columns: list[str], seed: int = 5) -> pd.DataFrame:
    """At most ``most`` rows of each value of ``label``, by a hash of ``doc_id``.

    The rows are chosen from ids and labels alone; texts are read for the
    chosen rows. Only rows with the smallest hashes are ranked, about twice as
    many as wanted of each label however large the table is: with uniform
    hashes, fewer than ``most`` rows pass that limit with a chance below 1e-30.
    """
    ids = docs.select("doc_id", label).withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id"))
    counts = ids.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_rows"))
    share = (F.col("_hash") / 2.0**64 + 0.5) * F.col("_rows") < 2 * most + 200
    few = ids.join(counts, F.col(label).eqNullSafe(F.col("_label"))).where(share)
    order = Window.partitionBy(label).orderBy("_hash", "doc_id")
    chosen = few.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most)
    chosen = F.broadcast(chosen.select(F.col("doc_id").alias("_id")).distinct())  # at most `most` ids of each label
    rows = docs.join(chosen, F.col("doc_id") == F.col("_id"), "left_semi").select("doc_id", label, *columns)
    return rows.toPandas().drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
