"""Mixing sources to target weights.

Every source gets a budget of words; its documents are put in a hash-random
order and taken from the front until the budget is spent, starting again
from the first document when a source is too small (at most ``max_repeats``
times). Only built-in DataFrame functions are used.

Scale: the order within a source is cut into hash ranges. Running word counts
come from a prefix sum over the ranges' totals and one within each range, so
a source that holds most documents is still spread over all tasks. The only
windows in one task run over one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for rows of ``source`` and ``size``.

    Sources in code point order, NULL last, take ``weights`` in turn. All
    targets sum to the total size; none exceeds ``max_repeats`` times its
    source's size, and what is above goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(ordered) - 1) % len(weights) + 1
    # Sources fill up in the order of limit / weight; the common level is the largest that any split of
    # "full" and "not full" sources gives.
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * max_repeats
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("_full_at", limit / F.col("_weight"))
        .withColumn("_before", F.sum(limit).over(filling) - limit)
        .withColumn("_level", (F.sum("source_size").over(everything) - F.col("_before")) / F.sum("_weight").over(rest))
        .withColumn("_level", F.max("_level").over(everything))
        .select("source", "source_size", F.least(limit.cast("double"), F.col("_level") * F.col("_weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3, seed: int = 17, ranges: int = 4096
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` (how often the whole document is taken), ``part`` (words taken
    once more from its start) and ``taken`` (all words taken). Each source's
    ``taken`` sums to its target, rounded down. NULL and empty texts have no
    words; repeated rows are separate documents in an arbitrary but equal
    order; an empty table gives an empty result.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sizes = stored(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), key.alias("_key")
        ).withColumn("_range", F.pmod(F.shiftrightunsigned("_key", 40), F.lit(ranges)))
    )
    targets = source_targets(sizes, weights, max_repeats)
    by_range = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sizes.groupBy("source", "_range")
        .agg(F.sum("size").alias("_words"))
        .withColumn("_range_start", F.coalesce(F.sum("_words").over(by_range), F.lit(0)))
        .drop("_words")
    )
    starts = starts.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    starts = starts.select(F.col("source").alias("_s"), F.col("_range").alias("_r"), "_range_start", "source_size", "target")
    budget = F.floor("target")
    copies = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left_over = budget - F.col("copies") * F.col("source_size") - F.col("_range_start") - F.col("_before")
    return (
        placed.join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
        .withColumn("copies", copies)
        .withColumn("part", F.greatest(F.lit(0), F.least(left_over, F.col("size"))).cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", "part", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))
    )


def first_words(text: Column, count: Column) -> Column:
    """The first ``count`` words, joined by single spaces."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), count), " ")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``: one row for each whole copy, and one with
    the first words where a source's budget ends inside a document. Documents without words are left out; rows that
    repeat a ``doc_id`` share one decision."""
    plan = mix_sources(docs, **options).where("taken > 0").groupBy(F.col("doc_id").alias("id"))
    plan = plan.agg(F.max(F.struct("size", "copies", "part")).alias("plan"))
    whole = F.array_repeat(F.col("plan.size"), F.col("plan.copies").cast("int"))
    takes = F.when(F.col("plan.part") > 0, F.concat(whole, F.array("plan.part"))).otherwise(whole)
    rows = docs.select(F.struct("*").alias("doc")).join(plan, F.col("doc.doc_id") == F.col("id")).withColumn("take", F.explode(takes))
    text = F.when(F.col("take") < F.col("plan.size"), first_words(F.col("doc.text"), F.col("take").cast("int")))
    return rows.select(F.col("doc").withField("text", text.otherwise(F.col("doc.text"))).alias("doc")).select("doc.*")
