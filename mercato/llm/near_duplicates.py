"""Near duplicates by b-bit MinHash.

Texts are sets of word shingles. Minima of hashed shingles are grouped into
bands; texts that agree in a band are candidates. Of further minima only the
low bits are kept and packed, and the share of equal ones, corrected for
chance, estimates the similarity of two candidates. What passes is compared
on the full sets.

Scale: equal sets are one candidate. In a band that many texts share, all are
first compared with the band's best-connected text only, which links nearly
all of a group of copies; then only texts that are still in different
components are compared with each other, by their packed bits inside the join:
first by the bits at hand, then by eight times as many, which tell apart texts
that are a little too different from texts that are alike. So a large group
gives links in proportion to its size, and few pairs to confirm. Full sets are
built only for texts that share a band with another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import components
from mercato.llm.storage import stored
from mercato.llm.texts import LOWER, blocks, find_words, mix, prefix_hashes, range_hashes, shingles

BITS = 2
SKETCH = 512
LONG_SKETCH = 4096
_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(1, 2**32, LONG_SKETCH, np.uint32) | np.uint32(1)
_TERMS = _RNG.integers(0, 2**32, LONG_SKETCH, np.uint32)


def band_shape(similarity: float, missed: float = 1e-5, most_hashes: int = 160) -> tuple[int, int]:
    """Bands and minima in each: as many in each as possible, so that a pair at ``similarity`` shares no band with a
    chance of at most ``missed``."""
    best = (most_hashes, 1)
    for rows in range(2, 12):
        chance = similarity**rows
        bands = math.ceil(math.log(missed) / math.log1p(-chance)) if chance < 1 else 1
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def least_estimate(similarity: float, missed: float = 1e-5, minima_kept: int = SKETCH) -> float:
    """What the estimate for a pair at ``similarity`` falls below with a chance of at most ``missed``: equal minima follow
    a binomial distribution."""
    chance = 2.0**-BITS
    p = chance + (1 - chance) * similarity
    if p == 1:
        return 1.0
    equal, below, all_ways = 0, 0.0, math.lgamma(minima_kept + 1)
    while True:
        ways = all_ways - math.lgamma(equal + 1) - math.lgamma(minima_kept - equal + 1)
        below += math.exp(ways + equal * math.log(p) + (minima_kept - equal) * math.log1p(-p))
        if below > missed:
            return (equal / minima_kept - chance) / (1 - chance)
        equal += 1


def minima(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of all ``values`` under each of ``count`` hash functions."""
    low = (values >> np.uint64(32)).astype(np.uint32)
    best = np.full(count, 2**32 - 1, np.uint32)
    step = max(1, (1 << 19) // count)
    for k in range(0, len(low), step):
        np.minimum(best, (_FACTORS[:count, None] * low[None, k : k + step] + _TERMS[:count, None]).min(1), out=best)
    return best


def pack_low_bits(lowest: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The low bits of scrambled minima: one run of 64-bit integers for each bit."""
    mixed = mix(lowest.astype(np.uint64))
    return np.concatenate([np.packbits((mixed >> np.uint64(k)) & np.uint64(1) == 1).view(np.int64) for k in range(bits)])


def text_shingles(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct shingles of each text; A to Z count as lower case."""
    for block in blocks(column):
        words = find_words(block)
        hashes = range_hashes(prefix_hashes(LOWER[block.data]), words.start, words.end)
        for i in range(len(block)):
            yield block.first + i, shingles(hashes[words.bounds[i] : words.bounds[i + 1]], size)


def band_table(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """For each document the size of its set, two hashes of the whole set and one of each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = np.zeros(len(batch), np.int64), np.zeros((len(batch), 2), np.int64)
            found = np.zeros((len(batch), bands), np.int64)
            for i, values in text_shingles(batch.column(1), words):
                sizes[i] = len(values)
                keys[i] = [values.sum(dtype=np.uint64).view(np.int64), mix(values).sum(dtype=np.uint64).view(np.int64)]
                table = minima(values, bands * rows).astype(np.uint64).reshape(bands, rows)
                band = np.arange(bands, dtype=np.uint64)
                for k in range(rows):
                    band = mix(band * np.uint64(0xA24BAED4963EE407) + table[:, k])
                found[i] = band.view(np.int64)
            lists = pa.FixedSizeListArray.from_arrays(found.ravel(), bands).cast(pa.list_(pa.int64()))
            columns = [batch.column(0), pa.array(sizes), pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key_a", "key_b", "bands"])

    schema = "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def set_table(docs: DataFrame, words: int) -> DataFrame:
    """For each document its full set of hashed shingles and the packed low bits of its minima."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = [values for _, values in text_shingles(part.column(1), words)]
                bits = [pack_low_bits(minima(values, SKETCH)) for values in sets]
                columns = [part.column(0), *(pa.array(x, pa.list_(pa.int64())) for x in ([s.view(np.int64) for s in sets], bits))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles", "sketch"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>, sketch array<long>")


def estimate(a: Column, b: Column, bits: int = BITS, minima_kept: int = SKETCH) -> Column:
    """Similarity from packed low bits, corrected for minima that agree by chance."""
    words = minima_kept // 64
    differ = F.lit(0)
    for k in range(words):
        unequal = F.lit(0).cast("long")
        for bit in range(bits):
            unequal = unequal.bitwiseOR(F.get(a, F.lit(bit * words + k)).bitwiseXOR(F.get(b, F.lit(bit * words + k))))
        differ = differ + F.bit_count(unequal)
    chance = 2.0**-bits
    return (1 - differ / minima_kept - chance) / (1 - chance)


def long_sketches(texts: DataFrame) -> DataFrame:
    """``texts`` (``doc_id``, ``shingles``) with ``long``, the packed low bits of many minima."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                bits = [pack_low_bits(minima(s.values.to_numpy(zero_copy_only=False).view(np.uint64), LONG_SKETCH)) for s in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits, pa.list_(pa.int64()))], ["doc_id", "long"])

    return texts.select("doc_id", "shingles").mapInArrow(run, "doc_id long, long array<long>")


def estimate_long(a: Column, b: Column) -> Column:
    """Like :func:`estimate`, for sketches too long to spell out word by word."""
    words = LONG_SKETCH // 64

    def unequal(i: Column) -> Column:
        bits = [F.get(a, i + bit * words).bitwiseXOR(F.get(b, i + bit * words)) for bit in range(BITS)]
        return F.bit_count(reduce(Column.bitwiseOR, bits))

    chance = 2.0**-BITS
    differ = F.aggregate(F.sequence(F.lit(0), F.lit(words - 1)), F.lit(0), lambda sum, i: sum + unequal(i))
    return (1 - differ / LONG_SKETCH - chance) / (1 - chance)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are at least ``percent`` alike."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"), F.col("sketch").alias("sketch_a"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"), F.col("sketch").alias("sketch_b"))
    near = pairs.join(one, "a").join(two, "b").where(estimate(F.col("sketch_a"), F.col("sketch_b")) >= least)
    near = near.select("a", "b", (F.size("set_a") + F.size("set_b")).alias("total"), F.size(F.array_intersect("set_a", "set_b")).alias("common"))
    return near.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by at least ``percent`` common shingles of ``words`` words.

    Returns for each document ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest ``doc_id`` it is linked to, directly or
    through others) and ``kept`` (whether that is itself). A text with fewer
    words is one shingle; NULL and empty texts, and texts without words, are
    linked with nothing; repeated rows share their group; an empty table
    gives an empty result.
    """
    bands, rows = band_shape(percent / 100)
    least = least_estimate(percent / 100)
    texts = stored(band_table(docs, words, bands, rows), "bands")
    classes = texts.where("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first_id"))
    classes = stored(classes, "classes")

    # Bands that different texts share.
    distinct = texts.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    in_band = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(in_band.join(shared, "band"), "shared-bands")
    degree = shared.groupBy("doc_id").agg(F.sum("n").alias("degree"))
    wanted = docs.select(F.col("doc_id").cast("long"), "text").join(degree.select("doc_id"), "doc_id", "left_semi")
    sets = stored(set_table(wanted, words).dropDuplicates(["doc_id"]), "shingle-sets")

    # Everyone against the best-connected text of each band.
    best = shared.join(degree, "doc_id").groupBy("band").agg((-F.max(F.struct("degree", -F.col("doc_id")))["col2"]).alias("a"))
    pairs = shared.join(best, "band").select("a", F.col("doc_id").alias("b")).where("a <> b").distinct()
    links = stored(confirmed(pairs, sets, percent, least), "links")
    roots = stored(components(links), "roots")

    # Texts of one band that are still apart, each pair in the first band it shares.
    member = shared.join(roots, F.col("doc_id") == F.col("node"), "left")
    member = member.select("band", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    split = member.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    member = stored(member.join(split, "band"), "split-bands")
    apart = sets.join(member.select("doc_id"), "doc_id", "left_semi")
    sketches = stored(long_sketches(apart).join(apart.select("doc_id", "sketch"), "doc_id").join(distinct.select("doc_id", "bands"), "doc_id"), "long-sketches")
    member = member.join(sketches, "doc_id")
    one, two = (member.select(F.col("band"), *(F.col(c).alias(f"{c}_{k}") for c in ("doc_id", "root", "sketch", "long", "bands"))) for k in "ab")
    apart = (F.col("root_a") != F.col("root_b")) & (F.col("doc_id_a") < F.col("doc_id_b"))
    near = estimate(F.col("sketch_a"), F.col("sketch_b")) >= least
    first = F.get(F.array_intersect("bands_a", "bands_b"), F.lit(0)) == one["band"]
    nearer = estimate_long(F.col("long_a"), F.col("long_b")) >= least_estimate(percent / 100, minima_kept=LONG_SKETCH)
    pairs = one.join(two, (one["band"] == two["band"]) & apart & near & first & nearer)
    pairs = pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
    more = confirmed(pairs, sets, percent, least)
    roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    classes = classes.join(roots, F.col("first_id") == F.col("node"), "left").select("key_a", "key_b", F.coalesce("root", "first_id").alias("of_set"))
    found = texts.drop("bands").join(classes, ["key_a", "key_b"], "left")
    group = F.when(F.col("n_shingles") > 0, F.col("of_set")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", group.alias("component_id"), (group == F.col("doc_id")).alias("kept"))
