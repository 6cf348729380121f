"""Removing long strings that a corpus holds more than once.

A byte goes if it lies in a string of ``length`` bytes that also starts
anywhere else. Such strings are found with suffix arrays, one for each shard
of text. All copies of a string must meet in one shard, so shards are formed by
content: each string belongs to the smallest hash among its substrings of
``GRAM`` bytes, which is the same wherever the string stands. Neighbouring
strings mostly share that hash and travel as one segment.

Scale: hashes that occur once rule out most of the text at the start. Equal
segments are one segment with a count; if no other shares its hash, its copies
cover each other and there is nothing to sort. Only the remaining segments are
cut from their documents, at most a few MB for a shard. Where a hash has
more, as at the edges of a passage that much of the corpus shares, a hash of
each whole string takes the place of the suffix array: those are dealt out
and counted by Spark, so no task grows with the corpus.

Strings can also be made of words: then each word's hash stands for a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.llm.suffix_arrays import common_prefixes, suffix_array
from mercato.llm.texts import Block, Words, blocks, find_words, mix, powers, prefix_hashes, range_hashes

GRAM = 80
GRAM_WORDS = 10
SHARD_BYTES = 1 << 21
#: Hashes with few segments share a suffix array of about this size, which is sorted within the processor's cache.
ARRAY_BYTES = 1 << 18


def passage_words(block: Block) -> Words:
    """Words between white space; Chinese and Japanese characters, which stand without spaces, are words of their own."""
    words = find_words(block)
    wide = np.flatnonzero((block.data >= 0xE3) & (block.data <= 0xE9))
    if not len(wide):
        return words
    cuts = np.r_[wide, wide + 3]
    start = np.union1d(words.start, cuts[cuts < words.end[np.searchsorted(words.start, cuts, "right") - 1]])
    end = np.minimum(np.r_[start[1:], len(block.data)], words.end[np.searchsorted(words.start, start, "right") - 1])
    return Words(start, end, np.searchsorted(start, block.offsets))


def word_hashes(block: Block) -> Block:
    """The block with a 64-bit hash for each word in place of its bytes."""
    words = passage_words(block)
    return Block(block.first, range_hashes(prefix_hashes(block.data), words.start, words.end), words.bounds)


def encoded(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``data``, the hashes of the text's words in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(word_hashes, blocks(batch.column(1))):
                data = [block.data[a:b].tobytes() for a, b in zip(block.offsets, block.offsets[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), pa.array(data, pa.binary())], ["doc_id", "data"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, data binary")


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from running minima within blocks of that width."""
    n = len(values) - width + 1
    if n < 1:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(table, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def twice_within(grams: np.ndarray, lowest: np.ndarray, width: int) -> np.ndarray:
    """Hashes that are the smallest of ``width`` neighbours at two places at most ``width`` apart: no other such
    place can lie between them, so one run of strings holds both."""
    around = np.zeros(len(grams) + width - 1, lowest.dtype)
    around[width - 1 : width - 1 + len(lowest)] = lowest
    places = np.flatnonzero(grams == ~sliding_minimum(~around, width))
    same = (grams[places][1:] == grams[places][:-1]) & (np.diff(places) <= width)
    return np.unique(grams[places][1:][same])


def segments(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with the same smallest hash: text, first start, number of starts, hash, and whether the run holds
    that hash's substring twice; and the prefix hashes."""
    prefix = prefix_hashes(block.data)
    gram = GRAM if block.data.dtype == np.uint8 else GRAM_WORDS
    n = len(block.data) - gram + 1
    if n < length - gram + 1:
        return (*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64), np.zeros(0, bool), prefix)
    grams = (prefix[gram:] - prefix[:n]) * powers(len(prefix), "down")[:n]
    grams ^= grams >> np.uint64(29)
    lowest = sliding_minimum(grams, length - gram + 1)
    fits = np.zeros(len(lowest), bool)
    opens = np.zeros(len(lowest) + 1, bool)
    for a, b in zip(block.offsets, block.offsets[1:], strict=False):
        if b - a >= length:
            fits[a : b - length + 1] = True
            opens[a] = True
    opens[1:-1] |= lowest[1:] != lowest[:-1]
    opens[:-1] |= fits & ~np.r_[False, fits[:-1]]
    start = np.flatnonzero(opens[:-1] & fits)
    closes = np.flatnonzero(opens | ~np.r_[fits, False])
    stop = closes[np.searchsorted(closes, start, "right")]
    text = np.searchsorted(block.offsets, start, "right") - 1
    twice = np.isin(lowest[start], twice_within(grams, lowest, length - gram + 1))
    return text, start, stop - start, lowest[start], twice, prefix


def segment_table(docs: DataFrame, length: int, words: bool) -> DataFrame:
    """Every segment of every text: its document, place, hash, and a hash of all its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(word_hashes, blocks(batch.column(1))) if words else blocks(batch.column(1)):
                text, start, count, lowest, twice, prefix = segments(block, length)
                whole = range_hashes(prefix, start, start + count + length - 1)
                ids = batch.column(0).take(pa.array(text + block.first))
                values = [start - block.offsets[text], count.astype(np.int32), 1 + twice.astype(np.int32), mix(lowest).view(np.int64), whole.view(np.int64)]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, values)], names)

    names = ["doc_id", "start", "n_starts", "held", "shard_key", "text_key"]
    return docs.mapInArrow(run, "doc_id long, start long, n_starts int, held int, shard_key long, text_key long")


def repeated_in_shard(texts: list[bytes], counts: list[int], length: int, words: bool = False) -> list[tuple[int, int, int]]:
    """Text number, first and last start of each run of repeated strings in some texts that stand for ``counts`` copies."""
    step = 8 if words else 1
    sizes = np.array([len(t) // step + 1 for t in texts])
    bounds = np.r_[0, np.cumsum(sizes)]
    gap = bytes(step)
    joined = np.frombuffer(gap.join(texts) + gap, np.uint64 if words else np.uint8)
    joined = (np.unique(joined, return_inverse=True)[1] if words else joined).astype(np.int32) + 1
    joined[bounds[1:] - 1] = 0  # between texts; no string with it is asked for
    order = suffix_array(joined, int(joined.max()) + 1 if words else 257)
    shared = common_prefixes(joined, order, int(sizes.max()), bounds[:-1])
    of = np.repeat(np.arange(len(texts)), sizes)
    asked = np.arange(len(joined)) <= bounds[of + 1] - 1 - length
    # Suffixes that share a prefix of that length are neighbours; their copies add up.
    group = np.cumsum(shared[order] < length)
    copies = np.bincount(group, np.asarray(counts)[of[order]] * asked[order])
    again = np.zeros(len(joined) + 1, bool)
    again[order] = asked[order] & (copies[group] > 1)
    edge = np.flatnonzero(np.diff(np.r_[False, again]))
    first, last = edge[::2], edge[1::2] - 1
    return list(zip(of[first].tolist(), (first - bounds[of[first]]).tolist(), (last - bounds[of[first]]).tolist(), strict=True))


def repeated_starts(shards: DataFrame, length: int, words: bool) -> DataFrame:
    """The runs of repeated strings in each segment of ``shards`` (``shard_key``, ``text_key``, ``copies``, ``bytes``)."""
    names = ["shard_key", "text_key", "first", "last"]

    def solve(rows: list[dict]) -> pa.RecordBatch:
        found = repeated_in_shard([r["bytes"] for r in rows], [r["copies"] for r in rows], length, words)
        values = [(rows[k]["shard_key"], rows[k]["text_key"], a, b) for k, a, b in found]
        return pa.RecordBatch.from_pylist([dict(zip(names, v, strict=True)) for v in values], pa.schema([(n, pa.int64()) for n in names]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > ARRAY_BYTES and row["shard_key"] != waiting[-1]["shard_key"]:
                    yield solve(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row["bytes"])
        if waiting:
            yield solve(waiting)

    together = shards.repartition("shard_key").sortWithinPartitions("shard_key", "text_key")
    return together.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def repeated_in_crowd(shards: DataFrame, length: int, words: bool) -> DataFrame:
    """As ``repeated_starts``, by counting a hash of every string: for shards of any size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(3), 1 << 18):
                if words:
                    block = Block(block.first, block.data.view(np.uint64), block.offsets // 8)
                prefix = prefix_hashes(block.data)
                counts = np.diff(block.offsets) - length + 1
                text = np.repeat(np.arange(len(block)), counts)
                first = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = block.offsets[text] + first
                whole = range_hashes(prefix, at, at + length).view(np.int64)
                of_text = [batch.column(k).take(pa.array(text + block.first)) for k in range(3)]
                yield pa.RecordBatch.from_arrays([*of_text, pa.array(first), pa.array(whole)], names)

    names = ["shard_key", "text_key", "copies", "first", "string_key"]
    strings = stored(shards.mapInArrow(run, ", ".join(f"{n} long" for n in names)), "crowded-strings")
    again = strings.groupBy("string_key").agg(F.sum("copies").alias("n")).where("n > 1").select("string_key")
    before = F.row_number().over(Window.partitionBy("shard_key", "text_key").orderBy("first"))
    found = strings.join(again, "string_key").withColumn("run", F.col("first") - before)
    return found.groupBy("shard_key", "text_key", "run").agg(F.min("first").alias("first"), F.max("first").alias("last")).drop("run")


def cut_spans(docs: DataFrame, words: bool) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``spans``) without the bytes of their spans, each a start and an end.
    With ``words`` these count words, and the white space after a word goes with it."""
    names = ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2).to_pylist()
            kept, numbers = [], []
            for block in blocks(batch.column(1)):
                found = passage_words(block) if words else None
                for i in range(len(block)):
                    data, own = block.data[block.offsets[i] : block.offsets[i + 1]], spans[block.first + i]
                    if not own:
                        kept.append(data.tobytes())
                        numbers.append((len(data), 0, 0))
                        continue
                    depth = np.zeros(len(data) + 1, np.int64)
                    edges = np.array([(s["from"], s["to"]) for s in own])
                    if words:
                        places = np.r_[found.start[found.bounds[i] : found.bounds[i + 1]], block.offsets[i + 1]]
                        edges = (places - block.offsets[i])[edges]
                    np.add.at(depth, edges[:, 0], 1)
                    np.add.at(depth, edges[:, 1], -1)
                    gone = np.cumsum(depth[:-1]) > 0
                    kept.append(data[~gone].tobytes())
                    numbers.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
            counts = np.array(numbers, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), *map(pa.array, counts.T)], names)

    return docs.mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def remove_repeated_spans(docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES, words: bool = False) -> DataFrame:
    """Texts without any byte of a ``length``-byte string that starts twice or more in the corpus.

    Matches may overlap or lie in one document, but never cross documents;
    they are judged on the texts as given. Returns ``doc_id``, ``kept`` (the
    remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of
    removed bytes). NULL counts as empty; shorter texts are kept whole; rows
    that repeat a ``doc_id`` must not differ, and their text counts as often
    as they occur; an empty table gives an empty result. Hashes with more than
    ``shard_bytes`` of different segments are solved without a suffix array.
    With ``words``, ``length`` counts words; white space between them may differ.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(segment_table(docs, length, words), "segments")
    repeated = found.groupBy("shard_key").agg(F.sum("held").alias("n")).where("n > 1").select("shard_key")
    members = stored(found.drop("held").join(repeated, "shard_key"), "repeated-segments")
    classes = members.groupBy("shard_key", "text_key").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "n_starts")).alias("at"))
    classes = stored(classes.select("shard_key", "text_key", "copies", "at.*"), "distinct-segments")
    step = 8 if words else 1
    size = F.sum(F.col("n_starts") + length - 1) * step
    different = classes.groupBy("shard_key").agg((F.count("*") > 1).alias("differ"), (size > shard_bytes).alias("crowded"))
    classes = classes.join(different, "shard_key").withColumn("alone", ~F.col("differ") & (F.col("copies") > 1))
    alone = classes.where("alone").select("shard_key", "text_key", F.lit(0).alias("first"), (F.col("n_starts") - 1).alias("last"))
    mixed = classes.where("not alone")
    data = F.col("data") if words else F.encode("text", "UTF-8")
    place = data.substr(F.col("start").cast("int") * step + 1, (F.col("n_starts") + length - 1) * step)

    def with_bytes(some: DataFrame) -> DataFrame:
        texts = docs.join(some.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        return (encoded(texts) if words else texts).join(some, "doc_id").select("shard_key", "text_key", "copies", place.alias("bytes"))

    runs = repeated_starts(with_bytes(mixed.where("not crowded")), length, words).unionByName(alone)
    crowd = mixed.where("crowded")
    if not crowd.isEmpty():
        runs = runs.unionByName(repeated_in_crowd(with_bytes(crowd), length, words))
    runs = stored(runs, "repeated-starts")
    spans = members.join(runs, ["shard_key", "text_key"]).select(
        "doc_id", (F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.col("last") + length).alias("to")
    )
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    return cut_spans(docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans"), words)
