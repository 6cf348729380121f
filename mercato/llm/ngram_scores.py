"""Stupid-backoff language-model scores of documents, from counts over the whole corpus.

A word after another scores the share of the pair among all occurrences of
the first; a pair that no other document has falls back to a fraction of the
word's own share. Pairs are partitioned by hash; where all occurrences of a pair
meet, they are counted and scored, and the scores are summed by document.

Scale: every word and pair is counted. Pairs are shuffled once, in compressed
runs: a task sorts the pairs of a few thousand documents and packs those of each
partition, each pair once with its documents. There are enough partitions that one
fits a task. Only common words, those that make up at
least ``common_share`` of all words, also go to every task with their counts;
there are at most ``1 / common_share`` of them however large the corpus is. They
make most pairs short and spare them a join, and don't change the scores:
other words' counts are joined. Very frequent pairs would all meet in one task.
A sample of documents tells which may be frequent; the first pass counts
these in all documents, so that they need no shuffle. Any that the sample
misses are counted like all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.llm.texts import LOWER, Words, blocks, find_words, mix, prefix_hashes, range_hashes
from mercato.llm.token_alignment import pack, unpack

NO_ID = -(2**63)


def lower_case_words(column: pa.Array) -> Iterator[tuple[int, Words, np.ndarray]]:
    """For each block its first row, its words and their hashes, all negative; A to Z count as lower case."""
    for block in blocks(column):
        words = find_words(block)
        hashes = range_hashes(prefix_hashes(LOWER[block.data]), words.start, words.end)
        yield block.first, words, hashes.view(np.int64) | np.iinfo(np.int64).min


def neighbours(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each pair of neighbouring words, and the place of its first word."""
    text = np.repeat(np.arange(len(words.bounds) - 1), words.counts)
    inside = np.flatnonzero(text[1:] == text[:-1])
    return text[inside], inside


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before * np.int64(0x2545F4914F6CDD1D) ^ word) | np.iinfo(np.int64).min


def frequent_pairs(docs: DataFrame, sampled: int = 2000, share: float = 1e-4) -> np.ndarray:
    """Hashes of the pairs that make up at least ``share`` of all pairs in about ``sampled`` documents, sorted."""
    rows = docs.count()
    some = docs.where((F.xxhash64("doc_id") / 2.0**64 + 0.5) * rows < sampled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, hashes in lower_case_words(batch.column(0)):
                at = neighbours(words, hashes)[1]
                pair, n = np.unique(pair_hashes(hashes[at], hashes[at + 1]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"])

    counts = stored(some.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "sampled-pairs")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return np.sort(counts.where(F.col("n") >= max(2, total * share)).toPandas()["pair"].to_numpy(np.int64))


def places_in(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``values`` stand in the sorted ``known``, and whether they do."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def word_counts(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``word`` (a hash) and ``word_n`` over all texts, and the same for the ``frequent`` pairs, marked by ``is_pair``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, hashes in lower_case_words(batch.column(0)):
                word, n = np.unique(hashes, return_counts=True)
                at = neighbours(words, hashes)[1]
                place, known = places_in(frequent, pair_hashes(hashes[at], hashes[at + 1]))
                times = np.bincount(place[known], minlength=len(frequent))
                here = np.flatnonzero(times)
                columns = np.r_[word, frequent[here]], np.r_[n, times[here]], np.r_[np.zeros(len(word), bool), np.ones(len(here), bool)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["word", "n", "is_pair"])

    counts = docs.select("text").mapInArrow(run, "word long, n long, is_pair boolean")
    return counts.groupBy("is_pair", "word").agg(F.sum("n").alias("word_n"))


@dataclass
class CommonWords:
    """Word number ``i`` has hash ``words[i]`` and stands ``counts[i]`` times in the corpus."""

    words: np.ndarray
    counts: np.ndarray

    def short(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of common words; other hashes as they are."""
        at, known = places_in(self.words, hashes)
        return np.where(known, at, hashes)


def common_words(counts: DataFrame, least: float) -> CommonWords:
    rows = counts.where(F.col("word_n") >= least).toPandas()
    words, n = rows["word"].to_numpy(np.int64), rows["word_n"].to_numpy(np.int64)
    order = np.argsort(words)
    return CommonWords(words[order], n[order])


@dataclass
class Pairs:
    """Pairs of neighbouring words, each once for every document: ``n`` times in ``doc``.

    A ``pair`` of common words is given by number. Others are given by hash, which is negative, with their words in ``before`` and
    ``word``: common ones by number, others by hash. ``everywhere`` is the pair's count in the corpus, 0 if not known yet.
    """

    doc: np.ndarray
    pair: np.ndarray
    n: np.ndarray
    before: np.ndarray
    word: np.ndarray
    everywhere: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Pairs:
        return Pairs(*(column[rows] for column in vars(self).values()))


def document_pairs(docs: np.ndarray, words: Words, hashes: np.ndarray, common: CommonWords, frequent: CommonWords) -> Pairs:
    """The pairs of a block whose texts have the ids ``docs``."""
    distinct, place = np.unique(hashes, return_inverse=True)
    text, at = neighbours(words, hashes)
    # A block is small or a single text, so a text and two of its words fit one integer.
    size = max(1, len(distinct))
    rows, n = np.unique((text * size + place[at]) * size + place[at + 1], return_counts=True)
    rows, after = np.divmod(rows, size)
    text, before = np.divmod(rows, size)
    pair = pair_hashes(distinct[before], distinct[after])
    everywhere = np.zeros(len(n), np.int64)
    found, known = places_in(frequent.words, pair)
    everywhere[known] = frequent.counts[found[known]]
    names = common.short(distinct)
    before, after = names[before], names[after]
    pair = np.where((before >= 0) & (after >= 0), before * len(common.words) + after, pair)
    return Pairs(docs[text], pair, n, before, after, everywhere)


RUNS = "part int, n_pairs int, n_hashed int, n_records int, pairs binary, fanout binary, before binary, word binary, everywhere binary, docs binary, times binary"


def packed_runs(pairs: Pairs, parts: int) -> pa.RecordBatch:
    """One row for each partition: its pairs in order, each once, with their documents."""
    part = (mix(pairs.pair.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
    # Frequent pairs are counted already and may stay apart.
    part = np.where(pairs.everywhere > 0, pairs.doc % parts, part).astype(np.int32)
    pairs = pairs[order := np.lexsort((pairs.pair, part))]
    part = part[order]
    rows = []
    for start, end in zip(edges := np.flatnonzero(np.r_[True, np.diff(part) != 0]), np.r_[edges[1:], len(part)], strict=True):
        run = pairs[slice(start, end)]
        first = np.flatnonzero(np.r_[True, np.diff(run.pair) != 0])
        one = run[first]
        hashed = int(np.searchsorted(one.pair, 0))
        steps = np.diff(one.pair.view(np.uint64), prepend=np.uint64(0))
        fanout, times = np.diff(np.r_[first, end - start]).astype(np.uint32), run.n.astype(np.uint32)
        packed = map(pack, (steps, fanout, one.before[:hashed], one.word[:hashed], one.everywhere, run.doc, times))
        rows.append((int(part[start]), len(first), hashed, len(run.n), *packed))
    names = [c.split()[0] for c in RUNS.split(", ")]
    types = [pa.int32()] * 4 + [pa.binary()] * 7
    return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def pair_runs(docs: DataFrame, common: CommonWords, frequent: CommonWords, parts: int, run_pairs: int = 1_000_000) -> DataFrame:
    """The pairs of all documents (``doc_id``, ``text``), packed about ``run_pairs`` at a time."""

    def packed(waiting: list[Pairs]) -> pa.RecordBatch:
        return packed_runs(Pairs(*map(np.concatenate, zip(*(vars(p).values() for p in waiting), strict=True))), parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, words, hashes in lower_case_words(batch.column(1)):
                pairs = document_pairs(ids[first : first + len(words.counts)], words, hashes, common, frequent)
                if len(pairs.n):
                    waiting.append(pairs)
                    size += len(pairs.n)
                if size >= run_pairs:
                    yield packed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield packed(waiting)

    return docs.mapInArrow(run, RUNS)


def unpacked(row: dict, many: int) -> tuple[Pairs, np.ndarray]:
    """The pairs of a run, each once, with ``n`` over all its documents; and how many documents each has."""
    n, hashed = row["n_pairs"], row["n_hashed"]
    pair = np.cumsum(unpack(row["pairs"], n, np.uint64), dtype=np.uint64).view(np.int64)
    fanout = unpack(row["fanout"], n, np.uint32).astype(np.int64)
    times = np.add.reduceat(unpack(row["times"], row["n_records"], np.uint32).astype(np.int64), np.cumsum(fanout) - fanout)
    before, word = (np.r_[unpack(row[c], hashed, np.int64), number] for c, number in zip(("before", "word"), np.divmod(pair[hashed:], many), strict=True))
    return Pairs(np.empty(0, np.int64), pair, times, before, word, unpack(row["everywhere"], n, np.int64)), fanout


def score_parts(runs: DataFrame, common: CommonWords, total: int, backoff: float) -> DataFrame:
    """Sums by document, and the words whose counts are still to join: ``times`` their logarithm."""
    names = ["doc_id", "word", "n_pairs", "n_backed_off", "score", "times"]
    many = max(1, len(common.words))

    def scored(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        """All runs of one partition: count its pairs, then score them run by run."""
        pairs, n = zip(*((p.pair[new], p.n[new]) for p in (unpacked(row, many)[0] for row in rows) for new in [p.everywhere == 0]), strict=True)
        distinct, place = np.unique(np.concatenate(pairs), return_inverse=True)
        counts = np.bincount(place, np.concatenate(n), len(distinct)).astype(np.int64)
        del pairs, n, place
        for row in rows:
            one, fanout = unpacked(row, many)
            at, counted = places_in(distinct, one.pair)
            everywhere = one.everywhere.copy()
            new = counted & (everywhere == 0)
            everywhere[new] = counts[at[new]]
            doc, n = unpack(row["docs"], row["n_records"], np.int64), unpack(row["times"], row["n_records"], np.uint32).astype(np.int64)
            elsewhere = np.repeat(everywhere, fanout) - n
            seen = elsewhere > 0
            word = np.where(seen, np.repeat(one.before, fanout), np.repeat(one.word, fanout))
            known = word >= 0
            word_n = np.ones(len(word), np.int64)
            word_n[known] = common.counts[word[known]]
            times = np.where(seen, -n, n)
            score = n * np.log(np.where(seen, elsewhere, backoff / total)) + times * np.log(word_n)
            ids, of = np.unique(doc, return_inverse=True)
            sums = [np.bincount(of, v, len(ids)) for v in (n, np.where(seen, 0, n), score)]
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(ids), none, *(pa.array(v.astype(np.int64)) for v in sums[:2]), pa.array(sums[2]), none], names)
            rest = np.flatnonzero(~known)
            zero = pa.array(np.zeros(len(rest), np.int64))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (doc[rest], word[rest])), zero, zero, zero.cast(pa.float64()), pa.array(times[rest])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if rows and row["part"] != rows[0]["part"]:
                    yield from scored(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield from scored(rows)

    return runs.mapInArrow(run, "doc_id long, word long, n_pairs long, n_backed_off long, score double, times long")


def score_documents(docs: DataFrame, common_share: float = 2e-7, backoff: float = 0.4, part_words: int = 8_000_000) -> DataFrame:
    """How well each document's words follow from the rest of the corpus.

    Returns ``doc_id``, ``n_pairs`` (neighbouring words), ``n_backed_off``
    (those in no other document) and ``score``, the mean natural logarithm of
    the stupid-backoff scores. Texts of fewer than two words have no pairs and
    a NULL score; rows that repeat a ``doc_id`` are one document; an empty
    table gives an empty result. A partition of pairs stands for about ``part_words`` words of text.
    """
    counted = stored(word_counts(docs, frequent_pairs(docs)), "word-counts")
    words = counted.where("not is_pair").select("word", "word_n")
    total = words.agg(F.coalesce(F.sum("word_n"), F.lit(1))).first()[0]
    common, frequent = common_words(words, total * common_share), common_words(counted.where("is_pair"), 0)
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // part_words))
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    runs = pair_runs(ids, common, frequent, parts).repartition(parts, "part").sortWithinPartitions("part")

    sums = ("n_pairs", "n_backed_off", "score")
    scores = score_parts(runs, common, total, backoff)
    scores = stored(scores.groupBy("doc_id", "word").agg(*(F.sum(c).alias(c) for c in (*sums, "times"))), "score-parts")
    joined = scores.where("word IS NOT NULL").join(words, "word").withColumn("score", F.col("times") * F.log("word_n"))
    every = ids.select("doc_id", F.lit(0).cast("long").alias("n_pairs"), F.lit(0).cast("long").alias("n_backed_off"), F.lit(0.0).alias("score"))
    found = every.unionByName(scores.where("word IS NULL").select("doc_id", *sums)).unionByName(joined.select("doc_id", *sums))
    found = found.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in sums))
    return found.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_pairs", "n_backed_off", F.when(F.col("n_pairs") > 0, F.col("score") / F.col("n_pairs")).alias("score"))
