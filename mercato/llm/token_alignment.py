"""Which tokens of one tokenizer stand for which of another, counted over a whole corpus.

Both tokenizers split the same bytes, so two tokens are linked where their
bytes overlap. Tasks align their documents and spill the links of a few
million tokens at a time: radix-partitioned by the second token, sorted by
(second, first) token and compressed, one run for each partition. A heap then
merges the runs of a partition and counts each pair. As the pairs of a second
token come together, its most frequent partner is known as soon as they are
merged. At last the runs are read once more, next to the counts of their
partition, to sum up what each document's links count.

Scale: runs hold each pair once with all its documents, so a pair that every
document has costs one entry in each run. The counts of a partition are bounded by
the two vocabularies, not by the corpus; they are merged in steps if there are
many runs, and repeated for parts of a partition whose runs are large. A run
and one partition's counts are all that a task holds.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.llm.texts import blocks, prefix_hashes, range_hashes

RADIX = 64
MERGE_BYTES = 64 << 20


def pack(values: np.ndarray) -> bytes:
    """Integers as a zstd-compressed run: all their lowest bytes first, so that small ones take little room."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, count: int, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(dtype).ravel() if count else np.empty(0, dtype)


def byte_level_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable bytes are themselves, the others
    follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Vocabularies:
    """Two tokenizers, the bytes of their tokens, and numbers for pairs of tokens in the order of the second's."""

    def __init__(self, byte_level_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_file(byte_level_path)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=pieces_path)
        letters = byte_level_letters()
        entries = sorted((i, token) for token, i in self.first.get_vocab().items())
        self.first_bytes = [b""] * (entries[-1][0] + 1)
        for i, token in entries:
            self.first_bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
        self.sizes = [np.array([len(b) for b in table]) for table in (self.first_bytes, self.second_bytes)]
        #: Second tokens in one radix partition; a partition takes every RADIX-th.
        self.in_radix = -(-len(pieces) // RADIX)

    def pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return ((second % RADIX * self.in_radix + second // RADIX) * len(self.first_bytes) + first).astype(np.uint32)


@dataclass
class Aligned:
    """Aligned segments: ``links`` of segment ``i`` are ``start[i]`` to ``start[i + 1]``."""

    links: np.ndarray
    start: np.ndarray
    counts: np.ndarray
    groups: list[str | None]


def align(vocabularies: Vocabularies, segments: list[bytes]) -> Aligned:
    """Tokens, links and groups of texts that start with a space; those that a tokenizer changes have none, and no groups text."""
    texts = [s.decode("utf-8", "replace") for s in segments]
    first = [e.ids for e in vocabularies.first.encode_batch_fast(texts, add_special_tokens=False)]
    second = vocabularies.second.encode([t[1:] for t in texts], num_threads=1)
    second = [ids if len(t) > 1 else [vocabularies.second.piece_to_id("▁")] for t, ids in zip(texts, second, strict=True)]  # it puts no space before nothing
    tables = vocabularies.first_bytes, vocabularies.second_bytes
    if any(b"".join(t[i] for i in chain.from_iterable(ids)) != b"".join(segments) for t, ids in zip(tables, (first, second), strict=True)):
        same = [all(b"".join(t[i] for i in ids) == s for t, ids in zip(tables, both, strict=True)) for s, *both in zip(segments, first, second, strict=True)]
        if not all(same):
            first, second = ([ids if ok else [] for ids, ok in zip(x, same, strict=True)] for x in (first, second))
            segments = [s if ok else b"" for s, ok in zip(segments, same, strict=True)]
    else:
        same = [True] * len(segments)
    n_first, n_second = (np.array([len(ids) for ids in x], np.int64) for x in (first, second))
    first, second = (np.fromiter(chain.from_iterable(x), np.int64, n) for x, n in ((first, n_first.sum()), (second, n_second.sum())))
    ends_first, ends_second = (np.cumsum(size[ids]) for size, ids in zip(vocabularies.sizes, (first, second), strict=True))
    # Each stretch between two ends lies in one token of each, and each overlapping pair has one stretch.
    ends = np.union1d(ends_first, ends_second)
    a, b = np.searchsorted(ends_first, ends), np.searchsorted(ends_second, ends)
    cuts = np.flatnonzero((ends_first[a] == ends) & (ends_second[b] == ends)) if len(ends) else np.empty(0, np.int64)
    start = np.r_[0, np.searchsorted(ends, np.cumsum([len(s) for s in segments]), "right")]
    in_segment = np.searchsorted(cuts, start)
    names_first, names_second = first.astype(str).tolist(), second.astype(str).tolist()
    groups, i, j = [], 0, 0
    for next_i, next_j in zip((a[cuts] + 1).tolist(), (b[cuts] + 1).tolist(), strict=True):
        groups.append(f"{','.join(names_first[i:next_i])}|{','.join(names_second[j:next_j])}")
        i, j = next_i, next_j
    bounds = in_segment.tolist()
    texts = [";".join(groups[s:e]) if ok else None for s, e, ok in zip(bounds, bounds[1:], same, strict=False)]
    return Aligned(vocabularies.pairs(first[a], second[b]), start, np.column_stack([n_first, n_second, np.diff(in_segment)]), texts)


class Aligner:
    """Aligns texts segment by segment and keeps the segments it has seen, up to ``max_segments``.

    A segment starts at a space after a character that is no white space; neither tokenizer joins text across it.
    """

    def __init__(self, byte_level_path: str, pieces_path: str, max_segments: int = 400_000):
        self.vocabularies = Vocabularies(byte_level_path, pieces_path)
        self.max_segments = max_segments
        self.forget()

    def forget(self) -> None:
        self.known, self.slot = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.links, self.start = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.counts, self.groups = np.empty((0, 3), np.int64), []

    def learn(self, hashes: np.ndarray, segments: list[bytes]) -> None:
        new = align(self.vocabularies, segments)
        slots = len(self.groups) + np.arange(len(segments))
        at = np.searchsorted(self.known, hashes)
        self.known, self.slot = np.insert(self.known, at, hashes), np.insert(self.slot, at, slots)
        self.links, self.start = np.r_[self.links, new.links], np.r_[self.start, self.start[-1] + new.start[1:]]
        self.counts = np.concatenate([self.counts, new.counts])
        self.groups += new.groups

    def texts(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, str]]:
        """Row number, token and group counts, links and groups of every text; nothing for empty and changed ones."""
        for block in blocks(column):
            rows = np.flatnonzero(np.diff(block.offsets))
            data = np.insert(block.data, block.offsets[rows], 32)
            bounds = np.r_[0, np.cumsum(np.diff(block.offsets)[rows] + 1)]
            before, lead = np.r_[np.uint8(0), data[:-1]], np.r_[np.zeros(2, np.uint8), data[:-2]][: len(data)]
            # After a printable ASCII character, or one of two bytes from U+00C0 on.
            solid = ((before > 32) & (before < 127)) | ((before >= 128) & (lead >= 0xC3) & (lead < 0xE0))
            starts = (data == 32) & solid
            starts[bounds[:-1]] = True
            start = np.flatnonzero(starts)
            end = np.r_[start[1:], len(data)][: len(start)]
            hashes = range_hashes(prefix_hashes(data), start, end)
            distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) > self.max_segments:
                self.forget()
            new = ~np.isin(distinct, self.known, assume_unique=True)
            if new.any():
                raw = data.tobytes()
                self.learn(distinct[new], [raw[start[k] : end[k]] for k in sample[new]])
            slots = self.slot[np.searchsorted(self.known, distinct)][which]
            of_text = np.searchsorted(start, bounds)
            found = dict(zip(rows.tolist(), zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True), strict=True))
            for i in range(len(block)):
                mine = slots[slice(*found.get(i, (0, 0)))]
                groups = [self.groups[k] for k in mine.tolist()]
                if None in groups or not groups:
                    yield block.first + i, np.zeros(3, np.int64), np.empty(0, np.uint32), ""
                    continue
                size = self.start[mine + 1] - self.start[mine]
                place = np.repeat(self.start[mine] - (np.cumsum(size) - size), size) + np.arange(size.sum())
                yield block.first + i, self.counts[mine].sum(0), self.links[place], ";".join(groups)


@lru_cache(maxsize=1)
def aligner(byte_level_path: str, pieces_path: str) -> Aligner:
    """One for each Python worker, so that its tasks share the segments it knows."""
    return Aligner(byte_level_path, pieces_path)


SPILLED = (
    "chunk long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "radix int, docs int, n_pairs int, n_records int, pairs binary, totals binary, fanout binary, owners binary, times binary"
)
COLUMNS = {c.split()[0]: {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in SPILLED.split(", ")}


def _batch(**columns) -> pa.RecordBatch:
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[c], t) if c in columns else pa.nulls(rows, t) for c, t in COLUMNS.items()], list(COLUMNS))


def runs_of(links: list[np.ndarray], per_radix: int) -> dict[str, list]:
    """The links of a chunk of documents as one sorted run for each radix partition."""
    owner = np.repeat(np.arange(len(links), dtype=np.uint64), [len(x) for x in links])
    records, times = np.unique(np.concatenate(links).astype(np.uint64) << np.uint64(32) | owner, return_counts=True)
    pairs, owners = (records >> np.uint64(32)).astype(np.uint32), records.astype(np.uint32)
    bounds = np.searchsorted(pairs, np.arange(RADIX + 1, dtype=np.uint64) * np.uint64(per_radix))
    names = ("radix", "docs", "n_pairs", "n_records", "pairs", "totals", "fanout", "owners", "times")
    runs: dict[str, list] = {name: [] for name in names}
    for radix, (s, e) in enumerate(zip(bounds, bounds[1:], strict=False)):
        if s < e:
            first = np.flatnonzero(np.r_[True, np.diff(pairs[s:e]) > 0])
            distinct, fanout = pairs[s:e][first], np.diff(np.r_[first, e - s]).astype(np.uint32)
            totals = np.add.reduceat(times[s:e], first).astype(np.int64)
            packed = (distinct, totals, fanout, owners[s:e], times[s:e].astype(np.uint32))
            for name, value in zip(names, (radix, len(links), len(distinct), int(e - s), *map(pack, packed)), strict=True):
                runs[name].append(value)
    return runs


def spilled_runs(docs: DataFrame, byte_level_path: str, pieces_path: str, run_links: int) -> DataFrame:
    """One row for each document, and one for each run of its links with those of the documents around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_level_path, pieces_path)
        per_radix = tool.vocabularies.in_radix * len(tool.vocabularies.first_bytes)
        chunk, links, size = TaskContext.get().partitionId() << 33, [], 0
        for batch in batches:
            rows = []
            for row, counts, found, groups in tool.texts(batch.column(1)):
                rows.append((chunk, len(links), row, *counts.tolist(), len(found), hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
                links.append(found)
                size += len(found)
                if size >= run_links:
                    yield _batch(**(found := runs_of(links, per_radix)), chunk=[chunk] * len(found["radix"]))
                    chunk, links, size = chunk + 1, [], 0
            if rows:
                columns = dict(zip(("chunk", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), zip(*rows, strict=True), strict=True))
                columns["doc_id"] = batch.column(0).take(pa.array(columns["doc_id"]))
                yield _batch(**columns)
        if size:
            yield _batch(**(found := runs_of(links, per_radix)), chunk=[chunk] * len(found["radix"]))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SPILLED)


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], first_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted pairs, their summed totals, and whether no pair of the same second token has more."""
    heap, parts = [], []

    def push(k: int, at: int) -> None:
        pairs = runs[k][0]
        if at < len(pairs):
            second = int(pairs[at]) // first_tokens
            heapq.heappush(heap, (second, k, at, int(np.searchsorted(pairs, (second + 1) * first_tokens))))

    for k in range(len(runs)):
        push(k, 0)
    while heap:
        second, here = heap[0][0], []
        while heap and heap[0][0] == second:
            _, k, start, end = heapq.heappop(heap)
            here.append((runs[k][0][start:end], runs[k][1][start:end]))
            push(k, end)
        pairs, totals = here[0]
        if len(here) > 1:
            pairs, place = np.unique(np.concatenate([p for p, _ in here]), return_inverse=True)
            totals = np.zeros(len(pairs), np.int64)
            np.add.at(totals, place, np.concatenate([t for _, t in here]))
        parts.append((pairs, totals, totals == totals.max()))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


COUNTS = "radix int, n_pairs int, pairs binary, totals binary, best binary"


def pair_counts(runs: DataFrame, first_tokens: int) -> DataFrame:
    """The counts of all pairs: one row for each radix partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> tuple:
            return merge_runs([(unpack(p, n, np.uint32), unpack(t, n, np.int64)) for n, p, t in waiting], first_tokens)

        def finished() -> pa.RecordBatch:
            pairs, totals, best = merged()
            values = radix, len(pairs), pack(pairs), pack(totals), pack(best.astype(np.uint8))
            return pa.RecordBatch.from_arrays([pa.array([v], COLUMNS.get(c, pa.binary())) for c, v in zip(names, values, strict=True)], names)

        names = [c.split()[0] for c in COUNTS.split(", ")]
        radix, waiting, size, settled = None, [], 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["radix"] != radix and waiting:
                    yield finished()
                    waiting, size, settled = [], 0, 0
                radix = row["radix"]
                waiting.append((row["n_pairs"], row["pairs"], row["totals"]))
                size += len(row["pairs"]) + len(row["totals"])
                if size > MERGE_BYTES + 2 * settled:
                    pairs, totals, _ = merged()
                    waiting = [(len(pairs), pack(pairs), pack(totals))]
                    size = settled = sum(map(len, waiting[0][1:]))
        if waiting:
            yield finished()

    columns = ["radix", "n_pairs", "pairs", "totals"]
    size = runs.agg(F.sum(F.octet_length("pairs") + F.octet_length("totals"))).first()[0] or 0
    parts = int(size // (RADIX * MERGE_BYTES))
    if parts:  # many runs: several tasks merge a share of each partition first
        runs = stored(runs.repartition(RADIX * parts, "radix", F.xxhash64("chunk") % parts).sortWithinPartitions("radix").select(columns).mapInArrow(run, COUNTS), "merged-runs")
    return stored(runs.select(columns).repartition(RADIX, "radix").sortWithinPartitions("radix").mapInArrow(run, COUNTS), "pair-counts")


def contributions(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """``chunk``, ``place``, ``n_best`` and ``count_sum`` of each document with links."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            for row in batch.to_pylist():
                n = row["n_pairs"]
                pairs, totals = unpack(row["pairs"], n, np.uint32), unpack(row["totals"], n, np.int64)
                if row["chunk"] is None:  # comes before the runs of its partition
                    table = pairs, totals, unpack(row["best"], n, np.uint8)
                    continue
                at = np.searchsorted(table[0], pairs)
                fanout, owners, times = (unpack(row[c], k, np.uint32) for c, k in (("fanout", n), ("owners", row["n_records"]), ("times", row["n_records"])))
                best = np.bincount(owners, np.repeat(table[2][at], fanout) * times.astype(np.float64), row["docs"]).astype(np.int64)
                # In two halves, so that floating-point sums are exact.
                count = np.repeat(table[1][at], fanout)
                low, high = (np.bincount(owners, half * times.astype(np.float64), row["docs"]).astype(np.int64) for half in (count & 0xFFFFFF, count >> 24))
                values = [row["chunk"]], [row["docs"]], [pack(best)], [pack(low + (high << 24))]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["chunk", "docs", "best", "count"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, best, count = None, None, None

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(best), chunk)), pa.array(np.arange(len(best), dtype=np.int32)), pa.array(best), pa.array(count)], ["chunk", "place", "n_best", "count_sum"])

        for batch in batches:
            for row in batch.to_pylist():
                more = [unpack(row[c], row["docs"], np.int64) for c in ("best", "count")]
                if row["chunk"] == chunk:
                    best, count = best + more[0], count + more[1]
                    continue
                if chunk is not None:
                    yield finished()
                chunk, (best, count) = row["chunk"], more
        if chunk is not None:
            yield finished()

    size = runs.agg(F.sum(F.octet_length("owners") + F.octet_length("times"))).first()[0] or 0
    parts = int(size // (RADIX * MERGE_BYTES)) + 1
    repeated = counts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = runs.withColumn("part", F.pmod(F.xxhash64("chunk"), F.lit(parts)).cast("int")).unionByName(repeated, allowMissingColumns=True)
    dealt = dealt.repartition(RADIX * parts, "radix", "part").sortWithinPartitions("radix", "part", F.col("chunk").asc_nulls_first())
    found = dealt.mapInArrow(look_up, "chunk long, docs int, best binary, count binary")
    return found.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(add_up, "chunk long, place int, n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str, run_links: int = 4_000_000) -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers match in ``docs`` (``doc_id``, ``text``), and the counts of all token pairs.

    ``byte_level_path`` names a byte-level tokenizer file (A), ``pieces_path``
    a piece model that puts a space before a text (B); A gets the text with that space.

    The first result has for each row ``doc_id``, the numbers of tokens
    ``n_a`` and ``n_b``, ``n_groups`` (stretches between places where a token
    of both ends), ``n_links`` (pairs of tokens that share bytes), ``n_best``
    (links to the most frequent A token of their B token, ties included),
    ``count_sum`` (how often each link's pair is linked in the corpus, summed)
    and ``groups_sha256``. Texts that are NULL, empty or changed by a tokenizer
    have zeros and an empty checksum. Repeated rows each count. The second
    holds packed counts for :func:`pair_table`. An empty table gives empty results.
    """
    spilled = stored(spilled_runs(docs, byte_level_path, pieces_path, run_links), "token-runs")
    runs = spilled.where("radix IS NOT NULL").select("chunk", "radix", "docs", "n_pairs", "n_records", "pairs", "totals", "fanout", "owners", "times")
    counts = pair_counts(runs, len(Vocabularies(byte_level_path, pieces_path).first_bytes))
    rows = spilled.where("radix IS NULL").select("chunk", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    found = rows.join(contributions(runs, counts), ["chunk", "place"], "left").fillna(0, ["n_best", "count_sum"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"), counts


def pair_table(counts: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """``a``, ``b``, ``links`` and ``best`` of every pair of tokens, from the second result of :func:`align_tokenizers`."""
    vocabularies = Vocabularies(byte_level_path, pieces_path)
    first_tokens, in_radix = len(vocabularies.first_bytes), vocabularies.in_radix

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, totals, best = (unpack(row[c], row["n_pairs"], t) for c, t in (("pairs", np.uint32), ("totals", np.int64), ("best", np.uint8)))
                second, first = np.divmod(pairs.astype(np.int64), first_tokens)
                second = second % in_radix * RADIX + second // in_radix
                yield pa.RecordBatch.from_arrays([pa.array(first.astype(np.int32)), pa.array(second.astype(np.int32)), pa.array(totals), pa.array(best == 1)], ["a", "b", "links", "best"])

    return counts.mapInArrow(run, "a int, b int, links long, best boolean")
