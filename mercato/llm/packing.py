"""Packing tokenized documents into training sequences of a fixed length.

Each document's token ids, closed by an end id, are cut into full windows
first; the remaining ends are packed by best-fit decreasing: from the longest
to the shortest, each goes into the open window with the least room that
still holds it, found in a segment tree over the windows' remaining room.

Scale: every task packs the documents of its own partition in runs of a few
million ids, so nothing is shuffled and memory is bounded whatever the size
of a partition. Padding is at most about one window for each run.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.texts import LOWER, Block, Words, blocks, find_words, prefix_hashes, range_hashes

PIECES = "doc_id long, start long, length int, doc_tokens long, sequence_id long, offset int, padded_length int, ids binary"


class WordTokenizer:
    """Token ids of whole texts from a tokenizer file that lower-cases and never joins text across white space.

    Every distinct word is tokenized once and kept, up to ``max_words``
    words; texts are then put together from the words' ids. A ``.`` or ``,``
    right after an ASCII letter is a word of its own, as it is for the tokenizer.
    """

    #: Stands between words in one call; it is a token of its own. Words that contain it, or the start of a special
    #: token, are tokenized alone.
    MARK = "\x1e"
    ALONE = (MARK, "<|")

    def __init__(self, path: str, max_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        settings["normalizer"] = None
        self.for_normal_words = Tokenizer.from_str(json.dumps(settings))
        (self.mark_id,) = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        self.max_words = max_words
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_words(self, words: list[str], tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the number of ids of each word."""
        (found,) = tokenizer.encode_batch_fast([f" {self.MARK} ".join(words)], add_special_tokens=False)
        found = np.array(found.ids, np.uint32)
        marks = np.flatnonzero(found == self.mark_id)
        return np.delete(found, marks), np.diff(np.r_[-1, marks, len(found)]) - 1

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        groups: tuple[list[int], list[int], list[int]] = ([], [], [])
        texts = [w.decode("utf-8", "replace") for w in words]
        for k, text in enumerate(texts):
            normal = text == text.lower() and unicodedata.is_normalized("NFC", text) and len(text.split()) == 1
            groups[2 if any(x in text for x in self.ALONE) else 0 if normal else 1].append(k)
        ids, lengths, order = [self.ids], [], []
        for group, tokenizer, most in zip(groups, (self.for_normal_words, self.tokenizer, self.tokenizer), (2000, 2000, 1), strict=True):
            order += group
            for k in range(0, len(group), most):
                if most > 1:
                    part, n = self.encode_words([texts[i] for i in group[k : k + most]], tokenizer)
                else:
                    part = np.array(tokenizer.encode(texts[group[k]], add_special_tokens=False).ids, np.uint32)
                    n = np.array([len(part)])
                ids.append(part)
                lengths.append(n)
        length = np.concatenate(lengths)
        known = np.r_[self.known, hashes[order]]
        sort = np.argsort(known)
        self.first = np.r_[self.first, len(self.ids) + np.cumsum(length) - length][sort]
        self.known, self.length, self.ids = known[sort], np.r_[self.length, length][sort], np.concatenate(ids)

    def split(self, block: Block) -> tuple[Block, Words]:
        """The block's words in lower case, with a closing ``.`` or ``,`` apart."""
        if b"<|" not in block.data.tobytes():  # special tokens are only known in lower case
            block = Block(block.first, LOWER[block.data], block.offsets)
        words = find_words(block)
        last = block.data[words.end - 1]
        letter = block.data[np.maximum(words.end - 2, 0)]
        cut = ((last == 44) | (last == 46)) & (words.end - words.start > 1) & (letter >= 97) & (letter <= 122)
        start, end = np.repeat(words.start, 1 + cut), np.repeat(words.end, 1 + cut)
        second = np.flatnonzero(cut) + np.arange(1, cut.sum() + 1)
        start[second] = end[second] - 1
        end[second - 1] -= 1
        return block, Words(start, end, words.bounds + np.r_[0, np.cumsum(cut)][words.bounds])

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Row number and ids of every text; nulls count as empty."""
        for block in blocks(column):
            block, words = self.split(block)
            hashes = range_hashes(prefix_hashes(block.data), words.start, words.end)
            distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) > self.max_words:
                self.forget()
            at = np.searchsorted(self.known, distinct)
            new = np.ones(len(distinct), bool)
            inside = at < len(self.known)
            new[inside] = self.known[at[inside]] != distinct[inside]
            if new.any():
                data = block.data.tobytes()
                self.learn(distinct[new], [data[words.start[k] : words.end[k]] for k in sample[new]])
                at = np.searchsorted(self.known, distinct)
            at = at[which]
            length = self.length[at]
            ends = np.cumsum(length)
            steps = np.repeat(self.first[at] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
            ids, bounds = self.ids[steps], np.r_[0, ends][words.bounds]
            for i in range(len(block)):
                yield block.first + i, ids[bounds[i] : bounds[i + 1]]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that its tasks share the words it knows."""
    return WordTokenizer(path)


class Windows:
    """Open windows by remaining room, in a segment tree whose nodes count the windows below them."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, window: int, room: int) -> None:
        self.by_room[room].append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``need``, and that room."""
        node = self.leaves + need
        while not self.count[node]:
            while node & 1:  # a right child: what lies further right is beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each piece; no length may exceed ``size``."""
    windows, opened = Windows(size), 0
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        at, room = windows.take_tightest(need) or (opened, size)
        opened += at == opened
        window[k], offset[k] = at, size - room
        if room > need:
            windows.add(at, room - need)
    return window, offset


@dataclass
class Run:
    """Documents waiting to be packed together."""

    size: int
    doc_ids: list = field(default_factory=list)
    ids: list = field(default_factory=list)
    tokens: int = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.ids.append(ids)
        self.tokens += len(ids)

    def pack(self, first_sequence: int) -> tuple[pa.RecordBatch, int]:
        """The run's pieces by sequence, and the number of sequences."""
        total = np.array([len(x) for x in self.ids], np.int64)
        pieces = -(-total // self.size)
        doc = np.repeat(np.arange(len(total)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * self.size
        length = np.minimum(self.size, total[doc] - start)
        window, offset = best_fit_decreasing(length, self.size)
        used = np.bincount(window, length).astype(np.int64)
        padded = np.where(used & (used - 1), self.size, used)
        order = np.lexsort((offset, window))
        ids = [self.ids[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc[order], start[order], length[order], strict=True)]
        columns = [
            pa.array([self.doc_ids[d] for d in doc[order]], pa.int64()), pa.array(start[order]), pa.array(length[order], pa.int32()),
            pa.array(total[doc[order]]), pa.array(first_sequence + window[order]), pa.array(offset[order], pa.int32()),
            pa.array(padded[window[order]], pa.int32()), pa.array(ids, pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, PIECE_NAMES), len(used)


PIECE_NAMES = [x.split()[0] for x in PIECES.split(", ")]


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, run_tokens: int = 4_000_000) -> DataFrame:
    """Token ids of all ``docs`` (``doc_id``, ``text``) in sequences of at most ``size`` ids.

    Returns one row for each piece of a document: ``doc_id``, ``start`` (its
    document's ids before it), ``length``, ``doc_tokens`` (with the end id),
    ``sequence_id``, ``offset`` (its place there), ``padded_length`` (what the
    sequence is to be padded to: its own length if that is a power of two,
    else ``size``) and ``ids`` (little-endian unsigned 32-bit integers).

    ``tokenizer_path`` names a tokenizer file, readable on every executor,
    that lower-cases and never joins text across white space. NULL and empty texts are
    one end id; repeated rows are packed as documents of their own; an empty
    table gives no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        end = np.array([end_id], np.uint32)
        run = Run(size)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for row, ids in tokenizer.encode(batch.column(1)):
                run.add(doc_ids[row], np.concatenate([ids, end]))
                if run.tokens >= run_tokens:
                    packed, n = run.pack(sequence)
                    yield packed
                    sequence, run = sequence + n, Run(size)
        if run.tokens:
            yield run.pack(sequence)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id`` and ``ids``, padded with zeros to ``padded_length``. A sequence has at
    most as many pieces as ids, so each group is small."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(F.transform(in_order, lambda p: F.hex(p["ids"])), F.lit(""), lambda a, b: F.concat(a, b))
    rows = pieces.groupBy("sequence_id").agg(whole.alias("_hex"), F.first("padded_length").alias("_n"))
    return rows.select("sequence_id", F.unhex(F.expr("rpad(_hex, _n * 8, '0')")).alias("ids"))
