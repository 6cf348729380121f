"""Quality rules: plain counts, and how far a text's make-up lies from that of its language.

A text is described by two histograms: kinds of characters, and common
function words (with one bin for all other words). The reference of each
language is the sum of its documents' histograms. A document fails if its
Jensen-Shannon distance to the nearest reference is too large in either
histogram. Most words of any text are in the bin for other words, so that
distance stays small for a text without function words; such a text fails by
its share of them, if that is far below its language's and by more than chance
explains. Short texts are spared, since their histograms say little.

Scale: one pass over the texts writes a small row for each document; the
references are a sum with partial aggregation, one row for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.llm.texts import LOWER, Block, Words, blocks, find_words, mix, prefix_hashes, range_hashes, window_hashes

#: Frequent function words of some languages.
COMMON_WORDS = (
    "the of and to in a is that it for was on are as with be by this from at or an "
    "der die das und ist ein eine nicht den von mit sich auf für im dem zu "
    "le la les et des un une est dans que qui pour sur pas par avec du "
    "el los las y en por con para del se no una al su lo como"
).split()
#: Kinds of characters, by the bytes that start them; other bytes only continue a character.
KINDS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\v\f\r", b".,;:!?", b"'\"()-", b"#*$%&|<>",
    b"/\\_=+~^`@[]{}", bytes(range(0xC0, 0xE0)), bytes(range(0xE0, 0xF0)), bytes(range(0xF0, 0xF8)),
)
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", kinds array<long>, common array<long>"

_KIND_OF_BYTE = np.zeros((256, len(KINDS)))
for _k, _members in enumerate(KINDS):
    _KIND_OF_BYTE[list(_members), _k] = 1
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def repeated_window_words(hashes: np.ndarray, size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that the text has twice or more."""
    windows = window_hashes(hashes, size)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(windows) + size - 1, bool)
    found = np.r_[order[1:][same], order[:-1][same]]
    for k in range(size):
        again[found + k] = True
    return int(again.sum())


def repeated_lines(block: Block, words: Words, prefix: np.ndarray) -> np.ndarray:
    """For each text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.union1d(block.offsets[:-1], breaks + 1)
    start = start[start < len(block.data)]
    text = np.searchsorted(block.offsets, start, "right") - 1
    end = np.minimum(np.r_[start[1:], len(block.data)], block.offsets[text + 1])
    end = end - (block.data[end - 1] == 10) * (end > start)
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[filled], end[filled], text[filled]
    lines = mix(range_hashes(prefix, start, end) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first = np.unique(lines, return_index=True)
    return np.bincount(text, minlength=len(block)) - np.bincount(text[first], minlength=len(block))


def describe(column: pa.Array, common_words: list[str]) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: the counts named in ``COUNTS``, histogram of kinds, histogram of common words."""
    data = np.frombuffer("".join(common_words).encode(), np.uint8)
    sizes = np.array([len(w.encode()) for w in common_words])
    known = range_hashes(prefix_hashes(data), np.cumsum(sizes) - sizes, np.cumsum(sizes))
    order = np.argsort(known)
    for block in blocks(column):
        n = len(block)
        words, prefix = find_words(block), prefix_hashes(block.data)
        hashes = range_hashes(prefix, words.start, words.end)
        low = range_hashes(prefix_hashes(LOWER[block.data]), words.start, words.end)
        at = np.minimum(np.searchsorted(known[order], low), len(known) - 1)
        bins = np.where(known[order][at] == low, order[at], len(known))
        text = np.repeat(np.arange(n), words.counts)
        common = np.bincount(text * (len(known) + 1) + bins, minlength=n * (len(known) + 1)).reshape(n, -1)
        letters = np.r_[0, np.cumsum(_STARTS_CHARACTER[block.data])]
        chars = np.bincount(text, letters[words.end] - letters[words.start], n)
        bytes_of = np.stack([np.bincount(block.data[a:b], minlength=256) for a, b in zip(block.offsets, block.offsets[1:], strict=False)])
        again = [repeated_window_words(hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
        counts = np.stack([words.counts, chars, bytes_of @ _IS_SYMBOL, repeated_lines(block, words, prefix), again], 1)
        yield block, counts.astype(np.int64), (bytes_of @ _KIND_OF_BYTE).astype(np.int64), common


def describe_texts(docs: DataFrame) -> DataFrame:
    """A row of ``FEATURES`` for each document; all zero for NULL and empty texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, counts, kinds, common in describe(batch.column(2), COMMON_WORDS):
                part = batch.slice(block.first, len(block))
                lists = [pa.FixedSizeListArray.from_arrays(h.ravel(), h.shape[1]).cast(pa.list_(pa.int64())) for h in (kinds, common)]
                columns = [part.column(0), part.column(1), *map(pa.array, counts.T), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *COUNTS, "kinds", "common"])

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(run, FEATURES)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) between each row of counts ``p`` and each row of ``q``."""
    p = (p / np.maximum(p.sum(1, keepdims=True), 1))[:, None]
    q = (q / np.maximum(q.sum(1, keepdims=True), 1))[None]
    middle = (p + q) / 2

    def towards_middle(x: np.ndarray) -> np.ndarray:
        x, m = np.broadcast_arrays(x, middle)
        return np.sum(x * np.log2(np.divide(x, m, out=np.ones_like(m), where=x > 0)), axis=2)

    return np.sqrt(np.maximum(0, (towards_middle(p) + towards_middle(q)) / 2))


def lacks_common_words(here: np.ndarray, expected: np.ndarray, least: float) -> np.ndarray:
    """Whether the share of common words in each row of counts is under ``least`` of the ``expected`` share, and over
    three standard deviations of a text of that length below it."""
    total = np.maximum(here.sum(1), 1)
    share = 1 - here[:, -1] / total
    return (share < least * expected) & (share < expected - 3 * np.sqrt(expected * (1 - expected) / total))


def judge_quality(
    docs: DataFrame, min_words: int = 50, max_kinds_distance: float = 0.3, max_common_distance: float = 0.5, least_common_share: float = 0.3
) -> DataFrame:
    """Counts, distances and verdict for each document.

    Returns ``doc_id``, the counts of ``COUNTS`` (``word_chars``: characters
    in words, ``n_symbols``: characters of ``#*$%&|<>``, ``n_dup_lines``:
    lines equal to an earlier one, ``n_repeat_words``: words in three-word
    windows that the text repeats), ``base_failed`` (fewer than ``min_words``
    words, or over half of them repeated), ``kinds_distance``,
    ``common_distance`` and ``kept``. A text with less than
    ``least_common_share`` of its language's share of common words isn't kept.
    Rows without a language help no reference but are judged like others, by
    the language with the smallest share; NULL and empty texts fail; repeated
    rows are judged alike; an empty table gives an empty result.
    """
    features = stored(describe_texts(docs), "text-features")
    sums = [F.array(*[F.sum(F.element_at(c, i + 1)) for i in range(n)]).alias(c) for c, n in (("kinds", len(KINDS)), ("common", len(COMMON_WORDS) + 1))]
    languages = features.where("lang is not null and n_words > 0").groupBy("lang").agg(*sums).toPandas()
    kinds = np.array(languages["kinds"].tolist(), float).reshape(-1, len(KINDS))
    common = np.array(languages["common"].tolist(), float).reshape(-1, len(COMMON_WORDS) + 1)

    shares = 1 - common[:, -1] / common.sum(1)
    share_of = dict(zip(languages["lang"], shares, strict=True))
    smallest = shares.min() if len(shares) else 0.0

    def distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            expected = rows.pop("lang").map(share_of).fillna(smallest).to_numpy(float)
            here = np.array(rows["common"].tolist(), float).reshape(-1, len(COMMON_WORDS) + 1)
            lacks = lacks_common_words(here, expected, least_common_share)
            for name, reference in (("kinds", kinds), ("common", common)):
                here = np.array(rows.pop(name).tolist(), float)
                rows[f"{name}_distance"] = jensen_shannon(here, reference).min(1) if len(reference) and len(rows) else 0.0
            yield rows.assign(lacks_common=lacks)

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", kinds_distance double, common_distance double, lacks_common boolean"
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    alike = (F.col("kinds_distance") <= max_kinds_distance) & (F.col("common_distance") <= max_common_distance) & ~F.col("lacks_common")
    return (
        features.mapInPandas(distances, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & alike)
        .select("doc_id", *COUNTS, "base_failed", "kept", "kinds_distance", "common_distance")
    )
