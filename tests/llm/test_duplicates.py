"""Near duplicates, components and repeated strings against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import repeated_spans
from mercato.llm.components import components
from mercato.llm.near_duplicates import BITS, LONG_SKETCH, SKETCH, band_shape, estimate_long, group_near_duplicates, least_estimate, long_sketches
from mercato.llm.repeated_spans import GRAM, remove_repeated_spans
from mercato.llm.suffix_arrays import common_prefixes, suffix_array


def vary(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: groups of lightly and heavily changed copies, exact copies, and texts of their own."""
    rng = random.Random(4)
    out = []
    for _ in range(6):
        base = [f"b{rng.randrange(10**6)}" for _ in range(150)]
        out += [" ".join(vary(base, rng, rng.randrange(9))) for _ in range(25)]
    out += [" ".join(f"s{rng.randrange(10**6)}" for _ in range(60)) for _ in range(40)]
    out += out[:10] + ["A b C", "a B c", "a b", "a", None, "", "  "]
    return out


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(documents, texts, size, percent):
    sets = [shingle_set(t, size) for t in texts]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = {r["doc_id"]: r for r in group_near_duplicates(documents(texts), size, percent).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == {i: find(i) for i in range(len(sets))}
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (r["component_id"] == i) for i, r in found.items())


def test_long_sketches_tell_near_copies_apart(spark):
    """Made-up changed copies of one text, some 79% and some over 85% alike."""
    rng = random.Random(8)
    base = [f"b{i}" for i in range(300)]
    numbers: dict = {}
    sets = [{numbers.setdefault(s, rng.randrange(2**62)) for s in sorted(shingle_set(" ".join(vary(base, rng, edits)), 3))} for edits in [6] * 100 + [3] * 10]
    texts = long_sketches(spark.createDataFrame([(i, list(s)) for i, s in enumerate(sets)], "doc_id long, shingles array<long>"))
    least = least_estimate(0.85, minima_kept=LONG_SKETCH)
    pairs = texts.alias("a").join(texts.alias("b"), F.col("a.doc_id") < F.col("b.doc_id")).where(estimate_long(F.col("a.long"), F.col("b.long")) >= least)
    found = {tuple(r) for r in pairs.select("a.doc_id", "b.doc_id").collect()}
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for b in range(len(sets)) for a in range(b)}
    assert {p for p, s in alike.items() if s >= 0.85} <= found <= {p for p, s in alike.items() if s >= 0.8}


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.85, 0.95])
def test_bands_rarely_miss(similarity):
    bands, rows = band_shape(similarity)
    assert (1 - similarity**rows) ** bands <= 1e-5


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.85, 0.95, 1])
def test_sketches_rarely_miss(similarity):
    """Estimates of pairs at the limit, drawn from the distribution of equal minima."""
    chance = 2.0**-BITS
    equal = np.random.default_rng(3).binomial(SKETCH, chance + (1 - chance) * similarity, 4_000_000)
    estimates = (equal / SKETCH - chance) / (1 - chance)
    assert (estimates < least_estimate(similarity)).mean() <= 2e-5
    assert least_estimate(similarity) > similarity - 0.15


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in components(links).collect()}
    assert {found.get(i, i) for i in range(1, 61)} == {1}
    assert found[101] == 100


def test_suffix_arrays_equal_sorting():
    rng = np.random.default_rng(2)
    for k in range(400):
        text = rng.integers(0, 1 + k % 5, rng.integers(1, 50))
        text = np.tile(text, 1 + k % 3)
        plain = text.tolist()
        order = sorted(range(len(plain)), key=lambda i: plain[i:])
        assert suffix_array(text, 5).tolist() == order
        shared = common_prefixes(text, np.array(order), len(text))
        for a, b in zip(order, order[1:], strict=False):
            n = 0
            while max(a, b) + n < len(plain) and plain[a + n] == plain[b + n]:
                n += 1
            assert shared[b] == n


@pytest.mark.parametrize("period", [1, 2])
def test_periodic_texts_are_sorted_quickly(period):
    """Suffixes that stay equal for long must not be told apart one symbol at a time."""
    n = 600_000
    began = time.process_time()
    order = suffix_array(np.arange(n) % period, period)
    assert time.process_time() - began < 6
    assert order.tolist() == [i for first in range(period) for i in range(n - period + first, -1, -period)]


def assert_equals_counting(documents, texts, length, **options):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    found = {r["doc_id"]: r for r in remove_repeated_spans(documents(texts), length, **options).collect()}
    for k, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        row = found[k]
        assert hashlib.sha256(row["kept"]).digest() == hashlib.sha256(kept).digest()
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(d), sum(gone), spans)


@pytest.mark.parametrize("length", [100, 400])
def test_repeated_strings_equal_counting(documents, length):
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice("abc é") for _ in range(n))

    shared = [prose(300), prose(450), prose(900)]
    texts = [prose(rng.randrange(600)) + (rng.choice(shared) if rng.random() < 0.7 else "") + prose(rng.randrange(600)) for _ in range(60)]
    texts += [shared[2] * 3, "ab" * 700, "same line\n" * 200, texts[0], None, "", shared[1][:399], "z" * length]
    assert_equals_counting(documents, texts, length)


def test_crowded_hashes_equal_counting(documents, monkeypatch):
    """A passage in every text, between different ones: its edges share their hashes, and no suffix array may hold them all."""
    rng = random.Random(9)

    def prose(n):
        return "".join(rng.choice("abc é") for _ in range(n))

    largest = []

    def solve(run, shards, length, words):
        largest.append(shards.groupBy("shard_key").agg(F.sum(F.length("bytes")).alias("n")).agg(F.max("n")).first()[0] or 0)
        return run(shards, length, words)

    monkeypatch.setattr(repeated_spans, "repeated_starts", partial(solve, repeated_spans.repeated_starts))
    passage = prose(500)
    texts = [prose(rng.randrange(300)) + passage + prose(rng.randrange(300)) for _ in range(80)] + [passage * 2, "ab" * 3000]
    assert_equals_counting(documents, texts, 100, shard_bytes=2000)
    assert max(largest) <= 2000


@pytest.mark.parametrize("length", [100, 400])
def test_periods_around_the_hashed_width(documents, length):
    """Texts that repeat only within themselves, with every period near the number of hashed substrings in a string."""
    rng = random.Random(5)
    periods = range(length - GRAM - 2, length - GRAM + 5)
    lines = ["".join(rng.choice("abcdefgh ") for _ in range(n - 1)) + "\n" for n in periods for _ in range(4)]
    assert_equals_counting(documents, [line * (2 + length // len(line)) for line in lines], length)
