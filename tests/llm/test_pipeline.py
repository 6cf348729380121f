"""Stages of the corpus pipeline in a row."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from corpus_pipeline import one_of_each_group, with_known_language, without_repeated_passages
from mercato.llm.repeated_spans import remove_repeated_spans

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def made_up_words(rng, n, letters=6):
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(letters)) for _ in range(n))


def test_repeated_rows_leave_one_document(spark, documents):
    rng = random.Random(1)
    texts = [made_up_words(rng, n) for n in (20, 200, 300)]
    docs = documents(texts).select(COLUMNS)
    docs = docs.unionByName(docs).unionByName(docs.where("doc_id = 0"))
    for stage in (with_known_language, one_of_each_group, without_repeated_passages):
        docs = stage(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == list(enumerate(texts))


@pytest.mark.parametrize("letters", [2, 5])
def test_passages_of_51_words_are_cut(spark, documents, letters):
    rng = random.Random(2)
    long, short = made_up_words(rng, 51, letters), made_up_words(rng, 50, letters)
    own = [made_up_words(rng, 30) for _ in range(8)]
    texts = [f"{own[2 * i]} {(long, long, short, short)[i]} {own[2 * i + 1]}" for i in range(4)] + [long.replace(" ", "\n")]
    left = without_repeated_passages(spark, documents(texts).select(COLUMNS), "").collect()
    assert {r["doc_id"]: r["text"] for r in left} == {0: f"{own[0]} {own[1]}", 1: f"{own[2]} {own[3]}", 2: texts[2], 3: texts[3]}


@pytest.mark.parametrize("shard_bytes", [1000, 1 << 21])
def test_repeated_words_equal_counting(documents, shard_bytes):
    """Made-up texts, some without spaces."""
    rng = random.Random(3)

    def words(n):
        return "".join(rng.choice(["a ", "bc ", "d\n ", "中", "文", "é "]) for _ in range(n))

    shared = [words(n) for n in (18, 25, 60)]
    texts = [words(rng.randrange(40)) + rng.choice(shared) + words(rng.randrange(40)) for _ in range(60)] + ["x " * 90, None, "中" * 30]
    found = {r["doc_id"]: r["kept"].decode() for r in remove_repeated_spans(documents(texts), 20, shard_bytes, words=True).collect()}
    split = [re.findall(r"[中文]|[^\s中文]+", t or "") for t in texts]
    counts = Counter(tuple(w[i : i + 20]) for w in split for i in range(len(w) - 19))
    for k, own in enumerate(split):
        gone = {i + j for i in range(len(own) - 19) if counts[tuple(own[i : i + 20])] > 1 for j in range(20)}
        assert "".join(found[k].split()) == "".join(w for i, w in enumerate(own) if i not in gone)
