"""Vector search, source mixing and packing."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm.packing import best_fit_decreasing, pack_documents, sequences
from mercato.llm.source_mix import mix_sources, source_targets
from mercato.llm.vector_search import nearest_neighbours
from tests.llm.conftest import ODD_TEXTS


def test_nearest_vectors_against_all(spark):
    rng = np.random.default_rng(0)
    points = (rng.standard_normal((30, 12))[rng.integers(0, 30, 3000)] + 0.3 * rng.standard_normal((3000, 12))).round(3)
    points[100:1100] = points[0]  # a very common vector
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, "vec_id % 50 = 0", k=10, shard_size=800).toPandas()
    hits = []
    for query, rows in found.groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        assert rows["rank"].tolist() == list(range(1, 11))
        assert np.allclose(rows["score"], distance[rows["vec_id"]])
        hits.append(len(set(best) & set(rows["vec_id"])))
    assert len(hits) == 60
    assert np.mean(hits) > 9


def test_queries_stream_past_many_shards(spark):
    points = np.random.default_rng(6).normal(size=(1500, 4))
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, "vec_id % 50 = 0", k=3, shard_size=20, query_block=7)
    rows = found.collect()
    for q in range(0, 1500, 50):
        distance = np.linalg.norm(points - points[q], axis=1)
        distance[q] = np.inf
        assert [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == q] == np.argsort(distance)[:3].tolist()
    assert "Broadcast" not in found._jdf.queryExecution().toString()  # queries times shards outgrow the driver


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [2.0, 0.0]), (6, [1.0]), (7, [float("inf"), 0.0]), (8, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_neighbours(df, "true").orderBy("query_id").collect()] == [(0, 1, 5, 1.0), (5, 1, 0, 1.0)]
    assert nearest_neighbours(df.where("false"), "true").collect() == []


def test_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 90), ("c", 0)], "source string, size long")
    found = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5: a stops at 30, c at 0, NULL at 270; b takes the rest.
    assert found == pytest.approx({"a": 30, "b": 300, "c": 0, None: 270})


def test_mix_meets_targets(documents):
    docs = documents([("w " * (i % 7), "abc"[min(i % 5, 2)]) for i in range(300)])
    found = mix_sources(docs)
    per_source = found.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.sum("taken"), F.first("target"))
    assert all(abs(taken - target) <= 1 for _, taken, target in per_source.collect())
    assert found.where("taken > 3 * size").count() == 0
    assert sorted(found.collect()) == sorted(mix_sources(docs.repartition(7)).collect())


def test_best_fit():
    window, offset = best_fit_decreasing(np.array([5, 4, 3, 6, 2]), 10)
    assert window.tolist() == [1, 0, 1, 0, 1]
    assert sorted(zip(window.tolist(), offset.tolist(), strict=True)) == [(0, 0), (0, 6), (1, 0), (1, 5), (1, 8)]


def test_packing_keeps_every_id(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD_TEXTS, "It's. HERE, now. Été. don't, x,. 9. <|ENDOFTEXT|> ΑΣ. İ é."]
    pieces = pack_documents(documents(texts), path, size=256).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = [p for p in pieces if p["doc_id"] == i]
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == by_sequence.get(p["sequence_id"], 0)
        by_sequence[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(by_sequence.values()) <= 256
    whole = {r["sequence_id"]: len(r["ids"]) // 4 for r in sequences(pack_documents(documents(texts), path, size=256)).collect()}
    assert all(n == (by_sequence[k] if by_sequence[k] & (by_sequence[k] - 1) == 0 else 256) for k, n in whole.items())
