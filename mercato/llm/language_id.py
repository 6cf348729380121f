"""Language identification with string kernels.

Two texts are as alike as the shares of 2-, 3- and 4-byte strings they have
in common, whatever their counts (a blended-spectrum presence kernel). A
Nyström map on landmark texts and one ridge regression for each language
turn this into a score. The kernel is linear in the presence vectors, so
landmarks and regression fold into one matrix, and a batch of texts is scored
with one matrix product for each string length.

Scale: the model is fitted on a bounded sample for each language and sent to
the tasks (a few MB); texts are scored where they are read, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.samples import sample_per_label
from mercato.llm.texts import LOWER, Block, blocks

LENGTHS = (2, 3, 4)
BINS = 1 << 14
UNKNOWN = "und"


def presence(block: Block, length: int) -> np.ndarray:
    """Which hashed strings of ``length`` bytes each text has, scaled to length one."""
    data = LOWER[block.data].astype(np.uint32)
    n = max(0, len(data) - length + 1)
    code = np.zeros(n, np.uint32)
    for k in range(length):
        code = code * np.uint32(257) + data[k : k + n]
    code = (code * np.uint32(2654435761)) >> np.uint32(32 - 14)
    found = np.zeros((len(block), BINS), np.float32)
    for i, (a, b) in enumerate(zip(block.offsets, block.offsets[1:], strict=False)):
        found[i, code[a : max(a, b - length + 1)]] = 1
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


def small_blocks(column: pa.Array, texts: int = 64) -> Iterator[Block]:
    for first in range(0, len(column), texts):
        for block in blocks(column.slice(first, texts)):
            yield Block(first + block.first, block.data, block.offsets)


@dataclass
class LanguageModel:
    """``weights[k]`` maps presence vectors of ``LENGTHS[k]`` to a score for each language."""

    languages: list[str]
    weights: list[np.ndarray]

    def scores(self, column: pa.Array) -> np.ndarray:
        found = [sum(presence(b, n) @ w for n, w in zip(LENGTHS, self.weights, strict=True)) for b in small_blocks(column)]
        return np.concatenate([np.zeros((0, len(self.languages))), *found])


def fit_languages(texts: list[str], labels: list[str], landmarks: int = 300, ridge: float = 1e-3) -> LanguageModel:
    """Kernel ridge regression on a Nyström map; every ``len(texts) / landmarks``-th text is a landmark."""
    languages = sorted(set(labels))
    column = pa.array(texts, pa.string())
    chosen = np.unique(np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int))
    marks = [np.concatenate([presence(b, n) for b in small_blocks(column.take(pa.array(chosen)))]) for n in LENGTHS]
    kernel = np.concatenate([sum(presence(b, n) @ m.T for n, m in zip(LENGTHS, marks, strict=True)) for b in small_blocks(column)])
    values, vectors = np.linalg.eigh(kernel[chosen].astype(float))
    keep = values > 1e-6 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    mapped = kernel @ whiten
    target = np.where(np.array(labels)[:, None] == np.array(languages)[None], 1.0, -1.0)
    weight = np.linalg.solve(mapped.T @ mapped + ridge * len(texts) * np.eye(mapped.shape[1]), mapped.T @ target)
    return LanguageModel(languages, [(m.T @ (whiten @ weight)).astype(np.float32) for m in marks])


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 500) -> DataFrame:
    """The language of each text of ``docs``, learned from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1, higher: surer).
    At most ``per_language`` labelled texts of each language are learned from.
    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if nothing is labelled; repeated rows are scored alike; an
    empty table gives an empty result.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    sample = sample_per_label(labelled.where(has_letter & F.col("lang").isNotNull()), "lang", per_language, ["text"])
    model = fit_languages(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is None or not len(batch):
                best, score = [UNKNOWN] * len(batch), np.zeros(len(batch))
            else:
                scores = model.scores(batch.column(1))
                best = [model.languages[k] for k in scores.argmax(1)]
                score = np.clip((scores.max(1) + 1) / 2, 0, 1).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(score), batch.column(2)], names)

    names = ["doc_id", "best", "score", "has_letter"]
    scored = docs.select(F.col("doc_id").cast("long"), "text", has_letter.alias("has_letter"))
    scored = scored.mapInArrow(run, "doc_id long, best string, score double, has_letter boolean")
    known = F.col("has_letter")
    return scored.select(
        "doc_id", F.when(known, F.col("best")).otherwise(UNKNOWN).alias("lang_pred"), F.when(known, F.col("score")).otherwise(0.0).alias("score")
    )
