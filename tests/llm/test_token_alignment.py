"""Links and counts of two tokenizers against comparing the byte ranges of whole texts."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest

from mercato.llm import token_alignment
from mercato.sources.tables import read_table
from tests.llm.conftest import ODD_TEXTS

MORE_TEXTS = ["  two  spaces ", "tabs\tand\n\n lines\r\n  x　 y", "d'été à São  João</s> <s>", "it's▁odd", "日本語 テキスト 。 x", "ﬁx ́a", "a" * 300 + " " * 300]


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_texts(texts):
    """All columns but the id, from every pair of tokens of a text."""
    tool = token_alignment.Vocabularies(*paths())
    found, links = [], Counter()
    for text in texts:
        full = " " + (text or "")
        ids = tool.first.encode(full, add_special_tokens=False).ids, tool.second.encode(text or "")
        ranges = []
        for tokens, table in zip(ids, (tool.first_bytes, tool.second_bytes), strict=True):
            at, spans = 0, []
            for token in tokens:
                spans.append((at, at := at + len(table[token]), token))
            ranges.append(spans)
        same = all(b"".join(table[t] for t in tokens) == full.encode() for tokens, table in zip(ids, (tool.first_bytes, tool.second_bytes), strict=True))
        if not text or not same:
            found.append(None)
            continue
        mine, low = [], 0
        for s, e, b in ranges[1]:
            while ranges[0][low][1] <= s:
                low += 1
            k = low
            while k < len(ranges[0]) and ranges[0][k][0] < e:
                mine.append((ranges[0][k][2], b))
                k += 1
        links.update(mine)
        ends = sorted({e for _, e, _ in ranges[0]} & {e for _, e, _ in ranges[1]})
        groups = [[[str(t) for _, e, t in r if low < e <= high] for r in ranges] for low, high in zip([0, *ends], ends, strict=False)] if len(ends) < 3000 else None
        text_of = ";".join(f"{','.join(a)}|{','.join(b)}" for a, b in groups) if groups else None
        found.append((*map(len, ids), len(ends), mine, text_of))
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    rows = []
    for x in found:
        if x is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
        else:
            n_a, n_b, n_groups, mine, text_of = x
            rows.append((n_a, n_b, n_groups, len(mine), sum(links[p] == most[p[1]] for p in mine), sum(links[p] for p in mine), text_of and sha256(text_of.encode()).hexdigest()))
    return rows, links


@pytest.mark.parametrize("run_links", [500, 4_000_000])
def test_equals_whole_texts(spark, documents, tables_dir, run_links):
    texts = ODD_TEXTS + MORE_TEXTS + [r["text"] for r in read_table(spark, tables_dir, "documents").where("doc_id % 20 = 0").collect()]
    rows, counts = token_alignment.align_tokenizers(documents(texts).repartition(3), *paths(), run_links)
    want, links = whole_texts(texts)
    for row in rows.collect():
        expected = want[row["doc_id"]]
        assert tuple(row)[1:7] == expected[:6], texts[row["doc_id"]][:80]
        assert expected[6] is None or row["groups_sha256"] == expected[6]
    table = token_alignment.pair_table(counts, *paths()).collect()
    assert {(r["a"], r["b"]): r["links"] for r in table} == links and len(table) == len(links)


def test_no_documents_and_no_tokens(spark, documents):
    for texts in ([], [None, ""]):
        rows, counts = token_alignment.align_tokenizers(documents(texts), *paths())
        assert [tuple(r)[1:] for r in rows.collect()] == [(0, 0, 0, 0, 0, 0, "")] * len(texts) and counts.isEmpty()
