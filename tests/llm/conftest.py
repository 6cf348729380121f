"""Small tables that the tests of corpus operators share."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, or from (text, source) pairs; ids count from 0. Columns that operators use
    internally are there too, with other contents."""

    def build(texts, **columns):
        rows = [(i, t if not isinstance(t, tuple) else t[0], "en", t[1] if isinstance(t, tuple) else "a", 0) for i, t in enumerate(texts)]
        df = spark.createDataFrame(rows, DOCUMENTS)
        for name in ("size", "id", "plan", "node", "root", "kept", "score", "band", "shard_key", "start", "target", *columns):
            df = df.withColumn(name, df["source"])
        return df

    return build


ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "abé \U0001f600 中文", "x" * 50_000, "word " * 20_000, "one", "\x00\x1e<|endoftext|>"]


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(ODD_TEXTS)
