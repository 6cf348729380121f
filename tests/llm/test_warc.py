"""Archives written and read back."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from mercato.llm import warc

LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100
# Made-up pages: equal long ones, equal short ones, odd ones, and one with repeated rows.
PAGES = [(1, "http://a.org/x y", LONG), (2, None, LONG), (3, "http://a.org/\n1", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (7, "u", "x" * 3_000_000), (9, "u", LONG), (8, "u", "\x00\x1f"), (8, "u", "\x00\x1f")]


def test_records_survive(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    marked = warc.with_revisits(pages, "page_id", "html")
    assert {r["page_id"]: r["refers_to"] for r in marked.collect() if r["refers_to"]} == {1: 9, 2: 9}
    warc.write_archives(marked, f"{scratch}/whole", F.col("page_id").cast("string"), F.col("url"), F.col("html"), F.col("refers_to").cast("string"))
    made = warc.normalize_archives(spark, f"{scratch}/whole", f"{scratch}/split").collect()
    assert sum(r["records"] for r in made) == len(PAGES)

    for part_bytes in (100, 1 << 26):
        found = {int(r["record_id"]): r for r in warc.read_archives(spark, f"{scratch}/split", part_bytes).collect()}
        for page_id, url, html in PAGES:
            row, payload = found[page_id], (html or "").encode()
            revisit = page_id in (1, 2)
            assert (row["record_type"], row["refers_to"]) == (("revisit", "9") if revisit else ("response", None))
            assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
            assert row["payload"] == (None if revisit else payload)
            assert row["target_uri"] == (url and url.replace(" ", "%20").replace("\n", "%20"))


def test_each_record_is_a_member_at_its_indexed_place(spark, scratch):
    pages = spark.range(50).withColumn("html", F.repeat(F.col("id").cast("string"), 100))
    warc.write_archives(pages.coalesce(1), f"{scratch}/whole", F.col("id").cast("string"), F.lit("u"), F.col("html"), F.lit(None).cast("string"))
    archive = warc.normalize_archives(spark, f"{scratch}/whole", f"{scratch}/split").first()["archive"].removeprefix("file:")
    data = open(archive, "rb").read()
    lines = [line.split("\t") for line in open(f"{archive}.idx").read().splitlines()]
    assert [line[2] for line in lines] == [f"<{i}>" for i in range(50)]
    for offset, length, record_id, _ in lines:
        record = gzip.decompress(data[int(offset) : int(offset) + int(length)]).decode()
        assert record.startswith("WARC/1.1\r\n") and record_id in record and record.endswith(f"{record_id[1:-1] * 100}\r\n\r\n")
    assert gzip.decompress(data) == gzip.decompress(b"".join(open(os.path.join(scratch, "whole", f), "rb").read() for f in os.listdir(f"{scratch}/whole") if f.endswith(".gz")))


def test_a_damaged_archive_is_an_error(spark, scratch):
    """A made-up archive that ends within a record."""
    os.makedirs(f"{scratch}/whole")
    with gzip.open(f"{scratch}/whole/a.warc.gz", "wb") as file:
        file.write(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 100\r\n\r\ncut off")
    with pytest.raises(Exception, match="ends within a record"):
        warc.normalize_archives(spark, f"{scratch}/whole", f"{scratch}/split")


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(pages, "page_id", "html"), f"{scratch}/whole", F.col("page_id").cast("string"), F.col("url"), F.col("html"), F.col("refers_to").cast("string"))
    warc.normalize_archives(spark, f"{scratch}/whole", f"{scratch}/split")
    assert warc.read_archives(spark, f"{scratch}/split").isEmpty()
