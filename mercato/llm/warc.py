"""Web archives (WARC): writing them, giving every record its own gzip member, and reading them by index.

Spark's text writer stores records as files that are one gzip stream each, as
many crawlers deliver them; such a file can only be read from its start.
:func:`normalize_archives` inflates each file once from start to end, writes
every record as a gzip member of its own and next to the file an index with
the place of each record. :func:`read_archives` uses the index to read parts
of a file in different tasks.

Scale: memory is one record at a time. A file that isn't split yet is the work
of one task; after that, tasks read about ``part_bytes`` each however large
the files are. Files are written under a name of their own and then moved, so a
task that runs again leaves the same files.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.plans.common import salted_join

END = "\r\n"
INDEX = "offset long, length long, record_id string, record_type string"
RECORDS = "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def with_revisits(pages: DataFrame, page_id: str, payload: str, least_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``refers_to``: of pages with equal payloads of at least ``least_bytes``, all but the one with the
    largest id refer to that one. Only ids and digests meet in the search for equal ones, spread out for very
    frequent payloads."""
    digest = F.sha1(F.coalesce(F.col(payload), F.lit("")).cast("binary"))
    keys = pages.where(F.octet_length(payload) >= least_bytes).select(F.col(page_id).alias("_id"), digest.alias("_digest"))
    repeated = keys.groupBy("_digest").agg(F.max("_id").alias("_latest"), F.min("_id").alias("_first")).where("_first < _latest").drop("_first")
    refers = salted_join(keys, repeated, "_digest", "_id").where("_id < _latest").distinct()
    return pages.join(refers, (F.col(page_id) == F.col("_id")) & (digest == F.col("_digest")), "left").withColumn("refers_to", F.col("_latest")).drop("_id", "_digest", "_latest")


def write_archives(pages: DataFrame, path: str, record_id: Column, uri: Column, payload: Column, refers_to: Column) -> None:
    """Write one record for each row into a new folder of gzip files: a response with ``payload`` (text, NULL is empty),
    or a revisit without it if ``refers_to``, the id of another record, is given."""
    payload = F.coalesce(payload, F.lit(""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}Content-Length: "), F.octet_length(payload).cast("string"), F.lit(END * 2))
    block = F.when(refers_to.isNull(), F.concat(http, payload)).otherwise(http)

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    head = F.concat_ws(
        END,
        F.lit("WARC/1.1"),
        field("WARC-Type", F.when(refers_to.isNull(), "response").otherwise("revisit")),
        field("WARC-Record-ID", F.concat(F.lit("<"), record_id, F.lit(">"))),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace(uri, r"\s", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(payload.cast("binary")))),
        F.when(refers_to.isNotNull(), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("WARC-Refers-To", F.concat(F.lit("<"), refers_to, F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        field("Content-Length", F.octet_length(block).cast("string")),
    )
    pages.select(F.concat(head, F.lit(END * 2), block).alias("value")).write.option("compression", "gzip").option("lineSep", END * 2).text(path)


def fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's or an HTTP response's head, names in lower case."""
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.strip().lower().decode("utf-8", "replace"): value.strip().decode("utf-8", "replace") for name, _, value in pairs if name}


def parse_records(stream) -> Iterator[tuple[bytes, bytes]]:
    """Head and block of each record of an inflated archive; an error if it ends within a record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        head = b"".join(head)
        length = int(fields(head)["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends within a record")
        yield head, block


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark would use for it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()


def split_archive(source: str, target: str) -> int:
    """Rewrite one archive record by record, with its index; returns the number of records."""
    files, start = FileSystem.from_uri(source)
    out_files, out = FileSystem.from_uri(target)
    own, offset, index = f"{out}.{uuid.uuid4().hex}", 0, []
    with files.open_input_stream(start, compression="gzip") as inflated, out_files.open_output_stream(own, compression=None) as split:
        for head, block in parse_records(io.BufferedReader(inflated, 1 << 20)):
            deflate = zlib.compressobj(wbits=31)
            member = b"".join((deflate.compress(head), deflate.compress(b"\r\n"), deflate.compress(block), deflate.compress(b"\r\n\r\n"), deflate.flush()))
            split.write(member)
            about = fields(head)
            index.append(f"{offset}\t{len(member)}\t{about['warc-record-id']}\t{about['warc-type']}\n")
            offset += len(member)
    with out_files.open_output_stream(f"{own}.idx", compression=None) as lines:
        lines.write("".join(index).encode())
    out_files.move(f"{own}.idx", f"{out}.idx")
    out_files.move(own, out)
    return len(index)


def normalize_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every gzip archive in the folder ``source`` so that each record is its own gzip member.

    Files go to the new folder ``target``, each with an index named like it
    plus ``.idx``: offset, length, record id and type, separated by tabs.
    Returns ``archive`` and ``records`` for each file. A damaged archive is an error.
    """
    target = qualified(spark, target)
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    FileSystem.from_uri(target)[0].create_dir(FileSystem.from_uri(target)[1], recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                name = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".txt").removesuffix(".warc")
                archive = f"{target}/{name}.warc.gz"
                yield pa.RecordBatch.from_arrays([pa.array([archive]), pa.array([split_archive(path, archive)])], ["archive", "records"])

    # One file for each task, as only the start of a file can be read without the rest.
    return stored(found.repartition(max(1, found.count())).mapInArrow(run, "archive string, records long"), "archives")


def read_archives(spark: SparkSession, path: str, part_bytes: int = 64 << 20) -> DataFrame:
    """The records of normalised archives: ``record_id``, ``record_type``, ``refers_to``, ``target_uri``,
    ``payload_digest`` as declared, ``payload_bytes`` (of the whole payload, also for a revisit) and ``payload`` (NULL
    for a revisit)."""
    index = spark.read.schema(INDEX).option("sep", "\t").option("pathGlobFilter", "*.idx").csv(path)
    archive = F.regexp_replace(F.col("_metadata.file_path"), r"\.idx$", "")
    parts = index.select(archive.alias("archive"), "offset", "length").groupBy("archive", F.floor(F.col("offset") / part_bytes))
    parts = stored(parts.agg(F.min("offset").alias("start"), F.max(F.col("offset") + F.col("length")).alias("end")).select("archive", "start", "end"), "archive-parts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for part in batch.to_pylist():
                rows, size = [], 0
                for row in read_part(part["archive"], part["start"], part["end"]):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size > 8 << 20 or len(rows) == 10_000:
                        yield _record_batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _record_batch(rows, names)

    return parts.repartition(max(1, parts.count())).mapInArrow(run, RECORDS)


def _record_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


class Members(io.RawIOBase):
    """What the gzip members between two offsets of a file inflate to."""

    def __init__(self, file, start: int, end: int):
        self.file, self.left = file, end - start
        file.seek(start)
        self.inflate, self.rest = zlib.decompressobj(wbits=31), b""

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        while True:
            if not self.rest and self.left:
                self.rest = self.file.read(min(self.left, 1 << 18))
                self.left -= len(self.rest)
            data = self.inflate.decompress(self.rest, len(target))
            self.rest = self.inflate.unconsumed_tail
            if self.inflate.eof:
                self.rest, self.inflate = self.inflate.unused_data, zlib.decompressobj(wbits=31)
            if data or not (self.rest or self.left):
                target[: len(data)] = data
                return len(data)


def read_part(archive: str, start: int, end: int) -> Iterator[tuple]:
    files, path = FileSystem.from_uri(archive)
    with files.open_input_file(path) as file:
        for head, block in parse_records(io.BufferedReader(Members(file, start, end), 1 << 20)):
            about = fields(head)
            http, _, payload = block.partition(b"\r\n\r\n")
            revisit = about["warc-type"] == "revisit"
            digest = about.get("warc-payload-digest", "").removeprefix("sha1:") or None
            full = int(fields(http).get("content-length", len(payload)))
            ids = (about[name].strip("<>") if name in about else None for name in ("warc-record-id", "warc-refers-to"))
            record_id, refers_to = ids
            yield record_id, about["warc-type"], refers_to, about.get("warc-target-uri"), digest, full, None if revisit else payload
