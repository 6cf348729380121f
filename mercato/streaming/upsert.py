"""Keep a stored table current from a stream of export files, by key.

Each micro-batch is merged into the buckets of the stored table that its keys
fall into (see ``store``), so the table is right after every batch. For each
key the row wins that is greatest by the caller's ordering columns, then by
arrival: the export file's modification time, its name, and the row's place
in it. Arrival is stored with the row, so the outcome doesn't depend on how
files are grouped into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.streaming.store import BucketStore

ARRIVAL = "_arrival"
ARRIVAL_TYPE = "struct<time: timestamp, file: string, place: bigint>"


def read_export_stream(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """A stream of Parquet export files in ``folder`` read with a declared schema, with each row's arrival."""
    meta = F.col("_metadata")
    arrival = F.struct(meta["file_modification_time"].alias("time"), meta["file_path"].alias("file"), meta["row_index"].alias("place"))
    return spark.readStream.schema(schema).parquet(folder).select("*", arrival.alias(ARRIVAL))


def start(stream: DataFrame, merge, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Run ``merge(rows, batch number)`` on every micro-batch."""
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def touched_buckets(rows: DataFrame | Sequence[Observation]) -> list[int]:
    """The values of ``bucket`` in ``rows``, or in what was observed as ``buckets`` while rows were written."""
    if isinstance(rows, DataFrame):
        return sorted(r["bucket"] for r in rows.select("bucket").distinct().collect())
    return sorted({bucket for written in rows for bucket in written.get["buckets"]})


def stored_schema(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def start_upsert(
    stream: DataFrame, table_path: str, checkpoint_path: str, key: Sequence[str], order_by: Sequence[str] = (), buckets: int = 32, **trigger
) -> StreamingQuery:
    """Start merging ``stream`` (from :func:`read_export_stream`) into the stored table at ``table_path``.

    NULLs in ``order_by`` rank lowest; NULL keys are equal to each other.
    """
    store = BucketStore(stream.sparkSession, table_path, buckets)
    schema = stored_schema(stream.schema)
    rank = F.struct(*order_by, ARRIVAL)

    def merge(rows: DataFrame, batch: int) -> None:
        touched = touched_buckets(rows.select(store.bucket(*key).alias("bucket")))
        if not touched:
            return
        before = {b: v for b, v in store.versions(batch).items() if b in touched}
        both = rows.unionByName(store.read("rows", schema, before))
        newest = both.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), rank).alias("row")).select("row.*")
        store.write(batch, touched, {"rows": newest.withColumn("bucket", store.bucket(*key))})

    return start(stream, merge, checkpoint_path, **trigger)


def current_table(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The table that :func:`start_upsert` keeps, with the columns of ``schema``."""
    store = BucketStore(spark, table_path)
    rows = store.read("rows", f"{stored_schema(schema)}, {ARRIVAL} {ARRIVAL_TYPE}", store.versions())
    return rows.select(*schema.fieldNames())
