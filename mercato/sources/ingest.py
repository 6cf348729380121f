"""Load exports into declared, checked tables.

Marketplace exports are CSV files with a header, comma-separated, fields
quoted with ``"`` and inner quotes doubled. Columns are bound by position
to the declared schema. An empty field is NULL while a quoted empty string
``""`` stays an empty string; a value that does not fit its type fails the
whole load (``FAILFAST``).

Each table is read once, in full, into a Parquet staging copy: that single
pass types every column, so a bad value anywhere is caught, and the checks
that follow read the columnar copy, which then becomes the stored table. Tables load parents first; a table whose
batch breaks its key, a NOT NULL column or a reference is not stored, and
its children are checked against what *was* stored.

Funnel exports arrive as text. They are staged as text, normalised into
typed leads and deals, and stored; a deal naming an unknown seller is kept
and counted as a warning rather than rejected.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.constraints import breach_counts, check_batch
from mercato.operators.keys import assign_review_key
from mercato.sources.schemas import DEALS, LEADS, MARKETPLACE_SPECS
from mercato.sources.staging import normalize_deals, normalize_leads

# A value no export contains: unquoted empty fields read as this and become NULL,
# while a quoted empty field reads as ''.
NULL_SENTINEL = "\u0000null\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Tables whose free text may hold quoted line breaks; only these are read as
# whole-file multi-line CSV, the rest stay splittable.
MULTILINE_TABLES = frozenset({"reviews"})


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read a CSV export with a declared schema, binding columns by position."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .csv(path)
    )


def read_text_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV export as text only (every column a string), for staging
    exports whose values are typed later."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return read_csv_export(spark, path, schema, multi_line=True)


def create_tables(spark: SparkSession, out_dir: str, delivered: Mapping[str, T.StructType] | None = None) -> DataFrame:
    """Declare the marketplace tables, leads, deals and their two text staging tables as empty Parquet tables.

    They go to ``<out_dir>/<table>``; tables that exist are left as they are.
    ``delivered`` may give marketplace tables other columns than declared;
    reviews get their key first. Returns one row for each column:
    ``namespace``, ``table_name``, ``position``, ``column_name``,
    ``data_type`` and ``required``.
    """
    tables = []
    for spec in MARKETPLACE_SPECS:
        schema = (delivered or {}).get(spec.name)
        fields = spec.schema().fields if schema is None else schema.fields
        if spec.name == "reviews" and fields[0].name != "review_key":
            fields = [T.StructField("review_key", T.LongType()), *fields]
        tables.append(("ecommerce", spec.name, fields, {*spec.key, *spec.not_null}))
    for spec in (LEADS, DEALS):
        text = [T.StructField(c, T.StringType()) for c in spec.column_names]
        tables += [("marketing", spec.name, spec.schema().fields, {*spec.key}), ("marketing", f"{spec.name}_staging", text, set())]
    listing = []
    for namespace, name, fields, required in tables:
        spark.createDataFrame([], T.StructType(fields)).write.mode("ignore").parquet(os.path.join(out_dir, name))
        listing += [(namespace, name, i, f.name, f.dataType.simpleString(), f.name in required) for i, f in enumerate(fields, 1)]
    columns = "namespace string, table_name string, position int, column_name string, data_type string, required boolean"
    return spark.createDataFrame(listing, columns)


def load_funnel_csv(spark: SparkSession, leads_csv: str, deals_csv: str, out_dir: str) -> DataFrame:
    """Store both funnel exports as text staging tables in the new folder ``out_dir``, unchanged.

    Returns their rows with ``table_name``; columns that an export lacks are NULL.
    """
    staged = []
    for spec, path in ((LEADS, leads_csv), (DEALS, deals_csv)):
        rows = stage(read_text_export(spark, path, list(spec.column_names)), os.path.join(out_dir, f"{spec.name}_staging"))
        staged.append(rows.select(F.lit(spec.name).alias("table_name"), "*"))
    return staged[0].unionByName(staged[1], allowMissingColumns=True)


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reviews from a CSV export with the seven delivered columns (no key)."""
    from mercato.sources.schemas import REVIEWS

    return read_csv_export(spark, path, REVIEWS.schema(exclude=("review_key",)), multi_line=True)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in full to the new folder ``path`` as Parquet and return the
    stored copy. An existing folder is an error: nothing is ever replaced."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, staged: str, target: str) -> DataFrame:
    """Move a folder that this run staged to its final place, without writing its rows again."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path(target)) or not files.rename(path(staged), path(target)):
        raise FileExistsError(f"cannot store a table at {target}")
    return spark.read.parquet(target)


def discard(spark: SparkSession, staged: str) -> None:
    """Remove a folder that this run staged."""
    path = spark._jvm.org.apache.hadoop.fs.Path(staged)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ingest_marketplace(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Load ``<csv_dir>/<table>`` for the nine marketplace tables into
    ``<out_dir>/<table>``; return ``table_name``, ``rows_stored``, ``violations``.

    Each table is parsed and written once, checked, and then either moved to
    its place or removed. Its rows and breaches of column rules are counted as
    it is written. ``violations`` counts repeated or missing key
    values, missing required values, unknown references, and values that
    are too long; the last alone don't reject a table.
    """
    stored: dict[str, DataFrame] = {}
    report = []
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    for spec in MARKETPLACE_SPECS:
        delivered = spec.schema(exclude=("review_key",))
        batch = read_csv_export(spark, os.path.join(csv_dir, spec.name), delivered, spec.name in MULTILINE_TABLES)
        if spec.name == "reviews":
            batch = assign_review_key(batch)
        written = Observation()
        batch = stage(batch.observe(written, F.count(F.lit(1)).alias("rows"), *breach_counts(batch, spec)), f"{staging}/{spec.name}")
        result = check_batch(batch, spec, parents=stored, counted=written.get)
        rows = 0
        if result.accepted:
            stored[spec.name] = publish(spark, f"{staging}/{spec.name}", os.path.join(out_dir, spec.name))
            rows = written.get["rows"]
        else:
            # Nothing of a rejected table is stored, so its children find no parents.
            stored[spec.name] = spark.createDataFrame([], batch.schema)
        report.append((spec.name, rows, result.violations))
    discard(spark, staging)
    return spark.createDataFrame(report, "table_name string, rows_stored bigint, violations bigint")


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, as a staging table holds it."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def ingest_funnel(leads_export: DataFrame, deals_export: DataFrame, sellers: DataFrame, out_dir: str) -> DataFrame:
    """Stage lead and deal text, store typed leads and deals under ``out_dir``;
    return ``table_name``, ``rows_stored``, ``seller_warnings``."""
    spark = leads_export.sparkSession
    leads_staged = stage(as_text(leads_export), f"{out_dir}/leads_staging")
    deals_staged = stage(as_text(deals_export), f"{out_dir}/deals_staging")
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    leads = stage(normalize_leads(leads_staged), f"{staging}/leads")
    deals = stage(normalize_deals(deals_staged), f"{staging}/deals")
    leads_ok = check_batch(leads, LEADS).accepted
    deals_ok = check_batch(deals, DEALS, parents={"leads": leads if leads_ok else leads.limit(0)}).accepted
    report = []
    warnings = orphans_or_null(deals, sellers)
    for name, accepted, warned in (("leads", leads_ok, 0), ("deals", deals_ok, warnings)):
        rows = publish(spark, f"{staging}/{name}", f"{out_dir}/{name}").count() if accepted else 0
        report.append((name, rows, warned))
    discard(spark, staging)
    return spark.createDataFrame(report, "table_name string, rows_stored bigint, seller_warnings bigint")


def orphans_or_null(deals: DataFrame, sellers: DataFrame) -> int:
    """Deals whose ``seller_id`` is NULL or names no known seller."""
    return deals.join(sellers.select("seller_id"), "seller_id", "left_anti").count()


__all__ = [
    "create_tables",
    "load_funnel_csv",
    "read_text_export",
    "read_csv_export",
    "read_reviews_csv",
    "ingest_marketplace",
    "ingest_funnel",
    "stage",
    "as_text",
]
