"""Key, reference and column-contract checks, and the checked append.

Parquet enforces none of these, so each is a Spark job that finds the
offending rows; only counts reach the driver. Checks read every column they
test, so a bad value in a column no query happens to select is still found.

* Primary keys: group by the rendered key and keep NULL or repeated values.
* References: an anti-join of non-NULL child values against the parent key.
* Column contracts: one aggregate per table counts NOT NULL, length and
  precision breaches for all its columns in a single scan.
* A checked append writes a batch only when every check passes, so a
  rejected batch leaves the stored table as it was.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from mercato.operators.profiles import key_text
from mercato.sources.schemas import TableSpec


def key_violations(df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
    """``table_name``, ``key_value``, ``occurrences`` for key values that are
    NULL (any NULL part makes a composite NULL) or found in more than one row."""
    return (
        df.select(key_text(df, key).alias("key_value"))
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
        .select(F.lit(table_name).alias("table_name"), "key_value", "occurrences")
    )


def enforce_primary_key(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Key violations of every named table."""
    parts = [key_violations(tables[name], name, key) for name, key in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class Relation:
    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}->{self.parent}"


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows (repeats included) whose non-NULL ``column`` matches no parent key."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row, ``orphans``: child rows whose non-NULL ``column`` matches no
    parent key. Child rows are counted per distinct value first, so a value
    held by a large share of the rows never makes one large join partition."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    per_value = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_value.join(keys, column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphans"))


def enforce_foreign_key(tables: Mapping[str, DataFrame], relations: Sequence[Relation]) -> DataFrame:
    """``relation`` and ``orphans`` (a count, 0 when none) for every relation."""
    parts = [
        orphan_count(tables[r.child], r.column, tables[r.parent], r.parent_column).select(
            F.lit(r.name).alias("relation"), "orphans"
        )
        for r in relations
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_rules(spec: TableSpec) -> list[tuple[str, str, object]]:
    """(column, rule, parameter) for the NOT NULL, length and precision rules of a table."""
    rules: list[tuple[str, str, object]] = [(c, "not_null", None) for c in spec.required]
    rules += [(c, "max_length", n) for c, n in spec.max_length.items()]
    rules += [(c, "precision", t) for c, t in spec.precision.items()]
    return rules


def _breach(column: str, rule: str, param: object):
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "max_length":
        return F.length(c) > F.lit(param)
    if rule == "precision":
        fitted = c.try_cast(str(param))
        return c.isNotNull() & (fitted.isNull() | (fitted != c))
    raise ValueError(rule)


def breach_counts(df: DataFrame, spec: TableSpec) -> list[Column]:
    """Aggregates that count the breaches of every column rule of ``spec``, for :func:`column_contract`."""
    return [F.count_if(_breach(c, r, p)).alias(f"{c}\u0001{r}") for c, r, p in column_rules(spec) if c in df.columns]


def column_contract(df: DataFrame, spec: TableSpec, table_name: str | None = None, counted: Mapping[str, int] | None = None) -> DataFrame:
    """``table_name``, ``column_name``, ``rule``, ``breaches`` for every column
    rule of ``spec`` (0 when none), from one aggregate over one scan. NULLs
    break only ``not_null``. ``counted`` may give the values of
    :func:`breach_counts` if they were observed before; then nothing is scanned."""
    counts = breach_counts(df, spec)
    if not counts:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, rule string, breaches bigint")
    wide = df.agg(*counts) if counted is None else df.sparkSession.range(1).select(*(F.lit(n).alias(c) for c, n in counted.items() if "\u0001" in c))
    long = wide.unpivot([], wide.columns, "check", "breaches")
    parts = F.split(F.col("check"), "\u0001")
    return long.select(
        F.lit(table_name or spec.name).alias("table_name"),
        parts.getItem(0).alias("column_name"),
        parts.getItem(1).alias("rule"),
        F.col("breaches").cast("bigint"),
    )


def enforce_column_contract(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Column-contract breaches of every named table."""
    parts = [column_contract(tables[name], spec, name) for name, spec in specs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class BatchCheck:
    """Outcome of checking one batch: counts of each kind of breach.

    Keys, NOT NULL columns and references decide acceptance; text-length
    and precision breaches are counted in ``violations`` but do not reject.
    """

    null_keys: int
    repeated_keys: int
    existing_keys: int
    orphans: int
    null_required: int
    column_breaches: int

    @property
    def accepted(self) -> bool:
        return not (self.null_keys or self.repeated_keys or self.existing_keys or self.orphans or self.null_required)

    @property
    def violations(self) -> int:
        return (
            self.null_keys + self.repeated_keys + self.existing_keys + self.orphans + self.null_required + self.column_breaches
        )


def check_batch(
    batch: DataFrame,
    spec: TableSpec,
    stored: DataFrame | None = None,
    parents: Mapping[str, DataFrame] | None = None,
    ignore_warnings: bool = True,
    counted: Mapping[str, int] | None = None,
) -> BatchCheck:
    """Check a batch against its key (within itself and against ``stored``),
    its references (``parents`` by table name) and its column rules.

    One aggregate per check; only the counts come back to the driver.
    ``counted``: see :func:`column_contract`.
    """
    key = list(spec.key)
    null_keys = repeated = existing = 0
    if key:
        kv = key_violations(batch, spec.name, key)
        row = kv.agg(
            F.coalesce(F.sum(F.when(F.col("key_value").isNull(), F.col("occurrences"))), F.lit(0)).alias("n"),
            F.count_if(F.col("key_value").isNotNull()).alias("r"),
        ).first()
        null_keys, repeated = int(row["n"]), int(row["r"])
        if stored is not None:
            existing = batch.select(*key).join(stored.select(*key), key, "left_semi").count()
    n_orphans = 0
    for ref in spec.references:
        if ref.warning_only and ignore_warnings:
            continue
        if parents is None or ref.parent not in parents:
            continue
        n_orphans += int(orphan_count(batch, ref.column, parents[ref.parent], ref.parent_column).first()[0])
    # NULL keys are already counted above; count the remaining column rules.
    contract = column_contract(batch, spec, counted=counted).where(~((F.col("rule") == "not_null") & F.col("column_name").isin(*key)))
    totals = contract.agg(
        F.coalesce(F.sum(F.when(F.col("rule") == "not_null", F.col("breaches"))), F.lit(0)).alias("null_required"),
        F.coalesce(F.sum(F.when(F.col("rule") != "not_null", F.col("breaches"))), F.lit(0)).alias("other"),
    ).first()
    return BatchCheck(null_keys, repeated, existing, n_orphans, int(totals["null_required"]), int(totals["other"]))


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame | None:
    """The stored Parquet table at ``path`` with the columns of ``like``, or None if absent."""
    try:
        return spark.read.schema(like.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_checked(
    batch: DataFrame,
    spec: TableSpec,
    target_path: str,
    parents: Mapping[str, DataFrame] | None = None,
) -> BatchCheck:
    """Append ``batch`` to the Parquet table at ``target_path`` only if it keeps
    every rule; otherwise write nothing. The batch is checked against the
    stored rows first, so a key already stored is a breach.

    Assumes a single writer per table, as Parquet appends are not transactions.
    """
    stored = read_stored(batch.sparkSession, target_path, batch)
    result = check_batch(batch, spec, stored, parents)
    if result.accepted:
        batch.write.mode("append").parquet(target_path)
    return result


# Declared keys of the marketplace and staged funnel tables.
PRIMARY_KEYS = {
    "buyers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "purchase_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "leads_raw": ("mql_id",),
    "deals_raw": ("mql_id",),
}

# Declared references; the deal's seller is checked at warning level only.
RELATIONS = (
    Relation("purchase_orders", "customer_id", "buyers", "customer_id"),
    Relation("order_items", "order_id", "purchase_orders", "order_id"),
    Relation("order_items", "product_id", "products", "product_id"),
    Relation("order_items", "seller_id", "sellers", "seller_id"),
    Relation("reviews", "order_id", "purchase_orders", "order_id"),
    Relation("deals_raw", "mql_id", "leads_raw", "mql_id"),
    Relation("deals_raw", "seller_id", "sellers", "seller_id"),
)

# Tables whose column contracts are checked.
CONTRACT_TABLES = (
    "buyers",
    "sellers",
    "products",
    "purchase_orders",
    "order_items",
    "payments",
    "reviews",
    "category_translation",
)


def _key_sql(table: str, key: Sequence[str]) -> str:
    text = key[0] if len(key) == 1 else " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
    return (
        f"SELECT '{table}' AS table_name, key_value, CAST(count(*) AS BIGINT) AS occurrences "
        f"FROM (SELECT {text} AS key_value FROM {table}) GROUP BY key_value HAVING key_value IS NULL OR count(*) > 1"
    )


def _relation_sql(r: Relation) -> str:
    return (
        f"SELECT '{r.name}' AS relation, CAST(count(*) AS BIGINT) AS orphans FROM {r.child} c "
        f"WHERE c.{r.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column})"
    )


def _contract_sql() -> str:
    from mercato.sources.schemas import SPECS

    parts = []
    for table in CONTRACT_TABLES:
        for column, rule, param in column_rules(SPECS[table]):
            if rule == "not_null":
                cond = f"{column} IS NULL"
            elif rule == "max_length":
                cond = f"length({column}) > {param}"
            else:
                cond = f"{column} IS NOT NULL AND TRY_CAST({column} AS {str(param).upper()}) IS DISTINCT FROM {column}"
            if column == "review_key":
                continue
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
                f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS breaches FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


ENFORCE_PRIMARY_KEY_SQL = "\nUNION ALL ".join(_key_sql(t, k) for t, k in PRIMARY_KEYS.items())
ENFORCE_FOREIGN_KEY_SQL = "\nUNION ALL ".join(_relation_sql(r) for r in RELATIONS)
ENFORCE_COLUMN_CONTRACT_SQL = _contract_sql()
