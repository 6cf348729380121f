"""Building blocks shared by several plans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORY = "product_category_name"
ENGLISH = "product_category_name_english"


def product_categories(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """``product_id``, its category and the English name of exactly that category.

    The translation is a left match on the exact category text, so a NULL or
    untranslated category keeps its products with a NULL English name. The
    translation table is a category vocabulary; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles it otherwise.
    """
    return products.select("product_id", CATEGORY).join(
        category_translation.select(CATEGORY, ENGLISH), CATEGORY, "left"
    )


def join_on_key(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join two per-key tables on ``keys`` treating NULL keys as equal."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def salted_join(big: DataFrame, small: DataFrame, key: str, spread_by: str, buckets: int = 32, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` when one key value may hold a large
    share of ``big``'s rows.

    ``big`` rows get a salt from a hash of ``spread_by`` and ``small`` rows are
    repeated once per salt value, so a hot key is spread over ``buckets``
    join partitions instead of one. ``small`` grows ``buckets`` times, so it
    should be small relative to ``big``.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(buckets)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")
