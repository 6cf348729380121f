"""Review questions: scores overall, by lateness, by category and by seller.

Scores are averaged over every review row, repeats included. Measures over
item × review pairs (per category, per seller) weigh multi-item orders and
repeated review rows more, as a join of items and reviews on ``order_id``
does. To keep that join many-to-one, reviews are summed per order first
(score total and number of scored rows) and each item row carries its
order's totals; the pair totals are ``score_sum`` and ``score_n`` summed
over item rows, so no pair is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import MICROS_PER_SECOND, exact_mean, exact_mean_from_parts, is_late, mean_duration, percent
from mercato.functions.text import without_marks
from mercato.plans.common import CATEGORY, ENGLISH, product_categories
from mercato.plans.logistics import items_per_order_key


def avg_review_score(reviews: DataFrame) -> DataFrame:
    """Exact mean of non-NULL scores, rounded once to 2 places."""
    return reviews.agg(exact_mean(F.col("review_score"), 0, 2, 10).alias("avg_review_score"))


AVG_REVIEW_SCORE_SQL = """
SELECT CAST(CASE WHEN count(review_score) = 0 THEN NULL ELSE
  CAST((2 * 100 * CAST(sum(review_score) AS HUGEINT) + count(review_score)) // (2 * count(review_score)) AS DECIMAL(18,0)) * 0.01
  END AS DECIMAL(10,2)) AS avg_review_score FROM reviews
"""

LATE_LABEL = "Late Delivery"
ON_TIME_LABEL = "On-Time Delivery"


def review_score_by_lateness(purchase_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean score of reviews on late and on on-time delivered orders."""
    delivered = purchase_orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        F.when(
            is_late(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")), F.lit(LATE_LABEL)
        )
        .otherwise(F.lit(ON_TIME_LABEL))
        .alias("delivery_status"),
    )
    scored = reviews_per_order(reviews).join(delivered, "order_id")
    return (
        scored.groupBy("delivery_status")
        .agg(F.sum("score_sum").alias("s"), F.sum("score_n").alias("n"))
        .select("delivery_status", exact_mean_from_parts(F.col("s"), F.col("n"), 0, 2, 10).alias("avg_review_score"))
        .orderBy("delivery_status")
    )


REVIEW_SCORE_BY_LATENESS_SQL = """
SELECT CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 'Late Delivery' ELSE 'On-Time Delivery' END AS delivery_status,
  CAST(CASE WHEN count(r.review_score) = 0 THEN NULL ELSE
  CAST((2 * 100 * CAST(sum(r.review_score) AS HUGEINT) + count(r.review_score)) // (2 * count(r.review_score)) AS DECIMAL(18,0)) * 0.01
  END AS DECIMAL(10,2)) AS avg_review_score
FROM reviews r JOIN purchase_orders o ON r.order_id = o.order_id
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Review rows per score, lowest score first."""
    return (
        reviews.groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("count_review"))
        .orderBy(F.col("review_score").asc_nulls_last())
    )


REVIEW_SCORE_DISTRIBUTION_SQL = """
SELECT review_score, CAST(count(*) AS BIGINT) AS count_review FROM reviews
GROUP BY review_score ORDER BY review_score NULLS LAST
"""


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Per ``order_id`` with reviews: ``score_sum``, ``score_n`` (non-NULL scores)
    and ``review_rows``."""
    return reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count(F.lit(1)).alias("review_rows"),
    )


def pair_scores_per_key(order_items: DataFrame, reviews: DataFrame, key: str) -> DataFrame:
    """Per ``key`` over item × review pairs: ``score_sum`` and ``score_n``."""
    return (
        items_per_order_key(order_items, key)
        .join(reviews_per_order(reviews), "order_id")
        .groupBy(key)
        .agg(
            F.sum(F.col("item_rows") * F.col("score_sum")).alias("score_sum"),
            F.sum(F.col("item_rows") * F.col("score_n")).alias("score_n"),
        )
    )


def category_pair_scores(
    order_items: DataFrame, products: DataFrame, reviews: DataFrame, category_translation: DataFrame
) -> DataFrame:
    """Per (category, English name): ``score_sum`` and ``score_n`` over item × review pairs."""
    return (
        pair_scores_per_key(order_items, reviews, "product_id")
        .join(product_categories(products, category_translation), "product_id")
        .groupBy(CATEGORY, ENGLISH)
        .agg(F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"))
    )


def lowest_rated_categories(
    order_items: DataFrame, products: DataFrame, reviews: DataFrame, category_translation: DataFrame
) -> DataFrame:
    """Mean pair score per category, lowest first."""
    return (
        category_pair_scores(order_items, products, reviews, category_translation)
        .select(
            CATEGORY,
            ENGLISH,
            exact_mean_from_parts(F.col("score_sum"), F.col("score_n"), 0, 2, 10).alias("avg_review_score"),
        )
        .orderBy(F.col("avg_review_score").asc_nulls_last(), F.col(CATEGORY).asc_nulls_last())
    )


LOWEST_RATED_CATEGORIES_SQL = """
SELECT p.product_category_name, t.product_category_name_english,
  CAST(CASE WHEN count(r.review_score) = 0 THEN NULL ELSE
  CAST((2 * 100 * CAST(sum(r.review_score) AS HUGEINT) + count(r.review_score)) // (2 * count(r.review_score)) AS DECIMAL(18,0)) * 0.01
  END AS DECIMAL(10,2)) AS avg_review_score
FROM order_items i
JOIN products p ON i.product_id = p.product_id
JOIN reviews r ON i.order_id = r.order_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
GROUP BY 1, 2 ORDER BY avg_review_score, 1 NULLS LAST
"""


def seller_ratings(order_items: DataFrame, reviews: DataFrame, best_first: bool = True) -> DataFrame:
    """Mean pair score per seller; ``best_first`` ranks best to worst, else worst to best."""
    out = pair_scores_per_key(order_items, reviews, "seller_id").select(
        "seller_id", exact_mean_from_parts(F.col("score_sum"), F.col("score_n"), 0, 2, 10).alias("avg_rating")
    )
    order = F.col("avg_rating").desc() if best_first else F.col("avg_rating").asc_nulls_last()
    return out.orderBy(order, F.col("seller_id").asc_nulls_last())


def best_rated_sellers(order_items: DataFrame, reviews: DataFrame) -> DataFrame:
    return seller_ratings(order_items, reviews, best_first=True)


def worst_rated_sellers(order_items: DataFrame, reviews: DataFrame) -> DataFrame:
    return seller_ratings(order_items, reviews, best_first=False)


SELLER_RATINGS_SQL = """
SELECT i.seller_id,
  CAST(CASE WHEN count(r.review_score) = 0 THEN NULL ELSE
  CAST((2 * 100 * CAST(sum(r.review_score) AS HUGEINT) + count(r.review_score)) // (2 * count(r.review_score)) AS DECIMAL(18,0)) * 0.01
  END AS DECIMAL(10,2)) AS avg_rating
FROM order_items i JOIN reviews r ON i.order_id = r.order_id
GROUP BY i.seller_id ORDER BY avg_rating DESC, i.seller_id NULLS LAST
"""


WORST_RATED_SELLERS_SQL = SELLER_RATINGS_SQL.replace(
    "ORDER BY avg_rating DESC, i.seller_id NULLS LAST", "ORDER BY avg_rating, i.seller_id NULLS LAST"
)


def avg_review_response_time(reviews: DataFrame) -> DataFrame:
    """Mean answer-minus-creation time in whole seconds; negative values count."""
    return reviews.agg(
        mean_duration(F.col("review_creation_date"), F.col("review_answer_timestamp"), MICROS_PER_SECOND).alias(
            "avg_time_to_respond_seconds"
        )
    )


AVG_REVIEW_RESPONSE_TIME_SQL = """
SELECT CAST(CASE WHEN count(d) = 0 THEN NULL ELSE sum(d) // (CAST(count(d) AS HUGEINT) * 1000000) END AS BIGINT) AS avg_time_to_respond_seconds
FROM (SELECT CAST(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS HUGEINT) AS d FROM reviews)
"""


def review_text_coverage(reviews: DataFrame) -> DataFrame:
    """Per score (NULL a group): review rows, rows with a non-empty title,
    rows with a non-empty message, and the percentage with a message (exact,
    rounded once to 2 places). Blank text counts as no text."""
    has_title = F.length(F.trim(F.col("review_comment_title"))) > 0
    has_message = F.length(F.trim(F.col("review_comment_message"))) > 0
    return (
        reviews.groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(has_title).alias("with_title"),
            F.count_if(has_message).alias("with_message"),
        )
        .select(
            "review_score",
            "reviews",
            "with_title",
            "with_message",
            percent(F.col("with_message"), F.col("reviews")).alias("pct_with_message"),
        )
        .orderBy(F.col("review_score").asc_nulls_last())
    )


REVIEW_TEXT_COVERAGE_SQL = """
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews,
  CAST(count(*) FILTER (WHERE length(trim(review_comment_title)) > 0) AS BIGINT) AS with_title,
  CAST(count(*) FILTER (WHERE length(trim(review_comment_message)) > 0) AS BIGINT) AS with_message,
  CAST(CAST((2 * 10000 * CAST(count(*) FILTER (WHERE length(trim(review_comment_message)) > 0) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) AS pct_with_message
FROM reviews GROUP BY review_score ORDER BY review_score NULLS LAST
"""


def review_phrases_by_score(reviews: DataFrame) -> DataFrame:
    """Every word and pair of neighbouring words in titles and messages, with its reviews and their mean score.

    Case, diacritic marks and punctuation don't matter. A review counts once
    for a phrase; reviews without a score don't count.
    """

    def phrases(text: Column) -> Column:
        words = F.regexp_extract_all(without_marks(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
        pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
        return F.concat(words, F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))))

    texts = (F.coalesce(c, F.lit("")) for c in ("review_comment_title", "review_comment_message"))
    rows = reviews.where("review_score IS NOT NULL").select("review_score", F.explode(F.array_distinct(F.concat(*map(phrases, texts)))).alias("phrase"))
    return rows.groupBy("phrase").agg(F.count(F.lit(1)).alias("reviews"), exact_mean(F.col("review_score"), 0, 2, 10).alias("avg_score"))


REVIEW_PHRASES_BY_SCORE_SQL = """
WITH w AS (
  SELECT r.row, review_score, regexp_extract_all(strip_accents(lower(t)), '[\\p{L}\\p{Nd}]+') AS words
  FROM (SELECT row_number() OVER () AS row, * FROM reviews WHERE review_score IS NOT NULL) r, unnest([review_comment_title, review_comment_message]) AS u(t) WHERE t IS NOT NULL),
p AS (SELECT row, review_score, unnest(words || list_transform(list_zip(words[:-2], words[2:]), lambda z: z[1] || ' ' || z[2])) AS phrase FROM w),
d AS (SELECT DISTINCT * FROM p)
SELECT phrase, count(*) AS reviews, CAST(CAST((200 * CAST(sum(review_score) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_score
FROM d GROUP BY phrase
"""
