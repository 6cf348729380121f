"""Where buyers and sellers are: delivery by distance, the nearest sellers, and one spelling for each city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.metrics import MICROS_PER_SECOND, exact_mean_from_parts, is_late, micros_between, percent, truncated_mean_from_parts
from mercato.functions.text import plain_text
from mercato.plans.common import CATEGORY, salted_join
from mercato.plans.logistics import DELIVERED, ESTIMATED, PURCHASE
from mercato.session import stored

EARTH_RADIUS_KM = 6371
BAND_KM = 250
#: Sides in degrees of the cells in which nearest sellers are searched, each a part of the one before.
CELL_DEGREES = (5, 1.25)


def prefix_positions(geolocation: DataFrame) -> DataFrame:
    """``prefix`` with the mean latitude and longitude (degrees) of its samples inside the region."""
    inside = F.col("geolocation_lat").between(-34, 5) & F.col("geolocation_lng").between(-74, -34)
    lat, lng = (F.sum(f"geolocation_{c}").cast("double") / F.count(F.lit(1)) for c in ("lat", "lng"))
    return geolocation.where(inside).groupBy(F.col("geolocation_zip_code_prefix").alias("prefix")).agg(lat.alias("lat"), lng.alias("lng"))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance on the sphere between two points in degrees (haversine)."""
    lat, lng = (F.pow(F.sin(F.radians(b - a) / 2), 2) for a, b in ((lat_a, lat_b), (lng_a, lng_b)))
    half = lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def delivery_by_distance(
    order_items: DataFrame, purchase_orders: DataFrame, buyers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Freight, delivery time and lateness of item rows by the distance from seller to buyer, in bands of 250 km.

    Items whose seller, buyer or either position is unknown form the NULL band.
    Item rows are summed by seller and buyer prefix before they meet sellers
    and positions, so a large seller is as many rows as it has prefixes.
    """
    to = buyers.select("customer_id", F.col("customer_zip_code_prefix").alias("to_prefix"))
    orders = purchase_orders.select("order_id", "customer_id", PURCHASE, DELIVERED, ESTIMATED).join(to, "customer_id", "left")
    took = micros_between(F.col(PURCHASE), F.col(DELIVERED))
    sums = ("items", "freight", "freights", "micros", "timed", "delivered", "late")
    pairs = (
        order_items.select("order_id", "seller_id", "freight_value")
        .join(orders, "order_id", "left")
        .groupBy("seller_id", "to_prefix")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("freight_value").alias("freight"),
            F.count("freight_value").alias("freights"),
            F.sum(took.cast("decimal(38,0)")).alias("micros"),
            F.count(took).alias("timed"),
            F.count(DELIVERED).alias("delivered"),
            F.count_if(is_late(F.col(DELIVERED), F.col(ESTIMATED))).alias("late"),
        )
    )
    positions = prefix_positions(geolocation)
    start, end = (positions.select(*(F.col(c).alias(f"{side}_{c}") for c in positions.columns)) for side in ("from", "to"))
    distance = great_circle_km(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"))
    return (
        pairs.join(sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from_prefix")), "seller_id", "left")
        .join(start, "from_prefix", "left")
        .join(end, "to_prefix", "left")
        .groupBy((F.floor(distance / BAND_KM) * BAND_KM).cast("int").alias("distance_km"))
        .agg(*(F.sum(c).alias(c) for c in sums))
        .select(
            "distance_km",
            "items",
            exact_mean_from_parts(F.col("freight"), F.col("freights"), 2).alias("avg_freight"),
            truncated_mean_from_parts(F.col("micros"), F.col("timed"), MICROS_PER_SECOND).alias("avg_delivery_seconds"),
            percent(F.col("late"), F.col("delivered")).alias("late_item_pct"),
        )
    )


DELIVERY_BY_DISTANCE_SQL = """
WITH g AS (
  SELECT geolocation_zip_code_prefix AS prefix, CAST(sum(geolocation_lat) AS DOUBLE) / count(*) AS lat, CAST(sum(geolocation_lng) AS DOUBLE) / count(*) AS lng
  FROM geolocation WHERE geolocation_lat BETWEEN -34 AND 5 AND geolocation_lng BETWEEN -74 AND -34 GROUP BY 1),
i AS (
  SELECT i.freight_value, epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS micros,
    o.order_delivered_customer_date IS NOT NULL AS delivered, coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS late,
    CASE WHEN f.lat IS NOT NULL AND t.lat IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(t.lat - f.lat) / 2), 2) + cos(radians(f.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lng - f.lng) / 2), 2)))) END AS km
  FROM order_items i LEFT JOIN purchase_orders o ON i.order_id = o.order_id LEFT JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN sellers s ON i.seller_id = s.seller_id LEFT JOIN g f ON s.seller_zip_code_prefix = f.prefix LEFT JOIN g t ON b.customer_zip_code_prefix = t.prefix),
a AS (
  SELECT CAST(floor(km / 250) * 250 AS INTEGER) AS distance_km, count(*) AS items, CAST(sum(freight_value) * 100 AS HUGEINT) AS cents, count(freight_value) AS freights,
    CAST(sum(micros) AS HUGEINT) AS micros, count(micros) AS timed, count(*) FILTER (WHERE delivered) AS delivered, count(*) FILTER (WHERE late) AS late
  FROM i GROUP BY 1)
SELECT distance_km, items,
  CASE WHEN freights > 0 THEN CAST(CAST((2 * cents + freights) // (2 * freights) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_freight,
  CASE WHEN timed > 0 THEN CAST(micros // (CAST(timed AS HUGEINT) * 1000000) AS BIGINT) END AS avg_delivery_seconds,
  CASE WHEN delivered > 0 THEN CAST(CAST((20000 * CAST(late AS HUGEINT) + delivered) // (2 * delivered) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(7,2)) END AS late_item_pct
FROM a
"""


def in_cells(rows: DataFrame) -> DataFrame:
    """``rows`` with ``at``, the point of ``lat`` and ``lng`` on a sphere of radius 1, and ``cells``, the cell of each size that holds it."""
    lat, lng = F.radians("lat"), F.radians("lng")
    at = F.struct((F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z"))
    cells = F.array(*(F.concat_ws(" ", F.floor(F.col("lat") / size), F.floor(F.col("lng") / size)) for size in CELL_DEGREES))
    return rows.select("*", at.alias("at"), cells.alias("cells"))


def offers_by_place(order_items: DataFrame, products: DataFrame, sellers: DataFrame, positions: DataFrame) -> DataFrame:
    """The first ``seller_id`` for each category and prefix where a seller offers it."""
    sold = order_items.select("seller_id", "product_id").distinct().join(products.select("product_id", CATEGORY), "product_id").where(F.col(CATEGORY).isNotNull())
    places = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("prefix")).join(positions, "prefix")
    return sold.select("seller_id", CATEGORY).distinct().join(places, "seller_id").groupBy(CATEGORY, "prefix", "lat", "lng").agg(F.min("seller_id").alias("seller_id"))


def nearest_sellers(buyers: DataFrame, sellers: DataFrame, order_items: DataFrame, products: DataFrame, geolocation: DataFrame) -> DataFrame:
    """The nearest seller of every category for every prefix where buyers live, however far; of equally near ones the first id.

    Cells of buyers are compared with cells of sellers, large ones first. A cell of sellers is left out where all of it
    is farther from all buyers of a cell than some other seller of the category. What remains is compared
    seller by seller, so a place meets few sellers and none that could be the nearest is left out. Places and sellers
    without a position are left out.
    """
    positions = stored(prefix_positions(geolocation), "positions")
    offers = stored(in_cells(offers_by_place(order_items, products, sellers, positions)), "offers")
    places = stored(in_cells(buyers.select(F.col("customer_zip_code_prefix").alias("prefix")).distinct().join(positions, "prefix")), "places")
    # Few bytes become many rows, so they are spread by number, not by size.
    tasks = int(buyers.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def squared(sides: list[Column]) -> Column:
        return sides[0] * sides[0] + sides[1] * sides[1] + sides[2] * sides[2]

    def boxes(side: str) -> list[Column]:
        return [bound(f"at.{c}").alias(f"{side}_{name}_{c}") for name, bound in (("low", F.min), ("high", F.max)) for c in "xyz"]

    near = None
    for depth in range(len(CELL_DEGREES)):
        outer = F.col("cells")[depth - 1] if depth else F.lit("")
        homes = places.groupBy(outer.alias("home"), F.col("cells")[depth].alias("inner_home")).agg(*boxes("home"))
        shops = offers.groupBy(CATEGORY, outer.alias("cell"), F.col("cells")[depth].alias("inner")).agg(*boxes("shop"), F.min("at").alias("one"))
        if near is None:  # at first, every cell of buyers meets every large cell of each category: their number is bounded by the region
            near = salted_join(homes.withColumn("cell", F.lit("")), shops, "cell", "inner_home")
        else:
            near = near.join(homes, "home").repartition(tasks, "inner_home").join(shops, [CATEGORY, "cell"])
        least = squared([F.greatest(F.col(f"shop_low_{c}") - F.col(f"home_high_{c}"), F.col(f"home_low_{c}") - F.col(f"shop_high_{c}"), F.lit(0.0)) for c in "xyz"])
        reach = squared([F.greatest(F.col(f"one.{c}") - F.col(f"home_low_{c}"), F.col(f"home_high_{c}") - F.col(f"one.{c}")) for c in "xyz"])
        near = near.groupBy("inner_home", CATEGORY).agg(F.min(reach).alias("reach"), F.collect_list(F.struct("inner", least.alias("least"))).alias("inner"))
        # A little more than the reach, as both are rounded.
        inside = F.filter("inner", lambda c: c["least"] <= F.col("reach") * (1 + 1e-9) + 1e-15)
        near = near.select(F.col("inner_home").alias("home"), CATEGORY, F.explode(F.transform(inside, lambda c: c["inner"])).alias("cell"))

    smallest = F.col("cells")[len(CELL_DEGREES) - 1]
    homes = places.select(smallest.alias("home"), "prefix", F.col("lat").alias("home_lat"), F.col("lng").alias("home_lng"))
    shops = offers.select(CATEGORY, smallest.alias("cell"), "lat", "lng", "seller_id")
    found = near.join(homes, "home").repartition(tasks, "prefix").join(shops, [CATEGORY, "cell"])
    distance = great_circle_km(F.col("home_lat"), F.col("home_lng"), F.col("lat"), F.col("lng"))
    found = found.groupBy("prefix", CATEGORY).agg(F.min(F.struct(distance.alias("km"), "seller_id")).alias("nearest"))
    return found.select(F.col("prefix").alias("customer_zip_code_prefix"), CATEGORY, "nearest.seller_id", F.col("nearest.km").alias("distance_km"))


NEAREST_SELLERS_SQL = """
WITH g AS (
  SELECT geolocation_zip_code_prefix AS prefix, CAST(sum(geolocation_lat) AS DOUBLE) / count(*) AS lat, CAST(sum(geolocation_lng) AS DOUBLE) / count(*) AS lng
  FROM geolocation WHERE geolocation_lat BETWEEN -34 AND 5 AND geolocation_lng BETWEEN -74 AND -34 GROUP BY 1),
s AS (
  SELECT p.product_category_name, g.*, min(s.seller_id) AS seller_id
  FROM order_items i JOIN products p ON i.product_id = p.product_id JOIN sellers s ON i.seller_id = s.seller_id JOIN g ON s.seller_zip_code_prefix = g.prefix
  WHERE p.product_category_name IS NOT NULL GROUP BY ALL),
d AS (
  SELECT b.prefix AS customer_zip_code_prefix, s.product_category_name, s.seller_id,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.lat - b.lat) / 2), 2) + cos(radians(b.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - b.lng) / 2), 2)))) AS distance_km
  FROM g b CROSS JOIN s WHERE b.prefix IN (SELECT customer_zip_code_prefix FROM buyers))
SELECT customer_zip_code_prefix, product_category_name, arg_min(seller_id, (distance_km, seller_id)) AS seller_id, min(distance_km) AS distance_km FROM d GROUP BY 1, 2
"""


def city_spellings(buyers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """``city``, each text that names one, its ``city_rows``, and ``plain``, what all spellings of one city have in common."""
    columns = [(buyers, "customer_city"), (sellers, "seller_city"), (geolocation, "geolocation_city")]
    rows = [table.select(F.col(column).alias("city")) for table, column in columns]
    spellings = rows[0].unionByName(rows[1]).unionByName(rows[2]).where("city IS NOT NULL").groupBy("city").agg(F.count(F.lit(1)).alias("city_rows"))
    return spellings.withColumn("plain", plain_text(F.col("city")))


def standard_cities(spellings: DataFrame) -> DataFrame:
    """``plain``, ``standard_city``, its most frequent spelling (of several the first in code point order), and all its rows."""
    best = F.min(F.struct(-F.col("city_rows"), "city"))["city"]
    return spellings.groupBy("plain").agg(best.alias("standard_city"), F.sum("city_rows").alias("all_rows"))


def standardize_city_names(buyers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every spelling of a city with its number of rows and the city's most frequent spelling.

    Spellings name one city if they differ only in case, diacritic marks and white space.
    """
    spellings = city_spellings(buyers, sellers, geolocation)
    return spellings.join(standard_cities(spellings), "plain").select("city", "city_rows", "standard_city")


STANDARDIZE_CITY_NAMES_SQL = """
WITH c AS (
  SELECT city, count(*) AS city_rows, trim(regexp_replace(lower(strip_accents(city)), '\\s+', ' ', 'g')) AS plain
  FROM (SELECT customer_city AS city FROM buyers UNION ALL SELECT seller_city FROM sellers UNION ALL SELECT geolocation_city FROM geolocation)
  WHERE city IS NOT NULL GROUP BY city)
SELECT city, city_rows, first_value(city) OVER (PARTITION BY plain ORDER BY city_rows DESC, city) AS standard_city FROM c
"""


def shortened(text: Column, prefix: int = 16) -> Column:
    """What the start of ``text`` becomes without any two, one or none of its characters.

    Two texts that one or two insertions, deletions or replacements turn into
    each other share one of these, also if only their first ``prefix`` characters are used.
    """

    def without_one(word: Column) -> Column:
        places = F.when(F.length(word) > 0, F.sequence(F.lit(1), F.length(word))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))

    start = F.substr(text, F.lit(1), F.lit(prefix))
    once = without_one(start)
    return F.array_distinct(F.concat(F.array(start), once, F.flatten(F.transform(once, without_one))))


def misspelled_cities(buyers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Cities whose name is one or two typing errors away from that of a city with more rows, with the likeliest such city.

    Names are compared without case, diacritic marks and extra white space. The
    likeliest city has the fewest errors, then the most rows, then comes first
    in code point order. Only names with a common shortened form are compared.
    """
    cities = stored(standard_cities(city_spellings(buyers, sellers, geolocation)).where("plain <> ''"), "cities")
    forms = cities.select("*", F.explode(shortened(F.col("plain"))).alias("form"))
    one, two = (forms.select("form", *(F.col(c).alias(f"{c}_{k}") for c in cities.columns)) for k in "ab")
    pairs = one.join(two, "form").where("all_rows_a < all_rows_b AND abs(length(plain_a) - length(plain_b)) <= 2").drop("form").distinct()
    errors = F.levenshtein("plain_a", "plain_b", 2)
    likely = F.min(F.struct("errors", (-F.col("all_rows_b")).alias("rows"), F.col("standard_city_b").alias("city")))
    found = pairs.withColumn("errors", errors).where("errors > 0").groupBy("standard_city_a", "all_rows_a").agg(likely.alias("likely"))
    return found.select(
        F.col("standard_city_a").alias("city"), F.col("all_rows_a").alias("city_rows"), F.col("likely.city").alias("likely_city"), (-F.col("likely.rows")).alias("likely_rows"), "likely.errors"
    )


MISSPELLED_CITIES_SQL = f"""
WITH c AS (
  SELECT standard_city AS city, CAST(sum(city_rows) AS BIGINT) AS city_rows, any_value(trim(regexp_replace(lower(strip_accents(standard_city)), '\\s+', ' ', 'g'))) AS plain
  FROM ({STANDARDIZE_CITY_NAMES_SQL}) GROUP BY standard_city HAVING plain <> ''),
p AS (SELECT a.city, a.city_rows, b.city AS likely_city, b.city_rows AS likely_rows, levenshtein(a.plain, b.plain) AS errors FROM c a JOIN c b ON a.city_rows < b.city_rows AND abs(length(a.plain) - length(b.plain)) <= 2)
SELECT city, city_rows, likely_city, likely_rows, CAST(errors AS INTEGER) AS errors FROM p WHERE errors <= 2
QUALIFY row_number() OVER (PARTITION BY city ORDER BY errors, likely_rows DESC, likely_city) = 1
"""
