"""Market models over the stored ads: a learned fair price and repost detection.

``fair_prices`` fits a gradient-boosted regression of the log asking price
on model, year, mileage, engine and gearbox with Spark ML (training and
scoring are distributed) and ranks current ads by how far they sit below
their estimate. No ad is priced by a model that has seen it.

``reposts`` pairs ads that describe one car under different ad ids. Only ads
that agree on the car and share one of a few words of their descriptions
are compared, so one seller's standard text does not pair different cars.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.functions.columns import ad_id_from_link, digits_number, evaluated_once
from dealscan.operators.components import components
from dealscan.operators.rank import global_rank, latest_rows
from dealscan.operators.sizing import broadcast_if_small
from dealscan.session import ensure_checkpoint_dir
from dealscan.sources.pages import ad_offers

FEATURES_CAT = ["car_model_code", "car_power", "car_transmission"]
FEATURES_NUM = ["car_year", "car_km"]


def _training_rows(stored: DataFrame) -> DataFrame:
    current = latest_rows(stored.select(*schemas.STORED_AD_COLUMNS))
    return current.where(F.col("car_price").isNotNull() & (F.col("car_price") > 0) &
                         F.col("car_year").isNotNull() & F.col("car_km").isNotNull()) \
        .withColumn("label", F.log(F.col("car_price").cast("double")))


def price_model(max_iter: int = 20, max_depth: int = 4, seed: int = 7) -> Pipeline:
    idx = StringIndexer(inputCols=FEATURES_CAT, outputCols=[f"{c}_i" for c in FEATURES_CAT], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in FEATURES_CAT], outputCols=[f"{c}_v" for c in FEATURES_CAT],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in FEATURES_CAT] + FEATURES_NUM, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[idx, enc, vec, gbt])


def fair_prices(stored: DataFrame) -> DataFrame:
    """Current ads with their estimated fair price, ranked by the gap below it (rank 1 = best deal).

    Each half of the ads is priced by a model fitted on the other half.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    rows = _training_rows(stored).withColumn("half", F.pmod(F.xxhash64("ad_id"), F.lit(2))).checkpoint()
    first, second = (rows.where(F.col("half") == half) for half in (0, 1))
    scored = price_model().fit(second).transform(first).union(price_model().fit(first).transform(second)) \
        .withColumn("fair_price", F.exp("prediction").cast(schemas.MONEY))
    out = scored.select(
        "ad_id", "car_model_code", "car_year", "car_km", "car_power", "car_transmission", "car_price",
        "fair_price",
        (F.col("car_price") - F.col("fair_price")).cast(schemas.GAP).alias("gap"),
        (F.col("car_price") / F.col("fair_price") - 1).cast("double").alias("gap_ratio"))
    return global_rank(out, ["gap_ratio", "ad_id"], "rank")


REPOSTS_SQL = r"""
WITH described AS (
  SELECT *, regexp_extract(url, '[^-]*$') AS id,
         list_distinct(list_filter(string_split_regex(lower(description), '[ \t\r\n]+'), lambda w: w <> '')) AS words,
         lower(brand) || chr(1) || lower(model_date) || chr(1) || lower(engine_name)
           || chr(1) || regexp_replace(mileage, '[^0-9]', '', 'g') AS car,
         least(length(brand), length(model_date), length(engine_name), length(regexp_replace(mileage, '[^0-9]', '', 'g'))) AS shortest,
         TRY_CAST(replace(price, '.', '') AS DECIMAL(12,2)) AS amount
  FROM offers
), ads AS (
  SELECT * FROM described WHERE len(words) > 0
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, capture_id DESC) = 1
)
SELECT a.id AS ad_id, b.id AS repost_id,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity,
       CAST(b.amount - a.amount AS DECIMAL(13,2)) AS price_change
FROM ads a JOIN ads b ON a.car = b.car AND a.shortest > 0 AND (a.captured_at, a.id) < (b.captured_at, b.id)
WHERE 5 * len(list_intersect(a.words, b.words)) >= 4 * len(list_distinct(a.words || b.words))
"""


def captured_offers(ad_pages: DataFrame, repost_pages: DataFrame) -> DataFrame:
    """Offer fields of both tables of captures; ``later`` is 0 for the first and 1 for the second."""
    pages = ad_pages.withColumn("later", F.lit(0)).unionByName(repost_pages.withColumn("later", F.lit(1)))
    return ad_offers(pages, extra=(F.col("later").alias("later"),))


def _described_pages(offers: DataFrame) -> DataFrame:
    """Pages with a description that is not blank, each with a number of its own (``page``)."""
    car = [F.lower("brand"), F.lower("model_date"), F.lower("engine_name"), F.regexp_replace("mileage", "[^0-9]", "")]
    return offers.where(F.col("description").rlike(r"[^ \t\r\n]")).select(
        F.monotonically_increasing_id().alias("page"), F.substring_index("url", "-", -1).alias("id"), "capture_id", "captured_at",
        F.array(*car).alias("car"), "later", digits_number("price", schemas.MONEY.simpleString()).alias("price"), "description")


def _words(text: str) -> Column:
    """The distinct words of a text column, whatever their case and spacing."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[ \t\r\n]+"), lambda w: w != ""))


def _comparable_ads(pages: DataFrame) -> DataFrame:
    """The latest page of each ad whose car is fully known and offered by another ad too.

    Descriptions are by far the largest column, so ads are chosen without them and only then looked up by page.
    """
    newest = Window.partitionBy("id").orderBy(F.desc("captured_at"), F.desc("capture_id"), "later", "page")
    latest = pages.select("page", "id", "capture_id", "captured_at", "later", "car").withColumn("n", F.row_number().over(newest)) \
        .where("n = 1 and forall(car, c -> coalesce(c, '') <> '')").select("page", "car")
    alone = latest.groupBy("car").agg(F.min("page").alias("page"), F.count(F.lit(1)).alias("ads")).where("ads = 1")
    return pages.join(latest.join(alone, "page", "left_anti"), "page", "left_semi") \
        .select("id", "captured_at", "car", "price", "description")


def _likely_pairs(ads: DataFrame) -> DataFrame:
    """Pairs of ads (``id_a``, captured first, and ``id_b``) that may share 80% of their words.

    Sorted by hash, such word sets share one of their first n - 0.8 n + 1 words. Each word is hashed together with the car,
    so that one number finds the ads to compare. Any other word that two ads share comes after the last one found in both, and
    after the first words of one of them; pairs that cannot reach 80% with all of those are left out before their
    descriptions are read.
    """
    hashes = F.array_sort(F.transform("words", lambda w: F.xxhash64("car", w)))
    front = F.slice(hashes, 1, F.expr("cast(size(words) - (4 * size(words) + 4) div 5 + 1 as int)"))
    keys = ads.select("id", "captured_at", F.size("words").alias("n"), F.posexplode(front).alias("at", "word"))
    left, right = (keys.select("word", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "captured_at", "n", "at"))) for side in "ab")
    return left.join(right, "word") \
        .where("struct(captured_at_a, id_a) < struct(captured_at_b, id_b) and 5 * least(n_a, n_b) >= 4 * greatest(n_a, n_b)") \
        .groupBy("id_a", "id_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("found"), F.max("at_a").alias("last_a"), F.max("at_b").alias("last_b")) \
        .where("9 * (found + least((4 * greatest(n_a, n_b) + 4) div 5, n_a - last_a, n_b - last_b) - 1) >= 4 * (n_a + n_b)") \
        .select("id_a", "id_b")


def reposts(offers: DataFrame) -> DataFrame:
    """Pairs of ads for one car: ``ad_id`` (captured first), ``repost_id``, ``similarity``, ``price_change``.

    ``offers`` holds offer fields of captures (see :func:`captured_offers`). Two ads are one car if brand, model year, engine and
    mileage agree, all known, and their descriptions share at least 80% of their distinct words, whatever the
    case and spacing. Pages without a description do not count; the price change is null where a price is no number.
    """
    ensure_checkpoint_dir(offers.sparkSession)
    ads = _comparable_ads(_described_pages(offers).checkpoint()).checkpoint()
    pairs = _likely_pairs(ads.select("id", "captured_at", "car", evaluated_once(_words("description").alias("words"))))
    for side in "ab":
        pairs = pairs.join(ads.select(*(F.col(c).alias(f"{c}_{side}") for c in ("id", "car", "description", "price"))), f"id_{side}")
    # Texts are less than half the size of their word lists, so they are split where they meet.
    words = evaluated_once(*(_words(f"description_{side}").alias(f"words_{side}") for side in "ab"))
    return pairs.select("id_a", "id_b", "car_a", "car_b", "price_a", "price_b", words) \
        .withColumn("both", F.when(F.col("car_a") == F.col("car_b"), F.size(F.array_intersect("words_a", "words_b")))) \
        .withColumn("either", F.size("words_a") + F.size("words_b") - F.col("both")).where("5 * both >= 4 * either") \
        .select(F.col("id_a").alias("ad_id"), F.col("id_b").alias("repost_id"), (F.col("both") / F.col("either")).alias("similarity"),
                (F.col("price_b") - F.col("price_a")).cast(schemas.GAP).alias("price_change"))


def reposted_cars(ad_pages: DataFrame, repost_pages: DataFrame) -> DataFrame:
    """Each car that was put up again under new ad ids: its ads, how long it has been for sale, and how its price moved.

    A car is a chain of reposts, however long. All captures of its ads count, also those without a description; the
    first and last price come from the captures that have one. Only pages of such ads are parsed for that.
    """
    pairs = reposts(captured_offers(ad_pages, repost_pages)).select(F.col("ad_id").alias("a"), F.col("repost_id").alias("b"))
    cars = components(pairs).toDF("ad_id", "car_id").checkpoint()
    wanted = broadcast_if_small(cars)

    def pages(table: DataFrame) -> DataFrame:
        return table.join(wanted.select("ad_id"), ad_id_from_link("url") == F.col("ad_id"), "left_semi")

    captures = captured_offers(pages(ad_pages), pages(repost_pages)).select(
        ad_id_from_link("url").alias("ad_id"), "captured_at", F.struct("captured_at", "capture_id", "later").alias("order"),
        digits_number("price", schemas.MONEY.simpleString()).alias("price")).join(wanted, "ad_id")
    priced = F.when(F.col("price").isNotNull(), F.col("order"))
    return captures.groupBy("car_id").agg(
        F.array_sort(F.collect_set("ad_id")).alias("ad_ids"), F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
        F.min_by("price", priced).alias("first_price"), F.max_by("price", priced).alias("last_price")).select(
            "car_id", "ad_ids", "first_seen", "last_seen", F.datediff("last_seen", "first_seen").alias("days_seen"), "first_price", "last_price",
            (F.col("last_price") - F.col("first_price")).cast(schemas.GAP).alias("price_change"))
