"""Search scans: targets, result pages, cards, recency and the active ad ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscan.functions import columns as C
from dealscan.operators.sizing import is_small
from dealscan.sources import pages as P

SEARCH_URL_PREFIX = "https://ads.example.com/autos-e-pecas/carros/"


def targets_from(targets: DataFrame, start: int = 0) -> DataFrame:
    """Resume a scan at a 0-based target position, keeping that target and all after it."""
    return targets.where(F.col("pos") >= F.lit(start)).select("pos", "model_code")


def model_code_aliases(targets: DataFrame) -> DataFrame:
    """Search code, its alias, the stored code and the code used for guide lookups."""
    code = F.lower(F.trim(F.col("model_code")))
    return targets.select(
        "pos", "model_code",
        C.model_code_alias(code).alias("alias"),
        F.upper(C.model_code_alias(code)).alias("stored_code"),
        F.upper(code).alias("price_code"),
    )


def target_brands(targets: DataFrame) -> DataFrame:
    """Brand of each target model; a model the lookup does not know is rejected."""
    code = F.lower(F.trim(F.col("model_code")))
    return targets.select(
        "pos", "model_code", code.alias("code"), C.brand_from_model(code).alias("brand"),
    ).withColumn("reject_reason", F.when(F.col("brand").isNull(), F.lit("unknown model")))


def latest_extracted(pages: DataFrame, extract, key: str = "url", ts: str = "captured_at") -> DataFrame:
    """``extract`` (pages to rows that keep ``key`` and ``ts``) over the latest capture of each key only.

    The latest time per key is a partial aggregate over two page columns,
    so finding it parses no HTML. When that table (one row per key) is
    proven small it is broadcast and only the latest pages are parsed, where
    they were read. Otherwise every page is parsed where it lies and a
    semi-join keeps the rows of the latest captures, so only the small
    extracted rows cross a shuffle (AQE splits a key holding many of them).
    Either way each page is parsed once.
    """
    latest = pages.groupBy(key).agg(F.max(ts).alias(ts))
    if is_small(latest):
        return extract(pages.join(F.broadcast(latest), [key, ts], "left_semi"))
    return extract(pages).join(latest, [key, ts], "left_semi")


def search_cards(pages: DataFrame, card_class: str = P.CARD_CLASS) -> DataFrame:
    return P.search_cards(pages, card_class)


def latest_cards(pages: DataFrame, card_class: str = P.CARD_CLASS) -> DataFrame:
    """Cards of the latest capture of each search page url (see :func:`latest_extracted`).

    A latest capture without cards contributes none, even when an older
    capture of the same url had some.
    """
    return latest_extracted(pages, lambda p: P.search_cards(p, card_class))


def recent(cards: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    """Cards posted at or after ``as_of - days x 24h`` (``as_of`` defaults to each page's capture)."""
    ref = F.col("captured_at") if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    since = ref - F.make_dt_interval(F.lit(days))
    return cards.where(F.col("posted_at").isNotNull() & (F.col("posted_at") >= since))


def recent_cards(pages: DataFrame, days: int = 30, as_of=None) -> DataFrame:
    return recent(P.search_cards(pages), days, as_of).select(
        "url", "captured_at", "pos", "model_code", "ad_link", "ad_id", "posted_at")


def active_ad_ids(pages: DataFrame) -> DataFrame:
    """Distinct (stored model code, ad id) over all cards of each url's latest capture.

    Taken before any recency or date check, so a card with an unreadable
    date still keeps its ad alive.
    """
    cards = latest_extracted(pages, lambda p: P.cards(p, keep=("url", "captured_at", "model_code")))
    return cards.select(F.upper("model_code").alias("model_code"), F.col("ad_id").cast("string")).distinct()


def scanned_models(pages: DataFrame) -> DataFrame:
    """Stored model codes of the searches in the scan (``ka-mais`` stays ``KA-MAIS``)."""
    return pages.select(F.upper("model_code").alias("car_model_code")).distinct()


def latest_ad_pages(ad_pages: DataFrame) -> DataFrame:
    """Latest capture per ad link (ties to the highest capture id), without the HTML."""
    best = F.max(F.struct("captured_at", "capture_id"))
    return ad_pages.select("url", "captured_at", "capture_id").groupBy("url").agg(best.alias("b")) \
        .select(F.col("url").alias("_page_url"), F.col("b.captured_at").alias("page_captured_at"),
                F.col("b.capture_id").alias("capture_id"))


def card_captures(cards: DataFrame, ad_pages: DataFrame) -> DataFrame:
    """Each card with the latest captured page of its ad, or ``not captured``."""
    pages = latest_ad_pages(ad_pages)
    joined = cards.join(pages, cards["ad_link"] == pages["_page_url"], "left")
    return joined.withColumn("reject_reason", F.when(F.col("capture_id").isNull(), F.lit("not captured"))) \
        .drop("_page_url")


def search_page_plan(pages: DataFrame, per_page: int = 50) -> DataFrame:
    """The result pages each search needs, from the count on its latest first page."""
    firsts = pages.where(F.col("page") == 1).withColumn(
        "_search", F.concat_ws("\u0001", "brand", "model_code"))
    latest = latest_extracted(firsts, lambda p: p.select(
        "brand", "model_code", "captured_at", "_search", P.result_total(F.col("html")).alias("total")),
        key="_search")
    counts = latest.where(F.col("total").isNotNull()).dropDuplicates(["brand", "model_code"])
    counts = counts.withColumn("pages", P.pages_for_total(F.col("total"), per_page))
    planned = counts.select("brand", "model_code", F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page"))
    return planned.select("brand", "model_code", F.col("page").cast("int").alias("page"),
                          search_url(F.col("page"), F.lit(28)).alias("url"))


def search_url(page: Column, year_code: Column) -> Column:
    """Address of a result page of the search for ``brand`` and ``model_code``."""
    site_brand = F.lower(F.regexp_replace(F.col("brand"), r"^(GM-|VW-)", ""))
    return F.concat(F.lit(SEARCH_URL_PREFIX), site_brand, F.lit("/"), F.col("model_code"),
                    F.lit("?o="), page.cast("string"), F.lit("&re="), year_code.cast("string"))


def first_year_searches(pages: DataFrame, first: int = 2012, last: int = 2019) -> DataFrame:
    """The first request of every search for each first model year, so that a scan can skip older cars.

    The site counts years from 30 for 2012. A search whose result count was
    never read is planned too.
    """
    searches = pages.select("brand", "model_code").distinct()
    years = searches.withColumn("first_year", F.explode(F.sequence(F.lit(first), F.lit(last))))
    code = F.col("first_year") - F.lit(2012 - 30)
    return years.select("brand", "model_code", "first_year", code.cast("string").alias("year_code"), search_url(F.lit(1), code).alias("url"))


def first_page_links(pages: DataFrame, max_page: int = 4, link_class: str = P.CARD_CLASS) -> DataFrame:
    """Links on the first ``max_page`` result pages of each latest capture, duplicates kept."""
    shallow = pages.where(F.col("page") <= F.lit(max_page))
    links = latest_extracted(shallow, lambda p: P.search_links(p, link_class))
    return links.select("model_code", "page", "pos", "ad_link")


def search_run_counts(pages: DataFrame, days: int = 30) -> DataFrame:
    """Per searched model: cards seen, cards recent enough to open, cards with unreadable dates."""
    cards = latest_extracted(pages, P.search_cards)
    since = F.col("captured_at") - F.make_dt_interval(F.lit(days))
    is_recent = F.col("posted_at").isNotNull() & (F.col("posted_at") >= since)
    return cards.groupBy("model_code").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(is_recent).alias("recent"),
        F.count_if(F.col("posted_at").isNull()).alias("bad_dates"),
    )


# Reference answers in plain SQL over a table ``targets``.

TARGETS_FROM_POSITION_SQL = "SELECT pos, model_code FROM targets WHERE pos >= 0"

FIRST_YEAR_SEARCHES_SQL = """
SELECT brand, model_code, CAST(y AS INTEGER) AS first_year, CAST(y - 1982 AS VARCHAR) AS year_code,
  'https://ads.example.com/autos-e-pecas/carros/' || lower(regexp_replace(brand, '^(GM-|VW-)', '')) || '/' || model_code
    || '?o=1&re=' || (y - 1982) AS url
FROM (SELECT DISTINCT brand, model_code FROM search_pages), range(2012, 2020) AS years(y)
"""

MODEL_CODE_ALIASES_SQL = """
WITH t AS (SELECT pos, model_code, lower(trim(model_code)) AS code FROM targets), a AS (
  SELECT *, CASE code WHEN 'ka+' THEN 'ka-mais' WHEN 'ka-mais' THEN 'ka+'
                      WHEN 'renegade1-8' THEN 'renegade' ELSE code END AS alias FROM t
)
SELECT pos, model_code, alias, upper(alias) AS stored_code, upper(code) AS price_code FROM a
"""
