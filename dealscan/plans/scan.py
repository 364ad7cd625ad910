"""From captured pages to priced ads: the scanner's jobs over whole capture tables.

``ads_from_pages`` builds the 16 stored ad columns from the recent cards of
the latest search scan and the latest capture of each card's ad page;
``inventory_refresh`` merges them into the stored table; ``profile_scan``
is the older wide report priced by pattern against raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.functions import columns as C
from dealscan.operators.rank import global_rank, latest_rows
from dealscan.operators.sizing import broadcast_if_small, is_small
from dealscan.plans import inventory, listings, pricing
from dealscan.session import ensure_checkpoint_dir
from dealscan.sources import guide
from dealscan.sources import pages as P


def pages_for_captures(ad_pages: DataFrame, capture_ids: DataFrame) -> DataFrame:
    """Parsed details of the ad pages whose capture ids are wanted.

    When the wanted ids are few, they filter the page scan through a
    broadcast semi-join and only those pages are parsed. Otherwise every
    page is parsed where it lies and only the small parsed rows are joined,
    so page HTML never crosses a shuffle.
    """
    ids = capture_ids.select("capture_id").distinct()
    if is_small(ids):
        wanted = ad_pages.join(F.broadcast(ids), "capture_id", "left_semi")
        return P.ad_page_details(wanted)
    return P.ad_page_details(ad_pages).join(ids, "capture_id", "left_semi")


def pattern_candidates(payloads: DataFrame, engines=None, model_code: str | None = None,
                       regex: bool = False) -> DataFrame:
    """Per (year, engine): the price of the first raw payload whose vehicle text holds the engine.

    "First" is the smallest model id (as a number), then year code. Each
    payload is tested against the few engine sizes probes can have, so the
    theta join becomes an equi-join on (year, engine).
    """
    engines = list(engines or C.ENGINE_SIZES_SHORT)
    latest = guide.latest_usable_payloads(payloads)
    if model_code:
        latest = latest.where(F.lower(F.col("key")).contains(model_code.lower()))
    veiculo = F.lower(F.col("veiculo"))
    hits = F.filter(F.array(*[F.lit(e) for e in engines]),
                    (lambda e: F.regexp_like(veiculo, e)) if regex else (lambda e: veiculo.contains(e)))
    exploded = latest.select("ano_modelo", "model_id", "year_code", C.money(F.col("preco")).alias("preco"),
                             F.explode(hits).alias("engine"))
    first = F.min(F.struct(F.col("model_id").try_cast("long").alias("mid"), F.col("model_id").alias("mt"),
                           F.col("year_code").alias("yc"), F.col("preco").alias("p")))
    return exploded.groupBy("ano_modelo", "engine").agg(first.alias("f")).select(
        "ano_modelo", "engine", F.col("f.p").alias("fipe"))


def pattern_prices(offers: DataFrame, payloads: DataFrame, model_code: str | None = None,
                   regex: bool = False, keep_undated: bool = False) -> DataFrame:
    """Each offer with a model year, priced by the first payload of that year holding its engine.

    With ``keep_undated`` offers without a model year stay too, without a guide price.
    """
    probes = (offers if keep_undated else offers.where(F.col("model_date").isNotNull())).withColumn(
        "engine", C.engine_size_short(F.col("engine_name")))
    cands = broadcast_if_small(pattern_candidates(payloads, model_code=model_code, regex=regex))
    cond = (probes["model_date"] == cands["ano_modelo"]) & (probes["engine"] == cands["engine"])
    return probes.join(cands, cond, "left").select(probes["*"], cands["fipe"])


def recent_scan_cards(search_pages: DataFrame, days: int = 30) -> DataFrame:
    """Recent cards of each page's latest capture, one per (search, ad id), earliest page first."""
    cards = listings.recent(listings.latest_cards(search_pages), days)
    return latest_rows(cards.withColumn("_neg_page", -F.col("page")),
                       ["model_code", "ad_id"], newest="_neg_page", lowest="pos").drop("_neg_page")


def ads_from_pages(search_pages: DataFrame, ad_pages: DataFrame, catalog: DataFrame,
                   days: int = 30) -> tuple[DataFrame, DataFrame]:
    """The 16 ad columns for each recent card whose latest ad page yields an offer and a price.

    Returns the ads and the rejected cards with their reason (see :func:`ads_from_cards`).
    """
    return ads_from_cards(recent_scan_cards(search_pages, days), ad_pages, catalog)


def card_offers(cards: DataFrame, ad_pages: DataFrame) -> DataFrame:
    """Cards with what the latest capture of their ad says, and as ``reject`` the reason why one cannot become an ad.

    That is an ad that was not captured, or a page without an offer or a price.
    """
    ensure_checkpoint_dir(cards.sparkSession)
    # The cards feed both the page filter and the join: compute them once.
    cards = listings.card_captures(cards, ad_pages).checkpoint()
    details = pages_for_captures(ad_pages, cards.where(F.col("capture_id").isNotNull()))
    d = details.select("capture_id", *[c for c in P.OFFER_FIELDS if c != "brand"],
                       F.col("brand").alias("offer_brand"), F.col("reject_reason").alias("page_reject"),
                       "phone", F.col("posted_at").alias("page_posted_at"))
    no_price = F.when(C.digits_number(F.col("price"), schemas.MONEY).isNull(), F.lit("no price"))
    return cards.join(d, "capture_id", "left").withColumn("reject", F.coalesce("reject_reason", "page_reject", no_price))


def rejected_cards(offers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Those of ``card_offers`` that cannot become an ad, with the reason and the columns ``keep``."""
    return offers.where(F.col("reject").isNotNull()).select(
        "url", "captured_at", "pos", "ad_id", "ad_link", "capture_id", F.col("reject").alias("reject_reason"), *keep)


def reject_report(offers: DataFrame) -> DataFrame:
    """Per searched model and reason: number of rejected cards, and their share of all cards of the model in percent."""
    counts = offers.groupBy(F.upper("model_code").alias("car_model_code"), F.col("reject").alias("reject_reason")).agg(F.count(F.lit(1)).alias("cards"))
    # A model has one row per reason here.
    share = 100 * F.col("cards") / F.sum("cards").over(Window.partitionBy("car_model_code"))
    return counts.withColumn("share_pct", share).where(F.col("reject_reason").isNotNull())


def ads_from_cards(cards: DataFrame, ad_pages: DataFrame, catalog: DataFrame,
                   keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The 16 ad columns, the run time and the card columns ``keep`` for each card that can become an ad.

    Brand and model come from the search, not from the ad; the run day is
    the search page's capture day. The other cards come back as rejects with
    their reason (see :func:`card_offers`).
    """
    joined = card_offers(cards, ad_pages)
    good = joined.where(F.col("reject").isNull())
    ads = good.select(
        F.upper("brand").alias("car_brand"),
        F.upper("model_code").alias("car_model_code"),
        F.col("engine_name").alias("car_model_name"),
        F.col("model_date").try_cast("int").alias("car_year"),
        C.mileage_thousands(F.col("mileage")).alias("car_km"),
        C.engine_size(F.col("engine_name")).alias("car_power"),
        C.transmission(F.col("engine_name")).alias("car_transmission"),
        C.digits_number(F.col("price"), schemas.MONEY).alias("car_price"),
        F.col("phone").alias("phone_number"),
        F.to_date("posted_at").alias("ad_date"),
        F.col("ad_id").cast("string").alias("ad_id"),
        "ad_link",
        F.to_date("captured_at").alias("fetch_datetime"),
        F.col("captured_at").alias("run_ts"),
        *keep,
    )
    priced = pricing.exact_prices(ads.checkpoint(), catalog)
    priced = pricing.band_prices(priced, catalog)
    out = priced.select(
        *[F.col(c) for c in schemas.AD_COLUMNS[:8]],
        F.col("fipe_price_exact_new").alias("fipe_price_exact"),
        F.col("fipe_price_min_new").alias("fipe_price_min"),
        F.col("fipe_price_max_new").alias("fipe_price_max"),
        *[F.col(c) for c in schemas.AD_COLUMNS[11:]],
        "run_ts",
        *keep,
    )
    return out, rejected_cards(joined, keep)


def inventory_refresh(stored: DataFrame, search_pages: DataFrame, ad_pages: DataFrame,
                      catalog: DataFrame, days: int = 30) -> DataFrame:
    """Stored ads plus this scan's priced ads, deduplicated, with delisted ads of scanned models removed.

    New rows get load orders after the stored ones, by run time and ad, so
    on equal run times the stored row keeps its precedence.
    """
    new, _ = ads_from_pages(search_pages, ad_pages, catalog, days)
    top = stored.agg(F.max("src_ord").alias("m")).first()["m"] or 0
    new = global_rank(new, ["run_ts", "ad_id", "ad_link"], "_rank") \
        .withColumn("src_ord", F.lit(int(top)) + F.col("_rank"))
    merged = stored.select(*schemas.STORED_AD_COLUMNS).unionByName(new.select(*schemas.STORED_AD_COLUMNS))
    return inventory.compact(merged, search_pages)


def profile_scan(search_pages: DataFrame, ad_pages: DataFrame, payloads: DataFrame,
                 model_code: str = "hb20", max_page: int = 4, as_of_year: int = 2019,
                 regex: bool = False) -> DataFrame:
    """The wide per-ad profile of one model's first result pages, priced by pattern.

    Brand, trim name and gearbox come from the offer; an ad without a model
    year has no guide price. Five columns the older report never filled stay
    null.
    """
    model_pages = search_pages.where(F.lower(F.col("model_code")) == model_code.lower())
    links = listings.first_page_links(model_pages, max_page).select("ad_link").distinct()
    latest = listings.latest_ad_pages(ad_pages)
    wanted = links.join(latest, links["ad_link"] == latest["_page_url"])
    details = pages_for_captures(ad_pages, wanted)
    priced = pattern_prices(details.where(F.col("reject_reason").isNull()), payloads, model_code, regex, keep_undated=True)
    year = F.col("model_date").try_cast("int")
    null = F.lit(None).cast("string")
    out = priced.select(
        C.ad_id_from_link(F.col("url")).alias("id_anuncio"),
        F.col("posted_at").alias("data_anuncio"),
        F.col("brand").alias("marca"),
        F.col("engine_name").alias("modelo"),
        F.col("engine").alias("motor"),
        year.alias("ano"),
        (F.lit(as_of_year) - year).cast("int").alias("idade"),
        C.digits_number(F.col("price"), schemas.MONEY).alias("preco"),
        F.col("fipe"),
        C.mileage_thousands(F.col("mileage")).alias("km_odometro"),
        F.col("transmission").alias("transmissao"),
        F.col("description").alias("descricao"),
        null.alias("unico_dono"), null.alias("so_bsb"), null.alias("garantia"),
        null.alias("revisoes_em_dia"),
        F.col("body_type").alias("hatch/sedan"),
        F.col("doors").alias("portas"),
        F.col("url").alias("link"),
        F.col("seller").alias("vendedor"),
        null.alias("contato"),
        F.col("captured_at").alias("data_scan"),
    )
    return out
