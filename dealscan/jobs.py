"""Runnable jobs: each takes a session and a data folder and returns its result DataFrame.

The folder holds the raw tables as ``<name>.parquet``. Jobs that publish,
snapshot or export write under a fresh folder inside the session's
``spark.checkpoint.dir`` (see :mod:`dealscan.session`) and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.functions import columns as C
from dealscan.plans import catalog as cat
from dealscan.plans import dossiers, inventory, leads as lead_plans, listings, market, pricing, resale, scan, target_scan as target_scans, valuation
from dealscan.session import ensure_checkpoint_dir, work_path
from dealscan.sources import guide
from dealscan.sources import pages as P
from dealscan.sources.tables import Tables
from dealscan.storage import sinks, versioned

CATALOG_MONTH = "2019-06"
AS_OF_YEAR = 2019
YEAR_MIN = "2009"


def _catalog(t: Tables, month: str = CATALOG_MONTH) -> DataFrame:
    """The month's catalog, checkpointed: the pricing joins read it several times."""
    ensure_checkpoint_dir(t.spark)
    catalog, _ = cat.build_catalog(t.seed, t.price_payloads, "2009", month)
    return catalog.checkpoint()


def _last_day(frame: DataFrame, column: str) -> str:
    """The day of the newest row, which dates a snapshot; ``empty`` where there is none."""
    day = frame.agg(F.max(F.to_date(column))).first()[0]
    return day.isoformat() if day else "empty"


# Guide payloads and the trim seed --------------------------------------------------------------

def price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured price payloads as columns, unparsable bodies kept with a reason."""
    return guide.price_records(Tables(spark, data_dir).price_payloads).drop("body")


def payload_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guide price text of every usable payload as money."""
    return guide.payload_prices(Tables(spark, data_dir).price_payloads)


def catalog_year_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model years of usable payloads, the new-car code labelled ``ZERO KM``."""
    return guide.year_labels(Tables(spark, data_dir).price_payloads)


def trim_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine size derived from each distinct trim name."""
    return guide.trim_engines(Tables(spark, data_dir).price_payloads)


def trim_transmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gearbox derived from each distinct trim name."""
    return guide.trim_transmissions(Tables(spark, data_dir).price_payloads)


def seed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trim seed with its year-code lists decoded."""
    return guide.seed_rows(Tables(spark, data_dir).seed)


def seed_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand of every seed trim, unknown brand ids rejected."""
    return guide.seed_brands(Tables(spark, data_dir).seed)


def price_request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every guide price request the seed implies."""
    return guide.request_manifest(Tables(spark, data_dir).seed, "2009")


def directory_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the model directory dump, junk lines skipped."""
    return guide.directory_records(Tables(spark, data_dir).directory_lines)


def directory_trims_for_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory trims of the ``hb20`` key with their captured year codes."""
    t = Tables(spark, data_dir)
    return cat.directory_trims(t.directory_lines, t.price_payloads, "hb20")


def catalog_raw_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable raw payload per url, new cars relabelled, table date stamped."""
    return cat.raw_stamp(Tables(spark, data_dir).price_payloads, "2019-06-01", False)


# The catalog -----------------------------------------------------------------------------------

def catalog_refresh(spark: SparkSession, data_dir: str, store: str | None = None, month: str = CATALOG_MONTH,
                    year_min: str = YEAR_MIN) -> DataFrame:
    """Build the catalog of ``month`` and publish it as the live catalog; a month already published is read back.

    ``store`` names the folder that holds the published catalogs; without it each call has a fresh one.
    Requests that no payload answers are written, with the reason, before the month is published, so a
    published month always has its rejects. Earlier months stay readable.
    """
    return _published_catalog(spark, data_dir, store or work_path(spark, "catalog"), month, year_min) \
        .select(*cat.CATALOG_COLUMNS, "model_id", "year_code")


def _published_catalog(spark: SparkSession, data_dir: str, store: str, month: str = CATALOG_MONTH, year_min: str = YEAR_MIN) -> DataFrame:
    """One version of the published catalog, built first if the month has none."""
    base = f"{store}/live"
    published = [v for v in versioned.readable_versions(spark, base) if v.startswith(f"{month}-")]
    if not published:
        t = Tables(spark, data_dir)
        catalog, rejects = cat.build_catalog(t.seed, t.price_payloads, year_min, month, read_both=True)
        attempt = uuid.uuid4().hex[:8]
        rejects.write.parquet(f"{store}/rejects/month={month}/attempt={attempt}")
        published = [versioned.publish(spark, catalog, base, f"{month}-{attempt}", keep_old=True)]
    return versioned.read_version(spark, base, published[0])


def catalog_month_once(spark: SparkSession, data_dir: str, store: str | None = None, month: str = CATALOG_MONTH) -> DataFrame:
    """Build the catalog of ``month`` only when ``store`` has no complete build of it; report the months."""
    t = Tables(spark, data_dir)
    base = store or work_path(spark, "catalog_months")
    catalog, _ = cat.build_catalog(t.seed, t.price_payloads, YEAR_MIN, month)
    built = {month: sinks.month_once(spark, base, month, lambda: catalog.select(*cat.CATALOG_COLUMNS))}
    frames = [sinks.read_month(spark, base, m).select(F.lit(m).alias("month"))
              for m in sinks.built_months(spark, base)]
    allm = frames[0]
    for f in frames[1:]:
        allm = allm.unionByName(f)
    flags = spark.createDataFrame([(m, b) for m, b in built.items()], "month string, built_now boolean")
    return allm.groupBy("month").agg(F.count(F.lit(1)).alias("rows")).join(flags, "month", "left") \
        .select("month", "rows", F.coalesce("built_now", F.lit(False)).alias("built_now"))


def catalog_publish(spark: SparkSession, data_dir: str, store: str | None = None, keep_old: bool = False) -> DataFrame:
    """Publish the staged catalog in place of the live one of ``store`` and report the readable versions."""
    t = Tables(spark, data_dir)
    base = store or work_path(spark, "catalog_versions")
    versioned.publish(spark, _catalog(t).select(*cat.CATALOG_COLUMNS), base, keep_old=keep_old)
    return versioned.versions(spark, base)


def catalog_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest guide price per brand, model, year, engine and gearbox."""
    return cat.price_bands(_catalog(Tables(spark, data_dir)))


def catalog_first_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """One guide price per full catalog key, first in seed order."""
    return cat.first_price(_catalog(Tables(spark, data_dir)))


def catalog_model_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalog model codes in first-seen order."""
    return cat.model_codes(_catalog(Tables(spark, data_dir)))


# Search pages ----------------------------------------------------------------------------------

def targets_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan targets from position 0 onward."""
    return listings.targets_from(Tables(spark, data_dir).targets, 0)


def model_code_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search, stored and pricing codes of every target."""
    return listings.model_code_aliases(Tables(spark, data_dir).targets)


def target_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand of every target model, unknown models rejected."""
    return listings.target_brands(Tables(spark, data_dir).targets)


def search_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ads and implied result pages of every search page."""
    return P.result_counts(Tables(spark, data_dir).search_pages).select(
        "url", "captured_at", "model_code", "total", "pages", "reject_reason")


def search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ad card of every search page with its posting time."""
    return P.search_cards(Tables(spark, data_dir).search_pages)


def search_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the ad links of every search page, in page order."""
    return P.search_links(Tables(spark, data_dir).search_pages).select(
        "url", "captured_at", "page", "pos", "ad_link")


def recent_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards posted within 30 days before their page's capture."""
    return listings.recent_cards(Tables(spark, data_dir).search_pages, 30)


def active_ad_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad ids of the latest scan, written as a dated snapshot."""
    pages = Tables(spark, data_dir).search_pages
    ids = listings.active_ad_ids(pages)
    path = sinks.snapshot_csv(ids, work_path(spark, "active_ids"), _last_day(pages, "captured_at"))
    return sinks.read_csv(spark, path, ids.schema)


def search_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result pages each search needs."""
    return listings.search_page_plan(Tables(spark, data_dir).search_pages)


def first_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links on the first four result pages of each latest capture."""
    return listings.first_page_links(Tables(spark, data_dir).search_pages, 4)


def first_year_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """First request of every search for each first model year from 2012 to 2019."""
    return listings.first_year_searches(Tables(spark, data_dir).search_pages)


def search_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards seen, recent and undated per searched model."""
    return listings.search_run_counts(Tables(spark, data_dir).search_pages, 30)


def card_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card with the latest captured page of its ad."""
    t = Tables(spark, data_dir)
    cards = P.search_cards(t.search_pages)
    return listings.card_captures(cards, t.ad_pages).select(
        "url", "captured_at", "pos", "ad_id", "ad_link", "capture_id", "reject_reason")


# Ad pages --------------------------------------------------------------------------------------

def ad_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer fields of every ad page."""
    return P.ad_offers(Tables(spark, data_dir).ad_pages).drop("captured_at")


def ad_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone and posting line of every ad page."""
    return P.ad_page_fields(Tables(spark, data_dir).ad_pages).select("capture_id", "phone", "posting_line")


def ad_posted_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting time of every ad page."""
    return P.ad_posted_times(P.ad_page_fields(Tables(spark, data_dir).ad_pages))


def ad_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odometer of every offer in thousands of km."""
    offers = P.ad_offers(Tables(spark, data_dir).ad_pages)
    return offers.select("capture_id", "mileage", C.mileage_thousands(F.col("mileage")).alias("car_km"))


def ad_ids_from_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad id of every distinct ad page link."""
    urls = Tables(spark, data_dir).ad_pages.select("url").distinct()
    return urls.select("url", C.ad_id_from_link(F.col("url")).alias("ad_id"))


def ad_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad pages that cannot yield an ad, written to a quarantine table with their first reason."""
    details = P.ad_page_details(Tables(spark, data_dir).ad_pages)
    flagged = details.withColumn("reason", P.page_reject_reason()).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine")))
    base = work_path(spark, "ad_pages_checked")
    flagged.drop("reject_reason").withColumnRenamed("reason", "reject_reason") \
        .write.mode("errorifexists").partitionBy("status").parquet(base)
    return spark.read.parquet(f"{base}/status=quarantine").select("capture_id", "url", "reject_reason")


def ad_pattern_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers priced by the first raw payload of their year holding their engine size."""
    t = Tables(spark, data_dir)
    priced = scan.pattern_prices(P.ad_offers(t.ad_pages), t.price_payloads)
    return priced.select("capture_id", "engine", "fipe")


# Stored ads ------------------------------------------------------------------------------------

def ad_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of every stored car in 2019."""
    return market.ad_ages(Tables(spark, data_dir).ad_history, AS_OF_YEAR)


def ad_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored row per ad id."""
    return inventory.ad_latest(Tables(spark, data_dir).ad_history).select(
        "ad_id", "run_ts", "src_ord", "car_price", "car_model_code")


def ad_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad ids held by more than one stored row."""
    return inventory.duplicate_groups(Tables(spark, data_dir).ad_history)


def ad_history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with their first failed rule; the failures written to a quarantine table."""
    checked = inventory.validate(Tables(spark, data_dir).ad_history)
    base = work_path(spark, "ad_history_checked")
    checked.where(F.col("reject_reason").isNotNull()).write.mode("errorifexists").parquet(f"{base}/quarantine")
    return checked.select("src_ord", "ad_id", "reject_reason")


def ad_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between every stored asking price and its guide price."""
    return pricing.price_gap(Tables(spark, data_dir).ad_history).select(
        "src_ord", "ad_id", "price_diff", "priced_by")


def ad_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking-price history per ad."""
    return market.price_history(Tables(spark, data_dir).ad_history)


def ad_relisting_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ads and models per seller phone."""
    return market.relisting_by_phone(Tables(spark, data_dir).ad_history)


def daily_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, last-seen and active ads per run day and model."""
    return market.daily_new_listings(Tables(spark, data_dir).ad_history)


def model_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate asking-price quartiles per model and year."""
    return market.price_quantiles(Tables(spark, data_dir).ad_history)


def distinct_sellers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sellers and ads per model."""
    return market.distinct_sellers(Tables(spark, data_dir).ad_history)


def seller_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking-price cuts per seller phone."""
    return market.seller_price_cuts(Tables(spark, data_dir).ad_history)


def model_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median asking price of current ads by model and car age in 2019, and the share of value kept."""
    return market.model_depreciation(Tables(spark, data_dir).ad_history, AS_OF_YEAR)


def time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days ads stay listed before leaving the scans, per model and starting gap band."""
    return market.time_to_sale(Tables(spark, data_dir).ad_history)


def price_drop_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the median fall of the asking price of ads that left the scans."""
    return market.price_drop_to_sale(Tables(spark, data_dir).ad_history)


def market_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pricing branches, leads and mean gap per model and year."""
    return market.market_gap_summary(Tables(spark, data_dir).ad_history)


def stale_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of scanned models whose ad is no longer listed."""
    t = Tables(spark, data_dir)
    pages = t.search_pages
    out = inventory.stale_ads(t.ad_history, listings.active_ad_ids(pages), listings.scanned_models(pages))
    return out.select("src_ord", "ad_id", "car_model_code")


def stored_ads_compaction(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Newest row per ad, delisted ads of scanned models dropped, published in place of the live version of ``store``."""
    t = Tables(spark, data_dir)
    base = store or work_path(spark, "stored_ads")
    versioned.publish(spark, inventory.compact(t.ad_history, t.search_pages), base)
    return versioned.read_version(spark, base)


def ads_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ads' 16 columns as headed CSV, read back."""
    path = sinks.export_ads(Tables(spark, data_dir).ad_history, work_path(spark, "ads_export"))
    return sinks.read_csv(spark, path, schemas.ADS)


def ads_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ads in one folder per brand, model and run day; rows per folder."""
    path = sinks.write_partitioned_ads(Tables(spark, data_dir).ad_history, work_path(spark, "ads_by_run"))
    back = sinks.read_partitioned_ads(spark, path)
    return back.groupBy("car_brand", "car_model_code", "fetch_datetime").agg(F.count(F.lit(1)).alias("rows"))


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads that are new, gone or cheaper on the last run day compared with the run day before it."""
    stored = Tables(spark, data_dir).ad_history
    days = stored.select("fetch_datetime").distinct().orderBy(F.col("fetch_datetime").desc()).limit(2).collect()
    day = days[0][0]
    previous = days[-1][0] if len(days) > 1 else day - _dt.timedelta(days=1)
    return lead_plans.lead_changes(stored, previous, day)


def dealer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller phone: current ads, leads and gaps, dealers told apart from private sellers."""
    return lead_plans.dealer_inventory(Tables(spark, data_dir).ad_history)


def _snapshot_leads(spark: SparkSession, stored: DataFrame, **limits) -> DataFrame:
    result = lead_plans.leads(stored, **limits)
    path = sinks.snapshot_csv(result, work_path(spark, "leads"), _last_day(stored, "fetch_datetime"))
    return sinks.read_csv(spark, path, result.schema).orderBy("price_diff", "ad_id")


def leads(spark: SparkSession, data_dir: str, **limits) -> DataFrame:
    """Ranked bargains, also written as a snapshot dated by the last run.

    ``limits`` are those of :func:`dealscan.plans.leads.leads`: models, mileage, year and gap.
    """
    return _snapshot_leads(spark, Tables(spark, data_dir).ad_history, **limits)


def lead_resale_estimates(spark: SparkSession, data_dir: str, km_range: int = resale.KM_RANGE, **limits) -> DataFrame:
    """Each lead with the price and time at which comparable cars left the scans, most profitable first."""
    return resale.resale_estimates(Tables(spark, data_dir).ad_history, km_range, **limits)


def lead_dossiers(spark: SparkSession, data_dir: str, **limits) -> DataFrame:
    """Each lead with its captured offer, price history and seller, also written as a snapshot dated by the last run."""
    t = Tables(spark, data_dir)
    result = dossiers.dossiers(t.ad_history, t.ad_pages, **limits)
    # Parquet, as a text file cannot tell an empty description from none.
    path = f"{work_path(spark, 'dossiers')}/{_last_day(t.ad_history, 'fetch_datetime')}"
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).orderBy("price_diff", "ad_id")


# Pricing against the catalog -------------------------------------------------------------------

def ad_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best catalog trim name and its score for every distinct stored trim name."""
    t = Tables(spark, data_dir)
    return pricing.name_matches(t.ad_history, _catalog(t), full_scores=True)


def ad_exact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact guide price of every stored ad through its best-matching trim name."""
    t = Tables(spark, data_dir)
    out = pricing.exact_prices(t.ad_history, _catalog(t))
    return out.select("src_ord", "ad_id", "best_name", F.col("fipe_price_exact_new").alias("fipe_price_exact"))


def ad_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guide price band of every stored ad."""
    t = Tables(spark, data_dir)
    out = pricing.band_prices(t.ad_history, _catalog(t))
    return out.select("src_ord", "ad_id", F.col("fipe_price_min_new").alias("fipe_price_min"),
                      F.col("fipe_price_max_new").alias("fipe_price_max"))


# End-to-end scans ------------------------------------------------------------------------------

def ads_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 ad columns built from recent cards, their latest ad pages and the catalog."""
    t = Tables(spark, data_dir)
    ads, _ = scan.ads_from_pages(t.search_pages, t.ad_pages, _catalog(t))
    return ads.select(*schemas.AD_COLUMNS)


def target_scan(spark: SparkSession, data_dir: str, start: int = 0, days: int = 30, store: str | None = None) -> DataFrame:
    """Priced ads of the target models' searches, from the target at position ``start`` on.

    ``store`` is the folder of one scan: a scan that stopped goes on where it stopped, and models already scanned are read
    back. Targets without a search are written there too, as are cards that cannot become an ad.
    """
    t = Tables(spark, data_dir)
    base = store or work_path(spark, "target_scan")
    target_scans.targets_without_search(t.targets, t.search_pages, start).write.parquet(f"{base}/without_search/attempt={uuid.uuid4().hex}")
    target_scans.scan_targets(t.targets, t.search_pages, t.ad_pages, _catalog(t), base, start, days)
    return target_scans.scanned_ads(spark, base, t.targets, start).drop("run_ts")


def scan_to_leads(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """A whole run: scan the targets, merge the ads into the stored ones, drop delisted ads, and rank the leads.

    ``store`` holds the scan and the published stored ads; a second run over the same captures changes neither.
    """
    t = Tables(spark, data_dir)
    base = store or work_path(spark, "scan_to_leads")
    target_scan(spark, data_dir, store=f"{base}/scan")
    ads = f"{base}/stored_ads"
    stored = versioned.read_version(spark, ads) if versioned.live_version(spark, ads) else t.ad_history
    merged = target_scans.merge_scan(
        stored, target_scans.scanned_ads(spark, f"{base}/scan", t.targets), listings.active_ad_ids(t.search_pages),
        listings.scanned_models(target_scans.target_pages(t.search_pages, target_scans.wanted_searches(t.targets))))
    versioned.publish(spark, merged, ads)
    return _snapshot_leads(spark, versioned.read_version(spark, ads))


def stored_ads_reprice(spark: SparkSession, data_dir: str, store: str | None = None, catalog_store: str | None = None) -> DataFrame:
    """Current ads priced anew from the published catalog, with the gap before and after.

    The job reads one version of the catalog in ``catalog_store`` throughout (the month is built only if it was never
    published) and publishes the repriced ads, all columns, in ``store``.
    """
    catalog = _published_catalog(spark, data_dir, catalog_store or work_path(spark, "catalog"))
    base = store or work_path(spark, "repriced_ads")
    stored = versioned.read_version(spark, base).select(*schemas.STORED_AD_COLUMNS) if versioned.live_version(spark, base) \
        else Tables(spark, data_dir).ad_history
    versioned.publish(spark, pricing.reprice(inventory.ad_latest(stored), catalog), base)
    return versioned.read_version(spark, base).select(
        "ad_id", "car_price", "fipe_price_exact", "fipe_price_min", "fipe_price_max", "old_price_diff", "price_diff")


def inventory_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ads merged with the latest scan, deduplicated and pruned, published as a new version."""
    t = Tables(spark, data_dir)
    refreshed = scan.inventory_refresh(t.ad_history, t.search_pages, t.ad_pages, _catalog(t))
    base = work_path(spark, "inventory")
    versioned.publish(spark, refreshed, base)
    return versioned.read_version(spark, base)


def profile_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide profile report of the ``hb20`` search, written as a dated snapshot."""
    t = Tables(spark, data_dir)
    report = scan.profile_scan(t.search_pages, t.ad_pages, t.price_payloads, "hb20", 4, AS_OF_YEAR)
    base = work_path(spark, "profiles")
    path = f"{base}/{_last_day(t.search_pages, 'captured_at')}"
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def catalog_month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guide price change per trim and year between the May and June catalogs."""
    t = Tables(spark, data_dir)
    return cat.month_drift(t.seed, t.price_payloads, CATALOG_MONTH, "2009")


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price requests the month's catalog could not fill, with the reason."""
    t = Tables(spark, data_dir)
    _, rejects = cat.build_catalog(t.seed, t.price_payloads, "2009", CATALOG_MONTH)
    return rejects


def card_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent cards of the latest scan that could not become a stored ad, with the reason."""
    t = Tables(spark, data_dir)
    return scan.rejected_cards(scan.card_offers(scan.recent_scan_cards(t.search_pages), t.ad_pages))


def scan_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched model, how many recent cards could not become a stored ad and why, to spot a changed page layout early."""
    t = Tables(spark, data_dir)
    return scan.reject_report(scan.card_offers(scan.recent_scan_cards(t.search_pages), t.ad_pages))


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ads ranked by how far their asking price sits below a learned fair price."""
    return valuation.fair_prices(Tables(spark, data_dir).ad_history)


def near_duplicate_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ads that offer one car again under a new id, among scanned pages and pages captured later."""
    t = Tables(spark, data_dir)
    return valuation.reposts(valuation.captured_offers(t.ad_pages, t.repost_pages))


def reposted_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars followed through their reposts: days for sale and price change over all their ads."""
    t = Tables(spark, data_dir)
    return valuation.reposted_cars(t.ad_pages, t.repost_pages)
