"""A scan driven by the list of target models: which searches to read, what becomes an ad, where to resume.

A scan has a folder of its own. Models are scanned in groups; each group's ads are written as one batch per model, and the
models count as scanned only once a marker naming that complete batch exists. A scan that stopped goes on with the models
that have no marker, so nothing is read or stored twice. Layout under the folder::

    ads/batch=<id>/scanned_model=<code>/...       ads of each model
    rejects/batch=<id>/...                        cards that could not become an ad, with the reason
    done/<id>.json                                the models of a complete batch
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.operators.rank import global_rank, latest_rows
from dealscan.operators.sizing import broadcast_if_small
from dealscan.plans import inventory, listings, scan
from dealscan.storage import files

#: Models whose ads are priced and written together; a stopped scan repeats one such group at most.
MODELS_TOGETHER = 50

SCAN_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ADS.fields) + ", run_ts timestamp_ntz, scanned_model string"
REJECT_SCHEMA = ("url string, captured_at timestamp_ntz, pos int, ad_id string, ad_link string, capture_id long, "
                 "reject_reason string, scanned_model string")


def wanted_searches(targets: DataFrame, start: int = 0) -> DataFrame:
    """Search codes to scan, each with the position of the first target that asks for it.

    A target asks for the searches of its code and of the code's other
    spelling. Targets before ``start`` are left out.
    """
    aliases = listings.model_code_aliases(targets.where(F.col("pos") >= F.lit(start)))
    codes = F.array(F.lower(F.trim("model_code")), "alias")
    return aliases.select("pos", F.explode(codes).alias("search")).groupBy("search").agg(F.min("pos").alias("target_pos"))


def target_pages(search_pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Result pages of the wanted searches, with ``target_pos``."""
    wanted = broadcast_if_small(searches)
    return search_pages.join(wanted, F.lower(search_pages["model_code"]) == wanted["search"]).drop("search")


def targets_without_search(targets: DataFrame, search_pages: DataFrame, start: int = 0) -> DataFrame:
    """Targets from ``start`` on that no captured search answers, under either spelling."""
    searched = broadcast_if_small(search_pages.select(F.lower("model_code").alias("_searched")).distinct())
    aliases = listings.model_code_aliases(targets.where(F.col("pos") >= F.lit(start)))
    code = F.lower(F.trim("model_code"))
    return aliases.join(searched, (code == F.col("_searched")) | (F.col("alias") == F.col("_searched")), "left_anti") \
        .select("pos", "model_code")


def target_cards(pages: DataFrame, days: int = 30) -> DataFrame:
    """Recent cards of each page's latest capture, one per stored model code and ad: the last posted one.

    Of several captures of a page only the latest counts.
    """
    cards = listings.recent(listings.latest_cards(pages), days)
    return latest_rows(cards.withColumn("_stored", F.upper("model_code")).withColumn("_place", F.struct("url", "pos")),
                        ["_stored", "ad_id"], newest="posted_at", lowest="_place") \
        .withColumnRenamed("_stored", "scanned_model").drop("_place")


def _done(spark: SparkSession, store: str) -> dict[str, list[str]]:
    """Complete batches and their models."""
    names = [n for n in files.list_names(spark, f"{store}/done") if n.endswith(".json")]
    return {n.removesuffix(".json"): json.loads(files.read_text(spark, f"{store}/done/{n}")) for n in names}


def scan_targets(targets: DataFrame, search_pages: DataFrame, ad_pages: DataFrame, catalog: DataFrame, store: str,
                 start: int = 0, days: int = 30, together: int = MODELS_TOGETHER) -> None:
    """Scan the target models that ``store`` has no complete batch of, in the order of the targets."""
    spark = targets.sparkSession
    pages = target_pages(search_pages, wanted_searches(targets, start))
    # One row per searched model, so the list is as short as the list of targets.
    found = pages.groupBy(F.upper("model_code").alias("model")).agg(F.min("target_pos").alias("first")).orderBy("first", "model").collect()
    scanned = {model for models in _done(spark, store).values() for model in models}
    pending = [r.model for r in found if r.model not in scanned]
    for low in range(0, len(pending), together):
        models, batch = pending[low:low + together], uuid.uuid4().hex
        cards = target_cards(pages.where(F.upper("model_code").isin(models)), days)
        ads, rejects = scan.ads_from_cards(cards, ad_pages, catalog, keep=("scanned_model",))
        rejects.write.parquet(f"{store}/rejects/batch={batch}")
        ads.hint("rebalance", "scanned_model").write.partitionBy("scanned_model").parquet(f"{store}/ads/batch={batch}")
        files.write_text(spark, f"{store}/done/{batch}.json", json.dumps(models))


def _read(spark: SparkSession, store: str, table: str, schema: str, targets: DataFrame, start: int) -> DataFrame:
    """Rows of complete batches for the targets from ``start`` on, with the first position that asks for each."""
    paths = [f"{store}/{table}/batch={batch}" for batch in _done(spark, store)]
    rows = spark.read.schema(f"{schema}, batch string").option("basePath", f"{store}/{table}").parquet(*paths) if paths else spark.createDataFrame([], schema)
    wanted = broadcast_if_small(wanted_searches(targets, start).groupBy(F.upper("search").alias("scanned_model")).agg(F.min("target_pos").alias("target_pos")))
    return rows.join(wanted, "scanned_model")


def scanned_ads(spark: SparkSession, store: str, targets: DataFrame, start: int = 0) -> DataFrame:
    """Priced ads of the scan for the targets from ``start`` on."""
    rows = _read(spark, store, "ads", SCAN_SCHEMA, targets, start)
    return rows.select("target_pos", *schemas.AD_COLUMNS, "run_ts")


def scan_rejects(spark: SparkSession, store: str, targets: DataFrame, start: int = 0) -> DataFrame:
    """Recent cards of the scan that could not become an ad, with the reason."""
    return _read(spark, store, "rejects", REJECT_SCHEMA, targets, start)


def merge_scan(stored: DataFrame, scanned: DataFrame, active_ids: DataFrame, models: DataFrame) -> DataFrame:
    """Stored ads after a scan: the scanned row of an ad in place of its stored one, without ads that left the scans.

    Of several scanned rows of an ad the one of the first target counts. An ad of a scanned model stays only while
    some search lists it. Scanned rows keep the ad's load order, and new ads get the next ones, so that merging the same scan
    again changes nothing.
    """
    current = inventory.ad_latest(stored.select(*schemas.STORED_AD_COLUMNS))
    chosen = latest_rows(scanned.withColumn("_same", F.lit(0)).withColumn("_first", F.struct("target_pos", "car_model_code")),
                         "ad_id", newest="_same", lowest="_first").drop("_same", "_first", "target_pos")
    orders = current.select(F.col("ad_id").alias("_stored_id"), "src_ord")
    known = chosen.join(orders, chosen["ad_id"].eqNullSafe(orders["_stored_id"]), "left").drop("_stored_id").checkpoint()
    top = stored.agg(F.max("src_ord")).first()[0] or 0
    new = global_rank(known.where("src_ord is null").drop("src_ord"), ["ad_id"], "_rank") \
        .withColumn("src_ord", F.lit(int(top)) + F.col("_rank"))
    scanned_rows = known.where("src_ord is not null").select(*schemas.STORED_AD_COLUMNS).unionByName(new.select(*schemas.STORED_AD_COLUMNS))
    ids = scanned_rows.select(F.col("ad_id").alias("_scanned_id"))
    rest = current.join(ids, current["ad_id"].eqNullSafe(ids["_scanned_id"]), "left_anti")
    return inventory.prune_inactive(rest.unionByName(scanned_rows), active_ids, models).select(*schemas.STORED_AD_COLUMNS)
