"""Maintenance of the stored ad table: dedupe, prune delisted ads, merge new scans, validate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.operators.rank import latest_rows
from dealscan.operators.sizing import broadcast_if_small
from dealscan.plans import listings


def ad_latest(stored: DataFrame, key="ad_id") -> DataFrame:
    """One row per key value, the newest run's (ties to the lowest load order)."""
    return latest_rows(stored, key)


def duplicate_groups(stored: DataFrame, key: str = "ad_id", row_id: str = "src_ord") -> DataFrame:
    """Key values held by two or more rows, with the sorted distinct row ids sharing them."""
    return (stored.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set(row_id)).alias(f"{row_id}s"))
            .where(F.col("n") >= 2))


def _flag_active(stored: DataFrame, active_ids: DataFrame, models: DataFrame) -> DataFrame:
    ids = active_ids.select(F.col("ad_id").alias("_aid")).where(F.col("_aid").isNotNull()).distinct() \
        .withColumn("_active", F.lit(True))
    mods = broadcast_if_small(models.select(F.col("car_model_code").alias("_mc")).distinct()
                              .withColumn("_scanned", F.lit(True)))
    flagged = stored.join(ids, stored["ad_id"] == ids["_aid"], "left") \
        .join(mods, F.col("car_model_code") == F.col("_mc"), "left")
    stale = F.coalesce(F.col("_scanned"), F.lit(False)) & F.col("_active").isNull()
    return flagged.withColumn("_stale", stale).drop("_aid", "_mc", "_active", "_scanned")


def stale_ads(stored: DataFrame, active_ids: DataFrame, models: DataFrame) -> DataFrame:
    """Rows of scanned models whose ad id is no longer active (a null id is never active)."""
    return _flag_active(stored, active_ids, models).where("_stale").drop("_stale")


def prune_inactive(stored: DataFrame, active_ids: DataFrame, models: DataFrame) -> DataFrame:
    """Rows that survive: ads of models not scanned, and active ads of scanned models."""
    return _flag_active(stored, active_ids, models).where(~F.col("_stale")).drop("_stale")


def compact(stored: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Newest row per ad id, then drop ads of scanned models missing from the latest scan."""
    active = listings.active_ad_ids(search_pages)
    models = listings.scanned_models(search_pages)
    return prune_inactive(ad_latest(stored), active, models).select(*schemas.STORED_AD_COLUMNS)


def upsert(base: DataFrame, batch: DataFrame, key: str = "ad_id") -> DataFrame:
    """Merge a batch into a deduplicated table; applying the same batch twice changes nothing."""
    cols = base.columns
    return latest_rows(base.unionByName(batch.select(*cols)), key)


def validation_rules() -> list:
    """Rules a stored ad row must pass, checked in this order: (name, failure condition)."""
    return [
        ("no price", F.col("car_price").isNull() | (F.col("car_price") <= 0)),
        ("no year", F.col("car_year").isNull()),
        ("no km", F.col("car_km").isNull()),
        ("future date", F.col("ad_date") > F.col("fetch_datetime")),
        ("link mismatch", ~F.coalesce(F.col("ad_link").endswith(F.concat(F.lit("-"), F.col("ad_id"))), F.lit(False))),
    ]


def validate(stored: DataFrame, rules=None) -> DataFrame:
    """Adds ``reject_reason``: the first rule the row fails, null when it passes them all."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(rules or validation_rules()):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return stored.withColumn("reject_reason", reason)


# Reference answers in plain SQL over a table ``ad_history``.

AD_LATEST_SQL = """
SELECT ad_id, run_ts, src_ord, car_price, car_model_code FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY run_ts DESC, src_ord ASC) AS rn FROM ad_history
) WHERE rn = 1
"""

DUPLICATE_GROUPS_SQL = """
SELECT ad_id, CAST(count(*) AS BIGINT) AS n, list_sort(list_distinct(list(src_ord))) AS src_ords
FROM ad_history GROUP BY ad_id HAVING count(*) >= 2
"""

PRICE_GAPS_SQL = """
SELECT src_ord, ad_id,
  CAST(CASE WHEN fipe_price_exact IS NOT NULL THEN car_price - fipe_price_exact
            WHEN fipe_price_min IS NOT NULL THEN car_price - fipe_price_min ELSE car_price END
       AS DECIMAL(13,2)) AS price_diff,
  CASE WHEN fipe_price_exact IS NOT NULL THEN 'exact' WHEN fipe_price_min IS NOT NULL THEN 'band'
       ELSE 'none' END AS priced_by
FROM ad_history
"""

VALIDATION_SQL = """
SELECT src_ord, ad_id,
  CASE WHEN car_price IS NULL OR car_price <= 0 THEN 'no price'
       WHEN car_year IS NULL THEN 'no year'
       WHEN car_km IS NULL THEN 'no km'
       WHEN ad_date > fetch_datetime THEN 'future date'
       WHEN NOT coalesce(ad_link LIKE '%-' || ad_id, false) THEN 'link mismatch'
  END AS reject_reason
FROM ad_history
"""
