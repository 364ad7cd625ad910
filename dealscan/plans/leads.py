"""The lead report: current ads priced below (or near) their guide price, best bargain first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.functions import lookups
from dealscan.operators.rank import latest_rows
from dealscan.plans.pricing import price_gap


def lead_filter(min_km: int = 0, max_km: int = 40, min_year: int = 2015,
                min_gap: int = -6000, max_gap: int = 1000):
    """Strict mileage and gap bands and a minimum year; missing values fail."""
    km, year, gap = F.col("car_km"), F.col("car_year"), F.col("price_diff")
    return ((km > F.lit(min_km)) & (km < F.lit(max_km)) & (year >= F.lit(min_year)) &
            (gap > F.lit(min_gap)) & (gap < F.lit(max_gap)))


def leads(stored_ads: DataFrame, models=None, min_km: int = 0, max_km: int = 40,
          min_year: int = 2015, min_gap: int = -6000, max_gap: int = 1000) -> DataFrame:
    """Current ads of ``models`` whose gap lies strictly inside ``(min_gap, max_gap)``.

    Current ads are the newest row per ad id; the filters apply to that row,
    so they run after the dedupe (an ad's older rows must not win just
    because its newest one fails a filter). Rows come out ordered by gap,
    then ad id (a range exchange and a sort).
    """
    models = list(lookups.LEAD_MODELS if models is None else models)
    current = latest_rows(stored_ads.select(*schemas.STORED_AD_COLUMNS))
    current = current.where(F.col("car_model_code").isin(models))
    priced = price_gap(current)
    kept = priced.where(lead_filter(min_km, max_km, min_year, min_gap, max_gap))
    return kept.select(*schemas.AD_COLUMNS, "price_diff").orderBy("price_diff", "ad_id")



def _newest_as_of(day) -> Column:
    """Ordering that picks an ad's newest row among runs on or before ``day`` (null otherwise)."""
    return F.when(F.col("fetch_datetime") <= F.lit(day), F.struct(F.col("run_ts"), -F.col("src_ord")))


def lead_changes(stored_ads: DataFrame, previous_day, day, models=None, min_km: int = 0,
                 max_km: int = 40, min_year: int = 2015, min_gap: int = -6000,
                 max_gap: int = 1000) -> DataFrame:
    """Leads that are new, gone or cheaper at ``day`` compared with the lead report of ``previous_day``.

    Each lead report is the one :func:`leads` gives over the runs up to that
    day. Both come out of one aggregation: per ad id, the newest row as of
    each day is a ``max_by`` restricted to that day's runs, which Spark
    combines partially before the single shuffle; both snapshots of an ad
    then sit in one row, so no join is needed. ``cheaper`` means a lead in
    both reports whose gap went down; ``gone`` means a lead of
    ``previous_day`` whose newest row at ``day`` no longer passes the lead
    filters.
    """
    models = list(lookups.LEAD_MODELS if models is None else models)
    # Only the fields the lead filters and the report read travel through the shuffle.
    row = F.struct(*[F.col(c) for c in ["car_model_code", "car_year", "car_km", "car_price",
                                        "fipe_price_exact", "fipe_price_min"]])
    per_ad = (stored_ads.where(F.col("fetch_datetime") <= F.lit(day)).groupBy("ad_id")
              .agg(F.max_by(row, _newest_as_of(previous_day)).alias("before"),
                   F.max_by(row, _newest_as_of(day)).alias("after")))

    def snapshot(name: str) -> list:
        s = F.col(name)
        gap = (F.when(s["fipe_price_exact"].isNotNull(), s["car_price"] - s["fipe_price_exact"])
               .when(s["fipe_price_min"].isNotNull(), s["car_price"] - s["fipe_price_min"])
               .otherwise(s["car_price"])).cast(schemas.GAP)
        km, year = s["car_km"], s["car_year"]
        lead = F.coalesce(s["car_model_code"].isin(models) & (km > F.lit(min_km)) & (km < F.lit(max_km)) &
                          (year >= F.lit(min_year)) & (gap > F.lit(min_gap)) & (gap < F.lit(max_gap)), F.lit(False))
        return [F.when(lead, s["car_model_code"]).alias(f"model_{name}"),
                F.when(lead, s["car_price"]).alias(f"price_{name}"),
                F.when(lead, gap).alias(f"gap_{name}"), lead.alias(f"lead_{name}")]

    both = per_ad.select("ad_id", *snapshot("before"), *snapshot("after")) \
        .where(F.col("lead_before") | F.col("lead_after"))
    status = (F.when(~F.col("lead_before"), F.lit("new"))
              .when(~F.col("lead_after"), F.lit("gone"))
              .when(F.col("gap_after") < F.col("gap_before"), F.lit("cheaper")))
    return both.select("ad_id", F.coalesce("model_after", "model_before").alias("car_model_code"),
                       status.alias("status"), "price_before", "price_after", "gap_before", "gap_after") \
        .where(F.col("status").isNotNull())


def dealer_inventory(stored_ads: DataFrame, min_dealer_ads: int = 3, min_km: int = 0, max_km: int = 40,
                     min_year: int = 2015, min_gap: int = -6000, max_gap: int = 1000) -> DataFrame:
    """Per seller phone (digits only): current ads, models, leads and gaps, and the seller kind.

    Current ads are the newest row per ad id. A phone holding at least
    ``min_dealer_ads`` current ads is a ``dealer``, otherwise ``private``.
    Ads without a phone are left out. A phone holding a large share of all
    ads (a big dealer) is aggregated partially in every task before the
    shuffle, so it never reaches one task as raw rows.
    """
    current = price_gap(latest_rows(stored_ads.select(*schemas.STORED_AD_COLUMNS)))
    current = current.where(F.col("phone_number").isNotNull()).withColumn(
        "phone_digits", F.regexp_replace("phone_number", r"\D", ""))
    is_lead = F.coalesce(lead_filter(min_km, max_km, min_year, min_gap, max_gap), F.lit(False))
    priced = F.col("priced_by").isin("exact", "band")
    per_phone = current.groupBy("phone_digits").agg(
        F.count(F.lit(1)).alias("ads"),
        F.countDistinct("car_model_code").alias("models"),
        F.count_if(is_lead).alias("leads"),
        F.count_if(priced).alias("priced"),
        F.avg(F.when(priced, F.col("price_diff").cast("double"))).alias("avg_gap"),
        F.min(F.when(priced, F.col("price_diff"))).alias("min_gap"),
        F.min("ad_date").alias("first_ad_date"),
        F.max("ad_date").alias("last_ad_date"),
    )
    kind = F.when(F.col("ads") >= F.lit(min_dealer_ads), F.lit("dealer")).otherwise(F.lit("private"))
    return per_phone.withColumn("seller_kind", kind)


# The lead report over a table ``ad_history``, in plain SQL, with default parameters.
LEADS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY run_ts DESC, src_ord ASC) AS rn
  FROM ad_history
), current_ads AS (
  SELECT * FROM ranked WHERE rn = 1
), gaps AS (
  SELECT *, CAST(CASE WHEN fipe_price_exact IS NOT NULL THEN car_price - fipe_price_exact
                      WHEN fipe_price_min IS NOT NULL THEN car_price - fipe_price_min
                      ELSE car_price END AS DECIMAL(13,2)) AS price_diff
  FROM current_ads
  WHERE car_model_code IN ('GOL','UP','ONIX','HB20S','HB20','FIESTA','SANDERO','KA','CIVIC','COROLLA','UNO')
    AND car_km > 0 AND car_km < 40 AND car_year >= 2015
)
SELECT car_brand, car_model_code, car_model_name, car_year, car_km, car_power, car_transmission,
       car_price, fipe_price_exact, fipe_price_min, fipe_price_max, phone_number, ad_date, ad_id,
       ad_link, fetch_datetime, price_diff
FROM gaps
WHERE price_diff > -6000 AND price_diff < 1000
ORDER BY price_diff, ad_id
"""

# Lead changes between the last two run days, in plain SQL over ``ad_history`` (default parameters).
LEAD_CHANGES_SQL = """
WITH days AS (
  SELECT max(fetch_datetime) AS d1,
         (SELECT max(fetch_datetime) FROM ad_history
          WHERE fetch_datetime < (SELECT max(fetch_datetime) FROM ad_history)) AS d0
  FROM ad_history
), snaps AS (
  SELECT 'before' AS side, h.* FROM ad_history h, days WHERE h.fetch_datetime <= days.d0
  UNION ALL
  SELECT 'after' AS side, h.* FROM ad_history h, days WHERE h.fetch_datetime <= days.d1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY side, ad_id ORDER BY run_ts DESC, src_ord ASC) AS rn FROM snaps
), gaps AS (
  SELECT side, ad_id, car_model_code, car_price,
    CAST(CASE WHEN fipe_price_exact IS NOT NULL THEN car_price - fipe_price_exact
              WHEN fipe_price_min IS NOT NULL THEN car_price - fipe_price_min ELSE car_price END
         AS DECIMAL(13,2)) AS gap
  FROM ranked
  WHERE rn = 1 AND car_model_code IN ('GOL','UP','ONIX','HB20S','HB20','FIESTA','SANDERO','KA','CIVIC','COROLLA','UNO')
    AND car_km > 0 AND car_km < 40 AND car_year >= 2015
), kept AS (
  SELECT * FROM gaps WHERE gap > -6000 AND gap < 1000
), joined AS (
  SELECT coalesce(a.ad_id, b.ad_id) AS ad_id, coalesce(a.car_model_code, b.car_model_code) AS car_model_code,
    CASE WHEN b.ad_id IS NULL THEN 'new' WHEN a.ad_id IS NULL THEN 'gone'
         WHEN a.gap < b.gap THEN 'cheaper' END AS status,
    b.car_price AS price_before, a.car_price AS price_after, b.gap AS gap_before, a.gap AS gap_after
  FROM (SELECT * FROM kept WHERE side = 'before') b
  FULL OUTER JOIN (SELECT * FROM kept WHERE side = 'after') a ON a.ad_id = b.ad_id
)
SELECT * FROM joined WHERE status IS NOT NULL
"""

# Seller phones with their current ads, in plain SQL over ``ad_history`` (default parameters).
DEALER_INVENTORY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY run_ts DESC, src_ord ASC) AS rn FROM ad_history
), cur AS (
  SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_digits,
    CAST(CASE WHEN fipe_price_exact IS NOT NULL THEN car_price - fipe_price_exact
              WHEN fipe_price_min IS NOT NULL THEN car_price - fipe_price_min ELSE car_price END
         AS DECIMAL(13,2)) AS gap,
    (fipe_price_exact IS NOT NULL OR fipe_price_min IS NOT NULL) AS priced
  FROM ranked WHERE rn = 1 AND phone_number IS NOT NULL
)
SELECT phone_digits, count(*) AS ads, count(DISTINCT car_model_code) AS models,
  count(*) FILTER (WHERE coalesce(car_km > 0 AND car_km < 40 AND car_year >= 2015
                                  AND gap > -6000 AND gap < 1000, false)) AS leads,
  count(*) FILTER (WHERE priced) AS priced,
  avg(CASE WHEN priced THEN CAST(gap AS DOUBLE) END) AS avg_gap,
  min(CASE WHEN priced THEN gap END) AS min_gap,
  min(ad_date) AS first_ad_date, max(ad_date) AS last_ad_date,
  CASE WHEN count(*) >= 3 THEN 'dealer' ELSE 'private' END AS seller_kind
FROM cur GROUP BY phone_digits
"""
