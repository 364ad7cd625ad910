"""Market reports over the stored ads: price histories, dealers, new listings, quartiles, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.operators.rank import exact_medians, latest_rows
from dealscan.operators.sizing import broadcast_if_small
from dealscan.plans.leads import lead_filter
from dealscan.plans.pricing import price_gap


def ad_ages(stored: DataFrame, as_of_year: int = 2019) -> DataFrame:
    return stored.select("src_ord", "ad_id", "car_year",
                         (F.lit(as_of_year) - F.col("car_year")).cast("int").alias("idade"))


def _with_previous_price(stored: DataFrame, *columns: str) -> DataFrame:
    """Priced rows, exact copies once, with the ad's price in the run before as ``_prev``.

    An ad has one row per run, so a window per ad stays small.
    """
    rows = stored.where(F.col("car_price").isNotNull()) \
        .select("ad_id", "run_ts", "src_ord", "car_price", *columns).dropDuplicates(["src_ord"])
    return rows.withColumn("_prev", F.lag("car_price").over(Window.partitionBy("ad_id").orderBy("run_ts", "src_ord")))


def price_history(stored: DataFrame) -> DataFrame:
    """Per ad: runs, first, last and lowest asking price, price changes and days listed.

    Exact copies count once. ``changes`` counts consecutive runs (by run
    time, then load order) whose prices differ.
    """
    rows = _with_previous_price(stored, "fetch_datetime", "ad_date")
    changed = F.col("_prev").isNotNull() & (F.col("_prev") != F.col("car_price"))
    order = F.struct("run_ts", "src_ord")
    return rows.groupBy("ad_id").agg(
        F.countDistinct("run_ts").alias("runs"),
        F.min_by("car_price", order).alias("first_price"),
        F.max_by("car_price", order).alias("last_price"),
        F.min("car_price").alias("min_price"),
        F.count_if(changed).alias("changes"),
        F.datediff(F.max("fetch_datetime"), F.min("ad_date")).cast("int").alias("days_listed"),
    )


def relisting_by_phone(stored: DataFrame) -> DataFrame:
    """Per seller phone (digits only): distinct ads and models, first and last run day."""
    rows = stored.where(F.col("phone_number").isNotNull()) \
        .withColumn("phone_digits", F.regexp_replace("phone_number", r"\D", ""))
    return rows.groupBy("phone_digits").agg(
        F.countDistinct("ad_id").alias("ads"),
        F.countDistinct("car_model_code").alias("models"),
        F.min("fetch_datetime").alias("first_seen"),
        F.max("fetch_datetime").alias("last_seen"),
    )


def daily_new_listings(stored: DataFrame) -> DataFrame:
    """Per run day and model: ads first seen, ads last seen, and ads active that day.

    Each ad's first and last run day and newest model code come from one
    aggregation; the ad then becomes two dated events (new, last seen) that
    one more aggregation counts, so the per-ad table is computed once.
    """
    per_ad = stored.groupBy("ad_id").agg(
        F.min("fetch_datetime").alias("first_day"),
        F.max("fetch_datetime").alias("last_day"),
        F.max_by("car_model_code", F.struct(F.col("run_ts"), -F.col("src_ord"))).alias("model"),
    )
    events = per_ad.select("model", F.inline(F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("is_new"), F.lit(0).alias("is_last")),
        F.struct(F.col("last_day").alias("day"), F.lit(0).alias("is_new"), F.lit(1).alias("is_last")))))
    counts = events.groupBy(F.col("day").alias("_d"), F.col("model").alias("_m")).agg(
        F.sum("is_new").alias("new_ads"), F.sum("is_last").alias("last_seen"))
    active = stored.groupBy("fetch_datetime", "car_model_code").agg(F.countDistinct("ad_id").alias("active"))
    cond = active["fetch_datetime"].eqNullSafe(counts["_d"]) & active["car_model_code"].eqNullSafe(counts["_m"])
    out = active.join(counts, cond, "left")
    return out.select("fetch_datetime", "car_model_code",
                      F.coalesce("new_ads", F.lit(0)).cast("long").alias("new_ads"),
                      F.coalesce("last_seen", F.lit(0)).cast("long").alias("last_seen"),
                      F.col("active").cast("long").alias("active"))


def price_quantiles(stored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate asking-price quartiles of current ads per model and model year."""
    current = latest_rows(stored.select(*schemas.STORED_AD_COLUMNS))
    rows = current.where(F.col("car_price").isNotNull() & F.col("car_year").isNotNull())
    q = F.percentile_approx("car_price", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("car_model_code", "car_year").agg(F.count(F.lit(1)).alias("ads"), q.alias("q"))
    return agg.select("car_model_code", "car_year", "ads",
                      *[F.col("q")[i].cast(schemas.MONEY).alias(n) for i, n in enumerate(["p25", "p50", "p75"])])


def distinct_sellers(stored: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, and approximate distinct seller phones and ads, per model (HyperLogLog++)."""
    return stored.groupBy("car_model_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("phone_number", rsd).alias("sellers"),
        F.approx_count_distinct("ad_id", rsd).alias("ads"),
    )


def market_gap_summary(stored: DataFrame, min_km: int = 0, max_km: int = 40, min_year: int = 2015,
                       min_gap: int = -6000, max_gap: int = 1000) -> DataFrame:
    """Per model and year of current ads: pricing branch counts, lead count and mean gap."""
    current = price_gap(latest_rows(stored.select(*schemas.STORED_AD_COLUMNS)))
    is_lead = F.coalesce(lead_filter(min_km, max_km, min_year, min_gap, max_gap), F.lit(False))
    priced = F.col("priced_by").isin("exact", "band")
    return current.groupBy("car_model_code", "car_year").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count_if(F.col("priced_by") == "exact").alias("exact"),
        F.count_if(F.col("priced_by") == "band").alias("band"),
        F.count_if(F.col("priced_by") == "none").alias("none"),
        F.count_if(is_lead).alias("leads"),
        F.avg(F.when(priced, F.col("price_diff").cast("double"))).alias("avg_gap"),
    )



def seller_price_cuts(stored: DataFrame) -> DataFrame:
    """Per seller phone (digits only): how often and by how much its ads' asking prices drop.

    A cut is a run whose price is below the same ad's previous priced run
    (by run time, then load order); exact copies of a row count once. Cuts belong to the phone shown on
    the row with the lower price. The per-phone counts are combined
    partially in every task, so a dealer holding a large share of the rows
    never reaches one task as raw rows.
    """
    rows = _with_previous_price(stored, "phone_number") \
        .where(F.col("phone_number").isNotNull()) \
        .withColumn("phone_digits", F.regexp_replace("phone_number", r"\D", ""))
    cut = F.col("_prev").isNotNull() & (F.col("car_price") < F.col("_prev"))
    drop = F.col("_prev") - F.col("car_price")
    return rows.groupBy("phone_digits").agg(
        F.countDistinct("ad_id").alias("ads"),
        F.countDistinct(F.when(cut, F.col("ad_id"))).alias("ads_cut"),
        F.count_if(cut).alias("cuts"),
        F.sum(F.when(cut, drop)).cast("decimal(14,2)").alias("cut_total"),
        F.avg(F.when(cut, drop.cast("double") / F.col("_prev").cast("double"))).alias("avg_cut_ratio"),
    )


def model_depreciation(stored: DataFrame, as_of_year: int = 2019, accuracy: int = 10000) -> DataFrame:
    """Per model and car age: current ads, their median asking price, and the share of value kept.

    Current ads are the newest row per ad id; the age is ``as_of_year``
    minus the model year. The median is ``percentile_approx`` (a bounded
    sketch per group, exact for groups smaller than ``accuracy``), so a model
    holding a large share of the ads never gathers all its prices in one
    task. ``retained`` divides each median by the median of the model's
    youngest age.
    """
    current = latest_rows(stored.select(*schemas.STORED_AD_COLUMNS))
    rows = current.where(F.col("car_price").isNotNull() & F.col("car_year").isNotNull()) \
        .withColumn("age", (F.lit(as_of_year) - F.col("car_year")).cast("int"))
    agg = rows.groupBy("car_model_code", "age").agg(
        F.count(F.lit(1)).alias("ads"),
        F.percentile_approx("car_price", 0.5, accuracy).cast(schemas.MONEY).alias("median_price"))
    # One row per model and age here, so the per-model window is small.
    youngest = F.first("median_price").over(Window.partitionBy("car_model_code").orderBy("age")
                                            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    retained = F.when(youngest > 0, F.round(F.col("median_price").cast("double") / youngest.cast("double"), 4))
    return agg.withColumn("retained", retained)



def time_to_sale(stored: DataFrame, last_day=None, band_edges=(-6000, 0, 6000), accuracy: int = 10000) -> DataFrame:
    """Per model and gap band: how long ads stay listed before they leave the scans.

    Each ad's band comes from its first run (earliest run time, then lowest
    load order): asking price minus the exact guide price, else minus the
    band minimum, else the price itself; ``no price`` without an asking
    price. An ad has left when its last run day is before ``last_day``
    (default: the table's last run day); its days listed run from its
    posting day to that last run day. Ads still listed are counted apart,
    as their time is not known yet. Per-ad values come from one partial
    aggregation; the median is ``percentile_approx``, a bounded sketch per
    group.
    """
    if last_day is None:
        last_day = stored.agg(F.max("fetch_datetime")).first()[0]
    first_run = F.struct(F.col("run_ts"), F.col("src_ord"))
    per_ad = stored.groupBy("ad_id").agg(
        F.min_by(F.struct("car_price", "fipe_price_exact", "fipe_price_min"), first_run).alias("f"),
        F.max_by("car_model_code", F.struct(F.col("run_ts"), -F.col("src_ord"))).alias("car_model_code"),
        F.min("ad_date").alias("posted"),
        F.max("fetch_datetime").alias("last_seen"),
    )
    f = F.col("f")
    gap = (F.when(f["fipe_price_exact"].isNotNull(), f["car_price"] - f["fipe_price_exact"])
           .when(f["fipe_price_min"].isNotNull(), f["car_price"] - f["fipe_price_min"])
           .otherwise(f["car_price"]))
    lo, mid, hi = band_edges
    band = (F.when(gap.isNull(), F.lit("no price"))
            .when(gap < lo, F.lit(f"below {lo}"))
            .when(gap < mid, F.lit(f"{lo} to {mid}"))
            .when(gap < hi, F.lit(f"{mid} to {hi}"))
            .otherwise(F.lit(f"{hi} or more")))
    gone = F.col("last_seen") < F.lit(last_day)
    days = F.when(gone, F.datediff("last_seen", "posted"))
    return per_ad.groupBy("car_model_code", band.alias("gap_band")).agg(
        F.count_if(gone).alias("ads_gone"),
        F.count_if(~gone).alias("still_listed"),
        F.avg(days).alias("avg_days"),
        F.percentile_approx(days, 0.5, accuracy).cast("int").alias("median_days"),
    )


def left_scans(stored: DataFrame) -> DataFrame:
    """``ad_id`` and newest ``car_model_code`` of ads last seen before the last run of that model."""
    newest = F.max_by("car_model_code", F.struct(F.col("run_ts"), -F.col("src_ord")))
    per_ad = stored.groupBy("ad_id").agg(newest.alias("car_model_code"), F.max("fetch_datetime").alias("_seen"))
    last_run = broadcast_if_small(stored.groupBy("car_model_code").agg(F.max("fetch_datetime").alias("_last")))
    return per_ad.join(last_run, "car_model_code").where("_seen < _last").select("ad_id", "car_model_code")


def price_drop_to_sale(stored: DataFrame) -> DataFrame:
    """Per model, how far asking prices fell between an ad's first and last run, for ads that left the scans.

    The drop is in percent of the first price, negative if the price rose. The
    medians are exact; the second one covers only ads whose price was cut.
    """
    history = price_history(stored).where(F.col("first_price") > 0)
    first, last = F.col("first_price").cast("double"), F.col("last_price").cast("double")
    drops = left_scans(stored).join(history, "ad_id").select("car_model_code", (100 * (first - last) / first).alias("drop")).checkpoint()
    counts = drops.groupBy("car_model_code").agg(F.count(F.lit(1)).alias("ads"), F.count_if(F.col("drop") > 0).alias("cut_ads"))
    return counts.join(exact_medians(drops, "car_model_code", "drop", "median_drop_pct"), "car_model_code") \
        .join(exact_medians(drops.where("drop > 0"), "car_model_code", "drop", "median_cut_pct"), "car_model_code", "left")


# Reference answers in plain SQL over a table ``ad_history`` (default parameters).

PRICE_DROP_TO_SALE_SQL = """
WITH h AS (SELECT DISTINCT * FROM ad_history),
newest AS (SELECT ad_id, arg_max(car_model_code, (run_ts, -src_ord)) AS car_model_code, max(fetch_datetime) AS seen FROM h GROUP BY ad_id),
runs AS (SELECT car_model_code, max(fetch_datetime) AS last_run FROM h GROUP BY car_model_code),
prices AS (
  SELECT ad_id, CAST(arg_min(car_price, (run_ts, src_ord)) AS DOUBLE) AS first_price, CAST(arg_max(car_price, (run_ts, src_ord)) AS DOUBLE) AS last_price
  FROM h WHERE car_price IS NOT NULL GROUP BY ad_id
), drops AS (
  SELECT car_model_code, 100 * (first_price - last_price) / first_price AS fall
  FROM newest JOIN runs USING (car_model_code) JOIN prices USING (ad_id) WHERE seen < last_run AND first_price > 0
)
SELECT car_model_code, count(*) AS ads, count(*) FILTER (fall > 0) AS cut_ads, median(fall) AS median_drop_pct,
  median(fall) FILTER (fall > 0) AS median_cut_pct
FROM drops GROUP BY car_model_code
"""

AD_AGES_SQL = """
SELECT src_ord, ad_id, car_year, CAST(2019 - car_year AS INTEGER) AS idade FROM ad_history
"""

PRICE_HISTORY_SQL = """
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src_ord ORDER BY run_ts) AS k
                 FROM ad_history WHERE car_price IS NOT NULL) WHERE k = 1
), ordered AS (
  SELECT *, lag(car_price) OVER (PARTITION BY ad_id ORDER BY run_ts, src_ord) AS prev,
         row_number() OVER (PARTITION BY ad_id ORDER BY run_ts, src_ord) AS first_rank,
         row_number() OVER (PARTITION BY ad_id ORDER BY run_ts DESC, src_ord DESC) AS last_rank
  FROM once
)
SELECT ad_id,
       CAST(count(DISTINCT run_ts) AS BIGINT) AS runs,
       max(CASE WHEN first_rank = 1 THEN car_price END) AS first_price,
       max(CASE WHEN last_rank = 1 THEN car_price END) AS last_price,
       min(car_price) AS min_price,
       CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> car_price) AS BIGINT) AS changes,
       CAST(date_diff('day', min(ad_date), max(fetch_datetime)) AS INTEGER) AS days_listed
FROM ordered GROUP BY ad_id
"""

RELISTING_BY_PHONE_SQL = """
SELECT regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_digits,
       CAST(count(DISTINCT ad_id) AS BIGINT) AS ads,
       CAST(count(DISTINCT car_model_code) AS BIGINT) AS models,
       min(fetch_datetime) AS first_seen, max(fetch_datetime) AS last_seen
FROM ad_history WHERE phone_number IS NOT NULL GROUP BY 1
"""

DAILY_NEW_LISTINGS_SQL = """
WITH per_ad AS (
  SELECT ad_id, min(fetch_datetime) AS first_day, max(fetch_datetime) AS last_day,
         arg_max(car_model_code, (run_ts, -src_ord)) AS model
  FROM ad_history GROUP BY ad_id
), present AS (
  SELECT fetch_datetime, car_model_code, count(DISTINCT ad_id) AS active
  FROM ad_history GROUP BY 1, 2
)
SELECT p.fetch_datetime, p.car_model_code,
       CAST((SELECT count(*) FROM per_ad a WHERE a.first_day = p.fetch_datetime
             AND a.model IS NOT DISTINCT FROM p.car_model_code) AS BIGINT) AS new_ads,
       CAST((SELECT count(*) FROM per_ad a WHERE a.last_day = p.fetch_datetime
             AND a.model IS NOT DISTINCT FROM p.car_model_code) AS BIGINT) AS last_seen,
       CAST(p.active AS BIGINT) AS active
FROM present p
"""

MARKET_GAP_SUMMARY_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY run_ts DESC, src_ord) AS rn
                 FROM ad_history) WHERE rn = 1
), g AS (
  SELECT *,
    CAST(CASE WHEN fipe_price_exact IS NOT NULL THEN car_price - fipe_price_exact
              WHEN fipe_price_min IS NOT NULL THEN car_price - fipe_price_min ELSE car_price END
         AS DECIMAL(13,2)) AS price_diff,
    CASE WHEN fipe_price_exact IS NOT NULL THEN 'exact' WHEN fipe_price_min IS NOT NULL THEN 'band'
         ELSE 'none' END AS priced_by
  FROM cur
)
SELECT car_model_code, car_year, CAST(count(*) AS BIGINT) AS ads,
       CAST(count(*) FILTER (WHERE priced_by = 'exact') AS BIGINT) AS exact,
       CAST(count(*) FILTER (WHERE priced_by = 'band') AS BIGINT) AS band,
       CAST(count(*) FILTER (WHERE priced_by = 'none') AS BIGINT) AS none,
       CAST(count(*) FILTER (WHERE car_km > 0 AND car_km < 40 AND car_year >= 2015
                              AND price_diff > -6000 AND price_diff < 1000) AS BIGINT) AS leads,
       avg(CASE WHEN priced_by IN ('exact', 'band') THEN CAST(price_diff AS DOUBLE) END) AS avg_gap
FROM g GROUP BY car_model_code, car_year
"""

SELLER_PRICE_CUTS_SQL = """
WITH priced AS (
  SELECT *, lag(car_price) OVER (PARTITION BY ad_id ORDER BY run_ts, src_ord) AS prev
  FROM ad_history WHERE car_price IS NOT NULL
), cuts AS (
  SELECT *, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_digits,
         (prev IS NOT NULL AND car_price < prev) AS is_cut
  FROM priced WHERE phone_number IS NOT NULL
)
SELECT phone_digits, CAST(count(DISTINCT ad_id) AS BIGINT) AS ads,
       CAST(count(DISTINCT CASE WHEN is_cut THEN ad_id END) AS BIGINT) AS ads_cut,
       CAST(count(*) FILTER (WHERE is_cut) AS BIGINT) AS cuts,
       CAST(sum(CASE WHEN is_cut THEN prev - car_price END) AS DECIMAL(14,2)) AS cut_total,
       avg(CASE WHEN is_cut THEN CAST(prev - car_price AS DOUBLE) / CAST(prev AS DOUBLE) END) AS avg_cut_ratio
FROM cuts GROUP BY phone_digits
"""

MODEL_DEPRECIATION_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY run_ts DESC, src_ord) AS rn
                 FROM ad_history) WHERE rn = 1
), g AS (
  SELECT car_model_code, CAST(2019 - car_year AS INTEGER) AS age, CAST(count(*) AS BIGINT) AS ads,
         CAST(quantile_disc(car_price, 0.5) AS DECIMAL(12,2)) AS median_price
  FROM cur WHERE car_price IS NOT NULL AND car_year IS NOT NULL GROUP BY 1, 2
)
SELECT *, round(CAST(median_price AS DOUBLE)
                / CAST(first_value(median_price) OVER (PARTITION BY car_model_code ORDER BY age) AS DOUBLE), 4)
          AS retained
FROM g
"""

TIME_TO_SALE_SQL = """
WITH per_ad AS (
  SELECT ad_id,
         arg_min({'p': car_price, 'e': fipe_price_exact, 'm': fipe_price_min}, (run_ts, src_ord)) AS f,
         arg_max(car_model_code, (run_ts, -src_ord)) AS car_model_code,
         min(ad_date) AS posted, max(fetch_datetime) AS last_seen
  FROM ad_history GROUP BY ad_id
), banded AS (
  SELECT *,
    CASE WHEN f.e IS NOT NULL THEN f.p - f.e WHEN f.m IS NOT NULL THEN f.p - f.m ELSE f.p END AS gap,
    last_seen < (SELECT max(fetch_datetime) FROM ad_history) AS gone
  FROM per_ad
)
SELECT car_model_code,
       CASE WHEN gap IS NULL THEN 'no price' WHEN gap < -6000 THEN 'below -6000'
            WHEN gap < 0 THEN '-6000 to 0' WHEN gap < 6000 THEN '0 to 6000' ELSE '6000 or more' END AS gap_band,
       CAST(count(*) FILTER (WHERE gone) AS BIGINT) AS ads_gone,
       CAST(count(*) FILTER (WHERE NOT gone) AS BIGINT) AS still_listed,
       avg(CASE WHEN gone THEN date_diff('day', posted, last_seen) END) AS avg_days,
       CAST(quantile_disc(CASE WHEN gone THEN date_diff('day', posted, last_seen) END, 0.5) AS INTEGER) AS median_days
FROM banded GROUP BY 1, 2
"""
