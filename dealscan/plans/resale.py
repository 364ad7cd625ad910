"""What each lead would resell for, and how soon, judged by comparable ads that have left the scans.

Leads with the same car and mileage share their comparable ads, but for a lead that was itself sold before. So medians
are found once per car and mileage, from counts of equal values, and a lead's own value is taken out of them afterwards:
no lead is ever paired with its comparable ads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.operators.rank import latest_rows, middle_values
from dealscan.operators.sizing import broadcast_if_small
from dealscan.plans.leads import leads
from dealscan.plans.market import left_scans, price_history
from dealscan.session import ensure_checkpoint_dir

#: Columns in which comparable cars agree.
CAR = ["car_brand", "car_model_code", "car_year", "car_power", "car_transmission"]

#: Thousands of kilometres by which the mileage of comparable cars may differ.
KM_RANGE = 10


def sold_ads(stored: DataFrame) -> DataFrame:
    """Ads that left the scans: id, car and mileage of the newest row, last asking price and days listed."""
    current = latest_rows(stored.select(*schemas.STORED_AD_COLUMNS)).select("ad_id", *CAR, "car_km")
    history = price_history(stored).select("ad_id", "last_price", "days_listed")
    return current.join(left_scans(stored).select("ad_id"), "ad_id").join(history, "ad_id")


def _median_of_others(found: Column, own: Column) -> Column:
    """The median of the values that ``found`` sums up (see ``middle_values``), without one copy of ``own`` if that is not null."""
    middle, odd = found["middle"], found["n"] % 2 == 1

    def left(place: int) -> Column:
        return F.when(middle[place] < own, middle[place]).otherwise(middle[place + 1])

    whole = F.when(odd, middle[1]).otherwise((middle[0] + middle[1]) / 2)
    return F.when(own.isNull(), whole).when(odd, (left(0) + left(1)) / 2).otherwise(left(0))


def resale_estimates(stored: DataFrame, km_range: int = KM_RANGE, **limits) -> DataFrame:
    """Each lead with the median last price and days listed of comparable sold ads, most profitable first.

    Comparable ads agree in :data:`CAR`, all known, differ by at most ``km_range`` thousand kilometres, and have
    another id. ``limits`` are those of :func:`dealscan.plans.leads.leads`. Estimates are null without comparable ads.
    """
    ensure_checkpoint_dir(stored.sparkSession)
    sold = sold_ads(stored).checkpoint()
    own = sold.select("ad_id", F.col("last_price").alias("own_price"), F.col("days_listed").alias("own_days"))
    wanted = leads(stored, **limits).join(own, "ad_id", "left").checkpoint()
    # Each mileage that leads of a car have asks for the mileages around it.
    asked = wanted.select(*CAR, F.col("car_km").alias("lead_km")).distinct() \
        .withColumn("car_km", F.explode(F.sequence(F.col("lead_km") - km_range, F.col("lead_km") + km_range)))
    asked = broadcast_if_small(asked)
    found = wanted.withColumnRenamed("car_km", "lead_km")
    for value, name in (("last_price", "prices"), ("days_listed", "days")):
        counts = sold.where(F.col(value).isNotNull()).groupBy(*CAR, "car_km", value).agg(F.count(F.lit(1)).alias("n"))
        middle = middle_values(counts.join(asked, [*CAR, "car_km"]), [*CAR, "lead_km"], value, "n")
        found = found.join(middle.select(*CAR, "lead_km", F.struct("n", "middle").alias(name)), [*CAR, "lead_km"], "left")
    # A lead that was sold is among the ads of its own car, unless a column of that is unknown.
    others = F.coalesce(F.col("prices.n") - F.col("own_price").isNotNull().cast("long"), F.lit(0))
    resale = _median_of_others(F.col("prices"), F.col("own_price")).cast("decimal(13,3)")
    return found.select(
        "ad_id", "car_model_code", "car_year", F.col("lead_km").alias("car_km"), "car_price", "price_diff", others.alias("comparables"),
        F.when(others > 0, resale).alias("resale_price"), F.when(others > 0, resale - F.col("car_price")).cast("decimal(14,3)").alias("profit"),
        F.when(others > 0, _median_of_others(F.col("days"), F.col("own_days"))).cast("double").alias("days_to_sell"), "ad_link") \
        .orderBy(F.desc_nulls_last("profit"), "ad_id")


# The same estimates in plain SQL over ``ad_history`` and a view ``leads`` of the lead report, by comparing all pairs.
RESALE_ESTIMATES_SQL = """
WITH h AS (SELECT DISTINCT * FROM ad_history),
newest AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY run_ts DESC, src_ord) = 1),
seen AS (SELECT ad_id, max(fetch_datetime) AS last_seen FROM h GROUP BY ad_id),
runs AS (SELECT car_model_code, max(fetch_datetime) AS last_run FROM h GROUP BY car_model_code),
prices AS (
  SELECT ad_id, arg_max(car_price, (run_ts, src_ord)) AS last_price, date_diff('day', min(ad_date), max(fetch_datetime)) AS days_listed
  FROM h WHERE car_price IS NOT NULL GROUP BY ad_id
), sold AS (
  SELECT * FROM newest JOIN seen USING (ad_id) JOIN runs USING (car_model_code) JOIN prices USING (ad_id) WHERE last_seen < last_run
), found AS (
  SELECT l.ad_id, count(s.ad_id) AS comparables, CAST(median(CAST(s.last_price AS DECIMAL(13,3))) AS DECIMAL(13,3)) AS resale_price,
    median(s.days_listed) AS days_to_sell
  FROM leads l LEFT JOIN sold s ON s.car_brand = l.car_brand AND s.car_model_code = l.car_model_code AND s.car_year = l.car_year
    AND s.car_power = l.car_power AND s.car_transmission = l.car_transmission AND abs(s.car_km - l.car_km) <= 10 AND s.ad_id <> l.ad_id
  GROUP BY l.ad_id
)
SELECT ad_id, car_model_code, car_year, car_km, car_price, price_diff, comparables, resale_price,
  CAST(resale_price - car_price AS DECIMAL(14,3)) AS profit, days_to_sell, ad_link
FROM leads JOIN found USING (ad_id) ORDER BY profit DESC NULLS LAST, ad_id
"""
