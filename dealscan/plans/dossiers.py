"""Everything known about each lead, for a buyer about to call the seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscan.operators.rank import latest_rows
from dealscan.operators.sizing import broadcast_if_small
from dealscan.plans.leads import leads
from dealscan.plans.market import price_history, relisting_by_phone
from dealscan.sources.pages import ad_offers


def dossiers(stored_ads: DataFrame, ad_pages: DataFrame, **limits) -> DataFrame:
    """Each lead with its offer as captured, its price history and how much else its seller lists.

    The links of the leads filter the pages before any HTML is parsed. The
    latest captured page with a description counts; phones are compared by
    their digits.
    """
    found = leads(stored_ads, **limits).drop("fetch_datetime").checkpoint()
    links = broadcast_if_small(found.select(F.col("ad_link").alias("url")).distinct())
    offers = ad_offers(ad_pages.join(links, "url", "left_semi")).where(F.col("description").isNotNull())
    latest = latest_rows(offers.withColumn("_id", -F.col("capture_id")), "url", newest="captured_at", lowest="_id") \
        .select(F.col("url").alias("ad_link"), "seller", "description", "body_type", "doors")
    ids, phone = broadcast_if_small(found.select("ad_id")), F.regexp_replace("phone_number", r"\D", "")
    history = price_history(stored_ads.join(ids, "ad_id", "left_semi")).select("ad_id", "first_price", "changes", "days_listed")
    sellers = relisting_by_phone(stored_ads).select("phone_digits", F.col("ads").alias("seller_ads"))
    return found.withColumn("phone_digits", phone).join(latest, "ad_link", "left").join(history, "ad_id", "left") \
        .join(sellers, "phone_digits", "left").select(
            "ad_id", "car_model_code", "car_model_name", "car_year", "car_km", "car_price", "price_diff", "ad_link", "phone_number",
            "seller", "description", "body_type", "doors", "first_price", "changes", "days_listed", "seller_ads") \
        .orderBy("price_diff", "ad_id")
