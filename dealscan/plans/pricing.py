"""Pricing stored or freshly built ads against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.functions import columns as C
from dealscan.operators import similarity
from dealscan.operators.sizing import broadcast_if_small
from dealscan.plans import catalog as cat


def name_matches(ads: DataFrame, catalog: DataFrame, cutoff: float = similarity.DEFAULT_CUTOFF,
                 full_scores: bool = False) -> DataFrame:
    """Best catalog trim name for every distinct ad trim name (null counts as empty).

    ``best_name`` is null below ``cutoff``; with ``full_scores`` the score of
    such names is still the best one found over the whole catalog, otherwise
    it is null (pricing needs only the names that match).
    """
    m = similarity.best_matches(ads.select(F.col("car_model_name").alias("name")),
                                catalog.select(F.col("modelo_nome").alias("name")), cutoff,
                                full_scores=full_scores)
    return m.select(F.col("name").alias("car_model_name"), "best_name", "score")


def _with_keys(ads: DataFrame) -> DataFrame:
    return ads.withColumn("_price_code", C.price_model_code(F.col("car_model_code"))) \
              .withColumn("_ano", F.col("car_year").cast("string"))


def exact_prices(ads: DataFrame, catalog: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """Adds ``best_name`` and ``fipe_price_exact`` to each ad, row count preserved.

    The name is chosen first, over the whole catalog; the catalog row must
    then also agree on brand, model, year, engine and gearbox, with no
    second-best try.
    """
    if matches is None:
        matches = name_matches(ads, catalog)
    first = cat.first_price(catalog).select(
        F.col("marca").alias("_m"), F.col("modelo_code").alias("_c"), F.col("modelo_nome").alias("_n"),
        F.col("ano").alias("_a"), F.col("potencia").alias("_p"), F.col("transm").alias("_t"),
        F.col("preco").alias("_exact"))
    first = broadcast_if_small(first)
    m = broadcast_if_small(matches.select(F.col("car_model_name").alias("_name"), "best_name"))
    a = _with_keys(ads).withColumn("_name", F.coalesce(F.col("car_model_name"), F.lit("")))
    a = a.join(m, "_name", "left")
    cond = ((a["car_brand"] == first["_m"]) & (a["_price_code"] == first["_c"]) &
            (a["best_name"] == first["_n"]) & (a["_ano"] == first["_a"]) &
            (a["car_power"] == first["_p"]) & (a["car_transmission"] == first["_t"]))
    out = a.join(first, cond, "left")
    return out.drop("_m", "_c", "_n", "_a", "_p", "_t", "_name", "_price_code", "_ano") \
              .withColumnRenamed("_exact", "fipe_price_exact_new")


def band_prices(ads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds the band minimum and maximum of each ad's brand, model, year, engine and gearbox."""
    bands = cat.price_bands(catalog).select(
        F.col("marca").alias("_m"), F.col("modelo_code").alias("_c"), F.col("ano").alias("_a"),
        F.col("potencia").alias("_p"), F.col("transm").alias("_t"),
        F.col("preco_min").alias("fipe_price_min_new"), F.col("preco_max").alias("fipe_price_max_new"))
    bands = broadcast_if_small(bands)
    a = _with_keys(ads)
    cond = ((a["car_brand"] == bands["_m"]) & (a["_price_code"] == bands["_c"]) &
            (a["_ano"] == bands["_a"]) & (a["car_power"] == bands["_p"]) &
            (a["car_transmission"] == bands["_t"]))
    return a.join(bands, cond, "left").drop("_m", "_c", "_a", "_p", "_t", "_price_code", "_ano")


def reprice(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current ads with guide prices from ``catalog`` in place of their old ones, and the gap under both.

    An ad that the catalog does not price has no guide prices afterwards.
    """
    old = price_gap(current).withColumnRenamed("price_diff", "old_price_diff").drop("priced_by")
    priced = band_prices(exact_prices(old, catalog).drop("best_name"), catalog)
    guides = {name: F.col(f"{name}_new") for name in ("fipe_price_exact", "fipe_price_min", "fipe_price_max")}
    return price_gap(priced.withColumns(guides).drop(*[f"{name}_new" for name in guides])).drop("priced_by")


def price_gap(df: DataFrame, price: str = "car_price", exact: str = "fipe_price_exact",
              band_min: str = "fipe_price_min") -> DataFrame:
    """Adds ``price_diff`` and ``priced_by``.

    The gap is the asking price minus the exact price; without one, minus
    the band minimum; without that, the asking price itself. The band
    maximum plays no part.
    """
    p, e, m = F.col(price), F.col(exact), F.col(band_min)
    diff = (F.when(e.isNotNull(), p - e).when(m.isNotNull(), p - m).otherwise(p)).cast(schemas.GAP)
    by = F.when(e.isNotNull(), F.lit("exact")).when(m.isNotNull(), F.lit("band")).otherwise(F.lit("none"))
    return df.withColumn("price_diff", diff).withColumn("priced_by", by)
