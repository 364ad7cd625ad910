"""The monthly price catalog: seed trims x year codes, priced by captured payloads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscan.functions import columns as C
from dealscan.operators.rank import global_rank
from dealscan.sources import guide

CATALOG_COLUMNS = ["marca", "modelo_code", "modelo_nome", "ano", "potencia", "transm", "preco",
                   "data_processamento"]
CATALOG_KEY = ["marca", "modelo_code", "modelo_nome", "ano", "potencia", "transm"]
BAND_KEY = ["marca", "modelo_code", "ano", "potencia", "transm"]


def month_start(month: str) -> _dt.date:
    return _dt.datetime.strptime(month + "-01", "%Y-%m-%d").date()


def catalog_requests(seed: DataFrame, payloads: DataFrame, year_min: str = "2009") -> DataFrame:
    """Each price request of a known brand, with its latest usable payload (or none)."""
    manifest = guide.request_manifest(seed, year_min).withColumn(
        "marca", C.brand_from_id(F.col("brand_id")))
    latest = guide.latest_usable_payloads(payloads).select(
        "url", F.col("name").alias("p_name"), F.col("preco").alias("p_preco"),
        F.col("ano_modelo").alias("p_ano"))
    return manifest.join(latest, "url", "left")


def build_catalog(seed: DataFrame, payloads: DataFrame, year_min: str = "2009",
                  month: str = "2019-06", read_both: bool = False) -> tuple[DataFrame, DataFrame]:
    """The month's catalog and the rejected requests.

    With ``read_both`` the requests are kept on shared storage, so that a job
    that uses both results parses the payloads once.

    A request is rejected when its brand id is unknown or when no usable
    payload with a name and a price answers it. Engine and gearbox come from
    the trim name as captured, before it is upper-cased.
    """
    req = catalog_requests(seed, payloads, year_min)
    reason = (F.when(F.col("marca").isNull(), F.lit("unknown brand"))
              .when(F.col("p_name").isNull() | F.col("p_preco").isNull(), F.lit("no usable payload")))
    req = req.withColumn("reject_reason", reason)
    if read_both:
        req = req.checkpoint()
    good = req.where(F.col("reject_reason").isNull())
    catalog = good.select(
        "marca",
        F.upper("model_code").alias("modelo_code"),
        F.upper("p_name").alias("modelo_nome"),
        C.year_label(F.col("p_ano")).alias("ano"),
        C.engine_size(F.col("p_name")).alias("potencia"),
        C.transmission(F.col("p_name")).alias("transm"),
        C.money(F.col("p_preco")).alias("preco"),
        F.lit(month_start(month)).alias("data_processamento"),
        "model_id", "year_code",
        F.col("pos").alias("year_pos"),
    )
    rejects = req.where(F.col("reject_reason").isNotNull()).select(
        "model_id", "year_code", "url", "reject_reason")
    return catalog, rejects


def seed_order(catalog: DataFrame):
    """Seed order of catalog rows: model id as a number, then the year code's position."""
    return F.struct(F.col("model_id").try_cast("long").alias("mid"), F.col("model_id").alias("mtext"),
                    F.col("year_pos").alias("ypos"))


def first_price(catalog: DataFrame) -> DataFrame:
    """One price per full catalog key: the row first in seed order wins."""
    best = F.min(F.struct(seed_order(catalog).alias("o"), F.col("preco"), F.col("model_id")))
    return catalog.groupBy(*CATALOG_KEY).agg(best.alias("b")).select(
        *CATALOG_KEY, F.col("b.preco").alias("preco"), F.col("b.model_id").alias("model_id"))


def price_bands(catalog: DataFrame, text_order: bool = False) -> DataFrame:
    """Lowest and highest price per brand, model, year, engine and gearbox.

    ``text_order`` compares prices as text, as a table read with string
    columns would (``100000`` sorts before ``99000``).
    """
    if text_order:
        p = F.col("preco").cast("string")
        agg = [F.min(p).cast("decimal(12,2)").alias("preco_min"), F.max(p).cast("decimal(12,2)").alias("preco_max")]
    else:
        agg = [F.min("preco").alias("preco_min"), F.max("preco").alias("preco_max")]
    return catalog.groupBy(*BAND_KEY).agg(*agg, F.count(F.lit(1)).alias("trims"))


def model_codes(catalog: DataFrame) -> DataFrame:
    """Distinct model codes in first-seen seed order, ranked from 1."""
    first = catalog.groupBy("modelo_code").agg(
        F.min(F.struct(F.col("model_id").try_cast("long").alias("n"), F.col("model_id").alias("t"))).alias("f"))
    first = first.select("modelo_code", F.col("f.n").alias("_n"), F.col("f.t").alias("first_model_id"))
    ranked = global_rank(first, ["_n", "first_model_id", "modelo_code"], "rank")
    return ranked.select("modelo_code", "first_model_id", F.col("rank").cast("int").alias("rank"))


def raw_stamp(payloads: DataFrame, data_tabela: str = "2019-06-01", drop_referencia: bool = False,
              label: str = "zero km") -> DataFrame:
    """Every field of the latest usable payload per url, new cars relabelled, the table date stamped."""
    latest = guide.latest_usable_payloads(payloads)
    ref = F.lit(None).cast("string") if drop_referencia else F.col("referencia")
    return latest.select(
        "url", "name", "veiculo", "key", ref.alias("referencia"), "preco",
        C.year_label(F.col("ano_modelo"), label).alias("ano_modelo"),
        F.lit(_dt.date.fromisoformat(data_tabela)).alias("data_tabela"),
    )


def directory_trims(lines: DataFrame, payloads: DataFrame, code: str = "hb20") -> DataFrame:
    """Directory trims whose key contains ``code`` (case-sensitive), with their year codes, newest first."""
    recs = guide.directory_records(lines).where(F.col("key").contains(code))
    trims = recs.groupBy("id").agg(F.min(F.struct("key", "name")).alias("r")).select(
        "id", F.col("r.key").alias("key"), F.col("r.name").alias("name"))
    years = (guide.price_records(payloads).where(F.col("reject_reason").isNull())
             .select(F.col("model_id").alias("id"), "year_code").distinct())
    joined = trims.join(years, "id", "left")
    return joined.groupBy("id", "key", "name").agg(
        F.reverse(F.array_sort(F.collect_set("year_code"))).alias("years"))


def month_drift(seed: DataFrame, payloads: DataFrame, month: str = "2019-06",
                year_min: str = "2009") -> DataFrame:
    """Per trim and year code: guide price in the catalog of the previous month and of ``month``.

    Each month's catalog is the one :func:`build_catalog` gives from the
    payloads captured before the month ended, so a price request recaptured
    during ``month`` shows its change. ``status`` is ``new`` for a request
    first answered during ``month``, ``changed`` or ``unchanged`` otherwise.
    The capture-time filters reach the Parquet scan; both catalogs are keyed
    by request and joined once.
    """
    start = month_start(month)
    end = (start.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    captured = F.col("captured_at")
    keys = ["model_id", "year_code"]

    def at(before: _dt.date, tag: str) -> DataFrame:
        cat, _ = build_catalog(seed, payloads.where(captured < F.lit(before.isoformat()).cast("timestamp_ntz")),
                               year_min, month)
        return cat.select(*keys, "year_pos", "marca", "modelo_code", "modelo_nome", "ano",
                          F.col("preco").alias(f"preco_{tag}"))

    # The position in the seed list keeps a year code listed twice from pairing with itself twice.
    prev, cur = at(start, "before"), at(end, "after")
    both = cur.join(prev.select(*keys, "year_pos", "preco_before"), [*keys, "year_pos"], "left")
    change = (F.col("preco_after") - F.col("preco_before")).cast("decimal(13,2)")
    status = (F.when(F.col("preco_before").isNull(), F.lit("new"))
              .when(F.col("preco_after") != F.col("preco_before"), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    pct = F.when(F.col("preco_before") > 0,
                 F.round((F.col("preco_after") - F.col("preco_before")).cast("double")
                         / F.col("preco_before").cast("double") * 100, 2))
    return both.select("marca", "modelo_code", "modelo_nome", "ano", *keys, "preco_before", "preco_after",
                       change.alias("change"), pct.alias("change_pct"), status.alias("status"))
