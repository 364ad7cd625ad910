"""Price-guide inputs: the trim seed, the model directory dump and captured payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscan import schemas
from dealscan.functions import columns as C

PRICE_URL_PREFIX = "https://prices.example.com/api/v1/carros/veiculo/"

_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def year_code_list(text) -> Column:
    """Decode a list literal such as ``['32000-1', u'2019-1']`` into an array of strings.

    Items may be quoted either way and carry a ``u`` prefix; ``[]`` is an
    empty array; null or unparsable text gives null.
    """
    t = F.col(text) if isinstance(text, str) else text
    no_prefix = F.regexp_replace(t, r"(?<=[\[,\s])u(?=['\"])", "")
    return F.from_json(no_prefix, "array<string>", {"allowSingleQuotes": "true"})


def seed_rows(seed: DataFrame) -> DataFrame:
    """Typed seed rows, repeats kept, with the year-code list decoded."""
    return seed.select("model_code", "brand_id", "model_id",
                       year_code_list("year_codes").alias("year_codes"))


def distinct_seed(seed: DataFrame) -> DataFrame:
    """One row per trim: rows with the same model id are copies."""
    return seed_rows(seed).dropDuplicates(["model_id"])


def seed_brands(seed: DataFrame) -> DataFrame:
    """Brand name of every seed trim; an unknown brand id is rejected."""
    return distinct_seed(seed).select(
        "model_id", "brand_id", C.brand_from_id(F.col("brand_id")).alias("marca"),
    ).withColumn("reject_reason", F.when(F.col("marca").isNull(), F.lit("unknown brand")))


def price_url(brand_id, model_id, year_code) -> Column:
    return F.concat(F.lit(PRICE_URL_PREFIX), brand_id, F.lit("/"), model_id, F.lit("/"),
                    year_code, F.lit(".json"))


def request_manifest(seed: DataFrame, year_min: str = "2009") -> DataFrame:
    """Every price request the seed implies: one per trim and year code ``>= year_min`` as text."""
    s = distinct_seed(seed)
    exploded = s.select("model_code", "brand_id", "model_id",
                        F.posexplode("year_codes").alias("pos", "year_code"))
    return (exploded.where(F.col("year_code") >= F.lit(year_min))
            .select("model_code", "brand_id", "model_id", F.col("pos").cast("int").alias("pos"),
                    "year_code",
                    price_url(F.col("brand_id"), F.col("model_id"), F.col("year_code")).alias("url")))


def price_records(payloads: DataFrame) -> DataFrame:
    """Captured price payloads as columns; bodies that give no price are kept aside with a reason.

    ``error`` for an error object, ``unparsable`` for anything that is not
    a JSON object (HTML pages, truncated text).
    """
    parts = F.split(F.col("url"), "/")
    parsed = F.from_json(F.col("body"), schemas.PRICE_JSON, _JSON_OPTS)
    keys = F.json_object_keys(F.col("body"))
    df = payloads.select(
        "url", "captured_at", "body",
        F.try_element_at(parts, F.lit(-3)).alias("brand_id"),
        F.try_element_at(parts, F.lit(-2)).alias("model_id"),
        F.regexp_replace(F.try_element_at(parts, F.lit(-1)), r"\.json$", "").alias("year_code"),
        C.evaluated_once(parsed.alias("p"), keys.alias("keys")),
    )
    valid = (F.col("p").isNotNull() & F.col("p._corrupt_record").isNull() & F.col("keys").isNotNull())
    reason = (F.when(~valid, F.lit("unparsable"))
              .when(F.array_contains(F.col("keys"), "error"), F.lit("error")))
    df = df.withColumn("reject_reason", reason)
    good = F.col("reject_reason").isNull()
    return df.select(
        "url", "captured_at", "brand_id", "model_id", "year_code",
        *[F.when(good, F.col(f"p.{c}")).alias(c)
          for c in ["name", "veiculo", "key", "referencia", "ano_modelo", "preco"]],
        "reject_reason", "body",
    )


def latest_usable_payloads(payloads: DataFrame) -> DataFrame:
    """The latest usable payload per url (ties to the greater body text).

    A later failed capture never replaces an earlier usable one. Done as an
    aggregate of a struct, so the partial aggregation runs before the shuffle.
    """
    recs = price_records(payloads).where(F.col("reject_reason").isNull())
    cols = [c for c in recs.columns if c not in ("url",)]
    best = F.max(F.struct(F.col("captured_at").alias("_t"), F.col("body").alias("_b"),
                          *[F.col(c) for c in cols]))
    return recs.groupBy("url").agg(best.alias("r")).select("url", *[F.col(f"r.{c}").alias(c) for c in cols])


def payload_prices(payloads: DataFrame) -> DataFrame:
    recs = price_records(payloads).where(F.col("reject_reason").isNull())
    return recs.select("url", "captured_at", F.col("preco").alias("preco_text"),
                       C.money(F.col("preco")).alias("preco"))


def year_labels(payloads: DataFrame) -> DataFrame:
    recs = price_records(payloads).where(F.col("reject_reason").isNull())
    return recs.select("url", "captured_at", "ano_modelo", C.year_label(F.col("ano_modelo")).alias("ano"))


def trim_names(payloads: DataFrame) -> DataFrame:
    return price_records(payloads).where(F.col("name").isNotNull()).select("name").distinct()


def trim_engines(payloads: DataFrame) -> DataFrame:
    return trim_names(payloads).select("name", C.engine_size(F.col("name")).alias("potencia"))


def trim_transmissions(payloads: DataFrame) -> DataFrame:
    return trim_names(payloads).select("name", C.transmission(F.col("name")).alias("transm"))


def directory_records(lines: DataFrame) -> DataFrame:
    """One typed row per complete JSON record of the model directory dump.

    A trailing comma and surrounding blanks are allowed; empty lines,
    brackets, truncated records and other junk give no row.
    """
    text = F.regexp_replace(F.trim(F.col("line")), r",\s*$", "")
    parsed = F.from_json(text, schemas.DIRECTORY_JSON, _JSON_OPTS)
    keys = F.json_object_keys(text)
    df = lines.select("brand_id", parsed.alias("d"), keys.alias("keys"))
    ok = F.col("d").isNotNull() & F.col("d._corrupt_record").isNull() & F.col("keys").isNotNull()
    return df.where(ok).select("brand_id", *[F.col(f"d.{c}").alias(c) for c in
                                             ["fipe_marca", "name", "marca", "key", "id", "fipe_name"]])
