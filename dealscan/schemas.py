"""Declared schemas of the raw and stored tables (one StructType per table)."""

from pyspark.sql import types as T

AD_COLUMNS = [
    "car_brand", "car_model_code", "car_model_name", "car_year", "car_km", "car_power",
    "car_transmission", "car_price", "fipe_price_exact", "fipe_price_min", "fipe_price_max",
    "phone_number", "ad_date", "ad_id", "ad_link", "fetch_datetime",
]
"""The 16 columns of a stored ad, in their stored order."""

STORED_AD_COLUMNS = AD_COLUMNS + ["run_ts", "src_ord"]
"""The stored ad table adds the run time and the load order."""

MONEY = T.DecimalType(12, 2)
GAP = T.DecimalType(13, 2)

STORED_ADS = T.StructType([
    T.StructField("car_brand", T.StringType()),
    T.StructField("car_model_code", T.StringType()),
    T.StructField("car_model_name", T.StringType()),
    T.StructField("car_year", T.IntegerType()),
    T.StructField("car_km", T.IntegerType()),
    T.StructField("car_power", T.StringType()),
    T.StructField("car_transmission", T.StringType()),
    T.StructField("car_price", MONEY),
    T.StructField("fipe_price_exact", MONEY),
    T.StructField("fipe_price_min", MONEY),
    T.StructField("fipe_price_max", MONEY),
    T.StructField("phone_number", T.StringType()),
    T.StructField("ad_date", T.DateType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("ad_link", T.StringType()),
    T.StructField("fetch_datetime", T.DateType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("src_ord", T.LongType()),
])

ADS = T.StructType([f for f in STORED_ADS.fields if f.name in AD_COLUMNS])

TARGETS = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("model_code", T.StringType()),
])

SEED = T.StructType([
    T.StructField("model_code", T.StringType()),
    T.StructField("brand_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("unused", T.StringType()),
    T.StructField("year_codes", T.StringType()),
])

DIRECTORY_LINES = T.StructType([
    T.StructField("brand_id", T.StringType()),
    T.StructField("line", T.StringType()),
])

PRICE_PAYLOADS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
])

SEARCH_PAGES = T.StructType([
    T.StructField("brand", T.StringType()),
    T.StructField("model_code", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
])

AD_PAGES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("captured_at", T.TimestampNTZType()),
])

TABLES = {
    "targets": TARGETS,
    "seed": SEED,
    "directory_lines": DIRECTORY_LINES,
    "price_payloads": PRICE_PAYLOADS,
    "search_pages": SEARCH_PAGES,
    "ad_pages": AD_PAGES,
    "ad_history": STORED_ADS,
}

OFFER_JSON = (
    "name string, "
    "makesOffer struct<priceSpecification: struct<price: string>, "
    "itemOffered: struct<brand: string, modelDate: string, mileageFromOdometer: string, "
    "vehicleTransmission: string, description: string, bodyType: string, numberOfDoors: string, "
    "vehicleEngine: struct<name: string>>>, "
    "_corrupt_record string"
)
"""The JSON-LD offer fields an ad page carries, plus a slot for unparsable text."""

PRICE_JSON = (
    "name string, veiculo string, key string, referencia string, ano_modelo string, preco string, "
    "_corrupt_record string"
)
"""The price-guide payload fields the jobs read."""

DIRECTORY_JSON = (
    "fipe_marca string, name string, marca string, key string, id string, fipe_name string, "
    "_corrupt_record string"
)
"""One model directory record."""
