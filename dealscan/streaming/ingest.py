"""Incremental jobs on Structured Streaming.

Each job reads a landing folder as a file stream and runs with
``trigger(availableNow=True)``: it processes whatever has landed since the
last committed batch and stops. Progress lives in the checkpoint folder,
so a rerun or a restart after a failure resumes exactly where the last
committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscan import schemas
from dealscan.functions import lookups
from dealscan.operators.rank import latest_rows
from dealscan.plans.leads import lead_filter
from dealscan.plans.pricing import price_gap
from dealscan.sources import guide
from dealscan.sources import pages as P
from dealscan.storage import sinks
from dealscan.storage.keyed import merge_keyed, read_keyed


def _file_stream(spark: SparkSession, landing: str, schema: T.StructType, fmt: str = "parquet",
                 archive_dir: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema).options(**options or {})
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.load(landing)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def ingest_once(spark: SparkSession, landing: str, table: str, checkpoint: str,
                schema: T.StructType, fmt: str = "parquet", archive_dir: str | None = None) -> DataFrame:
    """Append every newly landed file to ``table`` exactly once.

    The Parquet file sink records each committed batch in its metadata log,
    and readers of ``table`` only see committed files, so a rerun adds
    nothing and a restart neither loses nor repeats a file. With
    ``archive_dir`` Spark moves loaded files there (one run late, after the
    batch that read them has committed).
    """
    stream = _file_stream(spark, landing, schema, fmt, archive_dir)
    _run(stream.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.schema(schema).parquet(table)


def parse_offers(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 schema: T.StructType) -> DataFrame:
    """Parse ad pages as they land into offer rows; rejected pages go to a quarantine partition.

    One file sink partitioned by ``status`` holds both outputs: the parsed
    offers under ``status=accepted`` and the pages that carry no offer under
    ``status=quarantine``. Both are written by the same committed batch.
    """
    stream = _file_stream(spark, landing, schema)
    parsed = P.ad_offers(stream).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine")))
    _run(parsed.writeStream.format("parquet").option("path", table).partitionBy("status")
         .outputMode("append"), checkpoint)
    return spark.read.parquet(table)


def _merge(table: str, key: str, newest: str, lowest: str):
    """A ``foreachBatch`` function that keeps one row per key of all batches, as :func:`latest_rows` chooses it.

    The choice doesn't depend on the order of batches, and a batch replayed
    after a failure changes nothing. Only the parts of the table that a batch
    has keys of are written again.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch, table, key, lambda rows: latest_rows(rows, key, newest=newest, lowest=lowest))
    return merge


def _run_merge(rows: DataFrame, table: str, checkpoint: str, key: str, newest: str, lowest: str) -> DataFrame:
    _run(rows.writeStream.foreachBatch(_merge(table, key, newest, lowest)), checkpoint)
    return read_keyed(rows.sparkSession, table, rows.schema)


def latest_payloads(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    schema: T.StructType) -> DataFrame:
    """Keep the latest usable price payload per request url as captures land.

    Ties go to the greater body. Failed captures never enter the table, and
    an older capture arriving late loses to the stored newer one.
    """
    records = guide.price_records(_file_stream(spark, landing, schema)).where(F.col("reject_reason").isNull())
    rows = records.select("url", "captured_at", "name", "ano_modelo", F.col("preco").alias("preco_text"), "referencia",
                          F.struct("captured_at", "body").alias("newest"), F.lit(0).alias("same"))
    return _run_merge(rows, table, checkpoint, "url", "newest", "same")


def latest_page_ids(spark: SparkSession, landing: str, table: str, checkpoint: str,
                    schema: T.StructType, card_class: str = P.CARD_CLASS) -> DataFrame:
    """Keep, per search page url, the ad ids of its latest capture as captures land."""
    anchors = P._elements_with_class(F.col("html"), P.ANCHOR, card_class)
    ids = F.transform(anchors, lambda a: P.attr(F.regexp_extract(a, P.OPEN_TAG, 0), "id"))
    rows = _file_stream(spark, landing, schema).select("url", "captured_at", "model_code", ids.alias("ad_ids"))
    return _run_merge(rows.withColumn("tie", F.struct("model_code", "ad_ids")), table, checkpoint, "url", "captured_at", "tie")


def lead_alerts(spark: SparkSession, landing: str, table: str, checkpoint: str, models=None, **limits) -> DataFrame:
    """One alert per ad: the earliest run in which it was a bargain, as stored ad rows land.

    Each row is judged by itself, with the limits of the lead report
    (:func:`dealscan.plans.leads.lead_filter`). A row that lands late with an
    earlier run replaces the ad's alert; later bargains and copies change nothing.
    """
    rows = price_gap(_file_stream(spark, landing, schemas.STORED_ADS)) \
        .where(F.col("car_model_code").isin(list(lookups.LEAD_MODELS if models is None else models)) & lead_filter(**limits))
    alerts = rows.select("ad_id", "run_ts", "src_ord", "car_model_code", "car_year", "car_km", "car_price", "price_diff",
                         "phone_number", "ad_link", F.struct("run_ts", "src_ord").alias("first"), F.lit(0).alias("same"))
    return _run_merge(alerts, table, checkpoint, "ad_id", "same", "first").drop("first", "same")


def ad_files(spark: SparkSession, landing: str, table: str, checkpoint: str, archive_dir: str | None = None) -> DataFrame:
    """Append the records of newly landed ad files (headed CSV, 16 columns) to the stored ads, each file once.

    A record that lacks fields or holds a value of the wrong type goes to the
    quarantine (see :func:`broken_records`) with its text and file; the rest of
    its file is loaded. Both come from one committed batch, in folders of one
    sink. Files already loaded are archived by a later run.
    """
    schema = T.StructType([*schemas.ADS.fields, T.StructField("record", T.StringType())])
    options = {**sinks.CSV_READ, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "record"}
    rows = _file_stream(spark, landing, schema, "csv", archive_dir, options=options) \
        .withColumn("file", F.col("_metadata.file_path")) \
        .withColumn("status", F.when(F.col("record").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine")))
    _run(rows.writeStream.format("parquet").option("path", table).partitionBy("status").outputMode("append"), checkpoint)
    return spark.read.parquet(table).where("status = 'accepted'").select(*schemas.AD_COLUMNS)


def broken_records(spark: SparkSession, table: str) -> DataFrame:
    """Text and file of the records that could not be loaded."""
    return spark.read.parquet(table).where("status = 'quarantine'").select("record", "file")


def active_ids_from_state(state: DataFrame) -> DataFrame:
    """Distinct (stored model code, ad id) over the per-url latest captures."""
    return state.select(F.upper("model_code").alias("model_code"),
                        F.explode("ad_ids").alias("ad_id")).distinct()
