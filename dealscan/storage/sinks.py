"""Writers for text exports, dated snapshots, partitioned ad files and month-once builds."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscan import schemas
from dealscan.storage import files

CSV_WRITE = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
CSV_READ = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, partition_by=None) -> str:
    """Headed CSV that keeps quotes, commas, newlines and blanks inside values."""
    w = df.write.mode("errorifexists").options(**CSV_WRITE)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV with declared column types (every value as text when all are strings)."""
    return spark.read.options(**CSV_READ).schema(schema).csv(path)


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every column as text, so values such as ``1.0`` or ``ZERO KM`` survive unchanged."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema)


def export_ads(stored: DataFrame, path: str) -> str:
    """The stored ads' 16 named columns as headed CSV."""
    return write_csv(stored.select(*schemas.AD_COLUMNS), path)


def snapshot_csv(df: DataFrame, base: str, stamp: str) -> str:
    """A whole-table CSV snapshot in a folder named by its day or month."""
    return write_csv(df, f"{base.rstrip('/')}/{stamp}")


PARTITION_COLUMNS = {"car_brand": "brand", "car_model_code": "model", "fetch_datetime": "run_day"}


def write_partitioned_ads(stored: DataFrame, path: str) -> str:
    """One folder per brand, model and run day; the files keep all 16 columns.

    Spark drops partition columns from the files, so the folders are keyed
    on copies of the three columns. Rows are clustered by the folder keys
    first (a ``rebalance``), so each task writes few files; AQE splits a
    folder holding a large share of the rows (the most listed model on a
    busy day) over several tasks, each writing its own file in that folder,
    and merges small ones.
    """
    df = stored.select(*schemas.AD_COLUMNS)
    for src, dst in PARTITION_COLUMNS.items():
        df = df.withColumn(dst, F.col(src).cast("string"))
    df = df.hint("rebalance", *PARTITION_COLUMNS.values())
    return write_csv(df, path, partition_by=list(PARTITION_COLUMNS.values()))


def read_partitioned_ads(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitioned ad files back; the folder keys come along as text columns."""
    schema = T.StructType(schemas.ADS.fields + [T.StructField(v, T.StringType())
                                                for v in PARTITION_COLUMNS.values()])
    return read_csv(spark, path, schema)


def month_once(spark: SparkSession, base: str, month: str, build: Callable[[], DataFrame]) -> bool:
    """Build and write a month's table unless a complete build of that month exists.

    Each build goes to a fresh ``attempt=`` folder and is complete only once
    Spark has committed its ``_SUCCESS`` marker, written last; an
    interrupted attempt is ignored and the month is built again. Returns
    whether this call built the month.
    """
    if complete_attempt(spark, base, month):
        return False
    target = f"{base.rstrip('/')}/month={month}/attempt={uuid.uuid4().hex}"
    build().write.mode("errorifexists").parquet(target)
    return True


def complete_attempt(spark: SparkSession, base: str, month: str) -> str | None:
    folder = f"{base.rstrip('/')}/month={month}"
    for name in files.list_names(spark, folder):
        if name.startswith("attempt=") and files.is_complete(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    return None


def read_month(spark: SparkSession, base: str, month: str) -> DataFrame:
    path = complete_attempt(spark, base, month)
    if path is None:
        raise FileNotFoundError(f"no complete build of {month} under {base}")
    return spark.read.parquet(path)


def built_months(spark: SparkSession, base: str) -> list[str]:
    months = [n.split("=", 1)[1] for n in files.list_names(spark, base) if n.startswith("month=")]
    return [m for m in months if complete_attempt(spark, base, m)]
