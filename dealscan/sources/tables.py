"""Reading the raw and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscan import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder as Parquet.

    Known tables are checked against their declared schema so that a drifted
    file fails here and not deep inside a job.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    declared = schemas.TABLES.get(name)
    if declared is not None:
        missing = [f.name for f in declared.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
    return df


class Tables:
    """Lazy accessors for the tables of one data folder.

    Each table is read (its Parquet footers listed and checked) once per
    instance; later accesses return the same DataFrame, so a job that reads
    a table in several places plans identical scans.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.data_dir, name)
        setattr(self, name, df)
        return df
