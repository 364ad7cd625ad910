"""From raw documents to training shards: drop junk, near duplicates and test passages, mix sources, shard.

Each stage takes (spark, documents, data_dir) and returns the documents it keeps, with their columns; the last
adds each document's shard. A null text counts as empty, and rows may repeat; an empty table passes through all stages. ``run`` writes every stage's result under the shared working folder and
reads it for the next, so a lost executor repeats tasks of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscan.llm.decontamination import contamination
from dealscan.llm.mixing import mixed
from dealscan.llm.near_duplicates import without_near_duplicates
from dealscan.llm.quality import learn_quality, quality_scores
from dealscan.llm.sharding import with_shards
from dealscan.session import work_path

SHARDS = 16
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def drop_junk(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; without labels all have an even chance and stay."""
    network = learn_quality(documents, _table(spark, data_dir, "labels"))
    return quality_scores(documents, network).where(F.col("score") >= LEAST_QUALITY).select("row.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id; texts without words are no group."""
    return without_near_duplicates(documents)


def drop_test_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not repeat passages of the benchmark; those without words stay."""
    return contamination(documents, _table(spark, data_dir, "benchmark")).where("not contaminated").select("row.*")


def mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to three times; documents without a source are a source."""
    return mixed(documents)


def shard(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the number of their shard; equal texts share one."""
    return with_shards(documents, SHARDS)


STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_test_passages),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    documents = _table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name)
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
