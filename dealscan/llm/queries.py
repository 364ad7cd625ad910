"""The corpus operators with production settings, each over its whole table in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscan.llm.decontamination import contamination
from dealscan.llm.infilling import infilled, restored
from dealscan.llm.language_model import score_texts
from dealscan.llm.licenses import licenses
from dealscan.llm.main_text import main_texts
from dealscan.llm.mixing import mix_sources
from dealscan.llm.near_duplicates import near_duplicates
from dealscan.llm.quality import learn_quality, quality_scores
from dealscan.llm.resampling import resampling_ranks
from dealscan.llm.secret_scan import secrets
from dealscan.llm.sharding import shards
from dealscan.llm.token_files import read_vocabulary, token_file_documents, write_token_files
from dealscan.session import work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each group that is kept."""
    return near_duplicates(_table(spark, data_dir, "documents")).drop("row_key", "component")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = contamination(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: numbers by kind, a digest of the pattern matches, and all spans."""
    found = secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def spans(kinds: str) -> Column:
        return F.concat_ws(",", F.expr(f"transform(filter(secrets, s -> {kinds}), s -> concat_ws(':', s.kind, s.start, s.end))"))

    def number(kind: str) -> Column:
        return F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")

    return found.select("row.doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(spans("s.kind <> 'entropy'"), 256).alias("base_sha256"), spans("true").alias("spans"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return shards(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3, 1, 2, 3, ..."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def held_out(column: str, parts: int, part: int) -> Column:
    """Whether a row is kept from training: one of ``parts`` parts by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.encode(F.col(column).cast("string"), "UTF-8")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, from a network that never saw the labels of a fifth of them."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    network = learn_quality(documents, _table(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0)))
    return quality_scores(documents, network).select(
        "row.doc_id", held_out("row.doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, with the exact wording differences of each notice."""
    found = licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.array_sort(F.array_distinct("licenses.license")).alias("names"), "licenses")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = main_texts(_table(spark, data_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a language model that learns from six sevenths of them."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    scores = score_texts(documents, ~held_out("doc_id", 7, 2))
    return scores.select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the token files of all documents hold each of them, and the checksum of its ids, read from the files."""
    manifest = write_token_files(_table(spark, data_dir, "documents"), work_path(spark, "token_files"), read_vocabulary("word_bpe_49k.json"), end_id=2)
    return token_file_documents(manifest).withColumnRenamed("key", "doc_id")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each document for training on texts like the benchmark, and the rank of those drawn."""
    return resampling_ranks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for learning to fill in a middle, with digests of the new and the restored text."""
    found = infilled(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "row.doc_id", F.col("units").alias("n"), "form", F.char_length("prefix").cast("long").alias("prefix_chars"),
        F.char_length("middle").cast("long").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
