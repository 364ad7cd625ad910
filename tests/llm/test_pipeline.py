"""The corpus pipeline and its stages on small tables with odd rows."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from dealscan.llm.sharding import shards, with_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(first, count, name="w"):
    return " ".join(f"{name}{i}" for i in range(first, first + count))


@pytest.fixture
def folder(spark, tmp_path):
    # Made up for the test: copies, a near copy, a passage of the benchmark, empty texts, repeated rows and null values.
    texts = [words(100 * i, 80) for i in range(40)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[3], "en", "a", 1), (101, texts[4] + " more", None, None, None), (102, f"{words(0, 30, 'q')} {words(0, 5)}", "en", "a", 1),
             (103, None, None, "b", None), (104, "", "en", "a", 0), (105, words(9000, 50), "en", "a", 1), (105, words(9000, 50), "en", "a", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i1", words(0, 20, "q")), ("i2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_drop_what_they_should_and_nothing_else(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert stages["quality"](spark, documents, folder).count() == documents.count()
    unique = stages["near_duplicates"](spark, documents, folder)
    ids = sorted(r.doc_id for r in unique.collect())
    assert unique.columns == documents.columns and ids == [*range(40), 102, 103, 104, 105]
    clean = stages["decontamination"](spark, documents, folder)
    assert clean.columns == documents.columns and clean.count() == documents.count() - 1 and clean.where("doc_id = 102").count() == 0
    mix = stages["mixing"](spark, documents, folder)
    assert mix.columns == documents.columns
    assert mix.groupBy("doc_id", F.coalesce("text", F.lit(""))).count().where("doc_id <> 105 and count > 3").count() == 0


def test_run_returns_texts_with_their_shards(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "shard"]
    rows = found.collect()
    assert rows and {r.shard for r in rows} <= set(range(16)) and not {r.doc_id for r in rows} & {100, 101, 102}


def test_empty_tables_pass_through(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_shards_from_the_hash_alone_are_the_same(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for count in (1, 7, 16):
        assert {tuple(r) for r in with_shards(documents, count).select("doc_id", "shard").collect()} == {
            tuple(r) for r in shards(documents, count).select("doc_id", "shard").collect()}
