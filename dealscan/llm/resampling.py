"""Draws the documents that look most like a target corpus, by importance resampling over hashed word runs.

Features are all runs of one to three consecutive words, hashed into buckets. A bucket gains weight by how much more often
the target holds it than the documents do. A document's score is the sum of its gains plus random noise that makes the
highest scores a sample without replacement (the Gumbel top-k trick).

The work is done on UTF-8 bytes: one table of 256 bytes lower-cases A-Z and blanks everything that separates words,
``split`` yields the words, and a checksum that goes on from the one before hashes each longer run.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscan.llm import text
from dealscan.llm.ordering import running_totals
from dealscan.session import work_path

BUCKETS = 10_000
#: Bytes of a text whose words are held at a time.
BLOCK = 1 << 20

_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def runs(data: bytes) -> Iterator[tuple[list[int], list[int], list[int]]]:
    """Checksums of all runs of one, two and three words of a text, a block of words at a time."""
    data = data.translate(_TABLE)
    begin, before = 0, []
    while begin < len(data):
        end = data.find(b" ", begin + BLOCK)
        end = len(data) if end < 0 else end
        old, words = len(before), before + data[begin:end].split()
        following = [b" " + word for word in words[1:]]
        ones = list(map(crc32, words))
        twos = list(map(crc32, following, ones))
        threes = list(map(crc32, following[1:], twos))
        # The last two words of the block before are here again, so that no run is cut.
        yield ones[old:], twos[max(old - 1, 0):], threes
        begin, before = end, words[-2:]


def bucket_counts(frame: DataFrame, column: str = "text") -> np.ndarray:
    """How often all texts of ``frame`` hold each bucket. Tasks add up their texts; a row per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text.slices(batch):
                met = Counter()
                for value in part["text"]:
                    for checksums in runs((value.as_py() or "").encode()):
                        for length in checksums:
                            met.update(length)
                        if len(met) > BLOCK:
                            totals += _buckets(met)
                            met.clear()
                totals += _buckets(met)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["bucket", "n"])

    found = frame.select(F.col(column).cast("string").alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():
        totals[bucket] = n
    return totals


def _buckets(met: Counter) -> np.ndarray:
    keys, counts = np.fromiter(met.keys(), np.int64, len(met)), np.fromiter(met.values(), np.int64, len(met))
    return np.bincount(keys % BUCKETS, counts, BUCKETS).astype(np.int64)


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The weight of each bucket in thousandths, with one added to every count."""
    share, wanted = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * share / ((s + 1) * wanted))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(key: object, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the key and the seed."""
    h = int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def resampling_ranks(documents: DataFrame, target: DataFrame, *, key: str = "doc_id", column: str = "text", percent: int = 5,
                     least_words: int = 20, seed: int = 42) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn: those of the highest
    scores, ranked from 1, ties to the smaller key. The rest have no rank. Null and empty texts have no features and
    weight 0. Rows with equal keys and texts are drawn one by one. Other columns are not read. Without a target every
    gain only reflects how common a bucket is; an empty table of documents gives an empty result.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.col(column).cast("string").alias("text"))
    shared = spark.sparkContext.broadcast(gains(bucket_counts(documents, column), bucket_counts(target, column)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            words, features, weights = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for row, value in enumerate(batch["text"]):
                for checksums in runs((value.as_py() or "").encode()):
                    words[row] += len(checksums[0])
                    for length in checksums:
                        features[row] += len(length)
                        weights[row] += gain[np.array(length, np.int64) % BUCKETS].sum()
            scores = weights + np.fromiter((noise(k, seed) for k in batch["key"].to_pylist()), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["key"], *map(pa.array, (words, features, weights, scores))], ["key", "words", "n_features", "weight", "score"])

    path = work_path(spark, "resampling")
    kind = rows.schema["key"].dataType.simpleString()
    rows.mapInArrow(score, f"key {kind}, words long, n_features long, weight long, score long").write.parquet(path)
    scored = spark.read.parquet(path)
    fit = F.col("words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    ranked = running_totals(scored.where(fit).withColumn("falling", -F.col("score")), ["falling", "key"], "words") \
        .withColumn("rank", F.when(F.col("position") < drawn, F.col("position") + 1))
    columns = [F.col("key").alias(key), "n_features", "weight", "score", F.col("rank").cast("long").alias("rank")]
    return ranked.select(*columns).union(scored.where(~fit).withColumn("rank", F.lit(None)).select(*columns))


def resampled(documents: DataFrame, target: DataFrame, *, key: str = "doc_id", **settings) -> DataFrame:
    """The drawn documents with all their columns; settings as in :func:`resampling_ranks`."""
    ranks = resampling_ranks(documents, target, key=key, **settings)
    return documents.join(ranks.where("rank is not null").select(key), key, "left_semi")
