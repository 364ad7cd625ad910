"""Near-duplicate documents by HyperMinHash signatures, confirmed on full shingle sets.

A document is the set of its distinct runs of five words. Its signature has one register per bucket:
each bucket orders all shingles by its own hash and keeps the smallest, stored as the number of its
leading zeros and the ten bits after the first one. Bands of registers bring similar sets together; the
share of equal registers, corrected for registers that agree by chance, discards pairs that are clearly
apart; the remaining pairs are compared shingle by shingle.

Groups of copies are never expanded into all pairs:

1. equal sets become one class, so any number of exact copies costs one signature;
2. in every band bucket each class is compared with two hubs only, which joins most of a group;
3. where classes of one bucket are then still in different components, their shingles decide who meets.
   Sets that are similar enough share one of the rarest shingles of each, near enough to the front that
   the rest can still overlap as needed. Classes that merely quote one frequent passage therefore do not
   meet. So every similar pair that shares a band is compared, or already joined by other links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscan.llm import text
from dealscan.operators.components import components, merged_components
from dealscan.session import work_path

WORDS = 5
SIMILARITY_PERCENT = 75
REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
#: Pairs whose estimated similarity is lower are not compared; four standard errors below the limit.
LEAST_ESTIMATE = 0.6

#: Counters of shingle frequency. They only set the order in which shingles are looked at, so several
#: shingles may share one.
COUNTERS = 1 << 16

_FACTORS = np.random.default_rng(11).integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SKETCH = pa.schema([("row_key", pa.int64()), ("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                     ("node", pa.int64()), ("registers", pa.binary())])


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = text.find_words(texts)
    return text.distinct(*text.windows(text.hash_words(words), words.first, WORDS))


def _registers(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The registers of each document's set, one row per document."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.empty((REGISTERS, len(begins) - 1), dtype=np.uint32)
    for bucket, factor in enumerate(_FACTORS):
        values = short * factor
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        smallest[bucket] = text.per_document(np.minimum, values, begins)
    _, bits = np.frexp(smallest.astype(np.float64))
    after_first = (smallest.astype(np.uint64) << (64 - bits + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    return (((32 - bits).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | after_first.astype(np.uint16)).T


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text.slices(batch):
            shingles, begins = _shingles(part["text"])
            sizes = np.diff(begins)
            node = text.mix(text.per_document(np.add, text.mix(shingles), begins) + sizes.astype(np.uint64))
            rows = np.ascontiguousarray(_registers(shingles, begins))
            empty = sizes == 0
            yield pa.RecordBatch.from_arrays([
                part["row_key"], part["doc_id"].cast(pa.int64()), pa.array(sizes),
                pa.array(node.view(np.int64), mask=empty),
                pa.array([None if none else row.tobytes() for none, row in zip(empty, rows)], pa.binary())],
                schema=_SKETCH)


def estimated_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Jaccard similarity estimated from registers (one row per pair), without chance agreements.

    Two unrelated minima agree if they fall into one octave and there into the same of the
    2**MANTISSA_BITS cells; the octaves' probabilities follow from the set sizes.
    """
    edges = 2.0 ** -np.arange(33)
    chance = np.zeros(len(n_left))
    for high, low in zip(edges[:-1], edges[1:]):
        p, q = ((1 - low) ** n - (1 - high) ** n for n in (n_left, n_right))
        chance += p * q
    chance /= 2**MANTISSA_BITS
    return np.maximum((left == right).mean(axis=1) - chance, 0) / (1 - chance)


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                           for c in ("registers_a", "registers_b"))
            value = estimated_similarity(left, right, batch["n_a"].to_numpy(), batch["n_b"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(value)], ["a", "b", "estimate"])


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for part in text.slices(batch):
            shingles, _ = _shingles(part["text"])
            counts += np.bincount((shingles % COUNTERS).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _front_shingles(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The shingles of each set that a similar set can share first, rarest first, with their places."""
    for batch in batches:
        for part in text.slices(batch):
            shingles, begins = _shingles(part["text"])
            sizes = np.diff(begins)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((shingles, counts[(shingles % COUNTERS).astype(np.int64)], owner))
            place = np.arange(len(order)) - begins[:-1][owner]
            front = place <= sizes[owner] - -(-sizes[owner] * SIMILARITY_PERCENT // 100)
            ordered = shingles[order].view(np.int64)
            yield pa.RecordBatch.from_arrays([
                part["node"].take(pa.array(owner[front])), pa.array(ordered[front]),
                pa.array(np.roll(ordered, 1)[front], mask=place[front] == 0), pa.array(place[front]), pa.array(sizes[owner[front]])],
                ["node", "shingle", "previous", "place", "n"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text.slices(batch, "text_a"):
            left, left_begins = _shingles(part["text_a"])
            right, right_begins = _shingles(part["text_b"])
            linked = np.zeros(part.num_rows, dtype=bool)
            for i in range(part.num_rows):
                a, b = left[left_begins[i]:left_begins[i + 1]], right[right_begins[i]:right_begins[i + 1]]
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked[i] = 100 * both >= SIMILARITY_PERCENT * (len(a) + len(b) - both)
            yield pa.RecordBatch.from_arrays([part["a"], part["b"]], ["a", "b"]).filter(pa.array(linked))


def _sides(pairs: DataFrame, classes: DataFrame, *columns: str) -> DataFrame:
    for side in ("a", "b"):
        names = [F.col(c).alias(f"{c}_{side}") for c in columns]
        pairs = pairs.join(classes.select(F.col("node").alias(side), *names), side)
    return pairs


def _with_row_key(documents: DataFrame) -> DataFrame:
    """Rows that share an id are told apart by their text."""
    return documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")


def _unsettled_fronts(members: DataFrame, texts: DataFrame, labels: DataFrame) -> DataFrame:
    """The front shingles of all classes that share a bucket with a class of another component."""
    labelled = members.select("bucket", "node").join(labels, "node", "left") \
        .select("bucket", "node", F.coalesce("label", "node").alias("label"))
    several = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    unsettled = labelled.join(several, "bucket").select("node").distinct().join(texts, "node").checkpoint()
    # One row per counter, whatever the number of documents.
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for counter, n in unsettled.mapInArrow(_count_shingles, "counter long, n long").groupBy("counter").sum("n").collect():
        counts[counter] = n
    return unsettled.mapInArrow(lambda batches: _front_shingles(batches, counts),
                                "node long, shingle long, previous long, place long, n long").checkpoint()


def _labelled(fronts: DataFrame, labels: DataFrame) -> DataFrame:
    return fronts.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def _pairs_with_hubs(fronts: DataFrame, labels: DataFrame) -> DataFrame:
    """Each class with one class of another component per front shingle, another one for each shingle."""
    fronts = _labelled(fronts, labels)
    chance = F.xxhash64("node", "shingle")
    hubs = fronts.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                         F.min_by(F.struct("node", "label"), chance).alias("hub")).where("low <> high")
    return fronts.join(hubs, "shingle").where("label <> hub.label").select(F.col("node").alias("a"), F.col("hub.node").alias("b"))


def _pairs_across(fronts: DataFrame, labels: DataFrame) -> DataFrame:
    """All pairs of different components that can be similar."""
    fronts = _labelled(fronts, labels)
    left, right = (fronts.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "label", "previous", "place", "n"))) for side in "ab")
    # Both sets are sorted alike, so what follows the shared shingle bounds what they have in common, and
    # a pair that shares the previous shingle too has met there already.
    can_overlap = f"{100 + SIMILARITY_PERCENT} * least(n_a - place_a, n_b - place_b) >= {SIMILARITY_PERCENT} * (n_a + n_b)"
    first = "coalesce(previous_a <> previous_b, true)"
    return left.join(right, "shingle").where(f"node_a < node_b and label_a <> label_b and {first} and {can_overlap}") \
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``row_key``, ``component``.

    Documents are linked if their shingle sets (A-Z lowered, words split at ASCII white space) have a
    Jaccard similarity of at least 0.75. ``component_id`` is the smallest ``doc_id`` that links reach,
    ``kept`` marks the document that bears it, ``component`` is a number of the component that is set even
    where ids are null. A text of one to four words is one shingle. A null or blank text has
    none and is linked with nothing. Null ids never become a ``component_id`` while another id is there.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    spark = documents.sparkSession
    rows = _with_row_key(documents)
    path = work_path(spark, "near_duplicates")
    rows.mapInArrow(_sketch, "row_key long, doc_id long, n_shingles long, node long, registers binary") \
        .write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")
    sketches.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("low"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"),
        F.first("registers").alias("registers")).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")

    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda b: F.xxhash64(
        b, F.substring(F.col("registers"), b * (2 * BAND) + 1, F.lit(2 * BAND))))
    members = classes.select("node", F.explode(bands).alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    members.join(buckets, "bucket").write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")

    def estimated(pairs: DataFrame) -> DataFrame:
        return _sides(pairs.distinct(), classes, "n", "registers") \
            .where(f"100 * least(n_a, n_b) >= {SIMILARITY_PERCENT} * greatest(n_a, n_b)") \
            .mapInArrow(_estimate, "a long, b long, estimate double").where(F.col("estimate") >= LEAST_ESTIMATE)

    partners = members.select("node").distinct()
    rows.join(classes.join(partners, "node").select("node", "row_key"), "row_key") \
        .dropDuplicates(["node"]).select("node", "text").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _sides(pairs.select("a", "b"), texts, "text").mapInArrow(_confirm, "a long, b long").checkpoint()

    hubs = members.select(F.col("node").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a <> b")
    labels = components(confirmed(estimated(hubs)))
    fronts = _unsettled_fronts(members, texts, labels)
    for pairs in (_pairs_with_hubs, _pairs_across):
        labels = merged_components(labels, confirmed(estimated(pairs(fronts, labels))))

    known = classes.select("node", "low").join(labels, "node", "left") \
        .select("node", "low", F.coalesce("label", "node").alias("component"))
    lowest = known.groupBy("component").agg(F.min("low").alias("component_id"))
    known = known.join(lowest, "component").select("node", "component", "component_id")
    return sketches.join(known, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("node").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id")), F.lit(False)).alias("kept"),
        "row_key", F.coalesce("component", "row_key").alias("component"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, the one with the smallest id, null last.

    Of rows that share both id and text one stays.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = near_duplicates(documents).groupBy("component").agg(F.min_by("row_key", order).alias("_row_key")).select("_row_key")
    return documents.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(kept, "_row_key") \
        .dropDuplicates(["_row_key"]).select(*documents.columns)
