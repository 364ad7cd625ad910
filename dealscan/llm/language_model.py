"""A hashed maximum-entropy language model with class-factored softmax.

The probability of a word is that of its class, times that of its group within the class, times the word's share of the
group. Class and group each come from a softmax over features of the words before: the last word (n-gram), the one before
it (skip), both together, and how both end. Contexts are hashed to the rows of a table. A feature's value for a class is how much more
often the class followed the context than it does anywhere, as a logarithm; the weights say how far to trust each kind of
feature, by how often its context was met.

Spark gathers the counts from every training text. The weights are fitted by gradient steps: each goes over a part
of the training texts, in which every word is judged by the counts without its own, so that a context met once proves
nothing about itself. Tasks return sums of a fixed, small size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscan.llm import text
from dealscan.session import work_path

#: Classes, and groups in a class.
SIDE = 16
#: Both softmaxes use the last word, the word before it, the pair, and the endings of the pair.
SOFTMAXES, KINDS = 2, 4
#: How often a context was met, as a power of two, has its own weight up to this one.
LEVELS = 12
STEPS = 4
#: Rows of the count table for each softmax and kind: one for 512 bytes of training text, within these powers of two.
LEAST_BITS, MOST_BITS = 10, 16
#: Weight of the overall distribution within a context's.
PRIOR = 2.0
#: Words that make up at least this part of all tokens are kept in every task: so there are never more of them.
FREQUENT = 1 << 17
#: Word counts a task holds before it passes them on.
HELD = 1 << 21
#: Tokens whose probabilities are worked out together.
TOGETHER = 1 << 14

_ENDING = np.random.default_rng(17).integers(0, 128, 1 << 16).astype(np.uint64)
_END_HASH = np.uint64(0x5851F42D4C957F2D)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class Tokens:
    """The words of several texts, each text followed by an end token: hashes, classes, groups and contexts."""

    def __init__(self, texts: pa.Array):
        words = text.find_words(texts)
        count, rows = words.count, np.arange(len(texts))
        place = np.arange(len(words.start)) + 3 * np.repeat(rows, count) + 2
        ends = words.first[1:] + 3 * rows + 2
        before_last = np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.int64)
        endings = np.zeros(len(words.start) + 3 * len(texts), np.uint64)
        endings[place] = _ENDING[before_last * 256 + words.data[words.end - 1]]
        hashes = np.full(len(endings), _END_HASH)
        hashes[place] = text.hash_words(words)
        at = np.sort(np.concatenate([place, ends]))
        self.count = count + 1
        self.row = np.repeat(rows, self.count)
        self.hash = hashes[at]
        self.chosen = np.stack([(endings[at] % np.uint64(SIDE)).astype(np.int64), (self.hash >> np.uint64(60)).astype(np.int64)])
        last, skipped = hashes[at - 1] * _ODD[0], hashes[at - 2] * _ODD[1]
        self.contexts = last, skipped, last ^ (skipped >> np.uint64(7)), (endings[at - 1] << np.uint64(7) | endings[at - 2]) * _ODD[2]

    @property
    def word_class(self) -> np.ndarray:
        return self.chosen[0] * SIDE + self.chosen[1]

    def table_rows(self, bits: int) -> np.ndarray:
        """Row of the count table by softmax, kind of feature and token; each class has its own rows for its groups."""
        out = np.empty((SOFTMAXES, KINDS, len(self.hash)), np.int64)
        for kind, context in enumerate(self.contexts):
            value = text.mix(context + np.uint64(kind + 1))
            out[0, kind] = (kind << bits) + (value >> np.uint64(64 - bits)).astype(np.int64)
            out[1, kind] = (KINDS + kind << bits) + (self.chosen[0] << bits - 4) + (value >> np.uint64(68 - bits)).astype(np.int64)
        return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (word hash, class, count)."""
    held, size = [], 0

    def merged() -> pa.RecordBatch:
        keys, classes, counts = (np.concatenate(x) for x in zip(*held))
        keys, first, number = np.unique(keys, return_index=True, return_inverse=True)
        return pa.RecordBatch.from_arrays([
            pa.array(keys.view(np.int64)), pa.array(classes[first].astype(np.int32)),
            pa.array(np.bincount(number, counts).astype(np.int64))], ["key", "class", "n"])

    for batch in batches:
        for part in text.slices(batch):
            tokens = Tokens(part["text"])
            keys, first, counts = np.unique(tokens.hash, return_index=True, return_counts=True)
            held.append((keys, tokens.word_class[first], counts))
            size += len(keys)
            if size > HELD:
                yield merged()
                held, size = [], 0
    if held:
        yield merged()


def count_contexts(texts: DataFrame, bits: int) -> np.ndarray:
    """How often each class (or group) followed each hashed context: a table of fixed size, added up in tasks."""
    shape, blocks = (SOFTMAXES * KINDS << bits, SIDE), 32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(shape[0] * SIDE, np.uint32)
        for batch in batches:
            for part in text.slices(batch):
                tokens = Tokens(part["text"])
                np.add.at(table, (tokens.table_rows(bits) * SIDE + tokens.chosen[:, None]).ravel(), np.uint32(1))
        for block, counts in enumerate(np.split(table, blocks)):
            if counts.any():
                yield rows(TaskContext.get().partitionId(), block, counts)

    def rows(part: int, block: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([block]), pa.array([counts.astype(np.uint32).tobytes()])], ["part", "block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None
        for batch in batches:
            for part, block, counts in zip(batch["part"].to_pylist(), batch["block"].to_pylist(), batch["counts"]):
                if key != (part, block):
                    if key:
                        yield rows(*key, total)
                    key, total = (part, block), np.zeros(shape[0] * SIDE // blocks)
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        if key:
            yield rows(*key, total)

    fields = "part long, block long, counts binary"
    found = texts.mapInArrow(count, fields)
    tasks = texts.rdd.getNumPartitions()
    while tasks:
        # At most 64 tasks' tables meet in one group, so no task reads more as the texts grow.
        tasks = (tasks - 1) // 64
        group = [(F.col("part") / 64).cast("long").alias("part"), "block"]
        found = found.select(*group, "counts").repartition("part", "block").sortWithinPartitions("part", "block").mapInArrow(add, fields)
    table = np.zeros((blocks, shape[0] * SIDE // blocks), np.float32)
    for _, block, counts in found.toLocalIterator():
        table[block] += np.frombuffer(counts, np.uint32)
    return table.reshape(shape)


def _level(met: np.ndarray) -> np.ndarray:
    """The level of how often contexts were met."""
    return np.minimum(np.log2(np.maximum(met, 0) + 1), LEVELS - 1).astype(np.int64)


class Counts:
    """What followed each hashed context, from a table of counts: features of all classes, and how often it was met.

    ``overall`` are the distributions of classes, and of the groups in each class, over all contexts.
    """

    def __init__(self, table: np.ndarray):
        self.bits = (len(table) // (SOFTMAXES * KINDS)).bit_length() - 1
        size = 1 << self.bits
        classes = table[:size].sum(axis=0, dtype=np.float64)[None]
        groups = table[KINDS * size:(KINDS + 1) * size].reshape(SIDE, -1, SIDE).sum(axis=1, dtype=np.float64)
        self.overall = [((n + 0.5) / (n + 0.5).sum(axis=1, keepdims=True)).astype(np.float32) for n in (classes, groups)]
        self.met, self.values = table.sum(axis=1), np.empty(table.shape, np.float32)
        for rows in self.same_prior():
            prior = self.prior(int(rows.start) >> self.bits >= KINDS, np.array([rows.start >> self.bits - 4 & SIDE - 1]))
            self.values[rows] = np.log((table[rows] / prior + PRIOR) / (self.met[rows] + PRIOR)[:, None])

    def same_prior(self) -> list[slice]:
        """Ranges of rows whose contexts share kind, softmax and, for groups, the class."""
        step = 1 << self.bits - 4
        return [slice(low, low + step) for low in range(0, len(self.values), step)]

    def prior(self, softmax: int, classes: np.ndarray) -> np.ndarray:
        return self.overall[softmax][classes if softmax else np.zeros_like(classes)]


def gradient(counts: Counts, weights: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Slope and curvature of the log-probability by weight, each word judged without its own counts."""
    out = np.zeros((2, *weights.shape))
    rows, kinds = tokens.table_rows(counts.bits), np.arange(KINDS)[:, None]
    for low in range(0, len(tokens.hash), TOGETHER):
        part = slice(low, low + TOGETHER)
        for softmax in range(SOFTMAXES):
            chosen, prior = tokens.chosen[softmax][part], counts.prior(softmax, tokens.chosen[0][part])
            number = np.arange(len(chosen))
            values, met = counts.values[rows[softmax, :, part]], counts.met[rows[softmax, :, part]]
            # Without the word itself only the feature of its class changes, but for what all classes have in common.
            own = np.exp(values[:, number, chosen]) - 1 / (prior[number, chosen] * (met + PRIOR))
            own = np.log(np.maximum(own, PRIOR / (met + PRIOR)))
            values[:, number, chosen] = own
            level = _level(met - 1)
            factors = weights[softmax][kinds, level].astype(np.float32)
            shares = np.log(prior) + np.einsum("kn,knc->nc", factors, values)
            shares = np.exp(shares - shares.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
            expected = np.einsum("knc,nc->kn", values, shares)
            spread = np.einsum("knc,nc->kn", np.square(values, out=values), shares) - expected**2
            for kind in range(KINDS):
                out[0, softmax, kind] += np.bincount(level[kind], own[kind] - expected[kind], LEVELS)
                out[1, softmax, kind] += np.bincount(level[kind], spread[kind], LEVELS)
    return out


def fit_weights(texts: DataFrame, counts: Counts) -> np.ndarray:
    """Weights by softmax, kind and level, from gradient steps that each go over another part of the texts."""
    weights = np.full((SOFTMAXES, KINDS, LEVELS), 0.3)
    shared = texts.sparkSession.sparkContext.broadcast(counts)
    for step in range(STEPS):
        def slopes(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, *weights.shape))
            for batch in batches:
                for part in text.slices(batch):
                    sums += gradient(shared.value, weights, Tokens(part["text"]))
            yield pa.RecordBatch.from_arrays([pa.array(range(sums.size)), pa.array(sums.ravel())], ["place", "amount"])

        found = np.zeros(2 * weights.size)
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(STEPS)) == step)
        for place, amount in part.mapInArrow(slopes, "place long, amount double").groupBy("place").agg(F.sum("amount")).collect():
            found[place] = amount
        slope, curvature = found.reshape(2, *weights.shape)
        # Features overlap, so a step goes part of the way that each alone would; a few words move a weight little.
        weights = np.clip(weights + slope / (2 * curvature + 50), 0, 1.5)
    shared.unpersist()
    return weights


def weighted(counts: Counts, weights: np.ndarray) -> np.ndarray:
    """What each context adds to the logits of all classes."""
    table = np.empty_like(counts.values)
    for rows in counts.same_prior():
        softmax, kind = divmod(rows.start >> counts.bits, KINDS)
        table[rows] = counts.values[rows] * weights[softmax, kind][_level(counts.met[rows])][:, None]
    return table


def log_classes(tokens: Tokens, table: np.ndarray, counts: list[np.ndarray], bits: int) -> np.ndarray:
    """Natural logarithm of the probability of each token's class and group; ``counts`` are the overall distributions."""
    out, rows = np.zeros(len(tokens.hash), np.float32), tokens.table_rows(bits)
    for low in range(0, len(out), TOGETHER):
        part = slice(low, low + TOGETHER)
        for softmax in range(SOFTMAXES):
            logits = np.log(counts[softmax])[tokens.chosen[0][part] if softmax else np.zeros(len(out[part]), np.int64)]
            for kind in range(KINDS):
                logits += table[rows[softmax, kind, part]]
            highest = logits.max(axis=1)
            out[part] += logits[np.arange(len(logits)), tokens.chosen[softmax][part]] - highest - np.log(np.exp(logits - highest[:, None]).sum(axis=1))
    return out


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` for every document.

    The model learns from all documents for which ``training`` holds and scores all. Tokens are words (A-Z
    lowered, split at ASCII white space) and one end per text; null is an empty text. ``base_score`` is the
    log10 probability under word frequencies with one added, ``score`` that of the model. A word never
    seen in training counts as the unknown word of its group. Repeated rows are scored, and learned from, each time.
    """
    spark = documents.sparkSession
    path = work_path(spark, "language_model")
    texts = documents.where(training).select("text")
    texts.mapInArrow(_count_words, "key long, class int, n long") \
        .groupBy("key", "class").agg(F.sum("n").alias("n")).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    sizes = np.ones(SIDE**2)
    total = distinct = 0
    for c, n, v in words.groupBy("class").agg(F.sum("n"), F.count("n")).collect():
        sizes[c] += n + v
        total, distinct = total + n, distinct + v
    least = max(total // FREQUENT, 1)
    frequent = words.where(F.col("n") > least).select("key", "n").toArrow().sort_by("key")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = Counts(count_contexts(texts, min(max((size // 512).bit_length(), LEAST_BITS), MOST_BITS)))
    shared = spark.sparkContext.broadcast((
        frequent["key"].to_numpy(), np.log10(frequent["n"].to_numpy() + 1.0), weighted(counts, fit_weights(texts, counts)),
        counts.overall, counts.bits, np.log10(sizes)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs, table, overall, bits, log_sizes = shared.value
        for batch in batches:
            for part in text.slices(batch):
                tokens = Tokens(part["text"])
                hashes = tokens.hash.view(np.int64)
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), dtype=bool)
                rows = part.num_rows
                conditional = log_classes(tokens, table, overall, bits) / np.log(10) - log_sizes[tokens.word_class]
                ends = np.concatenate([[0], np.cumsum(np.bincount(tokens.row[~known], minlength=rows))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part["row_id"], part["doc_id"], pa.array(tokens.count), pa.array(np.bincount(tokens.row[known], minlength=rows)),
                    pa.array(np.bincount(tokens.row[known], logs[at[known]], rows) if len(keys) else np.zeros(rows)),
                    pa.array(np.bincount(tokens.row, conditional, rows)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[~known]))],
                    ["row_id", "doc_id", "n_tokens", "n_known", "logs", "conditional", "rare"])

    documents.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text").mapInArrow(
        score, "row_id long, doc_id long, n_tokens long, n_known long, logs double, conditional double, rare array<long>") \
        .write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")
    # Rare words are looked up by a join; a word that no training text has adds nothing.
    rare = scores.select("row_id", F.explode("rare").alias("key")).join(words.where(F.col("n") <= least).select("key", "n"), "key") \
        .groupBy("row_id").agg(F.count("n").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scores.drop("rare").join(rare, "row_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), (logs + F.col("conditional")).alias("score"))
