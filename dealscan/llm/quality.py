"""A convolutional network over bytes that tells well-written documents from junk.

A document is cut into chunks that overlap by the width of a filter less one byte, so every run of
bytes is seen once and none is skipped. Each filter keeps its strongest response per chunk; the responses,
averaged over the document, are combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscan.llm import text

CHUNK = 256
WIDTH = 4
FILTERS = 8
#: Most labelled documents that a network is fitted on, drawn by a hash of their ids.
MOST_LABELLED = 4000
STEPS, BATCH, RATE = 400, 32, 0.02


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of all documents, zero beyond a document's end, and each document's first chunk."""
    count = np.maximum(-(-np.diff(offsets) // CHUNK), 1)
    first = np.concatenate([[0], np.cumsum(count)])
    start = np.repeat(offsets[:-1], count) + CHUNK * (np.arange(first[-1]) - np.repeat(first[:-1], count))
    at = start[:, None] + np.arange(CHUNK + WIDTH - 1)
    inside = at < np.repeat(offsets[1:], count)[:, None]
    padded = np.append(data, np.uint8(0))
    return np.where(inside, padded[np.minimum(at, len(data))], 0), first


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (WIDTH, 256, FILTERS): response of each filter to a byte at a place
    weights: np.ndarray
    bias: float

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        out = self.filters[0][chunks[:, :CHUNK]]
        for place in range(1, WIDTH):
            out += self.filters[place][chunks[:, place:place + CHUNK]]
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality for each document."""
        chunks, first = _chunks(data, offsets)
        pooled = np.concatenate([self._responses(chunks[i:i + 128]).max(axis=1) for i in range(0, len(chunks), 128)])
        mean = np.add.reduceat(np.tanh(pooled), first[:-1]) / np.diff(first)[:, None]
        return 1 / (1 + np.exp(-(mean @ self.weights + self.bias).astype(np.float64)))


def fit_network(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> ByteNetwork:
    """Fits filters and weights by stochastic gradient descent (Adam) on the log loss."""
    random = np.random.default_rng(seed)
    data, offsets = text.utf8(texts)
    chunks, first = _chunks(data, offsets)
    network = ByteNetwork(random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
                          random.normal(0, 0.5, FILTERS).astype(np.float32), 0.0)
    state = [np.zeros((2, *np.shape(p)), np.float32) for p in (network.filters, network.weights, 0.0)]
    for step in range(1, STEPS + 1 if len(labels) else 0):
        rows = random.integers(0, len(labels), BATCH)
        count = np.diff(first)[rows]
        # A gradient step looks at no more than eight chunks of a long document; scoring looks at all.
        picks = [first[r] + random.permutation(n)[:8] for r, n in zip(rows, count)]
        owner = np.repeat(np.arange(BATCH), [len(p) for p in picks])
        share = 1 / np.bincount(owner)[owner][:, None]
        seen = chunks[np.concatenate(picks)]
        responses = network._responses(seen)
        place = responses.argmax(axis=1)
        active = np.tanh(np.take_along_axis(responses, place[:, None], axis=1)[:, 0])
        mean = np.zeros((BATCH, FILTERS), np.float32)
        np.add.at(mean, owner, active * share)
        error = (1 / (1 + np.exp(-(mean @ network.weights + network.bias))) - labels[rows]) / BATCH
        back = error[owner][:, None] * network.weights * share * (1 - active**2)
        gradient = np.zeros_like(network.filters)
        for i in range(WIDTH):
            np.add.at(gradient[i], (np.take_along_axis(seen, place + i, axis=1), np.arange(FILTERS)), back)
        moves = []
        for (mean_gradient, square), g in zip(state, (gradient, mean.T @ error, error.sum())):
            mean_gradient += 0.1 * (g - mean_gradient)
            square += 0.01 * (g**2 - square)
            moves.append(RATE * (mean_gradient / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8))
        network.filters -= moves[0]
        network.weights -= moves[1]
        network.bias -= float(moves[2])
    return network


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ByteNetwork:
    """Fits a network on up to ``most`` documents whose ``quality`` (1 good, 0 not) ``labels`` tells.

    Only texts and labels enter the fit. Unlabelled and null-labelled documents are passed over, and a
    document labelled more than once counts by its lowest label. Without any label every score is 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").toArrow().sort_by("doc_id")
    if not sample.num_rows:
        return ByteNetwork(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS, np.float32), 0.0)
    return fit_network(sample["text"].combine_chunks(), sample["quality"].to_numpy().astype(np.float32))


def quality_scores(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """``documents`` as the struct ``row``, with ``score``: the probability that the text is of good quality.

    Every byte of every text is read. Null and empty texts get the score of an empty one.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)
    return text.annotated(documents, "text", lambda texts: [pa.array(shared.value.score(*text.utf8(texts)))], "score double")
