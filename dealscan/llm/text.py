"""Words and word hashes of Arrow text columns, computed for whole batches with numpy.

A word is a maximal run of bytes of one class inside a document's UTF-8 text; A-Z count as a-z.
Word hashes are polynomials modulo 2**64 over a random value per byte, read off one running sum, so
their cost does not depend on how long the words are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

_ROOT = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _byte_class(outside: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for low, high in outside:
        table[low:high + 1] = False
    return table


#: Everything but blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = _byte_class([(0x09, 0x0D), (0x20, 0x20)])
#: Digits, letters, and every character beyond ASCII.
ALPHANUMERIC = _byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


@dataclass
class Words:
    """Words of several documents: word ``i`` is ``data[start[i]:end[i]]``, document ``d`` has the words
    ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``limit`` bytes of text each (one row at least), so that the arrays
    made from a batch stay small however long its texts are."""
    sizes = batch.column(column).cast(pa.large_string())
    ends = np.cumsum([0, *np.diff(_offsets(sizes))])
    begin = 0
    while begin < batch.num_rows:
        stop = max(begin + 1, int(np.searchsorted(ends, ends[begin] + limit, side="right")) - 1)
        yield batch.slice(begin, stop - begin)
        begin = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and the last ends; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = _offsets(texts)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, inside: np.ndarray = NOT_SPACE) -> Words:
    """All words of all texts, with A-Z lowered; ``inside`` tells which bytes belong to words."""
    raw, offsets = utf8(texts)
    data = _LOWER[raw]
    mask = inside[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    before, after = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    if len(data):
        np.logical_or(~mask[:-1], border[1:-1], out=before[1:])
        np.logical_or(~mask[1:], border[1:-1], out=after[:-1])
    start = np.flatnonzero(mask & before)
    return Words(data, start, np.flatnonzero(mask & after) + 1, np.searchsorted(start, offsets))


def split_long(words: Words, limit: int) -> Words:
    """``words`` with each character of a word of more than ``limit`` bytes as a word of its own."""
    long = words.end - words.start > limit
    if not long.any():
        return words
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.start[long]] += 1
    inside[words.end[long]] -= 1
    inside = np.cumsum(inside, dtype=np.int8)[:-1].view(bool)
    begins = np.flatnonzero(inside & ((words.data & 0xC0) != 0x80))
    owner = np.searchsorted(words.start, begins, side="right") - 1
    parts = np.where(long, np.bincount(owner, minlength=len(long)), 1)
    start = np.sort(np.concatenate([words.start[~long], begins]))
    upto = np.concatenate([[0], np.cumsum(parts)])
    end = np.append(start[1:], 0)
    end[upto[1:] - 1] = words.end
    return Words(words.data, start, end, upto[words.first])


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_ROOT), powers(pow(_ROOT, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash for each word; equal words have equal hashes in any batch."""
    size = 1 << max(20, int(len(words.data) + 1).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[words.data] * powers[:len(words.data)], out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * inverse[words.start])


def windows(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each document, and where each document's begin.

    ``values`` are word hashes, ``first`` as in :class:`Words`. A document of fewer words, but not none,
    has its whole sequence as its only run.
    """
    count = np.diff(first)
    runs = np.where(count >= width, count - width + 1, count > 0)
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begins[-1]) - np.repeat(begins[:-1], runs) + np.repeat(first[:-1], runs)
    length = np.repeat(np.minimum(count, width), runs)
    out = length.astype(np.uint64)
    last = max(len(values) - 1, 0)
    for i in range(width):
        term = values[np.minimum(at + i, last)] * np.uint64(pow(_ROOT, 2 * i + 3, 2**64))
        out += term if i == 0 else np.where(i < length, term, np.uint64(0))
    return mix(out), begins


def distinct(values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct values in ascending order, and where each document's begin."""
    values = values.copy()
    for low, high in zip(begins[:-1], begins[1:]):
        values[low:high].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[begins[:-1][begins[:-1] < len(values)]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[begins]


def per_document(operation: np.ufunc, values: np.ndarray, begins: np.ndarray, empty=0) -> np.ndarray:
    """``operation`` (add, minimum, ...) over each document's values; ``empty`` where it has none."""
    out = np.full((len(begins) - 1, *values.shape[1:]), empty, dtype=values.dtype)
    filled = np.diff(begins) > 0
    if filled.any():
        out[filled] = operation.reduceat(values, begins[:-1][filled])
    return out


def annotated(frame: DataFrame, column: str, compute: Callable[[pa.Array], list[pa.Array]], fields: str) -> DataFrame:
    """``frame`` with what ``compute`` makes of each text in ``column``, without a shuffle.

    The result has the column ``row``, a struct of all columns of ``frame`` (so names cannot clash), and
    the columns of ``fields``.
    """
    packed = frame.select(F.struct("*").alias("row"), F.col(column).cast("string").alias("_text"))
    schema = T.StructType([packed.schema["row"], *T.StructType.fromDDL(fields).fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays([part["row"], *compute(part["_text"])], names)

    return packed.mapInArrow(run, schema)
