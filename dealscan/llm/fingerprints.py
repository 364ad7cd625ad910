"""Document fingerprints that notice edits and changed order: Order MinHash.

A text is the sequence of its pairs of neighbouring words, each numbered by how often it occurred before,
so that repetitions count. Very long words, such as sentences of scripts that write no blanks, are read
character by character. Every sketch orders these by its own hash, takes the two smallest, keeps them
in the order in which they stand in the text, and hashes that tuple. The share of equal sketches of two
texts falls with their edit distance, also when words are only moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscan.llm import text

WORDS = 2
SKETCHES = 64
#: Words of more bytes than this are read character by character.
LONG = 48

_FACTORS = np.random.default_rng(13).integers(0, 2**31, SKETCHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_NONE = np.uint64(2**64 - 1)


def _numbered(runs: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hashes of runs together with how often each occurred before in its document."""
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    order = np.lexsort((runs, owner))
    same = np.zeros(len(runs), dtype=bool)
    same[1:] = (runs[order][1:] == runs[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    at = np.arange(len(runs))
    before = np.empty(len(runs), dtype=np.uint64)
    before[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    return text.mix(runs + before * np.uint64(0x9E3779B97F4A7C15))


def sketch(texts: pa.Array) -> np.ndarray:
    """A row of 16-bit sketches for each text; zeros for a text without words."""
    words = text.split_long(text.find_words(texts), LONG)
    runs, begins = text.windows(text.hash_words(words), words.first, WORDS)
    hashes = _numbered(runs, begins)
    short, place = (hashes >> np.uint64(32)).astype(np.uint32), np.arange(len(hashes), dtype=np.uint64)
    out = np.zeros((len(texts), SKETCHES), dtype=np.uint16)
    filled = np.flatnonzero(np.diff(begins))
    if not len(filled):
        return out
    for i, factor in enumerate(_FACTORS):
        values = short * factor
        values ^= values >> np.uint32(15)
        values *= np.uint32(0x2C1B3C6D)
        ranked = (values.astype(np.uint64) << np.uint64(32)) | place
        least = np.minimum.reduceat(ranked, begins[filled]) & np.uint64(0xFFFFFFFF)
        ranked[least.astype(np.int64)] = _NONE
        second = np.minimum.reduceat(ranked, begins[filled])
        second = np.where(second == _NONE, least, second & np.uint64(0xFFFFFFFF))
        first, last = (hashes[f(least, second).astype(np.int64)] for f in (np.minimum, np.maximum))
        out[filled, i] = (text.mix(first * np.uint64(3) + last) >> np.uint64(48)) | np.uint64(1)
    return out


def fingerprints(documents: DataFrame, *columns: str) -> DataFrame:
    """The fingerprint of each text in ``columns`` (``text`` by default), under the column's own name.

    The result has the struct ``row`` of all other columns of ``documents``. A fingerprint writes the sketches in
    hexadecimal digits. Equal texts have equal fingerprints. Texts are read whole. Null, empty and blank texts
    share one fingerprint.
    """
    columns = columns or ("text",)
    others = [c for c in documents.columns if c not in columns]
    packed = documents.select(F.struct(*others).alias("row"), *columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text.slices(batch, columns[0]):
                found = [pa.array([s.tobytes().hex() for s in sketch(part[c])], pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([part["row"], *found], ["row", *columns])

    return packed.mapInArrow(run, packed.schema)


def likeness(left: str, right: str) -> Column:
    """Share of equal sketches of two fingerprints: 1 for equal texts, near 0 for unrelated ones."""
    equal = F.filter(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda i: F.substring(F.col(left), i * 4 + 1, F.lit(4))
                     == F.substring(F.col(right), i * 4 + 1, F.lit(4)))
    return F.size(equal) / SKETCHES
