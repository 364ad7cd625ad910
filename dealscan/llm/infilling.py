"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix. Its new form gives prefix and suffix first, each
behind a marker, and the middle last. Cuts fall between units: runs of letters A-Z, and every other character.

Batches go through Arrow's compute functions as a whole: texts are split into lists of units, the lists flattened
with the row each unit came from, the units numbered within their row and filtered by the part they belong to, and each
part's units put back into lists and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscan.llm import text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A unit in UTF-8: letters, or one byte that begins a character and those that continue it.
_UNIT = rb"([A-Za-z]+|[^A-Za-z\x80-\xbf][\x80-\xbf]*)"
#: Not part of any UTF-8 text, so it can mark where units end.
_BORDER = b"\xff"


@dataclass
class Parts:
    """Number of units of each text, and its three parts."""

    units: np.ndarray
    prefix: pa.Array
    middle: pa.Array
    suffix: pa.Array


def split_units(texts: pa.Array) -> pa.ListArray:
    """The units of each text, as bytes, and an empty one after the last."""
    marked = pc.replace_substring_regex(texts.fill_null("").cast(pa.large_string()).cast(pa.large_binary()), pattern=_UNIT, replacement=rb"\1" + _BORDER)
    return pc.split_pattern(marked, pattern=_BORDER)


def cut(texts: pa.Array, draws: np.ndarray) -> Parts:
    """Cuts each text after ``draws % (units + 1)`` units, for two draws a text."""
    lists = split_units(texts)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    number = np.diff(offsets).astype(np.int64) - 1
    ordinal = np.arange(len(units)) - offsets[parents]
    places = np.sort(draws % (number + 1)[:, None], axis=1)
    role = (ordinal >= places[parents, 0]).astype(np.int8) + (ordinal >= places[parents, 1])

    def part(wanted: int) -> pa.Array:
        chosen = role == wanted
        ends = np.concatenate([[0], np.cumsum(np.bincount(parents[chosen], minlength=len(texts)))])
        lists = pa.LargeListArray.from_arrays(pa.array(ends), units.filter(pa.array(chosen)))
        return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())

    return Parts(number, part(0), part(1), part(2))


def _joined(*parts: pa.Array | pa.Scalar) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar("", pa.large_string()))


def _draws(keys: list, seed: int) -> np.ndarray:
    """Four random numbers below 2**32 for each key."""
    digests = b"".join(sha256(f"{seed}:{key}".encode()).digest()[:16] for key in keys)
    return np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)


def infilled(documents: DataFrame, *, key: str = "doc_id", column: str = "text", seed: int = 1, percent: int = 90,
             suffix_first: int = 20) -> DataFrame:
    """Each document with its text rearranged, without a shuffle.

    The result has ``row`` (a struct of all columns, so names cannot clash), ``units``, ``form``, ``prefix``, ``middle``
    and ``output``. Of a hundred texts about ``percent`` are rearranged: ``psm`` gives prefix, suffix, middle, and about
    ``suffix_first`` in a hundred are ``spm``, with the suffix first. The others stay ``plain``, as do empty and null texts
    (output: empty) and those that hold a marker; their ``prefix`` and ``middle`` are null. All depends on key, seed and
    text only, so repeated rows give equal results.
    """
    packed = documents.select(F.struct("*").alias("row"), F.col(key).cast("string").alias("_key"), F.col(column).cast("string").alias("_text"))
    schema = T.StructType([packed.schema["row"], *T.StructType.fromDDL(
        "units long, form string, prefix string, middle string, output string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text.slices(batch, "_text"):
                texts = rows["_text"].fill_null("").cast(pa.large_string())
                draws = _draws(rows["_key"].to_pylist(), seed)
                parts = cut(texts, draws[:, :2])
                marked = pc.match_substring_regex(texts, pattern="|".join((PREFIX, SUFFIX, MIDDLE))).to_numpy(zero_copy_only=False)
                plain = (parts.units == 0) | marked | (draws[:, 2] % 100 >= percent)
                first = ~plain & (draws[:, 3] % 100 < suffix_first)
                prefix, middle, suffix = (_joined(pa.scalar(marker, pa.large_string()), part) for marker, part in (
                    (PREFIX, parts.prefix), (MIDDLE, parts.middle), (SUFFIX, parts.suffix)))
                output = pc.case_when(pc.make_struct(pa.array(plain), pa.array(first)), texts,
                                      _joined(suffix, prefix, middle), _joined(prefix, suffix, middle))
                form = pa.array(np.where(plain, "plain", np.where(first, "spm", "psm")))
                hidden = pa.scalar(None, pa.large_string())
                yield pa.RecordBatch.from_arrays([
                    rows["row"], pa.array(parts.units), form,
                    *(pc.if_else(pa.array(plain), hidden, part).cast(pa.string()) for part in (parts.prefix, parts.middle)), output.cast(pa.string())], schema.names)

    return packed.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
