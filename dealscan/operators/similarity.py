"""Best-match join of ad trim names against catalog trim names.

The score is the Ratcliff/Obershelp ratio ``2M / (len(a) + len(b))`` of the
standard library's ``difflib`` (``a`` the catalog name, ``b`` the ad name,
no junk heuristic). Every catalog name is a candidate for every ad name, and
the best one scoring at least ``cutoff`` wins, ties to the greatest string.

No pair of names ever becomes a row. Both vocabularies are packed into
blocks, and a task compares a block of ad names with a block of catalog
names. Two bounds keep nearly all pairs away from ``difflib``. ``M`` cannot
exceed the number of characters that two names have in common, counted with
repeats; a table of character counts gives that for an ad name and a whole
block at once. Nor can it exceed the length of their longest common
subsequence, since the matching blocks are one; that is found for the names
the first bound leaves, many at a time. ``difflib`` then scores candidates
from the highest bound down and stops at the first that cannot beat the best
score found. One row per ad name and block is left to aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscan.operators.sizing import broadcast_if_small

DEFAULT_CUTOFF = 0.6
#: Catalog names, and ad names, in a block at most; ad names in one at least.
CANDIDATES_TOGETHER, NAMES_TOGETHER, LEAST_TOGETHER = 65_536, 2048, 32
#: Candidates whose common subsequences are sought at once.
ALIGNED_TOGETHER = 512


def ratio(a: str, b: str) -> float:
    """The similarity score of one pair (``a`` the candidate)."""
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def _letters(text: str) -> np.ndarray:
    """The characters as numbers below 256. Others share a number with one of those, which only raises a bound."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint8)


class Block:
    """Catalog names in falling order, with their character counts."""

    def __init__(self, names: list[str]):
        self.names = sorted(names, reverse=True)
        self.known = set(names)
        self.lengths = np.array([len(n) for n in self.names])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = _letters("".join(self.names))
        # No count, and no sum of common characters, exceeds the longest name.
        self.counts = np.zeros((256, len(names)), np.min_scalar_type(self.lengths.max()))
        np.add.at(self.counts, (self.letters, np.repeat(np.arange(len(names)), self.lengths)), 1)

    def common_characters(self, name: str) -> np.ndarray:
        """How many characters ``name`` has in common with each catalog name, in any order."""
        common = np.zeros(len(self.names), self.counts.dtype)
        for letter, n in zip(*np.unique(_letters(name), return_counts=True)):
            # numpy compares two arrays much faster than an array and a number.
            common += np.minimum(self.counts[letter], np.full_like(common, min(n, np.iinfo(common.dtype).max)))
        return common

    def common_subsequences(self, places: np.ndarray, name: str) -> np.ndarray:
        """The length of the longest common subsequence of ``name`` and the catalog names at ``places``, or more.

        A bit of a word stands for a character of ``name``; a longer name is
        taken in pieces, whose lengths add up to no less than the whole's.
        """
        offsets = np.arange(self.lengths[places].max())
        inside = offsets < self.lengths[places][:, None]
        letters = self.letters[np.where(inside, self.starts[places][:, None] + offsets, 0)]
        own, common = _letters(name), np.zeros(len(places), np.int64)
        for start in range(0, len(own), 64):
            piece = own[start:start + 64]
            where = np.zeros(256, np.uint64)
            np.bitwise_or.at(where, piece, np.uint64(1) << np.arange(len(piece), dtype=np.uint64))
            free = np.full(len(places), ~np.uint64(0))
            for met in np.where(inside, where[letters], np.uint64(0)).T.copy():
                met &= free
                free = (free + met) | (free - met)
            common += np.bitwise_count(~free)
        return common

    def best(self, name: str, least: float) -> tuple[float, str] | None:
        """The best score of at least ``least`` and the greatest name that has it."""
        if name in self.known:
            return 1.0, name
        matcher, top = SequenceMatcher(None, "", name, autojunk=False), None
        common, total = self.common_characters(name), self.lengths + len(name)

        def beats(score: float, place: int) -> bool:
            return (score, self.names[place]) > top if top else score >= least

        def search(places: np.ndarray) -> None:
            nonlocal top
            bounds = 2.0 * self.common_subsequences(places, name) / total[places]
            # Names are in falling order, and a stable sort keeps them so within equal bounds.
            for i in np.argsort(-bounds, kind="stable").tolist():
                if not beats(bounds[i], places[i]):
                    break
                matcher.set_seq1(self.names[places[i]])
                score = matcher.ratio()
                if beats(score, places[i]):
                    top = score, self.names[places[i]]

        # Half the first bound in single precision; what is taken off below makes up for its rounding.
        rough = common / total.astype(np.float32)
        # A good score from the likeliest names leaves few others to look at.
        search(np.flatnonzero(rough >= 0.95 * rough.max())[:ALIGNED_TOGETHER])
        left = np.flatnonzero(rough >= (top[0] if top else least) / 2 - 1e-5)
        bounds = 2.0 * common[left] / total[left]
        order = np.argsort(-bounds, kind="stable")
        for start in range(0, len(left), ALIGNED_TOGETHER):
            if not beats(bounds[order[start]], left[order[start]]):
                break
            search(np.sort(left[order[start:start + ALIGNED_TOGETHER]]))
        return top


def _blocks(names: DataFrame, size: int, key: str, column: str, least: int | None = None) -> tuple[DataFrame, int]:
    """Names dealt by hash to blocks of about ``size``, and how many blocks there are.

    With ``least`` blocks are smaller, down to that size, where the cluster would have idle cores otherwise.
    """
    found = names.count()
    if least:
        size = min(size, max(least, found // (2 * names.sparkSession.sparkContext.defaultParallelism)))
    count = -(-found // size)
    return names.groupBy(F.pmod(F.xxhash64("s"), F.lit(max(count, 1))).alias(key)).agg(F.collect_list("s").alias(column)), count


def best_matches(ad_names: DataFrame, candidates: DataFrame, cutoff: float = DEFAULT_CUTOFF,
                 full_scores: bool = False) -> DataFrame:
    """For each distinct ad name, the best candidate name and its score.

    ``ad_names`` has a column ``name`` (null is treated as the empty name);
    ``candidates`` has a column ``name``. Returns ``name, best_name, score``;
    ``best_name`` is null when the best score is below ``cutoff``.

    Without ``full_scores`` only pairs that can reach ``cutoff`` are scored,
    and the score of a name with no such pair is null. With it every name
    gets its exact best score; it is null only if there are no candidates.
    """
    # Both vocabularies are counted and then packed; keeping them saves their scans from running twice.
    b_names = ad_names.select(F.coalesce(F.col("name"), F.lit("")).alias("s")).distinct().checkpoint()
    a_names = candidates.where(F.col("name").isNotNull()).select(F.col("name").alias("s")).distinct().checkpoint()
    blocks, count = _blocks(a_names, CANDIDATES_TOGETHER, "block", "candidates")
    names, groups = _blocks(b_names, NAMES_TOGETHER, "group", "names", LEAST_TOGETHER)
    least = 0.0 if full_scores else cutoff

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, block = None, None
        for batch in batches:
            for number, wanted, packed in zip(*(batch[c] for c in ("block", "names", "candidates"))):
                if number != last:
                    last, block = number, Block(packed.as_py())
                found = [(name, *(block.best(name, least) or (None, None))) for name in wanted.as_py()]
                b, scores, a = zip(*[f for f in found if f[1] is not None] or [(None, None, None)])
                if b[0] is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(b), pa.array(a), pa.array(scores)], ["b", "a", "score"])

    # A few rows with much work each: a task gets one or two, however many there are.
    work = names.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1)))) \
        .repartition(max(groups * count, 1))
    best = work.join(broadcast_if_small(blocks), "block").select("block", "names", "candidates") \
        .mapInArrow(score, "b string, a string, score double") \
        .groupBy("b").agg(F.max(F.struct("score", "a")).alias("m")).checkpoint()
    out = b_names.join(best, b_names.s == best.b, "left")
    best_name = F.when(F.col("m.score") >= F.lit(cutoff), F.col("m.a"))
    return out.select(F.col("s").alias("name"), best_name.alias("best_name"), F.col("m.score").alias("score"))
