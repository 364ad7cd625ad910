"""Shards of nearly equal size that keep equal texts together.

Documents stand in the order of their text's hash, so equal texts are neighbours. The order is cut into
a fixed number of ranges, the atomic groups. The smallest capacity with which consecutive groups fill the
wanted number of shards is found by bisection, each guess checked by filling shards one after the other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscan.llm.ordering import running_totals
from dealscan.session import ensure_checkpoint_dir

#: Ranges of the text hash; their sizes are all that the driver sees of the table.
GROUPS = 1 << 16


def _fill(ends: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Number of groups in the first 1, 2, ... shards when each takes as many groups as it can hold."""
    cuts = [0]
    for _ in range(shards):
        held = ends[cuts[-1] - 1] if cuts[-1] else 0
        cuts.append(int(np.searchsorted(ends, held + capacity, side="right")))
    return cuts[1:]


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """Least size of the largest shard over all ways to cut ``sizes`` into ``shards`` consecutive parts."""
    ends = np.cumsum(sizes)
    low, high = (int(max(sizes.max(), -(-ends[-1] // shards))), int(ends[-1])) if len(sizes) else (0, 0)
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def cut_groups(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Number of groups before the end of each shard, no shard above the smallest feasible capacity.

    Within that capacity each cut is put where the rest is shared evenly, so the last shards are not left
    short: the latest cut fills the shard, the earliest leaves no more than the later shards can hold.
    """
    if not len(sizes):
        return np.zeros(shards, dtype=np.int64)
    capacity, ends = smallest_capacity(sizes, shards), np.concatenate([[0], np.cumsum(sizes)])
    back = _fill(np.cumsum(sizes[::-1]), capacity, shards)
    cuts = [0]
    for left in range(shards, 0, -1):
        held = ends[cuts[-1]]
        latest = int(np.searchsorted(ends, held + capacity, side="right")) - 1
        earliest = max(cuts[-1], len(sizes) - back[left - 2]) if left > 1 else len(sizes)
        even = held + (ends[-1] - held) / left
        nearest = int(np.searchsorted(ends, even))
        if nearest and even - ends[nearest - 1] < ends[min(nearest, len(sizes))] - even:
            nearest -= 1
        cuts.append(min(max(nearest, earliest), latest))
    return np.array(cuts[1:])


def shards(documents: DataFrame, count: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every document.

    ``size`` is the text's UTF-8 length plus one, a null text counting as empty. Equal texts share a shard.
    ``slot`` numbers the rows of a shard from 0, by text hash, then ``doc_id`` (null first). Repeated rows get
    slots of their own. A single text that outweighs a shard makes that shard larger than the others.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    content = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(content) + 1).cast("long").alias("size"),
                            F.crc32(F.encode(content, "UTF-8")).alias("text_crc32"), F.xxhash64(content).alias("text_hash")) \
        .withColumn("group", F.shiftrightunsigned("text_hash", 48).cast("int")).checkpoint()
    totals = rows.groupBy("group").agg(F.sum("size"), F.count("size")).collect()
    sizes, counts = np.zeros(GROUPS, dtype=np.int64), np.zeros(GROUPS, dtype=np.int64)
    for group, size, n in totals:
        sizes[group], counts[group] = size, n
    present = np.flatnonzero(counts)
    cuts = cut_groups(sizes[present], count)
    before = np.concatenate([[0], np.cumsum(counts[present])])
    first_rows = [0, *(int(before[c]) for c in cuts[:-1])]
    numbered = running_totals(rows, ["group", "text_hash", "doc_id"], "size")
    begins = F.array(*map(F.lit, first_rows))
    shard = F.size(F.filter(begins, lambda b: b <= F.col("position"))) - 1
    return numbered.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.element_at(begins, F.col("shard") + 1)).alias("slot"))


def with_shards(documents: DataFrame, count: int = 16) -> DataFrame:
    """``documents`` with the ``shard`` that :func:`shards` puts each in, without moving any text.

    Shards are ranges of the text's hash, so the hash alone tells a row's shard. An existing ``shard`` column is replaced.
    """
    content = F.coalesce(F.col("text"), F.lit(""))
    group = F.shiftrightunsigned(F.xxhash64(content), 48).cast("int")
    totals = sorted(map(tuple, documents.groupBy(group.alias("group")).agg(F.sum(F.octet_length(content) + 1)).collect()))
    cuts = cut_groups(np.array([size for _, size in totals], dtype=np.int64), count)
    begins = [0, *(totals[c][0] if c < len(totals) else GROUPS for c in cuts[:-1])]
    return documents.withColumn("shard", F.size(F.filter(F.array(*map(F.lit, begins)), lambda b: b <= group)) - 1)
