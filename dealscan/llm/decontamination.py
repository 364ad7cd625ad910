"""Passages of test sets inside training documents, found with a positional inverted index.

The index is divided by document: every task posts the words of its own documents, so postings never
cross the network. A test item is cut into windows of 13 words. For each window the task takes the
postings of its words that are rarest in these documents, one more than may be missing, shifts them by the
word's offset in the window, and keeps the places where the other words stand at their offsets too. All words
in place is an exact phrase match; most of them in place is a proximity match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscan.llm import text

WINDOW = 13
#: Share of a window's words that make a proximity match.
NEAR = 0.75
#: Test items are searched in blocks of about this many bytes, which bounds what is sent to each task.
BLOCK_BYTES = 8 << 20
#: Places that are compared at a time, which bounds a task's memory.
PLACES = 1 << 20


class TestWindows:
    """The windows of a block of test items, as rows of word numbers in the block's vocabulary."""

    def __init__(self, items: list[tuple[str, str | None]]):
        words = text.find_words(pa.array([t for _, t in items], pa.string()), text.ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(text.hash_words(words), return_inverse=True)
        count = words.count
        windows = np.where(count >= WINDOW, count - WINDOW + 1, count > 0)
        item = np.repeat(np.arange(len(items)), windows)
        within = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.length = np.minimum(count, WINDOW)[item]
        at = (words.first[:-1][item] + within)[:, None] + np.arange(WINDOW)
        inside = np.arange(WINDOW) < self.length[:, None]
        self.words = np.where(inside, numbers[np.minimum(at, max(len(numbers) - 1, 0))] if len(numbers) else 0, -1)
        self.item_ids = np.array([i for i, _ in items], dtype=object)[item]


def _candidates(numbers: np.ndarray, tests: TestWindows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places (window, first word) where one of a window's rarest words fits, with the posting that proposed each.

    If a near match may lack three words, one of any four stands in place; words that are missing here are lacking already.
    All places of a window come together, about ``PLACES`` at a time.
    """
    posted = np.flatnonzero(numbers >= 0)
    posted = posted[np.argsort(numbers[posted], kind="stable")]
    size = np.bincount(numbers[posted], minlength=len(tests.vocabulary))
    begin = np.cumsum(size) - size
    # A word that is missing here rules out the exact phrase, but up to a quarter may be missing in a near one.
    present = (tests.words >= 0) & (size[tests.words] > 0)
    anchors = present.sum(axis=1) - np.ceil(NEAR * tests.length).astype(np.int64) + 1
    window = np.flatnonzero(anchors > 0)
    if not len(window):
        return
    most = anchors.max()
    offset = np.where(present[window], size[tests.words[window]], np.iinfo(np.int64).max).argsort(axis=1, kind="stable")[:, :most]
    used = np.arange(most) < anchors[window][:, None]
    window, offset = np.repeat(window, used.sum(axis=1)), offset[used]
    word = tests.words[window, offset]
    until = np.cumsum(size[word])
    low = 0
    while low < len(window):
        high = max(int(np.searchsorted(until, (until[low - 1] if low else 0) + PLACES)), low + 1)
        high = int(np.searchsorted(window, window[high - 1], side="right"))
        times = size[word[low:high]]
        anchor = np.repeat(np.arange(low, high), times)
        posting = posted[begin[word[anchor]] + np.arange(len(anchor)) - np.repeat(np.cumsum(times) - times, times)]
        yield window[anchor], posting - offset[anchor], posting
        low = high


def _search(texts: pa.Array, tests: TestWindows) -> list[pa.Array]:
    """For each text: number of words, exact hits as word ranges, items with exact hits, items with near ones."""
    words = text.find_words(texts, text.ALPHANUMERIC)
    ranges, exact_items, near_items = ([[] for _ in range(len(texts))] for _ in range(3))
    if len(words.start) and len(tests.words):
        hashes = text.hash_words(words)
        numbers = np.minimum(np.searchsorted(tests.vocabulary, hashes), len(tests.vocabulary) - 1)
        numbers[tests.vocabulary[numbers] != hashes] = -1
        of_word = np.repeat(np.arange(len(texts)), words.count)
        for window, begin, posting in _candidates(numbers, tests):
            document = of_word[posting]
            end = begin + tests.length[window]
            fits = (begin >= words.first[document]) & (end <= words.first[document + 1])
            window, begin, end, document = window[fits], begin[fits], end[fits], document[fits]
            matched = np.zeros(len(window), dtype=np.int64)
            for offset in range(WINDOW):
                # Places that lack too many words already are left out of the rest.
                if offset in (5, 8):
                    hopeful = matched + WINDOW - offset >= NEAR * tests.length[window]
                    window, begin, end, document, matched = (x[hopeful] for x in (window, begin, end, document, matched))
                wanted = tests.words[window, offset]
                matched += (wanted >= 0) & (numbers[np.minimum(begin + offset, len(numbers) - 1)] == wanted)
            near = np.flatnonzero(matched >= NEAR * tests.length[window])
            # Several words of a window may have proposed the same place.
            near = near[np.unique(window[near] * len(numbers) + begin[near], return_index=True)[1]]
            for i in near:
                d, item = document[i], tests.item_ids[window[i]]
                if matched[i] == tests.length[window[i]]:
                    ranges[d].append({"begin": int(begin[i] - words.first[d]), "end": int(end[i] - words.first[d])})
                    exact_items[d].append(item)
                near_items[d].append(item)
    range_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    return [pa.array(words.count), pa.array([_merged(r) for r in ranges], range_type),
            pa.array([sorted(set(i)) for i in exact_items], pa.list_(pa.string())),
            pa.array([sorted(set(i)) for i in near_items], pa.list_(pa.string()))]


def _merged(ranges: list[dict]) -> list[dict]:
    out: list[dict] = []
    for r in sorted(ranges, key=lambda r: r["begin"]):
        if out and r["begin"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], r["end"])
        else:
            out.append(r)
    return out


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` as the struct ``row``, with ``n_words``, ``n_hit``, ``items``, ``near_items``, ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, A-Z lowered. ``n_hit`` counts the words
    inside any exact occurrence of 13 consecutive words of an item of ``benchmark`` (of the whole item if it
    has fewer); a document is contaminated if these are at least a twentieth of its words. ``items`` are the
    distinct ids (as strings, sorted) of the items that occur, ``near_items`` those of which at least three
    quarters of a window's words stand in place. Null texts have no words, a null id counts as an
    empty one, and an item without words never occurs. Rows are kept as they are, repeated ones too.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("string")).toDF("item_id", "text")
    total = items.agg(F.coalesce(F.sum(F.octet_length("text") + F.octet_length("item_id")), F.lit(0))).first()[0]
    blocks = int(total // BLOCK_BYTES) + 1
    found = documents.select(F.struct("*").alias("row"), "text", F.lit(0).cast("long").alias("n_words"), *(
        F.array().cast(kind).alias(name) for name, kind in (
            ("ranges", "array<struct<begin:long,end:long>>"), ("items", "array<string>"), ("near_items", "array<string>"))))
    for block in range(blocks):
        # A block holds a bounded share of the test items, so it may pass through the driver.
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        tests = spark.sparkContext.broadcast(TestWindows([(r.item_id, r.text) for r in rows]))
        step = text.annotated(found, "text", lambda texts, tests=tests: _search(texts, tests.value),
                              "n long, r array<struct<begin:long,end:long>>, i array<string>, j array<string>")
        found = step.select("row.row", "row.text", F.col("n").alias("n_words"), *(
            F.concat(f"row.{old}", new).alias(old) for old, new in (("ranges", "r"), ("items", "i"), ("near_items", "j"))))
    covered = F.aggregate(
        F.array_sort("ranges"), F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("to")),
        lambda s, r: F.struct((s["hit"] + F.greatest(r["end"] - F.greatest(r["begin"], s["to"]), F.lit(0))).alias("hit"),
                              F.greatest(s["to"], r["end"]).alias("to")), lambda s: s["hit"])
    return found.select("row", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"),
                        F.array_sort(F.array_distinct("near_items")).alias("near_items")) \
        .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
