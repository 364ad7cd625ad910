import zlib
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dealscan.llm.sharding import cut_groups, shards, smallest_capacity


def parts(sizes, cuts):
    return [sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)])]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9), st.integers(1, 4))
def test_capacity_is_the_least_over_all_ways_to_cut(sizes, count):
    ways = combinations(sorted([*range(len(sizes) + 1)] * count), count - 1)
    least = min(max(parts(sizes, cuts)) for cuts in set(ways))
    assert smallest_capacity(np.array(sizes), count) == least
    cuts = cut_groups(np.array(sizes), count)
    assert cuts[-1] == len(sizes) and max(parts(sizes, cuts[:-1])) == least


def check(rows, texts, count):
    assert [r.size for r in rows] == [len((texts[r.doc_id] or "").encode()) + 1 for r in rows]
    assert [r.text_crc32 for r in rows] == [zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows]
    shard_of = {}
    for r in rows:
        assert shard_of.setdefault(texts[r.doc_id] or "", r.shard) == r.shard
    for shard in range(count):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_equal_texts_stay_together_and_slots_have_no_gaps(spark, data_root):
    documents = spark.read.parquet(str(data_root / "odd" / "documents.parquet"))
    rows = shards(documents, 16).collect()
    check(rows, dict(documents.select("doc_id", "text").collect()), 16)
    loads = [sum(r.size for r in rows if r.shard == s) for s in range(16)]
    assert max(loads) < 1.15 * min(loads)


def test_few_repeated_and_no_rows(spark):
    schema = "doc_id long, text string, shard string, slot string"
    few = [(1, "a", "", ""), (2, None, "", ""), (3, "", "", ""), (4, "a" * 100_000, "", "")]
    check(shards(spark.createDataFrame(few, schema), 4).collect(), {r[0]: r[1] for r in few}, 4)
    assert shards(spark.createDataFrame([(None, "a", "", "")] * 3, schema), 2).count() == 3
    assert shards(spark.createDataFrame([], schema), 4).count() == 0
