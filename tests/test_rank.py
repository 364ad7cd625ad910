"""Ranking operators against plain window functions."""

import random

from dealscan.operators.rank import global_rank


def frame(spark):
    rng = random.Random(3)
    # one key holds most rows, so its rows span several range partitions; a few keys are rare
    rows = [("hot", t, rng.randint(0, 5)) for t in range(400)]
    rows += [(f"k{i % 7}", t, rng.randint(0, 5)) for i, t in enumerate(range(60))]
    rows += [("solo", 0, None)]
    return spark.createDataFrame(rows, "k string, t int, v int")


def test_global_rank_is_a_dense_order(spark):
    df = frame(spark)
    ranked = global_rank(df, ["k", "t"], "rank", partitions=5).collect()
    order = sorted(ranked, key=lambda r: (r.k, r.t))
    assert [r.rank for r in order] == list(range(1, len(order) + 1))
