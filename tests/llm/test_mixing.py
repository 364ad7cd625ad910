import re

import pytest

from dealscan.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, target string, rank string"


def targets(sizes):
    """Shares by weight, with what exceeds three times a source shared again until none exceeds it."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    out, left = {}, sum(sizes.values())
    while len(out) < len(names):
        open_weight = sum(w for s, w in weights.items() if s not in out)
        full = [s for s in names if s not in out and left * weights[s] / open_weight > 3 * sizes[s]]
        if not full:
            out |= {s: left * weights[s] / open_weight for s in names if s not in out}
        out |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
    return out


def check(rows, documents, tolerance):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in documents}
    source = {i: s for i, _, s in documents}
    total = {s: sum(size[i] for i in size if source[i] == s) for s in source.values()}
    wanted = targets(total)
    taken = dict.fromkeys(total, 0)
    for r in rows:
        assert r.size == size[r.doc_id] and r.source_size == total[source[r.doc_id]]
        assert r.target == pytest.approx(wanted[source[r.doc_id]]) and 0 <= r.copies <= 3
        taken[source[r.doc_id]] += r.copies * r.size
    for s in total:
        assert abs(taken[s] - wanted[s]) <= tolerance * total[s] + 1


def test_sources_come_near_their_targets_again_and_again(spark, data_root):
    frame = spark.read.parquet(str(data_root / "odd" / "documents.parquet"))
    rows = mix_sources(frame).collect()
    check(rows, [tuple(r) for r in frame.select("doc_id", "text", "source").collect()], 0.02)
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in mix_sources(frame.repartition(7)).collect()}


def test_small_source_is_taken_three_times_at_most(spark):
    documents = [(i, "w " * 50, "a") for i in range(60)] + [(100, "w w", "b"), (101, None, "c"), (102, "w " * 9, None)]
    rows = mix_sources(spark.createDataFrame([(*d, "", "") for d in documents], SCHEMA)).collect()
    check(rows, documents, 0.02)
    assert {r.doc_id: r.copies for r in rows}[100] == 3


def test_priority_raises_the_odds_and_no_rows_give_none(spark):
    documents = [(i, f"{i} w w w", "b" if i % 2 else "a", str(1 + 99 * (i % 4 < 2)), "") for i in range(2000)]
    rows = mix_sources(spark.createDataFrame(documents, SCHEMA), priority="target").collect()
    drawn = [r.doc_id % 4 < 2 for r in rows if r.doc_id % 2 == 0 and r.copies]
    assert sum(drawn) > 0.7 * len(drawn)
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_very_long_document_does_not_keep_a_source_from_its_target(spark):
    # Source a shall give 77,000 of its 110,000 words; b takes the rest of the total.
    documents = [(i, f"{i} " + "w " * 499, "a", "", "") for i in range(100)] + [(100, "w " * 60_000, "a", "", "")] \
        + [(101 + i, f"{i} " + "w " * 499, "b", "", "") for i in range(242)]
    frame = spark.createDataFrame(documents, SCHEMA)
    for seed in range(3):
        rows = [r for r in mix_sources(frame, weights=(1, 2), seed=seed).collect() if r.source_size == 110_000]
        assert rows[0].target == pytest.approx(77_000)
        assert sum(r.copies * r.size for r in rows) == 77_000
