import re

import pytest

from dealscan.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, row_key string, node string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows):
    """doc_id -> (set size, smallest linked id), comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    low = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and not sets[a].isdisjoint(sets[b])
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {i: (len(sets[i]), low[i]) for i in sets}


def found(spark, rows):
    frame = spark.createDataFrame([(i, t, "other", "other") for i, t in rows], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame).collect()}


def test_chains_copies_short_and_blank_texts(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(10, " ".join(base)), (11, " ".join(base).upper()), (12, " ".join(base[4:])), (13, " ".join(base[8:])),
            (14, " ".join(base[30:])), (20, ""), (21, None), (22, " \n\t"), (30, "one two"), (31, "ONE\ntwo"),
            (32, "two one"), (40, " ".join(base * 400)), (41, "é " * 9), (42, "É " * 9)]
    assert found(spark, rows) == brute_force(rows)


def test_table_without_rows_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = near_duplicates(spark.createDataFrame(
        [(None, "a b c d e f", "", ""), (None, "a b c d e f", "", ""), (None, None, "", ""), (3, "A b c d e f", "", "")],
        SCHEMA)).collect()
    assert sorted((r.component_id or 0, r.kept) for r in rows) == [(0, True), (3, False), (3, False), (3, True)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_groups_as_comparing_all_pairs(spark, data_root, folder):
    documents = spark.read.parquet(str(data_root / folder / "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents).collect()}
    assert got == brute_force(rows)
