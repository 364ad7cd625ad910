import re

import pytest

from dealscan.llm import decontamination
from dealscan.llm.decontamination import contamination

DOCUMENTS, ITEMS = "doc_id long, text string, n_words string, items string", "item_id long, text string, row string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    doc, hit, found = words(text), set(), set()
    for item, wording in items:
        item_words = words(wording)
        size = min(13, len(item_words))
        for w in {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)} if size else ():
            for at in range(len(doc) - size + 1):
                if tuple(doc[at:at + size]) == w:
                    hit.update(range(at, at + size))
                    found.add("" if item is None else str(item))
    return len(doc), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(doc)


def found(spark, rows, items):
    frame = spark.createDataFrame([(i, t, "x", "x") for i, t in rows], DOCUMENTS)
    result = contamination(frame, spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS)).collect()
    return {r.row.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in result}, result


@pytest.mark.parametrize("block_bytes", [8 << 20, 60])
def test_overlapping_short_repeated_and_blank_items(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    item = " ".join(f"t{i}" for i in range(20))
    items = [(1, item), (2, "Größe der, Dinge"), (2, "Größe der, Dinge"), (10, "of of of"), (None, "solo"), (4, None), (5, "--"),
             (6, " ".join(f"t{i}" for i in range(5, 18)))]
    rows = [(1, f"before {item.upper()} after"), (2, "the größe Der dinge"), (3, None), (4, ""), (5, "of of of of OF x"),
            (6, "SOLO " * 3 + "word " * 900), (7, " ".join(item.split()[:12])), (8, item + "\n" + item), (9, "of of")]
    got, _ = found(spark, rows, items)
    assert got == {i: brute_force(t, items) for i, t in rows}


def test_near_items_stand_mostly_in_place(spark):
    item = " ".join(f"t{i}" for i in range(13))
    _, rows = found(spark, [(1, item.replace("t4 ", "changed ")), (2, " ".join(reversed(item.split())))], [(1, item)])
    assert {r.row.doc_id: (r.n_hit, r.near_items) for r in rows} == {1: (0, ["1"]), 2: (0, [])}


def test_near_items_do_not_depend_on_other_documents(spark):
    item = [f"t{i}" for i in range(15)]
    for replaced in (["t7"], ["t3", "t7", "t9"]):
        changed = " ".join("new" if w in replaced else w for w in item)
        # The replaced words stand elsewhere in the text, where they are rarer than all others.
        others = " y ".join(w for w in item if w not in replaced)
        _, rows = found(spark, [(1, " ".join([changed, "x", *replaced, others, others]))], [(1, " ".join(item))])
        assert [(r.n_hit, r.near_items) for r in rows] == [(0, ["1"])]


def test_tables_without_rows(spark):
    assert found(spark, [], [(1, "a b")])[0] == {}
    assert found(spark, [(1, "a b")], [])[0] == {1: (2, 0, [], False)}


def test_same_hits_as_searching_every_window(spark, data_root):
    folder = data_root / "sf0.001"
    documents, items = (spark.read.parquet(str(folder / f"{t}.parquet")) for t in ("documents", "benchmark"))
    texts, wanted = documents.select("doc_id", "text").collect(), [tuple(r) for r in items.select("item_id", "text").collect()]
    got = {r.row.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in contamination(documents, items).collect()}
    assert got == {r.doc_id: brute_force(r.text, wanted) for r in texts}
    assert any(hit for _, hit, _, _ in got.values())
