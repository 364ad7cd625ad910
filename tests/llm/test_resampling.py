"""Importance resampling against plain word runs, one text at a time."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

from dealscan.llm import resampling
from dealscan.llm.resampling import resampled, resampling_ranks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_ranks(documents, target, percent=5, least=20):
    s, t = Counter(), Counter()
    for _, text in documents:
        s.update(features(text)[1])
    for _, text in target:
        t.update(features(text)[1])
    n, m = sum(s.values()), sum(t.values())
    out, fit = {}, []
    for key, text in documents:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (n + 10000) / ((s[b] + 1) * (m + 10000)))) for b in found)
        h = int(sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [len(found), weight, score, None]
        if words >= least:
            fit.append((-score, key))
    for rank, (_, key) in enumerate(sorted(fit)[:len(fit) * percent // 100], 1):
        out[key][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def tables(spark):
    # Made up for the test: texts of few words, so that runs repeat, with odd characters between them.
    documents = [(i, " ".join(f"{'Ab' if i % 3 else 'é'}{(i * j) % 17}" + "-_\n"[j % 3] for j in range(i % 60))) for i in range(200)]
    documents += [(200, None), (201, ""), (202, "?! \x00"), (203, "日本 語Ünï Z9 " * 3000)]
    target = [(i, f"ab{i % 5} ab{i % 3} ab1 é4") for i in range(50)] + [(50, None)]
    frame = spark.createDataFrame([(i, t, "s") for i, t in documents], "doc_id long, text string, score string").repartition(5)
    return documents, target, frame, spark.createDataFrame(target, "item_id long, text string")


def test_equals_plain_counting(spark):
    documents, target, frame, wanted = tables(spark)
    found = resampling_ranks(frame, wanted)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_ranks(documents, target)


def test_runs_go_on_over_blocks(monkeypatch):
    text = " ".join(f"w{i % 7}" for i in range(500)) + "   "
    whole = [sorted(x) for x in zip(*[map(tuple, r) for r in runs_joined(text)])]
    monkeypatch.setattr(resampling, "BLOCK", 9)
    assert [sorted(x) for x in zip(*[map(tuple, r) for r in runs_joined(text)])] == whole


def runs_joined(text):
    joined = [[], [], []]
    for checksums in resampling.runs(text.encode()):
        for all_of_length, some in zip(joined, checksums):
            all_of_length += some
    assert [len(x) for x in joined] == [500, 499, 498]
    return [joined]


def test_drawn_documents_keep_their_columns(spark):
    documents, target, frame, wanted = tables(spark)
    drawn = {k for k, v in plain_ranks(documents, target, percent=20).items() if v[3]}
    found = resampled(frame, wanted, percent=20)
    assert found.columns == frame.columns and {r.doc_id for r in found.collect()} == drawn


def test_empty_tables_and_repeated_rows(spark):
    _, _, frame, wanted = tables(spark)
    assert resampling_ranks(frame.limit(0), wanted).collect() == []
    assert resampling_ranks(frame, wanted.limit(0)).count() == 204
    twice = spark.createDataFrame([(1, "a " * 30)] * 40, "doc_id long, text string")
    assert sorted(r.rank for r in resampling_ranks(twice, wanted).collect() if r.rank) == [1, 2]
