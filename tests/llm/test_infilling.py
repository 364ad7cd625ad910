"""Rearranged texts against a plain version that handles one text at a time."""

import re
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dealscan.llm.infilling import cut, infilled, restored

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def plain_form(key, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return len(units), "spm", prefix, middle, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", prefix, middle, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_restores_every_text(spark):
    # Made up for the test: markers and parts of them in texts, control characters, text without letters.
    texts = [None, "", "a", "<P>x", "x<M>", "<", "P>", "<P", "a\x00b\r\nc", "日本語 und Ümläut", "👩‍🚒 1,2", "<S", "word " * 5000, "é" * 3000]
    rows = [(i, texts[i % len(texts)], i) for i in range(280)]
    found = infilled(spark.createDataFrame(rows, "doc_id long, text string, output long").repartition(3))
    back = found.select("row.doc_id", "row.text", "units", "form", "prefix", "middle", "output", restored(F.col("output"), F.col("form")).alias("back")).collect()
    assert len(back) == len(rows) and {r.form for r in back} == {"plain", "psm", "spm"}
    for r in back:
        assert tuple(r)[2:7] == plain_form(r.doc_id, r.text)
        assert r.back == (r.text or "")


@given(st.lists(st.tuples(st.text(st.characters(exclude_categories=["Cs"]), max_size=30), st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1)), min_size=1, max_size=8))
def test_cut_between_units(rows):
    parts = cut(pa.array([r[0] for r in rows]), np.array([r[1:] for r in rows], np.int64))
    for i, (text, a, b) in enumerate(rows):
        units = UNIT.findall(text)
        low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        assert parts.units[i] == len(units)
        assert [p[i].as_py() for p in (parts.prefix, parts.middle, parts.suffix)] == ["".join(units[:low]), "".join(units[low:high]), "".join(units[high:])]


def test_empty_table(spark):
    assert infilled(spark.createDataFrame([], "doc_id long, text string")).collect() == []
