"""Fingerprints, quality network, licence notices, page texts and the language model."""

import math
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dealscan.llm import language_model, text
from dealscan.llm.fingerprints import fingerprints, likeness, sketch
from dealscan.llm.language_model import score_texts
from dealscan.llm.licenses import TEMPLATES, find_licenses, licenses
from dealscan.llm.main_text import extract, main_texts, source_side
from dealscan.llm.quality import learn_quality, quality_scores

SCHEMA = "doc_id long, text string, score string, row string"
ODD = [(1, None, "", ""), (2, "", "", ""), (3, " \n", "", ""), (4, "word " * 60_000, "", ""), (None, "Größe a b", "", ""), (5, "a b", "", ""), (5, "a b", "", "")]


def test_fingerprints_fall_with_edits_and_moved_words(spark):
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(w) for w in (words, words[:290] + ["x"] * 10, words[:150] + ["x"] * 150, words[150:] + words[:150])]
    same, slight, half, moved = ((row == sketch(pa.array(texts))[0]).mean() for row in sketch(pa.array(texts)))
    assert same == 1 > slight > half and moved < slight
    rows = fingerprints(spark.createDataFrame(ODD, SCHEMA)).select("row.doc_id", "text", likeness("text", "text").alias("own")).collect()
    assert len({r.text for r in rows}) == 4 and {r.own for r in rows} == {1.0}


def test_fingerprints_of_texts_without_blanks():
    draw = np.random.default_rng(5)
    signs = "".join(chr(0x4E00 + c) for c in draw.integers(0, 2000, 200))
    texts = [signs, signs[:180] + signs[:20], signs[::-1], f"a {signs} b", "a b"]
    same, slight, other, framed, short = ((row == sketch(pa.array(texts))[0]).mean() for row in sketch(pa.array(texts)))
    assert same == 1 > slight > 0.4 > 0.1 > other and framed > 0.8 and short < 0.1


def test_long_words_are_split_into_characters():
    texts = ["ab " + "é" * 4 + " c", "", None, "x" * 9, " d"]
    words = text.split_long(text.find_words(pa.array(texts)), 5)
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
    assert found == ["ab", *"éééé", "c", *"x" * 9, "d"] and words.count.tolist() == [6, 0, 0, 9, 1]


def test_quality_is_learned_and_told_on_other_documents(spark, data_root):
    documents, labels = (spark.read.parquet(str(data_root / "sf0.01" / f"{t}.parquet")) for t in ("documents", "labels"))
    network = learn_quality(documents, labels.where("doc_id % 5 <> 0"))
    scored = quality_scores(documents, network).select("row.doc_id", "score").join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored]) > 0.93
    odd = quality_scores(spark.createDataFrame(ODD, SCHEMA), network).select("row.doc_id", "score").collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in quality_scores(documents, learn_quality(documents, labels.limit(0))).collect()} == {0.5}


def test_licences_are_told_apart_by_their_own_words(spark):
    found = find_licenses("Intro.\nThis work is licensed under the GNU General Public License, version 2.\nfree of licence\nReleased now under the MIT License.")
    assert [(f["license"], f["start"], f["missing"], f["added"]) for f in found] == [("GPL-2.0", 7, [], []), ("MIT", 94, [], ["now"])]
    assert licenses(spark.createDataFrame(ODD, SCHEMA)).where("size(licenses) > 0").count() == 0


def names(string):
    return [f["license"] for f in find_licenses(string)]


def test_licences_in_wrapped_notices_full_texts_and_single_lines():
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    assert [(f["license"], f["missing"], f["added"]) for f in find_licenses(header)] == [("GPL-3.0", [], [])]
    assert names(header.replace("GNU General", "GNU Lesser General")) == ["LGPL-3.0"]
    for license in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        wrapped = "\n * ".join(TEMPLATES[license][-1].split(" "))
        assert names(f"int x;\n/* {wrapped} */\nint y;") == [license]
    assert names("Copyright (c) 2019-2021 Jane Doe. All rights reserved.") == ["LicenseRef-Copyright", "LicenseRef-All-Rights-Reserved"]
    line = "word " * 300 + "Released under the MIT License. Texts are licensed under CC BY 4.0. " + "word " * 300 + "Licensed under the Apache License, Version 2.0."
    assert names(line) == ["MIT", "CC-BY-4.0", "Apache-2.0"]
    assert names("The licence fee rose. Copyright law is old, and the general public has rights.") == []


def test_licences_by_identifier_and_short_name():
    for notice, license in {
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1",
        '"license": "MPL-2.0",': "MPL-2.0",
        "The code is licensed under GPLv3": "GPL-3.0",
        "licensed under the GPL v2": "GPL-2.0",
        "Licensed under the Apache License v2.0": "Apache-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "made available under the terms of the Eclipse Public License v2.0": "EPL-2.0",
    }.items():
        assert names(f"Some words.\n{notice}\nOther words.") == [license], notice
    assert names(TEMPLATES["Unlicense"][0]) == ["Unlicense"]
    assert names("A boost for public software: version 1.0 needs no license.") == []


def test_page_text_without_boilerplate(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header><nav><ul><li><a>Menu</a></ul></nav>
      <div class="cookie-notice">We use cookies, accept them.</div><article><h1>A &amp; B</h1><p>First   line,<br>same <b>block</b>.<p>Second paragraph: more text.
      <div class="ad">Buy this now, it is cheap.</div></article><div id="comments"><p>Nice article, thank you very much.</p></div><footer>&copy; me</footer>"""
    assert extract(page) == "A & B\nFirst line, same block.\nSecond paragraph: more text."
    frame = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, page, "x")], "page_id long, html string, text string")
    assert [len(r.text) > 0 for r in main_texts(frame).orderBy("row.page_id").collect()] == [False, False, True]


def test_names_on_elements_around_an_article_do_not_hide_it():
    article = "<article><h1>Title</h1><p>A first paragraph, with some words: enough of them.</p></article>"
    text = "Title\nA first paragraph, with some words: enough of them."
    comments = '<div id="comments"><article class="comment"><p>Nice article, thank you very much.</p></article></div>'
    for name in ("right-sidebar", "comments-open", "search-enabled"):
        assert extract(f'<html class="{name}"><body class="{name}">{article}{comments}</body></html>') == text
        assert extract(f'<body><div class="{name}"><div>{article}</div></div><aside><article><p>Other news, read them.</p></article></aside></body>') == text
        assert extract(f'<body class="{name}"><p>A paragraph without an article element, but with enough words, commas, and more.</p>') != ""
    assert extract(f'<body><form id="search">{article.replace("article", "main")}</form>') == text


def test_parts_of_an_article_stay_whatever_their_names():
    paragraph = "A paragraph of the article, with enough words to be read: and some commas, too."
    # Made up for the test: parts with names that mark boilerplate elsewhere, then real boilerplate among them.
    page = f"""<body><header><h1>Site</h1></header><article><header><h1>The title</h1></header><p>{paragraph}</p>
      <h2 class="section-header">A heading</h2><div class="related-work"><p>{paragraph}</p></div>
      <figure><img src=x><figcaption>What the picture shows.</figcaption></figure><p class="market-share">{paragraph}</p>
      <div class="ad-slot"><p>Buy this now, it is cheap, and it is good for you.</p></div>
      <div class="related-posts"><p>Other posts: read them all, they are good.</p></div>
      <section id="comments"><div class="comment-body"><p>Nice article, thank you very much, I liked it.</p></div></section></article></body>"""
    assert extract(page).split("\n") == ["The title", paragraph, "A heading", paragraph, "What the picture shows.", paragraph]


def test_long_pages_take_time_in_proportion():
    random = np.random.default_rng(4)
    kinds = ["<p>Some words, and a few more: enough.</p>", "<p><a href=x>Link</a></p>", "<div><p>Short</p></div>", "<p>x</p>"]
    page = "<body>" + "".join(kinds[i] for i in random.integers(0, 4, 16_000)) + "</body>"
    began = time.process_time()
    assert extract(page)
    assert time.process_time() - began < 10


def test_cut_is_the_cheapest_labelling():
    random = np.random.default_rng(1)
    for _ in range(40):
        supply = [float(x) for x in random.integers(-5, 6, 6)]
        edges = {(int(a), int(b)): float(random.integers(1, 4)) for a, b in random.integers(0, 6, (7, 2)) if a != b}

        def cost(side):
            return sum(abs(s) for s, x in zip(supply, side) if (s > 0) != x and s) + sum(c for (a, b), c in edges.items() if side[a] != side[b])

        assert math.isclose(cost(source_side(supply, edges)), min(cost([bool(n >> i & 1) for i in range(6)]) for n in range(64)))


def test_word_frequencies_are_exact_and_the_model_beats_them(spark, data_root):
    documents = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).select("doc_id", "text")
    rows = {r.doc_id: r for r in score_texts(documents, F.expr("doc_id % 7 <> 2")).collect()}
    texts = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in documents.collect()}
    seen = Counter(w for i, t in texts.items() if i % 7 != 2 for w in t)
    total = sum(seen.values())
    for i, words in texts.items():
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
    unseen = [r for i, r in rows.items() if i % 7 == 2]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_language_model_on_odd_texts(spark):
    odd = spark.createDataFrame(ODD, SCHEMA)
    assert sorted(r.n_tokens for r in score_texts(odd, F.lit(True)).collect()) == [1, 1, 1, 3, 3, 4, 60_001]
    assert score_texts(odd, F.lit(False)).where("n_known = 0 and train_tokens = 0").count() == len(ODD)
    assert score_texts(odd.limit(0), F.lit(True)).count() == 0


def test_language_model_knows_phrases_of_its_training_texts(spark):
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    phrase = [words[i] for i in random.permutation(400)[:12]]
    # Made up for the test: one phrase in many texts of random words, then in texts kept from training, whole and shuffled.
    rows = [(i, " ".join([*random.choice(words, 30), *phrase, *random.choice(words, 30)])) for i in range(600)]
    rows += [(1000, " ".join(phrase))] + [(1001 + i, " ".join(random.permutation(phrase))) for i in range(20)]
    scores = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.expr("doc_id < 1000")).collect()}
    assert len({round(scores[i].base_score, 6) for i in range(1000, 1021)}) == 1
    assert scores[1000].score > max(scores[i].score for i in range(1001, 1021)) + 3


def test_class_probabilities_add_up():
    texts = pa.array(["a b c a b d", "b c", None])
    tokens = language_model.Tokens(texts)
    table = np.zeros((language_model.SOFTMAXES * language_model.KINDS << 10, language_model.SIDE), np.uint32)
    np.add.at(table.ravel(), (tokens.table_rows(10) * language_model.SIDE + tokens.chosen[:, None]).ravel(), np.uint32(1))
    counts = language_model.Counts(table.astype(np.float32))
    added = language_model.weighted(counts, np.full((language_model.SOFTMAXES, language_model.KINDS, language_model.LEVELS), 0.5))
    total = np.zeros(len(tokens.hash))
    for chosen in np.ndindex(language_model.SIDE, language_model.SIDE):
        tokens.chosen = np.tile(np.array(chosen)[:, None], len(total))
        total += np.exp(language_model.log_classes(tokens, added, counts.overall, counts.bits))
    assert np.allclose(total, 1, atol=1e-4)
