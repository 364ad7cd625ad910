"""Licence notices in texts, recognised by alignment and by how well each template compresses them.

A text that speaks of licences or rights is read as one sequence of words, so line breaks, comment marks and
the length of lines do not matter. Every template whose distinguishing words occur is aligned with the text:
each place where it fits with few words missing or added is a candidate. Where candidates overlap, the place is
compressed alone, then with each template as a raw zstandard dictionary. Of those that save most, the one that
differs least is reported with the exact differences. All places are reported, not only the best one.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from dealscan.llm import text

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND
THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means."""


def _gnu(kind: str, version: str) -> tuple[str, ...]:
    name, short = f"GNU {kind}General Public License", f"{kind[:1]}GPL"
    return (f"Licensed under {short}v{version}.", f"License: {short}v{version}", f"Licensed under the {short}, version {version}.",
            f"This work is licensed under the {name}, version {version}.", f"under the terms of version {version} of the {name}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")


def _creative_commons(terms: str) -> tuple[str, ...]:
    names = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    return (f"Licensed under CC {terms} 4.0.", f"Licensed under CC-{terms}-4.0.",
            f"Creative Commons {'-'.join(names[t] for t in terms.split('-'))} 4.0 License")


#: SPDX identifiers and the wordings of their usual notices, headers and full texts.
TEMPLATES = {
    "MIT": ("Released under the MIT License.", "License: MIT", "Licensed under MIT.", _MIT),
    "ISC": ("Released under the ISC License.", _ISC),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",),
    "GPL-2.0": _gnu("", "2"),
    "GPL-3.0": _gnu("", "3"),
    "LGPL-2.1": _gnu("Lesser ", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "3"),
    "AGPL-3.0": _gnu("Affero ", "3"),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License.", f"{_BSD_GRANT} {_BSD_END}"),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", f"{_BSD_GRANT} {_BSD_NAMES} {_BSD_END}"),
    "MPL-2.0": ("Subject to the terms of the Mozilla Public License, version 2.0.",),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
    "CC-BY-4.0": _creative_commons("BY"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND"),
    "Unlicense": (_UNLICENSE, "This is free and unencumbered software released into the public domain."),
    "BSL-1.0": ("Boost Software License, Version 1.0.",),
    "EPL-1.0": ("Eclipse Public License, version 1.0.",),
    "EPL-2.0": ("Eclipse Public License, version 2.0.",),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.",),
    "LicenseRef-Copyright": ("Copyright (c) 2000", "Copyright 2000", "(c) 2000"),
}
CUE = re.compile(r"licen[sc]|public\s+domain|copyright|\(c\)\s*[12][0-9]{3}|©|rights\W+reserved|hereby\W+granted|redistribution\W+and\W+use"
                 r"|general\W+public", re.I)
WORD = re.compile(r"©|[a-z0-9]+(?:[.-][a-z0-9]+)*", re.I | re.A)
YEAR = re.compile(r"(?:19|20)[0-9]{2}(?:-[0-9]{2,4})?")
VERSION = re.compile(r"v[0-9]+(?:\.[0-9]+)*")
#: Words that notices share or leave out; all others tell one licence from another.
COMMON = frozenset("a and are in is of released software subject terms the this to under work licensed license version dedicated".split())
#: Words that make another licence of a notice when they are added to it.
KINDS = frozenset(("lesser", "library", "affero", "noncommercial", "sharealike", "noderivatives"))
#: Plain words that name a licence only where that is called one.
PLAIN = frozenset(("boost", "eclipse"))
#: Wordings of more words than this are told by most of their words, shorter ones by all that distinguish them.
SHORT = 20
#: Words that may be missing from or added to a short notice.
SLACK = 16
#: Templates compared word by word after the ranking.
RUNNERS = 4


def _plain(word: str) -> str:
    word = word.lower().replace("licence", "license")
    return "c" if word == "©" else "<year>" if YEAR.fullmatch(word) else word[1:] if VERSION.fullmatch(word) else word


def _tags(name: str) -> list[str]:
    """Lines that give a licence by its identifier alone."""
    endings = ("", "-only", "-or-later") if "GPL" in name else ("",)
    return [] if name.startswith("LicenseRef") else [f"{label}: {name}{e}" for e in endings for label in ("SPDX-License-Identifier", "License")]


@dataclass(frozen=True)
class Wording:
    """One wording of a licence: its words, those it cannot lack, and how many differences it bears."""

    license: str
    content: str
    words: tuple[str, ...]
    own: frozenset[str]
    slack: int


@cache
def wordings() -> tuple[Wording, ...]:
    out = []
    for name, contents in TEMPLATES.items():
        for content in dict.fromkeys((*contents, *_tags(name))):
            words = tuple(_plain(w) for w in WORD.findall(content))
            own = frozenset(words) - COMMON
            if len(words) > SHORT:
                own &= KINDS | {"gnu", "general", "public", "2", "2.1", "3", "granted"} if "gnu" in own else {"permission", "granted", "redistribution", "unencumbered"}
            elif len(own) < 2 or own & PLAIN:
                own |= {w for w in words if w.startswith("licens")}
            out.append(Wording(name, content.lower(), words, own, max(SLACK, len(words) * 3 // 5)))
    return tuple(out)


@cache
def _compressor(content: str) -> zstandard.ZstdCompressor:
    known = {"dict_data": zstandard.ZstdCompressionDict(content.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)} if content else {}
    return zstandard.ZstdCompressor(level=3, write_content_size=False, **known)


def saved_share(string: str, content: str) -> float:
    """Share of the compressed bytes of ``string`` that a dictionary of ``content`` saves."""
    data = string.lower().encode()
    return 1 - len(_compressor(content).compress(data)) / len(_compressor("").compress(data))


#: Cost of a distinguishing word that is missing: no slack allows it.
LACKING = 1 << 20


@dataclass(frozen=True)
class Place:
    """Words ``begin`` to ``end`` of a text as a wording, with the words missing and added."""

    wording: Wording
    begin: int
    end: int
    missing: tuple[str, ...]
    added: tuple[str, ...]

    @property
    def fit(self) -> tuple[int, int]:
        differences = len(self.missing) + len(self.added)
        return len(self.wording.words) - differences, -differences


def _costs(wording: Wording, words: np.ndarray, numbers: dict[str, int]) -> Iterator[np.ndarray]:
    """After each word of the wording, the fewest differences of an alignment that ends before each word of the text."""
    steps = np.arange(len(words) + 1)
    cost = np.zeros(len(words) + 1, dtype=np.int64)
    yield cost
    for word in wording.words:
        met = np.flatnonzero(words == numbers.get(word, -1))
        row = cost + (LACKING if word in wording.own else 1)
        row[met + 1] = np.minimum(row[met + 1], cost[met])
        cost = np.minimum.accumulate(row - steps) + steps
        yield cost


def _place(wording: Wording, words: np.ndarray, numbers: dict[str, int], names: list[str], end: int) -> Place:
    """The alignment of the wording that ends before word ``end``, followed back to its beginning."""
    low = max(end - len(wording.words) - wording.slack, 0)
    costs = list(_costs(wording, words[low:end], numbers))
    i, j, begin = len(wording.words), end - low, end
    missing, added = [], []
    while i:
        if j and wording.words[i - 1] == names[words[low + j - 1]] and costs[i][j] == costs[i - 1][j - 1]:
            i, j = i - 1, j - 1
            begin = low + j
        elif j and costs[i][j] == costs[i][j - 1] + 1:
            j -= 1
            added.append(names[words[low + j]])
        else:
            i -= 1
            missing.append(wording.words[i])
    return Place(wording, begin, end, tuple(reversed(missing)), tuple(reversed(added)))


def _places(words: np.ndarray, numbers: dict[str, int]) -> list[Place]:
    """Every place where a wording fits, by its end."""
    names, found = list(numbers), []
    for wording in wordings():
        if wording.own <= numbers.keys():
            *_, cost = _costs(wording, words, numbers)
            for end in np.flatnonzero((cost[1:] <= wording.slack) & (cost[1:] <= cost[:-1])) + 1:
                place = _place(wording, words, numbers, names, int(end))
                if len(wording.words) - len(place.missing) > 1 and not KINDS & set(place.added):
                    found.append(place)
    return sorted(found, key=lambda p: p.end)


def find_licenses(string: str) -> list[dict]:
    """Every notice in ``string``, with its place in code points."""
    if not CUE.search(string):
        return []
    spans, numbers = [], {}
    words = np.array([(spans.append(m.span()), numbers.setdefault(_plain(m[0]), len(numbers)))[1] for m in WORD.finditer(string)], dtype=np.int64)
    places = _places(words, numbers)
    ends, longest = [p.end for p in places], max((p.end - p.begin for p in places), default=0)
    free, found = np.ones(len(words), dtype=bool), []
    for place in sorted(places, key=lambda p: p.fit, reverse=True):
        if free[place.begin:place.end].all():
            content = string[spans[place.begin][0]:spans[place.end - 1][1]]
            near = places[bisect_right(ends, place.begin):bisect_left(ends, place.end + longest)]
            # The best place of each wording.
            rivals = {p.wording: p for p in sorted(near, key=lambda p: p.fit) if p.begin < place.end and free[p.begin:p.end].all()}
            ranked = sorted(((saved_share(content, w.content), p) for w, p in rivals.items()), key=lambda r: -r[0])
            saved, best = max(ranked[:RUNNERS], key=lambda r: r[1].fit)
            free[best.begin:best.end] = False
            found.append({"start": spans[best.begin][0], "end": spans[best.end - 1][1], "license": best.wording.license, "saved": saved,
                          "missing": list(best.missing), "added": list(best.added)})
    return sorted(found, key=lambda f: f["start"])


_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("license", pa.string()), ("saved", pa.float64()),
                            ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]))


def licenses(documents: DataFrame) -> DataFrame:
    """``documents`` as the struct ``row``, with ``licenses``: the recognised notices in text order.

    Each has ``start`` and ``end`` (code points) of its words, the ``license``, the share of bytes ``saved``, and the
    words ``missing`` from and ``added`` to the template. Null and empty texts have none; texts are read whole.
    """
    return text.annotated(documents, "text", lambda texts: [pa.array([find_licenses(t) if t else [] for t in texts.to_pylist()], _TYPE)],
                          "licenses array<struct<start:long,end:long,license:string,saved:double,missing:array<string>,added:array<string>>>")
