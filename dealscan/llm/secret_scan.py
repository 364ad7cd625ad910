"""Secrets in texts: fixed patterns, and strings of high entropy.

A candidate string is a long run of the characters keys are written in. A window slides over it,
with the counts of its characters updated as one enters and one leaves, so each step costs the same
whatever the window's width. The Shannon entropy that random text of the string's own character class
reaches decides; names, words and known placeholders are passed over. A variable name or path before
a value is judged apart from it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from dealscan.llm import text

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Bits per character above which a window is random, by the characters that the string is made of.
LIMITS = ((re.compile(r"[0-9]+"), 4.0), (re.compile(r"[0-9a-fA-F]+"), 3.0),
          (re.compile(r"[A-Za-z]+|[A-Za-z/_-]+"), 4.1), (re.compile(r".+", re.S), 3.6))
#: Strings that look random and are none: placeholders, version-4 UUIDs, and paths or names of words.
ALLOWED = re.compile(
    r"(?i).*(example|placeholder|changeme|dummy|sample|abcdefgh|01234567|x{6}).*"
    r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|([a-z]+[/_=-]+)+[a-z]*[0-9]{0,4}", re.A)

#: Folder and file names: words, joined by a hyphen or underscore.
NAME = re.compile(r"(?:(?:[A-Z]?[a-z]+|[A-Z]+)(?:[_-](?:[A-Z]?[a-z]+|[A-Z]+))*)?[0-9]{0,4}")

_TERMS = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def highest_entropy(string: str, width: int = WINDOW) -> float:
    """Largest Shannon entropy, in bits per character, of any ``width`` neighbouring characters."""
    counts: dict[str, int] = {}
    total = best = 0.0
    for i, c in enumerate(string):
        if i >= width:
            n = counts[old := string[i - width]]
            counts[old] = n - 1
            total += _TERMS[n - 1] - _TERMS[n]
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _TERMS[n + 1] - _TERMS[n]
        if i >= width - 1:
            best = max(best, log2(width) - total / width)
    return best


def is_random(string: str) -> bool:
    """Whether some window of ``string`` is as random as a key, and the string is not on the allow list."""
    limit = next(bits for kind, bits in LIMITS if kind.fullmatch(string))
    return highest_entropy(string) >= limit and not ALLOWED.fullmatch(string)


def parts(run: str) -> Iterator[tuple[int, int]]:
    """Where the values in ``run`` begin and end: it is divided at equals signs, except padding, and at names in a path."""
    for piece in re.finditer(r"[^=]+(?:=+\Z)?", run):
        begin, at = None, piece.start()
        for segment in piece[0].split("/"):
            if len(segment) < WINDOW and NAME.fullmatch(segment):
                if begin is not None:
                    yield begin, at - 1
                begin = None
            elif begin is None:
                begin = at
            at += len(segment) + 1
        if begin is not None:
            yield begin, at - 1


def random_parts(run: str) -> list[tuple[int, int]]:
    """The parts of ``run`` that are random; the whole of it if only all parts together are."""
    found = [(a, b) for a, b in parts(run) if b - a >= WINDOW and is_random(run[a:b])]
    return found or [(0, len(run))] * is_random(run)


def find_secrets(string: str) -> list[tuple[int, int, int]]:
    """``(start, number of the kind in KINDS, end)`` of each secret, sorted."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(string) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(string) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(string)]
    known, at, reach = sorted(found), 0, 0
    for m in CANDIDATE.finditer(string):
        # Both are in text order: of the matches that begin before the candidate ends, the furthest end decides.
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][2])
            at += 1
        if reach <= m.start():
            found += [(m.start() + a, 3, m.start() + b) for a, b in random_parts(m[0])]
    return sorted(found)


def _scan(texts: pa.Array) -> list[pa.Array]:
    found = [find_secrets(t) if t else [] for t in texts.to_pylist()]
    return [pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in one] for one in found],
                     pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]


def secrets(documents: DataFrame) -> DataFrame:
    """``documents`` as the struct ``row``, with ``secrets``: an array of ``kind``, ``start`` and ``end``.

    Positions count code points, ``end`` is exclusive, and the array is sorted by start, then by kind
    as in ``KINDS``. ``assign`` is a value of six or more characters given to a password, secret, token or key,
    ``access`` an access key id, ``hex`` a run of 24 or more hexadecimal digits. Each kind takes
    leftmost matches that do not overlap. ``entropy`` is a random string that none of these touches. Null
    and empty texts have no secrets; texts are scanned whole.
    """
    return text.annotated(documents, "text", _scan, "secrets array<struct<kind:string,start:long,end:long>>")
