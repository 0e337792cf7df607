"""Secrets in texts: known formats, and strings that look random.

Assignments to names such as "password", access keys and long hexadecimal
runs have fixed formats and are always reported.  Every other run of 16 or
more letters, digits and the signs of base64 goes through three tests against the smallest
encoding that holds all its characters: are the symbols used evenly (chi
squared), do kinds of characters change as often as by chance (runs), and are
neighbours unrelated (serial correlation)?  Each asks how likely an ordinary
string of that length, a long word, path or name, would look as random.

One string in a thousand looks random by accident, and a large corpus has many
strings.  So the answer that counts as a find depends on all candidates: in
each class of lengths, at most a given share of the finds may be false.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcurve.session import materialize

FIXED_KINDS = ("assign", "access", "hex")
KINDS = (*FIXED_KINDS, "random")

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}+")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}")

_DIGITS, _SMALL, _CAPITALS = b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Alphabets of encodings, the smallest first.  Digits alone are numbers, which no test tells from keys.
ENCODINGS = {"digits": _DIGITS, "small hexadecimal": _DIGITS + b"abcdef", "capital hexadecimal": _DIGITS + b"ABCDEF",
             "base32": _CAPITALS + b"234567", "small letters and digits": _DIGITS + _SMALL,
             "capitals and digits": _DIGITS + _CAPITALS, "base64": _CAPITALS + _SMALL + _DIGITS + b"+/"}
_URL_SIGNS = bytes.maketrans(b"-_", b"+/")
_KIND_OF = np.full(256, 3)
for _kind, _letters in enumerate((_SMALL, _CAPITALS, _DIGITS)):
    _KIND_OF[list(_letters)] = _kind

# An ordinary string: two characters of prose are equal with this chance, kinds change half as often as in a
# random string, and neighbours correlate by this much.
PROSE_MATCH = 0.066
ORDINARY_CORRELATION = 0.3
MOST_EVIDENCE = 300


def encoding_of(token: bytes) -> str:
    """The first of ``ENCODINGS`` that has every character of ``token``."""
    return next(name for name, alphabet in ENCODINGS.items() if not token.translate(None, alphabet))


def randomness(token: bytes) -> float:
    """How many standard deviations ``token`` looks more random than an ordinary string, over three tests."""
    token = token.rstrip(b"=").translate(_URL_SIGNS)
    name = encoding_of(token)
    if name == "digits":
        return -math.inf
    alphabet = np.frombuffer(ENCODINGS[name], np.uint8)
    place = np.zeros(256)
    place[alphabet] = np.arange(len(alphabet))
    symbols, size, count = np.frombuffer(token, np.uint8), len(alphabet), len(token)

    chi_squared = size / count * float((np.bincount(symbols) ** 2.0).sum()) - count
    match = max(PROSE_MATCH, 1.7 / size)
    expected = size * (count - 1) * match + size - count
    uneven = (expected - chi_squared) / math.sqrt(2 * (size - 1) + 4 * count * (size * match - 1))

    kinds = _KIND_OF[symbols]
    shares = np.bincount(_KIND_OF[alphabet]) / size
    chance = (1 - float((shares ** 2).sum())) / 2
    changes = int((kinds[1:] != kinds[:-1]).sum())
    runs = (changes - (count - 1) * chance) / math.sqrt((count - 1) * chance * (1 - chance))

    codes = place[symbols] - place[symbols].mean()
    related = abs(float(codes[1:] @ codes[:-1]) / max(float(codes @ codes), 1e-9))
    return (uneven + runs + (ORDINARY_CORRELATION - related) * math.sqrt(count)) / math.sqrt(3)


def evidence(deviations: float) -> int:
    """Tenths of powers of ten by which chance makes an ordinary string look that random."""
    tail = math.erfc(deviations / math.sqrt(2)) / 2
    return min(MOST_EVIDENCE, int(-10 * math.log10(tail))) if tail > 0 else MOST_EVIDENCE


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, place of the kind in KINDS, end)`` of the fixed formats, sorted."""
    spans, small = [], text.lower()
    if any(word in small for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def candidate_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """``(start, end, length class, evidence)`` of strings that overlap none of the sorted spans ``taken``."""
    starts = [start for start, _, _ in taken]
    ends = list(accumulate((end for _, _, end in taken), max))
    found = []
    for m in _CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if not before or ends[before - 1] <= m.start():
            found.append((*m.span(), (m.end() - m.start()).bit_length(), evidence(randomness(m[0].encode()))))
    return found


def scanned(text: Column | str) -> Column:
    """The fixed spans of each text, and its candidates with their evidence."""

    @F.pandas_udf("struct<fixed array<struct<start int, kind int, end int>>, "
                  "candidates array<struct<start int, end int, length_class int, evidence int>>>")
    def spans(texts: pd.Series) -> pd.DataFrame:
        fixed = [fixed_spans(value or "") for value in texts]
        return pd.DataFrame({"fixed": fixed, "candidates": [candidate_spans(value or "", taken)
                                                            for value, taken in zip(texts, fixed)]})

    return spans(text)


def least_evidence(counts: list[tuple[int, int, int]], false_share: float) -> dict[int, int]:
    """For each length class, the evidence from which at most ``false_share`` of the finds are expected to be false.

    ``counts`` has ``(length class, evidence, candidates)``.  Classes without
    such a bound are left out.
    """
    bounds: dict[int, int] = {}
    for length_class in {row[0] for row in counts}:
        rows = sorted((row[1:] for row in counts if row[0] == length_class), reverse=True)
        total, found = sum(count for _, count in rows), 0
        for strength, count in rows:
            found += count
            if total * 10 ** (-strength / 10) <= false_share * found:
                bounds[length_class] = strength
    return bounds


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", false_share: float = 0.01) -> DataFrame:
    """``(key, secrets)`` for every row of ``docs``: an array of ``(kind, start, end)``.

    Places count characters, the end exclusive, sorted by start and then by
    kind in the order of ``KINDS``.  Null and empty texts have none.  Rows
    that repeat a key are each returned, as are rows without one.
    """
    found = materialize(docs.select(F.col(key), scanned(text).alias("s")).select(F.col(key), "s.*"))
    # At most 32 classes with 301 strengths each.
    counts = (found.select(F.explode("candidates").alias("c")).groupBy("c.length_class", "c.evidence").count().collect())
    bounds = least_evidence([tuple(row) for row in counts], false_share)

    def counts_as_find(candidate: Column) -> Column:
        passes = F.lit(False)
        for length_class, strength in bounds.items():
            passes = passes | ((candidate["length_class"] == length_class) & (candidate["evidence"] >= strength))
        return passes

    random = F.transform(F.filter("candidates", counts_as_find), lambda c: F.struct(
        c["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), c["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    return found.select(F.col(key), F.transform(F.array_sort(F.concat("fixed", random)), lambda s: F.struct(
        names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
