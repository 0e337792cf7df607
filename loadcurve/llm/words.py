"""Words of a text and fingerprints of word runs, for use inside Spark tasks.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  Fingerprints have 64 bits and do not
depend on the process, so tasks on different machines agree on them.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8; none for a null text."""
    # Without an argument, bytes.split cuts at exactly the six characters above.
    return text.encode().split() if text else []


def word_fingerprints(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values, so that their order is random."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def run_fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of ``length`` words, by position of its start."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = (total ^ (total >> np.uint64(29))) * _ODD + words[offset:offset + count]
    return scramble(total)


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct fingerprints of the runs of ``length`` words.

    A text with fewer words has its whole word sequence as its only shingle;
    a text without words has none.
    """
    words = word_fingerprints(split_words(text))
    if not len(words):
        return words
    return np.unique(run_fingerprints(words, min(length, len(words))))
