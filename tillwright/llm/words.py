"""Words of a text and their 64-bit hashes, shared by the operators on text.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A to Z are lower-cased, other letters are left
as they are.  Both rules act on single bytes of UTF-8, where Python's
``bytes.lower`` and ``bytes.split`` apply exactly them.
"""

from __future__ import annotations

import numpy as np
import xxhash

from tillwright.workers import run_in_workers

run_in_workers(__name__)

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of ``text``; none for NULL."""
    return (text or "").encode().lower().split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """One unsigned 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    values = (values ^ (values >> np.uint64(31))) * _MIXER
    return values ^ (values >> np.uint64(29))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, in order; none if there are fewer."""
    count = max(0, len(hashes) - size + 1)
    runs = hashes[:count].copy()
    for i in range(1, size):
        runs = mixed(runs) * _FACTOR + hashes[i : i + count]
    return mixed(runs)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The set of ``size``-word shingles, sorted; a shorter text is one shingle as a whole."""
    hashes = word_hashes(words(text))
    if len(hashes) == 0:
        return hashes
    return np.unique(windows(hashes, min(size, len(hashes))))
