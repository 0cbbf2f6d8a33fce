"""Word shingles of texts as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from airshed.llm.text import mixed

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of a UTF-8 text."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, in text order.

    Fewer words make one shingle, the whole sequence; no words make none.
    Two different shingles share a hash with a chance of 2^-64.
    """
    span = min(width, len(words))
    if not span:
        return words
    n = len(words) - span + 1
    out = np.full(n, np.uint64(span))  # so that "a b" differs from "a b c"
    for i in range(span):
        out = out * _STEP + words[i:i + n]
    return mixed(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted; faster than np.unique on short arrays."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """The distinct shingles of a UTF-8 text with A-Z lower-cased, sorted."""
    return distinct(shingles(word_hashes(text.lower()), width))


def set_number(shingle_set: np.ndarray) -> int:
    """A signed 64-bit number that names a shingle set; equal sets have equal numbers."""
    number = xxh3_64_intdigest(shingle_set.tobytes())
    return number - (number >> 63 << 64)


def set_identity(shingle_set: np.ndarray) -> bytes:
    """16 bytes that name a shingle set; equal sets have equal names."""
    return xxh3_128_digest(shingle_set.tobytes())
