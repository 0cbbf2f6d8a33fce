"""What the text operators mean by a word, and helpers they share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space is the ASCII kind alone, so no-break spaces stay inside words.
# Python's bytes.split() divides at the same six bytes.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words in a text column as a long; NULL counts as no text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8_values(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8, NULL as empty."""
    return [v or b"" for v in column.cast(pa.large_binary()).to_pylist()]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits (murmur3's finalizer)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))
