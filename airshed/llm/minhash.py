"""Near duplicates by circulant MinHash.

MinHash usually needs a permutation for each coordinate of a signature. Here two
do: the first scatters the shingles of a text over a ring, the second ranks the
places of the ring, and each coordinate is the least rank found when the ring is
turned one place further (Li and Li, "C-MinHash", 2021). All coordinates of a
shingle are then neighbours in one table, read at a stroke.

Texts that agree in all coordinates of a band are compared on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.shingles import set_number, shingle_set
from airshed.llm.similar_classes import classes_by_row, written
from airshed.llm.text import mixed, utf8_values
from airshed.session import ensure_checkpoint_dir
from airshed.sources.tables import read_table

# Two texts with a similarity of 0.8 share no band with a chance of
# (1 - 0.8 ** ROWS) ** BANDS, one in two million.
BANDS, ROWS = 36, 5
# Places on the ring, as a power of two.
RING_BITS = 22


@cache
def _turned_ranks() -> np.ndarray:
    """For each place of the ring, the ranks it takes as the ring turns."""
    size = np.uint64(1 << RING_BITS)
    rank = np.arange(size, dtype=np.uint64)
    for odd in (0x2C1B3C6D, 0x297A2D39, 0x1B56C4E9):  # each line maps the ring onto itself
        rank ^= rank >> np.uint64(RING_BITS // 2)
        rank = rank * np.uint64(odd) % size
    ring = (rank ^ (rank >> np.uint64(RING_BITS // 2))).astype(np.uint32)
    turns = BANDS * ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[:turns - 1]]), turns)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least rank of a set's shingles at each turn of the ring."""
    places = (mixed(shingles) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    ranks, least = _turned_ranks(), None
    for i in range(0, len(places), 4096):  # long texts in bounded steps
        part = ranks[places[i:i + 4096]].min(axis=0)
        least = part if least is None else np.minimum(least, part)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One hash for each band of a signature; different bands never share one on purpose."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + row)
    return key.view(np.int64)


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in utf8_values(batch.column("text"))]
            names = [set_number(s) if len(s) else None for s in sets]
            keys = [band_keys(signature(s)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("ref"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(names, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "ref", "n", "node", "keys"])
    return run


def minhash_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of texts connected by links of at least ``percent`` similarity.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its
    set of distinct ``width``-word shingles), ``component_id`` (smallest id of its
    class) and ``kept`` (it has that id). Every link is confirmed on whole sets.
    Signatures are made for similarities of 80 percent or more: below that, more
    links go unseen.

    Equal sets always share a class. A NULL or wordless text has no shingles
    and links to nothing: its class is its own id. Rows that share an id are
    told apart by their texts. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.withColumn("ref", F.xxhash64("id", "text"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = written(texts.select("id", "ref", "text").mapInArrow(
        _sign(width), f"id {id_type}, ref long, n long, node long, keys array<long>"))
    listed = rows.where("n > 0").groupBy("node").agg(F.first("keys").alias("keys"))
    return (classes_by_row(rows, texts, written(listed), width, percent).toDF(id_col, "n_shingles", "component_id")
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def two_word_near_duplicates(spark, root: str) -> DataFrame:
    """Which document stays of those that share 80% of their two-word shingles."""
    return minhash_classes(read_table(spark, root, "documents"), width=2, percent=80)
