"""Near duplicates by an exact Jaccard join of word-shingle sets.

The join finds every pair of texts whose shingle sets overlap by at least
``percent`` of their union, and returns the classes those links form.

1. One pass names each text's shingle set, so that equal sets count once from
   then on. Another counts all words in a fixed number of hash buckets.
2. Shingles are ordered from rare to common by their rarest word, which bounds
   how many texts can hold them. Two similar sets must share one
   of their first few shingles in that order, and two of their first few plus
   one. Small (light) sets enumerate their two-element subsets of those; large
   (heavy) ones enter the inverted lists of single shingles. The size at which
   one takes over from the other is the one with the least total cost.
3. All lists with the same smallest member are scanned together, so a text
   travels once for each such group and not once for each shared shingle, and
   only if another one in the group has a size that a link allows.
   Groups are cut into pairs of blocks of bounded size. The scan compares
   whole sets and reports only links that connect classes not yet connected,
   never all pairs of a group.
4. The links' connected components are the classes.

The order of shingles and the boundary decide how much work there is, never
which links are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.shingles import distinct, set_identity, shingle_set, shingles, word_hashes
from airshed.llm.similar_classes import BLOCK_SHINGLES, comparable, connecting_links
from airshed.llm.text import mixed, utf8_values
from airshed.operators.graph import connected_components
from airshed.session import ensure_checkpoint_dir
from airshed.sources.tables import read_table

# Counters for word frequency; they only steer the order of shingles.
BUCKETS = 1 << 20
# Work for one entry of a single-shingle list, in entries of subset lists:
# lists of single shingles hold more texts that turn out not to be similar.
LIST_COST = 4

_SUBSET = np.uint64(0x632BE59BD9B4E019)


def overlap_needed(size: int, percent: int) -> int:
    """Shingles that a set must share with any set it links to."""
    return -(-size * percent // 100)


def linkable(size: int, percent: int) -> bool:
    """Whether a set of this size can link to a different set at all."""
    return 100 * size >= percent * (size + 1)


class Lists:
    """Which lists a set enters: its subsets' up to ``boundary``, else its shingles'."""

    def __init__(self, percent: int, boundary: int):
        self.percent, self.boundary = percent, boundary

    def light(self, size: int) -> bool:
        return size <= self.boundary and overlap_needed(size, self.percent) >= 2

    def single(self, size: int) -> bool:
        """Light sets also enter single lists when a partner may be heavy."""
        partners = overlap_needed(size, self.percent), size * 100 // self.percent
        return not (self.light(size) and all(map(self.light, partners)))

    def cost(self, size: int) -> int:
        first = size - overlap_needed(size, self.percent) + 1
        subsets = (first + 1) * first // 2 if self.light(size) else 0
        return subsets + first * LIST_COST * self.single(size)

    def keys(self, ordered: np.ndarray) -> np.ndarray:
        """List keys of a set whose shingles are ordered from rare to common."""
        size = len(ordered)
        first = size - overlap_needed(size, self.percent) + 1
        found = [ordered[:first]] if self.single(size) else []
        if self.light(size):
            a, b = np.triu_indices(min(first + 1, size), 1)
            found.append(mixed(ordered[a] * _SUBSET + ordered[b]))
        return np.concatenate(found)


def cheapest_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest light size for which the sets, counted by size, cost least."""
    top = largest_light_size(percent)
    def total(boundary: int) -> int:
        lists = Lists(percent, boundary)
        return sum(n * lists.cost(size) for size, n in sizes.items())
    return min(range(top + 1), key=lambda b: (total(b), b))


def largest_light_size(percent: int) -> int:
    """Beyond this size, subsets cost more than lists whatever the data."""
    size = 1
    while size - overlap_needed(size, percent) + 2 <= 2 * LIST_COST:
        size += 1
    return size


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        words = [word_hashes(text.lower()) for text in utf8_values(batch.column("text"))]
        if words:
            counts += np.bincount((np.concatenate(words) % BUCKETS).astype(np.int64), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found])],
                                     names=["bucket", "count"])


def word_levels(texts: DataFrame) -> np.ndarray:
    """How common each bucket's words are, in quarter powers of two.

    At most BUCKETS rows reach the driver, however large the table is.
    """
    level = F.least(4 * F.log2(F.sum("count")), F.lit(127)).cast("tinyint")
    counted = (texts.select("text").mapInArrow(_count_words, "bucket int, count bigint")
               .groupBy("bucket").agg(level.alias("level")).toArrow())
    levels = np.zeros(BUCKETS, np.uint8)
    levels[counted["bucket"].to_numpy()] = counted["level"].to_numpy()
    return levels


def rare_first(words: np.ndarray, width: int, levels: np.ndarray) -> np.ndarray:
    """A text's distinct shingles, ordered by their rarest word, then by hash."""
    found = shingles(words, width)
    rarest = np.full(len(found), np.uint64(255))
    level = levels[words % BUCKETS].astype(np.uint64)
    for i in range(len(words) - len(found) + 1):
        rarest = np.minimum(rarest, level[i:i + len(found)])
    return distinct((rarest << np.uint64(56)) | (found >> np.uint64(8)))


def _name_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in utf8_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_identity(s) if len(s) else None for s in sets], pa.binary())],
                names=["id", "n", "node"])
    return run


def _enter_lists(width: int, lists: Lists, levels):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, members = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text in utf8_values(batch.column("text")):
                words = word_hashes(text.lower())
                s = distinct(shingles(words, width))
                member = int.from_bytes(set_identity(s)[:8], "big", signed=True)
                # A copy of a set that this task has listed adds nothing.
                if member in seen or not linkable(len(s), lists.percent):
                    continue
                seen.add(member)
                keys.append(lists.keys(rare_first(words, width, levels.value)))
                members.append(np.full(len(keys[-1]), member))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(members))],
                names=["key", "member"])
    return run


def _scan(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        sets = {}
        for text in utf8_values(table.column("text").combine_chunks()):
            s = shingle_set(text, width)
            if len(s):
                sets.setdefault(set_identity(s), s)
        nodes = list(sets)
        links = connecting_links(list(sets.values()), percent) if len(nodes) > 1 else []
        return pa.table({"src": pa.array([nodes[i] for i, _ in links], pa.binary()),
                         "dst": pa.array([nodes[j] for _, j in links], pa.binary())})
    return run


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of texts connected by links of at least ``percent`` similarity.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its
    set of distinct ``width``-word shingles) and ``component_id`` (smallest id
    of its class). Other columns of ``docs`` are not read.

    Equal sets always share a class. A NULL or wordless text has no shingles
    and links to nothing: its class is its own id. Rows that share an id are
    told apart by their texts. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    rows = texts.mapInArrow(_name_sets(width), f"id {id_type}, n bigint, node binary").checkpoint()
    sizes = {r.n: r["count"] for r in rows.where(F.col("n").between(1, largest_light_size(percent)))
             .groupBy("n").count().collect()}
    lists = Lists(percent, cheapest_boundary(sizes, percent))
    levels = spark.sparkContext.broadcast(word_levels(texts))
    listed = texts.select("text").mapInArrow(
        _enter_lists(width, lists, levels), "key bigint, member bigint")
    first = F.first("member").over(Window.partitionBy("key").orderBy("member"))
    joined = (listed.withColumn("leader", first).where("member != leader")
              .select("leader", "member").distinct().checkpoint())
    members = joined.union(joined.select("leader", "leader").distinct())

    # One document stands for all copies of a set.
    stands = (rows.where("n > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"))
              .withColumn("member", F.conv(F.hex(F.substring("node", 1, 8)), 16, -10).cast("bigint")))
    placed = comparable(members.join(stands, "member"), percent)
    blocks = placed.groupBy("leader").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("member"), "blocks").cast("int")
    work = (placed.join(blocks, "leader").withColumn("own", own)
            .select("id", "leader", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select(F.col("id").alias("of"), "leader", F.least("own", "other").alias("lo"),
                    F.greatest("own", "other").alias("hi")))
    links = (texts.join(work, F.col("id").eqNullSafe(F.col("of")))
             .groupBy("leader", "lo", "hi").applyInArrow(_scan(width, percent), "src binary, dst binary"))

    classes = connected_components(rows.where("n > 0").select("node"), links)
    named = rows.where("n > 0").join(classes, "node")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return (named.join(smallest, "component").select("id", "n", "component_id")
            .union(rows.where("n = 0").select("id", "n", "id"))
            .toDF(id_col, "n_shingles", "component_id"))


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without near duplicates: of each class the smallest id stays.

    ``options`` are those of ``near_duplicate_classes``. Of rows that repeat
    both id and text, one stays.
    """
    classes = near_duplicate_classes(docs, id_col, text_col, **options)
    stay = classes.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("_id")).distinct()
    kept = docs.join(stay, F.col(id_col).eqNullSafe(F.col("_id")), "left_semi")
    return (kept.withColumn("_text", F.xxhash64(text_col)).dropDuplicates([id_col, "_text"]).drop("_text"))


def four_word_near_duplicates(spark, root: str) -> DataFrame:
    """Classes of documents that share 85% of their four-word shingles."""
    return near_duplicate_classes(read_table(spark, root, "documents"), width=4, percent=85)
