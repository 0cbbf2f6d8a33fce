"""Classes of texts with similar shingle sets, found among those that share a list.

A join of sets first deals them to lists so that any two similar sets meet in one.
This module does the rest: it compares whole sets and connects similar ones.
Comparing all pairs of every list would send each text to many tasks, so it goes
in two steps:

1. Each set is compared with the smallest set it meets, together with all others
   that have the same smallest one. That connects most near copies.
2. Lists whose sets are by then in one class, or were all compared at once, are
   settled. Only the texts of the other lists travel again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.shingles import shingle_set
from airshed.llm.text import utf8_values
from airshed.operators.graph import connected_components
from airshed.session import fresh_folder

# Shingles in one block of a compared group; a task holds two blocks.
BLOCK_SHINGLES = 400_000


def connecting_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets into classes, at most one per merge."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    marked = np.zeros(codes.max() + 1, np.int32)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        apart = group != group[i]
        apart[:i] = False
        if not apart.any():
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        overlap = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        similar = apart & (100 * overlap >= percent * (sizes + sizes[i] - overlap))
        for j in np.flatnonzero(similar):
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _compare(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        sets = {}
        for node, text in zip(nodes, utf8_values(table.column("text").combine_chunks())):
            if node not in sets:
                sets[node] = shingle_set(text, width)
        nodes = list(sets)
        links = connecting_links(list(sets.values()), percent) if len(nodes) > 1 else []
        return pa.table({"src": pa.array([nodes[i] for i, _ in links], pa.int64()),
                         "dst": pa.array([nodes[j] for _, j in links], pa.int64())})
    return run


def written(table: DataFrame) -> DataFrame:
    """The table read back from the shared folder: it is computed once, and Spark knows its size."""
    folder = fresh_folder(table.sparkSession, "similar_sets")
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def linked_classes(texts: DataFrame, sets: DataFrame, listed: DataFrame, width: int, percent: int) -> DataFrame:
    """The classes of similar sets: (node, component).

    ``texts`` has (ref, text), ``sets`` a row per distinct set: (node, ref of a text
    that has it, n shingles), and ``listed`` the lists that each enters: (node, keys).
    A node may be listed twice. Sets that share no list are never compared.
    """
    entries = listed.select("node", F.explode("keys").alias("key"))
    leaders = (entries.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("top"))
               .where("leader < top").drop("top"))
    nearest = (entries.join(leaders, "key").where("leader < node")
               .groupBy("node").agg(F.min("leader").alias("leader")))
    nearest = written(nearest.join(sets, "node"))
    blocks = written(_blocks(nearest))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    stars = nearest.join(blocks, "leader").select("node", "ref", "leader", own.alias("lo"))
    centres = blocks.join(sets.withColumnRenamed("node", "leader"), "leader").select(
        F.col("leader").alias("node"), "ref", "leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("lo"))
    first = written(_links(texts, stars.union(centres).withColumn("hi", F.col("lo")), width, percent))
    classes = written(connected_components(sets.select("node"), first))

    # What is left: lists with several classes whose sets were not all compared at once.
    placed = listed.join(classes, "node").select("node", "component", F.explode("keys").alias("key"))
    several = (placed.groupBy("key").agg(F.min("node").alias("leader"), F.min("component").alias("low"),
                                         F.max("component").alias("high"))
               .where("low < high").select("key", "leader"))
    once = blocks.where("blocks = 1").select("leader", F.lit(True).alias("whole"))
    compared = nearest.join(once, "leader").select("node", F.col("leader").alias("met"))
    members = entries.join(several, "key").join(compared, "node", "left")
    together = F.every((F.col("node") == F.col("leader")) | F.coalesce(F.col("met") == F.col("leader"), F.lit(False)))
    unsettled = written(members.groupBy("key").agg(together.alias("together")).where("not together").select("key"))
    rest = entries.join(several, "key").join(unsettled, "key", "left_semi").select("leader", "node").distinct()
    rest = written(comparable(rest.join(sets, "node"), percent))
    blocks = _blocks(rest)
    work = rest.join(blocks, "leader").select(
        "node", "ref", "leader", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    second = _links(texts, work.select("node", "ref", "leader", F.least("own", "other").alias("lo"),
                                       F.greatest("own", "other").alias("hi")), width, percent)
    return connected_components(sets.select("node"), first.union(second))


def classes_by_row(rows: DataFrame, texts: DataFrame, listed: DataFrame, width: int, percent: int) -> DataFrame:
    """For each row its set's size and the smallest id of its class: (id, n, component_id).

    ``rows`` has (id, ref, n, node), where equal sets share a node, and NULL stands
    for a text without words, a class of its own. The rest is as in ``linked_classes``.
    """
    wordy = rows.where("n > 0")
    sets = written(wordy.groupBy("node").agg(
        F.min("ref").alias("ref"), F.first("n").alias("n"), F.min("id").alias("id")))
    classes = linked_classes(texts.select("ref", "text"), sets.drop("id"), listed, width, percent)
    named = classes.join(sets.select("node", "id"), "node")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_node = named.join(smallest, "component").select("node", "component_id")
    return (wordy.join(of_node, "node").select("id", "n", "component_id")
            .union(rows.where("n = 0").select("id", "n", "id")))


def comparable(members: DataFrame, percent: int) -> DataFrame:
    """The sets of each leader's group that have another one of a linkable size ``n`` there."""
    by_size = Window.partitionBy("leader").orderBy("n")
    smaller = 100 * F.lag("n").over(by_size) >= percent * F.col("n")
    larger = 100 * F.col("n") >= percent * F.lead("n").over(by_size)
    return members.withColumn("_near", F.coalesce(smaller, F.lit(False)) | F.coalesce(larger, F.lit(False))).where(
        "_near").drop("_near")


def _blocks(members: DataFrame) -> DataFrame:
    """In how many blocks of bounded size the sets of each leader go."""
    return members.groupBy("leader").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))


def _links(texts: DataFrame, work: DataFrame, width: int, percent: int) -> DataFrame:
    """Connecting links within each (leader, lo, hi) group of ``work``."""
    return (texts.join(work, "ref").groupBy("leader", "lo", "hi")
            .applyInArrow(_compare(width, percent), "src long, dst long"))
