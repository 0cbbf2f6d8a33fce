"""A Merkle tree over a table: one digest for all rows, and a short proof for each.

Whoever holds the root can check any row without the rest of the table. Rows
are numbered within their group by a distributed sort, and each level of the tree
hashes runs of consecutive nodes. Windows over a run hold its nodes at fixed
lags and leads, so a node sees its siblings without a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.session import fresh_folder

# Nodes that one parent covers.
RUN = 16


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of a row: each value with its length in UTF-8 bytes, NULL as '-'.

    Lengths keep rows apart whose texts only differ in where a column ends.
    """
    def value(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(value, columns)), 256)


def _written(table: DataFrame) -> DataFrame:
    folder = fresh_folder(table.sparkSession, "manifest")
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their place ``pos`` in their ``key``'s order and the key's ``size``.

    Ranges of the sorted table are numbered on their own; only their row counts
    are summed up, so a key with most of the rows still spreads over all tasks.
    """
    placed = _written(rows.repartitionByRange("key", *order).sortWithinPartitions("key", *order)
                      .withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("range", F.shiftright("at", 33))
    whole = Window.partitionBy("key")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("key", "range").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "key", "range", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("origin"),
        F.sum("n").over(whole).alias("size"))
    return placed.join(ranges, ["key", "range"]).withColumn("pos", F.col("at") - F.col("origin")).drop(
        "at", "range", "origin")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with ``run`` and the digests ``before`` and ``after`` them in it."""
    nodes = nodes.withColumn("run", F.floor(F.col("pos") / RUN)).withColumn("slot", F.col("pos") % RUN)
    run = Window.partitionBy("key", "run").orderBy("pos")
    left = F.least(F.lit(RUN), F.col("size") - F.col("run") * RUN)  # nodes in this run
    lags = [F.when(F.col("slot") >= k, F.lag("digest", k).over(run)) for k in range(RUN - 1, 0, -1)]
    leads = [F.when(F.col("slot") + k < left, F.lead("digest", k).over(run)) for k in range(1, RUN)]
    return nodes.withColumn("before", F.concat_ws("", *lags)).withColumn("after", F.concat_ws("", *leads))


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: each run's first child hashes the run. A lone node stays as it is."""
    hashed = F.when(F.col("size") > 1, F.sha2(F.concat("digest", "after"), 256)).otherwise(F.col("digest"))
    return _with_siblings(nodes).where("slot = 0").select(
        "key", F.col("run").alias("pos"), F.ceil(F.col("size") / RUN).alias("size"), hashed.alias("digest"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels from the leaves up to one node per key."""
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(_written(_parents(levels[-1])))
    return levels


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaves with the ``path`` of siblings up to what ``tops`` says of their key.

    ``tops`` has a row per key with ``path`` and any other columns to pass down.
    """
    above = levels[-1].drop("size", "digest").join(tops, "key")
    for nodes in reversed(levels[:-1]):
        own = F.when(F.col("size") > 1, F.array(F.struct("before", "after"))).otherwise(F.array())
        above = (_with_siblings(nodes).join(above.withColumnRenamed("pos", "run"), ["key", "run"])
                 .withColumn("path", F.concat(own, "path")).drop("run", "slot", "before", "after", "size", "digest"))
    return above


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]), 256))


def manifest(rows: DataFrame, columns: list[str], received: Mapping[str, str] | None = None,
             id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Leaf, proof and root of every row, and whether its received copy agrees.

    Each group has its own tree over its rows by id, whose top is ``subroot``; a tree
    over the subroots by group (NULL first, then by UTF-8 bytes) gives ``root``. In
    both, ``RUN`` consecutive nodes at a time become their hash until one is left.
    ``received`` maps columns to those that hold the value as a copy of the table
    has it; without it, rows are checked against themselves.

    Returns a row per row: the id, ``leaf``, ``subroot``, ``root``, ``path`` (the
    siblings ``before`` and ``after`` each node on the way up), ``folded_root``
    (from the received row and the path) and ``verified`` (it equals the root).

    Any column may be NULL. Rows that share an id are ordered by their digest;
    equal rows have equal leaves but proofs of their own. No rows, no result.
    """
    received = dict(received or {})
    group = F.coalesce(F.concat(F.lit("."), F.col(group_col).cast("string")), F.lit(""))  # '' sorts first
    leaves = _written(rows.select(
        group.alias("key"), F.col(id_col).alias("id"), row_digest(columns).alias("digest"),
        row_digest([received.get(c, c) for c in columns]).alias("received")))
    levels = _levels(_numbered(leaves, "id", "digest").withColumn("leaf", F.col("digest")))

    groups = levels[-1].select(F.lit("").alias("key"), F.col("key").alias("group"), "digest").withColumn(
        "subroot", F.col("digest"))
    upper = _levels(_numbered(groups, "group"))
    root = upper[-1].select("key", F.col("digest").alias("root"),
                            F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    tops = _written(_proven(upper, root).select(F.col("group").alias("key"), "subroot", "root", "path"))
    proven = _proven(levels, tops)
    return proven.withColumn("folded_root", folded("received", "path")).select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", "path", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def proof_digest(path: str | Column) -> Column:
    """SHA-256 of all siblings on a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["before"], at["after"])), ""), 256)
