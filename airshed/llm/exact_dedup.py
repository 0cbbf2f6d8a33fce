"""Exact duplicates by merging runs of text digests in a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import SPACES
from airshed.session import ensure_checkpoint_dir
from airshed.sources.tables import read_table

# Runs at the bottom of the tree, and how many a node merges. A text that a
# third of all rows share reaches a merging task at most RUNS times.
RUNS, FAN_IN = 64, 4


def one_space(text: str | Column) -> Column:
    """The text with each run of white space as one space; NULL as empty.

    A lone space, by far the most common run, is left alone and costs nothing.
    """
    longer = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20" + SPACES
    return F.coalesce(F.regexp_replace(text, longer, " "), F.lit(""))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row, the row that stays among those with an equal text.

    Texts are compared after replacing runs of white space by one space; NULL
    equals the empty text. Returns one row per row of ``docs``: the id,
    ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` and
    ``text_sha256``. Two texts are equal when their SHA-256 digests, lengths
    and 64-bit hashes all are; every merge compares all three.

    Rows that repeat a group's smallest id are all kept. A NULL id never
    stays while its group has another one. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = one_space(F.col(text_col).cast("string"))
    digests = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("bytes"), F.xxhash64("text").alias("check")).checkpoint()
    same = ["digest", "bytes", "check"]
    runs = (digests.withColumn("run", F.pmod(F.xxhash64("id"), F.lit(RUNS)))
            .groupBy("run", *same).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")))
    left = RUNS
    while left > 1:
        left = -(-left // FAN_IN)
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN)).groupBy("run", *same)
                .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return digests.join(runs.drop("run"), same).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def duplicate_documents(spark, root: str) -> DataFrame:
    """Which of each group of equal documents stays."""
    return exact_duplicates(read_table(spark, root, "documents"))
