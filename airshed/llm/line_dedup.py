"""Remove multi-line passages that repeat across a corpus.

Fixed-size blocks of lines would miss a passage that starts at another line
in each document. Here the content sets the boundaries: a rolling hash covers
each line and the next, and a chunk is a longest run of lines whose rolling
hashes all occur elsewhere too. It starts and ends where the passage does,
wherever that lies in a document.

Only whole chunks are compared and removed. Whatever goes from one document
therefore stays in another in one piece, with all shorter passages inside it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.llm.text import word_count
from airshed.session import fresh_folder
from airshed.sources.tables import read_table


def _pairs(text: Column) -> Column:
    """(line number, rolling hash) of each line and the next."""
    hashes = F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line))
    return F.transform(
        F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
        lambda after, i: F.struct(i.alias("line"), F.xxhash64(F.element_at(hashes, i + 1), after).alias("pair")))


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is read."""
    return F.transform(F.array(value), use)[0]


def _chunks(text: Column, repeats: Column, least_words: int) -> Column:
    """The chunks of a text that have enough words: first line, line after the last, text.

    ``repeats`` has the sorted numbers of lines that repeat with their next. The
    work grows with the length of the text, however many lines repeat.
    """
    starts = F.filter(repeats, lambda r, i: (i == 0) | (F.get(repeats, i - 1) < r - 1))
    ends = F.filter(repeats, lambda r, i: F.coalesce(F.get(repeats, i + 1) > r + 1, F.lit(True)))
    runs = F.zip_with(starts, ends, lambda r, last: F.struct(r.alias("start"), (last + 2).alias("stop")))
    found = _given(F.split(text, "\n"), lambda lines: F.transform(runs, lambda run: F.struct(
        run["start"].alias("start"), run["stop"].alias("stop"),
        F.array_join(F.slice(lines, run["start"] + 1, run["stop"] - run["start"]), "\n").alias("chunk"))))
    return F.filter(found, lambda c: word_count(c["chunk"]) >= least_words)


def _without(text: Column, gone: Column) -> Column:
    """The text without the sorted runs of lines ``gone``."""
    def between(lines: Column, i: Column) -> Column:
        start = F.coalesce(F.get(gone, i - 1)["stop"], F.lit(0))
        return F.slice(lines, start + 1, F.coalesce(F.get(gone, i)["start"], F.size(lines)) - start)
    return _given(F.split(text, "\n"), lambda lines: F.array_join(F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(gone)), lambda i: between(lines, i))), "\n"))


def _written(table: DataFrame) -> DataFrame:
    """The table read back from the shared folder, so that Spark knows its size."""
    folder = fresh_folder(table.sparkSession, "repeated_lines")
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least_words: int = 30) -> DataFrame:
    """``docs`` with each repeated multi-line passage left in one place only.

    A passage is a longest run of two or more lines that each occur elsewhere in
    the corpus together with the next line. Where a whole passage of ``least_words``
    words or more occurs again, it stays where the id, then the line number, is
    smallest, and goes elsewhere. Passages are compared byte by byte before
    anything is removed; where two different ones share a hash, both stay. A
    passage that overlaps with others but equals none stays.

    All columns and rows of ``docs`` come back, with ``removed_lines`` (long)
    added; a given column of that name is replaced. A NULL or one-line text never
    changes. Rows that share both id and text count as one document and change alike.
    """
    text = F.col(text_col)
    named = docs.drop("removed_lines").withColumn("_row", F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")))
    pairs = named.select("_row", F.explode(_pairs(text)).alias("at")).select("_row", "at.*")
    repeated = _written(pairs.groupBy("pair").count().where("count > 1").select("pair"))
    lines = pairs.join(repeated, "pair").groupBy("_row").agg(F.array_sort(F.collect_set("line")).alias("repeats"))

    chunks = (named.select("_row", text.alias("text")).join(lines, "_row")
              .select("_row", F.inline(_chunks(F.col("text"), F.col("repeats"), least_words)))
              .withColumn("hash", F.xxhash64("chunk")))
    chunks = _written(chunks)
    place = F.struct("_row", "start")
    copied = (chunks.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                         F.min("chunk").alias("low"), F.max("chunk").alias("high"))
              .where("first != last and low = high").select("hash", "first"))
    gone = (chunks.select("_row", "start", "stop", "hash").join(copied, "hash").where(place != F.col("first"))
            .groupBy("_row").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("_gone")))
    joined = named.join(gone, "_row", "left")
    kept = F.when(F.col("_gone").isNull(), text).otherwise(_without(text, F.col("_gone")))
    removed = F.aggregate("_gone", F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"])
    return joined.select(*[kept.alias(c) if c == text_col else F.col(c) for c in named.columns if c != "_row"],
                         F.coalesce(removed, F.lit(0)).alias("removed_lines"))


def documents_without_repeats(spark, root: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return drop_repeated_passages(read_table(spark, root, "documents"))
