"""What each document filter removes, whatever order the filters run in.

Filters overlap, so how much one removes depends on those before it. Every
document fails a set of filters, its mask. Masks and counts are all that the
audit needs: with five filters a part of the corpus has at most 32 masks, and each
of them is folded across all orders of the filters at once.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.text import SPACES
from airshed.sources.tables import read_table

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The usual filters by letter: when a text with these words fails each."""
    n = F.size(words)
    return {
        "A": n < 200,  # too short
        "B": 100 * F.size(F.array_distinct(words)) < 50 * n,  # too repetitive
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),  # too many capitals
        "D": text.rlike("[#$%&*|]"),  # symbols of markup and code
    }


def _failure_masks(docs: DataFrame, labels: DataFrame, failures, id_col: str, text_col: str,
                   part_col: str) -> DataFrame:
    """Each document's part, labels, text digest and failed filters as bits."""
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    fails = failures(F.col("text"), F.col("words")).values()
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    marked = texts.select("id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("text_id"))
    labelled = labels.groupBy(F.col(id_col).alias("id")).agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name)
          for c, name in (("quality", "good"), ("toxic", "toxic"))])
    return marked.join(labelled, "id", "left").na.fill(0, ["good", "toxic"])


def _mask_cells(marked: DataFrame, repeat_bit: int) -> DataFrame:
    """Documents per part and mask, once repeated texts have their bit set.

    Of equal texts, those with the smallest id are no repeats; all others are. Equal
    texts share all other bits, so the documents of a text can be counted before
    it is known which comes first, and a common text never gathers in one task.
    """
    measures = ["n", "good", "toxic"]
    sums = [F.sum(m).alias(m) for m in measures]
    by_id = marked.withColumn("n", F.lit(1)).groupBy("text_id", "mask", "id", "part").agg(*sums)
    place = [F.col("id").isNull().alias("unnamed"), F.col("id")]
    by_part = by_id.groupBy("text_id", "mask", "part").agg(
        *sums, F.min(F.struct(*place, *measures)).alias("first"))
    smallest = F.min(F.struct("first.unnamed", "first.id")).over(Window.partitionBy("text_id"))
    own = F.struct("first.unnamed", "first.id") == F.col("smallest")
    firsts = [F.when(own, F.col(f"first.{m}")).otherwise(0).alias(m) for m in measures]
    split = by_part.withColumn("smallest", smallest).select("part", "mask", *measures, F.struct(*firsts).alias("new"))
    both = F.array(
        F.struct("mask", *[F.col(f"new.{m}").alias(m) for m in measures]),
        F.struct(F.col("mask").bitwiseOR(F.lit(repeat_bit)).alias("mask"),
                 *[(F.col(m) - F.col(f"new.{m}")).alias(m) for m in measures]))
    return split.select("part", F.inline(both)).groupBy("part", "mask").agg(*sums).where("n > 0")


def _steps(orders: Column) -> Column:
    """For one mask cell, what happens to its documents at each step of each order."""
    mask, n = F.col("mask"), F.col("n")

    def step(order: Column, bit: Column, i: Column) -> Column:
        alive = F.aggregate(F.slice(order, 1, i), F.lit(True), lambda so_far, b: so_far & (mask.bitwiseAND(b) == 0))
        fails = mask.bitwiseAND(bit) != 0
        def count(condition: Column, of: Column, name: str) -> Column:
            return F.when(condition, of).otherwise(0).alias(name)
        return F.struct(count(alive & ~fails, n, "kept"), count(alive & fails, n, "removed"),
                        count(~alive & fails, n, "redundant"), count(mask == bit, n, "unique_fails"),
                        count(alive & fails, F.col("good"), "good_lost"),
                        count(alive & fails, F.col("toxic"), "toxic_lost"))
    return F.flatten(F.transform(orders, lambda order: F.transform(order, lambda bit, i: step(order, bit, i))))


def audit_filters(docs: DataFrame, labels: DataFrame, failures=text_failures, repeats: str = "E",
                  id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What every filter removes at every place of every order of the filters.

    ``failures`` gives the failure conditions by filter name, from a text and its
    words; ``repeats`` names one more filter, which fails texts that a smaller id holds
    already, anywhere in the table. ``labels`` has ``quality`` and ``toxic`` by id.

    Returns a row per part, ``filter_order`` (names in order) and ``step`` (from
    1), with documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (its filter fails them, but they had gone), ``unique_fails`` (only its filter
    fails them), ``good_lost`` and ``toxic_lost`` (removed and so labelled), and
    ``shapley`` (removed by its filter, summed over all orders).

    A NULL text counts as empty and a NULL part as ''. Rows that share text and
    smallest id are no repeats of each other; a NULL id comes after all others. An id
    with several labels has a label if any row says so. No documents, no rows.
    """
    names = [*failures(F.lit(""), F.array(F.lit(""))), repeats]
    bits = {name: 1 << i for i, name in enumerate(names)}
    orders = list(permutations(sorted(names)))
    cells = _mask_cells(_failure_masks(docs, labels, failures, id_col, text_col, part_col), bits[repeats])

    folded = cells.select("part", F.posexplode(_steps(F.lit([[bits[f] for f in order] for order in orders]))))
    merged = folded.groupBy("part", "pos").agg(*[F.sum(f"col.{c}").alias(c) for c in COUNTS])
    order = F.floor(F.col("pos") / len(names)).cast("int")
    step = F.col("pos") % len(names)
    placed = merged.select(
        "part", F.lit(["".join(o) for o in orders])[order].alias("filter_order"), (step + 1).cast("int").alias("step"),
        F.lit([f for o in orders for f in o])[F.col("pos")].alias("filter"), *COUNTS)
    everywhere = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return placed.withColumn("shapley", everywhere).select("part", "filter_order", "step", *COUNTS, "shapley")


def document_filter_audit(spark, root: str) -> DataFrame:
    """How five text filters interact on the documents of each source."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
