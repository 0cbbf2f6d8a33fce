"""Mix sources to target weights by cutting a random order at a word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.llm.text import word_count
from airshed.session import ensure_checkpoint_dir
from airshed.sources.tables import read_table

# Documents in one slice of a source's random order; each slice is sorted by
# one task.
SLICE_ROWS = 20_000


def source_targets(weighted: DataFrame, percent: int, most: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``weighted`` has one row per source: (source, source_size, weight). The
    sources share ``percent`` of all words by weight. No target exceeds
    ``most`` times its source; what a source cannot take goes to the others by
    weight.
    """
    cap = F.col("source_size") * F.lit(most)
    w = weighted.withColumn("cap", cap).withColumn("full_at", cap / F.col("weight"))
    # Raise a common level until targets of min(cap, level * weight) use up
    # all words: sources fill up in the order of cap / weight.
    order = Window.orderBy("full_at", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    all_words = F.sum("source_size").over(everything) * F.lit(percent) / 100
    level = (all_words - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    w = w.withColumn("level", level)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return w.withColumn("level", level).select(
        "source", "source_size", F.least("cap", F.col("level") * F.col("weight")).cast("double").alias("target"))


def cycled_weights(sizes: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """Weights for sources in code-point order, NULL last, repeating ``cycle``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.array(*map(F.lit, cycle))[place % len(cycle)])


def mix_sources(docs: DataFrame, weights, percent: int = 150, most: int = 2, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """How many words a mix of weighted sources takes from each document.

    ``weights`` adds a ``weight`` to a table of (source, source_size). Documents
    are put in a random order within their source, the same on every run. The
    mix repeats a source as often as its target has whole epochs, then takes
    documents in that order up to the exact target; the last one is cut.

    Returns one row per row of ``docs``: the id, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``epochs`` (whole copies), ``cut`` (words of
    one further copy), ``taken`` (all words taken) and the columns ``keep``. A NULL source is a
    source of its own. A NULL or wordless text has size 0 and adds nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col(text_col).cast("string")
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), text).alias("key"), *keep).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(weights(sizes), percent, most)

    # Distributed prefix sums: total the slices of the random order, then sum
    # within each slice.
    slices = sized.count() // SLICE_ROWS + 1
    sized = sized.withColumn("slice", F.floor((F.col("key") / 2.0 ** 64 + 0.5) * slices))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
               .select(F.col("source").alias("of"), F.col("slice").alias("at"),
                       F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    within = (Window.partitionBy("source", "slice").orderBy("key", "id")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = (placed.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
              .withColumn("before", F.col("before") + F.col("offset")))
    targets = targets.withColumnRenamed("source", "of_target")
    mixed = placed.join(targets, F.col("source").eqNullSafe(F.col("of_target")))
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(F.try_divide(budget, "source_size")), F.lit(0))  # a source may have no words
    rest = budget - F.col("epochs") * F.col("source_size") - F.col("before")
    return (mixed.withColumn("epochs", epochs)
            .withColumn("cut", F.greatest(F.lit(0).cast("long"), F.least(rest, "size")))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "epochs", "cut",
                    (F.col("epochs") * F.col("size") + F.col("cut")).alias("taken"), *keep))


def first_words(text: str | Column, n: str | Column) -> Column:
    """The text up to the end of its n-th word, white space kept."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), 1, n), "")


def take_mix(docs: DataFrame, weights, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of a mix: each document as often as it is taken.

    ``options`` are those of ``mix_sources``. A source's last document is cut
    after the words that still fit. Rows must differ in id or text. Documents
    without words have nothing to give and leave.
    """
    text = F.col(text_col)
    marked = docs.withColumn("_text", F.xxhash64(text))
    taken = mix_sources(marked, weights, id_col=id_col, text_col=text_col, keep=("_text",), **options)
    taken = taken.where("taken > 0").select(
        F.col(id_col).alias("_id"), F.col("_text").alias("_of"), F.col("epochs").alias("_epochs"),
        F.col("cut").alias("_cut"), F.col("size").alias("_size"))
    joined = marked.join(taken, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_of")))
    whole = F.array_repeat(text, F.col("_epochs").cast("int"))
    last = F.when(F.col("_cut") == F.col("_size"), text).otherwise(first_words(text, F.col("_cut").cast("int")))
    copies = F.when(F.col("_cut") > 0, F.concat(whole, F.array(last))).otherwise(whole)
    return joined.withColumn("_copy", F.explode(copies)).select(
        *[F.col("_copy").alias(c) if c == text_col else F.col(c) for c in docs.columns])


def documents_mix(spark, root: str) -> DataFrame:
    """Words taken from each document when sources weigh 3, 1 and 2 in turn."""
    docs = read_table(spark, root, "documents")
    mixed = mix_sources(docs, lambda sizes: cycled_weights(sizes, (3, 1, 2)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs", "cut")
