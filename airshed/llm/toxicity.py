"""Toxicity scores from a learned lexicon of word stems.

Texts are folded first, so that look-alike letters and digits in place of
letters don't hide a word. One Aho-Corasick automaton then finds all stems and
exception phrases in a single pass over each text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.sources.tables import read_table

# Cyrillic and Greek letters that look like Latin ones, and common digits and
# signs in place of letters.
HOMOGLYPHS = dict(zip("авеікмнорстухјѕԁԛԝαβεικνορτυχ", "abeikmhopctyxjsdqwabeiknoptux"))
SUBSTITUTES = dict(zip("0134578@$!", "oieastbasi"))

# Harmless phrases that contain words of the lexicon.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "circus clown", "clown fish", "sore loser board game")

# Most labelled documents that the lexicon is learned from, and its most entries.
TRAINING_ROWS = 20_000
LEXICON_SIZE = 3_000


class _Folding(dict):
    """Maps every character once: to a letter, or to a space between words."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        char = HOMOGLYPHS.get(char, SUBSTITUTES.get(char, char))
        self[code] = found = char if char.isalnum() else " "
        return found


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Lower-case words of plain letters, between single or more spaces."""
    return f" {(text or '').translate(_FOLDING)} "


def stems(word: str) -> list[str]:
    """What the lexicon may hold of a folded word: beginnings and the whole."""
    return [f" {word[:n]}" for n in (4, 5, 6) if len(word) > n] + [f" {word} "]


class Features(NamedTuple):
    density: float
    total: float


@dataclass
class Lexicon:
    """Weighted stems, and a logistic curve from their density to a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)
    _automaton: ahocorasick.Automaton = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def features(self, text: str | None) -> Features:
        """Weight of all matches, as such and by length of the text."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                self._automaton.add_word(stem, (len(stem), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
            self._automaton.add_word("\0", (1, 0.0))  # an automaton needs a word
            self._automaton.make_automaton()
        folded = fold(text)
        found = [(end - size + 1, end, weight) for end, (size, weight) in self._automaton.iter(folded)]
        harmless = [(a, b) for a, b, weight in found if weight is None]
        total = sum(w for a, b, w in found if w is not None
                    and not any(x <= a and b <= y for x, y in harmless))
        return Features(100 * total / (len(folded.split()) + 20), math.log1p(max(total, 0.0)))

    def score(self, text: str | None) -> float:
        """Between 0 and 1; higher means more likely toxic."""
        a, b, c = self.curve
        x = self.features(text)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, a * x.density + b * x.total + c))))


def _count_stems(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        uses, texts = (Counter(), Counter()), (Counter(), Counter())
        for text, toxic in zip(frame["text"], frame["toxic"]):
            own = Counter(s for w in fold(text).split() for s in stems(w))
            uses[toxic].update(own)
            texts[toxic].update(own.keys())
        # Rows with toxic uses are the only ones that can enter the lexicon.
        yield pd.DataFrame(
            [(s, uses[1][s], uses[0][s], texts[1][s]) for s in uses[0].keys() | uses[1].keys()],
            columns=["stem", "toxic", "other", "texts"])


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, slightly regularised."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.01 * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return tuple(map(float, w))


def learn_lexicon(labelled: DataFrame, least_texts: int = 4, least_ratio: float = 4.0) -> Lexicon:
    """Learn from (text, toxic 0 or 1).

    A stem enters if it is ``least_ratio`` times as frequent in toxic texts as
    in others and occurs in ``least_texts`` toxic ones. Its weight is the
    logarithm of that ratio. At most LEXICON_SIZE stems, and two numbers for
    each labelled text, reach the driver, so callers bound the labelled rows.
    Without toxic texts the lexicon is empty and scores nothing as toxic.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    counts = (labelled.mapInPandas(_count_stems, "stem string, toxic long, other long, texts long")
              .groupBy("stem").agg(*[F.sum(c).alias(c) for c in ("toxic", "other", "texts")]))
    sides = labelled.agg(*[F.coalesce(F.sum(F.when(F.col("toxic") == k, F.length("text"))), F.lit(0)) + 1
                           for k in (1, 0)]).first()
    ratio = (F.col("toxic") / sides[0]) / ((F.col("other") + 0.5) / sides[1])
    chosen = (counts.withColumn("weight", F.log(ratio))
              .where((F.col("texts") >= least_texts) & (ratio >= least_ratio))
              .orderBy(F.desc(F.col("weight") * F.col("texts")), "stem").limit(LEXICON_SIZE))
    lexicon = Lexicon({r.stem: r.weight for r in chosen.collect()})

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [lexicon.features(t) for t in frame["text"]]
            yield pd.DataFrame(found, columns=Features._fields).assign(toxic=frame["toxic"].values)
    known = labelled.mapInPandas(measure, "density double, total double, toxic int").toPandas()
    if known["toxic"].nunique() < 2:
        lexicon.curve = (0.0, 0.0, -50.0)
    else:
        lexicon.curve = _fit_curve(known[list(Features._fields)].to_numpy(), known["toxic"].to_numpy())
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1. A NULL text scores as an empty one."""
    def run(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield pd.Series([lexicon.score(t) for t in texts], dtype="float64")
    return docs.withColumn("toxicity", F.pandas_udf(run, "double")(F.col(text_col).cast("string")))


def document_toxicity(spark, root: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labels.

    Documents whose id has a CRC-32 of 2 modulo 4 are held out. Of the others'
    labels, the TRAINING_ROWS with the smallest hashes of their ids are used.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = (read_table(spark, root, "labels").where(~held_out & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    # TRAINING_ROWS bounds the broadcast side.
    lexicon = learn_lexicon(docs.join(F.broadcast(labels), "doc_id"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))
