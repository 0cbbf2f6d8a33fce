"""Quality rules: text statistics, and lines labelled as content or boilerplate.

A linear-chain conditional random field reads a text's lines in order. Its
weights say how much each feature of a line speaks for content, and how likely
a line is to be of the same kind as the one before. Viterbi decoding finds the
likeliest labels of all lines together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.shingles import shingles, word_hashes
from airshed.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

# Most labelled documents to train on, and the most lines one of them may have.
TRAINING_ROWS = 4_000
TRAINING_LINES = 100

# A text fails with fewer words than this, or with more than this percentage
# of its words in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 50


class Statistics(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def failed(self) -> bool:
        return self.n_words < LEAST_WORDS or 100 * self.n_repeat_words > MOST_REPEATED * self.n_words


def statistics(text: str) -> Statistics:
    """Counts over a whole text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words inside three-word windows that occur twice or
    more.
    """
    words = word_hashes(text.encode())
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeated = np.zeros(len(words), bool)
    if len(words) > 3:
        _, which, counts = np.unique(shingles(words, 3), return_inverse=True, return_counts=True)
        twice = np.flatnonzero(counts[which] > 1)
        for i in range(3):
            repeated[twice + i] = True
    return Statistics(len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
                      len(lines) - len(set(lines)), int(repeated.sum()))


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line that has a word, and its number of words."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = re.findall(r"[^ \t-\r]+", line)
        if not words:
            continue
        chars = sum(map(len, words))
        letters = sum(map(str.isalpha, line)) or 1
        rows.append((
            1.0,
            min(1.0, 5 * sum(map(line.count, SYMBOLS)) / chars),
            sum(map(str.isupper, line)) / letters,
            min(1.0, line.count("!") / len(words)),
            float(line in seen),
            1 - len(set(words)) / len(words),
            float(line.rstrip(BLANKS)[-1] in ".?!:;\"'"),
            min(1.0, math.log1p(len(words)) / 5),
            min(1.0, chars / len(words) / 20),
            sum(map(str.isdigit, line)) / chars,
        ))
        sizes.append(len(words))
        seen.add(line)
    return np.array(rows).reshape(-1, 10), np.array(sizes, np.int64)


class LineLabeller(NamedTuple):
    """Weights for content against boilerplate, and for staying with a label."""

    weights: np.ndarray
    same: float

    def labels(self, features: np.ndarray) -> list[bool]:
        """True for content: the likeliest labels of all lines together."""
        back, other, content = [], 0.0, 0.0
        for score in (features @ self.weights).tolist():
            # Best score of each label so far, and whether it came from content.
            to_other = content > other + self.same
            to_content = content + self.same >= other
            other, content = (content if to_other else other + self.same,
                              (content + self.same if to_content else other) + score)
            back.append((to_other, to_content))
        found, label = [], content >= other
        for step in reversed(back):
            found.append(label)
            label = step[label]
        return found[::-1]

    def content_share(self, text: str) -> float:
        """Share of a text's words that stand in content lines; 0 without words."""
        features, sizes = line_features(text)
        return float(sizes[self.labels(features)].sum() / sizes.sum()) if len(sizes) else 0.0


def train(texts: list[np.ndarray], good: np.ndarray, rounds: int = 150, pace: float = 0.1) -> LineLabeller:
    """Maximum-likelihood weights, for texts whose lines all share one label.

    ``texts`` has each text's line features, ``good`` its label. The gradient
    is the difference between the features seen with content lines and those
    expected by the forward-backward algorithm, run on all texts at once.
    """
    longest = max(map(len, texts))
    x = np.zeros((len(texts), longest, texts[0].shape[1]))
    there = np.zeros((len(texts), longest), bool)
    for i, rows in enumerate(texts):
        x[i, :len(rows)], there[i, :len(rows)] = rows, True
    lines, steps = there.sum(), max(1, there[:, 1:].sum())
    params, mean, spread = np.zeros(x.shape[2] + 1), 0.0, 0.0
    balance = np.where(good, 0.5 / max(good.mean(), 1e-9), 0.5 / max(1 - good.mean(), 1e-9))
    for n in range(1, rounds + 1):
        score, same = x @ params[:-1], params[-1]
        # Log-odds of content against boilerplate, from either side.
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        def carry(odds):
            return np.logaddexp(odds + same, 0) - np.logaddexp(odds, same)
        for t in range(1, longest):
            ahead[:, t] = carry(ahead[:, t - 1] + score[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(there[:, t + 1], carry(behind[:, t + 1] + score[:, t + 1]), 0)
        odds = ahead + score + behind
        off = (good[:, None] - 1 / (1 + np.exp(-odds))) * there * balance[:, None]
        # Chance that neighbours share a label.
        a, b = (ahead + score)[:, :-1], (behind + score)[:, 1:]
        alike, unlike = np.logaddexp(a + b, 0) + same, np.logaddexp(a, b)
        stay = (1 - 1 / (1 + np.exp(unlike - alike))) * there[:, 1:] * balance[:, None]
        slope = np.append(np.einsum("ij,ijk->k", off, x) / lines, stay.sum() / steps) - 0.002 * params
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        params = params + pace * (mean / (1 - 0.9 ** n)) / (np.sqrt(spread / (1 - 0.99 ** n)) + 1e-8)
    return LineLabeller(params[:-1], float(params[-1]))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> LineLabeller | None:
    """A labeller from (doc_id, quality 0 or 1); None unless both occur.

    Of the labelled documents, the TRAINING_ROWS with the smallest hashes of
    their ids are read, and of those the ones with up to TRAINING_LINES lines.
    """
    chosen = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    # TRAINING_ROWS bounds the broadcast side and what reaches the driver.
    texts = (docs.select("doc_id", "text").where(F.size(F.split("text", "\n")) <= TRAINING_LINES)
             .join(F.broadcast(chosen), "doc_id"))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [line_features(t)[0].astype(np.float32).tobytes() for t in frame["text"]]
            yield pd.DataFrame({"lines": rows, "quality": frame["quality"].astype(int).values})
    found = texts.mapInPandas(measure, "lines binary, quality int").toPandas()
    found = found[found["lines"].str.len() > 0]
    if found["quality"].nunique() < 2:
        return None
    lines = [np.frombuffer(b, np.float32).reshape(-1, 10) for b in found["lines"]]
    return train(lines, found["quality"].to_numpy() == 1)


def apply_rules(docs: DataFrame, labeller: LineLabeller | None, text_col: str = "text",
                least_content: float = 0.5, out_col: str = "quality") -> DataFrame:
    """``docs`` with a struct ``out_col``: Statistics, base_failed, kept, content_share.

    A text is kept unless its statistics fail, or less than ``least_content``
    of its words stand in content lines. Without a labeller the statistics
    decide alone. NULL counts as the empty text, which fails. A given column
    named ``out_col`` is replaced.
    """
    names = (*Statistics._fields, "base_failed", "kept", "content_share")
    kinds = dict.fromkeys(Statistics._fields, "long") | {
        "base_failed": "boolean", "kept": "boolean", "content_share": "double"}

    def judge(text: str | None) -> tuple:
        found = statistics(text or "")
        share = labeller.content_share(text or "") if labeller else 1.0
        return (*found, found.failed, not found.failed and share >= least_content, share)

    def run(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            yield pd.DataFrame([judge(t) for t in texts], columns=names)
    udf = F.pandas_udf(run, ", ".join(f"{n} {kinds[n]}" for n in names))
    return docs.withColumn(out_col, udf(F.col(text_col).cast("string")))


def document_quality(spark, root: str) -> DataFrame:
    """Statistics of each document and whether the rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labeller = train_on_labels(docs, read_table(spark, root, "labels"))
    return apply_rules(docs, labeller).select("doc_id", "quality.*")
