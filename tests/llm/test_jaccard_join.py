"""The Jaccard join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from airshed.llm.jaccard_join import Lists, linkable, near_duplicate_classes


def brute_force(texts: dict, width: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        runs = [tuple(w[k:k + width]) for k in range(len(w) - width + 1)]
        sets[i] = set(runs or ([tuple(w)] if w else []))
    cls = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and cls[a] != cls[b]:
                low, high = sorted((cls[a], cls[b]))
                cls = {i: low if c == high else c for i, c in cls.items()}
    return {i: (len(sets[i]), cls[i]) for i in sets}


def mutated_texts(seed: int) -> dict:
    """Made-up texts of 0 to 300 words, many of them edited copies of others."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "ONE ", 5: "one two", 6: "x y one"}
    bases = [[rng.choice(words) for _ in range(rng.choice([3, 7, 9, 20, 40, 60, 300]))] for _ in range(25)]
    for i in range(7, 150):
        text = list(rng.choice(bases))
        for _ in range(rng.randint(0, max(1, len(text) // 30))):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts[i] = " ".join(text)
    return texts


@pytest.mark.parametrize("width,percent", [(5, 80), (4, 85), (2, 50), (1, 30)])
def test_finds_exactly_the_classes_of_all_pairs(spark, width, percent):
    texts = mutated_texts(width)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()],
                                 "doc_id long, text string, node string, n int")
    got = near_duplicate_classes(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts, width, percent)
    assert len(got) == len(texts)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "other words")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicate_classes(docs).collect())
    assert got == [(0, 2, 1), (1, 1, 1), (1, 2, 1)]


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 95])
@pytest.mark.parametrize("boundary", [0, 5, 12, 30])
def test_similar_sets_share_a_list(percent, boundary):
    import numpy as np
    rng, lists = np.random.default_rng(percent), Lists(percent, boundary)
    for _ in range(300):
        size = int(rng.integers(1, 60))
        a = rng.choice(10_000, size, replace=False)
        b = np.concatenate([a[int(rng.integers(0, size // 3 + 1)):],
                            rng.integers(10_000, 20_000, int(rng.integers(0, size // 3 + 1)))])
        a, b = np.unique(a).astype(np.uint64), np.unique(b).astype(np.uint64)
        both = len(np.intersect1d(a, b))
        if len(a) and len(b) and not np.array_equal(a, b) and 100 * both >= percent * (len(a) + len(b) - both):
            assert linkable(len(a), percent) and linkable(len(b), percent)
            assert np.intersect1d(lists.keys(a), lists.keys(b)).size
