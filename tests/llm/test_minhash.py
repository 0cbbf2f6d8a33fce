"""Circulant MinHash against a comparison of all pairs and against true similarities."""

from __future__ import annotations

import numpy as np
import pytest

from airshed.llm import similar_classes
from airshed.llm.minhash import band_keys, minhash_classes, signature
from tests.llm.test_jaccard_join import brute_force, mutated_texts


@pytest.mark.parametrize("width,block", [(2, 400_000), (5, 400_000), (2, 600)])
def test_finds_the_classes_of_all_pairs(spark, monkeypatch, width, block):
    monkeypatch.setattr(similar_classes, "BLOCK_SHINGLES", block)
    texts = mutated_texts(width + 10)
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts.items()],
                                 "doc_id long, text string, node string, n int, ref int")
    got = minhash_classes(docs, width=width, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(texts, width, 80)
    assert len(got) == len(texts) and all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash_classes(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "other words"), (2, None)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in minhash_classes(docs).collect())
    assert got == [(0, 2, 1), (1, 1, 1), (1, 2, 1), (2, 0, 2)]


def test_signatures_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(5)
    for similarity in (0.3, 0.8, 0.95):
        agree, shared = [], 0
        for _ in range(300):
            pool = rng.integers(0, 2 ** 63, 400, dtype=np.uint64)
            both = round(400 * similarity)
            only = both + (400 - both) // 2
            a, b = signature(pool[:only]), signature(np.concatenate([pool[:both], pool[only:]]))
            agree.append(np.mean(a == b))
            shared += bool(np.intersect1d(band_keys(a), band_keys(b)).size)
        assert np.mean(agree) == pytest.approx(similarity, abs=0.01)
        assert shared == 300 or similarity < 0.8
