"""Line dedup against plain Python, with passages that overlap and that others piece together."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from airshed.llm.line_dedup import drop_repeated_passages


def line(name: str) -> str:
    return " ".join(f"{name}{i}" for i in range(12))


def brute_force(texts: dict, least_words: int) -> dict:
    lines = {i: t.split("\n") for i, t in texts.items() if t is not None}
    pairs = Counter(p for ls in lines.values() for p in zip(ls, ls[1:]))
    first, out = set(), {}
    for i in sorted(lines):
        ls, kept, k = lines[i], [], 0
        while k < len(ls):
            stop = k + 1
            while stop < len(ls) and pairs[ls[stop - 1], ls[stop]] > 1:
                stop += 1
            chunk = tuple(ls[k:stop])
            if stop - k == 1 or len(" ".join(chunk).split()) < least_words or chunk not in first:
                kept += chunk
                if stop - k > 1:
                    first.add(chunk)
            k = stop
        out[i] = ("\n".join(kept), len(ls) - len(kept))
    return out | {i: (None, 0) for i, t in texts.items() if t is None}


def run(spark, texts: dict, least_words: int = 20) -> dict:
    table = spark.createDataFrame([(i, t, 5, "r") for i, t in texts.items()],
                                  "doc_id long, text string, removed_lines int, hash string")
    got = drop_repeated_passages(table, least_words=least_words)
    assert got.columns == ["doc_id", "text", "hash", "removed_lines"]
    rows = got.collect()
    assert len(rows) == len(texts)
    return {r.doc_id: (r.text, r.removed_lines) for r in rows}


def test_overlapping_and_stitched_passages_stay_somewhere(spark):
    words = {1: "ABw", 2: "ABCx", 3: "yBCz", 4: "CDv", 5: "ABCD", 6: "ABCD", 7: "uABCDt", 8: "pABq"}
    texts = {i: "\n".join(map(line, w)) for i, w in words.items()}
    got = run(spark, texts)
    assert got == brute_force(texts, 20)
    assert got[5][0] == texts[5] and got[6][0] == got[6][0].strip() == "" and got[7][1] == 4 and got[8][1] == 2
    assert got[2][0] == texts[2] and got[3][0] == texts[3]


@pytest.mark.parametrize("seed", range(3))
def test_equals_plain_python_and_loses_no_pair_of_lines(spark, seed):
    rng = random.Random(seed)
    passages = [[line(f"p{i}x{k}") for k in range(rng.randint(2, 6))] for i in range(8)]
    texts: dict = {0: None, 1: "", 2: "\n\n\n", 3: "\n\n\n", 4: "one line " * 20}
    for i in range(5, 80):
        parts = []
        for k in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            cut = rng.choice([0, 0, 0, 1])
            parts += passage[cut:] if rng.random() < .8 else [line(f"own{i}x{k}")]
        texts[i] = "\n".join(parts)
    got = run(spark, texts)
    assert got == brute_force(texts, 20)

    def pairs(values) -> set:
        return {p for t in values if t for ls in [t.split("\n")] for p in zip(ls, ls[1:])}
    before = Counter(p for t in texts.values() if t for ls in [t.split("\n")] for p in zip(ls, ls[1:]))
    assert {p for p, n in before.items() if n > 1} <= pairs(t for t, _ in got.values())


def test_no_documents(spark):
    assert run(spark, {}) == {}
