"""The filter audit against a run of every order over plain Python rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from airshed.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, source string, mask int, part string, n int"


def brute_force(docs: list[tuple], labels: dict) -> dict:
    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = [j for j, t, _ in docs if (t or "") == text and j is not None and (i is None or j < i)]
        return {f for f, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search("[#$%&*|]", text), smaller)) if bad}
    failed = [(s or "", fails(i, t or ""), labels.get(i, (0, 0))) for i, t, s in docs]
    out, everywhere = {}, Counter()
    for part in {p for p, _, _ in failed}:
        for order in map("".join, permutations("ABCDE")):
            alive = [(f, label) for p, f, label in failed if p == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [(f, label) for f, label in alive if name in f]
                alive = [(f, label) for f, label in alive if name not in f]
                out[part, order, step] = [
                    len(alive), len(removed), sum(name in f for f in gone),
                    sum(f == {name} for p, f, _ in failed if p == part),
                    sum(label[0] == 1 for _, label in removed), sum(label[1] == 1 for _, label in removed)]
                gone += [f for f, _ in removed]
                everywhere[part, name] += len(removed)
    return {k: [*v, everywhere[k[0], k[1][k[2] - 1]]] for k, v in out.items()}


def test_every_order_agrees_with_running_it(spark):
    long = " ".join(f"w{i}" for i in range(250))
    dull = "same words " * 150
    texts = [long, long, long + " &", dull, dull, "LOUD " + long.upper(), "short", "", None, "  \n", "A$ b", long,
             long, "é" * 400, "\n" + long + " x "]
    docs = [(i * 7 % 16, t, ("a", "b", None, "")[i % 4]) for i, t in enumerate(texts)]
    # A repeated id and rows without an id.
    docs += [(docs[0][0], long, "b"), (None, long, "a"), (None, "alone", "a"), (None, "alone", "b")]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 16, 2)} | {1: (None, None), 3: (1, None)}
    table = spark.createDataFrame([(i, t, s, 3, "x", 9) for i, t, s in docs], SCHEMA)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(table, marks).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == brute_force(docs, labels)
    assert len(got) == 3 * 600


def test_no_documents_give_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(table, marks).count() == 0
