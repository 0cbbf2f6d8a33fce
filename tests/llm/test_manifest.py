"""The manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

from airshed.llm.manifest import manifest, proof_digest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, received string, key string, pos int, path string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a list of nodes, and for each the siblings before and after it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            paths[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 16])))
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], paths


def brute_force(rows: list[tuple]) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf(*r[:3]) for r in sorted(groups[g])]) for g in order}
    root, upper = climb([trees[g][0] for g in order])
    out = {}
    for group, above in zip(order, upper):
        subroot, paths = trees[group]
        for row, path in zip(sorted(groups[group]), paths):
            node = leaf(row[0], row[1], row[3])
            for before, after in path + above:
                node = sha(before + node + after)
            proof = sha("".join(before + after for before, after in path + above))
            out[row[0]] = (leaf(*row[:3]), subroot, root, proof, node, node == root)
    return out


def result(spark, rows: list[tuple]) -> dict:
    table = spark.createDataFrame([(*r, "k", 1, "p") for r in rows], SCHEMA)
    got = manifest(table, COLUMNS, received={"text": "received"}).withColumn("proof", proof_digest("path")).collect()
    assert len(got) == len(rows)
    return {r.doc_id: (r.leaf, r.subroot, r.root, r.proof, r.folded_root, r.verified) for r in got}


def test_equals_a_tree_built_row_by_row(spark):
    # Groups of 1, 16, 17 and 300 rows; some rows come back changed.
    sizes = {None: 1, "": 16, "é": 17, "b": 300, "z": 2, **{f"s{i}": 1 for i in range(14)}}
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            text = None if i % 11 == 0 else f"Text é {i}" if i % 7 else ""
            rows.append((i * 7919 % 100003, source, text, text and text.lower() if i % 5 == 0 else text))
    got, want = result(spark, rows), brute_force(rows)
    assert got == want
    assert {v[5] for v in got.values()} == {True, False}


def test_one_group_one_row_and_none(spark):
    rows = [(5, None, "a", "a")]
    assert result(spark, rows) == brute_force(rows)
    assert result(spark, rows)[5][5]
    rows = [(i, "only", "a", "b") for i in range(20)]
    assert result(spark, rows) == brute_force(rows)
    assert result(spark, []) == {}


def test_repeated_and_unnamed_rows_verify(spark):
    rows = [(None, None, None)] * 3 + [(1, "a", "x")] * 40
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = manifest(table, COLUMNS).collect()
    assert len(got) == 43 and all(r.verified for r in got)
