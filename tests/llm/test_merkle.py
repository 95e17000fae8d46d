"""The Merkle manifest against a plain recursive version on small made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from terrastat.llm import merkle

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, current_text string, extra string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root and, for every leaf, its siblings joined from its own level up."""
    paths, place, nodes = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for n, p in enumerate(place):
            run = nodes[p // 8 * 8:p // 8 * 8 + 8]
            paths[n] += "".join(run[:p % 8] + run[p % 8 + 1:])
            place[n] = p // 8
        nodes = [digest(*nodes[n:n + 8]) for n in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append((row[0], leaf_of(*row[:5])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for _, leaf in groups[g]]) for g in names]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    return {doc: (leaf, subroot, root, digest(path + top)) for g, (subroot, paths), top in zip(names, trees, tops, strict=True)
            for (doc, leaf), path in zip(groups[g], paths, strict=True)}


@pytest.mark.parametrize("levels", [2, 3])
def test_manifest_equals_the_plain_one(spark, levels):
    """Small blocks make several rounds of block roots."""
    draw, rows = random.Random(levels), []
    for doc, lang in enumerate([None] + ["en"] * 600 + ["é"] * 64 + ["pt"] * 65 + ["x"] * 8 + [""] + [f"l{n}" for n in range(12)]):
        text = draw.choice([None, "", "Some Text é", "plain", "word " * 50])
        rows.append((doc, draw.choice([None, "a"]), lang, None if text is None else len(text), text, (text or "").lower() if doc % 5 == 0 and text else text, "x"))
    draw.shuffle(rows)
    found = merkle.verify_documents(spark.createDataFrame(rows, COLUMNS).repartition(5), levels).collect()
    want = plain_manifest(rows)
    assert len(found) == len(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == want
    same = {row[0]: row[4] == row[5] for row in rows}
    assert {r.doc_id: r.verified for r in found} == same
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_repeated_and_missing_ids(spark):
    rows = [(None, None, None, None, None, None, None), (1, "a", "en", 1, "T", "T", None), (1, "a", "en", 1, "T", "t", None), (1, "a", "en", 1, "U", "U", None)]
    found = merkle.verify_documents(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(found) == 4 and len({r.root for r in found}) == 1
    assert sorted(r.verified for r in found) == [False, True, True, True]


def test_no_rows(spark):
    assert merkle.verify_documents(spark.createDataFrame([], COLUMNS)).collect() == []


def test_every_node_has_its_own_slot():
    for levels in range(1, 6):
        taken = np.concatenate([merkle.slots(levels, depth) for depth in range(levels)])
        assert sorted(taken) == list(range(merkle.tree_size(levels)))
    # The upper half of four levels comes first, then the lower subtrees one by one.
    assert merkle.slots(4, 2)[:3].tolist() == [9, 18, 27] and merkle.slots(4, 3)[:2].tolist() == [10, 11]
