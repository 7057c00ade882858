"""The manifest's digests against the same trees built from lists."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from vectorlab.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, rank int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The last digest, and for each leaf the siblings to its left and right on every level."""
    siblings, under, row = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(row) > 1:
        for i, members in enumerate(under):
            start = i // 8 * 8
            for m in members:
                siblings[m].append(("".join(row[start:i]), "".join(row[i + 1 : start + 8])))
        under = [sum(under[i : i + 8], []) for i in range(0, len(row), 8)]
        row = [digest(*row[i : i + 8]) for i in range(0, len(row), 8)]
    return row[0], siblings


def expected(rows, shown):
    groups = {}
    for row, other in zip(rows, shown):
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf_of(row), other and leaf_of(other)))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [tree([leaf for _, _, leaf, _ in sorted(groups[n], key=lambda e: e[:3])]) for n in names]
    root, above = tree([subroot for subroot, _ in trees])
    found = []
    for name, (subroot, siblings), upper in zip(names, trees, above):
        for (known, doc_id, leaf, folded), own in zip(sorted(groups[name], key=lambda e: e[:3]), siblings):
            steps = own + upper
            for left, right in steps if folded else []:
                folded = digest(left, folded, right)
            proof = digest(*(left + right for left, right in steps))
            found.append((str(doc_id if known else None), leaf, subroot, root, proof, folded, folded == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("n, block", [(700, 64), (9, 64), (1, 64), (700, 4096)])
def test_manifest_equals_plain_trees(spark, tmp_path, monkeypatch, n, block):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", {64: 2, 4096: 4}[block])
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    langs = ["en", "en", "en", "é", None, "de", "Z"]
    rows = [(3 * i, "web" if i % 5 else None, langs[i % 7] if i < 600 else f"x{i}", i, f"Text {i} é" if i % 9 else None) for i in range(n)]
    if n > 9:
        rows += [rows[4], (5, "a", "en", 1, ""), (None, None, None, None, None)]
    shown = [None if i % 11 == 3 else (*row[:4], row[4] and row[4].lower()) if i % 3 == 0 and i < n and i != 4 else row for i, row in enumerate(rows)]
    table = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(4)
    manifest.write_manifest(table, f"{tmp_path}/manifest")
    seen = spark.createDataFrame([(*r, 1) for r in shown if r] + [(-9, "not", "in", 1, "it", 1)], SCHEMA)
    found = [(str(r.doc_id), *list(r)[1:]) for r in manifest.verify_documents(seen, f"{tmp_path}/manifest").collect()]
    assert sorted(found, key=str) == expected(rows, shown)


def test_manifest_of_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    manifest.write_manifest(none, f"{tmp_path}/manifest")
    assert manifest.verify_documents(none, f"{tmp_path}/manifest").collect() == []


def test_addresses_fill_the_tree_once():
    for levels in range(1, 6):
        places = np.concatenate([manifest.address(levels, d, np.arange(8**d)) for d in range(levels)])
        assert sorted(places) == list(range(manifest.tree_size(levels)))
    assert manifest.address(4, 2, np.arange(3)).tolist() == [9, 18, 27]  # each begins its own lower half
