"""Merkle manifests against a plain computation of the whole tree."""

from __future__ import annotations

from hashlib import sha256

import pytest

from eventlake.llm.manifest import DOCUMENT_COLUMNS, check_copy, manifest_root, write_manifest
from eventlake.runtime import new_run_dir


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    values = [row[name] for name in DOCUMENT_COLUMNS]
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings level by level."""
    level, beside, at = leaves, [""] * len(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            beside[i] += "".join(level[j] for j in range(first, min(first + 16, len(level))) if j != place)
        level = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)]
        at = [place // 16 for place in at]
    return level[0], beside


def plain_proofs(rows) -> tuple[str, dict]:
    """The root of all rows, and by leaf its group's root and the digest of its proof."""
    sources = sorted({row.source for row in rows}, key=lambda source: (source is not None, (source or "").encode()))
    trees = []
    for source in sources:
        own = sorted((row for row in rows if row.source == source), key=lambda row: (row.doc_id is not None, row.doc_id or 0, plain_leaf(row)))
        leaves = [plain_leaf(row) for row in own]
        trees.append((leaves, *plain_tree(leaves)))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return root, {leaf: (subroot, digest(beside, over)) for (leaves, subroot, proofs), over in zip(trees, above, strict=True) for leaf, beside in zip(leaves, proofs, strict=True)}


def made(spark, sizes: dict[str | None, int]):
    """Invented rows: so many of each source, with nulls here and there."""
    rows = [(None if n == 3 and source == "é" else 1000 * i + n, source, None if n % 5 else "en", n, f"Text {n}" if n % 7 else None) for i, (source, size) in enumerate(sizes.items()) for n in range(size)]
    return spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 17, "a": 1, "b": 16}, {"é": 5000, "z": 300, None: 2, **{f"s{i}": 2 for i in range(20)}}])
def test_every_row_is_proved(spark, sizes):
    docs = made(spark, sizes).repartition(5)
    path = new_run_dir(spark, "manifest-test")
    write_manifest(docs, path)
    root, proofs = plain_proofs(docs.collect())
    assert manifest_root(spark, path) == root
    found = check_copy(docs, path).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row.subroot, row.proof_sha256) == proofs[row.leaf]
        assert row.verified and row.root == row.folded_root == root


def test_part_of_a_changed_copy(spark):
    """Some rows only, one changed, one unknown, one repeated; keys that the original has twice are told apart by content."""
    docs = made(spark, {"a": 5000, None: 40})
    twice = docs.where("doc_id = 7").selectExpr("doc_id", "source", "lang", "n_chars", "'other' AS text")
    path = new_run_dir(spark, "manifest-test")
    write_manifest(docs.union(twice), path)
    root, proofs = plain_proofs(docs.union(twice).collect())
    copy = docs.where("doc_id IN (3, 7, 4999, 1001)").union(twice).union(twice)
    copy = copy.selectExpr("doc_id", "source", "lang", "n_chars", "if(doc_id = 3, 'changed', text) AS text", "1 AS key", "2 AS tree")
    unknown = copy.where("doc_id = 3").selectExpr("-1L AS doc_id", "source", "lang", "n_chars", "text", "key", "tree")
    found = check_copy(copy.union(unknown), path).collect()
    assert sorted((row.doc_id, row.verified) for row in found) == sorted([(-1, False), (3, False), (7, True), (7, True), (4999, True), (1001, True), *[(1001, True)] * (docs.where("doc_id = 1001").count() - 1)])
    assert all((row.subroot, row.proof_sha256) == proofs[row.leaf] for row in found if row.doc_id >= 0)
    assert all(row.leaf is None and row.folded_root is None for row in found if row.doc_id < 0)


def test_no_rows(spark):
    docs = made(spark, {"a": 3})
    path = new_run_dir(spark, "manifest-test")
    write_manifest(docs.limit(0), path)
    assert manifest_root(spark, path) is None
    assert [row.verified for row in check_copy(docs, path).collect()] == [False] * 3
    assert check_copy(docs.limit(0), path).count() == 0
