"""A Merkle manifest of a dataset: one root hash that fixes every row, and proofs that rows of a copy are those of the original.

The rows of each group (a source, say) are the leaves of a tree in which up to 16
neighbours have a common parent; the groups' roots are the leaves of a last tree.

Method of checking: octopus multiproof.  Rows are checked in partitions of
neighbouring leaves.  Each partition lists the hashes it lacks for the proofs of
all its leaves, every one once, fetches them together, derives the inner nodes
that its leaves share, and then writes out each leaf's own proof.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.positions import with_positions
from eventlake.runtime import broadcast_if_small, cut_lineage

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_FANOUT_BITS = 4
FANOUT = 1 << _FANOUT_BITS
# Levels of a tree that one partition of leaves derives by itself: it has at most 4096 of them.
PARTITION_LEVELS = 3
# The tree of the groups' roots; the groups' own trees are numbered from 0.
TOP_TREE = -1


def row_hash(columns: Sequence[str] = DOCUMENT_COLUMNS) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it; null is a lone dash."""
    texts = [F.col(name).cast("string") for name in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _write_levels(leaves: DataFrame, path: str) -> None:
    """Write all levels of some trees (``tree``, ``size`` in leaves, ``position``, ``hash``) below ``path``."""
    spark, level = leaves.sparkSession, 0
    leaves.write.parquet(f"{path}/level=0")
    largest = spark.read.parquet(f"{path}/level=0").agg(F.max("size")).first()[0] or 0
    while largest - 1 >> _FANOUT_BITS * level > 0:
        nodes = spark.read.parquet(f"{path}/level={level}").where(F.shiftright(F.col("size") - 1, _FANOUT_BITS * level) > 0)
        run = F.array_sort(F.collect_list(F.struct("position", "hash")))
        parents = nodes.groupBy("tree", "size", F.shiftright("position", _FANOUT_BITS).alias("position")).agg(
            F.sha2(F.array_join(run["hash"], ""), 256).alias("hash")
        )
        level += 1
        parents.write.parquet(f"{path}/level={level}")


def write_manifest(docs: DataFrame, path: str, columns: Sequence[str] = DOCUMENT_COLUMNS, group: str = "source", key: str = "doc_id") -> None:
    """Write the trees of all rows to ``path``: a tree per group, with its rows by ascending key (null first), and that of their roots.

    Rows with the same key follow each other by their hashes.
    """
    leaves = docs.select(F.struct(F.col(group)).alias("group"), F.col(key).alias("key"), row_hash(columns).alias("hash"))
    leaves = with_positions(leaves, "group", "key", "hash")
    groups = leaves.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    groups = with_positions(groups, "group", name="tree")
    leaves = leaves.join(broadcast_if_small(groups), "group")
    _write_levels(leaves.select("tree", "size", (F.col("position") - F.col("first")).alias("position"), "hash", "key"), f"{path}/groups")
    roots = docs.sparkSession.read.parquet(f"{path}/groups").where(F.expr(f"shiftright(size - 1, {_FANOUT_BITS} * level) = 0"))
    n_groups = groups.count()
    _write_levels(roots.select(F.lit(TOP_TREE).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("size"), F.col("tree").alias("position"), "hash"), f"{path}/top")


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """All nodes of a manifest: ``tree``, ``size`` (its leaves), ``level`` (0: leaves), ``position`` and ``hash``."""
    columns = ["tree", "size", "level", "position", "hash"]
    return spark.read.parquet(f"{path}/groups").select(columns).union(spark.read.parquet(f"{path}/top").select(columns))


def manifest_root(spark: SparkSession, path: str) -> str | None:
    """The hash that fixes all rows; null if there are none."""
    top = spark.read.parquet(f"{path}/top").orderBy(F.desc("level")).first()
    return top and top["hash"]


def _levels(leaves: pa.Table, n_groups: int) -> Iterator[tuple[int, int, list[int], int]]:
    """From the leaves of one partition up to the manifest's root: tree, level, the nodes they lead to there, and the level's size."""
    own, size = leaves["tree"][0].as_py(), leaves["size"][0].as_py()
    for tree, positions, size in ((own, np.unique(leaves["position"]), size), (TOP_TREE, np.array([own]), n_groups)):
        level = 0
        while size > 1:
            yield tree, level, positions.tolist(), size
            positions, size, level = np.unique(positions >> _FANOUT_BITS), -(-size // FANOUT), level + 1


def _run(position: int, size: int) -> range:
    """The node at a position and its siblings."""
    first = position // FANOUT * FANOUT
    return range(first, min(first + FANOUT, size))


def _wanted(leaves: pa.Table, n_groups: int) -> pa.Table:
    """The nodes that a partition of leaves needs for its proofs and can't derive, each once."""
    rows = []
    for tree, level, positions, size in _levels(leaves, n_groups):
        siblings = {i for run in {_run(position, size) for position in positions} for i in run}
        rows += [(tree, level, i) for i in siblings.difference(positions)]
    columns = zip(*rows, strict=True) if rows else [()] * 3
    found = pa.table([pa.array(column, pa.int64()) for column in columns], ["tree", "level", "position"])
    for name in ("part", "of_tree"):
        found = found.append_column(name, pa.repeat(leaves["part" if name == "part" else "tree"][0], len(found)))
    return found


def _prove(leaves: pa.Table, fetched: pa.Table, n_groups: int) -> pa.Table:
    """The proof of every leaf of a partition, and the root that the copy's row leads to with it."""
    own, hashes = leaves["tree"][0].as_py(), leaves["hash"].to_pylist()
    nodes = {(row["tree"], row["level"], row["position"]): row["hash"] for row in fetched.to_pylist()}
    nodes.update(((own, 0, position), digest) for position, digest in zip(leaves["position"].to_pylist(), hashes, strict=True))
    subroot = root = hashes[0]
    beside: dict[tuple[int, int, int], tuple[str, str]] = {}  # what stands before and after a node in its run
    levels = []
    for tree, level, positions, size in _levels(leaves, n_groups):
        if tree == TOP_TREE and not level:
            nodes[tree, 0, own] = root
        levels.append((tree, level))
        for position in positions:
            run = _run(position, size)
            digests = [nodes[tree, level, i] for i in run]
            beside[tree, level, position] = "".join(digests[: position - run.start]), "".join(digests[position - run.start + 1 :])
            parent = tree, level + 1, position // FANOUT
            if parent not in nodes:
                nodes[parent] = sha256("".join(digests).encode()).hexdigest()
            root = nodes[parent]
        if tree == own:
            subroot = root
    proofs, folded = [], []
    for position, digest in zip(leaves["position"].to_pylist(), leaves["claimed"].to_pylist(), strict=True):
        proof = sha256()
        for tree, level in levels:
            before, after = beside[tree, level, (position if tree == own else own) // FANOUT**level]
            proof.update((before + after).encode())
            digest = sha256((before + digest + after).encode()).hexdigest()
        proofs.append(proof.hexdigest())
        folded.append(digest)
    n = len(folded)
    return pa.table({"key": leaves["key"], "leaf": leaves["hash"], "subroot": [subroot] * n, "root": [root] * n, "proof_sha256": proofs, "folded_root": folded})


def check_copy(copy: DataFrame, path: str, columns: Sequence[str] = DOCUMENT_COLUMNS, key: str = "doc_id") -> DataFrame:
    """Prove every row of a copy against the manifest at ``path``.

    Per row: its key; ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` (the
    digest of all siblings up to the root) of the original row; ``folded_root``,
    to which the copy's own hash leads with that proof; and whether this is the
    manifest's root (``verified``).  Rows are found by their key, and by key and
    content where the original has a key several times; one that isn't found has
    no proof and isn't verified.  Rows alike in key and content come back once.
    """
    spark = copy.sparkSession
    place = ["tree", "size", "position", "hash"]
    leaves = spark.read.parquet(f"{path}/groups/level=0").withColumn("key", F.struct("key"))
    keys = leaves.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("only"))
    several = leaves.join(keys.where("n > 1").select("key"), "key", "left_semi")
    several = several.groupBy("key", F.col("hash").alias("claimed")).agg(F.min(F.struct(*place)).alias("same"))
    rows = copy.select(F.struct(F.col(key).alias("key")).alias("key"), row_hash(columns).alias("claimed")).distinct()
    found = rows.join(keys.where("n = 1").select("key", "only"), "key", "left").join(several, ["key", "claimed"], "left")
    found = found.select("key.key", "claimed", F.coalesce("only", "same").alias("leaf")).select("key", "claimed", "leaf.*")
    found = cut_lineage(spark, found.withColumn("part", F.shiftright("position", _FANOUT_BITS * PARTITION_LEVELS)), "manifest-copy")

    n_groups = leaves.agg(F.max("tree")).first()[0]
    n_groups = 0 if n_groups is None else n_groups + 1
    parts = found.where("tree IS NOT NULL").groupBy("tree", "part")
    wanted = parts.applyInArrow(lambda part: _wanted(part, n_groups), "tree long, level long, position long, part long, of_tree long")
    wanted = cut_lineage(spark, wanted, "manifest-wanted")
    levels = [row.level for row in wanted.select("level").distinct().collect()]  # as many as the tree is high
    fetched = wanted.join(read_nodes(spark, path).where(F.col("level").isin(levels)).drop("size"), ["tree", "level", "position"])
    kind = copy.schema[key].dataType.simpleString()
    proved = parts.cogroup(fetched.groupBy("of_tree", "part")).applyInArrow(
        lambda part, nodes: _prove(part, nodes, n_groups),
        f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
    )
    lost = found.where("tree IS NULL").select("key", *[F.lit(None).cast("string").alias(name) for name in proved.columns[1:]])
    root = F.lit(manifest_root(spark, path)).cast("string")
    return proved.union(lost).withColumn("verified", F.coalesce(F.col("folded_root") == root, F.lit(False))).withColumnRenamed("key", key)
