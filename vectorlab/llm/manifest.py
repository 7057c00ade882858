"""A Merkle manifest of a dataset: one digest for all rows, and proofs for each of them.

Every document is a leaf. The leaves of a language, by ``doc_id``, are hashed eight at a time
until one digest is left, and the languages' digests are hashed the same way to the root.

The trees are stored as blocks: subtrees of four levels of branches, aligned so that a block
covers 4096 neighbouring nodes. The roots of a layer of blocks are the leaves of the next
layer. Inside a block the nodes lie in van Emde Boas order: the tree is split at half its
height, the upper half comes first and then each lower half, all of them ordered in the same
way. A node's place is computed, not looked up, both when a block is built and when siblings
are read. A block is one row, so no task holds more than a block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Nodes that are hashed together.
BRANCHES = 8
#: Levels of branches in a block.
BLOCK_HEIGHT = 4
BLOCK_LEAVES = BRANCHES**BLOCK_HEIGHT

_ENTRY = "tree string, rank long, total long, name string, doc_id long, copy int, leaf string"
_BLOCK = "tree string, block long, total long, n int, height int, nodes binary, top string"
_STEP = "array<struct<left:string,right:string>>"


def tree_size(levels: int) -> int:
    """Nodes of a complete tree with so many levels of nodes."""
    return (BRANCHES**levels - 1) // (BRANCHES - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of nodes in van Emde Boas order; ``depth`` 0 is the root, ``index`` counts from the left."""
    place = np.zeros(len(index), dtype=np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels -= upper
        depth -= upper
        place += tree_size(upper) + index // BRANCHES**depth * tree_size(levels)
        index = index % BRANCHES**depth
    return place


class Block:
    """A subtree whose leaves are the first ``n`` of ``8 ** height``."""

    def __init__(self, n: int, height: int, nodes: bytes) -> None:
        self.levels = height + 1
        self.counts = [-(-n // BRANCHES ** (height - depth)) for depth in range(self.levels)]
        self.places = [address(self.levels, d, np.arange(c)).tolist() for d, c in enumerate(self.counts)]
        self.digests = nodes.hex()

    @classmethod
    def build(cls, leaves: list[str], height: int) -> Block:
        """Hash leaves, given as hex digests, up to one node."""
        block = cls(len(leaves), height, b"")
        nodes, row = np.zeros((tree_size(height + 1), 32), np.uint8), leaves
        for depth in range(height, -1, -1):
            nodes[block.places[depth]] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
            runs = range(0, len(row), BRANCHES)
            row = [sha256("".join(row[i : i + BRANCHES]).encode()).hexdigest() for i in runs] if depth else row
        block.digests = nodes.tobytes().hex()
        return block

    def node(self, depth: int, index: int) -> str:
        place = 64 * self.places[depth][index]
        return self.digests[place : place + 64]

    def step(self, depth: int, index: int) -> dict[str, str]:
        """The digests that are hashed with a node, to its left and right."""
        run = index - index % BRANCHES
        digests = [self.node(depth, i) for i in range(run, min(run + BRANCHES, self.counts[depth]))]
        return {"left": "".join(digests[: index - run]), "right": "".join(digests[index - run + 1 :])}

    def steps_up(self, depth: int, index: int) -> list[dict[str, str]]:
        """The steps from a node to the root of the block."""
        steps = []
        while depth:
            steps.append(self.step(depth, index))
            depth, index = depth - 1, index // BRANCHES
        return steps


def row_digest(text: str | Column = "text") -> Column:
    """The leaf of a document: SHA-256 of its columns, each with its length in bytes; ``-`` for null."""
    columns = [F.col(c).cast("string") for c in ("doc_id", "source", "lang", "n_chars")]
    columns.append(F.col(text) if isinstance(text, str) else text)
    written = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*written), 256)


def _copy() -> Column:
    """Numbers rows that share a ``doc_id`` by their leaves."""
    return F.row_number().over(Window.partitionBy("doc_id").orderBy("leaf")).alias("copy")


def _write_entries(rows: DataFrame, path: str) -> DataFrame:
    """Give the rows of each tree their ranks by ``name``, ``doc_id`` and leaf, and write them."""
    spark = rows.sparkSession
    order = ["name", "doc_id", "leaf"]
    spread = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    spread.write.parquet(f"{path}/spread")
    spread = spark.read.parquet(f"{path}/spread")
    # A tree's rows may lie in many parts; each part is numbered by itself, after the parts before it.
    sizes = spread.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("tree", "part", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("n").over(tree).alias("total"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    ranked = spread.withColumn("nth", within).join(sizes, ["tree", "part"])
    entries = ranked.select("tree", (F.col("before") + F.col("nth") - 1).alias("rank"), "total", "name", "doc_id", "copy", "leaf")
    entries.write.parquet(f"{path}/entries")
    return spark.read.schema(_ENTRY).parquet(f"{path}/entries")


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            tree, number, total, leaves = (column[row].as_py() for column in batch.columns)
            height = BLOCK_HEIGHT
            if total <= BLOCK_LEAVES:  # the whole tree, which ends at its only node
                height = next(h for h in range(BLOCK_HEIGHT + 1) if BRANCHES**h >= total)
            block = Block.build([leaf["leaf"] for leaf in leaves], height)
            values = [tree, number, total, len(leaves), height, bytes.fromhex(block.digests), block.node(0, 0)]
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(values, kinds)],
                names=["tree", "block", "total", "n", "height", "nodes", "top"],
            )


def _write_blocks(entries: DataFrame, path: str) -> int:
    """Write layer after layer of blocks until every tree has one node; returns the number of layers."""
    spark, rows, layer = entries.sparkSession, entries.select("tree", "rank", "total", "leaf"), 0
    while True:
        grouped = rows.groupBy("tree", F.floor(F.col("rank") / BLOCK_LEAVES).alias("block"), "total")
        leaves = grouped.agg(F.array_sort(F.collect_list(F.struct("rank", "leaf"))).alias("leaves"))
        leaves.mapInArrow(_build_blocks, _BLOCK).write.parquet(f"{path}/blocks-{layer}")
        above = spark.read.schema(_BLOCK).parquet(f"{path}/blocks-{layer}").where(F.col("total") > BLOCK_LEAVES)
        layer += 1
        if above.isEmpty():
            return layer
        total = F.ceil(F.col("total") / BLOCK_LEAVES).alias("total")
        rows = above.select("tree", F.col("block").alias("rank"), total, F.col("top").alias("leaf"))


def _tops(spark: SparkSession, path: str, layers: int) -> DataFrame:
    """The last node of each tree: ``tree, layer, top``."""
    found = [
        spark.read.schema(_BLOCK).parquet(f"{path}/blocks-{i}").where(F.col("total") <= BLOCK_LEAVES)
        .select("tree", F.lit(i).alias("layer"), "top") for i in range(layers)
    ]
    return _union(found)


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.unionByName(other)
    return first


def write_manifest(documents: DataFrame, path: str) -> None:
    """Write the trees of ``doc_id, source, lang, n_chars, text`` under ``path``.

    A null language is a tree of its own and the first one. Rows that share a ``doc_id`` are
    ordered by their leaves, and a null ``doc_id`` comes first. Without documents there are
    no trees.
    """
    spark = documents.sparkSession
    tree = F.coalesce(F.concat(F.lit("+"), F.col("lang")), F.lit("")).alias("tree")
    rows = documents.select(
        tree, F.lit(None).cast("string").alias("name"), F.col("doc_id").cast("long").alias("doc_id"), row_digest().alias("leaf")
    )
    rows.write.parquet(f"{path}/rows")  # texts are hashed once
    leaves = spark.read.parquet(f"{path}/rows").select("*", _copy())
    layers = _write_blocks(_write_entries(leaves, f"{path}/documents"), f"{path}/documents")
    tops = _tops(spark, f"{path}/documents", layers).select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.lit(None).cast("long").alias("doc_id"),
        F.lit(1).alias("copy"), F.col("top").alias("leaf"),
    )
    above = _write_blocks(_write_entries(tops, f"{path}/languages"), f"{path}/languages")
    spark.createDataFrame([(layers, above)], "documents int, languages int").write.parquet(f"{path}/layers")


def _steps_down(spark: SparkSession, path: str, layers: int, tops: DataFrame) -> DataFrame:
    """For every block of the lowest layer, the steps from its root to the root of the manifest.

    ``tops`` has those of each tree's last node: ``tree, layer, subroot, root, steps``.
    """

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["n"], row["height"], row["nodes"])
                first = row["block"] * BLOCK_LEAVES
                steps = [block.steps_up(row["height"], i) + row["steps"] for i in range(row["n"])]
                same = [pa.array([row[c]] * row["n"], pa.string()) for c in ("tree", "subroot", "root")]
                numbers = pa.array(range(first, first + row["n"]), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [same[0], numbers, *same[1:], pa.array(steps, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))],
                    names=["tree", "block", "subroot", "root", "steps"],
                )

    found = None
    for layer in range(layers - 1, -1, -1):
        ending = tops.where(F.col("layer") == layer).select("tree", F.lit(0).cast("long").alias("block"), "subroot", "root", "steps")
        found = ending if found is None else found.unionByName(ending)
        if layer:
            blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks-{layer}").join(found, ["tree", "block"])
            found = blocks.mapInArrow(below, f"tree string, block long, subroot string, root string, steps {_STEP}")
    return found


def _follow(digest: str, steps: list[dict[str, str]]) -> str:
    for step in steps:
        digest = sha256((step["left"] + digest + step["right"]).encode()).hexdigest()
    return digest


def _proofs(blocks: DataFrame) -> DataFrame:
    """Proofs of all leaves of joined blocks and entries; ``shown`` leaves are followed to a root."""

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = {name: column[number].as_py() for name, column in zip(batch.schema.names, batch.columns)}
                block, height, found, run = Block(row["n"], row["height"], row["nodes"]), row["height"], [], None
                for entry in row["entries"]:
                    index = entry["rank"] % BLOCK_LEAVES
                    own = [block.step(height, index)] if height else []
                    if run != index // BRANCHES:  # neighbours share all steps but the first
                        run = index // BRANCHES
                        upper = (block.steps_up(height - 1, run) if height else []) + row["steps"]
                        upper_proof = "".join(s["left"] + s["right"] for s in upper)
                    proof = "".join(s["left"] + s["right"] for s in own) + upper_proof
                    shown = entry["shown"] and _follow(entry["shown"], own + upper)
                    found.append(
                        {
                            "name": entry["name"], "doc_id": entry["doc_id"], "leaf": block.node(height, index),
                            "subroot": row["subroot"], "root": row["root"], "proof_sha256": sha256(proof.encode()).hexdigest(),
                            "folded_root": shown, "verified": shown == row["root"], "steps": own + upper if entry["name"] is not None else None,
                        }
                    )
                yield pa.RecordBatch.from_pylist(found, schema=kind)

    steps = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    texts = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]
    kind = pa.schema(
        [("name", pa.string()), ("doc_id", pa.int64()), *[(t, pa.string()) for t in texts], ("verified", pa.bool_()), ("steps", steps)]
    )
    columns = ", ".join(f"{t} string" for t in texts)
    return blocks.mapInArrow(prove, f"name string, doc_id long, {columns}, verified boolean, steps {_STEP}")


def _with_entries(spark: SparkSession, path: str, layers: int, tops: DataFrame, entries: DataFrame) -> DataFrame:
    """The lowest blocks with their entries and the steps above them."""
    item = F.struct("rank", "name", "doc_id", "shown")
    number = F.floor(F.col("rank") / BLOCK_LEAVES).alias("block")
    grouped = entries.groupBy("tree", number).agg(F.array_sort(F.collect_list(item)).alias("entries"))
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks-0").select("tree", "block", "n", "height", "nodes")
    return blocks.join(_steps_down(spark, path, layers, tops), ["tree", "block"]).join(grouped, ["tree", "block"])


def verify_documents(shown: DataFrame, path: str) -> DataFrame:
    """Check documents against the manifest under ``path``.

    One row for each document of the manifest: ``doc_id, leaf, subroot`` (of its language),
    ``root, proof_sha256`` (of all siblings on the way to the root), ``folded_root`` (what the
    document shown under this ``doc_id`` leads to with those siblings) and ``verified``. A
    document that is not shown has a null ``folded_root`` and is not verified. Rows that share
    a ``doc_id`` are matched in the order of their leaves.
    """
    spark = shown.sparkSession
    layers = spark.read.parquet(f"{path}/layers").first()
    if not layers:
        raise ValueError(f"{path} holds no manifest")

    languages = f"{path}/languages"
    top = _tops(spark, languages, layers.languages)
    no_steps = F.array().cast(_STEP).alias("steps")
    top = top.select("tree", "layer", F.col("top").alias("subroot"), F.col("top").alias("root"), no_steps)
    named = spark.read.schema(_ENTRY).parquet(f"{languages}/entries").withColumn("shown", F.lit(None).cast("string"))
    of_languages = _proofs(_with_entries(spark, languages, layers.languages, top, named))
    of_languages = of_languages.select(F.col("name").alias("tree"), F.col("leaf").alias("subroot"), "root", "steps")

    documents = f"{path}/documents"
    tops = _tops(spark, documents, layers.documents).select("tree", "layer").join(of_languages, "tree").checkpoint()
    leaves = shown.select(F.col("doc_id").cast("long").alias("doc_id"), row_digest().alias("leaf")).select("*", _copy())
    leaves = leaves.select(F.col("doc_id").alias("shown_id"), F.col("copy").alias("shown_copy"), F.col("leaf").alias("shown"))
    entries = spark.read.schema(_ENTRY).parquet(f"{documents}/entries")
    same = F.col("doc_id").eqNullSafe(F.col("shown_id")) & (F.col("copy") == F.col("shown_copy"))
    entries = entries.join(leaves, same, "left")
    return _proofs(_with_entries(spark, documents, layers.documents, tops, entries)).drop("name", "steps")
