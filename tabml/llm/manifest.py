"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs.

Rows are the leaves of a tree in which up to eight neighbours share a parent. Each group of rows
(say, a language) has its own tree, and the trees' roots are the leaves of a last one. Digests
travel as messages to the labels of nodes, and nodes are worked off in the order of their labels,
so all that a node needs has arrived when its turn comes. Upwards, children send their digests to
their parent; downwards, in reversed order, a parent sends each child what its proof needs from above.

No task holds a whole tree. The sort of a shuffle is the queue between blocks of 8^4 leaves, and a heap
is the queue within a block. The blocks' roots are the leaves of the next, far smaller round.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.common import checkpointed

RUN = 8
#: Height of a block: 8^4 leaves are worked off in one go.
LEVELS = 4

#: what stands before and after a node among its siblings' digests
Siblings = tuple[str, str]

_PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def fold_block(leaves: list[str], levels: int) -> list[list[str]]:
    """The digests of each level, from the leaves to the root `levels` above them."""
    nodes = [leaves]
    queue = [(1, i // RUN, i, leaf) for i, leaf in enumerate(leaves)] if levels else []
    while queue:
        level, number = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, number):
            children.append(heapq.heappop(queue)[3])
        if level == len(nodes):
            nodes.append([])
        nodes[level].append(sha256("".join(children).encode()).hexdigest())
        if level < levels:
            heapq.heappush(queue, (level + 1, number // RUN, number, nodes[level][-1]))
    return nodes


def prove_block(nodes: list[list[str]], above: list[Siblings]) -> list[list[Siblings]]:
    """Each leaf's siblings, level by level up to the root of all. `above`: those of the block's root."""
    proofs = [above]
    for children in reversed(nodes[:-1]):
        received, proofs = proofs, []
        for parent, proof in enumerate(received):
            run = children[parent * RUN:(parent + 1) * RUN]
            proofs += [[("".join(run[:i]), "".join(run[i + 1:])), *proof] for i in range(len(run))]
    return proofs


def _height(block: int, leaves: int, levels: int) -> int:
    """A tree of one block ends where one node remains; the blocks of larger trees are all equally high."""
    return levels if block else next(h for h in range(levels + 1) if RUN**h >= leaves)


def _cut(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("_block", F.expr(f"_number div {RUN**levels}"))


def _by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("_tree", "_block").sortWithinPartitions("_tree", "_block", "_number")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[dict]]]:
    """(tree, block, rows) of sorted rows."""
    key, rows = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if (own := (row["_tree"], row["_block"])) != key:
                if rows:
                    yield *key, rows
                key, rows = own, []
            rows.append(row)
    if rows:
        yield *key, rows


def _fold(nodes: DataFrame, levels: int) -> DataFrame:
    """The roots of the blocks of `nodes` (_tree, _number, leaf), as such a table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree, block, rows in _blocks(batches):
            root = fold_block([r["leaf"] for r in rows], _height(block, len(rows), levels))[-1][0]
            yield pa.RecordBatch.from_pydict({"_tree": [tree], "_number": [block], "leaf": [root]})

    return _by_block(_cut(nodes.select("_tree", "_number", "leaf"), levels)).mapInArrow(run, "_tree long, _number long, leaf string")


def _rounds(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """`nodes`, the roots of their blocks, the roots of those, and so on until each tree is one node."""
    out = [nodes]
    while not out[-1].filter("_number > 0").isEmpty():
        out.append(checkpointed(_fold(out[-1], levels)))
    return out


def _prove(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """`nodes` with `subroot` and `proof`; `above` has both for the root of each block.

    What comes from above is sorted before the block's own rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types: list[pa.Schema] = []

        def noting_types() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = [f for f in batch.schema if f.name not in ("_block", "proof")]
                types[:] = [pa.schema([*kept, pa.field("proof", _PROOF)])]
                yield batch

        for _, block, (first, *rows) in _blocks(noting_types()):
            known = [(s["left"], s["right"]) for s in first["proof"]]
            nodes = fold_block([r["leaf"] for r in rows], _height(block, len(rows), levels))
            found = [{**row, "subroot": first["subroot"], "proof": [{"left": a, "right": b} for a, b in proof]}
                     for row, proof in zip(rows, prove_block(nodes, known), strict=True)]
            for i in range(0, len(found), 1024):
                yield pa.RecordBatch.from_pylist(found[i:i + 1024], types[0])

    sent = above.select("_tree", F.col("_number").alias("_block"), F.lit(-1).cast("long").alias("_number"), "subroot", "proof")
    kept = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)
    return _by_block(_cut(nodes, levels).unionByName(sent, allowMissingColumns=True)).mapInArrow(
        run, f"{kept}, subroot string, proof array<struct<left: string, right: string>>")


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds `_tree`, the group's place among all groups (null first), and `_number`, the row's place in its group.

    Of each sorted partition, only how many groups it holds and how far the last one goes reaches the driver.
    """
    by = [F.col(group).asc_nulls_first(), *order, "_tie"]
    placed = checkpointed(rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
                          .drop("_tie").withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33).alias("part")
    runs = placed.groupBy(part, group).agg(F.count("*").alias("n"), F.min("_place").alias("first"))
    ends = runs.groupBy("part").agg(F.count("*").alias("groups"), F.min_by(F.struct(group), "first").alias("first"),
                                    F.max_by(F.struct(group, "n"), "first").alias("last")).orderBy("part").collect()
    starts, tree, number, before = {}, -1, 0, None
    for own in ends:
        if before is None or before[0] != own["first"][0]:
            tree, number = tree + 1, 0
        starts[own["part"]] = tree, number
        tree += own["groups"] - 1
        number = own["last"]["n"] + (number if own["groups"] == 1 else 0)
        before = own["last"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, number, before, begun = 0, 0, None, False
        for batch in batches:
            trees, numbers = [], []
            for own in batch[group].to_pylist():
                if not begun:
                    (tree, number), begun = starts[batch["_place"][0].as_py() >> 33], True
                elif own != before:
                    tree, number = tree + 1, 0
                trees.append(tree)
                numbers.append(number)
                number, before = number + 1, own
            kept = [name for name in batch.schema.names if name != "_place"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(trees, pa.int64()), pa.array(numbers, pa.int64())],
                                             names=[*kept, "_tree", "_number"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in placed.drop("_place").dtypes)
    return placed.mapInArrow(run, f"{kinds}, _tree long, _number long")


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: of each value its length in bytes, a colon and the value as text, or a dash for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of a proof's digests, joined from the leaf's siblings to those below the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to. It equals the manifest's root only if the row is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda own, s: F.sha2(F.concat(s["left"], own, s["right"]), 256))


def dataset_manifest(rows: DataFrame, columns: list[str], group: str, order: str, keep: tuple[str, ...] = (),
                     levels: int = LEVELS) -> DataFrame:
    """(order, *keep, leaf, subroot, root, proof) for each row of `rows`.

    A leaf is the digest of `columns`. Leaves of one `group` (null is a group) are ordered by `order`, and rows
    that agree in it by their digest, so that repeated rows and keys give the same tree however they are
    stored. A single row is its own subroot, and a single group's subroot is the root. An empty table gives
    no rows. Only the named columns are read; those to keep must not be named like a result.
    """
    kept = dict.fromkeys([order, *keep])
    leaves = _numbered(rows.select(*kept, F.col(group).alias("_group"), row_digest(*columns).alias("leaf")), "_group", [order, "leaf"])
    trees = _rounds(leaves.drop("_group"), levels)
    groups = _rounds(trees[-1].select(F.lit(0).cast("long").alias("_tree"), F.col("_tree").alias("_number"), "leaf"), levels)
    top = groups[-1].first()
    nothing = F.array().cast("array<struct<left: string, right: string>>")
    proven = groups[-1].select("_tree", "_number", F.col("leaf").alias("subroot"), nothing.alias("proof"))
    for nodes in reversed(groups):
        proven = _prove(nodes, proven, levels)
    proven = proven.select(F.col("_number").alias("_tree"), F.lit(0).cast("long").alias("_number"), F.col("leaf").alias("subroot"), "proof")
    for nodes in reversed(trees):
        proven = _prove(nodes, proven, levels)
    return proven.select(*kept, "leaf", "subroot", F.lit(top and top["leaf"]).cast("string").alias("root"), "proof")
