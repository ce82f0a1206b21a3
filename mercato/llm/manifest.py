"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each that it belongs to them.

Every group of rows is a binary tree over their digests, and the groups' roots are the leaves of one more tree. The trees are
computed by time-forward processing: a node sends its digest ahead, through a priority queue ordered by node label, to its
parent, which finds its children's digests at the head of the queue when its turn comes. A sweep back
from the root then sends every node the steps of its proof. A queue reaches over the few levels above one block of
nodes; what leaves the block waits in a written table, which the next sweep reads in order of its labels. So a
tree of any size needs one short sweep for every twelve levels, and no task holds more than a block.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.ordering import numbered, stored

LEVELS = 12
#: Marks the place of a node's own digest in a step of its proof.
OWN = "*"


def record_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text, or a dash if it is null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def sent_up(digests: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digest of every node, by level and place, up to ``levels`` above the given ones."""
    nodes = {(0, i): d for i, d in enumerate(digests)}
    queue = [(1, i // 2, i, d) for i, d in enumerate(digests)] if levels else []
    while queue:
        label, children = queue[0][:2], ""
        while queue and queue[0][:2] == label:
            children += heappop(queue)[3]
        nodes[label] = _digest(children)
        if label[0] < levels:
            heappush(queue, (label[0] + 1, label[1] // 2, label[1], nodes[label]))
    return nodes


def sent_down(nodes: dict[tuple[int, int], str], levels: int, proof: str) -> list[str]:
    """The proof of every node of level 0, given that of the one at the top."""
    queue, proofs = [(-levels, 0, proof)], []
    while queue:
        level, place, proof = heappop(queue)
        if not level:
            proofs.append(proof)
            continue
        children = [c for c in (2 * place, 2 * place + 1) if (-level - 1, c) in nodes]
        for c in children:
            step = "".join(OWN if c == other else nodes[-level - 1, other] for other in children)
            heappush(queue, (level + 1, c, f"{step} {proof}" if proof else step))
    return proofs


def _levels(size: int, most: int) -> int:
    """How far a block of a tree of ``size`` nodes reaches up in one sweep."""
    return min(most, (size - 1).bit_length())


def _blocks(nodes: DataFrame, most: int) -> DataFrame:
    return nodes.withColumn("_block", F.shiftright("_place", most))


def _climbed(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` (_tree, _place, _size of the tree, _digest) and the tops of their blocks, again and again up to the roots."""
    def tops(block: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        size, levels = block["_size"][0].as_py(), _levels(block["_size"][0].as_py(), most)
        return pa.table({"_tree": block["_tree"][:1], "_place": block["_block"][:1], "_size": [-(-size >> most)],
                         "_digest": [sent_up(block["_digest"].to_pylist(), levels)[levels, 0]]})

    sweeps, size = [nodes], nodes.agg(F.max("_size")).first()[0] or 0
    while len(sweeps) == 1 or size > 1:
        below = _blocks(sweeps[-1].select("_tree", "_place", "_size", "_digest"), most)
        above = below.groupBy("_tree", "_block").applyInArrow(tops, "_tree string, _place long, _size long, _digest string")
        sweeps.append(stored(above, "nodes"))
        size = -(-size >> most)
    return sweeps


def _proved(sweeps: list[DataFrame], roots: DataFrame, most: int) -> DataFrame:
    """The lowest of ``sweeps`` with the proofs that a sweep back from ``roots`` sends, and what else ``roots`` say.

    ``roots`` has _tree, _place 0, and the columns proof, subroot and root.
    """
    def delivered(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        levels = _levels(block["_size"][0].as_py(), most)
        proofs = sent_down(sent_up(block["_digest"].to_pylist(), levels), levels, top["proof"][0].as_py())
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([top[name][0].as_py()] * len(block), pa.string()))
        return block.append_column("proof", pa.array(proofs, pa.string())).drop_columns(["_block", "_size", "_digest"])

    for nodes in reversed(sweeps[:-1]):
        blocks = _blocks(nodes, most)
        kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema if f.name not in ("_size", "_digest")]
        tops = roots.select("_tree", F.col("_place").alias("_block"), "proof", "subroot", "root")
        roots = (blocks.groupBy("_tree", "_block").cogroup(tops.groupBy("_tree", "_block"))
                 .applyInArrow(delivered, ", ".join([*kept, "subroot string", "root string", "proof string"])))
    return roots


def _sized(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the number of nodes of their tree."""
    sizes = stored(nodes.groupBy(F.col("_tree").alias("_of")).agg(F.count("*").alias("_size")), "sizes")
    return nodes.join(sizes, F.col("_tree") == F.col("_of")).drop("_of")


def with_proofs(rows: DataFrame, leaf: str, group: str, by: list[Column], levels: int = LEVELS) -> DataFrame:
    """``rows`` with ``subroot``, the root of their group's tree, ``root``, that of all groups, and ``proof``.

    ``leaf`` holds each row's digest. Leaves stand in the order ``by`` and then by digest; groups by their text in
    bytes, a null group first. A node is the digest of its two children's digests, or of its only child's; a tree of one
    node is that node. A proof has a step for every level up to the root: the digests of the node and its
    sibling, its own replaced by a mark (see :func:`folded`). Repeated rows are leaves of their own. An empty table stays
    empty. A sweep climbs ``levels`` levels, in blocks of 2^levels nodes. Columns named subroot, root or proof are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(rows.withColumns({"_tree": tree, "_digest": F.col(leaf)}), "leaves")
    sweeps = _climbed(_sized(numbered(leaves, [*by, F.col("_digest")], "_place", "_tree")), levels)
    subroots = numbered(sweeps[-1].select(F.col("_tree").alias("_group"), "_digest"), [F.col("_group")], "_place")
    upper = _climbed(stored(_sized(subroots.withColumn("_tree", F.lit(""))), "subroots"), levels)
    top = upper[-1].select("_tree", "_place", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("_digest").alias("root"))
    proved = _proved([upper[0].withColumn("_own", F.col("_digest")), *upper[1:]], top, levels)
    roots = stored(proved.select(F.col("_group").alias("_tree"), F.lit(0).cast("long").alias("_place"), "proof",
                                 F.col("_own").alias("subroot"), "root"), "roots")
    return _proved(sweeps, roots, levels).select(*rows.columns, "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest gives by the steps of its proof; it differs from the true one if the row was changed."""
    steps = F.filter(F.split(proof, " "), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(OWN), digest), 256))


def siblings(proof: Column) -> Column:
    """The digests that a proof adds on its way to the root, joined from the leaf upwards."""
    return F.translate(proof, f"{OWN} ", "")
