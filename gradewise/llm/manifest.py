"""A Merkle manifest of a table: one digest that proves every row.

Rows are the leaves of one tree for each group, and the roots of the groups are the
leaves of a tree above them. Each level is one aggregation: conditional aggregates
spread the children of a parent into ``fanout`` columns. All columns together give the
parent's digest; all but a child's own give its siblings, which are the child's proof
at that level. Whoever holds a row, its proof and the root can tell whether the row is
the one that was listed, without reading anything else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint
from .rows import running_total, stored

NO_PROOF = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes before it, and ``-`` for NULL,
    so that no two rows are written alike."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                    for t in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to through its siblings."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings, from the leaf's to those below the root."""
    return digest(F.array_join(F.transform(proof, lambda x: F.concat(x["before"], x["after"])), ""))


def _siblings(slots: list[Column], own: int) -> Column:
    def joined(some: list[Column]) -> Column:
        return F.concat(F.lit(""), *[F.coalesce(s, F.lit("")) for s in some])
    return F.array(F.struct(joined(slots[:own]).alias("before"), joined(slots[own + 1:]).alias("after")))


def _climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Levels and roots of all trees in ``nodes`` (tree, place, size, node), where ``node``
    is a struct with a ``digest``, and ``size`` the number of nodes of the tree.

    A level holds one row for each parent: (tree, place, size, slot_0, slot_1, ...). The
    roots are (tree, height, digest). Levels shrink by ``fanout``, so all of them together
    are written for half the cost of the first one or less.
    """
    nodes = checkpoint(nodes)
    widest = nodes.agg(F.max("size")).first()[0] or 0
    levels, roots = [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("height"),
                                                    "node.digest"))
        if widest <= 1:
            break
        slot = F.col("place") % fanout
        level = checkpoint(
            nodes.where("size > 1")
                 .groupBy("tree", F.floor(F.col("place") / fanout).alias("place"))
                 .agg(F.ceil(F.max("size") / fanout).alias("size"),
                      *[F.first(F.when(slot == k, F.col("node")), ignorenulls=True).alias(f"slot_{k}")
                        for k in range(fanout)]))
        levels.append(level)
        whole = digest(*[F.coalesce(f"slot_{k}.digest", F.lit("")) for k in range(fanout)])
        nodes = level.select("tree", "place", "size", F.struct(whole.alias("digest")).alias("node"))
        widest = -(-widest // fanout)
    every = roots[0]
    for some in roots[1:]:
        every = every.union(some)
    return levels, every


def _descend(levels: list[DataFrame], leaves: DataFrame, roots: DataFrame, fanout: int) -> DataFrame:
    """All leaves as (node, head, proof), from ``roots`` (tree, height, head, proof), where
    ``head`` goes to every leaf of the tree unchanged. Trees of one leaf are in ``leaves``."""
    def of_height(h: int) -> DataFrame:
        return roots.where(F.col("height") == h).select(
            "tree", F.lit(0).cast("bigint").alias("place"), "head", "proof")

    known = of_height(len(levels))
    for height in reversed(range(len(levels))):
        slots = [F.col(f"slot_{k}.digest") for k in range(fanout)]
        children = F.array(*[F.struct((F.col("place") * fanout + k).alias("place"),
                                      F.col(f"slot_{k}").alias("node"),
                                      F.concat(_siblings(slots, k), "proof").alias("proof"))
                             for k in range(fanout)])
        below = (levels[height].join(known, ["tree", "place"])
                               .select("tree", "head", F.explode(F.filter(
                                   children, lambda c: c["node"].isNotNull())).alias("child")))
        if height:
            known = (below.select("tree", "child.place", "head", "child.proof")
                          .union(of_height(height)))
    alone = leaves.where("size = 1").join(of_height(0).drop("place"), "tree")
    rows = alone.select("node", "head", "proof")
    return below.select("child.node", "head", "child.proof").union(rows) if levels else rows


def _placed(rows: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` with their 0-based ``place`` among the ``size`` rows of their group."""
    placed = running_total(rows.withColumn("one", F.lit(1).cast("bigint")), groups, order, "one", "rank")
    return placed.select(*rows.columns, (F.col("rank") - 1).alias("place"),
                         F.col("rank_of_all").alias("size"))


def with_proofs(rows: DataFrame, group: str = "source", order: str = "doc_id", leaf: str = "leaf",
                fanout: int = 3) -> DataFrame:
    """``rows`` with the digest of their group (``subroot``), of the table (``root``), and
    their ``proof``: for each level, from the leaf up, what stands before and after the
    node among its siblings.

    ``leaf`` names the column with the row's own digest. Leaves ascend by ``order`` in
    their group, and groups by their name; NULL comes first in both and is a value like
    any other. Rows that are equal in ``order`` follow by digest, so rows that are equal
    throughout have a place each, and reruns agree. An empty table gives no rows. Columns
    named ``subroot``, ``root`` or ``proof`` are replaced.
    """
    held = stored(rows.select(
        F.struct(F.col(group)).alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("leaf"),
        F.struct(F.col(leaf).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in rows.columns])
                 .alias("row")).alias("node")), "manifest_leaves")
    leaves = checkpoint(_placed(held, ["tree"], ["order", "leaf"])
                        .select("tree", "place", "size", "node"))
    levels, subroots = _climb(leaves, fanout)
    tops = (_placed(subroots, [], ["tree"])
            .select(F.lit(0).alias("tree"), "place", "size",
                    F.struct("digest", F.col("tree").alias("group"), "height").alias("node")))
    tops = checkpoint(tops)
    upper, root = _climb(tops, fanout)
    heads = _descend(upper, tops, root.select("tree", "height", F.col("digest").alias("head"),
                                              F.array().cast(NO_PROOF).alias("proof")), fanout)
    heads = checkpoint(heads.select(
        F.col("node.group").alias("tree"), "node.height",
        F.struct(F.col("node.digest").alias("subroot"), F.col("head").alias("root")).alias("head"),
        "proof"))
    proven = _descend(levels, leaves, heads, fanout)
    return proven.select(*[F.col("node.row")[c].alias(c) for c in rows.columns
                           if c.lower() not in ("subroot", "root", "proof")], "head.*", "proof")


def verify_received(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Prove each document of ``docs`` and check the text that arrived for it.

    ``docs`` holds the documents as listed and, in the column ``received``, each text as it
    arrived. The leaf of what arrived is folded with the listed siblings; ``verified`` tells
    whether that gives the root.
    """
    def leaf(text: str) -> Column:
        return row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])

    proven = with_proofs(docs.select("doc_id", "source", leaf("text").alias("leaf"),
                                     leaf(received).alias("arrived")))
    return proven.select("doc_id", "leaf", "subroot", "root",
                         proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded(F.col("arrived"), F.col("proof")).alias("folded_root")) \
                 .withColumn("verified", F.col("folded_root") == F.col("root"))
