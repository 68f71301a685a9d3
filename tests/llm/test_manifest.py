"""The Merkle manifest, checked against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from gradewise.llm.manifest import (folded, proof_digest, row_digest, verify_received,
                                    with_proofs)


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _row(*values):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(leaves, fanout):
    """Root, and for each leaf the siblings from the bottom up."""
    proofs, nodes, under = [""] * len(leaves), list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        groups = range(0, len(nodes), fanout)
        for g in groups:
            for k in range(g, min(g + fanout, len(nodes))):
                siblings = "".join(nodes[g:k] + nodes[k + 1:g + fanout])
                for leaf in under[k]:
                    proofs[leaf] += siblings
        nodes, under = ([_digest(*nodes[g:g + fanout]) for g in groups],
                        [sum(under[g:g + fanout], []) for g in groups])
    return nodes[0], proofs


def _manifest(rows, fanout=3):
    """(doc_id, leaf, subroot, root, digest of the proof) of (source, doc_id, leaf)."""
    first = lambda v: (v is not None, v if v is not None else 0)
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    parts = [sorted((r[1:] for r in rows if r[0] == s), key=lambda r: (first(r[0]), r[1]))
             for s in sources]
    trees = [_tree([leaf for _, leaf in part], fanout) for part in parts]
    root, above = _tree([t[0] for t in trees], fanout)
    return [(i, leaf, subroot, root, _digest(proof + upper))
            for part, (subroot, proofs), upper in zip(parts, trees, above)
            for (i, leaf), proof in zip(part, proofs)]


def _sorted(rows):
    return sorted(rows, key=lambda r: ((r[0] is not None, r[0] or 0), r[1:]))


@pytest.mark.parametrize("sizes, fanout", [
    ({"a": 1}, 3), ({"a": 1, "b": 1}, 3), ({None: 5, "": 3, "B": 28, "a": 1, "é": 10}, 3),
    ({"x": 9}, 2), ({f"s{i}": 1 + i % 4 for i in range(30)}, 4)])
def test_manifest(spark, sizes, fanout):
    rows = [(source, i * 3 % 101, _digest(str(source), str(i)))
            for source, n in sizes.items() for i in range(n)]
    random.Random(5).shuffle(rows)
    docs = spark.createDataFrame([(*r, "own") for r in rows],
                                 "source string, doc_id bigint, leaf string, root string")
    got = with_proofs(docs, fanout=fanout)
    assert got.columns == ["source", "doc_id", "leaf", "subroot", "root", "proof"]
    found = got.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")),
                       folded(F.col("leaf"), F.col("proof")).alias("again")).collect()
    assert _sorted(tuple(r)[:5] for r in found) == _sorted(_manifest(rows, fanout))
    assert all(r.again == r.root for r in found)


def test_received_texts(spark):
    """Texts as they arrived are made up: some unchanged, some cut."""
    rows = [(i, "ab"[i % 2] if i % 5 else None, None if i % 7 == 0 else "en", i,
             None if i % 11 == 0 else f"téxt\n{i}") for i in range(40)]
    rows += [rows[3], (None, "a", "en", None, "")]
    received = [r[4][:3] if r[4] and r[3] and r[3] % 3 == 0 else r[4] for r in rows]
    docs = spark.createDataFrame([(*r, x) for r, x in zip(rows, received)],
                                 "doc_id bigint, source string, lang string, n_chars bigint, "
                                 "text string, received_text string")
    got = verify_received(docs).collect()
    want = _manifest([(r[1], r[0], _row(r[0], r[1], r[2], r[3], r[4])) for r in rows])
    assert _sorted(tuple(r)[:5] for r in got) == _sorted(want)
    damaged = {r[0] for r, x in zip(rows, received) if x != r[4]}
    assert damaged and all(r.verified == (r.doc_id not in damaged) for r in got)


def test_values_are_written_apart(spark):
    frame = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", None)],
                                  "x string, y string")
    got = [r[0] for r in frame.select(row_digest(F.col("x"), F.col("y"))).collect()]
    assert len(set(got)) == 5 and got[0] == _row("a", "bc") and got[4] == _row("", None)


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "source string, doc_id bigint, leaf string")
    assert with_proofs(docs).count() == 0
