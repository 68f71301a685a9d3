"""Lines shared by documents, checked against plain Python and SQL."""

from __future__ import annotations

import os
import string
from collections import defaultdict

import duckdb

from gradewise.llm.lines import SHARED_LINES_SQL, SPACE, dedup_documents, drop_shared_lines

SCHEMA = "doc_id bigint, text string, n_lines string, doc string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _kept(rows, least=10, documents=2):
    """For each (doc_id, text): the text left, lines before, and lines dropped."""
    key = lambda line: line.strip(SPACE).translate(LOWER)
    rank = lambda i: (i is not None, i or 0)
    owners = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            owners[key(line)].add(rank(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < least or len(owners[key(x)]) < documents
                or min(owners[key(x)]) == rank(i)]
        out.append((i, None if text is None else "\n".join(left), len(lines), len(lines) - len(left)))
    return out


def _order(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x or 0) if not isinstance(x, str)
                                            else (True, x) for x in r))


def _compare(spark, rows, **limits):
    docs = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)
    got = drop_shared_lines(docs, **{f"min_{k}": v for k, v in limits.items()})
    assert got.columns == ["doc_id", "text", "doc", "n_lines", "n_dropped"]
    found = got.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert _order(map(tuple, found)) == _order(_kept(rows, limits.get("chars", 10),
                                                     limits.get("documents", 2)))


ROWS = [
    (3, "Subscribe to our news\nfirst own line\nshort\n"), (1, "\tSUBSCRIBE to our News \nother own line"),
    (7, "Subscribe to our news\nSubscribe to our news\nshort"), (2, "École française"),
    (4, "école française\nÉcole Française"), (5, ""), (6, None), (8, "\n\n"),
    (1, "\tSUBSCRIBE to our News \nother own line"),  # a repeated row
    (9, "twice in one document\ntwice in one document"), (None, "without an id, it comes first"),
    (None, None), (10, "Without an id, it comes first\nkept"), (11, "first own line\r\nfirst own line"),
    (12, "0123456789\n012345678"), (13, "0123456789\n012345678"), (14, "kept\n" * 3 + "0123456789")]


def test_shared_lines_go(spark):
    _compare(spark, ROWS)
    _compare(spark, ROWS, chars=1, documents=3)


def test_a_line_of_a_great_many_documents(spark):
    _compare(spark, [(i, f"All rights reserved\nline of document {i}") for i in range(3000)])


def test_an_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_match_sql(spark, mid_dir):
    path = os.path.join(mid_dir, "documents.parquet")
    con = duckdb.connect()
    con.execute(f"create view documents as select * from read_parquet('{path}')")
    want = con.execute(SHARED_LINES_SQL).fetchall()
    got = dedup_documents(spark, mid_dir).collect()
    assert sorted(map(tuple, got)) == sorted(want) and sum(r.n_dropped for r in got)
