"""Removing lines that many documents share, such as menus, notices and licences.

Lines are compared by their key: without white space at both ends, and in lower case.
Keys are hashed, the distinct documents of each hash are counted, and every document
loses its lines with a common key, except the first document that holds it.

Texts stay where they are while lines are counted: only hashes, ids and line numbers
are shuffled, and each document is put together again from the numbers of its lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint
from ..sources.tables import read_table
from .rows import stored

SPACE = " \t\n\x0b\f\r"
COMMON = 1000  # a line that makes up over one in so many lines is looked up by broadcast

# The same result for `documents`, for tests.
SHARED_LINES_SQL = r"""
with lines as (
  select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as place
  from documents),
keys as (
  select *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
  from lines),
shared as (
  select key, min(doc_id) as first from keys where length(key) >= 10
  group by key having count(distinct doc_id) >= 2),
judged as (
  select k.*, s.first is not null and s.first <> k.doc_id as dropped
  from keys k left join shared s using (key))
select doc_id, count(*) as n_lines, count(*) filter (dropped) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by place) filter (not dropped), '')) as kept_sha256
from judged group by doc_id"""


def line_keys(text: Column) -> Column:
    """Every line of a text in lower case (A to Z only); NULL is one empty line."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(lower, "\n")


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_documents: int = 2,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without shared lines, and ``n_lines`` (before) and ``n_dropped``.

    A line goes if its key has at least ``min_chars`` characters and occurs in at least
    ``min_documents`` documents; the document with the smallest id keeps it, as often as
    it has it. Rows with the same id are one document, so repeated rows do not make a
    line common; rows with a NULL id are one document too, which comes first. A NULL text
    stays NULL and counts as one empty line. An empty table stays empty. Columns named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    # A struct is never NULL, so rows without an id meet in groups and joins like others.
    rows = docs.select(F.struct(F.col(doc_id)).alias("doc"), F.xxhash64(text).alias("version"),
                       F.col(text).alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    key = F.btrim("line", F.lit(SPACE))
    # Two hashes with different seeds: 128 bits tell apart the lines of any corpus.
    lines = stored(rows.select("doc", "version", F.posexplode(line_keys(F.col("text")))
                               .alias("place", "line"))
                       .where(F.length(key) >= min_chars)
                       .select("doc", "version", "place",
                               F.struct(F.xxhash64(key).alias("a"),
                                        F.xxhash64(F.lit(1), key).alias("b")).alias("hash")),
                   "line_hashes")
    shared = checkpoint(
        lines.select("hash", "doc").distinct()
             .groupBy("hash").agg(F.count("*").alias("documents"), F.min("doc").alias("first"))
             .where(F.col("documents") >= min_documents))
    dropped = (_looked_up(lines, shared).where("doc != first")
               .groupBy("doc", "version").agg(F.collect_set("place").alias("dropped")))
    return (rows.join(dropped, ["doc", "version"], "left")
                .select("row", *_without(F.split("text", "\n"), F.col("dropped")))
                .select(*[(F.col("kept") if c == text else F.col("row")[c]).alias(c)
                          for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")],
                        "n_lines", "n_dropped"))


def _looked_up(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """``lines`` whose hash is in ``shared`` (hash, documents, first), with its ``first``.

    One line may stand in a third of all documents. Such lines are few, ``COMMON`` at most,
    so they are broadcast; no other line is frequent enough to fill a task.
    """
    common = F.col("documents") * COMMON > lines.count()
    marked = lines.join(F.broadcast(shared.where(common).select("hash", "first")), "hash", "left")
    others = shared.where(~common).select("hash", "first")
    return (marked.where("first is not null")
                  .union(marked.where("first is null").drop("first").join(others, "hash")
                               .select(*marked.columns)))


def _without(lines: Column, dropped: Column) -> list[Column]:
    """The text without the lines at the places ``dropped`` (NULL: none), and both counts."""
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    left = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
    return [F.when(dropped.isNull(), F.col("text")).otherwise(left).alias("kept"),
            F.greatest(F.size(lines), F.lit(1)).cast("bigint").alias("n_lines"),
            F.when(dropped.isNull(), 0).otherwise(F.size(dropped)).cast("bigint").alias("n_dropped")]


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses, and a checksum of what it keeps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
