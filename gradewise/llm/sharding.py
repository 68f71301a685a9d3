"""Cutting a corpus into shards that all hold the same mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled with
a seed and ranked; a row's place in the whole corpus is its rank as a fraction
of its source. Sorting by that fraction deals every source out evenly, so equal
cuts of the sorted rows are shards with the corpus's own mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint
from ..sources.tables import read_table
from .rows import numbered, running_total


def shard_rows(docs: DataFrame, shards: int = 16, seed: int = 0, source: str = "source",
               identity: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (0 to ``shards`` - 1) and its
    ``slot`` in that shard (gapless from 0).

    Shards differ by one row at most. Rows of a NULL source form a source of
    their own. The shuffle follows the ``identity`` columns, so reruns agree;
    rows equal in all of them are interchangeable, and each gets a slot. NULL
    and empty texts are rows like any other. An empty table gives no rows.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = numbered(docs, "shard_rows", source=F.col(source),
                    shuffled=F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]))
    ranked = running_total(rows.select("row_id", "source", "shuffled", F.lit(1).alias("one")),
                           ["source"], ["shuffled", "row_id"], "one", "rank")
    placed = running_total(
        checkpoint(ranked.select("row_id", "shuffled", "one",
                                 ((F.col("rank") - 0.5) / F.col("rank_of_all")).alias("fraction"))),
        [], ["fraction", "shuffled", "row_id"], "one", "position")
    before, total = F.col("position") - 1, F.col("position_of_all")
    shard = F.floor(before * shards / total)
    slots = placed.select("row_id", shard.cast("int").alias("shard"),
                          (before - F.ceil(shard * total / shards)).cast("bigint").alias("slot"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return rows.join(slots, "row_id").select(*kept, "shard", "slot")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts: size, checksum and place of each."""
    text = F.col("text")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return shard_rows(docs, identity=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
