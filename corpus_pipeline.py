"""From raw documents to training shards, in five stages.

Each stage works on everything its predecessor kept. Stages are functions of
(spark, docs, data_dir); their result is written and read again before the next
one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradewise.llm.decontamination import drop_copies
from gradewise.llm.mixing import mix_sources
from gradewise.llm.quality import keep_good
from gradewise.llm.rows import stored
from gradewise.llm.sharding import shard_rows
from gradewise.llm.simhash import drop_near_duplicates
from gradewise.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, words=3, radius=3)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_copies(docs, read_table(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mix_sources(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document of the mix with its shard and its place in it."""
    return shard_rows(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
