"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents. A document's virtual finish time
is the number of words its source has sent by then, divided by the source's
target. Serving documents in order of finish time keeps all sources at the same
fraction of their targets, and the mix ends when the total budget is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from ..sources.tables import read_table
from .rows import numbered, running_total, word_count

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
EPOCHS = 2


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   epochs: int = EPOCHS) -> DataFrame:
    """Words to take from each source, given ``sizes`` (source, source_size).

    Sources in code-point order, NULL last, weigh ``weights``, repeating, and
    share ``budget`` times all words. No target exceeds ``epochs`` times its
    source; the excess goes to the other sources by weight. That leaves every
    target at the smaller of its limit and weight times one common level. The
    level is found by filling sources in order of limit per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    filled = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (sizes
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.row_number().over(by_name) - 1) % len(weights) + 1))
            .withColumn("limit", F.col("source_size") * float(epochs))
            .withColumn("need", F.col("limit") / F.col("weight"))
            .withColumn("level",
                        (F.sum("source_size").over(everything) * budget
                         - F.coalesce(F.sum("limit").over(filled), F.lit(0.0)))
                        / (F.sum("weight").over(everything)
                           - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("need"), F.col("level")))
                        .over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
                    .alias("target")))


def fair_queue(rows: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
               epochs: int = EPOCHS) -> DataFrame:
    """How often the mix takes each row of ``rows`` (row_id, source, shuffled, size).

    Returns row_id, source_size, target and copies (0 to ``epochs``). A source is
    read again from the start, in the same order, once it is used up.
    """
    queued = running_total(rows, ["source"], ["shuffled", "row_id"], "size", "sent")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, budget, epochs).withColumnRenamed("source", "_source")
    finish = F.coalesce(F.try_divide(F.col("epoch") * F.col("source_size") + F.col("sent"),
                                     F.col("target")), F.lit(0.0))
    served = checkpoint(
        queued.join(targets, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
              .select("row_id", "shuffled", "size", "source_size", "target", "epoch",
                      finish.alias("finish")))
    mixed = running_total(served, [], ["finish", "epoch", "shuffled", "row_id"], "size", "total")
    taken = F.col("total") <= F.ceil(F.col("total_of_all") * (budget / epochs))
    return mixed.groupBy("row_id").agg(F.first("source_size").alias("source_size"),
                                       F.first("target").alias("target"),
                                       F.count_if(taken).cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                epochs: int = EPOCHS, seed: int = 0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document that is taken twice appears twice. Rows of a NULL source form a
    source of their own. NULL and empty texts hold no words; they cost nothing
    and come along when their turn does. Repeated rows are documents of their
    own. Reruns agree. An empty table gives no rows.
    """
    rows = numbered(docs, "mix_sources", source=F.col("source"), size=word_count(F.col("text")),
                    shuffled=F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")))
    copies = fair_queue(rows.select("row_id", "source", "shuffled", "size"),
                        weights, budget, epochs).where("copies > 0").select("row_id", "copies")
    return (rows.join(copies, "row_id")
                .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
                .select("row.*"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = numbered(docs, "mix_documents", doc_id=F.col("doc_id"), source=F.col("source"),
                    size=F.col("size"), shuffled=F.xxhash64(F.lit(0), F.col("doc_id")))
    taken = fair_queue(rows.select("row_id", "source", "shuffled", "size"))
    return rows.join(taken, "row_id").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))
