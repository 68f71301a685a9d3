"""Row identities and running totals shared by the corpus operators.

A corpus table may hold NULL ids, repeated rows and columns of any name. The
operators therefore give every row a number of their own and keep the original
columns together in one struct, so no helper column can clash with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint, run_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The written table cuts lineage and outlives the executors that computed it. Whole
    texts go through here, so it is packed tighter than Spark does by default.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def numbered(df: DataFrame, job: str, **extra: Column) -> DataFrame:
    """The rows of ``df`` as ``row`` (a struct), with a unique ``row_id`` and the
    columns in ``extra``, stored so that the numbers stay as they are."""
    return stored(df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                            F.monotonically_increasing_id().alias("row_id"),
                            *[c.alias(name) for name, c in extra.items()]), job)


def running_total(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: str,
                  name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` up to and including the row in ``order``
    within ``groups``, and ``name_of_all``, the sum over the whole group.

    A range sort deals the rows out evenly, whatever the size of a group. Sums
    run within each range, and the sums of the ranges before it are added, so no
    task sees a whole group. NULL groups count as one group. ``order`` should be
    total for repeatable results.
    """
    keys = [*groups, "_range"]
    ranged = checkpoint(df.repartitionByRange(*groups, *order)
                          .withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("_range")
    sums = (ranged.groupBy(*keys).agg(F.sum(value).alias("_sum"))
                  .select(*[F.col(k).alias(f"_{k}") for k in keys],
                          (F.sum("_sum").over(earlier) - F.col("_sum")).alias("_before"),
                          F.sum("_sum").over(Window.partitionBy(*groups)).alias(f"{name}_of_all")))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (ranged.withColumn(name, F.sum(value).over(within))
                  .join(sums, same)
                  .withColumn(name, F.col(name) + F.col("_before"))
                  .drop("_range", "_before", *[f"_{k}" for k in keys]))
