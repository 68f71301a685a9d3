"""Row numbers over a global order, and within groups, without a single-task window.

``row_number() over (order by ...)`` with no partition moves every row into
one task, and ``row_number() over (partition by org ...)`` puts all rows of
the largest school into one task. Both fail at scale. Instead:

1. sort globally (range partitioning spreads even one hot key over many
   partitions, since the sort key includes the order columns),
2. checkpoint the sorted rows to the shared checkpoint folder so partition
   boundaries are fixed and lineage is cut,
3. count rows per partition (one small row per partition) and turn the
   counts into offsets,
4. a row's global number is its partition's offset plus its position in the
   partition, read from ``monotonically_increasing_id``.

Numbers within a group are the global number minus the group's first number,
found by a partial aggregate (one row per group) joined back; Spark
broadcasts that side when it is small and splits skewed partitions when not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint

_PARTITION_SHIFT = 33  # monotonically_increasing_id = partition index << 33 | position


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number"
                      ) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... following ``order`` (which should be total)."""
    fixed = checkpoint(df.orderBy(*order))
    counts = (fixed.groupBy(F.spark_partition_id().alias("pid")).count()
                   .orderBy("pid").collect())
    offsets, running = [], 0
    for row in counts:
        offsets.extend([F.lit(int(row["pid"])), F.lit(running)])
        running += int(row["count"])
    if not offsets:
        return fixed.withColumn(name, F.lit(None).cast("bigint"))
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _PARTITION_SHIFT)
    offset = F.element_at(F.create_map(*offsets), pid)
    return fixed.withColumn(name, (offset + position + 1).cast("bigint"))


def row_number_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                      name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... within each group of ``groups`` following ``order``.

    NULL group values form a group of their own.
    """
    numbered = global_row_number(df, [F.col(g).asc_nulls_first() for g in groups] + list(order),
                                 "_gpos")
    starts = (numbered.groupBy(*groups).agg(F.min("_gpos").alias("_start"))
                      .select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_start"))
    cond = None
    for g in groups:
        c = numbered[g].eqNullSafe(starts[f"_g_{g}"])
        cond = c if cond is None else cond & c
    return (numbered.join(starts, cond, "inner")
                    .withColumn(name, (F.col("_gpos") - F.col("_start") + 1).cast("bigint"))
                    .drop("_gpos", "_start", *[f"_g_{g}" for g in groups]))


def with_previous(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Add ``previous``: ``columns`` of the row before it in its group, as a struct, and
    NULL for a group's first row. NULL group values form a group of their own.

    Rows are numbered globally and joined to themselves on the next number. That
    number is unique, so a group with a huge history never lands in one task.
    """
    numbered = global_row_number(df, [F.col(c).asc_nulls_first() for c in [*groups, *order]],
                                 "_pos")
    group = F.struct(*groups)
    before = numbered.select((F.col("_pos") + 1).alias("_next"), group.alias("_group"),
                             F.struct(*columns).alias("_before"))
    return (numbered.join(before, F.col("_pos") == F.col("_next"), "left")
                    .withColumn("previous", F.when(group.eqNullSafe(F.col("_group")),
                                                   F.col("_before")))
                    .drop("_pos", "_next", "_group", "_before"))
