"""Approximate answers over a very large history, from mergeable sketches.

Each of these aggregates combines map-side: executors build a small sketch
per group (HyperLogLog++ registers, a quantile summary) and only those
sketches cross the network, so cost does not grow with group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.features import GROUPS, SCORE_COLUMNS
from ..sources.tables import read_table

# Relative standard deviation of the distinct-count sketch; 1% keeps every
# school's estimate well inside a 5% error band.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
PROBABILITY_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]
BUSY_SHARE = 0.01


def approx_students_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct students (non-NULL global ids) per school with predictions."""
    preds = read_table(spark, data_dir, "predictions").filter(F.col("org_id").isNotNull())
    return preds.groupBy("org_id").agg(
        F.approx_count_distinct("global_student_id", DISTINCT_RSD).cast("bigint")
         .alias("students_estimate"))


def probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the saved pass probability per class group."""
    preds = read_table(spark, data_dir, "predictions").filter(
        F.col("class_group").isNotNull() & F.col("probability").isNotNull())
    qs = preds.groupBy("class_group").agg(
        F.percentile_approx("probability", PROBABILITY_QUANTILES, QUANTILE_ACCURACY).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in PROBABILITY_QUANTILES]).alias("q"),
                         F.col("_v").alias("value"))
    return (qs.select("class_group", F.explode(pairs).alias("_p"))
              .select("class_group", F.col("_p.q").alias("q"),
                      F.col("_p.value").cast("double").alias("value")))


MARK_MEASURES = SCORE_COLUMNS + ["absence_days"]


def mark_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each mark and of absences per class
    group of the training file, with the exact count of values."""
    students = read_table(spark, data_dir, "students").filter(F.col("class_group").isin(*GROUPS))
    long = students.select("class_group", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
        for m in MARK_MEASURES])).alias("_m")).select("class_group", "_m.measure", "_m.v")
    long = long.filter(F.col("v").isNotNull())
    agg = long.groupBy("class_group", "measure").agg(
        F.percentile_approx("v", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
        F.count(F.lit(1)).alias("rows"))
    return agg.select("class_group", "measure", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"), "rows")


def busiest_schools(spark: SparkSession, data_dir: str, min_share: float = BUSY_SHARE
                    ) -> DataFrame:
    """Schools (NULL is one) holding at least ``min_share`` of all predictions.

    Rows per school are counted with a map-side-combined aggregate, whose
    output has one row per school; the total is a scalar subquery over it.
    """
    per_school = (read_table(spark, data_dir, "predictions")
                  .groupBy("org_id").agg(F.count(F.lit(1)).alias("rows_estimate")))
    total = per_school.select(F.sum("rows_estimate")).scalar()
    return (per_school.withColumn("share_estimate", F.col("rows_estimate") / total)
                      .filter(F.col("share_estimate") >= F.lit(min_share)))
