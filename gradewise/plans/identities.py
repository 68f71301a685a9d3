"""Who is who in the prediction history: students that were saved under two spellings.

A student's global id belongs to the exact name, school and class. A typing error, another
case or a second space therefore gives the same student a second id and a second history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.spelling import within_edits
from ..session import checkpoint
from ..sources.tables import read_table

CLASS = ["org_id", "class_level"]
NO_NAME = r"^(\s*|Unnamed Student|Student_[0-9]+)$"
MAX_EDITS = 2


def of_named_students(predictions: DataFrame) -> DataFrame:
    """Predictions of a known school and class whose student has a name of their own."""
    return predictions.where(F.col("org_id").isNotNull() & F.col("class_level").isNotNull()
                             & ~F.col("student_name").rlike(NO_NAME))


def compared_name(name: Column) -> Column:
    """A name without outer spaces, with single spaces inside, in lower case."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


def similar_students(predictions: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of spellings in one class that are at most ``edits`` edits apart, with the
    number of predictions under each; 0 edits if only case or spaces differ."""
    spelled = checkpoint(predictions.groupBy(*CLASS, "student_name").agg(F.count("*").alias("rows"))
                                    .withColumn("name", compared_name(F.col("student_name"))))
    same = (spelled.groupBy(*CLASS, "name").count().where("count > 1")
                   .select(*CLASS, F.col("name").alias("a"), F.col("name").alias("b"),
                           F.lit(0).alias("edits")))
    pairs = within_edits(spelled, CLASS, "name", edits).unionByName(same)

    def side(name: str) -> DataFrame:
        return spelled.select(*CLASS, F.col("name").alias(name),
                              F.struct("student_name", "rows").alias(f"of_{name}"))

    one, two = F.least("of_a", "of_b"), F.greatest("of_a", "of_b")
    return (pairs.join(side("a"), [*CLASS, "a"]).join(side("b"), [*CLASS, "b"])
                 .where((F.col("edits") > 0) | (F.col("of_a") < F.col("of_b")))
                 .select(*CLASS, one["student_name"].alias("name_a"), two["student_name"].alias("name_b"),
                         "edits", one["rows"].alias("rows_a"), two["rows"].alias("rows_b")))


def likely_same_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students of one class who are probably the same person under two spellings."""
    return similar_students(of_named_students(read_table(spark, data_dir, "predictions")))
