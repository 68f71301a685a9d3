"""Pairs of names that a few edits turn into each other, found without comparing all pairs.

Two names within two edits become equal once at most two characters of each are deleted.
So every name is looked up by what is left of it after up to two deletions, and only names
that meet there are compared. What is left is almost the whole name: names that merely
share a first name do not meet, however many there are in a school.

The number of such keys grows with the square of the length. Long names are cut into
pieces instead, one more than there are edits: one piece of the shorter name stands
unchanged in the other one, moved by as many places as there are edits at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint

LONG = 24  # characters up to which names are looked up by deletions


def deletion_keys(names: DataFrame, edits: int) -> DataFrame:
    """``names`` (n, scope, name) as (n, key): a key for each way to delete up to ``edits``
    characters, from left to right. A name's keys are made in its own row, so equal ones are
    dropped before anything is shuffled."""
    def without(s: Column, at: Column) -> Column:
        rest = s["rest"]
        return F.struct(F.concat(F.substring(rest, F.lit(1), at - 1), F.substring(rest, at + 1, F.length(rest)))
                         .alias("rest"), at.alias("at"))

    def shorter(s: Column) -> Column:
        places = F.when(s["at"] <= F.length(s["rest"]), F.sequence(s["at"], F.length(s["rest"])))
        return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda at: without(s, at))

    rows = names.select("n", "scope", F.array(F.struct(F.col("name").alias("rest"), F.lit(1).alias("at"))).alias("k0"))
    for k in range(edits):
        rows = rows.withColumn(f"k{k + 1}", F.flatten(F.transform(f"k{k}", shorter)))
    every = F.concat(*[f"k{k}" for k in range(edits + 1)])
    return rows.select("n", F.explode(F.array_distinct(
        F.transform(every, lambda s: F.xxhash64("scope", s["rest"])))).alias("key"))


def piece_keys(names: DataFrame, edits: int, less: Sequence[int], shifts: Sequence[int]) -> DataFrame:
    """``names`` (n, scope, name) as (n, key): a key for each piece of the name, read as a
    piece of a name that is ``less`` characters shorter and begins ``shifts`` places later."""
    ways = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(m).alias("less"), F.lit(s).alias("shift"))
                     for k in range(edits + 1) for m in less for s in shifts])
    size, k = F.length("name") - F.col("way.less"), F.col("way.k")
    begin = F.floor(size * k / (edits + 1)).cast("int")
    end = F.floor(size * (k + 1) / (edits + 1)).cast("int")
    return (names.select("n", "scope", "name", F.explode(ways).alias("way"))
                 .select("n", "scope", "name", size.alias("size"), k.alias("k"),
                         (begin + F.col("way.shift")).alias("begin"), (end - begin).alias("length"))
                 .where("begin >= 0")
                 .select("n", F.xxhash64("scope", "size", "k", F.substring(
                     "name", F.col("begin") + 1, F.col("length"))).alias("key")).distinct())


def _meeting(one: DataFrame, other: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of names with a key in common. There are hundreds of keys to a
    name, more than Spark expects, so neither side may be sent to all tasks."""
    pairs = one.withColumnRenamed("n", "a").join(other.withColumnRenamed("n", "b").hint("merge"), "key")
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def within_edits(names: DataFrame, scope: Sequence[str], name: str, edits: int = 2) -> DataFrame:
    """All pairs of different names of the same ``scope`` that at most ``edits`` insertions,
    deletions or replacements of a character turn into each other: the scope's columns,
    ``a`` and ``b`` (a < b) and ``edits``.

    NULL names match nothing; NULL is a value like any other in the scope. Repeated rows
    count once. Whatever two keys have in common is checked by the exact distance, so hashes
    that are equal by chance do no harm.
    """
    group = F.struct(*scope)
    rows = checkpoint(names.where(F.col(name).isNotNull())
                           .select(group.alias("scope"), F.col(name).alias("name")).distinct()
                           .withColumn("n", F.monotonically_increasing_id()))
    keys = deletion_keys(rows.where(F.length("name") <= LONG), edits)
    long = rows.where(F.length("name") >= LONG + 1 - edits)
    pairs = _meeting(keys, keys).union(_meeting(
        piece_keys(long, edits, [0], [0]),
        piece_keys(long, edits, range(edits + 1), range(-edits, edits + 1)))).distinct()
    left = rows.select(F.col("n").alias("a"), "scope", F.col("name").alias("x"))
    right = rows.select(F.col("n").alias("b"), F.col("scope").alias("other"), F.col("name").alias("y"))
    distance = F.levenshtein("x", "y", edits)
    return (pairs.join(left, "a").join(right, "b").where(F.col("scope") == F.col("other"))
                 .select("scope", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"),
                         distance.alias("edits"))
                 .where("edits >= 0").select("scope.*", "a", "b", "edits"))
