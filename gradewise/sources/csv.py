"""CSV intake: training files with a header row, of any size.

A quoted cell may hold line breaks, so a line need not be a record. Spark's own reader for
such files gives a whole file to one task. Here files are read in blocks like any text: a
line starts a record if the quotes before it in its file are even in number. Each block
counts its own quotes, and adding up the counts of the blocks before it settles the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint
from .tables import SCHEMAS

BYTE_ORDER_MARK = "\ufeff"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, at, record) for every record of the CSV files in ``path``: its text, line
    breaks in quotes included, and a struct ``at`` that sorts the records of a file.

    Empty lines between records are left out. A quote belongs around a cell or doubled
    within one; a stray one would join the lines up to the next.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.regexp_count("value", F.lit('"')) % 2).alias("odd"))
    block = Window.partitionBy("file", "block").orderBy("line")
    inside = F.coalesce(F.sum("odd").over(block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    # The last line that starts a record, should the quotes before the block be even or odd.
    lines = lines.withColumn("inside", inside).select(
        "*", *[F.max(F.when(F.col("inside") == k, F.col("line"))).over(block).alias(f"start_{k}")
               for k in (0, 1)])
    lines = checkpoint(lines)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = F.when(F.col("open") == 0, F.col("start_0")).otherwise(F.col("start_1"))
    blocks = (lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"), F.max("start_0").alias("start_0"),
                                                 F.max("start_1").alias("start_1"))
                   .withColumn("open", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
                   .withColumn("last", F.when(start.isNotNull(), F.struct("block", start.alias("line"))))
                   .select("file", "block", "open", F.last("last", ignorenulls=True).over(earlier)
                                                     .alias("carried")))
    own = F.when(start.isNotNull(), F.struct("block", start.alias("line")))
    text = F.array_join(F.sort_array(F.collect_list(F.struct("block", "line", "value")))["value"], "\n")
    records = (lines.join(blocks, ["file", "block"])
                    .select("file", F.coalesce(own, "carried").alias("at"), "block", "line", "value")
                    .groupBy("file", "at").agg(F.regexp_replace(text, "\r$", "").alias("record")))
    return records.where("record != ''")


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read CSV files with a header as ``table``: declared columns first, in declared
    order and types (absent ones NULL), then any extra columns as text.

    Each file's cells are bound by its own header. An empty cell is NULL, and so is one
    that does not convert to its column's type; anything else in a cell is kept.
    """
    records = checkpoint(read_records(spark, path))
    heads = records.groupBy("file").agg(
        F.min("at").alias("first"),
        F.ltrim(F.min_by("record", "at"), F.lit(BYTE_ORDER_MARK)).alias("head"))
    width = heads.agg(F.max(F.regexp_count("head", F.lit(",")))).first()[0] or 0
    cells = ", ".join(f"c{k} string" for k in range(width + 1))

    def parsed(record: str) -> F.Column:
        row = F.from_csv(record, cells, {"escape": '"', "multiLine": "true"})
        return F.array(*[row[f"c{k}"] for k in range(width + 1)])

    heads = checkpoint(heads.select("file", "first", parsed("head").alias("names")))
    found = [r[0] for r in heads.select(F.explode("names")).distinct().collect() if r[0]]
    rows = (records.join(heads, "file").where("at > first")
                   .select("names", parsed("record").alias("cells")))

    def cell(name: str) -> F.Column:
        at = F.array_position("names", F.lit(name)).cast("int")
        return F.when(at > 0, F.nullif(F.get("cells", at - 1), F.lit("")))

    fields = [field.split(" ", 1) for field in SCHEMAS[table].split(", ")]
    extra = sorted(set(found) - {name for name, _ in fields})
    return rows.select(*[cell(name).try_cast(kind).alias(name) for name, kind in fields],
                       *[cell(name).alias(name) for name in extra])
