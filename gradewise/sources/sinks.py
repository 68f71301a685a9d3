"""Writing results: CSV exports and new table versions.

Tables are never rewritten in place: a job writes its result to a new
folder, and readers switch to it. That keeps a failed or replayed run from
destroying the input it was reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str) -> str:
    """UTF-8 CSV with a header and no index column.

    Trailing spaces are kept (an explanation can end in one), and embedded
    quotes are escaped by doubling, as spreadsheet tools expect.
    """
    (df.write.mode("errorifexists")
       .option("header", True).option("encoding", "UTF-8")
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return it read back.

    Reading the written files back cuts the lineage, so later steps of a job
    start from stored data rather than recomputing the whole plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
