"""Student outcome analytics on Spark.

Prepares and labels student tables, trains one pass/fail forest per class
group, scores uploaded rosters, explains every score, keeps a prediction
history with stable student ids, and runs the reports, record sharing and
table maintenance around that history -- all as DataFrame, Spark SQL and
MLlib jobs.

Layout:

- ``sources``    reading the stored tables, binding roster cells, writing results
- ``functions``  column expressions: class groups, encodings, labels, reasons, ids
- ``operators``  DataFrame -> DataFrame building blocks (latest row, ranking,
                 ordered claims, forests, Shapley attribution)
- ``plans``      one job per report or maintenance task, taking ``(spark, data_dir)``
- ``streaming``  the incremental variants of the roster and history jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
