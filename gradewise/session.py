"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables (models, the prediction history, maintenance output)
put them under the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared by all executors (HDFS, S3, a network mount);
on a cluster it is read from the session and never invented here.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "gradewise",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution re-plans joins and coalesces partitions at run time;
    skew-join splitting protects the joins on school ids, where one school may
    hold a large share of all rows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    This is the folder as configured, so a later session finds what an earlier one
    saved; the session's own checkpoints go to a subfolder that Spark names anew
    each time. On a cluster this raises when the session has none: jobs that persist
    state or cut lineage need a folder every executor can reach, and a
    machine-local default would lose data when an executor goes away. A
    ``local[...]`` session runs on one machine, so there a fresh temporary
    folder is shared by construction and is set as the checkpoint folder.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="gradewise-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def data_key(data_dir: str) -> str:
    """Short stable key for a data folder, used to keep per-dataset state apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def state_dir(spark: SparkSession, kind: str, data_dir: str) -> str:
    """Persistent per-dataset folder (models, prediction history store)."""
    return f"{shared_dir(spark)}/gradewise/{kind}/{data_key(data_dir)}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; results are never written over inputs."""
    return f"{shared_dir(spark)}/gradewise/runs/{job}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local checkpoint or a cache.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
