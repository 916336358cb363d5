"""Session settings and the shared folder jobs write into."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, AQE with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app: str = "ledgerlens", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local-mode session for development and tests (UI off)."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write model tables and snapshots under it and cut lineage there.
    A cluster must name a shared filesystem folder; only a local-mode session
    without the setting gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        # a single-machine session: its own fresh folder is shared by all its tasks
        path = tempfile.mkdtemp(prefix="ledgerlens-checkpoint-")
        spark.sparkContext.setCheckpointDir(path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder in which ``job`` remembers what it has done with one tables folder, in any session."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/ledgerlens/{job}/{key}"


def bank_store(spark: SparkSession, tables_dir: str) -> str:
    """The store that jobs on one tables folder share unless they are given another: one ledger, one chat history."""
    return store_dir(spark, "bank", tables_dir)


def materialize(df, job: str):
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the input a single
    time (an eager checkpoint of an unpersisted plan computes it twice), and
    the folder survives the loss of any executor.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
