"""Spark session settings for the procurement jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and partition
# counts from runtime sizes and splits skewed join partitions; the session time zone is
# fixed so dates and cut-off times mean the same on every executor.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "procurelake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``; ``master`` only when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, making sure ``DataFrame.checkpoint`` can use it.

    It is the shared folder the cluster names in ``spark.checkpoint.dir``. A local session
    without one gets a fresh temporary folder; a cluster session without one is an error,
    because a folder on one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    made = tempfile.mkdtemp(prefix="procurelake-")
    sc.setCheckpointDir(made)
    return made


def write_stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder of the checkpoint folder and read it
    back: the lineage is cut, the rows are computed once for every later reader, and a
    lost executor loses none of them."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


class StageTables:
    """Parquet tables that one job writes between its steps and removes when it is done.

    As a context manager it removes, on leaving, every table it has written, also after an
    error. Only folders made by the same object are removed.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def __enter__(self) -> StageTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` to a new folder of the checkpoint folder and read it back: the rows are
        computed once for every later reader, and a lost executor loses none of them."""
        path = self.new_folder(label)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def new_folder(self, label: str) -> str:
        """A fresh path in the checkpoint folder for other files of this job."""
        self.paths.append(f"{ensure_checkpoint_dir(self.spark)}/{label}-{uuid.uuid4().hex}")
        return self.paths[-1]

    def remove(self) -> None:
        """Delete the tables written so far."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        while self.paths:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop())
            path.getFileSystem(conf).delete(path, True)
