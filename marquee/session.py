"""Session helpers: scratch locations under the cluster's checkpoint folder, and table reads."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is set
    and the master is local, a fresh local folder is created and registered; on a cluster an unset
    folder is an error, because executors on other machines could not see a local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root, for one job run's outputs."""
    return f"{checkpoint_root(spark)}/marquee/{name}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: later reads prune columns, know the size, and survive lost executors.
    """
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark reads; a missing path is an error."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(conf).getFileStatus(place).isDirectory()
