"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "plexus", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings every plexus job assumes.

    UTC session time, adaptive execution with skew-join splitting, stream
    state kept in RocksDB (off the JVM heap, so large deduplication and
    window state does not pressure executors' memory), and no web UI. On a
    cluster, pass ``master=None`` and let spark-submit decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, stream checkpoints and
    ``checkpoint()`` data here, so that a lost executor never loses state
    that lived on one machine. On a cluster the deployment must set it; only
    a local-mode session (one machine, as in tests) gets a fresh temporary
    folder when it is unset.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get(CHECKPOINT_CONF, None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="plexus-work-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: plexus needs a folder that every "
            "executor can reach for checkpoints and intermediate tables")
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work folder."""
    return f"{shared_dir(spark)}/plexus-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df``, written once to the shared work folder and read from there.

    Used by iterative jobs so that plans stay short and a lost executor only
    recomputes from the last table. Spark takes the size of a table from its
    files, whereas a checkpoint keeps the estimate of the plan before it, which
    multiplies with every join and soon rules out all broadcasts.
    """
    path = work_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
