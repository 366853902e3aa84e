"""Session helpers: building a tuned session and cutting lineage safely."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "shoplens") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, leave ``master`` to spark-submit and size
    ``shuffle_partitions`` so one partition stays well under executor memory
    (about 128-256 MB of shuffle data each). Checkpoint files go when the
    tables read from them are released; a session built elsewhere needs
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` for that.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder to go to.

    The folder the cluster names in ``spark.checkpoint.dir`` wins. Only a
    local session without that setting gets a private temporary folder;
    on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running shoplens jobs")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the copy.

    Used where a result is read several times (customer tables feeding
    ranks, segments and clustering) or where later steps must see the exact
    same partitions twice. Reliable checkpoints survive executor loss,
    unlike cached or locally checkpointed data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's written tables when the caller names none.

    ``spark.shoplens.outputDir`` wins; otherwise a new folder under the
    shared checkpoint folder, so the tables live where every executor can
    reach them.
    """
    base = spark.conf.get("spark.shoplens.outputDir", None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
