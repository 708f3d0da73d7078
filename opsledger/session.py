"""Session helpers and the shared work folder.

Jobs that materialise tables or cut lineage write below the folder the
cluster names in ``spark.checkpoint.dir``; they never pick a machine-local
temporary folder themselves.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "opsledger.output.dir"


def build_session(master: str = "local[*]", app: str = "opsledger",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create a session with the settings the jobs assume, or return the running one.

    A running session keeps its own settings, and without ``shuffle_partitions`` a new one
    keeps what Spark or ``spark-submit`` set.
    ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    running = SparkSession.getActiveSession()
    builder = SparkSession.builder if running else (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions and not running:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for work tables: ``opsledger.output.dir`` or
    ``spark.checkpoint.dir``.

    Only a local-mode session with neither setting gets a fresh folder of
    its own; on a cluster the setting is required.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="opsledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or opsledger.output.dir) to a shared folder; "
            "jobs store their tables and stream checkpoints there")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/opsledger/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The lasting folder of ``job`` over the tables of ``folder``: a later run finds what this one stored."""
    return f"{shared_dir(spark)}/opsledger/{job}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd-checkpoints")
