"""Session settings the operators rely on, and where durable intermediate data goes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects: ANSI arithmetic, adaptive execution with skew-join splitting, and a
# fixed session zone. Operators never depend on the zone (elapsed time is computed on
# TIMESTAMP_NTZ values), but a fixed zone keeps printed timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "shipscope", checkpoints: str | None = None
) -> SparkSession:
    """A local session with the recommended settings, for tests and single-machine runs.

    ``spark.checkpoint.dir`` can only be set as a session starts. It becomes ``checkpoints``, or a new
    temporary folder, which one machine's driver and tasks share.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", checkpoints or tempfile.mkdtemp(prefix=f"{app}-"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, which every executor can reach."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder when the session starts")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's durable data."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder the session names."""
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
