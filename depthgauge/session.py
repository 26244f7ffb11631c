"""Session helpers: recommended settings, the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library is tuned for.  Adaptive execution re-plans joins with
# runtime sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "depthgauge",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # In local mode every task runs in the driver's JVM; the 1 GB default is too small.
        conf["spark.driver.memory"] = "4g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is configured."""
    found = checkpoint_dir(spark)
    if found:
        return found
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark) or fallback


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's outputs.

    On a cluster the folder named by ``spark.checkpoint.dir`` must be set (it is
    shared by all executors).  Only a local-mode session without one gets a
    fresh folder of its own, since there every task runs on this machine.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; depthgauge writes its outputs under that shared folder, "
                "or pass an explicit output folder")
        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="depthgauge-"))
    return f"{base.rstrip('/')}/depthgauge/{name}-{uuid.uuid4().hex[:12]}"

