"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs are tuned for; a cluster's own values take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}
# An object may repeat a key; the last value counts, as in most JSON readers.
REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def build_session(app_name: str = "trackwash", master: str | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, REPEATED_KEYS_CONF: "true", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let schemaless parsing accept objects that repeat a key."""
    spark.conf.set(REPEATED_KEYS_CONF, "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where the setting is unset, a local-mode session gets a fresh folder of
    its own; any other session must be configured, because executors on
    other machines could not see a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="trackwash-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under the checkpoint root for one run's tables and streams; Spark's writers make it."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
