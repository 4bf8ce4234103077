"""Session helpers: where jobs keep their durable intermediate tables.

Jobs cut lineage and keep restartable stages under the shared folder that the
cluster names in ``spark.checkpoint.dir``. A local session without one (a
test, say) gets a private folder, registered as its checkpoint directory; on
a cluster the setting is required, since executors cannot share a folder that
lives on one machine.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for durable job state, read from the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        # A local session without a configured folder: keep state next to the Spark driver.
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="webcells-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def local_session(app_name: str = "webcells", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Broadcast only what adaptive execution has measured: static planning
        # estimates sizes from compressed files, which understates them.
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "32m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
