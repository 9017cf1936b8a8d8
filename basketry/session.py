"""Spark session defaults and shared storage locations.

The jobs are plain DataFrame code and run on any session. ``build_session``
only collects the settings they are tuned for: adaptive execution (runtime
broadcast, partition coalescing and skew-join splitting), a UTC session
clock, and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "basketry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    ``shuffle_partitions`` should be sized so one shuffle partition holds
    roughly 128-256 MB at the target data size; adaptive execution then
    coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that store tables or cut lineage write below this folder so every
    executor sees the same files. Raises if the session names none.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stored tables"
        )
    return value.rstrip("/")
