"""A SparkSession configured the way the jobs are designed to run."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins by measured size, coalesces small shuffle
# partitions and splits skewed ones; the jobs rely on it instead of hints.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app: str = "leadforge", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Get or create a session with :data:`DEFAULTS` plus ``conf`` overrides.

    ``shuffle_partitions`` is the starting partition count of shuffles (AQE
    coalesces it at run time); size it so one partition of the largest
    shuffle (the click log) fits an executor core's memory.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
