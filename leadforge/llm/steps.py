"""Preparing a session for operators that write many intermediate steps."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..operators.ranking import ensure_checkpoint_dir
from .words import SLICE

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_steps(spark: SparkSession) -> None:
    """A checkpoint folder, and shuffle files that are deleted as soon as their job ends.

    Each step is checkpointed, so nothing reads its shuffles again; by default
    they stay on the executors' disks until the driver collects garbage.
    Texts go to Python in batches of one slice, not of 10,000 rows, which may
    have any size.  Both settings hold for the rest of the session.
    """
    ensure_checkpoint_dir(spark)
    spark.conf.set(CLEANUP, "true")
    spark.conf.set(BATCH_BYTES, str(SLICE))
