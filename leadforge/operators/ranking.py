"""Exact positions in a total order, top-k and per-group limits.

``row_number()`` over an unpartitioned window moves every row into one task.
``with_position`` instead range-partitions on the sort key (the key ends with a
unique id, so equal scores can be split across partitions), numbers rows
inside each sorted partition, and adds the row counts of all earlier
partitions.  The per-partition counts are one row per partition, a size fixed
by configuration, so that table is the only thing broadcast.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses the folder already set on the context or named by
    ``spark.checkpoint.dir``; only a local-mode session without either gets a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadforge-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return sc.getCheckpointDir()


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` (which must be total).

    The sorted, numbered rows are checkpointed before their partition counts
    are taken, so both passes see identical partitions even if an executor is
    lost and the range boundaries would be re-sampled.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
                .checkpoint(eager=True))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    pos = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + F.lit(1)).cast("bigint")
    return (numbered.join(F.broadcast(offsets), "_part", "left")
            .withColumn(name, pos)
            .drop("_part", "_local", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with a 1..k ``name`` column.

    ``orderBy().limit(k)`` plans as a distributed top-k (each task keeps k rows),
    so numbering happens over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def by_score_then_id(score: str = "probability", key: str = "id") -> list[Column]:
    """Score descending, then id ascending: the total order of every lead list."""
    return [F.col(score).desc(), F.col(key).asc()]
