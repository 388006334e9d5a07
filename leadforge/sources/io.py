"""Readers and writers beyond the Parquet extracts: JDBC, CSV, period lists,
run folders and per-team outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import ensure_checkpoint_dir

OUTPUT_DIR_CONF = "spark.leadforge.output.dir"


def source_jdbc(spark: SparkSession, url: str, query: str, options: dict | None = None,
                partition_column: str | None = None, lower: int | None = None,
                upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A database query as a DataFrame.

    Connection settings (user, password, driver) come from ``options``; with a
    numeric ``partition_column`` the read is split into ``partitions`` range
    queries that run in parallel.  Errors are raised, never turned into an
    empty table.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower is None or upper is None:
            raise ValueError("a partitioned read needs the lower and upper bound of its column")
        reader = (reader.option("dbtable", f"({query}) q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions or 8)))
    else:
        reader = reader.option("query", query)
    return reader.load()


def source_csv(spark: SparkSession, path: str, schema: T.StructType, drop_index: bool = False) -> DataFrame:
    """Header CSV with a declared schema; optionally drop a leading index column.

    Surrounding white space is kept: names that differ only by it are different names.
    Quotes inside a value are doubled, as spreadsheets write them.
    """
    df = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return df.drop(df.columns[0]) if drop_index else df


def source_period_lists(spark: SparkSession, path: str, schema: T.StructType, lo: int,
                        hi: int) -> DataFrame:
    """Rows of periods ``lo..hi`` from a ``period=``-partitioned folder; the
    filter prunes whole period folders."""
    return spark.read.schema(schema).parquet(path).filter(F.col("period").between(lo, hi))


def sink_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with header CSV, keeping surrounding white space
    (Spark's CSV writer trims it by default)."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def sink_by_route(df: DataFrame, path: str, route: str = "route", fmt: str = "csv") -> None:
    """One output folder per team (``route=<team>``), replacing the previous sheets."""
    (df.write.mode("overwrite").partitionBy(route).format(fmt)
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).save(path))


def run_folder(spark: SparkSession, job: str, out: str | None = None) -> str:
    """Folder for one run's outputs.

    ``out`` when given; otherwise a fresh sub-folder of the session's output
    folder (``spark.leadforge.output.dir``) or, failing that, of its shared
    checkpoint folder.
    """
    if out:
        return out.rstrip("/")
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/leadforge-runs/{job}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet (overwrite) and return the table read back, which also
    cuts the lineage of whatever produced it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
