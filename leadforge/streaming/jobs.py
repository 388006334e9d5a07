"""Structured Streaming and upsert jobs.

* Click-log daily counts: each micro-batch drops the records whose ``log_id``
  an earlier batch had, counts the rest per user and adds the counts into a
  keyed table as version ``batch_id``, which makes a replayed batch
  idempotent.  The ids seen are stored by day of ``created_at`` (copies share
  it), so a batch reads only its own days, and a record counts in its day
  however late it arrives.
* Sign-up matching: each micro-batch's distinct sign-ups are joined to call
  lists and accounts and upserted into a table keyed by (period, name).
* Members and metric snapshots: keyed upserts that can be rerun in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.events import DECLARED_TYPES, account_owners
from ..operators.profile import current_metrics
from ..sources.keyed import KeyedTable
from ..sources.tables import SCHEMAS


def _stream(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    """A file stream over a table that is a folder of part files, or one file.

    A single file can't be streamed by its own path, so its folder is, for
    files of its name.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", at.getName()).parquet(at.getParent().toString())


def _unseen(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """The batch's records that no earlier batch had, one per ``log_id``; their
    ids are stored under ``folder`` for later batches."""
    spark = batch.sparkSession
    new = batch.dropDuplicates(["log_id"]).withColumn("day", F.to_date("created_at"))
    days = [r.day for r in new.select("day").distinct().collect()]
    spark.createDataFrame([], "log_id BIGINT, day DATE").write.mode("ignore").parquet(f"{folder}/batch=-1")
    seen = (spark.read.schema("log_id BIGINT, day DATE, batch BIGINT").parquet(folder)
            .filter((F.col("batch") < batch_id) & F.col("day").isin(days)))
    new = new.join(seen, "log_id", "left_anti").persist()
    (new.select("log_id", "day").sortWithinPartitions("day")        # row groups of other days are skipped
     .write.mode("overwrite").parquet(f"{folder}/batch={batch_id}"))
    return new


def daily_operation_counts(spark: SparkSession, log_path: str, users: DataFrame, accounts: DataFrame,
                           out: str, late_after_seconds: int = 3600,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the click log as a stream and maintain per-day operation counts.

    Results go to ``out/counts`` (a keyed table on company_id, day,
    operator_type) and ``out/late/batch=<id>`` (records arriving more than
    ``late_after_seconds`` after ``created_at``); ``out/checkpoint`` holds
    the stream's progress and ``out/seen`` the ids counted.  Runs until all
    available input is processed and returns the current counts.
    """
    owners = account_owners(users, accounts)
    counts = KeyedTable(spark, f"{out}/counts", ["company_id", "day", "operator_type"], "sum",
                        values=["records"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = _unseen(batch, batch_id, f"{out}/seen")
        valid = new.filter(F.col("user_id").isNotNull() & F.col("operator_type").isin(DECLARED_TYPES))
        per_user = valid.groupBy("user_id", "day", "operator_type").agg(F.count(F.lit(1)).alias("records"))
        counts.merge(per_user.join(owners, "user_id").groupBy("company_id", "day", "operator_type")
                     .agg(F.sum("records").alias("records")), batch_id)
        delay = F.timestamp_diff("SECOND", F.col("created_at"), F.col("received_at"))
        late = new.filter(delay > late_after_seconds).select(
            "log_id", "user_id", "operator_type", "created_at", "received_at", delay.alias("delay_seconds"))
        late.write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")
        new.unpersist()

    query = (_stream(spark, log_path, "operator_log", max_files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    result = counts.read()
    if result is None:
        return spark.createDataFrame([], "company_id BIGINT, day DATE, operator_type INT, records BIGINT")
    return result.select("company_id", "day", "operator_type", F.col("records").cast("bigint"))


def signup_matches(spark: SparkSession, signup_path: str, sent: DataFrame, profile: DataFrame,
                   out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume sign-ups as a stream and flag each (period, name) against the
    call lists and the approved accounts; returns the matches so far."""
    sent_now = (sent.filter(F.col("name").isNotNull()).select("period", "name").distinct()
                .withColumn("sent_now", F.lit(True)))
    shifted = sent.filter(F.col("name").isNotNull()).select("period", "name")
    sent_before = (shifted.select((F.col("period") + 1).alias("period"), "name")
                   .unionByName(shifted.select((F.col("period") + 2).alias("period"), "name"))
                   .distinct().withColumn("sent_before", F.lit(True)))
    found = profile.select("name").distinct().withColumn("found", F.lit(True))
    flags = ["sent_now", "sent_before", "found"]
    matches = KeyedTable(spark, f"{out}/matches", ["period", "name"], "latest", order=flags)

    def apply(batch: DataFrame, batch_id: int) -> None:
        signups = batch.filter(F.col("name").isNotNull()).select("period", "name").distinct()
        matches.merge(signups.join(sent_now, ["period", "name"], "left")
                      .join(sent_before, ["period", "name"], "left").join(found, "name", "left")
                      .select("period", "name", *[F.coalesce(c, F.lit(False)).alias(c) for c in flags]), batch_id)

    query = (_stream(spark, signup_path, "member_signups", max_files_per_trigger).writeStream.foreachBatch(apply)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    result = matches.read()
    if result is None:
        return spark.createDataFrame([], "period INT, name STRING, sent_now BOOLEAN, sent_before BOOLEAN, found BOOLEAN")
    return result.select("period", "name", *flags)


class MemberTable:
    """Members keyed by company name, maintained from periodic sign-up loads.

    Purchases are kept as a keyed set of distinct (name, period, paid_at);
    members are re-aggregated for the names a load touches and upserted, so a
    period can be loaded in any order or reloaded without changing the result.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.purchases = KeyedTable(spark, f"{path}/purchases", ["name", "period", "paid_at"], "latest")
        self.members = KeyedTable(spark, f"{path}/members", ["name"], "latest", order=["_version"])

    def load(self, signups: DataFrame) -> None:
        rows = (signups.filter(F.col("name").isNotNull()).select("name", "period", "paid_at").distinct())
        self.purchases.merge(rows)
        facts = self.purchases.read()
        touched = rows.select("name").distinct()
        members = (facts.join(touched, "name", "left_semi").groupBy("name")
                   .agg(F.min("paid_at").alias("first_paid_at"), F.max("paid_at").alias("last_paid_at"),
                        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                        F.count(F.lit(1)).alias("purchases")))
        versions = self.members.versions()
        nxt = (versions[-1] + 1) if versions else 0
        self.members.merge(members.withColumn("_version", F.lit(nxt)), nxt)

    def read(self) -> DataFrame:
        df = self.members.read()
        if df is None:
            return self.spark.createDataFrame(
                [], "name STRING, first_paid_at TIMESTAMP_NTZ, last_paid_at TIMESTAMP_NTZ, "
                    "first_period INT, last_period INT, purchases BIGINT")
        return df.select("name", "first_paid_at", "last_paid_at", "first_period", "last_period",
                         F.col("purchases").cast("bigint"))


def upsert_current_metrics(spark: SparkSession, snapshots: DataFrame, path: str) -> DataFrame:
    """Merge metric snapshots into the current table keyed by supplier_id; the
    latest ``updated_at`` wins, an older snapshot never replaces a newer one."""
    table = KeyedTable(spark, path, ["supplier_id"], "latest", order=["updated_at"])
    table.merge(current_metrics(snapshots))
    return table.read()
