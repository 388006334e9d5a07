"""Streaming and upsert jobs over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.io import run_folder
from ..sources.tables import table_path
from ..streaming import jobs
from .common import PROFILE_SQL, Inputs, with_sql


def operator_log_stream_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily operation counts per account and type from the click log as a stream."""
    t = Inputs(spark, root).t
    folder = run_folder(spark, "operator_log_stream_counts", out)
    return jobs.daily_operation_counts(spark, table_path(root, "operator_log"), t.users, t.accounts, folder)


OPERATOR_LOG_STREAM_COUNTS_SQL = (
    "WITH log1 AS (SELECT DISTINCT log_id, user_id, operator_type, created_at FROM operator_log "
    "WHERE user_id IS NOT NULL AND operator_type BETWEEN 1 AND 9),\n"
    "owners AS (SELECT id AS user_id, company_id FROM users WHERE company_id IN (SELECT id FROM accounts))\n"
    "SELECT o.company_id, CAST(l.created_at AS DATE) AS day, l.operator_type, count(*) AS records "
    "FROM log1 l JOIN owners o ON o.user_id = l.user_id GROUP BY 1, 2, 3")


def signup_stream_matches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sign-ups consumed as a stream, flagged against call lists and accounts."""
    inp = Inputs(spark, root)
    folder = run_folder(spark, "signup_stream_matches", out)
    return jobs.signup_matches(spark, table_path(root, "member_signups"), inp.t.sent_lists, inp.profile, folder)


SIGNUP_STREAM_MATCHES_SQL = with_sql(PROFILE_SQL) + (
    "SELECT s.period, s.name, EXISTS (SELECT 1 FROM sent_lists l WHERE l.period = s.period AND l.name = s.name) "
    "AS sent_now, EXISTS (SELECT 1 FROM sent_lists l WHERE l.period IN (s.period - 1, s.period - 2) "
    "AND l.name = s.name) AS sent_before, s.name IN (SELECT name FROM profile) AS found "
    "FROM (SELECT DISTINCT period, name FROM member_signups WHERE name IS NOT NULL) s")


def member_table_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Members table upserted from the sign-up records available now.

    Each load is an idempotent upsert, so loading the periods one at a time as
    they arrive, in any order, or reloading one, gives these same rows.
    """
    signups = Inputs(spark, root).t.member_signups
    table = jobs.MemberTable(spark, run_folder(spark, "member_table_upsert", out))
    table.load(signups)
    return table.read()


MEMBER_TABLE_UPSERT_SQL = (
    "SELECT name, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at, min(period) AS first_period, "
    "max(period) AS last_period, count(DISTINCT (period, paid_at)) AS purchases FROM member_signups "
    "WHERE name IS NOT NULL GROUP BY name")


def late_click_records(spark: SparkSession, root: str, late_after_seconds: int = 3600) -> DataFrame:
    """Click-log records (one per log_id) that arrived more than an hour after
    they happened, with the delay in seconds."""
    delay = F.timestamp_diff("SECOND", F.col("created_at"), F.col("received_at"))
    late = Inputs(spark, root).t.operator_log.filter(delay > late_after_seconds)   # copies are equal: filter first
    return late.dropDuplicates(["log_id"]).select(
        "log_id", "user_id", "operator_type", "created_at", "received_at", delay.alias("delay_seconds"))


LATE_CLICK_RECORDS_SQL = (
    "SELECT DISTINCT log_id, user_id, operator_type, created_at, received_at, "
    "date_diff('second', created_at, received_at) AS delay_seconds FROM operator_log "
    "WHERE date_diff('second', created_at, received_at) > 3600")


def late_share_by_day(spark: SparkSession, root: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per day of ``created_at``: distinct records, those that arrived more than
    an hour late, and their share; sizes the streaming watermark."""
    log = Inputs(spark, root).t.operator_log.dropDuplicates(["log_id"])
    delay = F.timestamp_diff("SECOND", F.col("created_at"), F.col("received_at"))
    return (log.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(delay > late_after_seconds).alias("late"))
            .withColumn("late_share", F.col("late") / F.col("records")))


LATE_SHARE_BY_DAY_SQL = (
    "WITH l AS (SELECT DISTINCT log_id, created_at, received_at FROM operator_log)\n"
    "SELECT CAST(created_at AS DATE) AS day, count(*) AS records, "
    "count_if(date_diff('second', created_at, received_at) > 3600) AS late, "
    "count_if(date_diff('second', created_at, received_at) > 3600) / count(*) AS late_share FROM l GROUP BY 1")
