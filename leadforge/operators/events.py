"""Click-log aggregation per account and operation type.

The log is the largest table and is skewed (one crawler-like user may hold a
large share of all rows), so every operator here reduces the log before it
meets a join: deliveries are de-duplicated on ``log_id`` (a shuffle on a
unique key, never skewed), then counted per (user, type) with map-side
partial aggregation.  Only those small per-user counts are joined to users
and accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECLARED_TYPES = list(range(1, 10))


def valid_records(log: DataFrame, types=DECLARED_TYPES) -> DataFrame:
    """Distinct deliveries with a user and a declared type (pushed to the scan)."""
    return (log
            .filter(F.col("user_id").isNotNull() & F.col("operator_type").isin(types))
            .select("log_id", "user_id", "operator_type")
            .dropDuplicates(["log_id"]))


def user_type_counts(log: DataFrame, types=DECLARED_TYPES) -> DataFrame:
    """Records per (user_id, operator_type)."""
    return (valid_records(log, types)
            .groupBy("user_id", "operator_type")
            .agg(F.count(F.lit(1)).alias("operate_num")))


def account_owners(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """user_id -> company_id for users bound to an existing account (any state)."""
    known = accounts.select(F.col("id").alias("company_id"))
    return (users
            .filter(F.col("company_id").isNotNull())
            .select(F.col("id").alias("user_id"), "company_id")
            .join(known, "company_id", "left_semi"))


def event_type_counts(log: DataFrame, users: DataFrame, accounts: DataFrame,
                      types=DECLARED_TYPES) -> DataFrame:
    """Records per (company_id, operator_type) through the account's users."""
    per_user = user_type_counts(log, types)
    owners = account_owners(users, accounts)
    return (per_user.join(owners, "user_id", "inner")
            .groupBy("company_id", "operator_type")
            .agg(F.sum("operate_num").cast("bigint").alias("operate_num")))


def event_pivot(counts: DataFrame, types=DECLARED_TYPES) -> DataFrame:
    """Long (company_id, operator_type, operate_num) to wide type1..typeN."""
    wide = (counts.groupBy("company_id")
            .pivot("operator_type", types)
            .agg(F.sum("operate_num")))
    return wide.select("company_id", *[F.col(str(t)).alias(f"type{t}") for t in types])


def account_event_features(profile: DataFrame, counts: DataFrame,
                           types=DECLARED_TYPES) -> DataFrame:
    """Per profile account: type1..type9 counts (0 when absent) and their total."""
    wide = event_pivot(counts, types).withColumnRenamed("company_id", "id")
    names = [f"type{t}" for t in types]
    joined = profile.select("id").join(wide, "id", "left")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in names]
    out = joined.select("id", *filled)
    total = None
    for c in names:
        total = F.col(c) if total is None else total + F.col(c)
    return out.withColumn("operate_total", total.cast("bigint"))


def orphan_event_counts(counts: DataFrame, profile: DataFrame, accounts: DataFrame) -> DataFrame:
    """Counts of accounts outside the profile, with their account state."""
    states = accounts.select(F.col("id").alias("company_id"), "state")
    return (counts
            .join(profile.select(F.col("id").alias("company_id")), "company_id", "left_anti")
            .join(states, "company_id", "inner")
            .select("company_id", "operator_type", "operate_num", "state"))


def approx_active_accounts(log: DataFrame, users: DataFrame, accounts: DataFrame,
                           rsd: float = 0.01, types=DECLARED_TYPES) -> DataFrame:
    """Approximate distinct accounts and users active in each operation type.

    A distinct count is insensitive to repeated deliveries, so the log is only
    reduced to distinct (user, type) pairs (partial aggregation, skew-safe)
    before HyperLogLog++ sketches count accounts and users per type.
    """
    pairs = (log
             .filter(F.col("user_id").isNotNull() & F.col("operator_type").isin(types))
             .select("user_id", "operator_type")
             .distinct())
    owners = account_owners(users, accounts)
    return (pairs.join(owners, "user_id", "left")
            .groupBy("operator_type")
            .agg(F.approx_count_distinct("company_id", rsd).cast("bigint").alias("accounts"),
                 F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users")))
