"""The approved-account profile and the per-account time features.

The profile (approved accounts joined to their current metric snapshot) is
the population of every score, sample and model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.leads import nan_to_null, region_group
from ..functions.timestamps import (
    AS_OF, EPOCH, elapsed_days, ntz, parse_time_text, years_of,
)
from ..sources.tables import METRIC_COLUMNS, SCHEMAS

APPROVED = 2
PROFILE_ACCOUNT_COLUMNS = ["id", "name", "province", "type", "fund", "regchecktime", "createtime"]
_DOUBLE_METRICS = [f.name for f in SCHEMAS["account_metrics"].fields
                   if f.dataType.typeName() == "double"]


def current_metrics(metrics: DataFrame) -> DataFrame:
    """One row per supplier: its latest snapshot by ``updated_at``.

    Implemented as a hash aggregate of ``max(struct(updated_at, ...))`` so the
    map side pre-aggregates and a supplier with many snapshots never becomes
    one hot sort group.  Rows equal in (supplier_id, updated_at) are copies, so
    the winner is unique.  NaN in a DOUBLE column becomes NULL.
    """
    cols = METRIC_COLUMNS
    latest = (metrics
              .groupBy("supplier_id")
              .agg(F.max(F.struct("updated_at", *cols)).alias("_s")))
    return latest.select(
        "supplier_id",
        *[(nan_to_null(F.col(f"_s.{c}")) if c in _DOUBLE_METRICS else F.col(f"_s.{c}")).alias(c)
          for c in cols],
        F.col("_s.updated_at").alias("updated_at"))


def approved_profile(accounts: DataFrame, current: DataFrame) -> DataFrame:
    """Approved accounts (``state = 2``) inner-joined to their current metrics."""
    acc = accounts.filter(F.col("state") == APPROVED).select(*PROFILE_ACCOUNT_COLUMNS)
    met = current.select(F.col("supplier_id").alias("id"), *METRIC_COLUMNS)
    return acc.join(met, "id", "inner")


def with_repaired_times(df: DataFrame, epoch: str = EPOCH) -> DataFrame:
    """Add regcheck_at / create_at (epoch when invalid) and their repair flags."""
    reg = parse_time_text(F.col("regchecktime"))
    cre = parse_time_text(F.col("createtime"))
    return df.withColumns({
        "regcheck_at": F.coalesce(reg, ntz(epoch)),
        "regcheck_repaired": reg.isNull(),
        "create_at": F.coalesce(cre, ntz(epoch)),
        "create_repaired": cre.isNull(),
    })


def repaired_timestamps(accounts: DataFrame, epoch: str = EPOCH) -> DataFrame:
    """Parsed approval and creation times of every account."""
    return with_repaired_times(accounts, epoch).select(
        "id", "regcheck_at", "regcheck_repaired", "create_at", "create_repaired")


def with_tenure(df: DataFrame, as_of: str = AS_OF, epoch: str = EPOCH,
                mode: str = "latest") -> DataFrame:
    """Add ``days`` and ``years`` of tenure.

    ``mode='latest'`` counts from the later of the two repaired times.
    ``mode='approval'`` counts from the approval time if valid, else the
    creation time if valid, else the epoch.
    """
    reg = parse_time_text(F.col("regchecktime"))
    cre = parse_time_text(F.col("createtime"))
    if mode == "latest":
        start = F.greatest(F.coalesce(reg, ntz(epoch)), F.coalesce(cre, ntz(epoch)))
    elif mode == "approval":
        start = F.coalesce(reg, cre, ntz(epoch))
    else:
        raise ValueError(f"unknown tenure mode {mode!r}")
    days = elapsed_days(start, as_of)
    return df.withColumn("days", days).withColumn("years", years_of(F.col("days")))


def account_tenure(accounts: DataFrame, as_of: str = AS_OF, mode: str = "latest") -> DataFrame:
    """Tenure per account in whole days and years."""
    return with_tenure(accounts, as_of, mode=mode).select("id", "days", "years")


def cohort_of(years, cut: float = 0.25):
    """'new' when tenure is at most ``cut`` years, else 'old'."""
    return F.when(years <= F.lit(cut), F.lit("new")).otherwise(F.lit("old"))


def tenure_cohorts(profile: DataFrame, as_of: str = AS_OF, cut: float = 0.25) -> DataFrame:
    """Profile accounts split into new and old by tenure."""
    return (with_tenure(profile, as_of)
            .select("id", "days", "years", cohort_of(F.col("years"), cut).alias("cohort")))


def region_groups(profile: DataFrame) -> DataFrame:
    """Regional call team of each profile account."""
    return profile.select("id", "province", region_group(F.col("province")).alias("region_group"))
