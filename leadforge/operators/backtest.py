"""Campaign back-tests: sent call lists against later member conversions.

Lists and sign-ups are keyed by ``period``; every filter on it prunes the
scan.  Names are compared exactly, and each side is reduced to distinct names
before any join, so repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def period_names(df: DataFrame, lo: int, hi: int | None = None) -> DataFrame:
    """Distinct non-NULL names of rows with ``lo <= period <= hi``."""
    hi = lo if hi is None else hi
    return (df.filter(F.col("period").between(lo, hi) & F.col("name").isNotNull())
            .select("name").distinct())


def period_list_snapshot(sent: DataFrame, signups: DataFrame, lo: int = 5, hi: int = 8) -> DataFrame:
    """Sent lists and sign-ups of periods ``lo..hi`` as one long table."""
    s = sent.filter(F.col("period").between(lo, hi)).select(
        F.lit("sent").alias("kind"), "period", "name", "province", "probability",
        F.lit(None).cast("timestamp_ntz").alias("paid_at"))
    m = signups.filter(F.col("period").between(lo, hi)).select(
        F.lit("signup").alias("kind"), "period", "name",
        F.lit(None).cast("string").alias("province"), F.lit(None).cast("double").alias("probability"),
        "paid_at")
    return s.unionByName(m)


def fresh_conversions(signups: DataFrame, sent: DataFrame, period: int, lookback: int = 2) -> DataFrame:
    """Conversions of ``period`` not on any of the ``lookback`` previous lists."""
    earlier = period_names(sent, period - lookback, period - 1)
    return period_names(signups, period).join(earlier, "name", "left_anti")


def next_period_hits(accounts: DataFrame, signups: DataFrame, sent: DataFrame, period: int,
                     lag: int = 0) -> DataFrame:
    """Accounts converting in ``period + 1`` whose name was on the list of
    ``period + 1 - lag``."""
    nxt = period + 1
    return (accounts.join(period_names(signups, nxt), "name", "left_semi")
            .join(period_names(sent, nxt - lag), "name", "left_semi")
            .select("id", "name", "cohort"))


def conversion_hit_detail(scored: DataFrame, signups: DataFrame, sent: DataFrame,
                          period: int) -> DataFrame:
    """Each conversion of ``period``: hit / miss per matching account, or unknown.

    ``scored`` carries id, name, province, years and score per account.
    """
    conv = period_names(signups, period)
    on_list = period_names(sent, period).withColumn("_sent", F.lit(True))
    acc = scored.select("name", "id", "province", "years", "score")
    joined = conv.join(acc, "name", "left").join(on_list, "name", "left")
    status = (F.when(F.col("id").isNull(), F.lit("unknown"))
              .when(F.col("_sent"), F.lit("hit")).otherwise(F.lit("miss")))
    return joined.select("name", status.alias("status"), "id", "province", "years", "score")


def miss_reasons(fresh: DataFrame, sent: DataFrame, profile: DataFrame, lists: DataFrame,
                 accounts: DataFrame, period: int) -> DataFrame:
    """Why a fresh conversion was neither sent nor found: opted out, refused
    earlier, or stale account data."""
    def on(list_name, flag):
        return (lists.filter((F.col("list_name") == list_name) & F.col("name").isNotNull())
                .select("name").distinct().withColumn(flag, F.lit(True)))
    names = (fresh.join(period_names(sent, period), "name", "left_anti")
             .join(profile.select("name"), "name", "left_anti"))
    known = accounts.select("name").filter(F.col("name").isNotNull()).distinct().withColumn("_acc", F.lit(True))
    out = (names.join(on("opted_out", "_opt"), "name", "left")
           .join(on("refused", "_ref"), "name", "left")
           .join(known, "name", "left"))
    reason = (F.when(F.col("_opt"), F.lit("opted_out"))
              .when(F.col("_ref"), F.lit("refused")).otherwise(F.lit("stale_data")))
    return out.select("name", reason.alias("reason"),
                      F.coalesce(F.col("_acc"), F.lit(False)).alias("in_accounts"))


def days_to_convert(accounts: DataFrame, signups: DataFrame, max_days: int = 91) -> DataFrame:
    """Distribution of whole days from creation to first purchase, for accounts
    converting within ``max_days`` of creation.

    ``accounts`` carries name, create_at and create_repaired per account;
    accounts with a repaired creation time are skipped.
    """
    first_paid = (signups.filter(F.col("name").isNotNull())
                  .groupBy("name").agg(F.min("paid_at").alias("paid_at")))
    acc = accounts.filter(~F.col("create_repaired")).select("name", "create_at")
    joined = acc.join(first_paid, "name", "inner")
    micros = F.timestamp_diff("MICROSECOND", F.col("create_at"), F.col("paid_at"))
    days = F.floor(micros / F.lit(86_400_000_000)).cast("bigint")
    return (joined.select(days.alias("days"))
            .filter(F.col("days").between(0, max_days))
            .groupBy("days").agg(F.count(F.lit(1)).alias("members")))


def lead_history(sent: DataFrame) -> DataFrame:
    """Per name: times sent, distinct periods, first and last period, best probability."""
    return (sent.filter(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("times_sent"),
                 F.count_distinct("period").cast("bigint").alias("periods"),
                 F.min("period").alias("first_period"),
                 F.max("period").alias("last_period"),
                 F.max("probability").alias("best_probability")))


def first_listing_per_name(sent: DataFrame, periods=(5, 6)) -> DataFrame:
    """One listing per name: the earliest period, then the highest probability,
    then province ascending with NULL last.

    A ``min(struct(...))`` hash aggregate picks the winner with map-side
    combine, so a frequently sent name is not one hot sort group.
    """
    rows = sent.filter(F.col("period").isin(list(periods)) & F.col("name").isNotNull())
    key = F.struct(F.col("period"), (-F.col("probability")).alias("_np"),
                   F.col("province").isNull().alias("_pn"), F.col("province"),
                   F.col("probability"))
    best = rows.groupBy("name").agg(F.min(key).alias("_b"))
    return best.select(F.col("_b.period").alias("period"), "name",
                       F.col("_b.province").alias("province"),
                       F.col("_b.probability").alias("probability"))


def campaign_hits(spark: SparkSession, accounts: DataFrame, signups: DataFrame, sent: DataFrame,
                  period: int) -> DataFrame:
    """Fresh conversions, how many were on the period's list, and next
    period's hits, per account cohort (plus fresh names matching no account).

    ``accounts`` carries name and cohort of unambiguously named accounts.
    """
    fresh = fresh_conversions(signups, sent, period)
    acc = accounts.select("name", "cohort")
    on_list = period_names(sent, period).withColumn("_on", F.lit(True))
    found = fresh.join(acc, "name", "left").join(on_list, "name", "left")
    by_cohort = (found.filter(F.col("cohort").isNotNull()).groupBy("cohort")
                 .agg(F.count(F.lit(1)).alias("fresh"),
                      F.count_if(F.coalesce(F.col("_on"), F.lit(False))).alias("on_list")))
    nxt = (period_names(signups, period + 1)
           .join(period_names(sent, period + 1), "name", "left_semi")
           .join(acc, "name", "inner")
           .groupBy("cohort").agg(F.count(F.lit(1)).alias("next_hits")))
    unknown = found.filter(F.col("cohort").isNull()).agg(F.count(F.lit(1)).alias("fresh"))
    frame = spark.createDataFrame([(0, "old"), (1, "new")], "_o INT, cohort STRING")
    cohorts = (frame.join(by_cohort, "cohort", "left").join(nxt, "cohort", "left")
               .select("_o", "cohort",
                       F.coalesce(F.col("fresh"), F.lit(0)).cast("bigint").alias("fresh"),
                       F.coalesce(F.col("on_list"), F.lit(0)).cast("bigint").alias("on_list"),
                       F.coalesce(F.col("next_hits"), F.lit(0)).cast("bigint").alias("next_hits")))
    unk = unknown.select(F.lit(2).alias("_o"), F.lit("unknown").alias("cohort"),
                         F.col("fresh").cast("bigint").alias("fresh"),
                         F.lit(None).cast("bigint").alias("on_list"),
                         F.lit(None).cast("bigint").alias("next_hits"))
    return cohorts.unionByName(unk).orderBy("_o").drop("_o")

