"""Campaign back-test jobs over sent call lists and member sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import backtest as bt
from ..operators import expert as ex
from ..operators.lists import unambiguous_accounts
from ..operators.profile import with_repaired_times, with_tenure
from ..sources.io import run_folder, write_table
from .common import EPOCH_SQL, PROFILE_SQL, TENURED_SQL, Inputs, days_sql, time_sql, with_sql
from .expert import SCORE_SQL
from .lists import UNAMBIGUOUS_SQL

PERIOD = 7


def period_list_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Sent lists and sign-ups of periods 5-8 as one table."""
    t = Inputs(spark, root).t
    return bt.period_list_snapshot(t.sent_lists, t.member_signups, 5, 8)


PERIOD_LIST_SNAPSHOT_SQL = (
    "SELECT 'sent' AS kind, period, name, province, probability, CAST(NULL AS TIMESTAMP) AS paid_at "
    "FROM sent_lists WHERE period BETWEEN 5 AND 8 UNION ALL SELECT 'signup', period, name, NULL, NULL, paid_at "
    "FROM member_signups WHERE period BETWEEN 5 AND 8")


def _names(table: str, lo: int, hi: int | None = None) -> str:
    hi = lo if hi is None else hi
    return f"(SELECT DISTINCT name FROM {table} WHERE period BETWEEN {lo} AND {hi} AND name IS NOT NULL)"


FRESH_SQL = (f"fresh AS (SELECT name FROM {_names('member_signups', PERIOD)} "
             f"WHERE name NOT IN {_names('sent_lists', PERIOD - 2, PERIOD - 1)})")


def fresh_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Conversions of period 7 not on the lists of periods 5 and 6."""
    t = Inputs(spark, root).t
    return bt.fresh_conversions(t.member_signups, t.sent_lists, PERIOD)


FRESH_CONVERSIONS_SQL = with_sql(FRESH_SQL) + "SELECT name FROM fresh"


def next_period_hits(spark: SparkSession, root: str) -> DataFrame:
    """Unambiguous accounts converting in period 8 that were on period 8's list."""
    inp = Inputs(spark, root)
    return bt.next_period_hits(unambiguous_accounts(inp.profile), inp.t.member_signups,
                               inp.t.sent_lists, PERIOD, lag=0)


NEXT_PERIOD_HITS_SQL = with_sql(TENURED_SQL, UNAMBIGUOUS_SQL) + (
    f"SELECT id, name, cohort FROM unambiguous WHERE name IN {_names('member_signups', PERIOD + 1)} "
    f"AND name IN {_names('sent_lists', PERIOD + 1)}")


def conversion_hit_detail(spark: SparkSession, root: str) -> DataFrame:
    """Conversions of period 7 marked hit, miss or unknown, with account details."""
    inp = Inputs(spark, root)
    scored = with_tenure(ex.with_expert_score(inp.profile))
    return bt.conversion_hit_detail(scored, inp.t.member_signups, inp.t.sent_lists, PERIOD)


CONVERSION_HIT_DETAIL_SQL = with_sql(
    SCORE_SQL,
    "ten AS (SELECT s.*, " + days_sql("greatest(coalesce(" + time_sql("regchecktime") + f", {EPOCH_SQL}), "
    "coalesce(" + time_sql("createtime") + f", {EPOCH_SQL}))") + " / 365.0 AS lyears FROM scored s)") + (
    f"SELECT c.name, CASE WHEN t.id IS NULL THEN 'unknown' WHEN c.name IN {_names('sent_lists', PERIOD)} "
    "THEN 'hit' ELSE 'miss' END AS status, t.id, t.province, t.lyears AS years, t.score "
    f"FROM {_names('member_signups', PERIOD)} c LEFT JOIN ten t ON t.name = c.name")


def miss_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why fresh conversions were neither sent nor found."""
    inp = Inputs(spark, root)
    t = inp.t
    fresh = bt.fresh_conversions(t.member_signups, t.sent_lists, PERIOD)
    return bt.miss_reasons(fresh, t.sent_lists, inp.profile, t.name_lists, t.accounts, PERIOD)


MISS_REASONS_SQL = with_sql(PROFILE_SQL, FRESH_SQL) + (
    "SELECT name, CASE WHEN name IN (SELECT name FROM name_lists WHERE list_name = 'opted_out' "
    "AND name IS NOT NULL) THEN 'opted_out' WHEN name IN (SELECT name FROM name_lists WHERE list_name = "
    "'refused' AND name IS NOT NULL) THEN 'refused' ELSE 'stale_data' END AS reason, "
    "name IN (SELECT name FROM accounts WHERE name IS NOT NULL) AS in_accounts FROM fresh "
    f"WHERE name NOT IN {_names('sent_lists', PERIOD)} AND name NOT IN (SELECT name FROM profile)")


def days_to_convert(spark: SparkSession, root: str) -> DataFrame:
    """Days from creation to first purchase for conversions within 91 days."""
    inp = Inputs(spark, root)
    acc = with_repaired_times(unambiguous_accounts(inp.profile))
    return bt.days_to_convert(acc, inp.t.member_signups, 91)


DAYS_TO_CONVERT_SQL = with_sql(
    TENURED_SQL, UNAMBIGUOUS_SQL,
    "fp AS (SELECT name, min(paid_at) AS paid_at FROM member_signups WHERE name IS NOT NULL GROUP BY name)",
    "dd AS (SELECT " + days_sql(time_sql("u.createtime"), "fp.paid_at") + " AS days FROM unambiguous u "
    "JOIN fp ON fp.name = u.name WHERE " + time_sql("u.createtime") + " IS NOT NULL)") + (
    "SELECT days, count(*) AS members FROM dd WHERE days BETWEEN 0 AND 91 GROUP BY days")


def lead_history(spark: SparkSession, root: str) -> DataFrame:
    """How often and in which periods each name was sent."""
    return bt.lead_history(Inputs(spark, root).t.sent_lists)


LEAD_HISTORY_SQL = ("SELECT name, count(*) AS times_sent, count(DISTINCT period) AS periods, "
                    "min(period) AS first_period, max(period) AS last_period, max(probability) AS "
                    "best_probability FROM sent_lists WHERE name IS NOT NULL GROUP BY name")


def first_listing_per_name(spark: SparkSession, root: str) -> DataFrame:
    """One listing per name from periods 5 and 6, the earlier period winning."""
    return bt.first_listing_per_name(Inputs(spark, root).t.sent_lists, (5, 6))


FIRST_LISTING_PER_NAME_SQL = (
    "SELECT period, name, province, probability FROM (SELECT *, row_number() OVER (PARTITION BY name "
    "ORDER BY period, probability DESC, province ASC NULLS LAST) AS rn FROM sent_lists "
    "WHERE period IN (5, 6) AND name IS NOT NULL) WHERE rn = 1")


def campaign_backtest(spark: SparkSession, root: str, period: int = PERIOD,
                      out: str | None = None) -> DataFrame:
    """Back-test one campaign period by cohort.

    Reads the sent lists and sign-ups of periods ``period-2 .. period+1``
    (period filters prune the scans), writes the cohort counts and the fresh
    conversions found in no account under ``out`` and returns the counts.
    """
    inp = Inputs(spark, root)
    t = inp.t
    signups = t.member_signups.filter(F.col("period").between(period - 2, period + 1))
    sent = t.sent_lists.filter(F.col("period").between(period - 2, period + 1))
    acc = unambiguous_accounts(inp.profile).select("name", "cohort")
    folder = run_folder(spark, "campaign_backtest", out)
    counts = write_table(bt.campaign_hits(spark, acc, signups, sent, period), f"{folder}/cohort_counts")
    unfound = bt.fresh_conversions(signups, sent, period).join(acc, "name", "left_anti")
    write_table(unfound, f"{folder}/fresh_not_found")
    return counts


CAMPAIGN_BACKTEST_SQL = with_sql(
    TENURED_SQL, UNAMBIGUOUS_SQL, FRESH_SQL,
    "fc AS (SELECT f.name, u.cohort, f.name IN " + _names("sent_lists", PERIOD) + " AS on_list "
    "FROM fresh f LEFT JOIN unambiguous u ON u.name = f.name)",
    "nx AS (SELECT u.cohort FROM " + _names("member_signups", PERIOD + 1) + " s JOIN unambiguous u "
    "ON u.name = s.name WHERE s.name IN " + _names("sent_lists", PERIOD + 1) + ")") + (
    "SELECT k.cohort, (SELECT count(*) FROM fc WHERE fc.cohort = k.cohort) AS fresh, "
    "(SELECT count(*) FROM fc WHERE fc.cohort = k.cohort AND fc.on_list) AS on_list, "
    "(SELECT count(*) FROM nx WHERE nx.cohort = k.cohort) AS next_hits FROM (VALUES ('old'), ('new')) k(cohort) "
    "UNION ALL SELECT 'unknown', (SELECT count(*) FROM fc WHERE fc.cohort IS NULL), NULL, NULL")


def sent_list_conversion_rates(spark: SparkSession, root: str, window: int = 1) -> DataFrame:
    """Per sent period: distinct leads, how many bought a membership in that
    period or the next ``window`` periods, and the conversion rate."""
    t = Inputs(spark, root).t
    sent = t.sent_lists.filter(F.col("name").isNotNull()).select("period", "name").distinct()
    bought = (t.member_signups.filter(F.col("name").isNotNull()).select(F.col("period").alias("_p"), "name")
              .distinct())
    hit = (sent.join(bought, (sent["name"] == bought["name"]) & bought["_p"].between(
        sent["period"], sent["period"] + window), "left_semi").groupBy("period")
           .agg(F.count(F.lit(1)).alias("converted")))
    leads = sent.groupBy("period").agg(F.count(F.lit(1)).alias("leads"))
    return (leads.join(hit, "period", "left")
            .select("period", F.col("leads").cast("bigint"),
                    F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"))
            .withColumn("rate", F.col("converted") / F.col("leads")))


SENT_LIST_CONVERSION_RATES_SQL = (
    "WITH s AS (SELECT DISTINCT period, name FROM sent_lists WHERE name IS NOT NULL),\n"
    "b AS (SELECT DISTINCT period, name FROM member_signups WHERE name IS NOT NULL)\n"
    "SELECT s.period, count(*) AS leads, count_if(EXISTS (SELECT 1 FROM b WHERE b.name = s.name "
    "AND b.period BETWEEN s.period AND s.period + 1)) AS converted, "
    "count_if(EXISTS (SELECT 1 FROM b WHERE b.name = s.name AND b.period BETWEEN s.period AND s.period + 1)) "
    "/ count(*) AS rate FROM s GROUP BY s.period")


def conversion_rate_by_band(spark: SparkSession, root: str, window: int = 1) -> DataFrame:
    """Per probability band of the sent lists (at least 0.5, 0.4 to 0.5, below
    0.4): distinct (period, name) leads, how many bought in that period or the
    next ``window`` periods, and the rate; checks that scores rank buyers."""
    t = Inputs(spark, root).t
    p = F.col("probability")
    band = F.when(p >= 0.5, "high").when(p >= 0.4, "middle").otherwise("low")
    sent = (t.sent_lists.filter(F.col("name").isNotNull())
            .groupBy("period", "name").agg(F.max("probability").alias("probability"))
            .withColumn("band", band))
    bought = (t.member_signups.filter(F.col("name").isNotNull()).select(F.col("period").alias("_p"), "name")
              .distinct())
    hits = sent.join(bought, (sent["name"] == bought["name"]) & bought["_p"].between(
        sent["period"], sent["period"] + window), "left_semi").withColumn("_hit", F.lit(1))
    flagged = sent.join(hits.select("period", "name", "_hit"), ["period", "name"], "left")
    counted = flagged.groupBy("band").agg(F.count(F.lit(1)).alias("leads"), F.count("_hit").alias("converted"))
    frame = spark.createDataFrame([(0, "high"), (1, "middle"), (2, "low")], "_o INT, band STRING")
    return (frame.join(counted, "band", "left").orderBy("_o")
            .select("band", F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
                    F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"))
            .withColumn("rate", F.when(F.col("leads") > 0, F.col("converted") / F.col("leads"))))


CONVERSION_RATE_BY_BAND_SQL = (
    "WITH s AS (SELECT period, name, max(probability) AS p FROM sent_lists WHERE name IS NOT NULL "
    "GROUP BY period, name),\n"
    "b AS (SELECT DISTINCT period, name FROM member_signups WHERE name IS NOT NULL),\n"
    "f AS (SELECT CASE WHEN p >= 0.5 THEN 'high' WHEN p >= 0.4 THEN 'middle' ELSE 'low' END AS band, "
    "EXISTS (SELECT 1 FROM b WHERE b.name = s.name AND b.period BETWEEN s.period AND s.period + 1) AS hit FROM s)\n"
    "SELECT k.band, (SELECT count(*) FROM f WHERE f.band = k.band) AS leads, "
    "coalesce((SELECT count_if(hit) FROM f WHERE f.band = k.band), 0) AS converted, "
    "CASE WHEN (SELECT count(*) FROM f WHERE f.band = k.band) > 0 THEN (SELECT count_if(hit) FROM f WHERE "
    "f.band = k.band) / (SELECT count(*) FROM f WHERE f.band = k.band) END AS rate "
    "FROM (VALUES ('high'), ('middle'), ('low')) k(band)")
