"""Training tables and back-tests that replay the campaign periods without hindsight."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as hs
from ..operators import uplift as up
from ..operators.ranking import by_score_then_id
from ..operators.lists import unambiguous_accounts
from ..operators.prep import auc_rank_sum
from ..sources.io import run_folder, write_table
from .common import LATEST_START_SQL, TENURED_SQL, Inputs, days_sql, with_sql
from .lists import UNAMBIGUOUS_SQL


def period_training_table(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each account when a campaign period began, and whether it bought in that period."""
    inp = Inputs(spark, root)
    return hs.training_periods(unambiguous_accounts(inp.profile), inp.t.bids, inp.t.operator_log, inp.t.users,
                               inp.t.accounts, inp.t.member_signups)


PERIOD_TRAINING_TABLE_SQL = with_sql(TENURED_SQL, UNAMBIGUOUS_SQL, (
    "periods AS (SELECT k AS period, TIMESTAMP '2019-04-01' + to_months(k) AS s, TIMESTAMP '2019-05-01' + to_months(k) AS n "
    "FROM (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8]) AS k))"), (
    "bought AS (SELECT name, min(paid_at) AS buys FROM member_signups GROUP BY name)"), (
    f"base AS (SELECT p.*, u.id, b.buys, {days_sql(LATEST_START_SQL, 'p.s')} / 365.0 AS years FROM periods p CROSS JOIN unambiguous u "
    f"LEFT JOIN bought b ON b.name = u.name WHERE {LATEST_START_SQL} <= p.s AND (b.buys IS NULL OR b.buys >= p.s))"), (
    "bid AS (SELECT DISTINCT * FROM bids)"), (
    "bc AS (SELECT p.period, supplier_id AS id, count(*) AS tenders, count_if(tendertime >= p.s - INTERVAL 182 DAY) AS se_tenders, "
    "count_if(iswin = 1) AS wins FROM bid JOIN periods p ON tendertime < p.s GROUP BY 1, 2)"), (
    "lg AS (SELECT DISTINCT l.*, u.company_id FROM operator_log l JOIN users u ON u.id = l.user_id "
    "WHERE operator_type BETWEEN 1 AND 9 AND u.company_id IN (SELECT id FROM accounts))"), (
    "oc AS (SELECT p.period, company_id AS id, count(*) AS operations FROM lg JOIN periods p ON created_at < p.s "
    "AND received_at < p.s AND created_at >= p.s - INTERVAL 182 DAY GROUP BY 1, 2)")) + (
    "SELECT period, id, years, coalesce(tenders, 0), coalesce(se_tenders, 0), coalesce(wins, 0), coalesce(operations, 0), "
    "CASE WHEN buys < n THEN 1 ELSE 0 END AS converted FROM base LEFT JOIN bc USING (period, id) LEFT JOIN oc USING (period, id)")


BACKTEST_SCHEMA = ("period INT, train_rows BIGINT, candidates BIGINT, buyers BIGINT, listed BIGINT, hits BIGINT, auc DOUBLE")


def rolling_campaign_backtest(spark: SparkSession, root: str, out: str | None = None, quota: int = 250) -> DataFrame:
    """Replay the periods: how many of the ``quota`` likeliest buyers really bought, by models of the past only.

    Writes ``training_table``, ``scores`` and ``lists`` (one folder per period)
    and returns one row per period from the second on.
    """
    folder = run_folder(spark, "rolling_campaign_backtest", out)
    table = write_table(period_training_table(spark, root), f"{folder}/training_table")
    sizes = {p: (0, 0) for p in range(1, len(hs.PERIOD_STARTS))} | {
        r["period"]: (r["n"], r["buyers"]) for r in table.groupBy("period").agg(
            F.count("*").alias("n"), F.sum("converted").alias("buyers")).collect()}
    scores, listed = hs.past_only_scores(table, sizes), {}
    if scores is not None:
        scores = write_table(scores, f"{folder}/scores")
        best = [scores.where(F.col("period") == p).orderBy(*by_score_then_id()).limit(quota) for p in sizes if p > 1]
        reduce(DataFrame.unionByName, best).write.mode("overwrite").partitionBy("period").parquet(f"{folder}/lists")
        listed = {r["period"]: r for r in spark.read.parquet(f"{folder}/lists").groupBy("period").agg(
            F.count("*").alias("n"), F.sum("converted").alias("hits")).collect()}
    rows = []
    for p in range(2, len(hs.PERIOD_STARTS)):
        auc = auc_rank_sum(scores.where(F.col("period") == p), "probability", "converted") if p in listed else None
        rows.append((p, sum(sizes[q][0] for q in sizes if q < p), *sizes[p],
                     *((listed[p]["n"], listed[p]["hits"]) if p in listed else (0, 0)), auc))
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)


def campaign_uplift(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whether calling makes accounts buy: buyers among called accounts and among equally promising uncalled ones.

    Writes ``accounts`` (the compared rows with their fifth), ``feature_balance``
    (how called and uncalled accounts differ) and returns the written ``uplift``.
    """
    folder, inp = run_folder(spark, "campaign_uplift", out), Inputs(spark, root)
    rows = write_table(up.with_calls(period_training_table(spark, root), unambiguous_accounts(inp.profile), inp.t.sent_lists),
                       f"{folder}/candidates")
    sizes = {r["period"]: (r["n"], r["called"]) for r in rows.groupBy("period").agg(
        F.count("*").alias("n"), F.sum("called").alias("called")).collect()}
    placed = write_table(up.with_fifth(up.call_probabilities(rows, sizes), sizes), f"{folder}/accounts")
    write_table(up.feature_balance(placed), f"{folder}/feature_balance")
    return write_table(up.uplift(placed), f"{folder}/uplift")
