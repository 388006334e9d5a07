"""Expert-score jobs: criteria, scores, activeness, distributions and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import expert as ex
from ..sources.io import run_folder, write_table
from .common import APPROVAL_START_SQL, PROFILE_SQL, Inputs, days_sql, with_sql


def _population(spark: SparkSession, root: str) -> tuple[Inputs, DataFrame]:
    inp = Inputs(spark, root)
    return inp, ex.scored_population(inp.profile)


# ------------------------------------------------------------------ reference SQL

_COUNTS = ex.SCALED_COUNTS


def _mm(c: str) -> str:
    return (f"CASE WHEN r.{c}_hi = r.{c}_lo THEN (CASE WHEN p.{c} IS NOT NULL THEN 0.0 END) "
            f"ELSE 100 * (p.{c} - r.{c}_lo) / (r.{c}_hi - r.{c}_lo) END AS p_{c}")


SCORE_SQL = (
    PROFILE_SQL + ",\n"
    "rng AS (SELECT " + ", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in _COUNTS)
    + " FROM profile),\n"
    "pts AS (SELECT p.*, "
    "CASE WHEN p.attach_count * 5.0 > 100 THEN 100.0 ELSE CAST(p.attach_count * 5.0 AS DOUBLE) END AS p_attach, "
    "CASE WHEN p.type = 1 THEN 100.0 WHEN p.type = 2 THEN 50.0 WHEN p.type = 3 THEN 0.0 "
    "ELSE CAST(p.type AS DOUBLE) END AS p_type, "
    "CASE WHEN p.fund IS NULL THEN NULL WHEN p.fund <= 1000.0 THEN 10.0 WHEN p.fund <= 10000.0 THEN 30.0 "
    "WHEN p.fund <= 100000.0 THEN 60.0 WHEN p.fund <= 500000.0 THEN 80.0 ELSE 100.0 END AS p_fund, "
    + ", ".join(f"p.{c} * 20 AS p_{c}" for c in ["service_average", "instock_service", "instock_product",
                                                 "instock_deliverspeed", "price", "instock_honesty"])
    + ", CAST(p.integrity * 2 AS DOUBLE) AS p_integrity, p.contract_rate * 100 AS p_contract_rate, "
    + ", ".join(_mm(c) for c in _COUNTS) + " FROM profile p, rng r),\n"
    "crit AS (SELECT *, "
    "(0.1 * p_attach + 0.2 * p_type + 0.3 * p_fund + 0.1 * p_service_average) / 0.7 AS commerce, "
    "(0.1 * p_instock_service + 0.15 * p_instock_product + 0.25 * p_instock_deliverspeed + 0.3 * p_win) "
    "/ 0.8 AS technical, "
    "1.0 * p_price AS price_score, "
    "(0.1 * p_tender + 0.1 * p_se_tender + 0.1 * p_bidconcern + 0.1 * p_se_bidconcern + 0.1 * p_login "
    "+ 0.1 * p_se_login + 0.15 * p_integrity + 0.05 * p_contract_rate + 0.05 * p_instock_honesty) "
    "/ 0.85 AS credit FROM pts),\n"
    "rawed AS (SELECT *, 0.2 * commerce + 0.3 * technical + 0.1 * price_score + 0.4 * credit AS raw FROM crit),\n"
    "rr AS (SELECT min(raw) AS lo, max(raw) AS hi FROM rawed),\n"
    "scored AS (SELECT w.*, CASE WHEN w.raw IS NULL THEN NULL WHEN rr.hi = rr.lo THEN 0.0 "
    "ELSE 100 * (w.raw - rr.lo) / (rr.hi - rr.lo) END AS score, "
    + days_sql(APPROVAL_START_SQL) + " / 365.0 AS ayears FROM rawed w, rr),\n"
    "act AS (SELECT *, 2.0 * ayears * (0.7 * (CASE WHEN tender IS NULL OR tender = 0 THEN 0.0 "
    "ELSE se_tender / tender END) + 0.3 * (CASE WHEN login IS NULL OR login = 0 THEN 0.0 "
    "ELSE se_login / login END)) AS activeness FROM scored),\n"
    "seg AS (SELECT *, CASE WHEN ayears <= 0.5 THEN 'new' WHEN score <= 20 THEN 'old_low' "
    "WHEN score > 20 THEN 'old_high' END AS segment FROM act),\n"
    "tiered AS (SELECT *, CASE WHEN segment = 'old_high' THEN (CASE WHEN activeness <= 0.1 THEN 'asleep' "
    "WHEN activeness <= 0.4 THEN 'fading' WHEN activeness > 0.4 THEN 'active' END) END AS tier FROM seg)")


def _hist_sql(src: str) -> str:
    return ("hb AS (SELECT CASE WHEN floor(s / 10) >= 10 THEN 9 ELSE CAST(floor(s / 10) AS INTEGER) END AS bin "
            f"FROM ({src}) WHERE s IS NOT NULL)\n"
            "SELECT CAST(g.range AS INTEGER) AS bin, g.range * 10.0 AS lower, g.range * 10.0 + 10.0 AS upper, "
            "count(hb.bin) AS accounts FROM range(10) g LEFT JOIN hb ON hb.bin = g.range GROUP BY g.range")


def _group_sql(ids: str) -> str:
    return ("grp AS (SELECT * FROM tiered WHERE id IN (" + ids + "))\n"
            "SELECT k.kind, k.label, (SELECT count(*) FROM grp WHERE (k.kind = 'segment' AND grp.segment = k.label) "
            "OR (k.kind = 'tier' AND grp.tier = k.label)) AS accounts FROM (VALUES ('segment', 'new'), "
            "('segment', 'old_low'), ('segment', 'old_high'), ('tier', 'asleep'), ('tier', 'fading'), "
            "('tier', 'active')) k(kind, label)")


# ------------------------------------------------------------------------- jobs

def criterion_scores(spark: SparkSession, root: str) -> DataFrame:
    """Commerce, technical, price and credit scores per approved account."""
    return ex.criterion_scores(Inputs(spark, root).profile)


CRITERION_SCORES_SQL = with_sql(SCORE_SQL) + "SELECT id, commerce, technical, price_score, credit FROM crit"


def expert_scores(spark: SparkSession, root: str) -> DataFrame:
    """Raw weighted score and its 0-100 min-max scaling per approved account."""
    return ex.expert_scores(Inputs(spark, root).profile)


EXPERT_SCORES_SQL = with_sql(SCORE_SQL) + "SELECT id, raw, score FROM scored"


def account_activeness(spark: SparkSession, root: str) -> DataFrame:
    """Last half-year activity against the lifetime half-year average."""
    return ex.account_activeness(Inputs(spark, root).profile)


ACCOUNT_ACTIVENESS_SQL = with_sql(SCORE_SQL) + "SELECT id, ayears AS years, activeness FROM act"


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Approved accounts per ten-point score band."""
    return ex.score_histogram(spark, ex.expert_scores(Inputs(spark, root).profile))


SCORE_HISTOGRAM_SQL = with_sql(SCORE_SQL, _hist_sql("SELECT score AS s FROM scored"))


def low_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Scores up to 40, rescaled to 0-100, per ten-point band."""
    return ex.low_score_histogram(spark, ex.expert_scores(Inputs(spark, root).profile))


LOW_SCORE_HISTOGRAM_SQL = with_sql(
    SCORE_SQL,
    "low AS (SELECT score FROM scored WHERE score <= 40)",
    "lr AS (SELECT min(score) AS lo, max(score) AS hi FROM low)",
    _hist_sql("SELECT CASE WHEN lr.hi = lr.lo THEN 0.0 ELSE 100 * (low.score - lr.lo) / (lr.hi - lr.lo) END "
              "AS s FROM low, lr"))


def segment_counts(spark: SparkSession, root: str) -> DataFrame:
    """New, old low-score and old high-score account counts."""
    return ex.segment_counts(spark, _population(spark, root)[1])


SEGMENT_COUNTS_SQL = with_sql(SCORE_SQL) + (
    "SELECT k.segment, (SELECT count(*) FROM tiered t WHERE t.segment = k.segment) AS accounts "
    "FROM (VALUES ('new'), ('old_low'), ('old_high')) k(segment)")


def activeness_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Asleep, fading and active counts among old high-score accounts."""
    return ex.activeness_tiers(spark, _population(spark, root)[1])


ACTIVENESS_TIERS_SQL = with_sql(SCORE_SQL) + (
    "SELECT k.tier, (SELECT count(*) FROM tiered t WHERE t.tier = k.tier) AS accounts "
    "FROM (VALUES ('asleep'), ('fading'), ('active')) k(tier)")


def watchlist_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments and tiers of the watchlist's paying members."""
    inp, pop = _population(spark, root)
    return ex.group_segments(spark, pop, inp.t.watchlist)


WATCHLIST_SEGMENTS_SQL = with_sql(SCORE_SQL, _group_sql("SELECT id FROM watchlist"))


def missing_watchlist_ids(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist ids that are not approved accounts with metrics."""
    inp = Inputs(spark, root)
    return ex.missing_ids(inp.t.watchlist, inp.profile, inp.t.accounts)


MISSING_WATCHLIST_IDS_SQL = with_sql(PROFILE_SQL) + (
    "SELECT DISTINCT id, id IN (SELECT id FROM accounts) AS known FROM watchlist "
    "WHERE id NOT IN (SELECT id FROM profile)")


def recent_winners(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers that won a tender since 2019-01-01."""
    return ex.recent_winners(Inputs(spark, root).t.bids)


RECENT_WINNERS_SQL = ("SELECT supplier_id, count(DISTINCT bid_id) AS wins, max(tendertime) AS last_win_at "
                      "FROM bids WHERE iswin = 1 AND tendertime >= TIMESTAMP '2019-01-01 00:00:00' "
                      "GROUP BY supplier_id")


def winner_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments and tiers of recent tender winners."""
    inp, pop = _population(spark, root)
    winners = ex.recent_winners(inp.t.bids).select(F.col("supplier_id").alias("id"))
    return ex.group_segments(spark, pop, winners)


WINNER_SEGMENTS_SQL = with_sql(SCORE_SQL, _group_sql(
    "SELECT supplier_id FROM bids WHERE iswin = 1 AND tendertime >= TIMESTAMP '2019-01-01 00:00:00'"))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of the expert score."""
    scores = ex.expert_scores(Inputs(spark, root).profile)
    return ex.approx_quantiles(scores.filter(F.col("score").isNotNull()), "score",
                               [round(0.1 * i, 1) for i in range(1, 10)])


def expert_score_analysis(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every approved account and write the whole expert-score report.

    Writes, under ``out`` (a fresh run folder by default): ``scores`` (one row
    per account: six activity counts, score, approval tenure, activeness),
    ``score_histogram``, ``low_score_histogram``, ``segment_counts``,
    ``activeness_tiers``, ``watchlist_segments`` and ``missing_watchlist_ids``.
    Returns the written per-account scores.
    """
    folder = run_folder(spark, "expert_score_analysis", out)
    inp = Inputs(spark, root)
    pop = ex.scored_population(inp.profile)
    cols = ["id", "tender", "se_tender", "bidconcern", "se_bidconcern", "login", "se_login",
            "score", "years", "activeness"]
    scores = write_table(pop.select(*cols), f"{folder}/scores")
    write_table(ex.score_histogram(spark, scores), f"{folder}/score_histogram")
    write_table(ex.low_score_histogram(spark, scores), f"{folder}/low_score_histogram")
    write_table(ex.segment_counts(spark, scores), f"{folder}/segment_counts")
    write_table(ex.activeness_tiers(spark, scores), f"{folder}/activeness_tiers")
    write_table(ex.group_segments(spark, scores, inp.t.watchlist), f"{folder}/watchlist_segments")
    write_table(ex.missing_ids(inp.t.watchlist, inp.profile, inp.t.accounts),
                f"{folder}/missing_watchlist_ids")
    return scores


EXPERT_SCORE_ANALYSIS_SQL = with_sql(SCORE_SQL) + (
    "SELECT id, tender, se_tender, bidconcern, se_bidconcern, login, se_login, score, ayears AS years, "
    "activeness FROM act")
