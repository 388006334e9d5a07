"""Call-list jobs driven by a fixed stand-in probability.

The stand-in score ``((id * 7919) mod 1000) / 1000`` replaces a model so that
ranking, quotas, routing and banding can be checked exactly; the model-driven
call list in ``plans.models`` reuses the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.leads import FEEDBACK_COLUMNS, stand_in_score
from ..operators import dispatch as dp
from ..operators.lists import candidate_accounts, labelled_sample as _labelled
from ..sources.io import run_folder, sink_by_route, write_table
from .common import LABELLED_SQL, STAND_IN_SQL, TOUCHPOINT_SQL, YANGTZE_SQL, Inputs, with_sql

LEAD_COLUMNS = ["id", "name", "province", "cohort", "years", "probability"]


def scored_candidates(inp: Inputs) -> DataFrame:
    """Candidates with the stand-in probability."""
    pool = candidate_accounts(inp.profile, inp.t.name_lists, inp.t.accounts)
    return pool.withColumn("probability", stand_in_score(F.col("id"))).select(*LEAD_COLUMNS)


def ranked_leads(spark: SparkSession, root: str) -> DataFrame:
    """Old candidates above 0.5 with exact positions."""
    old = scored_candidates(Inputs(spark, root)).filter(F.col("cohort") == "old")
    return dp.ranked_leads(old).select("position", "id", "name", "province", "probability")


SCORED_SQL = "scored AS (SELECT *, " + STAND_IN_SQL + " AS probability FROM candidates)"

RANKED_LEADS_SQL = with_sql(LABELLED_SQL, SCORED_SQL) + (
    "SELECT CAST(row_number() OVER (ORDER BY probability DESC, id) AS INTEGER) AS position, id, name, "
    "province, probability FROM scored WHERE cohort = 'old' AND probability > 0.5")


def top_touchpoint_leads(spark: SparkSession, root: str) -> DataFrame:
    """The 50 best touchpoint new accounts above 0.5."""
    tp = dp.touchpoint_filter(scored_candidates(Inputs(spark, root)))
    return dp.top_leads(tp, 50).select("rank", "id", "name", "province", "probability")


TOP_TOUCHPOINT_LEADS_SQL = with_sql(LABELLED_SQL, SCORED_SQL) + (
    "SELECT CAST(row_number() OVER (ORDER BY probability DESC, id) AS INTEGER) AS rank, id, name, province, "
    f"probability FROM scored WHERE {TOUCHPOINT_SQL} AND probability > 0.5 "
    "ORDER BY probability DESC, id LIMIT 50")


def quota_list(inp: Inputs, old_quota: int = 220, new_quota: int = 30) -> DataFrame:
    """Quota list over stand-in scores: position, lead columns."""
    scored = scored_candidates(inp)
    old = dp.threshold_filter(scored.filter(F.col("cohort") == "old"))
    new = dp.threshold_filter(dp.touchpoint_filter(scored))
    return dp.quota_merge(old, new, old_quota, new_quota)


def quota_lead_list(spark: SparkSession, root: str) -> DataFrame:
    """220 best old leads followed by the 30 best touchpoint new leads."""
    return quota_list(Inputs(spark, root)).select(
        "position", "id", "name", "province", "cohort", "probability")


QUOTA_SQL = (
    "oldl AS (SELECT * FROM scored WHERE cohort = 'old' AND probability > 0.5 "
    "ORDER BY probability DESC, id LIMIT 220),\n"
    f"newl AS (SELECT * FROM scored WHERE {TOUCHPOINT_SQL} AND probability > 0.5 "
    "ORDER BY probability DESC, id LIMIT 30),\n"
    "quota AS (SELECT CAST(row_number() OVER (ORDER BY c, probability DESC, id) AS INTEGER) AS position, * "
    "FROM (SELECT 0 AS c, * FROM oldl UNION ALL SELECT 1 AS c, * FROM newl))")

QUOTA_LEAD_LIST_SQL = (with_sql(LABELLED_SQL, SCORED_SQL, QUOTA_SQL)
                       + "SELECT position, id, name, province, cohort, probability FROM quota")


def routed_call_sheets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The quota list routed to teams, as call sheets without probability.

    Writes one folder per route under ``out/sheets`` (``route=<team>``),
    replacing the sheets of a previous period written there, and returns the
    sheets.
    """
    folder = run_folder(spark, "routed_call_sheets", out)
    routed = dp.dispatch_routing(quota_list(Inputs(spark, root)))
    sheets = write_table(dp.call_sheet(routed), f"{folder}/all")
    sink_by_route(sheets, f"{folder}/sheets")
    return sheets


ROUTED_CALL_SHEETS_SQL = with_sql(LABELLED_SQL, SCORED_SQL, QUOTA_SQL) + (
    "SELECT position, id, name, province, CASE WHEN position <= 50 THEN 'product' "
    f"WHEN {YANGTZE_SQL} THEN 'yangtze_delta' ELSE 'other' END AS route, "
    + ", ".join(f"CAST(NULL AS VARCHAR) AS {c}" for c in FEEDBACK_COLUMNS) + " FROM quota")


def regional_leads(inp: Inputs) -> DataFrame:
    """Top 50 leads, then the next 100 of each region group (stand-in scores)."""
    return dp.regional_top_k(dp.threshold_filter(scored_candidates(inp)), 50, 100)


def regional_top_leads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Top 50 leads, then the next 100 of each region group.

    Writes the lists and the number of leads per team under ``out``; returns
    the lists.
    """
    folder = run_folder(spark, "regional_top_leads", out)
    leads = write_table(regional_leads(Inputs(spark, root)), f"{folder}/leads")
    write_table(dp.team_counts(spark, leads), f"{folder}/team_counts")
    return leads


REGIONAL_TOP_LEADS_SQL = with_sql(
    LABELLED_SQL, SCORED_SQL,
    "leads AS (SELECT *, row_number() OVER (ORDER BY probability DESC, id) AS pos, "
    f"CASE WHEN {YANGTZE_SQL} THEN 'yangtze_delta' ELSE 'other' END AS rg FROM scored WHERE probability > 0.5)",
    "teamed AS (SELECT *, CASE WHEN pos <= 50 THEN 'top' ELSE rg END AS team FROM leads)",
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY team ORDER BY probability DESC, id) AS rk "
    "FROM teamed)") + (
    "SELECT team, CAST(rk AS INTEGER) AS rank, id, name, province, probability FROM ranked "
    "WHERE (team = 'top' AND rk <= 50) OR (team <> 'top' AND rk <= 100)")


def accepted_leads(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled approved accounts with stand-in probability at least 0.5."""
    inp = Inputs(spark, root)
    labelled = _labelled(inp.profile, inp.t.name_lists).select("id")
    rows = (inp.profile.join(labelled, "id", "left_anti")
            .select("id", "name", "province", stand_in_score(F.col("id")).alias("probability")))
    kept = dp.threshold_filter(rows, 0.5, inclusive=True)
    return dp.with_position(kept, dp.by_score_then_id(), "rank").withColumn("rank", F.col("rank").cast("int")).select(
        "rank", "id", "name", "province", "probability")


ACCEPTED_LEADS_SQL = with_sql(LABELLED_SQL) + (
    "SELECT CAST(row_number() OVER (ORDER BY probability DESC, id) AS INTEGER) AS rank, id, name, province, "
    f"probability FROM (SELECT id, name, province, {STAND_IN_SQL} AS probability FROM profile "
    "WHERE id NOT IN (SELECT id FROM labelled)) WHERE probability >= 0.5")


def predicted_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Candidates per predicted class from three stand-in class scores."""
    scored = scored_candidates(Inputs(spark, root))
    cls = dp.predicted_class([stand_in_score(F.col("id"), m) for m in (7919, 104729, 1299709)])
    return dp.predicted_class_counts(spark, scored.select(cls.alias("class_id")))


PREDICTED_CLASS_COUNTS_SQL = with_sql(
    LABELLED_SQL,
    "sc AS (SELECT (id * 7919) % 1000 AS s0, (id * 104729) % 1000 AS s1, (id * 1299709) % 1000 AS s2 "
    "FROM candidates)",
    "cl AS (SELECT CASE WHEN s0 >= s1 AND s0 >= s2 THEN 0 WHEN s1 >= s2 THEN 1 ELSE 2 END AS class_id "
    "FROM sc)") + (
    "SELECT k.class_id, k.class_name, (SELECT count(*) FROM cl WHERE cl.class_id = k.class_id) AS accounts "
    "FROM (VALUES (0, 'refuse'), (1, 'accept'), (2, 'uncertain')) k(class_id, class_name)")


def probability_bands(spark: SparkSession, root: str) -> DataFrame:
    """Candidates per stand-in probability band."""
    return dp.probability_bands(spark, scored_candidates(Inputs(spark, root)))


PROBABILITY_BANDS_SQL = with_sql(LABELLED_SQL, SCORED_SQL) + (
    "SELECT k.band, (SELECT count(*) FROM scored s WHERE CASE WHEN s.probability >= 0.5 THEN 'high' "
    "WHEN s.probability >= 0.4 THEN 'middle' ELSE 'low' END = k.band) AS accounts "
    "FROM (VALUES ('high'), ('middle'), ('low')) k(band)")


def ordered_head_fraction(spark: SparkSession, root: str) -> DataFrame:
    """The first tenth of the labelled sample in id order."""
    inp = Inputs(spark, root)
    sample = _labelled(inp.profile, inp.t.name_lists)
    return dp.head_fraction(sample, 0.1, [F.col("id")])


ORDERED_HEAD_FRACTION_SQL = with_sql(LABELLED_SQL) + (
    "SELECT id, name, CAST(label AS INTEGER) AS label, cohort, years FROM labelled ORDER BY id "
    "LIMIT (SELECT CAST(floor(count(*) * 0.1) AS BIGINT) FROM labelled)")


def regional_team_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of leads each team receives from the regional top-lead list."""
    return dp.team_counts(spark, regional_leads(Inputs(spark, root)))


REGIONAL_TEAM_COUNTS_SQL = "WITH r AS (" + REGIONAL_TOP_LEADS_SQL + ")\n" + (
    "SELECT k.team, (SELECT count(*) FROM r WHERE r.team = k.team) AS leads "
    "FROM (VALUES ('top'), ('yangtze_delta'), ('other')) k(team)")
