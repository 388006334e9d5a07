"""Jobs over the hand-kept name lists: labels, candidates and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import lists as ls
from .common import LABELLED_SQL, LISTS_SQL, PROFILE_SQL, TENURED_SQL, Inputs, with_sql


def distinct_list_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats removed from the name lists."""
    return ls.distinct_list_rows(Inputs(spark, root).t.name_lists)


DISTINCT_LIST_ROWS_SQL = "SELECT DISTINCT list_name, name FROM name_lists"


def resolved_refusers(spark: SparkSession, root: str) -> DataFrame:
    """Refusers who never paid: the negative class."""
    return ls.resolved_refusers(Inputs(spark, root).t.name_lists)


RESOLVED_REFUSERS_SQL = with_sql(LISTS_SQL) + "SELECT name FROM resolved"


def label_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Names on both the payer and the refuser list."""
    return ls.label_conflicts(Inputs(spark, root).t.name_lists)


LABEL_CONFLICTS_SQL = with_sql(LISTS_SQL) + "SELECT name FROM paid INTERSECT SELECT name FROM refused"


def new_members(spark: SparkSession, root: str) -> DataFrame:
    """Latest members that were not members at the previous count."""
    return ls.new_members(Inputs(spark, root).t.name_lists)


NEW_MEMBERS_SQL = ("SELECT DISTINCT name FROM name_lists WHERE list_name = 'members_latest' "
                   "AND name IS NOT NULL EXCEPT SELECT name FROM name_lists WHERE list_name = 'paid'")


def labelled_sample(spark: SparkSession, root: str) -> DataFrame:
    """Approved accounts labelled by the payer / resolved refuser lists."""
    inp = Inputs(spark, root)
    return ls.labelled_sample(inp.profile, inp.t.name_lists)


LABELLED_SAMPLE_SQL = (with_sql(LABELLED_SQL)
                       + "SELECT id, name, CAST(label AS INTEGER) AS label, cohort, years FROM labelled")


def candidate_pool(spark: SparkSession, root: str) -> DataFrame:
    """Approved accounts still to score."""
    inp = Inputs(spark, root)
    return ls.candidate_pool(inp.profile, inp.t.name_lists, inp.t.accounts)


CANDIDATE_POOL_SQL = with_sql(LABELLED_SQL) + "SELECT id, name, province, cohort, years FROM candidates"


def listed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approved accounts on each list."""
    inp = Inputs(spark, root)
    return ls.listed_accounts(inp.profile, inp.t.name_lists)


LISTED_ACCOUNTS_SQL = (with_sql(PROFILE_SQL)
                       + "SELECT DISTINCT p.id, p.name, l.list_name FROM profile p "
                         "JOIN name_lists l ON l.name = p.name")


def unmatched_list_names(spark: SparkSession, root: str) -> DataFrame:
    """List entries matching no approved account."""
    inp = Inputs(spark, root)
    return ls.unmatched_list_names(inp.profile, inp.t.name_lists)


UNMATCHED_LIST_NAMES_SQL = (with_sql(PROFILE_SQL)
                            + "SELECT DISTINCT list_name, name FROM name_lists WHERE name IS NOT NULL "
                              "AND name NOT IN (SELECT name FROM profile)")


def name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """First approved account of each name on the sent call lists."""
    inp = Inputs(spark, root)
    return ls.name_lookup(inp.profile, inp.t.sent_lists)


NAME_LOOKUP_SQL = (with_sql(PROFILE_SQL)
                   + "SELECT name, min(id) AS id, arg_min(province, id) AS province, count(*) AS matches "
                     "FROM profile WHERE name IN (SELECT name FROM sent_lists) GROUP BY name")


def unambiguous_names(spark: SparkSession, root: str) -> DataFrame:
    """Approved accounts whose name no other approved account carries."""
    return ls.unambiguous_names(Inputs(spark, root).profile)


UNAMBIGUOUS_SQL = ("unambiguous AS (SELECT * FROM tenured WHERE name IN "
                   "(SELECT name FROM tenured GROUP BY name HAVING count(*) = 1))")
UNAMBIGUOUS_NAMES_SQL = (with_sql(TENURED_SQL, UNAMBIGUOUS_SQL)
                         + "SELECT id, name, province, cohort, years FROM unambiguous")


def near_miss_list_names(spark: SparkSession, root: str) -> DataFrame:
    """List entries that miss every account only by case or stray white space."""
    inp = Inputs(spark, root)
    return ls.near_miss_list_names(inp.profile, inp.t.name_lists)


def _norm_sql(col: str) -> str:
    # White space class plus the full-width space U+3000.
    return f"lower(regexp_replace({col}, '^[\\s\\x{{3000}}]+|[\\s\\x{{3000}}]+$', '', 'g'))"


NEAR_MISS_LIST_NAMES_SQL = with_sql(
    PROFILE_SQL,
    "e AS (SELECT DISTINCT list_name, name FROM name_lists WHERE name IS NOT NULL "
    "AND name NOT IN (SELECT name FROM profile))",
    "a AS (SELECT " + _norm_sql("name") + " AS k, min(id) AS id, arg_min(name, id) AS account_name "
    "FROM profile GROUP BY 1)") + (
    "SELECT e.list_name, e.name, a.account_name, a.id FROM e JOIN a ON a.k = " + _norm_sql("e.name"))


def members_among_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Accounts still to be called whose company already is a member, under this or another spelling or branch."""
    inp = Inputs(spark, root)
    return ls.members_among(ls.candidate_pool(inp.profile, inp.t.name_lists, inp.t.accounts), inp.t.name_lists)
