"""Jobs over the click log: per-account operation counts and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import events as ev
from .accounts import EVENT_COUNTS_SQL
from .common import PROFILE_SQL, Inputs, with_sql


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records per (account, declared operation type)."""
    return Inputs(spark, root).event_counts()


EVENT_TYPE_COUNTS_SQL = with_sql(EVENT_COUNTS_SQL) + "SELECT company_id, operator_type, operate_num FROM etc"


def account_event_features(spark: SparkSession, root: str) -> DataFrame:
    """type1..type9 and operate_total per approved account, zeros when absent."""
    inp = Inputs(spark, root)
    return ev.account_event_features(inp.profile, inp.event_counts())


ACCOUNT_EVENT_FEATURES_SQL = (
    with_sql(PROFILE_SQL, EVENT_COUNTS_SQL)
    + "SELECT p.id, "
    + ", ".join(f"coalesce(sum(CASE WHEN e.operator_type = {t} THEN e.operate_num END), 0) AS type{t}"
                for t in range(1, 10))
    + ", coalesce(sum(e.operate_num), 0) AS operate_total "
      "FROM profile p LEFT JOIN etc e ON e.company_id = p.id GROUP BY p.id")


def orphan_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Operation counts of accounts outside the approved profile, with state."""
    inp = Inputs(spark, root)
    return ev.orphan_event_counts(inp.event_counts(), inp.profile, inp.t.accounts)


ORPHAN_EVENT_COUNTS_SQL = (
    with_sql(PROFILE_SQL, EVENT_COUNTS_SQL)
    + "SELECT e.company_id, e.operator_type, e.operate_num, a.state FROM etc e "
      "JOIN accounts a ON a.id = e.company_id WHERE e.company_id NOT IN (SELECT id FROM profile)")


def approx_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts and users per operation type."""
    t = Inputs(spark, root).t
    return ev.approx_active_accounts(t.operator_log, t.users, t.accounts)
