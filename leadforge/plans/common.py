"""Shared building blocks of the jobs, and the shared parts of their reference SQL.

Each job takes a SparkSession and the folder holding the Parquet extracts.
The reference SQL constants (DuckDB dialect, tables registered as views under
their own names) state what a job returns; the tests compare jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.events import event_type_counts
from ..operators.profile import approved_profile, current_metrics
from ..sources.tables import METRIC_COLUMNS, Tables

BASE_FEATURES = [
    "attach_count", "type", "fund", "service_average", "instock_service", "instock_product",
    "instock_deliverspeed", "win", "price", "tender", "se_tender", "bidconcern", "se_bidconcern",
    "login", "se_login", "integrity", "contract_rate", "instock_honesty",
]
MODEL_FEATURES = BASE_FEATURES + ["operate_total", "years"]
NETWORK_FEATURES = BASE_FEATURES + ["years"]


class Inputs:
    """Tables of one folder plus the derived frames most jobs share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.t = Tables(spark, root)
        self._profile: DataFrame | None = None

    @property
    def profile(self) -> DataFrame:
        if self._profile is None:
            self._profile = approved_profile(self.t.accounts, current_metrics(self.t.account_metrics))
        return self._profile

    def event_counts(self) -> DataFrame:
        return event_type_counts(self.t.operator_log, self.t.users, self.t.accounts)


# ---------------------------------------------------------------- reference SQL

_DOUBLE_METRICS = {"service_average", "instock_service", "instock_product", "instock_deliverspeed",
                   "price", "contract_rate", "instock_honesty"}


def _metric_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _DOUBLE_METRICS else c


def time_sql(col: str) -> str:
    """DuckDB: parsed naive time of a text column, NULL when invalid."""
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$') "
            f"THEN try_cast({s} AS TIMESTAMP) END)")


EPOCH_SQL = "TIMESTAMP '2015-04-08 00:00:00'"
AS_OF_SQL = "TIMESTAMP '2019-12-31 00:00:00'"


def days_sql(start: str, end: str = AS_OF_SQL) -> str:
    """DuckDB: whole elapsed days from start to end, floored."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


LATEST_START_SQL = (f"greatest(coalesce({time_sql('regchecktime')}, {EPOCH_SQL}), "
                    f"coalesce({time_sql('createtime')}, {EPOCH_SQL}))")
APPROVAL_START_SQL = f"coalesce({time_sql('regchecktime')}, {time_sql('createtime')}, {EPOCH_SQL})"

CURRENT_SQL = (
    "cur AS (SELECT supplier_id, " + ", ".join(_metric_sql(c) for c in METRIC_COLUMNS)
    + ", updated_at FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id "
    "ORDER BY updated_at DESC) AS rn FROM account_metrics) WHERE rn = 1)")

PROFILE_SQL = (
    CURRENT_SQL + ",\nprofile AS (SELECT a.id, a.name, a.province, a.type, a.fund, "
    "a.regchecktime, a.createtime, " + ", ".join(f"c.{c}" for c in METRIC_COLUMNS)
    + " FROM accounts a JOIN cur c ON c.supplier_id = a.id WHERE a.state = 2)")

TENURED_SQL = (
    PROFILE_SQL + ",\ntenured AS (SELECT *, " + days_sql(LATEST_START_SQL) + " AS days, "
    + days_sql(LATEST_START_SQL) + " / 365.0 AS years, CASE WHEN "
    + days_sql(LATEST_START_SQL) + " / 365.0 <= 0.25 THEN 'new' ELSE 'old' END AS cohort FROM profile)")

LISTS_SQL = (
    "paid AS (SELECT DISTINCT name FROM name_lists WHERE list_name = 'paid' AND name IS NOT NULL),\n"
    "refused AS (SELECT DISTINCT name FROM name_lists WHERE list_name = 'refused' AND name IS NOT NULL),\n"
    "resolved AS (SELECT name FROM refused EXCEPT SELECT name FROM paid),\n"
    "opted AS (SELECT DISTINCT name FROM name_lists WHERE list_name = 'opted_out' AND name IS NOT NULL),\n"
    "labels AS (SELECT name, 1 AS label FROM paid UNION ALL SELECT name, 0 AS label FROM resolved)")

LABELLED_SQL = (
    TENURED_SQL + ",\n" + LISTS_SQL + ",\n"
    "labelled AS (SELECT t.*, l.label FROM tenured t JOIN labels l ON l.name = t.name),\n"
    "excluded AS (SELECT name FROM labelled UNION SELECT name FROM accounts WHERE is_mvp = 1 "
    "UNION SELECT name FROM opted),\n"
    "candidates AS (SELECT * FROM tenured WHERE name NOT IN (SELECT name FROM excluded "
    "WHERE name IS NOT NULL))")

STAND_IN_SQL = "((id * 7919) % 1000) / 1000.0"
TOUCHPOINT_SQL = ("(years <= 0.0192 OR years BETWEEN 0.0685 AND 0.0959 "
                  "OR years BETWEEN 0.1507 AND 0.1781)")
YANGTZE_SQL = "province IN ('上海市', '江苏省', '浙江省', '安徽省')"


def with_sql(*ctes: str) -> str:
    """``WITH`` clause over the given CTE texts."""
    return "WITH " + ",\n".join(ctes) + "\n"
