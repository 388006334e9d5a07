"""Jobs over the account profile: snapshots, times, tenure, cohorts, features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import events as ev
from ..operators import profile as pr
from ..operators.audit import RATINGS, failing_rows, source_rules
from ..operators.dispatch import touchpoint_filter
from ..operators.lists import candidate_accounts
from ..operators.prep import fill_missing
from ..sources.io import run_folder, write_table
from ..sources.tables import SCHEMAS, TABLE_NAMES, Tables, read_table
from ..streaming.jobs import upsert_current_metrics
from .common import (
    APPROVAL_START_SQL, BASE_FEATURES, CURRENT_SQL, LABELLED_SQL, PROFILE_SQL, TENURED_SQL,
    TOUCHPOINT_SQL, YANGTZE_SQL, Inputs, days_sql, time_sql, with_sql, EPOCH_SQL,
)


def current_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest metric snapshot per supplier (NaN as NULL), upserted into a table
    keyed by supplier_id under ``out``; a rerun leaves no duplicates."""
    snapshots = Inputs(spark, root).t.account_metrics
    folder = run_folder(spark, "current_metrics", out)
    return upsert_current_metrics(spark, snapshots, f"{folder}/current")


CURRENT_METRICS_SQL = with_sql(CURRENT_SQL) + "SELECT * FROM cur"


def approved_profile(spark: SparkSession, root: str) -> DataFrame:
    """Approved accounts joined to their current metrics."""
    return Inputs(spark, root).profile


APPROVED_PROFILE_SQL = with_sql(PROFILE_SQL) + "SELECT * FROM profile"


def repaired_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Parsed approval / creation times, epoch for invalid text, with repair flags."""
    return pr.repaired_timestamps(Inputs(spark, root).t.accounts)


REPAIRED_TIMESTAMPS_SQL = (
    f"SELECT id, coalesce({time_sql('regchecktime')}, {EPOCH_SQL}) AS regcheck_at, "
    f"{time_sql('regchecktime')} IS NULL AS regcheck_repaired, "
    f"coalesce({time_sql('createtime')}, {EPOCH_SQL}) AS create_at, "
    f"{time_sql('createtime')} IS NULL AS create_repaired FROM accounts")


def account_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Days and years since the later of approval and creation."""
    return pr.account_tenure(Inputs(spark, root).t.accounts, mode="latest")


_LATEST = ("greatest(coalesce(" + time_sql("regchecktime") + f", {EPOCH_SQL}), coalesce("
           + time_sql("createtime") + f", {EPOCH_SQL}))")
ACCOUNT_TENURE_SQL = (f"SELECT id, {days_sql(_LATEST)} AS days, {days_sql(_LATEST)} / 365.0 AS years "
                      "FROM accounts")


def approval_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Days and years since approval, else creation, else the epoch."""
    return pr.account_tenure(Inputs(spark, root).t.accounts, mode="approval")


APPROVAL_TENURE_SQL = (f"SELECT id, {days_sql(APPROVAL_START_SQL)} AS days, "
                       f"{days_sql(APPROVAL_START_SQL)} / 365.0 AS years FROM accounts")


def tenure_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Approved accounts split into new (<= 0.25 years) and old."""
    return pr.tenure_cohorts(Inputs(spark, root).profile)


TENURE_COHORTS_SQL = with_sql(TENURED_SQL) + "SELECT id, days, years, cohort FROM tenured"


def touchpoint_accounts(spark: SparkSession, root: str) -> DataFrame:
    """New candidate accounts inside the three onboarding touchpoint windows."""
    inp = Inputs(spark, root)
    pool = candidate_accounts(inp.profile, inp.t.name_lists, inp.t.accounts)
    return touchpoint_filter(pool).select("id", "name", "province", "days", "years")


TOUCHPOINT_ACCOUNTS_SQL = (with_sql(LABELLED_SQL)
                           + f"SELECT id, name, province, days, years FROM candidates WHERE {TOUCHPOINT_SQL}")


def region_groups(spark: SparkSession, root: str) -> DataFrame:
    """Regional call team of each approved account."""
    return pr.region_groups(Inputs(spark, root).profile)


REGION_GROUPS_SQL = (with_sql(PROFILE_SQL) + f"SELECT id, province, CASE WHEN {YANGTZE_SQL} "
                     "THEN 'yangtze_delta' ELSE 'other' END AS region_group FROM profile")


def feature_rows(inp: Inputs) -> DataFrame:
    """Profile with the 18 base features as DOUBLE (NULL / NaN -> 0), the
    operation total and tenure; every other profile column kept."""
    feats = (inp.event_counts().groupBy(F.col("company_id").alias("id"))
             .agg(F.sum("operate_num").alias("operate_total")))
    tenured = pr.with_tenure(inp.profile)
    filled = fill_missing(tenured, BASE_FEATURES)
    return (filled.join(feats, "id", "left")
            .withColumn("operate_total", F.coalesce(F.col("operate_total"), F.lit(0)).cast("double")))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready numeric features per approved account."""
    rows = feature_rows(Inputs(spark, root))
    return rows.select("id", "name", "province", *BASE_FEATURES, "operate_total", "years")


def _filled_sql(expr: str, alias: str) -> str:
    x = f"CAST({expr} AS DOUBLE)"
    return f"CASE WHEN {expr} IS NULL OR isnan({x}) THEN 0.0 ELSE {x} END AS {alias}"


EVENT_COUNTS_SQL = (
    "log1 AS (SELECT DISTINCT log_id, user_id, operator_type FROM operator_log "
    "WHERE user_id IS NOT NULL AND operator_type BETWEEN 1 AND 9),\n"
    "owners AS (SELECT u.id AS user_id, u.company_id FROM users u "
    "WHERE u.company_id IN (SELECT id FROM accounts)),\n"
    "etc AS (SELECT o.company_id, l.operator_type, count(*) AS operate_num FROM log1 l "
    "JOIN owners o ON o.user_id = l.user_id GROUP BY 1, 2)")

FEATURE_MATRIX_SQL = (
    with_sql(TENURED_SQL, EVENT_COUNTS_SQL)
    + "SELECT t.id, t.name, t.province, " + ", ".join(_filled_sql("t." + c, c) for c in BASE_FEATURES)
    + ", CAST(coalesce((SELECT sum(operate_num) FROM etc WHERE etc.company_id = t.id), 0) AS DOUBLE) "
    "AS operate_total, t.years FROM tenured t")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, and type and non-null count of every column of the ten tables.

    One aggregate pass per table; the counts are unpivoted into rows.
    """
    parts = []
    for name in TABLE_NAMES:
        df = read_table(spark, root, name)
        fields = SCHEMAS[name].fields
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
        cols = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"),
                                  F.col(f"c{i}").alias("non_null")) for i, f in enumerate(fields)])
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                F.explode(cols).alias("c")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "c.column_name", F.col("c.ordinal").cast("int").alias("ordinal"),
                      "c.data_type", F.col("rows").cast("bigint").alias("rows"),
                      F.col("c.non_null").cast("bigint").alias("non_null"))


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, {i + 1} AS ordinal, "
    f"'{f.dataType.simpleString()}' AS data_type, count(*) AS rows, count({f.name}) AS non_null "
    f"FROM {name}"
    for name in TABLE_NAMES for i, f in enumerate(SCHEMAS[name].fields))


def source_data_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many rows of the raw tables break each rule that scoring relies on.

    Writes ``failing/<table>``: the rows that break a rule, with the names of the rules.
    """
    folder, rows = run_folder(spark, "source_data_audit", out), []
    tables = Tables(spark, root)
    for name, (df, rules) in source_rules(tables).items():
        failing = write_table(failing_rows(df, rules), f"{folder}/failing/{name}")
        counts = {r["rule"]: r["count"] for r in failing.select(F.explode("broken").alias("rule")).groupBy("rule").count().collect()}
        checked = getattr(tables, name).count()
        rows += [(name, rule, checked, counts.get(rule, 0)) for rule in rules]
    return spark.createDataFrame(rows, "table_name STRING, rule STRING, checked BIGINT, failed BIGINT")


def _audit_sql(table: str, **rules: str) -> list[str]:
    return [f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked, count_if({c}) AS failed FROM {table}"
            for rule, c in rules.items()]


SOURCE_DATA_AUDIT_SQL = "\nUNION ALL\n".join([
    *_audit_sql("accounts", approval_time=f"{time_sql('regchecktime')} IS NULL", creation_time=f"{time_sql('createtime')} IS NULL",
                company_type="type NOT IN (1, 2, 3)"),
    *_audit_sql("account_metrics", rating_range=" OR ".join(f"isnan({c}) OR {c} NOT BETWEEN 0 AND 5" for c in RATINGS),
                integrity_range="integrity NOT BETWEEN 0 AND 50", contract_rate_range="isnan(contract_rate) OR contract_rate NOT BETWEEN 0 AND 1",
                half_year_count="se_tender > tender OR se_bidconcern > bidconcern OR se_login > login",
                supplier_known="supplier_id NOT IN (SELECT id FROM accounts)"),
    *_audit_sql("users", company_known="company_id NOT IN (SELECT id FROM accounts)"),
    *_audit_sql("operator_log", type_declared="operator_type NOT BETWEEN 1 AND 9", user_known="user_id NOT IN (SELECT id FROM users)"),
    *_audit_sql("bids", supplier_known="supplier_id NOT IN (SELECT id FROM accounts)")])
