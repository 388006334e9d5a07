"""Rules on raw tables: which rows break what scoring assumes.

A rule is a condition that is true on a row that breaks it; NULL counts as
kept.  All rules of a table are compiled into one projection.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import parse_time_text
from ..sources.tables import Tables
from .events import DECLARED_TYPES

RATINGS = ["service_average", "instock_service", "instock_product", "instock_deliverspeed", "price", "instock_honesty"]


def outside(low: float, high: float, *cols: str) -> Column:
    """Any of the columns is NaN or outside the inclusive limits."""
    return reduce(or_, [F.coalesce(~F.col(c).between(low, high), F.lit(False)) for c in cols])


def above_total(*pairs: tuple[str, str]) -> Column:
    """Any part is larger than its total."""
    return reduce(or_, [F.coalesce(F.col(part) > F.col(total), F.lit(False)) for part, total in pairs])


def unknown(key: str) -> Column:
    """The key is set, but :func:`with_known` found no owner of it."""
    return F.col(key).isNotNull() & F.col("_known").isNull()


def with_known(df: DataFrame, key: str, owners: DataFrame) -> DataFrame:
    """Add ``_known``, true where the key is the id of an owner."""
    ids = owners.select(F.col("id").alias("_id")).distinct().withColumn("_known", F.lit(True))
    return df.join(ids, F.col(key) == F.col("_id"), "left").drop("_id")


def source_rules(t: Tables) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Each checked table with its rules."""
    return {
        "accounts": (t.accounts, {
            "approval_time": parse_time_text("regchecktime").isNull(),
            "creation_time": parse_time_text("createtime").isNull(),
            "company_type": ~F.col("type").isin(1, 2, 3)}),
        "account_metrics": (with_known(t.account_metrics, "supplier_id", t.accounts), {
            "rating_range": outside(0, 5, *RATINGS),
            "integrity_range": outside(0, 50, "integrity"),
            "contract_rate_range": outside(0, 1, "contract_rate"),
            "half_year_count": above_total(("se_tender", "tender"), ("se_bidconcern", "bidconcern"), ("se_login", "login")),
            "supplier_known": unknown("supplier_id")}),
        "users": (with_known(t.users, "company_id", t.accounts), {"company_known": unknown("company_id")}),
        "operator_log": (with_known(t.operator_log, "user_id", t.users), {
            "type_declared": ~F.col("operator_type").isin(DECLARED_TYPES),
            "user_known": unknown("user_id")}),
        "bids": (with_known(t.bids, "supplier_id", t.accounts), {"supplier_known": unknown("supplier_id")}),
    }


def failing_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """The rows that break a rule, with the names of those rules in ``broken``."""
    broken = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in rules.items()]))
    return df.withColumn("broken", broken).where(F.size("broken") > 0).drop("_known")
