"""Hand-kept name lists: labels, exclusions and reconciliation.

Names are matched exactly as stored (case, white space and Unicode form
matter).  A list side is always reduced to distinct names before it meets a
semi, anti or inner join, so repeated list entries never multiply rows and a
hot name can only repeat on the account side, where adaptive skew handling
splits it.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import AS_OF
from .profile import cohort_of, with_tenure

PAID, LATEST, REFUSED, OPTED_OUT = "paid", "members_latest", "refused", "opted_out"


def list_names(lists: DataFrame, list_name: str) -> DataFrame:
    """Distinct non-NULL names of one list."""
    return (lists.filter((F.col("list_name") == list_name) & F.col("name").isNotNull())
            .select("name").distinct())


def distinct_list_rows(lists: DataFrame) -> DataFrame:
    """Exact repeats removed; a NULL name survives once per list."""
    return lists.select("list_name", "name").distinct()


def resolved_refusers(lists: DataFrame) -> DataFrame:
    """Refusers who never appear among payers (EXCEPT on exact names)."""
    return list_names(lists, REFUSED).join(list_names(lists, PAID), "name", "left_anti")


def label_conflicts(lists: DataFrame) -> DataFrame:
    """Names on both the payer and the refuser list."""
    return list_names(lists, PAID).join(list_names(lists, REFUSED), "name", "left_semi")


def new_members(lists: DataFrame) -> DataFrame:
    """Names on the latest member list that were not members at the previous count."""
    return list_names(lists, LATEST).join(list_names(lists, PAID), "name", "left_anti")


def label_table(lists: DataFrame) -> DataFrame:
    """One row per labelled name: 1 for payers, 0 for resolved refusers."""
    pos = list_names(lists, PAID).withColumn("label", F.lit(1))
    neg = resolved_refusers(lists).withColumn("label", F.lit(0))
    return pos.unionByName(neg)


def labelled_accounts(profile: DataFrame, lists: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Profile rows (all columns) with ``label``, ``days``, ``years`` and ``cohort``."""
    tenured = with_tenure(profile, as_of)
    return (tenured.join(label_table(lists), "name", "inner")
            .withColumn("cohort", cohort_of(F.col("years"))))


def labelled_sample(profile: DataFrame, lists: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Labelled profile accounts: id, name, label, cohort, years."""
    return labelled_accounts(profile, lists, as_of).select(
        "id", "name", F.col("label").cast("int").alias("label"), "cohort", "years")


def excluded_names(lists: DataFrame, labelled: DataFrame, accounts: DataFrame) -> DataFrame:
    """Names that must not be called: labelled, strategic (any state) or opted out."""
    mvp = accounts.filter(F.col("is_mvp") == 1).select("name")
    return (labelled.select("name")
            .unionByName(mvp)
            .unionByName(list_names(lists, OPTED_OUT))
            .filter(F.col("name").isNotNull())
            .distinct())


def candidate_accounts(profile: DataFrame, lists: DataFrame, accounts: DataFrame,
                       as_of: str = AS_OF) -> DataFrame:
    """Profile rows (all columns) still to score, with tenure and cohort."""
    labelled = labelled_accounts(profile, lists, as_of)
    excluded = excluded_names(lists, labelled, accounts)
    return (with_tenure(profile, as_of)
            .join(excluded, "name", "left_anti")
            .withColumn("cohort", cohort_of(F.col("years"))))


def candidate_pool(profile: DataFrame, lists: DataFrame, accounts: DataFrame,
                   as_of: str = AS_OF) -> DataFrame:
    """Candidates: id, name, province, cohort, years."""
    return candidate_accounts(profile, lists, accounts, as_of).select(
        "id", "name", "province", "cohort", "years")


def listed_accounts(profile: DataFrame, lists: DataFrame) -> DataFrame:
    """(account, list) pairs where the account's name is on the list."""
    entries = lists.filter(F.col("name").isNotNull()).select("list_name", "name").distinct()
    return profile.select("id", "name").join(entries, "name", "inner").select("id", "name", "list_name")


def unmatched_list_names(profile: DataFrame, lists: DataFrame) -> DataFrame:
    """Distinct list entries whose name matches no profile account."""
    entries = lists.filter(F.col("name").isNotNull()).select("list_name", "name").distinct()
    return entries.join(profile.select("name"), "name", "left_anti").select("list_name", "name")


def name_lookup(profile: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct name of ``names``: the smallest-id profile account.

    Per-name aggregation (``min(struct(id, province))`` and a count) is a hash
    aggregate with map-side combine, so a name shared by many accounts costs
    one partial row per partition.
    """
    wanted = names.filter(F.col("name").isNotNull()).select("name").distinct()
    per_name = (profile.groupBy("name")
                .agg(F.min(F.struct("id", "province")).alias("_first"),
                     F.count(F.lit(1)).alias("matches")))
    return (per_name.join(wanted, "name", "left_semi")
            .select("name", F.col("_first.id").alias("id"),
                    F.col("_first.province").alias("province"),
                    F.col("matches").cast("bigint").alias("matches")))


def unambiguous_accounts(profile: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Profile accounts whose name no other profile account carries.

    Every account of a repeated name is removed.  Grouping by name and keeping
    groups of size one needs no join back to the profile.
    """
    cols = [c for c in profile.columns if c != "name"]
    single = (profile.groupBy("name")
              .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*cols)).alias("_row"))
              .filter(F.col("_n") == 1)
              .select("name", "_row.*"))
    return with_tenure(single, as_of).withColumn("cohort", cohort_of(F.col("years")))


def unambiguous_names(profile: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """id, name, province, cohort, years of unambiguously named accounts."""
    return unambiguous_accounts(profile, as_of).select("id", "name", "province", "cohort", "years")


def normalized_name(col):
    """Name with surrounding white space (including the full-width space) removed
    and letters lower-cased, for spotting near matches."""
    return F.lower(F.regexp_replace(col, "^[\\s\\u3000]+|[\\s\\u3000]+$", ""))


def near_miss_list_names(profile: DataFrame, lists: DataFrame) -> DataFrame:
    """List entries that match no profile name exactly but do after trimming
    white space and folding case, with the smallest-id account they match.

    Both sides are reduced to one row per normalised name before the join, so
    a common name cannot multiply rows.
    """
    entries = lists.filter(F.col("name").isNotNull()).select("list_name", "name").distinct()
    unmatched = entries.join(profile.select("name"), "name", "left_anti")
    accounts = (profile.groupBy(normalized_name(F.col("name")).alias("_key"))
                .agg(F.min(F.struct("id", "name")).alias("_acc")))
    return (unmatched.withColumn("_key", normalized_name(F.col("name")))
            .join(accounts, "_key", "inner")
            .select("list_name", "name", F.col("_acc.name").alias("account_name"),
                    F.col("_acc.id").alias("id")))


#: Unicode's white space characters.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def company_key(name: str | None) -> str | None:
    """What spellings and branches of one company share.

    The name in Unicode form NFKC and lower case, without white space and
    without one closing part in brackets, unless that is the whole name.
    """
    if name is None:
        return None
    key = WHITE_SPACE.sub("", unicodedata.normalize("NFKC", name).lower())
    bracket = key.rfind("(")
    return key[:bracket] if key.endswith(")") and bracket > 0 else key


def with_company_key(df: DataFrame) -> DataFrame:
    """Add ``company_key``; Spark has no function for Unicode forms, so names pass through Arrow."""
    @F.pandas_udf("string")
    def keys(names: pd.Series) -> pd.Series:
        return names.map(company_key, na_action="ignore")

    return df.withColumn("company_key", keys("name"))


def members_among(candidates: DataFrame, lists: DataFrame) -> DataFrame:
    """Candidates whose company is a member under this or another name: id, name, members, member_name.

    ``members`` counts the member names of the company; ``member_name`` is the
    account's own name if it is one, else the first of them.  Member names are
    reduced to one row per company before they meet the candidates.
    """
    names = lists.filter(F.col("list_name").isin(PAID, LATEST) & F.col("name").isNotNull()).select("name").distinct()
    companies = (with_company_key(names).filter("company_key != ''").groupBy("company_key")
                 .agg(F.count(F.lit(1)).alias("members"), F.min("name").alias("_first")))
    own = names.withColumn("_own", F.col("name"))
    return (with_company_key(candidates.select("id", "name")).join(companies, "company_key").join(own, "name", "left")
            .select("id", "name", "members", F.coalesce("_own", "_first").alias("member_name")))
