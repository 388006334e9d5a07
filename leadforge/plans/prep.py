"""Training-data preparation and evaluation jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.leads import stand_in_score
from ..operators import prep as pp
from ..operators.lists import labelled_sample as _labelled
from .accounts import EVENT_COUNTS_SQL, _filled_sql, feature_rows
from .common import LABELLED_SQL, NETWORK_FEATURES, PROFILE_SQL, STAND_IN_SQL, Inputs, with_sql

CLIPPED = ["fund", "win", "tender", "se_tender", "bidconcern", "se_bidconcern", "login", "se_login"]


def complete_credit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Credit applicants with all ten features present."""
    return pp.drop_incomplete(Inputs(spark, root).t.credit_applicants, pp.CREDIT_FEATURES)


def _present_sql(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"


COMPLETE_SQL = ("complete AS (SELECT * FROM credit_applicants WHERE "
                + " AND ".join(_present_sql(c) for c in pp.CREDIT_FEATURES) + ")")
COMPLETE_CREDIT_ROWS_SQL = with_sql(COMPLETE_SQL) + "SELECT * FROM complete"


def imputed_credit_features(spark: SparkSession, root: str) -> DataFrame:
    """Missing credit features replaced by the column median."""
    df = Inputs(spark, root).t.credit_applicants
    return pp.impute_missing(df, pp.CREDIT_FEATURES, "median").select(
        "row_id", "target", *pp.CREDIT_FEATURES)


IMPUTED_CREDIT_FEATURES_SQL = (
    "WITH med AS (SELECT " + ", ".join(
        f"quantile_cont(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END, 0.5) AS {c}"
        for c in pp.CREDIT_FEATURES) + " FROM credit_applicants)\n"
    "SELECT row_id, target, " + ", ".join(
        f"CASE WHEN c.{c} IS NULL OR isnan(CAST(c.{c} AS DOUBLE)) THEN m.{c} ELSE CAST(c.{c} AS DOUBLE) END AS {c}"
        for c in pp.CREDIT_FEATURES) + " FROM credit_applicants c, med m")


def clipped_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Capital and activity counts clipped to their exact 1st / 99th percentiles."""
    prof = Inputs(spark, root).profile
    return pp.clip_outliers(prof, CLIPPED, 0.01, 0.99).select("id", *CLIPPED)


CLIPPED_METRICS_SQL = with_sql(
    PROFILE_SQL,
    "q AS (SELECT " + ", ".join(
        f"quantile_cont(CAST({c} AS DOUBLE), 0.01) AS {c}_lo, quantile_cont(CAST({c} AS DOUBLE), 0.99) AS {c}_hi"
        for c in CLIPPED) + " FROM profile)") + (
    "SELECT id, " + ", ".join(
        f"CASE WHEN p.{c} IS NULL THEN NULL WHEN p.{c} < q.{c}_lo THEN q.{c}_lo WHEN p.{c} > q.{c}_hi "
        f"THEN q.{c}_hi ELSE CAST(p.{c} AS DOUBLE) END AS {c}" for c in CLIPPED) + " FROM profile p, q")


def approx_clip_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1st / 99th percentiles of capital and activity counts."""
    return pp.approx_bounds(Inputs(spark, root).profile, CLIPPED, 0.01, 0.99)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Positives, negatives and their ratio for the credit sample and both cohorts."""
    inp = Inputs(spark, root)
    credit = pp.drop_incomplete(inp.t.credit_applicants, pp.CREDIT_FEATURES)
    sample = _labelled(inp.profile, inp.t.name_lists)
    parts = [
        pp.class_balance(credit, "target").select(F.lit("credit").alias("dataset"), "*"),
        pp.class_balance(sample.filter(F.col("cohort") == "old")).select(F.lit("sample_old").alias("dataset"), "*"),
        pp.class_balance(sample.filter(F.col("cohort") == "new")).select(F.lit("sample_new").alias("dataset"), "*"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _balance_sql(name: str, src: str, label: str) -> str:
    return (f"SELECT '{name}' AS dataset, count_if({label} = 1) AS positives, count_if({label} = 0) AS negatives, "
            f"CASE WHEN count_if({label} = 1) > 0 THEN count_if({label} = 0) / count_if({label} = 1) END AS ratio "
            f"FROM {src}")


CLASS_BALANCE_SQL = with_sql(LABELLED_SQL, COMPLETE_SQL) + "\nUNION ALL\n".join([
    _balance_sql("credit", "complete", "target"),
    _balance_sql("sample_old", "labelled WHERE cohort = 'old'", "label"),
    _balance_sql("sample_new", "labelled WHERE cohort = 'new'", "label")])


def _old_sample(inp: Inputs) -> DataFrame:
    return _labelled(inp.profile, inp.t.name_lists).filter(F.col("cohort") == "old")


def rebalanced_sample(spark: SparkSession, root: str) -> DataFrame:
    """Old labelled accounts with positives repeated to balance the classes."""
    return pp.rebalance_classes(_old_sample(Inputs(spark, root))).select(
        "id", "copy", F.col("label").cast("int").alias("label"))


REBALANCED_SAMPLE_SQL = with_sql(
    LABELLED_SQL,
    "old AS (SELECT * FROM labelled WHERE cohort = 'old')",
    "k AS (SELECT CASE WHEN count_if(label = 1) = 0 THEN 1 ELSE greatest(1, CAST(floor(count_if(label = 0) / "
    "count_if(label = 1) + 0.5) AS BIGINT)) END AS k FROM old)") + (
    "SELECT o.id, CAST(g.copy AS INTEGER) AS copy, CAST(o.label AS INTEGER) AS label FROM old o, k, "
    "LATERAL (SELECT unnest(range(1, CASE WHEN o.label = 1 THEN k.k ELSE 1 END + 1)) AS copy) g")


def undersampled_accounts(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Old labelled accounts with both classes equally large, the larger one thinned at random."""
    return pp.undersample_classes(_old_sample(Inputs(spark, root)).select("id", "label"), seed=seed)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Tree and balanced logistic weights of the old labelled accounts."""
    return pp.class_weights(_old_sample(Inputs(spark, root))).select(
        "id", F.col("label").cast("int").alias("label"), "tree_weight", "balanced_weight")


CLASS_WEIGHTS_SQL = with_sql(
    LABELLED_SQL,
    "old AS (SELECT * FROM labelled WHERE cohort = 'old')",
    "c AS (SELECT count_if(label = 1) AS p, count_if(label = 0) AS n FROM old)") + (
    "SELECT o.id, CAST(o.label AS INTEGER) AS label, CASE WHEN c.p = 0 OR c.n = 0 THEN NULL WHEN o.label = 1 "
    "THEN c.n / c.p ELSE 1.0 END AS tree_weight, CASE WHEN c.p = 0 OR c.n = 0 THEN NULL WHEN o.label = 1 "
    "THEN (c.p + c.n) / (2 * c.p) ELSE (c.p + c.n) / (2 * c.n) END AS balanced_weight FROM old o, c")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 80/20 train / test split of the labelled accounts."""
    inp = Inputs(spark, root)
    return pp.holdout_split(_labelled(inp.profile, inp.t.name_lists), "id", 0, 0.2).select("id", "split")


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Network features z-scored on the whole approved population."""
    inp = Inputs(spark, root)
    population = feature_rows(inp)
    sample = _labelled(inp.profile, inp.t.name_lists).select("id", "label")
    rows = population.join(sample, "id", "inner")
    z = pp.standardize(rows, population, NETWORK_FEATURES)
    return z.select("id", F.col("label").cast("int").alias("label"), *[f"z_{c}" for c in NETWORK_FEATURES])


def _stand_in_sample(inp: Inputs, old_only: bool) -> DataFrame:
    s = _labelled(inp.profile, inp.t.name_lists)
    if old_only:
        s = s.filter(F.col("cohort") == "old")
    return s.withColumn("probability", stand_in_score(F.col("id")))


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, ROC AUC and hard-label AUC of the stand-in probability."""
    return pp.binary_metrics(spark, _stand_in_sample(Inputs(spark, root), True))


BINARY_METRICS_SQL = with_sql(
    LABELLED_SQL,
    f"s AS (SELECT label, {STAND_IN_SQL} AS p FROM labelled WHERE cohort = 'old')",
    "r AS (SELECT label, p, row_number() OVER (ORDER BY p) AS rn FROM s)",
    "m AS (SELECT p, avg(rn) AS mr FROM r GROUP BY p)",
    "c AS (SELECT count(*) AS n, count_if(label = 1) AS np, count_if(label = 0) AS nn, "
    "count_if((p > 0.5) = (label = 1)) AS hit, count_if(p > 0.5 AND label = 1) AS tp, "
    "count_if(p <= 0.5 AND label = 0) AS tn FROM s)",
    "u AS (SELECT sum(m.mr) AS rp FROM s JOIN m ON m.p = s.p WHERE s.label = 1)") + (
    "SELECT c.n AS rows, c.hit / c.n AS accuracy, CASE WHEN c.np > 0 AND c.nn > 0 THEN "
    "(u.rp - c.np * (c.np + 1) / 2.0) / (c.np * c.nn) END AS auc, CASE WHEN c.np > 0 AND c.nn > 0 THEN "
    "(c.tp / c.np + c.tn / c.nn) / 2.0 END AS hard_auc FROM c, u")


def holdout_accuracy_loss(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and cross-entropy of the stand-in probability on labelled accounts."""
    return pp.holdout_metrics(_stand_in_sample(Inputs(spark, root), False))


HOLDOUT_ACCURACY_LOSS_SQL = with_sql(
    LABELLED_SQL,
    f"s AS (SELECT label, {STAND_IN_SQL} AS p0 FROM labelled)",
    "c AS (SELECT label, p0, least(greatest(p0, 1e-15), 1 - 1e-15) AS p FROM s)") + (
    "SELECT count(*) AS rows, avg(CASE WHEN (p0 > 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy, "
    "avg(CASE WHEN label = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS cross_entropy FROM c")


def _z_sql() -> str:
    fm = ("fm AS (SELECT t.id, " + ", ".join(_filled_sql("t." + c, c) for c in NETWORK_FEATURES[:-1])
          + ", t.years FROM tenured t)")
    st = "st AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NETWORK_FEATURES) \
         + " FROM fm)"
    z = ", ".join(f"CASE WHEN st.s_{c} IS NULL OR st.s_{c} = 0 THEN 0.0 ELSE (fm.{c} - st.m_{c}) / st.s_{c} END "
                  f"AS z_{c}" for c in NETWORK_FEATURES)
    return (with_sql(LABELLED_SQL, EVENT_COUNTS_SQL, fm, st)
            + f"SELECT fm.id, CAST(l.label AS INTEGER) AS label, {z} FROM fm JOIN labelled l ON l.id = fm.id, st")


STANDARDIZED_FEATURES_SQL = _z_sql()
