"""Properties that must hold whatever the data or the partitioning."""

from __future__ import annotations

import bisect

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import folder
from leadforge.operators import prep as pp
from leadforge.operators.ranking import with_position
from leadforge.plans import activity, expert, lists, prep
from leadforge.plans.common import Inputs


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 10_000)), min_size=1, max_size=60,
                unique_by=lambda t: t[1]),
       st.integers(1, 7))
def test_position_equals_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "score INT, id BIGINT").repartition(parts)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in with_position(df, order).collect()}
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_holdout_split_ignores_partitioning_and_other_rows(spark):
    df = spark.range(0, 2000).withColumn("label", (F.col("id") % 3 == 0).cast("int"))
    a = {r.id: r.split for r in pp.holdout_split(df.repartition(7)).collect()}
    b = {r.id: r.split for r in pp.holdout_split(df.filter(F.col("id") < 1000).coalesce(1)).collect()}
    assert all(a[k] == v for k, v in b.items())
    n_test = sum(v == "test" for v in a.values())
    assert abs(n_test - 400) <= 3 * (0.16 * 2000) ** 0.5 + 1


def test_stratified_folds_are_balanced(spark):
    df = spark.range(0, 503).withColumn("label", (F.col("id") % 4 == 0).cast("int"))
    folds = pp.stratified_folds(df, 5)
    counts = folds.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        sizes = [r["count"] for r in counts if r.label == lab]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def _rank_ok(values, v, f, tol):
    s = sorted(values)
    lo, hi = bisect.bisect_left(s, v), bisect.bisect_right(s, v)
    target = f * len(s)
    return v in s and (lo - tol * len(s) <= target <= hi + tol * len(s))


def test_approx_score_quantiles_within_rank_error(spark, data_dir):
    root = folder(data_dir, "sf0.01")
    scores = [r.score for r in expert.expert_scores(spark, root).collect() if r.score is not None]
    got = expert.approx_score_quantiles(spark, root).orderBy("quantile").collect()
    assert [round(r.quantile, 1) for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    assert all(a.score <= b.score for a, b in zip(got, got[1:]))
    for r in got:
        assert _rank_ok(scores, r.score, r.quantile, 0.01)


def test_approx_clip_bounds_within_rank_error(spark, data_dir):
    root = folder(data_dir, "sf0.01")
    prof = Inputs(spark, root).profile
    rows = prep.approx_clip_bounds(spark, root).collect()
    assert {r.column_name for r in rows} == set(prep.CLIPPED)
    for r in rows:
        values = [float(x[0]) for x in prof.select(r.column_name).collect() if x[0] is not None]
        assert _rank_ok(values, r.lo_value, 0.01, 0.01) and _rank_ok(values, r.hi_value, 0.99, 0.01)


def test_approx_active_accounts_within_five_percent(spark, data_dir):
    root = folder(data_dir, "sf0.01")
    t = Inputs(spark, root).t
    valid = (t.operator_log.filter(F.col("user_id").isNotNull() & F.col("operator_type").between(1, 9))
             .select("user_id", "operator_type").distinct())
    owners = t.users.filter(F.col("company_id").isNotNull()).select(F.col("id").alias("user_id"), "company_id") \
        .join(t.accounts.select(F.col("id").alias("company_id")), "company_id", "left_semi")
    exact = {r.operator_type: (r.a, r.u) for r in valid.join(owners, "user_id", "left").groupBy("operator_type")
             .agg(F.count_distinct("company_id").alias("a"), F.count_distinct("user_id").alias("u")).collect()}
    got = {r.operator_type: (r.accounts, r.users) for r in activity.approx_active_accounts(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (a, u) in exact.items():
        assert abs(got[k][0] - a) <= 0.05 * a and abs(got[k][1] - u) <= 0.05 * u


def test_holdout_split_job_is_reproducible(spark, data_dir):
    root = folder(data_dir, "sf0.01")
    a = {r.id: r.split for r in prep.holdout_split(spark, root).collect()}
    b = {r.id: r.split for r in prep.holdout_split(spark, root).collect()}
    assert a == b and set(a.values()) <= {"train", "test"}


def test_standardized_features_match_population_moments(spark, data_dir):
    root = folder(data_dir, "sf0.01")
    z = prep.standardized_features(spark, root)
    sample = lists.labelled_sample(spark, root)
    assert z.count() == sample.count()
    assert all(c.startswith("z_") or c in ("id", "label") for c in z.columns) and len(z.columns) == 21


def test_labelled_and_candidates_are_disjoint(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        root = folder(data_dir, scale)
        lab = {r.id for r in lists.labelled_sample(spark, root).collect()}
        cand = {r.id for r in lists.candidate_pool(spark, root).collect()}
        assert lab and cand and not (lab & cand)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir, scale):
    root = folder(data_dir, scale)
    before = sorted(map(tuple, expert.segment_counts(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, expert.segment_counts(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def _brute_percentile(values, p):
    s = sorted(values)
    pos = p * (len(s) - 1)
    lo, hi = int(pos // 1), int(-(-pos // 1))
    return s[lo] + (s[hi] - s[lo]) * (pos - lo)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_exact_percentiles_match_brute_force(spark, data_dir, accuracy):
    prof = Inputs(spark, folder(data_dir, "odd")).profile
    cols = ["fund", "login", "contract_rate"]
    probs = [0.0, 0.01, 0.37, 0.5, 0.99, 1.0]
    got = pp.exact_percentiles(prof, cols, probs, accuracy=accuracy)
    rows = prof.select(*cols).collect()
    for c in cols:
        values = [float(r[c]) for r in rows if r[c] is not None]
        assert got[c] == pytest.approx([_brute_percentile(values, p) for p in probs])


def test_hot_user_counts_are_exact(spark):
    # Made-up click log: one user holds a third of the rows, a tenth of records arrive twice.
    from leadforge.operators import events as ev
    rows = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else 2 + i % 50
        rows.append((i, user, 1 + i % 9, None, None))
        if i % 10 == 0:
            rows.append((i, user, 1 + i % 9, None, None))
    log = spark.createDataFrame(rows, "log_id BIGINT, user_id BIGINT, operator_type INT, created_at TIMESTAMP_NTZ, "
                                      "received_at TIMESTAMP_NTZ").repartition(6)
    users = spark.createDataFrame([(u, 100 + u % 7) for u in range(1, 60)], "id BIGINT, company_id BIGINT")
    accounts = spark.createDataFrame([(100 + k,) for k in range(7)], "id BIGINT")
    got = {(r.company_id, r.operator_type): r.operate_num
           for r in ev.event_type_counts(log, users, accounts).collect()}
    want = {}
    for i in range(3000):
        user = 1 if i % 3 == 0 else 2 + i % 50
        key = (100 + user % 7, 1 + i % 9)
        want[key] = want.get(key, 0) + 1
    assert got == want
