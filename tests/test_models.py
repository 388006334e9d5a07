"""Model invariants: ranges, determinism, gradients at the fit, bin consistency."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from conftest import folder
from leadforge.operators import models as md
from leadforge.operators.prep import CREDIT_FEATURES, drop_incomplete
from leadforge.plans import lists, models
from leadforge.plans.common import MODEL_FEATURES, Inputs


@pytest.fixture(scope="module")
def root(data_dir):
    return folder(data_dir, "sf0.01")


def test_gbt_scores_are_probabilities_and_reproducible(spark, root):
    a = {r.id: r.probability for r in models.gbt_propensity_scores(spark, root).collect()}
    b = {r.id: r.probability for r in models.gbt_propensity_scores(spark, root).collect()}
    cand = {r.id for r in lists.candidate_pool(spark, root).collect()}
    assert set(a) == cand
    assert all(0.0 <= p <= 1.0 for p in a.values())
    assert a == pytest.approx(b)


def test_feature_importances(spark, root):
    rows = models.feature_importances(spark, root).orderBy("rank").collect()
    assert rows and all(r.importance > 0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all((a.importance, a.feature) <= (b.importance, b.feature) for a, b in zip(rows, rows[1:]))
    assert {r.feature for r in rows} <= set(MODEL_FEATURES)


def test_leaf_encoding_has_one_leaf_per_tree(spark, root):
    inp = Inputs(spark, root)
    train = models._old_training(inp)
    gbt = md.fit_gbt(train, MODEL_FEATURES, **models.GBT_SETTINGS)
    n_trees = md.tree_model(gbt).getNumTrees
    enc = md.leaf_encoder(gbt, MODEL_FEATURES)(train).select(vector_to_array("stacked_features").alias("v"))
    width = sum(int((t.numNodes + 1) // 2) for t in md.tree_model(gbt).trees)
    for r in enc.collect():
        hot = r.v[:width]
        assert sum(1 for x in hot if x == 1.0) == n_trees and sum(hot) == n_trees
        assert len(r.v) == width + len(MODEL_FEATURES)


def test_stacked_quality_in_unit_range(spark, root):
    rows = models.stacked_model_holdout_quality(spark, root).collect()
    assert {r.model for r in rows} == {"trees", "stacked"}
    for r in rows:
        assert r.test_rows > 0
        for v in (r.accuracy, r.auc, r.balanced_accuracy):
            assert 0.0 <= v <= 1.0


def _mean_gradient(rows, xs, label, coef, intercept):
    g = [0.0] * (len(xs) + 1)
    for r in rows:
        z = intercept + sum(coef[c] * r[c] for c in xs)
        err = 1 / (1 + math.exp(-z)) - r[label]
        for i, c in enumerate(xs):
            g[i] += err * r[c]
        g[-1] += err
    return [abs(v) / len(rows) for v in g]


def test_platt_fit_is_at_the_likelihood_maximum(spark, root):
    inp = Inputs(spark, root)
    from leadforge.operators import expert as ex
    scores = ex.expert_scores(inp.profile)
    sample = lists.labelled_sample(spark, root).select("id", "label")
    fit = scores.join(sample, "id").filter(F.col("score").isNotNull())
    a, b = md.fit_platt(fit, "score")
    grads = _mean_gradient(fit.collect(), ["score"], "label", {"score": a}, b)
    assert max(grads) <= 1e-6
    out = models.platt_calibrated_scores(spark, root).filter(F.col("score").isNotNull()).orderBy("score").collect()
    cal = [r.calibrated for r in out]
    assert all(x <= y for x, y in zip(cal, cal[1:])) or all(x >= y for x, y in zip(cal, cal[1:]))


def test_neural_leads_are_unlabelled_accepts(spark, root):
    got = models.neural_accept_leads(spark, root).collect()
    lab = {r.id for r in lists.labelled_sample(spark, root).collect()}
    prof = {r.id for r in Inputs(spark, root).profile.select("id").collect()}
    assert all(r.id in prof and r.id not in lab and 0 < r.p_accept <= 1 for r in got)


def test_new_account_top_leads_are_touchpoint_candidates(spark, root):
    from leadforge.plans import accounts
    got = models.new_account_top_leads(spark, root).orderBy("rank").collect()
    tp = {r.id for r in accounts.touchpoint_accounts(spark, root).collect()}
    assert len(got) <= 50 and all(r.id in tp and r.probability > 0.5 for r in got)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert all(a.probability >= b.probability for a, b in zip(got, got[1:]))


def test_propensity_search_reports_every_draw(spark, data_dir):
    small = folder(data_dir, "sf0.01")
    rows = models.propensity_search(spark, small, n_draws=2, folds=3, seed=7).collect()
    assert sorted((r.model, r.draw) for r in rows) == [("stacked", 0), ("stacked", 1), ("trees", 0), ("trees", 1)]
    for r in rows:
        assert 0.0 <= r.accuracy <= 1.0 and (r.auc is None or 0.0 <= r.auc <= 1.0)
    assert md.draw_params(md.TREE_SPACE, 2, 7) == md.draw_params(md.TREE_SPACE, 2, 7)


def test_search_fits_each_draw_and_fold_once_and_several_together(spark, monkeypatch):
    fit, running, seen = md.fit_gbt, [], []

    def counted(*args, **settings):
        running.append(1)
        seen.append(len(running))
        try:
            return fit(*args, **settings)
        finally:
            running.pop()

    monkeypatch.setattr(md, "fit_gbt", counted)
    monkeypatch.setitem(md.TREE_SPACE, "max_iter", [3])
    value = lambda i: F.pmod(F.xxhash64("id", F.lit(i)), F.lit(100)).cast("double")
    train = spark.range(60).select("id", (F.col("id") % 2).cast("int").alias("label"),
                                   *[value(i).alias(c) for i, c in enumerate(MODEL_FEATURES)])
    results, _, _, n = models._search(train, 1, 3, 0)
    assert n == 60 and [r[0] for r in results] == ["trees", "stacked"]
    assert len(seen) == 3 and max(seen) > 1


def test_propensity_call_list_follows_quota_and_routing(spark, data_dir, scratch):
    small = folder(data_dir, "sf0.01")
    rows = models.propensity_call_list(spark, small, out=scratch, n_draws=1, folds=3,
                                       old_quota=20, new_quota=5).orderBy("position").collect()
    cand = {r.id: r for r in lists.candidate_pool(spark, small).collect()}
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    cohorts = [r.cohort for r in rows]
    assert cohorts == sorted(cohorts, key=lambda c: c != "old")
    assert cohorts.count("old") <= 20 and cohorts.count("new") <= 5
    for r in rows:
        assert r.id in cand and r.probability > 0.5
        region = "yangtze_delta" if r.province in ("上海市", "江苏省", "浙江省", "安徽省") else "other"
        assert r.route == ("product" if r.position <= 50 else region)
    old = [r.probability for r in rows if r.cohort == "old"]
    assert old == sorted(old, reverse=True)
    import os
    assert any(p.startswith("route=") for p in os.listdir(os.path.join(scratch, "sheets")))


def test_calibrated_quota_list(spark, root):
    rows = models.calibrated_quota_list(spark, root).orderBy("position").collect()
    cand = {r.id: r for r in lists.candidate_pool(spark, root).collect()}
    cohorts = [r.cohort for r in rows]
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert cohorts == sorted(cohorts, key=lambda c: c != "old")
    assert cohorts.count("old") <= 220 and cohorts.count("new") <= 30
    assert all(r.id in cand and 0.5 < r.probability <= 1.0 for r in rows)
    assert all(r.route == "product" for r in rows if r.position <= 50)
