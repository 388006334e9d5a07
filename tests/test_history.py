"""As-of features, past-only models, drift, sampling, audit and scorecards on small made-up tables."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from conftest import folder
from leadforge.operators import audit, history, prep
from leadforge.operators import models as md
from leadforge.plans import models
from leadforge.plans.common import MODEL_FEATURES, Inputs
from leadforge.sources.tables import SCHEMAS


def at(text):
    return datetime.fromisoformat(text)


def rows(spark, name, values):
    return spark.createDataFrame(values, SCHEMAS[name])


def test_features_hold_only_what_was_known_at_the_start(spark):
    accounts = rows(spark, "accounts", [
        (1, "early", None, 1, 1.0, 2, 0, "2019-05-01 00:00:00", "2019-01-01 00:00:00"),
        (2, "late", None, 1, 1.0, 2, 0, "2019-05-01 00:00:01", "2019-01-01 00:00:00")])
    bids = rows(spark, "bids", [
        (1, 1, at("2019-04-30 23:59:59"), 1), (1, 1, at("2019-04-30 23:59:59"), 1), (2, 1, at("2019-05-01"), 1),
        (3, 1, at("2018-10-31"), None), (4, 1, at("2018-10-30 23:59:59"), 0)])          # 182 days before May 1 is October 31
    users = rows(spark, "users", [(7, 1)])
    log = rows(spark, "operator_log", [
        (1, 7, 1, at("2019-04-30 10:00:00"), at("2019-04-30 23:59:59")),
        (2, 7, 1, at("2019-04-30 10:00:00"), at("2019-05-01")),                          # arrived too late for May
        (3, 7, 12, at("2019-04-30 10:00:00"), at("2019-04-30 10:00:00"))])               # undeclared type
    signups = rows(spark, "member_signups", [(8, "early", at("2019-06-01")), (8, "early", at("2019-07-01"))])
    starts = [date(2019, 5, 1), date(2019, 6, 1), date(2019, 7, 1), date(2019, 8, 1)]
    got = history.training_periods(accounts, bids, log, users, accounts, signups, starts).collect()
    assert sorted(tuple(r)[:2] + tuple(r)[3:] for r in got) == [
        (1, 1, 3, 2, 1, 1, 0), (2, 1, 4, 2, 2, 2, 1), (2, 2, 0, 0, 0, 0, 0), (3, 2, 0, 0, 0, 0, 0)]
    assert {(r.period, r.id): r.years for r in got}[1, 1] == 0


def test_outcomes_of_a_period_never_change_its_scores(spark):
    rng = random.Random(4)
    data = [(p, i, rng.random() * 3, rng.randrange(30), rng.randrange(9), rng.randrange(4), rng.randrange(99), int(rng.random() < .2))
            for p in range(1, 5) for i in range(60)]
    schema = "period int, id long, years double, tenders long, se_tenders long, wins long, operations long, converted int"

    def scores(table):
        sizes = {p: (60, sum(r[-1] for r in table if r[0] == p)) for p in range(1, 5)}
        return {(r.period, r.id): r.probability for r in history.past_only_scores(spark.createDataFrame(table, schema), sizes).collect()}

    before = scores(data)
    after = scores([r[:-1] + (1 - r[-1] if r[0] >= 3 else r[-1],) for r in data])
    assert {p for p, _ in before} == {2, 3, 4}
    assert all(before[k] == after[k] for k in before if k[0] <= 3) and any(before[k] != after[k] for k in before if k[0] == 4)
    assert history.past_only_scores(spark.createDataFrame([r[:-1] + (0,) for r in data], schema), {1: (60, 0), 2: (60, 0)}) is None


def test_tree_count_stops_after_patience():
    assert models.chosen_tree_count([3, 2, 2, 2.5, 4, 5, 6, 1], 5) == (2, 7)
    assert models.chosen_tree_count([3, 2, 1], 5) == (3, 3)


def test_staged_losses_equal_those_of_smaller_models(spark, data_dir):
    table = models.training_tables(Inputs(spark, folder(data_dir, "sf0.01"))).filter("dataset = 'sample_old'")
    train = md.stable_layout(prep.class_weights(table))
    losses = md.staged_losses(md.fit_gbt(train, MODEL_FEATURES, max_iter=4), train, 3.0)
    small = md.score(md.fit_gbt(train, MODEL_FEATURES, max_iter=2), train, ("label",)).collect()
    weights = [3.0 if r.label else 1.0 for r in small]
    loss = sum(-w * math.log(r.probability if r.label else 1 - r.probability) for r, w in zip(small, weights)) / sum(weights)
    assert len(losses) == 4 and losses[1] == pytest.approx(loss, abs=1e-9)


def test_held_out_labels_never_change_a_method_s_scores(spark, data_dir):
    table = models.training_tables(Inputs(spark, folder(data_dir, "sf0.01"))).filter("dataset = 'sample_old'")
    fit, judged = md.stable_layout(prep.class_weights(table.where("id % 2 = 0"))), md.stable_layout(table.where("id % 2 = 1"))
    seen, turned = (models.method_scores(fit, t) for t in (judged, judged.withColumn("label", 1 - F.col("label"))))
    for method in seen:
        assert sorted(map(tuple, seen[method].collect())) == sorted(map(tuple, turned[method].collect()))


def test_undersampling_is_exact_and_ignores_the_layout(spark):
    df = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "id long, label int")
    a, b = (sorted(map(tuple, prep.undersample_classes(df.repartition(n)).collect())) for n in (1, 7))
    assert a == b and len(a) == len(set(a)) == 200 and sum(y for _, y in a) == 100
    assert prep.undersample_classes(df.where("label = 0")).collect() == []


def test_drift_of_equal_tied_and_moved_samples(spark):
    base = spark.createDataFrame([(float(i), 1.0) for i in range(1, 21)], "x double, tied double")
    moved = spark.createDataFrame([(100.0, 1.0)] * 4, "x double, tied double")
    assert [r.psi for r in prep.population_drift(base, base, ["x", "tied"]).collect()] == [0, 0]
    x, tied = prep.population_drift(base, moved, ["x", "tied"]).collect()
    empty_bin = (0.5 / 4 - 2.5 / 20) * math.log((0.5 / 4) / (2.5 / 20))
    assert x.psi == pytest.approx((1 - 0.1) * math.log(10) + 9 * empty_bin) and tied.psi == 0 and x.scored_mean == 100
    none = prep.population_drift(base, base.limit(0), ["x"]).first()
    assert none.psi is None and none.scored_mean is None and none.base_mean == 10.5


def test_audit_rules_at_their_limits(spark):
    df = spark.createDataFrame([(0.0, 1), (5.0, 2), (5.1, 2), (-0.1, 2), (float("nan"), 2), (None, None)], "v double, total int")
    rules = {"range": audit.outside(0, 5, "v"), "part": audit.above_total(("v", "total"))}
    got = audit.failing_rows(df.withColumn("_known", F.lit(True)), rules).collect()
    assert [r.broken for r in got] == [["part"], ["range", "part"], ["range"], ["range", "part"]]
