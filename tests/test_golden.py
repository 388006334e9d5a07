"""Hand-computed cases for every boundary of the scoring and list rules.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from leadforge.operators import backtest as bt
from leadforge.operators import dispatch as dp
from leadforge.operators import expert as ex
from leadforge.operators import lists as ls
from leadforge.operators.profile import account_tenure, repaired_timestamps
from leadforge.sources.tables import SCHEMAS

ACCOUNT_COLS = [f.name for f in SCHEMAS["accounts"].fields]


def _accounts(spark, rows):
    full = [(i, f"n{i}", None, 1, 1.0, 2, 0, reg, cre) for i, (reg, cre) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["accounts"])


def test_tenure_examples(spark):
    zero = "0000-00-00 00:00:00"
    df = _accounts(spark, [(zero, zero), (zero, "2019-01-01 00:00:00"),
                           ("2019-06-01 00:00:00", "2019-07-01 00:00:00"),
                           ("2019-12-30 12:00:00", "2019-12-30 12:00:00"),
                           (None, " 2019-12-31 06:00:00 "), ("2019-02-30 00:00:00", "junk")])
    latest = {r.id: r.days for r in account_tenure(df, mode="latest").collect()}
    approval = {r.id: r.days for r in account_tenure(df, mode="approval").collect()}
    assert latest == {0: 1728, 1: 364, 2: 183, 3: 0, 4: -1, 5: 1728}
    assert approval == {0: 1728, 1: 364, 2: 213, 3: 0, 4: -1, 5: 1728}
    flags = {r.id: (r.regcheck_repaired, r.create_repaired) for r in repaired_timestamps(df).collect()}
    assert flags[4] == (True, False) and flags[5] == (True, True) and flags[2] == (False, False)


def _profile_row(i, attach, typ, fund, rating, count, integrity, rate):
    return (i, f"n{i}", "p", typ, fund, "2018-01-01 00:00:00", "2018-01-01 00:00:00", attach,
            rating, rating, rating, rating, count, rating, count, count, count, count, count, count,
            integrity, rate, rating)


PROFILE_SCHEMA = ("id BIGINT, name STRING, province STRING, type INT, fund DOUBLE, regchecktime STRING, "
                  "createtime STRING, attach_count BIGINT, service_average DOUBLE, instock_service DOUBLE, "
                  "instock_product DOUBLE, instock_deliverspeed DOUBLE, win BIGINT, price DOUBLE, tender BIGINT, "
                  "se_tender BIGINT, bidconcern BIGINT, se_bidconcern BIGINT, login BIGINT, se_login BIGINT, "
                  "integrity BIGINT, contract_rate DOUBLE, instock_honesty DOUBLE")


def test_expert_score_golden(spark):
    rows = [_profile_row(0, 0, 3, 1000.0, 0.0, 0, 0, 0.0),
            _profile_row(1, 10, 2, 100000.0, 2.5, 5, 25, 0.5),
            _profile_row(2, 25, 1, 500001.0, 5.0, 10, 50, 1.0)]
    got = {r.id: (r.raw, r.score) for r in ex.expert_scores(spark.createDataFrame(rows, PROFILE_SCHEMA)).collect()}
    assert got[0][0] == pytest.approx(0.857143, abs=1e-6) and got[0][1] == pytest.approx(0.0)
    assert got[1][0] == pytest.approx(50.857143, abs=1e-6) and got[1][1] == pytest.approx(50.432277, abs=1e-6)
    assert got[2][0] == pytest.approx(100.0) and got[2][1] == pytest.approx(100.0)


def test_expert_score_null_only_hits_its_row(spark):
    rows = [_profile_row(0, 0, 3, 1000.0, 0.0, 0, 0, 0.0), _profile_row(1, 10, 2, None, 2.5, 5, 25, 0.5),
            _profile_row(2, 25, 1, 500001.0, 5.0, 10, 50, 1.0)]
    got = {r.id: r.score for r in ex.expert_scores(spark.createDataFrame(rows, PROFILE_SCHEMA)).collect()}
    assert got[1] is None and got[0] == 0.0 and got[2] == 100.0


def test_activeness_examples(spark):
    df = spark.createDataFrame([(2.0, 10, 2, 100, 10), (2.0, 0, 2, 100, 10), (0.0, 10, 2, 100, 10)],
                               "years DOUBLE, tender BIGINT, se_tender BIGINT, login BIGINT, se_login BIGINT")
    got = [r.activeness for r in ex.with_activeness(df).collect()]
    assert got == pytest.approx([0.68, 0.12, 0.0])


def test_histogram_closed_top(spark):
    scores = spark.createDataFrame([(0.0,), (10.0,), (99.9,), (100.0,), (None,)], "score DOUBLE")
    closed = {r.bin: r.accounts for r in ex.score_histogram(spark, scores).collect()}
    assert closed == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 2}
    opened = {r.bin: r.accounts for r in ex.score_histogram(spark, scores, closed_top=False).collect()}
    assert opened[9] == 1 and sum(opened.values()) == 3


def test_touchpoint_windows(spark):
    days = [7, 8, 25, 26, 35, 36, 55, 56, 65, 66, -3]
    df = spark.createDataFrame([(d, d / 365.0) for d in days], "days BIGINT, years DOUBLE")
    kept = sorted(r.days for r in dp.touchpoint_filter(df).collect())
    assert kept == [-3, 7, 26, 35, 56, 65]


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, 0.5), (2, 0.501)], "id BIGINT, probability DOUBLE")
    assert [r.id for r in dp.threshold_filter(df).collect()] == [2]
    assert sorted(r.id for r in dp.threshold_filter(df, inclusive=True).collect()) == [1, 2]


def test_resolved_refusers_and_unambiguous(spark):
    lists = spark.createDataFrame([("refused", "a"), ("refused", "b"), ("refused", "b"), ("refused", "c"),
                                   ("paid", "c"), ("paid", "d"), ("refused", None), ("refused", "a ")],
                                  "list_name STRING, name STRING")
    assert sorted(r.name for r in ls.resolved_refusers(lists).collect()) == ["a", "a ", "b"]
    prof = spark.createDataFrame([(1, "a", None, "0000-00-00 00:00:00", None), (2, "b", None, None, None),
                                  (3, "b", None, None, None)],
                                 "id BIGINT, name STRING, province STRING, regchecktime STRING, createtime STRING")
    assert [r.name for r in ls.unambiguous_names(prof).collect()] == ["a"]


def test_quota_and_routing(spark):
    old = [(i, f"o{i}", "浙江省", "old", 0.99 - i * 0.001) for i in range(40)]
    new = [(100 + i, f"n{i}", None, "new", 0.95 - i * 0.001) for i in range(40)]
    schema = "id BIGINT, name STRING, province STRING, cohort STRING, probability DOUBLE"
    merged = dp.quota_merge(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    routed = dp.dispatch_routing(merged).orderBy("position").collect()
    assert len(routed) == 70
    assert [r.cohort for r in routed[:40]] == ["old"] * 40 and [r.cohort for r in routed[40:]] == ["new"] * 30
    product = [r for r in routed if r.route == "product"]
    assert len(product) == 50 and sum(r.cohort == "new" for r in product) == 10
    assert {r.route for r in routed[50:]} == {"other"}


def test_days_to_convert_skips_repaired_and_late(spark):
    acc = spark.createDataFrame([("a", "2019-05-01 00:00:00", False), ("b", "2015-04-08 00:00:00", True),
                                 ("c", "2019-01-01 00:00:00", False)],
                                "name STRING, create_at STRING, create_repaired BOOLEAN").withColumn(
        "create_at", F.col("create_at").cast("timestamp_ntz"))
    sign = spark.createDataFrame([(5, "a", "2019-05-11 12:00:00"), (6, "a", "2019-06-30 00:00:00"),
                                  (5, "b", "2019-05-02 00:00:00"), (5, "c", "2019-06-01 00:00:00")],
                                 "period INT, name STRING, paid_at STRING").withColumn(
        "paid_at", F.col("paid_at").cast("timestamp_ntz"))
    got = {r.days: r.members for r in bt.days_to_convert(acc, sign).collect()}
    assert got == {10: 1}


def test_near_miss_names_trim_full_width_spaces_and_case(spark):
    prof = spark.createDataFrame([(1, "Acme Ltd"), (2, "东方公司"), (3, "东方公司")], "id BIGINT, name STRING")
    lists = spark.createDataFrame([("paid", "　东方公司 "), ("paid", "acme ltd"), ("paid", "Acme Ltd"),
                                   ("refused", "Other"), ("refused", None)], "list_name STRING, name STRING")
    got = sorted((r.name, r.account_name, r.id) for r in ls.near_miss_list_names(prof, lists).collect())
    assert got == [("acme ltd", "Acme Ltd", 1), ("　东方公司 ", "东方公司", 2)]
