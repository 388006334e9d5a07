"""Effect of calls, and members under other names, on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from conftest import folder
from leadforge.operators import lists, uplift
from leadforge.plans import periods
from leadforge.plans.lists import members_among_candidates

TABLE = "period int, id long, years double, tenders long, se_tenders long, wins long, operations long, converted int"


def made_up(seed=3, flip=False):
    rng = random.Random(seed)
    rows = [(p, i, rng.random() * 3, rng.randrange(30), rng.randrange(9), rng.randrange(4), rng.randrange(99), int(rng.random() < .3))
            for p in (1, 2, 3, 4) for i in range(43)]
    return [r[:-1] + (1 - r[-1],) for r in rows] if flip else rows


def placed(spark, table, sent):
    names = spark.createDataFrame([(i, f"n{i}") for i in range(43)], "id long, name string")
    rows = uplift.with_calls(spark.createDataFrame(table, TABLE), names, spark.createDataFrame(sent, "period int, name string"))
    rows = rows.checkpoint()
    sizes = {p: (n, sum(r.called for r in rows.collect() if r.period == p)) for p, n in Counter(r.period for r in rows.collect()).items()}
    return uplift.with_fifth(uplift.call_probabilities(rows, sizes), sizes)


def test_uplift_compares_only_accounts_without_recent_calls(spark):
    sent = [(2, f"n{i}") for i in range(0, 43, 3)] * 2 + [(4, "n1"), (4, "n3"), (4, "stranger"), (4, None), (None, "n2")]
    found = placed(spark, made_up(), sent).checkpoint()
    rows = found.collect()
    called = {p: {r.id for r in rows if r.period == p and r.called} for p in (1, 2, 3, 4)}
    assert called == {1: set(), 2: set(range(0, 43, 3)), 3: set(), 4: {1}}            # n3 was called two periods ago
    assert {r.id for r in rows if r.period == 3} == {i for i in range(43) if i % 3}
    for p in (1, 2, 3, 4):
        ordered = sorted((r for r in rows if r.period == p), key=lambda r: (r.probability, r.id))
        assert [r.fifth for r in ordered] == [5 * k // len(ordered) + 1 for k in range(len(ordered))]
    weighted = {}
    result = uplift.uplift(found).collect()
    assert len(result) == 20
    for r in result:
        part = [x for x in rows if (x.period, x.fifth) == (r.period, r.fifth)]
        yes, no = ([x.converted for x in part if x.called == c] for c in (1, 0))
        assert (r.accounts, r.called, r.called_buyers, r.uncalled, r.uncalled_buyers) == (len(part), len(yes), sum(yes), len(no), sum(no))
        assert r.uplift == (pytest.approx(sum(yes) / len(yes) - sum(no) / len(no)) if yes and no else None)
        if r.uplift is not None:
            weighted.setdefault(r.period, []).append((r.uplift, r.called))
    for r in result:
        w = weighted.get(r.period)
        assert r.period_uplift == (pytest.approx(sum(u * n for u, n in w) / sum(n for _, n in w)) if w else None)


def test_outcomes_do_not_change_the_groups(spark):
    sent = [(2, f"n{i}") for i in range(0, 43, 3)]
    groups = [{(r.period, r.id): r.fifth for r in placed(spark, made_up(flip=f), sent).collect()} for f in (False, True)]
    assert groups[0] == groups[1]


@pytest.mark.parametrize("name, key", [
    ("Abc（第一分公司）", "abc"), ("ABC ", "abc"), ("ABC Ltd", "abcltd"), ("(abc)", "(abc)"), ("a(b)(c)", "a(b)"), ("a(b) c", "a(b)c"),
    ("　", ""), ("", ""), (None, None), ("a\x1cb", "a\x1cb"), ("ＡＢ c", "abc")])
def test_company_key(name, key):
    assert lists.company_key(name) == key


def test_members_are_found_under_other_names(spark):
    accounts = spark.createDataFrame([(1, "Abc（第一分公司）"), (2, "ABC Ltd"), (3, " "), (4, "abc"), (5, "abc"), (6, None)], "id long, name string")
    entries = spark.createDataFrame([("paid", "ABC "), ("members_latest", "ABC "), ("members_latest", "abc"), ("paid", ""), ("paid", None),
                                     ("refused", "ABC Ltd")], "list_name string, name string")
    got = sorted(tuple(r) for r in lists.members_among(accounts, entries).collect())
    assert got == [(1, "Abc（第一分公司）", 2, "ABC "), (4, "abc", 2, "abc"), (5, "abc", 2, "abc")]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_jobs_run_on_stored_tables(spark, data_dir, scratch, name):
    root = folder(data_dir, name)
    result = periods.campaign_uplift(spark, root, f"{scratch}/uplift").collect()
    assert result and all(r.accounts == r.called + r.uncalled for r in result)
    assert members_among_candidates(spark, root).columns == ["id", "name", "members", "member_name"]
    assert spark.read.parquet(f"{scratch}/uplift/feature_balance").count() == 5 * len(result)
