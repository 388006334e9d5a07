"""Streaming and upsert jobs: batching, restarts, replays and reloads do not
change the result."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import duck, folder, rows_of
from leadforge.sources.keyed import KeyedTable
from leadforge.sources.tables import SCHEMAS, read_table
from leadforge.streaming import jobs
from leadforge.plans.streams import MEMBER_TABLE_UPSERT_SQL, OPERATOR_LOG_STREAM_COUNTS_SQL


def _split_by_arrival(spark, df, col, pieces, out):
    """Write ``df`` as ``pieces`` files in arrival order, one folder per piece."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(col, "log_id")))
    paths = []
    for i in range(1, pieces + 1):
        p = os.path.join(out, f"piece{i:03d}")
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_click_stream_survives_restart_and_batching(spark, data_dir, scratch):
    root = folder(data_dir, "sf0.001")
    log = read_table(spark, root, "operator_log")
    pieces = _split_by_arrival(spark, log, "received_at", 4, os.path.join(scratch, "pieces"))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    users, accounts = read_table(spark, root, "users"), read_table(spark, root, "accounts")
    out = os.path.join(scratch, "state")
    for i, p in enumerate(pieces):
        # Deliver one more file, then restart the stream from its checkpoint.
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(inbox, f"{i:03d}-{f}"))
        got = jobs.daily_operation_counts(spark, inbox, users, accounts, out, max_files_per_trigger=1)
    expected = duck(root).execute(OPERATOR_LOG_STREAM_COUNTS_SQL).fetchall()
    assert rows_of(got.collect()) == rows_of(expected)
    late = spark.read.parquet(os.path.join(out, "late"))
    assert late.filter(F.col("delay_seconds") <= 3600).count() == 0


def test_click_stream_counts_newest_first_deliveries(spark, data_dir, scratch):
    root = folder(data_dir, "sf0.001")
    log = read_table(spark, root, "operator_log")
    pieces = _split_by_arrival(spark, log, "received_at", 4, os.path.join(scratch, "pieces"))
    inbox = os.path.join(scratch, "operator_log.parquet")
    os.makedirs(inbox)
    users, accounts = read_table(spark, root, "users"), read_table(spark, root, "accounts")
    for n, p in enumerate(reversed(pieces)):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(inbox, f"part-{n:03d}-{f}"))
        if n % 2:                # a restart after every second file
            got = jobs.daily_operation_counts(spark, inbox, users, accounts, os.path.join(scratch, "state"),
                                              max_files_per_trigger=1)
    expected = duck(root).execute(OPERATOR_LOG_STREAM_COUNTS_SQL).fetchall()
    assert rows_of(got.collect()) == rows_of(expected)


def test_keyed_table_replay_is_idempotent(spark, scratch):
    # Made-up keyed counts for the test.
    t = KeyedTable(spark, os.path.join(scratch, "t"), ["k"], "sum", values=["n"])
    a = spark.createDataFrame([(1, 2), (2, 3)], "k INT, n BIGINT")
    b = spark.createDataFrame([(1, 5)], "k INT, n BIGINT")
    t.merge(a, 0)
    t.merge(b, 1)
    t.merge(b, 1)
    assert sorted(map(tuple, t.read().collect())) == [(1, 7), (2, 3)]


def test_current_metrics_older_snapshot_never_wins(spark, scratch):
    # Made-up metric snapshots of one supplier for the test.
    cols = SCHEMAS["account_metrics"]
    base = [1, 1, 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1, 1, 1, 1, 1, 1, 1, 0.5, 1.0]
    new = spark.createDataFrame([tuple([7] + base[1:] + [None])], cols).withColumn(
        "updated_at", F.lit("2019-06-02 00:00:00").cast("timestamp_ntz"))
    old = new.withColumn("updated_at", F.lit("2019-01-01 00:00:00").cast("timestamp_ntz")).withColumn(
        "attach_count", F.lit(99).cast("bigint"))
    path = os.path.join(scratch, "cur")
    jobs.upsert_current_metrics(spark, new, path)
    got = jobs.upsert_current_metrics(spark, old, path).collect()
    again = jobs.upsert_current_metrics(spark, new, path).collect()
    assert len(got) == 1 and got[0].attach_count == 1 and len(again) == 1


def test_member_table_any_order_and_reload(spark, data_dir, scratch):
    root = folder(data_dir, "odd")
    signups = read_table(spark, root, "member_signups")
    periods = sorted(r.period for r in signups.select("period").distinct().collect())
    table = jobs.MemberTable(spark, os.path.join(scratch, "members"))
    for p in list(reversed(periods)) + periods[:2]:
        table.load(signups.filter(F.col("period") == p))
    expected = duck(root).execute(MEMBER_TABLE_UPSERT_SQL).fetchall()
    assert rows_of(table.read().collect()) == rows_of(expected)


def test_signup_stream_restarts_without_loss_or_repeats(spark, data_dir, scratch):
    from leadforge.plans.common import Inputs
    from leadforge.plans.streams import SIGNUP_STREAM_MATCHES_SQL
    root = folder(data_dir, "odd")
    inp = Inputs(spark, root)
    signups = read_table(spark, root, "member_signups")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out = os.path.join(scratch, "state")
    periods = sorted(r.period for r in signups.select("period").distinct().collect())
    for p in periods + periods[:1]:
        # Deliver one period's file (the first one twice), then restart from the checkpoint.
        piece = os.path.join(scratch, f"p{p}-{len(os.listdir(inbox))}")
        signups.filter(F.col("period") == p).coalesce(1).write.parquet(piece)
        for f in os.listdir(piece):
            if f.endswith(".parquet"):
                os.link(os.path.join(piece, f), os.path.join(inbox, f"{len(os.listdir(inbox)):03d}-{f}"))
        got = jobs.signup_matches(spark, inbox, inp.t.sent_lists, inp.profile, out)
    expected = duck(root).execute(SIGNUP_STREAM_MATCHES_SQL).fetchall()
    assert rows_of(got.collect()) == rows_of(expected)


def test_keyed_table_compacts_and_still_replays(spark, scratch):
    # Made-up keyed counts for the test: 7 merges with a snapshot every 3.
    t = KeyedTable(spark, os.path.join(scratch, "c"), ["k"], "sum", values=["n"], compact_every=3)
    for v in range(7):
        t.merge(spark.createDataFrame([(v % 2, 1), (9, v)], "k INT, n BIGINT"), v)
    t.merge(spark.createDataFrame([(5, 1), (9, 4)], "k INT, n BIGINT"), 4)
    assert sorted(map(tuple, t.read().collect())) == [(0, 4), (1, 3), (9, 21)]
    snaps = [p for p in os.listdir(os.path.join(scratch, "c")) if p.startswith("s=")]
    assert snaps
