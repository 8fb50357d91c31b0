"""Streaming roll-ups: re-sent and late rows, and restart from a checkpoint."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from propensity.sources import raw
from propensity.streaming import incremental

SCHEMA = raw.BANK_TRANSACTIONS


def _write(spark, folder, name, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _txn(tran_id, acct, day, amt, loaded):
    return (tran_id, acct, day, 120000, "DP", "A", amt, amt, 0.0, None, None, loaded)


def test_activity_survives_restart_and_resends(spark, tmp_path):
    feed = str(tmp_path / "feed")
    out, ckpt = incremental.paths(str(tmp_path / "job"))
    t0 = dt.datetime(2021, 1, 2)
    _write(spark, feed, "part1", [_txn(1, 10, dt.date(2021, 1, 1), 5.0, t0),
                                  _txn(2, 10, dt.date(2021, 1, 1), 7.0, t0),
                                  _txn(3, 99, dt.date(2021, 2, 1), 1.0, t0)])

    def run_once():
        stream = incremental.read_feed(spark, os.path.join(feed, "*"), SCHEMA)
        incremental.run(incremental.account_activity(stream), out, ckpt)

    run_once()
    # the job stops; later a re-sent copy of transaction 2 and a late row arrive
    late = dt.datetime(2021, 6, 1)
    _write(spark, feed, "part2", [_txn(2, 10, dt.date(2021, 1, 1), 7.0, t0),
                                  _txn(4, 10, dt.date(2020, 12, 1), 3.0, late)])
    run_once()
    run_once()  # nothing new: a rerun changes nothing
    got = {r["acct_nbr"]: (r["transactions"], r["amount_sum"], r["last_loaded_at"])
           for r in incremental.current(spark, out, ["acct_nbr"], incremental.ACCOUNT_ACTIVITY_VALUES).collect()}
    assert got == {10: (3, 15.0, late), 99: (1, 1.0, t0)}


def test_quarter_counts_match_batch_rollup(spark, tmp_path):
    feed = str(tmp_path / "feed")
    out, ckpt = incremental.paths(str(tmp_path / "job"))
    t0 = dt.datetime(2021, 1, 2)
    _write(spark, feed, "p", [_txn(1, 10, dt.date(2021, 1, 1), 5.0, t0),
                              _txn(1, 10, dt.date(2021, 1, 1), 5.0, t0),
                              _txn(2, 11, dt.date(2021, 5, 1), 5.0, t0),
                              _txn(3, 11, None, 5.0, t0),
                              _txn(4, 77, dt.date(2021, 5, 1), 5.0, t0)])
    owned = spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "acct_nbr long, cust_id long")
    stream = incremental.read_feed(spark, os.path.join(feed, "*"), SCHEMA)
    incremental.run(incremental.quarter_counts_per_account(stream), out, ckpt)
    per_account = incremental.current(spark, out, ["acct_nbr"], incremental.QUARTER_VALUES)
    got = [tuple(r) for r in incremental.quarter_counts(per_account, owned).collect()]
    assert got == [(1, 1, 1, 0, 0)]


def test_changelog_keeps_latest_value(spark, tmp_path):
    out = str(tmp_path / "log")
    write = incremental.changelog_writer(out)
    write(spark.createDataFrame([(1, 5), (2, 1)], "k long, v long"), 0)
    write(spark.createDataFrame([(1, 6)], "k long, v long"), 1)
    write(spark.createDataFrame([(1, 6)], "k long, v long"), 1)  # replayed batch
    got = sorted(tuple(r) for r in incremental.current(spark, out, ["k"], ["v"]).collect())
    assert got == [(1, 6), (2, 1)]
    # the replayed batch was appended again, not written over
    assert spark.read.parquet(out).where(F.col("k") == 1).count() == 3
