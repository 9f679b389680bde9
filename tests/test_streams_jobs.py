"""Streams equal their batch forms across a restart; jobs rerun without changes."""

import datetime as dt
import os
import shutil
import tempfile

import numpy as np
from pyspark.sql import functions as F

from spikewatch.operators import daily as D
from spikewatch.plans import jobs
from spikewatch.plans import queries as Q
from spikewatch.sources.tables import TableStore
from spikewatch.streaming import jobs as ST

POSTS = ("symbol_id bigint, post_number bigint, subject string, username string, post_time timestamp_ntz, "
         "sentiment_polarity double, sentiment_subjectivity double")


def test_post_count_stream_restart_equals_batch(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2021, 6, 1, 9)
    first = [(1, n, "s", "u", t0 + dt.timedelta(hours=n * 7), None, None) for n in range(1, 30)]
    # a late post for an early day, a repeat of a stored post, and a tombstone
    second = [(1, 40, "s", "u", t0, None, None), (1, 3, "s", "u", first[2][4], None, None), (1, 41, "<del>", "<del>", None, None, None)]
    spark.createDataFrame(first, POSTS).write.parquet(f"{base}/in/part1")
    q = ST.stream_post_counts(spark, f"{base}/in/*", f"{base}/out", f"{base}/ck")
    q.awaitTermination()
    spark.createDataFrame(second, POSTS).write.parquet(f"{base}/in/part2")
    q = ST.stream_post_counts(spark, f"{base}/in/*", f"{base}/out", f"{base}/ck")
    q.awaitTermination()
    got = {(r["symbol_id"], r["day"]): r["n"] for r in ST.read_post_counts(spark, f"{base}/out").collect()}
    batch = spark.createDataFrame(first + second, POSTS).dropDuplicates(["symbol_id", "post_number"])
    want = {(r["symbol_id"], r["day"]): r["n"] for r in D.daily_post_counts(batch).where("day is not null").collect()}
    assert got == want


def test_post_count_stream_stays_without_state_over_many_batches(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0, rows = dt.datetime(2021, 1, 30, 9), []
    for k in range(5):
        # each file repeats a post of the file before it and brings a late post of the first day
        new = [(b, 10 * k + n, "s", "u", t0 + dt.timedelta(days=k), None, None) for b in (1, 2) for n in range(5)]
        new += rows[-1:] + [(1, 1000 + k, "s", "u", t0, None, None)]
        rows += new
        spark.createDataFrame(new, POSTS).coalesce(1).write.parquet(f"{base}/in/part{k}")
    q = ST.stream_post_counts(spark, f"{base}/in/*", f"{base}/out", f"{base}/ck", max_files_per_trigger=1)
    q.awaitTermination()
    assert len(q.recentProgress) >= 5
    assert all(not p["stateOperators"] for p in q.recentProgress)
    want = {}
    for b, day in {(r[0], r[4].date()) for r in rows}:
        want[b, day] = len({r[1] for r in rows if (r[0], r[4].date()) == (b, day)})
    assert {(r["symbol_id"], r["day"]): r["n"] for r in ST.read_post_counts(spark, f"{base}/out").collect()} == want
    # a batch that runs again after a failure replaces what it added
    again = spark.createDataFrame(rows, POSTS)
    last = max(r["batch_id"] for r in spark.read.parquet(f"{base}/out/batch=*").select("batch_id").distinct().collect())
    ST._post_count_sink(f"{base}/out")(again, last + 1)
    ST._post_count_sink(f"{base}/out")(again, last + 1)
    assert {(r["symbol_id"], r["day"]): r["n"] for r in ST.read_post_counts(spark, f"{base}/out").collect()} == want


def test_score_stream_equals_batch_across_batches(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rng = np.random.default_rng(0)
    rows = [(s, dt.date(2018, 1, 1) + dt.timedelta(days=i), float(rng.uniform(1, 2)), float(rng.uniform(1, 9)), int(rng.integers(0, 4)))
            for s in (1, 2) for i in range(50)]
    schema = "symbol_id bigint, date date, ohlc_average double, dollar_volume double, num_posts bigint"
    w = np.array([(-1.0) ** j / 30 for j in range(30)])

    def scorer(x):
        return np.tanh(x @ w)

    early = [r for r in rows if r[1] < dt.date(2018, 1, 31)]
    late = [r for r in rows if r[1] >= dt.date(2018, 1, 31)]
    spark.createDataFrame(early, schema).write.parquet(f"{base}/in/a")
    ST.stream_scores(spark, f"{base}/in/*", scorer, f"{base}/out", f"{base}/ck", num_days=10).awaitTermination()
    spark.createDataFrame(late, schema).write.parquet(f"{base}/in/b")
    ST.stream_scores(spark, f"{base}/in/*", scorer, f"{base}/out", f"{base}/ck", num_days=10).awaitTermination()
    got = {(r["symbol_id"], r["date"]): r["prediction"] for r in ST.read_stream_scores(spark, f"{base}/out").collect()}
    assert len(got) == len(rows)
    for s in (1, 2):
        series = [r for r in rows if r[0] == s]
        m = np.array([[r[2], r[3], r[4]] for r in series])
        for i, r in enumerate(series):
            if i < 9:
                assert got[(s, r[1])] is None
                continue
            win = m[i - 9:i + 1]
            x = (win / np.sqrt((win ** 2).sum(axis=0))).T.ravel()
            raw = scorer(x[None, :])[0]
            want = 0.0 if raw < 0 else np.sqrt(raw)
            assert abs(got[(s, r[1])] - want) < 1e-9


def test_score_stream_takes_late_and_corrected_days(spark):
    rng = np.random.default_rng(1)
    days = [dt.date(2018, 1, 1) + dt.timedelta(days=i) for i in range(40)]
    rows = [(s, d, float(rng.uniform(1, 2)), None if (s, i) == (2, 20) else float(rng.uniform(1, 9)), int(rng.integers(0, 4)))
            for s in (1, 2) for i, d in enumerate(days)]
    schema = "symbol_id bigint, date date, ohlc_average double, dollar_volume double, num_posts bigint"
    w = np.array([(-1.0) ** j / 15 for j in range(15)])

    def scores(parts):
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for k, part in enumerate(parts):
            spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{base}/in/{k}")
            ST.stream_scores(spark, f"{base}/in/*", lambda x: np.tanh(x @ w), f"{base}/out", f"{base}/ck", num_days=5).awaitTermination()
        got = ST.read_stream_scores(spark, f"{base}/out").collect()
        assert len(got) == len(rows)
        return {(r["symbol_id"], r["date"]): r["prediction"] for r in got}

    wrong = [(s, d, 9.0, v, n) for s, d, _, v, n in rows[10:12]]
    order = rng.permutation(len(rows))
    mixed = [rows[i] for i in order if i not in (10, 11)]
    want, got = scores([rows]), scores([mixed[:30] + wrong, mixed[30:], rows[10:12]])
    assert sum(v is None for v in want.values()) == 4 + 4 + 5
    assert {k: v is None for k, v in got.items()} == {k: v is None for k, v in want.items()}
    assert all(v is None or abs(v - got[k]) < 1e-12 for k, v in want.items())


def test_daily_refresh_is_idempotent(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, sf0001, root)
    first = {(r["symbol_id"], r["date"]): tuple(r) for r in jobs.daily_refresh(store).collect()}
    posts_after_first = store.read("posts").count()
    prices_after_first = store.read("prices").count()
    second = {(r["symbol_id"], r["date"]): tuple(r) for r in jobs.daily_refresh(store).collect()}
    assert first == second
    assert store.read("posts").count() == posts_after_first
    assert store.read("prices").count() == prices_after_first
    labelled = Q.labelled_daily(spark, sf0001)
    stored = store.read("daily")
    assert stored.count() == store.read("prices").count()
    assert labelled.count() <= stored.count()


def test_load_jobs_add_nothing_twice(spark, sf0001):
    store = TableStore(spark, sf0001, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert jobs.load_board_pages(store).count() > 0
    assert jobs.load_board_pages(store).count() == 0
    assert jobs.load_messages(store, "2021-07-01 00:00:00").count() > 0
    assert jobs.load_messages(store, "2021-07-01 00:00:00").count() == 0
    prices = jobs.load_price_files(store)
    assert prices.where(~F.dayofweek("date").between(2, 6)).count() == 0
    assert jobs.load_price_files(store).count() == 0
