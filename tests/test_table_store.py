"""Keyed updates rewrite only the parts they touch; daily runs on arrivals equal a rebuild."""

import datetime as dt
import os
import random
import tempfile

import pytest

from spikewatch.operators import daily as D
from spikewatch.plans import jobs
from spikewatch.plans import queries as Q
from spikewatch.schemas import POSTS, PRICES
from spikewatch.sources.tables import TableStore

DAY = dt.date(2020, 11, 2)


def price_rows(symbols, days):
    pick = random.Random(8)
    return [
        (s, DAY + dt.timedelta(days=k), *(pick.choice([None, 0.5, 1.0, 2.5, 9.0]) if k == 7 else pick.choice([0.5, 1.0, 2.5, 9.0]) for _ in range(4)), 900)
        for s in symbols for k in range(days)
    ]


@pytest.fixture
def store(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return TableStore(spark, f"{root}/in", f"{root}/out")


def listed(store, name):
    """Every data file that the table now consists of, with its time of change."""
    return {
        os.path.join(path, f): os.stat(os.path.join(path, f)).st_mtime_ns
        for paths in store.files(name).values() for path in paths for f in os.listdir(path)
    }


def test_update_leaves_other_parts_alone(spark, store):
    rows = price_rows([7, 8, 1500], 90)
    spark.createDataFrame(rows, PRICES).write.parquet(f"{store.inputs}/prices.parquet")
    changes = spark.createDataFrame([(7, DAY, 3), (8, DAY - dt.timedelta(days=1), 4), (None, DAY, 5)], "symbol_id bigint, date date, volume bigint")
    store.update("prices", changes)
    assert set(store.files("prices")) == {"0-2020", "0-2021", "1-2020", "1-2021"}
    before = listed(store, "prices")
    store.update("prices", spark.createDataFrame([(1500, DAY, None)], "symbol_id bigint, date date, volume bigint"))
    after = listed(store, "prices")
    assert {p for p in after if p not in before and "part=1-2020" not in p} == set()
    assert all(after[p] == t for p, t in before.items() if "part=1-2020" not in p)
    want = [(*r[:6], 3 if r[:2] == (7, DAY) else None if r[:2] == (1500, DAY) else r[6]) for r in rows]
    assert sorted(map(tuple, store.read("prices").collect()), key=repr) == sorted(want, key=repr)
    store.compact("prices")
    assert store.read("prices").count() == len(rows)


def test_upsert_replaces_and_adds(spark, store):
    rows = price_rows([7], 3)
    store.append("prices", spark.createDataFrame(rows, PRICES))
    new = [(7, rows[1][1], 1.0, 1.0, 1.0, 1.0, 1), (9, DAY, 2.0, 2.0, 2.0, 2.0, 2)]
    for _ in range(2):
        store.upsert("prices", spark.createDataFrame(new, PRICES))
        assert sorted(map(tuple, store.read("prices").collect()), key=repr) == sorted([rows[0], rows[2], *new], key=repr)
    store.upsert("prices", spark.createDataFrame([], PRICES))
    assert store.read("prices").count() == 4
    with pytest.raises(ValueError):
        store.upsert("symbols", store.read("symbols"))


def test_runs_on_arrivals_equal_a_rebuild(spark, store):
    """Several days come at once, posts come late, before their price day, or on days without one."""
    prices = [r for r in price_rows([7, 8], 150) if r[1].weekday() < 5]
    pick = random.Random(9)
    posts = [
        (pick.choice([7, 7, 8, 9]), n, "s", "u", None if n % 20 == 0 else dt.datetime.combine(DAY, dt.time(9)) + dt.timedelta(days=pick.randrange(150)), None, None)
        for n in range(400)
    ]
    came = lambda row, n: DAY + dt.timedelta(days=n % 5 * 9) + (row[4].date() - DAY if row[4] else dt.timedelta())
    last = DAY - dt.timedelta(days=1)
    for step in (80, 1, 1, 6, 1, 60):
        upto = last + dt.timedelta(days=step)
        new_prices = [r for r in prices if last < r[1] <= upto]
        new_posts = [r for n, r in enumerate(posts) if last < came(r, n) <= upto]
        before = {r["date"] for r in store.read("daily").where("symbol_id = 7").collect()}
        changed = jobs.advance_daily(store, spark.createDataFrame(new_prices, PRICES), spark.createDataFrame(new_posts, POSTS), "2021-01-01 00:00:00").collect()
        assert {r["date"] for r in changed if r["_new"] and r["symbol_id"] == 7} == {r[1] for r in new_prices if r[0] == 7}
        assert {r["date"] for r in changed if not r["_new"] and r["symbol_id"] == 7} <= before
        last = upto
        arrived = spark.createDataFrame([r for n, r in enumerate(posts) if came(r, n) <= upto], POSTS)
        columns = ["symbol_id", "date", "ohlc_average", "dollar_volume", "num_posts", "defined_target"]
        want = D.with_target(D.combine_daily(spark.createDataFrame([r for r in prices if r[1] <= upto], PRICES), arrived)).select(*columns)
        assert sorted(map(tuple, store.read("daily").select(*columns).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert any(r["defined_target"] for r in store.read("daily").collect())


def test_streams_read_single_files_and_folders(spark, sf0001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("posts", "landed_pages", "messages", "lexicon"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(2).write.parquet(f"{base}/{name}.parquet")
    for query in (Q.stream_post_counts, Q.stream_messages):
        file, folder = (sorted(map(tuple, query(spark, d).collect()), key=repr) for d in (sf0001, base))
        assert file and file == folder
