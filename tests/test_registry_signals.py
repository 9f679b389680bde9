"""The registry path (new boards, renames, their pages), notices and the signal backtest on small made-up rows."""

import datetime as dt

import pytest

from spikewatch.operators import prices as PR
from spikewatch.operators import signals as SG
from spikewatch.sources import pages as PG

NOW = "2021-07-15 00:00:00"
SYMBOLS = "symbol_id long, symbol string, name string, board_code string, board_id long, status string, created_date timestamp_ntz, modified_date timestamp_ntz"
PAGES = "kind string, symbol_id long, requested long, fetched_at timestamp_ntz, html string"
NOON = dt.datetime(2021, 7, 15, 12)


def _page(code, symbol_id=None, at=NOON, kind="board"):
    return (kind, symbol_id, None, at, f'<a id="ctl00_CP1_btop_hlBoard" href="/{code}/">x</a><table id="ctl00_CP1_gv"></table>')


@pytest.fixture
def symbols(spark):
    rows = [(3, "old", "Acme", "Acme-OLD-1", 1), (9, "same", "Bolt", "Bolt-SAME-2", 2), (8, "twin", "Bolt", "bolt-same-2", 2)]
    return spark.createDataFrame([(*r, "active", NOON, NOON) for r in rows], SYMBOLS)


def test_failed_fetches_give_one_alert_a_day(spark):
    fail = lambda text, hour, symbol_id=None, requested=5: ("board", symbol_id, requested, dt.datetime(2021, 7, 1, hour), text)
    rows = [fail("<p>first</p>", 8), fail("<p> b &amp; c </p>", 9), fail("<p>z</p>", 9), fail("<p>other</p>", 7, 4, None), _page("Acme-OLD-1", 3)]
    alerts = SG.error_notices(PG.failed_boards(spark.createDataFrame(rows, PAGES))).collect()
    assert {(r["symbol_id"], r["requested"], r["body"]) for r in alerts} == {(None, 5, "b & c"), (4, None, "other")}
    assert {(r["topic"], r["date"], r["subject"], r["content_type"]) for r in alerts} == {("error", dt.date(2021, 7, 1), "ERROR ALERT", "text/plain")}


def test_summary_escapes_tickers(spark):
    digest = spark.createDataFrame([(dt.date(2021, 6, 2), 2, "A&B, <C>")], "date date, n long, tickers string")
    notice = SG.summary_notices(digest).first()
    assert notice["subject"] == "Daily Summary for 2021-06-02"
    assert "A&amp;B, &lt;C&gt;" in notice["body"]


def test_backtest_counts_months_and_gains(spark):
    day = lambda i: dt.date(2021, 1, 29) + dt.timedelta(days=i)
    prices, targets = [1.0, 2.0, 0.0, 4.0, 4.0], [0.5, 0.0, 0.3, 0.0, None]
    daily = spark.createDataFrame(
        [(1, day(i), p, 1.0, 0, t) for i, (p, t) in enumerate(zip(prices, targets))],
        "symbol_id long, date date, ohlc_average double, dollar_volume double, num_posts long, defined_target double",
    )
    scores = spark.createDataFrame([(1, day(i), s) for i, s in enumerate([0.9, 0.2, 0.9, None, 0.9])], "symbol_id long, date date, score double")
    got = {(r["month"].month, r["kind"]): (r["n"], r["hits"], r["mean_gain"]) for r in SG.signal_backtest(scores, daily).collect()}
    # Day 0 gains 10 / 4 / 1 - 1, day 1 gains 8 / 3 / 2 - 1, day 3 gains 0; days 2 and 4 do not count.
    assert got == {
        (1, "buy"): (1, 1, pytest.approx(1.5)), (1, "all"): (2, 1, pytest.approx((1.5 + 1 / 3) / 2)), (2, "all"): (1, 0, pytest.approx(0.0)),
    }


def test_stored_days_win_over_archived_ones(spark):
    schema = "symbol_id long, date date, open double, high double, low double, close double, volume long"
    row = lambda d, v: (1, dt.date(2018, 1, d), v, v, v, v, 1)
    both = PR.with_archive(spark.createDataFrame([row(2, 1.0)], schema), spark.createDataFrame([row(1, 5.0), row(2, 5.0)], schema))
    assert {r["date"].day: r["open"] for r in both.collect()} == {1: 5.0, 2: 1.0}
