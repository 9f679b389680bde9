"""Quote files, business-day fill, price measures, the daily table and the spike target."""

import datetime as dt

import numpy as np

from spikewatch.operators import daily as D
from spikewatch.operators import prices as PR
from spikewatch.sources.price_files import newest_files, read_price_csv

FOOTER = "\n".join(f"* footer line {i} of 18." for i in range(1, 19))


def files(spark, rows):
    return spark.createDataFrame(rows, "file_name string, fetched_at timestamp_ntz, body string")


def test_read_price_csv_header_footer_blank_and_bad_cells(spark):
    body = "date,OPEN,High,low,Close,Volume\n2021-06-04,1,2,0.5,1.5,100\n\n6/5/2021,null,2,1,2,1.0e2\n" \
           "2021-06-07,1,1,1,,x\n" + FOOTER + "\n"
    rows = read_price_csv(files(spark, [("abc.csv", dt.datetime(2021, 7, 1), body)])).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [2, 4, 5]
    assert rows[0]["ticker"] == "ABC" and rows[0]["close"] == 1.5 and rows[0]["volume"] == 100
    assert rows[1]["date"] == dt.date(2021, 6, 5) and rows[1]["open"] is None and rows[1]["volume"] == 100
    assert rows[2]["close"] is None and rows[2]["volume"] is None


def test_read_price_csv_empty_file_and_column_order(spark):
    empty = "Date,Open,High,Low,Close,Volume\n" + FOOTER
    reordered = "Volume,Close,Low,High,Open,Date\n7,2,1,3,1.5,2021-06-01\n" + FOOTER
    df = files(spark, [("e.csv", dt.datetime(2021, 7, 1), empty), ("r.csv", dt.datetime(2021, 7, 1), reordered)])
    rows = read_price_csv(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["ticker"], r["open"], r["high"], r["low"], r["close"], r["volume"]) == ("R", 1.5, 3.0, 1.0, 2.0, 7)


def test_newest_file_per_ticker(spark):
    df = files(spark, [("A.csv", dt.datetime(2021, 6, 1), "old"), ("a.csv", dt.datetime(2021, 7, 1), "new"),
                       ("B.csv", dt.datetime(2021, 7, 1), "short"), ("B.csv", dt.datetime(2021, 7, 1), "longer")])
    got = {r["file_name"].upper(): r["body"] for r in newest_files(df).collect()}
    assert got == {"A.CSV": "new", "B.CSV": "longer"}


def test_validate_price_rows_reasons(spark):
    rows = spark.createDataFrame(
        [("ABC", 1, dt.date(2021, 6, 1), 1.0, 100), ("ABC", 2, None, 1.0, 100), ("ZZZ", 3, dt.date(2021, 6, 1), 1.0, 1),
         ("ABC", 4, dt.date(2021, 6, 1), None, 1), ("ABC", 5, dt.date(2021, 6, 1), 1.0, -1)],
        "ticker string, line_no bigint, date date, close double, volume bigint",
    )
    symbols = spark.createDataFrame([(1, "abc")], "symbol_id bigint, symbol string")
    got = {r["line_no"]: (r["symbol_id"], r["reject_reason"]) for r in PR.validate_price_rows(rows, symbols).collect()}
    assert got == {1: (1, None), 2: (1, "bad_date"), 3: (None, "unknown_symbol"), 4: (1, "bad_close"), 5: (1, "bad_volume")}


def quotes(spark, rows):
    rows = [(r[0], r[1], *[None if v is None else float(v) for v in r[2:6]], r[6]) for r in rows]
    return spark.createDataFrame(rows, "symbol_id bigint, date date, open double, high double, low double, close double, volume bigint")


def test_business_day_fill_weekend_and_carry(spark):
    # Friday close 2 volume 100, Saturday close 9, Tuesday close 3; as_of Wednesday.
    q = quotes(spark, [(1, dt.date(2021, 6, 4), 2, 2, 2, 2, 100), (1, dt.date(2021, 6, 5), 9, 9, 9, 9, 5),
                       (1, dt.date(2021, 6, 8), 3, 3, 3, 3, 7)])
    carry = {r["date"]: (r["close"], r["volume"]) for r in PR.business_day_fill(q, "2021-06-09").collect()}
    assert carry == {dt.date(2021, 6, 4): (2.0, 100), dt.date(2021, 6, 7): (2.0, 100), dt.date(2021, 6, 8): (3.0, 7)}
    zero = {r["date"]: r["volume"] for r in PR.business_day_fill(q, "2021-06-09", "zero").collect()}
    assert zero[dt.date(2021, 6, 7)] == 0


def test_business_day_fill_extends_to_day_before_as_of(spark):
    q = quotes(spark, [(1, dt.date(2021, 6, 25), 1, 1, None, 1, 10)])
    got = sorted(r["date"] for r in PR.business_day_fill(q, "2021-07-01").collect())
    assert got == [dt.date(2021, 6, 25), dt.date(2021, 6, 28), dt.date(2021, 6, 29), dt.date(2021, 6, 30)]


def test_new_price_rows_skip_stored(spark):
    filled = quotes(spark, [(1, dt.date(2021, 6, 4), 1, 1, 1, 1, 1), (1, dt.date(2021, 6, 7), 2, 2, 2, 2, 2)])
    stored = quotes(spark, [(1, dt.date(2021, 6, 4), 9, 9, 9, 9, 9)])
    assert [r["date"] for r in PR.new_price_rows(filled, stored).collect()] == [dt.date(2021, 6, 7)]


def test_price_measures_and_combine(spark):
    prices = quotes(spark, [(1, dt.date(2021, 6, 4), 1, 4, 1, 2, 100), (1, dt.date(2021, 6, 7), 1, 1, 1, 1, 1),
                            (1, dt.date(2021, 6, 8), None, 1, 1, 1, 1)])
    posts = spark.createDataFrame(
        [(1, 1, dt.datetime(2021, 6, 4, 9)), (1, 2, dt.datetime(2021, 6, 4, 10)), (1, 3, dt.datetime(2021, 6, 5, 9)),
         (1, 4, dt.datetime(2021, 6, 5, 10)), (1, 5, dt.datetime(2021, 6, 5, 11)), (1, 6, None)],
        "symbol_id bigint, post_number bigint, post_time timestamp_ntz",
    )
    got = {r["date"]: r for r in D.combine_daily(prices, posts).collect()}
    assert got[dt.date(2021, 6, 4)]["ohlc_average"] == 2.0
    assert got[dt.date(2021, 6, 4)]["dollar_volume"] == 200.0
    assert got[dt.date(2021, 6, 4)]["num_posts"] == 2
    assert got[dt.date(2021, 6, 7)]["num_posts"] == 0
    assert got[dt.date(2021, 6, 8)]["ohlc_average"] is None
    assert len({r["idx"] for r in got.values()}) == 3


def test_refresh_last_day_only_latest(spark):
    daily = spark.createDataFrame([(1, dt.date(2021, 6, 7), 0), (1, dt.date(2021, 6, 8), 0)],
                                  "symbol_id bigint, date date, num_posts bigint")
    posts = spark.createDataFrame([(1, 1, dt.datetime(2021, 6, 7, 9)), (1, 2, dt.datetime(2021, 6, 8, 9))],
                                  "symbol_id bigint, post_number bigint, post_time timestamp_ntz")
    got = {r["date"]: r["num_posts"] for r in D.refresh_last_day(daily, posts).collect()}
    assert got == {dt.date(2021, 6, 7): 0, dt.date(2021, 6, 8): 1}


def _series(spark, prices, dollar):
    days = [dt.date(2018, 1, 1) + dt.timedelta(days=i) for i in range(len(prices))]
    rows = [(1, d, float(p), float(v), 0) for d, p, v in zip(days, prices, dollar)]
    return spark.createDataFrame(rows, "symbol_id bigint, date date, ohlc_average double, dollar_volume double, num_posts bigint")


def test_target_hand_worked(spark):
    prices = [1.0] * 62 + [2.0] * 11
    out = {r["date"]: r["defined_target"] for r in D.with_target(_series(spark, prices, [1000.0] * 73)).collect()}
    vals = [out[k] for k in sorted(out)]
    assert all(v == 0.0 for v in vals[:61])
    assert abs(vals[61] - 0.375) < 1e-12
    assert vals[-11:] == [None] * 11
    low_volume = [r["defined_target"] for r in D.with_target(_series(spark, prices, [500.0] * 73)).orderBy("date").collect()]
    assert low_volume[61] == 0.0
    cheap = [0.00005] * 62 + [0.0001] * 11
    cheap_out = [r["defined_target"] for r in D.with_target(_series(spark, cheap, [1e9] * 73)).orderBy("date").collect()]
    assert cheap_out[61] == 0.0


def test_target_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 140
    prices = list(np.round(rng.uniform(0.5, 3.0, n), 3))
    dollar = list(np.round(rng.uniform(100, 2000, n), 1))
    got = [r["defined_target"] for r in D.with_target(_series(spark, prices, dollar)).orderBy("date").collect()]
    for i in range(n):
        if i >= n - 11:
            assert got[i] is None
            continue
        p = prices[i]
        a5 = np.mean(prices[i + 1:i + 6])
        a10 = np.mean(prices[i + 1:i + 11])
        v = np.mean(dollar[max(i - 1, 0):i + 11])

        def ramp(a, m):
            return 1.0 if a > m * p else 0.0 if a < p else (a - p) / (p * (m - 1))

        want = (ramp(a5, 5) + ramp(a10, 3)) / 2 if (p != 0 and i > 60 and a10 > 0.00015 and v > 500) else 0.0
        assert abs(got[i] - want) < 1e-9
