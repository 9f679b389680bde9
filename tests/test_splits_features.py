"""Splits and sampling (exact counts, reproducible), features and window operators."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from spikewatch.operators import features as FE
from spikewatch.operators import scoring as SC
from spikewatch.operators import splits as SP
from spikewatch.operators.ranking import exact_rank, seeded_hash
from spikewatch.plans import queries as Q


def keyed(spark, n_symbols, n_days, target=lambda s, i: 0.1):
    start = dt.date(2018, 1, 1)
    rows = [(s, start + dt.timedelta(days=i), target(s, i)) for s in range(1, n_symbols + 1) for i in range(n_days)]
    return spark.createDataFrame(rows, "symbol_id bigint, date date, target double")


def test_exact_rank_matches_sorting(spark):
    df = keyed(spark, 7, 300)
    ranked = exact_rank(df, seeded_hash(5, "symbol_id", "date"), ["symbol_id", "date"], bits=4)
    got = ranked.select("symbol_id", "date", "_rank", "_group_n").collect()
    assert sorted(r["_rank"] for r in got) == list(range(1, 2101))
    assert {r["_group_n"] for r in got} == {2100}
    order = df.select("symbol_id", "date", seeded_hash(5, "symbol_id", "date").alias("h")).orderBy("h", "symbol_id", "date")
    brute = [(r["symbol_id"], r["date"]) for r in order.collect()]
    mine = [(r["symbol_id"], r["date"]) for r in sorted(got, key=lambda r: r["_rank"])]
    assert mine == brute


def test_working_split_counts(spark):
    rows = [(1, dt.date(2018, 1, 1) + dt.timedelta(days=i), 0.0) for i in range(29)]
    usable = spark.createDataFrame(rows, "symbol_id bigint, date date, defined_target double")
    out = SP.working_split(usable, 3).collect()
    assert sum(r["working_train"] for r in out) == 21 and sum(r["working_validation"] for r in out) == 8
    assert all(r["working_train"] != r["working_validation"] for r in out)


def test_trim_warmup_then_working_split(spark):
    rows = [(1, dt.date(2018, 1, 1) + dt.timedelta(days=i), None if i >= 189 else 0.0) for i in range(200)]
    daily = spark.createDataFrame(rows, "symbol_id bigint, date date, defined_target double")
    usable = FE.trim_warmup(daily, 60, 100)
    assert usable.count() == 29
    flags = SP.working_split(usable, 0).collect()
    assert sum(r["working_train"] for r in flags) == 21


def test_development_split_exact_reproducible_and_partition_free(spark):
    df = keyed(spark, 13, 77).select("symbol_id", "date")
    a = {(r["symbol_id"], r["date"]): r["model_development_test"] for r in SP.development_split(df, 1).collect()}
    b = {(r["symbol_id"], r["date"]): r["model_development_test"]
         for r in SP.development_split(df.repartition(7), 1).collect()}
    assert a == b
    assert sum(a.values()) == math.ceil(len(a) / 4)
    c = {(r["symbol_id"], r["date"]): r["model_development_test"] for r in SP.development_split(df, 2).collect()}
    assert c != a


def test_undersample_targets_exact(spark):
    vals = [0.0] * 30 + [0.01] * 10 + [0.05] * 4
    rows = [(1, dt.date(2018, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(vals)]
    out = SP.undersample_targets(spark.createDataFrame(rows, "symbol_id bigint, date date, target double"), 4).collect()
    t = [r["target"] for r in out]
    assert (t.count(0.0), t.count(0.01), t.count(0.05)) == (2, 2, 4)


def test_undersample_and_oversample_class(spark):
    rows = [(1, dt.date(2018, 1, 1) + dt.timedelta(days=i), float(i % 4 == 0)) for i in range(40)]
    lab = SP.label_rows(spark.createDataFrame(rows, "symbol_id bigint, date date, target double"))
    under = SP.undersample_class(lab, 0.2, 0).collect()
    assert sum(r["label"] for r in under) == 10 and sum(1 - r["label"] for r in under) == 30 - math.floor(30 * 0.8)
    over = SP.oversample_class(lab, 3).collect()
    assert len(over) == 30 + 10 * 3
    assert sorted({r["copy"] for r in over if r["label"] == 1}) == [1, 2, 3]


def series(spark, n=90, nulls=()):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(n):
        o = None if i in nulls else float(np.round(rng.uniform(1, 2), 3))
        rows.append((1, dt.date(2018, 1, 1) + dt.timedelta(days=i), o, float(rng.uniform(10, 20)), int(rng.integers(0, 3))))
    return spark.createDataFrame(rows, "symbol_id bigint, date date, ohlc_average double, dollar_volume double, num_posts bigint"), rows


def test_feature_vectors_match_brute_force(spark):
    df, rows = series(spark, 90, nulls={70})
    got = {r["date"]: r["features"] for r in FE.feature_vectors(df, 20, "none").collect()}
    m = np.array([[np.nan if r[2] is None else r[2], r[3], r[4]] for r in rows])
    expected = {}
    for i in range(19, 90):
        win = m[i - 19:i + 1]
        if np.isnan(win).any():
            continue
        norms = np.sqrt((win ** 2).sum(axis=0))
        scaled = np.where(norms > 0, win / np.where(norms > 0, norms, 1), 0.0)
        expected[rows[i][1]] = scaled.T.ravel()
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert np.allclose(got[k], v)


def test_trailing_windows_keep_nulls_and_grow(spark):
    df, rows = series(spark, 10, nulls={2})
    out = {r["date"]: r for r in FE.trailing_windows(df, 4).collect()}
    first, third, last = out[rows[0][1]], out[rows[2][1]], out[rows[9][1]]
    assert first["n_rows"] == 1 and len(first["ohlc"]) == 1
    assert third["ohlc"][2] is None and third["n_rows"] == 3
    assert last["num_posts"] == [float(r[4]) for r in rows[6:10]]


def test_mark_ineligible(spark):
    df, rows = series(spark, 30, nulls={12})
    got = {r["date"]: r["pred_eligible"] for r in FE.mark_ineligible(df, 5).collect()}
    want = {rows[i][1]: (i >= 4 and not (12 <= i <= 16)) for i in range(30)}
    assert got == want


def test_block_averages_brute_force(spark):
    df, rows = series(spark, 40, nulls={30})
    got = {r["date"]: r["ohlc"] for r in FE.block_averages(df, 24, 6).collect()}
    assert len(got) == 40 - 23
    for i in range(23, 40):
        window = [r[2] for r in rows[i - 23:i + 1]]
        blocks = [window[k * 6:(k + 1) * 6] for k in range(4)]
        want = [np.mean([x for x in b if x is not None]) for b in blocks]
        assert np.allclose(got[rows[i][1]], want)


def test_point_history(spark):
    df, rows = series(spark, 10)
    anchors = spark.createDataFrame([(1, rows[5][1]), (1, rows[1][1])], "symbol_id bigint, date date")
    out = FE.point_history(df, anchors, 3).collect()
    got = sorted((r["anchor_date"], r["offset"], r["date"]) for r in out)
    assert got == sorted([(rows[5][1], 0, rows[5][1]), (rows[5][1], 1, rows[4][1]), (rows[5][1], 2, rows[3][1]),
                          (rows[1][1], 0, rows[1][1]), (rows[1][1], 1, rows[0][1])])


def test_training_table_columns(spark):
    df, rows = series(spark, 30)
    df = df.withColumn("idx", F.monotonically_increasing_id()).withColumn("defined_target", F.lit(0.5))
    wide = FE.training_table(FE.feature_vectors(df, 5), df, 5)
    assert wide.columns[:2] == ["ohlc_minus_5_days", "ohlc_minus_4_days"]
    assert wide.columns[-3:] == ["num_posts_minus_1_days", "idx", "target"]
    back = FE.features_and_label(wide).first()
    assert len(back["features"]) == 15


def test_time_folds_share_no_day(spark):
    """Two boards with gaps of their own; windows of 5 rows and targets that look 3 rows ahead."""
    days = {s: [dt.date(2020, 1, 1) + dt.timedelta(days=k) for k in range(0, 400, step)] for s, step in ((1, 1), (2, 3))}
    daily = spark.createDataFrame([(s, d) for s, own in days.items() for d in own], "symbol_id bigint, date date")
    usable = daily.where("day(date) <> 5")
    folds = SP.time_folds(daily, usable, ["2020-07-01", "2021-01-01", "2030-01-01"], 6, 5, 3)
    for start, end in (("2020-07-01", "2021-01-01"), ("2021-01-01", "2021-07-01")):
        train, test = ({(r["symbol_id"], r["date"]) for r in side.collect()} for side in folds[start])
        want = {(s, d) for s, own in days.items() for d in own if start <= str(d) < end and d.day != 5}
        first = min(days[s][days[s].index(d) - 4] for s, d in want)
        assert test == want
        assert train == {(s, d) for s, own in days.items() for k, d in enumerate(own) if d.day != 5 and k + 3 < len(own) and own[k + 3] < first}
    assert [side.count() for side in folds["2030-01-01"]] == [0, 0]


def test_features_of_members_are_built_after_joining(spark):
    daily = spark.range(40).selectExpr(
        "id % 2 symbol_id", "date_add(date'2021-01-01', cast(id div 2 as int)) date", "id + 1D ohlc_average", "2D dollar_volume", "id num_posts", "id / 40D defined_target"
    )
    listed = daily.where("num_posts % 3 = 0").selectExpr("symbol_id", "date", "explode(array(1, 2)) part")
    got = FE.feature_vectors(daily, 5, members=listed)
    want = FE.feature_vectors(daily, 5).join(listed, ["symbol_id", "date"])
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
    keys = listed.select("symbol_id", "date")
    assert FE.feature_vectors(daily, 5, members=keys).count() * 2 == got.count()
    scored = SC.score_rows(daily, lambda rows: rows.withColumn("raw", F.col("features")[0]), num_days=5)
    for rows, joins in ((got, 0), (scored, 1)):
        plan = rows._jdf.queryExecution().sparkPlan().toString()
        assert plan[: plan.index("collect_list(")].count("Join") == joins


def test_days_kept_for_several_passes_are_smaller_than_their_features(spark):
    """Made-up quotes of three boards, one of them too short for a window."""
    daily = spark.range(700).selectExpr(
        "if(id < 3, 3, id % 2) symbol_id", "date_add(date'2019-01-01', cast(id as int)) date", "sqrt(id + 1) ohlc_average", "ln(id + 2) dollar_volume", "id % 3 num_posts", "0D defined_target"
    )
    kept = FE.reusable(FE.histories(daily))
    want = FE.feature_vectors(daily)
    assert kept.is_cached and kept.count() == 3
    assert sorted(map(str, FE.windows_of(kept).collect())) == sorted(map(str, want.collect())) != []
    size = lambda df: df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert want.persist().count() == 579
    assert size(kept.select("*")) * 10 < size(want.select("*"))
    want.unpersist()
    kept.unpersist()


def test_model_queries_persist_no_features(spark, sf0001):
    rows = Q.reusable_model_rows(spark, sf0001)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan[: plan.index("InMemoryRelation")]
    assert sorted(map(str, rows.collect())) == sorted(map(str, Q.model_rows(spark, sf0001).collect())) != []
