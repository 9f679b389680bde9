"""Inputs that once broke a parser, cut rows, or hid rows from a stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spikewatch.functions import text as T
from spikewatch.plans import queries as Q
from spikewatch.sources import pages as PG


def _one(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


def test_entities(spark):
    assert _one(spark, T.decode_entities(F.lit("caf&eacute; &rsquo;&hellip; &#8217; &#x1F680; &amp;"))) == "café ’… ’ \U0001f680 &"
    assert _one(spark, T.decode_entities(F.lit("&#9999999; &#xD800; &nosuch; a&b"))) == "&#9999999; &#xD800; &nosuch; a&b"


def test_code_without_a_dash_has_no_ticker(spark):
    assert _one(spark, T.ticker_of_code(F.lit("lonely"))) is None


def test_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _one(spark, T.parse_timestamp(F.lit("3/14/2021 2:30:00 AM"))) == dt.datetime(2021, 3, 14, 2, 30)
            assert _one(spark, T.parse_timestamp(F.lit("no time"))) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_nested_message_body(spark):
    html = '<div id="ctl00_CP1_mbdy_dv">a<div>b<div>c</div></div>d</div><div>after</div>'
    rows = spark.createDataFrame([("message", 5, None, html)], "kind string, requested long, fetched_at timestamp_ntz, html string")
    assert PG.extract_messages(rows).first()["body"] == "abcd"


@pytest.mark.parametrize("table,stream,batch", [
    ("posts", "stream_post_counts", lambda s, d: Q.daily_post_counts(s, d).dropna()),
    ("landed_pages", "stream_messages", lambda s, d: Q.load_messages(s, d)),
])
def test_streams_read_tables_of_several_files(spark, sf0001, tmp_path, table, stream, batch):
    for name in ("posts", "landed_pages", "messages", "lexicon"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert len([f for f in os.listdir(f"{tmp_path}/{table}.parquet") if f.endswith(".parquet")]) == 3
    assert getattr(Q, stream)(spark, str(tmp_path)).count() == batch(spark, sf0001).count() > 0


def test_class_samples_start_from_all_labelled_rows(spark, sf0001):
    rows = Q._labelled(spark, sf0001)
    n = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    under = {r["label"]: r["count"] for r in Q.undersample_class(spark, sf0001).groupBy("label").count().collect()}
    assert under == {1: n[1], 0: n[0] - int(n[0] * 0.75)}
    assert Q.oversample_class(spark, sf0001).count() == 3 * n[1] + n[0]
