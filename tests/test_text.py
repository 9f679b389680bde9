"""Column functions: cleaning, number and date parsing, board codes, HTML text."""

import datetime as dt


from spikewatch.functions.numeric import l2_normalize, ramp_score, target_power
from spikewatch.functions.text import (
    board_code_parts,
    clean_text,
    html_text,
    parse_date,
    parse_post_number,
    parse_timestamp,
    parse_whole,
)


def one(spark, col, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("x")).first()["x"]


def test_clean_text_strips_ends_then_deletes(spark):
    assert one(spark, clean_text("s"), "\n#-big\tnews- \r") == "bignews- "
    assert one(spark, clean_text("s"), "-fente_ne\t-") == "fente_ne"
    assert one(spark, clean_text("s"), "a\\b") == "ab"


def test_parse_post_number(spark):
    assert one(spark, parse_post_number("s"), "#1 234\xa0new") == 1234
    assert one(spark, parse_post_number("s"), "\n#252\n") == 252
    assert one(spark, parse_post_number("s"), "#2 hot") == 2
    assert one(spark, parse_post_number("s"), "new") is None
    assert one(spark, parse_post_number("s"), "") is None


def test_parse_timestamp_and_date(spark):
    assert one(spark, parse_timestamp("s"), " 5/14/2019 9:19:16 PM ") == dt.datetime(2019, 5, 14, 21, 19, 16)
    assert one(spark, parse_timestamp("s"), "12/1/2020 12:18:21 PM") == dt.datetime(2020, 12, 1, 12, 18, 21)
    assert one(spark, parse_timestamp("s"), "\r\n\t5/14/2019 9:19:16 PM\u00a0\n") == dt.datetime(2019, 5, 14, 21, 19, 16)
    assert one(spark, parse_timestamp("s"), "not a date") is None
    assert one(spark, parse_date("s"), "2018-01-04") == dt.date(2018, 1, 4)
    assert one(spark, parse_date("s"), "1/4/2018") == dt.date(2018, 1, 4)
    assert one(spark, parse_date("s"), "null") is None


def test_parse_whole(spark):
    assert one(spark, parse_whole("s"), "1200") == 1200
    assert one(spark, parse_whole("s"), "1200.0") == 1200
    assert one(spark, parse_whole("s"), "12.5") is None
    assert one(spark, parse_whole("s"), "null") is None
    assert one(spark, parse_whole("s"), "3000000000") == 3000000000


def test_board_code_parts(spark):
    row = spark.createDataFrame(
        [("Acme-Mining-Inc-ACME-123",), ("Nameless-Board",), ("A-B-",), ("Acme-X-abc",), ("",)], "c string"
    ).select("c", board_code_parts("c").alias("p")).collect()
    got = {r["c"]: (r["p"]["name"], r["p"]["symbol"], r["p"]["board_id"]) for r in row}
    assert got["Acme-Mining-Inc-ACME-123"] == ("Acme Mining Inc", "acme", 123)
    assert got["Nameless-Board"] == (None, None, None)
    assert got["A-B-"] == (None, None, None)
    assert got["Acme-X-abc"] == ("Acme", "x", None)
    assert got[""] == (None, None, None)


def test_html_text_removes_tags_and_decodes_entities(spark):
    html = "a&#8217;s <b>big</b> &amp; &#x1F680; &lt;x&gt; &unknown; & done"
    assert one(spark, html_text("s"), html) == "a’s big & \U0001F680 <x> &unknown; & done"
    assert one(spark, html_text("s"), "plain") == "plain"


def test_ramp_and_power(spark):
    df = spark.createDataFrame([(0.5, 1.0), (1.0, 1.0), (3.0, 1.0), (6.0, 1.0), (None, 1.0)], "a double, p double")
    out = [r["r"] for r in df.select(ramp_score("a", "p", 5.0).alias("r")).collect()]
    assert out == [0.0, 0.0, 0.5, 1.0, None]
    inv = spark.createDataFrame([(0.25,), (-0.25,)], "x double").select(target_power("x", 2.0, inverse=True).alias("y"))
    assert [r["y"] for r in inv.collect()] == [0.5, 0.0]


def test_l2_normalize(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "a array<double>")
    out = [r["n"] for r in df.select(l2_normalize("a").alias("n")).collect()]
    assert out == [[0.6, 0.8], [0.0, 0.0]]
