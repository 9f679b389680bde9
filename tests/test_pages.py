"""Board, message and ranking pages: parsing, heads, tombstones and loads.

All pages here are rendered by the test from made-up rows.
"""

import datetime as dt
from spikewatch.sources import pages as PG

FETCHED = dt.datetime(2021, 7, 1, 12)


def board_page(code, rows, pinned=(), trailing=True):
    """Render a board page: header, pinned rows, post rows, trailing row."""
    def tr(num, subject, user, when):
        return (f"<tr>\n<td>{num}</td><td><a href=\"/post/?m=1\">{subject}</a></td>"
                f"<td><a href=\"/profile/\">{user}</a></td><td>{when}</td></tr>")
    body = [tr(*r) for r in list(pinned) + list(rows)]
    tail = ["<tr><td colspan=\"4\">1 2 3 ... Next</td></tr>"] if trailing else []
    return (f"<html><body>\n<a id=\"ctl00_CP1_btop_hlBoard\" href=\"/{code}/\">{code}</a>\n"
            "<table id=\"ctl00_CP1_gv\">\n<tr><th>#</th><th>Subject</th><th>Author</th><th>Date</th></tr>\n"
            + "\n".join(body + tail) + "\n</table></body></html>")


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "kind string, symbol_id bigint, requested bigint, fetched_at timestamp_ntz, html string")


def numbers_page(nums):
    return board_page("X-Y-TCK-1", [(n, "s", "u", "1/2/2021 3:04:05 PM") for n in nums])


def test_board_head_cases(spark):
    df = pages_df(spark, [("board", 1, None, FETCHED, numbers_page([7, 42, 100, 99, 98])),
                          ("board", 2, None, FETCHED, numbers_page([100, 98, 97])),
                          ("board", 3, None, FETCHED, numbers_page([5]))])
    got = {r["symbol_id"]: (r["num_pinned"], r["num_posts"]) for r in PG.board_head(df).collect()}
    assert got == {1: (2, 100), 2: (1, 98), 3: (0, 0)}


def test_board_head_uses_latest_front_page(spark):
    df = pages_df(spark, [("board", 1, None, FETCHED, numbers_page([10, 9])),
                          ("board", 1, None, FETCHED - dt.timedelta(days=1), numbers_page([8, 7])),
                          ("board", 1, 50, FETCHED + dt.timedelta(days=1), numbers_page([50, 49]))])
    assert [(r["num_pinned"], r["num_posts"]) for r in PG.board_head(df).collect()] == [(0, 10)]


def test_extract_posts_cleans_cells_and_skips_pinned(spark):
    rows = [("#101 hot", "\n#Dilution news\n", "-fente_ne\t-", "6/27/2021 9:38:22 AM"),
            ("\n100\n", "a &amp; b", "\n#user\n", "6/25/2021 1:32:09 PM")]
    html = board_page("Acme-X-ACME-9", rows, pinned=[("1 ★", "pinned", "mod", "1/1/2020 1:00:00 AM")])
    out = PG.extract_posts(pages_df(spark, [("board", 5, None, FETCHED, html)])).orderBy("post_number").collect()
    assert [(r["post_number"], r["subject"], r["username"]) for r in out] == [
        (100, "a & b", "user"), (101, "Dilution news", "fente_ne")]
    assert out[1]["post_time"] == dt.datetime(2021, 6, 27, 9, 38, 22)


def test_round_trip_requested_page(spark):
    rows = [(n, f"subject {n}", f"user{n % 3}", f"6/{n % 28 + 1}/2021 {n % 12 + 1}:0{n % 10}:00 PM") for n in range(60, 10, -1)]
    html = board_page("A-B-TCK-2", rows)
    out = PG.extract_posts(pages_df(spark, [("board", 2, 60, FETCHED, html)])).collect()
    assert sorted((r["post_number"], r["subject"], r["username"]) for r in out) == sorted((n, s, u) for n, s, u, _ in rows)


def test_tombstones(spark):
    df = pages_df(spark, [("board", 1, 10, FETCHED, numbers_page([8, 6, 5])),
                          ("board", 2, 1, FETCHED, numbers_page([2])),
                          ("board", 1, 10, FETCHED, numbers_page([8, 6, 5])),
                          ("board", 3, 10, FETCHED, "<html><p>Service temporarily unavailable</p></html>")])
    got = sorted((r["symbol_id"], r["post_number"], r["subject"]) for r in PG.add_tombstones(df).collect())
    assert got == [(1, 7, "<del>"), (1, 9, "<del>"), (1, 10, "<del>"), (2, 1, "<del>")]


def test_board_link(spark):
    df = pages_df(spark, [("board", 1, None, FETCHED, board_page("New-Name-NEW-1", [])),
                          ("board", 1, 5, FETCHED - dt.timedelta(days=1), board_page("Old-Name-OLD-1", []))])
    assert [r["board_code"] for r in PG.extract_board_link(df).collect()] == ["New-Name-NEW-1"]


MESSAGE = """<html><body>
<a id="ctl00_CP1_bbc1_hlBoard" href="/Acme-X-ACME-9/">Acme</a>
<input name="tbPost" id="ctl00_CP1_mh1_tbPost" {value}/>
<span id="ctl00_CP1_mh1_lblDate">1/17/2018 3:38:49 PM</span>
<div id="ctl00_CP1_mbdy_dv">
  good <br/><b>news</b> <div class="quote"><p>not bad</p></div> &amp; more
</div>
<div>after</div>
</body></html>"""


def test_message_pages(spark):
    df = pages_df(spark, [
        ("message", None, 1, FETCHED, MESSAGE.format(value='value="43" ')),
        ("message", None, 2, FETCHED, MESSAGE.format(value="")),
        ("message", None, 3, FETCHED, '<html><body><span id="ctl00_CP1_L1">\n Message not found. </span></body></html>'),
        ("message", None, 4, FETCHED, '<html><body><div id="ctl00_CP1_na"> Removed. </div></body></html>'),
    ])
    got = {r["message_id"]: r for r in PG.extract_messages(df, with_status=True).collect()}
    assert got[1]["body"] == "good news not bad & more"
    assert got[1]["post_number"] == 43 and got[2]["post_number"] == 0 and got[3]["post_number"] is None
    assert got[1]["board_code"] == "Acme-X-ACME-9"
    assert got[1]["message_date"] == dt.datetime(2018, 1, 17, 15, 38, 49)
    assert (got[1]["status"], got[1]["error_message"]) == ("Active", None)
    assert (got[3]["status"], got[3]["error_message"], got[3]["body"]) == ("Error", "Message not found.", None)
    assert (got[4]["status"], got[4]["error_message"]) == ("Error", "Removed.")


def test_rankings_latest_page_per_day(spark):
    def ranking(codes):
        rows = "".join(f'<tr><td>{i}</td><td><a href="../{c}/">{c}</a></td><td>1</td></tr>' for i, c in enumerate(codes, 1))
        return f'<table id="ctl00_CP1_gv"><tr><th>Rank</th><th>Board</th><th>Views</th></tr>{rows}</table>'
    df = pages_df(spark, [("most_read", None, None, dt.datetime(2021, 6, 1, 5), ranking(["A-1", "B-2"])),
                          ("most_read", None, None, dt.datetime(2021, 6, 1, 9), ranking(["C-3", "A-1", "B-2"])),
                          ("breakout", None, None, dt.datetime(2021, 6, 1, 9), ranking(["D-4"]))])
    got = sorted((r["kind"], r["rank"], r["board_code"]) for r in PG.extract_rankings(df).collect())
    assert got == [("breakout", 1, "D-4"), ("most_read", 1, "C-3"), ("most_read", 2, "A-1"), ("most_read", 3, "B-2")]
