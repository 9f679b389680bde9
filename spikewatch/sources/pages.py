"""Extraction from landed HTML pages.

A landed page is one row of ``landed_pages``.  Each parser here works inside
that row with regular expressions and array functions (split the table into
rows, the rows into cells, then clean each cell), so pages are parsed in
parallel, in the JVM, with no shuffle.  Element ids are arguments with the
site's ids as defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.text import (
    PAGE_TIME_FORMAT,
    clean_text,
    html_text,
    parse_post_number,
    parse_timestamp,
    parse_whole,
    strip,
)

# Element ids of the site's pages.
BOARD_TABLE_ID = "ctl00_CP1_gv"
BOARD_LINK_ID = "ctl00_CP1_btop_hlBoard"
MESSAGE_BODY_ID = "ctl00_CP1_mbdy_dv"
MESSAGE_POST_ID = "ctl00_CP1_mh1_tbPost"
MESSAGE_DATE_ID = "ctl00_CP1_mh1_lblDate"
MESSAGE_BOARD_ID = "ctl00_CP1_bbc1_hlBoard"
MISSING_POST_ID = "ctl00_CP1_L1"
DELETED_POST_ID = "ctl00_CP1_na"

POST_ROW = "struct<post_number:bigint,subject:string,username:string,post_time:timestamp_ntz>"


def _tag(html: Column, tag: str, element_id: str) -> Column:
    """The opening tag of the element with ``element_id``, or '' when absent."""
    return F.regexp_extract(html, rf'(<{tag}\b[^>]*\bid="{element_id}"[^>]*>)', 1)


def _attr(tag: Column, name: str) -> Column:
    return F.regexp_extract(tag, rf'\b{name}="([^"]*)"', 1)


def _has_element(html: Column, element_id: str) -> Column:
    return html.rlike(rf'<\w+\b[^>]*\bid="{element_id}"')


def _element_text(html: Column, element_id: str) -> Column:
    """Text of a non-nesting element (``<span id=...>text</span>``); '' when absent."""
    inner = F.regexp_extract(html, rf'(?s)<(\w+)\b[^>]*\bid="{element_id}"[^>]*>(.*?)</\1>', 2)
    return html_text(inner)


def _table_rows(html: Column, table_id: str) -> Column:
    """The ``<tr>`` contents of the table with ``table_id``, in page order."""
    table = F.regexp_extract(html, rf'(?s)<table\b[^>]*\bid="{table_id}"[^>]*>(.*?)</table>', 1)
    return F.regexp_extract_all(table, F.lit(r"(?s)<tr\b[^>]*>(.*?)</tr>"), 1)


def _cells(row: Column) -> Column:
    return F.regexp_extract_all(row, F.lit(r"(?s)<td\b[^>]*>(.*?)</td>"), 1)


def has_table(html: Column, table_id: str = BOARD_TABLE_ID) -> Column:
    return html.rlike(rf'<table\b[^>]*\bid="{table_id}"')


def _first_cell_number(row: Column) -> Column:
    """Post number of a table row, read from its first cell only."""
    first = F.regexp_extract(row, r"(?s)<td\b[^>]*>(.*?)</td>", 1)
    return parse_post_number(F.regexp_replace(first, r"<[^>]*>", ""))


def _parse_post_row(row: Column) -> list[Column]:
    """Post number, subject, user and time of one exploded table row."""
    cells = _cells(row)

    def cell(i: int) -> Column:
        return html_text(F.try_element_at(cells, F.lit(i)))

    return [
        parse_post_number(cell(1)).alias("post_number"),
        clean_text(cell(2)).alias("subject"),
        clean_text(cell(3)).alias("username"),
        parse_timestamp(cell(4), (PAGE_TIME_FORMAT,)).alias("post_time"),
    ]


def board_head_of(numbers: Column) -> Column:
    """Pinned-row count and newest post number from a front page's numbers in display order.

    The first 0-based ``i`` with ``p[i] = p[i+1] + 1`` gives ``num_pinned = i``
    and ``num_posts = p[i]``; with no such pair both are 0.  ``numbers``
    should be a materialised column: it is read three times, each in one
    linear pass.
    """
    steps = F.zip_with(numbers, F.slice(numbers, 2, F.greatest(F.size(numbers) - 1, F.lit(1))), lambda a, b: a == b + 1)
    first = F.array_position(steps, True)
    found = first > 0
    return F.struct(
        F.when(found, first - 1).otherwise(F.lit(0)).cast("bigint").alias("num_pinned"),
        F.when(found, F.coalesce(F.try_element_at(numbers, first.cast("int")), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("num_posts"),
    )


def board_pages(pages: DataFrame, table_id: str = BOARD_TABLE_ID) -> DataFrame:
    """One row per landed board page that holds the post table.

    ``body`` holds the raw post rows in display order, without the header,
    the trailing row and, on a front page (``requested`` NULL), the pinned
    rows; ``nums`` holds their post numbers.  ``head`` is the page's pinned
    count and newest post number.  Only the number cell is read here; full
    rows are parsed after they are exploded (see :func:`extract_posts`).
    """
    html = F.col("html")
    raw = F.col("_rows")
    body = F.slice(raw, F.lit(2), F.greatest(F.size(raw) - 2, F.lit(0)))
    df = (
        pages.where((F.col("kind") == "board") & has_table(html, table_id))
        .select("symbol_id", "requested", "fetched_at", _table_rows(html, table_id).alias("_rows"))
        .select("symbol_id", "requested", "fetched_at", body.alias("_body"))
        .withColumn("_nums", F.transform("_body", _first_cell_number))
        .withColumn("head", board_head_of(F.col("_nums")))
    )
    skip = F.when(F.col("requested").isNull(), F.col("head.num_pinned")).otherwise(F.lit(0)).cast("int")
    keep = F.greatest(F.size("_body") - skip, F.lit(0))
    return df.select(
        "symbol_id",
        "requested",
        "fetched_at",
        "head",
        F.slice("_body", skip + 1, keep).alias("body"),
        F.slice("_nums", skip + 1, keep).alias("nums"),
    )


def page_rows(pages_df: DataFrame) -> DataFrame:
    """Parsed post rows of :func:`board_pages` output, one per table row.

    Arrays built by parsing are exploded with the ``_outer`` generators and
    the empty-array NULL is filtered afterwards: for a plain ``explode`` the
    optimizer infers a ``size(array) > 0`` filter and pushes it below the
    projections, inlining the whole parse into it, so each page would be
    parsed many times over.
    """
    exploded = pages_df.select(
        "symbol_id", "requested", "fetched_at", F.explode_outer("body").alias("_row")
    ).where(F.col("_row").isNotNull())
    return exploded.select("symbol_id", "requested", "fetched_at", *_parse_post_row(F.col("_row")))


def extract_posts(pages: DataFrame) -> DataFrame:
    """Rows of post number, subject, user and time from every landed board page.

    Subject and user are cleaned with :func:`clean_text`, the number with
    :func:`parse_post_number`.  A page landed twice gives its rows twice.
    """
    return page_rows(board_pages(pages))


def board_head(pages: DataFrame) -> DataFrame:
    """Pinned-row count and newest post number per board, from its latest front page."""
    fronts = pages.where((F.col("kind") == "board") & F.col("requested").isNull())
    rows = F.col("_rows")
    body = F.slice(rows, F.lit(2), F.greatest(F.size(rows) - 2, F.lit(0)))
    numbers = (
        fronts.select("symbol_id", "fetched_at", _table_rows(F.col("html"), BOARD_TABLE_ID).alias("_rows"))
        .select("symbol_id", "fetched_at", F.transform(body, _first_cell_number).alias("_nums"))
    )
    heads = numbers.select("symbol_id", "fetched_at", board_head_of(F.col("_nums")).alias("h"))
    latest = heads.groupBy("symbol_id").agg(F.max(F.struct("fetched_at", "h.num_pinned", "h.num_posts")).alias("b"))
    return latest.select("symbol_id", F.col("b.num_pinned").alias("num_pinned"), F.col("b.num_posts").alias("num_posts"))


def tombstone_numbers(nums: Column, requested: Column) -> Column:
    """Numbers expected on a page requested at ``r`` but absent: ``min(page)..r`` plus ``r``."""
    present = F.filter(nums, lambda x: x.isNotNull())
    lo = F.array_min(present)
    expected = F.when(lo <= requested, F.sequence(lo, requested)).otherwise(F.array(requested))
    return F.when(
        requested.isNotNull() & (F.size(present) > 0),
        F.array_except(F.array_union(expected, F.array(requested)), present),
    ).otherwise(F.array().cast("array<bigint>"))


def page_tombstones(pages_df: DataFrame) -> DataFrame:
    """Tombstones of each requested board page (from :func:`board_pages`).

    Each absent number becomes a ``<del>`` row with no time.  Keeps
    ``fetched_at`` so a loader can order rows from several pages.
    """
    return pages_df.select(
        "symbol_id", "fetched_at", F.explode_outer(tombstone_numbers(F.col("nums"), F.col("requested"))).alias("post_number")
    ).where(F.col("post_number").isNotNull()).select(
        "symbol_id",
        "post_number",
        F.lit("<del>").alias("subject"),
        F.lit("<del>").alias("username"),
        F.lit(None).cast("timestamp_ntz").alias("post_time"),
        "fetched_at",
    )


def add_tombstones(pages: DataFrame) -> DataFrame:
    """One ``<del>`` row per post number missing from a requested page, each number once."""
    t = page_tombstones(board_pages(pages))
    return t.groupBy("symbol_id", "post_number").agg(F.min("fetched_at").alias("fetched_at")).select(
        "symbol_id",
        "post_number",
        F.lit("<del>").alias("subject"),
        F.lit("<del>").alias("username"),
        F.lit(None).cast("timestamp_ntz").alias("post_time"),
    )


def board_link(html: Column, link_id: str = BOARD_LINK_ID) -> Column:
    """The board code in a page's link to its own board (``href="/code/"``), or NULL without that link."""
    tag = _tag(html, "a", link_id)
    href = _attr(tag, "href")
    return F.when(tag != "", F.substring(href, 2, F.greatest(F.length(href) - 2, F.lit(0))))


def extract_board_link(pages: DataFrame, link_id: str = BOARD_LINK_ID) -> DataFrame:
    """The board's current code from its self-link, per symbol, from the latest page.

    Ties in fetch time keep the smallest code.  Pages without a symbol are left out.
    """
    links = pages.where((F.col("kind") == "board") & F.col("symbol_id").isNotNull()).select(
        "symbol_id", "fetched_at", board_link(F.col("html"), link_id).alias("board_code")
    )
    # Equal fetch times are settled first, so that one parse of each page is enough.
    per_fetch = links.groupBy("symbol_id", "fetched_at").agg(F.min("board_code").alias("board_code"))
    latest = per_fetch.where("board_code is not null").groupBy("symbol_id").agg(F.max(F.struct("fetched_at", "board_code")).alias("l"))
    return latest.select("symbol_id", F.col("l.board_code").alias("board_code"))


def failed_boards(pages: DataFrame) -> DataFrame:
    """Board fetches that brought a page without the post table: one row per board, request and day, with its text.

    The text is that of the day's latest such page; of pages fetched at the same time, the smallest text.
    """
    failed = pages.where((F.col("kind") == "board") & ~has_table(F.col("html"))).select(
        "symbol_id", "requested", F.to_date("fetched_at").alias("date"), "fetched_at", strip(html_text(F.col("html"))).alias("text")
    )
    key = ["symbol_id", "requested", "date"]
    per_fetch = failed.groupBy(*key, "fetched_at").agg(F.min("text").alias("text"))
    return per_fetch.groupBy(*key).agg(F.max(F.struct("fetched_at", "text")).alias("p")).select(*key, F.col("p.text").alias("text"))


def _element_body(html: Column, element_id: str) -> Column:
    """Inner HTML of a ``<div>`` that may contain nested ``<div>`` elements.

    Everything after the opening tag is split at ``</div>``; the element ends
    at the first closing tag where the nested opening tags seen so far are all
    closed.
    """
    rest = F.regexp_extract(html, rf'(?s)<div\b[^>]*\bid="{element_id}"[^>]*>(.*)$', 1)
    pieces = F.split(rest, "</div>", -1)
    opens = F.transform(pieces, lambda p: F.size(F.regexp_extract_all(p, F.lit(r"<div\b"), 0)))
    begun = F.struct(F.lit(0).alias("opened"), F.lit(0).alias("closed"), F.lit(-1).alias("end"))
    read = lambda a, x: F.struct(
        (a["opened"] + x).alias("opened"),
        (a["closed"] + 1).alias("closed"),
        F.when((a["end"] < 0) & (a["opened"] + x == a["closed"]), a["closed"]).otherwise(a["end"]).alias("end"),
    )
    end = F.aggregate(opens, begun, read)["end"]
    return F.when(end < 0, rest).otherwise(F.array_join(F.slice(pieces, F.lit(1), end + 1), "</div>"))


def _status_columns(html: Column) -> list[Column]:
    missing = _has_element(html, MISSING_POST_ID)
    deleted = _has_element(html, DELETED_POST_ID)
    return [
        F.when(missing | deleted, F.lit("Error")).otherwise(F.lit("Active")).alias("status"),
        F.when(missing, strip(_element_text(html, MISSING_POST_ID)))
        .when(deleted, strip(_element_text(html, DELETED_POST_ID)))
        .alias("error_message"),
    ]


def extract_messages(pages: DataFrame, with_status: bool = False) -> DataFrame:
    """Body text, post number, date and board code of every landed message page.

    ``body`` is the message element's text (tags removed, entities decoded,
    ends trimmed).  ``post_number`` is the post box's ``value`` as a whole
    number, 0 when the attribute is missing.  ``board_code`` is the board
    link's ``href`` with every ``/`` removed.  Absent elements give NULL.
    ``with_status=True`` adds the :func:`message_status` columns from the
    same pass over the page.
    """
    html = F.col("html")
    post_tag = _tag(html, "input", MESSAGE_POST_ID)
    board_tag = _tag(html, "a", MESSAGE_BOARD_ID)
    has_body = html.rlike(rf'<div\b[^>]*\bid="{MESSAGE_BODY_ID}"')
    extra = _status_columns(html) if with_status else []
    return pages.where(F.col("kind") == "message").select(
        F.col("requested").alias("message_id"),
        "fetched_at",
        F.when(has_body, strip(html_text(_element_body(html, MESSAGE_BODY_ID)))).alias("body"),
        F.when(post_tag == "", F.lit(None).cast("bigint"))
        .when(~post_tag.rlike(r'\bvalue="'), F.lit(0).cast("bigint"))
        .otherwise(parse_whole(_attr(post_tag, "value")))
        .alias("post_number"),
        F.when(
            _has_element(html, MESSAGE_DATE_ID),
            parse_timestamp(_element_text(html, MESSAGE_DATE_ID), (PAGE_TIME_FORMAT,)),
        ).alias("message_date"),
        F.when(board_tag != "", F.translate(_attr(board_tag, "href"), "/", "")).alias("board_code"),
        *extra,
    )


def message_status(pages: DataFrame) -> DataFrame:
    """``Error`` with the page's error text when a missing- or deleted-post marker is present.

    The missing-post marker is checked first; a page with neither is ``Active``.
    """
    return pages.where(F.col("kind") == "message").select(
        F.col("requested").alias("message_id"), "fetched_at", *_status_columns(F.col("html"))
    )


def extract_rankings(pages: DataFrame, kinds: tuple[str, ...] = ("most_read", "breakout"),
                     table_id: str = BOARD_TABLE_ID) -> DataFrame:
    """Board codes in page order from each day's latest most-read and breakout page.

    ``snapshot_date`` is the date of ``fetched_at``.  Rows after the header give
    rank 1, 2, ...; the code is the second cell's link less its first three and
    last characters (``../code/`` gives ``code``).
    """
    snaps = pages.where(F.col("kind").isin(*kinds)).select(
        "kind", F.to_date("fetched_at").alias("snapshot_date"), "fetched_at", "html"
    )
    latest = snaps.groupBy("kind", "snapshot_date").agg(F.max(F.struct("fetched_at", "html")).alias("p"))
    rows = _table_rows(F.col("p.html"), table_id)
    body = F.slice(rows, F.lit(2), F.greatest(F.size(rows) - 1, F.lit(0)))
    exploded = latest.select("kind", "snapshot_date", F.posexplode_outer(body).alias("pos", "row")).where(
        F.col("pos").isNotNull()
    )
    href = _attr(F.try_element_at(_cells(F.col("row")), F.lit(2)), "href")
    return exploded.select(
        "kind",
        "snapshot_date",
        (F.col("pos") + 1).cast("bigint").alias("rank"),
        F.substring(href, 4, F.greatest(F.length(href) - 4, F.lit(0))).alias("board_code"),
    )


def incomplete_messages(pages: DataFrame) -> DataFrame:
    """Message pages without a complete record, each with its first fault, to be fetched again."""
    html = F.col("html")
    post_tag, board_tag = _tag(html, "input", MESSAGE_POST_ID), _tag(html, "a", MESSAGE_BOARD_ID)
    date = parse_timestamp(_element_text(html, MESSAGE_DATE_ID), (PAGE_TIME_FORMAT,))
    reason = (
        F.when(_has_element(html, MISSING_POST_ID), "missing_post")
        .when(~html.rlike(rf'<div\b[^>]*\bid="{MESSAGE_BODY_ID}"'), "no_body")
        .when(~board_tag.rlike(r'\bhref="'), "no_board")
        .when(~post_tag.rlike(r'\bvalue="\s*[+-]?[0-9]+\s*"'), "bad_number")
        .when(~_has_element(html, MESSAGE_DATE_ID) | date.isNull(), "bad_date")
    )
    found = pages.where(F.col("kind") == "message").select(F.col("requested").alias("message_id"), "fetched_at", reason.alias("reason"))
    return found.where("reason is not null")
