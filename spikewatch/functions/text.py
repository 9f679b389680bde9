"""Text and parsing expressions used by the page and file loaders.

All of these are native Spark column expressions, so they run inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a board-page cell, and characters
# deleted anywhere in it afterwards.
END_CHARS = "-#\r\n"
DELETED_CHARS = "\r\n\t\\"

# Date-time pattern of board and message pages, e.g. "5/14/2019 9:19:16 PM".
PAGE_TIME_FORMAT = "M/d/yyyy h:mm:ss a"

# Named HTML entities decoded by html_text: the standard ones, then those that
# are written otherwise here.  Numeric entities are decoded by rule.
NAMED_ENTITIES = {name: chr(code) for name, code in name2codepoint.items()} | {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "nbsp": " ",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, keep_tabs: bool = False, lower: bool = False) -> Column:
    """Strip ``-``, ``#``, CR and LF from both ends, then delete CR, LF, tab and backslash.

    Spaces and case stay.  ``keep_tabs=True`` deletes only CR and LF and
    ``lower=True`` lower-cases the result; together they give the variant
    used for ranking cells.
    """
    trimmed = F.btrim(_col(c), F.lit(END_CHARS))
    out = F.translate(trimmed, "\r\n" if keep_tabs else DELETED_CHARS, "")
    return F.lower(out) if lower else out


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, as Python's ``str.strip()``."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def parse_post_number(c: Column | str) -> Column:
    """Read a post-number cell such as ``"#1 234 new"`` as 1234.

    The ends are stripped as in :func:`clean_text`, spaces, CR and LF are
    deleted, and the leading run of digits is read; anything else gives NULL.
    """
    compact = F.translate(F.btrim(_col(c), F.lit(END_CHARS)), " \r\n", "")
    digits = F.regexp_extract(compact, r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_timestamp(c: Column | str, formats: Sequence[str] = (PAGE_TIME_FORMAT,)) -> Column:
    """Parse a date-time written in any of ``formats``; unreadable text gives NULL.

    The text is read as UTC and counted from the epoch without a zone, so the
    session's time zone has no part in the result.
    """
    text = F.concat(strip(c), F.lit(" +0000"))
    parsed = [F.try_to_timestamp(text, F.lit(f"{f} Z")) for f in formats]
    seconds = F.unix_seconds(parsed[0] if len(parsed) == 1 else F.coalesce(*parsed))
    zero = F.lit(0)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds.cast("decimal(18,6)"))


def parse_date(c: Column | str, formats: Sequence[str] = ("yyyy-MM-dd", "M/d/yyyy")) -> Column:
    """Parse a calendar date written in any of ``formats``; NULL when none fits."""
    return F.to_date(parse_timestamp(c, formats))


def parse_double(c: Column | str) -> Column:
    """A decimal number, or NULL for empty, ``null``, unreadable or NaN text."""
    value = F.trim(_col(c)).try_cast("double")
    return F.when(~F.isnan(value), value)


def parse_whole(c: Column | str) -> Column:
    """A whole number, also when written like ``"1200.0"``; anything else gives NULL."""
    text = F.trim(_col(c))
    as_long = text.try_cast("bigint")
    as_double = parse_double(text)
    integral = as_double.isNotNull() & (as_double == F.floor(as_double)) & (F.abs(as_double) < 9.2e18)
    return F.coalesce(as_long, F.when(integral, as_double.cast("bigint")))


def board_code_parts(c: Column | str) -> Column:
    """Split ``Acme-Mining-Inc-ACME-123`` into name, ticker and board id.

    Returns ``struct<name, symbol, board_id>``.  ``name`` is every part but the
    last two joined by spaces, ``symbol`` the second-last part in lower case and
    ``board_id`` the last part when it is all digits.  A code with fewer than
    three parts, or an empty part among the last two, gives all NULLs.
    """
    code = _col(c)
    parts = F.split(code, "-", -1)
    n = F.size(parts)
    ok = (n >= 3) & (F.element_at(parts, -1) != "") & (F.element_at(parts, -2) != "")
    last = F.element_at(parts, -1)
    name = F.array_join(F.slice(parts, F.lit(1), F.greatest(n - 2, F.lit(0))), " ")
    board_id = F.when(last.rlike(r"^[0-9]{1,18}$"), last.try_cast("bigint"))
    return F.struct(
        F.when(ok, name).alias("name"),
        F.when(ok, F.lower(F.element_at(parts, -2))).alias("symbol"),
        F.when(ok, board_id).alias("board_id"),
    )


def ticker_of_code(c: Column | str) -> Column:
    """The lower-case ticker of a board code: its second-last dash-separated part, or NULL without a dash."""
    return F.lower(F.try_element_at(F.split(_col(c), "-", -1), F.lit(-2)))


def decode_entities(c: Column | str) -> Column:
    """Decode numeric (``&#8217;``, ``&#x1F680;``) and standard named HTML entities.

    Unknown names and numbers that stand for no character stay as they are.
    """
    names = F.create_map(*[x for k, v in NAMED_ENTITIES.items() for x in (F.lit(k), F.lit(v))])
    tokens = F.regexp_extract_all(
        _col(c), F.lit(r"(&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[A-Za-z][A-Za-z0-9]{0,30};|[^&]+|&)"), 1
    )

    def decode(t: Column) -> Column:
        inner = F.substring(t, 3, F.length(t) - 3)
        hex_digits = F.when(inner.startswith("x") | inner.startswith("X"), F.substring(inner, 2, 10)).otherwise(
            F.hex(inner.try_cast("bigint"))
        )
        code = F.conv(hex_digits, 16, 10).try_cast("bigint")
        valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        readable = F.when(valid, F.lpad(hex_digits, 8, "0")).otherwise("00000020")
        numeric = F.when(valid, F.decode(F.unhex(readable), "UTF-32"))
        named = F.element_at(names, F.substring(t, 2, F.length(t) - 2))
        return (
            F.when(t.startswith("&#") & t.endswith(";"), F.coalesce(numeric, t))
            .when(t.startswith("&") & t.endswith(";"), F.coalesce(named, t))
            .otherwise(t)
        )

    text = _col(c)
    return F.when(text.contains("&"), F.array_join(F.transform(tokens, decode), "")).otherwise(text)


def html_text(c: Column | str) -> Column:
    """Text of an HTML fragment: tags removed, then entities decoded."""
    return decode_entities(F.regexp_replace(_col(c), r"<[^>]*>", ""))
