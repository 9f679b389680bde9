"""Missing numbers as ranges, deleted posts over block borders, and faulty rows, on small made-up tables."""

import datetime as dt
import random

import pytest

from spikewatch.operators import audit
from spikewatch.schemas import SYMBOLS


def ranges(top, stored):
    out, first = [], None
    for n in range(1, top + 2):
        if n <= top and n not in stored:
            first = first or n
        elif first:
            out.append((first, n - 1))
            first = None
    return out


def test_faulty_rows_name_every_rule_they_break(spark):
    rows = [(1, "a" * 11, None, "c", 1, "active", None, None), (2, "a" * 11, "n" * 255, "c" * 256, 1, "x", None, None), (3, "ok", None, "c", 1, "x", None, None)]
    symbols = spark.createDataFrame(rows, SYMBOLS)
    found = {r["symbol_id"]: {tuple(b) for b in r["broken"]} for r in audit.faulty_rows("symbols", symbols, symbols).collect()}
    both = {("symbol", "too_long"), ("symbol", "repeated")}
    assert found == {1: both, 2: both | {("board_code", "too_long")}}
