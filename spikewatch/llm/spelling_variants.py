"""Spelling variants: words that differ by one letter, each with the commoner form it is probably meant to be.

The vocabulary is a trie, stored as a table of edges.  A frontier of states (word, position, node,
edits) walks down it by joins with that table, one level per round.  At its own path, a word may
take an edge that it doesn't spell: one letter replaced or one put in.  After that, only the
edge with the next letter will do, and a state whose edge leads to a single word ends there.
An edge goes down to where words part again, so the rounds don't grow with the length of words.

An edit near the start of a word would meet the crowded top of the trie.  So there are two tries, of
the words and of the words spelled backwards, and edits are made in the second half only:
every pair of neighbours differs in the second half of one of the two spellings.  Removing a letter is
putting one into the other word, so each pair is found from its shorter word.

All joins are merge joins.  These tables are a few bytes a row on disk and many times that in memory, so Spark
would take them for small and gather them on the driver to broadcast them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.tables import id_and_text, saved

#: Letters of words: A to Z in both cases, and U+00C0 to U+00FF.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]"
#: Shortest word, fewest occurrences, and how many times commoner a word's form must be.
LENGTH, OCCURRENCES, COMMONER = 6, 5, 5


def word_occurrences(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``word`` for every run of ``length`` letters or more; only A-Z is lowered.  Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{length},}}"), F.lit(0))
    # An outer generator, as Spark would cut the text a second time to filter the input of a plain one.
    found = id_and_text(docs).select("doc_id", F.explode_outer(runs).alias("word")).where("word is not null")
    return found.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _letter(word: str, before: Column) -> Column:
    """The letter of a word that has ``before`` letters before it; empty behind its end."""
    return F.substring(word, before + 1, F.lit(1))


def _bit(letter: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.ascii(letter), F.lit(64)))


def _places(words: DataFrame, first: Column) -> DataFrame:
    """Both spellings of each word with every node on their way from ``first`` letters on."""
    both = words.select("word", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"))
    spelled = both.select("back", F.when(F.col("back") == 1, F.reverse("word")).otherwise(F.col("word")).alias("word"))
    placed = spelled.select("*", F.explode(F.sequence(F.floor(first).cast("int"), F.char_length("word"))).alias("depth"))
    return placed.withColumn("node", _node(F.col("word"), F.col("depth")))


def _node(word: Column, depth: Column) -> Column:
    return F.xxhash64("back", F.substring(word, F.lit(1), depth))


def trie_edges(words: DataFrame) -> DataFrame:
    """The lower halves of both tries: ``node``, ``letter``, and the ``path`` from the root to where the words below part.

    If there is a single word below, the edge is ``whole`` and its path is that word.  ``next`` has a bit for
    each letter that may follow.  The end of a word is an edge with an empty letter, so every word has an edge of
    its own.  Nodes are hashes of the letters above them; should two be equal, the paths still tell their words apart.
    """
    depth = F.col("depth")
    steps = _places(words, (F.char_length("word") - 1) / 2).select(
        "node", "word", _letter("word", depth).alias("letter"), _bit(_letter("word", depth + 1)).alias("next")
    )
    # What the first and the last word in order have in common, all words between them have.
    edges = steps.groupBy("node", "letter").agg(F.min("word").alias("first"), F.max("word").alias("last"), F.bit_or("next").alias("next"))
    same = F.zip_with(F.split("first", ""), F.split("last", ""), lambda x, y: x.eqNullSafe(y))
    common = F.substring(F.col("first"), F.lit(1), F.array_position(same, False).cast("int") - 1)
    whole = F.col("first") == F.col("last")
    return edges.select("node", "letter", F.when(whole, F.col("first")).otherwise(common).alias("path"), whole.alias("whole"), "next")


def _led(states: DataFrame) -> DataFrame:
    """States that took an edge at ``depth`` and may still end at the word they look for."""
    next_letter = _bit(_letter("sought", F.col("depth") + 1))
    onward = F.col("sought").startswith(F.col("path")) & (F.col("next").bitwiseAND(next_letter) != 0)
    return states.where(F.when(F.col("whole"), F.col("path") == F.col("sought")).otherwise(onward)).select("back", "word", "sought", "path", "whole")


def neighbours(words: DataFrame) -> DataFrame:
    """Every pair (``a``, ``b``) of distinct words in ``words`` (column ``word``) that one replaced or one added letter tells apart, once."""
    edges = saved(trie_edges(words), "trie-edges").hint("merge")
    depth, own = F.col("depth"), F.col("own")
    start = _places(words, F.char_length("word") / 2).withColumn("own", _letter("word", F.col("depth")))
    # First the one edit: leave the word's own path by another letter, in its place or before it.
    left = start.join(edges, "node").where("letter <> '' and letter <> own")
    head = F.concat(F.substring("word", F.lit(1), depth), "letter")
    rest = lambda skipped: F.substring(F.col("word"), depth + 1 + skipped, F.char_length("word"))
    put_in = F.concat(head, rest(0))
    replaced = F.when((own != "") & (F.col("letter") > own), F.concat(head, rest(1)))
    edited = left.select("back", "word", "path", "whole", "next", "depth", F.explode(F.array(put_in, replaced)).alias("sought"))
    frontier, found = saved(_led(edited.where("sought is not null")), "frontier"), []
    while True:
        found.append(frontier.where("whole").select("back", "word", "sought"))
        inner = frontier.where("not whole")
        if inner.isEmpty():
            break
        # Then on by the letters sought, one level of the trie a round.
        inner = inner.select("back", "word", "sought", F.char_length("path").alias("depth"), F.xxhash64("back", "path").alias("node"))
        frontier = saved(_led(inner.withColumn("letter", _letter("sought", depth)).join(edges, ["node", "letter"])), "frontier")
    forward = lambda word: F.when(F.col("back") == 1, F.reverse(word)).otherwise(F.col(word))
    return reduce(DataFrame.unionAll, found).select(forward("word").alias("a"), forward("sought").alias("b")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where each word's chain of forms ends; each round doubles the steps taken."""
    now = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(now.join(onward.hint("merge"), "root", "left"), "roots")
        if moved.where("further is not null").isEmpty():
            return now
        now = moved.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, length: int = LENGTH, least: int = OCCURRENCES, commoner: int = COMMONER) -> DataFrame:
    """One row per word of ``occurrences`` (column ``word``, a row each time it occurs) with its probable form.

    Words count from ``length`` letters and ``least`` occurrences on.  Two are near if one letter put in, left out
    or replaced tells them apart.  ``form`` is the near word that occurs most (of equal ones the first in code-point
    order), if it occurs ``commoner`` times as often, and ``form_n`` how often; both are null otherwise.  ``root`` is where
    the forms lead in the end, the word itself if it has none.  ``n`` counts the word, ``n_near`` its near words.
    Null words don't count; an empty table gives no rows.
    """
    counted = occurrences.groupBy("word").agg(F.count("*").alias("n")).where((F.char_length("word") >= length) & (F.col("n") >= least))
    words = saved(counted, "vocabulary")
    pairs = saved(neighbours(words.select("word")), "neighbours")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionAll(pairs.select("b", "a"))
    commonest = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), commonest.alias("best")
    )
    is_form = -F.col("best.less") >= commoner * F.col("n")
    judged = saved(
        words.join(near.hint("merge"), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    return judged.join(_roots(judged.where("form is not null")).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
