"""SentencePiece encoding and decoding for vocabularies of the merge type (BPE).

A text is normalised, then starts as single characters.  An agenda holds every adjacent
pair of symbols that together are a piece, the best score first and of equal scores the
leftmost; each merge takes the head of the agenda and adds the new neighbours' pairs, until
no pair is left.  Characters without a piece become byte pieces.

No piece joins a character with a blank after it, so a text falls into runs that never merge
with each other: blanks and the word behind them.  Each distinct run is encoded once per
task and looked up afterwards.  The new runs of a batch also go through the sentencepiece
library, all at once, and a difference ends the job: ids can't silently depart from
what the library gives.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
import re
import struct
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from spikewatch.llm.tables import id_and_text, table
from spikewatch.llm.words import chunks

#: Stands for a blank in pieces.
BLANK = "▁"
RUNS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
#: Longest run that is merged together with others; a longer one has a heap of its own.
SHORT = 24
#: Runs merged together, few enough for a processor's cache.
TOGETHER = 4096
#: Rank of a pair that is no piece.
NONE = np.iinfo(np.int32).max
#: Symbols that are in no pair: characters outside the vocabulary, the edge of a run, and what has merged with its left neighbour.
UNKNOWN, EDGE, GONE = -1, -2, -3
#: Characters of distinct runs that a worker remembers; beyond it, it starts afresh.
MEMORY = 4_000_000
#: Bytes of text whose new runs are merged together; few at a time would cost more for each.
TEXT_BYTES = 2 << 20


class PieceBpe:
    """A SentencePiece vocabulary of the merge type, with a memory of encoded runs."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        numbers = range(self.library.get_piece_size())
        names = [self.library.id_to_piece(i) for i in numbers]
        coded = [i for i in numbers if self.library.is_byte(i)]
        plain = [i for i in numbers if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        if len(coded) < 256 or any(re.search(f"[^{BLANK}]{BLANK}", names[i]) for i in plain) or any(map(self.library.is_unused, numbers)):
            raise ValueError(f"{path}: needs all byte pieces, no unused pieces, and blanks only at the start of a piece")
        self.byte_ids = sorted(coded, key=lambda i: int(names[i].strip("<>"), 16))
        self.ids = {names[i]: i for i in plain}
        self.bytes = [b""] * len(names)
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])
        for name, i in self.ids.items():
            self.bytes[i] = name.replace(BLANK, " ").encode()
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self._number_pairs()
        self.known: dict[str, tuple[int, bytes, bytes]] = {}
        self.held = 0

    def _number_pairs(self) -> None:
        """Every pair of symbols that together are a piece, with the rank of its score; symbols are pieces and their characters."""
        self.symbols = list(self.ids) + sorted(set("".join(self.ids)).difference(self.ids))
        number = {s: k for k, s in enumerate(self.symbols)}
        scores = np.array([-self.library.get_score(i) for i in self.ids.values()])
        rank = np.unique(scores, return_inverse=True)[1]
        pairs = sorted(
            (number[s[:k]] * len(number) + number[s[k:]], int(rank[n]), n)
            for s, n in number.items() for k in range(1, len(s)) if s[:k] in number and s[k:] in number
        )
        self.pairs, ranks, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        self.ranks = np.append(ranks, NONE).astype(np.int32)
        self.symbol_ids = np.array([*(self.ids.get(s, -1) for s in self.symbols), -1])
        self.characters = np.full(sys.maxunicode + 1, UNKNOWN, dtype=np.int32)
        for s, k in number.items():
            if len(s) == 1:
                self.characters[ord(s)] = k
        self.score_ranks = dict(zip(self.ids, rank.tolist()))

    def merge_long(self, run: str) -> list[int]:
        """The ids of one run of any length, by a heap of its pairs."""
        symbols: list[str | None] = list(run)
        before, after = list(range(-1, len(run) - 1)), [*range(1, len(run)), -1]
        ranks, agenda = self.score_ranks, []

        def add(left: int, right: int) -> None:
            if left >= 0 and right >= 0:
                pair = symbols[left] + symbols[right]
                if pair in ranks:
                    heapq.heappush(agenda, (ranks[pair], left, right, pair))

        for left in range(len(run) - 1):
            add(left, left + 1)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            # One of the two may have merged with another symbol since.
            if symbols[left] is None or after[left] != right or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, None
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            add(before[left], left)
            add(left, after[left])
        ids = [[self.ids[s]] if s in self.ids else [self.byte_ids[b] for b in s.encode()] for s in symbols if s is not None]
        return list(itertools.chain.from_iterable(ids))

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair of symbols in ``pairs``, or the number of pairs if it is none; negative symbols are in no pair."""
        key = left * len(self.symbols) + right
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[np.minimum(at, len(self.pairs) - 1)] == key) & (left >= 0) & (right >= 0), at, len(self.pairs))

    def merge_short(self, runs: list[str]) -> list[list[int]]:
        """The ids of many short runs of equal length; one step merges the best pair of each.

        Each run is a row of symbols with an edge behind it that merges with nothing, so a neighbour always exists.
        """
        width = len(runs[0]) + 1
        symbols = np.full((len(runs), width), EDGE, dtype=np.int64)
        symbols[:, :-1] = self.characters[np.frombuffer("".join(runs).encode("utf-32-le"), "<u4")].reshape(len(runs), -1)
        symbols = symbols.reshape(-1)
        after, before = np.roll(np.arange(len(symbols)), -1), np.arange(len(symbols)) - 1
        pair = self._pair(symbols, symbols[after])
        agenda = self.ranks[pair].reshape(-1, width)
        ranks, rows = agenda.reshape(-1), np.arange(len(runs))
        while len(rows):
            at = rows * width + agenda[rows].argmin(axis=1)
            some = ranks[at] < NONE
            rows, at = rows[some], at[some]
            gone = after[at]
            right, left = after[gone], before[at]
            symbols[at], symbols[gone], ranks[gone] = self.merged[pair[at]], GONE, NONE
            after[at], before[right] = right, at
            for first, second in ((left, at), (at, right)):
                pair[first] = self._pair(symbols[first], symbols[second])
                ranks[first] = self.ranks[pair[first]]
        ids = self.symbol_ids[np.maximum(symbols, UNKNOWN)]
        held = symbols > EDGE
        ends = np.cumsum(held.reshape(-1, width).sum(axis=1)).tolist()
        flat = ids[held].tolist()
        out = [flat[a:b] for a, b in zip([0, *ends], ends)]
        # A symbol without an id has merged with nothing, so it still stands at the place of its character.
        for row, place in zip(*(x.tolist() for x in np.nonzero((held & (ids < 0)).reshape(-1, width)))):
            at = out[row].index(-1)
            out[row][at : at + 1] = [self.byte_ids[b] for b in runs[row][place].encode()]
        return out

    def learn(self, runs: Iterable[str]) -> None:
        """Encode distinct runs, and compare them with what the library gives for all of them together."""
        runs = sorted(runs, key=len)
        found: list[list[int]] = []
        for length, alike in itertools.groupby(runs, len):
            while some := list(itertools.islice(alike, TOGETHER)):
                found.extend(self.merge_short(some) if length <= SHORT else map(self.merge_long, some))
        # The library puts a blank before each text but the empty one, as every run has one already.
        expected = self.library.encode([r[1:] for r in runs], num_threads=1)
        if runs and runs[0] == BLANK:
            expected[0] = [self.ids[BLANK]]
        if found != expected:
            run, ids, same = next(x for x in zip(runs, found, expected) if x[1] != x[2])
            raise ValueError(f"the run {run!r} has the ids {ids}, but the sentencepiece library gives {same}")
        self.held += sum(map(len, runs))
        piece = self.bytes
        for run, ids in zip(runs, found):
            self.known[run] = len(ids), struct.pack(f"<{len(ids)}I", *ids), b"".join([piece[i] for i in ids])

    def runs(self, texts: list[str]) -> Iterator[list[tuple[int, bytes, bytes]]]:
        """For each text, its runs: number of ids, the ids as little-endian 32-bit numbers, and the decoded bytes."""
        if self.held > MEMORY:
            self.forget()
        cut = [RUNS.findall(self.library.normalize(text)) for text in texts]
        self.learn(set().union(*cut).difference(self.known))
        known = self.known
        for runs in cut:
            yield [known[run] for run in runs]

    def forget(self) -> None:
        self.known.clear()
        self.held = 0

    def encode(self, text: str) -> list[int]:
        """Ids of a text, with the ids of its begin and end."""
        (runs,) = self.runs([text])
        return [self.begin, *np.frombuffer(b"".join([r[1] for r in runs]), "<u4").tolist(), self.end]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids: without the blank that encoding puts first; bytes that are no UTF-8 become U+FFFD."""
        return b"".join([self.bytes[i] for i in ids]).removeprefix(b" ").decode("utf-8", "replace")


_LOADED: dict[str, PieceBpe] = {}


def vocabulary(path: str) -> PieceBpe:
    """The vocabulary at ``path``, loaded once per Python process."""
    if path not in _LOADED:
        _LOADED[path] = PieceBpe(path)
    return _LOADED[path]


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts(column: pa.Array) -> list[str]:
    return [v or "" for v in column.to_pylist()]


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and its ``ids``, with begin and end; null and empty texts have only these two."""
    path = path or default_path()

    def run(batches):
        pieces = vocabulary(path)
        for part in chunks(batches, "text", TEXT_BYTES):
            ids = [pieces.encode(text) for text in _texts(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
        pieces.forget()

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """One row per row of ``doc_id`` and ``ids``: the decoded ``text``; null ids give an empty text."""
    path = path or default_path()

    def run(batches):
        pieces = vocabulary(path)
        for batch in batches:
            texts = [pieces.decode(v.as_py() or ()) for v in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every document, and return the number of ids and digests of both results.

    ``ids_sha256`` is over all ids, begin and end included, as little-endian 32-bit numbers;
    ``decoded_sha256`` over the decoded text in UTF-8.  Null counts as empty; rows that repeat a
    ``doc_id`` give a row each, and other columns are not looked at.
    """
    path = path or default_path()

    def run(batches):
        pieces = vocabulary(path)
        begin, end = (np.array([i], "<u4").tobytes() for i in (pieces.begin, pieces.end))
        for part in chunks(batches, "text", TEXT_BYTES):
            counts, ids_sha, decoded_sha = [], [], []
            for runs in pieces.runs(_texts(part.column("text"))):
                counts.append(2 + sum([r[0] for r in runs]))
                ids_sha.append(hashlib.sha256(b"".join([begin, *[r[1] for r in runs], end])).hexdigest())
                decoded_sha.append(hashlib.sha256(b"".join([r[2] for r in runs])[1:]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        # The Python worker lives on and serves other stages, which need the memory.
        pieces.forget()

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark, data_dir: str) -> DataFrame:
    """Token count and digests of the SentencePiece ids and of the decoded text, for every document."""
    return round_trip(table(spark, data_dir, "documents"))
