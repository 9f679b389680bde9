"""Byte-level BPE encoding and decoding of whole text columns.

A text is cut into runs that the vocabulary's own split pattern never joins:
a word with the blank before it, or white space.  Each distinct run is encoded
once per Python worker by the tokenizers library and looked up afterwards, so
the costly merging follows the number of distinct words, not of all words.

Decoding goes back from ids to bytes through the byte-to-character table of
the vocabulary.  One character outside ASCII may be spread over several ids;
bytes are therefore joined first and read as UTF-8 last.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spikewatch.llm.tables import id_and_text, table

#: Characters with the Unicode property White_Space, as the split pattern's ``\\s`` takes them.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Distinct runs that a worker remembers; beyond it, it starts afresh.
MEMORY = 300_000
#: Longer runs are encoded each time and not remembered.
LONGEST = 64


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, for the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """A byte-level BPE vocabulary (a ``tokenizers`` JSON file) with a memory of encoded runs."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        table = byte_characters()
        size = self.tokenizer.get_vocab_size()
        self.bytes = [
            bytes(table[c] for c in token) if all(c in table for c in token) else token.encode()
            for token in map(self.tokenizer.id_to_token, range(size))
        ]
        self.decimal = [b"%d" % i for i in range(size)]
        self.known: dict[str, tuple[tuple[int, ...], bytes, bytes]] = {}

    def _encoded(self, run: str) -> tuple[tuple[int, ...], bytes, bytes]:
        ids = tuple(self.tokenizer.encode(run, add_special_tokens=False).ids)
        return ids, b" ".join([self.decimal[i] for i in ids]), self.decode(ids)

    def runs(self, text: str) -> list[tuple[tuple[int, ...], bytes, bytes]]:
        """For each run of the text: its ids, the ids in decimal, and the bytes they decode to."""
        runs = RUNS.findall(text)
        known = self.known
        if len(known) > MEMORY:
            known.clear()
        for run in set(runs).difference(known):
            known[run] = self._encoded(run)
        out = [known[run] for run in runs]
        for run in {r for r in runs if len(r) > LONGEST}:
            del known[run]
        return out

    def encode(self, text: str) -> list[int]:
        return [i for ids, _, _ in self.runs(text) for i in ids]

    def spans(self, text: str) -> tuple[list[int], list[int], list[int]]:
        """Ids with the first character and the character after each; ids that share a character all span it."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        return encoding.ids, [a for a, _ in encoding.offsets], [b for _, b in encoding.offsets]

    def decode(self, ids) -> bytes:
        return b"".join([self.bytes[i] for i in ids])


_LOADED: dict[str, ByteBpe] = {}


def vocabulary(path: str) -> ByteBpe:
    """The vocabulary at ``path``, loaded once per Python process."""
    if path not in _LOADED:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _LOADED[path] = ByteBpe(path)
    return _LOADED[path]


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (v.as_py() or "" for v in batch.column("text"))


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, its ``ids``, and the characters ``starts`` to ``ends`` (exclusive) of each id.

    Null and empty texts have no ids.  Strings of special tokens are ordinary text.
    """
    path = path or default_path()

    def run(batches):
        bpe = vocabulary(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                ids, starts, ends = zip(*map(bpe.spans, _texts(part)))
                lists = [pa.array(x, pa.list_(pa.int32())) for x in (ids, starts, ends)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], ["doc_id", "ids", "starts", "ends"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """One row per row of ``doc_id`` and ``ids``: the decoded ``text``; null ids give an empty text.

    Bytes that are no UTF-8, as when a list of ids was cut inside a character, become U+FFFD.
    """
    path = path or default_path()

    def run(batches):
        bpe = vocabulary(path)
        for batch in batches:
            texts = [bpe.decode(v.as_py() or ()).decode("utf-8", "replace") for v in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every document, and return digests of both results.

    ``ids_sha256`` is over the decimal ids joined by one blank, ``decoded_sha256`` over the decoded
    bytes; equal texts give equal digests on any machine, so a run can be compared with another without
    keeping the ids.  Null counts as empty.
    """
    path = path or default_path()

    def run(batches):
        bpe = vocabulary(path)
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for text in _texts(batch):
                runs = bpe.runs(text)
                counts.append(sum([len(r[0]) for r in runs]))
                ids_sha.append(hashlib.sha256(b" ".join([r[1] for r in runs])).hexdigest())
                decoded_sha.append(hashlib.sha256(b"".join([r[2] for r in runs])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        # The Python worker lives on and serves other stages, which need the memory.
        bpe.known.clear()

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every document."""
    return round_trip(table(spark, data_dir, "documents"))
