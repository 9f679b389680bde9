"""Quality classifier from weak labels.

Simple labellers vote on each document: kept, rejected, or no vote.  Some look at the
shape of its words (symbols, lone marks, capitals, echoed words), others for words that
are typical of documents labelled as toxic.  None is reliable alone.  Expectation
maximisation estimates from the votes of all documents how far each labeller can be
trusted, and with that how likely each pattern of votes means a bad document.

These posteriors are the labels for a linear scorer over hashed features, one for
junk and one for abuse.  It also judges documents on which the labellers are silent
or split.  A document is rejected if either scorer gives it a half or more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.tables import id_and_text, smallest, table
from spikewatch.llm.words import ALNUM, chunks, mix, split_words

#: Labelled documents, chosen by hash, from which toxic words and the scorers' weights are learned.
SAMPLE = 5_000
#: Labelled toxic documents that must hold a word before it counts as typical, and its least share of toxic ones among all that hold it.
TYPICAL, SHARE = 3, 0.9
#: Lists into which typical words are dealt, each a labeller.
LISTS = 3
#: Features are hashed to so many bits.
BITS = 40
#: Shares of a document's words at which a shape labeller keeps and rejects it.
SHAPES = {"symbols": (0.01, 0.05), "lone": (0.02, 0.1), "capitals": (0.2, 0.5), "echoes": (0.05, 0.15), "bare": (0.1, 0.3)}

_BYTES = np.arange(256)
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~np.array([chr(b).isalnum() for b in range(256)])
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)


def _shapes(texts: pa.Array):
    """Words of each text with one bit per property: ends in two marks, is a lone mark, is in capitals, repeats the word before."""
    words = split_words(texts)
    size, end = words.end - words.start, words.end
    mark = _MARK[words.data]
    last, before = mark[end - 1], mark[np.maximum(end - 2, 0)]
    upper = np.concatenate([[0], np.cumsum(_UPPER[words.data])])
    echo = np.zeros(len(size), dtype=bool)
    echo[1:] = words.code[1:] == words.code[:-1]
    echo[words.first[:-1][words.counts > 0]] = False
    traits = np.stack([(size > 2) & last & before, (size == 1) & last, (upper[end] - upper[words.start]) * 2 > size, echo])
    return words, traits


def _in_parts(function, texts: pa.Array) -> list[tuple]:
    """Results of ``function`` for a few texts at a time, each with the number of texts before; keeps the memory of a large sample low."""
    return [(at, function(texts.slice(at, 200))) for at in range(0, len(texts) or 1, 200)]


def _joined(parts: list[tuple]) -> tuple:
    """Rows, hashes and values of several parts as one, with rows counted through."""
    return tuple(np.concatenate(x) for x in zip(*((found[0] + at, *found[1:]) for at, found in parts)))


def _share(words, trait: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(trait)])
    return (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(words.counts, 1)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of each distinct word of each text, sorted by row."""
    words = split_words(texts, ALNUM, lower=True)
    row = words.row
    order = np.lexsort((words.code, row))
    row, code = row[order], words.code[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[new], code[new]


def typical_terms(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Sorted codes of the words that stand almost only in toxic texts."""
    row, code = _joined(_in_parts(_terms, texts))
    every, number = np.unique(code, return_inverse=True)
    bad = np.bincount(number, weights=toxic[row], minlength=len(every))
    return every[(bad >= TYPICAL) & (bad >= SHARE * np.bincount(number, minlength=len(every)))]


def votes(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes on junk and on abuse, a row per text and a column per labeller: 1 rejects, -1 keeps, 0 is silent."""
    words, (symbols, lone, capitals, echoes) = _shapes(texts)
    shares = [_share(words, t) for t in (symbols, lone, capitals, echoes, symbols | lone | echoes)]
    junk = np.stack([np.where(s >= high, 1, np.where(s <= low, -1, 0)) for s, (low, high) in zip(shares, SHAPES.values())], axis=1)
    junk[words.counts == 0] = 0
    row, code = _terms(texts)
    abuse = np.zeros((len(texts), LISTS), dtype=np.int64)
    if len(terms):
        known = terms[np.minimum(np.searchsorted(terms, code), len(terms) - 1)] == code
        abuse = np.full((len(texts), LISTS), -1)
        abuse[row[known], (code[known] % np.uint64(LISTS)).astype(int)] = 1
        abuse[words.counts == 0] = 0
    return junk, abuse


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each pattern of votes means a bad document, by expectation maximisation.

    ``counts`` has the number of documents of each pattern.  Labellers are taken as independent given
    the truth; each has its own chance of each vote on good and on bad documents.
    """
    bad = np.where((patterns == 1).any(axis=1), 0.9, 0.05)
    for _ in range(rounds):
        log = []
        for weight in ((1 - bad) * counts, bad * counts):
            total = weight.sum()
            chance = np.stack([((patterns == v) * weight[:, None]).sum(axis=0) + 0.1 for v in (-1, 0, 1)]) / (total + 0.3)
            log.append(np.log(total + 0.5) + np.log(chance[patterns + 1, np.arange(patterns.shape[1])]).sum(axis=1))
        bad = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return bad


@dataclass
class Scorer:
    """Weights of hashed features; only the hashes that have a weight are held, in ascending order."""

    bias: float
    hashes: np.ndarray
    weights: np.ndarray

    def score(self, rows: int, row: np.ndarray, hashed: np.ndarray, value: np.ndarray) -> np.ndarray:
        raw = np.full(rows, self.bias)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
            known = self.hashes[at] == hashed
            raw += np.bincount(row[known], weights=self.weights[at[known]] * value[known], minlength=rows)[:rows]
        return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


def fit_scorer(rows: int, row: np.ndarray, hashed: np.ndarray, value: np.ndarray, target: np.ndarray, mostly: float = 0.0, rounds: int = 300) -> Scorer:
    """Logistic regression on soft labels, over hashes that occur in ``TYPICAL`` texts or more.

    With ``mostly``, only hashes with at least that share of bad documents have a weight, so that a long
    text doesn't gather a score from its ordinary words.
    """
    if not len(row):
        return Scorer(-5.0, np.zeros(0, hashed.dtype), np.zeros(0))
    hashes, number, often = np.unique(hashed, return_inverse=True, return_counts=True)
    telling = (often >= TYPICAL) & (np.bincount(number, weights=target[row]) >= mostly * often)
    used = telling[number]
    scorer = Scorer(-1.0, hashes[telling], np.zeros(int(telling.sum())))
    row, hashed, value, number = row[used], hashed[used], value[used], (np.cumsum(telling) - 1)[number[used]]
    square, bias_square = np.full(len(scorer.weights), 1e-8), 1e-8
    for _ in range(rounds):
        error = (scorer.score(rows, row, hashed, value) - target) / rows
        slope = np.bincount(number, weights=error[row] * value, minlength=len(square))
        square += slope**2
        bias_square += error.sum() ** 2
        scorer.weights = scorer.weights - 0.5 / np.sqrt(square) * slope
        scorer.bias -= 0.5 / np.sqrt(bias_square) * error.sum()
    return scorer


def features(texts: pa.Array) -> tuple[tuple, tuple]:
    """Row, hash and value of the shape features (share of words, times ten) and of the word features (one each)."""
    words, traits = _shapes(texts)
    shape = (traits * (1 << np.arange(len(traits)))[:, None]).sum(axis=0)
    shapes = 1 << len(traits)
    pair, number = np.unique(words.row * shapes + shape, return_counts=True)
    row = pair // shapes
    hashed = lambda codes: mix(codes.astype(np.uint64)) >> np.uint64(64 - BITS)
    spread = (row, hashed(pair % shapes + 1), 10.0 * number / words.counts[row])
    row, code = _terms(texts)
    return spread, (row, hashed(code), np.ones(len(row)))


@dataclass
class Classifier:
    junk: Scorer
    abuse: Scorer


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Learn from all votes on ``docs`` and from the texts of at most ``sample`` rows of ``labels`` (``doc_id``, ``toxic``)."""
    docs = id_and_text(docs)
    by = F.xxhash64("doc_id", F.lit("sample"))
    chosen = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").where("toxic is not null and doc_id is not null")
    chosen = smallest(chosen.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), by, sample, chosen.count())
    rows = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").orderBy("doc_id").limit(sample).toArrow()
    texts = pa.concat_arrays(rows.column("text").chunks) if rows.num_rows else pa.array([], pa.string())
    toxic = rows.column("toxic").to_numpy().astype(float) if rows.num_rows else np.zeros(0)
    terms = typical_terms(texts, toxic)

    def voted(batches):
        for part in chunks(batches, "text"):
            found = votes(part.column("text"), terms)
            yield pa.RecordBatch.from_arrays([pa.array(list(v), pa.list_(pa.int32())) for v in found], ["junk", "abuse"])

    patterns = docs.select("text").mapInArrow(voted, "junk array<int>, abuse array<int>").groupBy("junk", "abuse").count().collect()
    scorers = []
    for kind, (name, mostly) in enumerate((("junk", 0.0), ("abuse", 0.5))):
        own = np.concatenate([v[kind] for _, v in _in_parts(lambda t: votes(t, terms), texts)])
        found = _joined([(at, f[kind]) for at, f in _in_parts(features, texts)])
        seen = np.array([r[name] for r in patterns], dtype=np.int64).reshape(len(patterns), own.shape[1])
        bad = posteriors(np.concatenate([seen, own]), np.concatenate([[r["count"] for r in patterns], np.zeros(len(own))]))
        scorers.append(fit_scorer(len(texts), *found, bad[len(seen) :], mostly))
    return Classifier(*scorers)


def classify(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id``, probabilities ``junk`` and ``abuse``, and ``kept`` for every document.

    A null text, an empty one and one of white space only have nothing against them and are kept.
    """

    def run(batches):
        for part in chunks(batches, "text"):
            found = features(part.column("text"))
            junk, abuse = (s.score(part.num_rows, *f) for s, f in zip((model.junk, model.abuse), found))
            some = np.zeros(part.num_rows, dtype=bool)
            some[found[0][0]] = True
            junk, abuse = np.where(some, junk, 0), np.where(some, abuse, 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(junk), pa.array(abuse), pa.array((junk < 0.5) & (abuse < 0.5))], ["doc_id", "junk", "abuse", "kept"]
            )

    return id_and_text(docs).mapInArrow(run, "doc_id long, junk double, abuse double, kept boolean")


def document_quality(spark, data_dir: str) -> DataFrame:
    """How likely every document is junk or abusive, and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    return classify(docs, fit(docs, table(spark, data_dir, "labels")))
