"""Language identification by a small convolutional network over bytes.

A text is cut into windows of ``LENGTH`` bytes.  Filters of two, three and four
bytes slide over each window; the strongest response of each filter feeds a
softmax over the languages, and a text's probabilities are the mean over its
windows, weighted by their bytes.  Bytes enter one-hot, so a filter is a table
with one row per byte value and place, and a convolution is a few lookups.

The network is trained in NumPy on a bounded sample of labelled texts and is a
few hundred kilobytes; it then runs over every window of every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm.tables import smallest, table
from spikewatch.llm.words import LOWER, chunks, text_buffer

#: Bytes of a window.
LENGTH = 256
#: Filters of each width.
FILTERS = {2: 8, 3: 12, 4: 12}
WIDEST = max(FILTERS)
#: Labelled texts, chosen by hash, of which one window each is learned from.
SAMPLE = 12_000
#: Rows of a language that are learned from, or all it has, if its share of the sample would be smaller.
LEAST = 50
EPOCHS = 10
LETTER = regex.compile(r"\p{L}")


@dataclass
class Network:
    """``tables[place, byte, filter]``, and the softmax layer over the filters' strongest responses."""

    languages: list[str]
    tables: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of each window."""
        places = windows.shape[1] - WIDEST + 1
        out = self.tables[0][windows[:, :places]]
        for k in range(1, WIDEST):
            out += self.tables[k][windows[:, k : k + places]]
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        strongest = np.maximum(self.responses(windows).max(axis=1), 0)
        return softmax(strongest @ self.weights + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def cut(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts, padded with zeros, with the text and the number of bytes of each."""
    sizes = np.diff(bounds)
    each = -(-sizes // LENGTH)
    row = np.repeat(np.arange(len(sizes)), each)
    number = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    start = bounds[row] + number * LENGTH
    held = np.minimum(bounds[row + 1] - start, LENGTH)
    at = np.minimum(start[:, None] + np.arange(LENGTH), max(len(data) - 1, 0))
    return np.where(np.arange(LENGTH) < held[:, None], data[at], 0).astype(np.uint8), row, held


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = EPOCHS, seed: int = 1) -> Network:
    """Fit by Adam on batches; each window is shortened at random, so that short texts are learned too."""
    random = np.random.default_rng(seed)
    count = sum(FILTERS.values())
    used = np.zeros((WIDEST, 1, count), dtype=np.float32)
    at = 0
    for width, n in FILTERS.items():
        used[:width, :, at : at + n] = 1
        at += n
    net = Network(
        languages, (random.normal(0, 0.3, (WIDEST, 256, count)) * used).astype(np.float32),
        random.normal(0, 0.3, (count, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
    )
    params = [net.tables, net.weights, net.bias]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        order = random.permutation(len(windows))
        for start in range(0, len(order), 64):
            rows = order[start : start + 64]
            x = windows[rows].copy()
            length = np.exp(random.uniform(np.log(16), np.log(2 * LENGTH), len(rows))).astype(int)
            x[np.arange(LENGTH) >= length[:, None]] = 0
            z = net.responses(x)
            best = z.argmax(axis=1)
            strongest = np.take_along_axis(z, best[:, None, :], 1)[:, 0]
            live = np.maximum(strongest, 0)
            error = softmax(live @ net.weights + net.bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = error @ net.weights.T * (strongest > 0)
            tables = np.zeros_like(net.tables)
            for k in range(WIDEST):
                np.add.at(tables[k], (x[np.arange(len(rows))[:, None], best + k], np.arange(count)), back)
            step += 1
            for p, g, m, s in zip(params, (tables * used, live.T @ error, error.sum(axis=0)), means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Network:
    """Network for all values of ``lang``, from at most ``sample`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows without text or language teach nothing.  The rows are those with the smallest hashes, and a
    window comes from anywhere in its text.  Languages too rare to have ``LEAST`` rows among these add that many of their own.
    """
    by = F.xxhash64("doc_id", F.lit("sample"))
    length = F.char_length("text")
    start = F.pmod(by, F.greatest(length - LENGTH // 2, F.lit(1))) + 1
    labelled = labelled.where("lang is not null")
    windows = labelled.where("text is not null and length(text) > 0").select(
        by.alias("by"), F.substring("text", start.cast("int"), F.lit(LENGTH)).alias("text"), "lang"
    )
    sizes = {r["lang"]: r["count"] for r in windows.groupBy("lang").count().collect()}
    total = sum(sizes.values())
    rare = {lang: n for lang, n in sizes.items() if n * sample < LEAST * total and total > sample}
    rows = smallest(windows.where(~F.col("lang").isin(list(rare))), F.col("by"), sample, total).collect()
    if rare:
        # Hashes far above the cut are dropped first, as a rare language of a large corpus still has many rows.
        cut_off = F.create_map(*chain.from_iterable((F.lit(lang), F.lit(min(2**63 - 1, 2**64 * 4 * LEAST // n - 2**63))) for lang, n in rare.items()))
        place = F.row_number().over(Window.partitionBy("lang").orderBy("by", "text"))
        rows += windows.where(F.col("by") <= cut_off[F.col("lang")]).withColumn("place", place).where(F.col("place") <= LEAST).collect()
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return Network([], np.zeros((WIDEST, 256, 1), np.float32), np.zeros((1, 0), np.float32), np.zeros(0, np.float32))
    data, bounds = text_buffer(pa.array([r["text"] for r in rows], pa.string()))
    windows, row, _ = cut(LOWER[data], bounds)
    return train(windows, np.array([languages.index(r["lang"]) for r in rows])[row], languages)


def identify(docs: DataFrame, net: Network) -> DataFrame:
    """``lang_pred`` and ``score`` (its probability) for each ``doc_id``, from the whole text.

    ``und`` with score 0 if a text is null or has no letter, or if no language was learned.
    """

    def run(batches):
        for part in chunks(batches, "text"):
            data, bounds = text_buffer(part.column("text"))
            windows, row, held = cut(LOWER[data], bounds)
            total = np.zeros((part.num_rows, len(net.languages)))
            if net.languages:
                for at in range(0, len(row), 64):
                    found = net.probabilities(windows[at : at + 64]) * held[at : at + 64, None]
                    np.add.at(total, row[at : at + 64], found)
                total /= np.maximum(np.diff(bounds), 1)[:, None]
            best = total.argmax(axis=1) if net.languages else np.zeros(part.num_rows, int)
            known = [bool(net.languages) and LETTER.search(t.as_py() or "") is not None for t in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([net.languages[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                    pa.array([min(1.0, float(total[i, b])) if k else 0.0 for i, (b, k) in enumerate(zip(best, known))], pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """Fold of a document: the checksum of its id, as text, modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, by a network that never saw fold 2 of 4."""
    docs = table(spark, data_dir, "documents")
    found = identify(docs, fit(docs.where(fold(4) != 2)))
    return found.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
