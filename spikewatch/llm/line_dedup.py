"""Line dedup: remove runs of lines that stand earlier in the corpus.

Every three consecutive lines of a document are one window.  Windows are
compared by a 64-bit code over the whole corpus; the first place of each,
by document id and line, stays, and all lines that any later window covers go.
Overlapping windows merge, so a repeated passage of any length from three
lines on goes as a whole.  Blank lines don't count, and a line counts without
the carriage return or blanks at its ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.tables import id_and_text, table
from spikewatch.llm.words import chunks, separators, split_words

WINDOW = 3
LINES = separators((0x0A, 0x0A))
BLANK = np.isin(np.arange(256), [0x20, 0x09, 0x0B, 0x0C, 0x0D])


def _lines(texts: pa.Array):
    """The lines of each text that aren't blank; their codes leave out blanks at the ends."""
    lines = split_words(texts, LINES)
    solid = np.concatenate([[0], np.cumsum(~BLANK[lines.data])])
    keep = solid[lines.end] > solid[lines.start]
    before = np.concatenate([[0], np.cumsum(keep)])
    # Trim: the first solid byte at or after the start, and the last one before the end.
    places = np.flatnonzero(~BLANK[lines.data])
    start, end = lines.start[keep], lines.end[keep]
    first, last = places[solid[start]], places[solid[end] - 1] + 1
    trimmed = lines._replace(start=start, end=end, code=lines.codes_of(first, last), first=before[lines.first])
    return trimmed


def line_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``code``, ``doc_id`` and ``line`` (its first line, blank lines not counted) of every window."""

    def run(batches):
        for part in chunks(batches, "text"):
            lines = _lines(part.column("text"))
            at, code = lines.grams(window)
            row = lines.row[at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(code.view(np.int64)), part.column("doc_id").take(pa.array(row)), pa.array((at - lines.first[row]).astype(np.int32))],
                ["code", "doc_id", "line"],
            )

    return id_and_text(docs).mapInArrow(run, "code long, doc_id long, line int")


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """All columns of ``docs``, with later copies of repeated line windows taken out of ``text``.

    Adds ``n_lines`` and ``n_removed``.  A text that loses nothing stays as it is, byte for byte, null
    and empty ones included; one that loses lines keeps its other lines, joined by one line break.  Rows that
    repeat a ``doc_id`` count as one document: a window stays in all of them or in none.
    """
    windows = line_windows(docs, window)
    place = F.struct("doc_id", "line")
    firsts = windows.groupBy("code").agg(F.min(place).alias("stays"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(firsts, "code").where(place > F.col("stays"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    # Longer than any name in the table, so that its columns may have any names.
    free = "_" * (1 + max(map(len, columns)))
    later = later.groupBy(F.col("doc_id").alias(f"{free}doc")).agg(F.collect_set("line").alias(f"{free}later"))
    marked = docs.select(*(F.col(f"`{c}`") for c in columns)).join(later, F.col("doc_id") == F.col(f"{free}doc"), "left").drop(f"{free}doc")
    schema = marked.drop(f"{free}later").withColumns({"n_lines": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema

    def run(batches):
        for part in chunks(batches, "text"):
            lines = _lines(part.column("text"))
            gone = np.zeros(len(lines.start) + window, dtype=np.int64)
            later = part.column(f"{free}later")
            rows = np.flatnonzero(np.asarray(later.is_valid()))
            for row in rows:
                at = lines.first[row] + later[int(row)].values.to_numpy(zero_copy_only=False)
                for k in range(window):
                    gone[at + k] = 1
            gone = gone[: len(lines.start)]
            total = np.concatenate([[0], np.cumsum(gone)])
            removed = total[lines.first[1:]] - total[lines.first[:-1]]
            texts = part.column("text").to_pylist() if len(rows) else []
            for row in np.flatnonzero(removed):
                own = range(lines.first[row], lines.first[row + 1])
                texts[row] = b"\n".join([lines.data[lines.start[i] : lines.end[i]].tobytes() for i in own if not gone[i]]).decode()
            arrays = [
                pa.array(texts, part.column("text").type) if c == "text" and len(rows) else part.column(c) for c in columns
            ]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(lines.counts), pa.array(removed)], [*columns, "n_lines", "n_removed"])

    return marked.mapInArrow(run, schema)


def documents_without_repeated_lines(spark, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier one holds."""
    return drop_repeated_lines(table(spark, data_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")
