"""From raw documents to token ids: the cleaning pipeline of a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, with ``docs`` as the stage before left it, and returns
what it keeps.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm import byte_bpe, line_dedup, near_texts, passage_index, quality
from spikewatch.llm.tables import saved, table


def _only(docs: DataFrame, drop: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``drop``; rows without an id stay."""
    return docs.join(drop.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects as junk or abusive."""
    judged = quality.classify(docs, quality.fit(docs, table(spark, sf_dir, "labels")))
    return _only(docs, judged.where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out line runs that an earlier document holds, and drop documents of which nothing is left."""
    left = line_dedup.drop_repeated_lines(docs)
    texts = left.where("n_removed = 0 or length(text) > 0")
    size = {"n_chars": F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return texts.withColumns(size).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return _only(docs, near_texts.near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth stands in the benchmark."""
    return _only(docs, passage_index.contamination(docs, table(spark, sf_dir, "benchmark")).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left, decode it again, and return the ids' number and both digests."""
    return byte_bpe.round_trip(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet and read back by the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
