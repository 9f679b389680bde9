"""Secret scan with ownership frequency.

Candidates are found by patterns in every text; their values are then compared
over the whole corpus.  A value that many owners or repositories hold is a
widely copied example; one that a single owner holds looks like a live
credential.  Long mixed tokens that no pattern names count as secrets only
if a single owner holds them.

Only hashes of values leave the text.  They are first reduced to one row per
value, owner and repository, so an example that a third of all documents hold
adds no more rows than it has owners.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.tables import saved, table

#: Kinds of candidates in the order in which they are listed at equal places; the last is the method's own.
KINDS = ("assign", "access", "hex", "opaque")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A token of 20 characters or more; digits, upper and lower case must all occur in it.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
#: Shortest value of an assignment that counts.
ASSIGNED = 6
#: Owners from which on a value is a widely copied example.
COPIED = 3

FOUND = "array<struct<start: int, end: int, kind: int, value: string>>"


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, end (exclusive, in characters), kind and value of each candidate in one text."""
    found = [(m.start(), m.end(), 0, m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGNED]
    found += [(m.start(), m.end(), 1, m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2, m[0]) for m in HEX.finditer(text)]
    named = sorted(x[:2] for x in found)
    for m in OPAQUE.finditer(text):
        mixed = re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
        if mixed and not any(a < m.end() and m.start() < b for a, b in named):
            found.append((m.start(), m.end(), 3, m[0]))
    return sorted(found)


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "source", copied: int = COPIED) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, sorted by place.

    Each secret has ``start`` and ``end`` (characters, end exclusive), ``kind`` (index in ``KINDS``),
    ``owners`` and ``repositories`` that hold its value anywhere, and ``verdict``: ``copied`` from
    ``copied`` owners on, ``specific`` for one owner, else ``shared``.  Opaque tokens are listed only
    if specific.  A null text counts as empty; rows without an owner or repository count as held by one
    unknown owner.  Each row of ``docs`` gives one row, equal rows too.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
    )

    def run(batches):
        for batch in batches:
            found = []
            for text in batch.column("text"):
                own = candidates(text.as_py() or "")
                found.append([
                    {"start": a, "end": b, "kind": k, "value": hashlib.sha256(v.encode()).hexdigest()[:32]} for a, b, k, v in own
                ])
            kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("value", pa.string())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "owner", "repository")] + [pa.array(found, pa.list_(kind))],
                ["doc_id", "owner", "repository", "found"],
            )

    found = saved(
        rows.mapInArrow(run, f"doc_id long, owner string, repository string, found {FOUND}").withColumn("row", F.expr("uuid()")),
        "secret-candidates",
    )
    each = found.select("row", "owner", "repository", F.explode("found").alias("f")).select("row", "owner", "repository", "f.*")
    held = each.groupBy("value", "owner", "repository").count().groupBy("value").agg(
        F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories")
    )
    verdict = F.when(F.col("owners") >= copied, "copied").when(F.col("owners") == 1, "specific").otherwise("shared")
    judged = (
        each.join(held, "value")
        .withColumn("verdict", verdict)
        .where((F.col("kind") < len(KINDS) - 1) | (F.col("verdict") == "specific"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "verdict"))).alias("secrets"))
    )
    empty = F.expr("array()").cast(judged.schema["secrets"].dataType)
    return found.join(judged, "row", "left").select("doc_id", F.coalesce("secrets", empty).alias("secrets"))


def documents_with_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, places, and how many are copied examples or look live."""
    found = scan_secrets(table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda only: F.concat_ws(",", F.transform(
        F.filter("secrets", only), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
    ))
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: lambda s: s["kind"] == kind
    base = lambda s: s["kind"] < len(KINDS) - 1
    return found.select(
        "doc_id",
        *(count(of_kind(k)).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(lambda s: F.lit(True)).alias("spans"),
        count(lambda s: s["verdict"] == "copied").alias("n_copied"),
        count(lambda s: s["verdict"] == "specific").alias("n_specific"),
    )
