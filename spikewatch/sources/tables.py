"""Reading and writing the stored tables.

Tables are Parquet folders read with the declared schemas of
:mod:`spikewatch.schemas`.  Jobs never rewrite a folder they read: appends add
new files, and updates write new versions of what they change beside the old
ones (see :class:`TableStore`).
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from spikewatch.schemas import KEYS, TABLES

# Tables stored in parts: so many consecutive symbol ids and one calendar year to a part.  A part
# has at most PART_SYMBOLS * 262 price days, so an update that touches it rewrites one file of bounded size.
PARTITIONED = ("daily", "prices")
PART_SYMBOLS = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` stored as ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``; missing columns become typed NULLs."""
    have = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def part_of() -> F.Column:
    """The part that a row with ``symbol_id`` and ``date`` is stored in, as text."""
    return F.format_string("%d-%d", F.floor(F.col("symbol_id") / PART_SYMBOLS), F.year("date"))


def update_by_key(target: DataFrame, changes: DataFrame, keys: list[str],
                  now: dt.datetime | str | None = None) -> DataFrame:
    """``target`` with the columns of ``changes`` set on matching rows.

    Rows of ``target`` without a match are unchanged, and changes without a
    match add nothing.  When ``now`` is given, matched rows get
    ``modified_date = now``.  ``changes`` has one row per key.
    """
    set_cols = [c for c in changes.columns if c not in keys]
    ch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in set_cols]).withColumn("_hit", F.lit(True))
    new = {c: F.col(f"_new_{c}") for c in set_cols}
    if now is not None:
        new["modified_date"] = F.lit(now).cast("timestamp_ntz")
    return target.join(ch, keys, "left").select(
        *[(F.when(F.col("_hit"), new[c]).otherwise(F.col(c)) if c in new else F.col(c)).alias(c) for c in target.columns]
    )


class TableStore:
    """Tables a job reads and changes: fixed inputs plus a folder of new versions.

    ``inputs`` holds ``<name>.parquet`` as delivered.  Every change goes under
    ``root/<name>/`` as a numbered step: ``NNNNNN-append`` adds rows,
    ``NNNNNN-full`` replaces the table and ``NNNNNN-update`` replaces the parts
    that it holds.  A table is its latest full version (or the input) plus the
    steps after it.  Only steps whose write committed (``_SUCCESS``) count, so a
    job that dies mid-write leaves the table as it was, and inputs are never
    rewritten.

    The tables in ``PARTITIONED`` are cut into parts by symbol and year.  An
    update by key reads and writes only the parts with changed rows; the files of
    all other parts stay as they are.
    """

    _STEP = re.compile(r"^(\d{6})-(append|full|update)$")
    _PART = "part="

    def __init__(self, spark: SparkSession, inputs: str, root: str):
        self.spark = spark
        self.inputs = inputs.rstrip("/")
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._hadoop_path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._hadoop_path(path)
        return p, p.getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []

    def _steps(self, name: str) -> list[tuple[int, str, str]]:
        base = f"{self.root}/{name}"
        found = [(self._STEP.match(child), f"{base}/{child}") for child in self._children(base)]
        return sorted((int(m.group(1)), m.group(2), path) for m, path in found if m and self._exists(f"{path}/_SUCCESS"))

    def files(self, name: str) -> dict[str | None, list[str]]:
        """The folders that now make up each part of ``name``; the key None has those that aren't cut into parts."""
        steps = self._steps(name)
        fulls = [i for i, (_, kind, _) in enumerate(steps) if kind == "full"]
        src = f"{self.inputs}/{name}.parquet"
        out: dict[str | None, list[str]] = {None: [src]} if not fulls and self._exists(src) else {}
        for _, kind, path in steps[fulls[-1] if fulls else 0:]:
            parts = [c for c in self._children(path) if c.startswith(self._PART)]
            for part in parts or [None]:
                own = f"{path}/{part}" if part else path
                if part is None and name in PARTITIONED:
                    # A step that wrote no rows has no parts.
                    continue
                label = part and part[len(self._PART):]
                out[label] = [own] if kind == "update" else [*out.get(label, []), own]
        return out

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of ``name``, or only those stored in the given ``parts``."""
        files = self.files(name)
        chosen = files if parts is None else {p: files.get(p, []) for p in parts}
        paths = [path for own in chosen.values() for path in own]
        if not paths:
            return self.spark.createDataFrame([], TABLES[name])
        return self.spark.read.schema(TABLES[name]).parquet(*paths)

    def _next(self, name: str) -> int:
        steps = self._steps(name)
        return steps[-1][0] + 1 if steps else 1

    def _write(self, name: str, df: DataFrame, kind: str) -> None:
        out = f"{self.root}/{name}/{self._next(name):06d}-{kind}"
        rows = conform(df, TABLES[name])
        if name in PARTITIONED:
            rows.withColumn("part", part_of()).repartition("part").write.mode("overwrite").partitionBy("part").parquet(out)
        else:
            rows.write.mode("overwrite").parquet(out)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to ``name``."""
        self._write(name, df, "append")

    def replace(self, name: str, df: DataFrame) -> None:
        """Make ``df`` the new content of ``name``; earlier versions stay on disk."""
        self._write(name, df, "full")

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts in which ``rows`` belong; there are about as many as symbols / PART_SYMBOLS, times the years."""
        return [r["part"] for r in rows.select(part_of().alias("part")).distinct().collect()]

    def update(self, name: str, changes: DataFrame, now: dt.datetime | str | None = None) -> None:
        """Set the columns of ``changes`` on the rows of ``name`` with the same key.

        Only the parts that hold changed keys are read and written again.  A
        table as delivered isn't cut into parts yet; its first update does that.
        ``changes`` is run twice, so :meth:`once` should come before it if it is costly.
        """
        self._cut(name)
        if parts := self.parts_of(changes):
            self._write(name, update_by_key(self.read(name, parts), changes, KEYS[name], now), "update")

    def upsert(self, name: str, rows: DataFrame) -> None:
        """Put whole ``rows`` in the place of those with the same key, and add the others.

        As with :meth:`update`, only the parts that the rows belong to are
        written again, so daily additions leave no trail of small files.
        """
        self._cut(name)
        if parts := self.parts_of(rows):
            rows = conform(rows, TABLES[name])
            kept = self.read(name, parts).join(rows.select(*KEYS[name]), KEYS[name], "left_anti")
            self._write(name, kept.select(*rows.columns).unionByName(rows), "update")

    def _cut(self, name: str) -> None:
        if name not in PARTITIONED:
            raise ValueError(f"{name} is not stored in parts")
        if None in self.files(name):
            self.compact(name)

    def compact(self, name: str) -> None:
        """Write ``name`` as one full version, so that reading it no longer looks through its earlier steps."""
        self.replace(name, self.read(name))

    def once(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, written to a folder of its own and read back, so that later steps don't run it again."""
        out = f"{self.root}/_once/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(out)
        return self.spark.read.schema(df.schema).parquet(out)

    def replace_free(self, name: str, df: DataFrame) -> str:
        """Replace a table whose schema is not declared (such as a training table)."""
        out = f"{self.root}/{name}/{self._next(name):06d}-full"
        df.write.mode("overwrite").parquet(out)
        return out

    def read_free(self, name: str) -> DataFrame | None:
        """Latest full version of a table written with :meth:`replace_free`."""
        fulls = [p for _, kind, p in self._steps(name) if kind == "full"]
        return self.spark.read.parquet(fulls[-1]) if fulls else None

    def path(self, name: str) -> str:
        """A folder under the store root for outputs such as saved models."""
        return f"{self.root}/{name}"

    def write_side(self, name: str, df: DataFrame) -> str:
        """Write a side output such as rejected rows; returns its folder."""
        out = f"{self.root}/_side/{name}/{self._next('_side/' + name):06d}-append"
        df.write.mode("overwrite").parquet(out)
        return out

    def read_side(self, name: str) -> DataFrame | None:
        steps = self._steps("_side/" + name)
        if not steps:
            return None
        return self.spark.read.parquet(*[p for _, _, p in steps])
