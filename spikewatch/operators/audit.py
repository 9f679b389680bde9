"""Audit of the stored tables: which rows break a declared limit, repeat a key or name an unknown board."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.schemas import LENGTH_LIMITS

# Columns whose values may stand in one row only, and columns that name a row of the registry.
UNIQUE = {"symbols": ["symbol"]}
REFERENCES = {"symbol_changes": ["symbol_id"], "posts": ["symbol_id"], "prices": ["symbol_id"]}
RULES = [(t, c, "too_long") for t, limits in LENGTH_LIMITS.items() for c in limits]
RULES += [(t, c, rule) for columns, rule in ((UNIQUE, "repeated"), (REFERENCES, "unknown")) for t, names in columns.items() for c in names]


def _rule(column: str, rule: str) -> F.Column:
    return F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"))


def faulty_rows(name: str, table: DataFrame, symbols: DataFrame) -> DataFrame:
    """The rows of ``table`` that break a rule, with all rules they break in ``broken``; NULL breaks none."""
    broken = [F.when(F.char_length(c) > limit, _rule(c, "too_long")) for c, limit in LENGTH_LIMITS.get(name, {}).items()]
    rows = table
    for c in UNIQUE.get(name, []):
        often = table.where(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias(f"_n_{c}"))
        rows = rows.join(often, c, "left")
        broken.append(F.when(F.col(f"_n_{c}") > 1, _rule(c, "repeated")))
    for c in REFERENCES.get(name, []):
        rows = rows.join(symbols.select(F.col("symbol_id").alias(f"_known_{c}")).distinct(), F.col(c) == F.col(f"_known_{c}"), "left")
        broken.append(F.when(F.col(c).isNotNull() & F.col(f"_known_{c}").isNull(), _rule(c, "unknown")))
    marked = rows.withColumn("broken", F.filter(F.array(*broken), lambda rule: rule.isNotNull()))
    return marked.where(F.size("broken") > 0).select(*table.columns, "broken")


def audit_counts(spark: SparkSession, faulty: dict[str, DataFrame]) -> DataFrame:
    """Rows that break each rule, also where none does."""
    found = [df.select(F.lit(name).alias("table_name"), F.explode("broken").alias("b")).select("table_name", "b.*") for name, df in faulty.items()]
    counts = reduce(DataFrame.unionAll, found).groupBy("table_name", "column_name", "rule").agg(F.count("*").alias("n_rows"))
    rules = spark.createDataFrame(RULES, "table_name string, column_name string, rule string")
    return rules.join(counts, rules.columns, "left").fillna(0, ["n_rows"])
