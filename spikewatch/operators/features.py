"""Trailing-window features, anchors and the training table.

Every operator here is one window pass over ``symbol_id`` ordered by
``date``.  A symbol's daily rows are bounded by the calendar, so each window
group stays small however many symbols there are, and features are built for
all rows at once instead of one query per example.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from spikewatch.operators.prices import symbols_with_history
from spikewatch.schemas import MEASURES

# Names of the three feature blocks, in order.
BLOCKS = ["ohlc", "dollar_volume", "num_posts"]

# Feature vectors that are built at a time; 4,096 of 180 values take 6 MB.
VECTORS_AT_ONCE = 4096
# Days whose features one task builds, about.  Trees send their counts once for each part, so parts are few.
PART_DAYS = 1_000_000


def _w():
    return Window.partitionBy("symbol_id").orderBy("date")


def _lagged(daily: DataFrame, num_days: int, complete_count: bool = True) -> DataFrame:
    """Per row, the last ``num_days`` values of each measure as ``lag`` columns.

    Column ``_<measure>_<k>`` holds the value ``num_days - 1 - k`` rows back
    (NULL before the start of the history), so ``k = num_days - 1`` is the row
    itself.  Also adds ``_rows`` (rows in the window), ``_ok`` (rows with all
    three measures) and ``_norm_<measure>`` (Euclidean norm of the window).
    Everything is a window aggregate or an offset, evaluated by compiled code
    rather than per-element array lambdas.
    """
    w = _w()
    frame = w.rowsBetween(1 - num_days, 0)
    cols = []
    for m in MEASURES:
        x = F.col(m).cast("double")
        for k in range(num_days):
            back = num_days - 1 - k
            cols.append((x if back == 0 else F.lag(x, back).over(w)).alias(f"_{m}_{k}"))
        cols.append(F.sqrt(F.sum(x * x).over(frame)).alias(f"_norm_{m}"))
    complete = F.col(MEASURES[0]).isNotNull()
    for m in MEASURES[1:]:
        complete = complete & F.col(m).isNotNull()
    cols.append(F.count(F.lit(1)).over(frame).alias("_rows"))
    cols.append(F.count(F.when(complete, F.lit(1))).over(frame).alias("_ok"))
    return daily.select("*", *cols)


def trailing_windows(daily: DataFrame, num_days: int = 60) -> DataFrame:
    """For every row, the last ``num_days`` values of each measure, oldest first.

    Windows are shorter at the start of a history; NULL measures stay in place.
    ``n_rows`` is the window length.
    """
    lagged = _lagged(daily, num_days)
    n = F.col("_rows").cast("int")
    arrays = [
        F.slice(F.array(*[F.col(f"_{m}_{k}") for k in range(num_days)]), F.lit(num_days) - n + 1, n).alias(b)
        for m, b in zip(MEASURES, BLOCKS)
    ]
    return lagged.select("symbol_id", "date", *arrays, F.col("_rows").cast("bigint").alias("n_rows"))


def histories(daily: DataFrame, target_col: str = "defined_target", members: DataFrame | None = None) -> DataFrame:
    """One row per symbol, whose ``days`` hold what :func:`windows_of` builds features from.

    A day takes some 50 bytes here and 1,440 as a feature vector, so this is the form to persist or to move between tasks.
    With ``members``, ``days`` also hold the other columns of the rows that it lists by ``symbol_id`` and ``date``.
    """
    keys = ["symbol_id", "date"]
    target = F.col(target_col) if target_col in daily.columns else F.lit(None)
    days = daily.select(*keys, target.cast("double").alias("target"), *[F.col(m).cast("double").alias(m) for m in MEASURES])
    if members is not None:
        # One list a key, so that the join adds no rows to the windows even if keys repeat.
        joined = [c for c in members.columns if c not in keys]
        listed = F.collect_list(F.struct(*joined)) if joined else F.array(F.struct(F.lit(True).alias("_listed")))
        days = days.join(members.groupBy(*keys).agg(listed.alias("_members")), keys, "left")
    whole = F.collect_list(F.struct(*[c for c in days.columns if c != "symbol_id"])).alias("days")
    # In order of symbols, as the result of some models depends a little on the order of their rows.
    return days.groupBy("symbol_id").agg(whole).sortWithinPartitions("symbol_id")


def _windows_fn(num_days: int):
    """Turn batches of :func:`histories` into feature rows, a few thousand at a time."""

    def fn(batches):
        for batch in batches:
            days = batch.column("days")
            flat = days.flatten()
            rows = pa.Table.from_arrays([pc.list_parent_indices(days), *flat.flatten()], ["_at", *[f.name for f in flat.type]])
            order = pc.sort_indices(rows, sort_keys=[("_at", "ascending"), ("date", "ascending")], null_placement="at_start")
            rows = rows.take(order).combine_chunks()
            if len(rows) < num_days:
                continue
            at = rows.column("_at").to_numpy()
            gaps = np.zeros(len(rows) + 1, dtype=np.int64)
            gaps[1:] = np.cumsum(np.any([rows.column(m).is_null().to_numpy() for m in MEASURES], axis=0))
            # A window may begin at each row that has num_days - 1 more rows of its symbol after it, all complete.
            full = (at[num_days - 1:] == at[:len(at) - num_days + 1]) & (gaps[num_days:] == gaps[:-num_days])
            if "_members" in rows.column_names:
                full &= rows.column("_members").is_valid().to_numpy()[num_days - 1:]
            windows = [sliding_window_view(rows.column(m).to_numpy(), num_days) for m in MEASURES]
            starts = np.flatnonzero(full)
            for first in range(0, len(starts), VECTORS_AT_ONCE):
                chosen = starts[first:first + VECTORS_AT_ONCE]
                blocks = []
                for measure in windows:
                    x = measure[chosen]
                    # Added up day by day, so that a window's norm doesn't depend on which others are built with it.
                    norm = np.sqrt(sum(x[:, k] * x[:, k] for k in range(num_days)))[:, None]
                    blocks.append(np.divide(x, norm, out=x, where=norm != 0))
                values = np.concatenate(blocks, axis=1)
                offsets = np.arange(len(chosen) + 1, dtype=np.int32) * values.shape[1]
                own = rows.take(chosen + num_days - 1)
                columns = {
                    "symbol_id": batch.column("symbol_id").take(own.column("_at").combine_chunks()),
                    "date": own.column("date"),
                    "features": pa.ListArray.from_arrays(offsets, values.ravel()),
                    "target": own.column("target"),
                }
                if "_members" in own.column_names:
                    columns["_members"] = own.column("_members")
                yield from pa.table(columns).combine_chunks().to_batches()

    return fn


def windows_of(kept: DataFrame, num_days: int = 60) -> DataFrame:
    """The rows of :func:`feature_vectors`, built from :func:`histories`."""
    day = {f.name: f.dataType for f in kept.schema["days"].dataType.elementType}
    schema = StructType([kept.schema["symbol_id"]]).add("date", day["date"]).add("features", ArrayType(DoubleType())).add("target", DoubleType())
    if "_members" not in day:
        return kept.mapInArrow(_windows_fn(num_days), schema)
    rows = kept.mapInArrow(_windows_fn(num_days), schema.add("_members", day["_members"]))
    return rows.select("symbol_id", "date", "features", "target", F.inline("_members")).drop("_listed")


def feature_vectors(daily: DataFrame, num_days: int = 60, target_col: str = "defined_target", members: DataFrame | None = None) -> DataFrame:
    """The 3 * ``num_days`` feature values of every row with a full, complete window.

    Each measure's window is divided by its own Euclidean norm (an all-zero
    window stays zero) and the blocks are joined in the order ohlc,
    dollar_volume, num_posts, oldest first, the row's own day last in each
    block.  ``target`` is the row's target, which may be NULL.

    With ``members``, only the rows that it lists by ``symbol_id`` and ``date`` are returned, joined to its other
    columns if it has any.  The windows still reach over all of ``daily``.  Joining before the features are built
    moves a few values a row between tasks, joining after would move all of them.
    """
    return windows_of(histories(daily, target_col, members), num_days)


def reusable(kept: DataFrame) -> DataFrame:
    """:func:`histories` persisted for several passes of :func:`windows_of`, in parts of about equal work.

    The few bytes of a day would be dealt to too few tasks for the features that they grow into.
    """
    first = kept.persist()
    days = first.agg(F.sum(F.size("days"))).first()[0] or 0
    cores = kept.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, days // VECTORS_AT_ONCE), days // PART_DAYS)
    dealt = first.repartition(parts, "symbol_id").persist()
    dealt.count()
    first.unpersist()
    return dealt


def mark_ineligible(daily: DataFrame, num_days: int = 60) -> DataFrame:
    """Whether features can be built for each row: ``num_days`` rows, none with a NULL measure."""
    complete = F.col(MEASURES[0]).isNotNull()
    for m in MEASURES[1:]:
        complete = complete & F.col(m).isNotNull()
    n_ok = F.count(F.when(complete, F.lit(1))).over(_w().rowsBetween(1 - num_days, 0))
    return daily.select("symbol_id", "date", (n_ok == num_days).alias("pred_eligible"))


def block_averages(daily: DataFrame, num_days: int = 1200, days_avg: int = 12) -> DataFrame:
    """Shrink each full ``num_days`` window to the means of consecutive ``days_avg`` blocks.

    Only rows with a full window are returned.  A block mean skips NULLs and
    is NULL when the whole block is.  Each block mean is a ``days_avg``-row
    trailing mean read back at the block's last row with ``lag``, so no
    ``num_days``-long list is ever materialised.
    """
    if num_days % days_avg:
        raise ValueError("num_days must be a multiple of days_avg")
    nb = num_days // days_avg
    w = _w()
    base = daily.select(
        "symbol_id",
        "date",
        F.row_number().over(w).alias("_rn"),
        *[F.avg(F.col(m).cast("double")).over(w.rowsBetween(1 - days_avg, 0)).alias(f"_a_{m}") for m in MEASURES],
    )
    lags = []
    for m, b in zip(MEASURES, BLOCKS):
        parts = [
            (F.col(f"_a_{m}") if k == nb - 1 else F.lag(f"_a_{m}", (nb - 1 - k) * days_avg).over(w))
            for k in range(nb)
        ]
        lags.append(F.array(*parts).alias(b))
    return base.select("symbol_id", "date", "_rn", *lags).where(F.col("_rn") >= num_days).drop("_rn")


def point_history(daily: DataFrame, anchors: DataFrame, num_days: int = 60) -> DataFrame:
    """For each anchor (symbol_id, date), its symbol's latest ``num_days`` rows up to the anchor.

    ``offset`` is 0 for the anchor's own row, 1 for the row before, and so on;
    a short history gives fewer rows.  Rows are numbered once per symbol and
    each anchor is expanded to the row numbers it needs, so this is an
    equi-join rather than a range join.
    """
    numbered = daily.select(
        "symbol_id", "date", *MEASURES, F.row_number().over(_w()).alias("_rn")
    )
    a = anchors.select("symbol_id", F.col("date").alias("anchor_date")).join(
        numbered.select("symbol_id", F.col("date").alias("anchor_date"), F.col("_rn").alias("_arn")),
        ["symbol_id", "anchor_date"],
    )
    wanted = a.select(
        "symbol_id",
        "anchor_date",
        "_arn",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(num_days - 1), F.col("_arn") - 1))).alias("offset"),
    ).withColumn("_rn", F.col("_arn") - F.col("offset"))
    return wanted.join(numbered, ["symbol_id", "_rn"]).select(
        F.col("symbol_id").alias("anchor_symbol_id"),
        "anchor_date",
        F.col("offset").cast("bigint").alias("offset"),
        "date",
        *MEASURES,
    )


def trim_warmup(daily: DataFrame, num_days: int = 60, buffer: int = 100) -> DataFrame:
    """Rows usable for training: after each symbol's first ``num_days + buffer`` rows, with a target.

    The warm-up is counted first and rows without a target are dropped after.
    """
    ranked = daily.withColumn("_rn", F.row_number().over(_w()))
    return ranked.where((F.col("_rn") > num_days + buffer) & F.col("defined_target").isNotNull()).select(
        "symbol_id", "date", "defined_target"
    )


def lag_column_names(num_days: int = 60) -> list[str]:
    """Feature column names: ``ohlc_minus_60_days`` .. ``num_posts_minus_1_days``."""
    return [f"{b}_minus_{k}_days" for b in BLOCKS for k in range(num_days, 0, -1)]


def training_table(features: DataFrame, daily: DataFrame, num_days: int = 60) -> DataFrame:
    """Wide training table: one named column per feature value, then ``idx`` and ``target``.

    ``features`` comes from :func:`feature_vectors` over the full history;
    choose a split by its ``members``, so features never see only the split.  ``idx`` comes
    from ``daily`` unless ``features`` has it already.
    """
    names = lag_column_names(num_days)
    keyed = features if "idx" in features.columns else features.join(daily.select("symbol_id", "date", "idx"), ["symbol_id", "date"])
    return keyed.select(
        *[F.col("features")[i].alias(n) for i, n in enumerate(names)],
        "idx",
        "target",
    )


def features_and_label(wide: DataFrame) -> DataFrame:
    """Every column but ``idx`` and ``target`` as one feature array, with ``idx`` and ``target``."""
    cols = [c for c in wide.columns if c not in ("idx", "target")]
    return wide.select("idx", F.array(*[F.col(c).cast("double") for c in cols]).alias("features"), "target")


def latest_points(daily: DataFrame, num_days: int = 60) -> DataFrame:
    """Each symbol's newest daily row, for symbols with more than ``num_days`` rows."""
    keep = symbols_with_history(daily, num_days).select("symbol_id")
    newest = daily.groupBy("symbol_id").agg(F.max(F.struct("date", *MEASURES)).alias("r"))
    return newest.join(keep, "symbol_id", "left_semi").select(
        "symbol_id", "r.date", *[F.col(f"r.{m}").alias(m) for m in MEASURES]
    )


def recent_points(daily: DataFrame, after: str = "2021-06-01", n: int = 100) -> DataFrame:
    """The ``n`` newest rows after a date across all symbols, newest first, ties by symbol id."""
    top = (
        daily.where(F.col("date") > F.lit(after).cast("date"))
        .orderBy(F.desc("date"), F.asc("symbol_id"))
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("date"), F.asc("symbol_id")))
    return top.select(rank.cast("bigint").alias("rank"), "symbol_id", "date", *MEASURES)


def symbol_history(daily: DataFrame, symbol_id: int = 7) -> DataFrame:
    """One symbol's rows in date order with a 1-based position."""
    one = daily.where(F.col("symbol_id") == F.lit(int(symbol_id)))
    return one.select(
        F.row_number().over(_w()).cast("bigint").alias("pos"), "date", *MEASURES
    ).orderBy("pos")
