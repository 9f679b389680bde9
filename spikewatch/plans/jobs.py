"""End-to-end jobs over a :class:`~spikewatch.sources.tables.TableStore`.

Each job reads the store, builds one DataFrame plan per output table and
writes it back: appends for new rows, new versions for updated tables, side
tables for rejected rows and notices.  Every job skips what is already
stored, so running it twice with the same inputs changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.models.mlp import fit_mlp_regressor, load_mlp, predict_mlp, save_mlp
from spikewatch.operators import audit as A
from spikewatch.operators import daily as D
from spikewatch.operators import features as FE
from spikewatch.operators import messages as M
from spikewatch.operators import posts as PO
from spikewatch.operators import prices as PR
from spikewatch.operators import scoring as SC
from spikewatch.operators import signals as SG
from spikewatch.operators import splits as SP
from spikewatch.operators import symbols as SY
from spikewatch.schemas import DAILY, OUTBOX
from spikewatch.sources import pages as PG
from spikewatch.sources.price_files import newest_files, read_price_csv
from spikewatch.sources.tables import TableStore, conform


def _only(df: DataFrame, ids: DataFrame | None) -> DataFrame:
    return df if ids is None else df.join(ids.select("symbol_id"), "symbol_id", "left_semi")


def _board_pages(store: TableStore, ids: DataFrame | None, pages: DataFrame | None) -> DataFrame:
    pages = store.read("landed_pages") if pages is None else pages
    return _only(pages.where(F.col("kind") == "board"), ids)


def check_renames(store: TableStore, now, ids: DataFrame | None = None, pages: DataFrame | None = None) -> DataFrame:
    """Log changed board codes, update the registry and draft one notice per change.

    ``pages`` are the board pages to read, by default all landed ones.
    """
    symbols = store.read("symbols")
    links = PG.extract_board_link(_board_pages(store, ids, pages))
    renames = SY.detect_renames(_only(symbols, ids), links).persist()
    changes = SY.rename_changes(renames, now)
    store.append("symbol_changes", changes)
    store.replace("symbols", SY.apply_renames(symbols, renames, now))
    store.write_side("outbox", conform(SG.notice_text(renames), OUTBOX))
    renames.unpersist()
    return changes


def load_board_pages(store: TableStore, ids: DataFrame | None = None, pages: DataFrame | None = None) -> DataFrame:
    """Parse landed board pages and append the posts not yet stored; rejects go to a side table."""
    new, rejected = PO.load_board_posts(_board_pages(store, ids, pages), store.read("posts"))
    new = new.persist()
    store.append("posts", new)
    store.write_side("rejected_posts", rejected)
    return new


def load_price_files(store: TableStore, as_of="2021-07-01", ids: DataFrame | None = None,
                     fill_volume: str = "carry", files: DataFrame | None = None) -> DataFrame:
    """Parse the newest quote file per ticker, fill business days and append unstored days.

    ``files`` are the quote files to read, by default all landed ones.
    """
    rows = read_price_csv(newest_files(store.read("price_files") if files is None else files))
    validated = PR.validate_price_rows(rows, store.read("symbols")).persist()
    if ids is not None:
        validated = validated.join(ids.select("symbol_id"), "symbol_id", "left_semi").unionByName(
            validated.where(F.col("symbol_id").isNull())
        )
    store.write_side("rejected_quotes", validated.where(F.col("reject_reason").isNotNull()))
    filled = PR.business_day_fill(PR.accepted_quotes(validated), as_of, fill_volume)
    new = PR.new_price_rows(filled, store.read("prices")).persist()
    store.append("prices", new)
    validated.unpersist()
    return new


def load_messages(store: TableStore, now) -> DataFrame:
    """Parse, classify and score landed message pages; append ids not yet stored."""
    new = M.load_messages(store.read("landed_pages"), store.read("messages"), store.read("lexicon"), now).persist()
    store.append("messages", new)
    return new


def refresh_daily(store: TableStore, now, ids: DataFrame | None = None) -> DataFrame:
    """Bring the daily table up to date with stored prices and posts, then label it.

    New price days are added with their post counts and the table's defaults;
    each symbol's previously latest day is recounted so late posts count; then
    targets are set where they are still NULL, with positions counted over the
    full history.  Only new and changed rows are written.
    """
    old = _only(store.read("daily"), ids)
    new = PR.price_measures(_only(store.read("prices"), ids)).join(old.select("symbol_id", "date"), ["symbol_id", "date"], "left_anti")
    new = conform(D.daily_defaults(new, now), DAILY)
    rows = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    counts = D.daily_post_counts(_only(store.read("posts"), ids).where("post_time is not null")).withColumnRenamed("day", "date")
    latest = F.max(F.when(~F.col("_new"), F.col("date"))).over(Window.partitionBy("symbol_id"))
    counted = F.when(F.col("_new") | F.coalesce(F.col("date") == latest, F.lit(False)), F.coalesce("n", F.lit(0)))
    rows = rows.join(counts, ["symbol_id", "date"], "left").withColumn("_posts", F.coalesce(counted, "num_posts")).drop("n")
    labelled = D.with_target(rows, target_col="_target")
    changed = F.col("_new") | ~F.col("_posts").eqNullSafe(F.col("num_posts")) | (F.col("defined_target").isNull() & F.col("_target").isNotNull())
    current = {"num_posts": F.col("_posts"), "defined_target": F.coalesce("defined_target", "_target")}
    store.upsert("daily", store.once("daily_changes", labelled.where(changed).withColumns(current).select(*DAILY.fieldNames())))
    return store.read("daily")


def advance_daily(store: TableStore, prices: DataFrame, posts: DataFrame, now) -> DataFrame:
    """Extend the daily table by what arrived since the last run, without reading its history.

    ``prices`` are the new price days, later than all stored ones of their symbol, and ``posts`` the new
    posts, of any age; no run may get a row that an earlier one had.  Two small tables keep what the next
    run needs: the last rows of each symbol, as many as an open target looks back on, and the counts
    of posts whose price day hasn't come yet.  Of the daily table, only the parts with changed rows are read.

    Returns the new (``_new``) and changed rows with their values after the run.
    """
    key = ["symbol_id", "date"]
    state = store.read_free("daily_tail")
    if state is None:
        state = store.spark.createDataFrame([], "symbol_id bigint, date date, ohlc_average double, dollar_volume double, at bigint, n bigint")
    tail, early = state.where("at is not null").drop("n"), state.where("at is null").select(*key, "n")
    arrived = D.daily_post_counts(posts.where("post_time is not null")).withColumnRenamed("day", "date")
    counts = store.once("arrived_posts", arrived.unionByName(early).groupBy(*key).agg(F.sum("n").alias("n")))

    # Number the rows of each symbol from its first ever one on, and label those with enough rows behind them.
    symbol = Window.partitionBy("symbol_id")
    days = tail.withColumn("_new", F.lit(False)).unionByName(PR.price_measures(prices).withColumn("_new", F.lit(True)), allowMissingColumns=True)
    days = days.withColumn("_earlier", F.coalesce(F.min("at").over(symbol), F.lit(0))).withColumn("_end", F.max("at").over(symbol))
    days = days.withColumn("at", F.col("_earlier") + F.row_number().over(D.by_symbol()) - 1)
    days = store.once("daily_window", D.with_target(days, earlier=F.col("_earlier")).drop("_earlier"))

    ends = days.groupBy("symbol_id").agg(F.max("date").alias("_newest"), F.min(F.when(F.col("_new"), F.col("date"))).alias("_first"))
    placed = counts.join(ends, "symbol_id", "left")
    late = placed.where("date <= _newest and (_first is null or date < _first)").select(*key, "n")
    labelled = days.where((~F.col("_new")) & (F.col("at") > F.col("_end") - D.TARGET_TAIL) & F.col("defined_target").isNotNull())
    changes = labelled.select(*key, F.col("defined_target").alias("_target")).join(late, key, "full")
    stored = store.read("daily", store.parts_of(changes)).join(changes, key)
    stored = stored.withColumns({"num_posts": F.col("num_posts") + F.coalesce("n", F.lit(0)), "defined_target": F.coalesce("defined_target", "_target")})
    new = days.where("_new").join(counts, key, "left").withColumn("num_posts", F.coalesce("n", F.lit(0)))
    columns = DAILY.fieldNames()
    new = D.daily_defaults(new.select(*key, "ohlc_average", "dollar_volume", "num_posts", "defined_target"), now).select(*columns)
    written = store.once("daily_changes", new.withColumn("_new", F.lit(True)).unionByName(stored.select(*columns).withColumn("_new", F.lit(False))))
    store.upsert("daily", written)

    kept = days.withColumn("_last", F.max("at").over(symbol)).where(F.col("at") >= F.col("_last") - D.TARGET_TAIL)
    waiting = placed.where("_newest is null or date > _newest").select(*key, "n")
    store.replace_free("daily_tail", kept.select(*key, "ohlc_average", "dollar_volume", "at").unionByName(waiting, allowMissingColumns=True))
    return written


def build_daily(store: TableStore, now) -> None:
    """Fill an empty daily table from the stored prices and posts, without targets."""
    store.append("daily", D.daily_defaults(D.combine_daily(store.read("prices"), store.read("posts")), now))


def label_daily(store: TableStore, now) -> None:
    """Write the targets that are still open, and can be told by now, into the daily table by key."""
    targets = D.define_target(store.read("daily")).where("defined_target is not null")
    store.update("daily", store.once("targets", targets), now)


def flag_daily(store: TableStore, members: DataFrame, now, symbol_id: int | None = None) -> None:
    """Clear the split flags of one symbol or of all, set them on the listed rows, and write the rows this touches by key."""
    flagged = SP.set_split_flags(store.read("daily"), members, SP.SPLIT_FLAGS, symbol_id, now)
    store.upsert("daily", store.once("split_flags", flagged.where(F.col("modified_date") == F.lit(now).cast("timestamp_ntz"))))


def daily_refresh(store: TableStore, as_of="2021-07-01", now="2021-07-01 00:00:00", section: str = "all") -> DataFrame:
    """The daily run for one shard: renames, posts, prices, daily rows and targets."""
    ids = SY.symbol_shard(store.read("symbols"), section).select("symbol_id") if section != "all" else None
    check_renames(store, now, ids)
    load_board_pages(store, ids)
    load_price_files(store, as_of, ids)
    daily = refresh_daily(store, now, ids)
    return _only(daily, ids)


def score_daily(store: TableStore, scorer, now, column: str = "final_prediction", num_days: int = 60) -> None:
    """Score the eligible daily rows that have no score yet, and store the scores.

    Feature windows are built from the stored prices and posts, so posts that came late count.
    """
    daily = store.read("daily")
    measured = D.combine_daily(store.read("prices"), store.read("posts")).join(
        daily.select("symbol_id", "date", column), ["symbol_id", "date"]
    )
    scores = SC.score_rows(measured, scorer, "append", column, num_days).where("prediction is not null")
    store.update("daily", store.once("daily_scores", scores.withColumnRenamed("prediction", column)), now)


def register_requested(store: TableStore, now) -> DataFrame:
    """Add the requested boards that are not registered yet; returns their registry rows."""
    new, rejected = SY.register_symbols(store.read("symbols"), store.read("symbol_requests"), now)
    new = new.persist()
    store.append("symbols", new)
    store.write_side("rejected_requests", rejected)
    return new


def daily_run(store: TableStore, scorer, as_of, now, pages: str = "landed_pages", files: str = "price_files") -> DataFrame:
    """A day's whole run: new boards, renames, posts, quotes, daily rows, targets and scores.

    ``pages`` and ``files`` name the tables that hold the day's landing; ``scorer`` maps rows with ``features``
    to rows with a raw output ``raw``.  Returns the daily rows of the price days that this run added, with the
    ticker as it is afterwards.  Running it again adds nothing.
    """
    register_requested(store, now)
    landed = SY.pages_of_boards(store.read(pages), store.read("symbols"))
    check_renames(store, now, pages=landed)
    load_board_pages(store, pages=landed)
    added = load_price_files(store, as_of, files=store.read(files))
    refresh_daily(store, now)
    score_daily(store, scorer, now)
    rows = store.read("daily").join(added.select("symbol_id", "date"), ["symbol_id", "date"], "left_semi")
    return rows.join(store.read("symbols").select("symbol_id", "symbol"), "symbol_id").select(
        "symbol_id", "symbol", "date", "ohlc_average", "dollar_volume", "num_posts", "defined_target", "final_prediction"
    )


def run_notices(store: TableStore, digest: DataFrame) -> DataFrame:
    """Put the daily summaries and an alert for each failed board fetch into the outbox; nothing is sent."""
    notices = SG.summary_notices(digest).unionByName(SG.error_notices(PG.failed_boards(store.read("landed_pages"))))
    return store.spark.read.schema(OUTBOX).parquet(store.write_side("outbox", conform(notices, OUTBOX)))


def onboard_symbols(store: TableStore, now="2021-07-01 00:00:00", as_of="2021-07-01") -> DataFrame:
    """Register requested boards, then backfill their posts, prices and daily rows (no targets)."""
    ids = register_requested(store, now).select("symbol_id")
    load_board_pages(store, ids, SY.pages_of_boards(store.read("landed_pages"), store.read("symbols")))
    load_price_files(store, as_of, ids)
    rows = D.combine_daily(_only(store.read("prices"), ids), _only(store.read("posts"), ids))
    fresh = rows.join(store.read("daily").select("symbol_id", "date"), ["symbol_id", "date"], "left_anti")
    store.append("daily", D.daily_defaults(fresh, now))
    return _only(store.read("daily"), ids)


def training_rows(daily: DataFrame, members: DataFrame, num_days: int = 60) -> DataFrame:
    """The wide training table of the rows that ``members`` lists."""
    numbered = daily.select("symbol_id", "date", "idx").join(members, ["symbol_id", "date"], "left_semi")
    return FE.training_table(FE.feature_vectors(daily, num_days, members=numbered), daily, num_days)


def train_model(store: TableStore, seed: int = 0, num_days: int = 60, buffer: int = 100, epochs: int = 20,
                now="2021-07-01 00:00:00") -> DataFrame:
    """Split, rebuild the training tables, fit and save the regressor, and score the test rows.

    The split flags are written to the daily table; the two development
    tables are replaced; the model is saved and reloaded before scoring, so
    the returned predictions are those of the stored model.
    """
    daily = store.read("daily")
    usable = FE.trim_warmup(daily, num_days, buffer)
    work = SP.working_split(usable, seed)
    dev = SP.development_split(work.where("working_train"), seed)
    flags = work.join(dev, ["symbol_id", "date"], "left").select(
        "symbol_id", "date", "working_train", "working_validation",
        F.coalesce("model_development_train", F.lit(False)).alias("model_development_train"),
        F.coalesce("model_development_test", F.lit(False)).alias("model_development_test"),
    )
    flag_daily(store, flags, now)
    daily = store.read("daily")
    for flag in ("model_development_train", "model_development_test"):
        members = SP.rows_in_split(daily, flag)
        store.replace_free(f"training_{flag}", training_rows(daily, members, num_days))
    train = FE.features_and_label(store.read_free("training_model_development_train"))
    model = fit_mlp_regressor(train, epochs=epochs, seed=seed)
    path = store.path("model")
    save_mlp(store.spark, model, path)
    reloaded = load_mlp(store.spark, path)
    test = FE.features_and_label(store.read_free("training_model_development_test"))
    return predict_mlp(reloaded, test).select("idx", "target", "prediction")


def append_ranking_history(store: TableStore) -> DataFrame:
    """Append each day's most-read and breakout lists to the ranking history."""
    snaps = PG.extract_rankings(store.read("landed_pages"))
    store.append("rankings", snaps)
    out = store.path("rankings_by_kind")
    store.read("rankings").write.mode("overwrite").partitionBy("kind").parquet(out)
    return store.read("rankings")


def daily_signals(store: TableStore, scorer, as_of: dt.date | str, threshold: float = 0.2, k: int = 5,
                  num_days: int = 60, min_signals: int = 2) -> DataFrame:
    """Score each symbol's newest point on a weekday, log the buys, and write the top list and digest.

    ``scorer`` maps a DataFrame with ``features`` to one with ``prediction``.
    Nothing is produced on a Saturday or Sunday.
    """
    day = dt.date.fromisoformat(str(as_of)[:10])
    symbols = store.read("symbols")
    if day.weekday() >= 5:
        empty = store.spark.createDataFrame([], "date date, symbol_id bigint, symbol string, score double")
        return empty
    daily = D.combine_daily(store.read("prices"), store.read("posts"))
    latest = FE.latest_points(daily, num_days).select("symbol_id", "date")
    feats = FE.feature_vectors(daily, num_days, members=latest)
    scores = scorer(feats).select("symbol_id", F.col("prediction").alias("score"))
    flagged = SG.apply_threshold(scores, threshold).persist()
    buys = flagged.where("buy").join(symbols.select("symbol_id", "symbol"), "symbol_id", "left").select(
        F.lit(day).alias("date"), "symbol_id", F.upper("symbol").alias("symbol"), "score"
    )
    store.append("signal_log", SG.signal_log_rows(buys, day))
    store.write_side("top_signals", SG.top_signals(scores, symbols, k))
    store.write_side("digest", SG.signal_digest(buys, min_signals))
    return buys


def audit_tables(store: TableStore) -> DataFrame:
    """Write the faulty rows of each stored table to a side table, and count them by rule."""
    symbols = store.read("symbols")
    names = sorted({table for table, _, _ in A.RULES})
    return A.audit_counts(store.spark, {n: store.once(f"faulty_{n}", A.faulty_rows(n, store.read(n), symbols)) for n in names})
