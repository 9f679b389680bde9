"""Named queries: each runs one operator or job over a folder of stored tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``, and returns a DataFrame.  Parameters keep their
documented defaults.  Jobs that write run against a fresh store folder under
the session's ``spark.checkpoint.dir``; their inputs are never modified.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from spikewatch.models.linear import fit_linear as _fit_linear
from spikewatch.operators import daily as D
from spikewatch.operators import features as FE
from spikewatch.operators import prices as PR
from spikewatch.operators import signals as SG
from spikewatch.operators import splits as SP
from spikewatch.plans import jobs
from spikewatch.session import run_dir
from spikewatch.sources import pages as PG
from spikewatch.sources.price_files import newest_files, read_price_csv as _read_price_csv
from spikewatch.sources.tables import TableStore, read_table

AS_OF = "2021-07-01"
NOW = "2021-07-01 00:00:00"
SEED = 0


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _store(spark: SparkSession, d: str, name: str) -> TableStore:
    return TableStore(spark, d, run_dir(spark, name))


def daily_table(spark: SparkSession, d: str) -> DataFrame:
    """The daily table built from stored prices and posts."""
    return D.combine_daily(_t(spark, d, "prices"), _t(spark, d, "posts"))


def labelled_daily(spark: SparkSession, d: str) -> DataFrame:
    """The daily table with spike targets."""
    return D.with_target(daily_table(spark, d))


# ---- pages and posts -------------------------------------------------------

def extract_posts(spark, d):
    return PG.extract_posts(_t(spark, d, "landed_pages"))


def board_head(spark, d):
    return PG.board_head(_t(spark, d, "landed_pages"))


def add_tombstones(spark, d):
    return PG.add_tombstones(_t(spark, d, "landed_pages"))


def load_board_pages(spark, d):
    new = jobs.load_board_pages(_store(spark, d, "load_board_pages"))
    return new.select("symbol_id", "post_number", "subject", "username", "post_time")


# ---- symbols ---------------------------------------------------------------


def register_symbols(spark, d):
    return jobs.register_requested(_store(spark, d, "register_symbols"), NOW).drop("symbol_id")


def extract_board_link(spark, d):
    return PG.extract_board_link(_t(spark, d, "landed_pages"))


def check_renames(spark, d):
    return jobs.check_renames(_store(spark, d, "check_renames"), NOW)


def onboard_symbols(spark, d):
    out = jobs.onboard_symbols(_store(spark, d, "onboard_symbols"), NOW, AS_OF)
    return out.select("symbol_id", "date", "ohlc_average", "dollar_volume", "num_posts", "defined_target", "pred_eligible")


# ---- prices ----------------------------------------------------------------

def read_price_csv(spark, d):
    return _read_price_csv(_t(spark, d, "price_files"))


def validate_price_rows(spark, d):
    v = PR.validate_price_rows(_read_price_csv(_t(spark, d, "price_files")), _t(spark, d, "symbols"))
    return v.select("ticker", "fetched_at", "line_no", "symbol_id", "date", "reject_reason")


def _filled(spark, d, fill_volume="carry"):
    rows = _read_price_csv(newest_files(_t(spark, d, "price_files")))
    validated = PR.validate_price_rows(rows, _t(spark, d, "symbols"))
    return PR.business_day_fill(PR.accepted_quotes(validated), AS_OF, fill_volume)


def business_day_fill(spark, d):
    return _filled(spark, d)


def new_price_rows(spark, d):
    return PR.new_price_rows(_filled(spark, d), _t(spark, d, "prices"))


def load_price_files(spark, d):
    return jobs.load_price_files(_store(spark, d, "load_price_files"), AS_OF)


def price_measures(spark, d):
    return PR.price_measures(_t(spark, d, "prices"))


def latest_dates(spark, d):
    return PR.latest_dates(_t(spark, d, "prices"))


def nth_date(spark, d):
    return PR.nth_date(_t(spark, d, "prices"), 160)


def rows_per_symbol(spark, d):
    return PR.rows_per_symbol(_t(spark, d, "prices"))


def symbols_with_history(spark, d):
    return PR.symbols_with_history(_t(spark, d, "prices"), 60)


def stored_keys(spark, d):
    return PR.stored_keys(_t(spark, d, "posts"), _t(spark, d, "prices"))


# ---- daily table and target ------------------------------------------------

def daily_post_counts(spark, d):
    return D.daily_post_counts(_t(spark, d, "posts"))


def combine_daily(spark, d):
    return daily_table(spark, d)


def forward_averages(spark, d):
    return D.forward_averages(daily_table(spark, d))


def define_target(spark, d):
    """Build the daily table, write the targets into it by key, and read them back."""
    store = _store(spark, d, "define_target")
    jobs.build_daily(store, NOW)
    jobs.label_daily(store, NOW)
    return store.read("daily").select("symbol_id", "date", "defined_target")


def daily_refresh(spark, d):
    out = jobs.daily_refresh(_store(spark, d, "daily_refresh"), AS_OF, NOW, "all")
    return out.select("symbol_id", "date", "ohlc_average", "dollar_volume", "num_posts", "defined_target")


def symbol_history(spark, d):
    return FE.symbol_history(daily_table(spark, d), 7)


def recent_points(spark, d):
    return FE.recent_points(daily_table(spark, d), "2021-06-01", 100)


def latest_points(spark, d):
    return FE.latest_points(daily_table(spark, d), 60)


def point_history(spark, d):
    daily = daily_table(spark, d)
    anchors = daily.where(
        (F.col("date") >= F.lit("2021-06-01").cast("date"))
        & (F.col("date") <= F.lit("2021-06-30").cast("date"))
        & (F.dayofweek("date") == 6)
    ).select("symbol_id", "date")
    return FE.point_history(daily, anchors, 60)


# ---- features and splits ---------------------------------------------------

def trailing_windows(spark, d):
    return FE.trailing_windows(daily_table(spark, d), 60)


def feature_vectors(spark, d):
    return FE.feature_vectors(labelled_daily(spark, d), 60)


def mark_ineligible(spark, d):
    return FE.mark_ineligible(daily_table(spark, d), 60)


def block_averages(spark, d):
    """Block means of 1,200-day windows, over the archived and the stored quotes."""
    prices = PR.with_archive(_t(spark, d, "prices"), _t(spark, d, "price_archive"))
    return FE.block_averages(D.combine_daily(prices, _t(spark, d, "posts")), 1200, 12)


def trim_warmup(spark, d):
    return FE.trim_warmup(labelled_daily(spark, d), 60, 100)


def working_split(spark, d, seed: int = SEED):
    return SP.working_split(FE.trim_warmup(labelled_daily(spark, d)), seed)


def development_split(spark, d, seed: int = SEED):
    work = working_split(spark, d, seed)
    return SP.development_split(work.where("working_train"), seed)


def split_flags(spark, d, seed: int = SEED) -> DataFrame:
    """Working and development flags of every usable row."""
    work = working_split(spark, d, seed)
    dev = SP.development_split(work.where("working_train"), seed)
    return work.join(dev, ["symbol_id", "date"], "left").select(
        "symbol_id", "date", "working_train", "working_validation",
        F.coalesce("model_development_train", F.lit(False)).alias("model_development_train"),
        F.coalesce("model_development_test", F.lit(False)).alias("model_development_test"),
    )


def rows_in_split(spark, d):
    return SP.rows_in_split(split_flags(spark, d), "working_train")


def model_rows(spark, d, seed: int = SEED, num_days: int = 60) -> DataFrame:
    """Feature rows of the development split: features, target and the two flags."""
    daily = labelled_daily(spark, d)
    dev = development_split(spark, d, seed)
    return FE.feature_vectors(daily, num_days, members=dev)


def reusable_model_rows(spark: SparkSession, d: str) -> DataFrame:
    """:func:`model_rows` for models that pass over them several times; each pass builds the features anew from the persisted days."""
    return FE.windows_of(FE.reusable(FE.histories(labelled_daily(spark, d), members=development_split(spark, d))))


def training_table(spark, d):
    daily = labelled_daily(spark, d)
    members = SP.rows_in_split(split_flags(spark, d), "model_development_train")
    return jobs.training_rows(daily, members)


def undersample_targets(spark, d):
    rows = model_rows(spark, d).where("model_development_train")
    return SP.undersample_targets(rows, SEED).select("symbol_id", "date", "target")


def _labelled(spark, d, cut: float = 0.0) -> DataFrame:
    """Every feature row with a known target, labelled."""
    return SP.label_rows(FE.feature_vectors(labelled_daily(spark, d)), cut)


def undersample_class(spark, d, percentage: float = 0.25):
    return SP.undersample_class(_labelled(spark, d), percentage, SEED).select("symbol_id", "date", "label")


def oversample_class(spark, d, times: int = 3):
    return SP.oversample_class(_labelled(spark, d), times).select("symbol_id", "date", "copy", "label")


# ---- models ----------------------------------------------------------------

def _dev(spark, d):
    rows = reusable_model_rows(spark, d)
    return rows.where("model_development_train"), rows.where("model_development_test")


def fit_linear(spark, d):
    train, test = _dev(spark, d)
    model = _fit_linear(train)
    return model.predict(test).select("symbol_id", "date", "prediction")


def _classifier_data(spark, d, cut: float = 0.0):
    rows = SP.label_rows(reusable_model_rows(spark, d), cut)
    return rows.where("model_development_train"), rows.where("model_development_test")


# Every classifier with its settings, and how many of the newest prices it sees (all measures if None).
CLASSIFIERS = {
}


# Independent model fits a sweep runs at once.  Each MLlib fit is a chain of
# small jobs; running several from separate threads (as MLlib's own tuning
# does with its ``parallelism`` setting) lets them share the executors.
SWEEP_PARALLELISM = 4


def fit_concurrently(fits: dict[str, Callable[[], object]], parallelism: int = SWEEP_PARALLELISM) -> dict[str, object]:
    """Run each zero-argument fit in a thread pool and return the fitted models by name."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {name: pool.submit(fit) for name, fit in fits.items()}
        return {name: f.result() for name, f in futures.items()}


# Half-years that are tested, each with a model of what was known before.
FOLDS = ("2019-07-01", "2020-01-01", "2020-07-01", "2021-01-01")


def train_model(spark, d):
    store = _store(spark, d, "train_model")
    store.replace("daily", labelled_daily(spark, d))
    return jobs.train_model(store, SEED)


# ---- messages and rankings -------------------------------------------------

def extract_messages(spark, d):
    return PG.extract_messages(_t(spark, d, "landed_pages"))


def message_status(spark, d):
    return PG.message_status(_t(spark, d, "landed_pages"))


def incomplete_messages(spark, d):
    return PG.incomplete_messages(_t(spark, d, "landed_pages"))


def load_messages(spark, d):
    return jobs.load_messages(_store(spark, d, "load_messages"), NOW)


def extract_rankings(spark, d):
    return PG.extract_rankings(_t(spark, d, "landed_pages"))


def append_ranking_history(spark, d):
    return jobs.append_ranking_history(_store(spark, d, "append_ranking_history"))


# ---- gaps, deleted posts, posters, faults ------------------------------------


def audit_tables(spark, d):
    """Rows of the stored tables that break each declared limit or key."""
    return jobs.audit_tables(_store(spark, d, "audit_tables"))


# ---- streams ---------------------------------------------------------------

def _stream_source(d: str, name: str) -> str:
    """A pattern that only ``<name>.parquet`` matches: a stream reads a folder or a pattern, but not the path of one file."""
    return f"{d}/{name}.parque[t]"


def stream_post_counts(spark, d):
    """Run the streaming post count over the stored posts until caught up, and read its result."""
    from spikewatch.streaming import jobs as ST

    base = run_dir(spark, "stream_post_counts")
    q = ST.stream_post_counts(spark, _stream_source(d, "posts"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return ST.read_post_counts(spark, f"{base}/out")


def stream_messages(spark, d):
    """Run the streaming sentiment backfill over the landed pages until caught up."""
    from spikewatch.streaming import jobs as ST

    base = run_dir(spark, "stream_messages")
    q = ST.stream_messages(
        spark, _stream_source(d, "landed_pages"), _t(spark, d, "messages"), _t(spark, d, "lexicon"), f"{base}/out", f"{base}/checkpoint",
    )
    q.awaitTermination()
    return ST.read_stream_messages(spark, f"{base}/out").select(
        "status", "message_id", "board_code", "post_number", "sentiment_polarity", "sentiment_subjectivity",
        "message_date", "error_message",
    )
