"""spikewatch: price-spike signals for thinly traded stocks, built on Spark.

The library turns landed quote files and message-board pages into a daily
table per symbol, labels the days that precede a price spike, builds
trailing-window features and reproducible splits, fits and evaluates models,
and scores new days.  Every operator takes and returns DataFrames and works on
all symbols at once.

Subpackages
-----------
sources    reading tables, quote files and landed HTML pages
functions  column expressions (text cleaning, parsing, scaling)
operators  DataFrame transforms (prices, posts, daily table, target, features,
           splits, symbols, messages, sentiment, rankings, metrics, signals)
models     distributed model fitting and scoring
plans      end-to-end jobs and the named queries that run them over a folder
           of tables
streaming  Structured Streaming forms of the incremental loads
"""

__version__ = "0.1.0"
