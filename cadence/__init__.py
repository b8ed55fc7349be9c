"""cadence: lyrics corpus preparation and genre classification as Spark jobs.

The package turns raw artist lists, lyrics-service search results and lyric
files into a per-song feature table, and trains and evaluates genre
classifiers on it.  Every operator is a function from DataFrames to
DataFrames; the work runs in Spark (Catalyst plans, shuffles, windows and
Structured Streaming), never on the driver.
"""

__version__ = "0.1.0"
