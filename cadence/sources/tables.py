"""Read the workload's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The workload's input tables, each stored as <folder>/<name>.parquet.
TABLES = (
    "list_lines", "song_catalog", "song_files", "genre_rows",
    "stop_words", "lemmas", "lexicon", "genre_map",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the workload; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
