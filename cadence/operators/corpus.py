"""Lyric files under genre folders: the corpus, class sizes and per-genre caps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import file_name, parent_folder
from cadence.operators.ranking import exact_row_numbers

# A folder of artist-list files that sits beside the genre folders.
LIST_FOLDER = "all_artists"
CAP_SLACK = 1


def read_corpus(files: DataFrame) -> DataFrame:
    """One row per '.txt' lyric file: path, genre (parent folder), song (file name), text."""
    path = F.col("path")
    return files.where(path.endswith(".txt") & (parent_folder(path) != LIST_FOLDER)).select(
        "path", parent_folder(path).alias("genre"), file_name(path).alias("song"), "text")


def class_counts(files: DataFrame) -> DataFrame:
    """Files per genre folder, any extension, empty and unreadable files included."""
    folder = parent_folder(F.col("path"))
    return files.where(folder != LIST_FOLDER).groupBy(folder.alias("genre")).agg(F.count(F.lit(1)).alias("n"))


def smallest_class_size(counts: DataFrame) -> DataFrame:
    """One row: the smallest folder size, the cap on songs per genre."""
    return counts.agg(F.min("n").alias("min_files"))


def assign_group(df: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Attach the coarse group label of each row's genre; unknown genres get null.

    The genre map is a fixed ten-row lookup, so it is broadcast.
    """
    return df.join(F.broadcast(genre_map.select("genre", "group")), "genre", "left")


def cap_per_genre(candidates: DataFrame, min_files: DataFrame, slack: int = CAP_SLACK) -> DataFrame:
    """Keep the first m + slack candidates of each genre in path order.

    ``m`` comes from the raw folder sizes; ranks are exact and computed in
    range slices, so the largest genre is numbered by many tasks.
    """
    ranked = exact_row_numbers(candidates, ["path"], group=["genre"])
    limit = min_files.select((F.col("min_files") + slack).alias("limit"))
    return ranked.where(F.col("rank") <= limit.scalar()).withColumn("rank", F.col("rank").cast("int"))
