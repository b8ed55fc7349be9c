"""Cleaning of the per-song feature table before classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import delete_digit_runs, is_ascii_text

EXCLUDED_CLASSES = ("indie", "edm")
MIN_CLEANED_CHARS = 400


def exclude_classes(df: DataFrame, classes=EXCLUDED_CLASSES) -> DataFrame:
    """Drop rows whose genre is one of ``classes``; a null genre is kept."""
    return df.where(F.col("genre").isNull() | ~F.col("genre").isin(*classes))


def filter_ascii(df: DataFrame, column: str = "cleaned_lyrics") -> DataFrame:
    """Keep rows whose text is pure ASCII (as many characters as UTF-8 bytes)."""
    return df.where(is_ascii_text(F.col(column)))


def strip_digits(df: DataFrame, column: str = "cleaned_lyrics") -> DataFrame:
    """Delete digit runs, leaving the spaces around them."""
    return df.withColumn(column, delete_digit_runs(F.col(column)))


def truncate_to_shortest(df: DataFrame, column: str = "cleaned_lyrics") -> DataFrame:
    """Cut every non-null text to the length of the shortest one, even mid-word.

    The minimum is a scalar subquery: computed once, then applied by every task.
    """
    rows = df.where(F.col(column).isNotNull())
    shortest = rows.agg(F.min(F.char_length(column)).alias("m")).scalar()
    return rows.withColumn(column, F.col(column).substr(F.lit(1), shortest))


def truncate_to(df: DataFrame, length, column: str = "cleaned_lyrics") -> DataFrame:
    """Cut texts to ``length`` characters (a column); shorter texts stay whole, and with a null length all do."""
    text = F.col(column)
    return df.withColumn(column, text.substr(F.lit(1), F.coalesce(length, F.char_length(text))))


def clean_classifier_input(songs: DataFrame, classes=EXCLUDED_CLASSES) -> DataFrame:
    """Excluded genres out, non-ASCII and missing texts out, digits deleted, lengths equalized."""
    kept = filter_ascii(exclude_classes(songs, classes).where(F.col("cleaned_lyrics").isNotNull()))
    return truncate_to_shortest(strip_digits(kept)).select("song_id", "genre", "song", "group", "cleaned_lyrics")


def validation_problem(min_chars: int = MIN_CLEANED_CHARS):
    """The first data guard a feature row breaks, or null."""
    text = F.col("cleaned_lyrics")
    return (
        F.when(text.isNull(), "no_text")
        .when(F.char_length(text) < min_chars, "short")
        .when(~is_ascii_text(text), "non_ascii")
        .when(F.col("group").isNull(), "unknown_group")
    )


def validate_song_table(songs: DataFrame) -> DataFrame:
    """Every feature row with ``problem``: the first failed guard, null when valid."""
    return songs.withColumn("problem", validation_problem())
