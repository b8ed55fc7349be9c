"""Line structure of lyric files: lines, valid lines, sections and joined lyrics.

Per-song work stays inside array columns, so none of it shuffles; lines are
exploded only for the per-line views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import is_valid_lyric_line, lines_of, section_count


def with_lines(corpus: DataFrame) -> DataFrame:
    """Add ``lines``: the ordered lines of each song with text."""
    return corpus.where(F.col("text").isNotNull()).withColumn("lines", lines_of(F.col("text")))


def split_lines(corpus: DataFrame) -> DataFrame:
    """One row per line: path, 0-based line_no, line."""
    return with_lines(corpus).select("path", F.posexplode("lines").alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("int"))


def filter_lyric_lines(lines: DataFrame) -> DataFrame:
    """Keep lines worth analysing; empty lines stay, headings and notes go."""
    return lines.where(is_valid_lyric_line(F.col("line")))


def line_features(corpus: DataFrame) -> DataFrame:
    """Per song with text: line_cnt, verse_chorus_cnt and lyric_lines, plus valid_lines.

    Sections are counted on the raw lines, the other two on the valid ones;
    valid lines are joined by single spaces, case kept.
    """
    with_arrays = with_lines(corpus).withColumn("valid_lines", F.filter("lines", is_valid_lyric_line))
    return with_arrays.select(
        *[c for c in corpus.columns if c != "text"],
        F.size("valid_lines").alias("line_cnt"),
        section_count(F.col("lines")).alias("verse_chorus_cnt"),
        F.array_join("valid_lines", " ").alias("lyric_lines"),
        "valid_lines",
    )


def count_sections(corpus: DataFrame) -> DataFrame:
    """Per song with text: the number of verse and chorus sections."""
    return with_lines(corpus).select("path", section_count(F.col("lines")).alias("verse_chorus_cnt"))


def assemble_lyrics(corpus: DataFrame) -> DataFrame:
    """Per song with text: count of valid lines and those lines joined by one space."""
    return line_features(corpus).select("path", "line_cnt", "lyric_lines")


def line_structure_features(corpus: DataFrame) -> DataFrame:
    """Per song with text: genre, song, line_cnt, verse_chorus_cnt and lyric_lines."""
    return line_features(corpus).select("path", "genre", "song", "line_cnt", "verse_chorus_cnt", "lyric_lines")
