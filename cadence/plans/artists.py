"""Artist-list jobs: clean pasted pages and genre lists and write one list per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators import names
from cadence.sources.sinks import write_name_lists
from cadence.sources.stored import stored


def parse_and_write_pasted_lists(lines: DataFrame, out: str) -> DataFrame:
    """Names from pasted pages; writes one newline-joined list per genre under ``out``."""
    parsed = stored(names.parse_pasted_lists(lines), "parsed-lists")
    write_name_lists(parsed, out, "\n", order=("path", "line_no", "entry_no"))
    return parsed


def prepare_and_write_artist_lists(lines: DataFrame, out: str) -> DataFrame:
    """Distinct normalized artists per genre.

    Writes the per-genre duplicate report to ``out/report`` and one
    comma-joined list per genre under ``out/lists``; files not ending in
    '.txt' are skipped.
    """
    normalized = stored(names.normalize_names(names.read_artist_lists(lines)), "normalized-names")
    names.duplicate_report(normalized).write.mode("overwrite").parquet(f"{out}/report")
    artists = stored(names.distinct_artists(normalized), "artists")
    write_name_lists(artists.withColumnRenamed("artist", "name"), f"{out}/lists", ",")
    return artists


def read_written_list(spark, folder: str, separator: str) -> DataFrame:
    """Read lists written by write_name_lists back: genre, name (in file order)."""
    return (
        spark.read.option("lineSep", separator).text(folder)
        .select(F.col("genre"), F.col("value").alias("name"))
    )
