"""The whole study: artist lists to evaluation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.plans.artists import prepare_and_write_artist_lists
from cadence.plans.classify import classify_genres
from cadence.plans.song_table import build_song_table
from cadence.plans.songs import collect_songs
from cadence.sources.sinks import write_partitioned
from cadence.sources.stored import stored


def full_genre_study(lines: DataFrame, catalog_rows: DataFrame, stop_words: DataFrame, lemmas: DataFrame,
                     lexicon: DataFrame, context_words: DataFrame, genre_map: DataFrame, seed: int, out: str) -> DataFrame:
    """Clean lists, collect songs, build the feature table, classify and report.

    The collected corpus becomes the lyric files of the feature table (path
    ``corpus/<genre>/<file_title>.txt``).  Intermediate tables are written
    under ``out``; the per-model classification reports are returned.
    """
    artists = prepare_and_write_artist_lists(lines, f"{out}/artist_lists")
    corpus, _ = collect_songs(artists, catalog_rows)
    corpus = stored(corpus, "corpus")
    write_partitioned(corpus, f"{out}/corpus", "genre")
    files = corpus.select(
        F.concat(F.lit("corpus/"), F.col("genre"), F.lit("/"), F.col("file_title"), F.lit(".txt")).alias("path"),
        F.col("lyrics").alias("text"))
    table = build_song_table(files, stop_words, lemmas, lexicon, context_words, genre_map, seed)
    table = stored(table.withColumn("song_id", F.xxhash64("path")), "song-table")
    table.write.mode("overwrite").parquet(f"{out}/song_table")
    reports, confusion, _ = classify_genres(table, genre_map, seed)
    confusion.write.mode("overwrite").parquet(f"{out}/confusion")
    return reports
