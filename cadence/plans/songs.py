"""Song collection: top songs of listed artists, stored as a corpus by genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators import catalog, names
from cadence.sources.sinks import write_partitioned
from cadence.sources.stored import stored

CORPUS_COLUMNS = ("genre", "file_title", "song_id", "artist_name", "lyrics")


def without_lyrics(fetches: DataFrame) -> DataFrame:
    """The latest fetch per song with ``has_lyrics`` in place of the lyrics, which are not moved."""
    return catalog.latest_fetches(fetches.withColumn("has_lyrics", F.col("lyrics").isNotNull()).drop("lyrics"))


def choose_songs(artists: DataFrame, latest: DataFrame) -> DataFrame:
    """The most popular songs left per listed artist, with ``storable``: whether title and lyrics exist."""
    matched = catalog.match_artist_songs(artists, catalog.exclude_titles(latest))
    top = catalog.with_file_title(catalog.top_songs(matched, ["genre", "artist"]))
    return top.withColumn("storable", F.col("file_title").isNotNull() & F.col("has_lyrics"))


def last_saved(chosen: DataFrame) -> DataFrame:
    """One row per (genre, file_title): the largest song_id, even across artists."""
    return chosen.where("storable").groupBy("genre", "file_title").agg(
        F.max_by(F.struct("song_id", "artist_name"), "song_id").alias("w")).select("genre", "file_title", "w.*")


def collect_songs(artists: DataFrame, fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The corpus rows and the rows that could not be stored.

    ``artists`` are (genre, artist) list rows, ``fetches`` catalog rows with or
    without older fetches.  Matching, exclusions and the top 30 per (genre,
    listed artist) come first; songs without a storage title or lyrics are then
    not stored, and per (genre, file_title) the largest song_id wins.  Lyrics
    are read for the songs that are kept.
    """
    chosen = stored(choose_songs(artists, without_lyrics(fetches)).select(
        "genre", "artist", "song_id", "artist_name", "title", "full_title", "file_title", "storable"), "chosen-songs")
    kept = stored(last_saved(chosen), "kept-songs")
    lyrics = catalog.latest_fetches(
        fetches.select("song_id", "fetched_at", "lyrics").join(kept.select("song_id").distinct(), "song_id", "left_semi"))
    corpus = kept.join(lyrics, "song_id").select(*CORPUS_COLUMNS)
    return corpus, chosen.where(~F.col("storable")).select("genre", "artist", "song_id", "title", "full_title")


def collect_and_store_songs(lines: DataFrame, catalog_rows: DataFrame, out: str) -> DataFrame:
    """Run collect_songs over the whole catalog and store the corpus by genre.

    Writes ``out/corpus`` partitioned by genre (only the genres present are
    replaced), ``out/unstored`` and ``out/unmatched_artists``.  The result is
    deterministic, so a rerun after a stop writes the same corpus.
    """
    artists = stored(names.prepare_artist_lists(lines), "artists")
    corpus, unstored = collect_songs(artists, catalog_rows)
    corpus = stored(corpus, "corpus")
    write_partitioned(corpus, f"{out}/corpus", "genre")
    unstored.write.mode("overwrite").parquet(f"{out}/unstored")
    catalog.unmatched_artists(artists, catalog_rows).write.mode("overwrite").parquet(f"{out}/unmatched_artists")
    return corpus


def collection_report(artists: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per genre, how many listed artists and songs each step of the collection keeps or loses.

    Songs are counted once per genre, also when two spellings of an artist find them.
    """
    latest = stored(without_lyrics(fetches), "latest-songs")
    chosen = stored(choose_songs(artists, latest).select(
        "genre", "song_id", "artist_name", "file_title", "storable").distinct(), "chosen-songs")
    steps = [
        artists.groupBy("genre").agg(F.count(F.lit(1)).alias("artists")),
        catalog.unmatched_artists(artists, latest).groupBy("genre").agg(F.count(F.lit(1)).alias("unmatched_artists")),
        catalog.match_artist_songs(artists, latest).groupBy("genre").agg(F.count_distinct("song_id").alias("matched_songs")),
        chosen.groupBy("genre").agg(F.count(F.lit(1)).alias("chosen_songs"),
                                    F.count_if(~F.col("storable")).alias("unstorable_songs")),
        last_saved(chosen).groupBy("genre").agg(F.count(F.lit(1)).alias("stored_songs")),
    ]
    report = steps[0]
    for step in steps[1:]:
        report = report.join(step, "genre", "left")
    report = report.na.fill(0)
    overwritten = F.col("chosen_songs") - F.col("unstorable_songs") - F.col("stored_songs")
    return report.select("genre", "artists", "unmatched_artists", "matched_songs", "chosen_songs", "unstorable_songs",
                         overwritten.alias("overwritten_songs"), "stored_songs")


def label_conflicts(corpus: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Songs stored under genres of different coarse groups; genres without a group do not count."""
    labelled = corpus.select("song_id", "artist_name", "file_title", "genre").join(genre_map.select("genre", "group"), "genre")
    return labelled.groupBy("song_id").agg(
        F.min("artist_name").alias("artist_name"), F.min("file_title").alias("file_title"),
        F.array_sort(F.collect_set("genre")).alias("genres"), F.count_distinct("group").alias("groups"),
    ).where("groups > 1").drop("groups")
