"""Lyrics-service catalog: latest fetches, title rules, top songs and matching.

The catalog holds one row per fetch of a song; a song can be fetched again
later with new popularity or lyrics, rows can repeat exactly and can arrive
late.  Every operator here works on the latest fetch per song.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import artist_match_key, first_quoted_span

# Title parts that mark live, remix or freestyle versions (matched ignoring case).
EXCLUDED_TITLE_TERMS = ("freestyle", "(remix)", "(live)")
SONGS_PER_ARTIST = 30


def latest_fetches(catalog: DataFrame) -> DataFrame:
    """One row per song_id: the fetch with the greatest fetched_at.

    An aggregate with ``max_by`` combines map-side before the shuffle, so
    repeated fetches of a song never travel more than once per partition.
    """
    others = [c for c in catalog.columns if c != "song_id"]
    return (
        catalog.groupBy("song_id")
        .agg(F.max_by(F.struct(*others), "fetched_at").alias("latest"))
        .select("song_id", *[F.col(f"latest.{c}").alias(c) for c in others])
    )


def title_is_excluded(title, terms=EXCLUDED_TITLE_TERMS):
    """True when the title contains one of the terms as a literal, ignoring case."""
    lowered = F.lower(title)
    hit = F.lit(False)
    for term in terms:
        hit = hit | F.coalesce(lowered.contains(term.lower()), F.lit(False))
    return hit


def exclude_titles(songs: DataFrame, terms=EXCLUDED_TITLE_TERMS) -> DataFrame:
    """Keep real songs whose titles are not live, remix or freestyle versions."""
    return songs.where(F.col("is_song") & ~title_is_excluded(F.col("title"), terms))


def top_songs(songs: DataFrame, by, k: int = SONGS_PER_ARTIST) -> DataFrame:
    """The k most popular songs per group, null popularity last, ties by song_id.

    With a literal k Spark plans a partial per-partition limit before the
    shuffle (WindowGroupLimit), so a group holding a large share of all songs
    sends at most k rows per map task.
    """
    order = Window.partitionBy(*by).orderBy(F.col("popularity").desc_nulls_last(), F.col("song_id"))
    return songs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def with_file_title(songs: DataFrame) -> DataFrame:
    """Add the storage title: the first double-quoted span of the display line."""
    return songs.withColumn("file_title", first_quoted_span(F.col("full_title")))


def match_artist_songs(artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Join listed (genre, artist) rows to catalog songs on the trimmed normalized name.

    An empty key matches nothing.  The join is an equi-join on the key; adaptive
    execution broadcasts the list side when it is small and splits a skewed
    artist's partition otherwise.
    """
    listed = artists.withColumn("key", artist_match_key(F.col("artist"))).where(F.col("key") != "")
    keyed = songs.withColumn("key", artist_match_key(F.col("artist_name")))
    return listed.join(keyed, "key").drop("key")


def unmatched_artists(artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Listed artists with no catalog song under their key (failed searches)."""
    keys = songs.select(artist_match_key(F.col("artist_name")).alias("key")).where(F.col("key") != "")
    listed = artists.withColumn("key", artist_match_key(F.col("artist")))
    return listed.join(keys, "key", "left_anti").select("genre", "artist")


def dedupe_titles(matched: DataFrame) -> DataFrame:
    """One song per (genre, file_title): the largest song_id, as later saves overwrite."""
    return (
        matched.where(F.col("file_title").isNotNull())
        .groupBy("genre", "file_title")
        .agg(F.max("song_id").alias("song_id"))
    )
