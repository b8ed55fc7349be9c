"""Catalog artists that a misspelt artist name most likely means.

Two names within two edits of each other have a common remainder after deleting up to
two characters from the beginning of each.  Names meet under hashes of these
remainders, and only names that meet are compared, so the join grows with the
number of names and not with its square.  A name has at most 106 remainders, however
long it is.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadence.functions.text import artist_match_key
from cadence.sources.stored import stored

MOST_EDITS = 2
BEGINNING = 14  # characters that remainders are made from


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def remainders(beginning: Column) -> Column:
    """The text itself and what is left of it without any one or two of its characters."""
    size = F.char_length(beginning)

    def without(i: Column, j: Column) -> Column:
        middle = beginning.substr(i + 1, F.greatest(j - i - 1, F.lit(0)))
        return F.concat(beginning.substr(F.lit(1), i - 1), middle, beginning.substr(j + 1, size))

    shorter = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(F.sequence(i, size), lambda j: without(i, j))))
    return F.array_distinct(F.concat(F.array(beginning), shorter))


def _meeting_points(names: DataFrame) -> DataFrame:
    beginnings = names.withColumn("beginning", F.substring("key", 1, BEGINNING))
    return beginnings.select("key", F.explode(remainders(F.col("beginning"))).alias("rest")).select("key", F.xxhash64("rest").alias("point"))


def suggest_artists(unmatched: DataFrame, songs: DataFrame) -> DataFrame:
    """For each (``genre``, ``artist``), the catalog artists with the fewest edits, at most MOST_EDITS.

    ``songs`` holds one row per song.  An edit inserts, deletes or replaces one
    character of the normalized names in composed Unicode form.  All artists that
    tie are suggested, each with its number of ``songs``; names that are empty after
    normalization take no part.
    """
    listed = stored(unmatched.select("genre", "artist", _composed(artist_match_key(F.col("artist"))).alias("key")).where("key != ''"), "unmatched-artists")
    spelt = songs.groupBy("artist_name").agg(F.count("*").alias("songs"))
    known = spelt.select(_composed(artist_match_key(F.col("artist_name"))).alias("key"), "songs").where("key != ''")
    known = stored(known.groupBy("key").agg(F.sum("songs").alias("songs")), "catalog-artists")
    wanted = _meeting_points(listed.select("key").distinct()).withColumnRenamed("key", "wanted")
    pairs = wanted.join(_meeting_points(known.select("key")), "point").where(F.abs(F.char_length("wanted") - F.char_length("key")) <= MOST_EDITS)
    near = pairs.select("wanted", "key").distinct().withColumn("distance", F.levenshtein("wanted", "key", MOST_EDITS)).where("distance >= 0")
    nearest = near.groupBy("wanted").agg(F.min("distance").alias("distance"))
    near = near.join(nearest, ["wanted", "distance"]).join(known, "key")
    return listed.withColumnRenamed("key", "wanted").join(near, "wanted").select("genre", "artist", F.col("key").alias("suggestion"), "distance", "songs")
