"""Weekly genre charts, made from what the catalog knew at each week's end.

A fetch holds from its week until the week of the song's next one.  Such a span of
weeks is cut into the few aligned blocks of 1, 2, 4 ... weeks that cover it.  The best
songs of each block are kept, and a week's chart is chosen among those of the blocks
it lies in.  A song fetched once thus takes a few rows, not one for every week since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import artist_match_key
from cadence.sources.stored import stored

CHART_SONGS = 30
_DAY_MICROS = 86_400_000_000
_LEVELS = 13  # blocks of up to 4096 weeks


def week_of(time: Column) -> Column:
    """The number of a UTC week that begins on Monday; week 0 holds 1 January 1970."""
    return F.floor((F.floor(F.unix_micros(time) / _DAY_MICROS) + 3) / 7)


def _blocks(start: Column, end: Column) -> Column:
    """Aligned blocks (level, number) that cover the positions from start up to end."""
    found = []
    for level in range(_LEVELS):
        first, last = F.ceil(start / (1 << level)), F.floor(end / (1 << level))
        for is_part, number in ((first % 2 == 1, first), (last % 2 == 1, last - 1)):
            found.append(F.when((first < last) & is_part, F.struct(F.lit(level).alias("level"), number.alias("number"))))
    return F.array_compact(F.array(*found))


def _best(songs: DataFrame, by: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("popularity"), "song_id")
    return songs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def genre_charts(artists: DataFrame, catalog: DataFrame, most: int = CHART_SONGS) -> DataFrame:
    """The ``most`` most popular songs of each ``genre`` and ``week``, with their rank in the week before.

    Every week with a fetch has a chart.  It ranks each song by its latest fetch up to
    the week's end; a song whose latest fetch is no song or has no popularity is left
    out.  ``previous_rank`` is null for songs that were not in the chart before.
    """
    fetches = catalog.select("song_id", week_of(F.col("fetched_at")).alias("week"), F.struct("fetched_at", "artist_name", "is_song", "popularity").alias("fetch"))
    last = stored(fetches.groupBy("song_id", "week").agg(F.max_by("fetch", "fetch.fetched_at").alias("fetch")), "weekly-fetches")
    weeks = last.select("week").distinct().withColumn("at", F.row_number().over(Window.orderBy("week")) - 1)
    weeks = stored(weeks, "charted-weeks")
    n_weeks = weeks.count()
    following = F.lead("at").over(Window.partitionBy("song_id").orderBy("at"))
    known = last.join(F.broadcast(weeks), "week").withColumn("until", F.coalesce(following, F.lit(n_weeks)))
    known = known.where("fetch.is_song and fetch.popularity is not null").select("song_id", "at", "until", "fetch.popularity", artist_match_key(F.col("fetch.artist_name")).alias("key"))

    listed = artists.select("genre", artist_match_key(F.col("artist")).alias("key")).where("key != ''").distinct()
    placed = known.join(listed, "key").select("genre", "song_id", "popularity", F.explode(_blocks(F.col("at"), F.col("until"))).alias("block"))
    best = _best(placed.select("genre", "song_id", "popularity", "block.level", "block.number"), ["genre", "level", "number"], most).drop("rank")
    within = weeks.select("week", "at", F.posexplode(F.array(*(F.floor(F.col("at") / (1 << level)) for level in range(_LEVELS)))).alias("level", "number"))
    charts = _best(best.join(F.broadcast(within), ["level", "number"]), ["week", "genre"], most)

    before = Window.partitionBy("genre", "song_id").orderBy("at")
    previous = F.when(F.lag("at").over(before) == F.col("at") - 1, F.lag("rank").over(before))
    return charts.withColumn("previous_rank", previous).select(
        F.date_from_unix_date((F.col("week") * 7 - 3).cast("int")).alias("week"), "genre", "rank", "song_id", "popularity", "previous_rank")
