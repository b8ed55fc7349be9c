"""Artist-list cleaning: pasted pages and per-genre list files to artist names.

Input rows are lines of list files (``path, line_no, line, layout``).  Genre
list files hold comma-separated or one-per-line names; pasted pages under a
``cleanup`` folder hold names among prose, alternating with rank lines, or
with rank prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import file_name, name_key, remove_suffix

# Lines of pasted prose pages that contain these (case-sensitive) are not names.
BANNED_PHRASES = ("The ", "added", "listed on")
NAME_MIN_CHARS = 4
NAME_MAX_CHARS = 39
RANK_PREFIX_CHARS = 5
CLEANUP_SUFFIXES = ("_page.txt", "_ranked.txt", "_numbered.txt")


def is_genre_list_file(path):
    """Genre list files end in '.txt' and are not pasted pages under cleanup/."""
    return path.endswith(".txt") & ~path.contains("/cleanup/")


def is_pasted_page(path):
    return path.contains("/cleanup/")


def list_genre(path):
    """The genre of a list file: its file name without the '.txt' suffix."""
    return remove_suffix(file_name(path), ".txt")


def page_genre(path):
    """The genre of a pasted page: its file name without the page-kind suffix."""
    name = file_name(path)
    out = name
    for suffix in CLEANUP_SUFFIXES:
        out = F.when(name.endswith(suffix), remove_suffix(name, suffix)).otherwise(out)
    return out


def filter_name_lines(lines: DataFrame, min_chars: int = NAME_MIN_CHARS, max_chars: int = NAME_MAX_CHARS,
                      banned=BANNED_PHRASES) -> DataFrame:
    """Prose lines that look like names: 4-39 characters, no digit, no banned phrase."""
    line = F.col("line")
    keep = F.char_length(line).between(min_chars, max_chars) & ~line.rlike(r"\p{Nd}")
    for phrase in banned:
        keep = keep & ~line.contains(phrase)
    return lines.where(keep)


def filter_short_lines(lines: DataFrame, max_chars: int = NAME_MAX_CHARS) -> DataFrame:
    """Drop empty lines and paragraphs: keep lines of 1 to 39 characters."""
    return lines.where(F.char_length("line").between(1, max_chars))


def take_alternate_lines(lines: DataFrame) -> DataFrame:
    """From rank, name, rank, name ... pages keep the name lines (odd line_no).

    A dangling rank line at the end is simply not kept.
    """
    return lines.where(F.col("line_no") % 2 == 1)


def strip_rank_prefix(lines: DataFrame, width: int = RANK_PREFIX_CHARS) -> DataFrame:
    """Split comma lists of 'NN - Name' entries and cut the rank prefix.

    Entries of ``width`` characters or fewer have no name and are dropped.
    """
    return (
        lines.select("*", F.posexplode(F.split("line", ",", -1)).alias("entry_no", "entry"))
        .where(F.char_length("entry") > width)
        .withColumn("name", F.col("entry").substr(width + 1, 1 << 30))
        .drop("entry")
    )


def parse_pasted_lists(lines: DataFrame) -> DataFrame:
    """Names from pasted pages: prose, ranked and rank-prefixed layouts.

    Returns ``path, line_no, entry_no, genre, name``; names are kept exactly.
    """
    pages = lines.where(is_pasted_page(F.col("path"))).withColumn("genre", page_genre(F.col("path")))
    prose = filter_name_lines(pages.where(F.col("layout") == "prose")).select(
        "path", "line_no", F.lit(0).alias("entry_no"), "genre", F.col("line").alias("name"))
    ranked = take_alternate_lines(pages.where(F.col("layout") == "ranked")).select(
        "path", "line_no", F.lit(0).alias("entry_no"), "genre", F.col("line").alias("name"))
    prefixed = strip_rank_prefix(pages.where(F.col("layout") == "rank_prefixed")).select(
        "path", "line_no", F.col("entry_no").cast("int"), "genre", "name")
    return prose.unionByName(ranked).unionByName(prefixed)


def read_artist_lists(lines: DataFrame) -> DataFrame:
    """Raw comma-separated entries of genre list files, nothing trimmed or dropped."""
    return lines.where(is_genre_list_file(F.col("path"))).select(
        "path", "line_no",
        F.posexplode(F.split("line", ",", -1)).alias("entry_no", "entry"),
    ).select("path", "line_no", F.col("entry_no").cast("int"), list_genre(F.col("path")).alias("genre"), "entry")


def normalize_names(entries: DataFrame) -> DataFrame:
    """Lower-case entries, drop empty ones, then delete quotes, dots, apostrophes, hyphens.

    Nothing is trimmed, so ' ab' and 'ab' stay distinct and '-' becomes ''.
    """
    return entries.where(F.col("entry") != "").select(
        "path", "line_no", "entry_no", "genre", name_key(F.col("entry")).alias("artist"))


def distinct_artists(names: DataFrame) -> DataFrame:
    """One row per (genre, artist); an artist may be listed in several genres."""
    return names.select("genre", "artist").distinct()


def duplicate_report(names: DataFrame) -> DataFrame:
    """Per genre: entries before and after removing duplicates."""
    return names.groupBy("genre").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("artist").alias("distinct_entries"),
    )


def approx_distinct_names(names: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per genre, a HyperLogLog estimate of distinct artists, capped by the entry count.

    Partial sketches merge across partitions, so a genre holding a third of
    all entries costs no more than any other.
    """
    return names.groupBy("genre").agg(
        F.least(
            F.approx_count_distinct("artist", rsd).cast("double"),
            F.count(F.lit(1)).cast("double"),
        ).alias("approx_artists"))


def prepare_artist_lists(lines: DataFrame) -> DataFrame:
    """Genre list files to distinct normalized (genre, artist) rows."""
    return distinct_artists(normalize_names(read_artist_lists(lines)))
