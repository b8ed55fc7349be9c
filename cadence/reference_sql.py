"""Reference SQL for jobs whose results are fully determined.

Each statement runs in DuckDB over the input tables registered as views under
their own names and states what the job of the same name returns.  Tests
compare every job with its statement.  Seeded jobs use the seed 42,
and the shuffle 43, so that its order is not that of the splits.
"""

from __future__ import annotations

from cadence.functions.text import WHITESPACE_CLASS

WS = f"[{WHITESPACE_CLASS}]"

# The latest fetch of every catalog song.
LATEST_SONGS = """latest AS (
    SELECT * FROM song_catalog
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY fetched_at DESC) = 1
)"""

PROSE_NAME_LINES = r"""
SELECT line_id, path, line_no, line FROM list_lines
WHERE layout = 'prose' AND length(line) BETWEEN 4 AND 39 AND NOT regexp_matches(line, '\p{Nd}')
  AND position('The ' IN line) = 0 AND position('added' IN line) = 0 AND position('listed on' IN line) = 0
"""

SHORT_PROSE_LINES = """
SELECT line_id, path, line_no, line FROM list_lines
WHERE layout = 'prose' AND length(line) BETWEEN 1 AND 39
"""

RANKED_NAME_LINES = """
SELECT line_id, path, line_no, line FROM list_lines WHERE layout = 'ranked' AND line_no % 2 = 1
"""

RANK_PREFIX_STRIPPED = """
WITH s AS (SELECT line_id, string_split(line, ',') AS parts FROM list_lines WHERE layout = 'rank_prefixed'),
e AS (SELECT line_id, parts, generate_subscripts(parts, 1) AS i FROM s)
SELECT line_id, CAST(i - 1 AS INTEGER) AS entry_no, substring(parts[i], 6) AS name
FROM e WHERE length(parts[i]) > 5
"""

_LIST_ENTRIES = r"""entries AS (
    SELECT path, line_no, CAST(i - 1 AS INTEGER) AS entry_no, genre, parts[i] AS entry FROM (
        SELECT path, line_no, parts, generate_subscripts(parts, 1) AS i,
               regexp_replace(regexp_extract(path, '[^/]*$'), '\.txt$', '') AS genre
        FROM (SELECT path, line_no, string_split(line, ',') AS parts FROM list_lines
              WHERE ends_with(path, '.txt') AND position('/cleanup/' IN path) = 0)
    )
)"""

_NORMALIZED = """normalized AS (
    SELECT path, line_no, entry_no, genre, translate(lower(entry), '".''-', '') AS artist
    FROM entries WHERE entry <> ''
)"""

RAW_LIST_ENTRIES = f"WITH {_LIST_ENTRIES} SELECT * FROM entries"

NORMALIZED_LIST_ENTRIES = f"WITH {_LIST_ENTRIES}, {_NORMALIZED} SELECT * FROM normalized"

LIST_DUPLICATES_PER_GENRE = f"""WITH {_LIST_ENTRIES}, {_NORMALIZED}
SELECT genre, count(*) AS entries, count(DISTINCT artist) AS distinct_entries FROM normalized GROUP BY genre"""

DISTINCT_LISTED_ARTISTS = f"WITH {_LIST_ENTRIES}, {_NORMALIZED} SELECT DISTINCT genre, artist FROM normalized"

_KEPT_TITLES = """kept AS (
    SELECT * FROM latest
    WHERE is_song AND NOT coalesce(contains(lower(title), 'freestyle') OR contains(lower(title), '(remix)')
                                   OR contains(lower(title), '(live)'), false)
)"""

SONGS_WITHOUT_EXCLUDED_TITLES = f"WITH {LATEST_SONGS}, {_KEPT_TITLES} SELECT song_id, artist_name, title FROM kept"

TOP_SONGS_PER_ARTIST = f"""WITH {LATEST_SONGS}, {_KEPT_TITLES}
SELECT song_id, artist_name, popularity, CAST(rank AS INTEGER) AS rank FROM (
    SELECT song_id, artist_name, popularity,
           row_number() OVER (PARTITION BY artist_name ORDER BY popularity DESC NULLS LAST, song_id) AS rank
    FROM kept)
WHERE rank <= 30"""

_FILE_TITLE = """CASE WHEN len(string_split(split_part(full_title, chr(10), 1), '"')) >= 3
     THEN string_split(split_part(full_title, chr(10), 1), '"')[2] END"""

STORAGE_TITLES = f"WITH {LATEST_SONGS} SELECT song_id, {_FILE_TITLE} AS file_title FROM latest"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


_MATCHED = f"""artists AS (SELECT DISTINCT genre, artist FROM normalized),
matched AS (
    SELECT a.genre, a.artist, l.song_id, l.artist_name, l.full_title
    FROM artists a JOIN latest l
      ON {_trim('a.artist')} = {_trim(chr(10) + "translate(lower(l.artist_name), '\".''-', '')")}
    WHERE {_trim('a.artist')} <> ''
)"""

LISTED_ARTIST_SONGS = f"""WITH {LATEST_SONGS}, {_LIST_ENTRIES}, {_NORMALIZED}, {_MATCHED}
SELECT genre, artist, song_id, artist_name FROM matched"""

ARTISTS_WITHOUT_SONGS = f"""WITH {LATEST_SONGS}, {_LIST_ENTRIES}, {_NORMALIZED}, {_MATCHED}
SELECT genre, artist FROM artists EXCEPT SELECT genre, artist FROM matched"""

ONE_SONG_PER_GENRE_TITLE = f"""WITH {LATEST_SONGS}, {_LIST_ENTRIES}, {_NORMALIZED}, {_MATCHED}
SELECT genre, file_title, max(song_id) AS song_id FROM (SELECT genre, song_id, {_FILE_TITLE} AS file_title FROM matched)
WHERE file_title IS NOT NULL GROUP BY genre, file_title"""

_FOLDER = "regexp_extract(path, '([^/]*)/[^/]*$', 1)"

CORPUS_SONGS = f"""SELECT path, {_FOLDER} AS genre, regexp_extract(path, '[^/]*$') AS song, text FROM song_files
WHERE ends_with(path, '.txt') AND {_FOLDER} <> 'all_artists'"""

FILES_PER_GENRE_FOLDER = f"""SELECT {_FOLDER} AS genre, count(*) AS n FROM song_files
WHERE {_FOLDER} <> 'all_artists' GROUP BY 1"""

SMALLEST_GENRE_FOLDER = f"SELECT min(n) AS min_files FROM ({FILES_PER_GENRE_FOLDER})"

GROUP_OF_CORPUS_GENRES = f"""SELECT c.genre, m."group" FROM (SELECT DISTINCT genre FROM ({CORPUS_SONGS})) c
LEFT JOIN genre_map m ON c.genre = m.genre"""

ROWS_OUTSIDE_EXCLUDED_GENRES = """
SELECT song_id, genre FROM genre_rows WHERE genre IS NULL OR genre NOT IN ('indie', 'edm')
"""

ASCII_ROWS = "SELECT song_id FROM genre_rows WHERE length(cleaned_lyrics) = strlen(cleaned_lyrics)"

LYRICS_WITHOUT_DIGITS = r"""
SELECT song_id, regexp_replace(cleaned_lyrics, '\p{Nd}+', '', 'g') AS cleaned_lyrics FROM genre_rows
"""

LYRICS_CUT_TO_SHORTEST = """
SELECT song_id, substring(cleaned_lyrics, 1, (SELECT min(length(cleaned_lyrics)) FROM genre_rows)) AS cleaned_lyrics
FROM genre_rows WHERE cleaned_lyrics IS NOT NULL
"""

LONG_ENOUGH_ROWS = "SELECT song_id, genre FROM genre_rows WHERE length(cleaned_lyrics) >= 400"

FIRST_FAILED_GUARD = """
SELECT song_id, CASE WHEN cleaned_lyrics IS NULL THEN 'no_text'
                     WHEN length(cleaned_lyrics) < 400 THEN 'short'
                     WHEN length(cleaned_lyrics) <> strlen(cleaned_lyrics) THEN 'non_ascii'
                     WHEN "group" IS NULL THEN 'unknown_group' END AS problem
FROM genre_rows
"""

_CLEANED = r"""digits_out AS (
    SELECT song_id, genre, song, "group", regexp_replace(cleaned_lyrics, '\p{Nd}+', '', 'g') AS cleaned_lyrics
    FROM genre_rows
    WHERE (genre IS NULL OR genre NOT IN ('indie', 'edm')) AND cleaned_lyrics IS NOT NULL
      AND length(cleaned_lyrics) = strlen(cleaned_lyrics)
),
cleaned AS (
    SELECT song_id, genre, song, "group",
           substring(cleaned_lyrics, 1, (SELECT min(length(cleaned_lyrics)) FROM digits_out)) AS cleaned_lyrics
    FROM digits_out
)"""

CLASSIFIER_INPUT = f"WITH {_CLEANED} SELECT * FROM cleaned"

_BALANCED = """labelled AS (SELECT * FROM cleaned WHERE "group" IS NOT NULL),
balanced AS (
    SELECT * FROM labelled
    QUALIFY row_number() OVER (PARTITION BY genre ORDER BY song_id)
            <= (SELECT min(n) FROM (SELECT count(*) AS n FROM labelled GROUP BY genre))
)"""

BALANCED_ROWS = f'WITH {_CLEANED}, {_BALANCED} SELECT song_id, genre, "group" FROM balanced'


def _hash_key(seed: int, key: str) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"


SHUFFLED_BALANCED_ROWS = f"""WITH {_CLEANED}, {_BALANCED}
SELECT song_id, genre, "group", row_number() OVER (ORDER BY {_hash_key(43, 'song_id')}, song_id) - 1 AS position
FROM balanced"""

BERNOULLI_SPLIT = f"""WITH {_CLEANED}, {_BALANCED}
SELECT song_id, "group", cleaned_lyrics, {_hash_key(42, 'song_id')} / 4294967296.0 < 0.8 AS is_train FROM balanced"""

EXACT_SPLIT = f"""
SELECT song_id, CAST(row_number() OVER (ORDER BY {_hash_key(42, 'song_id')}, song_id)
                     <= ceil(0.8 * (SELECT count(*) FROM genre_rows)) AS INTEGER) AS "isTraining"
FROM genre_rows"""

TRAINING_CLASS_WEIGHTS = """
WITH t AS (SELECT "group" FROM genre_rows
           WHERE "group" IN (1, 2, 3, 6) AND cleaned_lyrics IS NOT NULL AND "isTraining" = 1),
c AS (SELECT "group", count(*) AS n_c FROM t GROUP BY 1)
SELECT "group", n_c, (SELECT count(*) FROM t) / ((SELECT count(*) FROM c) * 1.0) / n_c AS weight FROM c
"""

_TERMS = r"""tokens AS (
    SELECT song_id, regexp_extract_all(lower(cleaned_lyrics), '[\p{L}\p{N}_]{2,}') AS t
    FROM genre_rows WHERE cleaned_lyrics IS NOT NULL
),
terms AS (
    SELECT song_id, unnest(t || [t[i] || ' ' || t[i + 1] FOR i IN range(1, len(t))]) AS term FROM tokens
),
counts AS (SELECT song_id, term, count(*) AS n FROM terms GROUP BY song_id, term)"""

TERM_COUNTS = f"WITH {_TERMS} SELECT song_id, term, n FROM counts"

QUERIES = {
    "filter_name_lines": PROSE_NAME_LINES,
    "filter_short_lines": SHORT_PROSE_LINES,
    "take_alternate_lines": RANKED_NAME_LINES,
    "strip_rank_prefix": RANK_PREFIX_STRIPPED,
    "read_artist_lists": RAW_LIST_ENTRIES,
    "normalize_names": NORMALIZED_LIST_ENTRIES,
    "duplicate_report": LIST_DUPLICATES_PER_GENRE,
    "prepare_artist_lists": DISTINCT_LISTED_ARTISTS,
    "exclude_titles": SONGS_WITHOUT_EXCLUDED_TITLES,
    "top_songs_per_artist": TOP_SONGS_PER_ARTIST,
    "extract_title": STORAGE_TITLES,
    "match_artist_songs": LISTED_ARTIST_SONGS,
    "unmatched_artists": ARTISTS_WITHOUT_SONGS,
    "dedupe_titles": ONE_SONG_PER_GENRE_TITLE,
    "read_corpus": CORPUS_SONGS,
    "class_counts": FILES_PER_GENRE_FOLDER,
    "smallest_class_size": SMALLEST_GENRE_FOLDER,
    "assign_group": GROUP_OF_CORPUS_GENRES,
    "exclude_classes": ROWS_OUTSIDE_EXCLUDED_GENRES,
    "filter_ascii": ASCII_ROWS,
    "strip_digits": LYRICS_WITHOUT_DIGITS,
    "truncate_to_shortest": LYRICS_CUT_TO_SHORTEST,
    "filter_min_length": LONG_ENOUGH_ROWS,
    "validate_song_table": FIRST_FAILED_GUARD,
    "clean_classifier_input": CLASSIFIER_INPUT,
    "balance_classes": BALANCED_ROWS,
    "shuffle_rows": SHUFFLED_BALANCED_ROWS,
    "split_bernoulli": BERNOULLI_SPLIT,
    "split_exact": EXACT_SPLIT,
    "balanced_class_weights": TRAINING_CLASS_WEIGHTS,
    "ngram_counts": TERM_COUNTS,
}
