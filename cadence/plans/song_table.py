"""The per-song feature table, built from lyric files.

Steps, in order: lines and sections of each file, valid lines, the cleaned
text (tokens without stop words, noun lemmas), the 400-character guard, the
per-genre cap of m + 1 songs (m the smallest raw genre folder), sentiment
shares of the valid lines, the coarse group label and an exact 80/20 split.
All per-song work stays in the song's row; the cap and the split are exact
ranks computed in range slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.operators import corpus as corpus_ops
from cadence.operators import lines, sampling, sentiment, words
from cadence.operators.ranking import first_of_each
from cadence.sources.sinks import write_csv_table
from cadence.sources.stored import stored

FEATURE_COLUMNS = (
    "path", "genre", "song", "group", "lyric_lines", "cleaned_lyrics", "line_cnt", "verse_chorus_cnt",
    "pos_sentiment", "neut_sentiment", "neg_sentiment", "total_sentiment", "isTraining",
)


def build_song_table(files: DataFrame, stop_words: DataFrame, lemmas: DataFrame, lexicon: DataFrame,
                     context_words: DataFrame, genre_map: DataFrame, seed: int) -> DataFrame:
    """Feature rows keyed by file path, with the columns of FEATURE_COLUMNS."""
    songs = corpus_ops.read_corpus(files)
    structured = lines.line_features(songs)
    cleaned = stored(words.filter_min_length(words.with_cleaned_text(structured, "path", stop_words, lemmas)), "cleaned-songs")
    smallest = corpus_ops.smallest_class_size(corpus_ops.class_counts(files)).first()["min_files"]
    capped = first_of_each(cleaned, "genre", "path", (smallest or 0) + corpus_ops.CAP_SLACK)
    split = sampling.split_exact(capped, seed, key="path")
    scored = sentiment.with_sentiment(split, lexicon, context_words)
    return corpus_ops.assign_group(scored, genre_map).select(*FEATURE_COLUMNS)


def build_and_write_song_table(out: str, *tables: DataFrame, seed: int) -> DataFrame:
    """The feature rows, also written to ``out`` as a headered UTF-8 CSV in place of an older one."""
    table = stored(build_song_table(*tables, seed=seed), "song-table")
    write_csv_table(table, out)
    return table
