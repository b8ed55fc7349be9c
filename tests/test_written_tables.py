"""Files that jobs write, and small steps by hand-worked rows (all made up for the tests)."""

import tempfile

import pytest
from pyspark.sql.types import StructType

from cadence.operators.corpus import cap_per_genre, smallest_class_size
from cadence.operators.features import term_counts, term_presence
from cadence.operators.lines import assemble_lyrics
from cadence.plans.artists import prepare_and_write_artist_lists, read_written_list
from cadence.plans.classify import classify_genres
from cadence.sources.sinks import SONG_TABLE_SCHEMA, read_csv_table, write_partitioned


def _folder(name):
    return tempfile.mkdtemp(prefix="written-") + f"/{name}"


def test_artist_lists_are_written_per_genre(spark):
    lines = spark.createDataFrame([("l/rock.txt", 0, "B.B., ann,B.B.,,-"), ("l/rap.txt", 0, "Cy"), ("l/notes.md", 0, "No")], "path string, line_no int, line string")
    out = _folder("lists")
    for _ in range(2):  # the second run takes the place of the first
        artists = prepare_and_write_artist_lists(lines, out)
    expected = [("rap", "cy"), ("rock", ""), ("rock", " ann"), ("rock", "bb")]
    assert sorted(map(tuple, artists.collect())) == expected
    assert sorted((r.genre, r.name) for r in read_written_list(spark, f"{out}/lists", ",").collect()) == expected
    assert sorted(map(tuple, spark.read.parquet(f"{out}/report").collect())) == [("rap", 1, 1), ("rock", 4, 3)]


def test_corpus_is_replaced_genre_by_genre(spark):
    out = _folder("corpus")
    write_partitioned(spark.createDataFrame([("rock", "old"), ("rap", "kept")], "genre string, song string"), out, "genre")
    write_partitioned(spark.createDataFrame([("rock", "new")], "genre string, song string"), out, "genre")
    assert sorted((r.genre, r.song) for r in spark.read.parquet(out).collect()) == [("rap", "kept"), ("rock", "new")]


def test_lyrics_are_assembled_from_valid_lines(spark):
    corpus = spark.createDataFrame([("a", "One\n\n[Hook]\n two \r\nIntro\n \nthree"), ("b", ""), ("c", None)], "path string, text string")
    assert sorted(map(tuple, assemble_lyrics(corpus).collect())) == [("a", 4, "One   two  three"), ("b", 0, "")]


def test_genres_are_capped_one_above_the_smallest(spark):
    songs = spark.createDataFrame([(f"{g}/{k}", g) for g, n in (("rock", 5), ("rap", 2), ("edm", 3)) for k in range(n)], "path string, genre string")
    smallest = smallest_class_size(spark.createDataFrame([("rock", 9), ("rap", 2)], "genre string, n long"))
    kept = cap_per_genre(songs, smallest).collect()
    assert sorted((r.path, r["rank"]) for r in kept) == [("edm/0", 1), ("edm/1", 2), ("edm/2", 3), ("rap/0", 1), ("rap/1", 2), ("rock/0", 1), ("rock/1", 2), ("rock/2", 3)]


def test_presence_marks_known_terms_once(spark):
    songs = spark.createDataFrame([(1, "la la lu"), (2, "lu x"), (3, None)], "song_id long, cleaned_lyrics string")
    vocabulary = spark.createDataFrame([("la",), ("la lu",), ("lu",), ("no",)], "term string")
    assert sorted(map(tuple, term_presence(term_counts(songs), vocabulary).collect())) == [(1, "la", 1.0), (1, "la lu", 1.0), (1, "lu", 1.0), (2, "lu", 1.0)]


def test_study_tells_clear_genres_apart_and_writes_its_input(spark):
    words = {("blues", 1): "aa bb", ("rap", 3): "cc dd", ("country", 6): "gg hh", ("edm", 5): "ee ff"}
    rows = [(10 * k + g, genre, f"{k}.txt", g, "x", f"{text} w{k % 7} 12", 1, 1, 0.0, 0.0, 0.0, 0.0, 1) for k in range(40) for (genre, g), text in words.items()]
    genre_map = spark.createDataFrame([("blues", 1, "Blues"), ("rap", 3, "Rap"), ("country", 6, "Country"), ("edm", 5, "EDM")], "genre string, group int, group_name string")
    out = _folder("cleaned")
    reports, confusion, predictions = classify_genres(spark.createDataFrame(rows, SONG_TABLE_SCHEMA), genre_map, 1, out)
    accuracy = {r.model: r.f1 for r in reports.where("row_name = 'accuracy'").collect()}
    assert accuracy == pytest.approx(dict.fromkeys(("huber_linear", "multinomial_nb", "bernoulli_nb", "hard_vote"), 1.0))
    assert confusion.where("model = 'hard_vote'").count() == 9 and confusion.where("label != prediction and n > 0").count() == 0
    cleaned = read_csv_table(spark, out, StructType([SONG_TABLE_SCHEMA[c] for c in ("song_id", "genre", "song", "group", "cleaned_lyrics")]))
    assert cleaned.count() == 120 and {r.cleaned_lyrics for r in cleaned.collect()} <= {f"{t} w" for t in words.values()} | {f"{t} w " for t in words.values()}
