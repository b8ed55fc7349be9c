"""Round trips of the sinks and restart behaviour of the incremental jobs (rows made up for the tests)."""

import datetime as dt
import tempfile

from cadence.operators.corpus import read_corpus
from cadence.operators.lines import line_structure_features
from cadence.sources.sinks import SONG_TABLE_SCHEMA, read_csv_table, write_csv_table

ODD_TEXT = ['plain', 'comma, "quote" and\nnew line', '  padded  ', 'tab\there', 'café ✓', "", None]


def test_song_table_csv_round_trip(spark):
    rows = [(i, "rock", f"s{i}.txt", 2 if i % 2 else None, t, t, i, 0, 0.1 * i, 1 / 3, 0.0, -12.5, 1)
            for i, t in enumerate(ODD_TEXT)]
    df = spark.createDataFrame(rows, SONG_TABLE_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/table"
    write_csv_table(df, path)
    write_csv_table(df, path)
    back = {r.song_id: r for r in read_csv_table(spark, path).collect()}
    assert len(back) == len(rows)
    for r in rows:
        got = back[r[0]]
        for value, field in zip(r, SONG_TABLE_SCHEMA.fieldNames()):
            if value == "":
                assert got[field] in ("", None)
            else:
                assert got[field] == value, field


def _fetch(song_id, day, popularity, lyrics="la la la"):
    return (song_id, "Artist", "Title", '"Title" by Artist:', popularity, True, lyrics,
            dt.datetime(2020, 3, day, tzinfo=dt.timezone.utc))


SCHEMA = ("song_id long, artist_name string, title string, full_title string, popularity long, "
          "is_song boolean, lyrics string, fetched_at timestamp")


def test_new_texts_are_scored_with_one_join_of_their_terms(spark):
    from cadence.operators.features import term_counts, term_frequencies
    from cadence.operators.scoring import predict
    from cadence.plans.classify import score_texts, train_full_model

    songs = [(i, 1 + i % 3, f"{'aa bb cc'.split()[i % 3]} w{i % 4} w{i % 5}") for i in range(30)]
    model = train_full_model(spark.createDataFrame(songs, "song_id long, group int, cleaned_lyrics string"))
    new = spark.createDataFrame([(1, "aa aa w1"), (2, "bb w2 zz"), (3, "zz"), (4, "")], "song_id long, lyrics string")
    scored = score_texts(model, new, "lyrics")
    weights = term_frequencies(term_counts(new, text="lyrics"), model.vocabulary).withColumnRenamed("weight", "x")
    plain = predict(model.model, weights, new.select("song_id"))
    assert {r.song_id: r.predicted_group for r in scored.collect()} == {r.song_id: r.prediction for r in plain.collect()}
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2 and "Window" not in plan, plan
