"""The feature table: its columns, its CSV and the rules of line scores (all rows made up for the tests)."""

import math
import tempfile

import pytest
from pyspark.sql.types import StructType

from cadence.operators.sentiment import score_lines
from cadence.plans.song_table import build_and_write_song_table
from cadence.sources.sinks import read_csv_table

LEXICON = [("good", 2.0), ("bad", -2.0)]
CONTEXT = [("vreen", "intensifier"), ("olm", "softener"), ("n'a", "negation"), ("good", "nothing known")]


@pytest.fixture(scope="module")
def words(spark):
    return spark.createDataFrame(LEXICON, "word string, valence double"), spark.createDataFrame(CONTEXT, "word string, effect string")


@pytest.mark.parametrize("line, total", [
    ("a good day here", 2.0), ("a vreen good day", 2.293), ("vreen a good day", 2 + 0.293 * 0.95), ("olm olm olm bad", -2 + 0.293 * (1 + 0.95 + 0.9)),
    ("this n'a so good", -0.74 * 2), ("this isn't so good", -0.74 * 2), ("n'a one two three good", 2.0), ("a GOOD day here", 2.733),
    ("a good day but bad", 2 * 0.5 - 2 * 1.5), ("so good, is it!!", 2 + 2 * 0.292), ("is it so good??", 2 + 2 * 0.18), ("nothing to say here", 0.0)])
def test_line_scores_follow_each_rule(spark, words, line, total):
    corpus = spark.createDataFrame([("a", line)], "path string, text string")
    assert score_lines(corpus, *words).first().score == pytest.approx(total / math.sqrt(total**2 + 15), abs=1e-4)


def test_song_table_is_built_and_written(spark, words):
    lexicon, context = words
    body = "\n".join(["the good days vreen good", "[note]", "n'a good it is, \"well\""] + ["abcde fghij klmno pqrst"] * 20)
    files = [(f"x/rock/s{k}.txt", body) for k in range(6)] + [("x/trap/t.txt", body), ("x/trap/short.txt", "too short"), ("x/trap/u.txt", "\n\na\nb\nc\n" + body)]
    tables = [spark.createDataFrame(files, "path string, text string"), spark.createDataFrame([("the",)], "word string"),
              spark.createDataFrame([("days", "day", "n")], "form string, lemma string, pos string"), lexicon]
    genre_map = spark.createDataFrame([("rock", 2)], "genre string, group int")
    out = tempfile.mkdtemp(prefix="songs-") + "/table"
    for effects in (context.limit(0), context):
        table = build_and_write_song_table(out, *tables, effects, genre_map, seed=1)
    rows = {r.path: r for r in table.collect()}
    assert sorted(rows) == ["x/rock/s0.txt", "x/rock/s1.txt", "x/rock/s2.txt", "x/rock/s3.txt", "x/trap/t.txt", "x/trap/u.txt"]
    one = rows["x/trap/u.txt"]
    assert (one.genre, one.song, one.group, one.line_cnt, one.verse_chorus_cnt) == ("trap", "u.txt", None, 27, 1)
    assert rows["x/rock/s0.txt"].cleaned_lyrics.startswith("good day vreen good good it is well abcde") and rows["x/rock/s0.txt"].group == 2
    scores = [round(s / math.sqrt(s * s + 15), 4) for s in (4.293, -1.48)]
    assert (one.pos_sentiment, one.neg_sentiment) == pytest.approx((100 / 22, 0)) and one.total_sentiment == pytest.approx(100 * sum(scores) / 22)
    assert sum(r.isTraining for r in rows.values()) == 5
    written = read_csv_table(spark, out, StructType(table.schema.fields))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, rows.values()))
