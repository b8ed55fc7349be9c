"""Edge cases of the line, section, token, title and name rules (inputs made up for the tests)."""

import re

import pytest
from pyspark.sql import functions as F

from cadence.functions import text
from cadence.operators import names


def _eval(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lines_of_drops_only_one_final_break(spark):
    got = _eval(spark, text.lines_of, ["a\n", "a\n\n", "", "x\r\ny\rz", "a\r\n"])
    assert got == [["a"], ["a", ""], [], ["x", "y", "z"], ["a"]]


def test_valid_lyric_lines(spark):
    kept = ["", "open [ only", "we sing the chorus all night"]
    dropped = ["   ", "[Chorus]", "smile :)", "Verse 2", "across the universe", "\t 　"]
    assert _eval(spark, text.is_valid_lyric_line, kept) == [True] * len(kept)
    assert _eval(spark, text.is_valid_lyric_line, dropped) == [False] * len(dropped)


@pytest.mark.parametrize("lines,expected", [
    (["a", "b", "c"], 0),
    (["a", "", "b", "c"], 0),
    (["a", "", "[X]", "b", "c"], 0),
    (["a", "", "b", "c", "d"], 1),
    (["a", "", "[X]", "b", "c", "d"], 1),
    (["a", "", "", "b", "c", "d"], 1),
    (["a", "", " ", "b", "c"], 1),
    (["a", ""], 0),
    ([], 0),
])
def test_section_count(spark, lines, expected):
    df = spark.createDataFrame([(lines,)], "v array<string>")
    assert df.select(text.section_count(F.col("v"))).first()[0] == expected


def _tokens_by_rule(s):
    """A plain-Python statement of the tokenizer rule, used as the brute-force check."""
    s = s.lower()
    s = re.sub(r'([!?;:()\[\]{}"])', r" \1 ", s)
    s = re.sub(r"(?<!\d),|,(?!\d)", " , ", s)
    s = re.sub(r"(n't|'s|'m|'d|'ll|'re|'ve)(?=\s|$)", r" \1", s)
    for head, tail in text.FUSED_FORMS:
        s = re.sub(rf"(?<!\w){head}(?={tail}(?!\w))", f"{head} ", s)
    out = []
    for token in s.split():
        token = token[:-1] if token.endswith(".") else token
        if token not in text.CLITICS:
            token = token.strip("'")
        if token and all(c.isalnum() for c in token):
            out.append(token)
    return out


def test_word_tokens_match_the_rule(spark):
    samples = [
        "Don't stop, BELIEVIN'!", "gonna rock-n-roll 1,000 'cause", "I'm here; you're there (yeah)",
        "cannot wanna gotta gimme lemme", "end.", "a,b", "He said \"hi\"", "", "   ", "café naïve ünïcode",
        "it's 3:00 am", "y'all'd've", "...", "x.y.", "'quoted'",
    ]
    got = _eval(spark, text.word_tokens, samples)
    assert got == [_tokens_by_rule(s) for s in samples]
    assert got[0] == ["do", "stop", "believin"]


def test_first_quoted_span(spark):
    got = _eval(spark, text.first_quoted_span, ['"Rain" by Ash:', "Rain", '""', 'a "b" "c"', 'x\n"y"'])
    assert got == ["Rain", None, "", "b", None]


def test_term_counts_and_bigrams(spark):
    from cadence.operators.features import term_counts
    df = spark.createDataFrame([(1, "aa b aa cc aa"), (2, "x"), (3, "")], "song_id long, cleaned_lyrics string")
    rows = {(r.song_id, r.term): r.n for r in term_counts(df).collect()}
    assert rows == {(1, "aa"): 3, (1, "cc"): 1, (1, "aa aa"): 1, (1, "aa cc"): 1, (1, "cc aa"): 1}


def _lines(spark, rows, layout):
    return spark.createDataFrame(
        [(i, "lists/cleanup/rock_page.txt", i, line, layout) for i, line in enumerate(rows)],
        "line_id long, path string, line_no int, line string, layout string")


def test_filter_name_lines(spark):
    rows = ["Abc", "Abcd", "Unit 9", "The Owls", "the owls", "padded cell", "x" * 40]
    kept = [r.line for r in names.filter_name_lines(_lines(spark, rows, "prose")).collect()]
    assert kept == ["Abcd", "the owls"]


def test_short_and_alternate_lines(spark):
    rows = ["", "a", "x" * 39, "x" * 40]
    assert [len(r.line) for r in names.filter_short_lines(_lines(spark, rows, "prose")).collect()] == [1, 39]
    ranked = _lines(spark, ["1", "Ash", "2", "Elm", "3"], "ranked")
    assert [r.line for r in names.take_alternate_lines(ranked).collect()] == ["Ash", "Elm"]


def test_strip_rank_prefix(spark):
    got = names.strip_rank_prefix(_lines(spark, ["01 - Ash,02 - Elm,abcde"], "rank_prefixed")).collect()
    assert [r.name for r in got] == ["Ash", "Elm"]


def test_normalize_and_dedupe(spark):
    lines = spark.createDataFrame([(0, "lists/ab.txt", 0, 'A.B.,ab,"AB", ab,,-', "comma")],
                                  "line_id long, path string, line_no int, line string, layout string")
    normalized = names.normalize_names(names.read_artist_lists(lines))
    assert normalized.count() == 5
    assert sorted(r.artist for r in names.distinct_artists(normalized).collect()) == ["", " ab", "ab"]
    report = names.duplicate_report(normalized).first()
    assert (report.entries, report.distinct_entries) == (5, 3)


def test_list_genre_removes_suffix_not_characters(spark):
    assert _eval(spark, names.list_genre, ["lists/trap.txt", "a/b/rock.txt"]) == ["trap", "rock"]
