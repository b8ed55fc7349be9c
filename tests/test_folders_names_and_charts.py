"""Text folders, name suggestions, charts, choruses and counts against plain versions (all rows made up for the tests)."""

import datetime as dt
import random
import tempfile
import unicodedata
from collections import defaultdict
from pathlib import Path

import pytest

from cadence.operators.charts import genre_charts
from cadence.operators.choruses import find_choruses, longest_repeat
from cadence.operators.suggestions import suggest_artists
from cadence.sources import files
from cadence.sources.files import read_list_lines, read_text_folders
from cadence.streaming.fetch_counts import count_fetches, current_counts

FETCH = "song_id long, artist_name string, is_song boolean, popularity long, fetched_at timestamp"


def test_no_file_and_no_character_is_lost(spark):
    root = Path(tempfile.mkdtemp(prefix="folders-"))
    texts = {
        "rock/a b+c%20d é.txt": "one\r\ntwo\n\n", "rock/_hidden.txt": "_x\n", "_folder/.dot name %.txt": "ü\ttab ", "x=y/_a=b.txt": "kept",
        "empty.txt": "", "_empty.txt": "", "deep/er/#1?.txt": "\n", "rock/é{1}$x,[y].txt": "no break",
    }
    for path, text in (texts | {"rock/notes.md": "no", "rock/upper.TXT": "no", "list.txt.json": "no"}).items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    rows = {r.path: r for r in read_text_folders(spark, str(root)).collect()}
    assert {path: r.text for path, r in rows.items()} == texts
    assert rows["rock/a b+c%20d é.txt"].lines == ["one", "two", ""] and rows["empty.txt"].lines == [] and rows["deep/er/#1?.txt"].lines == [""]
    assert sorted(r.line_no for r in read_list_lines(spark, str(root)).where("path like 'rock/a%'").collect()) == [0, 1, 2]
    assert read_text_folders(spark, tempfile.mkdtemp(prefix="none-")).count() == 0



def test_listing_asks_once_per_folder(spark, tmp_path, monkeypatch):
    # Made-up names, one of them like the listing's own words.
    names = [f"rock/song {k}.txt" for k in range(200)] + ["_a; isDirectory=true; length=9; b.txt", "pop/new/{path=x.txt"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("la")
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *given, **named: calls.append(1) or send(*given, **named))
    _, found = files._listed(spark, str(tmp_path), ".txt")
    assert sorted(entry[0] for entry in found) == sorted(names) and all(entry[-1] == 2 for entry in found)
    assert len(calls) < 200


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_match_all_pairs(spark):
    rng = random.Random(6)
    listed = ["ab", "x", "", "café noir", " the long and winding band name ", "the long and winding band nam", *("".join(rng.choices("abcd ", k=rng.randint(1, 9))) for _ in range(60))]
    catalog = ["AB.", "B", "Café Noir", "The Long-and Winding Band Names", "the wrong and winding band name", "-", *("".join(rng.choices("abcdE ", k=rng.randint(1, 9))) for _ in range(80))]

    def key(name):
        return unicodedata.normalize("NFC", name.lower().translate(str.maketrans("", "", "\".'-")).strip())

    songs = defaultdict(int)
    for name in catalog + catalog[:9]:
        songs[key(name)] += 1
    expected = set()
    for artist in set(listed):
        near = {k: _edits(key(artist), k) for k in songs if k and key(artist)}
        least = min(near.values(), default=9)
        expected |= {("rock", artist, k, n, songs[k]) for k, n in near.items() if n == least <= 2}
    unmatched = spark.createDataFrame([("rock", a) for a in set(listed)], "genre string, artist string")
    found = suggest_artists(unmatched, spark.createDataFrame([(n,) for n in catalog + catalog[:9]], "artist_name string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 50


def test_charts_show_what_was_known_each_week(spark):
    rng = random.Random(3)
    start = dt.datetime(2020, 2, 27, tzinfo=dt.timezone.utc)
    rows = []
    for _ in range(150):
        song, at = rng.randrange(25), start + dt.timedelta(hours=rng.choice([*range(400), *range(900, 1900)]))
        if not any(r[0] == song and r[4] == at for r in rows):
            rows.append((song, rng.choice(["Ann", "B.O.", "Cy"]), rng.random() < 0.9, rng.choice([None, 1, 2, 3, 50, 60]), at))
    rows.append((99, "Ann", True, 40, dt.datetime(2020, 3, 9, tzinfo=dt.timezone.utc)))  # the first moment of a Monday
    genres = {"rock": {"Ann", "B.O."}, "rap": {"B.O."}}

    def monday(at):
        return (at - dt.timedelta(days=at.weekday())).date()

    expected, before = [], {}
    for week in sorted({monday(r[4]) for r in rows}):
        known = {}
        for row in sorted(rows, key=lambda r: r[4]):
            if monday(row[4]) <= week:
                known[row[0]] = row
        charts = {}
        for genre, members in genres.items():
            fit = sorted((-r[3], r[0]) for r in known.values() if r[1] in members and r[2] and r[3] is not None)[:4]
            for rank, (popularity, song) in enumerate(fit, 1):
                charts[genre, song] = rank
                expected.append((week, genre, rank, song, -popularity, before.get((genre, song))))
        before = charts
    artists = spark.createDataFrame([("rock", "ann"), ("rock", " ann"), ("rock", "bo"), ("rap", "bo"), ("rap", "")], "genre string, artist string")
    catalog = spark.createDataFrame(rows + rows[:20], FETCH)
    assert sorted(map(tuple, genre_charts(artists, catalog, 4).collect()), key=str) == sorted(expected, key=str)
    assert genre_charts(artists, catalog.limit(0)).count() == 0


def _plain_chorus(lines):
    for size in range(len(lines) // 2, 2, -1):
        for start in range(len(lines) - 2 * size + 1):
            block = lines[start : start + size]
            times, at = 0, start
            while at <= len(lines) - size:
                found = lines[at : at + size] == block
                times, at = times + found, at + (size if found else 1)
            if times > 1:
                return start, size, times
    return None


def test_choruses_match_a_plain_search(spark):
    rng = random.Random(8)
    for _ in range(400):
        lines = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 24))
        assert longest_repeat(lines) == _plain_chorus(lines)
    text = "[Chorus]\nLa la\n Hey you\n\nthree words here\nbridge of sighs over water now\nla LA \nhey you\nthree words here\nend"
    corpus = spark.createDataFrame([("a", text), ("b", None), ("c", ""), ("d", "x\n" * 4), ("e", "x\r\n" * 6)], "path string, text string")
    assert sorted(map(tuple, find_choruses(corpus).collect())) == [("a", 3, 2, "La la\n Hey you\nthree words here"), ("e", 3, 2, "x\nx\nx")]
