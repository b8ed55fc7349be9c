"""Resampling, source comparison and fingerprint groups against brute force, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from cadence.llm.fingerprints import allot_radii, correlated_parts, fingerprint, fingerprint_groups, keep_one_of_each, near_fingerprints
from cadence.llm.importance_resampling import draw_documents, kth_key, rank_drawn, score_documents
from cadence.llm.source_audit import compare_sources
from cadence.llm.word_lists import word_lists

SCHEMA = "doc_id long, text string, lang string, source string, score string, rank int, bits long, term string"
ODD = [None, "", "   ", "one", "one", "One two", "Ünïcode — ß\x00x", "x" * 50_000, "a B " * 20_000]


def _documents(spark, texts, lang=lambda k: "en"):
    return spark.createDataFrame([(k, t, lang(k), f"s{k % 5}" if k % 7 else None, "kept", 1, 2, None) for k, t in enumerate(texts)], SCHEMA)


def _prose(rng, words, size):
    return " ".join(rng.choice(words) for _ in range(size))


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_lists_of_words_overlap_at_any_cut():
    words = [b"w%d" % k for k in range(50)]
    table = bytes(range(256))
    for piece in (1, 7, 40, 1000):
        lists = list(word_lists(b"  ".join(words), table, overlap=2, piece=piece))
        assert [w for seen, found in lists for w in found[seen:]] == words
        assert all(seen == min(2, words.index(found[seen])) for seen, found in lists)


def test_drawn_documents_match_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{k}" for k in range(60)]
    texts = ODD + [_prose(rng, words[k % 30 :], rng.randint(1, 60)) for k in range(300)]
    target = [None, "", *(_prose(rng, words[:20], 30) for _ in range(10))]

    def runs(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        return len(found), [zlib.crc32(" ".join(found[k : k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(found) - n + 1)]

    s, t = (Counter(b for text in side for b in runs(text)[1]) for side in (texts, target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    expected = {}
    for k, text in enumerate(texts):
        size, found = runs(text)
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected[k] = [size, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    fit = sorted((k for k, row in expected.items() if row[0] >= 20), key=lambda k: (-expected[k][3], k))
    drawn = fit[: 20 * len(fit) // 100]

    documents, wanted = _documents(spark, texts), _documents(spark, target)
    rows = rank_drawn(score_documents(documents, wanted), percent=20).collect()
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score] for r in rows} == expected
    assert [r.doc_id for r in sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])] == drawn
    taken = draw_documents(documents, wanted, percent=20)
    assert taken.columns == documents.columns and sorted(r.doc_id for r in taken.collect()) == sorted(drawn)
    assert draw_documents(documents.limit(0), wanted.limit(0)).count() == 0


def test_selection_finds_every_place_among_repeated_keys(spark):
    rng = random.Random(2)
    keys = [(rng.randint(-5, 5), rng.choice([1, 2, 2**63 - 1])) for _ in range(200)]
    frame = spark.createDataFrame([(k,) for k in keys], "key struct<a:long,b:long>").cache()
    for k in (1, 2, 77, 199, 200):
        assert kth_key(frame, k, pivots=3) == sorted(keys)[k - 1]


@pytest.mark.parametrize("blocks", [(32, 1 << 14), (2, 7)])
def test_sources_compare_as_by_brute_force(spark, blocks):
    rng = random.Random(5)
    words = ["Alpha", "beta", "übel", "x", *(f"w{chr(97 + k)}" for k in range(26))]
    texts = ODD + [_prose(rng, words[k % 11 :], rng.randint(0, 30)) + " 12 ! rare" * (k == 30) for k in range(70)]
    rows = [(r.lang or "", r.source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(r.text)))
            for r in _documents(spark, texts, lambda k: (None, "en", "de")[k % 3]).collect()] + [("alone", "s", ["x"])]
    langs, groups, texts_with = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, found in rows:
        langs[lang].update(found)
        groups[lang, source].update(found)
        texts_with[lang].update(set(found))
    expected = []
    for (lang, source), counts in groups.items():
        kept = [t for t, n in texts_with[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p, whole = shares(counts), shares(langs[lang])
        pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for (of, other), c in groups.items() if of == lang and other != source for q in [shares(c)]]
        terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if counts[t] and p[t] > whole[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, 4)):
            ranked = sorted(found, key=lambda r: (-r[0], r[1].encode()))[:most]
            expected += [(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)]
    documents = _documents(spark, texts, lambda k: (None, "en", "de")[k % 3]).select("text", "lang", "source", "rank", "term")
    documents = documents.union(spark.createDataFrame([("x", "alone", "s", 0, "")], documents.schema))
    found = compare_sources(documents, top_terms=4, source_block=blocks[0], term_block=blocks[1])
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert compare_sources(documents.limit(0)).count() == 0


def _brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _brute_groups(values, ids):
    group = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if group[a] != group[b] and (values[a] ^ values[b]).bit_count() <= 3:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return [min(i for i, g in zip(ids, group) if g == own) for own in group]


def test_fingerprint_groups_match_all_pairs(spark):
    rng = random.Random(9)
    words = [f"W{k}" for k in range(400)]
    texts = list(ODD)
    for _ in range(15):
        base = _prose(rng, words, rng.randint(2, 300)).split()
        for edits in (0, 0, 1, 1, 2, 3):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    prints = [_brute_fingerprint(t) for t in texts]
    documents = _documents(spark, texts)
    rows = {r.doc_id: r for r in fingerprint_groups(documents).collect()}
    assert [rows[k].fingerprint for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    groups = _brute_groups(prints, range(len(texts)))
    assert [rows[k].component_id for k in range(len(texts))] == groups and len(set(groups)) < len(texts)
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(groups))
    assert fingerprint_groups(documents.limit(0)).count() == 0


def test_every_plan_finds_all_near_fingerprints(spark):
    rng = random.Random(4)
    values = set()
    for _ in range(40):
        base = rng.getrandbits(64)
        values |= {base, *(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(6))}
    values = sorted(values)
    nodes = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "bits long")
    halves, thirds = ([list(range(k, 64, n)) for k in range(n)] for n in (2, 3))
    for parts, radii in ((halves, (1, 1)), (halves, (2, 0)), (thirds, (1, 0, 0)), (thirds, (1, 1, -1))):
        group = {v: v for v in values}
        for row in near_fingerprints(nodes, list(zip(parts, radii)), block=16).collect():
            a, b = (group[v % 2**64] for v in row)
            group = {v: min(a, b) if g in (a, b) else g for v, g in group.items()}
        assert list(group.values()) == _brute_groups(values, values)


def test_correlated_bits_share_a_part_and_radii_are_the_cheapest():
    rng = np.random.default_rng(3)
    free = rng.integers(0, 2, (5000, 64))
    free[:, 1::2] = free[:, ::2]
    parts = correlated_parts(free.T @ free, len(free), 4)
    assert sorted(sum(parts, [])) == list(range(64)) and all(len(p) == 16 and all((b ^ 1) in p for b in p) for p in parts)
    assert allot_radii([[0, 1, 9, 99, 999], [0, 50, 60, 99, 999], [0, 1, 2, 99, 999]]) == (2 + 9, [1, -1, 1])
    assert fingerprint(None) == 0
