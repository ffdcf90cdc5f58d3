"""Repeated bytes, source divergence and importance samples against plain restatements."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import duckdb
import pytest
from llm_texts import prose

from cardtide.llm.repeated_bytes import find_repeated_bytes
from cardtide.llm.resampling import importance_sample
from cardtide.llm.source_terms import SOURCE_DIVERGENCE_SQL, share, source_divergence

# Made up for the test: quotes, texts that repeat themselves, cut characters, short and missing texts.
PASSAGE = prose(1, 30)
REPEATING = [
    (5, prose(2, 40) + PASSAGE),
    (1, PASSAGE + prose(3, 20)),
    (9, prose(2, 40)[40:] + "é" * 60 + PASSAGE[20:90]),
    (3, "-" * 300 + "é" * 90),
    (7, "-" * 120 + "x" + "-" * 49 + "ab" * 90),
    (8, "ab" * 40 + PASSAGE[:49]),
    (8, PASSAGE[5:70]),
    (2, None),
    (4, ""),
    (6, "short"),
    (None, PASSAGE),
    (5, prose(2, 40) + PASSAGE),
]


def plain_repeats(rows, length):
    """Kept bytes of each row, by a dictionary of all strings."""
    first = defaultdict(lambda: math.inf)
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - length + 1 if i is not None else 0):
            first[data[k : k + length]] = min(first[data[k : k + length]], i)
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - length + 1 if i is not None else 0):
            if first[data[k : k + length]] < i:
                gone.update(range(k, k + length))
        spans = sum(k in gone and k - 1 not in gone for k in range(len(data)))
        out.append((i, len(data), spans, bytes(b for k, b in enumerate(data) if k not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length,anchor", [(50, 16), (20, 16), (50, 4)])
def test_repeated_bytes_match_a_dictionary(documents, length, anchor):
    many = REPEATING + [(100 + i, prose(i % 7, 12) + PASSAGE[i % 30 :]) for i in range(60)]
    found = find_repeated_bytes(documents(many).repartition(5), length=length, anchor_bytes=anchor).collect()
    got = [(r.doc_id, r["_repeats"].n_bytes, len(r["_repeats"].spans), bytes(r["_repeats"].kept)) for r in found]
    assert sorted(got, key=str) == plain_repeats(many, length)


def test_repeated_bytes_of_a_very_long_text(documents):
    # Longer than what is cut at a time.
    long = " ".join(random.Random(5).choices("abcdefghij", k=2_300_000))
    rows = {r.doc_id: r["_repeats"] for r in find_repeated_bytes(documents([(1, long[4_194_250:4_194_400]), (2, long), (3, long)])).collect()}
    assert [(s.start, s.end) for s in rows[2].spans] == [(4_194_250, 4_194_400)]
    assert rows[3].kept == b"" and len(rows[3].spans) == 1
    assert find_repeated_bytes(documents([])).count() == 0


def test_source_divergence_matches_sql(spark):
    rng = random.Random(3)
    rows = [(prose(rng.randrange(30), rng.randrange(40)), rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", None])) for _ in range(200)]
    rows += [(None, "en", "empty"), ("", "xx", "alone"), ("Only ONCE 1x2", "xx", "other"), ("word " * 50_000, "en", "a"), (rows[0])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n int")
    con = duckdb.connect()
    con.register("documents", docs.drop("n").toPandas())
    expected = sorted(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
    # With few bits most words share their digest with others.
    for bits in (64, 4):
        assert sorted(tuple(r) for r in source_divergence(docs, digest_bits=bits).collect()) == expected
    assert source_divergence(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    for n, total in ((0, 1), (5, 7), (10**12, 3 * 10**12 + 1), (9 * 10**14, 10**15)):
        assert share(n, total, divmod) == 1 + 10**9 * (n + 1) // total


@pytest.mark.parametrize("sizes", [(1, 1), (1, 3)])
def test_importance_sample_matches_a_plain_count(documents, sizes):
    rows = [(i, prose(i, 5 + i % 40)) for i in range(150)] + [(200, None), (201, "..."), (202, "Ünit x2-Y " * 9000), (3, prose(3, 8)), (None, prose(9, 30))]
    target = [(0, prose(4, 60)), (1, None), (2, "Unit Y")]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [crc32(" ".join(words[k : k + n]).encode()) % 97 for n in range(sizes[0], sizes[1] + 1) for k in range(len(words) - n + 1)], len(words)

    corpus, wanted = Counter(), Counter()
    for counts, texts in ((corpus, rows), (wanted, target)):
        for _, text in texts:
            counts.update(features(text)[0])
    s, t = sum(corpus.values()) + 97, sum(wanted.values()) + 97
    scored = []
    for i, text in rows:
        found, n_words = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in found)
        draw = (int(sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(draw))), n_words >= 20))
    able = sorted((x for x in scored if x[4]), key=lambda x: (-x[3], x[0] is not None, x[0]))
    drawn = {x[:4]: k + 1 for k, x in enumerate(able[: len(able) * 30 // 100])}
    found = importance_sample(documents(rows), documents(target), sizes=sizes, buckets=97, percent=30, seed=7).collect()
    assert {tuple(r)[:4]: r.rank for r in found if r.rank} == drawn
    assert Counter(tuple(r)[:4] for r in found) == Counter(x[:4] for x in scored)
    assert importance_sample(documents([]), documents([])).count() == 0
