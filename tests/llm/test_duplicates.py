"""Exact copies, near copies and shared passages against plain restatements."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
from llm_texts import prose

from cardtide.llm.exact_duplicates import bucket_directory, exact_duplicates
from cardtide.llm.near_duplicates import dart_signatures, drop_near_duplicates, near_duplicate_classes


def weighted_jaccard(a: str, b: str) -> float:
    runs = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (a.lower().split(), b.lower().split())]
    return sum((runs[0] & runs[1]).values()) / sum((runs[0] | runs[1]).values())


def test_exact_duplicates_match_a_dictionary(documents):
    rows = [(1, "Same text"), (2, "same TEXT"), (3, None), (4, ""), (5, "É a"), (6, "é a"), (7, "x" * 200_000), (7, "x" * 200_000)]
    rows += [(i, "hot") for i in range(100, 400)]
    groups = defaultdict(list)
    for i, text in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(i)
    expected = sorted((i, max(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    # A bucket of a few bytes makes the directory split and the hot group spread over pages.
    for size in (4 << 20, 64):
        found = exact_duplicates(documents(rows), bucket_bytes=size)
        assert sorted(tuple(r) for r in found.collect()) == expected


def test_directory_splits_overfull_buckets_only(spark):
    entries = spark.createDataFrame([(i << 60, 10) for i in range(-8, 8)] + [(5, 1000)] * 3, "hash long, bytes int")
    rows = bucket_directory(entries, bucket_bytes=25, depth=8).collect()
    assert len({r.cell for r in rows}) == len(rows) == 16
    loads = Counter(r.bucket for r in rows)
    assert max(loads.values()) == 2
    assert max(r.pages for r in rows) > 1


def test_signatures_agree_as_often_as_weighted_similarity():
    a = np.repeat(np.arange(300), 2).astype(np.uint64)
    b = np.concatenate([np.arange(300), np.arange(150)]).astype(np.uint64)
    table = dart_signatures(np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)]), 3, 4000)
    assert abs((table[0] == table[1]).mean() - 450 / 600) < 0.04
    assert (table[2] == np.uint64(2**64 - 1)).all()


def test_near_duplicates_join_exactly_the_similar(documents):
    base = [prose(i, 120) for i in range(12)]
    rows = [(i, t) for i, t in enumerate(base)]
    rows += [(100 + i, t.replace(t.split()[60], "changed", 1)) for i, t in enumerate(base)]
    rows += [(200 + i, t[: len(t) // 2] + prose(500 + i, 60)) for i, t in enumerate(base)]
    rows += [(300, base[0].upper()), (301, None), (302, ""), (303, "..."), (304, "two words"), (305, "Two, words"), (300, base[0].upper())]
    classes = {r.id: r.class_id for r in near_duplicate_classes(documents(rows)).collect()}
    texts = dict(rows)
    for a in range(250):
        for b in range(a):
            if a in texts and b in texts:
                assert (classes[a] == classes[b]) == (weighted_jaccard(texts[a], texts[b]) >= 0.8), (a, b)
    assert classes[300] == 0 and classes[301] == classes[302] == 301 and classes[303] == 303 and classes[304] == classes[305] == 304
    kept = drop_near_duplicates(documents(rows))
    assert kept.columns == ["doc_id", "text", "copy", "source", "id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values()))
