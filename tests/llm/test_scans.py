"""Contamination, languages, secrets and licences against plain restatements."""

from __future__ import annotations

import random
import re

import pytest
from corpus_pipeline import keep_known_languages
from llm_texts import prose
from pyspark.sql import functions as F

from cardtide.llm.contamination import drop_contaminated, find_contamination
from cardtide.llm.languages import document_languages, fit_languages, predict_language
from cardtide.llm.licenses import TEMPLATES, find_licenses
from cardtide.llm.secrets import KINDS, TOKEN, find_secrets, find_spans


def test_contamination_equals_window_search(spark, documents):
    items = [(1, prose(1, 40)), (2, prose(2, 13)), (3, "kefen lodar"), (4, None), (5, "!?"), (1, prose(1, 40)), (None, prose(8, 20))]
    rows = [(i, " ".join([prose(20 + i, 30), " ".join((items[i % 2][1]).split()[i : i + 15]), prose(50 + i, 8 * i)])) for i in range(10)]
    rows += [(20, None), (21, ""), (22, "Kefen, LODAR!"), (23, items[0][1]), (24, prose(8, 20)), (24, prose(8, 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    # Small blocks search the benchmark in several parts.
    for size in (1 << 20, 100):
        for row in find_contamination(documents(rows), benchmark, block_bytes=size).collect():
            words = re.findall(r"[a-z0-9]+", (row.text or "").lower())
            hit, names = set(), set()
            for item, text in items:
                wanted = re.findall(r"[a-z0-9]+", (text or "").lower())
                n = min(13, len(wanted))
                for i in range(len(wanted) - n + 1) if n else ():
                    for at in range(len(words) - n + 1):
                        if words[at : at + n] == wanted[i : i + n]:
                            hit |= set(range(at, at + n))
                            names |= {str(item)} - {"None"}
            got = row["_found"]
            assert (got.n_words, got.n_hit, list(got["items"])) == (len(words), len(hit), sorted(names)), row.doc_id
            if row.doc_id == 23:
                assert (got.longest_match, got.longest_at) == (40, 0)
    kept = drop_contaminated(documents(rows), benchmark)
    assert {20, 21} <= {r.doc_id for r in kept.collect()} and not {22, 23, 24} & {r.doc_id for r in kept.collect()}
    assert drop_contaminated(documents(rows), benchmark.limit(0)).count() == len(rows)


def test_languages_of_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).where("held_out")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_language_of_odd_texts(spark, documents):
    rows = [(1, None), (2, ""), (3, "12 34!"), (4, "la la"), (5, "xyz " * 50_000)]
    labelled = documents([(i, "la le li " * 9 if i % 2 else "xyz zyx " * 9) for i in range(20)]).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "l").otherwise("x"))
    model = fit_languages(labelled, F.xxhash64("doc_id"))
    assert {r.doc_id: r["_language"].lang for r in predict_language(documents(rows), model).collect()} == {1: "und", 2: "und", 3: "und", 4: "l", 5: "x"}
    nothing = fit_languages(labelled.limit(0), F.xxhash64("doc_id"))
    assert {r["_language"].lang for r in predict_language(documents(rows), nothing).collect()} == {"und"}


def test_texts_in_unknown_languages_are_dropped(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    # Letter noise made up for the test, and prose in languages that no document is labelled with.
    letters = random.Random(5)
    other = ["".join(letters.choices(alphabet, k=600)) for alphabet in ("abcdefghijklmnopqrstuvwxyz    ", "абвгдежзиклмнопрстуя   ")]
    other += [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
    ]
    mixed = docs.withColumn("known", F.lit(True)).union(spark.createDataFrame([(-1, text, None, False) for text in other], "doc_id long, text string, lang string, known boolean"))
    kept = {r.known: r["count"] for r in keep_known_languages(spark, mixed, sf001).groupBy("known").count().collect()}
    assert False not in kept
    assert kept[True] >= 0.99 * docs.where(F.col("text").rlike("\\p{L}")).count()


def test_secrets(documents):
    # All credentials here are made up for the test.
    token = "qZ7xP2vLk9TfW4sRb8NdY3mJh6Gc"
    rows = [(1, f'é😀 api_key = "abcd1234efgh5678" {token} end'), (2, "password=token: 'gggghhhhiiiijjjj'"), (3, None), (4, "AKIA" + "Q7" * 8)]
    names = " ".join(f"{a}_{b}" for a, b in zip(prose(1, 900).split(), prose(2, 900).split(), strict=True))
    rows += [(5, f"the internationalization_of_documentation stays {names} " * 3), (6, "0123456789abcdef" * 2), (6, "0123456789abcdef" * 2)]
    found = [(r.id, [(s.kind, s.start, s.end) for s in r.spans]) for r in find_secrets(documents(rows)).collect()]
    expected = {1: [("assign", 3, 30), ("random", 32, 60)], 2: [], 3: [], 4: [("access", 0, 20)], 5: [], 6: [("hex", 0, 32)]}
    assert sorted(found) == sorted((i, expected[i]) for i, _ in rows)
    assert find_secrets(documents([])).count() == 0


@pytest.mark.parametrize("kind", [*KINDS, "random"])
def test_places_of_many_matches(spark, kind):
    draw = random.Random(5)
    # Made-up strings, some of them long enough to be taken for credentials.
    word = lambda: draw.choice(["é𝄞", "a1" * draw.randint(5, 14), "token = x" + "y" * draw.randint(5, 20), "AKIA" + "B7" * draw.randint(5, 9)])
    texts = ["", "é", *(" ".join(word() for _ in range(n)) for n in (1, 63, 64, 65, 129, 700))]
    pattern, group, least = KINDS.get(kind, (TOKEN, 1, 0))
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    spans = find_spans("text", kind, 0, pattern, group, least)
    got = {r.i: [(s.start, s.end, s.value) for s in r.spans] for r in rows.select("i", spans.alias("spans")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == [(m.start(), m.end(), m[group]) for m in re.finditer(pattern, text) if len(m[group]) >= least]


def test_ordinary_tokens_are_not_secrets(documents):
    # The token and the paths are made up for the test.
    token = "qZ7xP2vLk9TfW4sRb8NdY3mJh6Gc"
    names = [prose(i, 4).split() for i in range(900)]
    rows = [(i, f"see /{a}/{b}{i % 90}/{c}_{d} or {a}-{b}-{c}-{d}-{i % 30} and {b}{i % 50}={c}") for i, (a, b, c, d) in enumerate(names)]
    rows += [(1000, f"title\n{'-' * 20}\ntext\n{'=' * 30}\n"), (1001, f"the key {token} is here")]
    found = {r.id: [s.value for s in r.spans if s.kind == "random"] for r in find_secrets(documents(rows)).collect()}
    assert {i: values for i, values in found.items() if values} == {1001: [token]}


def test_licenses(documents):
    rows = [(i, f"{prose(i, 30)}. {text.upper()} {prose(90 + i, 30)}") for i, (_, text) in enumerate(TEMPLATES)]
    rows += [(1050, None), (1051, ""), (1052, prose(3, 300)), (1053, "the license of the work is under the general public")]
    found = {r.id: r.licenses for r in find_licenses(documents(rows)).collect()}
    for i, (name, text) in enumerate(TEMPLATES):
        best = found[i][0]
        assert (best.license, best.dice, best.first_word) == (name, 1.0, 30), text
    assert not any(found[i] for i in (1050, 1051, 1052, 1053))


def test_licenses_that_resemble_each_other(documents):
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    bsd = next(text for name, text in TEMPLATES if name == "BSD-3-Clause" and len(text) > 100).replace("the copyright holder", "Example Corporation")
    texts = {
        "CC-BY-NC-4.0": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License",
        "GPL-2.0": gpl,
        "LGPL-2.1": gpl.replace("program", "library").replace("GNU", "GNU Lesser").replace("version 2", "version 2.1"),
        "AGPL-3.0": gpl.replace("GNU", "GNU Affero").replace("version 2", "version 3"),
        "BSD-3-Clause": bsd,
    }
    rows = [(i, f"{prose(i, 30)}. {text}. {prose(90 + i, 30)}") for i, text in enumerate(texts.values())]
    found = {r.id: [s.license for s in r.licenses] for r in find_licenses(documents(rows)).collect()}
    assert [found[i] for i in range(len(texts))] == [[name] for name in texts]


def test_long_texts_keep_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    joined = {r.lang: " ".join(r.texts) for r in docs.groupBy("lang").agg(F.collect_list("text").alias("texts")).collect() if r.lang}
    # Texts of a few million characters, and letter noise of the same length, made up for the test.
    long = [(lang, text * (3_000_000 // len(text) + 1)) for lang, text in joined.items()]
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz    ", k=3_000_000))
    rows = [(-1 - i, text, None) for i, (_, text) in enumerate(long)] + [(-100, noise, None), (-101, "½ ² ①", None)]
    model = fit_languages(docs, F.xxhash64("doc_id"))
    more = spark.createDataFrame(rows, docs.schema)
    found = {r.doc_id: r["_language"] for r in predict_language(more, model).collect()}
    assert [found[-1 - i].lang for i in range(len(long))] == [lang for lang, _ in long]
    assert found[-101].lang == "und"
    kept = {r.doc_id for r in keep_known_languages(spark, docs.union(more), sf001).where("doc_id < 0").collect()}
    assert kept == {-1 - i for i in range(len(long))}
    unlabelled = docs.union(more).withColumn("lang", F.lit(None).cast("string"))
    assert keep_known_languages(spark, unlabelled, sf001).count() == unlabelled.where(F.col("text").rlike("\\p{L}")).count()
