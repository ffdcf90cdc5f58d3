"""The corpus pipeline from start to end."""

from __future__ import annotations

import random
from collections import Counter

from llm_texts import prose

import corpus_pipeline


def written(spark, folder, rows, items):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    # Made up for the test: prose, copies, a text of two million characters, a benchmark passage and letter noise.
    rows = [(i, prose(i, 90), "en", f"s{i % 3}", 0) for i in range(240)]
    rows += [(1000 + i, prose(i, 90), "en", "s0", 0) for i in range(40)] + [(2000, prose(7000, 300_000), None, "s1", 0)]
    passage = prose(5000, 60)
    rows += [(3000, f"{passage} {prose(1, 20)}", "en", "s2", 0), (3001, None, "en", None, 0), (3002, "", None, "s1", 0), (3003, "12 34", "en", "s1", 0)]
    rows += [(3004, "".join(random.Random(2).choices("qxzjkvw ", k=900)), None, "s1", 0)]
    out = written(spark, tmp_path, rows, [("a", passage), (None, None)]).collect()
    times = Counter(r.doc_id for r in out)
    kept = {i % 1000 if 1000 <= i < 1040 else i for i in times}
    assert kept == set(range(240)) | {2000}
    assert len({i for i in times if i < 40 or 1000 <= i < 1040}) == 40
    sizes = Counter(r.shard for r in out)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1


def test_pipeline_without_documents_or_labels(spark, tmp_path):
    assert written(spark, tmp_path / "none", [], []).count() == 0
    rows = [(i, prose(i, 60), None, None, 0) for i in range(30)]
    assert {r.doc_id for r in written(spark, tmp_path / "unlabelled", rows, []).collect()} == set(range(30))
