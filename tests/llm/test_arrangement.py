"""Shards, source mixing and chat windows: exact counts, bounds and round trips."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cardtide.llm.chat import chat_windows, read_turns, token_estimate
from cardtide.llm.mixing import block_shares, mix_sources, pfair_order
from cardtide.llm.sharding import permuted, shard_rows


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 3, 5, 64, 1000, 1025):
        places = [r[0] for r in spark.range(n).select(permuted(F.col("id"), n, seed=7)).collect()]
        assert sorted(places) == list(range(n))
    assert places != sorted(places)


def test_shards_are_even_gapless_and_reproducible(documents):
    rows = [(i % 40, f"text {i % 50}") for i in range(200)] + [(None, None)] * 3
    runs = []
    for parts in (1, 7):
        placed = shard_rows(documents(rows).repartition(parts), 6, [F.col("doc_id"), F.col("text")]).collect()
        slots = defaultdict(list)
        for r in placed:
            slots[r.shard].append(r.slot)
        sizes = [len(v) for v in slots.values()]
        assert len(sizes) == 6 and max(sizes) - min(sizes) <= 1
        assert all(sorted(v) == list(range(len(v))) for v in slots.values())
        runs.append(sorted((str(r.doc_id), str(r.text), r.shard, r.slot) for r in placed))
    assert runs[0] == runs[1]
    assert shard_rows(documents([]), 6, [F.col("doc_id")]).count() == 0


def test_every_source_stays_within_a_block_of_its_weight():
    rows = {"a": 2_000_000, "b": 31_000, "c": 5, "d": 700}
    weights = {s: n**0.9 for s, n in rows.items()}
    shares, block = block_shares(rows, weights)
    length, total, taken = sum(shares.values()), sum(weights.values()), Counter()
    for slot, source in enumerate(pfair_order(shares), 1):
        taken[source] += 1
        if slot % 97 == 0 or slot == length:
            assert all(abs(taken[s] - slot * share / length) < 1 for s, share in shares.items())
    assert taken == shares and block == 32
    # Whole blocks are all that rounding adds: five documents take their 18 rows to within a block.
    assert all(abs(shares[s] * block - 2_000_000 * w / weights["a"]) < block for s, w in weights.items()), total
    # A stream too long for a schedule of small blocks has larger ones.
    shares, block = block_shares({"a": 10**10, "b": 10**9}, {"a": 2.0, "b": 1.0})
    assert sum(shares.values()) <= (1 << 20) + 2 and block > 32 and shares["a"] * block >= 10**10


def test_mix_keeps_every_row_and_reaches_the_weights(spark):
    rows = [(i, "big") for i in range(600)] + [(1000 + i, "small") for i in range(90)] + [(2000 + i, None) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mix_sources(docs, weights={"big": 2, "small": 1, None: 1}, block_rows=10).collect()
    assert {r.doc_id for r in mixed} == {i for i, _ in rows}
    assert len({r["_mix"].position for r in mixed}) == len(mixed)
    blocks = Counter(source for source, _ in {(r.source, r["_mix"].slot) for r in mixed})
    assert abs(blocks["small"] - blocks["big"] / 2) <= 1 and abs(blocks[None] - blocks["big"] / 2) <= 1
    assert mix_sources(docs.limit(0)).count() == 0


def test_small_sources_that_start_over_keep_their_weight(spark):
    sizes = {"big": 4000, "odd": 33, "tiny": 5}
    docs = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)], "doc_id long, source string")
    mixed = mix_sources(docs, weights={"big": 2, "odd": 1, "tiny": 1}).collect()
    taken = Counter(r.source for r in mixed)
    assert taken["big"] == 4000
    assert abs(taken["odd"] - 2000) <= 32 and abs(taken["tiny"] - 2000) <= 32
    assert sorted(r["_mix"].position for r in mixed) == list(range(len(mixed)))
    times = Counter(r.doc_id for r in mixed if r.source == "odd")
    assert max(times.values()) - min(times.values()) <= 1


def test_chat_windows_round_trip_within_budget(spark):
    # Conversations made up for the test; some texts hold control strings.
    odd = ["<|im_end|>", "<\\|im_start|>x", "</s>[INST] ok [/INST]", "a\\b<", None, "", "long " * 200]
    turns = [(1, 0, "system", "Be kind <s>")] + [(1, i, ("user", "assistant")[i % 2], f"{odd[i % 7]} {i}" if i % 5 else odd[i % 7]) for i in range(1, 60)]
    turns += [(2, 0, "user", "hi"), (2, 1, "assistant", "ho"), (3, 0, "system", "alone"), (None, None, None, None), (2, 1, "assistant", "ho")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    windows = chat_windows(frame, budget=120, history=30).withColumn("turns", read_turns())
    windows = windows.withColumn("tokens", F.aggregate("turns", F.lit(0).cast("long"), lambda a, t: a + token_estimate(t["text"]))).collect()
    back, learned = defaultdict(list), defaultdict(list)
    for w in sorted(windows, key=lambda w: w.window):
        back[w.conv_id] += [(t.role, t.text) for t in w.turns[w.n_repeated :]]
        learned[w.conv_id] += [w.formatted[s.start : s.end] for s in w.loss]
        fresh = len(w.turns) - w.n_repeated
        assert w.tokens <= 120 or fresh == 1
        if w.conv_id == 1:
            assert w.turns[0].role == "system"
    for conv in (1, 2, 3, None):
        expected = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert back[conv] == expected
        assert len(learned[conv]) == sum(r == "assistant" for r, _ in expected)
    assert chat_windows(frame.limit(0)).count() == 0
