"""The corpus operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardroom.llm import (contamination, licenses, minhash, packing, quality, sharding, simhash,
                          substrings, toxicity)

WORDS = [a + b for a in ("ba", "du", "ki", "lo", "mer", "sta") for b in ("n", "ra", "st", "vo", "xi")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up prose with copies, near copies, shared passages, an empty, a null and a one-word text."""
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.choice((3, 40, 90, 300)))) for i in range(40)]
    passage = prose(rng, 50)
    rows += [(50 + i, f"{prose(rng, 20)}\n{passage} {prose(rng, 30)}") for i in range(4)]
    rows += [(60, rows[9][1]), (61, rows[9][1] + " end"), (62, ""), (63, None), (64, "word"), (65, "again " * 80), (None, "no id here")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(d, t, "clash", 1) for d, t in texts], "doc_id long, text string, shard string, n_words int")


def test_packing_layout_places_every_piece_once():
    rng = random.Random(1)
    for capacity in (7, 30, 64):
        for _ in range(40):
            counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 60)))
            taken, used = defaultdict(list), Counter()
            for size, n, first, offset in packing.plan_layout(counts, capacity):
                used[size] += n
                for sequence in range(first, first + n):
                    taken[sequence].append((offset, size))
            assert used == counts
            for pieces in taken.values():
                ends = [0, *(o + s for o, s in sorted(pieces))]
                assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity


def test_pieces_of_one_length_are_numbered_in_many_tasks(spark):
    pieces = spark.range(20_000).selectExpr("id AS doc_id", "0 AS piece", "2048L AS length", "7L AS ids_crc32")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would put small partitions together
    try:
        rows = packing._ranked(pieces, {2048: 20_000}).select("rank", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sorted(r["rank"] for r in rows) == list(range(20_000))
    assert max(Counter(r["task"] for r in rows).values()) <= 15_000


def test_packed_pieces_hold_all_tokens(docs, texts):
    from tokenizers import Tokenizer

    file = packing.default_tokenizer_file()
    rows = packing.pack_documents(docs, file, capacity=64, keep_ids=True).collect()
    found = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r["doc_id"] or -1, r["piece"])):
        assert len(found[r["doc_id"]]) == 4 * r["start"]
        found[r["doc_id"]] += bytes(r["ids"])
    tokenizer = Tokenizer.from_file(file)
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[doc_id] == b"".join(i.to_bytes(4, "little") for i in ids)


def test_tokens_are_those_of_whole_texts_when_few_are_remembered(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "CACHED_CHUNKS", 60)
    monkeypatch.setattr(packing, "TEXTS_TOGETHER", 3)
    file, rng = packing.default_tokenizer_file(), random.Random(12)
    odd = ["", " ", "it's 3.50\u3000\u2009naïve\n\n  x", "a<|endoftext|>b <|endoftext|>", "\t\r\n", "日本語 🙂🙂 ﬁ", "x" * 5000, "'ll we'LL  12ab"]
    texts = [rng.choice(odd) + prose(rng, rng.randrange(60)) + rng.choice(odd) for _ in range(80)]
    whole = Tokenizer.from_file(file)
    want = [np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert list(packing.ChunkTokenizer(file)(pa.array(texts))) == want


def test_pipeline_returns_the_tokens_of_its_texts(spark):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame([(1, "ban dura kist"), (2, "lovo")], "doc_id long, text string")
    ids = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in corpus_pipeline.pack(spark, docs, "").collect()}
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_file())
    assert {d: tokenizer.decode(own[:-1]) for d, own in ids.items()} == {1: "ban dura kist", 2: "lovo"}


def test_near_duplicates_equal_all_pairs(docs, texts):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {d: int(r["fingerprint"], 16) for d, r in got.items() if d is not None}
    group = {d: d for d in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert {d: got[d]["component_id"] for d in prints} == group
    assert got[62]["fingerprint"] == got[63]["fingerprint"] == "0" * 16


def test_rows_are_dropped_by_text_and_not_by_id(spark):
    rng = random.Random(8)
    a, b, c, item = (prose(rng, 60) for _ in range(4))
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    kept = lambda df: sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)
    docs = frame([(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, b)])
    assert kept(simhash.keep_one_of_each(docs)) == sorted([(1, a), (2, b), (None, c)], key=str)
    docs = frame([(1, a), (1, f"{a} {item}"), (None, f"{item} {b}"), (None, c)])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert kept(contamination.remove_contaminated(docs, items)) == sorted([(1, a), (None, c)], key=str)


def test_large_groups_are_split_down_the_trie(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 3)
    rng = random.Random(2)
    near = {rng.getrandbits(6) for _ in range(40)} | {rng.getrandbits(63) for _ in range(20)}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in near], "fingerprint long"))
    group = {p: p for p in near}
    for r in links.collect() * 8:
        group[r["x"]] = group[r["y"]] = min(group[r["x"]], group[r["y"]])
    want = {p: p for p in near}
    for _ in range(8):
        for a, b in combinations(near, 2):
            if (a ^ b).bit_count() <= 2:
                want[a] = want[b] = min(want[a], want[b])
    assert group == want


def test_repeats_equal_counted_windows(docs, texts):
    counts, words = Counter(), {d: (t or "").split() for d, t in texts}
    for own in words.values():
        counts.update(tuple(own[i:i + 35]) for i in range(len(own) - 34))
    for row in substrings.remove_repeats(docs).collect():
        own = words[row["doc_id"]]
        gone = {j for i in range(len(own) - 34) if counts[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert (row["text"] or "").split() == [w for j, w in enumerate(own) if j not in gone]
        assert row["shard"] == "clash"


def test_items_are_found_inside_long_documents(spark, docs, texts):
    items = [(1, texts[41][1].split("\n")[1]), (1, None), (2, "too short"), (3, " ".join(texts[12][1].upper().split()[:12])), (None, "not in there at all, ever")]
    found = contamination.contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    runs = lambda t: {tuple(w[i:i + 5]) for w in [(t or "").lower().split()] for i in range(len(w) - 4)}
    want = {(d, i) for d, t in texts for i, item in items[:4] if runs(item) and len(runs(item) & runs(t)) >= 0.8 * len(runs(item))}
    assert want and {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_shards_are_even_and_slots_gapless(spark, docs, tmp_path):
    docs.repartition(5).write.parquet(f"{tmp_path}/docs")
    rows = sharding.shuffle_into_shards(spark.read.parquet(f"{tmp_path}/docs"), shards=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_no_row_is_lost_when_written_tables_are_split_anew(spark, tmp_path, monkeypatch):
    spark.range(3000).repartition(3).write.parquet(f"{tmp_path}/rows")
    rows, key = spark.read.parquet(f"{tmp_path}/rows"), "spark.sql.files.maxPartitionBytes"
    before, drawn = spark.conf.get(key), sharding.communication_matrix

    def split_anew(*args):
        spark.conf.set(key, "2000")  # as when the cluster changes between two jobs
        return drawn(*args)

    monkeypatch.setattr(sharding, "communication_matrix", split_anew)
    try:
        got = sharding.shuffle_into_shards(rows, shards=7).collect()
    finally:
        spark.conf.set(key, before)
    assert sorted(r["id"] for r in got) == list(range(3000))
    assert sorted(Counter(r["shard"] for r in got).values()) == [428] * 3 + [429] * 4


def test_likeness_estimates_common_shingles(spark):
    rng = random.Random(3)
    pairs = []
    for n in (6, 60, 600):
        text = prose(rng, n)
        pairs += [(text, text), (text, " ".join(text.split()[:n // 2]) + " " + prose(rng, n // 2)), (text, prose(rng, n))]
    frame = spark.createDataFrame([*pairs, ("", None)], "a string, b string")
    got = [r[0] for r in frame.select(minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))).collect()]
    runs = lambda t: {tuple(w[i:i + 5]) for w in [t.split()] for i in range(max(1, len(w) - 4))}
    for (a, b), near in zip(pairs, got):
        assert abs(near - len(runs(a) & runs(b)) / len(runs(a) | runs(b))) < 0.2
    assert got[0] == got[3] == got[-1] == 1.0


def test_disguised_insults_are_restored(spark):
    rng = random.Random(4)  # "grobian" and "flegel" stand for toxic words in made-up documents
    rows = [(i, prose(rng, 30) + (" du grobian und flegel " if i % 4 == 0 else " ") + prose(rng, 5)) for i in range(240)]
    rows += [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    base = prose(rng, 20)
    assert model.score(base) < 0.5 < min(model.score(f"{base} {w} fl3g3l") for w in ("gr0bi4n", "g.r.o.b.i.a.n", "g r o b i a n", "grooobian"))
    hidden = ("a g r o b i a n", "g r o b i a n.", "ban,grobian", "grobian/dura", "gr0bi" + "a" * 50 + "n", "/".join(["dura"] * 12 + ["grobian"]))
    assert all(model.evidence(f"{base} {w}")[1] > 0 for w in hidden) and not model.evidence(f"{base} b a n. dura/kist")[1]
    scored = toxicity.with_toxicity(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    assert toxicity.train(docs, labels.limit(0)).score("anything") == 0.5


def test_quality_keeps_prose_and_drops_symbols(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 40) if i % 3 else " ".join(f"{w}$$$" for w in prose(rng, 40).split()), None if i % 5 == 0 else f"s{i % 4}") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)], "doc_id long, quality int")
    judged = quality.judge(docs, labels, docs["source"], docs["source"]).collect()
    assert len(judged) == 150 and all(r["keep"] == (r["doc_id"] % 3 > 0) for r in judged)


def test_licence_statements_are_named(docs, spark):
    model = licenses.train(docs)
    rows = [(1, "x\nReleased under the MIT License."), (2, "Licensed under the Borealis License, version 7."), (3, "plain words only"), (4, None)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {(r["doc_id"], r["paragraph"], r["license"]) for r in found} == {(1, 1, "mit"), (2, 0, "unknown")}


def test_licences_are_found_without_common_phrases(docs, spark):
    stated = ["CC-BY-SA 4.0", "CC0 1.0 Universal", "GPLv3 or later", "MIT-Lizenz", "Licencia Creative Commons",
              "Permission to use, copy, modify, and/or distribute this software for any purpose is hereby granted"]
    rows = [(i, f"ban dura\n{line}\nkist") for i, line in enumerate(stated)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.train(docs)).collect()
    assert {(r["doc_id"], r["paragraph"]) for r in found} == {(i, 1) for i in range(len(stated))}


def test_empty_tables_give_empty_results(docs, spark, tmp_path):
    none = docs.limit(0)
    none.write.parquet(f"{tmp_path}/none")
    assert packing.pack_documents(none, packing.default_tokenizer_file()).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert contamination.contained_items(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert sharding.shuffle_into_shards(spark.read.parquet(f"{tmp_path}/none")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.with_toxicity(none, toxicity.train(none, labels)).count() == 0
    assert quality.judge(none, labels, none["shard"], none["shard"]).count() == 0
    assert licenses.find_licenses(none, licenses.train(none)).count() == 0
