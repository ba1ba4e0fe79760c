"""Near-duplicates, vector search and mixing against brute force, on rows made for the tests."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from aerolake.llm import balltree, components, mixing, queries, shards, simhash, smallworld


def _brute_components(prints):
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One TWO  three\nfour two three four É"
    words = "one two three four two three four É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    single = xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprints([text, "", "One two", " \n"], 3).tolist() == [wanted, 0, single, 0]


def test_groups_of_near_fingerprints_match_brute_force(spark):
    rng = random.Random(5)
    prints = [0, 0, 3, (1 << 64) - 1, (1 << 63) | 1, 1 << 63]
    for _ in range(40):  # families whose members drift apart by one to four bits
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.append(value)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = [(i if i % 11 else None, p) for i, p in enumerate(signed)]
    table = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    label = _brute_components(prints)
    smallest = {g: min((r[0] for r, l in zip(rows, label) if l == g and r[0] is not None), default=None) for g in label}
    wanted = sorted((*r, smallest[g]) for r, g in zip(rows, label) if r[0] is not None)
    got = simhash.near_duplicates(table).collect()
    assert len(got) == len(rows) and sorted(tuple(r) for r in got if r[0] is not None) == wanted
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    texts = ["a b c d e f g", "a b c d e f g", "other words stand in here", None, "", "A B C d e f g"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "nameless text of its own", "x")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in kept.collect()) == [-1, 0, 2, 3]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    roots = components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, roots)) == [(i, 0) for i in range(1, 61)] + [(101, 100)]


def _vectors(spark):
    """Clusters, many equal vectors, and rows that can't take part."""
    rng = np.random.default_rng(6)
    values = np.concatenate((rng.normal(size=(700, 16)), np.tile(rng.normal(size=16) * 2, (300, 1))))
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(2000, None), (2020, [1.0, None]), (2040, [float("nan")] * 16), (None, [1.0] * 16), (2060, []), (2080, [float("inf")] * 16)]
    return values, spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")


def _brute_top(values, query, k):
    scores = values @ values[query]
    scores[query] = -np.inf
    return np.lexsort((np.arange(len(values)), -scores))[:k], scores


def test_exact_search_matches_brute_force(spark):
    values, table = _vectors(spark)
    whole = np.floor(values * 8)
    vectors = shards.usable(table, "vec_id", F.col("embedding"))
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 8).cast("double")))
    got = balltree.top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=7, rows_per_shard=100).collect()
    assert len(got) == 50 * 7
    for query in range(0, 1000, 20):
        best, scores = _brute_top(whole, query, 7)
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert found == [(i + 1, b, scores[b]) for i, b in enumerate(best)]
    assert balltree.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_graph_search_finds_nine_of_ten(spark):
    values, table = _vectors(spark)
    vectors = shards.usable(table, "vec_id", F.col("embedding"))
    got = smallworld.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=10, rows_per_shard=400).collect()
    hits = 0
    for query in range(0, 1000, 20):
        best, scores = _brute_top(values, query, 10)
        found = [r for r in got if r["query_id"] == query]
        assert len(found) == 10 and all(abs(scores[r["vec_id"]] - r["score"]) < 1e-9 for r in found)
        hits += len({r["vec_id"] for r in found} & set(best.tolist()))
    assert hits >= 0.9 * 500


def test_mix_comes_near_its_targets_and_shards_are_even(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "a", "b", "c", None]), rng.randint(0, 50)) for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.plan_mix(table, lambda sources: [5, 2, 1, 5][: len(sources)], share=1.5, shards=4)
    taken = mixing.times_taken(table, plan).groupBy("source", "target", "source_size").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert abs(sum(r["target"] for r in taken) - 1.5 * sum(r[2] for r in rows)) < 1e-6
    assert all(abs(r["taken"] - r["target"]) <= 50 and r["target"] <= 2 * r["source_size"] for r in taken)
    table = table.withColumn("cut", F.lit("a name that the plan has too"))
    dealt = mixing.deal(table, plan, 4)
    assert dealt.columns == table.columns
    parts = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert len(parts) == 4 and max(parts) < 1.3 * min(parts)
    assert mixing.plan_mix(table.limit(0), lambda sources: [], share=1.5).count() == 0


def test_no_shard_of_many_is_empty(spark):
    table = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("source"), F.lit(1).cast("long").alias("size"))
    plan = mixing.plan_mix(table, lambda sources: [1], share=1.5, shards=4000)
    blocks = mixing.shards_of_blocks(plan)
    held = [r["count"] for r in blocks.groupBy("shard").count().collect()]
    assert len(held) == 4000 and max(held) - min(held) <= 1
    assert blocks.select("block").distinct().count() == blocks.count()
    assert abs(blocks.count() / (1.5 * 4000 * mixing.BLOCKS_PER_SHARD) - 1) < 0.01


def test_words_taken_are_counted_in_the_dealt_mix(spark, tmp_path, monkeypatch):
    rows = [(i if i % 50 else None, "w " * (i % 7), "ab"[i % 2] if i % 5 else None) for i in range(400)] + [(1, "w", "b")] * 2
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    sized = spark.createDataFrame([(i, s, len(t.split())) for i, t, s in rows], "doc_id long, source string, size long")
    wanted = mixing.times_taken(sized, mixing.plan_mix(sized, queries.cycling_weights, share=1.5))
    wanted = wanted.select("doc_id", "size", "source_size", "target", F.col("size") * F.col("copies")).collect()
    deal, used = mixing.deal, []

    def deal_without_8(docs, plan, shards):
        used.append(shards)
        return deal(docs, plan, shards).filter("doc_id is null or doc_id != 8")

    monkeypatch.setattr(queries, "SHARD_WORDS", 300)
    order = lambda found: sorted(map(tuple, found), key=str)
    assert order(queries.mixed_documents(spark, str(tmp_path)).collect()) == order(wanted)
    monkeypatch.setattr(mixing, "deal", deal_without_8)
    monkeypatch.setattr(queries, "cycling_weights", lambda sources: [1] * len(sources))
    found = {r["doc_id"]: r["taken"] for r in queries.mixed_documents(spark, str(tmp_path)).collect()}
    assert used[0] > 1 and found[8] == 0 and len(found) == len({r[0] for r in rows})


def test_targets_reshare_what_full_sources_cannot_take():
    got = mixing.source_targets({"a": 10, "b": 100, "c": 100, "d": 0}, {"a": 5, "b": 2, "c": 1, "d": 5}, 150)
    assert got["a"] == 20 and got["d"] == 0 and abs(got["b"] - 130 * 2 / 3) < 1e-9 and abs(got["c"] - 130 / 3) < 1e-9
