"""The whole corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from aerolake.llm import bpe, queries
from pyspark.sql import functions as F


def _tables(spark, count):
    """Documents with copies, an address each, nulls and a column with a working name; half of them labelled."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=40)) + f" write to person{i}@example.org" for i in range(count)]
    texts = [None, "", *texts, *texts[:20]][: count and count + 22]
    docs = [(i, t, "en", rng.choice(["a", "b", None]), len(t or ""), "kept") for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="pipeline-test-")
    columns = "doc_id long, text string, lang string, source string, n_chars long, _grade string"
    spark.createDataFrame(docs, columns).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 20 > 0), 0) for i in range(0, len(docs), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs


def test_stages_take_effect(spark):
    folder, docs = _tables(spark, 200)
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        rows = stage(spark, rows, folder)
        assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars", "_grade"]
        kept = rows.collect()
        assert {r["_grade"] for r in kept} == {"kept"}
        if name == "near_duplicates":
            assert len(kept) == 201 and max(r["doc_id"] for r in kept) == 201  # one of the two empty texts, and no copy
        if name == "personal_data":
            assert not any("@" in (r["text"] or "") for r in kept)
            assert all(r["n_chars"] is None or r["n_chars"] == len(r["text"]) for r in kept)
    taken = {r["doc_id"]: r["n"] for r in rows.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert max(taken.values()) <= 2 and 1.4 < sum(taken.values()) / 200 < 1.6


def test_the_run_ends_in_tokens_and_takes_empty_tables(spark):
    folder, docs = _tables(spark, 100)
    out = corpus_pipeline.run(spark, folder)
    decoded = out.select("n_tokens", bpe.decode(spark, F.col("token_ids"), queries.ranks_path()).alias("text")).collect()
    assert decoded and all(r["n_tokens"] > 0 for r in decoded if r["text"])
    assert all(b"@" not in bytes(r["text"]) for r in decoded)
    assert corpus_pipeline.run(spark, _tables(spark, 0)[0]).count() == 0
