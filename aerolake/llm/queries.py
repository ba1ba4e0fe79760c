"""The operators of this package applied to whole standard tables.

Each function takes a session and the folder that holds the tables, and returns
one result row per document, query or conversation.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import balltree, bpe, infill, language, licenses, merkle, minhash, mixing, quality, shards, simhash, smallworld
from aerolake.llm.sampling import sample_per_group
from aerolake.llm.storage import stored


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def ranks_path(folder: str | None = None) -> str:
    """The rank file of the multilingual byte vocabulary, in ``folder`` or the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its token count and digests of the ids and the decoded bytes.

    Null texts count as empty; null or repeated doc_ids keep their rows.
    """
    docs = _table(spark, source_dir, "documents")
    ids = docs.select("doc_id", bpe.encode(spark, F.col("text"), ranks_path()).alias("ids"))
    decoded = ids.select("doc_id", "ids", bpe.decode(spark, F.col("ids"), ranks_path()).alias("decoded"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id of its near-duplicate group."""
    docs = _table(spark, source_dir, "documents")
    prints = docs.select("doc_id", simhash.fingerprint(F.col("text"), shingle=3).alias("fingerprint"))
    return simhash.near_duplicates(stored(prints, "prints"), max_bits=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def highest_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others of highest inner product, exactly, on components scaled to whole numbers.

    Each component x counts as floor(64 * x), so scores are whole numbers and
    ties go to the smaller vec_id. Vectors that are null or hold a null or
    non-finite component take no part.
    """
    vectors = shards.usable(_table(spark, source_dir, "embeddings"), "vec_id", F.col("embedding"))
    vectors = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64).cast("double")))
    found = balltree.top_k(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
    return found.withColumn("score", F.col("score").cast("bigint"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others of highest inner product that a graph search over all vectors finds.

    Vectors that are null or zero, or hold a null or non-finite component, take no part.
    """
    vectors = shards.usable(_table(spark, source_dir, "embeddings"), "vec_id", F.col("embedding"))
    return smallworld.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's licences, and the known licence sentences that state them in order."""
    docs = _table(spark, source_dir, "documents")
    named = docs.select("doc_id", licenses.sentence_names(F.col("text")).alias("sentences"))
    return named.select("doc_id", licenses.licenses(F.col("sentences")).alias("licenses"), "sentences")


def cycling_weights(sources: list) -> list[int]:
    """Weights 5, 2 and 1 in turn."""
    return [(5, 2, 1)[i % 3] for i in range(len(sources))]


#: Words in each shard of a mix, about.
SHARD_WORDS = 5_000_000


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus holds, by source weights 5, 2 and 1 in turn.

    The mix itself, whole documents dealt out to shards and shuffled, is stored and counted.
    """
    docs = _table(spark, source_dir, "documents").withColumn("size", mixing.word_count(F.col("text")))
    key = ["doc_id", "source", "size"]
    sized = stored(docs.select(*key), "sizes")
    n_shards = 1 + int(1.5 * (sized.agg(F.sum("size")).first()[0] or 0)) // SHARD_WORDS
    plan = mixing.plan_mix(sized, cycling_weights, share=1.5, shards=n_shards)
    mix = stored(mixing.deal(docs, plan, n_shards), "mix", compression="zstd")
    both = sized.select(*key, F.lit(0).alias("mixed")).unionByName(mix.select(*key, F.lit(1).alias("mixed")))
    counted = both.groupBy(*key).agg(F.sum("mixed").alias("dealt"), F.sum(1 - F.col("mixed")).alias("rows"))
    # Rows that share doc_id, source and size are taken equally often; each keeps its row.
    each = counted.withColumn("copies", F.explode(F.expr("array_repeat(dealt div rows, int(rows))")))
    taken = mixing.with_source(each, plan)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


#: The least chance of the highest grade with which a document is kept.
GOOD = 0.7


def graded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's expected grade (0 toxic, 1 low quality, 2 good), its chance of being good, and if it is kept.

    The model learns from about 6,000 labelled documents.
    """
    docs = _table(spark, source_dir, "documents")
    model = quality.fit_on(quality.graded_sample(docs, _table(spark, source_dir, "labels")))
    graded = docs.select("doc_id", quality.grade(F.col("text"), model).alias("grade"))
    return graded.select("doc_id", "grade.expected_grade", "grade.tail", (F.col("grade.tail") >= GOOD).alias("keep"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that has not seen a quarter of them.

    The model learns from about 1,000 documents of each language; documents
    whose crc32(doc_id) leaves remainder 2 by 4 are held out.
    """
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    seen = sample_per_group(docs.filter(~held_out & F.col("text").isNotNull()), "lang", "doc_id", 1000)
    model = language.fit_on(seen)
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in the Merkle manifest of the table, and whether the copy received matches it.

    Documents stand by language and doc_id. Of a third of them, chosen by
    crc32(doc_id), the copy received has its capitals A-Z in lower case, so it
    fails wherever the text has any.
    """
    docs = _table(spark, source_dir, "documents")

    def leaf(text):
        return merkle.row_digest(*(F.col(name) for name in ("doc_id", "source", "lang", "n_chars")), text)

    small = F.translate("text", ascii_uppercase, ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(altered, leaf(small)).alias("received"))
    proved = merkle.manifest(stored(leaves, "leaves"), group="lang", order="doc_id", leaf="leaf")
    received = F.coalesce("row.received", "row.leaf")
    return proved.select(
        "row.doc_id",
        "row.leaf",
        "subroot",
        "root",
        merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        merkle.folded(received, F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_alike(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of two-word shingles, its group of documents at least 80 % alike, and if it is the one kept."""
    docs = _table(spark, source_dir, "documents")
    found = minhash.near_duplicates(docs, width=2, percent=80).withColumnRenamed("size", "n_shingles")
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged to train filling in the middle: how it was cut, and digests of the output and the text restored.

    Half of the documents stay plain; four in five of the others start with the suffix.
    """
    first, second, choice, order = infill.draws(F.col("doc_id"))
    text = F.coalesce("text", F.lit(""))
    form = infill.form(text, choice, order)
    docs = _table(spark, source_dir, "documents").select("doc_id", text.alias("text"), form.alias("form"))
    cut = docs.withColumn("cut", infill.cuts(F.col("text"), first, second))
    output = infill.rearranged(F.col("text"), F.col("form"), F.col("cut.prefix_chars"), F.col("cut.middle_chars"))
    moved = F.col("form") != "plain"
    return cut.withColumn("output", output).select(
        "doc_id",
        "cut.n",
        "form",
        F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
