"""Turns the raw documents into a tokenised training mix, in five stages.

Each stage takes the session, the documents that the one before kept, and the
folder of the standard tables. All but the last return the columns of documents,
and of any others that they have. Null texts count as empty, and an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import bpe, mixing, personal, quality, queries, simhash
from aerolake.llm.storage import stored

#: Words in each shard of the mix, about.
SHARD_WORDS = 5_000_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are probably of low quality or toxic, as graded by a model of the labelled ones.

    Texts without readable words, such as null and empty ones, go too; repeated rows share their text's fate.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit_on(quality.graded_sample(docs, labels))
    graded = docs.select(F.struct(*docs.columns).alias("row"), quality.grade(F.col("text"), model).alias("grade"))
    return graded.filter(F.col("grade.tail") >= queries.GOOD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are linked by steps of two bits at most.

    Empty texts are one group, and so are repeated rows.
    """
    return simhash.keep_one(docs, shingle=3, max_bits=2)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces addresses, card and phone numbers and access tokens by their kind. Null texts stay null."""
    clean = docs.withColumn("text", personal.redacted(F.col("text"), personal.fit()))
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources by weight to one and a half times the corpus, dealt out to shards and shuffled.

    A document is taken up to twice. Texts without words are taken like any other; repeated rows each count.
    """
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    words = sized.agg(F.sum("size")).first()[0] or 0
    shards = 1 + int(1.5 * words) // SHARD_WORDS
    plan = mixing.plan_mix(sized, queries.cycling_weights, share=1.5, shards=shards)
    return mixing.deal(docs, plan, shards).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes whole texts; ``token_ids`` holds little-endian unsigned 32-bit integers."""
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(spark, F.col("text"), queries.ranks_path()).alias("token_ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
