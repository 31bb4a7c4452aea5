"""The operators applied to the ``documents`` and ``embeddings`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    infilling,
    language,
    licenses,
    packing,
    privacy,
    quality,
    simhash,
    topk,
    toxicity,
)
from emporium.session import stored


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    The third whose id hashes to remainder 1 is held out to measure accuracy.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(remainder(3) == 1, F.lit(False))
    model = language.fit(docs.where(~held_out))
    found = language.identify_documents(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def remainder(divisor: int):
    """The remainder of the CRC-32 of an id's decimal text, which splits rows for training and test."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def token_ranks() -> bytes:
    """The vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    encoded = bpe.encode_documents(read(spark, folder, "documents").select("doc_id", "text"), token_ranks())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones.

    The quarter whose id hashes to remainder 2 is held out to measure accuracy.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder(4) == 2, F.lit(False))
    model = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by its text and by the source and language section it stands in."""
    docs = read(spark, folder, "documents")
    model = quality.fit(docs, read(spark, folder, "labels"))
    # Each text is read once; only its log odds are grouped and joined.
    rated = stored(docs.select("doc_id", "source", "lang", quality.text_log_odds("text", model).alias("log_odds")))
    return quality.pool_evidence(rated, F.col("log_odds")).select("doc_id", "quality_score", "keep")


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket and batch of every document, by its number of BPE tokens."""
    docs = read(spark, folder, "documents")
    # Stored, since both the bucket borders and the batches need every length.
    lengths = stored(docs.select("doc_id", bpe.token_count(spark, "text", token_ranks()).alias("length")))
    return packing.pack(lengths, F.col("length")).drop("length")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.scan(read(spark, folder, "documents").select("doc_id", "text")).drop("text")


#: Key of the surrogates in the registered job; keep a secret one for texts that leave the house.
SURROGATE_KEY = "emporium"


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and its number of entities, lone parts of names not counted."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    counted = docs.withColumn("n_entities", F.coalesce(F.size(privacy.entities("text")), F.lit(0)))
    return privacy.replace_entities(counted, SURROGATE_KEY)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every vector."""
    return embedding_dedup.near_duplicates(read(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    vectors = read(spark, folder, "embeddings")
    return topk.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, the document that stays of it, and the text's digest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    found = exact_dedup.exact_duplicates(docs.withColumn("text_sha256", digest))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for filling in the middle, and digests of the result and of the text rebuilt from it."""
    made = infilling.fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(infilling.restore("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )
