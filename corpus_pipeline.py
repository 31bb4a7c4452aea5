"""Turns a folder's raw documents into packed training batches.

Toxic and poor documents go, one document of each near-duplicate group stays,
personal data is replaced, and what is left is packed into padded batches.
Every stage is written and read back before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import bpe, packing, privacy, quality, simhash, toxicity
from emporium.llm.queries import SURROGATE_KEY, read, token_ranks
from emporium.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the folder's labels, accepts."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels"))
    toxic = toxicity.score("text", model) >= toxicity.THRESHOLD
    return docs.where(~toxic)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality, judged by their text and their source."""
    model = quality.fit(docs, read(spark, sf_dir, "labels"))
    return quality.score_documents(docs, model).where("keep").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.deduplicate(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with surrogates for personal data, and ``n_chars`` as it then is."""
    return privacy.replace_entities(docs, SURROGATE_KEY).withColumn("n_chars", F.length("text").cast("long"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their bucket and batch, by their number of BPE tokens."""
    counted = stored(docs.withColumn("n_tokens", bpe.token_count(spark, "text", token_ranks())))
    return packing.pack(counted, F.col("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
