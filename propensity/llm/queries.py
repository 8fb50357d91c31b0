"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder, reads the whole table its
operator is meant for, and returns the operator's full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm import exact_dedup, language, minhash, mixing, packing, repeats, scoring, sharding, simhash, vector_search


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    apart = language.held_out(F.col("doc_id"), 5, 0)
    model = language.fit(docs.where(~apart))
    return (language.identify(docs, model)
            .select("doc_id", language.held_out(F.col("doc_id"), 5, 0).alias("held_out"), "lang_pred", "score"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints lie within two bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform shuffle of all documents into 24 shards of equal row counts."""
    shards = sharding.shuffle_into_shards(_table(spark, folder, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Token-budget batches of all documents in buckets with the least padding."""
    return packing.pack_into_batches(_table(spark, folder, "documents"))


#: Shares of the mixed corpus's tokens that each domain is to have.
DOMAIN_SHARES = {"good": 0.90, "poor": 0.09, "toxic": 0.01}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain that a document's quality and toxicity labels put it in."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good")
                         .when(F.col("quality") == 0, "poor").alias("domain"))


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document for the domains to meet their shares."""
    docs = _table(spark, folder, "documents")
    model = mixing.fit_domains(docs, labelled_domains(_table(spark, folder, "labels")), list(DOMAIN_SHARES))
    return mixing.mix(docs, model, DOMAIN_SHARES)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents less the passages of 200 bytes that occur more than once."""
    return (repeats.remove_repeats(_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them."""
    apart = language.held_out(F.col("doc_id"), 7, 2)
    scores = scoring.score_texts(_table(spark, folder, "documents"), ~apart)
    return scores.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
