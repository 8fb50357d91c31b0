"""From raw documents to training batches, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the corpus tables.  :func:`run` writes every stage's result to
the shared folder and reads it back, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.llm import exact_dedup, language, mixing, packing, queries, simhash
from propensity.llm.common import stored

#: Least share of a document's letters that its main language must have.
MIN_LANGUAGE_SHARE = 0.4


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``."""
    return docs.join(dropped.select(F.col("doc_id").alias("_dropped")), F.col("doc_id") == F.col("_dropped"), "left_anti")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those without a main language."""
    found = language.identify(docs, language.fit(docs))
    return _without(docs, found.where((F.col("lang_pred") == "und") | (F.col("score") < MIN_LANGUAGE_SHARE)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of linked fingerprints."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until the domains have their shares."""
    labels = queries.labelled_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    model = mixing.fit_domains(docs, labels, list(queries.DOMAIN_SHARES))
    return mixing.drawn_copies(docs, mixing.mix(docs, model, queries.DOMAIN_SHARES))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents into training batches."""
    return packing.pack_into_batches(docs)


STAGES = [
    ("language identification", keep_identified),
    ("exact de-duplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("domain mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
