"""Model documents as table rows.

Model files (PMML documents, or any other format) are loaded with Spark's
``binaryFile`` source into the registry's shape -- ``model_version``,
``model_id``, ``model_type``, ``model`` bytes -- so they can be staged and
scored exactly like registry rows, without being deployed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_model_files(spark: SparkSession, path: str, model_version: str, model_id: str,
                     model_type: str = "PMML") -> DataFrame:
    """One registry-shaped row per file matching ``path`` (a file or glob)."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(F.lit(model_version).alias("model_version"),
                        F.lit(model_id).alias("model_id"),
                        F.lit(model_type).alias("model_type"),
                        F.col("content").alias("model"),
                        F.col("modificationTime").alias("created_at"),
                        F.lit(None).cast("timestamp").alias("deployed_at"))


def model_files(spark: SparkSession, folder: str) -> DataFrame:
    """``model_version, model_id, model`` of every file in ``folder``; a
    file's version is its name without the ending."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.regexp_extract("path", r"([^/]+?)(?:\.[^./]*)?$", 1).alias("model_version"),
                        F.lit(None).cast("string").alias("model_id"), F.col("content").alias("model"))


def model_files_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`model_files`, for files that lie in one folder for each model id."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.regexp_extract("path", r"([^/]+?)(?:\.[^./]*)?$", 1).alias("model_version"),
                        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("model_id"), F.col("content").alias("model"))


def write_model_file(spark: SparkSession, document: bytes, path: str) -> None:
    """Write one model document to ``path`` through the Hadoop file system."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(document))
    finally:
        out.close()
