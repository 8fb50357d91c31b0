"""Stored tables and sinks: replaceable tables, version-keyed model stores,
quarantine tables and metrics documents.

Storage is append-only: a table is replaced by publishing a newer snapshot
folder, a model store appends each write with a stamp and readers keep each
version's newest write, and documents are new time-stamped files.  Nothing is
ever deleted, so a job stopped half-way leaves the previous content intact
and can simply be rerun.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensity import session


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(sc._jsc.hadoopConfiguration())


SNAPSHOT_PREFIX = "snapshot-"
WRITE_COL = "_write"


def stamp() -> str:
    """A write stamp that sorts by time: nanoseconds, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def is_catalog_name(path: str) -> bool:
    """Whether ``path`` names a catalog table, not a folder."""
    return "/" not in path


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the current content of the table folder ``path``.

    The rows go to a new snapshot folder inside ``path``; readers
    (:func:`read_table`) take the newest complete snapshot.  Nothing is
    deleted, so a stopped write never damages the previous content and a
    rerun simply publishes a newer snapshot.

    A ``path`` without a separator is a name in the session's catalog: the
    snapshot goes to a folder of that name below the shared folder, and the
    name becomes a lasting view of it, which later sessions can read.
    """
    if is_catalog_name(path):
        folder = f"{session.warehouse_dir(df.sparkSession)}/{path}"
        replace_table(df, folder)
        snapshot = current_snapshot(df.sparkSession, folder)
        df.sparkSession.sql(f"CREATE OR REPLACE VIEW {path} AS SELECT * FROM parquet.`{snapshot}`")
        return df.sparkSession.table(path)
    snapshot = f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{stamp()}"
    df.write.parquet(snapshot)
    return df.sparkSession.read.parquet(snapshot)


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to a stored table, a plain Parquet folder or a catalog table."""
    spark = df.sparkSession
    folder = f"{session.warehouse_dir(spark)}/{path}" if is_catalog_name(path) else path
    target = current_snapshot(spark, folder)
    if target is None and is_catalog_name(path):
        df.write.mode("append").saveAsTable(path)
        return
    df.write.mode("append").parquet(target or path)
    spark.catalog.refreshByPath(target or path)


def current_snapshot(spark: SparkSession, path: str) -> str | None:
    """The newest complete snapshot folder of a table folder, if any."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(hpath)
                    if st.isDirectory() and st.getPath().getName().startswith(SNAPSHOT_PREFIX)),
                   reverse=True)
    for name in names:
        done, fs2 = _fs(spark, f"{path.rstrip('/')}/{name}/_SUCCESS")
        if fs2.exists(done):
            return f"{path.rstrip('/')}/{name}"
    return None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table folder written by :func:`replace_table` (its newest snapshot),
    a plain Parquet table, or a catalog table or view."""
    if is_catalog_name(path):
        return spark.table(path)
    snapshot = current_snapshot(spark, path)
    return spark.read.parquet(snapshot or path)


def relation(spark: SparkSession, path: str) -> str:
    """SQL text that names the current content of a stored table."""
    return path if is_catalog_name(path) else f"parquet.`{current_snapshot(spark, path) or path}`"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Cut a long lineage by writing ``df`` below ``path`` and reading it back.

    Used where one intermediate feeds several actions; the copy lives in the
    shared folder, so it survives the loss of any executor.
    """
    return replace_table(df, path)


def write_versions(df: DataFrame, path: str, version_col: str = "model_version") -> None:
    """Add rows to a store partitioned by ``version_col``.

    Each write appends its rows with a write stamp; readers keep, per
    version, only the newest write, so writing a version replaces only that
    version and writing the same rows again leaves the store's content
    unchanged.  No file is ever removed.  A ``path`` without a separator is a
    table of the catalog, made by the first write.
    """
    writer = df.withColumn(WRITE_COL, F.lit(stamp())).write.mode("append").partitionBy(version_col)
    if is_catalog_name(path):
        writer.format("parquet").saveAsTable(path)
    else:
        writer.parquet(path)


def read_versions(spark: SparkSession, path: str, version_col: str = "model_version",
                  version: str | None = None) -> DataFrame:
    """The current rows of a version-keyed store; with ``version``, only that
    partition is scanned."""
    if is_catalog_name(path):
        df = spark.table(path)
    else:
        # versions are text: "001" and "1" are two of them
        found = spark.read.parquet(path).schema
        schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == version_col else f for f in found])
        df = spark.read.schema(schema).parquet(path)
    if version is not None:
        df = df.where(F.col(version_col) == F.lit(version))
    newest = df.groupBy(F.col(version_col).alias("_version")).agg(F.max(WRITE_COL).alias("_newest"))
    same = F.col(version_col).eqNullSafe(F.col("_version")) & (F.col(WRITE_COL) == F.col("_newest"))
    return df.join(newest, same, "left_semi").drop(WRITE_COL)


def member_table(store_dir: str, name: str) -> str:
    """Table ``name`` of a model store: a folder inside the store's folder, or,
    where the store has a catalog name, a catalog table named after it."""
    return f"{store_dir}_{name}" if is_catalog_name(store_dir) else f"{store_dir.rstrip('/')}/{name}"


def documents_dir(spark: SparkSession, store_dir: str) -> str:
    """Folder of a model store's documents (profiles, metrics)."""
    return f"{session.warehouse_dir(spark)}/{store_dir}" if is_catalog_name(store_dir) else store_dir


def store_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def format_metric(value: float) -> str:
    """Two-decimal text as Python formats it (0.125 -> '0.12')."""
    return "{:.2f}".format(0.0 if value is None else float(value))


def metrics_document(metrics: Mapping[str, float]) -> dict:
    """The metrics file content: Accuracy, Recall, Precision, f1-score as
    two-decimal strings."""
    return {
        "Accuracy": format_metric(metrics["accuracy"]),
        "Recall": format_metric(metrics["recall"]),
        "Precision": format_metric(metrics["precision"]),
        "f1-score": format_metric(metrics["f1"]),
    }


def write_json_document(spark: SparkSession, document: Mapping, path: str) -> None:
    """Write a small JSON document (metrics, profiles) through the Hadoop
    file system, so it lands in the same shared storage as the tables.

    ``path`` names a document folder; each write adds a new time-stamped
    file and readers take the newest, so nothing is overwritten."""
    hpath, fs = _fs(spark, f"{path.rstrip('/')}/{stamp()}.json")
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(json.dumps(document, indent=2, default=str).encode("utf-8")))
    finally:
        out.close()


def read_json_document(spark: SparkSession, path: str) -> dict:
    """The newest version of a document written by :func:`write_json_document`."""
    folder, fs = _fs(spark, path)
    names = sorted((st.getPath().getName() for st in fs.listStatus(folder)
                    if st.getPath().getName().endswith(".json")), reverse=True)
    if not names:
        raise FileNotFoundError(path)
    hpath, fs = _fs(spark, f"{path.rstrip('/')}/{names[0]}")
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))
