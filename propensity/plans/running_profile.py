"""A running profile of scoring batches that grows without rereading old ones.

Each batch is reduced once to counts and sums per feature and bin.  These add
up, so the profile of all batches so far follows from the stored summaries.
Powers are summed around the training mean, which keeps higher moments exact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity.functions import stats
from propensity.operators import profile
from propensity.sources import store

POWERS = ("d1", "d2", "d3", "d4")
COLUMNS = ["column_name", "kind", "nulls", "cnt", "min", "max", "mean", "std", "skew", "kurt", "ste", "cv", "var", "sum",
           "uss", "css", "edges", "counts", "frequency", "under", "over"]


def _cell(batches: DataFrame, name: str, body: Mapping) -> Column:
    """A feature's value with its bin (its text, if categorical); both null
    for a value that is missing, NaN or infinite."""
    number = F.col(name).cast("double") if name in batches.columns else F.lit(None).cast("double")
    number = F.when(F.abs(number) < F.lit(float("inf")), number)
    if body["type"] == "categorical":
        place = F.when(number.isNotNull(), F.col(name).cast("string")) if name in batches.columns else F.lit(None).cast("string")
        return F.struct(F.lit(name).alias("column_name"), place.alias("cell"), number.alias("x"), number.alias("d"))
    edges, mean = body["statistics"]["histogram"]["edges"], body["statistics"]["mean"]
    place = profile.bin_index(number, edges) if edges else F.when(number.isNotNull(), 0)
    return F.struct(F.lit(name).alias("column_name"), place.cast("string").alias("cell"), number.alias("x"),
                    (number - F.lit(float(mean or 0.0))).alias("d"))


def take_batches(batches: DataFrame, document: Mapping, summaries: str, by: str = "batch_date") -> None:
    """Store the summary of each batch (distinct rows with one value of
    ``by``) in the folder ``summaries``.

    ``document`` is the training profile, whose features and edges count.  A
    batch that comes again replaces its first delivery.
    """
    cells = F.explode(F.array(*(_cell(batches, name, body) for name, body in document["features"].items())))
    power = F.col("c.d")
    sums = (batches.select(by, cells.alias("c")).groupBy(by, "c.column_name", "c.cell")
            .agg(F.count(F.lit(1)).alias("n"), F.min("c.x").alias("low"), F.max("c.x").alias("high"), F.sum("c.x").alias("total"),
                 F.sum(F.col("c.x") * F.col("c.x")).alias("squares"), F.sum(power).alias("d1"), F.sum(power * power).alias("d2"),
                 F.sum(power * power * power).alias("d3"), F.sum(power * power * power * power).alias("d4")))
    store.write_versions(sums, summaries, by)


def running_profile(spark: SparkSession, summaries: str, document: Mapping, by: str = "batch_date") -> DataFrame:
    """For each batch and feature, the profile of all rows of this batch and
    the earlier ones, from the stored summaries alone."""
    parts = store.read_versions(spark, summaries, by).withColumn(by, F.col(by).cast("date"))
    dates = F.array(*(F.lit(r[0]) for r in parts.select(by).distinct().orderBy(by).collect()))  # one for each batch
    reached = parts.withColumn(by, F.explode(F.filter(dates, lambda d: d >= F.col(by))))
    known = F.col("cell").isNotNull()
    merged = (reached.groupBy(by, "column_name", "cell")
              .agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), *(F.sum(c).alias(c) for c in ("total", "squares", *POWERS)))
              .groupBy(by, "column_name")
              .agg(F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("s_nulls"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("s_cnt"),
                   F.min("low").alias("s_min"), F.max("high").alias("s_max"), F.sum("total").alias("s_sum"), F.sum("squares").alias("s_uss"),
                   *(F.sum(c).alias(c) for c in POWERS), F.map_from_entries(F.collect_list(F.when(known, F.struct("cell", "n")))).alias("cells")))
    n = F.col("s_cnt")
    m1, m2, m3, m4 = (F.try_divide(F.col(c), n) for c in POWERS)
    spread = F.when(F.col("s_min") == F.col("s_max"), 0.0).otherwise(m2 - m1 * m1)
    third, fourth = m3 - 3 * m1 * m2 + 2 * m1 * m1 * m1, m4 - 4 * m1 * m3 + 6 * m1 * m1 * m2 - 3 * m1 * m1 * m1 * m1
    finished = (merged.withColumns({"s_mean": F.try_divide(F.col("s_sum"), n), "s_var": spread})
                .withColumns({"s_g1": F.try_divide(third, F.pow("s_var", F.lit(1.5))),
                              "s_g2": F.try_divide(fourth, F.col("s_var") * F.col("s_var")) - 3})
                .withColumn("s", stats.statistics_struct("s")))
    kinds = spark.createDataFrame([(name, body["type"], body["statistics"].get("histogram", {}).get("edges")) for name, body in document["features"].items()],
                                  "column_name string, kind string, edges array<double>")
    continuous, bins = F.col("kind") == "continuous", F.size("edges") - 1
    count = lambda cell: F.coalesce(F.try_element_at("cells", cell), F.lit(0))
    binned = continuous & F.col("edges").isNotNull()
    shown = {"nulls": F.col("s.nulls"), "cnt": F.col("s.cnt"), "frequency": F.when(~continuous, F.col("cells")),
             "counts": F.when(binned, F.transform(F.sequence(F.lit(0), bins - 1), lambda i: count(i.cast("string")))),
             "under": F.when(binned, count(F.lit("-1"))), "over": F.when(binned, count(F.lit("-2")))}
    return (finished.join(kinds, "column_name")
            .select(by, *((shown[c] if c in shown else F.col(c) if c in ("column_name", "kind", "edges") else F.when(continuous, F.col(f"s.{c}"))).alias(c)
                          for c in COLUMNS)))
