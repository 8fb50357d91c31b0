"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensity.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of node ids.  Returns ``node`` and ``root`` for
    every node with a link to another one.  Each pass attaches a node's larger
    neighbours, then its smaller ones, to its smallest neighbour; the count of
    passes grows with the logarithm of the graph's size.  Every pass starts
    from a stored table, so lost executors repeat one pass at most.
    """
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before or not state[0]:
            return links
        before = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy(F.col("node").alias("_n")).agg(F.min("root").alias("_low"))
        large = (both.join(lowest, F.col("node") == F.col("_n")).where("root > node")
                 .select(F.col("root").alias("node"), F.least("node", "_low").alias("root")).distinct())
        large = stored(large, "links")
        lowest = large.groupBy(F.col("node").alias("_n")).agg(F.min("root").alias("_low"))
        small = (large.join(lowest, F.col("node") == F.col("_n"))
                 .select(F.when(F.col("root") == F.col("_low"), F.col("node")).otherwise(F.col("root")).alias("node"),
                         F.col("_low").alias("root")))
        links = stored(small.unionByName(lowest.select(F.col("_n").alias("node"), F.col("_low").alias("root")))
                       .distinct(), "links")
