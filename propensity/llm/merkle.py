"""A Merkle manifest of a dataset: one root digest for all rows, and for every
row the proof that it belongs to it.

The rows of each group (a source, say) are the leaves of a tree in which runs
of ``fan`` nodes share a parent; the groups' roots are the leaves of one more
such tree.  A row's rank, read as digits to the base ``fan``, is its way up.
Grouping the digit columns away one after the other nests child structs into
parents, up to blocks of ``fan ** levels`` rows; the blocks' tops are the
leaves of the next tier.  Once the root is known, each tier hands the digests
beside its nodes down to the blocks below, and exploding a block gives every
row its whole proof.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.common import in_order, stored

PATH = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (lower-case hex) of a row: each value as its UTF-8 byte count,
    a colon and its text; ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests in a proof, lowest level first, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its way up lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _blocks(nodes: DataFrame, carried: Sequence[str], fan: int, levels: int, above: DataFrame | None = None) -> DataFrame:
    """One row for each block of nodes: ``group``, ``total``, ``block``, its top's
    ``hash``, and the nested ``kids``.

    ``nodes`` has ``group``, ``rank``, ``total`` and ``hash``.  ``above`` adds
    what is known of each block (``group``, ``block``, ``over``); its rows
    travel with the nodes and need no join.
    """
    digits = [f"digit{level}" for level in range(levels)]
    place = {d: F.floor(F.col("rank") / fan ** level) % fan for level, d in enumerate(digits)}
    rows = (nodes.withColumns({**place, "block": F.floor(F.col("rank") / fan ** levels)})
            .select("group", "total", "block", *digits[1:], F.struct(digits[0], "hash", *carried).alias("node")))
    if above is not None:
        rows = rows.unionByName(above, allowMissingColumns=True)
    rows = rows.repartition("group", "block")
    over = [] if above is None else [F.first("over", ignorenulls=True).alias("over")]
    for level in range(levels):
        outer = digits[level + 1:]
        rows = rows.groupBy("group", "block", *outer).agg(
            F.max("total").alias("total"), F.sort_array(F.collect_list("node")).alias("kids"), *over)
        # a group that has come down to one node is not hashed again
        single = F.col("total") <= fan ** level
        top = F.when(single, F.get("kids.hash", F.lit(0))).otherwise(F.sha2(F.array_join("kids.hash", ""), 256))
        rows = rows.withColumn("hash", top)
        if outer:
            parent = F.when(F.size("kids") > 0, F.struct(outer[0], "hash", "kids"))
            rows = rows.select("group", "total", "block", *outer[1:], parent.alias("node"), *(["over"] if over else []))
    return rows


def _tiers(nodes: DataFrame, fan: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The tiers of nodes below the groups' tops, lowest first, and the tops."""
    widest = nodes.agg(F.max("total")).first()[0] or 0
    tiers, size = [], fan ** levels
    while True:
        tiers.append(nodes)
        nodes = stored(_blocks(nodes, [], fan, levels)
                       .select("group", F.col("block").alias("rank"), F.ceil(F.col("total") / size).alias("total"), "hash"), "nodes")
        widest = -(-widest // size)
        if widest <= 1:
            return tiers, nodes


def _proofs(tiers: list[DataFrame], carried: Sequence[str], fan: int, levels: int, above: DataFrame | None = None) -> DataFrame:
    """Every node of the lowest tier with its ``path``, what it carries, and
    the ``top`` that ``above`` names for its group."""
    for nodes in reversed(tiers):
        wanted = carried if nodes is tiers[0] else ["rank"]
        rows = _blocks(nodes, wanted, fan, levels, above)
        known = [F.lit(None).cast(PATH), F.lit(None).cast("string")] if above is None else [F.col("over.path"), F.col("over.top")]
        rows = rows.select("group", "total", "kids", F.coalesce(known[0], F.array().cast(PATH)).alias("path"), known[1].alias("top"))
        for level in reversed(range(levels)):
            rows = rows.select("group", "total", "path", "top", F.col("kids.hash").alias("run"), F.posexplode("kids").alias("at", "node"))
            step = F.struct(F.array_join(F.slice("run", F.lit(1), F.col("at")), "").alias("before"),
                            F.array_join(F.slice("run", F.col("at") + 2, F.lit(fan)), "").alias("after"))
            longer = F.when(F.col("total") > fan ** level, F.concat(F.array(step), "path")).otherwise(F.col("path"))
            below = [F.col("node.kids").alias("kids")] if level else [F.col(f"node.{c}").alias(c) for c in ("hash", *wanted)]
            rows = rows.select("group", "total", "top", longer.alias("path"), *below)
        if nodes is not tiers[0]:
            above = rows.select("group", F.col("rank").alias("block"), F.struct("path", "top").alias("over"))
    return rows


def manifest(rows: DataFrame, columns: Sequence[str], received: Mapping[str, str] | None = None, id_col: str = "doc_id",
             group_col: str = "source", fan: int = 16, levels: int = 3) -> DataFrame:
    """The dataset's root digest and the proof of every row.

    A row's leaf is the :func:`row_digest` of ``columns``.  Leaves ascend by id
    (then by digest) in their group, the groups by name (null first, then by
    UTF-8 bytes).  While several nodes remain, every ``fan`` consecutive ones
    become their digest; the last run may be shorter, even a single node.

    Returns one row per input row: ``doc_id``, ``leaf``, ``subroot`` (of its
    group), ``root``, ``path`` (the digests before and after the row's node at
    each level, lowest first) and ``folded_root``, which the path makes of the
    row as it was received.  ``received`` names columns that hold received
    values in place of the original ones; without it, both are the same.
    Repeated rows and ids are leaves of their own; null values and ids are
    leaves like any other.  No rows give no rows.  Columns that are not named
    play no part.
    """
    came = row_digest([F.col((received or {}).get(c, c)) for c in columns])
    leaves = stored(rows.select(F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("doc_id"),
                                row_digest([F.col(c) for c in columns]).alias("hash"), came.alias("came")), "leaves")
    tiers, subroots = _tiers(stored(in_order(leaves, "group", ["doc_id", "hash"]), "leaves"), fan, levels)
    named = subroots.select(F.lit(0).alias("all"), F.col("group").alias("name"), "hash")
    upper, root = _tiers(stored(in_order(named, "all", ["name"]).withColumnRenamed("all", "group"), "subroots"), fan, levels)
    root = root.first()
    groups = (_proofs(upper, ["name"], fan, levels)
              .select(F.col("name").alias("group"), F.lit(0).cast("long").alias("block"), F.struct("path", F.col("hash").alias("top")).alias("over")))
    return (_proofs(tiers, ["doc_id", "came"], fan, levels, stored(groups, "group-proofs"))
            .select("doc_id", F.col("hash").alias("leaf"), F.col("top").alias("subroot"),
                    F.lit(root["hash"] if root else None).cast("string").alias("root"), "path",
                    fold(F.col("came"), F.col("path")).alias("folded_root")))
