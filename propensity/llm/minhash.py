"""Near-duplicates by b-bit MinHash.

Every set of word shingles is sketched by the minima of many hash functions.
Bands of whole minima propose candidates; of all minima only the low bits are
kept, packed into a few integers, from which bit counts estimate how similar
two sets are, corrected for low bits that agree by chance.  Pairs that may
reach the threshold are then compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensity.llm.common import mix64, stored, text_blocks, word_keys, words_of
from propensity.llm.components import connected_components

#: Hash functions, and the low bits kept of each one's minimum.
MINIMA, LOW_BITS = 256, 2
#: A pair at similarity 0.85 misses all bands once in 50 million cases.
BANDS, BAND_ROWS = 24, 4
#: Standard errors by which an estimate may fall short of the threshold.
MARGIN = 5.5
#: Sketches that a task compares with each other at a time.
PART_ROWS = 1_024
#: Different shingles whose occurrences a task counts at a time.
SHINGLES_AT_ONCE = 4_096

_ODD = mix64(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_EVERY_OTHER = 0x5555555555555555


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The distinct 64-bit hashes of each text's shingles, ascending.  A text
    with fewer words is one shingle; without words it has none."""
    data, starts, ends, owner = words_of(data, offsets)
    keys = word_keys(data, starts, ends)
    borders = np.searchsorted(owner, np.arange(len(offsets)))
    factors = mix64(np.arange(101, 101 + words, dtype=np.uint64)) | np.uint64(1)
    runs = max(0, len(keys) - words + 1)
    sums = np.zeros(runs, np.uint64)
    for place, factor in enumerate(factors):
        sums += keys[place:place + runs] * factor
    sums = mix64(sums + np.uint64(words))
    out = []
    for first, last in zip(borders[:-1], borders[1:]):
        n = last - first
        if n >= words:
            out.append(np.unique(sums[first:last - words + 1]))
        else:
            out.append(mix64(np.array([(keys[first:last] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)]))[:n])
    return out


def sketches(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Of each set (none may be empty): a key for each band, and the packed low bits."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    minima = np.empty((len(sets), MINIMA), np.uint64)
    for i, odd in enumerate(_ODD):
        minima[:, i] = np.minimum.reduceat(flat * odd, starts)
    minima = mix64(minima + np.arange(MINIMA, dtype=np.uint64))
    rows = minima[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
    bands = mix64((rows * _ODD[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    places = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
    low = (minima & np.uint64((1 << LOW_BITS) - 1)).reshape(len(sets), -1, len(places)) << places
    return bands.view(np.int64), np.bitwise_or.reduce(low, axis=2).view(np.int64)


def _lists(values: np.ndarray, lengths: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(values.ravel().view(np.int64)))


def _sketched(texts: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's hash in two halves, ``bands`` and ``low``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                some = [i for i, s in enumerate(sets) if len(s)]
                bands, low = np.zeros((len(sets), BANDS), np.int64), np.zeros((len(sets), MINIMA * LOW_BITS // 64), np.int64)
                if some:
                    bands[some], low[some] = sketches([sets[i] for i in some])
                halves = [[int(f(s).sum(dtype=np.uint64).view(np.int64)) for s in sets] for f in (mix64, lambda s: mix64(s ^ _ODD[9]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array([len(s) for s in sets], pa.int64()), *(pa.array(h, pa.int64()) for h in halves),
                     _lists(bands, [BANDS] * len(sets)), _lists(low, [low.shape[1]] * len(sets))],
                    ["doc_id", "n_shingles", "left", "right", "bands", "low"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(sketch, f"doc_id {id_type}, n_shingles long, left long, right long, bands array<long>, low array<long>")


def _full_sets(texts: DataFrame, named: DataFrame, words: int) -> DataFrame:
    """``node`` and the ``shingles`` of its text, for the nodes in ``named``'s column ``_n``."""
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1)):
                sets = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), _lists(np.concatenate(sets), [len(s) for s in sets])],
                                                 ["node", "shingles"])

    # stored, so that Spark knows how few they are before it would shuffle the texts
    some = texts.join(stored(named.distinct(), "named"), F.col("doc_id") == F.col("_n"), "left_semi")
    return stored(some.mapInArrow(sets_of, f"node {texts.schema['doc_id'].dataType.simpleString()}, shingles array<long>"), "shingles")


def least_matches(similarity: float) -> int:
    """Low-bit groups of two sketches that agree, at least, if the sets have
    this similarity: groups also agree by chance, and estimates scatter."""
    chance = 0.5 ** LOW_BITS
    agree = similarity + (1 - similarity) * chance
    return int(MINIMA * agree - MARGIN * (MINIMA * agree * (1 - agree)) ** 0.5)


def _matches(a: Column, b: Column) -> Column:
    """Groups of low bits that agree."""
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_EVERY_OTHER)))
    return F.lit(MINIMA) - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, x: total + x)


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts' full sets are similar enough.

    A node that many pairs name as ``b`` meets them in parts, each with a copy
    of its set."""
    pairs = stored(pairs, "candidates")
    parts = pairs.groupBy(F.col("b").alias("_b")).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("_parts"))
    dealt = stored(pairs.join(parts, F.col("b") == F.col("_b")).select("a", "b", F.pmod(F.xxhash64("a"), F.col("_parts")).alias("part")), "candidates")
    sets = _full_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("_n")), words)
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = (dealt.select("b", "part").distinct().join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    both = F.size(F.array_intersect("x", "y"))
    return (dealt.join(left, "a").join(right, ["b", "part"])
            .where(both * 100 >= (F.size("x") + F.size("y") - both) * percent).select("a", "b").distinct())


def _common_shingles(x: list[np.ndarray], y: list[np.ndarray]) -> np.ndarray:
    """The size of each set's intersection with each other one."""
    common = np.intersect1d(np.concatenate(x), np.concatenate(y))
    total = np.zeros((len(x), len(y)), np.float32)
    cells = []
    for sets in (x, y):
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        place = np.minimum(np.searchsorted(common, flat), len(common) - 1) if len(common) else np.zeros(len(flat), np.int64)
        known = common[place] == flat if len(common) else np.zeros(len(flat), bool)
        order = np.argsort(place[known], kind="stable")
        cells.append((place[known][order], owner[known][order]))
    for low in range(0, len(common), SHINGLES_AT_ONCE):
        width = min(SHINGLES_AT_ONCE, len(common) - low)
        parts = []
        for (place, owner), sets in zip(cells, (x, y)):
            some = slice(*np.searchsorted(place, [low, low + width]))
            has = np.zeros((len(sets), width), np.float32)
            has[owner[some], place[some] - low] = 1
            parts.append(has)
        total += parts[0] @ parts[1].T
    return total


def _joining(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the links between lines and columns, so few that they still join all
    components that the links join.  ``left`` and ``right`` are the
    components (from 0) that lines and columns belong to so far."""
    top = np.arange(max(left.max(), right.max()) + 1)
    lines, columns = [], []
    while True:
        while (top[top] != top).any():
            top = top[top]
        linked = linked & (top[left][:, None] != top[right])
        line = np.flatnonzero(linked.any(axis=1))
        if not len(line):
            return np.array(lines, np.int64), np.array(columns, np.int64)
        for i, j in zip(line.tolist(), linked[line].argmax(axis=1).tolist()):
            a, b = int(left[i]), int(right[j])
            while top[a] != a:
                a = int(top[a])
            while top[b] != b:
                b = int(top[b])
            if a != b:
                top[max(a, b)] = min(a, b)
                lines.append(i)
                columns.append(j)


def _across(buckets: DataFrame, nodes: DataFrame, texts: DataFrame, roots: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join components which share a band's key.

    Each key's main component is that of its smallest node; all other nodes
    are compared with the whole bucket, part by part: first by their
    sketches, then, where these come near enough, on their full sets.
    """
    known = stored(buckets.join(roots.withColumnRenamed("node", "_n"), F.col("node") == F.col("_n"), "left")
                   .select("key", "node", F.coalesce("root", "node").alias("root")), "buckets")
    mixed = (known.groupBy(F.col("key").alias("_key"))
             .agg(F.min("root").alias("_low"), F.max("root").alias("_high"), F.min(F.struct("node", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("rows"))
             .where("_low != _high").drop("_low", "_high"))
    open_ones = stored(known.join(mixed, F.col("key") == F.col("_key")).withColumn("asks", F.col("root") != F.col("main")), "mixed-buckets")
    asking = open_ones.where("asks").groupBy(F.col("_key").alias("_k")).agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("askers"))
    held = F.ceil(F.col("rows") / PART_ROWS).cast("int")
    spread = lambda parts: F.pmod(F.xxhash64("node"), parts).cast("int")
    # as one to be found, a node goes to one part of each group of asking nodes; as an asking one, to all parts of its own group
    found = F.transform(F.sequence(F.lit(0), F.col("askers") - 1), lambda j: F.struct(spread(held).alias("i"), j.alias("j"), F.lit(False).alias("asking")))
    asks = F.transform(F.sequence(F.lit(0), held - 1), lambda i: F.struct(i.alias("i"), spread(F.col("askers")).alias("j"), F.lit(True).alias("asking")))
    sets = (_full_sets(texts, open_ones.select(F.col("node").alias("_n")), words)
            .join(nodes.select(F.col("node").alias("_n"), "low"), F.col("node") == F.col("_n")).select("_n", "low", "shingles"))
    dealt = (open_ones.join(asking, F.col("key") == F.col("_k"))
             .select("key", "node", "root", F.explode(F.when(F.col("asks"), F.concat(found, asks)).otherwise(found)).alias("p"))
             .groupBy("key", "node", "root", "p.i", "p.j").agg(F.bool_or("p.asking").alias("asking"), F.bool_or(~F.col("p.asking")).alias("held"))
             .join(sets, F.col("node") == F.col("_n")).drop("_n"))
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), open_ones.count() // (4 * PART_ROWS))
    least = least_matches(percent / 100)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": [], "b": []})]
        for _, some in rows.groupby(["key", "i", "j"], sort=False):
            asking, held = some[some["asking"]], some[some["held"]]
            if asking.empty or held.empty:
                continue
            x, y = (np.stack(side["low"].to_numpy()).view(np.uint64) for side in (asking, held))
            agree = np.full((len(x), len(y)), MINIMA, np.int16)
            for word in range(x.shape[1]):
                bits = x[:, word, None] ^ y[:, word]
                agree -= np.bitwise_count((bits | bits >> np.uint64(1)) & np.uint64(_EVERY_OTHER))
            near = (agree >= least) & (asking["root"].to_numpy()[:, None] != held["root"].to_numpy())
            lines, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if not len(lines):
                continue
            asking, held = asking.iloc[lines], held.iloc[columns]
            x, y = list(asking["shingles"]), list(held["shingles"])
            both = _common_shingles(x, y)
            union = np.add.outer([len(s) for s in x], [len(s) for s in y]) - both
            _, component = np.unique(np.concatenate([asking["root"], held["root"]]), return_inverse=True)
            line, column = _joining(near[np.ix_(lines, columns)] & (both * 100 >= union * percent), component[:len(x)], component[len(x):])
            out.append(pd.DataFrame({"a": asking["node"].to_numpy()[line], "b": held["node"].to_numpy()[column]}))
        return pd.concat(out[1:] or out)

    id_type = buckets.schema["node"].dataType.simpleString()
    return (dealt.withColumn("task", F.pmod(F.xxhash64("key", "i", "j"), F.lit(tasks))).repartition(tasks, "task").groupBy("task")
            .applyInPandas(compare, f"a {id_type}, b {id_type}").distinct())


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose sets of word shingles overlap by ``percent`` or more
    (common shingles against all), directly or through others.

    A-Z are lower-cased; words are runs without ASCII white space.  A text
    with fewer than ``shingle_words`` words is one shingle.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct ones),
    ``component_id`` (the smallest ``doc_id`` reachable) and ``kept``, true
    where both ids are the same.  Null texts and texts without words have no
    shingles and are linked with nothing.  An id that occurs twice links what
    its texts link; rows without an id are in no group but their own, unless
    their text equals one with an id.  No rows give no rows.  Columns other
    than the two named ones play no part.

    Bands find a pair at the threshold with a probability of 1 - 2e-8, more
    similar ones with a higher one.  First every text is compared with the
    smallest id under each of its keys, then with the texts under them that
    this left in other groups.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(_sketched(texts, shingle_words), "sketches")
    # equal sets are one node, named by their smallest id
    nodes = stored(rows.where("n_shingles > 0 and doc_id is not null").groupBy("left", "right")
                   .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "low")).alias("s"))
                   .select(F.col("s.doc_id").alias("node"), "s.n_shingles", "s.bands", "s.low", "left", "right"), "nodes")
    keys = nodes.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy(F.col("key").alias("_key")).agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    buckets = stored(keys.join(shared, F.col("key") == F.col("_key")).select("key", "node", "first"), "buckets")
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n{name}"), F.col("low").alias(f"low{name}"))
    alike = ((F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent) & (_matches(F.col("lowa"), F.col("lowb")) >= least_matches(percent / 100)))
    starts = buckets.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    links = stored(_confirmed(starts.join(side("a"), "a").join(side("b"), "b").where(alike).select("a", "b").distinct(), texts, shingle_words, percent), "links")
    more = stored(_across(buckets, nodes, texts, connected_components(links), shingle_words, percent), "links")
    roots = connected_components(links.unionByName(more))
    groups = (nodes.join(roots.withColumnRenamed("node", "_n"), F.col("node") == F.col("_n"), "left")
              .select(F.col("left").alias("_left"), F.col("right").alias("_right"), F.coalesce("root", "node").alias("_component")))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("_component", "doc_id")).otherwise(F.col("doc_id"))
    return (rows.join(groups, (F.col("left") == F.col("_left")) & (F.col("right") == F.col("_right")), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))
