"""Filtering web captures by dated URL lists.

A list is a history of dated entries that add or remove a host, a host with
all below it, or a path.  Each entry's history becomes validity intervals, and
every capture is judged by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propensity.llm.common import stored


def canonical(url: Column) -> Column:
    """Host and path of an http(s) URL: host in lower case without user, port
    and final dot; path without query, fragment and final slashes.  Null if
    there is no host."""
    rest = F.regexp_extract(F.trim(url), r"(?i)^https?://(?:[^/?#@]*@)?([^/?#]*[^?#]*)", 1)
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/]*)", 1)), r"\.?(:\d*)?$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/]*(/.*)?$", 1), r"/+$", "")
    return F.when(host != "", F.concat(host, path))


def list_keys(url: Column) -> Column:
    """All entries that could cover a canonical URL: its path and each folder
    above it, its host and each domain above that."""
    host = F.substring_index(url, "/", 1)
    folders = F.split(url, "/")
    labels = F.split(host, r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(folders)), lambda n: F.array_join(F.slice(folders, 1, n), "/"))
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.concat(F.lit("*."), F.array_join(F.slice(labels, n, F.size(labels)), ".")))
    return F.array_distinct(F.concat(above, domains))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each list entry was active.

    ``entries``: ``list_name``, ``entry``, ``listed_at`` and ``active`` (true:
    added, false: removed).  An entry is a canonical URL, which covers that
    path and all below it, or ``*.domain``, which covers the domain and all
    hosts below it.  A date holds until the entry's next one.  Of several
    notes at one time, a removal counts.  Notes that lack a value are ignored.
    Returns ``list_name``, ``entry``, ``valid_from`` and ``valid_to``
    (exclusive; null: still active).
    """
    notes = (entries.select("list_name", "entry", "listed_at", "active").dropna()
             .groupBy("list_name", "entry", "listed_at").agg(F.min("active").alias("active")))
    history = Window.partitionBy("list_name", "entry").orderBy("listed_at")
    return (notes.withColumn("_was", F.lag("active").over(history))
            .where(F.col("_was").isNull() | (F.col("_was") != F.col("active")))
            .withColumn("valid_to", F.lead("listed_at").over(history)).where("active")
            .select("list_name", "entry", F.col("listed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Judge every capture by the lists as they stood when it was fetched.

    Returns one row per capture: ``page_id``, ``url``, ``fetched_at``,
    ``lists`` (names of the lists that covered it then, sorted) and
    ``allowed`` (no list did).  Captures whose URL or time is null, or whose
    URL has no host, match no list.  Repeated captures are judged alike.
    Columns other than the named ones play no part.
    """
    rows = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                           F.col(time_col).alias("fetched_at"))
    places = rows.select(canonical(F.col("url")).alias("_place"), "fetched_at").dropna().distinct()
    keys = places.withColumn("_key", F.explode(list_keys(F.col("_place"))))
    # the as-of join: an entry's intervals do not overlap, so each list answers once at most
    active = ((F.col("_key") == F.col("entry")) & (F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    hits = (keys.join(validity_intervals(entries), active)
            .groupBy("_place", "fetched_at").agg(F.array_sort(F.collect_set("list_name")).alias("lists")))
    hits = stored(hits, "list-hits").withColumnsRenamed({"_place": "_p", "fetched_at": "_t"})
    return (rows.join(hits, (canonical(F.col("url")) == F.col("_p")) & (F.col("fetched_at") == F.col("_t")), "left")
            .select("page_id", "url", "fetched_at", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
                    F.col("_p").isNull().alias("allowed")))
