"""Linking rows into groups without any task holding a whole group.

Shared by the near-duplicate jobs: lookups on skewed keys, splitting large groups into
pairs of bounded chunks, connected components, and the report per row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.session import StageTables

# Keys holding more than one row in HEAVY_KEYS are looked up by broadcast; there are fewer
# than HEAVY_KEYS of them, whatever the data.
HEAVY_KEYS = 1000


def lookup(rows: DataFrame, table: DataFrame, key: str, count: str, total: int | None = None) -> DataFrame:
    """``rows`` left-joined to ``table`` on ``key``, where some keys may hold most rows.

    ``table`` has one row per key and in ``count`` the number of ``rows`` with that key.
    Heavy keys are answered from a broadcast of fewer than :data:`HEAVY_KEYS` rows, and their
    rows are spread over the partitions of the shuffled join that answers the others. The
    columns of ``table`` other than ``key`` are appended, null where the key is missing.
    ``total``, if known, is the sum of ``count``.
    """
    found = [c for c in table.columns if c != key]
    if total is None:
        total = table.agg(F.sum(count)).first()[0] or 0
    is_heavy = F.col(count) * HEAVY_KEYS > total
    heavy = table.where(is_heavy).select(F.col(key).alias("_heavy"), F.struct(*found).alias("_at_once"))
    # Always 0, but not a literal: Spark would then shuffle by the key alone.
    zero = F.least(F.col(count), F.lit(0)).cast("int")
    light = table.where(~is_heavy).select(
        F.col(key).alias("_light"), zero.alias("_light_spread"), F.struct(*found).alias("_shuffled")
    )
    unmatched = F.col("_at_once").isNull() & F.col(key).isNotNull()
    spread = F.when(unmatched, 0).otherwise(1 + F.pmod(F.monotonically_increasing_id(), F.lit(4096)).cast("int"))
    marked = rows.join(F.broadcast(heavy), F.col(key) == F.col("_heavy"), "left").withColumn("_spread", spread)
    joined = marked.join(
        light, (F.col(key) == F.col("_light")) & (F.col("_spread") == F.col("_light_spread")), "left"
    )
    return joined.select(
        *rows.columns, *[F.coalesce(F.col("_at_once")[c], F.col("_shuffled")[c]).alias(c) for c in found]
    )


def in_chunk_pairs(rows: DataFrame, chunks: Column, id_col: str) -> DataFrame:
    """Copies of ``rows`` such that any two rows of a group meet in exactly one chunk pair.

    A group is cut into ``chunks`` parts by a hash of the id; its rows go to every pair
    (``left_chunk``, ``right_chunk``) their own ``chunk`` is part of. Two rows of one chunk
    meet in the pair of that chunk with itself.
    """
    own = F.pmod(F.xxhash64(id_col), F.col("_chunks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    cut = rows.withColumn("_chunks", chunks.cast("int")).withColumn("chunk", own).withColumn("_other", others)
    return (
        cut.withColumn("left_chunk", F.least("chunk", "_other"))
        .withColumn("right_chunk", F.greatest("chunk", "_other"))
        .drop("_other", "_chunks")
    )


def local_roots(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Per row the smallest id it reaches over the links ``left[i]``-``right[i]`` (positions)."""
    roots = ids.copy()
    while True:
        low = np.minimum(roots[left], roots[right])
        new = roots.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        if (new == roots).all():
            return roots
        roots = new


def connected_components(links: DataFrame, stages: StageTables) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links``.

    ``links`` has the columns ``src`` and ``dst``. Every pass links each id's larger
    neighbours, then its smaller ones, to its smallest neighbour, which halves distances
    until each group is a star around its smallest id. Passes are written to stage tables.
    """

    def state(pairs: DataFrame) -> tuple[int, int, int]:
        checksum = F.sum(F.pmod(F.xxhash64("src", "dst"), F.lit(1 << 30)))
        return tuple(pairs.agg(F.count("*"), F.count_distinct("src"), checksum).first())

    pairs = links.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges = stages.write(pairs.distinct(), "links")
    before, now = None, state(edges)
    while now != before and now[0]:
        before = now
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy(F.col("src").alias("dst")).agg(
            F.min(F.least("src", "dst")).alias("low"), F.count("*").alias("n")
        )
        larger = lookup(edges, low, "dst", "n", 2 * now[0]).select("src", F.col("low").alias("dst")).distinct()
        edges = stages.write(larger, "larger-linked")
        now = state(edges)
        if now[0] == now[1]:  # one smaller neighbour each: nothing to do for the others
            continue
        low = edges.groupBy("src").agg(F.min("dst").alias("low"), F.count("*").alias("n"))
        smaller = lookup(edges, low, "src", "n", now[0]).where("dst != low").select(F.col("dst").alias("src"), "low")
        edges = smaller.unionByName(low.select("src", "low")).withColumnRenamed("low", "dst").distinct()
        edges = stages.write(edges, "smaller-linked")
        now = state(edges)
    roots = edges.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(roots)


def report_links(members: DataFrame, classes: DataFrame, found: DataFrame, stages: StageTables) -> DataFrame:
    """Per member its direct links and the smallest id of its group.

    ``members`` (``id``, ``key``) names the class of equal rows each row is in, null for rows
    that link with nothing; ``classes`` (``key``, ``head``, ``copies``) has the smallest id and
    the size of each class; ``found`` (``head``, ``links``, ``root``) has, from any number of
    tasks, the rows linked to a class outside it and another head in the same group.
    Returns ``id``, ``n_links``, ``component_id`` and ``kept`` (the id is its group's smallest).
    """
    found = stages.write(found, "found")
    links = found.groupBy("head").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("head").alias("src"), F.col("root").alias("dst")), stages)
    known = classes.join(links, "head", "left").join(groups.withColumnRenamed("id", "head"), "head", "left")
    known = known.select(
        "key",
        "copies",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "head").alias("component_id"),
    )
    return lookup(members, stages.write(known, "classes"), "key", "copies").select(
        "id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
