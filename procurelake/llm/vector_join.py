"""Near-duplicate vectors by collision counting on one-dimensional projections.

Vectors are projected on many random lines and sorted on each. A vector's window on a line
holds the vectors whose projections lie close to its own; pairs found in enough windows are
verified by their cosine. The number of windows asked for is derived from the wanted recall.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.linking import in_chunk_pairs, local_roots, lookup, report_links
from procurelake.session import StageTables, write_stage

THRESHOLD = 0.93
LINES = 16
# Half a window's width, in standard deviations of the projected distance of a pair that is
# just similar enough.
HALF_WINDOW = 2.0
# Probability that a pair just at the threshold passes the candidate search.
RECALL = 0.999
# Vectors that share a route on average, and vectors of one side of a comparing task.
ROUTE_VECTORS, CHUNK_VECTORS = 16384, 2048
_PAIRS_AT_ONCE = 1 << 16


def least_collisions(lines: int, half_window: float, recall: float) -> int:
    """The highest collision count that pairs at the threshold reach with probability ``recall``."""
    p = math.erf(half_window / math.sqrt(2))
    tail, count = 0.0, lines + 1
    while tail < recall:
        count -= 1
        tail += math.comb(lines, count) * p**count * (1 - p) ** (lines - count)
    return count


def routes_for(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Number of routing tables and of sign bits in each, for a label of ``vectors`` vectors.

    Bits keep the vectors per route near :data:`ROUTE_VECTORS` as the input grows; tables
    keep the chance that a pair at the threshold shares a route at ``recall``.
    """
    bits = max(0, math.ceil(math.log2(max(vectors, 1) / ROUTE_VECTORS)))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return (1 if bits == 0 else math.ceil(math.log(1 - recall) / math.log(1 - together))), bits


def window_collisions(left: np.ndarray, right: np.ndarray, half_width: float) -> np.ndarray:
    """For each row of ``left``, in how many columns each row of ``right`` is in its window."""
    counts = np.zeros((len(left), len(right)), np.uint8)
    for line in range(left.shape[1]):
        order = np.argsort(right[:, line], kind="stable")
        ranked = right[order, line]
        first = np.searchsorted(ranked, left[:, line] - half_width, "left")
        last = np.searchsorted(ranked, left[:, line] + half_width, "right")
        for row, start, end in zip(counts, first, last, strict=True):
            row[order[start:end]] += 1
    return counts


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _read_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = []
        for label, vector in zip(batch["label"], batch["vector"], strict=True):
            values = None if vector is None else np.asarray(vector, np.float64)
            usable = values is not None and label is not None and np.isfinite(values).all() and values.any()
            keys.append(hashlib.blake2b(label.encode() + b"\0" + values.tobytes(), digest_size=16).hexdigest() if usable else None)
        yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "key": keys, "vector": batch["vector"]})


def _routed(tables: int, bits: int):
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = []
            for vector in batch["vector"]:
                normal = planes.setdefault(
                    len(vector), np.random.default_rng([3, len(vector)]).standard_normal((tables, bits, len(vector)))
                )
                signs = (normal @ np.asarray(vector, np.float64)) > 0
                codes.append(signs @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(tables, np.int64))
            yield batch.assign(routes=codes)

    return route


def _linked(threshold: float, recall: float):
    needed = least_collisions(LINES, HALF_WINDOW, recall)
    half_width = HALF_WINDOW * math.sqrt(2 - 2 * threshold)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        same = group["left_chunk"].iloc[0] == group["right_chunk"].iloc[0]
        is_left = (group["chunk"] == group["left_chunk"]).to_numpy()
        left, right = np.flatnonzero(is_left), np.flatnonzero(is_left if same else ~is_left)
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        links, found = np.zeros(len(ids), np.int64), []
        if len(left) and len(right):
            units, routes, table = _unit(group["vector"]), np.stack(group["routes"]), group["table"].iloc[0]
            lines = np.random.default_rng([4, units.shape[1]]).standard_normal((units.shape[1], LINES))
            placed = units @ lines
            a, b = np.nonzero(window_collisions(placed[left], placed[right], half_width) >= needed)
            a, b = left[a], right[b]
            if same:
                a, b = a[a < b], b[a < b]
            for i in range(0, len(a), _PAIRS_AT_ONCE):
                x, y = a[i : i + _PAIRS_AT_ONCE], b[i : i + _PAIRS_AT_ONCE]
                near = (units[x] * units[y]).sum(axis=1) >= threshold
                # A pair that already met on an earlier route was counted there.
                near &= ~(routes[x, :table] == routes[y, :table]).any(axis=1)
                found.append((x[near], y[near]))
        roots = ids
        if found:
            a, b = (np.concatenate(side) for side in zip(*found, strict=True))
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            roots = local_roots(ids, a, b)
        linked = links > 0
        return pd.DataFrame({"head": ids[linked], "links": links[linked], "root": roots[linked]})

    return link


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is >= ``threshold``.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors directly
    linked), ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (the id is its group's smallest). No pair below the threshold is linked; a pair at
    the threshold is found with probability of about ``recall``, closer pairs more surely.

    Vectors that are null, zero or hold null or non-finite components, and vectors without a
    label or an id, link with nothing. Vectors of different length are not compared. Equal
    vectors are compared once. Other columns are ignored; an empty table gives an empty
    result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("string").alias("label"),
        F.when(~F.exists(vector_col, lambda x: x.isNull()), F.col(vector_col).cast("array<double>")).alias("vector"),
    )
    with StageTables(spark) as stages:
        schema = "id long, label string, key string, vector array<double>"
        read = stages.write(rows.mapInPandas(_read_vectors, schema), "vectors")
        read = read.withColumn("key", F.when(F.col("id").isNotNull(), F.col("key")))
        usable = read.where("key is not null")
        classes = stages.write(usable.groupBy("key").agg(F.min("id").alias("head"), F.count("*").alias("copies")), "vector-classes")
        heads = usable.join(classes.select("key", F.col("head").alias("id"), "copies"), ["key", "id"]).dropDuplicates(["id"])
        heads = stages.write(heads, "distinct-vectors")
        most = heads.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        tables, bits = routes_for(most, threshold, recall)
        schema = "id long, label string, copies long, vector array<double>, routes array<long>"
        routed = heads.select("id", "label", "copies", "vector").mapInPandas(_routed(tables, bits), schema)
        routed = routed.select("*", F.posexplode("routes").alias("table", "route"))
        routed = routed.withColumn("place", F.concat_ws(" ", "table", "route", F.size("vector"), "label"))
        sizes = routed.groupBy("place").agg(F.count("*").alias("n"))
        chunked = in_chunk_pairs(lookup(routed, sizes, "place", "n"), F.ceil(F.col("n") / CHUNK_VECTORS), "id")
        found = chunked.groupBy("place", "left_chunk", "right_chunk").applyInPandas(
            _linked(threshold, recall), "head long, links long, root long"
        )
        report = report_links(read.select("id", "key"), classes, found, stages)
        return write_stage(report.withColumnRenamed("id", "vec_id"), "near-duplicate-vectors")


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table under ``root``."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
