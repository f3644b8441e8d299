"""Near-duplicate texts: a self-join on the Jaccard similarity of word shingles.

Texts that share a MinHash band form provisional groups. Inside a group every pair is
compared MinHash value by MinHash value and dropped as soon as the posterior probability
that it reaches the threshold is below a tolerance; the pairs that last are verified on
their whole shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.linking import connected_components, in_chunk_pairs, local_roots, lookup, report_links
from procurelake.llm.words import MinHash, WordHashes, shingles
from procurelake.session import StageTables, write_stage

THRESHOLD = 0.8
# Bands of the candidate search: a pair at the threshold shares none with probability
# (1 - 0.8**5)**20, under 0.0004; more similar pairs are missed less often.
BANDS, BAND_VALUES = 20, 5
# Values compared per pair, in steps, before a pair is verified.
COMPARED, STEP = 96, 16
TOLERANCE = 1e-4
# Bounds of a chunk: texts and shingles that one side of a comparing task holds on average.
CHUNK_TEXTS, CHUNK_SHINGLES = 400, 1_000_000
_COLUMNS_AT_ONCE = 4096


def posterior_reaches(matches: int, compared: int, threshold: float) -> float:
    """P(similarity >= threshold) after ``matches`` of ``compared`` equal MinHash values, from
    a uniform prior: the upper tail of Beta(matches + 1, compared - matches + 1)."""
    n = compared + 1
    return sum(math.comb(n, j) * threshold**j * (1 - threshold) ** (n - j) for j in range(matches + 1))


def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """For each number of compared values, the fewest matches that keep a pair."""
    return [
        (n, next(m for m in range(n + 1) if posterior_reaches(m, n, threshold) >= tolerance))
        for n in range(STEP, COMPARED + 1, STEP)
    ]


def likely_pairs(
    left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, needed: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs ``a[i]``, ``b[i]`` of signature rows that no comparison step drops."""
    matches = np.zeros(len(a), np.int32)
    for n, least in needed:
        matches += (left[a, n - STEP : n] == right[b, n - STEP : n]).sum(axis=1, dtype=np.int32)
        stay = matches >= least
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each left set with each right set."""
    sides = [np.concatenate(s) for s in (left, right)]
    rows = [np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right)]
    common = np.intersect1d(np.unique(sides[0]), np.unique(sides[1]), assume_unique=True)
    shared = np.zeros((len(left), len(right)), np.float32)
    for i in range(0, len(common), _COLUMNS_AT_ONCE):
        part = common[i : i + _COLUMNS_AT_ONCE]
        present = []
        for values, row, side in zip(sides, rows, (left, right), strict=True):
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[at] == values
            table = np.zeros((len(side), len(part)), np.float32)
            table[row[hit], at[hit]] = 1
            present.append(table)
        shared += present[0] @ present[1].T
    return shared


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, minhash = WordHashes(), MinHash(BANDS * BAND_VALUES, seed=1)
    salt = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        keys, bands, sizes = [], [], []
        for text in batch["text"]:
            found = np.unique(shingles(hashes.of(text)))
            sizes.append(len(found))
            if not len(found):
                keys.append(None)
                bands.append(None)
                continue
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).hexdigest())
            mixed = salt.copy()
            for values in minhash.of(found).reshape(BANDS, BAND_VALUES).T:
                mixed = (mixed ^ values) * np.uint64(0xBF58476D1CE4E5B9)
                mixed ^= mixed >> np.uint64(32)
            bands.append(mixed.view(np.int64))
        yield pd.DataFrame({"id": batch["id"], "key": keys, "shingles": sizes, "bands": bands})


def _verified(threshold: float, tolerance: float):
    needed = least_matches(threshold, tolerance)

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        hashes, minhash = WordHashes(), MinHash(COMPARED, seed=2)
        group = group.sort_values("id", ignore_index=True)
        same = group["left_chunk"].iloc[0] == group["right_chunk"].iloc[0]
        is_left = (group["chunk"] == group["left_chunk"]).to_numpy()
        at = [np.flatnonzero(is_left), np.flatnonzero(is_left if same else ~is_left)]
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        links, roots = np.zeros(len(ids), np.int64), ids
        if len(at[0]) and len(at[1]) and len(ids) > 1:
            sets = [np.unique(shingles(hashes.of(text))) for text in group["text"]]
            signed = np.stack([minhash.of(found) for found in sets])
            if same:
                a, b = np.triu_indices(len(ids), 1)
            else:
                a, b = (x.ravel() for x in np.meshgrid(*at, indexing="ij"))
            a, b = likely_pairs(signed, signed, a, b, needed)
            if len(a):
                left, right = np.unique(a), np.unique(b)
                shared = shared_shingles([sets[i] for i in left], [sets[i] for i in right])
                shared = shared[np.searchsorted(left, a), np.searchsorted(right, b)].astype(np.float64)
                sizes = np.array([len(x) for x in sets])
                similar = shared / (sizes[a] + sizes[b] - shared) >= threshold
                a, b = a[similar], b[similar]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                roots = local_roots(ids, a, b)
        linked = links > 0
        return pd.DataFrame({"head": ids[linked], "links": links[linked], "root": roots[linked]})

    return verify


def near_duplicate_texts(
    docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts whose sets of five-word shingles have a Jaccard similarity >= ``threshold``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_links`` (other documents directly
    linked), ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (true for the one document of each group to keep).

    Texts with equal shingle sets are one class and are compared once. A text of fewer than
    five words is a single shingle. Null texts and texts without words link with nothing and
    are kept, as are rows without an id. Ids are whole numbers and should be unique: texts
    that share an id are grouped together. Other columns are ignored. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    with StageTables(spark) as stages:
        schema = "id long, key string, shingles int, bands array<long>"
        signed = stages.write(texts.mapInPandas(_signatures, schema), "signatures")
        linkable = signed.where("id is not null and key is not null")
        classes = linkable.groupBy("key").agg(
            F.min("id").alias("head"), F.count("*").alias("copies"), F.first("shingles").alias("shingles")
        )
        classes = stages.write(classes, "text-classes")
        heads = linkable.join(classes, [linkable["key"] == classes["key"], linkable["id"] == classes["head"]], "left_semi")
        banded = stages.write(heads.select("id", F.explode("bands").alias("band")).distinct(), "bands")
        shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
        near = lookup(banded, stages.write(shared, "shared-bands"), "band", "n").where("first is not null")
        groups = stages.write(_groups(near, classes, stages), "groups")
        sizes = groups.groupBy("component").agg(F.count("*").alias("n"), F.sum("shingles").alias("size"))
        chunks = F.greatest(F.ceil(F.col("n") / CHUNK_TEXTS), F.ceil(F.col("size") / CHUNK_SHINGLES), F.lit(1))
        members = lookup(groups, sizes, "component", "n").withColumn("parts", F.least(chunks, "n"))
        # The texts are shuffled once, at every size: the members grow with them. Of repeated
        # rows one is compared; the others are counted as its copies.
        members = members.join(texts.hint("merge"), "id").dropDuplicates(["id"])
        compared = in_chunk_pairs(members, F.col("parts"), "id").select(
            "component", "left_chunk", "right_chunk", "chunk", "id", "copies", "text"
        )
        found = compared.groupBy("component", "left_chunk", "right_chunk").applyInPandas(
            _verified(threshold, tolerance), "head long, links long, root long"
        )
        report = report_links(signed.select("id", F.when(F.col("id").isNotNull(), F.col("key")).alias("key")), classes.drop("shingles"), found, stages)
        return write_stage(report.withColumnRenamed("id", "doc_id"), "near-duplicate-texts")


def _groups(near: DataFrame, classes: DataFrame, stages: StageTables) -> DataFrame:
    """The provisional groups: classes connected by shared bands."""
    groups = connected_components(near.select(F.col("id").alias("src"), F.col("first").alias("dst")), stages)
    return groups.join(classes.select(F.col("head").alias("id"), "copies", "shingles"), "id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table under ``root``."""
    return near_duplicate_texts(spark.read.parquet(f"{root}/documents.parquet"))
