"""Near-duplicate texts and vectors against comparing every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from procurelake.llm import jaccard_join, linking, vector_join
from procurelake.session import StageTables, ensure_checkpoint_dir

from .brute import groups, shingle_set


def made_up_texts() -> list[tuple]:
    """Invented texts: copies, near copies at every similarity, chains, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts: list[str | None] = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(30, 300))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 8)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(", ".join(copy).upper())
    texts += [None, "", " \n ", "one", "One!", "a b c d", "a b c d", "ü" * 50_000, "long " * 40_000, None]
    ids = rng.sample(range(10_000), len(texts))
    return [(i, text, "clash", 0) for i, text in zip(ids, texts, strict=True)]


def test_texts_match_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK_TEXTS", 3)
    rows = made_up_texts()
    sets = [shingle_set(row[1]) for row in rows]

    def similar(i, j):
        return bool(sets[i] and sets[j]) and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8

    expected = groups([row[0] for row in rows], similar)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, key int").repartition(5)
    got = {r.doc_id: r for r in jaccard_join.near_duplicate_texts(docs).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    assert any(n > 2 for n, _ in expected.values())


def test_texts_without_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert jaccard_join.near_duplicate_texts(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "same words here"), (4, "same words here"), (None, None)]
    got = jaccard_join.near_duplicate_texts(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.kept) for r in got) == [(0, 0, True), (0, 0, True), (4, 0, True)]


def test_repeated_rows_are_counted_once_each(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(7, " ".join(base))] * 3 + [(9, " ".join([*base, "more"]))]
    got = jaccard_join.near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(7, 3, 7, True)] * 3 + [(9, 3, 7, False)]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(1, "the same row loaded again")] * 20 + [(None, "a copy without any id")] * 5 + [(2, "one id and two texts"), (2, "another text under this id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == sorted({text for _, text in rows})


def test_pruning_keeps_pairs_at_the_threshold():
    for n, least in jaccard_join.least_matches(0.8, 1e-4):
        lost = sum(math.comb(n, m) * 0.8**m * 0.2 ** (n - m) for m in range(least))
        assert lost < 2e-3
        assert least > 0.4 * n


def test_vectors_match_comparing_every_pair(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "CHUNK_VECTORS", 16)
    rng = np.random.default_rng(11)
    rows = []
    for _ in range(40):
        base = rng.standard_normal(24)
        for spread in (0, 0, 0.1, 0.3, 0.36, 0.4, 0.5):
            noisy = base + spread * rng.standard_normal(24)
            rows.append(([float(x) for x in np.float32(noisy * rng.choice([1, 3]))], int(rng.integers(0, 2))))
    rows += [(None, 1), ([0.0] * 24, 1), ([math.nan] * 24, 1), ([None] + [1.0] * 23, 1), ([1.0] * 24, None), ([1.0] * 24, None)]
    rows += [([1.0] * 5, 1), ([1.0] * 5, 1), ([], 1)]
    rows = [(i * 7 % 1009, vector, label, "clash") for i, (vector, label) in enumerate(rows)]

    def near(i, j):
        (_, a, m, _), (_, b, n, _) = rows[i], rows[j]
        if m is None or m != n or not a or not b or len(a) != len(b) or None in a or None in b:
            return False
        size = math.sqrt(math.fsum(x * x for x in a) * math.fsum(x * x for x in b))
        return size > 0 and math.fsum(x * y for x, y in zip(a, b, strict=True)) / size >= 0.93

    expected = groups([row[0] for row in rows], near)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n_links string")
    got = {r.vec_id: r for r in vector_join.near_duplicate_vectors(table.repartition(4)).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == expected
    monkeypatch.setattr(vector_join, "ROUTE_VECTORS", 20)
    routed = {r.vec_id: r for r in vector_join.near_duplicate_vectors(table, recall=0.999999).collect()}
    assert {i: (r.n_links, r.component_id) for i, r in routed.items()} == expected
    assert vector_join.near_duplicate_vectors(table.limit(0)).count() == 0


def test_components_of_chains_and_hubs_and_no_leftover_tables(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 400)] + [(9, 9), (3, 150), (150, 139)]
    folder = spark._jvm.org.apache.hadoop.fs.Path(ensure_checkpoint_dir(spark))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    before = len(files.listStatus(folder))
    with StageTables(spark) as stages:
        found = linking.connected_components(spark.createDataFrame(links, "src long, dst long"), stages).collect()
    assert len(files.listStatus(folder)) == before
    expected = {i: 3 for i in [3, 150, *range(100, 141)]} | {i: 7 for i in [7, *range(200, 400)]}
    assert len(found) == len(expected)
    assert {r.id: r.component for r in found} == expected


@pytest.mark.parametrize("parts", [1, 3])
def test_any_two_rows_meet_once(spark, parts):
    rows = linking.in_chunk_pairs(spark.range(12), F.lit(parts), "id").collect()
    met = []
    for pair in {(r.left_chunk, r.right_chunk) for r in rows}:
        inside = [r for r in rows if (r.left_chunk, r.right_chunk) == pair]
        left = [r.id for r in inside if r.chunk == pair[0]]
        right = [r.id for r in inside if r.chunk == pair[1]]
        met += [frozenset((a, b)) for a in left for b in right if a != b and (pair[0] != pair[1] or a < b)]
    assert len(met) == len(set(met)) == 66
