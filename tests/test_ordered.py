"""Ordered operators against a brute-force version, with small chunks so that groups and
keys cross chunk boundaries, repeated records and records before the first marker."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from procurelake.operators import ordered
from procurelake.operators.ordered import fill_down_groups, number_rows_by_file, number_runs, number_within_keys


def make_records(seed: int, files: int = 4, max_rows: int = 40):
    rng = random.Random(seed)
    rows = []
    for f in range(files):
        n = rng.randint(0, max_rows)
        for i in range(1, n + 1):
            marker = f"t{rng.randint(0, 3)}" if rng.random() < 0.3 else None
            a = rng.choice([None, None, "x", "y"])
            b = rng.choice([None, 1, 2])
            rows.append((f"file{f}", i, marker, a, b))
            if rng.random() < 0.1:
                rows.append((f"file{f}", i, marker, a, b))  # a repeated landing
    rng.shuffle(rows)
    return rows


def brute_fill(rows):
    """Expected (file, n) -> (group, a, b) by walking each file in order."""
    out = {}
    by_file = {}
    for r in set(rows):
        by_file.setdefault(r[0], []).append(r)
    for f, recs in by_file.items():
        group, last = 0, {}
        for _, n, marker, a, b in sorted(recs, key=lambda r: r[1]):
            if marker is not None:
                group += 1
                last = {}
            if a is not None:
                last["a"] = a
            if b is not None:
                last["b"] = b
            out[(f, n)] = (group, last.get("a"), last.get("b"))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk_rows", [1, 3, 7, 1000])
def test_fill_down_matches_brute_force(spark, seed, chunk_rows):
    rows = make_records(seed)
    df = spark.createDataFrame(rows, "f string, n long, m string, a string, b int")
    out = fill_down_groups(df, "f", "n", "m", ["a", "b"], group_col="g", chunk_rows=chunk_rows)
    got = {(r.f, r.n): (r.g, r.a, r.b) for r in out.collect()}
    assert got == brute_fill(rows)
    assert out.count() == len(got)


@pytest.mark.parametrize("chunk_rows", [2, 1000])
def test_fill_down_without_materializing(spark, chunk_rows):
    rows = make_records(7)
    df = spark.createDataFrame(rows, "f string, n long, m string, a string, b int")
    out = fill_down_groups(df, "f", "n", "m", ["a", "b"], chunk_rows=chunk_rows, materialize=False)
    got = {(r.f, r.n): (r.a, r.b) for r in out.collect()}
    assert got == {k: v[1:] for k, v in brute_fill(rows).items()}


@pytest.mark.parametrize("split_rows", [1, 4, 1000])
def test_number_within_keys_matches_row_number(spark, split_rows):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, "k1", "k2"]), rng.choice([None, "z"]), f"file{rng.randint(0, 3)}", i)
        for i in range(1, 120)
    ]
    df = spark.createDataFrame(rows, "k1 string, k2 string, f string, n long")
    df = df.withColumn("chunk", F.floor((F.col("n") - 1) / split_rows))
    got = {(r.f, r.n): r.lot for r in number_within_keys(df, ["k1", "k2"], ["f", "chunk"], "n", "lot").collect()}
    expected = {}
    groups = {}
    for k1, k2, f, n in rows:
        groups.setdefault((k1, k2), []).append((f, n))
    for members in groups.values():
        for i, (f, n) in enumerate(sorted(members), start=1):
            expected[(f, n)] = i
    assert got == expected


@pytest.mark.parametrize("chunk_rows", [1, 3, 1000])
@pytest.mark.parametrize("bits", [64, 1 << 25])
def test_number_runs_numbers_filled_keys_across_files(spark, monkeypatch, chunk_rows, bits):
    monkeypatch.setattr(ordered, "_RUN_BITS", bits)  # with few bits, runs share them
    rows = make_records(11, files=6)
    df = spark.createDataFrame(rows, "f string, n long, m string, a string, b int").withColumn("text", F.repeat("a", "n"))
    filled = fill_down_groups(df, "f", "n", "m", ["b", "a"], chunk_rows=chunk_rows, run_keys=["a", "b"])
    numbered = number_runs(filled, ["a", "b"], "f", "lot")
    assert sorted(numbered.columns) == ["a", "b", "f", "lot", "m", "n", "text"]
    expected, seen = {}, {}
    for place, (_, *key) in sorted(brute_fill(rows).items()):
        seen[tuple(key)] = expected[place] = seen.get(tuple(key), 0) + 1
    assert sorted((r.f, r.n, r.lot) for r in numbered.collect()) == sorted((*k, v) for k, v in expected.items())


def test_number_rows_by_file_from_scan_ids(spark):
    df = spark.createDataFrame([("a", 10), ("a", 11), ("a", 12), ("b", 40), ("b", 41)], "f string, sid long")
    got = sorted((r.f, r.sid, r.n) for r in number_rows_by_file(df, "f", "n", "sid").collect())
    assert got == [("a", 10, 1), ("a", 11, 2), ("a", 12, 3), ("b", 40, 1), ("b", 41, 2)]


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_numbering_by_file_shuffles_no_records(spark, large_tables, capsys):
    scanned = spark.range(10).select((F.col("id") % 2).cast("string").alias("file"), F.col("id").alias("scan_id"))
    number_rows_by_file(scanned, "file", "n", "scan_id").explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_looking_for_files_of_several_chunks_shuffles_no_records(spark, large_tables, capsys):
    df = spark.createDataFrame(make_records(1), "file string, n long, marker string, a string, b long")
    fill_down_groups(df, "file", "n", "marker", ["a", "b"], chunk_rows=7).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
