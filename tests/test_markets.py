"""Market reviews on worked rows and against plain versions (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from test_reviews import records

from procurelake.plans import markets
from procurelake.session import StageTables

DATE = "5 de enero del 2023"


def test_single_offer_tenders(spark):
    def award(file, n, title, offers, amount="10,00", procedure="Abierto", auth="X", date=DATE):
        return file, n, {"title": title, "offers": offers, "award": amount, "procedure": procedure, "auth": auth, "date": date}

    raw = records(
        spark,
        award("a", 1, "one", "1", "10,10"), ("a", 2, {"award": "5,05"}),  # a second lot
        award("a", 3, "two", "3"), award("a", 4, "three", "n/a"), award("a", 5, "four", "0"),
        award("a", 6, "five", "1", procedure="Negociado"),
        award("a", 7, "six", "1"), award("b", 1, "six", "2"),  # exported again: two offers
        award("a", 8, "seven", "1"), award("b", 2, "seven", "1", procedure="Negociado"),  # no longer open
        award("a", 9, "eight", "1", auth=None, date="31 de diciembre del 2022"),
        award("b", 3, "nine", None, auth="Z"),
        # Lots that differ: smallest authority, largest number of offers, earliest date.
        award("b", 5, "ten", "1", auth="Y", date="1 de enero del 2024"), award("b", 6, "ten", "2", auth="X"),
    )
    got = {tuple(r) for r in markets.single_offer_tenders(raw).collect()}
    assert got == {("X", 2023, 6, 4, 1, 25.0, 15.15), (None, 2022, 1, 1, 1, 100.0, 10.0), ("Z", 2023, 1, 0, 0, None, 0.0)}


def plain_stretches(x, least, left_over):
    def far(part):
        return sum((Fraction(v) - Fraction(sum(part), len(part))) ** 2 for v in part)

    cuts = [(far(x[:k]) + far(x[k:]), k) for k in range(least, len(x) - least + 1)]
    if not cuts or min(cuts)[0] >= left_over * far(x):
        return [x]
    k = min(cuts)[1]
    return plain_stretches(x[:k], least, left_over) + plain_stretches(x[k:], least, left_over)


def test_stretches_equal_the_plain_version():
    rng = random.Random(1)
    for _ in range(200):
        levels = [rng.choice([0, 0, 5, 100, -20]) for _ in range(rng.randint(1, 4))]
        x = [level + rng.randint(0, 9) for level in levels for _ in range(rng.randint(1, 12))]
        got = markets.steady_stretches(x, 3)
        assert [x[a : b + 1] for a, b in got] == plain_stretches(x, 3, Fraction(6, 10))
    assert markets.steady_stretches([7] * 20) == [(0, 19)]


def test_spending_shifts(spark):
    def month(k):
        return dt.date(2021 + k // 12, k % 12 + 1, 1)

    names = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()

    def award(file, n, k, amount, auth="X"):
        return file, n, {"title": f"t{n}", "auth": auth, "award": amount, "date": f"9 de {names[k % 12]} del {2021 + k // 12}"}

    # From 10 a month to 100 after ten months; another authority stops buying after eight.
    rows = [award("a", k + 1, k, "10,00" if k < 10 else "100,00") for k in range(26)]
    rows += [award("a", 50 + k, k, "50,50", "Z") for k in range(8)]
    rows += [award("b", 20, 19, "100,00")]  # exported again
    rows += [award("b", 30, 3, "26,00", None), award("b", 31, 27, "5,00"), award("b", 32, 27, "5,00", "late")]
    files = spark.createDataFrame([(month(26) - dt.timedelta(1),), (month(26) + dt.timedelta(10),)], "period_end date")
    got = sorted((tuple(r) for r in markets.authority_spending_shifts(records(spark, *rows), files).collect()), key=str)
    assert got == [
        ("X", month(0), month(9), 10.0, None), ("X", month(10), month(25), 100.0, 90.0),
        ("Z", month(0), month(7), 50.5, None), ("Z", month(8), month(25), 0.0, -50.5),
        (None, month(0), month(25), 1.0, None),
    ]


def plain_pairs(contracts: dict, least: int, ratio: float):
    contracts = {k: c for k, c in contracts.items() if len(c) > 1}
    won = Counter(n for c in contracts.values() for n in c)
    shared = Counter(p for c in contracts.values() for p in itertools.combinations(sorted(c), 2))
    t, p = sum(map(len, contracts.values())), sum(len(c) * (len(c) - 1) for c in contracts.values())
    expected = {(a, b): won[a] * won[b] * p / t**2 for a, b in shared}
    return {(*k, n, round(expected[k], 9)) for k, n in shared.items() if n >= least and n >= ratio * expected[k]}


@pytest.mark.parametrize("least, ratio", [(1, 0.0), (2, 1.5), (3, 2.0)])
def test_frequent_pairs_equal_comparing_all(spark, least, ratio):
    rng = random.Random(least)
    names = [f"n{i:02}" for i in range(30)]
    contracts = {k: set(rng.sample(names[k % 3 * 10 : k % 3 * 10 + 10], rng.randint(2, 4))) for k in range(60)}
    contracts |= {k: set(names) for k in range(60, 62)}  # won by everybody
    wins = spark.createDataFrame([(k, n) for k, c in contracts.items() for n in c], "contract int, nif string")
    with StageTables(spark) as stages:
        got = [(r[0], r[1], r[2], round(r[3], 9)) for r in markets.frequent_pairs(wins, least, ratio, stages).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_pairs(contracts, least, ratio)


@pytest.mark.parametrize("least, ratio, listed", [(1, 0.0, 3), (2, 1.0, 3), (3, 1.5, 5), (5, 0.5, 2)])
def test_frequent_pairs_with_crowded_contracts(spark, least, ratio, listed):
    rng = random.Random(listed)
    names = [f"n{i:02}" for i in range(25)]
    contracts = {k: set(rng.sample(names[k % 2 * 12 :][:13], rng.randint(2, 8))) for k in range(50)}
    contracts |= {k: set(names) for k in range(50, 53)}
    wins = spark.createDataFrame([(k, n) for k, c in contracts.items() for n in c], "contract int, nif string")
    with StageTables(spark) as stages:
        got = [tuple(r) for r in markets.frequent_pairs(wins, least, ratio, stages, listed).collect()]
    plain = {r[:3]: r[3] for r in plain_pairs(contracts, least, ratio)}
    assert plain and len(got) == len(plain)
    assert {r[:3]: r[3] for r in got} == pytest.approx(plain, abs=1e-8)


def test_frequent_pairs_count_small_contracts_where_they_are_listed(spark, tmp_path):
    # Two companies in 400 small contracts: looking their common contracts up again would read each win once more per pair.
    wins = spark.createDataFrame([(k, n) for k in range(400) for n in ("a", "b")], "contract int, nif string")
    with StageTables(spark) as stages:
        found = markets.frequent_pairs(wins, 5, 1.0, stages)
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert [tuple(r) for r in found.collect()] == [("a", "b", 400, 200.0)]
    assert not [line for line in plan.splitlines() if "Join" in line and "contract" in line]


def test_companies_winning_together(spark):
    rows, n = [], 0
    for title, winners in [("one", "ABB"), ("two", "AB"), ("three", "CD"), ("four", "A"), ("five", ["A", None, ""])]:
        for nif in winners:
            n += 1
            rows.append(("a", n, {"title": title, "date": DATE, "award": "1,00", "nif": nif}))
    rows.append(("b", 1, {"title": "three", "date": DATE, "award": "1,00", "nif": "C"}))  # now won by one alone
    got = {tuple(r) for r in markets.companies_winning_together(records(spark, *rows), min_shared=2, min_ratio=1).collect()}
    assert got == {("A", "B", 2, 1.0)}
