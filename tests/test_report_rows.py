"""Rankings, company pages and statistics, worked out by hand from ten awards (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from procurelake.plans import marts, reports

D = dt.date
LONG = "Construcciones y Reformas del Norte"  # 35 characters, the first 30 shared by two companies
OFFICE = "Consejería de Obras Públicas y "  # 31 characters, the first 30 shared by two authorities

AWARDS = [
    # publication type, authority, date, tax id, name, amount, contract type
    ("Menor", OFFICE + "Agua", D(2021, 12, 31), "A1", LONG + " SL", 10.0, "Obras"),
    ("Menor", OFFICE + "Suelo", D(2022, 1, 1), "A1", LONG + " SL", 20.0, "Obras"),
    ("Anuncio", OFFICE + "Agua", D(2022, 5, 9), "A1", LONG + " S.L.", 5.0, "Servicios"),
    ("Menor", "Museo", D(2022, 5, 9), "B2", LONG + " SA", 30.0, None),
    (None, "Museo", D(2022, 6, 30), "B2", LONG + " SA", 40.0, "Obras"),
    ("Anuncio", None, D(2022, 9, 1), "C3", "Alba", 35.0, "Obras"),
    ("Anuncio", "Archivo", D(2022, 9, 1), "D4", None, 35.0, "Obras"),
    ("Menor", "Museo", D(2022, 9, 1), None, "Sin NIF", 1.0, "Obras"),
    ("Menor", "Museo", D(2023, 3, 31), "C3", "Alba", 0.25, "Obras"),
    ("Menor", "Museo", D(2099, 1, 1), "C3", "Alba", 7.0, "Futuro"),  # after the cut-off time
]
AS_OF = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def awards(spark):
    columns = "tipo_de_publicacion string, adjudicador string, fecha_del_contrato date, nif_del_adjudicatario string, adjudicatario string, importe_total double, tipo_de_contrato string"
    return spark.createDataFrame(AWARDS, columns)


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def rankings(spark):
    rows = [(1, "ranking", None), (2, "ranking", [2022, 2022, 1999]), (3, "ranking", []), (4, "ranking", [2021]), (5, "search", None)]
    return spark.createDataFrame(rows, "request_id long, page string, years array<long>")


def test_authority_ranking(awards, rankings):
    ranked = found(reports.contracting_authority_ranking(marts.amount_per_contracting_authority_and_year(awards), rankings))
    office = OFFICE[:30]
    assert ranked == {
        (1, 1, "Museo", 78.25), (1, 2, "Archivo", 35.0), (1, 3, office, 35.0), (1, 4, None, 35.0),
        (2, 1, "Museo", 71.0), (2, 2, "Archivo", 35.0), (2, 3, None, 35.0), (2, 4, office, 25.0), (4, 1, office, 10.0),
    }


def test_company_ranking_by_full_name_and_by_label(awards, rankings):
    tables = marts.amount_per_company_and_year(awards), marts.all_companies(awards), rankings
    # Awards without a tax id have no company name, like those of a company without one.
    full = found(reports.company_ranking(*tables, label_width=None))
    assert full == {
        (1, 1, LONG + " SA", 70.0), (1, 2, "Alba", 42.25), (1, 3, None, 36.0), (1, 4, LONG + " SL", 35.0),
        (2, 1, LONG + " SA", 70.0), (2, 2, None, 36.0), (2, 3, "Alba", 35.0), (2, 4, LONG + " SL", 25.0),
        (4, 1, LONG + " SL", 10.0),
    }
    short = found(reports.company_ranking(*tables))
    assert {r for r in short if r[0] == 1 and r[1] == 1} == {(1, 1, LONG[:30], 105.0)}
    assert sum(r[3] for r in short) == sum(r[3] for r in full)


@pytest.fixture(scope="module")
def page(spark, awards):
    """(dimensions per company, requests of company pages)"""
    rows = [
        (1, "company", "A1", None, None), (2, "company", "A1", ["Menor", "Otro"], None), (3, "company", "A1", None, []), (4, "company", "B2", None, None),
        (5, "company", "B2", ["Menor"], ["Obras"]), (6, "company", "a1", None, None), (7, "company", None, None, None), (8, "search", "A1", None, None),
        (9, "company", "D4", None, ["Obras"]),
    ]
    columns = "request_id long, page string, nif string, publication_types array<string>, contract_types array<string>"
    return marts.dims_per_company(awards), spark.createDataFrame(rows, columns)


def test_company_values(page):
    every = lambda nif_a, nif_b, nif_d: {(i, v) for ids, values in ((range(1, 4), nif_a), (range(4, 6), nif_b), ([9], nif_d)) for i in ids for v in values}
    # One display name per combination of types and authority.
    assert found(reports.company_names(*page)) == every({LONG + " SL", LONG + " S.L."}, {LONG + " SA"}, {None})
    assert found(reports.company_publication_types(*page)) == every({"Menor", "Anuncio"}, {"Menor", None}, {"Anuncio"})
    assert found(reports.company_contract_types(*page)) == every({"Obras", "Servicios"}, {"Obras", None}, {"Obras"})


def test_company_breakdowns(page):
    def breakdown(dimension, measure):
        return found(reports.company_breakdown(*page, dimension, measure))

    agua, suelo = OFFICE + "Agua", OFFICE + "Suelo"
    assert breakdown("adjudicador", "rows") == {(1, agua, 2), (1, suelo, 1), (2, agua, 1), (2, suelo, 1), (4, "Museo", 2), (9, "Archivo", 1)}
    assert breakdown("adjudicador", "amount") == {(1, agua, 15.0), (1, suelo, 20.0), (2, agua, 10.0), (2, suelo, 20.0), (4, "Museo", 70.0), (9, "Archivo", 35.0)}
    assert breakdown("tipo_de_contrato", "rows") == {(1, "Obras", 2), (1, "Servicios", 1), (2, "Obras", 2), (4, None, 1), (4, "Obras", 1), (9, "Obras", 1)}
    assert breakdown("tipo_de_contrato", "amount") == {(1, "Obras", 30.0), (1, "Servicios", 5.0), (2, "Obras", 30.0), (4, None, 30.0), (4, "Obras", 40.0), (9, "Obras", 35.0)}
    assert breakdown("tipo_de_publicacion", "rows") == {(1, "Menor", 2), (1, "Anuncio", 1), (2, "Menor", 2), (4, "Menor", 1), (4, None, 1), (9, "Anuncio", 1)}
    assert breakdown("tipo_de_publicacion", "amount") == {(1, "Menor", 30.0), (1, "Anuncio", 5.0), (2, "Menor", 30.0), (4, "Menor", 30.0), (4, None, 40.0), (9, "Anuncio", 35.0)}


def test_filters_and_counts(awards):
    daily = marts.contracts_by_date(awards, AS_OF)
    assert found(reports.count_contracts(daily)) == {(9,)}
    assert found(reports.count_contracts(daily.limit(0))) == {(None,)}
    assert found(reports.report_years(daily)) == {(2022,), (2023,)}  # 31 December counts in the next year
    assert found(reports.contract_types(daily)) == {("Obras",), ("Servicios",), (None,)}
    assert found(reports.publication_types(daily)) == {("Menor",), ("Anuncio",), (None,)}


@pytest.mark.parametrize(
    "grain, starts",
    [
        ("year", [D(2022, 1, 1)] * 8 + [D(2023, 1, 1)]),
        ("quarter", [D(2022, 1, 1)] * 2 + [D(2022, 4, 1)] * 2 + [D(2022, 7, 1)] * 4 + [D(2023, 4, 1)]),
        ("month", [D(2022, 1, 1)] * 2 + [D(2022, 5, 1)] * 2 + [D(2022, 7, 1)] + [D(2022, 9, 1)] * 3 + [D(2023, 4, 1)]),
        ("day", [D(2022, 1, 1), D(2022, 1, 2)] + [D(2022, 5, 10)] * 2 + [D(2022, 7, 1)] + [D(2022, 9, 2)] * 3 + [D(2023, 4, 1)]),
    ],
)
def test_series_by_publication_type(awards, grain, starts):
    """``starts`` is the period of each of the first nine awards, their dates shifted by one day."""
    daily = marts.contracts_by_date(awards, AS_OF)
    counts, amounts = {}, {}
    for start, (kind, *_, amount, _) in zip(starts, AWARDS, strict=False):
        counts[start, kind] = counts.get((start, kind), 0) + 1
        amounts[start, kind] = amounts.get((start, kind), 0) + amount
    series = lambda measure, **chosen: found(reports.time_series(daily, grain, "tipo_de_publicacion", measure, **chosen))
    assert series("contracts") == {(*k, n) for k, n in counts.items()}
    assert series("amount") == {(*k, n) for k, n in amounts.items()}
    assert series("amount", years=[2023], publication_types=["Menor"]) == {(starts[8], "Menor", 0.25)}
    assert series("contracts", years=[]) == set()
