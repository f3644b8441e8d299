"""A hand-derived refinement case that pins the ordering rules.

The export rows below are made up for the test. File ``a`` holds four contracts and two
continuation records; file ``b`` starts with a record before any title and then exports
contract E1 again.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from procurelake.plans import marts, refine, reports
from procurelake.sources.tables import RAW_SCHEMA

PUB, AUTH = "Menor", "Gov··>Salud"


def raw_row(file, n, case=None, ref=None, title=None, typ=None, date=None, nif=None, name=None, award=None, modif=None):
    titled = title is not None
    return (
        file,
        n,
        PUB if titled else None,  # tipo_de_publicacion
        None,  # estado
        AUTH if titled else None,  # entidad_adjudicadora
        case,
        ref,
        title,
        typ,
        None,  # procedimiento
        None,  # presupuesto
        None,  # ofertas
        None,  # resultado
        nif,
        name,
        date,
        award,
        modif,
        None,
        None,
    )


ROWS = [
    raw_row("a", 1, "E1", "001", "Obra A", "OBRAS", "5 de enero del 2023", "b-111", "acme  sl", "1.000,50", "100,00"),
    raw_row("a", 2, nif="B222", name="Beta SA", award="0,00"),
    raw_row("a", 3, nif="B111", name="Acme S.L.", award="200,00"),
    raw_row("a", 4, "E2", "002", "Limpieza", " Servicios", "31 de Diciembre del 2023", "B-33.3", "gamma", "-50,00"),
    raw_row("a", 5, "E3", "003", "Papel", "suministro", "31 de febrero del 2023", "B444", "delta", "10,00"),
    raw_row("a", 6, "E4", "004", "Antiguo", "Obras", "31 de diciembre del 2020", "B555", "eta", "10,00"),
    raw_row("b", 1, nif="B666", name="zeta", award="10,00"),
    raw_row("b", 2, "E1", "001", "Obra A", "OBRAS", "5 de enero del 2023", "b-111", "acme  sl", "1.000,50", "100,00"),
]


@pytest.fixture(scope="module")
def raw(spark):
    # The landing table may hold a record twice; the copy must not change anything.
    return spark.createDataFrame(ROWS + [ROWS[2]], RAW_SCHEMA)


@pytest.mark.parametrize("chunk_rows", [1, 2, 1000])
def test_refined_rows(spark, raw, chunk_rows):
    out = refine.refine_contracts(raw, chunk_rows=chunk_rows).orderBy("lote", "nif_del_adjudicatario").collect()
    got = [
        (r.fecha_del_contrato, r.tipo_de_contrato, r.nif_del_adjudicatario, r.adjudicatario, r.importe_total, r.lote)
        for r in out
    ]
    d = dt.date(2023, 1, 5)
    assert sorted(got, key=lambda x: (x[5], x[2])) == [
        (d, "Obras", "B111", "ACME SL", 1100.5, 1),
        (dt.date(2023, 12, 31), "Servicios", "B33.3", "GAMMA", -50.0, 1),
        (d, "Desconocido", "B111", "ACME S.L.", 200.0, 3),
        (d, "Obras", "B111", "ACME SL", 1100.5, 4),
    ]
    first = [r for r in out if r.lote == 1 and r.no_expediente == "E1"][0]
    assert first.contract_id == hashlib.md5(b"E1|001|Obra A|B111|1").hexdigest()
    assert first.tipo_de_contrato_normalized == first.tipo_de_contrato
    assert first.adjudicador_raiz == "Gov" and first.adjudicador == "Salud"


def test_rejected_reasons(spark, raw):
    rejected = {(r.filename, r.row_number): r.reason for r in refine.rejected_export_rows(raw).collect()}
    assert rejected == {
        ("a", 2): "zero_total",
        ("a", 5): "no_date",
        ("a", 6): "before_min_date",
        ("b", 1): "no_date",
    }


def test_corrected_inherits_type_and_cleans_fully(spark, raw):
    out = {(r.lote, r.no_expediente): r for r in refine.refine_contracts_corrected(raw).collect()}
    assert out[(3, "E1")].tipo_de_contrato == "Obras"
    assert out[(1, "E2")].nif_del_adjudicatario == "B333"
    assert len(out) == 4


def test_marts_and_reports(spark, raw):
    refined = refine.refine_contracts(raw)
    companies = {r.nif_del_adjudicatario: r for r in marts.all_companies(refined).collect()}
    assert (companies["B111"].adjudicatario, companies["B111"].importe_total, companies["B111"].numero_contratos) == (
        "ACME SL",
        2401.0,
        2,
    )
    assert (companies["B33.3"].adjudicatario, companies["B33.3"].importe_total) == ("GAMMA", -50.0)
    by_awards = {r.nif_del_adjudicatario: r.numero_contratos for r in marts.all_companies(refined, "awards").collect()}
    assert by_awards == {"B111": 3, "B33.3": 1}

    daily = marts.contracts_by_date(refined, as_of="2025-01-01").collect()
    assert sorted((r.fecha_del_contrato, r.tipo_de_contrato, r.numero_contratos, r.importe_total) for r in daily) == [
        (dt.date(2023, 1, 6), "Desconocido", 1, 200.0),
        (dt.date(2023, 1, 6), "Obras", 2, 2201.0),
        (dt.date(2024, 1, 1), "Servicios", 1, -50.0),
    ]
    assert {r.tipo_de_publicacion for r in daily} == {PUB}

    # Page requests made up for the test.
    requests = spark.createDataFrame(
        [
            (1, "ranking", None, None, None, None, [2023]),
            (2, "company", None, "B111", None, None, None),
            (3, "ranking", None, None, None, None, []),
        ],
        "request_id long, page string, search_term string, nif string, publication_types array<string>, "
        "contract_types array<string>, years array<bigint>",
    ).withColumn("requested_at", F.current_timestamp())
    ranking = reports.company_ranking(
        marts.amount_per_company_and_year(refined), marts.all_companies(refined), requests
    ).orderBy("request_id", "rank")
    assert [(r.request_id, r.rank, r.adjudicatario, r.importe_total) for r in ranking.collect()] == [
        (1, 1, "ACME SL", 2401.0),
        (1, 2, "GAMMA", -50.0),
    ]
    by_authority = reports.company_breakdown(marts.dims_per_company(refined), requests, "adjudicador", "rows")
    assert [(r.request_id, r.name, r.value) for r in by_authority.collect()] == [(2, "Salud", 2)]


def test_contracts_exported_in_several_files(spark):
    rows = [
        raw_row("f3", 1, "E1", None, "Obra", "Obras", "5 de enero del 2023", "B1", "A", "10,00"),
        raw_row("f1", 1, "E1", None, "Obra", "Obras", "5 de enero del 2023", "B1", "A", "10,00"),
        raw_row("f1", 2, nif="B2", name="B", award="2,50"),
        raw_row("f2", 1, "E1", None, "Obra", "Obras", "5 de enero del 2019", "B1", "A", "10,00"),
        raw_row("f2", 2, "E2", None, "Obra", "Obras", "5 de enero del 2023", "B1", "A", "1,00"),
        raw_row("f2", 3, "E2", None, "Obra", "Obras", "5 de enero del 2023", "B1", "A", "1,00"),
    ]
    got = refine.repeated_contract_exports(spark.createDataFrame(rows + rows[:1], RAW_SCHEMA)).collect()
    assert sorted((r.filename, r.copy, r.awards, r.importe_total) for r in got) == [
        ("f1", 1, 2, 12.5), ("f2", 2, 0, 0.0), ("f3", 3, 1, 10.0),
    ]
