"""Company search and profile shares on worked rows (companies and requests are made up)."""

from __future__ import annotations

import pytest

from procurelake.plans import reports

COMPANIES = [
    ("Construcciones Ñandú", "A11", 10.0, 5),
    ("Obras 100% Seguras", "B22", 20.0, 7),
    ("obras_del_sur", "B33", 30.0, 7),
    ("Ruta C:\\Datos", "C44", 40.0, 1),
    (None, "OB5", 50.0, 2),
    ("Obras sin identificar", None, 60.0, 7),
    (None, None, 70.0, 99),
    ("Águila", "", 80.0, 3),
]


@pytest.fixture(scope="module")
def search(spark):
    columns = "adjudicatario string, nif_del_adjudicatario string, importe_total double, numero_contratos long"
    companies = spark.createDataFrame(COMPANIES, columns)

    def answers(terms, k=10):
        requests = spark.createDataFrame(
            [(i, "search", term) for i, term in enumerate(terms)], "request_id long, page string, search_term string"
        )
        found = {i: [] for i in range(len(terms))}
        for row in sorted(reports.searched_companies(companies, requests, k).collect()):
            found[row["request_id"]].append((row["rank"], row["adjudicatario"], row["nif_del_adjudicatario"]))
        assert all([r[0] for r in rows] == list(range(1, len(rows) + 1)) for rows in found.values())
        return [[r[1:] for r in found[i]] for i in range(len(terms))]

    return answers


def test_search_matches_names_anywhere_and_tax_ids_at_the_start(search):
    b22, b33, unnamed = COMPANIES[1][:2], COMPANIES[2][:2], COMPANIES[5][:2]
    got = search(["OBRAS", "ob", "33", "ñandú", "nandu", "aguila"])
    assert got[0] == [b22, b33, unnamed]  # equal counts: smaller tax id first, NULL last
    assert got[1] == [b22, b33, unnamed, (None, "OB5")]
    assert got[2] == []
    assert got[3] == [COMPANIES[0][:2]]
    assert got[4] == [] and got[5] == []  # accents matter


def test_search_wildcards_backslashes_and_blank_terms(search):
    b22, b33, unnamed = COMPANIES[1][:2], COMPANIES[2][:2], COMPANIES[5][:2]
    got = search(["obras_del", "obras%r", "c:\\d", "\\%", None, "", "  \t", "b_2", "s "])
    assert got[0] == [b33]
    assert got[1] == [b22, b33, unnamed]
    assert got[2] == got[3] == [COMPANIES[3][:2]]
    assert got[4] == got[5] == got[6] == []
    assert got[7] == [b22]
    assert got[8] == [b22, unnamed, COMPANIES[0][:2]]  # the trailing space counts


def test_search_for_wildcards_only(search):
    order = [COMPANIES[i][:2] for i in (1, 2, 5, 0, 7, 4, 3)]
    got = search(["%", "_", "%_%__", "_" * 13, "_" * 21, "_" * 22])
    assert got[0] == got[1] == got[2] == order
    assert got[3] == [row for row in order if len(row[0] or "") >= 13]
    assert got[4] == [COMPANIES[5][:2]] and got[5] == []
    assert search(["%", "_"], k=2) == [order[:2], order[:2]]


def test_breakdown_shares(spark):
    dims = spark.createDataFrame(
        [("A1", "Anuncio", "X", "Obras"), ("A1", "Anuncio", "Y", "Obras"), ("A1", "Menor", "X", None), ("B2", "Menor", "Z", "Obras")],
        "nif_del_adjudicatario string, tipo_de_publicacion string, adjudicador string, tipo_de_contrato string",
    )
    requests = spark.createDataFrame(
        [(1, "company", "A1", None, None), (2, "company", "A1", ["Anuncio"], None), (3, "company", "A1", [], None),
         (4, "company", "a1", None, None), (5, "company", None, None, None), (6, "company", "A1", None, ["Obras"])],
        "request_id long, page string, nif string, publication_types array<string>, contract_types array<string>",
    )
    got = {tuple(r)[:4]: round(r["share"], 4) for r in reports.company_breakdown_shares(dims, requests).collect()}
    by_type = {("adjudicador", "X", 1): 50.0, ("adjudicador", "Y", 1): 50.0, ("tipo_de_contrato", "Obras", 2): 100.0,
               ("tipo_de_publicacion", "Anuncio", 2): 100.0}
    everything = {("adjudicador", "X", 2): 66.6667, ("adjudicador", "Y", 1): 33.3333, ("tipo_de_contrato", "Obras", 2): 66.6667,
                  ("tipo_de_contrato", None, 1): 33.3333, ("tipo_de_publicacion", "Anuncio", 2): 66.6667,
                  ("tipo_de_publicacion", "Menor", 1): 33.3333}
    want = {(1, *k): v for k, v in everything.items()}
    want |= {(i, *k): v for i in (2, 6) for k, v in by_type.items()}
    assert got == want


def test_search_never_sends_an_index_to_every_executor(spark, tmp_path):
    columns = "adjudicatario string, nif_del_adjudicatario string, importe_total double, numero_contratos long"
    spark.createDataFrame(COMPANIES, columns).write.parquet(f"{tmp_path}/companies")
    requests = spark.createDataFrame([(1, "search", "obras")], "request_id long, page string, search_term string")
    found = reports.searched_companies(spark.read.parquet(f"{tmp_path}/companies"), requests)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Only the logged requests may be sent, and the ten best companies of a term.
    assert "SortMergeJoin" in plan and plan.count("BroadcastHashJoin") <= 1
