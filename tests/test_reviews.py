"""Contract reviews and unread values on worked export rows (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from procurelake.plans import reviews
from procurelake.sources.tables import RAW_COLUMNS, RAW_SCHEMA

MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()


def records(spark, *rows):
    """Raw records from (file, ordinal, columns), the first landed twice."""
    short = {
        "pub": "tipo_de_publicacion", "auth": "entidad_adjudicadora", "case": "no_expediente", "ref": "referencia",
        "title": "titulo_del_contrato", "type": "tipo_de_contrato", "budget": "presupuesto_de_licitacion",
        "nif": "nif_del_adjudicatario", "award": "importe_de_adjudicacion", "modified": "importe_de_las_modificaciones",
        "offers": "no_de_ofertas", "date": "fecha_del_contrato", "name": "adjudicatario", "status": "estado",
        "procedure": "procedimiento_de_adjudicacion",
    }
    full = [{"filename": f, "row_number": n} | {short[k]: v for k, v in cells.items()} for f, n, cells in rows]
    values = [tuple(row.get(c) for c in RAW_COLUMNS) for row in full]
    return spark.createDataFrame(values + values[:1], RAW_SCHEMA)


def long_date(day: dt.date) -> str:
    return f"{day.day} de {MONTHS[day.month - 1]} del {day.year}"


def test_budget_outcomes(spark):
    date = "5 de enero del 2023"
    raw = records(
        spark,
        ("a", 1, {"case": "1", "ref": "r", "title": "Puente", "auth": "X", "budget": "1.000,00", "date": date, "nif": "b-1", "award": "500,10"}),
        ("a", 2, {"nif": "B1", "award": "100,00", "modified": "50,00"}),
        ("a", 3, {"nif": "B2", "modified": "25,00"}),
        ("a", 4, {"nif": "B3", "award": "0,00"}),  # a zero award is not kept
        ("a", 5, {"title": "Papel", "auth": "X", "date": date, "budget": "100,00", "award": "10,00"}),
        # Exported again: only the later file's awards count. NULL case files are equal.
        ("b", 1, {"title": "Papel", "auth": "Y", "date": date, "budget": "0,00", "award": "30,00"}),
        ("b", 2, {"title": "papel", "date": date, "award": "7,00"}),
        # The later file holds no kept award of this contract, so the earlier one counts.
        ("c", 1, {"case": "1", "ref": "r", "title": "Puente", "auth": "Z", "date": date, "award": "0,00"}),
    )
    got = {r[2]: tuple(r) for r in reviews.contract_budget_outcomes(raw).collect()}
    assert got.keys() == {"Puente", "Papel", "papel"}
    assert got["Puente"][:9] == ("1", "r", "Puente", "X", 1000.0, 3, 2, 600.1, 675.1)
    assert abs(got["Puente"][9] - 67.51) < 1e-9
    assert got["Papel"] == (None, None, "Papel", "Y", 0.0, 1, 0, 30.0, 30.0, None)
    assert got["papel"] == (None, None, "papel", None, None, 1, 0, 7.0, 7.0, None)


def test_split_purchases(spark):
    def buy(file, n, title, day, award, nif="B1", type="Servicio", pub="Contratos menores", auth="X"):
        cells = {"pub": pub, "auth": auth, "case": "1", "title": title, "type": type, "nif": nif, "award": award}
        return file, n, cells | {"date": long_date(day)}

    start = dt.date(2022, 3, 1)
    raw = records(
        spark,
        buy("a", 1, "one", start, "8.000,00"),
        buy("a", 2, "two", start + dt.timedelta(364), "6.999,99"),
        ("a", 3, {"nif": "b-1", "award": "0,01"}),  # a second award of contract two
        buy("a", 4, "three", start + dt.timedelta(365), "8.000,00"),
        # Too far apart, a purchase at the limit, another publication type, no awardee.
        buy("a", 5, "four", start, "8.000,00", "B2"),
        buy("a", 6, "five", start + dt.timedelta(365), "8.000,00", "B2"),
        buy("a", 7, "six", start, "15.000,00", "B3"),
        buy("a", 8, "seven", start, "14.000,00", "B4", pub="Anuncio"),
        buy("a", 9, "eight", start, "14.000,00", "B4"),
        buy("a", 10, "nine", start, "14.000,00", None),
        buy("a", 11, "ten", start, "14.000,00", None),
        # Works have a limit of their own.
        buy("a", 12, "eleven", start, "20.000,00", "B5", "Obras"),
        buy("a", 13, "twelve", start, "20.000,00", "B5", "Obras"),
        buy("a", 14, "thirteen", start, "19.000,00", "B6", "Obras"),
        buy("a", 15, "fourteen", start, "20.000,00", "B6", "Obras"),
        # Contract eight again, now published as something else: its minor copy no longer counts.
        buy("b", 1, "eight", start, "14.000,00", "B4", pub="Anuncio"),
        buy("b", 2, "fifteen", start, "14.000,00", "B4"),
        # Contract one again: the copy replaces the first and is not added to it.
        buy("b", 3, "one", start, "8.000,00"),
    )
    got = sorted(tuple(r) for r in reviews.split_purchase_alerts(raw).collect())
    # B1 reaches the limit in two windows with equal sums; the earlier one is reported.
    assert got == [
        ("X", "B1", "Servicios", start + dt.timedelta(364), 2, 15000.0),
        ("X", "B5", "Obras", start, 2, 40000.0),
    ]


def test_publication_delays(spark):
    def contract(file, n, title, date, auth="X"):
        return file, n, {"auth": auth, "title": title, "award": "1,00", "date": date}

    raw = records(
        spark,
        contract("jan", 1, "one", "22 de diciembre del 2022"),  # 10 days
        ("jan", 2, {"award": "5,00"}),  # another lot of contract one
        contract("jan", 3, "two", "15 de enero del 2023"),  # within the period: 0 days
        contract("jan", 4, "three", "1 de febrero del 2023"),  # after the period: mistyped
        contract("feb", 1, "one", "22 de diciembre del 2022"),
        contract("feb", 2, "four", "29 de enero del 2023"),  # 3 days
        contract("feb", 3, "five", "31 de enero del 2023", None),  # 1 day
        contract("lost", 1, "six", "1 de enero del 2022"),
        contract("none", 1, "seven", "29 de enero del 2023", None),  # 3 days
    )
    day = dt.date
    files = spark.createDataFrame(
        [("jan", day(2023, 1, 1), day(2023, 1, 31)), ("feb", day(2023, 2, 1), day(2023, 2, 28)), ("none", day(2023, 2, 1), day(2023, 2, 28))],
        "filename string, period_start date, period_end date",
    )
    got = {tuple(r) for r in reviews.publication_delays(raw, files).collect()}
    assert got == {("X", 2023, 3, 3.0, 10), (None, 2023, 2, 2.0, 3)}


def test_unread_values(spark):
    raw = records(
        spark,
        ("a", 1, {"award": "12,00 €", "budget": "12.50", "offers": "n/a", "date": "31 de febrero del 2023"}),
        ("a", 2, {"award": "1.234,00 €", "budget": "1.2345", "offers": " 3.7 ", "date": "5 de enero del 2023"}),
        ("b", 1, {"award": "99,99 €", "budget": "1.234.567,8", "modified": "", "date": "30 de febrero del 2021"}),
        ("b", 2, {"award": "1.5 €", "budget": "7.25"}),
    )
    got = sorted(tuple(r) for r in reviews.unread_export_values(raw).collect())
    assert got == [
        ("fecha_del_contrato", "lost", "9 de febrero del 9", 2, 2),
        ("importe_de_adjudicacion", "lost", "9,9 €", 2, 2),
        ("importe_de_adjudicacion", "lost", "9.9 €", 1, 1),
        ("importe_de_adjudicacion", "lost", "9.9,9 €", 1, 1),
        ("importe_de_las_modificaciones", "lost", "", 1, 1),
        ("no_de_ofertas", "lost", "n/a", 1, 1),
        ("presupuesto_de_licitacion", "misread", "9.9", 3, 2),
    ]


def test_budget_sums_of_a_contract_are_brought_together_once(spark, capsys):
    raw = records(spark, ("a", 1, {"case": "1", "title": "Puente", "date": "5 de enero del 2023", "award": "5,00"}))
    reviews.contract_budget_outcomes(raw).explain()
    # Once by contract, file, company and authority, once by contract.
    assert capsys.readouterr().out.count("Exchange hashpartitioning(no_expediente") == 2


def test_budget_outcomes_count_a_company_of_two_authorities_once(spark):
    cells = {"case": "1", "ref": "r", "title": "Puente", "date": "5 de enero del 2023", "nif": "B1"}
    raw = records(
        spark,
        ("a", 1, cells | {"auth": "Y", "budget": "10,00", "award": "2,00"}),
        ("a", 2, cells | {"auth": "X", "budget": "20,00", "award": "3,00"}),
    )
    got = [tuple(r)[3:8] for r in reviews.contract_budget_outcomes(raw).collect()]
    assert got == [("X", 20.0, 2, 1, 5.0)]
