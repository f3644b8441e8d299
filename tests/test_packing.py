"""Records shuffled with their texts packed: same rows, less to move, no early sort."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from procurelake.operators.packing import repartition_texts
from procurelake.plans import refine
from procurelake.sources.tables import FILE_COL, ORDINAL_COL, RAW_COLUMNS, RAW_SCHEMA


def raw_record(file, ordinal, **cells):
    return tuple({FILE_COL: file, ORDINAL_COL: ordinal, **cells}.get(c) for c in RAW_COLUMNS)


@pytest.fixture(scope="module")
def records(spark):
    """Made up for the test: one contract of two lots in file a, exported again in file b."""
    titled = {"no_expediente": "E1", "referencia": "01", "titulo_del_contrato": "Obra; A\n\"B\""}
    titled |= {"tipo_de_publicacion": "Menor", "tipo_de_contrato": "OBRAS", "fecha_del_contrato": "5 de enero del 2023"}
    lot = {"nif_del_adjudicatario": "B2", "importe_de_adjudicacion": "7,50"}
    rows = [
        raw_record("a", 1, **titled, nif_del_adjudicatario="B1", importe_de_adjudicacion="1.000,00"),
        raw_record("a", 2, **lot),
        raw_record("a", 2, **lot),
        raw_record("a", 3, nif_del_adjudicatario="B3", importe_de_adjudicacion="0,00"),
        raw_record("b", 1, **titled, importe_de_adjudicacion="1.000,00"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_packed_texts_come_back_unchanged(spark):
    # Control characters and codes as the packing itself uses them; made up for the test.
    texts = [None, "", " ", "n", "\u001f", "\u001b", "\u001bn", "\u001b0", "\u001b1", "\u001b\u001f1", "a\u001fb\u001b", "ñ;\r\n\"", "0"]
    rows = [(i, a, b, len(texts)) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    table = spark.createDataFrame(rows, "id int, a string, `b.c` string, n int")
    for partitions in (None, 3):
        back = repartition_texts(table, ["id"], partitions)
        assert back.columns == table.columns
        assert sorted(map(tuple, back.collect())) == rows


@pytest.mark.parametrize("job", [refine.parse_export_text, refine.parse_export_amounts])
def test_copies_are_looked_for_after_the_shuffle_only(records, job):
    distinct = job(records)
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    steps = [line.strip("+-: ").split()[0].split("(")[0] for line in plan[plan.index("Exchange"):].splitlines() if line.strip("+-: ")]
    assert [step for step in steps if "Aggregate" in step or "Sort" in step] == []
    assert distinct.count() == 4


def test_summaries_clean_only_what_they_read(records):
    columns = ["fecha_del_contrato", "tipo_de_contrato", "importe_total"]
    some = refine.refine_for_summaries(records, columns=columns)
    assert some.columns == columns
    whole = refine.refine_contracts(records).select(columns)
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, whole.collect())) != []


def test_dates_of_awards_have_the_keys_of_the_award_table(records):
    dates = refine.refine_dates(records)
    whole = refine.refine_contracts(records).select("contract_id", "fecha_del_contrato")
    assert dates.columns == whole.columns
    assert sorted(map(tuple, dates.collect())) == sorted(map(tuple, whole.collect()))
    assert dates.select(F.countDistinct("contract_id")).first()[0] == 3
