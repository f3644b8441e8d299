"""Laws that hold whatever the data: totals reconcile, nothing is lost or doubled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from procurelake.plans import marts, refine, reports
from procurelake.sources.tables import export_rows

AS_OF = "2025-07-01 00:00:00"


@pytest.fixture(scope="module")
def refined(spark, medium):
    return refine.refine_contracts(export_rows(spark, medium)).cache()


def total(df, column="importe_total"):
    return round(df.agg(F.sum(F.col(column).cast("decimal(24,2)"))).first()[0] or 0, 2)


def test_kept_plus_rejected_is_every_record(spark, medium, refined):
    raw = export_rows(spark, medium)
    distinct = raw.select("filename", "row_number").distinct().count()
    assert refined.count() + refine.rejected_export_rows(raw).count() == distinct


def test_contract_ids_are_unique(refined):
    assert refined.select("contract_id").distinct().count() == refined.count()


def test_marts_reconcile_with_award_table(refined):
    fact_total, fact_rows = total(refined), refined.count()
    for build in (
        marts.amount_per_company_and_year,
        marts.amount_per_contracting_authority_and_year,
        marts.dims_per_company,
        marts.dims_per_year,
    ):
        mart = build(refined)
        assert total(mart) == fact_total
        assert mart.agg(F.sum("numero_contratos")).first()[0] == fact_rows
    assert total(marts.all_companies(refined)) == fact_total
    concentration = marts.authority_award_concentration(refined)
    assert total(concentration) == fact_total
    impossible = "cuota_principal > 100.0001 AND importe_total > 0 AND importe_principal <= importe_total"
    assert concentration.where(impossible).count() == 0
    by_awards = marts.all_companies(refined, count="awards")
    assert by_awards.agg(F.sum("numero_contratos")).first()[0] == fact_rows


def test_daily_summary_leaves_out_only_future_awards(refined):
    daily = marts.contracts_by_date(refined, AS_OF)
    past = refined.where(F.col("fecha_del_contrato") < F.lit(AS_OF).cast("timestamp"))
    assert total(daily) == total(past)
    unshifted = marts.contracts_by_date(refined, AS_OF, shift=0)
    shifted_back = daily.withColumn("fecha_del_contrato", F.date_sub("fecha_del_contrato", 1))
    assert sorted(map(tuple, shifted_back.collect())) == sorted(map(tuple, unshifted.collect()))


def test_every_grain_gives_the_same_totals(refined):
    daily = marts.contracts_by_date(refined, AS_OF)
    sums = set()
    for grain in ("year", "quarter", "month", "day"):
        series = reports.time_series(daily, grain)
        sums.add((total(series), series.agg(F.sum("numero_contratos")).first()[0]))
        by_type = reports.time_series(daily, grain, "tipo_de_contrato", "amount")
        assert total(by_type, "total_importe") == total(series)
    assert len(sums) == 1


def test_statistics_filters(refined):
    daily = marts.contracts_by_date(refined, AS_OF)
    assert reports.time_series(daily, "year", years=[]).count() == 0
    only_2023 = reports.time_series(daily, "month", years=[2023]).collect()
    assert only_2023 and {r.mes.year for r in only_2023} == {2023}
    works = reports.time_series(daily, "year", "tipo_de_contrato", "contracts", contract_types=["Obras"]).collect()
    assert {r.tipo_de_contrato for r in works} == {"Obras"}


def test_repartitioning_does_not_change_refinement(spark, medium, refined):
    shuffled = export_rows(spark, medium).repartition(7)
    again = refine.refine_contracts(shuffled, chunk_rows=50)
    assert sorted(r.contract_id for r in again.collect()) == sorted(r.contract_id for r in refined.collect())


def test_approx_count_within_five_percent(refined):
    exact = reports.count_companies(marts.all_companies(refined)).first()[0]
    estimate = reports.approx_count_companies(refined).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_random_companies_are_eligible_and_repeatable(refined):
    companies = marts.all_companies(refined)
    first = reports.random_companies(companies, seed=7).collect()
    again = reports.random_companies(companies, seed=7).collect()
    other = reports.random_companies(companies, seed=8).collect()
    eligible = companies.where("numero_contratos > 5").count()
    assert len(first) == min(10, eligible)
    assert first == again
    assert all(r.numero_contratos > 5 for r in first)
    assert [r.numero_contratos for r in first] == sorted((r.numero_contratos for r in first), reverse=True)
    if eligible > 10:
        assert {r.company_link for r in first} != {r.company_link for r in other}
