"""Every job as a function of ``(spark, root)`` over the landing tables under ``root``.

``root`` holds ``export_rows.parquet``, ``export_files.parquet``, ``page_requests.parquet``
and ``statistics_requests.parquet``. Each function reads what it needs, runs the job with its
default parameters and returns the result as a lazy DataFrame. Parameters other than the
defaults are available through the job functions in the other ``plans`` modules.

Jobs that write tables (``publish_marts``) write under :func:`work_dir`: the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from procurelake.plans import (
    exports,
    history,
    identity,
    jobs,
    markets,
    marts,
    refine,
    reports,
    reviews,
    statistics,
    title_search,
)
from procurelake.session import ensure_checkpoint_dir
from procurelake.sources.tables import export_files, export_rows, page_requests, statistics_requests

# Defaults of the published site.
MIN_DATE = refine.DEFAULT_MIN_DATE
AS_OF = None  # the current time
SAMPLE_SEED = 42

# What daily summaries read of an award.
DAILY_COLUMNS = [marts.DATE, marts.PUB, marts.TYPE, marts.AMOUNT]


def work_dir(spark: SparkSession) -> str:
    """The shared working folder: the session's checkpoint folder (see
    :func:`procurelake.session.ensure_checkpoint_dir`)."""
    return ensure_checkpoint_dir(spark)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under :func:`work_dir` for one run of a job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _refined(spark: SparkSession, root: str, min_date: str = MIN_DATE) -> DataFrame:
    return refine.refine_contracts(export_rows(spark, root), min_date)


def _awards(spark: SparkSession, root: str, columns: list[str] = refine.SUMMARY_COLUMNS) -> DataFrame:
    return refine.refine_for_summaries(export_rows(spark, root), MIN_DATE, columns)


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written in full as the table ``name`` of this run, and read back."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_date(spark: SparkSession, root: str) -> DataFrame:
    return marts.contracts_by_date(_awards(spark, root, DAILY_COLUMNS), AS_OF)


def _dims(spark: SparkSession, root: str) -> DataFrame:
    return marts.dims_per_company(_awards(spark, root))


# --- ingest and audits -------------------------------------------------------------------


def ingest_exports(spark: SparkSession, root: str) -> DataFrame:
    """Raw record table, one row per (filename, row_number)."""
    return _written(exports.ingest_exports(export_rows(spark, root)), "raw-records")


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Raw record count and empty flag."""
    return exports.load_summary(export_rows(spark, root))


def audit_exports(spark: SparkSession, root: str) -> DataFrame:
    """Per saved export file: records and status against the export cap."""
    return exports.audit_exports(export_files(spark, root), export_rows(spark, root))


def export_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days of each portal's span no saved file covers."""
    return exports.export_coverage_gaps(export_files(spark, root))


# --- cleaning and refinement ------------------------------------------------------------


def parse_export_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text columns of each record."""
    return refine.parse_export_text(export_rows(spark, root))


def parse_export_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed money and offers of each record."""
    return refine.parse_export_amounts(export_rows(spark, root))


def refine_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The award fact table, written by year and read back; logs the raw record count."""
    path = fresh_folder(spark, "refined-contracts")
    summary = jobs.refine_job(export_rows(spark, root), path, MIN_DATE).first()
    logging.getLogger(__name__).info("refined %d raw records", summary["raw_rows"])
    return jobs.read_refined(spark, path)


def refine_contracts_corrected(spark: SparkSession, root: str) -> DataFrame:
    """The award fact table with full tax-id and name cleaning and inherited types."""
    return refine.refine_contracts_corrected(export_rows(spark, root), MIN_DATE)


def rejected_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records refinement drops, with the reason."""
    return _written(refine.rejected_export_rows(export_rows(spark, root), MIN_DATE), "rejected-records")


def repeated_contract_exports(spark: SparkSession, root: str) -> DataFrame:
    """Contracts exported in several files, with the awards each copy added."""
    return refine.repeated_contract_exports(export_rows(spark, root), MIN_DATE)


def unread_export_values(spark: SparkSession, root: str) -> DataFrame:
    """Formats of amounts, offer counts and dates that refinement loses or misreads."""
    return reviews.unread_export_values(export_rows(spark, root))


def contract_budget_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each contract's awarded and final cost against its tender budget."""
    return reviews.contract_budget_outcomes(export_rows(spark, root), MIN_DATE)


def split_purchase_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose minor contracts from one authority reach the limit within a year."""
    return reviews.split_purchase_alerts(export_rows(spark, root), MIN_DATE)


def publication_delays(spark: SparkSession, root: str) -> DataFrame:
    """Days from signing a contract to its publication, per authority and year."""
    return reviews.publication_delays(export_rows(spark, root), export_files(spark, root), MIN_DATE)


def company_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each tax id with the id its company is most often awarded under."""
    return identity.company_identity_groups(export_rows(spark, root), MIN_DATE)


def contract_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published state of each contract with the days it was valid."""
    return history.contract_history(export_rows(spark, root), export_files(spark, root))


def single_offer_tenders(spark: SparkSession, root: str) -> DataFrame:
    """Open tenders that drew a single offer, per authority and year."""
    return markets.single_offer_tenders(export_rows(spark, root), MIN_DATE)


def authority_spending_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of months over which an authority's spending kept its level."""
    return markets.authority_spending_shifts(export_rows(spark, root), export_files(spark, root), MIN_DATE)


def companies_winning_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of companies that win the same contracts more often than chance."""
    return markets.companies_winning_together(export_rows(spark, root), MIN_DATE)


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Write the award table and six marts to a fresh folder; reconciliation rows."""
    return jobs.publish_marts(
        spark, export_rows(spark, root), fresh_folder(spark, "published"), MIN_DATE, AS_OF
    )


# --- marts ------------------------------------------------------------------------------


def all_companies(spark: SparkSession, root: str) -> DataFrame:
    """Company table; the count is of name spellings."""
    return _written(marts.all_companies(_awards(spark, root)), "companies")


def all_companies_by_awards(spark: SparkSession, root: str) -> DataFrame:
    """Company table; the count is of awards."""
    return marts.all_companies(_awards(spark, root), count="awards")


def amount_per_company_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Amount and awards per year and tax id."""
    return _written(marts.amount_per_company_and_year(_awards(spark, root)), "amount-per-company-and-year")


def amount_per_contracting_authority_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Amount and awards per year and authority."""
    return _written(marts.amount_per_contracting_authority_and_year(_awards(spark, root)), "amount-per-authority-and-year")


def contracts_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary on dates shifted one day, before now."""
    return _written(_by_date(spark, root), "contracts-by-date")


def contracts_by_date_unshifted(spark: SparkSession, root: str) -> DataFrame:
    """Daily summary on true dates, before now."""
    return marts.contracts_by_date(_awards(spark, root, DAILY_COLUMNS), AS_OF, shift=0)


def dims_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Amount and awards per tax id, publication type, authority and contract type."""
    return _written(_dims(spark, root), "dims-per-company")


def authority_award_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Awardee concentration per authority and year."""
    return marts.authority_award_concentration(_awards(spark, root))


def dims_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Amount and awards per year, publication type and contract type."""
    return _written(marts.dims_per_year(_awards(spark, root)), "dims-per-year")


# --- search page ------------------------------------------------------------------------


def count_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Total awards before now."""
    return reports.count_contracts(_by_date(spark, root))


def count_companies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tax ids."""
    return reports.count_companies(marts.all_companies(_awards(spark, root)))


def approx_count_companies(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tax ids."""
    return reports.approx_count_companies(_awards(spark, root))


def searched_companies(spark: SparkSession, root: str) -> DataFrame:
    """Top companies of every logged search."""
    return reports.searched_companies(all_companies(spark, root), page_requests(spark, root))


def contract_title_search(spark: SparkSession, root: str) -> DataFrame:
    """The contracts whose titles fit each logged search best."""
    return title_search.contract_title_search(export_rows(spark, root), page_requests(spark, root), MIN_DATE)


def random_companies(spark: SparkSession, root: str) -> DataFrame:
    """Ten seeded random companies with more than five name spellings."""
    return reports.random_companies(marts.all_companies(_awards(spark, root)), SAMPLE_SEED)


# --- ranking page -----------------------------------------------------------------------


def report_years(spark: SparkSession, root: str) -> DataFrame:
    """Years offered by the year filters."""
    return reports.report_years(_by_date(spark, root))


def company_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 company labels of every ranking request."""
    refined = _awards(spark, root)
    return reports.company_ranking(
        marts.amount_per_company_and_year(refined), marts.all_companies(refined), page_requests(spark, root)
    )


def company_ranking_full_names(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 full company names of every ranking request."""
    refined = _awards(spark, root)
    return reports.company_ranking(
        marts.amount_per_company_and_year(refined),
        marts.all_companies(refined),
        page_requests(spark, root),
        label_width=None,
    )


def contracting_authority_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 authority labels of every ranking request."""
    return reports.contracting_authority_ranking(
        marts.amount_per_contracting_authority_and_year(_awards(spark, root)), page_requests(spark, root)
    )


# --- company page -----------------------------------------------------------------------


def company_names(spark: SparkSession, root: str) -> DataFrame:
    """Names recorded for each requested tax id."""
    return reports.company_names(_dims(spark, root), page_requests(spark, root))


def company_publication_types(spark: SparkSession, root: str) -> DataFrame:
    """Publication types recorded for each requested tax id."""
    return reports.company_publication_types(_dims(spark, root), page_requests(spark, root))


def company_contract_types(spark: SparkSession, root: str) -> DataFrame:
    """Contract types recorded for each requested tax id."""
    return reports.company_contract_types(_dims(spark, root), page_requests(spark, root))


def _breakdown(spark: SparkSession, root: str, dimension: str, measure: str) -> DataFrame:
    return reports.company_breakdown(_dims(spark, root), page_requests(spark, root), dimension, measure)


def contracts_by_contracting_authority(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows per authority for each company request."""
    return _breakdown(spark, root, "adjudicador", "rows")


def contracts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows per contract type for each company request."""
    return _breakdown(spark, root, "tipo_de_contrato", "rows")


def contracts_by_publication_type(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows per publication type for each company request."""
    return _breakdown(spark, root, "tipo_de_publicacion", "rows")


def amount_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Amount per contract type for each company request."""
    return _breakdown(spark, root, "tipo_de_contrato", "amount")


def amount_by_publication_type(spark: SparkSession, root: str) -> DataFrame:
    """Amount per publication type for each company request."""
    return _breakdown(spark, root, "tipo_de_publicacion", "amount")


def amount_by_contracting_authority(spark: SparkSession, root: str) -> DataFrame:
    """Amount per authority for each company request."""
    return _breakdown(spark, root, "adjudicador", "amount")


def company_breakdown_shares(spark: SparkSession, root: str) -> DataFrame:
    """Percentage shares of each breakdown for each company request."""
    return reports.company_breakdown_shares(_dims(spark, root), page_requests(spark, root))


# --- statistics page --------------------------------------------------------------------


def contract_types(spark: SparkSession, root: str) -> DataFrame:
    """Contract types offered by the statistics filter."""
    return reports.contract_types(_by_date(spark, root))


def publication_types(spark: SparkSession, root: str) -> DataFrame:
    """Publication types offered by the statistics filter."""
    return reports.publication_types(_by_date(spark, root))


def answer_statistics_requests(spark: SparkSession, root: str) -> DataFrame:
    """All series of every logged statistics request."""
    return statistics.answer_statistics_requests(_by_date(spark, root), statistics_requests(spark, root))


def award_size_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Companies and median award of every logged statistics request, from stored daily sketches."""
    profiles = _written(statistics.daily_award_profiles(_awards(spark, root, [*DAILY_COLUMNS, marts.NIF]), AS_OF), "award-profiles")
    return statistics.award_size_profiles(profiles, statistics_requests(spark, root))


def _series(grain: str, dimension: str | None = None, measure: str | None = None):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return reports.time_series(_by_date(spark, root), grain, dimension, measure)

    names = {None: "", "tipo_de_contrato": " per contract type", "tipo_de_publicacion": " per publication type"}
    what = {None: "Amount and awards", "contracts": "Awards", "amount": "Amount"}[measure]
    run.__doc__ = f"{what} per {grain}{names[dimension]}, no filters."
    return run


amounts_by_year = _series("year")
amounts_by_quarter = _series("quarter")
amounts_by_month = _series("month")
amounts_by_day = _series("day")
contract_type_contracts_annual = _series("year", "tipo_de_contrato", "contracts")
contract_type_contracts_quarterly = _series("quarter", "tipo_de_contrato", "contracts")
contract_type_contracts_monthly = _series("month", "tipo_de_contrato", "contracts")
contract_type_contracts_daily = _series("day", "tipo_de_contrato", "contracts")
contract_type_amount_annual = _series("year", "tipo_de_contrato", "amount")
contract_type_amount_quarterly = _series("quarter", "tipo_de_contrato", "amount")
contract_type_amount_monthly = _series("month", "tipo_de_contrato", "amount")
contract_type_amount_daily = _series("day", "tipo_de_contrato", "amount")
pub_type_contracts_annual = _series("year", "tipo_de_publicacion", "contracts")
pub_type_contracts_quarterly = _series("quarter", "tipo_de_publicacion", "contracts")
pub_type_contracts_monthly = _series("month", "tipo_de_publicacion", "contracts")
pub_type_contracts_daily = _series("day", "tipo_de_publicacion", "contracts")
pub_type_amount_annual = _series("year", "tipo_de_publicacion", "amount")
pub_type_amount_quarterly = _series("quarter", "tipo_de_publicacion", "amount")
pub_type_amount_monthly = _series("month", "tipo_de_publicacion", "amount")
pub_type_amount_daily = _series("day", "tipo_de_publicacion", "amount")


# --- export periods ---------------------------------------------------------------------


def assign_export_periods(spark: SparkSession, root: str) -> DataFrame:
    """Month, week part and day of every award."""
    return exports.assign_export_periods(refine.refine_dates(export_rows(spark, root), MIN_DATE))


def capped_exports(spark: SparkSession, root: str) -> DataFrame:
    """Export label, over-cap flag and row number of every award under the default cap."""
    capped = _written(exports.capped_exports(_refined(spark, root)), "labelled-awards")
    jobs.write_capped_exports(capped, fresh_folder(spark, "capped-exports"))
    return exports.capped_export_index(capped)
