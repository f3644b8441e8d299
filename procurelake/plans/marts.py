"""Summary tables ("marts") of the award fact table.

Every mart takes the award table (as :func:`procurelake.plans.refine.refine_contracts`
returns or as it was written) and groups it; NULL keys form groups of their own. Money
is summed as exact cents and returned as ``double``, so totals do not depend on the order
in which Spark adds partial sums. All groupings aggregate partially on the map side, so a
tax id carrying a large share of the awards costs no more than any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions.periods import calendar_year, shift_days
from procurelake.operators.aggregate import pick_by

# Exact type used to add money read back from a ``double`` column.
SUM_TYPE = "decimal(24,2)"

NIF = "nif_del_adjudicatario"
NAME = "adjudicatario"
YEAR = "anio_del_contrato"
DATE = "fecha_del_contrato"
PUB = "tipo_de_publicacion"
TYPE = "tipo_de_contrato"
AUTHORITY = "adjudicador"
AMOUNT = "importe_total"
COUNT = "numero_contratos"

MART_NAMES = [
    "all_companies",
    "amount_per_company_and_year",
    "amount_per_contracting_authority_and_year",
    "contracts_by_date",
    "dims_per_company",
    "dims_per_year",
]


def exact(c: str) -> Column:
    """A money column as exact cents."""
    return F.col(c).cast(SUM_TYPE)


def money_sum(c: str) -> Column:
    """Sum of a money column, exact, as ``double``."""
    return F.sum(exact(c)).cast("double")


def cutoff(as_of: str | _dt.datetime | _dt.date | None) -> Column:
    """The cut-off time as a timestamp literal; ``None`` means the current time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, (_dt.datetime, _dt.date)):
        as_of = as_of.isoformat(sep=" ") if isinstance(as_of, _dt.datetime) else as_of.isoformat()
    return F.lit(str(as_of)).cast("timestamp")


def before(df: DataFrame, date_col: str, as_of=None) -> DataFrame:
    """Rows whose date is before the cut-off time; NULL dates are dropped."""
    return df.where(F.col(date_col).cast("timestamp") < cutoff(as_of))


def all_companies(refined: DataFrame, count: str = "names") -> DataFrame:
    """One row per tax id: most frequent name, total amount and a count.

    Awards are first grouped by (tax id, name). The name shown is the non-NULL name with
    the most awards, ties to the smallest. ``count='names'`` (the default) counts the
    tax id's distinct names, a NULL name counting as one; ``count='awards'`` counts awards.
    """
    if count not in ("names", "awards"):
        raise ValueError("count must be 'names' or 'awards'")
    pairs = refined.groupBy(NIF, NAME).agg(
        F.sum(exact(AMOUNT)).alias("_amount"), F.count(F.lit(1)).alias("_awards")
    )
    n = F.count(F.lit(1)) if count == "names" else F.sum("_awards")
    return pairs.groupBy(NIF).agg(
        pick_by(NAME, "_awards").alias(NAME),
        F.sum("_amount").cast("double").alias(AMOUNT),
        n.cast("long").alias(COUNT),
    )


def amount_per_company_and_year(refined: DataFrame) -> DataFrame:
    """Amount and award count per calendar year (unshifted) and tax id."""
    return refined.groupBy(calendar_year(DATE).alias(YEAR), F.col(NIF)).agg(
        money_sum(AMOUNT).alias(AMOUNT), F.count(F.lit(1)).alias(COUNT)
    )


def amount_per_contracting_authority_and_year(refined: DataFrame) -> DataFrame:
    """Amount and award count per calendar year (unshifted) and leaf authority."""
    return refined.groupBy(calendar_year(DATE).alias(YEAR), F.col(AUTHORITY)).agg(
        money_sum(AMOUNT).alias(AMOUNT), F.count(F.lit(1)).alias(COUNT)
    )


def contracts_by_date(refined: DataFrame, as_of=None, shift: int = 1) -> DataFrame:
    """Daily award count and amount per publication and contract type.

    Only awards dated before ``as_of`` (default: now) count, tested on the true date; the
    output date is shifted by ``shift`` days (one by default, so an award of 31 December
    counts in the next year in every report built on this table).
    """
    past = before(refined, DATE, as_of)
    return past.groupBy(shift_days(DATE, shift).alias(DATE), F.col(PUB), F.col(TYPE)).agg(
        F.count(F.lit(1)).alias(COUNT), money_sum(AMOUNT).alias(AMOUNT)
    )


def dims_per_company(refined: DataFrame) -> DataFrame:
    """Award count and amount per tax id, publication type, authority and contract type.

    The display name is the non-NULL name of the group's largest award, ties to the
    smallest name. Awards are first reduced per (group, name) with numeric aggregates only,
    so the name pick runs on far fewer rows.
    """
    keys = [NIF, PUB, AUTHORITY, TYPE]
    per_name = refined.groupBy(*keys, NAME).agg(
        F.max(exact(AMOUNT)).alias("_best"),
        F.sum(exact(AMOUNT)).alias("_amount"),
        F.count(F.lit(1)).alias("_awards"),
    )
    return per_name.groupBy(*keys).agg(
        pick_by(NAME, "_best").alias(NAME),
        F.sum("_amount").cast("double").alias(AMOUNT),
        F.sum("_awards").cast("long").alias(COUNT),
    )


def dims_per_year(refined: DataFrame) -> DataFrame:
    """Amount and award count per calendar year (unshifted), publication and contract type."""
    return refined.groupBy(calendar_year(DATE).alias(YEAR), F.col(PUB), F.col(TYPE)).agg(
        money_sum(AMOUNT).alias(AMOUNT), F.count(F.lit(1)).alias(COUNT)
    )


def authority_award_concentration(refined: DataFrame) -> DataFrame:
    """Per contract year and leaf authority: awarded amount, distinct awardees (a NULL
    tax id counting as one) and the awardee with the largest amount (non-NULL tax ids
    only, ties to the smallest) with its amount and percentage of the authority's total
    (NULL when the total is 0).

    Awards are first summed per (year, authority, tax id) with numeric aggregates, so a
    hot tax id or authority is reduced map-side before any shuffle.
    """
    pairs = refined.groupBy(calendar_year(DATE).alias(YEAR), F.col(AUTHORITY), F.col(NIF)).agg(
        F.sum(exact(AMOUNT)).alias("_amount")
    )
    per_authority = pairs.groupBy(YEAR, AUTHORITY).agg(
        F.sum("_amount").alias("_total"),
        F.count(F.lit(1)).alias("numero_adjudicatarios"),
        pick_by(NIF, "_amount").alias("nif_principal"),
        F.max(F.when(F.col(NIF).isNotNull(), F.col("_amount"))).alias("_top"),
    )
    return per_authority.select(
        YEAR,
        AUTHORITY,
        F.col("_total").cast("double").alias(AMOUNT),
        F.col("numero_adjudicatarios").cast("long"),
        "nif_principal",
        F.col("_top").cast("double").alias("importe_principal"),
        F.try_divide(
            (F.col("_top") * F.lit(100)).cast("double"), F.nullif(F.col("_total"), F.lit(0)).cast("double")
        ).alias("cuota_principal"),
    )


def build_marts(refined: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """All six marts of one award table, by name."""
    return {
        "all_companies": all_companies(refined),
        "amount_per_company_and_year": amount_per_company_and_year(refined),
        "amount_per_contracting_authority_and_year": amount_per_contracting_authority_and_year(refined),
        "contracts_by_date": contracts_by_date(refined, as_of),
        "dims_per_company": dims_per_company(refined),
        "dims_per_year": dims_per_year(refined),
    }
