"""Reviews of whole contracts and of raw values, for buyers, auditors and data stewards.

Awards are rolled up to contracts here. A contract exported again in a later file would count
twice, so the money reviews use only the awards of a contract's last file by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions.cleanse import map_contract_type, parse_count, parse_long_date, parse_money
from procurelake.functions.periods import calendar_year
from procurelake.plans.refine import AMOUNT_COLUMNS, DEFAULT_MIN_DATE, LOT_KEYS, fill_records, kept
from procurelake.session import write_stage
from procurelake.sources.tables import FILE_COL, ORDINAL_COL

# Award value (without tax) from which a contract is no longer a minor one.
MINOR_LIMIT, MINOR_WORKS_LIMIT = 15_000, 40_000
WINDOW_DAYS = 365


def titled_awards(raw: DataFrame, min_date: str, columns: list[str], corrected: bool = True) -> DataFrame:
    """The awards refinement keeps whose contract has a title, with their file and exact money."""
    needed = [*LOT_KEYS, "fecha_del_contrato", "importe_total", *columns]
    return fill_records(raw, corrected=corrected, columns=needed).where(
        kept(min_date) & F.col("titulo_del_contrato").isNotNull()
    )


def of_last_file(per_file: DataFrame) -> DataFrame:
    """The rows of each contract's last file by name.

    ``per_file`` has the contract's columns and its file, and is read twice: pass a stored table.
    """
    last = per_file.groupBy(*[F.col(c).alias(f"_{c}") for c in LOT_KEYS]).agg(F.max(FILE_COL).alias("_file"))
    same = F.col(FILE_COL) == F.col("_file")
    for c in LOT_KEYS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return per_file.join(last, same, "left_semi")


def contract_budget_outcomes(raw: DataFrame, min_date: str = DEFAULT_MIN_DATE) -> DataFrame:
    """What each contract was awarded for and cost in the end, against its tender budget.

    One row per case file, reference and title, NULLs equal. ``importe_total`` adds
    modifications, extensions and settlement to the amounts first awarded. ``budget_share`` is
    its percentage of the budget, NULL without a positive budget. Where the awards of a contract
    differ, the smallest authority name and the largest budget hold.
    """
    awards = titled_awards(
        raw, min_date, ["adjudicador", "presupuesto_de_licitacion", "nif_del_adjudicatario", "importe_de_adjudicacion"]
    )
    # Grouped by authority too, records are added up as they are read; the smallest text of a group
    # would need them sorted. A contract's sums, few by then, are brought together once for all later steps.
    sums = awards.groupBy(*LOT_KEYS, FILE_COL, "nif_del_adjudicatario", "adjudicador").agg(
        F.max("presupuesto_de_licitacion").alias("budget"),
        F.count("*").alias("awards"),
        F.sum("importe_de_adjudicacion").alias("awarded"),
        F.sum("importe_total").alias("total"),
    )
    # Companies are counted by grouping on them first: no task gathers a set of tax ids.
    per_company = sums.repartition(*LOT_KEYS).groupBy(*LOT_KEYS, FILE_COL, "nif_del_adjudicatario").agg(
        F.min("adjudicador").alias("adjudicador"),
        F.max("budget").alias("budget"),
        F.sum("awards").alias("awards"),
        F.sum("awarded").alias("awarded"),
        F.sum("total").alias("total"),
    )
    per_file = per_company.groupBy(*LOT_KEYS, FILE_COL).agg(
        F.min("adjudicador").alias("adjudicador"),
        F.max("budget").alias("budget"),
        F.sum("awards").alias("awards"),
        F.count("nif_del_adjudicatario").alias("companies"),
        F.coalesce(F.sum("awarded"), F.lit(0)).cast("double").alias("awarded"),
        F.sum("total").cast("double").alias("total"),
    )
    values = ["adjudicador", "budget", "awards", "companies", "awarded", "total"]
    last = per_file.groupBy(*LOT_KEYS).agg(F.max(F.struct(FILE_COL, *values)).alias("last")).select(*LOT_KEYS, "last.*")
    budget = F.col("budget").cast("double")
    return last.select(
        *LOT_KEYS,
        "adjudicador",
        budget.alias("presupuesto_de_licitacion"),
        "awards",
        "companies",
        F.col("awarded").alias("importe_de_adjudicacion"),
        F.col("total").alias("importe_total"),
        F.when(budget > 0, F.lit(100) * F.col("total") / budget).alias("budget_share"),
    )


def split_purchase_alerts(
    raw: DataFrame,
    min_date: str = DEFAULT_MIN_DATE,
    publication_type: str = "Contratos menores",
    limit: float = MINOR_LIMIT,
    works_limit: float = MINOR_WORKS_LIMIT,
) -> DataFrame:
    """Companies whose minor contracts from one authority reach the limit within a year together.

    A purchase is what one contract pays a company for one contract type, dated by its earliest
    award; only purchases above 0 and below the limit of their type count. For each authority,
    company and type, the 365 days with the largest sum are reported if it reaches the limit;
    ``window_end`` is their last day, the earliest on ties.
    """
    buyer = ["adjudicador", "nif_del_adjudicatario", "tipo_de_contrato"]
    awards = titled_awards(raw, min_date, ["tipo_de_publicacion", *buyer])
    awards = awards.withColumn("tipo_de_contrato", map_contract_type("tipo_de_contrato"))
    per_file = write_stage(
        awards.groupBy(*LOT_KEYS, FILE_COL, "tipo_de_publicacion", *buyer).agg(
            F.sum("importe_total").alias("amount"), F.min("fecha_del_contrato").alias("day")
        ),
        "contract-purchases",
    )
    cap = F.when(F.col("tipo_de_contrato") == "Obras", F.lit(works_limit)).otherwise(F.lit(limit)).cast("decimal(20,2)")
    minor = (
        of_last_file(per_file)
        .where(
            (F.col("tipo_de_publicacion") == publication_type)
            & F.col("adjudicador").isNotNull()
            & F.col("nif_del_adjudicatario").isNotNull()
        )
        .where((F.col("amount") > 0) & (F.col("amount") < cap))
    )
    # One row per day first, so that the window of a busy buyer is bounded by the calendar.
    daily = minor.groupBy(*buyer, "day").agg(F.sum("amount").alias("amount"), F.count("*").alias("purchases"))
    year = Window.partitionBy(*buyer).orderBy(F.unix_date("day")).rangeBetween(1 - WINDOW_DAYS, 0)
    sums = daily.select(
        *buyer, "day", F.sum("amount").over(year).alias("amount"), F.sum("purchases").over(year).alias("purchases")
    )
    largest = F.max(F.struct("amount", (-F.unix_date("day")).alias("earliest"), "day", "purchases"))
    return (
        sums.groupBy(*buyer)
        .agg(largest.alias("top"))
        .where(F.col("top.amount") >= cap)
        .select(
            *buyer,
            F.col("top.day").alias("window_end"),
            F.col("top.purchases").alias("purchases"),
            F.col("top.amount").cast("double").alias("importe_total"),
        )
    )


def publication_delays(raw: DataFrame, export_files: DataFrame, min_date: str = DEFAULT_MIN_DATE) -> DataFrame:
    """Days from signing a contract to its appearance on the portal, per authority and year.

    A contract (authority, case file, reference and title, NULLs equal) is published on the first
    day of its earliest file's period and signed on its earliest date; signed later within the
    period counts as 0 days. Contracts signed after the last day of all their files are mistyped
    and left out, as are awards of files missing in ``export_files``.
    """
    contract = ["adjudicador", *LOT_KEYS]
    awards = titled_awards(raw, min_date, ["adjudicador"], corrected=False)
    per_file = awards.groupBy(*contract, FILE_COL).agg(F.min("fecha_del_contrato").alias("signed"))
    dated = (
        per_file.join(export_files.select(FILE_COL, "period_start", "period_end"), FILE_COL)
        .groupBy(*contract)
        .agg(F.min("signed").alias("signed"), F.min("period_start").alias("published"), F.max("period_end").alias("end"))
        .where("signed <= end")
    )
    delay = F.greatest(F.date_diff("published", "signed"), F.lit(0)).alias("days")
    return (
        dated.select("adjudicador", calendar_year("published").alias("anio"), delay)
        .groupBy("adjudicador", "anio")
        .agg(
            F.count("*").alias("contracts"),
            F.median("days").alias("median_days"),
            F.max("days").cast("long").alias("max_days"),
        )
    )


def _unread(column: str, problem: Column) -> Column:
    form = F.regexp_replace(column, "[0-9]+", "9")
    found = F.struct(F.lit(column).alias("column_name"), problem.alias("problem"), form.alias("format"))
    return F.when(F.col(column).isNotNull() & problem.isNotNull(), found)


def unread_export_values(raw: DataFrame) -> DataFrame:
    """Formats of amounts, offer counts and dates that refinement loses or misreads.

    A value is ``lost`` if it is read as NULL. An amount is ``misread`` if it has a dot that does
    not set off three digits: '12.50' is read as 1250. ``format`` is the value with every run of
    digits written as one 9. Counts the records and files with such a value; repeat landings of
    a record count once.
    """
    problems = []
    for column in ["presupuesto_de_licitacion", *AMOUNT_COLUMNS]:
        odd_dot = F.col(column).rlike(r"\.(?![0-9]{3}(?![0-9]))")
        problems.append(_unread(column, F.when(parse_money(column).isNull(), "lost").when(odd_dot, "misread")))
    for column, read in (("no_de_ofertas", parse_count), ("fecha_del_contrato", parse_long_date)):
        problems.append(_unread(column, F.when(read(column).isNull(), "lost")))
    found = raw.select(FILE_COL, ORDINAL_COL, F.explode(F.array_compact(F.array(*problems))).alias("found"))
    keys = ["column_name", "problem", "format"]
    # Only the odd values are shuffled, and each format is counted per file first.
    values = found.select(FILE_COL, ORDINAL_COL, "found.*").dropDuplicates([FILE_COL, ORDINAL_COL, "column_name"])
    per_file = values.groupBy(*keys, FILE_COL).agg(F.count("*").alias("records"))
    return per_file.groupBy(*keys).agg(F.sum("records").alias("records"), F.count("*").alias("files"))
