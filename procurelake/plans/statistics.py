"""Answers to the logged requests of the statistics page.

A request chooses years, contract types and publication types. Requests with the same choice
are answered once. NULL lists choose everything and empty lists nothing; NULL is in no list, and
order and repeats in a list do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions.periods import calendar_year, period_start, shift_days
from procurelake.operators.aggregate import in_list
from procurelake.plans.marts import AMOUNT, COUNT, DATE, NIF, PUB, TYPE, YEAR, before, exact

# The tabs of the page and the period each one shows.
TABS = {"Anual": "year", "Trimestral": "quarter", "Mensual": "month", "Diario": "day"}
LISTS = ["years", "contract_types", "publication_types"]

# Size of the sketches: their errors are about 0.8% of the companies and 0.7% of the median's rank.
COMPANY_SKETCH, AMOUNT_SKETCH = 14, 400


def choices(statistics_requests: DataFrame, *columns: str) -> DataFrame:
    """``request_id`` and the request's ``choice``: its lists in one order, and ``columns``."""
    lists = [F.array_sort(F.array_distinct(c)).alias(c) for c in LISTS]
    return statistics_requests.select("request_id", F.struct(*columns, *lists).alias("choice"))


def chosen_rows(requests: DataFrame, rows: DataFrame, same: list[str] | None = None) -> DataFrame:
    """The ``rows`` of each distinct choice; ``same`` names columns that must equal the choice's.

    Choices with a list of years are joined on the year. The others need every year, and there are no more of them than
    combinations of types.
    """
    distinct = requests.select("choice").distinct()
    equal = F.lit(True)
    for column in same or []:
        equal = equal & (F.col(f"choice.{column}") == F.col(column))
    types = in_list(TYPE, "choice.contract_types") & in_list(PUB, "choice.publication_types")
    by_year = distinct.where("choice.years is not null").withColumn("_year", F.explode("choice.years"))
    listed = by_year.join(rows, equal & (F.col("_year") == F.col(YEAR)) & types).drop("_year")
    return listed.unionByName(distinct.where("choice.years is null").join(rows, equal & types))


def answer_statistics_requests(contracts_by_date: DataFrame, statistics_requests: DataFrame) -> DataFrame:
    """Every series that each request's tab shows for its choice.

    One row per request, ``serie``, ``categoria`` and ``periodo`` (the period's first day) with
    chosen awards. ``serie`` is 'total', or a breakdown by 'tipo_de_publicacion' or
    'tipo_de_contrato' with the type as ``categoria``, NULL a type of its own. The daily summary is
    first added up to the periods of each tab, so a yearly chart reads few rows. Unknown tabs have no rows.
    """
    tab = F.explode(F.array(*[F.struct(F.lit(t).alias("tab"), period_start(DATE, grain).alias("periodo")) for t, grain in TABS.items()]))
    periods = contracts_by_date.select("*", calendar_year(DATE).alias(YEAR), tab.alias("_tab")).select("*", "_tab.*")
    periods = periods.groupBy("tab", "periodo", YEAR, PUB, TYPE).agg(F.sum(exact(AMOUNT)).alias("amount"), F.sum(COUNT).alias("awards"))
    requests = choices(statistics_requests, "tab")

    def series(name: str, category: Column) -> Column:
        return F.struct(F.lit(name).alias("serie"), category.cast("string").alias("categoria"))

    each = F.explode(F.array(series("total", F.lit(None)), series(PUB, F.col(PUB)), series(TYPE, F.col(TYPE))))
    rows = chosen_rows(requests, periods, ["tab"]).withColumn("series", each)
    answers = rows.groupBy("choice", "series", "periodo").agg(
        F.sum("amount").cast("double").alias(AMOUNT), F.sum("awards").cast("long").alias(COUNT)
    )
    return requests.join(answers, "choice").select("request_id", "series.serie", "series.categoria", "periodo", AMOUNT, COUNT)


def daily_award_profiles(refined: DataFrame, as_of=None) -> DataFrame:
    """Per day (shifted by one, as in the daily summary), publication type and contract type: the number of awards and
    sketches of their companies and amounts, which can be merged over any days."""
    past = before(refined, DATE, as_of).withColumn(DATE, shift_days(DATE))
    return past.groupBy(DATE, PUB, TYPE).agg(
        F.count("*").alias("awards"),
        F.hll_sketch_agg(NIF, COMPANY_SKETCH).alias("companies"),
        F.kll_sketch_agg_double(F.col(AMOUNT).cast("double"), AMOUNT_SKETCH).alias("amounts"),
    )


def award_size_profiles(profiles: DataFrame, statistics_requests: DataFrame) -> DataFrame:
    """How many companies won and what a typical award was, for each request's choice.

    ``profiles`` are :func:`daily_award_profiles`; the awards themselves are not read. ``awards`` is
    exact, ``companies`` an estimate of the distinct tax ids and ``median_award`` of the median.
    Requests whose choice has no awards get 0, 0 and NULL.
    """
    merged = [
        F.sum("awards").alias("awards"),
        F.hll_union_agg("companies").alias("companies"),
        F.kll_merge_agg_double("amounts", AMOUNT_SKETCH).alias("amounts"),
    ]
    yearly = profiles.groupBy(calendar_year(DATE).alias(YEAR), PUB, TYPE).agg(*merged)
    requests = choices(statistics_requests)
    answers = chosen_rows(requests, yearly).groupBy("choice").agg(*merged)
    return requests.join(answers, "choice", "left").select(
        "request_id",
        F.coalesce("awards", F.lit(0)).cast("long").alias("awards"),
        F.coalesce(F.hll_sketch_estimate("companies").cast("double"), F.lit(0.0)).alias("companies"),
        F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)).alias("median_award"),
    )
