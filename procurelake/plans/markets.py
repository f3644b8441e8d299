"""Reviews of how authorities buy and companies compete, for auditors and competition watchdogs.

All of them count only the awards of a contract's last file by name, so exporting a contract
again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions.cleanse import row_digest
from procurelake.functions.periods import calendar_year
from procurelake.operators.aggregate import top_k_per_group
from procurelake.plans.refine import DEFAULT_MIN_DATE, LOT_KEYS
from procurelake.plans.reviews import of_last_file, titled_awards
from procurelake.session import StageTables, write_stage
from procurelake.sources.tables import FILE_COL

# Procedures in which any company, or any that qualifies, may make an offer.
OPEN_PROCEDURES = ("Abierto", "Abierto simplificado", "Abierto simplificado sumario", "Restringido")
# Months a spending level lasts at least, and the share of the squared deviations left by a real shift.
LEAST_MONTHS, LEFT_OVER = 6, Fraction(60, 100)
# Winners of a contract up to which all pairs of them are listed.
LISTED_WINNERS = 256


def single_offer_tenders(raw: DataFrame, min_date: str = DEFAULT_MIN_DATE, procedures: Sequence[str] = OPEN_PROCEDURES) -> DataFrame:
    """Open tenders that drew a single offer, per authority and year.

    A contract is a case file, reference and title, NULLs equal. Where its awards differ, the
    smallest authority name, the earliest date and the largest number of offers hold.
    ``single_offer_share`` is the percentage of the tenders with known offers, NULL if there are none.
    """
    procedure, offers = "procedimiento_de_adjudicacion", "no_de_ofertas"
    awards = titled_awards(raw, min_date, ["adjudicador", procedure, offers])
    values = [F.min("adjudicador").alias("adjudicador"), F.max(offers).alias(offers)]
    per_file = awards.groupBy(*LOT_KEYS, FILE_COL, procedure).agg(
        *values, F.min("fecha_del_contrato").alias("day"), F.sum("importe_total").alias("total")
    )
    open_awards = of_last_file(write_stage(per_file, "tender-awards")).where(F.col(procedure).isin(*procedures))
    tenders = open_awards.groupBy(*LOT_KEYS).agg(
        *values, calendar_year(F.min("day")).alias("anio"), F.sum("total").alias("total")
    )
    single = F.col(offers) == 1
    counted = tenders.groupBy("adjudicador", "anio").agg(
        F.count("*").alias("tenders"),
        F.count_if(F.col(offers) >= 1).alias("known_offers"),
        F.count_if(single).alias("single_offer"),
        F.coalesce(F.sum(F.when(single, F.col("total"))), F.lit(0)).cast("double").alias("importe_single_offer"),
    )
    share = F.try_divide(F.lit(100.0) * F.col("single_offer"), F.col("known_offers"))
    return counted.select("adjudicador", "anio", "tenders", "known_offers", "single_offer", share.alias("single_offer_share"), "importe_single_offer")


def steady_stretches(amounts: Sequence[int], least: int = LEAST_MONTHS, left_over: Fraction = LEFT_OVER) -> list[tuple[int, int]]:
    """Cut a series where its level shifts; first and last place of each stretch, in order.

    A stretch is cut in two parts of at least ``least`` values where the squared deviations from the
    parts' means add up to least (the first such place), if that is below ``left_over`` of the
    whole stretch's. Exact for whole numbers.
    """
    sums, squares = [0, *accumulate(amounts)], [0, *accumulate(x * x for x in amounts)]

    def deviation(start: int, end: int) -> Fraction:
        return squares[end] - squares[start] - Fraction((sums[end] - sums[start]) ** 2, end - start)

    def cut(start: int, end: int) -> list[tuple[int, int]]:
        places = range(start + least, end - least + 1)
        parts = min(((deviation(start, k) + deviation(k, end), k) for k in places), default=None)
        if parts is None or parts[0] >= left_over * deviation(start, end):
            return [(start, end - 1)]
        return cut(start, parts[1]) + cut(parts[1], end)

    return cut(0, len(amounts))


def authority_spending_shifts(raw: DataFrame, export_files: DataFrame, min_date: str = DEFAULT_MIN_DATE) -> DataFrame:
    """The stretches of months over which an authority's monthly spending kept its level.

    Awards are summed by month of their date, from ``min_date``'s month to the last month that
    the export files cover to its end; months without awards count as 0 and awards outside are
    left out. One row per stretch (see :func:`steady_stretches`) with its ``monthly_mean`` and the
    ``change`` from the stretch before, NULL for the first. A NULL authority is one authority.
    """
    month = F.trunc("fecha_del_contrato", "month").alias("month")
    awards = titled_awards(raw, min_date, ["adjudicador"])
    per_file = awards.groupBy(*LOT_KEYS, FILE_COL, "adjudicador", month).agg(F.sum("importe_total").alias("total"))
    monthly = of_last_file(write_stage(per_file, "monthly-awards")).groupBy("adjudicador", "month").agg(F.sum("total").alias("total"))
    covered = export_files.agg(F.max("period_end").alias("end")).first()["end"]
    first, last = F.trunc(F.lit(min_date).cast("date"), "month"), F.add_months(F.trunc(F.date_add(F.lit(covered), 1), "month"), -1)

    @F.pandas_udf("array<struct<first int, last int, mean double>>")
    def stretches(cents: pd.Series) -> pd.Series:
        found = []
        for series in cents:
            amounts = [int(x) for x in series]
            cuts = steady_stretches(amounts)
            found.append([{"first": a, "last": b, "mean": float(Fraction(sum(amounts[a : b + 1]), 100 * (b - a + 1)))} for a, b in cuts])
        return pd.Series(found)

    # An authority has one row per month, so its series is bounded by the calendar.
    spent = F.map_from_entries(F.collect_list(F.struct("month", "total")))
    series = monthly.where(F.col("month").between(first, last)).groupBy("adjudicador").agg(spent.alias("spent"))
    months = F.sequence(first, last, F.expr("interval 1 month"))
    cents = F.transform(months, lambda m: (F.coalesce(F.col("spent")[m], F.lit(0)) * 100).cast("decimal(38,0)"))
    levels = series.withColumn("levels", stretches(cents)).select("adjudicador", F.posexplode("levels").alias("place", "level"), "levels")
    before = F.when(F.col("place") > 0, F.get("levels", F.col("place") - 1)["mean"])
    return levels.select(
        "adjudicador",
        F.add_months(first, F.col("level.first")).alias("first_month"),
        F.add_months(first, F.col("level.last")).alias("last_month"),
        F.col("level.mean").alias("monthly_mean"),
        (F.col("level.mean") - before).alias("change"),
    )


def frequent_pairs(wins: DataFrame, least: int, ratio: float, stages: StageTables, listed: int = LISTED_WINNERS) -> DataFrame:
    """Pairs of companies that share at least ``least`` contracts and ``ratio`` times what chance gives.

    ``wins`` has one row per ``contract`` and winning ``nif``, for contracts of several companies.

    The pairs of a contract with up to ``listed`` winners are listed and counted, so they grow with
    the wins. Contracts with more winners are counted by :func:`crowded_pairs`.
    """
    sizes = wins.groupBy("contract").agg(F.count("*").alias("size"))
    total = sizes.agg(F.sum("size").alias("t"), F.sum(F.col("size") * (F.col("size") - 1)).alias("p")).first()
    by_chance = total["p"] / total["t"] ** 2 if total["t"] else 0.0
    won = stages.write(wins.groupBy("nif").agg(F.count("*").alias("won")).where(F.col("won") >= least), "busy-companies")
    busy = stages.write(wins.join(won.hint("merge"), "nif").join(sizes.hint("merge"), "contract"), "busy-wins")

    # The lists become many more pairs than their bytes tell, so they are spread by number.
    width = int(wins.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = busy.where(F.col("size") <= listed).select("contract", "nif").repartition(width, "contract")
    winners = few.groupBy("contract").agg(F.sort_array(F.collect_list("nif")).alias("winners"))
    firsts = winners.select("winners", F.posexplode("winners").alias("place", "nif_a"))
    later = F.slice("winners", F.col("place") + 2, F.size("winners"))
    counted = firsts.select("nif_a", F.explode(later).alias("nif_b")).groupBy("nif_a", "nif_b").agg(F.count("*").alias("shared"))
    crowded = busy.where(F.col("size") > listed)
    if not crowded.isEmpty():
        counted = crowded_pairs(counted, busy, crowded, least, stages)

    side = lambda name: won.select(F.col("nif").alias(f"nif_{name}"), F.col("won").alias(f"won_{name}")).hint("merge")
    found = counted.where(F.col("shared") >= least).join(side("a"), "nif_a").join(side("b"), "nif_b")
    found = found.withColumn("expected", F.col("won_a") * F.col("won_b") * F.lit(by_chance))
    return found.where(F.col("shared") >= ratio * F.col("expected")).select("nif_a", "nif_b", "shared", "expected")


def crowded_pairs(counted: DataFrame, busy: DataFrame, crowded: DataFrame, least: int, stages: StageTables) -> DataFrame:
    """Add the contracts of ``crowded`` to the ``shared`` contracts ``counted`` of each pair.

    Two companies with ``least`` contracts in common still share one if each leaves out its
    ``least - 1`` largest. Pairs that are not counted yet are therefore only formed within the others,
    never within the contract that everybody won. Common contracts are looked up from the side of
    the company with fewer of them.
    """
    rare = crowded.select("contract", "nif")
    if least > 1:
        largest = top_k_per_group(busy, ["nif"], [F.desc("size"), F.desc("contract")], least - 1, "place")
        rare = rare.join(largest.select("nif", "contract").hint("merge"), ["nif", "contract"], "left_anti")
    side = lambda name: rare.select("contract", F.col("nif").alias(f"nif_{name}"))
    new = side("a").join(side("b").hint("merge"), "contract").where("nif_a < nif_b").select("nif_a", "nif_b", F.lit(0).alias("shared"))
    pairs = stages.write(counted.unionByName(new).groupBy("nif_a", "nif_b").agg(F.sum("shared").alias("shared")), "pairs")

    held = crowded.groupBy("nif").agg(F.count("*").alias("held"))
    of = lambda name: held.select(F.col("nif").alias(f"nif_{name}"), F.col("held").alias(f"held_{name}")).hint("merge")
    a_is_smaller = F.col("held_a") <= F.col("held_b")
    both = pairs.join(of("a"), "nif_a").join(of("b"), "nif_b").select(
        "nif_a",
        "nif_b",
        F.when(a_is_smaller, F.col("nif_a")).otherwise(F.col("nif_b")).alias("fewer"),
        F.when(a_is_smaller, F.col("nif_b")).otherwise(F.col("nif_a")).alias("more"),
    )
    by = lambda name: crowded.select("contract", F.col("nif").alias(name)).hint("merge")
    common = both.join(by("fewer"), "fewer").join(by("more"), ["more", "contract"]).select("nif_a", "nif_b", F.lit(1).alias("shared"))
    return pairs.unionByName(common).groupBy("nif_a", "nif_b").agg(F.sum("shared").alias("shared"))


def companies_winning_together(raw: DataFrame, min_date: str = DEFAULT_MIN_DATE, min_shared: int = 5, min_ratio: float = 3.0) -> DataFrame:
    """Pairs of companies that share out the lots of the same contracts more often than chance.

    Only contracts that several companies won count, and a company wins a contract once.
    ``shared`` counts the contracts both won; ``expected`` is what it would be if the places in
    these contracts were dealt at random: the companies' contracts multiplied, times all ordered
    pairs of winners over the square of all wins. Reported from ``min_shared`` contracts and
    ``min_ratio`` times ``expected``. Awards without a title or a tax id are left out.
    """
    nif = "nif_del_adjudicatario"
    awards = titled_awards(raw, min_date, [nif]).where(F.col(nif) != "")
    with StageTables(raw.sparkSession) as stages:
        per_file = stages.write(awards.select(*LOT_KEYS, FILE_COL, F.col(nif).alias("nif")).distinct(), "contract-winners")
        wins = stages.write(of_last_file(per_file).select(row_digest(*LOT_KEYS).alias("contract"), "nif"), "wins")
        several = wins.groupBy("contract").count().where("count > 1")
        wins = stages.write(wins.join(several.hint("merge"), "contract", "left_semi"), "shared-contracts")
        return write_stage(frequent_pairs(wins, min_shared, min_ratio, stages), "winning-pairs")
