"""Which tax ids are one company: ids that share a name and differ by a single typing slip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions.cleanse import letters_and_digits
from procurelake.operators.graph import connected_components
from procurelake.plans.refine import DEFAULT_MIN_DATE, fill_records, kept
from procurelake.session import StageTables, write_stage

NIF = "nif_del_adjudicatario"


def shortened(c: Column) -> Column:
    """A text and every text made by dropping one of its characters.

    Texts that differ by one slip always have one of these in common.
    """
    places = F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>"))
    dropped = F.transform(places, lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.array_distinct(F.concat(F.array(c), dropped))


def one_slip(a: Column, b: Column) -> Column:
    """Whether two texts differ by one character added, missing or replaced, or by two
    neighbouring characters swapped."""

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))

    # A swap counts as two edits; only such pairs are searched for it.
    places = F.sequence(F.lit(1), F.length(a) - 1)
    edits = F.levenshtein(a, b, 2)
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & F.exists(places, lambda i: swapped(i) == b))


def mistyped_pairs(names: DataFrame) -> DataFrame:
    """Pairs ``src`` < ``dst`` of tax ids (``nif``) with an equal ``name`` that differ by one slip.

    Ids are only compared where they share a name and a :func:`shortened` form. A form has a few
    hundred possible ids whatever the data, so a name that very many companies share makes many
    small comparisons and no large one.
    """
    shared = names.groupBy("name").agg(F.min("nif").alias("low"), F.max("nif").alias("high")).where("low < high")
    forms = names.join(shared.select("name").hint("merge"), "name").select("name", "nif", F.explode(shortened(F.col("nif"))).alias("form"))
    left, right = forms.withColumnRenamed("nif", "src"), forms.withColumnRenamed("nif", "dst")
    pairs = left.join(right.hint("merge"), ["name", "form"]).where("src < dst").select("src", "dst").distinct()
    return pairs.where(one_slip(F.col("src"), F.col("dst")))


def company_identity_groups(raw: DataFrame, min_date: str = DEFAULT_MIN_DATE) -> DataFrame:
    """Each tax id with the id its company is most often awarded under.

    Ids are linked if they share an awardee name (its letters and digits, ignoring case and
    accents) and differ by one slip: a character added, missing or replaced, or two neighbours
    swapped. A company is all ids reachable over links. ``company_nif`` is its id with the most
    awards (the smallest on ties) and ``group_size`` its number of ids; ``awards`` and
    ``importe_total`` are those of the row's own id. Awards without a tax id are left out.
    """
    awards = fill_records(raw, corrected=True, columns=["fecha_del_contrato", NIF, "adjudicatario", "importe_total"])
    awards = awards.where(kept(min_date) & (F.col(NIF) != ""))
    with StageTables(raw.sparkSession) as stages:
        # Per id and spelling first: everything after reads this small table.
        spellings = awards.groupBy(F.col(NIF).alias("nif"), "adjudicatario").agg(
            F.count("*").alias("awards"), F.sum("importe_total").alias("total")
        )
        spellings = stages.write(spellings, "awardee-spellings")
        totals = spellings.groupBy("nif").agg(F.sum("awards").alias("awards"), F.sum("total").cast("double").alias("total"))
        names = spellings.select("nif", letters_and_digits("adjudicatario").alias("name")).where("name != ''").distinct()
        groups = connected_components(mistyped_pairs(names), stages)
        members = totals.join(groups.withColumnRenamed("id", "nif").hint("merge"), "nif", "left")
        members = stages.write(members.withColumn("component", F.coalesce("component", "nif")), "companies")
        companies = members.groupBy("component").agg(
            F.min(F.struct((-F.col("awards")).alias("rank"), "nif"))["nif"].alias("company_nif"), F.count("*").alias("group_size")
        )
        found = members.join(companies.hint("merge"), "component").select(
            F.col("nif").alias(NIF), "company_nif", "group_size", "awards", F.col("total").alias("importe_total")
        )
        return write_stage(found, "company-identity-groups")
