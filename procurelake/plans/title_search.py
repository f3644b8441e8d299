"""Contracts found by the words of their titles, ranked by relevance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions.cleanse import text_words
from procurelake.operators.aggregate import top_k_per_group
from procurelake.plans.refine import DEFAULT_MIN_DATE, LOT_KEYS, fill_records, kept
from procurelake.plans.reports import SEARCH_RESULTS, requests_for
from procurelake.session import StageTables, write_stage

# Okapi BM25: how much a word's repetitions add, and how much long titles lose.
REPETITION, LENGTH_LOSS = 1.2, 0.75
# Relevances this close could be equal once rounded to six decimals.
_MARGIN = 1e-5


def word_weight(count: Column, holding: Column, times: Column, words: Column, mean: Column) -> Column:
    """What a word adds to the relevance of a title that has it ``times`` among its ``words``;
    ``holding`` of ``count`` contracts have the word and titles have ``mean`` words."""
    rarity = F.log(1 + (count - holding + 0.5) / (holding + 0.5))
    length = REPETITION * (1 - LENGTH_LOSS) + REPETITION * LENGTH_LOSS * words / mean
    return rarity * (1 + REPETITION) * times / (times + length)


def search_titles(titles: DataFrame, searches: DataFrame, k: int, stages: StageTables) -> DataFrame:
    """The ``k`` most relevant titles of each search, ties by title, with their ``relevance``.

    ``titles`` has unique ``id``, ``title``, ``words`` (array) and the number of ``contracts`` with
    the title; ``searches`` has a unique ``search``, the array of its distinct words.

    A word's index entries hold what it adds to each title. The k-th largest of any word of a
    search is a bound that the k-th best title reaches. Words that cannot reach it together are
    not looked up for further titles, only added to those found: a search for a rare word and
    'de' never visits all titles with 'de'.
    """
    asked = searches.select("search", F.explode("search").alias("word"))
    all_of = titles.agg(F.sum("contracts").alias("n"), F.sum(F.col("contracts") * F.size("words")).alias("w"))
    all_of = all_of.select("n", (F.col("w") / F.col("n")).alias("mean")).first()
    held = titles.select("id", "contracts", F.size("words").alias("words"), F.explode("words").alias("word"))
    held = held.join(asked.select("word").distinct(), "word").groupBy("word", "id", "contracts", "words").agg(F.count("*").alias("times"))
    held = stages.write(held, "title-words")
    holding = held.groupBy("word").agg(F.sum("contracts").alias("holding"))
    weight = word_weight(F.lit(all_of["n"]), F.col("holding"), F.col("times"), F.col("words"), F.lit(all_of["mean"]))
    index = stages.write(held.join(holding, "word").select("word", "id", weight.alias("weight")), "title-index")

    best = top_k_per_group(index, ["word"], [F.desc("weight")], k, "place").groupBy("word").agg(
        F.max("weight").alias("most"), F.max(F.when(F.col("place") == k, F.col("weight"))).alias("reached")
    )
    from_least = Window.partitionBy("search").orderBy("most", "word").rowsBetween(Window.unboundedPreceding, 0)
    words = asked.join(best, "word").withColumns(
        {"together": F.sum("most").over(from_least), "reached": F.coalesce(F.max("reached").over(Window.partitionBy("search")), F.lit(0.0))}
    )
    words = words.withColumn("is_minor", F.col("together") + _MARGIN < F.col("reached"))
    words = stages.write(words.select("search", "word", "is_minor", "most", "reached"), "search-words")
    found = words.where("not is_minor").join(index, "word").groupBy("search", "id").agg(
        F.sum("weight").alias("sure"), F.first("reached").alias("reached")
    )
    rest = words.where("is_minor").groupBy("search").agg(F.sum("most").alias("rest"))
    found = found.join(rest, "search", "left").where(F.col("sure") + F.coalesce("rest", F.lit(0.0)) + _MARGIN >= F.col("reached"))
    found = stages.write(found.select("search", "id", "sure"), "found-titles")
    minor = found.join(words.where("is_minor").select("search", "word"), "search").join(index, ["word", "id"])
    scores = found.unionByName(minor.select("search", "id", F.col("weight").alias("sure")))
    relevance = F.round(F.sum("sure"), 6).alias("relevance")
    ranked = scores.groupBy("search", "id").agg(relevance).join(titles.select("id", "title"), "id")
    return top_k_per_group(ranked, ["search"], [F.desc("relevance"), F.asc("title")], k, "place").drop("place")


def contract_title_search(raw: DataFrame, page_requests: DataFrame, min_date: str = DEFAULT_MIN_DATE, k: int = SEARCH_RESULTS) -> DataFrame:
    """For each logged search, the ``k`` contracts whose titles fit the term best.

    A contract is the case file, reference and title of kept awards. Words are runs of letters and digits, ignoring case and
    accents; their order and repeats in the term do not matter. ``relevance`` is the BM25 score
    of the term's words in the title, to six decimals. Ties go by title, case file and reference,
    NULL last. Searches that share no word with any title have no rows.
    """
    case, reference, title = LOT_KEYS
    awards = fill_records(raw, columns=[*LOT_KEYS, "fecha_del_contrato", "importe_total"]).where(kept(min_date))
    requests = requests_for(page_requests, "search").select(
        "request_id", F.array_sort(F.array_distinct(text_words("search_term"))).alias("search")
    )
    with StageTables(raw.sparkSession) as stages:
        contracts = stages.write(awards.where(F.col(title).isNotNull()).select(LOT_KEYS).distinct(), "contracts")
        titles = contracts.groupBy(F.col(title).alias("title")).agg(F.count("*").alias("contracts"))
        # Stored, so that a title's number is the same wherever it is read.
        titles = stages.write(titles.select(F.monotonically_increasing_id().alias("id"), "*", text_words("title").alias("words")), "titles")
        best = search_titles(titles, requests.select("search").distinct(), k, stages)
        order = [F.asc(title), F.col(case).asc_nulls_last(), F.col(reference).asc_nulls_last()]
        # Of a title on very many contracts only the first can be shown.
        first = top_k_per_group(contracts, [title], order[1:], k, "place").drop("place")
        expanded = best.join(first, F.col("title") == F.col(title)).select("search", *LOT_KEYS, "relevance")
        ranked = top_k_per_group(expanded, ["search"], [F.desc("relevance"), *order], k)
        result = requests.join(ranked, "search").select("request_id", "rank", *LOT_KEYS, "relevance")
        return write_stage(result, "title-search")
