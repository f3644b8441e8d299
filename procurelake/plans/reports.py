"""Reports of the published site, as DataFrame functions over the marts.

Page reports come in two forms. The *statistics* reports take Python lists chosen on the
page (``None`` means no filter, ``[]`` no rows). The *search*, *ranking* and *company*
reports answer every logged request of the ``page_requests`` table at once: requests are
reduced to their distinct parameters ("signatures"), each signature is answered once as a
grouped job over the mart, and the answers are joined back to the requests. A popular
company or a common year selection is therefore computed once, however many requests ask
for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions.cleanse import company_link, truncate_label, unicode_trim
from procurelake.functions.periods import calendar_year, period_start
from procurelake.operators.aggregate import filter_facets, in_list, sample_n, share_of_total, top_k_per_group
from procurelake.plans.marts import AMOUNT, AUTHORITY, COUNT, DATE, NAME, NIF, PUB, SUM_TYPE, TYPE, YEAR, exact

SEARCH_RESULTS = 10
RANKING_SIZE = 50
SAMPLE_SIZE = 10
SAMPLE_MIN_COUNT = 5
LABEL_WIDTH = 30

# Output column of the period at each grain.
PERIOD_COLUMNS = {"year": "anio", "quarter": "trimestre", "month": "mes", "day": "dia"}

# Company-profile breakdowns: dimension name -> mart column.
BREAKDOWN_DIMENSIONS = {"adjudicador": AUTHORITY, "tipo_de_contrato": TYPE, "tipo_de_publicacion": PUB}


def requests_for(page_requests: DataFrame, page: str) -> DataFrame:
    """Logged requests of one page: 'search', 'company' or 'ranking'."""
    return page_requests.where(F.col("page") == F.lit(page))


# ---------------------------------------------------------------------------------------
# Search page
# ---------------------------------------------------------------------------------------


def count_contracts(contracts_by_date: DataFrame) -> DataFrame:
    """Total awards in the daily summary; NULL when it is empty."""
    return contracts_by_date.agg(F.sum(COUNT).cast("long").alias(COUNT))


def count_companies(all_companies: DataFrame) -> DataFrame:
    """Rows of the company table: distinct tax ids, the NULL tax id counting as one."""
    return all_companies.agg(F.count(F.lit(1)).cast("int").alias("numero_adjudicatarios"))


def approx_count_companies(refined: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct tax ids, the NULL tax id counting as one.

    One pass of map-side sketches merged in a single small aggregate: no shuffle of the
    tax ids. ``rsd`` is the sketch's relative standard deviation.
    """
    has_null = F.max(F.when(F.col(NIF).isNull(), F.lit(1)).otherwise(F.lit(0)))
    estimate = F.approx_count_distinct(NIF, rsd) + F.coalesce(has_null, F.lit(0))
    return refined.agg(estimate.cast("double").alias("numero_adjudicatarios_estimado"))


def _like_literal(c: Column) -> Column:
    """Escape backslashes so that only '%' and '_' act as wildcards in LIKE."""
    return F.replace(c, F.lit("\\"), F.lit("\\\\"))


def _grams(text: Column, width: int) -> Column:
    """Distinct substrings of ``width`` characters of ``text`` (empty array when shorter)."""
    n = F.length(text) - F.lit(width) + F.lit(1)
    return F.when(
        n >= 1,
        F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: text.substr(i, F.lit(width))),
    ).otherwise(F.array().cast("array<string>"))


def company_search_index(companies: DataFrame, column: str, max_gram: int = 3) -> DataFrame:
    """Inverted index of a text column: ``gram`` -> text in lower case.

    Every substring of 1..``max_gram`` characters is a gram. Terms are matched against the texts
    sharing one gram, so a search never compares every term with every company, and a text
    that many companies share is compared once.
    """
    texts = companies.select(F.lower(column).alias("text")).where("text is not null").distinct()
    grams = [_grams(F.col("text"), w) for w in range(1, max_gram + 1)]
    return texts.select(F.explode(F.array_distinct(F.flatten(F.array(*grams)))).alias("gram"), "text")


def _best_by_least_length(all_companies: DataFrame, k: int) -> DataFrame:
    """For each ``least_length``, companies that include the ``k`` first ones with a name or tax
    id of at least that many characters: the answers to terms made only of wildcards."""
    longest = F.greatest(F.length(F.lower(F.col(NAME))), F.length(F.lower(F.col(NIF))))
    sized = all_companies.select(NIF, COUNT, longest.alias("_length")).where("_length is not null")
    best = top_k_per_group(sized, ["_length"], _search_order(), k, "_place")
    return best.select(F.explode(F.sequence(F.lit(0), F.col("_length"))).alias("least_length"), NIF)


def _search_order() -> list[Column]:
    return [F.col(COUNT).desc(), F.col(NIF).asc_nulls_last()]


def searched_companies(
    all_companies: DataFrame,
    page_requests: DataFrame,
    k: int = SEARCH_RESULTS,
    max_gram: int = 3,
) -> DataFrame:
    """For each logged search, the ``k`` companies with the largest ``numero_contratos``
    whose name contains the term or whose tax id starts with it.

    Matching ignores case (Unicode lower case on both sides) but not accents; in the term
    '%' matches any run and '_' any one character, and everything else, backslash
    included, matches itself. The term is used untrimmed, but a NULL term or one blank
    after trimming matches nothing. Ties go to the smaller tax id, NULL last.
    """
    term = F.col("search_term")
    searches = requests_for(page_requests, "search").select("request_id", "search_term")
    low = F.lower(term)
    parts = F.split(low, "[%_]")
    longest = F.array_max(F.transform(parts, lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))).getField("s")
    terms = (
        searches.where(term.isNotNull() & (unicode_trim(term) != F.lit("")))
        .select("search_term")
        .distinct()
        .select(
            "search_term",
            _like_literal(low).alias("_pattern"),
            F.left(longest, F.lit(max_gram)).alias("gram"),
            parts[0].alias("start"),
            F.length(F.replace(low, F.lit("%"), F.lit(""))).alias("least_length"),
        )
    )

    shown = [NAME, NIF, AMOUNT, COUNT]

    def best_of(found: DataFrame) -> DataFrame:
        """The first companies of each term; no others can be among the term's first of all kinds."""
        return top_k_per_group(found.select("search_term", *shown), ["search_term"], _search_order(), k, "_place").drop("_place")

    # Indexes are many times larger than the table they come from: they are merged, never sent whole.
    pattern, by_gram = F.col("_pattern"), terms.where("gram != ''")
    companies = all_companies.select(*shown)
    named = top_k_per_group(companies.withColumn("text", F.lower(NAME)).where("text is not null"), ["text"], _search_order(), k, "_place")
    names = by_gram.join(company_search_index(all_companies, NAME, max_gram).hint("merge"), "gram")
    names = names.where(F.like(F.col("text"), F.concat(F.lit("%"), pattern, F.lit("%"))))
    by_name = best_of(names.join(named.hint("merge"), "text"))

    # A tax id starts with the term's text before its first wildcard, if there is any.
    nif = F.lower(NIF)
    starts = companies.where(F.length(nif) > 0).select(*shown, F.explode(F.sequence(F.lit(1), F.length(nif))).alias("n"))
    starts = starts.select(*shown, F.left(nif, F.col("n")).alias("start"))
    is_match = F.like(nif, F.concat(pattern, F.lit("%")))
    by_start = best_of(terms.where("start != ''").join(starts.hint("merge"), "start").where(is_match))
    open_start = by_gram.where("start = ''").join(company_search_index(all_companies, NIF, max_gram).hint("merge"), "gram")
    open_start = open_start.where(F.like(F.col("text"), F.concat(pattern, F.lit("%"))))
    by_middle = best_of(open_start.join(companies.withColumn("text", nif).hint("merge"), "text"))

    by_length = terms.where("gram = ''").join(_best_by_least_length(all_companies, k).hint("merge"), "least_length")
    by_length = by_length.select("search_term", "_pattern", F.col(NIF).alias("_nif"))
    by_length = by_length.join(companies.hint("merge"), F.col("_nif").eqNullSafe(F.col(NIF)))
    by_length = best_of(by_length.where(F.like(F.lower(NAME), F.concat(F.lit("%"), pattern, F.lit("%"))) | is_match))

    found = by_name.unionByName(by_start).unionByName(by_middle).unionByName(by_length).distinct()
    best = top_k_per_group(found, ["search_term"], _search_order(), k, "rank")
    return searches.join(best, ["search_term"], "inner").select(
        "request_id",
        F.col("rank").cast("int").alias("rank"),
        NAME,
        NIF,
        company_link(NIF).alias("company_link"),
        AMOUNT,
        COUNT,
    )


def random_companies(
    all_companies: DataFrame,
    seed: int = 42,
    n: int = SAMPLE_SIZE,
    min_count: int = SAMPLE_MIN_COUNT,
) -> DataFrame:
    """``n`` companies with ``numero_contratos > min_count`` chosen by a seeded hash,
    listed by ``numero_contratos`` descending."""
    eligible = all_companies.where(F.col(COUNT) > F.lit(min_count))
    chosen = sample_n(eligible, n, seed, [NIF])
    return chosen.select(NAME, company_link(NIF).alias("company_link"), COUNT).orderBy(
        F.col(COUNT).desc(), F.col("company_link").asc_nulls_last()
    )


# ---------------------------------------------------------------------------------------
# Ranking page
# ---------------------------------------------------------------------------------------


def report_years(contracts_by_date: DataFrame) -> DataFrame:
    """Distinct calendar years of the (shifted) daily summary, for the year filters."""
    return contracts_by_date.select(calendar_year(DATE).alias("anio")).distinct()


def _years_signatures(page_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    rankings = requests_for(page_requests, "ranking").select(
        "request_id", F.struct(F.col("years")).alias("_sig")
    )
    return rankings, rankings.select("_sig").distinct()


def _rank_labels(
    yearly: DataFrame,
    page_requests: DataFrame,
    label_col: str,
    k: int,
) -> DataFrame:
    """Top-``k`` labels by amount for each ranking request's year selection.

    ``yearly`` holds (year, label, exact amount). A selection lists years: each signature
    is expanded to its distinct years and equi-joined with ``yearly``; the NULL selection
    (no filter) takes every row.
    """
    rankings, sigs = _years_signatures(page_requests)
    chosen = sigs.where(F.col("_sig.years").isNotNull()).select(
        "_sig", F.explode(F.array_distinct(F.col("_sig.years"))).alias(YEAR)
    )
    filtered = chosen.join(yearly, [YEAR], "inner").select("_sig", label_col, "_amount")
    # The NULL selection keeps every row: tag them with that signature directly.
    no_filter = F.struct(F.lit(None).cast(sigs.schema["_sig"].dataType["years"].dataType).alias("years"))
    unfiltered = yearly.select(no_filter.alias("_sig"), label_col, "_amount")
    totals = filtered.unionByName(unfiltered).groupBy("_sig", label_col).agg(F.sum("_amount").alias("_amount"))
    best = top_k_per_group(
        totals,
        ["_sig"],
        [F.col("_amount").desc(), F.col(label_col).asc_nulls_last()],
        k,
        "rank",
    )
    return rankings.join(best, ["_sig"], "inner").select(
        "request_id",
        F.col("rank").cast("int").alias("rank"),
        label_col,
        F.col("_amount").cast("double").alias(AMOUNT),
    )


def company_ranking(
    amount_per_company_and_year: DataFrame,
    all_companies: DataFrame,
    page_requests: DataFrame,
    k: int = RANKING_SIZE,
    label_width: int | None = LABEL_WIDTH,
) -> DataFrame:
    """For each ranking request, the ``k`` company labels with the largest amount in the
    chosen years.

    Each mart row takes its tax id's name from the company table (a NULL tax id gets no
    name); rows are grouped by the first ``label_width`` characters of that name
    (``None``: the full name), so companies sharing those characters merge. Ties go to
    the smaller label, NULL last.
    """
    names = all_companies.select(NIF, F.col(NAME).alias("_name"))
    labelled = amount_per_company_and_year.join(names, [NIF], "left")
    yearly = labelled.groupBy(YEAR, truncate_label("_name", label_width).alias(NAME)).agg(
        F.sum(exact(AMOUNT)).alias("_amount")
    )
    return _rank_labels(yearly, page_requests, NAME, k)


def contracting_authority_ranking(
    amount_per_contracting_authority_and_year: DataFrame,
    page_requests: DataFrame,
    k: int = RANKING_SIZE,
    label_width: int | None = LABEL_WIDTH,
) -> DataFrame:
    """For each ranking request, the ``k`` authority labels (first ``label_width``
    characters, untrimmed) with the largest amount in the chosen years."""
    yearly = amount_per_contracting_authority_and_year.groupBy(
        YEAR, truncate_label(AUTHORITY, label_width).alias(AUTHORITY)
    ).agg(F.sum(exact(AMOUNT)).alias("_amount"))
    return _rank_labels(yearly, page_requests, AUTHORITY, k)


# ---------------------------------------------------------------------------------------
# Company page
# ---------------------------------------------------------------------------------------


def _company_rows(dims_per_company: DataFrame, page_requests: DataFrame, with_lists: bool):
    """(requests with signature, mart rows per signature) for company requests.

    The tax id must equal the request's exactly; a NULL tax id matches nothing. With
    ``with_lists`` the ticked publication and contract types filter the mart rows.
    """
    fields = [F.col("nif")] + ([F.col("publication_types"), F.col("contract_types")] if with_lists else [])
    requests = requests_for(page_requests, "company").select("request_id", F.struct(*fields).alias("_sig"))
    sigs = requests.select("_sig").distinct().where(F.col("_sig.nif").isNotNull())
    rows = sigs.join(dims_per_company, F.col("_sig.nif") == F.col(NIF), "inner")
    if with_lists:
        rows = rows.where(
            in_list(F.col(PUB), F.col("_sig.publication_types")) & in_list(F.col(TYPE), F.col("_sig.contract_types"))
        )
    return requests, rows


def _company_distinct(dims_per_company: DataFrame, page_requests: DataFrame, column: str) -> DataFrame:
    requests, rows = _company_rows(dims_per_company, page_requests, with_lists=False)
    values = rows.select("_sig", column).distinct()
    return requests.join(values, ["_sig"], "inner").select("request_id", column)


def company_names(dims_per_company: DataFrame, page_requests: DataFrame) -> DataFrame:
    """For each company request, the distinct names recorded for the tax id."""
    return _company_distinct(dims_per_company, page_requests, NAME)


def company_publication_types(dims_per_company: DataFrame, page_requests: DataFrame) -> DataFrame:
    """For each company request, the distinct publication types recorded for the tax id."""
    return _company_distinct(dims_per_company, page_requests, PUB)


def company_contract_types(dims_per_company: DataFrame, page_requests: DataFrame) -> DataFrame:
    """For each company request, the distinct contract types recorded for the tax id."""
    return _company_distinct(dims_per_company, page_requests, TYPE)


def company_breakdown(
    dims_per_company: DataFrame,
    page_requests: DataFrame,
    dimension: str,
    measure: str,
) -> DataFrame:
    """For each company request, one row per value of ``dimension`` (``name``, NULL a
    group) with ``value``: ``measure='rows'`` counts mart rows (one per combination of
    publication type, authority and contract type, not awards); ``measure='amount'`` sums
    their amount. Shown by value descending."""
    column = BREAKDOWN_DIMENSIONS[dimension]
    requests, rows = _company_rows(dims_per_company, page_requests, with_lists=True)
    if measure == "rows":
        value = F.count(F.lit(1)).cast("long")
    elif measure == "amount":
        value = F.sum(exact(AMOUNT)).cast("double")
    else:
        raise ValueError("measure must be 'rows' or 'amount'")
    per_sig = rows.groupBy("_sig", F.col(column).alias("name")).agg(value.alias("value"))
    return (
        requests.join(per_sig, ["_sig"], "inner")
        .select("request_id", "name", "value")
        .orderBy(F.col("request_id"), F.col("value").desc(), F.col("name").asc_nulls_last())
    )


def company_breakdown_shares(dims_per_company: DataFrame, page_requests: DataFrame) -> DataFrame:
    """Each category's percentage of a company request's mart rows, per breakdown
    dimension ('adjudicador', 'tipo_de_contrato', 'tipo_de_publicacion')."""
    requests, rows = _company_rows(dims_per_company, page_requests, with_lists=True)
    names = [
        F.struct(F.lit(dimension).alias("dimension"), F.col(column).alias("name"))
        for dimension, column in BREAKDOWN_DIMENSIONS.items()
    ]
    named = rows.select("_sig", F.inline(F.array(*names)))
    per_sig = named.groupBy("_sig", "dimension", "name").agg(F.count(F.lit(1)).cast("long").alias("contracts"))
    shares = share_of_total(per_sig, "contracts", ["_sig", "dimension"], "share")
    return requests.join(shares, ["_sig"], "inner").select("request_id", "dimension", "name", "contracts", "share")


# ---------------------------------------------------------------------------------------
# Statistics page
# ---------------------------------------------------------------------------------------


def contract_types(contracts_by_date: DataFrame) -> DataFrame:
    """Distinct contract types of the daily summary, NULL included."""
    return contracts_by_date.select(TYPE).distinct()


def publication_types(contracts_by_date: DataFrame) -> DataFrame:
    """Distinct publication types of the daily summary, NULL included."""
    return contracts_by_date.select(PUB).distinct()


def select_statistics(
    contracts_by_date: DataFrame,
    years: Sequence[int] | None = None,
    contract_types: Sequence[str] | None = None,
    publication_types: Sequence[str] | None = None,
) -> DataFrame:
    """Daily-summary rows within the chosen (shifted) years and types."""
    out = contracts_by_date
    if years is not None:
        out = out.withColumn("_year", calendar_year(DATE))
        out = filter_facets(out, _year=[int(y) for y in years]).drop("_year")
    return filter_facets(out, **{TYPE: contract_types, PUB: publication_types})


def time_series(
    contracts_by_date: DataFrame,
    grain: str,
    dimension: str | None = None,
    measure: str | None = None,
    years: Sequence[int] | None = None,
    contract_types: Sequence[str] | None = None,
    publication_types: Sequence[str] | None = None,
) -> DataFrame:
    """Award amounts and counts per period, optionally broken down by a type.

    ``grain`` is 'year', 'quarter', 'month' or 'day'; the period column (``anio``,
    ``trimestre``, ``mes``, ``dia``) holds the period's first day. Without ``dimension``
    both ``importe_total`` and ``numero_contratos`` are returned; with ``dimension``
    ('tipo_de_contrato' or 'tipo_de_publicacion', NULL a group) ``measure`` selects
    ``count_contracts`` ('contracts') or ``total_importe`` ('amount'). Periods without
    rows are absent; rows are sorted by period, then dimension.
    """
    period = PERIOD_COLUMNS[grain]
    rows = select_statistics(contracts_by_date, years, contract_types, publication_types)
    keys = [period_start(DATE, grain).alias(period)]
    if dimension is None:
        aggs = [
            F.sum(exact(AMOUNT)).cast("double").alias(AMOUNT),
            F.sum(COUNT).cast("long").alias(COUNT),
        ]
        order = [F.col(period)]
    else:
        if dimension not in (TYPE, PUB):
            raise ValueError(f"dimension must be {TYPE!r} or {PUB!r}")
        keys.append(F.col(dimension))
        if measure == "contracts":
            aggs = [F.sum(COUNT).cast("long").alias("count_contracts")]
        elif measure == "amount":
            aggs = [F.sum(exact(AMOUNT)).cast("double").alias("total_importe")]
        else:
            raise ValueError("measure must be 'contracts' or 'amount'")
        order = [F.col(period), F.col(dimension).asc_nulls_last()]
    return rows.groupBy(*keys).agg(*aggs).orderBy(*order)


__all__ = [
    "SUM_TYPE",
    "approx_count_companies",
    "company_breakdown",
    "company_breakdown_shares",
    "company_contract_types",
    "company_names",
    "company_publication_types",
    "company_ranking",
    "company_search_index",
    "contract_types",
    "contracting_authority_ranking",
    "count_companies",
    "count_contracts",
    "publication_types",
    "random_companies",
    "report_years",
    "searched_companies",
    "time_series",
]
