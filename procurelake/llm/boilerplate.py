"""Boilerplate lines of web sites, by how many of a site's pages hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.linking import lookup
from procurelake.session import StageTables, write_stage

# A line is boilerplate when more than this share of its site's pages hold it, and more than one page.
MAX_RATIO, LEAST_PAGES = 0.3, 2

# What is never closed reaches to the end of the page, as in browsers; so no text is searched twice.
_UNSEEN = r"(?is)<(script|style|template)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_BREAKS = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main"
    r"|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*(?:>|\z)"
)


def host_of(url: Column) -> Column:
    """The lower-cased host name of a URL; empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def text_of_html(html: Column) -> Column:
    """The text of a page with one line per block of its layout."""
    broken = F.regexp_replace(F.regexp_replace(html, _UNSEEN, " "), _BREAKS, "\n")
    plain = F.regexp_replace(broken, r"<[^<>]*>", "")
    for entity, character in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        plain = F.replace(plain, F.lit(entity), F.lit(character))
    return plain


def text_lines(text: Column) -> Column:
    """The lines of a text that hold more than spaces, trimmed; none for a null text."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), r"\R"), lambda line: F.btrim(line, F.lit(" \t ")))
    return F.filter(lines, lambda line: line != "")


def drop_boilerplate(
    pages: DataFrame, max_ratio: float = MAX_RATIO, least_pages: int = LEAST_PAGES,
    id_col: str = "page_id", url_col: str = "url", text_col: str = "text",
) -> DataFrame:
    """Remove the lines that more than ``max_ratio`` of a site's pages hold.

    Returns per row of ``pages``: ``page_id``, ``host``, ``n_lines``, ``n_dropped`` and ``text``
    with the remaining lines in order. A line repeated inside a page counts once for its
    frequency, and all its repeats are dropped. Pages without a host or an id keep every
    line and count for no site. Null and empty texts have no lines. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), text_lines(F.col(text_col)).alias("lines")
    )
    with StageTables(pages.sparkSession) as stages:
        rows = stages.write(rows, "page-lines")
        known = rows.where("host != '' and page_id is not null")
        sites = known.groupBy("host").agg(F.count_distinct("page_id").alias("pages"))
        keys = F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64("host", line))))
        held = stages.write(known.select("page_id", "host", keys.alias("line")).distinct(), "lines-held")
        frequent = held.groupBy("host", "line").agg(F.count("*").alias("held_by")).where(F.col("held_by") >= least_pages)
        boilerplate = lookup(frequent, sites, "host", "pages").where(F.col("held_by") > max_ratio * F.col("pages"))
        boilerplate = stages.write(boilerplate.select("line", "held_by"), "boilerplate")
        dropped = lookup(held.drop("host"), boilerplate, "line", "held_by").where("held_by is not null")
        dropped = dropped.groupBy("page_id").agg(F.collect_set("line").alias("dropped"))
        marked = rows.join(dropped, "page_id", "left")
        others = F.filter("lines", lambda line: ~F.array_contains("dropped", F.xxhash64("host", line)))
        kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(others)
        result = marked.withColumn("kept", kept).select(
            "page_id",
            "host",
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size("kept")).alias("n_dropped"),
            F.array_join("kept", "\n").alias("text"),
        )
        return write_stage(result, "pages-without-boilerplate")


def page_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``pages`` table under ``root`` without the boilerplate of its sites."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return drop_boilerplate(pages.select("page_id", "url", text_of_html(F.col("html")).alias("text")))
