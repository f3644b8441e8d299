"""Generic grouping, picking, ranking and sampling operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick_by(value: Column | str, weight: Column | str) -> Column:
    """Aggregate: the non-NULL ``value`` with the largest ``weight``, ties to the smallest value.

    NULL only when every value in the group is NULL. ``weight`` must not be NULL. Built as
    the minimum of a ``(-weight, value)`` struct, so it aggregates partially on the map
    side like any ``min``.
    """
    value, weight = _col(value), _col(weight)
    keyed = F.when(value.isNotNull(), F.struct((-weight).alias("k"), value.alias("v")))
    return F.min(keyed).getField("v")


def in_list(value: Column | str, choices: Column | str) -> Column:
    """Multi-select filter: a NULL list keeps everything, an empty list nothing, and
    otherwise the value must be in the list (a NULL value never is)."""
    value, choices = _col(value), _col(choices)
    return F.when(choices.isNull(), F.lit(True)).otherwise(F.coalesce(F.array_contains(choices, value), F.lit(False)))


def filter_facets(df: DataFrame, **choices: Sequence | None) -> DataFrame:
    """Keep rows whose columns are in the given Python lists (``None``: no filter).

    An empty list keeps no rows and NULL never matches, like SQL ``IN``.
    """
    out = df
    for column, values in choices.items():
        if values is None:
            continue
        values = list(values)
        out = out.where(F.col(column).isin(values) if values else F.lit(False))
    return out


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, numbered 1..k in ``rank_col``.

    Written as ``row_number() <= k`` so Spark plans a partial group limit before the
    shuffle: every map task forwards at most ``k`` rows per group, so a huge group never
    reaches one task whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def sample_n(df: DataFrame, n: int, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """``n`` distinct rows chosen pseudo-randomly but reproducibly (all rows if fewer).

    Rows are ordered by a seeded 64-bit hash of ``key_cols`` and the first ``n`` kept, so
    every row can be chosen, the same seed and input give the same rows, and Spark plans a
    top-``n`` (no global sort).
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key_cols])
    return df.orderBy(h, *[F.col(c).asc_nulls_last() for c in key_cols]).limit(n)


def share_of_total(df: DataFrame, value_col: str, partition_cols: Sequence[str], out_col: str) -> DataFrame:
    """Each row's percentage of ``value_col`` summed over its partition (NULL if that is 0)."""
    w = Window.partitionBy(*partition_cols)
    total = F.sum(value_col).over(w)
    return df.withColumn(out_col, F.try_divide(F.col(value_col) * F.lit(100.0), total.cast("double")))


def facet_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included."""
    return df.select(column).distinct()
