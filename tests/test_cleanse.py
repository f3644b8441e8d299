"""Edge cases of the cleansing expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from procurelake.operators.aggregate import pick_by


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(None, 9), ("y", 1), ("x", 1)], "x"),
        ([("a", 1), ("b", 2)], "b"),
        ([(None, 1)], None),
    ],
)
def test_pick_by(spark, rows, expected):
    df = spark.createDataFrame([(1, v, w) for v, w in rows], "g int, v string, w long")
    assert df.groupBy("g").agg(pick_by("v", "w").alias("p")).collect()[0]["p"] == expected
