"""Every job with a SQL statement of its result, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from procurelake.plans import check_sql, from_tables

STATEMENTS = check_sql.all_sql()
RUNNABLE = sorted(name for name in STATEMENTS if hasattr(from_tables, name))

# The jobs most of the others build on, also checked on the larger and the odd tables.
CORE = ["all_companies", "dims_per_company"]


def duck_with_awards(spark, folder):
    """The landing tables, and the award table as Spark refines it (tested with worked rows)."""
    con = duck_for(folder)
    con.register("refined_contracts", from_tables.refine_contracts(spark, folder).toArrow())
    return con


@pytest.fixture(scope="module")
def duck_small(spark, small):
    return duck_with_awards(spark, small)


@pytest.mark.parametrize("name", RUNNABLE)
def test_matches_sql_on_smallest_tables(spark, small, duck_small, name):
    got = getattr(from_tables, name)(spark, small)
    assert_same_rows(got, duck_small, STATEMENTS[name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CORE)
def test_core_matches_sql(spark, name, scale):
    folder = data_dir(scale) if scale != "odd" else os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    got = getattr(from_tables, name)(spark, folder)
    assert assert_same_rows(got, duck_with_awards(spark, folder), STATEMENTS[name]) > 0
