"""Generic DataFrame operators; column names are arguments, nothing here knows the schema."""

from procurelake.operators.aggregate import (
    facet_values,
    filter_facets,
    in_list,
    pick_by,
    sample_n,
    share_of_total,
    top_k_per_group,
)
from procurelake.operators.ordered import (
    DEFAULT_CHUNK_ROWS,
    chunk_of,
    fill_down_groups,
    number_rows_by_file,
    number_runs,
    number_within_keys,
)

__all__ = [
    "DEFAULT_CHUNK_ROWS",
    "chunk_of",
    "facet_values",
    "fill_down_groups",
    "filter_facets",
    "in_list",
    "number_rows_by_file",
    "number_runs",
    "number_within_keys",
    "pick_by",
    "sample_n",
    "share_of_total",
    "top_k_per_group",
]
