"""procurelake: public-procurement analytics on Spark.

Reads ordered export records (CSV files or their Parquet landing table), audits and
partitions them by volume, cleans locale-formatted amounts, dates, tax ids and names,
rebuilds contracts that span several records into an award fact table, and derives the
summary tables and reports behind company search, rankings, company profiles and
time-series statistics.

Layout:

* ``functions``  - column expressions (cleansing, periods, labels)
* ``operators``  - generic DataFrame operators (ordered fill-down, skew-safe numbering,
  picking, top-k, sampling, facet filters)
* ``sources``    - readers and writers (Parquet tables, ``;``-separated CSV exports)
* ``plans``      - the procurement jobs: ingest, refine, marts, reports, export periods
* ``streaming``  - Structured Streaming versions of refinement and the daily summary
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
