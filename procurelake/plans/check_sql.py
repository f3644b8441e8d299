"""DuckDB SQL stating what each job returns, written independently of the Spark plans.

The statements read the landing tables as views named ``export_rows``, ``export_files``
and ``page_requests``, and the award table as ``refined_contracts``. They use the same
default parameters as :mod:`procurelake.plans.from_tables`: the current time as cut-off,
the export cap of 50,000 and no report filters. The test suite runs both sides
and compares them. Jobs whose output is chosen at random or only estimated have no
statement here.
"""

from __future__ import annotations

MIN_DATE = "2021-01-01"
EXPORT_CAP = 50000


def distinct_records(where: str = "") -> str:
    """One row per (filename, row_number) of export_rows, optionally filtered."""
    return f"""SELECT * FROM export_rows {where}
    QUALIFY row_number() OVER (PARTITION BY filename, row_number) = 1"""


# The award table, registered as a view beside the landing tables.
REFINED = "SELECT * FROM refined_contracts"

_SUM = "CAST(sum(CAST(importe_total AS DECIMAL(24, 2))) AS DOUBLE)"
_BEFORE_NOW = "CAST(fecha_del_contrato AS TIMESTAMP) < CAST(now() AS TIMESTAMP)"

ALL_COMPANIES = f"""WITH pairs AS (
    SELECT nif_del_adjudicatario, adjudicatario, count(*) AS n,
        sum(CAST(importe_total AS DECIMAL(24, 2))) AS amount
    FROM ({REFINED}) GROUP BY ALL
)
SELECT nif_del_adjudicatario,
    first(adjudicatario ORDER BY n DESC, adjudicatario ASC) FILTER (WHERE adjudicatario IS NOT NULL) AS adjudicatario,
    CAST(sum(amount) AS DOUBLE) AS importe_total,
    count(*) AS numero_contratos
FROM pairs GROUP BY nif_del_adjudicatario"""

ALL_COMPANIES_BY_AWARDS = f"""WITH pairs AS (
    SELECT nif_del_adjudicatario, adjudicatario, count(*) AS n,
        sum(CAST(importe_total AS DECIMAL(24, 2))) AS amount
    FROM ({REFINED}) GROUP BY ALL
)
SELECT nif_del_adjudicatario,
    first(adjudicatario ORDER BY n DESC, adjudicatario ASC) FILTER (WHERE adjudicatario IS NOT NULL) AS adjudicatario,
    CAST(sum(amount) AS DOUBLE) AS importe_total,
    CAST(sum(n) AS BIGINT) AS numero_contratos
FROM pairs GROUP BY nif_del_adjudicatario"""

AMOUNT_PER_COMPANY_AND_YEAR = f"""SELECT CAST(year(fecha_del_contrato) AS BIGINT) AS anio_del_contrato,
    nif_del_adjudicatario, {_SUM} AS importe_total, count(*) AS numero_contratos
FROM ({REFINED}) GROUP BY ALL"""

AMOUNT_PER_CONTRACTING_AUTHORITY_AND_YEAR = f"""SELECT CAST(year(fecha_del_contrato) AS BIGINT) AS anio_del_contrato,
    adjudicador, {_SUM} AS importe_total, count(*) AS numero_contratos
FROM ({REFINED}) GROUP BY ALL"""

CONTRACTS_BY_DATE = f"""SELECT CAST(fecha_del_contrato + INTERVAL 1 DAY AS DATE) AS fecha_del_contrato,
    tipo_de_publicacion, tipo_de_contrato, count(*) AS numero_contratos, {_SUM} AS importe_total
FROM ({REFINED}) WHERE {_BEFORE_NOW} GROUP BY ALL"""

CONTRACTS_BY_DATE_UNSHIFTED = f"""SELECT fecha_del_contrato,
    tipo_de_publicacion, tipo_de_contrato, count(*) AS numero_contratos, {_SUM} AS importe_total
FROM ({REFINED}) WHERE {_BEFORE_NOW} GROUP BY ALL"""

DIMS_PER_COMPANY = f"""SELECT nif_del_adjudicatario, tipo_de_publicacion, adjudicador, tipo_de_contrato,
    first(adjudicatario ORDER BY importe_total DESC, adjudicatario ASC)
        FILTER (WHERE adjudicatario IS NOT NULL) AS adjudicatario,
    {_SUM} AS importe_total, count(*) AS numero_contratos
FROM ({REFINED}) GROUP BY nif_del_adjudicatario, tipo_de_publicacion, adjudicador, tipo_de_contrato"""

DIMS_PER_YEAR = f"""SELECT CAST(year(fecha_del_contrato) AS BIGINT) AS anio_del_contrato,
    tipo_de_publicacion, tipo_de_contrato, {_SUM} AS importe_total, count(*) AS numero_contratos
FROM ({REFINED}) GROUP BY ALL"""

AUTHORITY_AWARD_CONCENTRATION = f"""WITH pairs AS (
    SELECT CAST(year(fecha_del_contrato) AS BIGINT) AS anio_del_contrato, adjudicador,
        nif_del_adjudicatario, sum(CAST(importe_total AS DECIMAL(24, 2))) AS amount
    FROM ({REFINED}) GROUP BY ALL
)
SELECT anio_del_contrato, adjudicador,
    CAST(sum(amount) AS DOUBLE) AS importe_total,
    count(*) AS numero_adjudicatarios,
    first(nif_del_adjudicatario ORDER BY amount DESC, nif_del_adjudicatario ASC)
        FILTER (WHERE nif_del_adjudicatario IS NOT NULL) AS nif_principal,
    CAST(max(amount) FILTER (WHERE nif_del_adjudicatario IS NOT NULL) AS DOUBLE) AS importe_principal,
    CAST(100 * max(amount) FILTER (WHERE nif_del_adjudicatario IS NOT NULL) / nullif(sum(amount), 0) AS DOUBLE)
        AS cuota_principal
FROM pairs GROUP BY anio_del_contrato, adjudicador"""

MARTS = {
    "all_companies": ALL_COMPANIES,
    "amount_per_company_and_year": AMOUNT_PER_COMPANY_AND_YEAR,
    "amount_per_contracting_authority_and_year": AMOUNT_PER_CONTRACTING_AUTHORITY_AND_YEAR,
    "contracts_by_date": CONTRACTS_BY_DATE,
    "dims_per_company": DIMS_PER_COMPANY,
    "dims_per_year": DIMS_PER_YEAR,
}

PUBLISH_MARTS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS mart, count(*) AS mart_rows,
    CAST(sum(CAST(importe_total AS DECIMAL(24, 2))) AS DOUBLE) AS importe_total,
    CAST(sum(numero_contratos) AS BIGINT) AS numero_contratos
FROM ({sql})"""
    for name, sql in MARTS.items()
)

_RAW_COLUMNS = """filename, row_number, tipo_de_publicacion, estado, entidad_adjudicadora, no_expediente,
    referencia, titulo_del_contrato, tipo_de_contrato, procedimiento_de_adjudicacion,
    presupuesto_de_licitacion, no_de_ofertas, resultado, nif_del_adjudicatario, adjudicatario,
    fecha_del_contrato, importe_de_adjudicacion, importe_de_las_modificaciones,
    importe_de_las_prorrogas, importe_de_la_liquidacion"""

INGEST_EXPORTS = f"SELECT {_RAW_COLUMNS} FROM ({distinct_records()})"

LOAD_SUMMARY = """SELECT count(*) AS raw_rows, count(*) = 0 AS is_empty
FROM (SELECT DISTINCT filename, row_number FROM export_rows)"""

AUDIT_EXPORTS = f"""SELECT f.filename, f.period_kind, coalesce(c.n, 0) AS data_rows,
    CASE WHEN coalesce(c.n, 0) = 0 THEN 'empty'
         WHEN coalesce(c.n, 0) + 1 > {EXPORT_CAP} THEN 'over_cap'
         ELSE 'ok' END AS status
FROM export_files f
LEFT JOIN (SELECT filename, count(DISTINCT row_number) AS n FROM export_rows GROUP BY filename) c
    ON c.filename = f.filename
WHERE f.downloaded_at IS NOT NULL"""

EXPORT_COVERAGE_GAPS = """WITH files AS (
    SELECT regexp_extract(filename, '^(.*/)', 1) AS portal, * FROM export_files
),
span AS (SELECT portal, min(period_start) AS lo, max(period_end) AS hi FROM files GROUP BY portal),
days AS (
    SELECT portal, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span
),
covered AS (
    SELECT DISTINCT portal,
        CAST(unnest(generate_series(period_start, period_end, INTERVAL 1 DAY)) AS DATE) AS day
    FROM files WHERE downloaded_at IS NOT NULL
)
SELECT d.portal, d.day FROM days d ANTI JOIN covered c ON c.portal = d.portal AND c.day = d.day"""

COUNT_CONTRACTS = f"SELECT CAST(sum(numero_contratos) AS BIGINT) AS numero_contratos FROM ({CONTRACTS_BY_DATE})"

COUNT_COMPANIES = f"SELECT CAST(count(*) AS INTEGER) AS numero_adjudicatarios FROM ({ALL_COMPANIES})"

SEARCHED_COMPANIES = f"""WITH companies AS ({ALL_COMPANIES}),
searches AS (
    SELECT request_id, search_term FROM page_requests
    WHERE page = 'search' AND search_term IS NOT NULL AND trim(search_term) <> ''
),
matches AS (
    SELECT s.request_id, c.*,
        row_number() OVER (PARTITION BY s.request_id
            ORDER BY c.numero_contratos DESC, c.nif_del_adjudicatario ASC NULLS LAST) AS rank
    FROM searches s JOIN companies c
        ON lower(c.adjudicatario) LIKE '%' || lower(s.search_term) || '%'
        OR lower(c.nif_del_adjudicatario) LIKE lower(s.search_term) || '%'
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, adjudicatario, nif_del_adjudicatario,
    '/empresa/' || nif_del_adjudicatario AS company_link, importe_total, numero_contratos
FROM matches WHERE rank <= 10"""

REPORT_YEARS = f"SELECT DISTINCT CAST(year(fecha_del_contrato) AS BIGINT) AS anio FROM ({CONTRACTS_BY_DATE})"


def _ranking(yearly: str, label: str) -> str:
    return f"""WITH yearly AS ({yearly}),
requests AS (SELECT request_id, years FROM page_requests WHERE page = 'ranking'),
totals AS (
    SELECT r.request_id, y.label, sum(CAST(y.importe_total AS DECIMAL(24, 2))) AS amount
    FROM requests r JOIN yearly y
        ON r.years IS NULL OR list_contains(r.years, y.anio_del_contrato)
    GROUP BY r.request_id, y.label
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY amount DESC, label ASC NULLS LAST) AS rank
    FROM totals
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, label AS {label}, CAST(amount AS DOUBLE) AS importe_total
FROM ranked WHERE rank <= 50"""


def _company_yearly(width: int | None) -> str:
    label = "c.adjudicatario" if width is None else f"left(c.adjudicatario, {width})"
    return f"""SELECT m.anio_del_contrato, {label} AS label, m.importe_total
    FROM ({AMOUNT_PER_COMPANY_AND_YEAR}) m
    LEFT JOIN ({ALL_COMPANIES}) c ON c.nif_del_adjudicatario = m.nif_del_adjudicatario"""


COMPANY_RANKING = _ranking(_company_yearly(30), "adjudicatario")
COMPANY_RANKING_FULL_NAMES = _ranking(_company_yearly(None), "adjudicatario")
CONTRACTING_AUTHORITY_RANKING = _ranking(
    f"""SELECT anio_del_contrato, left(adjudicador, 30) AS label, importe_total
    FROM ({AMOUNT_PER_CONTRACTING_AUTHORITY_AND_YEAR})""",
    "adjudicador",
)

_COMPANY_REQUESTS = f"""requests AS (
    SELECT request_id, nif, publication_types, contract_types FROM page_requests WHERE page = 'company'
),
dims AS ({DIMS_PER_COMPANY})"""


def _company_distinct(column: str) -> str:
    return f"""WITH {_COMPANY_REQUESTS}
SELECT DISTINCT r.request_id, d.{column}
FROM requests r JOIN dims d ON d.nif_del_adjudicatario = r.nif"""


_TICKED = """(r.publication_types IS NULL OR coalesce(list_contains(r.publication_types, d.tipo_de_publicacion), false))
    AND (r.contract_types IS NULL OR coalesce(list_contains(r.contract_types, d.tipo_de_contrato), false))"""


def _company_breakdown(column: str, value: str) -> str:
    return f"""WITH {_COMPANY_REQUESTS}
SELECT r.request_id, d.{column} AS name, {value} AS value
FROM requests r JOIN dims d ON d.nif_del_adjudicatario = r.nif
WHERE {_TICKED}
GROUP BY r.request_id, d.{column}"""


_ROWS = "CAST(count(*) AS BIGINT)"

COMPANY_BREAKDOWN_SHARES = f"""WITH {_COMPANY_REQUESTS},
ticked AS (
    SELECT r.request_id, d.* FROM requests r JOIN dims d ON d.nif_del_adjudicatario = r.nif WHERE {_TICKED}
),
parts AS (
    SELECT request_id, 'adjudicador' AS dimension, adjudicador AS name, count(*) AS contracts
        FROM ticked GROUP BY ALL
    UNION ALL
    SELECT request_id, 'tipo_de_contrato', tipo_de_contrato, count(*) FROM ticked GROUP BY ALL
    UNION ALL
    SELECT request_id, 'tipo_de_publicacion', tipo_de_publicacion, count(*) FROM ticked GROUP BY ALL
)
SELECT request_id, dimension, name, CAST(contracts AS BIGINT) AS contracts,
    100.0 * contracts / sum(contracts) OVER (PARTITION BY request_id, dimension) AS share
FROM parts"""

_PERIODS = {
    "year": ("anio", "CAST(date_trunc('year', fecha_del_contrato) AS DATE)"),
    "quarter": ("trimestre", "CAST(date_trunc('quarter', fecha_del_contrato) AS DATE)"),
    "month": ("mes", "CAST(date_trunc('month', fecha_del_contrato) AS DATE)"),
    "day": ("dia", "fecha_del_contrato"),
}


def time_series(grain: str, dimension: str | None = None, measure: str | None = None) -> str:
    """A statistics report over the daily summary with no filters."""
    name, period = _PERIODS[grain]
    if dimension is None:
        return f"""SELECT {period} AS {name}, {_SUM} AS importe_total,
    CAST(sum(numero_contratos) AS BIGINT) AS numero_contratos
FROM ({CONTRACTS_BY_DATE}) GROUP BY 1"""
    value = (
        "CAST(sum(numero_contratos) AS BIGINT) AS count_contracts"
        if measure == "contracts"
        else f"{_SUM} AS total_importe"
    )
    return f"""SELECT {period} AS {name}, {dimension}, {value}
FROM ({CONTRACTS_BY_DATE}) GROUP BY 1, 2"""


ASSIGN_EXPORT_PERIODS = f"""WITH a AS (
    SELECT contract_id, fecha_del_contrato AS d, CAST(date_trunc('month', fecha_del_contrato) AS DATE) AS m
    FROM ({REFINED})
)
SELECT contract_id, m AS month,
    CAST(floor((day(d) - 1 + isodow(m) - 1) / 7) AS INTEGER) AS week_part,
    greatest(m, CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE)) AS week_start,
    least(CAST(d - CAST(isodow(d) - 1 AS INTEGER) + 6 AS DATE), last_day(d)) AS week_end,
    d AS day
FROM a"""

_SERIES = {
    "amounts_by_year": ("year", None, None),
    "amounts_by_quarter": ("quarter", None, None),
    "amounts_by_month": ("month", None, None),
    "amounts_by_day": ("day", None, None),
}
_GRAIN_NAMES = {"annual": "year", "quarterly": "quarter", "monthly": "month", "daily": "day"}
for _dim_name, _dim in (("contract_type", "tipo_de_contrato"), ("pub_type", "tipo_de_publicacion")):
    for _measure in ("contracts", "amount"):
        for _suffix, _grain in _GRAIN_NAMES.items():
            _SERIES[f"{_dim_name}_{_measure}_{_suffix}"] = (_grain, _dim, _measure)


def landing_sql() -> dict[str, str]:
    """The statements that need nothing but the landing tables."""
    return {name: sql for name, sql in all_sql().items() if "refined_contracts" not in sql}


def all_sql() -> dict[str, str]:
    """Check SQL by query name."""
    out = {
        "ingest_exports": INGEST_EXPORTS,
        "number_export_rows": INGEST_EXPORTS,
        "load_summary": LOAD_SUMMARY,
        "audit_exports": AUDIT_EXPORTS,
        "export_coverage_gaps": EXPORT_COVERAGE_GAPS,
        "stream_contracts_by_date": CONTRACTS_BY_DATE,
        "publish_marts": PUBLISH_MARTS,
        **MARTS,
        "all_companies_by_awards": ALL_COMPANIES_BY_AWARDS,
        "authority_award_concentration": AUTHORITY_AWARD_CONCENTRATION,
        "contracts_by_date_unshifted": CONTRACTS_BY_DATE_UNSHIFTED,
        "count_contracts": COUNT_CONTRACTS,
        "count_companies": COUNT_COMPANIES,
        "searched_companies": SEARCHED_COMPANIES,
        "report_years": REPORT_YEARS,
        "company_ranking": COMPANY_RANKING,
        "company_ranking_full_names": COMPANY_RANKING_FULL_NAMES,
        "contracting_authority_ranking": CONTRACTING_AUTHORITY_RANKING,
        "company_names": _company_distinct("adjudicatario"),
        "company_publication_types": _company_distinct("tipo_de_publicacion"),
        "company_contract_types": _company_distinct("tipo_de_contrato"),
        "contracts_by_contracting_authority": _company_breakdown("adjudicador", _ROWS),
        "contracts_by_type": _company_breakdown("tipo_de_contrato", _ROWS),
        "contracts_by_publication_type": _company_breakdown("tipo_de_publicacion", _ROWS),
        "amount_by_type": _company_breakdown("tipo_de_contrato", _SUM),
        "amount_by_publication_type": _company_breakdown("tipo_de_publicacion", _SUM),
        "amount_by_contracting_authority": _company_breakdown("adjudicador", _SUM),
        "company_breakdown_shares": COMPANY_BREAKDOWN_SHARES,
        "contract_types": f"SELECT DISTINCT tipo_de_contrato FROM ({CONTRACTS_BY_DATE})",
        "publication_types": f"SELECT DISTINCT tipo_de_publicacion FROM ({CONTRACTS_BY_DATE})",
        "assign_export_periods": ASSIGN_EXPORT_PERIODS,
    }
    for name, (grain, dimension, measure) in _SERIES.items():
        out[name] = time_series(grain, dimension, measure)
    return out
