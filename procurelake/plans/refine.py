"""Refinement: ordered export records to the award fact table.

The order of steps is part of the result:

1. clean every record on its own (authority levels, contract type, tax id, name, date,
   money, offers, total);
2. within each file, a record with a title opens a contract group and the contract-level
   columns are filled down from the record above (awardee, type and amounts stay the
   record's own);
3. lots are numbered per (case file, reference, title) across files, by file and ordinal,
   *before* any filtering, so dropped records leave gaps;
4. contract types are recoded, a surrogate key is derived, and only awards with a
   non-zero total dated on or after ``min_date`` are kept.

Repeat landings of a record (same file and ordinal) count once; contracts exported again
in another file are kept in both files, as the data says.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions.cleanse import (
    hierarchy_leaf,
    hierarchy_root,
    map_contract_type,
    normalize_name,
    normalize_tax_id,
    parse_count,
    parse_long_date,
    parse_money,
    sentence_case,
    surrogate_key,
    total_amount,
    unicode_trim,
)
from procurelake.operators.ordered import DEFAULT_CHUNK_ROWS, chunk_of, fill_down_groups, number_runs
from procurelake.operators.packing import repartition_texts
from procurelake.session import write_stage
from procurelake.sources.tables import FILE_COL, ORDINAL_COL, RAW_COLUMNS, RAW_DATA_COLUMNS

DEFAULT_MIN_DATE = "2021-01-01"

AMOUNT_COLUMNS = [
    "importe_de_adjudicacion",
    "importe_de_las_modificaciones",
    "importe_de_las_prorrogas",
    "importe_de_la_liquidacion",
]
MONEY_COLUMNS = ["presupuesto_de_licitacion", *AMOUNT_COLUMNS, "importe_total"]

# Contract-level columns carried down from the record above within a contract group.
FILLED_COLUMNS = [
    "tipo_de_publicacion",
    "estado",
    "adjudicador_raiz",
    "adjudicador",
    "no_expediente",
    "referencia",
    "titulo_del_contrato",
    "procedimiento_de_adjudicacion",
    "presupuesto_de_licitacion",
    "no_de_ofertas",
    "resultado",
    "fecha_del_contrato",
]

# Raw columns behind the cleaned columns that have another name.
RAW_SOURCES = {
    "adjudicador_raiz": ["entidad_adjudicadora"],
    "adjudicador": ["entidad_adjudicadora"],
    "importe_total": AMOUNT_COLUMNS,
}

# Columns whose values identify one contract; lots are numbered within them.
LOT_KEYS = ["no_expediente", "referencia", "titulo_del_contrato"]

# The award fact table, in order.
REFINED_COLUMNS = [
    "tipo_de_publicacion",
    "estado",
    "adjudicador_raiz",
    "adjudicador",
    "no_expediente",
    "referencia",
    "titulo_del_contrato",
    "procedimiento_de_adjudicacion",
    "presupuesto_de_licitacion",
    "no_de_ofertas",
    "resultado",
    "fecha_del_contrato",
    "nif_del_adjudicatario",
    "adjudicatario",
    "importe_de_adjudicacion",
    "importe_de_las_modificaciones",
    "importe_de_las_prorrogas",
    "importe_de_la_liquidacion",
    "importe_total",
    "lote",
    "tipo_de_contrato_normalized",
    "tipo_de_contrato",
    "contract_id",
]

_RAW_TYPE = "_tipo_de_contrato_raw"
# Schema of the award table.
REFINED_SCHEMA = (
    "tipo_de_publicacion string, estado string, adjudicador_raiz string, adjudicador string, "
    "no_expediente string, referencia string, titulo_del_contrato string, "
    "procedimiento_de_adjudicacion string, presupuesto_de_licitacion double, no_de_ofertas bigint, "
    "resultado string, fecha_del_contrato date, nif_del_adjudicatario string, adjudicatario string, "
    "importe_de_adjudicacion double, importe_de_las_modificaciones double, importe_de_las_prorrogas double, "
    "importe_de_la_liquidacion double, importe_total double, lote bigint, tipo_de_contrato_normalized string, "
    "tipo_de_contrato string, contract_id string"
)

# Chunk of a record's ordinal within its file (see procurelake.operators.ordered).
CHUNK_COL = "_chunk"


# Raw columns that clean_text_columns reads.
TEXT_SOURCES = [
    "entidad_adjudicadora",
    "tipo_de_contrato",
    "nif_del_adjudicatario",
    "adjudicatario",
    "fecha_del_contrato",
]


def clean_text_columns(raw: DataFrame, *, all_matches: bool = False) -> dict:
    """Cleaned text columns of a record: authority levels, contract type, tax id, name, date."""
    return {
        "adjudicador_raiz": hierarchy_root("entidad_adjudicadora"),
        "adjudicador": hierarchy_leaf("entidad_adjudicadora"),
        "tipo_de_contrato": sentence_case("tipo_de_contrato"),
        "nif_del_adjudicatario": normalize_tax_id("nif_del_adjudicatario", all_matches=all_matches),
        "adjudicatario": normalize_name("adjudicatario", all_matches=all_matches),
        "fecha_del_contrato": parse_long_date("fecha_del_contrato"),
    }


def clean_records(raw: DataFrame, *, corrected: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean each raw record on its own, before any fill-down.

    Money stays exact (``decimal``) here; it becomes ``double`` only in outputs. With
    ``corrected`` the tax id and name are cleaned fully and the raw contract type is kept
    (blank as NULL) so that it can be filled down before it is cased.
    """
    text = clean_text_columns(raw, all_matches=corrected)
    money = {c: parse_money(c) for c in ["presupuesto_de_licitacion", *AMOUNT_COLUMNS]}
    cols = [
        F.col(FILE_COL),
        F.col(ORDINAL_COL),
        *[F.col(c) for c in keep],
        F.col("tipo_de_publicacion"),
        F.col("estado"),
        text["adjudicador_raiz"].alias("adjudicador_raiz"),
        text["adjudicador"].alias("adjudicador"),
        F.col("no_expediente"),
        F.col("referencia"),
        F.col("titulo_del_contrato"),
        text["tipo_de_contrato"].alias("tipo_de_contrato"),
        F.col("procedimiento_de_adjudicacion"),
        money["presupuesto_de_licitacion"].alias("presupuesto_de_licitacion"),
        parse_count("no_de_ofertas").alias("no_de_ofertas"),
        F.col("resultado"),
        text["fecha_del_contrato"].alias("fecha_del_contrato"),
        text["nif_del_adjudicatario"].alias("nif_del_adjudicatario"),
        text["adjudicatario"].alias("adjudicatario"),
        *[money[c].alias(c) for c in AMOUNT_COLUMNS],
    ]
    if corrected:
        raw_type = F.col("tipo_de_contrato")
        cols.append(F.when(unicode_trim(raw_type) != F.lit(""), raw_type).alias(_RAW_TYPE))
    out = raw.select(*cols)
    return out.withColumn("importe_total", total_amount(*AMOUNT_COLUMNS))


def fill_records(
    raw: DataFrame,
    *,
    corrected: bool = False,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    columns: list[str] | None = None,
    lots: bool = False,
) -> DataFrame:
    """Distinct records, cleaned and filled down within their file's contract groups.

    With ``columns`` only these are cleaned, filled and carried on.

    Keeps ``filename``, ``row_number`` and the chunk column; with ``lots`` also what
    :func:`number_lots` reads.
    """
    # Shuffle the raw records to their (file, chunk) first: the fill-down needs exactly
    # that placement, and the per-record cleaning then runs spread over all tasks. The
    # stage is CPU-bound (text cleaning and windows), so its width follows the session's
    # shuffle partitions instead of being coalesced by bytes.
    width = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    raw = raw.select(*RAW_COLUMNS)
    unread = []
    if columns is not None:
        read = {source for c in columns for source in RAW_SOURCES.get(c, [c])}
        unread = [c for c in RAW_DATA_COLUMNS if c not in read and c != "titulo_del_contrato"]
        if "titulo_del_contrato" not in read:
            # Only whether a record has a title matters.
            raw = raw.withColumn("titulo_del_contrato", F.when(F.col("titulo_del_contrato").isNotNull(), F.lit("")))
    chunked = raw.drop(*unread).withColumn(CHUNK_COL, chunk_of(ORDINAL_COL, chunk_rows))
    chunked = repartition_texts(chunked, [FILE_COL, CHUNK_COL], width)
    chunked = chunked.withColumns({c: F.lit(None).cast("string") for c in unread})
    cleaned = clean_records(chunked, corrected=corrected, keep=(CHUNK_COL,))
    fill = FILLED_COLUMNS + ([_RAW_TYPE] if corrected else [])
    if columns is not None:
        wanted = [_RAW_TYPE if corrected and c == "tipo_de_contrato" else c for c in columns]
        fill = [c for c in fill if c in wanted]
        if "titulo_del_contrato" not in wanted:
            wanted = ["titulo_del_contrato", *wanted]
        cleaned = cleaned.select(FILE_COL, ORDINAL_COL, CHUNK_COL, *wanted)
    filled = fill_down_groups(
        cleaned,
        FILE_COL,
        ORDINAL_COL,
        marker_col="titulo_del_contrato",
        fill_cols=fill,
        dedupe=True,
        chunk_rows=chunk_rows,
        chunk_col=CHUNK_COL,
        run_keys=LOT_KEYS if lots else (),
    )
    if _RAW_TYPE in filled.columns:
        filled = filled.withColumn("tipo_de_contrato", sentence_case(_RAW_TYPE)).drop(_RAW_TYPE)
    return filled


def number_lots(filled: DataFrame) -> DataFrame:
    """Number the records of each contract key across files, as ``lote``.

    Lots must see every record of a contract key, so ``filled`` must hold all records of
    the keys it contains, from :func:`fill_records` with ``lots``.
    """
    return number_runs(filled, LOT_KEYS, FILE_COL, "lote")


def award_key() -> F.Column:
    """The surrogate key of an award whose lot is numbered."""
    return surrogate_key(*LOT_KEYS, "nif_del_adjudicatario", "lote")


def finish_awards(filled: DataFrame) -> DataFrame:
    """Number lots (see :func:`number_lots`), recode contract types and derive the surrogate key."""
    with_lots = number_lots(filled)
    mapped = map_contract_type("tipo_de_contrato")
    return with_lots.withColumns(
        {
            "tipo_de_contrato_normalized": mapped,
            "tipo_de_contrato": mapped,
            "contract_id": award_key(),
        }
    )


def reconstruct_awards(
    raw: DataFrame,
    *,
    corrected: bool = False,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Every distinct record as an award, after fill-down, lot numbering and recoding.

    No filter is applied; ``filename`` and ``row_number`` are kept. Money is ``decimal``.
    """
    filled = fill_records(raw, corrected=corrected, chunk_rows=chunk_rows, lots=True)
    return finish_awards(filled).drop(CHUNK_COL)


def kept(min_date: str = DEFAULT_MIN_DATE) -> F.Column:
    """The awards refinement keeps: a non-zero total dated on or after ``min_date``."""
    fecha = F.col("fecha_del_contrato")
    return (F.col("importe_total") != F.lit(0)) & fecha.isNotNull() & (fecha >= F.lit(min_date).cast("date"))


def to_output(awards: DataFrame) -> DataFrame:
    """Select the award table's columns in order, with money as ``double``."""
    return awards.select(
        *[F.col(c).cast("double").alias(c) if c in MONEY_COLUMNS else F.col(c) for c in REFINED_COLUMNS]
    )


# What the summary tables and reports read of an award.
SUMMARY_COLUMNS = [
    "tipo_de_publicacion",
    "adjudicador",
    "fecha_del_contrato",
    "nif_del_adjudicatario",
    "adjudicatario",
    "importe_total",
    "tipo_de_contrato",
]


def refine_for_summaries(
    raw: DataFrame, min_date: str = DEFAULT_MIN_DATE, columns: Sequence[str] = tuple(SUMMARY_COLUMNS)
) -> DataFrame:
    """The awards of :func:`refine_contracts` in ``columns`` only, some of :data:`SUMMARY_COLUMNS`.

    Only these columns are cleaned, and the date and total that decide which awards are kept.

    Lots and keys decide no row and no summary, so they are not computed. The table is written
    once to the checkpoint folder, for the summaries that read it more than once.
    """
    needed = [c for c in SUMMARY_COLUMNS if c in columns or c in ("fecha_del_contrato", "importe_total")]
    awards = fill_records(raw, columns=needed).where(kept(min_date))
    if "tipo_de_contrato" in needed:
        awards = awards.withColumn("tipo_de_contrato", map_contract_type("tipo_de_contrato"))
    return write_stage(
        awards.select(*[F.col(c).cast("double").alias(c) if c in MONEY_COLUMNS else F.col(c) for c in columns]),
        "summary-awards",
    )


def refine_dates(raw: DataFrame, min_date: str = DEFAULT_MIN_DATE) -> DataFrame:
    """The ``contract_id`` and date of the awards of :func:`refine_contracts`.

    Only what numbers the lots, makes the key and decides which awards are kept is cleaned. The
    table is written once to the checkpoint folder.
    """
    needed = [*LOT_KEYS, "fecha_del_contrato", "nif_del_adjudicatario", "importe_total"]
    filled = fill_records(raw, columns=needed, lots=True)
    awards = number_lots(filled).where(kept(min_date))
    return write_stage(awards.select(award_key().alias("contract_id"), "fecha_del_contrato"), "award-dates")


def refine_contracts(
    raw: DataFrame,
    min_date: str = DEFAULT_MIN_DATE,
    *,
    corrected: bool = False,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    materialize: bool = True,
) -> DataFrame:
    """The award fact table: one row per kept award, in the 23 refined columns.

    ``corrected`` cleans tax ids and names fully and lets continuation records inherit the
    contract type of their group; lots, filter and row count are unchanged by it. With
    ``materialize`` the table is written once to the checkpoint folder and read back, so
    the marts and reports built on it do not redo the lot numbering each.
    """
    awards = to_output(reconstruct_awards(raw, corrected=corrected, chunk_rows=chunk_rows).where(kept(min_date)))
    return write_stage(awards, "refined-awards") if materialize else awards


def refine_contracts_corrected(raw: DataFrame, min_date: str = DEFAULT_MIN_DATE) -> DataFrame:
    """Refinement with full tax-id and name cleaning and inherited contract types."""
    return refine_contracts(raw, min_date, corrected=True)


def rejected_export_rows(
    raw: DataFrame,
    min_date: str = DEFAULT_MIN_DATE,
    *,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """The records refinement drops, with the first reason that applies.

    ``no_date``: the filled date is NULL; ``zero_total``: the total is 0;
    ``before_min_date``: dated before ``min_date``. Kept plus rejected records equal the
    distinct records.
    """
    awards = fill_records(raw, chunk_rows=chunk_rows, columns=["fecha_del_contrato", "importe_total"])
    fecha = F.col("fecha_del_contrato")
    reason = (
        F.when(fecha.isNull(), F.lit("no_date"))
        .when(F.col("importe_total") == F.lit(0), F.lit("zero_total"))
        .when(fecha < F.lit(min_date).cast("date"), F.lit("before_min_date"))
    )
    return (
        awards.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            FILE_COL,
            ORDINAL_COL,
            "reason",
            "fecha_del_contrato",
            F.col("importe_total").cast("double").alias("importe_total"),
        )
    )


def repeated_contract_exports(raw: DataFrame, min_date: str = DEFAULT_MIN_DATE) -> DataFrame:
    """Contracts exported in several files, with the awards each file's copy added.

    A contract is a case file, reference and title as filled down, NULLs equal; records without
    a title belong to none. ``copy`` numbers a contract's files by name, so awards of copies
    above 1 are counted twice in the award table.
    """
    is_kept = F.coalesce(kept(min_date), F.lit(False))
    per_file = (
        fill_records(raw, columns=[*LOT_KEYS, "fecha_del_contrato", "importe_total"])
        .where(F.col("titulo_del_contrato").isNotNull())
        .groupBy(*LOT_KEYS, FILE_COL)
        .agg(
            F.count_if(is_kept).alias("awards"),
            F.coalesce(F.sum(F.when(is_kept, F.col("importe_total"))), F.lit(0)).cast("double").alias("importe_total"),
        )
    )
    contract = Window.partitionBy(*LOT_KEYS)
    numbered = per_file.withColumns(
        {
            "copy": F.row_number().over(contract.orderBy(FILE_COL)).cast("long"),
            "_files": F.count("*").over(contract),
        }
    )
    return numbered.where("_files > 1").select(*LOT_KEYS, FILE_COL, "copy", "awards", "importe_total")


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per (filename, row_number); repeat landings are identical copies.

    Records are brought together first. Spark would otherwise look for copies in each piece of the
    input too, and sort it whole in memory for that.
    """
    return repartition_texts(raw, [FILE_COL, ORDINAL_COL]).dropDuplicates([FILE_COL, ORDINAL_COL])


def parse_export_text(raw: DataFrame) -> DataFrame:
    """Each distinct record's cleaned authority levels, type, tax id, name and date."""
    text = clean_text_columns(raw)
    return distinct_records(raw.select(FILE_COL, ORDINAL_COL, *TEXT_SOURCES)).select(
        FILE_COL,
        ORDINAL_COL,
        *[
            text[c].alias(c)
            for c in [
                "adjudicador_raiz",
                "adjudicador",
                "tipo_de_contrato",
                "nif_del_adjudicatario",
                "adjudicatario",
                "fecha_del_contrato",
            ]
        ],
    )


def parse_export_amounts(raw: DataFrame) -> DataFrame:
    """Each distinct record's money and offer count as numbers, with the award total."""
    read = ["presupuesto_de_licitacion", "no_de_ofertas", *AMOUNT_COLUMNS]
    unread = {c: F.lit(None).cast("string") for c in RAW_DATA_COLUMNS if c not in read}
    cleaned = clean_records(distinct_records(raw.select(FILE_COL, ORDINAL_COL, *read)).withColumns(unread))
    return cleaned.select(
        FILE_COL,
        ORDINAL_COL,
        *[F.col(c).cast("double").alias(c) for c in ["presupuesto_de_licitacion", *AMOUNT_COLUMNS]],
        "no_de_ofertas",
        F.col("importe_total").cast("double").alias("importe_total"),
    )
