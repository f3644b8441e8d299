"""How published contracts changed from one export to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelake.plans.refine import LOT_KEYS, fill_records
from procurelake.sources.tables import FILE_COL, ORDINAL_COL

STATE = ["estado", "resultado", "presupuesto_de_licitacion", "awards", "importe_total"]


def contract_history(raw: DataFrame, export_files: DataFrame) -> DataFrame:
    """Every published state of each contract, with the days it was valid.

    A contract is a case file, reference and title, NULLs equal. Each file that holds records of
    it publishes one state, from the file's ``period_start``: status, result and budget of its
    last record there, ``awards`` with an amount other than 0, and ``importe_total``. Of files with the
    same start only the last by name counts, and a state equal to the one before prolongs it.

    ``version`` numbers a contract's states from 1. ``valid_to`` is the next state's
    ``valid_from``, NULL for the latest, so any past day has one state. Records without a title
    and records of files missing in ``export_files`` are left out.
    """
    filled = fill_records(raw, corrected=True, columns=[*LOT_KEYS, *STATE[:3], "importe_total"])
    last = F.max_by(F.struct(*STATE[:3]), ORDINAL_COL)
    per_file = (
        filled.where(F.col("titulo_del_contrato").isNotNull())
        .groupBy(*LOT_KEYS, FILE_COL)
        .agg(last.alias("last"), F.count_if(F.col("importe_total") != 0).alias("awards"), F.sum("importe_total").alias("importe_total"))
    )
    dated = per_file.join(export_files.select(FILE_COL, F.col("period_start").alias("valid_from")), FILE_COL)
    # A contract has at most one row per file here. Brought together once, its rows need no further
    # shuffle for the steps below.
    dated = dated.repartition(*LOT_KEYS)
    # One state per contract and day: the windows below are bounded by the calendar.
    state = F.struct("last.*", "awards", "importe_total")
    states = dated.groupBy(*LOT_KEYS, "valid_from").agg(F.max_by(state, FILE_COL).alias("state"))
    by_day = Window.partitionBy(*LOT_KEYS).orderBy("valid_from")
    before = F.lag("state").over(by_day)
    changed = states.withColumn("changed", before.isNull() | ~F.col("state").eqNullSafe(before)).where("changed")
    return changed.select(
        *LOT_KEYS,
        F.row_number().over(by_day).cast("long").alias("version"),
        "valid_from",
        F.lead("valid_from").over(by_day).alias("valid_to"),
        *[F.col(f"state.{c}").cast("double").alias(c) if c in (STATE[2], STATE[4]) else F.col(f"state.{c}") for c in STATE],
    )
