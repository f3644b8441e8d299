"""Parquet tables: the landing tables of export records, export files and page requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 18 data columns of an export record, in export order. All are text.
RAW_DATA_COLUMNS = [
    "tipo_de_publicacion",
    "estado",
    "entidad_adjudicadora",
    "no_expediente",
    "referencia",
    "titulo_del_contrato",
    "tipo_de_contrato",
    "procedimiento_de_adjudicacion",
    "presupuesto_de_licitacion",
    "no_de_ofertas",
    "resultado",
    "nif_del_adjudicatario",
    "adjudicatario",
    "fecha_del_contrato",
    "importe_de_adjudicacion",
    "importe_de_las_modificaciones",
    "importe_de_las_prorrogas",
    "importe_de_la_liquidacion",
]

# Lineage of an export record: its file and its 1-based ordinal in that file.
FILE_COL = "filename"
ORDINAL_COL = "row_number"

RAW_COLUMNS = [FILE_COL, ORDINAL_COL, *RAW_DATA_COLUMNS]

RAW_SCHEMA = T.StructType(
    [T.StructField(FILE_COL, T.StringType(), False), T.StructField(ORDINAL_COL, T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_DATA_COLUMNS]
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed export records: one row per CSV record with its file and ordinal, all text.

    Columns are selected by name and cast to the fixed raw schema, so a landing table that
    grows extra columns or stores the ordinal as another integer type still binds.
    """
    df = read_table(spark, root, "export_rows")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def export_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per requested export file, with its period and download outcome."""
    return read_table(spark, root, "export_files")


def page_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per report request logged by the published site."""
    return read_table(spark, root, "page_requests")


def statistics_requests(spark: SparkSession, root: str) -> DataFrame:
    """One row per logged request of the statistics page."""
    return read_table(spark, root, "statistics_requests")
