"""Shuffling records of many text columns.

A shuffled row stores a position and a length for each of its text columns. These differ from
row to row and hardly compress, so records of many short texts take up far more room than the
texts do. Here a record's texts travel as one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ends a text, and stands before a code: for itself, for an end mark within a text, for NULL.
_END, _MARK = "\u001f", "\u001b"
_IS_MARK, _IS_END, _IS_NULL = _MARK + "0", _MARK + "1", _MARK + "n"


def _packed(column: str) -> Column:
    text = F.col(f"`{column}`")
    marked = F.replace(F.replace(text, F.lit(_MARK), F.lit(_IS_MARK)), F.lit(_END), F.lit(_IS_END))
    has_marks = F.contains(text, F.lit(_MARK)) | F.contains(text, F.lit(_END))
    return F.when(text.isNull(), F.lit(_IS_NULL)).when(has_marks, marked).otherwise(text)


def _unpacked(part: Column) -> Column:
    text = F.replace(F.replace(part, F.lit(_IS_END), F.lit(_END)), F.lit(_IS_MARK), F.lit(_MARK))
    # Few texts hold a mark, and looking for one is quicker than replacing.
    return F.when(~F.contains(part, F.lit(_MARK)), part).when(part != F.lit(_IS_NULL), text)


def repartition_texts(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df.repartition(partitions, *keys)`` with less to shuffle; rows and columns stay the same.

    Without ``partitions`` their number is the session's.
    """
    texts = [f.name for f in df.schema.fields if f.dataType == T.StringType() and f.name not in keys]
    by = [F.col(k) for k in keys]
    if len(texts) < 2:
        return df.repartition(*by) if partitions is None else df.repartition(partitions, *by)
    others = [c for c in df.columns if c not in texts]
    packed = df.select(*others, F.concat_ws(_END, *[_packed(c) for c in texts]).alias("_texts"))
    packed = packed.repartition(*by) if partitions is None else packed.repartition(partitions, *by)
    parts = packed.withColumn("_texts", F.split("_texts", _END, -1))
    place = {c: i for i, c in enumerate(texts)}
    return parts.select(*[_unpacked(F.col("_texts")[place[c]]).alias(c) if c in place else F.col(c) for c in df.columns])
