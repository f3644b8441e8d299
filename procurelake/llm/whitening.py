"""Whitening vectors: uncorrelated components of equal variance, most telling first.

Vectors are read as whole-number codes, as quantised vectors are stored, so sums and centring
are exact however far the codes lie from zero. Each task reduces its centred rows to a small
triangle by blockwise QR, triangles are merged in a tree, and the last one is solved by
:mod:`procurelake.llm.bidiagonal`. The covariance is never formed from products of raw codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.bidiagonal import right_singular
from procurelake.session import StageTables, write_stage

COMPONENTS = 32
SCALE, OFFSET = 64, 1_000_000
# Directions whose variance is at most this share of the largest one hold only rounding errors.
LEAST_VARIANCE = 1e-20
# Triangles merged by one task.
_MERGED = 32
_LARGEST_CODE, _LONG = 2.0**52, 2**63

Batches = Iterator[pd.DataFrame]


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _deviations(codes: np.ndarray, count: int, sums: list[int], largest: int) -> np.ndarray:
    """``count * code - sum`` of each entry, exact: ``count`` times its distance from the mean."""
    kind = np.int64 if 2 * count * largest < _LONG else object
    return codes.astype(kind) * count - np.array(sums, kind)


def _squares(far: np.ndarray) -> pd.Series:
    """The exact sum of squares of each row, null where it is no long."""
    if far.dtype == np.int64 and float(np.abs(far).max()) ** 2 * far.shape[1] >= _LONG:
        far = far.astype(object)
    sums = (far * far).sum(axis=1)
    return pd.Series([int(x) if x < _LONG else None for x in sums], dtype="Int64")


def _triangle(rows: np.ndarray, above: np.ndarray | None) -> np.ndarray:
    return np.linalg.qr(rows if above is None else np.vstack([above, rows]), mode="r")


def _summed(rows: DataFrame, column: str, what: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of ``rows`` of the numbers that ``what`` makes of a block."""

    def partial(batches: Batches) -> Batches:
        total = sum(what(_stacked(batch[column])) for batch in batches if len(batch))
        if not isinstance(total, int):
            yield pd.DataFrame({"numbers": [total.ravel()]})

    parts = rows.select(column).mapInPandas(partial, "numbers array<double>")
    sums = parts.select(F.posexplode("numbers").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("x"))
    return np.array([r["x"] for r in sums.orderBy("place").collect()])


def _directions(rows: DataFrame, deviations: Callable, count: int, stages: StageTables) -> tuple[np.ndarray, np.ndarray]:
    """Variances, largest first, and unit directions (columns) of the centred rows."""

    def reduced(batches: Batches) -> Batches:
        triangle = None
        for batch in batches:
            if len(batch):
                triangle = _triangle(deviations(_stacked(batch["codes"])).astype(np.float64) / count, triangle)
        if triangle is not None:
            yield pd.DataFrame({"triangle": [triangle.ravel()]})

    def merged(batch: pd.DataFrame) -> pd.DataFrame:
        blocks = [x.reshape(-1, width) for x in batch.sort_values("task")["triangle"]]
        return pd.DataFrame({"task": [batch["task"].min() // _MERGED], "triangle": [_triangle(np.vstack(blocks), None).ravel()]})

    width = len(rows.select("codes").first()["codes"])
    triangles = rows.select("codes").mapInPandas(reduced, "triangle array<double>")
    triangles = stages.write(triangles.select(F.spark_partition_id().alias("task"), "triangle"), "triangles")
    while triangles.count() > _MERGED:
        group = F.floor(F.col("task") / _MERGED)
        triangles = stages.write(triangles.groupBy(group).applyInPandas(merged, "task int, triangle array<double>"), "triangles")
    last = np.vstack([np.array(r["triangle"]).reshape(-1, width) for r in triangles.orderBy("task").collect()])
    square = np.zeros((width, width))
    triangle = _triangle(last, None)
    square[: len(triangle)] = triangle
    values, vectors = right_singular(square)
    return values / count, vectors


def whiten_vectors(
    vectors: DataFrame,
    components: int = COMPONENTS,
    scale: float = SCALE,
    offset: int = OFFSET,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Whiten all vectors along the ``components`` directions of largest variance.

    An entry ``c`` counts as the code ``floor(scale * c) + offset``. Returns, per vector and
    component (numbered from 1): ``vec_id``, ``component``, ``n`` (vectors fitted), ``deviation``
    (exact sum over the dimensions of ``(n * code - sum of codes)²``; null above the range of a
    long), ``whitened`` (the centred codes along the component, over its standard deviation),
    ``explained`` (its share of all variance) and ``identity_error`` (the largest absolute entry
    of the whitened vectors' covariance less the identity matrix). Covariances divide by ``n``.

    Vectors are left out if null, empty, or with an entry that is null, not finite or beyond
    2**52 codes, and if their length is not the most common one (the longer on ties). Repeated
    rows count each time. Directions in which the vectors do not vary have no component, so a
    single vector, equal vectors and an empty table give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    entry = F.col(vector_col).cast("array<double>")
    usable = F.forall(entry, lambda x: F.coalesce(F.abs(x * scale) < _LARGEST_CODE, F.lit(False)) & ~F.isnan(x))
    codes = F.transform(entry, lambda x: F.floor(x * scale) + F.lit(offset))
    read = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(usable, codes).alias("codes"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    with StageTables(spark) as stages:
        rows = stages.write(read.where(F.size("codes") > 0), "codes")
        sizes = rows.groupBy(F.size("codes").alias("width")).count()
        most = sizes.orderBy(F.desc("count"), F.desc("width")).first()
        if most is None:
            return spark.createDataFrame([], schema)
        count = most["count"]
        rows = rows.where(F.size("codes") == most["width"])
        entries = rows.select(F.posexplode("codes").alias("place", "code")).groupBy("place")
        totals = entries.agg(F.sum(F.col("code").cast("decimal(20,0)")).alias("sum"), F.max(F.abs("code")).alias("largest"))
        totals = totals.orderBy("place").collect()
        sums, largest = [int(r["sum"]) for r in totals], max(r["largest"] for r in totals)

        def deviations(block: np.ndarray) -> np.ndarray:
            return _deviations(block, count, sums, largest)

        variances, directions = _directions(rows, deviations, count, stages)
        kept = variances[:components] > LEAST_VARIANCE * variances[0]
        explained = [float(x) for x in variances[:components][kept] / (variances.sum() or 1.0)]
        if not explained:
            return spark.createDataFrame([], schema)
        projection = directions[:, : len(explained)] / np.sqrt(variances[: len(explained)]) / count

        def whitened(batches: Batches) -> Batches:
            for batch in batches:
                if len(batch):
                    far = deviations(_stacked(batch["codes"]))
                    yield pd.DataFrame(
                        {"vec_id": batch["vec_id"], "deviation": _squares(far), "whitened": list(far.astype(np.float64) @ projection)}
                    )

        found = stages.write(rows.mapInPandas(whitened, "vec_id long, deviation long, whitened array<double>"), "whitened")
        mean = _summed(found, "whitened", lambda block: block.sum(axis=0)) / count
        products = _summed(found, "whitened", lambda block: (block - mean).T @ (block - mean)) / count
        error = np.abs(products - np.eye(len(explained)).ravel()).max()
        shares = F.array(*[F.lit(x) for x in explained])
        result = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(float(error)).alias("identity_error"),
        )
        return write_stage(result, "whitened-vectors")


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``embeddings`` table under ``root``, whitened."""
    return whiten_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
