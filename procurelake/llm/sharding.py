"""Shuffling a corpus into shards with two passes over the data.

The first pass scatters documents into buckets small enough for memory, by seeded hashes of
their rows. The second shuffles each bucket in memory (Spark's ``shuffle`` is a Fisher-Yates
shuffle) and numbers its documents; the buckets of a shard follow one another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHARDS = 40
BUCKET_BYTES = 32 << 20
# What a document takes besides its text.
ROW_BYTES = 16


def shard_of(doc_id: Column, shards: int) -> Column:
    """The shard of an id, which only the id and the number of shards decide.

    Going from ``k - 1`` to ``k`` shards, every id moves to the new shard with probability
    ``1 / k`` or stays, so a further shard takes rows only into itself and all stay even.
    """
    moves = F.filter(F.sequence(F.lit(1), F.lit(shards)), lambda k: F.pmod(F.xxhash64(doc_id, k), k) == 0)
    return F.array_max(moves) - 1


def document_bytes(text: Column) -> Column:
    """What a document takes: the UTF-8 bytes of its text, none if null, and its own share."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shuffle_into_shards(
    docs: DataFrame, shards: int = SHARDS, seed: int = 7, bucket_bytes: int = BUCKET_BYTES,
    output: str = "place", id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``docs`` in shuffled order with a struct ``output`` of ``shard`` and ``slot``.

    ``slot`` numbers a shard's documents from 0 without gaps, in random order. Documents that
    share an id, and those without one, share a shard. An existing column named ``output`` is
    replaced, other columns stay as they are. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c != output]
    # Maps cannot be sorted or hashed, so they travel as their entries.
    maps = {c for c in kept if isinstance(docs.schema[c].dataType, T.MapType)}
    packed = [F.map_entries(c).alias(c) if c in maps else F.col(c) for c in kept]
    total = docs.agg(F.sum(document_bytes(F.col(text_col)))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *packed), F.lit(buckets))
    scattered = docs.select(F.struct(*packed).alias("_row"), shard_of(F.col(id_col), shards).alias("_shard"), bucket.alias("_bucket"))
    sizes = scattered.groupBy("_shard", "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("_shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = sizes.select("_shard", "_bucket", (F.sum("_n").over(earlier) - F.col("_n")).alias("_start"))
    filled = (
        scattered.repartition(shards * buckets, "_shard", "_bucket")
        .groupBy("_shard", "_bucket")
        .agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
        .join(starts, ["_shard", "_bucket"])
        .sortWithinPartitions("_shard", "_bucket")
    )
    placed = filled.select("_shard", "_start", F.posexplode(F.shuffle("_rows", F.lit(seed))).alias("_at", "_row"))
    place = F.struct(F.col("_shard").alias("shard"), (F.col("_start") + F.col("_at")).alias("slot"))
    row = [F.map_from_entries(f"_row.{c}").alias(c) if c in maps else F.col("_row")[c].alias(c) for c in kept]
    return placed.select(*row, place.alias(output))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Size, checksum, shard and slot of every document of the ``documents`` table under ``root``,
    read from the shuffled documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return shuffle_into_shards(docs).select(
        "doc_id",
        document_bytes(F.col("text")).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "place.shard",
        "place.slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )
