"""A cleaning pipeline from raw documents to shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, which are
written and read again before the next stage. ``sf_dir`` is the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import decontaminate, jaccard_join, mixing, sharding, toxicity
from procurelake.session import write_stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < toxicity.CUT_OFF)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicate texts, also of rows that share an id or have none."""
    # Written first, because a row's number is only the same in all uses once it is stored.
    rows = write_stage(docs.withColumn("_row", F.monotonically_increasing_id()), "corpus-rows")
    groups = jaccard_join.near_duplicate_texts(rows, id_col="_row")
    dropped = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    marked = decontaminate.mark_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "_leak")
    return marked.where(~F.col("_leak.contaminated")).drop("_leak")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.draw_mix(docs, "_mix").select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards; adds ``shard`` and ``slot``."""
    placed = sharding.shuffle_into_shards(docs, output="_place")
    return placed.select(*docs.columns, "_place.shard", "_place.slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
