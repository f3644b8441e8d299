"""Mixing the sources of a corpus to target weights.

Each source gets a number of words to give. Its documents are dealt into blocks by a seeded
hash, and the target becomes a quota of whole blocks. A binary tree divides the quotas of all
sources between the output shards: each node sends a random half of its quota to either side,
so the sources' shares of a shard are multivariate hypergeometric, as if the shard had been
drawn from the whole mix. The blocks of a source, in a random order, then fill its quotas.
Documents are never cut.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.operators.ordered import number_within_keys
from procurelake.session import StageTables, write_stage

WEIGHTS = (3, 1, 2)
# Words of the mix against words of the corpus, and the most a source may give against its size.
TOTAL_SHARE, MAX_REPEATS = 1.5, 2
# The fewest blocks of a source; one whose blocks would hold more text than BLOCK_BYTES gets more.
BLOCKS, BLOCK_BYTES = 512, 64 << 20
# The mix has 2 ** TREE_DEPTH shards, or more if a shard would hold more text than SHARD_BYTES.
TREE_DEPTH, SHARD_BYTES = 5, 2 << 30


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``sizes`` (``source``, ``source_size``; one row per source) with the words to take, ``target``.

    Sources in order of code points, null last, take ``weights`` in turn and share
    ``total_share`` of all words by weight. None gives more than ``max_repeats`` times its
    size; what it cannot give is shared again among the others. The result is the least of a
    source's limit and ``level * weight``, for the one level at which the targets add up.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), number % len(weights) + 1)
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.lit(float(max_repeats)) * F.col("source_size"))
    everything = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = everything.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_rows = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.lit(float(total_share)) * F.sum("source_size").over(all_rows)
    # The level if this source and those with more room are not limited; the highest holds.
    level = (total - F.sum("limit").over(so_far) + F.col("limit")) / (
        F.sum("weight").over(all_rows) - F.sum("weight").over(so_far) + F.col("weight")
    )
    levelled = limited.withColumn("level", level).withColumn("level", F.max("level").over(all_rows))
    return levelled.select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def block_quotas(blocks: DataFrame, targets: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """The draws that fill each source's quota: ``source``, ``block`` and ``draw``, numbered from 1.

    A source's blocks are drawn in a random order, again from the start when all are used. The
    quota ends where the words drawn come nearest to ``target``. Blocks without words are drawn
    at most once from a source without any.
    """
    times = F.explode(F.sequence(F.lit(1), F.lit(max_repeats))).alias("time")
    drawn = blocks.select("source", "block", "block_size", times).join(targets, "source")
    order = Window.partitionBy("source").orderBy("time", F.xxhash64("block", "time", F.lit(seed)), "block")
    upto = F.sum("block_size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    drawn = drawn.withColumns({"draw": F.row_number().over(order), "middle": upto - F.col("block_size") / 2})
    fits = (F.col("middle") <= F.col("target")) & ((F.col("target") > 0) | (F.col("time") == 1))
    return drawn.where(fits).select("source", "block", "draw")


def split_quotas(draws: DataFrame, depth: int, seed: int) -> DataFrame:
    """How much of each source's quota goes to each of ``2 ** depth`` shards: ``source``, ``shard``, ``quota``.

    Halving a node at random means to put its units in random order and cut the order in the
    middle. The halves are in random order too, so one numbering serves all levels: the digits
    of a unit's place, as a binary fraction, are its way down the tree.
    """
    unit = F.xxhash64("source", "draw", F.lit(seed))
    units = draws.select("source", F.lit(0).alias("root"), unit.alias("unit"), F.shiftrightunsigned(unit, 54).alias("part"))
    placed = number_within_keys(units, ["root"], ["part"], "unit", "place")
    total = draws.count()
    shard = F.floor((F.col("place") - 1) * (1 << depth) / max(total, 1)).cast("int")
    return placed.groupBy("source", shard.alias("shard")).agg(F.count("*").cast("int").alias("quota"))


def fill_quotas(draws: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per ``source`` and ``block`` the shards it is drawn for: a source's draws, in order, fill
    its quotas one after the other, so no shard gets a block twice before others had it."""
    upto = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    ranges = quotas.select("source", "shard", "quota", upto.cast("int").alias("upto"))
    places = ranges.select("source", "shard", F.explode(F.sequence(F.col("upto") - F.col("quota") + 1, "upto")).alias("draw"))
    return draws.join(places, ["source", "draw"]).groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))


def draw_mix(
    docs: DataFrame, output: str = "mix", seed: int = 7, weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS, source_col: str = "source",
    text_col: str = "text", id_col: str = "doc_id", block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The mixed corpus: a row of ``docs`` for each time the mix takes it, by shard and shuffled inside.

    The struct ``output`` tells the ``shard``, and the ``source_size`` and ``target`` of the
    document's source in words (see :func:`source_targets`). A source's words come as near to
    its target as whole blocks allow; a document is taken at most ``max_repeats`` times.

    The same rows and ``seed`` always give the same mix. Documents without a source form one
    source, and those without an id are dealt by their text. Null and empty texts have no words
    and are taken as often as their block. Repeated rows are taken together. A column named
    ``output`` is replaced, others stay as they are. An empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c != output]
    order = F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.col(text_col)), F.lit(seed))
    # Documents are kept in a struct, so that their columns cannot clash with those added here.
    rows = docs.select(F.struct(*kept).alias("doc"), F.struct(F.col(source_col).alias("name")).alias("source"), order.alias("order"))
    text = F.col("doc").getField(text_col)
    n_blocks = F.greatest(F.lit(BLOCKS), F.ceil(F.sum(F.octet_length(text)) / block_bytes)).cast("int")
    # Small tables are written first, so that Spark knows their sizes and shuffles the texts
    # for a join only where a table is too large to broadcast.
    sources = rows.groupBy("source").agg(n_blocks.alias("blocks"), F.sum(F.octet_length(text)).alias("bytes"))
    sources = write_stage(sources, "mix-sources")
    depth = tree_depth(sources.agg(F.sum("bytes")).first()[0] or 0, total_share, shard_bytes)
    dealt = rows.join(sources.drop("bytes"), "source").withColumn("block", F.pmod("order", "blocks").cast("int")).drop("blocks")
    with StageTables(docs.sparkSession) as stages:
        blocks = stages.write(dealt.groupBy("source", "block").agg(F.sum(count_words(text)).alias("block_size")), "mix-sizes")
        sizes = blocks.groupBy("source.name").agg(F.sum("block_size").alias("source_size")).withColumnRenamed("name", "source")
        targets = source_targets(sizes, weights, total_share, max_repeats).withColumn("source", F.struct(F.col("source").alias("name")))
        targets = stages.write(targets, "mix-targets")
        draws = stages.write(block_quotas(blocks, targets, max_repeats, seed), "mix-draws")
        filled = fill_quotas(draws, split_quotas(draws, depth, seed)).join(targets, "source")
        plan = write_stage(filled, "mix-plan")
    drawn = dealt.join(plan, ["source", "block"]).select("doc", "order", "source_size", "target", F.posexplode("shards").alias("time", "shard"))
    drawn = drawn.repartitionById(1 << depth, F.col("shard")).sortWithinPartitions("shard", F.xxhash64("order", "time", F.lit(seed)))
    return drawn.select("doc.*", F.struct("shard", "source_size", "target").alias(output))


def tree_depth(text_bytes: int, total_share: float = TOTAL_SHARE, shard_bytes: int = SHARD_BYTES) -> int:
    """Levels of the splitting tree for a corpus of ``text_bytes``, so that a task can sort a shard."""
    return max(TREE_DEPTH, math.ceil(math.log2(max(total_share * text_bytes / shard_bytes, 1))))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix of the whole ``documents`` table under ``root`` takes of each document.

    ``taken`` counts the words of the texts in the mixed corpus, after they were dealt to shards
    and shuffled; a document that the mix leaves out has 0.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    mixed = draw_mix(docs)
    words = count_words(F.col("text"))
    taken = write_stage(mixed.groupBy("doc_id").agg(F.sum(words).alias("taken")), "mix-taken")
    sized = write_stage(docs.select("doc_id", F.struct("source").alias("of"), words.alias("size")), "mix-documents")
    sources = sized.groupBy("of").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources.select("of.source", "source_size")).select(F.struct("source").alias("of"), "source_size", "target")
    return sized.join(targets, "of").join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
