"""Benchmark passages in a corpus, by Wu-Manber search over words.

Benchmark texts are cut into windows of consecutive words. A table of shifts, indexed by a
hash of two neighbouring words, says how far a position may jump without passing the end of
any window; where it says zero, the windows ending in those two words are compared word for
word. Many positions of a batch of texts move at the same time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.words import split_words
from procurelake.session import StageTables, write_stage

WINDOW_WORDS = 10
# Benchmark words searched for in one pass over the corpus, on average; a larger benchmark takes
# more passes. It bounds the window tables that one task builds and every executor gets.
WORDS_PER_PASS = 1_000_000
# Words per piece of a long benchmark text.
_PIECE = 1 << 15
_TABLE = 1 << 20
# Carries classes along, so that executors need no copy of this package.
_PICKLED = CloudPickleSerializer()
# Words per position that moves on its own, and words of a batch searched together.
_LANE, _STREAM = 512, 1 << 21
_SCHEMA = "n_words long, starts array<int>, ends array<int>, items array<string>"


class Windows:
    """All windows of one length with their shift table and suffix buckets."""

    def __init__(self, words: np.ndarray, items: list[set[str]]) -> None:
        self.length = words.shape[1]
        self.block = min(2, self.length)
        self.shifts = np.full(_TABLE, self.length - self.block + 1, np.int32)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shifts, self._hash(words[:, end - self.block + 1], words[:, end]), self.length - 1 - end)
        suffix = self._hash(words[:, -self.block], words[:, -1])
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.words, self.items = suffix[order], words[order], [items[i] for i in order]

    @staticmethod
    def _hash(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (first.astype(np.int64) * 1_000_003 + last * 7919) & (_TABLE - 1)

    def search(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start position and window of every occurrence in ``stream``."""
        at = np.arange(self.length - 1, len(stream), _LANE)
        stop = np.minimum(at + _LANE, len(stream))
        ends = []
        while len(at):
            key = self._hash(stream[at - self.block + 1], stream[at])
            jump = self.shifts[key]
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        end = np.concatenate([np.zeros(0, np.int64), *ends])
        key = self._hash(stream[end - self.block + 1], stream[end])
        first, last = np.searchsorted(self.suffix, key, "left"), np.searchsorted(self.suffix, key, "right")
        start, size = end - self.length + 1, last - first
        window = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        start = np.repeat(start, size)
        for word in range(self.length):
            same = stream[start + word] == self.words[window, word]
            start, window = start[same], window[same]
        return start, window


class Benchmark:
    """The windows of some benchmark items, ready to be searched for."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], width: int) -> None:
        self.numbers: dict[bytes, int] = {}
        windows: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            numbers = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words]
            length = min(width, len(numbers))
            for i in range(len(numbers) - length + 1 if numbers else 0):
                windows[length][tuple(numbers[i : i + length])].update([] if item is None else [item])
        self.by_length = [
            Windows(np.array(list(found), np.int32), list(found.values())) for _, found in sorted(windows.items())
        ]

    def hits(self, texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, set[str]]]:
        """Per text the words inside any occurrence (as booleans) and the items found."""
        # An unknown word, number 0, stands between texts, so no occurrence spans two.
        stream = np.concatenate([part for text in texts for part in (text, np.zeros(1, np.int32))])
        ends = np.cumsum([len(text) + 1 for text in texts])
        edges, items = np.zeros(len(stream) + 1, np.int32), [set() for _ in texts]
        for windows in self.by_length:
            start, window = windows.search(stream)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + windows.length, -1)
            pairs = np.unique(np.stack([np.searchsorted(ends, start, "right"), window]), axis=1)
            for text, found in pairs.T:
                items[text] |= windows.items[found]
        inside = np.cumsum(edges[:-1]) > 0
        for text, end, found in zip(texts, ends, items, strict=True):
            yield inside[end - 1 - len(text) : end - 1], found


def _search(benchmark: Benchmark) -> Callable[[Column], Column]:
    @F.pandas_udf(_SCHEMA)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows, waiting, size = [], [], 0

        def flush() -> None:
            for inside, found in benchmark.hits(waiting) if waiting else ():
                edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
                rows.append((len(inside), edges[::2].astype(np.int32), edges[1::2].astype(np.int32), sorted(found)))
            waiting.clear()

        for text in texts:
            words = split_words(text)
            waiting.append(np.fromiter(map(benchmark.numbers.get, words, repeat(0)), np.int32, len(words)))
            size += len(words)
            if size >= _STREAM:
                flush()
                size = 0
        flush()
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return search


def _passes(benchmark: DataFrame, width: int, words_per_pass: int, stages: StageTables) -> Iterator[Benchmark]:
    """The window tables of each pass, built by one task per pass and fetched one at a time.

    Long items are cut into pieces that overlap by one word less than a window, so that no
    window is lost and none is in two pieces."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"], strict=True):
                words = split_words(text)
                starts = range(0, max(1, len(words) - width + 1), _PIECE) if words else ()
                pieces = [words[i : i + _PIECE + width - 1] for i in starts]
                yield pd.DataFrame({"item": item, "words": [*map(len, pieces)], "text": [*map(b" ".join, pieces)]})

    def build(part: pd.DataFrame) -> pd.DataFrame:
        items = ((item, split_words(text)) for item, text in zip(part["item"], part["text"], strict=True))
        return pd.DataFrame({"tables": [_PICKLED.dumps(Benchmark(items, width))]})

    pieces = stages.write(benchmark.mapInPandas(cut, "item string, words long, text binary").distinct(), "benchmark-pieces")
    parts = -(-(pieces.agg(F.sum("words")).first()[0] or 0) // words_per_pass)
    if parts:
        part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
        tables = stages.write(pieces.groupBy(part).applyInPandas(build, "tables binary"), "benchmark-windows")
        for row in tables.toLocalIterator():
            yield _PICKLED.loads(bytes(row.tables))
    else:
        yield Benchmark([], width)


def _in_passes(docs: DataFrame, text_col: str, output: str, passes: Iterable[Benchmark]) -> DataFrame:
    """``docs`` with what all passes found in each text as ``output``. Each pass writes what it
    found before the next starts."""
    rows = write_stage(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "searched")
    text, found = F.col("doc")[text_col].cast("binary"), None
    for benchmark in passes:
        part = rows.select("row", _search(benchmark)(text).alias("found")).select("row", "found.*")
        # The first pass has the number of words of every text, the others only add to it.
        part = write_stage(part if found is None else part.where(F.size("starts") > 0), "passages")
        found = part if found is None else found.unionByName(part)
    together = [F.flatten(F.collect_list(name)).alias(name) for name in ("starts", "ends", "items")]
    merged = found.groupBy("row").agg(F.struct(F.max("n_words").alias("n_words"), *together).alias("found"))
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name != output]
    return rows.join(merged, "row").select(*kept, F.col("found").alias(output))


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    output: str = "contamination",
    width: int = WINDOW_WORDS,
    words_per_pass: int = WORDS_PER_PASS,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with a struct ``output`` that tells which words repeat a benchmark passage.

    A benchmark text is searched for by every window of ``width`` consecutive words; one of
    fewer words, but not none, is a single window. Fields: ``n_words``, ``n_hit`` (words inside
    any occurrence), ``n_items`` (items with an occurring window), ``items_sha256`` (of their
    ids, sorted as strings and joined by commas) and ``contaminated`` (``n_hit`` > 0).

    Null and empty texts have no words and are clean. Items that share an id count once;
    windows of items without an id are searched for, but such items are not counted. An
    existing column named ``output`` is replaced, other columns stay as they are. With an
    empty benchmark every text is clean.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text"))
    with StageTables(docs.sparkSession) as stages:
        passes = _passes(items, width, words_per_pass, stages)
        first, second = next(passes), next(passes, None)
        if second is None:
            marked = docs.withColumn(output, _search(first)(F.col(text_col).cast("binary")))
        else:
            marked = _in_passes(docs, text_col, output, chain([first, second], passes))
    found = F.col(output)
    # Passages of different passes may overlap: each run counts from where the last one ended.
    n_hit = F.aggregate(
        F.sort_array(F.arrays_zip(found["starts"].alias("start"), found["ends"].alias("end"))),
        F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).alias("end")),
        lambda acc, run: F.struct(
            (acc["sum"] + F.greatest(run["end"] - F.greatest(run["start"], acc["end"]), F.lit(0))).alias("sum"),
            F.greatest(acc["end"], run["end"]).alias("end"),
        ),
    )["sum"]
    names = F.array_distinct(found["items"])
    return marked.withColumn(
        output,
        F.struct(
            found["n_words"].alias("n_words"),
            n_hit.alias("n_hit"),
            F.size(names).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.sort_array(names), ","), 256).alias("items_sha256"),
            (F.size(found["starts"]) > 0).alias("contaminated"),
        ),
    )


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return mark_contamination(docs, benchmark).select("doc_id", "contamination.*")
