"""Operators over ordered records: de-duplication, record groups, fill-down, numbering.

Export files are ordered text: a record with a title opens a contract and the untitled
records after it are further awards of that contract. Spark has no row order, so the
order is carried explicitly as ``(file, ordinal)`` columns and every operator here is a
window over those columns.

A plain ``Window.partitionBy(file)`` puts a whole file in one task. To stay safe when a
single file (or a single contract key) holds a large share of all records, each file is
cut into *chunks* of ``chunk_rows`` consecutive ordinals. Windows run per
``(file, chunk)``; what a chunk needs from the chunks before it (how many groups opened
earlier, the values still being filled down, how many records a key already had) is
computed on a one-row-per-chunk summary and joined back. Normal exports fit in one chunk,
so the summary adds only small aggregations; a huge file is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions.cleanse import row_digest
from procurelake.operators.packing import repartition_texts
from procurelake.session import write_stage

# Ordinals per chunk. A task then sorts and scans at most this many records of one file
# for the ordered windows, whatever the size of the file.
DEFAULT_CHUNK_ROWS = 1 << 18

_UNBOUNDED = Window.unboundedPreceding

# Records of one key that follow one another in a group form a run: the ordinal that opens it, a
# record's place in it and whether the record ends it.
RUN_COL, PLACE_COL, ENDS_COL = "_run", "_run_place", "_run_ends"

# Bits that stand for the runs whose key came up earlier; at most 2**19 words are sent to the tasks.
_RUN_BITS = 1 << 25


def chunk_of(order_col: str, chunk_rows: int) -> Column:
    """Chunk number of a 1-based ordinal: ordinals 1..chunk_rows are chunk 0, and so on."""
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    return F.floor((F.col(order_col) - F.lit(1)) / F.lit(chunk_rows)).cast("long")


def fill_down_groups(
    df: DataFrame,
    file_col: str,
    order_col: str,
    marker_col: str,
    fill_cols: Sequence[str],
    *,
    group_col: str | None = None,
    dedupe: bool = True,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    chunk_col: str | None = None,
    run_keys: Sequence[str] = (),
    materialize: bool = True,
) -> DataFrame:
    """Split each file into record groups and fill values down within a group.

    Within a file, ordered by ``order_col``, a record whose ``marker_col`` is not NULL
    opens a new group; records before the first marker form group 0. Each column in
    ``fill_cols`` is replaced by its last non-NULL value at or above the record within
    the same group (NULL when there is none). Fill never crosses a group or a file.

    ``dedupe`` keeps one record per ``(file, order)``; repeated landings of a record are
    identical, so which copy survives does not matter. ``group_col``, when given, receives
    the 0-based group number within the file.

    ``chunk_col`` names a column already holding :func:`chunk_of` of the ordinal; pass it
    when the input is already ``repartition(file_col, chunk_col)``-ed, so the expensive
    per-record work above runs after that shuffle and no second shuffle is needed.

    With ``run_keys``, some of ``fill_cols``, the records also get the columns by which
    :func:`number_runs` numbers them within these keys.

    Plan: one shuffle of the records by ``(file, chunk)`` and one sort by ordinal; the
    de-duplication, the group count and all fills are windows over that same ordering.
    With ``materialize`` the windowed records are written once as a Parquet table in the
    session's checkpoint folder, because several branches read them (the records passed
    through, the few records continuing a group from an earlier chunk, and the per-chunk
    summary); a lost executor then loses nothing. Only records of files spanning several
    chunks take part in the summary and the join; all others pass straight through.
    """
    fill_cols = list(fill_cols)
    tmp_seq = "_fd_seq"
    tmp_chunk = chunk_col or "_fd_chunk"
    within = Window.partitionBy(file_col, tmp_chunk).orderBy(order_col)
    running = within.rowsBetween(_UNBOUNDED, Window.currentRow)

    out = df if chunk_col else df.withColumn(tmp_chunk, chunk_of(order_col, chunk_rows))
    if dedupe:
        out = out.withColumn("_fd_prev", F.lag(order_col).over(within))
        out = out.where(F.col("_fd_prev").isNull() | (F.col("_fd_prev") != F.col(order_col)))
        out = out.drop("_fd_prev")

    # Groups opened so far inside this chunk.
    out = out.withColumn(tmp_seq, F.count(marker_col).over(running))

    # Last non-NULL value in the chunk, tagged with the group it came from; it counts only
    # when that group is the record's own group.
    tagged = {
        f"_fd_t_{i}": F.last(
            F.when(F.col(c).isNotNull(), F.struct(F.col(tmp_seq).alias("g"), F.col(c).alias("v"))),
            ignorenulls=True,
        ).over(running)
        for i, c in enumerate(fill_cols)
    }
    out = out.withColumns(tagged)
    out = out.withColumns(
        {
            f"_fd_l_{i}": F.when(F.col(f"_fd_t_{i}.g") == F.col(tmp_seq), F.col(f"_fd_t_{i}.v"))
            for i in range(len(fill_cols))
        }
    ).drop(*tagged)
    if run_keys:
        # Values still to come from earlier chunks are the same for all records of a run.
        key = F.struct(tmp_seq, *[f"_fd_l_{fill_cols.index(c)}" for c in run_keys])
        out = out.withColumns({"_fd_opens": ~key.eqNullSafe(F.lag(key).over(within)), "_fd_n": F.row_number().over(within)})
        opened = F.last(F.when(F.col("_fd_opens"), F.struct(F.col(order_col).alias("at"), F.col("_fd_n").alias("n"))), True)
        out = out.withColumns({"_fd_run": opened.over(running), ENDS_COL: F.coalesce(F.lead("_fd_opens").over(within), F.lit(True))})
        out = out.withColumns({RUN_COL: F.col("_fd_run.at"), PLACE_COL: F.col("_fd_n") - F.col("_fd_run.n") + F.lit(1)})
        out = out.drop("_fd_opens", "_fd_n", "_fd_run")
    # Only the filled values go on; groups opened per chunk are the counter's maximum.
    input_order = out.columns
    out = out.drop(*fill_cols)
    if materialize:
        out = write_stage(out, "filled-records")

    # Only files spanning several chunks need anything from earlier chunks. They are few, at most
    # one per ``chunk_rows`` records, so their names go to the records and no record is shuffled.
    long_files = F.broadcast(out.where(F.col(tmp_chunk) >= 1).select(file_col).distinct())
    spanning = out.join(long_files, [file_col], "left_semi")

    # One row per chunk of such files: groups it opens and, for the last group in it, the
    # value filled so far (the filled value on the chunk's last record).
    local = [f"_fd_l_{i}" for i in range(len(fill_cols))]
    summary = spanning.groupBy(file_col, tmp_chunk).agg(
        F.max(tmp_seq).alias("_fd_opened"),
        F.max_by(F.struct(*[F.col(c) for c in local]), F.col(order_col)).alias("_fd_tail"),
    )
    per_file = Window.partitionBy(file_col).orderBy(tmp_chunk)
    summary = summary.withColumn(
        "_fd_offset",
        F.coalesce(F.sum("_fd_opened").over(per_file.rowsBetween(_UNBOUNDED, -1)), F.lit(0)).cast("long"),
    ).withColumn("_fd_tail_group", F.col("_fd_offset") + F.col("_fd_opened"))
    same_tail = Window.partitionBy(file_col, "_fd_tail_group").orderBy(tmp_chunk).rowsBetween(
        _UNBOUNDED, Window.currentRow
    )
    summary = summary.withColumns(
        {f"_fd_cum_{i}": F.last(F.col(f"_fd_tail.{c}"), ignorenulls=True).over(same_tail) for i, c in enumerate(local)}
    )
    # What the previous chunk hands over to the records of this chunk that continue its
    # last group (those before this chunk's first marker).
    carry = summary.select(
        file_col,
        tmp_chunk,
        "_fd_offset",
        *[F.lag(f"_fd_cum_{i}").over(per_file).alias(f"_fd_c_{i}") for i in range(len(fill_cols))],
    )

    later = F.col(tmp_chunk) >= F.lit(1)
    needs = (later if group_col is not None else later & (F.col(tmp_seq) == F.lit(0)))
    joined = out.where(needs).join(carry, [file_col, tmp_chunk], "left")
    continued = F.col(tmp_seq) == F.lit(0)
    joined = joined.withColumns(
        {
            c: F.when(continued, F.coalesce(F.col(f"_fd_l_{i}"), F.col(f"_fd_c_{i}"))).otherwise(F.col(f"_fd_l_{i}"))
            for i, c in enumerate(fill_cols)
        }
    )
    rest = out.where(~needs).withColumns({c: F.col(f"_fd_l_{i}") for i, c in enumerate(fill_cols)})
    if group_col is not None:
        joined = joined.withColumn(group_col, F.col("_fd_offset") + F.col(tmp_seq))
        rest = rest.withColumn(group_col, F.col(tmp_seq))
    carried = [f"_fd_c_{i}" for i in range(len(fill_cols))]
    helpers = [tmp_seq] + local + ([] if chunk_col else [tmp_chunk])
    result = rest.drop(*helpers).unionByName(joined.drop(*helpers, "_fd_offset", *carried))
    ordered_cols = [c for c in input_order if c in result.columns]
    return result.select(*ordered_cols, *[c for c in result.columns if c not in ordered_cols])


def number_runs(df: DataFrame, keys: Sequence[str], file_col: str, out_col: str) -> DataFrame:
    """1-based number of each record among those of its ``keys``, by file and ordinal.

    ``df`` comes from :func:`fill_down_groups` with ``run_keys`` and holds all records of the keys
    in it. NULL key values compare equal.

    A record's number is its place in its run, plus the records in earlier runs of the key. Only
    one row per run is shuffled for these. Most keys have a single run, so most records need
    nothing added: a bit per run, at the place its hash gives, tells which may. Only these records
    are joined, and the others stay where they are.
    """
    runs = df.where(ENDS_COL).select(row_digest(*keys).alias("_key"), file_col, RUN_COL, PLACE_COL)
    earlier = Window.partitionBy("_key").orderBy(file_col, RUN_COL).rowsBetween(_UNBOUNDED, -1)
    before = runs.withColumn("_before", F.sum(PLACE_COL).over(earlier)).where(F.col("_before") > 0)
    before = write_stage(before.select(file_col, RUN_COL, "_before"), "later-runs")

    spot = F.pmod(F.xxhash64(file_col, RUN_COL), F.lit(_RUN_BITS))
    word, bit = F.shiftright(spot, 6).alias("_word"), (spot % 64).cast("int")
    bits = before.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    marked = df.withColumn("_word", word).join(F.broadcast(bits), "_word", "left")
    is_later = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == F.lit(1)
    first = marked.where(~is_later).withColumn("_before", F.lit(0).cast("long"))
    later = marked.where(is_later).join(before, [file_col, RUN_COL], "left")
    number = (F.coalesce("_before", F.lit(0)) + F.col(PLACE_COL)).cast("long")
    return first.unionByName(later).withColumn(out_col, number).drop(
        "_word", "_bits", "_before", RUN_COL, PLACE_COL, ENDS_COL
    )


def number_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    split_cols: Sequence[str],
    order_col: str,
    out_col: str,
) -> DataFrame:
    """1-based ``row_number()`` per ``keys`` ordered by ``(*split_cols, order_col)``.

    NULL key values compare equal, so all-NULL keys form one group. Same result as
    ``row_number().over(Window.partitionBy(*keys).orderBy(*split_cols, order_col))`` but
    without sending a whole key to one task: records are numbered within
    ``(keys, split_cols)`` and shifted by the number of records of the same key in the
    splits that sort before. The offsets come from a count per ``(keys, splits)``, which is
    aggregated map-side and is far smaller than the records. Keys are compared by a 128-bit
    digest, so that long titles are neither sorted nor joined.

    ``split_cols`` must make the split small: for export records, the file and the
    chunk of the ordinal.
    """
    keys, split_cols = list(keys), list(split_cols)
    key = "_nk_key"
    base = df.withColumn(key, row_digest(*keys))
    local = Window.partitionBy(key, *split_cols).orderBy(order_col)
    out = repartition_texts(base, [key, *split_cols]).withColumn("_nk_local", F.row_number().over(local))

    counts = base.groupBy(key, *split_cols).agg(F.count(F.lit(1)).alias("_nk_n"))
    earlier = Window.partitionBy(key).orderBy(*split_cols).rowsBetween(_UNBOUNDED, -1)
    offsets = counts.select(
        key,
        *split_cols,
        F.coalesce(F.sum("_nk_n").over(earlier), F.lit(0)).cast("long").alias("_nk_offset"),
    )
    out = out.join(offsets, [key, *split_cols], "inner")
    return out.withColumn(out_col, (F.col("_nk_offset") + F.col("_nk_local")).cast("long")).drop(
        key, "_nk_local", "_nk_offset"
    )


def number_rows_by_file(df: DataFrame, file_col: str, out_col: str, scan_id_col: str) -> DataFrame:
    """1-based ordinal of each record within its file, in scan order.

    ``scan_id_col`` must be ``monotonically_increasing_id()`` taken straight off a scan that
    reads each file whole and in order (a non-splittable CSV scan). Such ids are
    consecutive within a file, so the ordinal is the id minus the file's smallest id plus
    one: a small per-file aggregate joined back, with no shuffle or sort of the records. It is
    sent to every task: it has one row per file, as has the list of files Spark keeps to scan them.
    """
    first = df.groupBy(file_col).agg(F.min(scan_id_col).alias("_nr_first"))
    out = df.join(F.broadcast(first), [file_col], "inner")
    return out.withColumn(out_col, (F.col(scan_id_col) - F.col("_nr_first") + F.lit(1)).cast("long")).drop(
        "_nr_first"
    )
