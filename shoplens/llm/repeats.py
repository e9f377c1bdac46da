"""Find long passages that stand in several texts, by the windows they share.

A passage of ``LEAST_WORDS`` words is a window, and two texts share a passage
exactly where they hold equal windows.  Hashing one window per word of a large
corpus and bringing equal ones together would move too much data, so each
window belongs to the run of ``GRAM`` words in it that has the smallest hash.
Equal windows choose equal runs.  Runs that stand in one text only are dropped
with all their windows; the other windows are compared run by run.  Windows of
a run that very many texts hold are counted before they are brought together,
so that no task has to take them all.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import in_small_batches, sent_if_small, stored
from shoplens.llm.words import ALPHANUMERIC, Words, hash_runs, hash_words, mix, text_slices

#: Least words of a passage, and of the run by which windows are first matched.
LEAST_WORDS = 50
GRAM = 25
#: A run with more places than this is common: its windows are counted first.
COMMON = 1000
#: Most bits (a power of two) of the table that tells which runs are shared.
#: Where it is too small, more windows are compared; the result is the same.
MOST_BITS = 1 << 28
_CHUNK_BITS = 1 << 15


def windows_by_run(words: Words, gram: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``least`` words in text order, and the groups of
    neighbouring windows whose smallest run of ``gram`` words is the same one.

    Returns (hash) of the windows and (row, first word in the row, hash of the
    run, first window) of the groups; the last array has one more entry, the
    number of windows.  Rows with fewer words have none.
    """
    runs, bounds = hash_runs(words, gram)
    width = least - gram + 1
    counts = np.maximum(np.diff(words.bounds) - least + 1, 0)
    if not counts.any():
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none.astype(np.uint64), np.zeros(1, np.int64)
    smallest = sliding_window_view(runs, width).argmin(axis=1) + np.arange(len(runs) - width + 1)
    rows = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = bounds[rows] + at
    hashes = np.zeros(len(rows), np.uint64)
    for step in (*range(0, least - gram, gram), least - gram):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) ^ runs[begin + step])
    places = smallest[begin]
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    return hashes, rows[first], at[first], runs[places[first]], np.append(first, len(rows))


def _runs(texts: DataFrame, gram: int, least: int) -> DataFrame:
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                _, rows, _, keys, _ = windows_by_run(hash_words(part.column("text"), ALPHANUMERIC), gram, least)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), part.column("row").take(pa.array(rows))],
                                                 ["key", "row"])

    return texts.select("row", "text").mapInArrow(select, "key long, row long")


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A table of bits in which the bit of every key is set."""
    bits = min(MOST_BITS, max(_CHUNK_BITS, 1 << (16 * keys.count()).bit_length()))
    bit = F.col("key").bitwiseAND(F.lit(bits - 1))
    chunks = (keys.groupBy(F.shiftright(bit, 15).alias("chunk"))
              .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(_CHUNK_BITS - 1))).alias("bits")))
    table = np.zeros((bits // _CHUNK_BITS, _CHUNK_BITS // 8), np.uint8)
    for chunk in chunks.toLocalIterator():
        table[chunk.chunk] = np.frombuffer(chunk.bits, np.uint8)
    return table.reshape(-1)


def _windows(texts: DataFrame, shared, gram: int, least: int) -> DataFrame:
    """The hashes of the windows of each run that ``shared`` has a bit for, and
    the word at which the first of them begins."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, rows, at, keys, first = windows_by_run(hash_words(part.column("text"), ALPHANUMERIC), gram, least)
                bit = keys & np.uint64(8 * len(table) - 1)
                held = (table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                sizes = np.diff(first)
                ends = np.concatenate([[0], np.cumsum(sizes[held])])
                windows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[np.repeat(held, sizes)].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[held].view(np.int64)), part.column("row").take(pa.array(rows[held])),
                     pa.array(at[held], pa.int32()), windows], ["key", "row", "at", "windows"])

    return texts.select("row", "text").mapInArrow(cut, "key long, row long, at int, windows array<long>")


def _shared_in_task(windows: DataFrame, least: int) -> DataFrame:
    """Bring the windows of each run together and keep what stands in several texts."""

    def matches(table: pa.Table) -> pa.RecordBatch:
        lists = table.column("windows").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        hashes = lists.flatten().to_numpy()
        unit = np.repeat(np.arange(len(sizes)), sizes)
        row = table.column("row").to_numpy()[unit]
        at = table.column("at").to_numpy()[unit] + np.arange(len(unit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = np.lexsort((row, hashes))
        new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        low, high = row[order[starts]][group], row[order[np.append(starts[1:], len(order)) - 1]][group]
        shared = np.flatnonzero(low != high)
        # neighbouring windows of one run make one match
        apart = (np.diff(shared) > 1) | (np.diff(unit[shared]) > 0)
        first = shared[np.concatenate([[True], apart])] if len(shared) else shared
        last = shared[np.concatenate([apart, [True]])] if len(shared) else shared
        return pa.RecordBatch.from_arrays(
            [pa.array(row[first]), pa.array(at[first], pa.int32()), pa.array(at[last] + least, pa.int32()),
             pa.array(np.where(row == low, high, low)[first])], ["row", "first", "last", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            # the last run may go on in the next batch
            keys = table.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield matches(table.slice(0, whole))
            held = table.slice(whole)
        if held:
            yield matches(held)

    in_order = windows.repartition("key").sortWithinPartitions("key")
    return in_order.mapInArrow(compare, "row long, first int, last int, other long")


def _shared_by_count(windows: DataFrame, least: int) -> DataFrame:
    """The same for common runs, whose places mostly have equal windows: each
    list of windows is taken once, with the first and last text that hold it,
    and its shared stretches are handed back to its places."""
    places = windows.select("row", "at", F.xxhash64("windows").alias("list"), "windows")
    lists = places.groupBy("list").agg(F.min("row").alias("low"), F.max("row").alias("high"), F.first("windows").alias("windows"))
    single = stored(lists.select("list", "low", "high", F.posexplode("windows").alias("step", "window")), "common-windows")
    shared = stored(single.groupBy("window").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                    .filter("low <> high"), "shared-windows")
    # a list has at most as many windows as can share their smallest run
    steps = single.select("list", "step", "window").join(sent_if_small(shared), "window")
    in_list = Window.partitionBy("list").orderBy("step")
    stretches = stored(steps.withColumn("stretch", F.col("step") - F.row_number().over(in_list)).groupBy("list", "stretch")
                       .agg(F.min("step").alias("from"), F.max("step").alias("to"), F.min_by("low", "step").alias("low"),
                            F.min_by("high", "step").alias("high")), "shared-stretches")
    return places.drop("windows").join(sent_if_small(stretches), "list").select(
        "row", (F.col("at") + F.col("from")).alias("first"), (F.col("at") + F.col("to") + least).alias("last"),
        F.when(F.col("row") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other"))


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS, gram: int = GRAM, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Find the passages of at least ``least`` words that also stand in another text.

    Returns one row per passage of a text: the text's id, ``first_word``,
    ``end_word`` (exclusive), ``n_words`` and ``other_id``, one of the texts that
    share it.  Words are runs of letters, digits and non-ASCII characters,
    without regard to case (A-Z) and punctuation; overlapping passages are
    joined.  Null, empty and short texts have none.  Equal rows (the same id
    and text) count as one text.
    """
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row"))
    runs = stored(_runs(texts, gram, least).groupBy("key")
                  .agg(F.min("row").alias("low"), F.max("row").alias("high"), F.count("*").alias("places"))
                  .filter("low <> high").select("key", "places"), "shared-runs")
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(runs))
    windows = stored(_windows(texts, table, gram, least), "windows")
    common = sent_if_small(runs.filter(F.col("places") > COMMON).select("key"))
    found = stored(_shared_in_task(windows.join(common, "key", "left_anti"), least)
                   .union(_shared_by_count(windows.join(common, "key", "left_semi"), least)), "matches")
    inside = Window.partitionBy("row").orderBy("first", "last")
    reach = F.max("last").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    passages = (found.withColumn("new", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int"))
                .withColumn("passage", F.sum("new").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("row", "passage")
                .agg(F.min("first").alias("first_word"), F.max("last").alias("end_word"), F.min("other").alias("other")))
    names = sent_if_small(stored(texts.select("row", "id").dropDuplicates(["row"]), "names"))
    named = passages.join(names, "row").join(names.toDF("other", "other_id"), "other")
    return named.select(F.col("id").alias(id_col), "first_word", "end_word",
                        (F.col("end_word") - F.col("first_word")).alias("n_words"), "other_id")
