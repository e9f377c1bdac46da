"""Find benchmark texts inside training texts with a positional inverted index.

The index is split by documents: each row (a shard) covers a few megabytes of
whole texts and holds, for every distinct word, the sorted list of places
where it stands.  A search cuts each benchmark item into windows of
consecutive words.  In every shard it takes the places of a window's rarest
word, shifts them to the window's start, and intersects them with the shifted
lists of the next rarest words until only true occurrences are left.

A benchmark is searched in blocks of bounded size, so it may be of any length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import LARGE_ROWS, in_small_batches, stored
from shoplens.llm.words import ALPHANUMERIC, hash_words, text_slices

#: Places left free between two texts of a shard, so that no window, even with
#: displaced words, reaches from one into the next.
GAP = 64
#: Characters of benchmark text that are searched for at once.
BLOCK_CHARS = 8 << 20
_CANDIDATES = 1 << 18
_PLACE = np.int64(32)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every word of every text; returns the stored index, one row per shard.

    Words are runs of letters, digits and non-ASCII characters, lower-cased
    (A-Z).  A null text has no words.  Rows with null or repeated ids are kept
    apart, as each row has its own place in a shard.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, bounds = hash_words(part.column("text"), ALPHANUMERIC)
                counts = np.diff(bounds)
                places = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)) * GAP, counts)
                order = np.argsort(hashes, kind="stable")
                terms, firsts = np.unique(hashes[order], return_index=True)
                packed = [terms, firsts.astype(np.uint32), places[order].astype(np.uint32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64())]
                    + [pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), column)
                       for column in (part.column("id"), pa.array(counts, pa.int64()))]
                    + [pa.array([x.tobytes()], pa.binary()) for x in packed],
                    ["shard", "ids", "counts", "terms", "firsts", "places"])
                number += 1

    kind = dict(docs.dtypes)[id_col]
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"shard long, ids array<{kind}>, counts array<long>, terms binary, firsts binary, places binary"
    return stored(texts.mapInArrow(index, schema), "word-index", **LARGE_ROWS)


def _windows(texts: list, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of the items, the windows as rows of word numbers (-1
    after the end of an item shorter than a window), and each window's item."""
    hashes, bounds = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    terms, numbers = np.unique(hashes, return_inverse=True)
    counts = np.diff(bounds)
    starts = np.where(counts > 0, np.maximum(counts - length, 0) + 1, 0)
    items = np.repeat(np.arange(len(texts)), starts)
    at = np.arange(len(items)) - np.repeat(np.cumsum(starts) - starts, starts)
    grid = at[:, None] + np.arange(length)[None, :]
    inside = grid < counts[items][:, None]
    windows = np.where(inside, numbers[np.minimum(bounds[items][:, None] + grid, max(len(numbers) - 1, 0))]
                       if len(numbers) else -1, -1)
    return terms, windows, items


def _occurrences(terms, firsts, places, wanted, windows, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (window, start place, exact) of all occurrences in one shard."""
    lengths = np.diff(np.append(firsts, len(places)))
    found = np.minimum(np.searchsorted(terms, wanted), max(len(terms) - 1, 0))
    counts = np.where(terms[found] == wanted, lengths[found], 0) if len(terms) else np.zeros(len(wanted), np.int64)
    used = counts[windows]
    used[windows < 0] = np.iinfo(np.int64).max
    alive = np.flatnonzero(used.min(axis=1) > 0)
    if not len(alive):
        return
    rarest = np.argsort(used[alive], axis=1, kind="stable")
    # the lists of all wanted words, one after the other, searchable by (word, place)
    here = np.flatnonzero(counts)
    begins = np.cumsum(counts[here]) - counts[here]
    source = np.arange(counts[here].sum()) + np.repeat(firsts[found[here]] - begins, counts[here])
    lists = (np.repeat(here, counts[here]) << _PLACE) + places[source]
    begin_of = np.zeros(len(wanted), np.int64)
    begin_of[here] = begins

    todo = used[alive, rarest[:, 0]]
    ends = np.cumsum(todo)
    cut = 0
    while cut < len(alive):
        stop = max(cut + 1, int(np.searchsorted(ends, (ends[cut - 1] if cut else 0) + _CANDIDATES, side="right")))
        group, many = np.arange(cut, stop), todo[cut:stop]
        row = np.repeat(group, many)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        offset = rarest[row, 0]
        start = (lists[begin_of[windows[alive[row], offset]] + inner] & 0xFFFFFFFF) - offset
        exact = np.ones(len(row), bool)
        for step in range(1, windows.shape[1]):
            offset = rarest[row, step]
            word = windows[alive[row], offset]
            place = start + offset
            target = (np.maximum(word, 0) << _PLACE) + place
            near = np.minimum(np.searchsorted(lists, target - slop), len(lists) - 1)
            keep = (word < 0) | ((lists[near] >= target - slop) & (lists[near] <= target + slop))
            if slop:
                same = np.minimum(np.searchsorted(lists, target), len(lists) - 1)
                exact &= (word < 0) | (lists[same] == target)
            row, start, exact = row[keep], start[keep], exact[keep]
            if not len(row):
                break
        if len(row):
            yield alive[row], start, exact
        cut = stop


def _spans(bases: np.ndarray, item, start, size, exact) -> tuple[np.ndarray, ...]:
    """Join overlapping or touching windows of one item in one text to spans
    (text, item, first word, end word, exact)."""
    text = np.searchsorted(bases, start, side="right") - 1
    order = np.lexsort((start, exact, item, text))
    text, item, start, size, exact = (x[order] for x in (text, item, start, size, exact))
    end = start + size
    new = np.ones(len(start), bool)
    if not len(start):
        return text, item, start, end, exact
    new[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (start[1:] > end[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return text[first], item[first], start[first] - bases[text[first]], end[last] - bases[text[first]], exact[first]


def search(index: DataFrame, benchmark: DataFrame, length: int = 10, slop: int = 0, id_col: str = "doc_id",
           item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Find every occurrence of every window of ``length`` consecutive
    benchmark words in the indexed texts.

    Returns one row per indexed text: its id, ``n_words`` and ``spans``, an
    array of (item, first, last, exact): the words from ``first`` up to before
    ``last`` belong to that item.  An item with fewer words, but not none, is
    one window; a null or empty item matches nothing.  With ``slop`` above 0,
    each word of a window may also stand up to ``slop`` places off; those
    proximity matches have ``exact`` false.  Repeated items are reported each.
    """
    if slop * 2 + length > GAP:
        raise ValueError(f"length and twice the slop must stay below {GAP}")
    spark = index.sparkSession
    key = dict(benchmark.dtypes)[item_col]
    kind = dict(index.dtypes)["ids"][len("array<"):-1]
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    struct = f"struct<item:{key},first:long,last:long,exact:boolean>"
    item_type = items.limit(0).toArrow().schema.field("item").type

    def in_block(block) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, (wanted, windows, owners) = block.value
            sizes = (windows >= 0).sum(axis=1)
            for batch in batches:
                for shard in range(batch.num_rows):
                    ids, counts = batch.column("ids")[shard].values, batch.column("counts")[shard].values.to_numpy()
                    terms, firsts, places = (np.frombuffer(batch.column(c)[shard].as_buffer(), dtype=kind)
                                             for c, kind in (("terms", "u8"), ("firsts", "u4"), ("places", "u4")))
                    bases = np.cumsum(counts) - counts + np.arange(len(counts)) * GAP
                    hits = list(_occurrences(terms, firsts.astype(np.int64), places.astype(np.int64), wanted, windows,
                                             slop)) if len(windows) else []
                    window, start, exact = (np.concatenate(x) for x in zip(*hits, strict=True)) if hits else (
                        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
                    text, item, first, last, exact = _spans(bases, owners[window], start, sizes[window], exact)
                    spans = pa.StructArray.from_arrays(
                        [names.take(pa.array(item, pa.int64())), pa.array(first, pa.int64()), pa.array(last, pa.int64()),
                         pa.array(exact)], ["item", "first", "last", "exact"])
                    ends = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch.column("shard")[shard], len(counts)),
                         pa.array(np.arange(len(counts))), ids, pa.array(counts),
                         pa.ListArray.from_arrays(pa.array(ends), spans)], ["shard", "at", "id", "n_words", "spans"])

        return index.mapInArrow(find, f"shard long, at long, id {kind}, n_words long, spans array<{struct}>")

    parts = []
    for number in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).collect()
        names = pa.array([r.item for r in rows], item_type)
        parts.append(in_block(spark.sparkContext.broadcast((names, _windows([r.text for r in rows], length)))))
    return merge_blocks(parts).withColumnRenamed("id", id_col)


def merge_blocks(parts: list[DataFrame]) -> DataFrame:
    """Put together what the blocks of a benchmark found in each text."""
    if len(parts) == 1:
        return parts[0].select("id", "n_words", "spans")
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.groupBy("shard", "at").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("spans")).alias("spans")).select("id", "n_words", "spans")


def words_in_spans(spans: str) -> F.Column:
    """Number of words that lie in at least one exact span of the column ``spans``."""
    return F.expr(f"""aggregate(
        array_sort(transform(filter({spans}, s -> s.exact), s -> struct(s.first as first, s.last as last))),
        struct(0L as words, 0L as upto),
        (seen, s) -> struct(seen.words + greatest(0L, s.last - greatest(s.first, seen.upto)) as words,
                            greatest(seen.upto, s.last) as upto),
        seen -> seen.words)""")
