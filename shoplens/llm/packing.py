"""Pack tokenized texts into training sequences of a fixed length.

Texts longer than a sequence are cut; all others stay whole.  Each partition
first packs its own pieces by best fit: the longest piece first, each into
the fullest sequence that still has room for it.  Nearly full sequences are
final.  The others become items themselves and are packed again in fewer and
fewer partitions, until one holds all that is left or nothing more can be merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.storage import in_small_batches, stored
from shoplens.llm.tokens import PieceTokenizer
from shoplens.llm.words import release_memory

#: Underfull sequences that one task of a later round packs.
BINS_PER_TASK = 200_000


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, add ``end_id``, and cut what exceeds ``capacity``
    ids into pieces of exactly that length; only the first piece may be
    shorter.  A null or empty text is just the end id.

    Returns (id, piece, start, length, ids_crc32): ``start`` counts the text's
    ids before the piece, the checksum covers its ids as little-endian
    unsigned 32-bit integers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the vocabulary goes with the task, as its worker lives on
        tokenizer, end, width = PieceTokenizer(vocabulary, special=True), end_id.to_bytes(4, "little"), 4 * capacity
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = tokenizer.encode(text.as_py() or "") + end
                cuts = range(len(ids) % width, len(ids), width) if len(ids) % width else range(width, len(ids), width)
                for piece, (start, stop) in enumerate(zip([0, *cuts], [*cuts, len(ids)], strict=True)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start // 4)
                    lengths.append((stop - start) // 4)
                    sums.append(crc32(ids[start:stop]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["id", "piece", "start", "length", "ids_crc32"])
        del tokenizer
        release_memory()

    kind = dict(docs.dtypes)[id_col]
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset of every item, and what
    each bin holds in the end.  Equal items are taken in their order."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while a bin with room for r more exists
    filled: list[int] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, number = capacity, len(filled)
            filled.append(0)
        bins[item], offsets[item] = number, filled[number]
        filled[number] += length
        if room > length:
            rooms[room - length].append(number)
            open_rooms |= 1 << (room - length)
    return bins, offsets, np.array(filled, np.int64)


def _pack_partitions(items: DataFrame, capacity: int, level: int) -> DataFrame:
    """Best fit inside every partition of ``items`` (with a ``length``); adds
    ``sequence_id``, ``offset`` and ``filled``, what the sequence holds."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts)
            bins, offsets, filled = best_fit(table.column("length").to_numpy(), capacity)
            first = (level << 56) + (TaskContext.get().partitionId() << 32)
            for name, values in (("sequence_id", first + bins), ("offset", offsets), ("filled", filled[bins])):
                table = table.append_column(name, pa.array(values, pa.int64()))
            yield from table.combine_chunks().to_batches()

    added = [T.StructField(name, T.LongType()) for name in ("sequence_id", "offset", "filled")]
    return items.mapInArrow(pack, T.StructType([*items.schema, *added]))


def pack_sequences(pieces: DataFrame, capacity: int = 2048, spare: int = 0) -> DataFrame:
    """Give every piece a sequence and a place in it.

    ``pieces`` needs a column ``length`` (1 to ``capacity``); all other columns
    are kept, whatever their names, but for ``sequence_id`` (any numbers) and
    ``offset``, which are added; the pieces of
    a sequence follow each other without a gap.  A sequence with at most
    ``spare`` free places is final at once.  An empty table stays empty.
    """
    # the pieces' own columns stand apart, as they may have any names
    first = stored(_pack_partitions(pieces.select("length", F.struct("*").alias("piece")), capacity, 0), "packed")
    left = stored(first.filter(F.col("filled") < capacity - spare)
                  .select(F.col("sequence_id").alias("item"), F.col("filled").alias("length")).distinct(), "underfull")
    moves, level, done = None, 0, False
    while not done and (count := left.count()) > 1:
        tasks = count // BINS_PER_TASK + 1
        level += 1
        packed = stored(_pack_partitions(left.repartition(tasks), capacity, level), "packed")
        step = packed.select("item", "sequence_id", "offset")
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("item").alias("sequence_id"), F.col("sequence_id").alias("next"),
                                F.col("offset").alias("shift"))
            moves = moves.join(later, "sequence_id", "left").select(
                "item", F.coalesce("next", "sequence_id").alias("sequence_id"),
                (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
        left = stored(packed.filter(F.col("filled") < capacity - spare)
                      .select(F.col("sequence_id").alias("item"), F.col("filled").alias("length")).distinct(),
                      "underfull")
        # sequences that are more than half full cannot be merged with each other
        done = tasks == 1 or left.count() >= count
    if moves is None:
        return first.select("piece.*", "sequence_id", "offset")
    moves = moves.select(F.col("item").alias("sequence_id"), F.col("sequence_id").alias("next"),
                         F.col("offset").alias("shift"))
    return first.join(moves, "sequence_id", "left").select(
        "piece.*", F.coalesce("next", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))
