"""Bit tables that tell tasks which hashes of a large set to look for."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

#: Bits of a table for each hash in it, and at most (128 MB); a fuller table lets more others pass.
ENTRY_BITS, MOST_BITS = 16, 1 << 30
_CHUNK_BITS = 1 << 20


def bit_table(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test, for use in tasks, that all ``keys`` (key: long) pass and few others."""
    keys = stored(keys, "hashes")
    bits = 1 << int(np.clip(np.ceil(np.log2(ENTRY_BITS * max(1, keys.count()))), 16, np.log2(MOST_BITS)))

    def pack(rows: pa.Table) -> pa.Table:
        places = rows.column("place").to_numpy()
        chunk = np.zeros(min(bits, _CHUNK_BITS), dtype=np.uint8)
        chunk[places % _CHUNK_BITS] = 1
        return pa.table({"chunk": pa.array([int(places[0]) // _CHUNK_BITS]), "bits": pa.array([np.packbits(chunk).tobytes()])})

    place = F.col("key").bitwiseAND(bits - 1)
    packed = (keys.select(place.alias("place")).distinct().groupBy(F.shiftright("place", 20))
              .applyInArrow(pack, "chunk long, bits binary").collect())
    table = np.zeros(bits // 8, dtype=np.uint8)
    for row in packed:
        start = row.chunk * _CHUNK_BITS // 8
        table[start:start + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)
    sent = keys.sparkSession.sparkContext.broadcast(table)

    def holds(hashes: np.ndarray) -> np.ndarray:
        places = hashes & np.uint64(bits - 1)
        return (sent.value[places >> np.uint64(3)] >> (np.uint64(7) - (places & np.uint64(7))).astype(np.uint8) & 1).astype(bool)

    return holds
