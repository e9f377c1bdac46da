"""Near-duplicate texts: an exact Jaccard join of word shingles.

Texts with equal shingle sets form one class, and only classes take part in
the join.  All shingles are put in one global order, rare ones first; two
sets that are similar enough must then share one of their first few shingles
(their prefixes).  Classes with equal prefixes and sizes are collapsed into
one group, groups that share a prefix shingle are paired and filtered by size
and by how much of their prefixes they share, and the members of surviving pairs are verified on their whole
sets.

Chains and large families of copies would make the number of pairs grow with
the square of the family, so the join runs twice.  The first run verifies
one promising partner for each class.  The second looks only at pairs that
are not yet in one component, which loses no link between different ones.  A
large family may also hold many texts that are close to it but not close
enough; a small bitmap of each set tells how much two sets differ at least, so
that most such pairs are never formed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.storage import in_small_batches, sent_if_small, stored
from shoplens.llm.words import NOT_BLANK, hash_runs, hash_words, mix, text_slices

#: The table that estimates how common a shingle is has one cell for so many
#: bytes of text, so that it tells shingles apart as well in a large corpus, and
#: at least and at most so many cells (32 MB when sent).  The estimate only sets
#: the order of shingles; any order gives the same links.
CELL_BYTES, LEAST_CELLS, MOST_CELLS = 256, 1 << 20, 1 << 25
_CHUNK = 1 << 14
#: Bits that sum up a shingle set: each tells whether an odd number of its
#: shingles fall on it.  Two sets differ in at least as many shingles as bits.
PARITY_BITS = 512


def _shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """Approximate frequency class (0 to 31, a logarithm) by hash cell."""
    wanted = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CELL_BYTES
    size = min(max(1 << int(wanted).bit_length(), LEAST_CELLS), MOST_CELLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size, dtype="<u4")
        for batch in batches:
            for part in text_slices(batch, "text"):
                shingles = hash_runs(hash_words(part.column("text"), NOT_BLANK), words).hashes
                places, uses = np.unique(shingles & np.uint64(size - 1), return_counts=True)
                cells[places] += uses.astype("<u4")
        chunks = [i for i in range(0, size, _CHUNK) if cells[i:i + _CHUNK].any()]
        yield pa.RecordBatch.from_pydict({
            "chunk": pa.array([i // _CHUNK for i in chunks], pa.int32()),
            "cells": pa.array([pa.compress(cells[i:i + _CHUNK], codec="zstd", asbytes=True) for i in chunks], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, chunk = np.zeros(_CHUNK, dtype=np.int64), 0
        for batch in batches:
            chunk = batch.column("chunk")[0].as_py()
            for cells in batch.column("cells"):
                total += np.frombuffer(pa.decompress(cells.as_buffer(), 4 * _CHUNK, codec="zstd"), dtype="<u4")
        level = np.minimum(np.log2(total + 1), 31).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()),
                                          "cells": pa.array([level.tobytes()], pa.binary())})

    schema = "chunk int, cells binary"
    sums = texts.select("text").mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema)
    levels = np.zeros(size, dtype=np.uint8)
    for row in sums.collect():
        levels[row.chunk * _CHUNK:(row.chunk + 1) * _CHUNK] = np.frombuffer(row.cells, dtype=np.uint8)
    return levels


def _ordered_sets(part: pa.RecordBatch, words: int, levels: np.ndarray) -> Iterator[np.ndarray]:
    """Each row's distinct shingles in the global order, rare ones first."""
    shingles, bounds = hash_runs(hash_words(part.column("text"), NOT_BLANK), words)
    level = levels[shingles & np.uint64(len(levels) - 1)].astype(np.uint64)
    keys = (level << np.uint64(58)) | (mix(shingles) >> np.uint64(6))
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(keys[start:stop])


def _parities(keys: np.ndarray) -> np.ndarray:
    odd = np.bincount((keys & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signed(values) -> pa.Array:
    return pa.array(np.asarray(values, dtype=np.uint64).view(np.int64))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(np.concatenate(parts)))


def _prefixes(texts: DataFrame, words: int, percent: int, levels) -> DataFrame:
    """Per row: size, signature and parities of its shingle set, and its prefix."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, signs, bits, prefixes = [], [], [], []
                for keys in _ordered_sets(part, words, levels.value):
                    size = len(keys)
                    sizes.append(size)
                    signs.append(int(mix(keys).sum()) if size else 0)
                    bits.append(_parities(keys))
                    prefixes.append(keys[:size - -(-percent * size // 100) + 1].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("row"), pa.array(sizes, pa.int64()), _signed(signs),
                     _lists(bits), _lists(prefixes)], ["id", "row", "size", "sign", "bits", "prefix"])

    kind = dict(texts.dtypes)["id"]
    return texts.mapInArrow(sign, f"id {kind}, row long, size long, sign long, bits array<long>, prefix array<long>")


def _sets(texts: DataFrame, words: int, levels) -> DataFrame:
    """The whole shingle set of each given class, as packed 64-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                packed = [keys.tobytes() for keys in _ordered_sets(part, words, levels.value)]
                yield pa.RecordBatch.from_arrays([part.column("sign"), pa.array(packed, pa.binary())], ["sign", "keys"])

    return texts.select("sign", "text").mapInArrow(pack, "sign long, keys binary")


def _similar(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int, levels) -> DataFrame:
    """Keep the pairs (a, b) of classes whose whole sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                left = np.frombuffer(left.as_buffer(), dtype=np.uint64)
                right = np.frombuffer(right.as_buffer(), dtype=np.uint64)
                merged = np.sort(np.concatenate([left, right]), kind="stable")
                shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("sign")).distinct()
    rows = stored(classes.select("sign", "row").join(wanted, "sign"), "wanted")
    sets = stored(_sets(texts.join(sent_if_small(rows), "row").dropDuplicates(["sign"]), words, levels), "sets")
    joined = (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
              .select("a", "b", "left", "right"))
    return joined.mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    percent: int = 85) -> DataFrame:
    """Link texts whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, and follow the links.

    Returns one row per input row: the id, ``n_shingles`` (long, size of the
    set) and ``component_id``, the smallest id reachable by links, its own
    included.  Words are runs of non-blank characters, lower-cased (A-Z).  A
    text with fewer words than a shingle is one shingle as a whole; null and
    empty texts have none and are linked with nothing.  Rows with a null id
    keep their row and can carry links; a component of such rows only has a
    null ``component_id``.  Repeated rows stay repeated; other columns are
    ignored.  Shingles are compared by 58-bit hashes.
    """
    spark = docs.sparkSession
    # ids may repeat or be null, so a row is known by its content
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(id_col, text_col).alias("row"))
    levels = spark.sparkContext.broadcast(_shingle_counts(texts, words))
    signed = stored(_prefixes(texts, words, percent, levels), "prefixes")
    # equal sets have equal prefixes, so any row can stand for its class
    classes = stored(signed.filter("size > 0").drop("id").dropDuplicates(["sign", "size"])
                     .withColumn("family", F.xxhash64("size", "prefix")), "classes")
    groups = classes.select("family", "size", "sign", "bits")
    families = stored(groups.groupBy("family").agg(F.min("sign").alias("sign"), F.count("*").alias("members")), "families")
    others = stored(groups.drop("bits").join(families.filter("members > 1").select("family", F.col("sign").alias("head")), "family")
                    .filter("sign <> head").select("sign", "head"), "members")
    heads = classes.join(sent_if_small(others.select("sign")), "sign", "left_anti")
    postings = heads.select("family", "size", F.posexplode("prefix").alias("at", "key"))
    # a text with few rare shingles of its own before a shared one is the likely source of the others
    in_order = Window.partitionBy("key").orderBy("at", "size", "family")
    entry = F.struct("family", "size", "at")
    near = (f"{100 + percent} * least(size - at, {{0}}.size - {{0}}.at) >= {percent} * (size + {{0}}.size)")
    # how many shingles the prefixes of two similar sets share at least
    common = (f"ceil({percent} * ({{0}} + {{1}}) / {100 + percent}) - ceil({percent} * greatest({{0}}, {{1}}) / 100) + 1")
    shared = stored(
        postings.withColumn("source", F.first(entry).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("before", F.lag(entry).over(in_order))
        .withColumn("after", F.lead("family").over(in_order))
        .filter("before is not null or after is not null")
        .withColumn("previous", F.when(F.col("before").isNull(), None)
                    .when(F.expr(near.format("source")), F.col("source"))
                    .when(F.expr(near.format("before")), F.col("before")))
        .select("key", "family", "size", "at", "previous"), "postings")

    # first run: the partner that shares most of the prefix, and the group's first member
    partner = (shared.filter("previous is not null")
               .groupBy("family", "size", F.col("previous.family").alias("previous"), F.col("previous.size").alias("other"))
               .count().filter("4 * count >= " + common.format("size", "other"))
               .groupBy("family").agg(F.max_by("previous", F.struct("count", "previous")).alias("previous")))
    head = families.select("family", F.col("sign").alias("head"))
    across = (partner.join(head, "family").select("previous", F.col("head").alias("a"))
              .join(head.withColumnRenamed("family", "previous"), "previous").select("a", F.col("head").alias("b")))
    within = others.toDF("a", "b")
    first = stored(_similar(across.union(within), classes, texts, words, percent, levels), "links")
    found = connected_components(first)

    # second run: what shares a prefix shingle across components
    members = stored(groups.join(found.withColumnRenamed("node", "sign"), "sign", "left")
                     .withColumn("component", F.coalesce("component", "sign")), "members")
    # the bits of one set say nothing about a family of several
    spread = stored(members.groupBy("family").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                  F.when(F.count("*") == 1, F.first("bits")).alias("bits")), "spread")
    placed = shared.select("key", "family", "size", "at")
    mixed = (placed.join(spread.drop("bits"), "family").groupBy("key")
             .agg(F.min("low").alias("first"), F.max("high").alias("last")).filter("first <> last"))
    placed = stored(placed.join(mixed.select("key"), "key").join(spread, "family"), "postings")
    a, b = placed.alias("a"), placed.alias("b")
    # where the first shared shingle stands bounds how much two sets can share, and
    # since rare shingles come first, texts with many words of their own drop out here
    differing = " + ".join(f"bit_count(a.bits[{i}] ^ b.bits[{i}])" for i in range(PARITY_BITS // 64))
    fits = f"""(a.size, a.family) < (b.size, b.family) and not (a.low = b.high and a.high = b.low)
        and a.size * 100 >= {percent} * b.size
        and {100 + percent} * least(a.size - a.at, b.size - b.at) >= {percent} * (a.size + b.size)
        and coalesce({100 + percent} * ({differing}) <= {100 - percent} * (a.size + b.size), true)"""
    pairs = (a.join(b, F.col("a.key") == F.col("b.key")).filter(fits)
             .select(F.col("a.family").alias("family"), F.col("b.family").alias("other")).distinct())
    own = spread.filter("low <> high").select("family", F.col("family").alias("other"))
    left = members.select("family", F.col("sign").alias("a"), F.col("component").alias("from"))
    right = members.select(F.col("family").alias("other"), F.col("sign").alias("b"), F.col("component").alias("to"))
    across = (pairs.union(own).join(left, "family").join(right, "other").filter("from <> to")
              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    second = _similar(across, classes, texts, words, percent, levels)
    found = connected_components(first.union(second))

    ids = stored(signed.select("id", "size", "sign").join(found.withColumnRenamed("node", "sign"), "sign", "left")
                 .withColumn("component", F.when(F.col("size") > 0, F.coalesce("component", "sign")))
                 .select("id", "size", "component"), "labelled")
    smallest = ids.filter("component is not null").groupBy("component").agg(F.min("id").alias("smallest"))
    return ids.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))
