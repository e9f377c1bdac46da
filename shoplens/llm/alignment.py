"""How the tokens of two vocabularies line up, and which pairs go together.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the two are linked, and the tokens since the last such place form one
group.  An inverted index holds, for every linked pair of ids, bitmaps of the
documents that link it: bit ``d`` of plane ``p`` is bit ``p`` of the number of
links in document ``d``.  The planes of a pair, merged by OR and counted, give
its documents; counted plane by plane, they give its links.  Read back
document by document, the same postings return what the corpus-wide counts of
its links add up to.

The index is written in blocks of documents and stays where it was written;
only one count per pair travels.  Of two linked tokens one is the end of the
other, so there are at most as many pairs as the tokens of both vocabularies
have bytes: a bound that no corpus moves.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import in_small_batches, stored
from shoplens.llm.tokens import PieceTokenizer
from shoplens.llm.words import text_slices

#: Segments whose alignment a task keeps; once it has so many, it adds no more.
KEPT_SEGMENTS = 400_000
#: Longer segments are aligned each time, so that the store stays small.
_KEPT_CHARS = 64
#: No token of either vocabulary crosses a blank that follows a visible character.
_SEGMENTS = re.compile(r"(?<=\S)(?= )")
_HALF = np.int64(32)


class Aligner:
    """Align the tokens of a byte-level vocabulary (``a_path``) with those of
    a piece vocabulary (``b_path``), segment by segment."""

    def __init__(self, a_path: str, b_path: str):
        self._a = PieceTokenizer(a_path)
        self._b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self._b_bytes = [bytes([int(self._b.id_to_piece(i)[3:5], 16)]) if self._b.is_byte(i)
                         else self._b.id_to_piece(i).replace("▁", " ").encode() for i in range(self._b.get_piece_size())]
        self._kept: dict[str, tuple | None] = {" ": self._align(" ", [self._b.piece_to_id("▁")])}

    def _align(self, segment: str, b: list[int]) -> tuple | None:
        """Numbers of tokens and groups, the groups as text and the packed
        links of a segment; None if the pieces ``b`` do not spell it."""
        if b"".join([self._b_bytes[token] for token in b]) != segment.encode():
            return None
        a = self._a.encode_once(segment)
        a_ends = list(accumulate([len(self._a.token_bytes(token)) for token in a]))
        b_ends = list(accumulate([len(self._b_bytes[token]) for token in b]))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(a_ends).intersection(b_ends)):
            a_from, b_from, i, j = i, j, a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append(f"{','.join(map(str, a[a_from:i]))}|{','.join(map(str, b[b_from:j]))}")
            links.append(a[i - 1] << 32 | b[j - 1])
        return len(a), len(b), len(groups), ";".join(groups), array("q", links).tobytes()

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Numbers of tokens of both kinds and of groups, the SHA-256 of the
        groups, and the packed links of each text."""
        kept = self._kept
        texts = [_SEGMENTS.split(" " + text) if text else [] for text in texts]
        # the piece vocabulary puts a blank before every text
        new = list({segment for segments in texts for segment in segments if segment not in kept})
        kept.update(zip(new, map(self._align, new, self._b.encode([segment[1:] for segment in new], num_threads=1)), strict=True))
        for segments in texts:
            aligned = [kept[segment] for segment in segments]
            if not aligned or None in aligned:
                yield 0, 0, 0, "", b""
                continue
            n_a, n_b, n_groups, groups, links = zip(*aligned, strict=True)
            yield sum(n_a), sum(n_b), sum(n_groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), b"".join(links)
        for segment in new if len(kept) > KEPT_SEGMENTS else [segment for segment in new if len(segment) > _KEPT_CHARS]:
            del kept[segment]


def _planes(rows: np.ndarray, slots: np.ndarray, counts: np.ndarray, shape: tuple[int, int]) -> list[bytes]:
    """Compressed bitmaps, one bit per pair and document, for each bit of the counts."""
    planes = []
    while counts.any():
        bits = np.zeros(shape, dtype=np.uint8)
        odd = (counts & 1).astype(bool)
        np.bitwise_or.at(bits, (rows[odd], slots[odd] >> 3), np.uint8(1) << (slots[odd] & 7).astype(np.uint8))
        planes.append(pa.compress(bits, codec="zstd", asbytes=True))
        counts = counts >> 1
    return planes


def _unpacked(planes: pa.ListScalar, pairs: int, docs: int) -> Iterator[np.ndarray]:
    width = -(-docs // 8)
    for plane in planes.values or []:
        bits = pa.decompress(plane.as_buffer(), pairs * width, codec="zstd")
        yield np.frombuffer(bits, dtype=np.uint8).reshape(pairs, width)


def build_index(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every text once with both vocabularies and store the inverted
    index of linked pairs, in blocks of documents.

    A null or empty text, and one that the piece vocabulary does not give back
    byte for byte, has no tokens.  Ids may be null or repeated; every row
    keeps its place.  Other columns are ignored.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        for batch in batches:
            for part in text_slices(batch, "text"):
                n_a, n_b, n_groups, digests, links = zip(*aligner.align(part.column("text").to_pylist()), strict=True)
                slots = np.repeat(np.arange(part.num_rows), [len(packed) // 8 for packed in links])
                pairs, rows = np.unique(np.frombuffer(b"".join(links), dtype=np.int64), return_inverse=True)
                places, counts = np.unique(rows * part.num_rows + slots, return_counts=True)
                planes = _planes(*np.divmod(places, part.num_rows), counts, (len(pairs), -(-part.num_rows // 8)))
                yield pa.RecordBatch.from_pylist([{
                    "ids": part.column("id"), "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "digests": digests,
                    "pairs": pairs, "planes": planes}], schema=pa.schema([
                        ("ids", pa.list_(part.column("id").type)), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())),
                        ("n_groups", pa.list_(pa.int64())), ("digests", pa.list_(pa.string())),
                        ("pairs", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]))

    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    return stored(texts.mapInArrow(index, f"ids array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, "
                                          "digests array<string>, pairs array<long>, planes array<binary>"), "pair-index")


def pair_counts(index: DataFrame) -> DataFrame:
    """Per linked pair of ids (``a``, ``b``): ``n_docs``, the documents that
    hold it linked, and ``n_links``, how often they do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, pairs, planes in zip(batch.column("ids"), batch.column("pairs"), batch.column("planes"), strict=True):
                codes = pairs.values.to_numpy()
                n_links, merged = np.zeros(len(codes), dtype=np.int64), 0
                for level, bits in enumerate(_unpacked(planes, len(codes), len(ids))):
                    n_links += np.bitwise_count(bits).sum(axis=1, dtype=np.int64) << level
                    merged |= bits
                n_docs = np.bitwise_count(merged).sum(axis=1, dtype=np.int64) if len(codes) else n_links
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (codes, n_docs, n_links))), ["pair", "n_docs", "n_links"])

    counted = (index.select("ids", "pairs", "planes").mapInArrow(count, "pair long, n_docs long, n_links long")
               .groupBy("pair").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links")))
    return counted.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND((1 << 32) - 1).alias("b"),
                          "n_docs", "n_links")


def score_documents(index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Score every indexed document by how common its links are in the corpus.

    Returns one row per document: the id; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links`` (long); ``n_best``, its links to the partner that is the most
    common one of their ``b`` id, ties included; ``count_sum``, the
    corpus-wide counts of its links added up; and ``groups_sha256``, the
    digest of the groups written as ``a1,a2|b1;a3|b2,b3``.  A document without
    tokens has zeros and an empty digest.
    """
    # at most one row per byte of the two vocabularies' tokens
    counts = stored(pair_counts(index), "pair-counts").toArrow()
    a, b, count = (counts.column(name).to_numpy() for name in ("a", "b", "n_links"))
    highest = np.zeros(int(b.max()) + 1 if len(b) else 0, dtype=np.int64)
    np.maximum.at(highest, b, count)
    codes = a << _HALF | b
    order = np.argsort(codes)
    table = index.sparkSession.sparkContext.broadcast((codes[order], count[order], (count == highest[b])[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, common, best = table.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids, n_a, n_b, n_groups, digests, pairs = (batch.column(name)[row].values for name in (
                    "ids", "n_a", "n_b", "n_groups", "digests", "pairs"))
                at = np.searchsorted(known, pairs.to_numpy())
                n_links, n_best, total = np.zeros((3, len(ids)), dtype=np.int64)
                for level, bits in enumerate(_unpacked(batch.column("planes")[row], len(at), len(ids))):
                    used = np.flatnonzero(bits.any(axis=1))
                    pair, slot = np.nonzero(np.unpackbits(bits[used], axis=1, count=len(ids), bitorder="little"))
                    pair = at[used[pair]]
                    np.add.at(n_links, slot, 1 << level)
                    np.add.at(n_best, slot, best[pair].astype(np.int64) << level)
                    np.add.at(total, slot, common[pair] << level)
                yield pa.RecordBatch.from_arrays([ids, n_a, n_b, n_groups, *map(pa.array, (n_links, n_best, total)), digests],
                                                 [id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = index.schema["ids"].dataType.elementType.simpleString()
    return index.mapInArrow(score, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                   "count_sum long, groups_sha256 string")
