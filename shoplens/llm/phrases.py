"""The strongest phrases of each language, by best-first growth.

A phrase of two to four words is strong if its parts rarely stand apart: its
score compares how often it occurs with how often the two parts of its weakest
cut do.  A longer phrase cannot occur more often than its beginning, so the
counts of a beginning bound the score of everything that grows from it.
Growth starts with the most promising beginnings and leaves out those whose
bound is below a floor.  When a language has not enough phrases above its
floor, it grows again from a lower one, until the last wanted score, ties
included, is settled.

Counting is one pass over the texts for each phrase length.  Tasks know what
to count from bit tables of phrase hashes; a false hit costs a row in a
shuffle and never a wrong count, as phrases are counted by their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.bits import bit_table
from shoplens.llm.storage import in_small_batches, sent_if_small, stored
from shoplens.llm.words import Places, byte_class, find_words, hash_places, mix, text_slices

#: Longest phrase, in words.
LONGEST = 4
#: The score of a phrase whose parts never stand apart.
FULL_SCORE = 1_000_000
#: Share of a phrase's occurrences, in percent, from which a longer phrase replaces it.
REPLACED = 80

_BREAK = byte_class([(ord(c), ord(c)) for c in ".,;:!?"] + [(0x0A, 0x0D)])
_WORD = ~(_BREAK | byte_class([(0x20, 0x20), (0x09, 0x09)]))

#: Tells which phrases to count: gets a function that gives, for every word,
#: the hash of the phrase of ``size`` words that begins ``later`` words on.
Wanted = Callable[[Callable[[int, int], np.ndarray]], np.ndarray]


class _Phrases:
    """All phrases of some texts, known by the place of their first word."""

    def __init__(self, places: Places, languages: list[str]):
        self.places, count = places, len(places.starts)
        row = np.repeat(np.arange(len(languages)), np.diff(places.bounds))
        piece = np.cumsum(_BREAK[places.data])[places.starts] if count else row
        # how many words follow in the same piece
        ends = np.flatnonzero((row[1:] != row[:-1]) | (piece[1:] != piece[:-1]))
        ends = np.append(ends, count - 1) if count else ends
        self.follow = ends[np.searchsorted(ends, np.arange(count))] - np.arange(count)
        seeds = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in set(languages)}
        self.row, self.words = row, hash_places(places)
        self.keys = [mix(np.array([seeds[name] for name in languages], dtype=np.uint64)[row] ^ self.words)]

    def hashes(self, size: int, later: int = 0) -> np.ndarray:
        while len(self.keys) < size:
            self.keys.append(mix(self.keys[-1] * np.uint64(0x9E3779B97F4A7C15) ^ self._later(self.words, len(self.keys))))
        return self._later(self.keys[size - 1], later)

    @staticmethod
    def _later(values: np.ndarray, by: int) -> np.ndarray:
        return np.concatenate([values[by:], np.zeros(min(by, len(values)), dtype=values.dtype)])

    def spell(self, first: np.ndarray, size: int) -> pa.Array:
        """The words of phrases, joined by blanks."""
        words = (first[:, None] + np.arange(size)).ravel()
        lengths = self.places.lengths[words] + 1
        ends = np.cumsum(lengths)
        places = np.arange(lengths.sum()) + np.repeat(self.places.starts[words] - ends + lengths, lengths)
        text = np.append(self.places.data, np.uint8(32))[places]
        text[ends - 1] = 32
        offsets = np.concatenate([[0], ends[size - 1::size]])
        return pa.compute.utf8_rtrim(pa.Array.from_buffers(
            pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(text)]), " ")


def _phrases_of(part: pa.RecordBatch) -> _Phrases:
    return _Phrases(find_words(part.column("text"), _WORD), part.column("lang").to_pylist())


def _count_hashes(texts: DataFrame, size: int, wanted: Wanted) -> DataFrame:
    """Occurrences (``a``) by phrase hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = _phrases_of(part)
                keys = found.hashes(size)[(found.follow >= size - 1) & wanted(found.hashes)]
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "a"])

    return texts.mapInArrow(count, "key long, a long").groupBy("key").agg(F.sum("a").alias("a"))


def _count(texts: DataFrame, size: int, wanted: Wanted | None = None) -> DataFrame:
    """Occurrences (``a``) by language and phrase.  Phrases of one word come
    with an empty phrase that counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = _phrases_of(part)
                first = np.flatnonzero((found.follow >= size - 1) & (wanted(found.hashes) if wanted else True))
                _, once, counts = np.unique(found.hashes(size)[first], return_index=True, return_counts=True)
                first = first[once]
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang").take(pa.array(found.row[first])), found.spell(first, size).cast(pa.string()),
                     pa.array(counts)], ["lang", "phrase", "a"])
                if size == 1:
                    yield pa.RecordBatch.from_arrays(
                        [part.column("lang"), pa.array([""] * part.num_rows), pa.array(np.diff(found.places.bounds))],
                        ["lang", "phrase", "a"])

    return texts.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _hashed(phrases: DataFrame, size: int) -> DataFrame:
    """The hashes of counted phrases of one length."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _phrases_of(batch)
            yield pa.RecordBatch.from_arrays([pa.array(found.hashes(size)[found.places.bounds[:-1]].view(np.int64))], ["key"])

    return phrases.select("lang", F.col("phrase").alias("text")).mapInArrow(hashed, "key long")


def _score(part: str, rest: str) -> Column:
    # products may pass 64 bits
    return F.expr(f"cast(a as decimal(20, 0)) * {2 * FULL_SCORE} div ({part} + {rest})")


def _cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut among those whose parts are counted
    (``cut``: score, k, l, r), a bound for the score of all phrases that begin
    with it, and its parts that are not counted."""
    words = F.split("phrase", " ")
    cut = phrases.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cut = (cut.withColumn("first", F.expr("array_join(slice(words, 1, k), ' ')"))
           .withColumn("rest", F.expr("array_join(slice(words, k + 1, 4), ' ')")).drop("words")
           .join(counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"], "left")
           .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"], "left"))
    return cut.groupBy("lang", "phrase", "a").agg(
        F.min(F.when(F.expr("l + r is not null"), F.struct(_score("l", "r").alias("score"), "k", "l", "r"))).alias("cut"),
        F.coalesce(F.min(_score("l", "a")), F.lit(FULL_SCORE)).alias("bound"),
        F.array_union(F.collect_set(F.when(F.col("l").isNull(), F.col("first"))),
                      F.collect_set(F.when(F.col("r").isNull(), F.col("rest")))).alias("unknown"))


def _best(phrases: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _grown(texts: DataFrame, counts: dict[int, DataFrame], pairs: DataFrame, floors: DataFrame, least: int) -> DataFrame:
    """All phrases with a score at or above the floor of their language that
    no longer phrase replaces."""

    def above(phrases: DataFrame, value: str) -> DataFrame:
        return phrases.join(floors, "lang").filter(F.col(value) >= F.col("floor")).drop("floor")

    common, scored, known = bit_table(_hashed(counts[2], 2)), [above(pairs, "cut.score")], counts[1].union(counts[2])
    last, longer = pairs, []
    for size in range(3, LONGEST + 1):
        # what may still score, and what may replace a phrase that does
        begins = bit_table(_hashed(above(last, "bound"), size - 1))
        ends = bit_table(_hashed(scored[-1], size - 1))

        def wanted(hashes, size=size, begins=begins, ends=ends):
            may = begins(hashes(size - 1, 0)) | ends(hashes(size - 1, 1))
            for later in range(size - 1):
                may &= common(hashes(2, later))
            return may

        found = stored(_count(texts, size, wanted).filter(F.col("a") >= least), "phrases")
        longer.append(found)
        known = known.union(found)
        last = stored(_cuts(found, known), "cuts")
        # a part outside the frontier is counted when a phrase that may score needs it
        part = F.explode("unknown").alias("phrase")
        missing = stored(above(last, "cut.score").select("lang", part).distinct(), "missing")
        if not missing.isEmpty():
            for length in range(3, size):
                parts = missing.filter(F.size(F.split("phrase", " ")) == length)
                holds = bit_table(_hashed(parts, length))
                extra = _count(texts, length, lambda hashes, length=length, holds=holds: holds(hashes(length, 0)))
                known = known.union(stored(extra.join(parts, ["lang", "phrase"], "left_semi"), "phrases"))
            last = stored(_cuts(found, known), "cuts")
        scored.append(above(last, "cut.score").filter("size(unknown) = 0"))

    words = F.split("phrase", " ")
    inner = F.explode(F.array(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1))).alias("inner")
    replaced = None
    for found in longer:
        own = found.select("lang", "a", inner).select("lang", F.array_join("inner", " ").alias("phrase"), "a")
        replaced = own if replaced is None else replaced.union(own)
    replaced = replaced.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    every = scored[0]
    for more in scored[1:]:
        every = every.union(more)
    return (every.join(replaced, ["lang", "phrase"], "left")
            .filter(f"longer is null or 100 * longer < {REPLACED} * a").select("lang", "phrase", "a", "cut"))


def best_phrases(docs: DataFrame, count: int = 2000, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``count`` strongest phrases of two to four words of each language.

    Texts are lower-cased (A-Z) and cut at ``. , ; : ! ?`` and line ends;
    phrases are runs of words within such a piece, words what blanks and tabs
    separate.  A phrase must occur ``least`` times (``a``).  Cut after its
    ``k``-th word, its parts occur ``l`` and ``r`` times, which gives
    2,000,000 a / (l + r), rounded down; the lowest such score counts, of
    equal ones that of the smallest ``k``.  A phrase is left out if a longer
    one that holds it has at least 80 % of its occurrences.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and
    score, best first; ties go to the more frequent phrase, then to the
    smaller one in byte order.  A null language is ``und``; null and empty
    texts have no words; repeated rows count each time; other columns are
    ignored.
    """
    texts = in_small_batches(docs).select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = stored(_count(texts, 1).filter(f"phrase = '' or a >= {least}"), "words")
    counts = {1: words.filter("phrase <> ''")}
    frequent = bit_table(_hashed(counts[1], 1))
    hashes = _count_hashes(texts, 2, lambda hashes: frequent(hashes(1, 0)) & frequent(hashes(1, 1)))
    common = bit_table(hashes.filter(F.col("a") >= least).select("key"))
    counts[2] = stored(_count(texts, 2, lambda hashes: common(hashes(2, 0))).filter(F.col("a") >= least), "phrases")
    pairs = stored(_cuts(counts[2], counts[1]), "cuts")

    open_, depth, done = stored(words.select("lang").distinct(), "languages"), 2 * count, None
    while not open_.isEmpty():
        rest = sent_if_small(open_)
        # the floor is the score of a pair some way down the list, or nothing where the list ends before
        deepest = _best(pairs.join(rest, "lang", "left_semi"), depth).filter(F.col("rank") == depth)
        floors = stored(open_.join(deepest.select("lang", F.col("cut.score").alias("floor")), "lang", "left")
                        .fillna(0, "floor"), "floors")
        grown = _grown(texts.join(rest, "lang", "left_semi"), counts, pairs.join(rest, "lang", "left_semi"),
                       sent_if_small(floors), least)
        found = stored(_best(grown, count), "best")
        ready = found.groupBy("lang").agg(F.count("*").alias("found"))
        settled = stored(floors.join(ready, "lang", "left").filter(f"floor = 0 or found = {count}").select("lang"), "settled")
        best = found.join(sent_if_small(settled), "lang", "left_semi")
        done = best if done is None else done.union(best)
        open_, depth = stored(open_.join(settled, "lang", "left_anti"), "languages"), 4 * depth
    total = words.filter("phrase = ''").select("lang", F.col("a").alias("n"))
    if done is None:
        done = _best(pairs, count).drop("bound", "unknown")
    return done.join(sent_if_small(total), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
