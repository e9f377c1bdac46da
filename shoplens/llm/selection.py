"""Score texts by how much more they resemble a target than the whole corpus.

Two word bigram models, one of the target texts and one of all texts, share
one vocabulary and one set of word pairs, so that their losses differ only
where the usage differs.  The score of a text is the mean difference of the
two losses of its words (Moore and Lewis, 2010): below zero, the text is more
like the target than like the corpus.

Vocabulary and pairs are what the target uses at least twice.  They are
counted first, and the corpus-wide count leaves out everything else before it
is shuffled.  Both models are one table: losses by word, and by pair what it
changes of them.  A text's losses are sums over that table, so no word ever
becomes a row: the table lies in the shared folder in parts, and tasks read
the texts once and hold one part at a time against the words of many texts.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.bits import bit_table
from shoplens.llm.storage import in_small_batches, sent_if_small, stored, stored_parts
from shoplens.llm.words import ALPHANUMERIC, hash_words, mix, release_memory, text_slices

#: Times that the target uses each word and pair of the shared vocabulary, at least.
LEAST_USES = 2
#: Weight of the pair estimate against that of the single word, and what is
#: added to each word's count.
PAIR_WEIGHT, ADDED = 0.7, 0.5
#: Entries of the models that tasks hold at once (some 100 MB), and words that
#: are looked up in them together (some 80 MB), but for a longer text.
PART_ENTRIES, RUN_WORDS = 4_000_000, 4_000_000
MODELS = ("target", "corpus")


class Model(NamedTuple):
    """Losses under both models: ``unknown`` of any word outside the vocabulary
    (target, corpus), and in the table ``changes`` (key, target, corpus) what a
    known word, and a known pair on top of it, add to that."""

    changes: DataFrame
    unknown: tuple[float, float]


def _usage(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word of every text its own key, the key of its place after
    the word before it (0 at a text's start), the key of both together, and
    where each text's words begin."""
    words, bounds = hash_words(part.column("text"), ALPHANUMERIC)
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    starts = bounds[:-1]
    before[starts[starts < len(before)]] = 0
    after = mix(before ^ np.uint64(0x9E3779B97F4A7C15))
    return words, after, mix(after ^ words), bounds


def _rows(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names)


def _target_counts(texts: DataFrame) -> DataFrame:
    """Uses of every word, place and pair (key, ``target``); key 0 counts all
    words.  Pairs come with their word and place."""
    names = ["key", "word", "place", "uses"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, after, pairs, _ = _usage(part)
                none = np.zeros(1, dtype=np.uint64)
                yield _rows(names, none, none, none, np.array([len(words)]))
                for keys in (words, after):
                    unique, uses = np.unique(keys, return_counts=True)
                    yield _rows(names, unique, np.zeros_like(unique), np.zeros_like(unique), uses)
                unique, first, uses = np.unique(pairs, return_index=True, return_counts=True)
                yield _rows(names, unique, words[first], after[first], uses)

    counts = texts.select("text").mapInArrow(count, "key long, word long, place long, uses long")
    return stored(counts.groupBy("key", "word", "place").agg(F.sum("uses").alias("target")), "target-usage")


def _corpus_counts(texts: DataFrame, known: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Uses of every ``known`` word, place and pair (key, ``corpus``); key 0 counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, after, pairs, _ = _usage(part)
                yield _rows(["key", "uses"], np.zeros(1, dtype=np.uint64), np.array([len(words)]))
                for keys in (words, after, pairs):
                    yield _rows(["key", "uses"], *np.unique(keys[known(keys)], return_counts=True))

    counts = texts.select("text").mapInArrow(count, "key long, uses long")
    return stored(counts.groupBy("key").agg(F.sum("uses").alias("corpus")), "corpus-usage")


def train(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Count word usage in the target texts and in the whole corpus.

    ``target`` names the target texts by id; all of them and all of ``docs``
    are counted.  Null ids and texts are left out.
    """
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    wanted = stored(target.select(F.col(id_col).alias("id")).dropna().distinct(), "target-ids")
    own = _target_counts(texts.join(sent_if_small(wanted), "id", "left_semi"))
    often = own.filter(F.col("target") >= LEAST_USES)
    every = _corpus_counts(texts, bit_table(often.select("key")))
    usage = stored(often.join(every, "key"), "usage")

    # a pair names its word and its place, so what no pair names is a word or a place
    pairs = usage.filter("place <> 0")
    single = usage.filter("place = 0 and key <> 0").select("key", *MODELS)
    places = stored(own.filter("place <> 0").select(F.col("place").alias("key")).distinct(), "places")
    known = stored(single.join(places, "key", "left_anti"), "vocabulary")
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in MODELS]
    inside = known.agg(F.count("*").alias("words"), *sums).first()
    total = {"target": own.filter("key = 0").agg(sums[0]).first()[0], "corpus": every.filter("key = 0").agg(sums[1]).first()[0]}
    alone = {name: (1 - PAIR_WEIGHT) / (total[name] + ADDED * (inside.words + 1)) for name in MODELS}

    def loss(name: str, after: Column | float = 0.0) -> Column:
        return -F.log(after + (F.col(name) + ADDED) * alone[name])

    unknown = {n: float(-np.log((total[n] - inside[n] + ADDED) * alone[n])) for n in MODELS}
    words = known.select("key", *((loss(n) - unknown[n]).alias(n) for n in MODELS))
    contexts = single.select(F.col("key").alias("place"), *(F.col(n).alias(f"{n}_place") for n in MODELS))
    after = {n: PAIR_WEIGHT * F.col(f"{n}_pair") / F.col(f"{n}_place") for n in MODELS}
    joined = (pairs.select("key", "word", "place", *(F.col(n).alias(f"{n}_pair") for n in MODELS)).join(contexts, "place")
              .join(known.withColumnRenamed("key", "word"), "word"))
    changes = joined.select("key", *((loss(n, after[n]) - loss(n)).alias(n) for n in MODELS))
    return Model(stored(words.union(changes), "losses"), tuple(unknown.values()))


class _Changes:
    """One part of a model's table, sorted by key.  The keys are hashes, so
    their leading bits tell almost exactly where each of them lies."""

    def __init__(self, folder: str):
        rows = pq.read_table(folder, columns=["key", *MODELS], partitioning=None)
        # a last row that no search runs past
        self.keys = np.append(rows.column("key").to_numpy(), np.iinfo(np.int64).max)
        self.values = [np.append(rows.column(name).to_numpy(), 0.0) for name in MODELS]
        bits = max(1, len(self.keys).bit_length())
        self.shift, self.middle = 64 - bits, 1 << (bits - 1)
        sizes = np.bincount((self.keys >> self.shift) + self.middle, minlength=1 << bits)
        self.starts = (np.cumsum(sizes) - sizes).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``keys`` the table has, and their rows in it."""
        rows = self.starts[(keys >> self.shift) + self.middle]
        before = np.flatnonzero(self.keys[rows] < keys)
        while len(before):
            rows[before] += 1
            before = before[self.keys[rows[before]] < keys[before]]
        held = np.flatnonzero(self.keys[rows] == keys)
        return held, rows[held]


class _Texts(NamedTuple):
    """Texts that are looked up together: of each its id and number of words,
    of each word its text's row, the keys of words and pairs, and what both
    models' losses come to so far."""

    ids: pa.Array
    sizes: np.ndarray
    rows: np.ndarray
    keys: tuple[np.ndarray, np.ndarray]
    sums: np.ndarray


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with both models.

    Returns one row per input row: the id, ``n_words``, ``target_loss``,
    ``corpus_loss`` (means per word) and ``score``, their difference.  A text
    without words, or a null one, has null losses and a null score.
    """
    parts = -(-model.changes.count() // PART_ENTRIES) or 1
    folders = stored_parts(model.changes, "key", parts, "losses-by-part")

    def add_up(run: list[_Texts], part: Callable[[str], _Changes]) -> Iterator[pa.RecordBatch]:
        for folder in folders:
            changes = part(folder)
            for texts in run:
                for keys in texts.keys:
                    held, places = changes.find(keys)
                    rows = texts.rows[held]
                    for total, values in zip(texts.sums, changes.values, strict=True):
                        total += np.bincount(rows, values[places], len(total))
        for texts in run:
            yield pa.RecordBatch.from_arrays([texts.ids, *map(pa.array, (texts.sizes, *texts.sums))], ["id", "n_words", *MODELS])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a table of one part is read once
        part = lru_cache(maxsize=1)(_Changes)
        run: list[_Texts] = []
        for batch in batches:
            for texts in text_slices(batch, "text"):
                words, _, pairs, bounds = _usage(texts)
                sizes = np.diff(bounds)
                rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
                run.append(_Texts(texts.column("id"), sizes, rows, (words.view(np.int64), pairs.view(np.int64)),
                                  np.zeros((len(MODELS), len(sizes)))))
                if sum(len(texts.rows) for texts in run) >= RUN_WORDS:
                    yield from add_up(run, part)
                    run = []
        yield from add_up(run, part)
        del part, run
        release_memory()

    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sums = stored(texts.mapInArrow(score, f"id {kind}, n_words long, target double, corpus double"), "text-losses")
    losses = [F.when(F.col("n_words") > 0, F.col(name) / F.col("n_words") + unknown).alias(f"{name}_loss")
              for name, unknown in zip(MODELS, model.unknown, strict=True)]
    return sums.select(F.col("id").alias(id_col), "n_words", *losses).withColumn("score", F.col("target_loss") - F.col("corpus_loss"))
