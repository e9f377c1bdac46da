"""Find personal data with exact rules and a conditional random field.

The rules find well-formed e-mail and IP addresses, card numbers and phone
numbers.  The linear-chain conditional random field finds what is written
differently (a phone number without its country code, say) from the shapes of
words and of their neighbours.  Words without a digit or an ``@`` are always
outside of such data, so the chains are the runs of words between them.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import in_small_batches

KINDS = ("email", "ip", "card", "phone")
#: Tags of the random field; 0 is outside.
TAGS = ("none", *KINDS)
_LOCAL = "A-Za-z0-9._%+-"
# possessive and anchored at a run's start, so that long runs are read once
_EMAIL = re.compile(rf"[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_START = re.compile(rf"(?<![{_LOCAL}]){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_EDGES = "\"'()[]{}<>,;:!?."


class Span(NamedTuple):
    first: int
    order: int
    last: int


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """Well-formed personal data: leftmost matches of each kind, in characters."""
    found, at = [], 0
    if "@" in text:
        while match := _EMAIL.match(text, at) or _EMAIL_START.search(text, at):
            at = match.end()
            found.append(Span(match.start(), 0, at))
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            found.append(Span(match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = re.sub("[^0-9]", "", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span(match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append(Span(match.start(), 3, match.end()))
    return sorted(found)


def word_shape(word: str) -> str:
    """Digits as their number, letters as ``x``, all else as it is: ``(3)-4``."""
    word = re.sub(r"[^\W\d_]+", "x", word.strip(_EDGES.replace("(", "").replace(")", "")))
    return re.sub("[0-9]+", lambda run: str(min(len(run[0]), 20)), word)


def shape_features(before: str, shape: str, after: str) -> tuple[str, ...]:
    digits = sum(map(int, re.findall("[0-9]+", shape)))
    kind = "@" if "@" in shape else re.sub("[0-9]+", "9", shape)[:12]
    return ("all", f"shape {shape}", f"kind {kind}", f"digits {digits}", f"before {before}", f"after {after}")


class ChainField:
    """A linear-chain conditional random field over word shapes."""

    def __init__(self, features: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.features, self.weights, self.moves = features, weights, moves
        self._kept: dict[tuple[str, str, str], np.ndarray] = {}

    def _scores(self, shapes: tuple[str, str, str]) -> np.ndarray:
        if shapes not in self._kept:
            if len(self._kept) > 100_000:
                self._kept.clear()
            rows = [self.features[f] for f in shape_features(*shapes) if f in self.features]
            self._kept[shapes] = self.weights[rows].sum(axis=0)
        return self._kept[shapes]

    def decode(self, chains: list[list[str]]) -> list[np.ndarray]:
        """The most likely tags of every chain of shapes (Viterbi), all chains
        of the batch at once, a word position at a time."""
        order = sorted(range(len(chains)), key=lambda i: -len(chains[i]))
        sizes = np.array([len(chains[i]) for i in order])
        padded = [["", *chains[i], ""] for i in order]
        best = np.zeros((len(chains), len(TAGS)))
        steps: list[np.ndarray] = []
        for at in range(max(sizes, default=0)):
            live = int(np.searchsorted(-sizes, -at, side="left"))
            own = np.array([self._scores(tuple(padded[i][at:at + 3])) for i in range(live)])
            if at:
                ways = best[:live, :, None] + self.moves
                steps.append(ways.argmax(axis=1))
                best[:live] = ways.max(axis=1) + own
            else:
                best[:live] = own
        tags: list = [None] * len(chains)
        last = best.argmax(axis=1)
        for row, chain in enumerate(order):
            path = [last[row]]
            for at in range(sizes[row] - 2, -1, -1):
                path.append(steps[at][row, path[-1]])
            tags[chain] = np.array(path[::-1])
        return tags


def train_field(chains: list[tuple[list[str], list[int]]], rounds: int = 150, rate: float = 0.2,
                penalty: float = 1e-3) -> ChainField:
    """Fit the field to chains of (shapes, tags) by gradient ascent on their
    likelihood, computed with the forward and backward sums."""
    rows = [[shape_features(*padded[i:i + 3]) for i in range(len(shapes))]
            for shapes, _ in chains for padded in [["", *shapes, ""]]]
    features = {name: i for i, name in enumerate(dict.fromkeys(f for chain in rows for word in chain for f in word))}
    active = [np.array([[features[f] for f in word] for word in chain]) for chain in rows]
    weights, moves = np.zeros((len(features), len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(rounds):
        slopes = [-penalty * weights, -penalty * moves]
        for (_, tags), at in zip(chains, active, strict=True):
            own, step = np.exp(weights[at].sum(axis=1)), np.exp(moves)
            forward, backward = own.copy(), np.ones_like(own)
            for i in range(1, len(own)):
                forward[i] = (forward[i - 1] / forward[i - 1].sum()) @ step * own[i]
                backward[-i - 1] = step @ (own[-i] * backward[-i])
                backward[-i - 1] /= backward[-i - 1].sum()
            share = forward * backward
            share = -share / share.sum(axis=1, keepdims=True)
            share[np.arange(len(tags)), tags] += 1
            np.add.at(slopes[0], at, share[:, None, :])
            for i in range(1, len(own)):
                pair = forward[i - 1][:, None] * step * (own[i] * backward[i])
                slopes[1] -= pair / pair.sum()
                slopes[1][tags[i - 1], tags[i]] += 1
        for value, slope, square in zip((weights, moves), slopes, squares, strict=True):
            square += slope * slope
            value += rate * slope / np.sqrt(square)
    return ChainField(features, weights, moves)


def candidate_words(text: str) -> list[tuple[int, int]]:
    """Places of the words with a digit or an ``@``."""
    return [match.span() for match in _CANDIDATE.finditer(text)]


def word_chains(text: str, places: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Runs of candidate words with only white space between them."""
    chains: list[list[tuple[int, int]]] = []
    for first, last in places:
        if chains and text[chains[-1][-1][1]:first].isspace():
            chains[-1].append((first, last))
        else:
            chains.append([(first, last)])
    return chains


def learn_field(labelled: DataFrame) -> ChainField:
    """Train on a small labelled table with a ``text``, in which personal data
    stands between marks: ``call <phone>555 0100</phone>``."""
    mark, chains = re.compile(r"<(/?)(\w+)>"), []
    for row in labelled.select("text").dropna().collect():
        text, tags, kind = "", [], 0
        for i, piece in enumerate(mark.split(row.text)):
            if i % 3 == 0:
                text += piece
                tags += [kind] * len(piece)
            elif i % 3 == 2:
                kind = 0 if kind else TAGS.index(piece)
        for chain in word_chains(text, candidate_words(text)):
            chains.append(([word_shape(text[a:b]) for a, b in chain], [max(tags[a:b]) for a, b in chain]))
    return train_field(chains)


def find_personal_data(docs: DataFrame, field: ChainField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per input row: the id, ``spans`` and ``found``, both arrays
    of (first, order, last, kind) in characters, sorted by place: what the
    rules find, and what the random field finds beside it.  A span of the
    field that overlaps one of the rules is left out.  Null and empty texts
    have none.
    """
    held = docs.sparkSession.sparkContext.broadcast(field)

    def packed(rows: list[list[Span]]) -> pa.Array:
        flat = [span for row in rows for span in row]
        columns = [pa.array([span[i] for span in flat], pa.int32()) for i in range(3)]
        kinds = pa.array([KINDS[span.order] for span in flat], pa.string())
        ends = np.cumsum([0, *map(len, rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [*columns, kinds], ["first", "order", "last", "kind"]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            rules = [rule_spans(text) for text in texts]
            chains = [(row, chain) for row, text in enumerate(texts) for chain in word_chains(text, candidate_words(text))]
            tags = held.value.decode([[word_shape(texts[row][a:b]) for a, b in chain] for row, chain in chains])
            more: list[list[Span]] = [[] for _ in texts]
            for (row, chain), path in zip(chains, tags, strict=True):
                cuts = np.flatnonzero(np.diff(path, prepend=-1, append=-1))
                for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                    if path[start]:
                        first, last = chain[start][0], chain[stop - 1][1]
                        while last > first and texts[row][last - 1] in _EDGES:
                            last -= 1
                        more[row].append(Span(first, int(path[start]) - 1, last))
            for row, spans in enumerate(more):
                more[row] = _apart(spans, rules[row])
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed(rules), packed(more)], ["id", "spans", "found"])

    kind = dict(docs.dtypes)[id_col]
    span = "array<struct<first:int,order:int,last:int,kind:string>>"
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(find, f"id {kind}, spans {span}, found {span}").withColumnRenamed("id", id_col)


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``others``; both are sorted."""
    kept, at, reach = [], 0, 0
    for span in spans:
        while at < len(others) and others[at].first < span.last:
            reach = max(reach, others[at].last)
            at += 1
        if reach <= span.first:
            kept.append(span)
    return kept
