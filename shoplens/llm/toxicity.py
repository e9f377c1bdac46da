"""Score texts for toxicity with a weighted finite-state grammar of clauses.

Three small transducers work one after the other.  The first maps words to
symbols: insult, threat, target, negation, reporting verb or other.  The
second reads the symbols of the whole clause around an insult or threat and
names the kind of clause: plain, aimed at somebody, negated or reported.  The
third gives the kind its weight.  A lone word has no score of its own.

Insults are learned: words and word beginnings that occur in many different
surroundings in toxic texts and hardly ever in others.  Counting surroundings
instead of texts keeps words of much-copied texts out.  The weights come from
how often each kind of clause marks a toxic text.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import in_small_batches, stored

#: Most labelled texts that are read to learn from.
TRAINING_TEXTS = 20_000
#: Different surroundings that a learned word needs, and its least share in
#: toxic texts.
LEAST_PLACES = 8
LEAST_SHARE = 0.98
#: Lengths of word beginnings that are learned; 0 is the whole word.
STEMS = (0, 4, 5, 6)

INSULTS = """idiot moron imbecile stupid dumb loser scum trash pathetic worthless disgusting clown
    dummkopf trottel abschaum imbécile crétin abruti estúpido imbécil escoria""".split()
THREATS = """i'll kill you|i will kill you|kill yourself|i'll hurt you|i will hurt you|you will regret|watch your back
    |ich bring dich um|je vais te tuer|te voy a matar"""
SYMBOLS = {
    "target": "you your you're yourself he she they them him her du dich dein ihr tu toi vous ton tú usted ustedes".split(),
    "negation": "not never isn't aren't wasn't don't doesn't kein keine nicht niemals pas jamais nunca jamás".split(),
    "report": "said says called calls wrote quoted reported claimed sagte nannte schrieb appelait dijo llamó".split(),
}
#: How many words a negation or a reporting verb reaches forward.
REACH = 3
#: Toxic texts among how many, which each kind of clause is taken to have
#: marked before any label is read.
PRIOR = {"threat": (9, 10), "aimed": (9, 10), "plain": (7, 10), "reported": (2, 10), "negated": (1, 10), "none": (1, 50)}

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)*")
CLAUSE_ENDS = ".!?;:\n"
_CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")


def word_symbols() -> dict[str, str]:
    return {word: symbol for symbol, words in SYMBOLS.items() for word in words}


def clause_machine() -> dict[tuple[str, str], str]:
    """Transitions of the clause transducer: (state, symbol) to state.

    A state is what is in force (``open``, ``negated-2``, ``reported-1``, with
    the number of words it still reaches) or a kind of clause once the insult
    was read; a target before or after it turns a plain clause into an aimed one.
    """
    machine = {}
    scopes = [f"{name}-{left}" for name in ("negated", "reported") for left in range(1, REACH + 1)]
    for state in ["open", "aimed-open", *scopes]:
        name, _, left = state.partition("-")
        scope = left.isdigit()
        machine[state, "negation"] = f"negated-{REACH}"
        machine[state, "report"] = f"reported-{REACH}"
        machine[state, "insult"] = name if scope else "aimed" if state == "aimed-open" else "plain"
        machine[state, "threat"] = name if scope else "threat"
        rest = f"{name}-{int(left) - 1}" if scope and left != "1" else "open" if scope else state
        machine[state, "other"] = rest
        machine[state, "target"] = rest if scope and rest != "open" else "aimed-open"
    machine["plain", "target"] = "aimed"
    return machine


class Grammar:
    """The composed transducers for one lexicon of insults.

    ``lexicon`` holds whole words, and word beginnings that end with ``*``.
    """

    def __init__(self, lexicon: Iterable[str], weights: dict[str, float]):
        self.weights = weights
        self._symbols, self._machine = word_symbols(), clause_machine()
        self._finder = ahocorasick.Automaton()
        for entry in {*lexicon, *INSULTS}:
            self._finder.add_word(entry.rstrip("*"), (entry.rstrip("*"), "insult", not entry.endswith("*")))
        for phrase in THREATS.split("|"):
            self._finder.add_word(phrase.strip(), (phrase.strip(), "threat", True))
        self._finder.make_automaton()

    def _clause(self, text: str, start: int, stop: int) -> tuple[list[int], list[str], int]:
        """Where the words of a clause begin, the state before each of them and
        at the end, and where its last target begins (-1: none)."""
        places, states, target = [], ["open"], -1
        for word in _WORD.finditer(text, start, stop):
            symbol = self._symbols.get(word[0], "other")
            places.append(word.start())
            states.append(self._machine[states[-1], symbol])
            if symbol == "target":
                target = word.start()
        return places, states, target

    def kinds(self, text: str) -> Counter:
        """How many clauses of each kind a text holds."""
        text, found = text.lower(), Counter()
        start, stop, clause = 0, -1, None
        for end, (entry, symbol, whole) in self._finder.iter(text):
            first, last = end + 1 - len(entry), end + 1
            if (first and text[first - 1].isalnum()) or (whole and text[last:last + 1].isalnum()):
                continue
            if first > stop:
                # entries come in the order of their ends and never reach over a clause
                start = max(text.rfind(mark, stop + 1, first) for mark in CLAUSE_ENDS) + 1 or stop + 1
                following = _CLAUSE_END.search(text, last)
                stop = following.start() if following else len(text)
                clause = self._clause(text, start, stop)
            places, states, target = clause
            kind = self._machine[states[bisect_left(places, first)], symbol]
            found[self._machine.get((kind, "target"), kind) if target >= last else kind] += 1
        return found

    def score(self, text: str) -> float:
        """The weight of the strongest clause; without any, that of ``none``."""
        return max((self.weights[kind] for kind in self.kinds(text)), default=self.weights["none"])


def _surroundings(text: str) -> Iterator[tuple[str, int]]:
    """Every word and word beginning, each with a number for its neighbours."""
    words = _WORD.findall(text.lower())
    for before, word, after in zip(["", *words], words, [*words[1:], ""]):
        place = crc32(f"{before} {after}".encode())
        for length in STEMS:
            if not length:
                yield word, place
            elif len(word) > length:
                yield word[:length] + "*", place


def learn_lexicon(training: DataFrame) -> list[str]:
    """Words and word beginnings that mark toxic texts; ``training`` has text
    and toxic (0 or 1)."""

    def toxic_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = set(_surroundings(text))
                yield pa.RecordBatch.from_pydict({"entry": pa.array([e for e, _ in found], pa.string()),
                                                  "place": pa.array([p for _, p in found], pa.int64())})

    toxic = training.filter("toxic = 1").select("text")
    common = (toxic.mapInArrow(toxic_places, "entry string, place long").distinct().groupBy("entry").count()
              .filter(F.col("count") >= LEAST_PLACES))
    counts = {row.entry: row["count"] for row in common.collect()}
    wanted = training.sparkSession.sparkContext.broadcast(frozenset(counts))

    def clean_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(int)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for entry in {entry for entry, _ in _surroundings(text)} & wanted.value:
                    found[entry] += 1
        yield pa.RecordBatch.from_pydict({"entry": pa.array(list(found), pa.string()),
                                          "texts": pa.array(list(found.values()), pa.int64())})

    clean = training.filter("toxic = 0").select("text").mapInArrow(clean_places, "entry string, texts long")
    against = {row.entry: row.texts for row in clean.groupBy("entry").agg(F.sum("texts").alias("texts")).collect()}
    sure = [e for e, n in counts.items() if n >= LEAST_SHARE * (n + against.get(e, 0))]
    return sorted(sure, key=lambda e: (-counts[e], e))


def _clause_kinds(texts: DataFrame, grammar) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [max(grammar.value.kinds(text), key=lambda k: (PRIOR[k][0], k), default="none")
                    for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "kind": pa.array(best, pa.string())})

    return texts.select("toxic", "text").mapInArrow(read, "toxic int, kind string")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Grammar:
    """Learn a grammar from labelled texts (label 1: toxic).

    At most ``TRAINING_TEXTS`` labelled rows are used, chosen by a hash of
    their id.  Rows with a null id, text or label are left out; without any
    labelled text the built-in words and weights remain.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna()
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS))
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    training = stored(texts.join(chosen, "id").select("text", "toxic"), "labelled-texts")
    lexicon = learn_lexicon(training)
    start = {kind: toxic / texts for kind, (toxic, texts) in PRIOR.items()}
    grammar = training.sparkSession.sparkContext.broadcast(Grammar(lexicon, start))
    seen = {row.kind: row for row in _clause_kinds(training, grammar).groupBy("kind")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).collect()}
    weights = {kind: (toxic + (seen[kind].toxic if kind in seen else 0)) / (texts + (seen[kind].texts if kind in seen else 0))
               for kind, (toxic, texts) in PRIOR.items()}
    return Grammar(lexicon, weights)


def score_texts(docs: DataFrame, grammar: Grammar, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add the score (0 to 1) of every whole text; null and empty texts get
    the weight of a text without any toxic clause."""
    held = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: held.value.score(text or ""))

    return docs.withColumn(score_col, score(F.coalesce(F.col(text_col), F.lit(""))))
