"""The strongest phrases of small made-up texts, against counting all phrases."""

import random
import re
from collections import Counter

import pytest

from shoplens.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def every_phrase(docs, count, least):
    seen, total = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            seen.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {}
    for (lang, words), a in seen.items():
        if len(words) > 1 and a >= least:
            parts = [(seen[lang, words[:k]], seen[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
            found[lang, words] = (score, a, *parts[k])
    dropped = {(lang, words[i:j]) for (lang, words), own in found.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
               if j - i < len(words) and 100 * own[1] >= 80 * seen[lang, words[i:j]]}
    rows = []
    for lang in total:
        own = sorted((-s, -a, " ".join(w).encode(), left, right) for (name, w), (s, a, left, right) in found.items()
                     if name == lang and (name, w) not in dropped)[:count]
        rows += [(lang, i + 1, text.decode(), -a, left, right, total[lang], -s) for i, (s, a, text, left, right) in enumerate(own)]
    return sorted(rows)


@pytest.mark.parametrize("count", [5, 40, 2000])
def test_best_phrases_equal_counting_all(spark, count):
    rng = random.Random(7)
    fixed = ["alpha beta", "gamma delta epsilon", "one two three four", "of the", "Über\tden Wolken", "alpha  beta gamma"]
    docs = []
    for i in range(160):
        words = [rng.choice(fixed) if rng.random() < 0.3 else f"w{int(rng.paretovariate(0.8)) % 60}" for _ in range(60)]
        docs.append((["en", "de", None][i % 3], "".join(w + rng.choice([" ", " ", " ", "  ", ", ", ".\n"]) for w in words)))
    docs += [("en", None), ("en", ""), (None, " \t\n"), ("xx", "rare words only"), ("en", "The " * 500)]
    table = spark.createDataFrame([(*row, "x", 1) for row in docs], "lang string, text string, phrase string, a int")
    found = sorted(map(tuple, phrases.best_phrases(table.repartition(3), count=count, least=5).collect()))
    assert found == every_phrase(docs, count, 5)


def test_best_phrases_of_nothing(spark):
    assert phrases.best_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
