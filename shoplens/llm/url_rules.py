"""Allow or block web pages by rules on host and path.

The rules are kept in a trie over reversed host labels (``org``, ``example``,
...), and at each host in a second one over path segments, so that a URL is
judged in one walk however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rules that are sent to every task as a trie (some 100 MB); more are joined.
TRIE_RULES = 200_000


class Rule(NamedTuple):
    """Fits ``host`` and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass
class _Segment:
    below: dict[str, "_Segment"] = field(default_factory=dict)
    ends: dict[str, Rule] = field(default_factory=dict)


@dataclass
class _Label:
    below: dict[str, "_Label"] = field(default_factory=dict)
    paths: _Segment | None = None


def _wins(new: Rule, old: Rule | None) -> bool:
    """The longer rule wins; of two equally long ones that with the longer
    host, and of two for the same place the one that blocks."""
    rank = lambda r: (len(r.host) + len(r.path), len(r.host), r.verdict == "block")
    return old is None or rank(new) > rank(old)


class RuleTrie:
    def __init__(self, rules: Iterable[Rule]):
        self._root = _Label()
        for rule in rules:
            label = self._root
            for name in reversed(rule.host.split(".")):
                label = label.below.setdefault(name, _Label())
            label.paths = segment = label.paths or _Segment()
            *whole, rest = rule.path.split("/")
            for name in whole:
                segment = segment.below.setdefault(name, _Segment())
            if _wins(rule, segment.ends.get(rest)):
                segment.ends[rest] = rule

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits, if any does."""
        best, label, segments = None, self._root, path.split("/")
        for name in reversed(host.split(".")):
            label = label.below.get(name)
            if label is None:
                break
            segment = label.paths
            for depth, part in enumerate(segments):
                if segment is None:
                    break
                for rest, rule in segment.ends.items():
                    if part.startswith(rest) and _wins(rule, best):
                        best = rule
                segment = segment.below.get(part) if depth + 1 < len(segments) else None
        return best


_UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_UPPER), slash + path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has the columns verdict (allow or block), host and path; rules
    with a null in any of them are ignored.  Returns one row per page: its id,
    ``host``, ``path``, ``rule`` (host and path of the deciding rule, or null)
    and ``verdict`` (``default`` without a rule).  A null URL, or one without
    ``://``, has an empty host and path.
    """
    rules = rules.select("verdict", "host", "path").dropna()
    kind = dict(pages.dtypes)[id_col]
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    held = rules.limit(TRIE_RULES + 1).collect()
    trie = pages.sparkSession.sparkContext.broadcast(
        RuleTrie(Rule(*r) for r in held) if len(held) <= TRIE_RULES else RuleTrie([]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [split_url(url) for url in batch.column("url").to_pylist()]
            found = [trie.value.find(*place) for place in places]
            columns = [[host for host, _ in places], [path for _, path in places],
                       [rule and rule.host + rule.path for rule in found], [rule.verdict if rule else default for rule in found]]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.string()) for c in columns)],
                                             ["id", "host", "path", "rule", "verdict"])

    judged = urls.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string")
    if len(held) > TRIE_RULES:
        judged = _joined(judged.drop("rule", "verdict"), rules, default)
    return judged.withColumnRenamed("id", id_col)


def _joined(places: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """The same judgement by a join of hosts and their parents with the rules,
    for rule lists that are too large to send to every task."""
    spots = places.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.col("verdict") == "block")
    named = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    best = (spots.withColumn("rule_host", F.explode(parents)).join(named, "rule_host")
            .filter(F.col("path").startswith(F.col("rule_path"))).groupBy("host", "path")
            .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), rank).alias("best")))
    return places.join(best, ["host", "path"], "left").select(
        "id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
