"""Find credentials in texts with a trigram index, in built-in functions only.

From every rule's regular expression follows which three-letter strings any
match must hold.  An inverted index lists, for each of those trigrams, the
texts that hold it.  Intersecting these lists gives a rule's few candidate
texts, and only those are searched with the expression.  A rule without a
mandatory trigram searches all texts.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import sent_if_small, stored

#: Texts in one block of the index, which bounds the length of a list.
BLOCK_TEXTS = 100_000


class SecretRule(NamedTuple):
    """``group`` of a match needs ``least`` characters; shorter matches are dropped."""

    kind: str
    pattern: str
    group: int
    least: int


#: A line break as such or as written in a string literal, and any gap between lines.
_BREAK, _GAP = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+", r"(?:[\s>]|\\[nrt])++"
#: A private key up to its END line.  Without one, it ends with its last line of
#: base64, of which only the last may be short.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
               rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):\x20*+[^\s\\]++)*+(?:{_GAP}[A-Za-z0-9+/]{{16,}}+=*+)*+"
               rf"(?:{_BREAK}[A-Za-z0-9+/]++=*+(?![^\s\\\"'<]))?+)")

RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
    SecretRule("private_key", PRIVATE_KEY, 0, 1),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 1),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams (lower case): a text that matches ``pattern``
    holds all trigrams of at least one of them.  Empty if a match may hold none."""
    alternatives = _required(re._parser.parse(pattern))
    return [] if any(not one for one in alternatives) else alternatives


def _required(parsed) -> list[frozenset[str]]:
    runs, choices = [""], []
    for name, value in parsed:
        if str(name) == "LITERAL":
            runs[-1] += chr(value).lower()
            continue
        runs.append("")
        if str(name) == "SUBPATTERN":
            choices.append(_required(value[-1]))
        elif str(name) == "BRANCH":
            choices.append([one for branch in value[1] for one in _required(branch)])
        elif str(name) in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[0]:
            choices.append(_required(value[2]))
    own = frozenset(run[i:i + 3] for run in runs for i in range(len(run) - 2))
    return list(dict.fromkeys(own.union(*one) for one in product(*choices)))


def build_trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Store, per block of texts and trigram, the sorted rows that hold it.

    ``texts`` has a number ``row`` and a ``text``; case is ignored (A-Z).
    Only the trigrams that some rule asks for are listed.
    """
    blocks = texts.count() // BLOCK_TEXTS + 1
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lower"), t))
    postings = (texts.select("row", F.lower("text").alias("lower")).select("row", F.explode(held).alias("trigram"))
                .groupBy(F.pmod("row", F.lit(blocks)).alias("block"), "trigram")
                .agg(F.array_sort(F.collect_set("row")).alias("rows")))
    return stored(postings, "trigram-index")


def candidates(index: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """Rows that can match one of ``rules``, by intersecting posting lists."""
    lists = F.map_from_entries(F.collect_list(F.struct("trigram", "rows")))
    none = F.array().cast("array<bigint>")

    def having(all_of: frozenset[str]) -> Column:
        return reduce(F.array_intersect, [F.coalesce(F.col("lists")[t], none) for t in sorted(all_of)])

    any_of = [having(all_of) for rule in rules for all_of in trigram_query(rule.pattern)]
    return index.groupBy("block").agg(lists.alias("lists")).select(
        F.explode(reduce(F.array_union, any_of)).alias("row"))


def _spans(rule: SecretRule, order: int) -> Column:
    """All matches of a rule in ``text``, leftmost first and without overlap,
    as (first, order, last, kind) in characters."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all("text", pattern, F.lit(0))
    part = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else whole
    sizes = F.arrays_zip(F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
                         F.transform(whole, F.length).alias("size"), F.transform(part, F.length).alias("part"))
    empty = F.array().cast("array<struct<first:int,order:int,last:int,kind:string>>")

    def step(seen: Column, at: Column) -> Column:
        first = seen["upto"] + at["gap"]
        last = first + at["size"]
        span = F.struct(first.alias("first"), F.lit(order).alias("order"), last.alias("last"), F.lit(rule.kind).alias("kind"))
        good = at["part"] >= rule.least
        return F.struct(F.coalesce(last, first).alias("upto"),
                        F.when(good, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    found = F.aggregate(sizes, F.struct(F.lit(0).alias("upto"), empty.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Find every match of every rule in every whole text.

    Returns one row per input row: the id and ``spans``, an array of (first,
    order, last, kind) sorted by place and then by the order of the rules;
    places count characters, ``last`` is exclusive.  Null and empty texts have
    no spans.  Rows may repeat and ids may be null.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.xxhash64(id_col, text_col).alias("row"))
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    orders = {rule.kind: order for order, rule in enumerate(rules)}
    every = lambda chosen: F.concat(F.array().cast("array<struct<first:int,order:int,last:int,kind:string>>"),
                                    *(_spans(rule, orders[rule.kind]) for rule in chosen))
    result = texts.select("id", "row", every([rule for rule in rules if rule not in indexed]).alias("spans"))
    if indexed:
        trigrams = sorted({t for rule in indexed for one in trigram_query(rule.pattern) for t in one})
        rows = candidates(build_trigram_index(texts.select("row", "text"), trigrams), indexed)
        verified = (texts.select("row", "text").join(sent_if_small(stored(rows, "candidates")), "row", "left_semi").select("row", every(indexed).alias("more"))
                    .filter(F.size("more") > 0).dropDuplicates(["row"]))
        result = result.join(verified, "row", "left").withColumn(
            "spans", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")))
    return result.select(F.col("id").alias(id_col), F.array_sort("spans").alias("spans"))


def redact(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text",
           mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret that :func:`find_secrets` reports by ``mark``;
    all rows and columns stay."""
    # ids may repeat, so a row is known by its content
    row = F.xxhash64(id_col, text_col)
    found = find_secrets(docs.select(row.alias("id"), F.col(text_col).alias("text")), rules, "id", "text")
    # the documents' own columns stand apart, as they may have any names
    apart = docs.select(F.struct("*").alias("doc"), row.alias("row"))
    text = F.col("doc").getField(text_col)
    kept = F.aggregate(
        F.col("found_spans"), F.struct(F.lit(0).alias("upto"), F.lit("").alias("text")),
        lambda seen, span: F.when(
            span["first"] >= seen["upto"],
            F.struct(span["last"].alias("upto"), F.concat(
                seen["text"], F.substring(text, seen["upto"] + 1, span["first"] - seen["upto"]), F.lit(mark)).alias("text")))
        .otherwise(F.struct(F.greatest(seen["upto"], span["last"]).alias("upto"), seen["text"].alias("text"))),
        lambda seen: F.concat(seen["text"], F.substring(text, seen["upto"] + 1, F.length(text))))
    spans = stored(found.filter(F.size("spans") > 0).dropDuplicates(["id"])
                   .select(F.col("id").alias("found_row"), F.col("spans").alias("found_spans")), "secret-spans")
    joined = apart.join(sent_if_small(spans), F.col("row") == F.col("found_row"), "left")
    clean = F.when(F.col("found_spans").isNull(), text).otherwise(kept).alias(text_col)
    return joined.select(*(clean if name == text_col else F.col("doc").getField(name).alias(name) for name in docs.columns))
