"""The corpus jobs over a folder of tables: each function takes
``(spark, tables_dir)`` and runs one operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import alignment, cover_tree, decontamination, jaccard, nearest, packing, phrases, pii, pii_examples, repeats, secrets, selection, toxicity, url_rules

#: Length of a training sequence, in tokens.
SEQUENCE_TOKENS = 2048
#: Score from which a text counts as toxic.
TOXIC_SCORE = 0.3
#: Rules on host and path: French .com pages and .org pages are wanted, their
#: Spanish, German and some English parts are not.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words repeat ten or more consecutive
    words of a benchmark item, and which items those are."""
    index = decontamination.build_index(_table(spark, tables_dir, "documents"))
    found = decontamination.search(index, _table(spark, tables_dir, "benchmark"), length=10)
    items = F.expr("array_distinct(transform(filter(spans, s -> s.exact), s -> s.item))")
    return (found.withColumn("n_hit", decontamination.words_in_spans("spans")).withColumn("items", items)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.expr("array_join(array_sort(transform(items, i -> cast(i as string))), ',')"), 256)
                    .alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the group of texts that share at least 85 % of their
    four-word shingles, directly or through others."""
    return jaccard.near_duplicates(_table(spark, tables_dir, "documents"), words=4, percent=85)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.tokenized_pieces(_table(spark, tables_dir, "documents"), vocabulary, SEQUENCE_TOKENS)
    return packing.pack_sequences(pieces, SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, where it holds credentials: assigned secrets, access key
    ids, long hexadecimal strings, private keys and web tokens."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    base = ("assign", "access", "hex")
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts,
                        F.sha2(_span_list(f"filter(spans, s -> s.kind in {base})"), 256).alias("base_sha256"),
                        _span_list("spans").alias("spans"))


def _span_list(spans: str) -> Column:
    """Spans as text: kind:first:last, comma-joined."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.first, s.last)), ',')")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may enter the corpus, by the rules of :data:`URL_RULES`."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of ids whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2


def toxicity_grammar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Grammar:
    """The grammar learned from the labels that are not held out."""
    return toxicity.train(docs, _table(spark, tables_dir, "labels").filter(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how toxic its clauses are."""
    docs = _table(spark, tables_dir, "documents")
    scored = toxicity.score_texts(docs.select("doc_id", "text"), toxicity_grammar(spark, docs, tables_dir),
                                  score_col="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, where it holds e-mail and IP addresses, card numbers and
    phone numbers."""
    field = pii.learn_field(pii_examples.labelled_examples(spark))
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"), field)
    counts = [F.size(F.expr(f"filter(spans, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list("spans"), 256).alias("base_sha256"),
                        _span_list("array_sort(concat(spans, found))").alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), count=5)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 or more words that stand in several documents."""
    return repeats.repeated_passages(_table(spark, tables_dir, "documents"))


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much more it reads like the documents that were
    labelled good than like the whole corpus; a quarter of the labels is held out."""
    docs = _table(spark, tables_dir, "documents")
    good = _table(spark, tables_dir, "labels").filter(~held_out()).filter("quality = 1")
    return selection.score_texts(docs, selection.train(docs, good))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how the tokens of a byte-level and of a piece vocabulary
    line up, and how common its token pairs are in the corpus."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.score_documents(alignment.build_index(_table(spark, tables_dir, "documents"), a, b))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, directly or through others."""
    return cover_tree.near_duplicates(_table(spark, tables_dir, "embeddings"), cosine=0.95)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to four words."""
    return phrases.best_phrases(_table(spark, tables_dir, "documents"), count=2000)
