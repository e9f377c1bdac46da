"""Turn raw documents into packed training sequences.

``run(spark, tables_dir)`` applies the stages of ``STAGES`` in order to the
table ``documents``; each stage works on what the one before it kept, read
back from Parquet.  All but the last return rows and columns of ``documents``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, jaccard, packing, queries, secrets, toxicity
from shoplens.llm.storage import sent_if_small, stored


def _named(docs: DataFrame) -> DataFrame:
    """Documents as one column ``doc``, whatever their columns' names, beside
    the hash ``row`` that they are known by, as ids may repeat."""
    return docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents; null and empty texts stay."""
    scored = toxicity.score_texts(docs, queries.toxicity_grammar(spark, docs, tables_dir), score_col="toxicity_score")
    return scored.filter(F.col("toxicity_score") < queries.TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, keep one row, with the
    smallest id; a row without an id is kept only if no other of its group has
    one.  Texts without words stay."""
    # ids may repeat, so a row is known by its content
    row = F.xxhash64("doc_id", "text")
    named = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row.alias("row")).alias("id"), "text")
    groups = jaccard.near_duplicates(named, id_col="id", words=5, percent=80).filter("n_shingles > 0")
    found = stored(groups.groupBy(F.col("id.row").alias("found"), F.col("component_id.row").alias("kept")).count()
                   .filter("found <> kept or count > 1"), "copies")
    repeated = sent_if_small(found.filter("found = kept").select("found"))
    single = _named(docs).join(sent_if_small(found.select("found")), F.col("row") == F.col("found"), "left_anti")
    once = _named(docs).join(repeated, F.col("row") == F.col("found"), "left_semi").dropDuplicates(["row"])
    return single.union(once).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark
    item, or a whole shorter item."""
    index = decontamination.build_index(_named(docs).select("row", "doc.text"), id_col="row")
    hits = decontamination.search(index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col="row")
    bad = stored(hits.filter(F.size("spans") > 0).select("row").distinct(), "contaminated")
    return _named(docs).join(sent_if_small(bad), "row", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    clean = secrets.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and lay them out in sequences of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.tokenized_pieces(docs, vocabulary, queries.SEQUENCE_TOKENS)
    return packing.pack_sequences(pieces, queries.SEQUENCE_TOKENS).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
