"""Prepare a corpus for training: language, near copies, repeated passages, benchmark leaks, tokens.

Each stage takes ``(spark, docs, tables)``, where ``docs`` has the columns of the ``documents`` table
and ``tables`` is the folder of the other tables. All but the last return documents again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, contamination, languages, near_duplicates, passages
from ledgerflow.llm.storage import stored
from ledgerflow.sources.tables import read_table


#: Shortest benchmark question, in words, that removes a document; a few common words prove no leak.
MIN_LEAK_WORDS = 8


def _keyed(docs: DataFrame, *parts: str) -> tuple[DataFrame, str]:
    """The documents with a hash of ``parts`` in a column that they don't have yet, and its name."""
    key = "doc_key"
    while key in docs.columns:
        key += "_"
    return docs.withColumn(key, F.xxhash64(*parts)), key


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents in a known language and note it in ``lang``.

    Documents with null or empty texts, without letters, or whose language can't be told, go.
    """
    keyed, key = _keyed(docs, "doc_id", "text", "source")
    texts = languages.from_documents(keyed.select(F.col(key).alias("key"), "text", "source")).drop("source")
    found = languages.identify(texts, languages.fit(docs.select("doc_id", "text", "lang"))).where("kept")
    told = found.select(F.col("key").alias(key), F.struct("language").alias(f"{key}_told")).dropDuplicates([key])
    return keyed.join(told, key).withColumn("lang", F.col(f"{key}_told.language")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and every document without copies.

    Different texts under one ``doc_id`` are judged apart. Documents with null or empty texts are no
    copies of others; repeated rows are.
    """
    keyed, key = _keyed(docs, "doc_id", "text")
    texts = keyed.select(F.col(key).alias("doc_id"), "text")
    groups = near_duplicates.near_duplicates(texts).select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    kept = (keyed.select("doc_id", F.col(key).alias("key")).join(groups, "key").groupBy("component_id").agg(first)
            .select(F.col("first.key").alias(key)))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def without_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that occur more than once; documents of which nothing is left go.

    Null texts and those without words stay as they are.
    """
    others = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    cut = passages.drop_repeated_passages(docs.withColumnsRenamed(others)).where("n_removed < n_words or n_words = 0")
    kept = cut.select("doc_id", "text", *others.values()).withColumnsRenamed({new: old for old, new in others.items()})
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark question of ``MIN_LEAK_WORDS`` words or more.

    Documents with null or empty texts stay.
    """
    keyed, key = _keyed(docs, "doc_id", "text")
    texts = keyed.select(F.col(key).alias("doc_id"), "text")
    leaks = contamination.contaminated(texts, read_table(spark, tables, "benchmark")).where(F.col("words") >= MIN_LEAK_WORDS)
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token counts and digests of what is left."""
    return bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("repeated passage removal", without_passages),
    ("benchmark decontamination", without_benchmarks),
    ("tokenization", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each returns."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
