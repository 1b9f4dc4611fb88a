"""The corpus pipeline on a small invented corpus: bad documents go, clean ones stay."""

import os
import random

import pytest

import corpus_pipeline
from ledgerflow.llm import bpe


@pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.VOCABULARY)),
                    reason="TOKENIZER_DIR names no vocabulary files")
def test_each_stage_takes_effect(spark, scratch):
    rnd = random.Random(8)
    words = [a + b for a in ("ba", "de", "ki", "mo", "nu", "ra") for b in ("lin", "tor", "ves", "mak", "sid", "pun")]

    def text(count):
        return " ".join(rnd.choice(words) for _ in range(count))

    question, passage, clean = text(30), text(50), [text(80) for _ in range(12)]
    texts = [*clean, clean[0], clean[1] + " end", f"{text(60)} {question}", f"{text(60)} {passage}", f"{text(70)} {passage}",
             "12 34 !!", None, ""]
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {*range(12), 15, 16}
    assert all(found.values())


def test_different_texts_under_one_id_are_judged_apart(spark, scratch):
    rnd = random.Random(4)
    first, second, third, question = (" ".join(f"w{rnd.randrange(9999)}x" for _ in range(60)) for _ in range(4))
    rows = [(1, first), (1, second), (2, first), (3, third), (3, third), (None, second), (4, question), (4, "a clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, scratch)
    assert sorted(map(tuple, kept.collect())) == sorted({(1, first), (1, second), (3, third), (4, question), (4, "a clean text")})
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmarks(spark, docs, scratch)
    assert sorted(r.text for r in clean.collect()) == sorted(text for _, text in rows if text != question)


def test_short_questions_remove_no_documents(spark, scratch):
    docs = spark.createDataFrame([(1, "This is why it rains."), (2, "Why? What is it?"), (3, None)], "doc_id long, text string")
    spark.createDataFrame([(1, "Why"), (2, "What is it")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.without_benchmarks(spark, docs, scratch).collect()) == [1, 2, 3]


def test_other_columns_pass_through_and_empty_tables_are_fine(spark, scratch):
    rnd = random.Random(3)
    extra = ["language", "places", "doc_key", "doc_key_", "n_words", "n_removed", "probability", "component_id", "declared"]
    texts = [" ".join(rnd.choice(["the", "rain", "falls", "over", "green", "hills", "while", "people", "walk"]) for _ in range(60)) for _ in range(8)]
    rows = [(i, t, "en", "src", len(t), *[f"{c}{i}" for c in extra]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 + ", ".join(f"{c} string" for c in extra))
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.columns == docs.columns
        assert sorted(map(tuple, after.collect()), key=str) == sorted(rows, key=str)
        assert stage(spark, docs.where("doc_id < 0"), scratch).collect() == []
