"""Secrets found by patterns and by character models. All credentials are made up for the tests."""

from __future__ import annotations

import base64
import random

import pyarrow as pa

from ledgerflow.llm import secrets
from ledgerflow.llm.texts import slices

PARTS = ["user", "name", "count", "last", "index", "parse", "config", "error", "list", "value", "path", "render", "order", "total"]


def _samples(count: int, seed: int) -> list[tuple[str, bool]]:
    draw = random.Random(seed)
    rows = []
    for _ in range(count):
        words = draw.choices(PARTS, k=draw.randint(4, 6))
        rows.append((draw.choice(["_", "-", "/"]).join(words) if draw.random() < 0.5 else "".join(w.title() for w in words), False))
        rows.append((draw.choice([base64.b64encode(draw.randbytes(18)).decode(), draw.randbytes(12).hex()]), True))
    return rows


def test_models_tell_unseen_samples_apart(spark):
    ratios = secrets.fit(spark.createDataFrame([*_samples(400, 1), (None, True), ("x", None)], "text string, random boolean"))
    unseen = _samples(300, 2)
    texts = next(slices(pa.array([t for t, _ in unseen])))
    _, _, found = secrets.token_ratios(texts, ratios, 1)
    right = sum((ratio >= secrets.MIN_RATIO) == random for ratio, (_, random) in zip(found, unseen, strict=True))
    assert len(found) == len(unseen) and right >= 0.98 * len(unseen)


def test_spans_of_each_kind(spark):
    ratios = secrets.fit(spark.createDataFrame(_samples(400, 1), "text string, random boolean"))
    token = "q7Zk1xVw9TbR3mYp8LdQ"
    texts = {1: f"é Api_Key: 'abcdefghijkl' and {token} end", 2: "token=short token=token:username_count",
             3: "AKIAAAAABBBBCCCC12 AKIASHORT 0123456789abcdef", 4: None, 5: "", 6: "user_name_count_last_index", 7: "paßword=username_count"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in secrets.find_secrets(docs, ratios).collect()}
    assert found == {1: [("assign", "Api_Key: 'abcdefghijkl"), ("random", token)], 2: [],
                     3: [("access", "AKIAAAAABBBBCCCC12"), ("hex", "0123456789abcdef")], 4: [], 5: [], 6: [], 7: []}


def test_empty_tables_and_samples_from_texts(spark):
    docs = spark.createDataFrame([(1, "my password=abcdef123456 here")], "doc_id long, text string")
    samples = {(r.text, r.random) for r in secrets.labelled_tokens(docs).collect()}
    assert {("my ", False), (" here", False), ("abcdef123456", True)} < samples and len(samples) == 4
    empty = docs.where("doc_id = 2")
    assert secrets.find_secrets(empty, secrets.fit(secrets.labelled_tokens(empty))).collect() == []
