"""Repeated passages, repeated byte strings and near copies against brute force on small texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import near_duplicates, passages, substrings
from ledgerflow.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, places int"


def made_up_texts():
    """Invented texts with shared passages, near copies, exact copies and odd rows."""
    rnd = random.Random(11)
    words = [f"{a}{b}{c}" for a in "bdkmé" for b in "aeiou" for c in "lrstü"]
    passage = [rnd.choice(words) for _ in range(60)]
    base = [rnd.choice(words) for _ in range(120)]
    texts = []
    for i in range(40):
        own = [rnd.choice(words) for _ in range(rnd.randrange(0, 150))]
        if i % 4 == 0:
            at = rnd.randrange(0, len(own) + 1)
            own[at:at] = passage[rnd.randrange(0, 30):]
        if i % 5 == 1:
            own = [w if rnd.random() > 0.03 else "edited" for w in base]
        texts.append(rnd.choice([" ", "\n", "\t "]).join(own))
    texts += [texts[0], texts[1], None, "", "  \n ", "one", "One", "same " * 90, "aaaa" * 200, "x" * 5000, "\x0b\x0c é ü"]
    return list(enumerate(texts, start=100))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "taken", 1) for i, t in rows], SCHEMA).repartition(5)


def passages_expected(rows, length):
    split = {i: WORD.findall(t or "") for i, t in rows}
    count = Counter(tuple(w[k:k + length]) for w in split.values() for k in range(len(w) - length + 1))
    result = {}
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - length + 1) if count[tuple(w[k:k + length])] > 1 for j in range(length)}
        result[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    return result


@pytest.mark.parametrize(("window", "period"), [(35, 21), (12, 7)])
def test_repeated_passages_match_brute_force(spark, window, period):
    rows = made_up_texts()
    found = passages.drop_repeated_passages(frame(spark, rows), window, period).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in found} == passages_expected(rows, window)


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21])
def test_difference_cover_reaches_every_distance(period):
    cover = passages.difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def bytes_expected(rows, length):
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(b[k:k + length] for b in data.values() for k in range(len(b) - length + 1))
    result = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 2, bool)
        for k in range(len(b) - length + 1):
            if count[b[k:k + length]] > 1:
                gone[k + 1:k + 1 + length] = True
        kept = bytes(x for x, g in zip(b, gone[1:], strict=False) if not g)
        result[i] = (len(b), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize(("length", "gram"), [(200, 50), (60, 20)])
def test_repeated_bytes_match_brute_force(spark, length, gram):
    rows = made_up_texts()
    found = substrings.drop_repeated_bytes(frame(spark, rows), length, gram).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
            for r in found} == bytes_expected(rows, length)


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_suffix_arrays_match_across_batches_and_stay_few(monkeypatch, block):
    monkeypatch.setattr(substrings, "BLOCK", block)
    rnd, length = np.random.default_rng(3), 5
    index, texts, found = substrings.SuffixArrays(length), {}, set()
    for doc in range(40):
        texts[doc] = rnd.integers(0, 4, 60).astype(np.uint8)  # zero bytes too
        spans = index.add(np.array([doc]), np.array([0]), np.array([60]), texts[doc], np.array([False]))
        found |= {(d, k) for s in spans for d, a, n in zip(*s, strict=True) for k in range(a, a + n - length + 1)}
    strings = {(d, k): t[k:k + length].tobytes() for d, t in texts.items() for k in range(60 - length + 1)}
    times = Counter(strings.values())
    assert found == {place for place, string in strings.items() if times[string] > 1}
    for level in index.levels:
        held = [level.data[p:p + length].tobytes() for p in level.places]
        assert held == sorted(set(held))
    assert sum(len(level.places) for level in index.levels) == len(times)
    assert len(index.levels) <= 11


def test_three_batches_equal_one_run(spark):
    rows, index, spans = made_up_texts(), None, None
    for k in range(3):
        index, spans = substrings.enter_batch(frame(spark, rows[k::3]), index, spans, parts=3, length=60, gram=20)
    found = substrings.without_spans(frame(spark, rows), spans).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
            for r in found} == bytes_expected(rows, 60)
    assert not index.groupBy("part", "born").count().where("count > 1").count()


def groups_expected(rows):
    sets = {}
    for i, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    return {i: (len(sets[i]), name[i], name[i] == i) for i in sets}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)  # so that groups span several blocks
    rows = made_up_texts()
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups_expected(rows)


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == (
        {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)} | {200: 200, 201: 200})


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"word{k}" for k in range(50))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "alone here"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in passages.drop_repeated_passages(docs).collect()} == {(1, 50), (None, 0), (2, 0)}
    assert {(r.doc_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()} == {(1, True), (None, True), (2, True)}


@pytest.mark.parametrize("operator", [passages.drop_repeated_passages, substrings.drop_repeated_bytes,
                                      near_duplicates.near_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("others", [5, 700])
def test_members_of_a_group_meet_all_those_of_other_components(spark, others):
    def met(size):
        groups = spark.range(size + others).selectExpr("7L as band", "0 as number", "id as doc_id")
        labels = spark.range(size).selectExpr("id as doc_id", "0L as component")
        return near_duplicates.meetings(groups, labels).toPandas()

    small, large = met(2000), met(20_000)
    together = small.merge(small[small.doc_id >= 2000], on="block").drop_duplicates(["doc_id_x", "doc_id_y"])
    assert len(together) == others * (2000 + others)
    assert not small.duplicated(["block", "doc_id"]).any() and small.groupby("block").size().max() < 3 * near_duplicates.BLOCK
    assert len(large) < 10.5 * len(small)
