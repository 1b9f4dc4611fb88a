"""Periodic runs against a plain search over all periods and places."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import periods
from ledgerflow.llm.texts import slices


def plain_runs(words: list[str], repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(shortest, repeats * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


looping = st.tuples(st.lists(st.sampled_from("abc"), max_size=30), st.lists(st.sampled_from("abc"), min_size=1, max_size=9),
                    st.integers(0, 60)).map(lambda t: t[0] + (t[1] * 60)[: t[2]])


@settings(max_examples=150, deadline=None)
@given(st.lists(looping, min_size=1, max_size=6), st.sampled_from([(4, 6), (2, 2), (3, 5)]))
def test_runs_equal_a_plain_search(texts, limits):
    found = periods.text_runs(next(slices(pa.array([" ".join(t) for t in texts]))), *limits).tolist()
    for row, words in enumerate(texts):
        assert [tuple(f[1:]) for f in found if f[0] == row] == plain_runs(words, *limits)


def test_texts_lose_repeats_and_odd_rows_are_kept(spark):
    long = " ".join(f"w{i}" for i in range(200_000)) + " x y z" * 5000  # over a megabyte
    docs = spark.createDataFrame([(1, "a\tb  b b b b b\nc", "r"), (2, None, "r"), (3, "", "r"), (None, "é é é é é é", "r"),
                                  (1, "a b", "r"), (7, long, "r")], "doc_id long, text string, runs string")
    found = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periods.find_runs(docs).collect()),
                   key=lambda r: (r[0] or 0, r[1]))
    assert found == [(None, 6, [(0, 6, 1)], "é"), (1, 2, [], "a b"), (1, 8, [(1, 6, 1)], "a b c"), (2, 0, [], ""), (3, 0, [], ""),
                     (7, 215_000, [(200_000, 15_000, 3)], long[: -3 * 2 * 4999])]
    assert periods.run_report(docs.where("doc_id = 99")).collect() == []
    longest = periods.run_report(docs.where("doc_id = 7")).first()
    assert (longest.start, longest.length, longest.period, longest.exponent_milli) == (200_000, 15_000, 3, 5_000_000)
