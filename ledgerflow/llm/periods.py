"""Find stretches of text that repeat with a fixed period, such as looping output or copied rows.

A run is a longest stretch of words in which words one period apart are the same. Each text is
compressed by turns: blocks of one repeated symbol become a symbol, then pairs of neighbours do
(recompression; Jeż, 2015). The levels form a grammar in which equal stretches get equal symbols,
so it tells how far two places of a text agree in a number of steps that grows with the logarithm
of its length. For each period only places on a grid are tried, wide enough that every run covers
one of them; the grammar then gives the run's exact bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import Texts, covered, mixed, slices

#: A run holds its period at least so often, and at least so many words.
MIN_REPEATS = 4
MIN_LENGTH = 6
#: Places tried at once.
TRIED = 2_000_000

SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@dataclass
class Step:
    """One compression: the symbols before it, and where its results begin among them.

    ``above`` has, for each place, the number of the result that begins there, or -1.
    """

    symbols: np.ndarray
    above: np.ndarray
    first: np.ndarray
    blocks: bool

    def agree(self, i: np.ndarray, j: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols can be passed at once from ``i`` and ``j``: blocks in one go, others singly."""
        a, b = (i, j) if forward else (i - 1, j - 1)
        same = self.symbols[a] == self.symbols[b]
        if not self.blocks:
            return same.astype(np.int64)
        own, other = (np.searchsorted(self.first, p, "right") for p in (a, b))
        if forward:
            rest = np.minimum(self.first[own] - i, self.first[other] - j)
        else:
            rest = np.minimum(i - self.first[own - 1], j - self.first[other - 1])
        return np.where(same, rest, 0)


def _named(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Numbers from 0 that are equal where the keys are, and how many there are."""
    values, names = np.unique(keys, return_inverse=True)
    return names, len(values)


class Grammar:
    """A sequence of symbols, compressed until no symbol is left twice.

    The first and the last symbol must occur once only: they end every comparison.
    """

    def __init__(self, symbols: np.ndarray):
        self.steps: list[Step] = []
        names, count = _named(symbols)
        while count < len(names):
            edge = np.append(True, names[1:] != names[:-1])
            blocks = not edge.all()
            if blocks:
                first = np.flatnonzero(edge)
                sizes = np.diff(np.append(first, len(names)))
                keys = names[first] * (sizes.max() + 1) + sizes
            else:
                left = (mixed(np.arange(count, dtype=np.uint64) + np.uint64(len(self.steps) << 40)) & np.uint64(1))[names] == 0
                paired = np.flatnonzero(left[:-1] & ~left[1:])
                partner = np.full(len(names), count)
                partner[paired] = names[paired + 1]
                edge[paired + 1] = False
                first = np.flatnonzero(edge)
                keys = names[first] * (count + 1) + partner[first]
            above = np.full(len(names) + 1, -1)
            above[first] = np.arange(len(first))
            above[-1] = len(first)
            self.steps.append(Step(names, above, np.append(first, len(names)), blocks))
            names, count = _named(keys)

    def extensions(self, i: np.ndarray, j: np.ndarray, forward: bool = True) -> np.ndarray:
        """How many symbols from ``i`` and from ``j`` on, or before them, are the same; ``i`` and ``j`` differ.

        Where both places begin a compressed symbol, the comparison goes on among these. Otherwise
        the symbol at hand is compared, after which both do, unless the stretches part.
        """
        start, sign = i, 1 if forward else -1
        i, j = i.copy(), j.copy()
        rising, waiting = np.arange(len(i)), []
        for step in self.steps:
            a, b = i[rising], j[rising]
            apart = np.flatnonzero((step.above[a] < 0) | (step.above[b] < 0))
            passed = step.agree(a[apart], b[apart], forward)
            a[apart] += sign * passed
            b[apart] += sign * passed
            i[rising], j[rising] = a, b
            up = (passed > 0) & (step.above[a[apart]] >= 0) & (step.above[b[apart]] >= 0)
            parted = np.zeros(len(rising), bool)
            parted[apart[~up]] = True
            waiting.append(rising[parted])
            rising = rising[~parted]
            i[rising], j[rising] = step.above[i[rising]], step.above[j[rising]]
        for step, parted in zip(reversed(self.steps), reversed(waiting), strict=True):
            a, b = step.first[i[rising]], step.first[j[rising]]
            passed = step.agree(a, b, forward)
            i[rising], j[rising] = a + sign * passed, b + sign * passed
            rising = np.concatenate([rising, parted])
        return np.abs(i - start)


def _ragged(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _places(sizes: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, place and period to try, for texts of so many words, in pieces of about ``TRIED``."""
    periods = sizes // repeats
    ends = np.cumsum(periods)
    at = 0
    while at < ends[-1]:
        some = np.arange(at, min(at + TRIED, ends[-1]))
        rows = np.searchsorted(ends, some, "right")
        period = some - (ends - periods)[rows] + 1
        grid = (repeats - 1) * period
        counts = (sizes[rows] - period - 1) // grid + 1
        fit = max(1, int(np.searchsorted(np.cumsum(counts), TRIED, "right")))
        rows, period, grid, counts = (v[:fit] for v in (rows, period, grid, counts))
        yield np.repeat(rows, counts), _ragged(counts) * np.repeat(grid, counts), np.repeat(period, counts)
        at += fit


def _word_names(texts: Texts) -> np.ndarray:
    """A number for each word, equal for equal words."""
    offsets = np.concatenate([[0], np.cumsum(texts.ends - texts.starts)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts.starts),
                                             [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[texts.in_word])])
    return np.asarray(words.dictionary_encode().indices, np.int64)


def text_runs(texts: Texts, repeats: int = MIN_REPEATS, shortest: int = MIN_LENGTH) -> np.ndarray:
    """Text, start, length and period of each run, one per row, in this order."""
    sizes = np.diff(texts.bounds)
    if not (sizes >= repeats).any():
        return np.empty((0, 4), np.int64)
    # every text has symbols of its own, with one before and after it that occurs nowhere else
    names = _word_names(texts)
    symbols = np.full(len(names) + len(texts) + 1, -1)
    at = np.arange(len(names)) + texts.rows + 1
    symbols[at] = texts.rows * (names.max() + 1) + names
    walls = symbols < 0
    symbols[walls] = -1 - np.arange(walls.sum())
    grammar, begin = Grammar(symbols), texts.bounds[:-1] + np.arange(len(texts)) + 1

    found = [np.empty((0, 4), np.int64)]
    for rows, place, period in _places(sizes, repeats):
        i = begin[rows] + place
        alike = symbols[i] == symbols[i + period]
        rows, place, period, i = rows[alike], place[alike], period[alike], i[alike]
        before = grammar.extensions(i, i + period, forward=False)
        length = before + period + grammar.extensions(i, i + period)
        long = length >= np.maximum(shortest, repeats * period)
        found.append(np.unique(np.column_stack([rows, place - before, length, period])[long], axis=0))
    # the smallest period of a stretch comes first; its multiples describe the same run
    spans = np.unique(np.concatenate(found), axis=0)
    return spans[np.append(True, (spans[1:, :3] != spans[:-1, :3]).any(axis=1))[: len(spans)]]


def _joined(texts: Texts, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    starts, ends, rows = texts.starts[kept], texts.ends[kept], texts.rows[kept]
    bytes_kept, data = covered(len(texts.data), starts, ends), texts.data.copy()
    between = ends[:-1][rows[1:] == rows[:-1]]
    bytes_kept[between] = True
    data[between] = 0x20
    offsets = np.concatenate([[0], np.cumsum(texts.sums(bytes_kept))]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[bytes_kept])).cast(pa.string())


def find_runs(docs: DataFrame, repeats: int = MIN_REPEATS, shortest: int = MIN_LENGTH) -> DataFrame:
    """One row per document with its ``runs``, by start and period, and the text without the repeats.

    A run has at least ``repeats`` (2 or more) periods and ``shortest`` words, which are numbered from
    0; no neighbouring word extends it. ``collapsed`` has the words joined by one blank, less those
    that lie in a run after its first period. ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored and repeated rows give repeated results. A null or empty text has no words and no runs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                runs = text_runs(texts, repeats, shortest)
                rows, start, length, period = runs.T
                start_word = texts.bounds[rows] + start
                dropped = covered(len(texts.starts), start_word + period, start_word + length)
                offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
                items = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (start, length, period)], fields=list(_RUNS.value_type))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(np.diff(texts.bounds), pa.int64()),
                     pa.ListArray.from_arrays(offsets, items), _joined(texts, ~dropped)],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, per document.

    Of equally long runs the first counts; without runs the columns of the longest one are null.
    """
    found = find_runs(docs)
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = -F.col("best.less"), F.col("best.period")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
