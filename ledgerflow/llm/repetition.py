"""Drop texts that repeat themselves.

Rolling hashes of several n-gram lengths measure how many characters of a text lie in word
sequences or lines that occur more than once in it. A text is kept when each share is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.texts import Texts, byte_set, covered, mixed, repeats, run_sums, slices
from ledgerflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5
#: Largest share of characters in repeated word sequences, by their length in words.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.2
SYMBOLS = byte_set("#*$%&|<>")

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, line_share double, ngram_share double")


def _repeated_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of the lines with a word that equal an earlier line, and their texts."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]))
    rows = np.repeat(np.arange(len(texts)), run_sums(texts.data == 10, texts.offsets) + 1)
    words = np.concatenate([[0], np.cumsum(texts.in_word)])
    filled = words[ends] > words[starts]
    starts, ends, rows = starts[filled], ends[filled], rows[filled]
    _, later = repeats(texts.byte_hashes(starts, ends) ^ mixed(rows.astype(np.uint64) + np.uint64(1)))
    return starts[later], ends[later], rows[later]


def _measure(texts: Texts) -> dict[str, np.ndarray]:
    n_words, size = np.diff(texts.bounds), len(texts.starts)
    letters = np.concatenate([[0], np.cumsum(texts.letters & texts.in_word)])
    word_chars = letters[texts.ends] - letters[texts.starts]
    chars = run_sums(word_chars, texts.bounds)
    least = np.maximum(chars, 1)

    starts, ends, rows = _repeated_lines(texts)
    line_share = np.bincount(rows, letters[ends] - letters[starts], minlength=len(texts)) / least

    own = mixed(texts.rows.astype(np.uint64) + np.uint64(1))
    hashes, length = texts.word_hashes, 3
    at = texts.windows(length)
    at = at[repeats(_window_keys(hashes, at, length) ^ own[at])[0]]
    in_repeat = covered(size, at, at + length)
    repeat_words = run_sums(in_repeat, texts.bounds)

    good, worst = line_share <= MAX_LINE_SHARE, np.zeros(len(texts))
    while length < max(MAX_NGRAM_SHARE):
        # a longer window can only repeat where both windows inside it do
        length += 1
        at = at[np.isin(at + 1, at, assume_unique=True)]
        at = at[repeats(_window_keys(hashes, at, length) ^ own[at])[0]]
        if length in MAX_NGRAM_SHARE:
            share = run_sums(covered(size, at, at + length) * word_chars, texts.bounds) / least
            good &= share <= MAX_NGRAM_SHARE[length]
            worst = np.maximum(worst, share)
    failed = (n_words < MIN_WORDS) | (repeat_words > MAX_REPEATED_WORDS * n_words)
    return {"n_words": n_words, "word_chars": chars, "n_symbols": texts.sums(SYMBOLS[texts.data]),
            "n_dup_lines": np.bincount(rows, minlength=len(texts)), "n_repeat_words": repeat_words,
            "base_failed": failed, "kept": good & ~failed, "line_share": line_share, "ngram_share": worst}


def _window_keys(hashes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    key = np.zeros(len(at), np.uint64)
    for step in range(length):
        key = key * np.uint64(0xD6E8FEB86659FD93) + hashes[at + step]
    return mixed(key)


def measure_repetition(docs: DataFrame) -> DataFrame:
    """One row per document with its repetition figures and the verdict ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text has no
    words, fails the word minimum and is not kept. Repeated rows give repeated results.
    ``n_repeat_words`` counts words in three-word windows that occur twice or more in the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                ids = batch["doc_id"].slice(texts.first, len(texts))
                yield pa.RecordBatch.from_pydict({"doc_id": ids} | _measure(texts))

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def repetition_report(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition figures and verdicts for the ``documents`` table."""
    return measure_repetition(read_table(spark, tables, "documents"))
