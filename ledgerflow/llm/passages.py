"""Remove passages that occur more than once in a corpus.

Every window of ``WINDOW`` words that also starts anywhere else goes. Comparing all windows would
move each word's hash across the cluster. Instead only short anchors at some positions are
compared: those whose number modulo a period lies in a difference cover. Two equal windows at any
positions then share an anchor at the same distance from their starts (Burkhardt and Kärkkäinen,
2003), so whole windows are only compared around anchors that occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.occurrences import repeated_places
from ledgerflow.llm.storage import stored
from ledgerflow.llm.texts import Texts, covered, mixed, run_sums, slices, span_hashes
from ledgerflow.sources.tables import read_table

WINDOW = 35
PERIOD = 21


def difference_cover(period: int) -> list[int]:
    """Residues such that every number modulo ``period`` is a difference of two of them.

    The smallest such set, found by search; fitting periods such as 21 need about their square root.
    """
    def extend(chosen: list[int], missing: frozenset[int], size: int) -> list[int] | None:
        if not missing:
            return chosen
        if len(chosen) == size:
            return None
        for new in range(chosen[-1] + 1, period):
            gained = {(new - c) % period for c in chosen} | {(c - new) % period for c in chosen}
            if found := extend([*chosen, new], missing - gained, size):
                return found
        return None

    return next(found for size in range(1, period + 1)
                if (found := extend([0], frozenset(range(1, period)), size)))


def _anchors(window: int, period: int):
    length = window - period + 1
    cover = np.isin(np.arange(period), difference_cover(period))

    def pieces(texts: Texts, _: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = texts.windows(length)
        place = at - texts.bounds[texts.rows[at]]
        chosen = cover[place % period] & (np.diff(texts.bounds)[texts.rows[at]] >= window)
        at, place = at[chosen], place[chosen]
        return span_hashes(texts.word_hashes, at, at + length), texts.rows[at], place

    return pieces


def _spans(texts: Texts, places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed places of each text as word numbers of the slice, and their texts."""
    lists = [np.frombuffer(p or b"", np.uint32) for p in places.to_pylist()]
    rows = np.repeat(np.arange(len(texts)), [len(p) for p in lists])
    return np.concatenate(lists).astype(np.int64) + texts.bounds[rows], rows


def _windows_at(window: int, period: int):
    def pieces(texts: Texts, columns: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, rows = _spans(texts, columns[0])
        near = covered(len(texts.starts), np.maximum(at - period + 1, texts.bounds[rows]), at + 1)
        at = texts.windows(window)
        at = at[near[at]]
        rows = texts.rows[at]
        return mixed(span_hashes(texts.word_hashes, at, at + window)), rows, at - texts.bounds[rows]

    return pieces


def _without(texts: Texts, gone: np.ndarray) -> pa.Array:
    """The texts without the words marked, each removed with the blanks after it."""
    first, last = texts.starts[gone], np.append(texts.starts[1:], len(texts.data))[gone]
    last = np.minimum(last, texts.offsets[texts.rows[gone] + 1])
    keep = ~covered(len(texts.data), first, last)
    offsets = np.concatenate([[0], np.cumsum(texts.sums(keep))])
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(texts.data[keep])).cast(pa.string())


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, period: int = PERIOD) -> DataFrame:
    """``docs`` with shortened ``text``, and ``n_words`` and ``n_removed`` of each row.

    A word goes if a window of ``window`` words that covers it also starts anywhere else, in the
    same text or another. All copies go, and windows are judged on the texts as they came. Repeated
    rows count as copies of each other. A null text has no words and stays null; texts shorter than
    a window stay whole. Columns named ``n_words``, ``n_removed``, ``doc_key`` or ``places`` are
    replaced or dropped; all others pass through.
    """
    docs = docs.drop("n_words", "n_removed", "places").withColumn("doc_key", F.xxhash64("doc_id", "text"))
    keyed = docs.select("doc_key", "text")
    anchors = stored(repeated_places(keyed, _anchors(window, period)), "passage-anchors")
    near = keyed.join(anchors, "doc_key")
    starts = stored(repeated_places(near, _windows_at(window, period)), "passage-windows")
    joined = docs.join(starts, "doc_key", "left")
    names = [c for c in docs.columns if c != "doc_key"]
    schema = docs.select(names).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                part = batch.slice(texts.first, len(texts))
                at, _ = _spans(texts, part["places"])
                gone = covered(len(texts.starts), at, at + window)
                text = _without(texts, gone) if gone.any() else part["text"].cast(pa.string())
                counts = {"n_words": np.diff(texts.bounds), "n_removed": run_sums(gone, texts.bounds)}
                yield pa.RecordBatch.from_arrays(
                    [text if n == "text" else part[n] for n in names] + [pa.array(c, pa.int64()) for c in counts.values()],
                    names=[*names, *counts])

    return joined.select(*names, "places").mapInArrow(cut, schema)


def passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from each text of the ``documents`` table, and a digest of those kept."""
    kept = drop_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
