"""Which of very many hashed pieces of text occur more than once in a corpus.

A piece is a 64-bit key at a place of a document. Tasks sort their own pieces first: a key that
occurs twice there is settled, and only one entry of it travels, so a piece that stands in a third
of all documents costs each task a few bytes. The other entries are dealt out by key in packed
arrays, a row for each task and part, and sorted there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.texts import Texts, mixed, runs, slices

#: Pieces that a task gathers before it sends them on.
BUFFERED = 3_000_000
SETTLED = np.uint32(0xFFFFFFFF)
PACKED = "part int, keys binary, docs binary, places binary"
Pieces = tuple[np.ndarray, np.ndarray, np.ndarray]


def packed(part: np.ndarray, keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row for each part that has entries."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts, ends = runs(part)
    columns = {"part": part[cuts].astype(np.int32)}
    for name, values in (("keys", keys), ("docs", docs), ("places", places)):
        values = values[order] if len(values) else values
        columns[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Pieces:
    """All entries of some packed rows."""
    table = pa.Table.from_batches(list(batches))
    return tuple(np.frombuffer(b"".join(table[name].to_pylist()), kind)
                 for name, kind in (("keys", np.uint64), ("docs", np.int64), ("places", np.uint32)))


def sorted_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts the keys, and for each sorted key whether it begins a group and is repeated."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    return order, ~np.append(False, same), np.append(False, same) | np.append(same, False)


def _sent(pieces: Pieces, parts: int) -> Iterator[pa.RecordBatch]:
    keys, docs, places = pieces
    order, first, repeated = sorted_groups(keys)
    keys, docs, places = keys[order], docs[order], places[order]
    if repeated.any():
        yield packed(part_of(docs[repeated], parts), np.empty(0, np.uint64), docs[repeated], places[repeated])
    places = np.where(repeated, SETTLED, places)
    yield packed((keys[first] % np.uint64(parts)).astype(np.int32), keys[first], docs[first], places[first])


def part_of(docs: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def repeated_places(docs: DataFrame, pieces: Callable[[Texts, list], Pieces], name: str = "places") -> DataFrame:
    """The places of each document whose key occurs at another place too, in any document.

    ``docs`` needs ``doc_key`` and ``text``; its other columns are handed to ``pieces`` as Arrow
    arrays, which returns the keys of a slice of texts with the text and the place of each. The
    result has ``doc_key`` and, packed as 32-bit numbers in ascending order, ``places``; documents
    without repeated pieces have no row.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in docs.columns if c not in ("doc_key", "text")]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            doc_keys = np.asarray(batch["doc_key"], np.int64)
            for texts in slices(batch["text"]):
                keys, rows, places = pieces(texts, [batch[c].slice(texts.first, len(texts)) for c in others])
                held.append((keys, doc_keys[texts.first + rows], places.astype(np.uint32)))
                size += len(keys)
                if size >= BUFFERED:
                    yield from _sent(tuple(map(np.concatenate, zip(*held, strict=True))), parts)
                    held, size = [], 0
        if size:
            yield from _sent(tuple(map(np.concatenate, zip(*held, strict=True))), parts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            known = np.asarray([len(k) == 0 for k in batch["keys"].to_pylist()])
            if known.any():
                yield batch.filter(pa.array(known))
            asked.append(batch.filter(pa.array(~known)))
        keys, doc_keys, places = unpacked(asked)
        order, _, repeated = sorted_groups(keys)
        order = order[repeated]
        order = order[places[order] != SETTLED]
        if len(order):
            yield packed(part_of(doc_keys[order], parts), np.empty(0, np.uint64), doc_keys[order], places[order])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, doc_keys, places = unpacked(batches)
        order = np.lexsort((places, doc_keys))
        doc_keys, places = doc_keys[order], places[order]
        cuts, ends = runs(doc_keys)
        for at in range(0, len(cuts), 5000):
            some = slice(at, at + 5000)
            yield pa.RecordBatch.from_pydict({"doc_key": doc_keys[cuts[some]], name: pa.array(
                [np.unique(places[a:b]).tobytes() for a, b in zip(cuts[some], ends[some], strict=True)], pa.binary())})

    found = docs.mapInArrow(gather, PACKED).groupBy("part").applyInArrow(grouped_batches(compare), PACKED)
    return found.groupBy("part").applyInArrow(grouped_batches(collect), f"doc_key long, {name} binary")


def grouped_batches(function: Callable) -> Callable:
    """Mark a function of batches for Spark, which goes by its annotations."""
    function.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    return function
