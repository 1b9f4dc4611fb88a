"""Remove byte strings that occur more than once in a corpus, with an index of suffix arrays.

Every string of ``LENGTH`` bytes that also starts anywhere else goes. A suffix array lists the places
of a text in the alphabetical order of what follows them, so equal strings stand side by side.

One array over a whole corpus could not grow. The index is a family of arrays instead: a new batch
gets an array of its own, is merge-scanned against the existing ones for matches, and arrays of like
size are then merged, so their sizes grow geometrically. A string is entered under its smallest gram,
which every copy shares, so all copies meet in one part of the index, whatever batch they come with.

``drop_repeated_bytes`` cleans one corpus; it leaves out strings whose smallest gram occurs once, as
they cannot match. ``enter_batch`` keeps all strings, so that documents of a later day meet them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.occurrences import SETTLED, grouped_batches, part_of, repeated_places, sorted_groups
from ledgerflow.llm.storage import stored
from ledgerflow.llm.texts import Texts, covered, runs, slices
from ledgerflow.sources.tables import read_table

LENGTH = 200
GRAM = 50
#: Bytes of text that a task gathers before it sends them to the index.
BUFFERED = 8 << 20
#: Suffixes that are written out side by side to be compared, and suffixes of a batch.
BLOCK = 1 << 16
BATCH = 1 << 19

ENTRIES = "part int, docs binary, starts binary, sizes binary, texts binary"
#: An array also has the places of its suffixes in ``texts``, which of them are reported, and the batches it covers.
LEVELS = f"{ENTRIES}, places binary, reported binary, since int, born int"


def smallest_grams(texts: Texts, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The smallest gram of every string of ``length`` bytes, one entry for neighbours that share it.

    Returns the place and hash of each gram, and the first and last start of the strings it stands for.
    Equal strings have equal smallest grams at the same distance from their starts.
    """
    size, width = len(texts.data), length - gram + 1
    room = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(size)
    at = np.flatnonzero(room >= gram)
    hashes = np.full(size + width, np.iinfo(np.uint64).max, np.uint64)
    hashes[at] = texts.byte_hashes(at, at + gram)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(ranked)] = ranked
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.flatnonzero(room >= length)
    least = (np.minimum(behind[starts], ahead[starts + width - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1])) if len(least) else np.empty(0, np.int64)
    last = np.append(first[1:], len(least))[: len(first)] - 1
    return least[first], hashes[least[first]], starts[first], starts[last]


@dataclass
class SuffixArray:
    """Different strings of ``length`` bytes in alphabetical order, by their ``places`` in ``data``.

    ``data`` has stretches of documents, one after the other: ``sizes`` bytes from byte ``starts`` of
    document ``docs`` each. ``since`` and ``born`` number the first and last batch that it covers.
    """

    length: int
    docs: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    data: np.ndarray
    places: np.ndarray
    reported: np.ndarray
    since: int
    born: int

    def strings(self, some: slice) -> np.ndarray:
        return strings_at(self.data, self.places[some], self.length)

    def spans(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, start and size of the stretches covered by the strings at some places."""
        ends = np.cumsum(self.sizes)
        places = np.sort(places)
        owner = np.searchsorted(ends, places, "right")
        wanted = self.starts[owner] != SETTLED
        places, owner = places[wanted], owner[wanted]
        edge = (owner[1:] != owner[:-1]) | (places[1:] != places[:-1] + 1)
        first, last = np.flatnonzero(np.append(len(owner) > 0, edge)), np.flatnonzero(np.append(edge, len(owner) > 0))
        at = owner[first]
        return (self.docs[at], self.starts[at] + places[first] - (ends - self.sizes)[at],
                places[last] - places[first] + self.length)

    def only(self, chosen: np.ndarray) -> SuffixArray:
        """The array with some of its strings, without the stretches that none of these need."""
        places, ends = self.places[chosen], np.cumsum(self.sizes)
        owner = np.searchsorted(ends, places, "right")
        used = np.zeros(len(ends), bool)
        used[owner] = True
        moved = ends - np.cumsum(self.sizes * used)
        return SuffixArray(self.length, self.docs[used], self.starts[used], self.sizes[used],
                           self.data[np.repeat(used, self.sizes)], places - moved[owner], self.reported[chosen],
                           self.since, self.born)

    def find(self, other: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
        """Where each string of another array belongs in this one, and whether it is there.

        Both are read once, in order and in blocks, as for a merge.
        """
        rank, known, to = np.zeros(len(other.places), np.int64), np.zeros(len(other.places), bool), 0
        for at in range(0, len(self.places), BLOCK):
            here, since, to = self.strings(slice(at, at + BLOCK)), to, len(other.places)
            if at + BLOCK < len(self.places):
                to = bisect_right(range(to), here[-1], since, key=lambda i: other.strings(slice(i, i + 1))[0])
            for begin in range(since, to, BLOCK):
                some = slice(begin, min(begin + BLOCK, to))
                wanted = other.strings(some)
                place = np.searchsorted(here, wanted)
                rank[some] = at + place
                known[some] = here[np.minimum(place, len(here) - 1)] == wanted
        return rank, known

    def merged(self, later: SuffixArray) -> SuffixArray:
        """Both arrays as one; they share no string."""
        at = self.find(later)[0] + np.arange(len(later.places))
        old = np.ones(len(self.places) + len(later.places), bool)
        old[at] = False
        places, reported = np.empty(len(old), np.int64), np.empty(len(old), bool)
        places[old], places[at] = self.places, later.places + len(self.data)
        reported[old], reported[at] = self.reported, later.reported
        both = (np.concatenate([getattr(self, n), getattr(later, n)]) for n in ("docs", "starts", "sizes", "data"))
        return SuffixArray(self.length, *both, places, reported, self.since, later.born)


def strings_at(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """The strings of ``length`` bytes at some places, to be compared as such."""
    if not len(places):
        return np.empty(0, f"S{length}")
    return np.ndarray(len(data) - length + 1, f"S{length}", np.ascontiguousarray(data), strides=(1,))[places]


class SuffixArrays:
    """A family of suffix arrays whose sizes grow geometrically; no string is in two of them."""

    def __init__(self, length: int, levels: list[SuffixArray] | None = None) -> None:
        self.length, self.levels = length, levels or []
        self.born = max((level.born for level in self.levels), default=0)

    def add(self, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, data: np.ndarray, reported: np.ndarray) -> list:
        """Enter a batch of stretches and return the spans that are now known to repeat.

        Stretches ``reported`` before are there for others to match.
        """
        places = _ragged(np.cumsum(sizes) - sizes, sizes - self.length + 1)
        order = np.argsort(strings_at(data, places, self.length))
        same = np.zeros(len(order) - 1, bool)
        for at in range(0, len(same), BLOCK):
            strings = strings_at(data, places[order[at : at + BLOCK + 1]], self.length)
            same[at : at + BLOCK] = strings[1:] == strings[:-1]
        first, again = ~np.append(False, same), np.append(False, same) | np.append(same, False)
        group = np.cumsum(first) - 1
        done = np.repeat(reported, sizes - self.length + 1)[order]
        self.born += 1
        new = SuffixArray(self.length, docs, starts, sizes, data, places[order][first], np.zeros(group[-1] + 1, bool),
                          self.born, self.born)
        known, found = np.zeros(len(new.places), bool), []
        for level in self.levels:
            rank, there = level.find(new)
            hit = rank[there]
            found.append(level.spans(level.places[hit[~level.reported[hit]]]))
            level.reported[hit] = True
            known |= there
        repeated = again | known[group]
        found.append(new.spans(places[order][repeated & ~done]))
        new.reported = (repeated | done)[first]
        if not known.all():
            self.levels.append(new.only(~known))
        while len(self.levels) > 1 and len(self.levels[-2].places) <= 2 * len(self.levels[-1].places):
            later = self.levels.pop()
            self.levels.append(self.levels.pop().merged(later))
        return found


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Numbers from each start onwards, ``sizes`` of them, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _entries(part: np.ndarray, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
             data: np.ndarray | None = None) -> pa.RecordBatch:
    """A row for each part; ``data`` has the bytes of the entries one after the other."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts, ends = runs(part)
    columns = {name: [values[order[a:b]].tobytes() for a, b in zip(cuts, ends, strict=True)]
               for name, values in (("docs", docs), ("starts", starts.astype(np.uint32)), ("sizes", sizes.astype(np.uint32)))}
    at = np.cumsum(sizes) - sizes
    columns["texts"] = [b"" if data is None else data[_ragged(at[order[a:b]], sizes[order[a:b]])].tobytes()
                        for a, b in zip(cuts, ends, strict=True)]
    return pa.RecordBatch.from_pydict({"part": part[cuts].astype(np.int32)} | {
        k: pa.array(v, pa.binary()) for k, v in columns.items()})


class _Outbox:
    """Stretches of text on their way to the index; of equal ones only the first travels."""

    def __init__(self, parts: int) -> None:
        self.parts, self.held, self.size = parts, [], 0

    def put(self, texts: Texts, docs: np.ndarray, wanted: list | None, length: int, gram: int) -> None:
        place, keys, first, last = smallest_grams(texts, length, gram)
        rows = np.searchsorted(texts.offsets, place, "right") - 1
        if wanted is not None:
            numbers = [np.frombuffer(w or b"", np.uint32) for w in wanted]
            marked = np.zeros(len(texts.data) + 1, bool)
            marked[np.concatenate(numbers) + np.repeat(texts.offsets[:-1], [len(n) for n in numbers])] = True
            some = marked[place]
            keys, first, last, rows = keys[some], first[some], last[some], rows[some]
        if not len(keys):
            return
        ends = last + length
        content = texts.byte_hashes(first, ends)
        self._hold(content, keys, docs[rows], first - texts.offsets[rows], ends - first, np.zeros(len(rows), bool),
                   texts.data, first)

    def _hold(self, content, keys, docs, starts, sizes, settled, data, at) -> None:
        order, first, repeated = sorted_groups(content)
        again = np.zeros(len(order), bool)
        again[order] = repeated
        told = again & ~settled
        kept = order[first]
        self.held.append((content[kept], keys[kept], docs[kept], starts[kept], sizes[kept], (again | settled)[kept],
                          data[_ragged(at[kept], sizes[kept])], (docs[told], starts[told], sizes[told])))
        self.size += int(sizes[kept].sum())

    def sent(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        *columns, told = zip(*self.held, strict=True)
        content, keys, docs, starts, sizes, settled, data = map(np.concatenate, columns)
        self.held, self.size = [], 0
        self._hold(content, keys, docs, starts, sizes, settled, data, np.cumsum(sizes) - sizes)
        (_, keys, docs, starts, sizes, settled, data, more), = self.held
        self.held, self.size = [], 0
        docs_told, starts_told, sizes_told = (np.concatenate(x) for x in zip(*told, more, strict=True))
        yield _entries(part_of(docs_told, self.parts), docs_told, starts_told, sizes_told)
        # a settled entry is there for others to match, and is reported already
        starts = np.where(settled, SETTLED, starts)
        yield _entries((keys % np.uint64(self.parts)).astype(np.int32), docs, starts, sizes, data)


def _stretches(docs: DataFrame, parts: int, length: int, gram: int) -> DataFrame:
    """The texts as stretches, each on its way to the part of the index that its smallest gram names."""
    filtered = "places" in docs.columns

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outbox = _Outbox(parts)
        for batch in batches:
            doc_keys = np.asarray(batch["doc_key"], np.int64)
            for texts in slices(batch["text"]):
                wanted = batch["places"].slice(texts.first, len(texts)).to_pylist() if filtered else None
                outbox.put(texts, doc_keys[texts.first : texts.first + len(texts)], wanted, length, gram)
                if outbox.size >= BUFFERED:
                    yield from outbox.sent()
        yield from outbox.sent()

    return docs.mapInArrow(gather, ENTRIES)


def _array(row: dict, length: int) -> SuffixArray:
    kinds = {"docs": np.int64, "starts": np.uint32, "sizes": np.uint32, "texts": np.uint8, "places": np.uint32, "reported": bool}
    docs, starts, sizes, data, places, reported = (np.frombuffer(row[name], kind) for name, kind in kinds.items())
    return SuffixArray(length, docs, starts, sizes.astype(np.int64), data, places.astype(np.int64), reported.copy(),
                       row["since"], row["born"])


def _row(part: int, level: SuffixArray) -> pa.RecordBatch:
    values = (level.docs, level.starts.astype(np.uint32), level.sizes.astype(np.uint32), level.data,
              level.places.astype(np.uint32), level.reported)
    names = ("docs", "starts", "sizes", "texts", "places", "reported")
    return pa.RecordBatch.from_pylist([{"part": part} | {n: v.tobytes() for n, v in zip(names, values, strict=True)}
                                       | {"since": level.since, "born": level.born}], _ARROW_LEVELS)


_ARROW_LEVELS = pa.schema([("part", pa.int32()), *((n, pa.binary()) for n in (
    "docs", "starts", "sizes", "texts", "places", "reported")), ("since", pa.int32()), ("born", pa.int32())])


def _spans_row(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Spans as they leave the index, in the columns of its arrays."""
    return pa.RecordBatch.from_arrays([batch[f.name] if f.name in batch.schema.names else pa.nulls(len(batch), f.type)
                                       for f in _ARROW_LEVELS], schema=_ARROW_LEVELS)


def _matched(entries: DataFrame, parts: int, length: int, keep: bool) -> DataFrame:
    """Spans that repeat, and with ``keep`` the arrays that are new; ``entries`` may hold older arrays."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, held, part = [], [], None
        for batch in batches:
            told = np.asarray([len(t) == 0 for t in batch["texts"].to_pylist()])
            if told.any():
                yield _spans_row(batch.filter(pa.array(told)))
            for row in batch.filter(pa.array(~told)).to_pylist():
                part = row["part"]
                if row["born"] is None:
                    docs, starts, sizes, data = (np.frombuffer(row[n], k) for n, k in (
                        ("docs", np.int64), ("starts", np.uint32), ("sizes", np.uint32), ("texts", np.uint8)))
                    sizes = sizes.astype(np.int64)
                    ends = np.cumsum(sizes)
                    content = Texts(0, data, np.array([0, len(data)])).byte_hashes(ends - sizes, ends)
                    held.append((content, docs, starts, sizes, data))
                else:
                    levels.append(_array(row, length))
        if not held:
            return
        content, docs, starts, sizes, data = map(np.concatenate, zip(*held, strict=True))
        held.clear()
        ends = np.cumsum(sizes)
        index = SuffixArrays(length, sorted(levels, key=lambda level: level.born))
        before = index.born
        # equal stretches are found at once, and one of them stands for all
        order, first, repeated = sorted_groups(content)
        again = order[repeated]
        again = again[starts[again] != SETTLED]
        found = [(docs[again], starts[again], sizes[again])]
        chosen, reported = order[first], (repeated[first] | (starts[order[first]] == SETTLED))
        cuts = np.cumsum(sizes[chosen] - length + 1) // BATCH
        for begin, end in zip(*runs(cuts), strict=True):
            some = chosen[begin:end]
            found += index.add(docs[some], starts[some], sizes[some], data[_ragged((ends - sizes)[some], sizes[some])],
                               reported[begin:end])
        docs, starts, sizes = map(np.concatenate, zip(*found, strict=True))
        yield _spans_row(_entries(part_of(docs, parts), docs, starts, sizes))
        if keep:
            yield from (_row(part, level) for level in index.levels if level.born > before)

    return entries.groupBy("part").applyInArrow(grouped_batches(match), LEVELS)


def _by_document(spans: DataFrame) -> DataFrame:
    """``doc_key`` and packed ``starts`` and ``ends`` of the spans of each document."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        doc_keys, starts, sizes = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (
            ("docs", np.int64), ("starts", np.uint32), ("sizes", np.uint32)))
        order = np.lexsort((starts, doc_keys))
        doc_keys, starts, sizes = doc_keys[order], starts[order], sizes[order]
        cuts, stops = runs(doc_keys)
        for at in range(0, len(cuts), 5000):
            some = list(zip(cuts[at : at + 5000], stops[at : at + 5000], strict=True))
            yield pa.RecordBatch.from_pydict({
                "doc_key": doc_keys[cuts[at : at + 5000]],
                "starts": pa.array([starts[a:b].tobytes() for a, b in some], pa.binary()),
                "ends": pa.array([(starts[a:b] + sizes[a:b]).tobytes() for a, b in some], pa.binary())})

    return spans.select("part", "docs", "starts", "sizes").groupBy("part").applyInArrow(
        grouped_batches(collect), "doc_key long, starts binary, ends binary")


def _with_levels(entries: DataFrame) -> DataFrame:
    """The stretches in the columns of stored arrays."""
    return entries.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in (
        ("places", "binary"), ("reported", "binary"), ("since", "int"), ("born", "int"))))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "doc_key", F.xxhash64("doc_id", "text"))


def enter_batch(docs: DataFrame, index: DataFrame | None = None, spans: DataFrame | None = None, parts: int = 64,
                length: int = LENGTH, gram: int = GRAM) -> tuple[DataFrame, DataFrame]:
    """The index and the repeated spans after a batch of documents has come in.

    ``index`` and ``spans`` are what the batches before returned; leave them out for the first. Both
    results are tables under ``spark.checkpoint.dir``: save them elsewhere to go on another day. Arrays
    that a batch doesn't merge are not written again. Pass the spans to ``without_spans`` with documents
    of any batch, as later ones may repeat what earlier ones hold. ``parts``, ``length`` and ``gram`` must
    stay the same for an index; a part must fit in a task, at about four times the bytes of its texts.
    A document that comes twice counts as two copies. Null counts as empty; an empty batch changes nothing.
    """
    entries = _with_levels(_stretches(_keyed(docs).select("doc_key", "text"), parts, length, gram))
    if index is not None:
        entries = entries.unionByName(index)
    result = stored(_matched(entries, parts, length, keep=True), "substring-index")
    new, found = result.where("born is not null"), result.where("born is null").select("part", "docs", "starts", "sizes")
    if index is None:
        return new, found
    merged = new.groupBy("part").agg(F.min("since").alias("merged_since"))
    kept = index.join(merged, "part", "left").where("merged_since is null or born < merged_since").select(index.columns)
    return kept.unionByName(new), found if spans is None else spans.unionByName(found)


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs``.

    A byte goes if a string of ``length`` bytes of the text's UTF-8 form that covers it also starts
    anywhere else, in the same text or another. All copies go, and strings are judged on the texts as
    they came. ``kept`` has the remaining bytes, which may begin or end within a character. Repeated
    rows count as copies of each other, null counts as empty, and other columns are ignored.
    """
    texts = _keyed(docs).select("doc_key", "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pieces(texts: Texts, _: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place, keys, _, _ = smallest_grams(texts, length, gram)
        rows = np.searchsorted(texts.offsets, place, "right") - 1
        return keys, rows, place - texts.offsets[rows]

    grams = stored(repeated_places(texts, pieces), "substring-grams")
    entries = _with_levels(_stretches(texts.join(grams, "doc_key"), parts, length, gram))
    return without_spans(docs, _matched(entries, parts, length, keep=False))


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs``, without the spans found."""
    spans = stored(_by_document(spans), "substring-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                part = batch.slice(texts.first, len(texts))
                bounds = [[np.frombuffer(x or b"", np.uint32) for x in part[name].to_pylist()] for name in ("starts", "ends")]
                shift = np.repeat(texts.offsets[:-1], [len(s) for s in bounds[0]])
                first, last = (np.concatenate(b) + shift for b in bounds)
                gone = covered(len(texts.data), first, last)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                at = texts.offsets[:-1][np.diff(texts.offsets) > 0]
                begins[at] = gone[at]
                removed = texts.sums(gone)
                ends = np.concatenate([[0], np.cumsum(np.diff(texts.offsets) - removed)]).astype(np.int64)
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [
                    None, pa.py_buffer(ends), pa.py_buffer(texts.data[~gone])])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_bytes": np.diff(texts.offsets), "n_removed": removed,
                    "n_spans": texts.sums(begins), "kept": kept.cast(pa.binary())})

    return _keyed(docs).join(spans, "doc_key", "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def substring_report(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes removed from each text of the ``documents`` table, and a digest of those kept."""
    return drop_repeated_bytes(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
