"""Group texts that share at least three quarters of their five-word shingles.

Many universal hash functions give each shingle set a signature of minima. Signatures are cut into
bands, and texts that agree in a whole band are candidates. Candidates whose signatures agree well
enough are compared on their full sets, and links are joined to groups by connected components.

Texts with equal sets form one class and only one of them is compared. Near copies come in large
groups too, so the first pass links each text with one likely partner only. The second compares what
the first has left in different groups, in blocks that hold each text once; pairs never leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.occurrences import PACKED, grouped_batches, packed, sorted_groups, unpacked
from ledgerflow.llm.storage import stored
from ledgerflow.llm.texts import Texts, mixed, runs, slices, span_hashes
from ledgerflow.sources.tables import read_table

SHINGLE = 5
#: A link needs this share of common shingles, in hundredths.
MIN_SHARED = 75
#: Two sets with 75 % in common agree in no band once in 18,000 times.
BANDS, ROWS = 50, 6
#: Candidates that agree in a smaller share of the minima of the first bands are no links (4.3 deviations below 0.75).
FIRST_BANDS, MIN_AGREEMENT = 21, 0.585
#: Members of a band's group that are compared with one another at a time.
BLOCK = 512

_hashes = np.random.default_rng(5).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint32)
_hashes[0] |= 1


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as hashes, sorted within the text, and the offsets of the texts.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    texts = texts.lowered()
    counts = np.diff(texts.bounds)
    at = texts.windows(SHINGLE)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    starts, ends = np.concatenate([at, texts.bounds[short]]), np.concatenate([at + SHINGLE, texts.bounds[short + 1]])
    rows = np.concatenate([texts.rows[at], short])
    hashes = span_hashes(texts.word_hashes, starts, ends)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.append(len(rows) > 0, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)]
    return hashes[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest value of every hash function over each set; empty sets have no row."""
    filled = offsets[:-1][np.diff(offsets) > 0]
    values, held = (hashes >> np.uint64(32)).astype(np.uint32), np.empty(len(hashes), np.uint32)
    result = np.empty((len(filled), BANDS * ROWS), np.uint16)
    for i, (factor, term) in enumerate(_hashes.T):
        np.multiply(values, factor, out=held)
        np.add(held, term, out=held)
        result[:, i] = np.minimum.reduceat(held, filled) & 0xFFFF
    return result


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch["text"]):
            hashes, offsets = shingle_sets(texts)
            sizes = np.diff(offsets)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes))])
            marks = np.full(len(texts), None, object)
            if len(hashes):
                marks[sizes > 0] = [row.tobytes() for row in signatures(hashes, offsets)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].slice(texts.first, len(texts)), "n_shingles": sizes,
                "content": (total[offsets[1:]] - total[offsets[:-1]]).view(np.int64),
                "signature": pa.array(marks.tolist(), pa.binary())})


def _band_groups(sketches: DataFrame) -> DataFrame:
    """``band, number, doc_id, leader``: documents that agree in a band with others, and the smallest of them."""
    parts = int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(-1, BANDS, ROWS)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), marks.shape[:2]).copy()
            for i in range(ROWS):
                bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + marks[:, :, i])
            keys = bands.ravel()
            ids = np.repeat(np.asarray(batch["doc_id"], np.int64), BANDS)
            numbers = np.tile(np.arange(BANDS, dtype=np.uint32), len(marks))
            yield packed((keys % np.uint64(parts)).astype(np.int32), keys, ids, numbers)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, numbers = unpacked(batches)
        order, first, repeated = sorted_groups(keys)
        keys, ids, numbers = keys[order], ids[order], numbers[order].astype(np.int32)
        leader = np.minimum.reduceat(ids, np.flatnonzero(first))[np.cumsum(first) - 1]
        for at in range(0, int(repeated.sum()), 100_000):
            some = slice(at, at + 100_000)
            yield pa.RecordBatch.from_pydict({"band": keys[repeated][some].view(np.int64), "number": numbers[repeated][some],
                                              "doc_id": ids[repeated][some], "leader": leader[repeated][some]})

    return sketches.select("doc_id", "signature").mapInArrow(deal, PACKED).groupBy("part").applyInArrow(
        grouped_batches(group), "band long, number int, doc_id long, leader long")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets share enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                sets = []
                for name in ("text_a", "text_b"):
                    for part in slices(some[name]):
                        hashes, offsets = shingle_sets(part)
                        sets += np.split(hashes, offsets[1:-1])
                linked = []
                for one, other in zip(sets[: len(some)], sets[len(some) :], strict=True):
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    linked.append(common > 0 and 100 * common >= MIN_SHARED * (len(one) + len(other) - common))
                yield some.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def meetings(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """``block, number, doc_id, component``: blocks in which members of a band's group meet those of other components.

    A group is cut into blocks. Members of its largest component stay in theirs, to which the others
    come, a block's worth at a time. So a large group of linked texts with a few others makes about as
    many rows as it has members, and no block has more than about twice ``BLOCK``.
    """
    named = groups.select("band", "number", "doc_id").join(labels, "doc_id", "left").select(
        "band", "number", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    split = (named.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band")
             .agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("members"), F.count("*").alias("components"))
             .where("components > 1")
             .select("band", F.col("largest.component").alias("most"), F.ceil(F.col("members") / BLOCK).alias("blocks"),
                     F.ceil((F.col("members") - F.col("largest.n")) / BLOCK).alias("visits")))
    own, visit = F.pmod(F.xxhash64("doc_id"), "blocks"), F.pmod(F.xxhash64("doc_id", F.lit("visit")), "visits")
    at_home = F.transform(F.sequence(F.lit(0).cast("long"), F.col("visits") - 1), lambda v: F.col("own") * F.col("visits") + v)
    abroad = F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("own")),
                         lambda b: b * F.col("visits") + F.col("visit"))
    places = F.when(F.col("component") == F.col("most"), at_home).otherwise(F.concat(at_home, abroad))
    met = named.join(split, "band").withColumns({"own": own, "visit": visit}).withColumn("place", F.explode(places))
    return met.select(F.xxhash64("band", "place").alias("block"), "number", "doc_id", "component")


def _across_components(groups: DataFrame, labels: DataFrame, sketches: DataFrame) -> DataFrame:
    """``block, doc_id`` for documents that may be linked with one of another component in the same block.

    A pair counts in the first band in which it agrees, so few documents are in more than one block.
    """
    short = sketches.select("doc_id", "n_shingles", F.substring("signature", 1, 2 * FIRST_BANDS * ROWS).alias("signature"))
    met = meetings(groups, labels).join(short, "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by("block")
        block, number, ids, component, sizes = (np.asarray(table[n]) for n in (
            "block", "number", "doc_id", "component", "n_shingles"))
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, FIRST_BANDS * ROWS)
        found = np.zeros(len(ids), bool)
        for first, last in zip(*runs(block), strict=True):
            for i in range(first, last - 1):
                rest = slice(i + 1, last)
                near = (component[rest] != component[i]) & (100 * np.minimum(sizes[rest], sizes[i])
                                                            >= MIN_SHARED * np.maximum(sizes[rest], sizes[i]))
                others = i + 1 + np.flatnonzero(near)
                if len(others):
                    agree = marks[others] == marks[i]
                    before = agree[:, : ROWS * number[i]].reshape(len(others), -1, ROWS).all(axis=2).any(axis=1)
                    others = others[~before & (agree.mean(axis=1) >= MIN_AGREEMENT)]
                    found[others] = True
                    found[i] |= len(others) > 0
        yield pa.RecordBatch.from_pydict({"block": block[found], "doc_id": ids[found]})

    parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    return met.groupBy(F.pmod("block", F.lit(parts)).alias("part")).applyInArrow(
        grouped_batches(compare), "block long, doc_id long")


def _linked(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each of a few sets, the smallest number of a set that links connect it with."""
    sizes, count = np.diff(offsets), len(offsets) - 1
    rows = np.repeat(np.arange(count), sizes)
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    rows, column = rows[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((count, count))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((count, min(4096, int(column[b - 1]) - start + 1)), np.float32)
        held[rows[a:b], column[a:b] - start] = 1
        common += held @ held.T
    links = 100 * common >= MIN_SHARED * (sizes[:, None] + sizes - common)
    links |= np.eye(count, dtype=bool)
    label = np.arange(count)
    while True:
        new = np.where(links, label, count).min(axis=1)
        if (new == label).all():
            return label
        label = new


def _links_in_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect the linked documents of each block, found on their full shingle sets."""
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by("block")
        ids = np.asarray(table["doc_id"])
        for first, last in zip(*runs(np.asarray(table["block"])), strict=True):
            sets = [shingle_sets(part) for part in slices(table["text"].slice(first, last - first))]
            sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
            label = _linked(np.concatenate([h for h, _ in sets]), np.concatenate([[0], np.cumsum(sizes)]))
            own = ids[first:last]
            linked = label != np.arange(len(label))
            if linked.any():
                yield pa.RecordBatch.from_pydict({"a": own[linked], "b": own[label[linked]]})

    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    return members.join(texts, "doc_id").select("block", "doc_id", "text").groupBy(
        F.pmod("block", F.lit(parts)).alias("part")).applyInArrow(grouped_batches(connect), "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked when they share at least ``MIN_SHARED`` percent of the shingles that either
    has, and a component holds all documents that links connect. ``component_id`` is its smallest
    ``doc_id`` and ``kept`` marks that document. Texts without words are linked with nothing. Rows that
    repeat an id count as one document; rows without an id are kept and have no component. Other
    columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, content long, signature binary"), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(filled.groupBy("content", "n_shingles").agg(F.min("doc_id").alias("first")), "classes")
    chosen = filled.join(classes.select(F.col("first").alias("doc_id"), "content", "n_shingles"),
                         ["doc_id", "content", "n_shingles"], "left_semi").dropDuplicates(["doc_id"])
    groups = stored(_band_groups(chosen), "band-groups")
    texts = stored(docs.join(groups.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]),
                   "candidates")
    likely = (groups.where("doc_id != leader").groupBy("doc_id", "leader").count()
              .groupBy("doc_id").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("b")))
    links = stored(_confirmed(likely.select(F.col("doc_id").alias("a"), "b"), texts), "first-links")
    labels = connected_components(links).withColumnRenamed("node", "doc_id")
    more = _links_in_blocks(stored(_across_components(groups, labels, chosen), "blocks"), texts)
    copies = filled.join(classes, ["content", "n_shingles"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.unionByName(more).unionByName(copies)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read_table(spark, tables, "documents"))
