"""Find benchmark questions in documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, units after a number and names within a sentence become
typed placeholders, case and punctuation go. A capital at the start of a sentence may be a name or not,
so windows with one are looked up both ways. Windows of template words are hash-joined with those
of the benchmark. What stood in the placeholders then has to be consistent: where a document
replaces a value of the question, it must do so throughout that copy of the question; another copy
may have other values. A long stretch without changes is a match as it is. Questions too short or too
full of values for templates are searched for word by word, and those of a few words only where they
stand as a sentence or a line: such words also occur in texts that have never seen the question.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.texts import Texts, byte_set, slices, span_hashes
from ledgerflow.sources.tables import read_table

WINDOW = 8
#: Words of a window that must not be placeholders; windows of little else than numbers tell nothing.
MIN_LITERALS = 5
#: Matching windows that make a match: 13 words in a row, or all windows of a shorter question.
MIN_WINDOWS = 6
#: Largest share of replaced values that contradict another replacement.
MAX_CONFLICTS = 0.2
#: Bits of the filter over the benchmark's windows. Its size is fixed, so it can be sent to all tasks.
FILTER_BITS = 1 << 23

UNITS = """mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg lb lbs oz ounce ounces pound pounds ton
tons ml l litre litres liter liters gallon gallons cup cups s sec second seconds min minute minutes h hr hour hours day days week
weeks month months year years cent cents dollar dollars euro euros usd eur gbp percent degrees""".split()

_MARKS = byte_set("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_DIGITS, _CAPITALS, _STOPS = byte_set("0123456789"), byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), byte_set(".!?:")
_QUOTES = byte_set("\"')]")
NUMBER, UNIT, NAME = np.uint64(1), np.uint64(2), np.uint64(3)
FOUND = "window long, id long, place int, slots array<long>"
#: ``words`` is the length of a question; ``lead`` is the hash of its first words if it is searched for as a whole.
ASKED = f"{FOUND}, words int, lead long"


def _plain(texts: Texts) -> Texts:
    """The texts without ASCII punctuation."""
    keep = ~_MARKS[texts.data]
    return Texts(texts.first, texts.data[keep], np.concatenate([[0], np.cumsum(texts.sums(keep))]))


def _words_left(texts: Texts) -> np.ndarray:
    """The words that remain without punctuation; those of punctuation alone vanish."""
    left = np.concatenate([[0], np.cumsum(~_MARKS[texts.data])])
    return np.flatnonzero(left[texts.ends] > left[texts.starts])


def sentence_starts(texts: Texts) -> np.ndarray:
    """True for each remaining word that begins a text, a line or a sentence, and once more at the end."""
    alive = _words_left(texts)
    rows, lines = texts.rows[alive], np.concatenate([[0], np.cumsum(texts.data == 10)])
    last = texts.ends[alive - 1] - 1
    last -= _QUOTES[texts.data[last]] & (last > 0)
    starts = _STOPS[texts.data[last]]
    starts[1:] |= (rows[1:] != rows[:-1]) | (lines[texts.starts[alive[1:]]] > lines[texts.ends[alive[:-1]]])
    starts[:1] = True
    return np.append(starts, True)


def _unit_hashes() -> np.ndarray:
    units = next(slices(pa.array([" ".join(UNITS)])))
    return np.sort(units.word_hashes)


def templates(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    """The texts without punctuation, the hash of each of their words, and its placeholder or 0.

    The last array has the placeholders if capitalised words that open a sentence are names, too.
    """
    plain, alive = _plain(texts), _words_left(texts)
    opens = _STOPS[texts.data[texts.ends[alive - 1] - 1]]
    opens[plain.bounds[:-1][np.diff(plain.bounds) > 0]] = True
    hashes = plain.lowered().word_hashes
    length = plain.ends - plain.starts
    digits = np.concatenate([[0], np.cumsum(_DIGITS[plain.data])])
    number = digits[plain.ends] - digits[plain.starts] == length
    kinds = np.zeros(len(hashes), np.uint64)
    second = plain.data[np.minimum(plain.starts + 1, len(plain.data) - 1)] if len(plain.data) else plain.data
    first = plain.data[plain.starts]
    capital = _CAPITALS[first] | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    kinds[capital & ~opens] = NAME
    follows = np.append(False, number[:-1])[: len(number)] & ~opens
    kinds[follows & np.isin(hashes, _unit_hashes())] = UNIT
    kinds[number] = NUMBER
    return plain, hashes, kinds, np.where(capital & opens, NAME, kinds)


def _among(keys: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """True for the hashes whose bit is set in the filter."""
    bit = keys % np.uint64(FILTER_BITS)
    return (chosen[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _rows(ids: np.ndarray, plain: Texts, at: np.ndarray, keys: np.ndarray, slots: pa.Array | None = None) -> dict[str, object]:
    """Columns of ``FOUND`` for the spans that start at the words ``at``; whole questions have no placeholders."""
    if slots is None:
        slots = pa.ListArray.from_arrays(pa.array(np.zeros(len(at) + 1), pa.int32()), pa.array([], pa.int64()))
    rows = plain.rows[at]
    return {"window": keys.view(np.int64), "id": ids[plain.first + rows], "place": (at - plain.bounds[rows]).astype(np.int32),
            "slots": slots}


def _slots(hashes: np.ndarray, kinds: np.ndarray, at: np.ndarray) -> pa.Array:
    """The values in the placeholders of each window."""
    filled = np.flatnonzero(kinds)
    first, last = np.searchsorted(filled, at), np.searchsorted(filled, at + WINDOW)
    sizes = last - first
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    values = hashes[filled][np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)].view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def _readings(kinds: np.ndarray, named: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The placeholders without and with names that open a sentence, and the windows to look up with them."""
    yield kinds, at
    differ = np.concatenate([[0], np.cumsum(kinds != named)])
    yield named, at[differ[at + WINDOW] > differ[at]]


def question_windows(items: DataFrame) -> DataFrame:
    """The template windows of ``id, text``: hash, place and the values in their placeholders.

    A text without any has one row for all its words as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["id"], np.int64)
            for texts in slices(batch["text"]):
                plain, hashes, kinds, named = templates(texts)
                at = plain.windows(WINDOW)
                literals = np.concatenate([[0], np.cumsum(kinds == 0)])
                at = at[literals[at + WINDOW] - literals[at] >= MIN_LITERALS]
                words = np.diff(plain.bounds)
                for filled, some in _readings(kinds, named, at):
                    keys = span_hashes(np.where(filled > 0, filled, hashes), some, some + WINDOW)
                    yield pa.RecordBatch.from_pydict(_rows(ids, plain, some, keys, _slots(hashes, filled, some)) | {
                        "words": words[plain.rows[some]].astype(np.int32), "lead": pa.nulls(len(some), pa.int64())})
                whole = np.flatnonzero((words > 0) & (np.bincount(plain.rows[at], minlength=len(plain)) == 0))
                at, words = plain.bounds[whole], words[whole]
                lead = span_hashes(hashes, at, at + np.minimum(words, WINDOW))
                yield pa.RecordBatch.from_pydict(_rows(ids, plain, at, span_hashes(hashes, at, at + words)) | {
                    "words": words.astype(np.int32), "lead": lead.view(np.int64)})

    return items.where("id is not null").mapInArrow(run, ASKED)


def document_windows(docs: DataFrame, chosen: np.ndarray, lengths: list[int]) -> DataFrame:
    """The windows of ``id, text`` that questions may have, like those of ``question_windows``.

    ``chosen`` is a bit filter over the hashes of interest, and ``lengths`` has the numbers of words
    of the questions that are searched for as a whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["id"], np.int64)
            for texts in slices(batch["text"]):
                plain, hashes, kinds, named = templates(texts)
                for filled, at in _readings(kinds, named, plain.windows(WINDOW)):
                    keys = span_hashes(np.where(filled > 0, filled, hashes), at, at + WINDOW)
                    some = _among(keys, chosen)
                    at, keys = at[some], keys[some]
                    if len(at):
                        yield pa.RecordBatch.from_pydict(_rows(ids, plain, at, keys, _slots(hashes, filled, at)))
                leads, starts = {}, sentence_starts(texts)
                for length in lengths:
                    lead = min(length, WINDOW)
                    if lead not in leads:
                        at = plain.windows(lead)
                        leads[lead] = at[_among(span_hashes(hashes, at, at + lead), chosen)]
                    at = leads[lead]
                    at = at[at + length <= plain.bounds[plain.rows[at] + 1]]
                    if length < WINDOW:
                        at = at[starts[at] & starts[at + length]]
                    keys = span_hashes(hashes, at, at + length)
                    some = _among(keys, chosen)
                    if some.any():
                        yield pa.RecordBatch.from_pydict(_rows(ids, plain, at[some], keys[some]))

    return docs.where("id is not null").mapInArrow(run, FOUND)


def _filter(questions: DataFrame) -> np.ndarray:
    """The bits of the questions' hashes, a fixed number whatever the benchmark's size."""
    keys = questions.select(F.explode(F.array_compact(F.array("window", "lead"))).alias("key"))
    words = keys.select(F.pmod("key", F.lit(FILTER_BITS)).alias("bit")).groupBy(F.shiftright("bit", 3).alias("place")).agg(
        F.expr("bit_or(shiftleft(1, int(bit % 8)))").alias("bits")).toArrow()
    chosen = np.zeros(FILTER_BITS // 8, np.uint8)
    chosen[np.asarray(words["place"], np.int64)] = np.asarray(words["bits"], np.int64).astype(np.uint8)
    return chosen


def _stretches(shift: Column, length: Column) -> Column:
    """The parts of a document that a match counts for, by how far its place lies behind that in the question.

    A plain copy has one shift. Words put in or left out change it, so there are also bands of
    shifts: each is half a question wide, which keeps copies apart, and overlaps the next by half.
    The last part is the whole document, for questions with longer texts in between.
    """
    step = F.greatest(F.lit(1), F.floor(length / 4))
    band = F.floor(shift / step)
    parts = [("copy", shift), ("band", band), ("band", band - 1), ("document", F.lit(0))]
    return F.array(*[F.struct(F.lit(kind).alias("kind"), at.cast("long").alias("at")) for kind, at in parts])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, words, windows, share, replaced`` for each question that a document contains.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are ignored.
    ``words`` is the length of the question, ``windows`` counts the question's windows found, ``share`` relates them to all it has, and
    ``replaced`` counts its values that the document has changed; of several copies the most complete
    one with the fewest changes is reported. Of questions with equal texts the
    smallest ``item_id`` is reported. Questions without template windows count as one window and are
    found as they stand, apart from case and punctuation; those of fewer than ``WINDOW`` words only as a
    whole sentence or line. Null texts and those without words match nothing; repeated rows
    give one result.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("id"))
    questions = stored(question_windows(items), "questions")
    sizes = questions.groupBy("id").agg(F.first("words").alias("words"), F.count_distinct("place").alias("size"), (F.max("place") + WINDOW).alias("length"))
    lengths = sorted(r.words for r in questions.where("lead is not null").select("words").distinct().collect())
    found = document_windows(docs.select(F.col("doc_id").alias("id"), "text"), _filter(questions), lengths).select(
        "window", F.col("id").alias("doc_id"), F.col("place").alias("at"), F.col("slots").alias("now"))
    matches = found.join(questions.drop("words").join(sizes, "id").withColumnRenamed("id", "item_id"), "window").withColumn(
        "stretch", F.explode(_stretches(F.col("at") - F.col("place"), F.col("length"))))
    changes = F.arrays_zip(F.col("slots").alias("was"), F.col("now").alias("now"))
    copies = matches.groupBy("doc_id", "item_id", "words", "size", "stretch").agg(
        F.size(F.collect_set("place")).alias("windows"),
        F.size(F.collect_set(F.when(F.col("slots") == F.col("now"), F.col("place")))).alias("unchanged"),
        F.array_distinct(F.flatten(F.collect_set(changes))).alias("changes"))
    values = F.size(F.array_distinct(F.transform("changes", lambda c: c["was"])))
    needed = F.least(F.lit(MIN_WINDOWS), "size")
    passed = copies.withColumn("replaced", F.size(F.filter("changes", lambda c: c["was"] != c["now"]))).where(
        (F.col("windows") >= needed)
        & ((F.col("unchanged") >= needed) | (F.size("changes") - values <= MAX_CONFLICTS * F.col("replaced"))))
    best = passed.groupBy("doc_id", "item_id", "words", "size").agg(
        F.max(F.struct("windows", (-F.col("replaced")).alias("kept"))).alias("best"))
    return best.select("doc_id", "item_id", "words", "best.windows", (F.col("best.windows") / F.col("size")).alias("share"),
                       (-F.col("best.kept")).alias("replaced"))


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Questions of the ``benchmark`` table in the ``documents`` table."""
    return contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
