"""Score texts for toxicity with a linear model over character n-grams.

Each n-gram that a text contains counts once, scaled by the log of how much more often toxic
training texts contain it than others (naive Bayes ratios; Wang and Manning, 2012). The ratios
point the model at the few telling n-grams, so it learns from few toxic examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.sampling import fold, labels_of, spread_sample
from ledgerflow.llm.storage import stored
from ledgerflow.llm.texts import Texts, slices
from ledgerflow.sources.tables import read_table

FOLDS, HELD_OUT = 5, 0
#: Largest numbers of toxic and of other labelled texts that the model is fitted to.
MAX_TOXIC, MAX_OTHER = 10_000, 10_000
LENGTHS = (3, 4, 5)
#: N-grams are told apart by a hash of so many bits.
HASH_BITS = 21
#: Bytes of features, four for each distinct n-gram of a text, that are fitted to from each kind of text.
MAX_BYTES = 100 << 20
#: N-grams in fewer training texts are left out, and of the rest those with the largest ratios stay.
MIN_TEXTS, MAX_NGRAMS = 5, 30_000

def ngrams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the text and the hash of every character n-gram."""
    points, offsets = texts.characters()
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    for length in LENGTHS:
        if len(points) < length:
            continue
        inside = rows[: len(points) - length + 1] == rows[length - 1 :]
        key = np.full(len(inside), length, np.uint64)
        for step in range(length):
            key = key * np.uint64(0x9E3779B97F4A7C15) + points[step : step + len(inside)]
        yield rows[: len(inside)][inside], ((key * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - HASH_BITS))[inside]


def present(texts: Texts, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text: text and hash, sorted; only those marked in ``chosen``."""
    found = []
    for rows, keys in ngrams(texts):
        if chosen is not None:
            kept = chosen[keys]
            rows, keys = rows[kept], keys[kept]
        found.append((rows.astype(np.uint64) << np.uint64(HASH_BITS)) | keys)
    pairs = np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)
    return (pairs >> np.uint64(HASH_BITS)).astype(np.int64), (pairs & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)


class Model:
    """Weight of each n-gram, already scaled by its ratio, and a constant."""

    def __init__(self, weights: np.ndarray, constant: float) -> None:
        self.weights, self.chosen, self.constant = weights, weights != 0, constant

    def score(self, texts: Texts) -> np.ndarray:
        rows, keys = present(texts, self.chosen)
        odds = np.bincount(rows, self.weights[keys], minlength=len(texts)) + self.constant
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(rows: np.ndarray, features: np.ndarray, ratios: np.ndarray, labels: np.ndarray, rounds: int = 300,
        decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on ratio-scaled presence, both classes weighing the same at first.

    ``rows`` and ``features`` list the n-grams of each text. Returns a weight per n-gram and the constant.
    """
    weights, constant, values = np.zeros(len(ratios)), 0.0, ratios[features]
    moments = np.zeros((2, len(ratios) + 1))
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    for step in range(1, rounds + 1):
        odds = np.bincount(rows, values * weights[features], minlength=len(labels)) + constant
        slope = share * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels)
        change = np.append(np.bincount(features, values * slope[rows], minlength=len(ratios)) + decay * weights, slope.sum())
        moments[0] += 0.1 * (change - moments[0])
        moments[1] += 0.01 * (change**2 - moments[1])
        move = 0.02 * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, constant = weights - move[:-1], constant - move[-1]
    return weights * ratios, constant


def _within(examples: DataFrame, most: int) -> DataFrame:
    """As many of the examples of each label as have at most ``most`` bytes of features in all.

    They are taken in an order that has nothing to do with their texts; the first of each label always is.
    """
    before = Window.partitionBy("label").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    sizes = examples.select("label", "place", F.octet_length("features").alias("size")).withColumn("before", F.sum("size").over(before))
    last = sizes.where(F.coalesce(F.col("before") + F.col("size"), F.lit(0)) <= most).groupBy("label").agg(F.max("place").alias("last"))
    return examples.join(F.broadcast(last), "label").where("place <= last").select("label", "features")


def train(docs: DataFrame, labelled: DataFrame, most_bytes: int = MAX_BYTES, most_ngrams: int = MAX_NGRAMS,
          least_texts: int = MIN_TEXTS) -> Model | None:
    """Fit the model to the labelled documents named; ``labelled`` has a fixed bound.

    The ``most_ngrams`` n-grams with the largest ratios count, of those in ``least_texts`` or more of the
    texts. At most ``most_bytes`` of features of each label come to the driver, however long the texts are:
    where they have more, fewer of the labelled documents are fitted to.
    """
    texts = docs.join(F.broadcast(labelled), "doc_id").select("label", "text", F.xxhash64("doc_id", F.lit("place")).alias("place"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in batches:
            labels = np.asarray(batch["label"])
            for part in slices(batch["text"]):
                rows, keys = present(part)
                toxic = labels[part.first + rows] == 1
                totals[1] += np.bincount(keys[toxic], minlength=1 << HASH_BITS).astype(np.int32)
                totals[0] += np.bincount(keys[~toxic], minlength=1 << HASH_BITS).astype(np.int32)
        keys = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_pydict({"ngram": keys, "toxic": totals[1][keys], "other": totals[0][keys]})

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    ratio = F.log((F.col("toxic") + 1) / (sizes[1] + 2)) - F.log((F.col("other") + 1) / (sizes[0] + 2))
    counted = texts.mapInArrow(count, "ngram long, toxic int, other int").groupBy("ngram").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    table = (counted.where(F.col("toxic") + F.col("other") >= least_texts).select("ngram", ratio.alias("ratio"))
             .orderBy(F.abs("ratio").desc(), "ngram").limit(most_ngrams).toArrow())
    ngram, ratios = np.asarray(table["ngram"], np.int64), np.asarray(table["ratio"], float)
    chosen, place = np.zeros(1 << HASH_BITS, bool), np.zeros(1 << HASH_BITS, np.int32)
    chosen[ngram], place[ngram] = True, np.arange(len(ngram))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                rows, keys = present(part, chosen)
                places = np.split(place[keys], np.searchsorted(rows, np.arange(1, len(part))))
                yield pa.RecordBatch.from_pydict({"label": batch["label"].slice(part.first, len(part)),
                                                  "place": batch["place"].slice(part.first, len(part)),
                                                  "features": [p.tobytes() for p in places]})

    examples = stored(texts.mapInArrow(gather, "label int, place long, features binary"), "toxicity-examples")
    examples = _within(examples, most_bytes).toArrow()
    found = [np.frombuffer(f, np.int32) for f in examples["features"].to_pylist()]
    if not len(ngram) or not found:
        return None
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    weights, constant = fit(rows, np.concatenate(found), ratios, np.asarray(examples["label"], float))
    table = np.zeros(1 << HASH_BITS, np.float32)
    table[ngram] = weights
    return Model(table, constant)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``.

    The model learns from documents labelled ``toxic`` 0 or 1 outside the held-out fold and sees
    nothing but texts. Null texts count as empty and other columns are ignored. Unless both labels
    occur, every score is 0.
    """
    docs = docs.select("doc_id", "text")
    known = labels_of(labels, "toxic").where(fold("doc_id", FOLDS) != HELD_OUT)
    labelled = spread_sample(known.where("label = 1"), MAX_TOXIC).union(spread_sample(known.where("label = 0"), MAX_OTHER))
    model = train(docs, labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                score = model.score(texts) if model else np.zeros(len(texts))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(texts.first, len(texts)), "score": score})

    return docs.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity scores of the ``documents`` table, learnt from ``labels``."""
    return score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
