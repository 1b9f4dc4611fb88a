"""Score texts for quality, learning from good examples and unlabelled text.

Bad web text has too many forms to label, so only documents marked good count as examples; the
rest of the training set is unlabelled text in which an unknown share is good. A small network
minimises the non-negative unbiased risk (Kiryo et al., 2017) for the share estimated first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.sampling import fold, labels_of, spread_sample
from ledgerflow.llm.texts import Texts, byte_set, mixed, repeats, run_sums, slices
from ledgerflow.sources.tables import read_table

FOLDS, HELD_OUT = 3, 1
#: Largest numbers of good examples and of unlabelled texts that the network is fitted to; the share of
#: good text comes from all documents.
MAX_POSITIVES = 20_000
MAX_UNLABELLED = 20_000

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_CLASSES = [byte_set(c) for c in PUNCTUATION] + [
    byte_set("abcdefghijklmnopqrstuvwxyz"), byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), byte_set("0123456789"),
    byte_set("\n"), byte_set(" \t\r"), np.arange(256) >= 0xC0]
N_FEATURES = len(_CLASSES) + 6


def text_features(texts: Texts) -> np.ndarray:
    """Shares of character classes, word shape and repetition: a row of numbers per text."""
    counts = np.bincount(np.repeat(np.arange(len(texts)), np.diff(texts.offsets)) * 256 + texts.data,
                         minlength=len(texts) * 256).reshape(-1, 256)
    size = np.maximum(np.diff(texts.offsets), 1)
    columns = list(np.sqrt(counts @ np.stack(_CLASSES, axis=1).astype(float) / size[:, None]).T)
    words = np.diff(texts.bounds)
    least = np.maximum(words, 1)
    own = mixed(texts.rows.astype(np.uint64) + np.uint64(1))
    hashes = texts.word_hashes
    _, seen = repeats(hashes ^ own)
    at = texts.windows(2)
    _, pair_seen = repeats(mixed(hashes[at] * np.uint64(3) + hashes[at + 1]) ^ own[at])
    pairs = np.bincount(texts.rows[at], pair_seen, minlength=len(texts))
    same_next = np.bincount(texts.rows[at], hashes[at] == hashes[at + 1], minlength=len(texts))
    lengths = run_sums((texts.ends - texts.starts).astype(np.int64), texts.bounds)
    columns += [run_sums(seen, texts.bounds) / least, pairs / least, same_next / least,
                np.minimum(lengths / least, 40) / 10, np.log1p(words) / 5, words == 0]
    return np.stack(columns, axis=1).astype(np.float32)


class Network:
    """One hidden layer; its output is the log-odds of good quality."""

    def __init__(self, inputs: np.ndarray, hidden: int, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        self.weights = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], hidden)), np.zeros(hidden),
                        random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = np.clip((inputs - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(scaled @ self.weights[0] + self.weights[1])
        return hidden @ self.weights[2] + self.weights[3][0], hidden, scaled

    def gradient(self, inputs: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradient of a loss whose derivative by each output is ``slope``."""
        _, hidden, scaled = self.forward(inputs)
        inner = slope[:, None] * self.weights[2] * (1 - hidden**2)
        return [scaled.T @ inner, inner.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 60, batch: int = 1024,
        seed: int = 7) -> Network:
    """Minimise the non-negative unbiased risk with logistic loss.

    The risk of calling text bad is measured on unlabelled text, less the part due to its good
    share. Where that difference turns negative, the step goes the other way, which keeps the
    network from learning the unlabelled examples by heart.
    """
    network = Network(np.concatenate([positive, unlabelled]), 24, seed)
    random = np.random.default_rng(seed)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights]
    step = 0
    for _ in range(rounds):
        for rows in np.array_split(random.permutation(len(unlabelled)), max(1, len(unlabelled) // batch)):
            good, mixed_in = positive[random.integers(0, len(positive), len(rows))], unlabelled[rows]
            out_good, out_mixed = network.forward(good)[0], network.forward(mixed_in)[0]
            bad_risk = np.logaddexp(0, out_mixed).mean() - prior * np.logaddexp(0, out_good).mean()
            slope_good = -prior * _sigmoid(out_good) / len(rows)
            slope_mixed = _sigmoid(out_mixed) / len(rows)
            if bad_risk < 0:
                slope_good, slope_mixed = -slope_good, -slope_mixed
            else:
                slope_good = slope_good + prior * (_sigmoid(out_good) - 1) / len(rows)
            slopes = zip(network.gradient(good, slope_good), network.gradient(mixed_in, slope_mixed), strict=True)
            step += 1
            for weight, (first, second), (a, b) in zip(network.weights, moments, slopes, strict=True):
                change = a + b + 1e-4 * weight
                first += 0.1 * (change - first)
                second += 0.001 * (change**2 - second)
                weight -= 0.003 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return network


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray, docs: DataFrame) -> float:
    """Share of good text among ``docs``.

    A first model tells good examples from unlabelled text. Where it is surest of "good", unlabelled
    text is nearly all good, so the ratio of the two score distributions there is the share. The scores
    of all of ``docs`` are counted, whatever their number.
    """
    network = fit(positive[::2], unlabelled[::2], prior=0.5, rounds=15)
    good = network.forward(positive[1::2])[0]
    cuts = np.quantile(good, [0.1, 0.2, 0.3, 0.4, 0.5])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above, size = np.zeros(len(cuts), np.int64), 0
        for batch in batches:
            for texts in slices(batch["text"]):
                above += (network.forward(text_features(texts))[0][:, None] > cuts).sum(axis=0)
                size += len(texts)
        yield pa.RecordBatch.from_pydict({"cut": np.arange(len(cuts)), "above": above, "size": np.full(len(cuts), size)})

    counted = docs.select("text").mapInArrow(count, "cut long, above long, size long").groupBy("cut").agg(
        (F.sum("above") / F.sum("size")).alias("share")).orderBy("cut").collect()
    ratios = [row["share"] / max((good > cut).mean(), 1 / len(good)) for row, cut in zip(counted, cuts, strict=True)]
    return float(np.clip(np.median(ratios), 0.05, 0.98))


def _features_of(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the named documents; ``ids`` has a fixed bound."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                yield pa.RecordBatch.from_pydict({"features": [row.tobytes() for row in text_features(texts)]})

    rows = docs.join(F.broadcast(ids), "doc_id").select("text").mapInArrow(run, "features binary").toArrow()
    return np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, N_FEATURES)


def score_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_POSITIVES, most_unlabelled: int = MAX_UNLABELLED) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``.

    Examples are documents labelled ``quality`` 1 outside the held-out fold; unlabelled text comes
    from documents outside it too. Nothing but the text enters a score. Null texts count as empty;
    other columns are ignored. Without two examples of each kind every score is 0.5. The network is
    fitted to at most ``most`` examples and ``most_unlabelled`` texts.
    """
    docs = docs.select("doc_id", "text")
    open_docs = docs.where(fold("doc_id", FOLDS) != HELD_OUT)
    good = labels_of(labels, "quality").where(fold("doc_id", FOLDS) != HELD_OUT).where("label = 1").select("doc_id")
    positive = _features_of(docs, spread_sample(good, most))
    unlabelled = _features_of(docs, spread_sample(open_docs.select("doc_id").distinct(), most_unlabelled))
    network = None
    if min(len(positive), len(unlabelled)) >= 2:
        network = fit(positive, unlabelled, estimate_prior(positive, unlabelled, open_docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                score = _sigmoid(network.forward(text_features(texts))[0]) if network else np.full(len(texts), 0.5)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(texts.first, len(texts)), "score": score.astype(float)})

    scored = docs.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learnt from ``labels``."""
    return score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
