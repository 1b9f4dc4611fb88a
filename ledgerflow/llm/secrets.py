"""Find passwords, keys and other secrets in texts.

Patterns find values behind names such as ``password``, access keys and long hexadecimal numbers.
Secrets without such marks are told by how they read: one Markov model of characters learns random
strings, another ordinary identifiers and words, and a token is taken for a secret where the first
explains it far better than the second.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.texts import Texts, byte_set, slices
from ledgerflow.sources.tables import read_table

# Kinds of secrets, with the least length of the value (assign) or of the whole match.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Shortest token that the models judge.
MIN_TOKEN = 16
#: Log-likelihood ratio, in nats, from which a token counts as random: 1 to about 160,000.
MIN_RATIO = 12.0
#: Weight of a character's overall frequency, in steps seen, against what followed the one before.
PRIOR = 20.0

_IN_TOKEN = byte_set(ALPHABET)
_CODES = np.zeros(256, np.int64)
_CODES[list(ALPHABET.encode())] = np.arange(1, len(ALPHABET) + 1)
_STATES = len(ALPHABET) + 1  # 0 stands before the first character

SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of what the patterns find, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    found += [(m.start(), kind, m.end()) for kind, rule in ((1, ACCESS), (2, HEX)) for m in rule.finditer(text)]
    return sorted(found)


def _tokens(data: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of token characters within one text."""
    inside = np.append(_IN_TOKEN[data], False)
    first = inside & ~np.append(False, inside[:-1])
    cuts = offsets[1:-1]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1][offsets[1:-1] > 0] - 1
    last[cuts] = inside[cuts]
    ends = np.flatnonzero(last) + 1
    long = ends - starts >= shortest
    return starts[long], ends[long]


def _steps(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each character step within the tokens, and the offsets of the tokens among them."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    codes = _CODES[data[at]]
    before = np.concatenate([[0], codes[:-1]])[: len(codes)]
    before[offsets[:-1]] = 0
    return before * _STATES + codes, offsets


def fit(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios of the character steps of random against ordinary strings.

    ``samples`` needs ``text`` and the boolean ``random``; rows with a null in either don't count.
    Only characters of ``ALPHABET`` are learnt; others end a token. All samples count: each task
    sends two tables of counts. A character that rarely follows another is judged by how frequent it
    is at all. Without samples nothing is told apart.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _STATES * _STATES), np.int64)
        for batch in batches:
            flags = np.asarray(batch["random"]).astype(bool)
            for texts in slices(batch["text"]):
                starts, ends = _tokens(texts.data, texts.offsets, 1)
                steps, offsets = _steps(texts.data, starts, ends)
                rows = np.searchsorted(texts.offsets, starts, "right") - 1
                random = np.repeat(flags[texts.first + rows], np.diff(offsets))
                for label in (0, 1):
                    counts[label] += np.bincount(steps[random == label], minlength=counts.shape[1])
        labels, steps = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"random": labels.astype(np.int32), "step": steps, "seen": counts[labels, steps]})

    known = samples.select("text", "random").where("text is not null and random is not null")
    seen = known.mapInArrow(count, "random int, step long, seen long").groupBy("random", "step").agg(F.sum("seen").alias("seen"))
    counts = np.zeros((2, _STATES, _STATES))
    for row in seen.collect():  # one row for each pair of characters at most
        counts[row["random"]].flat[row["step"]] += row["seen"]
    counts = counts[:, :, 1:]
    single = counts.sum(axis=1, keepdims=True) + 0.5
    counts += PRIOR * single / single.sum(axis=2, keepdims=True)
    rates = np.log(counts / counts.sum(axis=2, keepdims=True))
    ratios = np.zeros((_STATES, _STATES))
    ratios[:, 1:] = rates[1] - rates[0]
    return ratios.ravel()


def token_ratios(texts: Texts, ratios: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and log-likelihood ratio of each token of at least ``shortest`` characters."""
    starts, ends = _tokens(texts.data, texts.offsets, shortest)
    steps, offsets = _steps(texts.data, starts, ends)
    total = np.concatenate([[0.0], np.cumsum(ratios[steps])])
    return starts, ends, total[offsets[1:]] - total[offsets[:-1]]


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """Samples for :func:`fit` from the corpus itself: ``text`` and ``random``.

    Values that the patterns find are random strings; a Base64 digest of each stands for random
    strings in mixed case. All other tokens are ordinary ones.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                random, rest = [], []
                for text in batch["text"].slice(texts.first, len(texts)).to_pylist():
                    at = 0
                    for start, _, end in pattern_spans(text or ""):
                        if end > at:
                            rest.append(text[at:max(start, at)])
                            random.append(re.split(r"[\x20:=\"']+", text[max(start, at) : end])[-1])
                            at = end
                    rest.append((text or "")[at:])
                yield pa.RecordBatch.from_pydict({"text": pa.array(random + rest, pa.string()),
                                                  "random": [True] * len(random) + [False] * len(rest)})

    tokens = docs.select("text").mapInArrow(label, "text string, random boolean")
    mixed = F.base64(F.unhex(F.sha2("text", 256)))
    return tokens.select("random", F.explode(F.when(F.col("random"), F.array("text", mixed)).otherwise(F.array("text"))).alias("text"))


def find_secrets(docs: DataFrame, ratios: np.ndarray, shortest: int = MIN_TOKEN, least: float = MIN_RATIO) -> DataFrame:
    """One row per document with the ``spans`` of its secrets, by start and then kind.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows give repeated
    results. Starts and ends count code points, ends exclusive. A span of kind ``random`` is a token
    that no pattern touches. A null or empty text has an empty list.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                starts, ends, ratio = token_ratios(texts, ratios, shortest)
                chosen = ratio >= least
                starts, ends = starts[chosen], ends[chosen]
                rows = np.searchsorted(texts.offsets, starts, "right") - 1
                letters = np.concatenate([[0], np.cumsum(texts.letters)])
                own = letters[texts.offsets[rows]]
                told: dict[int, list] = {}
                for row, start, end in zip(rows.tolist(), (letters[starts] - own).tolist(), (letters[ends] - own).tolist(), strict=True):
                    told.setdefault(row, []).append((start, 3, end))
                spans = []
                for row, text in enumerate(batch["text"].slice(texts.first, len(texts)).to_pylist()):
                    found = pattern_spans(text or "")
                    if row in told:
                        found = sorted(found + _untouched(told[row], found))
                    spans.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in found])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _untouched(tokens: list[tuple], found: list[tuple]) -> list[tuple]:
    """The tokens that overlap none of the spans found; both are sorted by start."""
    free, at, reach = [], 0, 0
    for token in tokens:
        while at < len(found) and found[at][0] < token[2]:
            reach = max(reach, found[at][2])
            at += 1
        if reach <= token[0]:
            free.append(token)
    return free


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in the ``documents`` table: their number by pattern, a digest of these spans, and all spans."""
    docs = read_table(spark, tables, "documents")
    found = find_secrets(docs, fit(labelled_tokens(docs)))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
