"""Encode texts with a byte-pair vocabulary that marks word ends, and decode the ids again.

A word's symbols form a doubly linked list. A priority queue holds the rank of every neighbouring
pair that the vocabulary merges; the best rank is merged first and entries whose symbols have
changed meanwhile are skipped. Words repeat a lot, so each worker remembers those it has seen.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Entries of a worker's memory before its older half is dropped.
REMEMBERED = 300_000

SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Memory(dict):
    """Results of a function by argument; of a long stream, the last ones used."""

    def __init__(self, compute: Callable[[str], str]) -> None:
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key: str) -> str:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) < 100:
            self[key] = value
        return value


class WordEncoder:
    """Encoder and decoder for one vocabulary file in the JSON format of the tokenizers library.

    It covers files whose normalisers are NFC, replacement of blanks and lower case, whose words
    are the matches of one pattern without blanks, and whose pieces are byte-level with a suffix at
    the word's end. So what stands between two blanks always has the same ids.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {str(i): piece for piece, i in [*self.ids.items(), *self.special.items()]}
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_at = regex.compile(split["pattern"]["Regex"])
        self.words = Memory(self._encode_word)
        self.chunks = Memory(self._encode_chunk)

    def merge(self, word: str) -> list[str]:
        """The vocabulary's pieces of one word."""
        symbols: list[str | None] = list(word.encode("utf-8").decode("latin-1").translate(self.letters))
        symbols[-1] += self.suffix
        size, rank_of = len(symbols), self.ranks.get
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
                 if (rank := rank_of(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, left = heapq.heappop(queue)
            right = after[left]
            if right >= size or symbols[left] is None or rank_of((symbols[left], symbols[right])) != rank:
                continue  # stale: one of the two symbols has changed since
            symbols[left] += symbols[right]
            symbols[right] = None
            after[left] = right = after[right]
            if right < size:
                before[right] = left
                if (rank := rank_of((symbols[left], symbols[right]))) is not None:
                    heapq.heappush(queue, (rank, left))
            if (left := before[left]) >= 0 and (rank := rank_of((symbols[left], symbols[after[left]]))) is not None:
                heapq.heappush(queue, (rank, left))
        return [s for s in symbols if s is not None]

    def _encode_word(self, word: str) -> str:
        return " ".join([str(self.ids[piece]) for piece in self.merge(word) if piece in self.ids])

    def _encode_chunk(self, chunk: str) -> str:
        chunk = unicodedata.normalize("NFC", chunk)
        # letter by letter, so a final sigma is lowered like any other
        chunk = "σ".join(map(str.lower, chunk.split("Σ")))
        return " ".join(filter(None, map(self.words.__getitem__, self.word_at.findall(chunk))))

    def encode(self, text: str) -> list[str]:
        """The ids of a text in decimal, as one string for each stretch without blanks."""
        if "<|" in text and len(parts := self.special_at.split(text)) > 1:
            return [ids for part in parts
                    for ids in ([str(self.special[part])] if part in self.special else self.encode(part))]
        # split() also parts words at four control characters that aren't blanks to the pattern
        chunks = regex.split(r"\s+", text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return list(filter(None, map(self.chunks.__getitem__, chunks)))

    def decode(self, ids: str) -> str:
        """The vocabulary strings of blank-separated ids; without a decoder in the file a blank parts them."""
        return " ".join(map(self.pieces.__getitem__, ids.split()))

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, and SHA-256 of the ids and of the decoded text."""
        ids = " ".join(self.encode(text))
        return (ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(self.decode(ids).encode("utf-8")).hexdigest())


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text; one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty:
    no tokens, and the hashes of the empty string. ``vocabulary`` is the path of the vocabulary
    file on the machine that builds the plan; its content travels with the job.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            digests = [encoder.digest(text.as_py() or "") for text in batch["text"]]
            counts, ids, decoded = zip(*digests, strict=True) if digests else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(decoded, pa.string())})

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of the ``documents`` table, with the vocabulary in ``TOKENIZER_DIR``."""
    return tokenize(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
