"""Identify the language of texts and web pages from all evidence at hand.

Three sources are fused by Bayes' rule: how likely each language makes the text, how often pages in a
language declare the language that this one declares, and which languages its host usually holds.
Hosts with few pages lean on their address suffix, and rare suffixes on the whole corpus. These
counts come from the corpus itself, by grouped sums of what the texts alone say.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.sampling import spread_sample
from ledgerflow.llm.storage import stored
from ledgerflow.llm.texts import Texts, slices
from ledgerflow.sources.tables import read_table

#: Texts per language that the letter model is fitted to.
MAX_EXAMPLES = 1500
HASH_BITS = 17
#: Neighbouring trigrams tell much the same, so a text counts as at most so many independent ones.
MAX_EVIDENCE = 60
#: Pages whose weight a host's or suffix's general distribution has against its own pages.
SMOOTHING = 5.0
MIN_PROBABILITY = 0.5
#: Texts less likely than this per trigram, in nats, are in no known language.
MIN_LIKELIHOOD = -10.5


def _trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each run of three characters that has a letter; digits and ASCII marks count as blanks."""
    points, offsets = texts.characters()
    points = np.where((points < 0x80) & ((points < 97) | (points > 122)), 32, points)
    if len(points) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    a, b, c = points[:-2], points[1:-1], points[2:]
    inside = (rows[:-2] == rows[2:]) & (b != 32)
    mix = (a * np.uint32(0x9E3779B1) + b) * np.uint32(0x85EBCA77) + c
    return rows[:-2][inside], ((mix * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - HASH_BITS))[inside].astype(np.int64)


class LetterModel:
    """Log-probabilities of trigrams in each language."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        self.table = np.log(0.98 * share + 0.02 / (1 << HASH_BITS)).astype(np.float32)

    def likelihoods(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Number of trigrams of each text, and their mean log-probability in each language."""
        rows, keys = _trigrams(texts)
        counts = np.bincount(rows, minlength=len(texts))
        return counts, np.stack([np.bincount(rows, log[keys], minlength=len(texts)) for log in self.table],
                                axis=1) / np.maximum(counts, 1)[:, None]


def fit(examples: DataFrame) -> LetterModel:
    """Learn from ``doc_id, text, lang``, taking at most ``MAX_EXAMPLES`` texts of each language."""
    known = examples.where("lang is not null and doc_id is not null")
    languages = sorted(row[0] for row in known.select("lang").distinct().collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                rows, keys = _trigrams(texts)
                named = np.asarray(batch["lang"].slice(texts.first, len(texts)).to_pylist(), object)
                for language in set(named):
                    found, times = np.unique(keys[(named == language)[rows]], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [language] * len(found), "trigram": found, "times": times})

    counts = np.zeros((len(languages), 1 << HASH_BITS))
    for i, language in enumerate(languages):
        ids = spread_sample(known.where(F.col("lang") == language).select("doc_id"), MAX_EXAMPLES)
        some = known.where(F.col("lang") == language).join(F.broadcast(ids), "doc_id", "left_semi").select("lang", "text")
        table = (some.mapInArrow(count, "lang string, trigram long, times long").groupBy("trigram")
                 .agg(F.sum("times").alias("times")).toArrow())
        counts[i, np.asarray(table["trigram"], np.int64)] = np.asarray(table["times"])
    return LetterModel(languages, counts)


def _sums(rows: DataFrame, languages: int, *keys: str) -> DataFrame:
    """Expected number of texts in each language, by key."""
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("alone")[i]) for i in range(languages)]).alias("held"))


def _smoothed(held: Column, general: Column) -> Column:
    """A distribution over languages: the counts ``held`` with ``SMOOTHING`` texts spread as in ``general``."""
    total = F.aggregate(held, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(held, general, lambda own, all_: (own + SMOOTHING * all_) / (total + SMOOTHING))


def identify(pages: DataFrame, model: LetterModel) -> DataFrame:
    """The language of each row of ``pages`` as ``language, probability, kept`` next to its other columns.

    ``pages`` has ``text`` and, where known, ``declared`` (language), ``suffix`` and ``host``; each may be
    null. ``kept`` is false, and ``language`` null, for texts without letters, in no known language or
    without a likely one. The four columns named are dropped; all others pass through.
    """
    size = len(model.languages)
    others = [c for c in pages.columns if c not in ("text", "language", "probability", "kept", "declared", "suffix", "host")]
    kept = ["declared", "suffix", "host", *others]
    schema = pages.select(*kept).withColumns({"evidence": F.array(F.lit(0.0)), "alone": F.array(F.lit(0.0)),
                                              "known": F.lit(True)}).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                counts, means = model.likelihoods(texts)
                evidence = means * np.minimum(counts, MAX_EVIDENCE)[:, None]
                odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
                known = (counts > 0) & (means.max(axis=1) >= MIN_LIKELIHOOD)
                alone = odds / odds.sum(axis=1, keepdims=True) * known[:, None]
                part = batch.slice(texts.first, len(texts))
                lists = [pa.array(list(x), pa.list_(pa.float64())) for x in (evidence, alone)]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *lists, pa.array(known)],
                                                 names=[*kept, "evidence", "alone", "known"])

    if not size:
        return pages.select(*others, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"),
                            F.lit(False).alias("kept"))
    rows = stored(pages.select("text", *kept).mapInArrow(read, schema), "language-evidence")
    even = F.array(*[F.lit(1.0 / size)] * size)
    overall = _sums(rows, size).select(_smoothed(F.coalesce("held", F.transform(even, lambda x: x * 0)), even).alias("overall"))
    # the tables by suffix and host are joined, not broadcast by hand: hosts grow with the corpus
    suffixes = _sums(rows.where("suffix is not null"), size, "suffix").crossJoin(F.broadcast(overall)).select(
        "suffix", _smoothed(F.col("held"), F.col("overall")).alias("by_suffix"))
    hosts = _sums(rows.where("host is not null"), size, "host").withColumnRenamed("held", "on_host")
    declared = _sums(rows.where("declared is not null"), size, "declared").crossJoin(F.broadcast(
        _sums(rows.where("declared is not null"), size).withColumnRenamed("held", "all_held"))).select(
        "declared", F.zip_with("held", "all_held", lambda own, all_: F.log((own + 0.5) / (all_ + 5.0))).alias("by_declared"))
    # rows without a key get one of their own: as nulls they would all meet in one task
    alone = F.concat(F.lit("\0"), F.xxhash64("evidence").cast("string"))
    rows = rows.withColumns({c: F.coalesce(c, alone) for c in ("declared", "suffix", "host")})
    joined = (rows.join(declared, "declared", "left").join(suffixes, "suffix", "left").join(hosts, "host", "left")
              .crossJoin(F.broadcast(overall)))
    general = F.coalesce("by_suffix", "overall")
    # a text must not speak for itself through its host
    rest = F.zip_with("on_host", "alone", lambda all_, own: F.greatest(all_ - own, F.lit(0.0)))
    prior = F.coalesce(_smoothed(rest, general), general)
    odds = F.zip_with("evidence", prior, lambda text, before: text + F.log(before))
    odds = F.zip_with(odds, F.coalesce("by_declared", F.transform(even, lambda x: x * 0)), lambda a, b: a + b)
    fused = joined.select(*others, "known", odds.alias("odds")).withColumn("best", F.array_max("odds"))
    total = F.aggregate("odds", F.lit(0.0), lambda sum_, x: sum_ + F.exp(x - F.col("best")))
    sure = F.col("known") & (F.col("probability") >= MIN_PROBABILITY)
    names = F.array(*map(F.lit, model.languages))
    return fused.withColumn("probability", F.when(F.col("known"), 1 / total).otherwise(0.0)).select(
        *others, F.when(sure, F.get(names, (F.array_position("odds", F.col("best")) - 1).cast("int"))).alias("language"),
        "probability", sure.alias("kept"))


def from_web(pages: DataFrame) -> DataFrame:
    """``page_id, text, declared, suffix, host`` from ``page_id, url, html``."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    markup = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"
    return pages.select("page_id", F.regexp_replace("html", markup, " ").alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
                        F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"), F.nullif(host, F.lit("")).alias("host"))


def from_documents(docs: DataFrame) -> DataFrame:
    """Documents with their ``source`` in the place of a host; nothing is declared about them but that."""
    return docs.withColumns({"declared": F.lit(None).cast("string"), "suffix": F.lit(None).cast("string"), "host": F.col("source")})


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of the ``documents`` and ``pages`` tables; each row has a ``doc_id`` or a ``page_id``."""
    docs, pages = read_table(spark, tables, "documents"), read_table(spark, tables, "pages")
    texts = from_documents(docs.select("doc_id", "text", "source")).drop("source")
    both = texts.unionByName(from_web(pages), allowMissingColumns=True)
    return identify(both, fit(docs.select("doc_id", "text", "lang")))
