"""Language of web pages from several kinds of evidence, joined by Bayes' rule.

* The text: how likely its letter sequences are in each language.
* The language that the page's markup declares, and the last part of its host
  name.  How far either can be trusted is measured on the pages themselves.
* The host: most sites keep to few languages.  A host's shares are smoothed
  towards those of its domain, and these towards all pages, so a host with few
  pages says little on its own.

All shares are grouped sums of the probabilities that the text alone gives.  A
page's own part is taken out of them, so it never confirms itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from devicecensus.llm.arrow import map_batches, utf8
from devicecensus.llm.url_filters import split_url
from devicecensus.session import written

# Labelled texts used for fitting, at most.
MAX_LABELLED = 4_000
SEQUENCE_BYTES = 4
_BINS = 1 << 15
# Neighbouring sequences overlap, so each counts as a part of an observation.
TEXT_WEIGHT = 0.1
# Pages' worth of trust in the domain when looking at a host, and in all pages for a domain.
HOST_SMOOTHING = 5.0

# What is not closed runs to the end of the page, so no part of a page is searched twice.
_HIDDEN = re.compile(rb"(?is)<!--.*?(?:-->|\Z)|<(script|style|template)\b.*?(?:</\1\s*>|\Z)|<[a-z/!?][^>]*(?:>|\Z)")
_ROOT = re.compile(rb"(?i)<html\b[^>]*")
_DECLARED = re.compile(rb"""(?i)\slang\s*=\s*["']?\s*([a-z]{2,3})\b""")


def visible_text(html: bytes) -> bytes:
    """A page without its tags, comments, scripts and styles."""
    return _HIDDEN.sub(b" ", html)


def declared_language(html: bytes) -> str | None:
    """The language code in the page's first ``html`` tag."""
    root = _ROOT.search(html)
    found = _DECLARED.search(root[0]) if root else None
    return found[1].decode().lower() if found else None


def _bins(text: bytes) -> np.ndarray:
    """Numbers of all sequences of bytes in a text."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    n = len(data) - SEQUENCE_BYTES + 1
    if n <= 0:
        return np.empty(0, np.uint32)
    value = reduce(lambda v, i: v * np.uint32(0x01000193) ^ data[i:i + n], range(SEQUENCE_BYTES), np.uint32(1))
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(17)


@dataclass(frozen=True)
class TextModel:
    """Log probability of every byte sequence in each language."""

    languages: list[str]
    table: np.ndarray

    def log_likelihoods(self, text: bytes) -> np.ndarray:
        """One value per language, relative to the best."""
        total = self.table[_bins(text)].sum(axis=0, dtype=np.float64) * TEXT_WEIGHT
        return total - total.max()


def train_text_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     language_column: str = "lang", max_labelled: int = MAX_LABELLED) -> TextModel:
    """Count byte sequences per language in at most ``max_labelled`` texts (a fixed pseudo-random choice)."""
    chosen = docs.select(F.col(id_column).alias("_id"), F.lower(language_column).alias("_lang")).dropna().orderBy(
        F.xxhash64("_id"), "_lang").limit(max_labelled)
    texts = docs.select(F.col(id_column).alias("_doc"), F.col(text_column).alias("_text"))
    sample = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_text", "_lang")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                counts[language] = counts.get(language, 0) + np.bincount(_bins(text), minlength=_BINS)
        for language, count in counts.items():
            seen = np.flatnonzero(count)
            yield {"lang": [language] * len(seen), "bin": seen, "n": count[seen]}

    rows = map_batches(sample, "lang string, bin int, n long", task).groupBy("lang", "bin").agg(F.sum("n")).collect()
    languages = sorted({row[0] for row in rows}) or ["und"]
    counts = np.full((_BINS, len(languages)), 0.5)
    for language, number, n in rows:
        counts[number, languages.index(language)] += n
    return TextModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _log_share(counts: Sequence[Column], i: int, among: Sequence[Column]) -> Column:
    return F.log((counts[i] + 0.5) / (among[i] + 1))


def identify_languages(pages: DataFrame, model: TextModel, id_column: str = "page_id", url_column: str = "url",
                       html_column: str = "html") -> DataFrame:
    """(id, host, declared, text_lang, lang, probability) for every row of ``pages``.

    ``text_lang`` is what the text alone suggests and ``lang`` the most probable
    language by all evidence, the first by name among equals.  A page without
    text gets its language from the rest.  A NULL or unusable address belongs to
    the empty host, and ``declared`` is NULL if the markup names no known language.
    """
    languages = model.languages
    columns = [f"p{i}" for i in range(len(languages))]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for batch in batches:
            scores, declared = [], []
            for html in utf8(batch.column(2)):
                scores.append(model.log_likelihoods(visible_text(html)))
                name = declared_language(html)
                declared.append(name if name in languages else None)
            scores = np.array(scores).reshape(-1, len(languages))
            hosts = [split_url(url)[0].decode(errors="replace") for url in utf8(batch.column(1))]
            yield {"id": batch.column(0), "host": hosts, "declared": declared,
                   "domain": [".".join(host.split(".")[-2:]) for host in hosts],
                   "suffix": [host.rpartition(".")[2] for host in hosts]} | dict(zip(columns, scores.T))

    kind = pages.schema[id_column].dataType.simpleString()
    scored = map_batches(pages.select(id_column, url_column, html_column), f"id {kind}, host string, declared string, "
                         "domain string, suffix string, " + ", ".join(f"{c} double" for c in columns), task)
    scored = written(scored, "page-languages")

    total = reduce(lambda a, b: a + b, [F.exp(c) for c in columns])
    alone = scored.select("*", *[(F.exp(c) / total).alias(f"q{c}") for c in columns])

    def sums(name: str, *keys: str) -> DataFrame:
        return alone.groupBy(*keys).agg(*[F.sum(f"q{c}").alias(f"{name}{c}") for c in columns])

    everything = sums("all_").first()  # one row of totals
    joined = alone
    for name, key in (("host_", "host"), ("domain_", "domain"), ("suffix_", "suffix"), ("declared_", "declared")):
        counts = sums(name, key).withColumnRenamed(key, f"_{key}")
        joined = joined.join(counts, F.col(key) == F.col(f"_{key}"), "left").drop(f"_{key}")

    def others(name: str) -> list[Column]:
        """Sums of all other pages with the same value."""
        return [F.greatest(F.col(f"{name}{c}") - F.col(f"q{c}"), F.lit(0.0)) for c in columns]

    def size(counts: list[Column]) -> Column:
        return reduce(lambda a, b: a + b, counts)

    totals = [F.greatest(F.lit((everything[f"all_{c}"] if everything else None) or 0.0) - F.col(f"q{c}"), F.lit(0.0))
              for c in columns]
    hosts, domains, suffixes, declared = map(others, ("host_", "domain_", "suffix_", "declared_"))
    posterior = []
    for i, c in enumerate(columns):
        general = (totals[i] + 1) / (size(totals) + len(languages))
        domain = (domains[i] + HOST_SMOOTHING * general) / (size(domains) + HOST_SMOOTHING)
        host = (hosts[i] + HOST_SMOOTHING * domain) / (size(hosts) + HOST_SMOOTHING)
        posterior.append(F.col(c) + F.log(host) + _log_share(suffixes, i, totals)
                         + F.coalesce(_log_share(declared, i, totals), F.lit(0.0)))
    fused = joined.withColumn("_score", F.array(*posterior)).withColumn("_best", F.array_max("_score"))
    names = F.array(*map(F.lit, languages))
    return fused.select(
        F.col("id").alias(id_column), "host", "declared",
        F.element_at(names, F.array_position(F.array(*columns), F.lit(0.0)).cast("int")).alias("text_lang"),
        F.element_at(names, F.array_position("_score", F.col("_best")).cast("int")).alias("lang"),
        (1 / F.aggregate("_score", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("_best")))).alias("probability"))
