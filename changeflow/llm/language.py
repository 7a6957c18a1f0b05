"""Language of web pages from all evidence at once.

The text's letter sequences give a likelihood for each language. The language
that the markup declares, the address suffix and the host each shift the odds,
by as much as they agree with the texts of all pages: their tables are counted
by grouped aggregation. A host seen rarely leans on its site, the site on all
pages.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.durable import durable
from changeflow.llm.hot_keys import join_groups
from changeflow.llm.rows import append_columns, texts_of
from changeflow.llm.url_filter import host_of

BUCKETS = 1 << 14
LETTERS = re.compile(r"[^\W\d_]+").findall
MARKUP = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>").sub
DECLARED = r"""(?is)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)"""
REMEMBERED = 300_000
#: Letters next to each other are not independent: so many count as one observation.
DEPENDENT_LETTERS = 8


def _grams(word: str) -> list[int]:
    marked = f" {word} "
    return [crc32(marked[i : i + n].encode("utf-8", "replace")) % BUCKETS for n in (2, 3) for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log-likelihoods of hashed letter pairs and triples, a row for each bucket and a column for each language."""

    languages: list[str]
    weights: np.ndarray

    def scorer(self):
        known: dict[str, np.ndarray] = {}

        def likelihoods(text: str) -> np.ndarray:
            """The probability of each language from the text alone, all languages being equally likely before."""
            total = np.zeros(len(self.languages))
            for word in LETTERS(text.lower()):
                if (own := known.get(word)) is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = own = self.weights[_grams(word)].sum(axis=0)
                total += own
            odds = np.exp((total - total.max()) / DEPENDENT_LETTERS)
            return odds / odds.sum()

        return likelihoods


def train_languages(docs: DataFrame, sample_per_language: int = 300, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count letter sequences of documents with a known language.

    `sample_per_language` bounds the documents taken of each language, chosen
    by a hash of the key; their texts are used whole. Rows with a null key,
    text or language teach nothing.
    """
    known = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{lang}`").alias("lang")).where("key is not null and lang is not null")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    chosen = None
    for language in languages:
        own = known.where(F.col("lang") == language).orderBy(F.xxhash64("key"), "key").limit(sample_per_language)
        chosen = own if chosen is None else chosen.union(own)
    counts = np.full((BUCKETS, len(languages)), 0.5)
    if chosen is not None:
        rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).join(chosen, "key").select("text", "lang").collect()
        for row in rows:
            own = [g for word in LETTERS((row.text or "").lower()) for g in _grams(word)]
            counts[:, languages.index(row.lang)] += np.bincount(own, minlength=BUCKETS) if own else 0
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)))


def identify_languages(pages: DataFrame, model: LanguageModel, key: str = "page_id", url: str = "url", html: str = "html", strength: float = 5.0) -> DataFrame:
    """One row for each page: `key`, `language`, `probability` and `text_language`, that of the text alone.

    `strength` is the number of pages for which the wider prior counts beside
    a host's or site's own. A page's own text is taken out of its host's and
    site's sums. Missing evidence (null or empty text, no declared language, no
    address) changes nothing; a page without any has the commonest language.
    Ties go to the first language of the alphabet. Without languages in the
    model, both are null.
    """
    size = len(model.languages)
    if not size:
        return pages.select(F.col(f"`{key}`"), F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_language"))
    content = F.col(f"`{html}`")
    source = pages.select(F.col(f"`{key}`").alias("key"), host_of(F.col(f"`{url}`")).alias("host"), F.lower(F.regexp_extract(content, DECLARED, 1)).alias("declared"), content.alias("html"))

    def start():
        score = model.scorer()
        return lambda column: [pa.array([score(unescape(MARKUP(" ", t))).tolist() for t in texts_of(column)], pa.list_(pa.float64()))]

    scored = append_columns(source, "html", "chance array<double>", start)
    site = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    suffix = F.regexp_extract("host", r"([^.]+)$", 1)
    seen = durable(scored.select("key", "host", site.alias("site"), suffix.alias("suffix"), F.coalesce("declared", F.lit("")).alias("declared"), "chance"))
    pages_seen, *everything = seen.agg(F.count("*"), *(F.sum(F.col("chance")[i]) for i in range(size))).first()
    total = [float(x or 0) + 1 for x in everything]
    whole = sum(total)
    joined = seen
    for by in ("host", "site", "suffix", "declared"):
        sums = seen.groupBy(by).agg(F.array(*(F.sum(F.col("chance")[i]) for i in range(size))).alias(f"{by}_sum"), F.count("*").alias("__pages"))
        joined = join_groups(joined, sums, by, "__pages", pages_seen)
    rows = lambda name: F.aggregate(name, F.lit(0.0), lambda a, x: a + x)
    fused = []
    for i, n in enumerate(total):
        own, prior = F.col("chance")[i], F.lit(n / whole)
        for by in ("site", "host"):  # from the wider to the narrower
            mean = (F.greatest(F.col(f"{by}_sum")[i] - own, F.lit(0.0)) + strength * prior) / (F.greatest(rows(f"{by}_sum") - 1, F.lit(0.0)) + strength)
            prior = F.when(F.col(by) == "", prior).otherwise(mean)
        chance = F.greatest(own, F.lit(1e-12)) * prior
        for by in ("declared", "suffix"):  # how likely this value is in the language, against all languages
            agreeing = (F.greatest(F.col(f"{by}_sum")[i] - own, F.lit(0.0)) + 0.5) / n
            chance = chance * F.when(F.col(by) == "", 1.0).otherwise(agreeing)
        fused.append(chance)
    listed = F.array(*(F.struct(c.alias("chance"), F.lit(-i).alias("place")) for i, c in enumerate(fused)))
    names = F.array(*map(F.lit, model.languages))
    best = joined.select("key", listed.alias("all"), "chance").select("key", F.array_max("all").alias("best"), rows("all.chance").alias("sum"), "chance")
    of_text = F.array_position("chance", F.array_max("chance")).cast("int") - 1
    return best.select(F.col("key").alias(key), names[-F.col("best.place")].alias("language"), (F.col("best.chance") / F.col("sum")).alias("probability"), names[of_text].alias("text_language"))
