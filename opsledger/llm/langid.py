"""Language of web pages, from four kinds of evidence joined by Bayes' rule.

The words of a page give a likelihood for each language. To it come the language that the
markup declares, the suffix of the address (its country domain or language path) and the
languages of the page's host. How far a declaration or suffix can be trusted is counted
over all pages. A host's prior is smoothed towards that of its domain and this one towards
all pages, so a new host starts from what its relatives publish.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed, short_batches

TEMPER = 0.25           # neighbouring words repeat each other's evidence, so each counts for less

_HIDDEN = re.compile(r"<(script\b|style\b|!--)", re.IGNORECASE)
_ENDS = {"script": re.compile(r"</script\s*>", re.IGNORECASE), "style": re.compile(r"</style\s*>", re.IGNORECASE), "!--": re.compile("-->")}
_WORD = re.compile(r"[^\W\d_]+")


def visible_text(page: str) -> str:
    """Text outside tags, comments, scripts and style sheets; one that never ends hides its tag alone.

    Every end is looked for once past the point where it is missing, so the time is linear.
    """
    out, at, missing = [], 0, set()
    while (start := page.find("<", at)) >= 0:
        out.append(page[at:start])
        hidden = _HIDDEN.match(page, start)
        end = None
        if hidden and (kind := hidden[1].lower()) not in missing:
            end = _ENDS[kind].search(page, hidden.end())
            if end is None:
                missing.add(kind)
        at = end.end() if end else page.find(">", start) + 1
        if not at:
            return " ".join([*out, page[start:]])
    return " ".join([*out, page[at:]])


@dataclass(frozen=True)
class WordModel:
    """Log likelihood of common words in each language; the last row stands for all others."""

    languages: tuple[str, ...]
    words: dict[str, int]
    logs: np.ndarray

    def log_likelihoods(self, page: Column) -> Column:
        """Tempered log likelihood of a page's visible words for every language; zeros without words."""
        words, logs, rest = self.words, self.logs, len(self.words)
        short_batches()

        @F.arrow_udf("array<double>")
        def scores(pages: pa.Array) -> pa.Array:
            out = []
            for p in pages:
                text = html.unescape(visible_text(p.as_py() or "")).lower()
                found = [words.get(w, rest) for w in _WORD.findall(text)]
                out.append((TEMPER * logs[found].sum(axis=0)).tolist())
            return pa.array(out, pa.list_(pa.float64()))

        return scores(page)


def train_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_docs: int = 20_000, max_words: int = 30_000) -> WordModel:
    """Learn word likelihoods from texts of known language.

    About ``max_docs`` texts take part, drawn by a seeded hash; the ``max_words`` most
    frequent words are kept. Rows without text or language are left out.
    """
    known = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    share = min(1.0, max_docs / max(1, known.count()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
        for lang, counts in seen.items():
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "lang": pa.array([lang] * len(counts), pa.string()),
                                              "n": pa.array(counts.values(), pa.int64())})

    counts = checkpointed(known.where(F.pmod(F.xxhash64(F.lit(7), text_col), F.lit(1 << 20)) < int(share * (1 << 20)))
                          .select(text_col, lang_col).mapInArrow(count, "word string, lang string, n long")
                          .groupBy("word", "lang").agg(F.sum("n").alias("n")))
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted(totals))
    top = counts.groupBy("word").agg(F.sum("n").alias("all"), F.collect_list(F.struct("lang", "n")).alias("by")) \
        .orderBy(F.desc("all"), "word").limit(max_words).collect()
    table = np.full((len(top) + 1, len(languages)), 0.5)
    for i, r in enumerate(top):
        for x in r["by"]:
            table[i, languages.index(x["lang"])] += x["n"]
    size = np.array([totals[x] for x in languages], float)
    table[-1] += size - (table[:-1] - 0.5).sum(axis=0)
    # seldom words differ by chance between languages of different size: the last row stays even
    logs = np.log(table / (size + 0.5 * len(table)))
    logs[-1] = logs[-1].mean() if len(languages) else 0.0
    return WordModel(languages, {r["word"]: i for i, r in enumerate(top)}, logs)


def _address(url: Column) -> tuple[Column, Column, Column]:
    """Host, registered domain and suffix: a language-like path segment, else the last part of the host."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    domain = F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)
    path = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:]+://[^/]+/([a-zA-Z]{2})(?:[-_][a-zA-Z]{2})?(?:[/?#]|$)", 1))
    return host, domain, F.when(path != "", F.concat(F.lit("/"), path)).otherwise(F.regexp_extract(host, r"([^.]+)$", 1))


def _posterior(logs: Column) -> Column:
    top = F.array_max(logs)
    parts = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(parts, lambda x: x / F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))


def _means(pages: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Number of pages and expected number of each language, by ``keys``."""
    return pages.groupBy(*keys).agg(F.count("*").alias("pages"), F.array(*[F.sum(F.get("text_only", F.lit(i))) for i in range(n)]).alias("sums"))


def page_languages(pages: DataFrame, model: WordModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   trust: float = 5.0, host_weight: float = 10.0) -> DataFrame:
    """Most likely language of every page, with its probability.

    Returns the id, ``language``, ``probability``, ``declared`` (language code of the markup, or
    null), ``suffix`` and ``text_language`` (from the words alone). A declaration or suffix
    seen on few pages says little: ``trust`` pages of the average mix are added to its counts.
    ``host_weight`` does the same for hosts within their domain and domains within the whole.
    Pages without words, address or markup get the average mix; ties go to the first language
    by name. Without any language in the model both results are null.
    """
    n = len(model.languages)
    if not n:
        return pages.select(id_col, *[F.lit(None).cast(t).alias(c) for c, t in (
            ("language", "string"), ("probability", "double"), ("declared", "string"), ("suffix", "string"), ("text_language", "string"))])
    host, domain, suffix = _address(F.col(url_col))
    declared = F.nullif(F.lower(F.regexp_extract(F.coalesce(html_col, F.lit("")), r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit(""))
    rows = checkpointed(pages.select(F.col(id_col).alias("id"), host.alias("host"), domain.alias("domain"), suffix.alias("suffix"),
                                     declared.alias("declared"), model.log_likelihoods(F.col(html_col)).alias("words"))
                        .withColumn("text_only", _posterior(F.col("words"))))
    names = F.array(*[F.lit(x) for x in model.languages])
    whole = _means(rows, [], n).first()
    if not whole["pages"]:
        mix = [1 / n] * n
    else:
        mix = [(s + 1) / (whole["pages"] + n) for s in whole["sums"]]
    average = F.array(*[F.lit(x) for x in mix])

    def smoothed(sums: Column, count: Column, towards: Column, weight: float) -> Column:
        return F.transform(F.zip_with(sums, towards, lambda s, t: s + weight * t), lambda x: x / (count + weight))

    domains = _means(rows, ["domain"], n).select("domain", smoothed(F.col("sums"), F.col("pages"), average, host_weight).alias("domain_mix"))
    # Each level is written out, so the joins below meet plain tables and can split a host with very many pages.
    hosts = checkpointed(_means(rows, ["host", "domain"], n).join(domains, "domain")
                         .select("host", smoothed(F.col("sums"), F.col("pages"), F.col("domain_mix"), host_weight).alias("prior")))
    marks = {}
    for key in ("declared", "suffix"):
        counted = _means(rows.where(F.col(key).isNotNull()), [key], n)
        # how much more often than on average a language stands behind the mark
        marks[key] = checkpointed(counted.select(key, F.zip_with(
            smoothed(F.col("sums"), F.col("pages"), average, trust), average, lambda p, a: F.log(p / a)).alias(f"{key}_log")))
    none = F.array(*[F.lit(0.0)] * n)
    joined = rows.join(hosts, "host", "left").join(marks["declared"], "declared", "left").join(marks["suffix"], "suffix", "left")
    logs = F.zip_with(F.zip_with("words", F.transform(F.coalesce("prior", average), lambda x: F.log(x)), lambda a, b: a + b),
                      F.zip_with(F.coalesce("declared_log", none), F.coalesce("suffix_log", none), lambda a, b: a + b), lambda a, b: a + b)
    best = joined.withColumn("p", _posterior(logs)).withColumn("top", F.array_max("p"))
    return best.select(F.col("id").alias(id_col), F.element_at(names, F.array_position("p", F.col("top")).cast("int")).alias("language"),
                       F.col("top").alias("probability"), "declared", "suffix",
                       F.element_at(names, F.array_position("text_only", F.array_max("text_only")).cast("int")).alias("text_language"))
