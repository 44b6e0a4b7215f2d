"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams on the executors and sums them per language and bucket; the
model is a matrix of log-probabilities, one row per language, sent to every task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlytics.llm.tables import text_slices

BITS = 16
ORDERS = (2, 3)
UNKNOWN = "und"
#: Words of letters only; numbers, keys and marks say nothing about a text's language.
_WORDS = re.compile(r"(?<!\w)[^\W\d_]+(?!\w)")
#: Standard errors by which chance may lower a clean text's mean log-probability.
_ERRORS = 4
_RUN = 10  # words that are taken to be in one language
_OVERLAP = sum(ORDERS)  # n-grams that share a character


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all character n-grams of lower-cased texts, and where each text's begin.

    Texts are joined by a blank, which also stands at both ends, so a text always has n-grams.
    """
    joined = " ".join(["", *(t.lower() for t in texts), ""])
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    starts = np.cumsum([0, *(len(t.lower()) + 1 for t in texts)])
    n = len(codes) - max(ORDERS) + 1
    found = np.empty((n, len(ORDERS)), np.int64)
    for k, order in enumerate(ORDERS):
        h = np.full(n, order, np.uint64)
        for i in range(order):
            h = (h + codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        found[:, k] = (h * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - BITS)
    return found.ravel(), np.minimum(starts, n) * len(ORDERS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << BITS, np.int64))
    documents: dict[str, int] = defaultdict(int)
    for part in text_slices(batches, "text"):
        by_language = defaultdict(list)
        for text, lang in zip(part["text"].to_pylist(), part["lang"].to_pylist()):
            by_language[lang].append(text)
        for lang, texts in by_language.items():
            counts[lang] += np.bincount(ngram_buckets(texts)[0], minlength=1 << BITS)
            documents[lang] += len(texts)
    for lang, found in counts.items():
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({
            "lang": [lang] * (len(at) + 1), "bucket": pa.array([-1, *at.tolist()], pa.int32()),
            "n": pa.array([documents[lang], *found[at].tolist()], pa.int64())})


@dataclass(frozen=True)
class LanguageModel:
    """``weights[i, bucket]``: log-probability of an n-gram in ``languages[i]``; ``priors``: of the languages."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray

    def posteriors(self, texts: list[str]) -> np.ndarray:
        """Probability of each language (columns) for each text (rows)."""
        found, starts = ngram_buckets(texts)
        scores = np.stack([np.add.reduceat(row[found], starts[:-1], dtype=np.float64) for row in self.weights], 1)
        scores += self.priors
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    @cached_property
    def _usual(self) -> tuple[np.ndarray, np.ndarray]:
        """Least mean log-probability of an n-gram that is usual in each language, and the deviation of single ones.

        The least is half way from the language's own n-grams to those of the nearest other
        language, or to random ones where these are nearer.
        """
        weights = self.weights.astype(np.float64)
        shares = np.exp(weights)
        means = weights @ shares.T
        own = means.diagonal().copy()
        np.fill_diagonal(means, weights.mean(1))
        return (own + means.max(1)) / 2, np.sqrt(((weights - own[:, None]) ** 2 * shares).sum(1))

    def plausible(self, texts: list[str]) -> np.ndarray:
        """Whether each text's words are as likely as is usual in the learned languages.

        Posteriors only compare the learned languages; this tells texts in none of them.
        Every few words count in the language that suits them best, so a text may mix languages.
        The shorter a text, the less likely its words may be.
        """
        runs = [[" ".join(words[k : k + _RUN]) for k in range(0, len(words), _RUN)] or [t] for t, words in zip(texts, map(_WORDS.findall, texts))]
        found, starts = ngram_buckets([run for own in runs for run in own])
        count, (least, deviation) = np.diff(starts), self._usual
        above = np.stack([np.add.reduceat(row[found], starts[:-1], dtype=np.float64) for row in self.weights]) - least[:, None] * count
        first = np.cumsum([0, *map(len, runs)])[:-1]
        chance = np.sqrt(_OVERLAP * np.add.reduceat(count * deviation[above.argmax(0)] ** 2, first))
        return np.add.reduceat(above.max(0), first) >= -_ERRORS * chance


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit the model on every row of ``labelled`` (``text``, ``lang``) that has both.

    The result has one number per language and bucket (65,536 buckets), whatever the
    size of the corpus. Without any labelled text the model knows only ``und``.
    """
    counted = (labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
               .mapInArrow(_count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique()) or [UNKNOWN]
    counts = np.full((len(languages), 1 << BITS), 0.5)
    priors = np.ones(len(languages))
    for i, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        known = own["bucket"] >= 0
        counts[i, own["bucket"][known]] += own["n"][known]
        priors[i] += own["n"][~known].sum()
    return LanguageModel(languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32), np.log(priors / priors.sum()))


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep_text: bool = True,
                      plausible: bool = False) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred`` and ``score``, from its whole text alone.

    ``score`` is the language's posterior probability. A text that is null or has no
    letter gets ``und`` and 0. Repeated rows are scored one by one. Input columns of the
    two names are replaced; ``keep_text=False`` leaves the text out of the result.
    ``plausible=True`` adds a column ``plausible``: false for texts that are unlikely in
    every learned language, such as those in a language that the model never saw.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ["lang_pred", "score", *["plausible"] * plausible]
    docs = docs.drop(*added)
    kept = [c for c in docs.columns if keep_text or c != text_column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text_column):
            texts = part[text_column].to_pylist()
            known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
            lang, best, usual = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
            if known:
                chances = shared.value.posteriors([texts[i] for i in known])
                lang[known] = np.array(shared.value.languages, object)[chances.argmax(1)]
                best[known] = chances.max(1)
                if plausible:
                    usual[known] = shared.value.plausible([texts[i] for i in known])
            found = [pa.array(lang, pa.string()), pa.array(best), pa.array(usual)][: len(added)]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *found], [*kept, *added])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(score, schema.add("plausible", "boolean") if plausible else schema)
