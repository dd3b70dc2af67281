"""Which languages a text is written in, and in what proportions.

Every language is a distribution over character trigrams, learned from labelled
texts.  A text is taken as a mixture of languages; expectation-maximisation finds
the proportions that make its trigrams likeliest.  A set of languages is worth its
likelihood less a penalty for each language.  The set starts with the likeliest language,
takes in the one that adds most while that pays, and drops those that others made needless.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.arrow_batches import map_texts

TRIGRAM_BITS = 15
BUCKETS = 1 << TRIGRAM_BITS
EM_STEPS = 20
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Bucket numbers of a text's letter trigrams; anything but letters counts as a space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = letter_table()[codes]
    if not letters.any():
        return np.empty(0, np.int64)
    padded = np.full(len(codes) + 2, 32, np.uint32)
    padded[1:-1] = np.where(letters, codes, 32)
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    hashed = (a * np.uint32(0x9E3779B1) + b) * np.uint32(0x85EBCA6B) + c
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    return (hashed >> np.uint32(32 - TRIGRAM_BITS))[letters].astype(np.int64)


@dataclass
class LanguageModel:
    """Learned languages, their shares of the training texts and their trigram probabilities."""

    languages: list[str]
    shares: np.ndarray
    probabilities: np.ndarray

    def mixture(self, text: str | None) -> np.ndarray | None:
        """The proportion of each language in ``text``; None if it has no letter."""
        found = trigrams(text)
        if not len(found) or not self.languages:
            return None
        if len(found) < BUCKETS // 4:
            buckets, counts = np.unique(found, return_counts=True)
        else:
            every = np.bincount(found, minlength=BUCKETS)
            buckets = np.flatnonzero(every)
            counts = every[buckets]
        likely = self.probabilities[:, buckets]
        active, weights, value = self.grow(likely, counts)
        while len(active) > 1:
            fewer = np.delete(active, weights.argmin())
            new_weights, new_value = self.fit(likely, counts, fewer)
            if new_value < value:
                break
            active, weights, value = fewer, new_weights, new_value
        out = np.zeros(len(self.languages))
        out[active] = weights
        return out

    def grow(self, likely: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """The likeliest language and all that pay when added one by one, with their fit."""
        n, worth = counts.sum(), np.log(self.shares)
        active = np.array([(np.log(likely) @ counts + worth).argmax()])
        weights, value = self.fit(likely, counts, active)
        while True:
            mixed = weights @ likely[active]
            # By Jensen's inequality a language adds at most this much to the mixture, whatever its share.
            most = n * np.log(np.maximum(likely @ (counts / mixed) / n, 1)) + np.maximum(worth - worth[active].max(), 0)
            most[active] = 0
            others = np.flatnonzero(most > 0.5 * np.log(n + 1))
            if not len(others):
                return active, weights, value
            added, share = likely[others], np.full((len(others), 1), 0.5)
            for _ in range(EM_STEPS):
                share = share * (added / (mixed + share * (added - mixed)) @ counts / n)[:, None]
            gains = np.log(mixed + share * (added - mixed)) @ counts
            more = np.append(active, others[gains.argmax()])
            new_weights, new_value = self.fit(likely, counts, more)
            if new_value <= value:
                return active, weights, value
            active, weights, value = more, new_weights, new_value

    def fit(self, likely: np.ndarray, counts: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions of the ``active`` languages and the penalised log-likelihood."""
        n, prior = counts.sum(), self.shares[active] / self.shares[active].sum()
        likely, weights = likely[active], prior
        if len(active) > 1:
            for _ in range(EM_STEPS):
                mixed = weights @ likely
                # One trigram's worth of the training shares decides between languages for tiny texts.
                weights = (weights * (likely @ (counts / mixed)) + prior) / (n + 1)
        value = counts @ np.log(weights @ likely) + np.log(self.shares[active]).max()
        return weights, value - 0.5 * (len(active) - 1) * np.log(n + 1)


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Trigram counts per language over all rows whose text and language are not null.

    Each task sums its own rows; the driver gets at most ``BUCKETS`` numbers per language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang")).dropna()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                if name not in counts:
                    counts[name] = np.zeros(BUCKETS + 1, np.int64)
                np.add.at(counts[name], trigrams(value.as_py()), 1)
                counts[name][BUCKETS] += 1  # the last cell counts texts
        for name, cells in counts.items():
            used = np.flatnonzero(cells)
            yield pa.record_batch({"lang": pa.repeat(name, len(used)), "bucket": used.astype(np.int32), "n": cells[used]})

    sums = rows.mapInArrow(count_partition, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[table["lang"].map({name: i for i, name in enumerate(languages)}), table["bucket"]] = table["n"]
    texts, counts = counts[:, BUCKETS], counts[:, :BUCKETS] + 0.1
    return LanguageModel(languages, texts / max(texts.sum(), 1), counts / counts.sum(axis=1, keepdims=True))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its proportion) and ``languages`` in place of the text.

    ``languages`` maps every language found to its proportion.  Null texts, texts
    without a letter, and all texts when nothing was learned give ``und``, 0 and no languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str | None]) -> list[list]:
        out: list[list] = [[], [], []]
        for value in texts:
            mix = shared.value.mixture(value)
            names = shared.value.languages
            found = [] if mix is None else [(names[i], float(mix[i])) for i in np.flatnonzero(mix)]
            best = max(found, key=lambda pair: pair[1], default=(UNDETERMINED, 0.0))
            for column, item in zip(out, (best[0], min(best[1], 1.0), found), strict=True):
                column.append(item)
        return out

    return map_texts(docs, text, predict, "lang_pred string, score double, languages map<string,double>")
