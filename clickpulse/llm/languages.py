"""Languages of a text as a mixture, inferred from letter trigrams.

Every language has a distribution over (hashed) letter trigrams.  Expectation
maximisation estimates in what proportions a text mixes them; a further language is
accepted only if it raises the likelihood by more than a penalty that grows with the
logarithm of the text's length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.session import bound_batches

HASH_BITS = 16
#: Texts of each language (expected number) that its trigram distribution is learned from.
TEXTS_PER_LANGUAGE = 3000
UNKNOWN = "und"
ROUNDS = 30
#: A letter is part of three trigrams, so log-likelihoods count a third.
SHARED = 3
WINDOW = 1 << 20

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of a text, word edges included, and how often each occurs."""
    data = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    total = np.zeros(1 << HASH_BITS, np.int64)
    for low in range(0, len(data) - 2, WINDOW):
        part = data[low:low + WINDOW + 2]
        part = np.where(_letters()[part], part, np.uint32(32))
        grams = (part[:-2] * _FACTORS[0]) ^ (part[1:-1] * _FACTORS[1] + np.uint32(1)) ^ (part[2:] * _FACTORS[2])
        grams = (grams[part[1:-1] != 32] * _FACTORS[0]) >> np.uint32(32 - HASH_BITS)
        if len(data) <= WINDOW:
            return np.unique(grams, return_counts=True)
        total += np.bincount(grams, minlength=len(total))
    found = np.flatnonzero(total)
    return found, total[found]


def mixture(counts: np.ndarray, likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``likelihood`` and the log-likelihood they reach."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    weight = counts / counts.sum()
    for _ in range(ROUNDS):
        total = likelihood @ share
        new = share * ((weight / total) @ likelihood)
        moved, share = np.abs(new - share).max(), new
        if moved < 1e-3:
            break
    return share, float(counts @ np.log(likelihood @ share))


@dataclass(frozen=True)
class LanguageModel:
    names: list[str]
    log_shares: np.ndarray  # trigrams x languages

    def infer(self, text: str | None) -> dict[str, float]:
        """Proportion of each language in the text; empty without letters or learned languages."""
        grams, counts = trigram_counts(text)
        if not len(grams) or not self.names:
            return {}
        logs = self.log_shares[grams]
        top = logs.max(axis=1, keepdims=True)
        likelihood = np.exp(logs - top)
        alone = counts @ (logs - top)
        chosen, share, reached = [int(alone.argmax())], np.ones(1), alone.max()
        penalty = SHARED * (0.5 * np.log(counts.sum()) + 2)
        if len(self.names) > 1:
            whole, best = mixture(counts, likelihood)
            order = np.argsort(-whole, kind="stable")
            for n in range(2, len(order) + 1):
                if best - reached <= penalty:  # no set of languages can gain more
                    break
                part, value = (whole, best) if n == len(order) else mixture(counts, likelihood[:, order[:n]])
                if value - reached <= penalty:
                    break
                chosen, share, reached = order[:n].tolist(), part[order] if n == len(order) else part, value
        return {self.names[k]: float(s) for k, s in zip(chosen, share)}

    def languages(self, text: Column | str) -> Column:
        """``lang_pred, score, mix`` of each text: its main language, that one's proportion, and all proportions."""
        @F.pandas_udf("lang_pred string, score double, mix map<string, double>")
        def inferred(texts: pd.Series) -> pd.DataFrame:
            mixes = [self.infer(t) for t in texts]
            first = [min(m, key=lambda k: (-m[k], k)) if m else UNKNOWN for m in mixes]
            return pd.DataFrame({"lang_pred": first, "score": [min(1.0, m.get(k, 0.0)) for m, k in zip(mixes, first)], "mix": mixes})

        return inferred(text)


def fit_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` of rows with a ``lang``; ids only spread the choice of texts.

    Of languages with more than ``texts_per_language`` texts about that many are read,
    chosen by hashed id.  Null texts and null languages teach nothing.
    """
    bound_batches(docs.sparkSession)
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", F.col("lang").alias("_lang"))
    sizes = known.groupBy("_lang").count().collect()  # one row for each language
    if not sizes:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 0), np.float32))
    texts = F.create_map(*[F.lit(x) for row in sizes for x in row])[F.col("_lang")]
    place = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) / 1_000_000
    chosen = known.where(place * texts < texts_per_language)

    def counted(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("_lang").to_pylist(), batch.column("text")):
                grams, counts = trigram_counts(text.as_py())
                totals.setdefault(lang, np.zeros(1 << HASH_BITS, np.int64))[grams] += counts
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total[found])],
                                             ["lang", "gram", "n"])

    table = (chosen.select("_lang", "text").mapInArrow(counted, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((1 << HASH_BITS, len(names)), 0.1)
    at = {name: k for k, name in enumerate(names)}
    counts[table.column("gram").to_numpy(), [at[x] for x in table.column("lang").to_pylist()]] += table.column("n").to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))
