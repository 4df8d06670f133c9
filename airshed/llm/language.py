"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 bits. One linear classifier per bit,
over hashed letter n-grams, predicts that bit for a text. The text gets the
language whose codeword has the least total logistic loss against the predicted
margins, so a few wrong bits do not change the answer. A small gap between the
best two codewords flags the prediction as ambiguous.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.common import keep_about

BUCKETS = 4096
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_features(text: str | None) -> np.ndarray | None:
    """Unit-length counts of hashed letter pairs and triples; None if the text has no letter."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, np.uint32(32))
    codes = codes[np.r_[True, letter[1:] | letter[:-1]]]
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    counts = np.bincount(pairs >> shift, minlength=BUCKETS) + np.bincount(triples >> shift, minlength=BUCKETS)
    x = np.sqrt(counts, dtype=np.float32)
    return x / np.linalg.norm(x)


def codewords(languages: int) -> np.ndarray:
    """One row of +1/-1 bits per language, no two columns equal or opposite.

    Up to five languages get every possible split into two groups. More get the
    best of many random codes, by the least distance between two rows.
    """
    if languages <= 5:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1).astype(np.float32)
    rng, best, distance = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.float32), (languages, int(np.ceil(10 * np.log2(languages)))))
        agree = code @ code.T
        np.fill_diagonal(agree, -np.inf)
        if (found := code.shape[1] - agree.max()) > distance:
            best, distance = code, found
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    ambiguous_below: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the two best codewords are close."""
        x = ngram_features(text) if self.languages else None
        if x is None:
            return UNDETERMINED, 0.0, True
        loss = np.logaddexp(0, -self.code * (x @ self.weights + self.bias)).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        order = np.argsort(-share, kind="stable")
        gap = share[order[0]] - (share[order[1]] if len(order) > 1 else 0.0)
        return self.languages[order[0]], float(min(1.0, share[order[0]])), bool(gap < self.ambiguous_below)


def fit_language_model(
    labelled: DataFrame, key: str = "doc_id", per_language: int = 600, ambiguous_below: float = 0.2, steps: int = 300
) -> LanguageModel:
    """Learn from the columns ``key``, ``text`` and ``lang``; rows with a null label or text are skipped.

    The classifiers learn from about ``per_language`` rows of each language,
    chosen by a hash of the key, so the fit has the same bounded cost for a
    corpus of any size and rare languages keep their rows.
    """
    labelled = labelled.select(key, "text", "lang").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0), ambiguous_below)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    chosen = labelled.where(keep_about(key, share[F.col("lang")])).select("text", "lang")

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(ngram_features(t), lang) for t, lang in zip(batch["text"], batch["lang"])]
            yield pd.DataFrame([(x.tobytes(), lang) for x, lang in found if x is not None], columns=["x", "lang"])

    rows = chosen.mapInPandas(featurise, "x binary, lang string").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["x"])))
    code = codewords(len(languages))
    if not rows:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0), ambiguous_below)
    x = np.stack([np.frombuffer(r["x"], np.float32) for r in rows])
    y = np.array([languages.index(r["lang"]) for r in rows])
    target = code[y]
    each = (1.0 / np.bincount(y, minlength=len(languages))[y])[:, None].astype(np.float32)
    each /= each.sum()
    weights, bias = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(steps):
        pull = each * target / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30)))
        velocity = 0.9 * velocity + x.T @ pull - 1e-6 * weights
        weights += 20 * velocity
        bias += pull.sum(axis=0)
    return LanguageModel(languages, code, weights, bias, ambiguous_below)


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``lang_pred``, ``score`` and ``ambiguous``.

    A null text and a text without letters, the empty one included, give ``und``
    with score 0. Other columns of ``docs`` are not read.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([model.predict(t) for t in batch["text"]], columns=["lang_pred", "score", "ambiguous"])
            yield pd.concat([batch[[key]].reset_index(drop=True), found], axis=1)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInPandas(predict, f"{key} {kind}, lang_pred string, score double, ambiguous boolean")
