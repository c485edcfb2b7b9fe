"""Language identification in two levels: the language family first, then the language.

On both levels a linear support vector machine for each pair votes: pairs of families first,
then pairs of languages of the family that won, which separates close relatives better than
one model for all languages. Features are the relative frequencies of hashed letter trigrams,
so a text of any length costs the same memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import small_batches

#: Families of common language codes. Any other label is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
UNDETERMINED = "und"
BUCKETS = 4096
#: Trigrams looked up at once, so that very long texts need little memory.
BLOCK = 1 << 20


@dataclass
class LanguageModel:
    """Languages by family, and the weights that separate each pair of families and of relatives."""

    families: list[list[str]] = field(default_factory=list)
    between: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    within: list[dict[tuple[int, int], np.ndarray]] = field(default_factory=list)


def letters(text: Column) -> Column:
    """Lower-case letters with single spaces between and around words; a space if there are none."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), r"[^\p{L}]+", " ")


def trigram_buckets(text: str) -> Iterator[np.ndarray]:
    """The bucket of every trigram of ``text``, in blocks."""
    for at in range(0, max(1, len(text) - 2), BLOCK):
        points = np.frombuffer(text[at : at + BLOCK + 2].encode("utf-32-le"), dtype=np.uint32)
        if len(points) > 2:
            mixed = (points[:-2] * np.uint32(0x9E3779B1) + points[1:-1]) * np.uint32(0x85EBCA6B) + points[2:]
            yield (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def frequencies(text: str) -> np.ndarray:
    counts = sum((np.bincount(b, minlength=BUCKETS) for b in trigram_buckets(text)), np.zeros(BUCKETS))
    return counts / max(1, counts.sum())


def linear_svm(x: np.ndarray, first: np.ndarray, penalty: float = 1e-2, steps: int = 100) -> np.ndarray:
    """Weights, intercept last, of a linear support vector machine: positive where ``first`` holds.

    Minimises the mean squared hinge loss plus the penalty by accelerated gradient steps.
    The features of ``x`` are scaled to unit deviation for this; the weights fit the raw ones.
    """
    scale = 1 / np.maximum(x.std(axis=0), 1e-6)
    scaled = (np.column_stack([x * scale, np.ones(len(x))]) / np.sqrt(x.shape[1])).astype(np.float32)
    sign = np.where(first, 1, -1).astype(np.float32)
    share = np.where(first, 0.5 / max(1, first.sum()), 0.5 / max(1, (~first).sum())).astype(np.float32)  # both sides count alike
    probe = np.ones(scaled.shape[1], np.float32)
    for _ in range(20):  # the largest curvature bounds the step
        probe = scaled.T @ (share * (scaled @ probe))
        curvature = float(np.linalg.norm(probe))
        probe /= max(curvature, 1e-12)
    rate = 1 / (2 * curvature + penalty)
    weights = ahead = np.zeros(scaled.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (scaled @ ahead))
        new = ahead - rate * (penalty * ahead - 2 * scaled.T @ (share * sign * short))
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights / np.sqrt(x.shape[1]) * np.append(scale, 1.0)


def fit_languages(labelled: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang), on about ``per_language`` rows of each language.

    Rows without a label or without letters are left out. Rows are picked by a hash of
    doc_id, so reruns fit the same model. With no usable row the model knows no language.
    """
    small_batches(labelled.sparkSession)
    labelled = labelled.where("lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel()
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)]), F.col("lang"))

    @F.pandas_udf("array<float>")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: frequencies(t).astype(np.float32))

    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = picked.select("doc_id", "lang", letters(F.col("text")).alias("letters")).where("letters <> ' '")
    sample = rows.select("doc_id", "lang", vectors("letters").alias("vector")).toArrow().sort_by("doc_id").to_pandas()
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    groups: dict[str, list[str]] = {}
    for lang in sorted(sample["lang"].unique()):
        groups.setdefault(family_of.get(lang.lower().split("-")[0], lang), []).append(lang)
    if not groups:
        return LanguageModel()
    x = np.stack(sample["vector"])

    def separate(classes: list[list[str]]) -> dict[tuple[int, int], np.ndarray]:
        found = {}
        for i, j in combinations(range(len(classes)), 2):
            first, both = sample["lang"].isin(classes[i]).to_numpy(), sample["lang"].isin(classes[i] + classes[j]).to_numpy()
            found[i, j] = linear_svm(x[both], first[both])
        return found

    families = list(groups.values())
    return LanguageModel(families, separate(families), [separate([[lang] for lang in own]) for own in families])


def vote(pairs: dict[tuple[int, int], np.ndarray], classes: int, features: np.ndarray) -> tuple[int, float]:
    """The class with most votes and its mean vote; each machine splits one vote by its margin."""
    votes = np.zeros(classes)
    for (i, j), weights in pairs.items():
        sure = 1 / (1 + np.exp(-3 * np.clip(weights @ features, -100, 100)))
        votes[i] += sure
        votes[j] += 1 - sure
    best = int(votes.argmax())
    return best, float(votes[best] / (classes - 1)) if classes > 1 else 1.0


def predict(model: LanguageModel, text: str) -> tuple[str, float]:
    """Language and confidence of a text made by ``letters``."""
    if text == " " or not model.families:
        return UNDETERMINED, 0.0
    features = np.append(frequencies(text), 1.0)
    family, family_score = vote(model.between, len(model.families), features)
    own = model.families[family]
    best, score = vote(model.within[family], len(own), features)
    return own[best], family_score * score


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of lang_pred and score (0 to 1) of a text. Without a letter, or null, it is ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(model, t) for t in texts], columns=["lang_pred", "score"])

    return predicted(letters(text))
