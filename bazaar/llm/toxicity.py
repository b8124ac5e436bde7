"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Non-negative positive-unlabelled learning: the unlabelled sample mixes toxic and clean texts
in the proportion of the class prior p. The risk of a classifier on clean texts is its risk on
the unlabelled sample minus p times its risk on toxic texts taken as clean. That difference
can't be negative for a true risk; when a step makes it so, the fit steps back from it instead
of overfitting. The classifier is a logistic model in numpy over the distinct words of a text,
each weighted by how much more often toxic texts have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.tables import read_table
from bazaar.llm.words import LOWER, NOT_WORD, find_words, text_slices

FEATURES = 1 << 20
SAMPLE_ROWS = 10_000
"""Texts per sample (toxic, unlabelled) that training reads at most."""

LEAST_TEXTS = 5


def _distinct_words(data: np.ndarray, offsets: np.ndarray, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, word feature) pairs of a slice, each once; only features marked in ``chosen``."""
    words = find_words(LOWER[data], offsets, NOT_WORD)
    feature = (words.hashes % np.uint64(FEATURES)).astype(np.int64)
    text = np.repeat(np.arange(offsets.size - 1), np.diff(words.bounds))
    if chosen is not None:
        used = chosen[feature]
        feature, text = feature[used], text[used]
    return np.divmod(np.unique(text * FEATURES + feature), FEATURES)


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *_, data, offsets in text_slices(batch.column(0)):
            text, feature = _distinct_words(data, offsets)
            bounds = np.searchsorted(text, np.arange(offsets.size)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(bounds, feature.astype(np.int32))], ["words"])


def _read_features(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs of a bounded sample of texts."""
    found = docs.select("text").mapInArrow(_features_of, "words array<int>").toArrow().column(0).combine_chunks()
    text = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    return text, found.flatten().to_numpy(zero_copy_only=False)


@dataclass
class ToxicityModel:
    """Weights per word feature and the score of a text without known words."""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of toxicity for every text of a slice."""
        text, feature = _distinct_words(data, offsets, self.weights != 0)
        total = np.bincount(text, self.weights[feature], offsets.size - 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_non_negative(
    positive: tuple[np.ndarray, np.ndarray], unlabelled: tuple[np.ndarray, np.ndarray], prior: float, steps: int = 300
) -> ToxicityModel:
    """Fit the classifier to (text, feature) pairs of toxic and of unlabelled texts.

    Without toxic or unlabelled texts the model scores every text with the prior.
    """
    prior = min(max(prior, 1e-3), 0.999)
    start = float(np.log(prior / (1 - prior)))
    n = [int(text[-1]) + 1 if text.size else 0 for text, _ in (positive, unlabelled)]
    if not all(n):
        return ToxicityModel(np.zeros(FEATURES), start)
    held = [np.bincount(feature, minlength=FEATURES) for _, feature in (positive, unlabelled)]
    ratio = np.log((held[0] + 0.5) / (n[0] + 1)) - np.log((held[1] + 0.5) / (n[1] + 1))
    ratio[(held[0] + held[1] < LEAST_TEXTS) | (np.abs(ratio) < 0.5)] = 0
    used = np.flatnonzero(ratio)
    place = np.full(FEATURES, -1)
    place[used] = np.arange(used.size)
    sides = []
    for text, feature in (positive, unlabelled):
        known = place[feature] >= 0
        sides.append((text[known], place[feature[known]], ratio[feature[known]]))
    theta = np.append(np.full(used.size, 0.1), start)
    first, second = np.zeros_like(theta), np.zeros_like(theta)

    def gradient(side: int, target: float) -> tuple[float, np.ndarray]:
        """Mean logistic loss against ``target`` (1 toxic, -1 clean) and its gradient."""
        text, feature, value = sides[side]
        margin = target * (np.bincount(text, theta[feature] * value, n[side]) + theta[-1])
        pull = -target / (1 + np.exp(np.clip(margin, -30, 30))) / n[side]
        return float(np.logaddexp(0, -margin).mean()), np.append(np.bincount(feature, pull[text] * value, used.size), pull.sum())

    for step in range(1, steps + 1):
        (_, toxic), (as_clean, toxic_as_clean), (mixed, unlabelled_clean) = gradient(0, 1), gradient(0, -1), gradient(1, -1)
        clean = unlabelled_clean - prior * toxic_as_clean
        slope = prior * toxic + clean if mixed >= prior * as_clean else -clean
        slope[:-1] += 1e-4 * theta[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        theta -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(FEATURES)
    weights[used] = theta[:-1] * ratio[used]
    return ToxicityModel(weights, float(theta[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the toxic rows of ``labels`` and the texts of ``docs``.

    The class prior is the share of toxic rows among all ``labels``. Training reads about
    ``sample_rows`` toxic and as many unlabelled texts, chosen by a hash of their id. Null
    labels are left out, and so are ids without a document.
    """
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = labels.where("toxic = 1 and doc_id is not null").select("doc_id").distinct()
    toxic = F.broadcast(toxic.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    share = int(min(1, sample_rows / max(docs.count(), 1)) * (1 << 30))
    mixed = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    positive = _read_features(docs.join(toxic, "doc_id", "left_semi"))
    return fit_non_negative(positive, _read_features(mixed), float(prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and the toxicity ``score`` (0 to 1) of every text.

    Null, empty and wordless texts get the score of a text without known words. Repeated rows
    are scored each; an empty table gives no rows.
    """
    used = np.flatnonzero(model.weights)
    values, bias = model.weights[used], model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(FEATURES)
        weights[used] = values
        local = ToxicityModel(weights, bias)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], local.score(data, offsets)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fifth of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
