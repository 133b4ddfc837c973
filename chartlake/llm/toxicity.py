"""Toxicity of texts by subword embeddings: a bag of character n-grams, averaged into a softmax.

Words are known by their 3- to 6-grams, so a misspelt or inflected insult
shares vectors with the spellings seen in training. The averages are taken over
stretches of a few words, since one insult would vanish in the average of a
long text; a text is as toxic as its worst stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import documents, fold_of, labelled_sample, labels, map_batches
from chartlake.llm.words import ASCII_LOWER, LETTERS_DIGITS, mix, runs, text_slices

STRETCH_WORDS = 12
BUCKETS = 1 << 18
DIMENSIONS = 8
LONGEST_GRAM = 6
TOXIC_FROM = 0.3
TRAINING_DOCUMENTS = 1500
TRAINING_CHARACTERS = 6_000

_CODES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[~LETTERS_DIGITS] = 5


@dataclass
class Stretches:
    """Where stretches of words begin in the data, and which text each belongs to."""

    start: np.ndarray
    text: np.ndarray


def stretches(data: np.ndarray, offsets: np.ndarray, size: int = STRETCH_WORDS) -> Stretches:
    words = runs(data, offsets, LETTERS_DIGITS)
    first = np.searchsorted(words.text, words.text)
    begins = (np.arange(len(words)) - first) % size == 0
    return Stretches(np.maximum(words.start[begins] - 1, 0), words.text[begins])


def grams(data: np.ndarray):
    """For each n-gram length: the bucket of the n-gram at every byte, and whether it lies in one word.

    An n-gram may take in the character before or after its word.
    """
    inside = LETTERS_DIGITS[data]
    codes = _CODES[data]
    value = codes.copy()
    within = np.ones(len(data), bool)
    for k in range(1, LONGEST_GRAM):
        value[:-k] = value[:-k] * np.uint64(0x9E3779B97F4A7C15) + codes[k:]
        within[-k:] = False
        if k > 1:
            within[: -k + 1] &= inside[k - 1 :]
            yield (mix(value) >> np.uint64(40)).astype(np.int32) % BUCKETS, within


@dataclass
class ToxicityModel:
    """Each bucket's share in the log odds (embedding times softmax weights), and the calibration of a text's worst stretch."""

    bucket_scores: np.ndarray
    bias: float
    calibration: np.ndarray

    def stretch_scores(self, data: np.ndarray, found: Stretches) -> np.ndarray:
        if not len(found.start):
            return np.zeros(0)
        total, n = np.zeros(len(data), np.float32), np.zeros(len(data), np.int32)
        for bucket, within in grams(data):
            total += self.bucket_scores[bucket] * within
            n += within
        return np.add.reduceat(total, found.start, dtype=float) / np.maximum(np.add.reduceat(n, found.start), 1) + self.bias

    def text_scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of toxicity of each text. A text without words scores as its most harmless stretch could."""
        found = stretches(data, offsets)
        return self.calibrated(self.stretch_scores(data, found), found.text, len(offsets) - 1)

    def calibrated(self, scores: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
        worst = np.full(n_texts, -30.0)
        np.maximum.at(worst, text, scores)
        return 1 / (1 + np.exp(-np.clip(self.calibration[0] * worst + self.calibration[1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and intercept of a logistic fit with a mild pull to a slope of 1."""
    fit = np.array([1.0, 0.0])
    design = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (p - y) + [0.1 * (fit[0] - 1), 0.01 * fit[1]]
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag([0.1, 0.01])
        fit = fit - np.linalg.solve(curve, slope)
    return np.array([max(fit[0], 0.05), fit[1]])


def train(texts: list[str], toxic: list[int], rounds: int = 14, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax weights together on labelled texts.

    A label holds for a text, not for each stretch. In each round a toxic text
    therefore teaches by its worst stretch so far, a clean one by its worst and
    a random one. Every fourth text only serves the calibration. Without
    texts of both labels every score is their share of toxic texts (0 without texts).
    """
    toxic = np.asarray(toxic, np.int64)
    if len(set(toxic.tolist())) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.0
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, np.array([0.0, np.log((share + 1e-6) / (1 - share + 1e-6))]))
    buckets, sizes, owner = [], [], []
    for begin, _, data, offsets in text_slices(pa.array([f" {text} " for text in texts])):
        found = stretches(ASCII_LOWER[data], offsets)
        if not len(found.start):
            continue
        each, valid = zip(*((bucket, within.copy()) for bucket, within in grams(ASCII_LOWER[data])))
        valid = np.stack(valid, axis=1)
        valid[: found.start[0]] = False
        buckets.append(np.stack(each, axis=1)[valid])
        sizes.append(np.add.reduceat(valid.sum(axis=1), found.start))
        owner.append(found.text + begin)
    buckets, sizes, owner = np.concatenate(buckets), np.concatenate(sizes), np.concatenate(owner)
    buckets, owner, sizes = buckets, owner[sizes > 0], sizes[sizes > 0]
    ends = np.cumsum(sizes)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.5, DIMENSIONS).astype(np.float32)
    bias, speed, speed_w = 0.0, np.full(BUCKETS, 1e-6, np.float32), np.full(DIMENSIONS, 1e-6, np.float32)
    learns = np.arange(len(texts)) % 4 != 3
    for turn in range(rounds):
        scores = np.add.reduceat((vectors @ weights)[buckets], ends - sizes, dtype=float) / sizes + bias
        order = np.lexsort((scores, owner))
        worst = order[np.r_[owner[order][1:] != owner[order][:-1], True]]
        chosen = np.concatenate([worst, random.integers(0, len(owner), len(worst))])
        chosen = np.concatenate([worst, chosen[len(worst) :][toxic[owner[chosen[len(worst) :]]] == 0]]) if turn else np.arange(len(owner))
        chosen = random.permutation(chosen[learns[owner[chosen]]])
        for batch in np.array_split(chosen, max(1, len(chosen) // 256)):
            n = sizes[batch]
            rows = np.repeat(np.arange(len(batch)), n)
            held = buckets[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(ends[batch] - n, n)]
            mean = np.add.reduceat(vectors[held], np.cumsum(n) - n) / n[:, None]
            error = toxic[owner[batch]] - 1 / (1 + np.exp(-np.clip(mean @ weights + bias, -30, 30)))
            touched, at = np.unique(held, return_inverse=True)
            pull = np.bincount(at, (error / n)[rows]).astype(np.float32)
            speed[touched] += pull**2
            slope = mean.T @ error / len(batch)
            speed_w += slope**2
            vectors[touched] += (0.3 * pull / np.sqrt(speed[touched]))[:, None] * weights
            weights += 0.1 * slope / np.sqrt(speed_w)
            bias += 0.1 * float(error.mean())
    model = ToxicityModel((vectors @ weights).astype(np.float32), bias, np.array([1.0, 0.0]))
    scores = np.add.reduceat(model.bucket_scores[buckets], ends - sizes, dtype=float) / sizes + bias
    worst = np.full(len(texts), -np.inf)
    np.maximum.at(worst, owner, scores)
    unseen = ~learns & np.isfinite(worst)
    if len(set(toxic[unseen].tolist())) == 2:
        model.calibration = _logistic(worst[unseen], toxic[unseen])
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.3).

    Null, empty and wordless texts get the lowest score that the model gives.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.concat(F.lit(" "), F.coalesce(text_column, F.lit("")), F.lit(" ")).alias("text"))

    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [model.text_scores(ASCII_LOWER[data], offsets) for _, _, data, offsets in text_slices(batch.column(1))]
        score = np.concatenate([np.zeros(0), *scores])
        return pa.record_batch([batch.column(0), pa.array(score), pa.array((score >= TOXIC_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(rows, over, f"doc_id {dict(rows.dtypes)['doc_id']}, score double, predicted int")


def toxicity_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from labelled documents outside the held-out fold, then score all documents."""
    docs = documents(spark, tables_dir)
    sample = labelled_sample(docs, labels(spark, tables_dir), "toxic", lambda i: fold_of(i, 4) != 2, TRAINING_DOCUMENTS, TRAINING_CHARACTERS)
    return toxicity(docs, train(*sample)).select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
