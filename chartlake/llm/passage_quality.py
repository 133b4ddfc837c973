"""Document quality by attention-based multiple-instance learning.

Labels exist for whole documents only. Every passage of a document is encoded,
a gated attention network learns from these labels which passages tell the
document's quality, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import documents, fold_of, in_parts, labelled_sample, labels, map_batches
from chartlake.llm.words import NOT_SPACE, run_hashes, runs, text_slices

PASSAGE_WORDS = 48
HIDDEN, GATE = 12, 8
GOOD_FROM = 0.3
TRAINING_DOCUMENTS = 2000
TRAINING_CHARACTERS = 20_000

_bytes = np.arange(256)
#: Kinds of characters whose share describes a passage.
_KINDS = [
    (_bytes >= 97) & (_bytes <= 122), (_bytes >= 65) & (_bytes <= 90), (_bytes >= 48) & (_bytes <= 57), _bytes >= 128,
    np.isin(_bytes, list(b"#*$%&")), np.isin(_bytes, list(b"|<>{}[]\\/=_~^")), np.isin(_bytes, list(b"!?")), np.isin(_bytes, list(b".,;:'\"()-")),
]
FEATURES = len(_KINDS) + 4


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and its text. A text without words has one passage of zeros."""
    n_texts = len(offsets) - 1
    words = runs(data, offsets, NOT_SPACE)
    hashes = run_hashes(data, words, NOT_SPACE)
    first = np.searchsorted(words.text, words.text)
    begin = np.flatnonzero((np.arange(len(words)) - first) % PASSAGE_WORDS == 0)
    end = np.r_[begin[1:], len(words)][: len(begin)]
    text, n = words.text[begin], (end - begin).astype(float)
    start_byte = words.start[begin]
    end_byte = words.end[end - 1]
    size = np.maximum(end_byte - start_byte, 1)
    shares = []
    for kind in _KINDS:
        total = np.r_[0, np.cumsum(kind[data], dtype=np.int64)]
        shares.append((total[end_byte] - total[start_byte]) / size * 4)
    for step in (1, 2):
        same = np.zeros(len(words) + 1)
        same[step + 1 :] = np.cumsum(hashes[step:] == hashes[:-step]) if len(words) > step else 0
        shares.append((same[end] - same[begin]) / n * 4)
    features = np.stack([*shares, size / n / 10, np.log1p(n) / 4], axis=1) if len(begin) else np.zeros((0, FEATURES))
    bare = np.setdiff1d(np.arange(n_texts), text)
    order = np.argsort(np.r_[text, bare], kind="stable")
    return np.concatenate([features, np.zeros((len(bare), FEATURES))])[order], np.r_[text, bare][order]


class QualityModel:
    """Passage encoder, gated attention and scorer; ``forward`` keeps what training needs."""

    def __init__(self, seed: int = 2) -> None:
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, HIDDEN), "look": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "attend": (GATE,), "score": (HIDDEN + 1,)}
        self.weights = {name: random.normal(0, 0.4, shape) for name, shape in shapes.items()}

    def forward(self, features: np.ndarray, text: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        inputs = np.concatenate([features, np.ones((len(features), 1))], axis=1)
        hidden = np.tanh(inputs @ w["encode"])
        look, gate = np.tanh(hidden @ w["look"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        start = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        force = np.exp(np.clip((look * gate) @ w["attend"], -30, 30))
        attention = force / np.repeat(np.add.reduceat(force, start), np.diff(np.r_[start, len(text)]))
        pooled = np.concatenate([np.add.reduceat(hidden * attention[:, None], start), np.ones((len(start), 1))], axis=1)
        chance = 1 / (1 + np.exp(-np.clip(pooled @ w["score"], -30, 30)))
        return {"inputs": inputs, "hidden": hidden, "look": look, "gate": gate, "attention": attention, "pooled": pooled, "chance": chance, "start": start}

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        found = [self.forward(*passages(data, offsets))["chance"] for _, _, data, offsets in text_slices(texts)]
        return np.concatenate([np.zeros(0), *found])

    def gradients(self, features: np.ndarray, text: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log-likelihood of the texts' labels."""
        w, f = self.weights, self.forward(features, text)
        spread = lambda values: np.repeat(values, np.diff(np.r_[f["start"], len(text)]), axis=0)
        error = (good - f["chance"]) / len(good)
        pooled = error[:, None] * w["score"][:-1]
        worth = (f["hidden"] * spread(pooled)).sum(axis=1)
        force = f["attention"] * (worth - spread(np.add.reduceat(f["attention"] * worth, f["start"])))
        gated = force[:, None] * w["attend"]
        look, gate = gated * f["gate"] * (1 - f["look"] ** 2), gated * f["look"] * f["gate"] * (1 - f["gate"])
        hidden = f["attention"][:, None] * spread(pooled) + look @ w["look"].T + gate @ w["gate"].T
        return {
            "encode": f["inputs"].T @ (hidden * (1 - f["hidden"] ** 2)), "look": f["hidden"].T @ look, "gate": f["hidden"].T @ gate,
            "attend": (f["look"] * f["gate"]).T @ force, "score": f["pooled"].T @ error,
        }


def train(texts: list[str], good: list[int], rounds: int = 400) -> QualityModel:
    """Fit all weights together by Adam on whole documents. Without texts the weights stay random but for a neutral score."""
    model = QualityModel()
    if not texts:
        model.weights["score"][:] = 0
        return model
    features, text = [], []
    for begin, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        found, owner = passages(data, offsets)
        features.append(found)
        text.append(owner + begin)
    features, text, good = np.concatenate(features), np.concatenate(text), np.asarray(good, float)
    mean = {name: np.zeros_like(w) for name, w in model.weights.items()}
    square = {name: np.zeros_like(w) for name, w in model.weights.items()}
    for turn in range(1, rounds + 1):
        for name, slope in model.gradients(features, text, good).items():
            slope = slope - 1e-5 * model.weights[name]
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            model.weights[name] += 0.03 * (mean[name] / (1 - 0.9**turn)) / (np.sqrt(square[name] / (1 - 0.99**turn)) + 1e-8)
    return model


def passage_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1, good, from a score of 0.3).

    Null, empty and wordless texts are one passage of zeros and all score alike.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = model.scores(batch.column(1))
        return pa.record_batch([batch.column(0), pa.array(score), pa.array((score >= GOOD_FROM).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(rows, over, f"doc_id {dict(rows.dtypes)['doc_id']}, score double, predicted int")


def good_documents(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is predicted good, with all their columns."""
    place = docs.columns.index(text_column)

    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(model.scores(batch.column(place)) >= GOOD_FROM))

    return map_batches(docs, in_parts(over), docs.schema)


def trained_on(docs: DataFrame, marks: DataFrame) -> QualityModel:
    """A model of the labelled documents outside the held-out fold."""
    return train(*labelled_sample(docs, marks, "quality", lambda i: fold_of(i, 5) != 0, TRAINING_DOCUMENTS, TRAINING_CHARACTERS))


def passage_quality_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from labelled documents outside the held-out fold, then score all documents."""
    docs = documents(spark, tables_dir)
    scored = passage_quality(docs, trained_on(docs, labels(spark, tables_dir)))
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
