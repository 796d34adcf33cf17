"""Language identification by sparse logistic regression on character n-grams.

A text's features are its character n-grams, hashed to a fixed width, with
term frequency times inverse document frequency. A multinomial logistic
regression is trained on them with follow-the-regularised-leader steps, whose
L1 penalty keeps most weights at zero and whose L2 penalty bounds the others.
A temperature fitted on rows kept out of training makes the scores honest.

Document frequencies count all training rows. The weights are fitted on a
sample of at most ``sample_rows`` per language, on the driver.

Defined results: a null text or one without a letter is ``und`` with score 0;
without any labelled text every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITS = 16
_CHUNK = 1 << 20
_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)  # odd multipliers of common hash functions
UNKNOWN = "und"


def ngrams(text: str) -> np.ndarray:
    """Hashed numbers of the text's 1- to 3-grams of characters, lower-cased, with white space as one space."""
    points = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), np.uint32)
    with np.errstate(over="ignore"):
        parts, value = [], points * _MIX[0]
        for size in range(1, 4):
            mixed = value[: len(points) - size + 1]
            parts.append((mixed ^ mixed >> 15) * _MIX[2] >> np.uint32(32 - _BITS))
            value = (value[:-1] ^ value[:-1] >> 13) * _MIX[1] + points[size:] * _MIX[0] if size < len(points) else value[:0]
    return np.concatenate(parts)


def _pieces(text: str) -> Iterator[np.ndarray]:
    for start in range(0, max(len(text), 1), _CHUNK):
        yield ngrams(text[start:start + _CHUNK])


@dataclass(frozen=True)
class LanguageModel:
    """Languages, inverse document frequencies times weights, intercepts and temperature."""

    languages: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        total, count = np.zeros(len(self.languages)), 0
        for grams in _pieces(text):
            total += np.bincount(grams, minlength=1 << _BITS) @ self.weights if len(grams) > 40_000 else \
                self.weights[grams].sum(axis=0, dtype=np.float64)
            count += len(grams)
        logits = (total / count + self.intercepts) / self.temperature
        chances = np.exp(logits - logits.max())
        best = int(chances.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of the partition hold each n-gram; under -1, how many there are."""
    counts, documents = np.zeros(1 << _BITS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen = np.zeros(1 << _BITS, bool)
            for grams in _pieces(text.as_py()):
                seen[grams] = True
            counts += seen
            documents += 1
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1)), pa.array(np.append(counts[some], documents))],
                                     ["gram", "documents"])


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, alpha: float = 1.0,
                l1: float = 1e-3, l2: float = 1e-3, epochs: int = 4, seed: int = 7) -> np.ndarray:
    """Weights by n-gram and class from follow-the-regularised-leader steps on sparse rows (n-grams, values)."""
    z, n = np.zeros(((1 << _BITS) + 1, classes)), np.zeros(((1 << _BITS) + 1, classes))

    def leader(at) -> np.ndarray:
        far = np.abs(z[at]) > l1
        return np.where(far, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / alpha + l2), 0)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for row in order.permutation(len(rows)):
            grams, values = rows[row]
            weights = leader(grams)
            logits = values @ weights
            chances = np.exp(logits - logits.max())
            chances /= chances.sum()
            chances[labels[row]] -= 1
            slope = values[:, None] * chances
            grown = n[grams] + slope ** 2
            z[grams] += slope - (np.sqrt(grown) - np.sqrt(n[grams])) / alpha * weights
            n[grams] = grown
    return leader(slice(None))


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, from a grid on a log scale."""
    def loss(temperature: float) -> float:
        scaled = logits / temperature
        top = scaled.max(axis=1)
        return float(np.mean(top + np.log(np.exp(scaled - top[:, None]).sum(axis=1)) - scaled[np.arange(len(labels)), labels]))

    return min(np.geomspace(0.05, 5, 60).tolist(), key=loss)


def train(rows: DataFrame, id_column: str, text: str, language: str, sample_rows: int = 400) -> LanguageModel | None:
    """A model from labelled rows; None without any. Ties in the sample's random order go by id."""
    known = rows.where(F.col(text).rlike(r"\p{L}") & F.col(language).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text).alias("text"), F.col(language).alias("language"))
    counts = known.select("text").mapInArrow(_count_documents, "gram bigint, documents bigint")
    frequency = dict(map(tuple, counts.groupBy("gram").agg(F.sum("documents")).collect()))  # at most 2**16 + 1 rows
    documents = frequency.pop(-1, 0)
    if not documents:
        return None
    seen = np.zeros(1 << _BITS)
    seen[list(frequency)] = list(frequency.values())
    idf = np.log((1 + documents) / (1 + seen)) + 1

    order = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    chosen = (known.select("id", "language").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_rows).select("id").distinct())
    picked = known.join(F.broadcast(chosen), "id", "left_semi")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tally = sum(np.bincount(grams, minlength=1 << _BITS) for grams in _pieces(row["text"]))
                grams = np.flatnonzero(tally)
                values = tally[grams] / tally.sum() * idf[grams]
                yield pa.RecordBatch.from_pydict({"id": [row["id"]], "language": [row["language"]],
                                                  "grams": pa.array([grams.astype(np.int32)], pa.list_(pa.int32())),
                                                  "values": pa.array([values.astype(np.float32)], pa.list_(pa.float32()))})

    sample = picked.select("id", "text", "language").mapInArrow(
        features, "id bigint, language string, grams array<int>, values array<float>").toArrow().sort_by("id")
    languages = sorted(set(sample["language"].to_pylist()), key=str.encode)
    labels = np.array([languages.index(name) for name in sample["language"].to_pylist()])
    # Values are scaled up so that steps of the usual size fit frequencies; the last feature is the intercept.
    vectors = [(np.append(grams.values.to_numpy(), 1 << _BITS), np.append(values.values.to_numpy() * 10.0, 1.0))
               for grams, values in zip(sample["grams"], sample["values"])]
    kept_out = np.arange(len(vectors)) % 5 == 4
    fitted = fit_weights([v for v, out in zip(vectors, kept_out) if not out], labels[~kept_out], len(languages))
    temperature = 1.0
    if kept_out.any():
        logits = np.array([values @ fitted[grams] for (grams, values), out in zip(vectors, kept_out) if out])
        temperature = _temperature(logits, labels[kept_out])
    return LanguageModel(languages, (fitted[:-1] * idf[:, None] * 10).astype(np.float32), fitted[-1], temperature)


def identify(docs: DataFrame, text: str, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the chance that it is right, replacing columns of these names."""
    letter = regex.compile(r"\p{L}")

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            own = value.as_py()
            found.append(model.predict(own) if model and own and letter.search(own) else (UNKNOWN, 0.0))
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    told = docs.withColumn("_told", predict(F.col(text)))
    return told.withColumns({"lang_pred": F.col("_told.lang_pred"), "score": F.col("_told.score")}).drop("_told")
