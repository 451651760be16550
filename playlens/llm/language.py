"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams. The document frequencies come from all
training texts; the classifier is fitted by follow-the-regularised-leader with elastic-net
penalties on a bounded sample of every language, and a temperature makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 1 << 15
GRAM_LENGTHS = (1, 2, 3)
PIECE_CHARS = 1 << 20
# So many labelled documents, shared equally among the languages, fit the classifier. With very many
# languages the sample grows instead: each gives at least MIN_PER_LANGUAGE documents, or all it has.
MAX_SAMPLE = 4000
MIN_PER_LANGUAGE = 100
# One in so many sampled documents of each language is held back to set the temperature.
CALIBRATION = 5
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.05, 0.1


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a lower-cased text and how often each occurs."""
    counts = np.zeros(FEATURES, np.int64)
    for low in range(0, len(text), PIECE_CHARS):
        piece = text[low:low + PIECE_CHARS + max(GRAM_LENGTHS) - 1].lower()
        chars = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        mixed = chars * np.uint32(0)
        for k in range(max(GRAM_LENGTHS)):
            mixed = (mixed[:len(chars) - k] + chars[k:]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
            if k + 1 in GRAM_LENGTHS:
                counts += np.bincount(mixed[:PIECE_CHARS] & np.uint32(FEATURES - 1), minlength=FEATURES)
    used = np.flatnonzero(counts)
    return used, counts[used]


def _vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    used, counts = gram_counts(text)
    values = (1 + np.log(counts)) * idf[used]
    return used, values / max(np.linalg.norm(values), 1e-12)


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch.column(0):
            seen[gram_counts(text.as_py())[0]] += 1
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(seen[used])], ["feature", "texts"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, count: int) -> np.ndarray:
    """Follow-the-regularised-leader: per-coordinate steps, L1 keeps rare evidence at exactly zero."""
    gradients, squares = np.zeros((FEATURES, count)), np.zeros((FEATURES, count))

    def current(used):
        z = gradients[used]
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(squares[used])) / ALPHA + L2))

    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            used, values = rows[i]
            weights = current(used)
            error = _softmax(values @ weights)
            error[classes[i]] -= 1
            gradient = values[:, None] * error
            before = squares[used]
            squares[used] = before + gradient ** 2
            gradients[used] += gradient - (np.sqrt(squares[used]) - np.sqrt(before)) / ALPHA * weights
    return current(np.arange(FEATURES)).astype(np.float32)


def fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the scores that makes the held-back labels most likely.

    One more label than was seen counts as wrong, else a flawless sample would ask for certainty.
    """
    grid = np.geomspace(0.02, 5, 60)
    wrong = 1 / (len(classes) + 2)
    loss = []
    for t in grid:
        right = np.clip(_softmax(scores / t)[np.arange(len(classes)), classes], 1e-12, 1 - 1e-12)
        loss.append(-((1 - wrong) * np.log(right) + wrong * np.log(1 - right)).mean())
    return float(grid[int(np.argmin(loss))])


def _fit(idf: np.ndarray, languages: list[str]):
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"text": [], "lang": []}), *batches], ignore_index=True)
        rows = [_vector(t, idf) for t in sample["text"]]
        classes = np.array([languages.index(x) for x in sample["lang"]], int)
        held = (sample.groupby("lang").cumcount() % CALIBRATION == CALIBRATION - 1).to_numpy()
        weights = fit_weights([rows[i] for i in np.flatnonzero(~held)], classes[~held], len(languages))
        scores = np.array([rows[i][1] @ weights[rows[i][0]] for i in np.flatnonzero(held)])
        temperature = fit_temperature(scores, classes[held]) if held.any() else 1.0
        yield pd.DataFrame({"weights": [weights.tobytes()], "temperature": [temperature]})

    return fit


def fit_language_model(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       max_sample: int = MAX_SAMPLE) -> LanguageModel:
    """Learn from the documents that have a text with a letter's worth of content and a language.

    Document frequencies cover all of them. The classifier learns every language, each from an equal
    part of ``max_sample`` documents, or ``MIN_PER_LANGUAGE`` if that is more. Without any, the model
    knows no language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        "lang is not null and length(text) > 0")
    sizes = known.groupBy("lang").agg(F.count("*").alias("docs")).collect()
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return LanguageModel([], np.zeros(FEATURES), np.zeros((FEATURES, 0), np.float32), 1.0)
    each = max(MIN_PER_LANGUAGE, max_sample // len(languages))
    # A draw of about four times as many comes first, so that no task ranks a whole language.
    sizes = docs.sparkSession.createDataFrame(sizes, "lang string, docs long")
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    drawn = known.select("id", "lang").join(F.broadcast(sizes), "lang").filter(draw / (1 << 30) * F.col("docs") <= 4 * each)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "id"))
    chosen = drawn.withColumn("place", place).filter(F.col("place") <= each).select("id").collect()
    frequency = known.select("text").mapInArrow(_document_frequency, "feature int, texts long").groupBy("feature").agg(
        F.sum("texts")).toPandas().to_numpy()
    texts = np.zeros(FEATURES)
    texts[frequency[:, 0]] = frequency[:, 1]
    idf = np.log((1 + texts.max()) / (1 + texts)) + 1
    ids = docs.sparkSession.createDataFrame([(r["id"],) for r in chosen], "id " + dict(known.dtypes)["id"])
    sample = known.join(F.broadcast(ids), "id").repartition(1).sortWithinPartitions(F.xxhash64("id"), "id")
    fitted = sample.select("text", "lang").mapInPandas(_fit(idf, languages), "weights binary, temperature double").first()
    weights = np.frombuffer(fitted["weights"], np.float32).reshape(FEATURES, len(languages))
    return LanguageModel(languages, idf, weights, fitted["temperature"])


def identify_language(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every document; columns of these names are replaced.

    A text that is null or has no letter gets ``und`` and 0. Only the text is read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        found = []
        for text in texts:
            if not model.languages or not has_letter(text):
                found.append((UNKNOWN, 0.0))
                continue
            used, values = _vector(text, model.idf)
            chances = _softmax((values @ model.weights[used]) / model.temperature)
            best = int(np.argmax(chances))
            found.append((model.languages[best], float(chances[best])))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return (docs.drop("lang_pred", "score").withColumn("_found", predict(F.col(text_col).cast("string")))
            .select(*[c for c in docs.columns if c not in ("lang_pred", "score")], "_found.lang_pred", "_found.score"))
