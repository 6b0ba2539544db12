"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of character n-grams (one to three letters),
hashed to a fixed number of columns. The weights are learned with
follow-the-regularised-leader under an elastic-net penalty, and the scores are
calibrated with a temperature on texts kept out of the training.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.samples import sample_per_class

UNDETERMINED = "und"
COLUMNS = 1 << 16
_MIX = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """Columns of a text's n-grams, repeats included; runs of anything but
    letters count as one space. Without a letter there are none."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.uint16)
    codes = np.where(letter, codes, np.uint32(32))
    codes = codes[np.append(True, letter[1:] | letter[:-1])]
    codes = np.concatenate([[np.uint32(32)], codes, [np.uint32(32)]])
    one = codes * _MIX[0]
    two = (one[:-1] ^ (codes[1:] + np.uint32(1)) * _MIX[1]) * _MIX[0]
    three = (two[:-1] ^ (codes[2:] + np.uint32(2)) * _MIX[2]) * _MIX[1]
    return (np.concatenate([one, two, three]) >> np.uint32(16)).astype(np.uint16)


@dataclass
class LanguageModel:
    """``weights`` (languages by columns) hold the IDF factors already."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        sums = np.array([w[grams].sum() for w in self.weights])
        p = _softmax((sums / len(grams) + self.bias) / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Documents that hold each n-gram column, over all rows of ``docs``
    (``text``); the last entry is the number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(COLUMNS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen = np.zeros(COLUMNS + 1, bool)
                seen[ngrams(text.as_py())] = seen[COLUMNS] = True
                found += seen
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(found[at])], ["column", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(run, "column long, n long").groupBy("column").agg(F.sum("n"))
    out = np.zeros(COLUMNS + 1, np.int64)
    for column, n in counts.collect():  # one row per column at most
        out[column] = n
    return out


def _ftrl(rows: list, idf: np.ndarray, k: int, epochs: int, alpha: float, l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights (columns and a bias, by class) after a few passes over ``rows``
    of class, columns and term frequencies."""
    z, n = np.zeros((COLUMNS + 1, k)), np.zeros((COLUMNS + 1, k))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for label, columns, tf in rows:
            at, x = np.append(columns, COLUMNS), np.append(tf * idf[columns], 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    w = weights(slice(None))
    return w[:-1] * idf[:COLUMNS, None], w[-1]


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the true classes are likeliest."""
    choices = np.geomspace(0.5, 20, 200)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_language_model(
    labelled: DataFrame,
    max_rows_per_language: int = 1500,
    epochs: int = 3,
    alpha: float = 1.0,
    l1: float = 1e-4,
    l2: float = 1e-4,
) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id, text, lang``; rows with a null
    language or without a letter teach nothing).

    N-gram statistics cover all rows. The classifier is fitted on about
    ``max_rows_per_language`` whole texts of each language, in one task; a
    fifth of them only sets the temperature. Without any row the model answers
    ``und``.
    """
    labelled = labelled.where("lang is not null").select("doc_id", F.col("text").cast("string"), "lang")
    found = document_frequencies(labelled)
    languages = [r.lang for r in labelled.select("lang").distinct().orderBy("lang").collect()]
    idf = 10 * np.log((1 + found[COLUMNS]) / (1 + found[:COLUMNS])) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, lang in zip(*batch.columns):
                columns, n = np.unique(ngrams(text.as_py()), return_counts=True)
                if len(columns):
                    rows.append((doc_id.as_py(), languages.index(lang.as_py()), columns.astype(np.int32).tobytes(), (n / n.sum()).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "label", "at", "tf"), r)) for r in rows], shape)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), key=lambda r: (r[0] * 2654435761 % 2**32, r))
        rows = [(label, np.frombuffer(at, np.int32), np.frombuffer(tf, np.float32)) for _, label, at, tf in rows]
        kept = rows[: len(rows) // 5]
        weights, bias = _ftrl(rows[len(kept) :], idf, len(languages), epochs, alpha, l1, l2)
        temperature = 1.0
        if kept:
            logits = np.array([tf @ weights[at] + bias for _, at, tf in kept])
            temperature = _temperature(logits, np.array([label for label, _, _ in kept]))
        model = LanguageModel(languages, np.ascontiguousarray(weights.T, np.float32), bias, temperature)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    if not languages:
        return LanguageModel([], np.zeros((0, COLUMNS), np.float32), np.zeros(0), 1.0)
    shape = pa.schema([("doc_id", pa.int64()), ("label", pa.int64()), ("at", pa.binary()), ("tf", pa.binary())])
    sample = sample_per_class(labelled, "lang", "doc_id", max_rows_per_language).select("doc_id", "text", "lang")
    sparse = sample.mapInArrow(features, "doc_id long, label long, at binary, tf binary")
    return pickle.loads(sparse.repartition(1).mapInArrow(train, "model binary").first()[0])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the calibrated probability) to
    ``doc_id`` of every row of ``docs`` (``doc_id, text``).

    A text that is null or has no letter is ``und`` with score 0. Repeated rows
    come back repeated; other columns are ignored.
    """
    sent: Broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [sent.value.predict(text.as_py()) for text in batch.column(1)]
            languages, scores = zip(*got) if got else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, lang_pred string, score double")
