"""Language identification with error-correcting output codes.

Every language has a codeword. Linear models over hashed runs of three bytes each predict one of its
bits, and the language whose codeword loses least against all predictions wins, so a few wrong bits
do no harm. A close second marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.linear import sigmoid
from zipscope.llm.tables import labelled_sample
from zipscope.llm.words import Words, byte_grams, chunks

#: Labelled documents that the models are fitted on, at most. Half of them are drawn evenly from all languages.
LABELLED = 5_000
GRAM, BUCKETS = 3, 4096
#: Texts whose language is this probable or less are marked as ambiguous.
CLEAR = 0.6
UNKNOWN = "und"


def codewords(n: int) -> np.ndarray:
    """``n`` rows of -1 and 1 that differ in half of their places: rows of a Hadamard matrix without its constant column."""
    out = np.ones((1, 1))
    while len(out) < max(n, 8):
        out = np.block([[out, out], [out, -out]])
    return out[:n, 1:][:, np.ptp(out[:n, 1:], axis=0) > 0] if n > 1 else out[:1, 1:]


def profiles(words: Words) -> np.ndarray:
    """One row for each text: damped counts of its byte runs, scaled to length 1."""
    n = len(words.offsets) - 1
    bucket, text = byte_grams(words, GRAM, BUCKETS)
    out = np.zeros((n, BUCKETS), np.float32)
    cut = np.searchsorted(text, np.arange(n + 1))
    for i in range(n):
        out[i] = np.sqrt(np.bincount(bucket[cut[i] : cut[i + 1]], minlength=BUCKETS))
    return out / np.maximum(np.sqrt((out * out).sum(1)), 1)[:, None]


def _profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, words in chunks(batch["text"]):
            yield pa.RecordBatch.from_arrays([batch["lang"][a:b], pa.array([row.astype(np.float16).tobytes() for row in profiles(words)], pa.binary())], ["lang", "profile"])


def train(docs: DataFrame, most: int = LABELLED, steps: int = 200) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The languages, their codewords and the models' weights, from up to ``most`` documents of ``(doc_id, text, lang)``."""
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    rows = labelled_sample(known.select("doc_id", "lang"), known, most, "lang").mapInArrow(_profile, "lang string, profile binary").toPandas()
    languages = sorted(set(rows["lang"]))
    if not languages:
        return [], np.zeros((0, 1)), np.zeros((BUCKETS + 1, 1))
    x = np.stack([np.frombuffer(p, np.float16) for p in rows["profile"]]).astype(np.float32)
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    codes = codewords(len(languages))
    bits = (codes[[languages.index(v) for v in rows["lang"]]] > 0).astype(np.float32)
    w = np.zeros((x.shape[1], codes.shape[1]), np.float32)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        slope = x.T @ (sigmoid(x @ w) - bits) / len(x) + 1e-6 * w
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope * slope
        w -= 0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    return languages, codes, w


def decode(margins: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Probabilities of the languages, by the logistic loss of each codeword against the bits' margins."""
    loss = np.logaddexp(0, -margins[:, None, :] * codes[None]).mean(2)
    out = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
    return out / out.sum(1, keepdims=True)


def identify_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every document of ``(doc_id, text)``.

    The models learn from ``training``, with ``(doc_id, text, lang)``. ``lang_pred`` is one of its
    languages, or ``und`` with score 0 if the text is null or has no letters, or nothing was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(training))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, codes, weights = model.value
        for batch in batches:
            letters = batch["letters"].to_numpy(zero_copy_only=False).astype(bool)
            for a, b, words in chunks(batch["text"], 500_000):
                lang, score = np.full(b - a, UNKNOWN, object), np.zeros(b - a)
                if languages:
                    p = decode(profiles(words) @ weights[:-1] + weights[-1], codes)
                    lang, score = np.where(letters[a:b], np.array(languages, object)[p.argmax(1)], UNKNOWN), np.where(letters[a:b], p.max(1), 0.0)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(score <= CLEAR)], ["doc_id", "lang_pred", "score", "ambiguous"])

    letters = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("letters")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letters)
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean"))
