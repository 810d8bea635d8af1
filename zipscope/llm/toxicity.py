"""Toxicity by a classifier chain over hashed runs of bytes.

The chain predicts one labelled category after the other, and each linear model also sees the
probabilities predicted for the categories before it. For training these come from models that
have not seen the document, so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from zipscope.llm.linear import Rows, fit_logistic, sigmoid
from zipscope.llm.tables import Shared, labelled_sample, stored
from zipscope.llm.words import Words, byte_grams, chunks

#: Categories in the chain's order: the label column and the value that counts as positive.
CHAIN = (("quality", 0), ("toxic", 1))
#: Labelled documents that the models are fitted on, at most.
LABELLED = 20_000
GRAM, BUCKETS = 5, 1 << 18
#: Features kept for each category, those that tell positive from negative documents best, and the least standard errors they do so by.
KEPT, SURE = 1500, 4.0
FOLDS = 3


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features, as sorted texts and buckets."""
    bucket, text = byte_grams(words, GRAM, BUCKETS)
    both = np.unique(text * BUCKETS + bucket)
    return both // BUCKETS, both % BUCKETS


def _count(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.zeros((1 + n, BUCKETS))
        labels = [np.ones(batch.num_rows), *(batch[f"y{k}"].to_numpy() for k in range(n))]
        for a, b, words in chunks(batch["text"]):
            text, bucket = _features(words)
            for row, y in zip(counts, labels):
                row += np.bincount(bucket, y[a:b][text], BUCKETS)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), *(pa.array(c[seen].astype(np.int64)) for c in counts)], ["bucket", *(f"n{k}" for k in range(1 + n))])


def _choose(words: Words, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct kept features; ``place`` maps a bucket to its column, or to -1."""
    bucket, text = byte_grams(words, GRAM, BUCKETS)
    column = place[bucket]
    both = np.unique(text[column >= 0] * len(place) + column[column >= 0])
    return both // len(place), both % len(place)


def _pick(batches: Iterable[pa.RecordBatch], place) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, words in chunks(batch["text"]):
            text, column = _choose(words, place.value)
            cut = np.searchsorted(text, np.arange(b - a + 1))
            rest = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[c][a:b] for c in rest), pa.array([column[i:j].astype(np.int32).tobytes() for i, j in zip(cut[:-1], cut[1:])], pa.binary())], [*rest, "columns"])


def predict(words: Words, place: np.ndarray, models: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of probabilities for each category; ``models`` hold weights for features and for earlier probabilities."""
    n = len(words.offsets) - 1
    text, column = _choose(words, place)
    earlier = np.zeros((n, 0))
    for weights, extra in models:
        p = sigmoid(np.bincount(text, weights[column], n) + np.column_stack([earlier, np.ones(n)]) @ extra)
        earlier = np.column_stack([earlier, p])
    return earlier.T


def train(docs: DataFrame, labels: DataFrame, chain: tuple = CHAIN, most: int = LABELLED) -> tuple[np.ndarray, list] | None:
    """Fit the chain on up to ``most`` documents with all labels, for :func:`predict`; None without any."""
    labels = labels.dropna(subset=["doc_id", *(c for c, _ in chain)]).select("doc_id", *((F.col(c) == v).cast("double").alias(f"y{k}") for k, (c, v) in enumerate(chain)))
    sample = labelled_sample(labels, docs, most).select(F.col("doc_id").cast("long").alias("doc_id"), F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"), *(f"y{k}" for k in range(len(chain))), "text")
    totals = sample.agg(F.count("*"), *(F.sum(f"y{k}") for k in range(len(chain)))).first()
    if not totals[0]:
        return None
    counts = (sample.drop("fold").mapInArrow(lambda it: _count(it, len(chain)), ", ".join(["bucket int", *(f"n{k} long" for k in range(1 + len(chain)))]))
              .groupBy("bucket").agg(*(F.sum(f"n{k}").cast("double").alias(f"n{k}") for k in range(1 + len(chain)))))
    counts = stored(counts, "features")
    kept = set()
    for k in range(len(chain)):
        share = F.lit(totals[k + 1] / totals[0])
        surprise = F.abs(F.col(f"n{k + 1}") - F.col("n0") * share) / F.sqrt(F.col("n0") * share * (1 - share) + 1)
        kept |= {r[0] for r in counts.where(surprise >= SURE).orderBy(surprise.desc(), "bucket").limit(KEPT).select("bucket").collect()}
    place = np.full(BUCKETS, -1)
    place[sorted(kept)] = np.arange(len(kept))

    shared = Shared(docs, place)
    n, width = len(chain), len(kept)
    rows = sample.mapInArrow(lambda it: _pick(it, shared), ", ".join(["doc_id long, fold long", *(f"y{k} double" for k in range(n)), "columns binary"]))
    fitted = rows.repartition(1).sortWithinPartitions("doc_id").mapInArrow(lambda it: _fit(it, n, width), "category int, weights binary, extra binary").collect()
    return place, [tuple(np.frombuffer(x) for x in model[1:]) for model in sorted(fitted)]


def _fit(batches: Iterable[pa.RecordBatch], n: int, width: int) -> Iterator[pa.RecordBatch]:
    """Fit the models of all ``n`` categories, one after the other, on the sampled rows, which are few enough for one task."""
    rows = pa.Table.from_batches(batches)
    columns = [np.frombuffer(c, np.int32) for c in rows["columns"].to_pylist()]
    x = Rows(np.concatenate([*columns, np.zeros(0, np.int32)]), np.array([len(c) for c in columns]), width)
    fold, everyone = rows["fold"].to_numpy(), np.ones(len(rows), bool)
    earlier = np.zeros((len(rows), 0))
    for k in range(n):
        y, extra = rows[f"y{k}"].to_numpy(), np.column_stack([earlier, np.ones(len(rows))])
        yield pa.RecordBatch.from_pydict({"category": pa.array([k], pa.int32())} | {
            name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(("weights", "extra"), fit_logistic(x, extra, y, everyone))})
        if k + 1 < n:
            unseen = np.zeros(len(rows))
            for f in range(FOLDS):
                weights, rest = fit_logistic(x, extra, y, fold != f)
                unseen = np.where(fold == f, sigmoid(x.times(weights) + extra @ rest), unseen)
            earlier = np.column_stack([earlier, unseen])


def toxicity(docs: DataFrame, labels: DataFrame, chain: tuple = CHAIN, least: float = 0.5, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, <category>_score ..., rejected`` for every document of ``(doc_id, text)``.

    ``labels`` has ``doc_id`` and a column for each category of the chain; rows with a null are not
    learned from. ``rejected`` is true if the last category's probability is ``least`` or more. Null and
    empty texts, and all texts if there are no labels, score 0. Columns named in ``carry`` stay with their
    rows, others are ignored. Repeated rows and rows without an id are scored like others.
    """
    model = Shared(docs, train(docs, labels, chain))
    names = [f"{c}_score" for c, _ in chain]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in chunks(batch["text"]):
                p = predict(words, *model.value) * (np.diff(words.offsets) > 0) if model.value else np.zeros((len(names), b - a))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], *map(pa.array, p), pa.array(p[-1] >= least), *(batch[c][a:b] for c in carry)],
                                                 ["doc_id", *names, "rejected", *carry])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(c for c in carry if c != "text"))
    out = StructType([StructField("doc_id", LongType()), *(StructField(c, DoubleType()) for c in names), StructField("rejected", BooleanType()),
                      *(StructField(c, rows.schema[c].dataType) for c in carry)])
    return rows.mapInArrow(score, out)
