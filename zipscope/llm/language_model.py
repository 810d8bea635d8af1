"""A hashed maximum-entropy language model with class-factored output.

A token's probability is that of its class after the tokens before it, times its share in the class.
The classes are a softmax over hashed features: the last token, the one before it (a skip), and the
two together. The most frequent tokens are classes of their own, the others share one by their first
letters. Each partition follows the gradient over its own texts from the same start, and the weights
are averaged by how often each feature was seen.

Counts cover all training texts. Those of the most frequent tokens travel with the model; the rest of
the vocabulary has no bound, so its counts reach the texts by a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.tables import document_key, stored
from zipscope.llm.words import Words, chunks, mix

#: Tokens whose counts travel with the model.
FREQUENT = 1 << 16
#: Classes of single tokens, and classes by first letters.
SINGLE, SPELLED = 32, 64
CLASSES = SINGLE + SPELLED
#: Weights of each of the three kinds of features.
FEATURES = 4096
ROWS = 3 * FEATURES
#: Tokens between two updates, and the step size.
BATCH, RATE = 4096, 0.5
#: A feature that so many tokens of a batch have gets its gradient by a sum of its own.
ALONE = 16
#: Added to every count.
EXTRA = 0.1
#: Stands for the end of a text; it also precedes the first word.
END = np.uint64(0x9E3779B97F4A7C15)
SLICES = 32


class Tokens:
    """The tokens of a run of texts: their words and one end each, with spelling classes."""

    def __init__(self, words: Words):
        ends = words.first[1:]
        self.values = np.insert(words.hashes(lower=True), ends, END)
        second = np.minimum(words.starts + 1, len(words.data) - 1)
        letters = words.data[words.starts].astype(np.uint64) | np.uint64(0x20)
        letters = letters * np.uint64(256) + np.where(words.ends > second, words.data[second] | 0x20, 0) if len(letters) else letters
        self.spelled = np.insert((mix(letters, 9) % np.uint64(SPELLED)).astype(np.int64), ends, 0)
        self.text = np.repeat(np.arange(len(ends)), words.counts + 1)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [Tokens(words) for _, _, words in chunks(batch["text"])]
        if found:
            values, at, n = np.unique(np.concatenate([t.values for t in found]), return_index=True, return_counts=True)
            spelled = np.concatenate([t.spelled for t in found])[at]
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(spelled, pa.int32()), pa.array(n, pa.int64())], ["token", "spelled", "n"])


def _features(tokens: Tokens, frequent: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's class, its three feature rows, and its place among the frequent tokens or -1."""
    at = np.minimum(np.searchsorted(frequent, tokens.values), max(0, len(frequent) - 1))
    known = frequent[at] == tokens.values if len(frequent) else np.zeros(len(at), bool)
    place = np.where(known, rank[at] if len(rank) else 0, FREQUENT)
    classes = np.where(place < SINGLE, place, SINGLE + tokens.spelled)
    name = np.where(place < FEATURES // 2, place, FEATURES // 2 + tokens.spelled)
    end = name[-1] if len(name) else 0
    last = np.concatenate([[end], name[:-1]])
    opens = np.concatenate([[True], tokens.values[:-1] == END])
    skip = np.where(opens, end, np.concatenate([[end], last[:-1]]))
    both = (mix((last * FEATURES + skip).astype(np.uint64), 10) % np.uint64(FEATURES)).astype(np.int64)
    return classes, np.stack([last, FEATURES + skip, 2 * FEATURES + both]), np.where(known, at, -1)


def _odds(rows: np.ndarray, bias: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each class's odds for each token, and their sums, which turn them into probabilities."""
    out = weights.take(rows[0], axis=0)
    out += weights.take(rows[1], axis=0)
    out += weights.take(rows[2], axis=0)
    out += bias
    np.clip(out, -60, 60, out=out)  # keeps the sum within a float's range
    np.exp(out, out=out)
    return out, out @ np.ones(CLASSES, np.float32)


def _sums(error: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct feature rows, how many tokens have each, and the sum of those tokens' errors.

    Rows that many tokens have are summed one by one. For the rest, the second token of every row
    is added in one step, then the third of those that have one, and so on.
    """
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(rows[order]) > 0]))
    size = np.diff(np.append(first, len(order)))
    longest = np.argsort(-size, kind="stable")
    first, size = first[longest], size[longest]
    total = error.take(order[first], axis=0)
    alone = np.count_nonzero(size >= ALONE)
    for i in range(alone):
        total[i] = np.ones(size[i], np.float32) @ error.take(order[first[i] : first[i] + size[i]], axis=0)
    for k in range(1, ALONE):
        end = np.count_nonzero(size > k)
        total[alone:end] += error.take(order[first[alone:end] + k], axis=0)
    return rows[order[first]], size, total


def _learn(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """Weights after one pass over this partition's texts, times how often each feature was seen."""
    frequent, _, rank, bias, _ = model.value
    weights = np.zeros((ROWS, CLASSES), np.float32)
    seen, slopes = np.zeros(ROWS, np.float32), np.full(ROWS, 1e-3, np.float32)
    for batch in batches:
        for _, _, words in chunks(batch["text"]):
            classes, rows, _ = _features(Tokens(words), frequent, rank)
            for i in range(0, len(classes), BATCH):
                here, truth = rows[:, i : i + BATCH], classes[i : i + BATCH]
                error, total = _odds(here, bias, weights)
                error /= total[:, None]
                error[np.arange(len(truth)), truth] -= 1
                for kind in here:
                    row, times, slope = _sums(error, kind)
                    slopes[row] += np.einsum("ij,ij->i", slope, slope)
                    seen[row] += times
                    weights[row] -= RATE * slope / np.sqrt(slopes[row])[:, None]
    if seen.any():
        for k, (w, n) in enumerate(zip(np.split(weights * seen[:, None], SLICES), np.split(seen, SLICES))):
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "weights": [w.tobytes()], "seen": [n.tobytes()]})


def _average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for k, w, n in zip(batch["slice"].to_pylist(), batch["weights"], batch["seen"]):
            total = totals.setdefault(k, [np.zeros((ROWS // SLICES, CLASSES)), np.zeros(ROWS // SLICES)])
            total[0] += np.frombuffer(w.as_buffer(), np.float32).reshape(-1, CLASSES)
            total[1] += np.frombuffer(n.as_buffer(), np.float32)
    for k, (w, n) in totals.items():
        yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "weights": [(w / np.maximum(n, 1)[:, None]).astype(np.float32).tobytes()]})


def _score(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """A row for each text with what its frequent tokens and classes add up to, and a row for each of its other tokens."""
    frequent, counts, rank, bias, within, weights = model.value
    for batch in batches:
        for a, b, words in chunks(batch["text"]):
            tokens, n = Tokens(words), b - a
            classes, rows, at = _features(tokens, frequent, rank)
            model_log = np.zeros(len(classes))
            for i in range(0, len(classes), BATCH):
                truth = classes[i : i + BATCH]
                odds, total = _odds(rows[:, i : i + BATCH], bias, weights)
                model_log[i : i + BATCH] = np.log10(odds[np.arange(len(truth)), truth] / total)
            known = at >= 0
            count_log = np.bincount(tokens.text[known], np.log10(counts[at[known]] + EXTRA), n)
            class_log = np.bincount(tokens.text, model_log - within[classes], n)
            values, text = tokens.values[~known], tokens.text[~known]
            _, first, times = np.unique(mix(text.astype(np.uint64), 11) ^ values, return_index=True, return_counts=True)
            m = len(first)
            yield pa.RecordBatch.from_arrays([
                *(batch[c].take(pa.array(np.concatenate([np.arange(a, b), a + text[first]]), pa.int64())) for c in ("doc_id", "key")),
                pa.array(np.concatenate([mix(np.arange(a, b, dtype=np.uint64), 12), values[first]]).view(np.int64)),
                pa.array(np.concatenate([np.zeros(n), times]), pa.int32()),
                pa.array(np.concatenate([words.counts + 1, np.zeros(m)]), pa.int64()),
                pa.array(np.concatenate([np.bincount(tokens.text[known], minlength=n), np.zeros(m)]), pa.int64()),
                pa.array(np.concatenate([count_log, np.zeros(m)])), pa.array(np.concatenate([class_log, np.zeros(m)]))],
                ["doc_id", "key", "token", "times", "n_tokens", "n_known", "count_log", "class_log"])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document of ``(doc_id, text)``.

    Tokens are the text's words, A-Z lower-cased, and one end; null texts are empty. The model and the
    counts come from the texts of ``training``. ``base_score`` is the log10 probability by token counts
    alone, ``score`` that by the model; ``n_known`` counts tokens that occur in training. Ids are taken
    as unique; rows without one are told apart by their texts. With nothing to learn from, every token is new.
    """
    context = docs.sparkSession.sparkContext
    training = training.select("text")
    vocabulary = stored(training.mapInArrow(_count, "token long, spelled int, n long").groupBy("token").agg(F.sum("n").alias("n"), F.max("spelled").alias("spelled")), "vocabulary")
    # Fetched straight away, each task would send as many; written first, they are cut to their number.
    top = stored(vocabulary.orderBy(F.desc("n"), "token").limit(FREQUENT), "frequent").toPandas().sort_values(["n", "token"], ascending=[False, True], ignore_index=True)
    by_class = vocabulary.groupBy("spelled").agg(F.sum("n").alias("n"), F.count("*").alias("tokens")).toPandas()
    total, size = int(by_class["n"].sum()), int(by_class["tokens"].sum())

    # Single tokens leave the class of their spelling.
    held, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    held[SINGLE + by_class["spelled"].to_numpy(int)], kinds[SINGLE + by_class["spelled"].to_numpy(int)] = by_class["n"], by_class["tokens"]
    single = top[:SINGLE]
    np.subtract.at(held, SINGLE + single["spelled"].to_numpy(int), single["n"].to_numpy())
    np.subtract.at(kinds, SINGLE + single["spelled"].to_numpy(int), 1)
    held[: len(single)], kinds[: len(single)] = single["n"], 1
    bias = np.log((held + 1) / (held.sum() + CLASSES)).astype(np.float32)
    within = np.log10(held + EXTRA * (kinds + 1))
    tokens = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    start = tokens[order], top["n"].to_numpy(np.int64)[order], order, bias, within

    shared = context.broadcast(start)
    learned = (training.mapInArrow(lambda it: _learn(it, shared), "slice int, weights binary, seen binary").repartition("slice")
               .mapInArrow(_average, "slice int, weights binary"))
    weights = np.zeros((SLICES, ROWS // SLICES, CLASSES), np.float32)
    for k, row in learned.collect():
        weights[k] = np.frombuffer(bytes(row), np.float32).reshape(-1, CLASSES)
    model = context.broadcast((*start, weights.reshape(ROWS, CLASSES)))

    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("key"), "text")
            .mapInArrow(lambda it: _score(it, model), "doc_id long, key long, token long, times int, n_tokens long, n_known long, count_log double, class_log double"))
    known = F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)
    count_log = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + EXTRA)
    sums = (rows.join(vocabulary.select("token", "n"), "token", "left").groupBy("key", "doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + known).alias("n_known"),
                 F.sum(F.col("count_log") + count_log).alias("count_log"), F.sum("class_log").alias("class_log")))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                       (F.col("count_log") - F.col("n_tokens") * float(np.log10(total + EXTRA * (size + 1)))).alias("base_score"),
                       (F.col("count_log") + F.col("class_log")).alias("score"))
