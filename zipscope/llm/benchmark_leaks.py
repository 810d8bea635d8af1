"""Finding passages of test items in training documents, edited copies included.

Seeds, three words in a row or with one left out between them, join documents to items. An item is looked
for by its rarer seeds: of those that an edited copy still shares with it, only so many can be among the
item's commonest ones, which are left out. Where enough seeds of an item lie close together, the document's
words are aligned with the item by the Smith-Waterman method, which scores the best local match and bears
replaced, added and missing words.

The items travel to the documents, so that frequent seeds never gather rows in one place. Items
that are too many to travel at once are searched for in several passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.tables import FILTER_BITS, Shared, held
from zipscope.llm.words import chunks, mix

#: The words of a seed, counted from its first. Equal words make equal seeds, whatever was left out.
SHAPES = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of an item's full score from which a passage is a leak.
LEAST = 0.5
#: Characters of test items that are searched for in one pass over the documents.
PASS_CHARS = 1 << 22


def seeds(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all seeds that lie within one text, and the word at which each begins."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    found = []
    for shape in SHAPES:
        at = np.flatnonzero(left > shape[-1])
        joined = np.zeros(len(at), np.uint64)
        for k in shape:
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k]
        found.append((mix(joined, 3), at))
    values, at = zip(*found)
    return np.concatenate(values), np.concatenate(at)


def common_seeds(n_words: np.ndarray) -> np.ndarray:
    """How many of an item's commonest seeds are left out; as many of the others must be found.

    A passage with replaced or missing words that scores half or more shares at least twice as many seeds.
    """
    return np.maximum(n_words - 3, 0) // 6


class Items:
    """Test items as word hashes, with an index from seeds to the items that hold them, made of plain arrays."""

    def __init__(self, words: np.ndarray, first: np.ndarray, values: np.ndarray, holders: np.ndarray):
        self.words, self.first = words, first
        order = np.argsort(values, kind="stable")
        self.holders = holders[order]
        self.seeds, start = np.unique(values[order], return_index=True)
        self.start = np.append(start, len(order))
        self.bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
        slots = (self.seeds & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        np.bitwise_or.at(self.bitmap, slots >> 3, (1 << (slots & 7)).astype(np.uint8))

    def hits(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in the index of those seeds of some texts that items hold, and where each begins."""
        values, at = seeds(hashes, first)
        near = held(self.bitmap, (values & np.uint64(FILTER_BITS - 1)).astype(np.int64))
        values, at = values[near], at[near]
        place = np.searchsorted(self.seeds, values)
        real = self.seeds[np.minimum(place, len(self.seeds) - 1)] == values if len(self.seeds) else np.zeros(len(values), bool)
        return place[real], at[real]

    def stretches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, from, to)`` for each stretch of a text that may hold a passage of an item.

        A passage that scores half or more has at most as many words too many as the item has
        words, so it lies within twice the item's length of any of its seeds.
        """
        place, at = self.hits(hashes, first)
        times = self.start[place + 1] - self.start[place]
        at = np.repeat(at, times)
        item = self.holders[np.arange(len(at)) + np.repeat(self.start[place] - np.cumsum(times) + times, times)]
        text = np.searchsorted(first, at, "right") - 1
        order = np.lexsort((at, item, text))
        at, item, text = at[order], item[order], text[order]
        length = self.first[item + 1] - self.first[item]
        new = (np.diff(item) != 0) | (np.diff(text) != 0) | (np.diff(at) > 4 * length[1:])
        start = np.flatnonzero(np.concatenate([np.ones(min(1, len(at)), bool), new]))
        end = np.append(start[1:], len(at))
        enough = end - start >= common_seeds(length[start])
        for lo, hi in zip(start[enough], end[enough]):
            i, reach = text[lo], 2 * length[lo]
            yield i, item[lo], max(first[i], at[lo] - reach), min(first[i + 1], at[hi - 1] + 4 + reach)


def _count_seeds(batches: Iterable[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(items.seeds), np.int64)
    for batch in batches:
        for _, _, words in chunks(batch["text"]):
            np.add.at(counts, items.hits(words.hashes(lower=True), words.first)[0], 1)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["place", "n"])


def rare_seeds(docs: DataFrame, items: pa.Table) -> tuple[np.ndarray, ...]:
    """The arrays of :class:`Items` without each item's commonest seeds, as counted over all documents."""
    found = [(words.hashes(lower=True), words.counts) for _, _, words in chunks(items["text"])]
    words = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)])
    first = np.cumsum(np.concatenate([np.zeros(1, np.int64), *(n for _, n in found)]))
    values, at = seeds(words, first)
    holders = np.searchsorted(first, at, "right") - 1
    everything = Shared(docs, (words, first, values, holders))
    seen = (docs.select("text").mapInArrow(lambda batches: _count_seeds(batches, Items(*everything.value)), "place long, n long")
            .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    distinct, place = np.unique(values, return_inverse=True)
    counts = np.zeros(len(distinct), np.int64)
    counts[seen["place"].to_numpy()] = seen["n"].to_numpy()
    order = np.lexsort((values, -counts[place], holders))
    rank = np.arange(len(order)) - np.searchsorted(holders[order], holders[order])
    kept = order[rank >= common_seeds(np.diff(first))[holders[order]]]
    return words, first, values[kept], holders[kept]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """The best local alignment's share of the item's full score, and the passage word it ends before."""
    steps = GAP * np.arange(len(passage) + 1)
    row, top, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new - steps) + steps
        if row.max() > top:
            top, end = float(row.max()), int(row.argmax())
    return top / (MATCH * max(1, len(item))), end


def _find(batches: Iterable[pa.RecordBatch], items: Items, ids: pa.Array, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for a, _, words in chunks(batch["text"]):
            hashes = words.hashes(lower=True)
            for text, i, start, end in items.stretches(hashes, words.first):
                item, passage = items.words[items.first[i] : items.first[i + 1]], hashes[start:end]
                if np.count_nonzero(np.isin(item, passage, kind="sort")) >= least * len(item):
                    score, stop = align(item, passage)
                    if score >= least:
                        out.append((a + text, i, score, start - words.first[text] + stop))
        doc, item, score, end = zip(*out) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"].take(pa.array(doc, pa.int64())), ids.take(pa.array(item, pa.int64())),
            pa.array(score, pa.float64()), pa.array(end, pa.int64())], ["doc_id", "item_id", "score", "end_word"])


def benchmark_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST) -> DataFrame:
    """``doc_id, item_id, score, end_word``: each document and test item it holds a passage of, at its best match.

    ``docs`` has ``(doc_id, text)``, ``items`` has ``(item_id, text)``. ``score`` is 1 for an exact copy
    and ``end_word`` tells where in the document the passage ends. Case is ignored. Items of fewer than
    three words are never found: such words prove no copy. Null texts hold nothing; repeated rows don't
    repeat results. Documents without an id share one result row for each item, and so do items
    without an id for each document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS

    def search(k: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        table = part.toArrow()
        shared = Shared(docs, (rare_seeds(docs, table), table["item_id"].combine_chunks()))
        return docs.mapInArrow(lambda batches: _find(batches, Items(*shared.value[0]), shared.value[1], least),
                               "doc_id long, item_id long, score double, end_word long")

    return (reduce(DataFrame.unionByName, map(search, range(passes))).groupBy("doc_id", "item_id")
            .agg(F.max("score").alias("score"), F.max_by("end_word", "score").alias("end_word")))
